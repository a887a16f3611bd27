"""Expected-result SQL (DuckDB dialect) stating what each school job returns.

The tests run these over the same tables and compare the rows with the Spark jobs.
"""

# Lenient roster parse: at least three fields, first field empty or a 32-bit integer.
ROSTER_LENIENT_CTE = """
roster AS (
  SELECT line_no, TRY_CAST(p[1] AS INTEGER) AS id, p[2] AS name, p[3] AS classname
  FROM (SELECT line_no, string_split(value, ',') AS p FROM roster_lines)
  WHERE len(p) >= 3
    AND (p[1] = '' OR (regexp_full_match(p[1], '-?[0-9]+') AND TRY_CAST(p[1] AS INTEGER) IS NOT NULL))
)"""

# Lenient marks parse: at least four fields, each of the first four empty or a 32-bit integer.
MARKS_LENIENT_CTE = """
marks AS (
  SELECT line_no, TRY_CAST(p[1] AS INTEGER) AS id, TRY_CAST(p[2] AS INTEGER) AS chinese,
         TRY_CAST(p[3] AS INTEGER) AS math, TRY_CAST(p[4] AS INTEGER) AS english
  FROM (SELECT line_no, string_split(value, ',') AS p FROM mark_lines)
  WHERE len(p) >= 4
    AND (p[1] = '' OR (regexp_full_match(p[1], '-?[0-9]+') AND TRY_CAST(p[1] AS INTEGER) IS NOT NULL))
    AND (p[2] = '' OR (regexp_full_match(p[2], '-?[0-9]+') AND TRY_CAST(p[2] AS INTEGER) IS NOT NULL))
    AND (p[3] = '' OR (regexp_full_match(p[3], '-?[0-9]+') AND TRY_CAST(p[3] AS INTEGER) IS NOT NULL))
    AND (p[4] = '' OR (regexp_full_match(p[4], '-?[0-9]+') AND TRY_CAST(p[4] AS INTEGER) IS NOT NULL))
)"""

ROSTER_PARSE_LENIENT_SQL = f"WITH {ROSTER_LENIENT_CTE} SELECT * FROM roster"

MARKS_PARSE_LENIENT_SQL = f"WITH {MARKS_LENIENT_CTE} SELECT * FROM marks"

CLASS_REPORT_SQL = f"""
WITH {ROSTER_LENIENT_CTE}, {MARKS_LENIENT_CTE},
j AS (SELECT r.classname, m.chinese, m.math, m.english, m.chinese + m.math + m.english AS t
      FROM roster r JOIN marks m ON r.id = m.id)
SELECT classname,
  CAST(CASE WHEN count(chinese) > 0 THEN trunc(sum(chinese) / count(chinese)) END AS INTEGER) AS chinese,
  CAST(CASE WHEN count(math) > 0 THEN trunc(sum(math) / count(math)) END AS INTEGER) AS math,
  CAST(CASE WHEN count(english) > 0 THEN trunc(sum(english) / count(english)) END AS INTEGER) AS english,
  CAST(CASE WHEN count(t) > 0 THEN trunc(sum(t) / count(t)) END AS INTEGER) AS total
FROM j GROUP BY classname ORDER BY chinese
"""

BEST_SCORE_PER_CLASS_SUBJECT_SQL = """
SELECT class_name, subject, sheet_id, student_id, score FROM (
  SELECT c.class_name, e.subject, e.sheet_id, e.student_id, e.score,
         row_number() OVER (PARTITION BY c.class_name, e.subject ORDER BY e.score DESC, e.sheet_id) AS rn
  FROM exam_scores e JOIN class_members c ON e.student_id = c.student_id
  WHERE e.score IS NOT NULL)
WHERE rn = 1
"""

CLASS_SUBJECT_AVG_SCORES_SQL = """
SELECT c.class_name, e.subject, count(e.score) AS n_sheets,
       CAST(CASE WHEN count(e.score) > 0 THEN trunc(sum(e.score) / count(e.score)) END AS INTEGER) AS avg_score
FROM exam_scores e JOIN class_members c ON e.student_id = c.student_id
GROUP BY c.class_name, e.subject ORDER BY avg_score
"""

TOP_SCORE_PER_SUBJECT_SQL = "SELECT subject, max(score) AS max_score FROM exam_scores GROUP BY subject"

LOWEST_SCORE_PER_SUBJECT_SQL = "SELECT subject, min(score) AS min_score FROM exam_scores GROUP BY subject"

LOWEST_SCORING_SHEET_PER_SUBJECT_SQL = """
SELECT sheet_id, student_id, subject, score, graded_ts FROM (
  SELECT *, row_number() OVER (PARTITION BY subject ORDER BY score, sheet_id) AS rn
  FROM exam_scores WHERE score IS NOT NULL)
WHERE rn = 1
"""

FIRST_SHEET_PER_SUBJECT_SQL = """
SELECT sheet_id, student_id, subject, score, graded_ts FROM (
  SELECT *, row_number() OVER (PARTITION BY subject ORDER BY sheet_id) AS rn FROM exam_scores)
WHERE rn = 1
"""

ENRICH_SCORES_BY_BROADCAST_SQL = f"""
WITH {ROSTER_LENIENT_CTE},
side AS (SELECT id, name, classname FROM (
  SELECT *, row_number() OVER (PARTITION BY id ORDER BY line_no DESC) AS rn FROM roster WHERE id IS NOT NULL)
  WHERE rn = 1)
SELECT e.sheet_id, e.student_id, e.subject, e.score, s.name, s.classname
FROM exam_scores e LEFT JOIN side s ON e.student_id = s.id
"""

CLASS_ENRICH_FROM_FILE_SQL = """
WITH side AS (SELECT student_id, subject, score FROM (
  SELECT *, row_number() OVER (PARTITION BY student_id ORDER BY sheet_id DESC) AS rn
  FROM exam_scores WHERE student_id IS NOT NULL) WHERE rn = 1)
SELECT c.student_id, c.class_name, s.subject, s.score
FROM class_members c LEFT JOIN side s ON c.student_id = s.student_id
"""

EXAM_SCORES_TEXT_EXPORT_SQL = """
SELECT sheet_id,
  '(' || CAST(sheet_id AS VARCHAR) || ',' || coalesce(CAST(student_id AS VARCHAR), 'null') || ','
      || coalesce(subject, 'null') || ',' || coalesce(CAST(score AS VARCHAR), 'null') || ')' AS line
FROM exam_scores
"""
