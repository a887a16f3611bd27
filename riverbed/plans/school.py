"""School jobs: the student roster and marks files, exam sheets and class membership.

Inputs
  roster_lines  ``id,name,classname`` CSV lines
  mark_lines    ``id,chinese,math,english`` CSV lines
  exam_scores   graded sheets (sheet_id, student_id, subject, score, graded_ts)
  class_members (student_id, class_name)

The class report is the headline job: parse both CSV files leniently, join on id, take
integer averages per class and write one sorted text file of ``Info(...)`` records.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from riverbed import tables
from riverbed.functions.render import render_record, render_tuple
from riverbed.operators.best import best_row, integer_average, max_value, min_value, truncated_average
from riverbed.operators.layout import first_rows, range_partition, sort_partitions
from riverbed.operators.lookup import enrich, latest_per_key
from riverbed.session import fresh_dir
from riverbed.sinks.text import write_sorted_text
from riverbed.sources.delimited import Field, parse_lines, parse_lines_strict
from riverbed.sources.files import read_lines

ROSTER_SCHEMA = [Field("id", "int"), Field("name", "string"), Field("classname", "string")]
MARKS_SCHEMA = [Field("id", "int"), Field("chinese", "int"), Field("math", "int"), Field("english", "int")]
REPORT_COLUMNS = ["classname", "chinese", "math", "english", "total"]
SHEET_COLUMNS = ["sheet_id", "student_id", "subject", "score", "graded_ts"]


# ---------------------------------------------------------------- parsing


def parse_roster(lines: DataFrame) -> DataFrame:
    """Roster lines kept by the lenient parse: line_no, id, name, classname."""
    return parse_lines(lines, ROSTER_SCHEMA, keep=["line_no"])


def parse_marks(lines: DataFrame) -> DataFrame:
    """Marks lines kept by the lenient parse: line_no, id, chinese, math, english."""
    return parse_lines(lines, MARKS_SCHEMA, keep=["line_no"])


def roster_parse_lenient(spark: SparkSession, data_dir: str) -> DataFrame:
    """Student CSV lines as typed rows, skipping lines that do not parse."""
    return parse_roster(tables.load(spark, data_dir, "roster_lines"))


def marks_parse_lenient(spark: SparkSession, data_dir: str) -> DataFrame:
    """Marks CSV lines as typed rows, skipping lines that do not parse."""
    return parse_marks(tables.load(spark, data_dir, "mark_lines"))


# ---------------------------------------------------------------- class report


def report_rows(students: DataFrame, marks: DataFrame) -> DataFrame:
    """Per class, integer averages of each mark and of the row total."""
    joined = students.select("id", "classname").join(marks.select("id", "chinese", "math", "english"), "id")
    return joined.groupBy("classname").agg(
        integer_average("chinese").alias("chinese"),
        integer_average("math").alias("math"),
        integer_average("english").alias("english"),
        integer_average("(CAST(chinese AS BIGINT) + math + english)").alias("total"),
    )


# The report in Spark SQL over two views, the form used by the lenient CSV job.
REPORT_SQL = """
SELECT s.classname,
       CAST(CASE WHEN count(m.chinese) > 0 THEN sum(CAST(m.chinese AS BIGINT)) DIV count(m.chinese) END AS INT) AS chinese,
       CAST(CASE WHEN count(m.math) > 0 THEN sum(CAST(m.math AS BIGINT)) DIV count(m.math) END AS INT) AS math,
       CAST(CASE WHEN count(m.english) > 0 THEN sum(CAST(m.english AS BIGINT)) DIV count(m.english) END AS INT) AS english,
       TRY_CAST(CASE WHEN count(CAST(m.chinese AS BIGINT) + m.math + m.english) > 0
                     THEN sum(CAST(m.chinese AS BIGINT) + m.math + m.english)
                          DIV count(CAST(m.chinese AS BIGINT) + m.math + m.english)
                END AS INT) AS total
FROM {students} s JOIN {marks} m ON s.id = m.id
GROUP BY s.classname
"""

REPORT_STRUCT = T.StructType(
    [
        T.StructField("classname", T.StringType()),
        T.StructField("chinese", T.IntegerType()),
        T.StructField("math", T.IntegerType()),
        T.StructField("english", T.IntegerType()),
        T.StructField("total", T.IntegerType()),
    ]
)


def report_rows_sql(spark: SparkSession, students: DataFrame, marks: DataFrame) -> DataFrame:
    """The report through SQL over temporary views, conformed to the report record schema."""
    students.createOrReplaceTempView("report_students")
    marks.createOrReplaceTempView("report_marks")
    rows = spark.sql(REPORT_SQL.format(students="report_students", marks="report_marks"))
    return rows.to(REPORT_STRUCT)


def report_line(df: DataFrame):
    return render_record("Info", *[F.col(c) for c in REPORT_COLUMNS])


def write_class_report(spark: SparkSession, roster_path: str, marks_path: str, out_path: str) -> DataFrame:
    """Lenient parse of both files, report, one text file ascending by chinese at ``out_path``.

    Returns the report's rows, as written. An average that does not fit 32 bits is null.
    """
    students = parse_roster(read_lines(spark, roster_path))
    marks = parse_marks(read_lines(spark, marks_path))
    rows = report_rows_sql(spark, students, marks)
    write_sorted_text(rows, report_line(rows), [F.col("chinese").asc()], out_path)
    return rows.orderBy("chinese")


def write_class_report_strict(spark: SparkSession, roster_path: str, marks_path: str, out_path: str) -> DataFrame:
    """The report, but any malformed line in either file fails the job before anything is written."""
    students = parse_lines_strict(read_lines(spark, roster_path), ROSTER_SCHEMA, "roster_lines", "line_no")
    marks = parse_lines_strict(read_lines(spark, marks_path), MARKS_SCHEMA, "mark_lines", "line_no")
    rows = report_rows(students, marks)
    write_sorted_text(rows, report_line(rows), [F.col("chinese").asc()], out_path)
    return rows.orderBy("chinese")


def class_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the class report to a fresh shared folder and return its rows."""
    out = fresh_dir(spark, "class_report")
    return write_class_report(spark, tables.table_path(data_dir, "roster_lines"), tables.table_path(data_dir, "mark_lines"), out)


def class_report_strict(spark: SparkSession, data_dir: str) -> DataFrame:
    """The strict class report; raises ``MalformedInputError`` on any malformed line."""
    out = fresh_dir(spark, "class_report_strict")
    return write_class_report_strict(
        spark, tables.table_path(data_dir, "roster_lines"), tables.table_path(data_dir, "mark_lines"), out
    )


def class_report_from_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """The report rows without writing a file, ascending by chinese."""
    students = roster_parse_lenient(spark, data_dir)
    marks = marks_parse_lenient(spark, data_dir)
    return report_rows(students, marks).orderBy("chinese")


# ---------------------------------------------------------------- exam sheets


def _sheets(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.load(spark, data_dir, "exam_scores").select(*SHEET_COLUMNS)


def _sheets_in_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    members = tables.load(spark, data_dir, "class_members").select("student_id", "class_name")
    return _sheets(spark, data_dir).join(members, "student_id")


def best_score_per_class_subject(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per class and subject, the sheet with the highest score (lowest sheet_id on ties)."""
    scored = _sheets_in_classes(spark, data_dir).filter(F.col("score").isNotNull())
    # Repeated membership rows give repeated candidates of the same sheet; the winner is unchanged.
    best = best_row(
        scored, ["class_name", "subject"], ["sheet_id", "student_id", "score"], [-F.col("score"), F.col("sheet_id")]
    )
    return best.select("class_name", "subject", "sheet_id", "student_id", "score")


def class_subject_avg_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Integer average score per class and subject, ascending by the average."""
    joined = _sheets_in_classes(spark, data_dir)
    out = joined.groupBy("class_name", "subject").agg(
        F.count("score").alias("n_sheets"), truncated_average("score").alias("avg_score")
    )
    return out.orderBy("avg_score")


def top_score_per_subject(spark: SparkSession, data_dir: str) -> DataFrame:
    """Highest score per subject; only the subject and the value."""
    return max_value(_sheets(spark, data_dir), ["subject"], "score", "max_score")


def lowest_score_per_subject(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lowest score per subject."""
    return min_value(_sheets(spark, data_dir), ["subject"], "score", "min_score")


def lowest_scoring_sheet_per_subject(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whole sheet with the lowest score of each subject (lowest sheet_id on ties)."""
    scored = _sheets(spark, data_dir).filter(F.col("score").isNotNull())
    best = best_row(scored, ["subject"], SHEET_COLUMNS, [F.col("score"), F.col("sheet_id")])
    return best.select(*SHEET_COLUMNS)


def first_sheet_per_subject(spark: SparkSession, data_dir: str) -> DataFrame:
    """One whole sheet per subject: the one with the lowest sheet_id."""
    best = best_row(_sheets(spark, data_dir), ["subject"], SHEET_COLUMNS, [F.col("sheet_id")])
    return best.select(*SHEET_COLUMNS)


def first_n_rows(spark: SparkSession, data_dir: str, n: int = 2) -> DataFrame:
    """Any ``n`` whole sheets; not a top-k."""
    return first_rows(_sheets(spark, data_dir), n)


def range_partition_by_score(spark: SparkSession, data_dir: str, n: int = 4) -> DataFrame:
    """Sheets in ``n`` partitions of disjoint, ordered score ranges."""
    return range_partition(_sheets(spark, data_dir).select("sheet_id", "score"), n, ["score"])


def sort_within_partitions(spark: SparkSession, data_dir: str, n: int = 4) -> DataFrame:
    """Sheets in ``n`` partitions, each sorted by score, highest first, with positions."""
    return sort_partitions(_sheets(spark, data_dir).select("sheet_id", "score"), n, [F.col("score").desc_nulls_last()])


# ---------------------------------------------------------------- enrichment


def enrich_scores_by_broadcast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every sheet with the student's name and class from the last roster line of the id."""
    roster = roster_parse_lenient(spark, data_dir)
    side = latest_per_key(roster, "id", ["name", "classname"], "line_no")
    sheets = _sheets(spark, data_dir).select("sheet_id", "student_id", "subject", "score")
    return enrich(sheets, side, "student_id", "id").select(
        "sheet_id", "student_id", "subject", "score", "name", "classname"
    )


def class_enrich_from_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every membership row with the subject and score of the student's last graded sheet."""
    members = tables.load(spark, data_dir, "class_members").select("student_id", "class_name")
    side = latest_per_key(_sheets(spark, data_dir), "student_id", ["subject", "score"], "sheet_id")
    return enrich(members, side, "student_id", "student_id").select("student_id", "class_name", "subject", "score")


# ---------------------------------------------------------------- text export


def write_sheets_text(spark: SparkSession, sheets: DataFrame, out_path: str) -> None:
    """One file of ``(sheet_id,student_id,subject,score)`` lines ascending by sheet_id."""
    line = render_tuple("sheet_id", "student_id", "subject", "score")
    write_sorted_text(sheets, line, [F.col("sheet_id").asc()], out_path)


def exam_scores_text_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the sheets as tuple lines to a fresh shared folder; return the lines read back."""
    out = fresh_dir(spark, "exam_scores_text")
    write_sheets_text(spark, _sheets(spark, data_dir), out)
    text = spark.read.text(out)
    sheet_id = F.regexp_extract("value", r"^\((-?[0-9]+),", 1).cast("bigint")
    return text.select(sheet_id.alias("sheet_id"), F.col("value").alias("line"))


# ---------------------------------------------------------------- ranking


def class_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Students ranked within their class by total marks; the last line of an id counts in each file.

    Places come from the number of students per class and total, so a large class is never
    sorted student by student.
    """

    def last_lines(rows: DataFrame, columns: list[str]) -> DataFrame:
        last = F.max_by(F.struct(*columns), "line_no").alias("_last")
        return rows.filter(F.col("id").isNotNull()).groupBy("id").agg(last).select("id", "_last.*")

    students = last_lines(roster_parse_lenient(spark, data_dir), ["classname", "name"])
    marks = last_lines(marks_parse_lenient(spark, data_dir), ["chinese", "math", "english"])
    total = F.col("chinese").cast("bigint") + F.col("math") + F.col("english")
    rows = students.join(marks, "id").withColumn("total", total)
    better = Window.partitionBy("classname").orderBy(F.desc("total")).rowsBetween(Window.unboundedPreceding, -1)
    places = (
        rows.filter(F.col("total").isNotNull())
        .groupBy("classname", "total")
        .agg(F.count(F.lit(1)).alias("_n"))
        .select("classname", "total", (F.coalesce(F.sum("_n").over(better), F.lit(0)) + 1).cast("int").alias("place"))
    )
    return rows.join(places, ["classname", "total"], "left").select(
        "classname", "place", "id", "name", "chinese", "math", "english", "total"
    )
