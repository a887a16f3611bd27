"""Expected-result SQL (DuckDB dialect) for the reports."""

from riverbed.plans.other_sql import CACHE_NODE_ENDPOINTS_SQL
from riverbed.plans.school_sql import MARKS_LENIENT_CTE, ROSTER_LENIENT_CTE
from riverbed.plans.ticks_sql import TICKS_CTE

SALES_SUMMARY_SQL = f"""
WITH {TICKS_CTE}, s AS (SELECT *, CAST(floor(event_ms / 3600000) AS BIGINT) AS hour FROM ticks)
SELECT CASE GROUPING(hour, seller, product) WHEN 7 THEN 'total' WHEN 3 THEN 'hour' WHEN 5 THEN 'seller' WHEN 6 THEN 'product'
         WHEN 1 THEN 'hour_seller' ELSE 'hour_product' END AS level,
       hour, seller, product, count(*) AS n_sales, count(DISTINCT s.seller) AS n_sellers, count(DISTINCT s.product) AS n_products,
       sum(price) AS turnover
FROM s GROUP BY GROUPING SETS ((), (hour), (seller), (product), (hour, seller), (hour, product))
HAVING count(*) > 0
"""

PRICE_BOARD_PER_MINUTE_SQL = f"""
WITH {TICKS_CTE},
m AS (SELECT unnest(generate_series(TIMESTAMPTZ '2026-03-02 08:00:00+00', TIMESTAMPTZ '2026-03-02 14:00:00+00', INTERVAL 1 MINUTE)) AS minute),
p AS (SELECT product, min(recv_ts) AS first_ts FROM ticks GROUP BY product),
n AS (SELECT product, date_trunc('minute', recv_ts + INTERVAL '59.999999 seconds') AS minute, count(*) AS n,
             max_by(price, (recv_ts, msg_id)) AS price, max(recv_ts) AS price_ts FROM ticks GROUP BY ALL)
SELECT g.product, g.minute, n.price, n.price_ts, CASE WHEN n.minute = g.minute THEN n.n ELSE 0 END AS n_ticks
FROM (SELECT product, minute FROM p JOIN m ON minute >= first_ts) g ASOF JOIN n ON g.product = n.product AND g.minute >= n.minute
"""

UNDERCUT_SALES_SQL = f"""
WITH {TICKS_CTE}
SELECT a.msg_id, a.event_ms, a.seller, a.product, a.price, b.price AS rival_price, b.seller AS rival_seller
FROM ticks a JOIN ticks b ON a.product = b.product AND a.seller <> b.seller AND b.price < a.price
                         AND b.event_ms BETWEEN a.event_ms - 60000 AND a.event_ms
QUALIFY row_number() OVER (PARTITION BY a.msg_id ORDER BY b.price, b.seller) = 1
"""

CACHE_NODE_CHANGES_SQL = f"""
WITH e AS ({CACHE_NODE_ENDPOINTS_SQL}),
docs AS (SELECT doc_id, fetched_ts, row_number() OVER (ORDER BY fetched_ts, doc_id) AS number
         FROM node_docs WHERE doc_id IN (SELECT doc_id FROM e)),
x AS (SELECT number, host, port FROM e JOIN docs USING (doc_id)),
c AS ((SELECT number, host, port, 'joined' AS change FROM (SELECT * FROM x EXCEPT SELECT number + 1, host, port FROM x))
      UNION ALL (SELECT number, host, port, 'left' FROM (SELECT number + 1 AS number, host, port FROM x EXCEPT SELECT * FROM x)))
SELECT doc_id, fetched_ts, host, port, change FROM c JOIN docs USING (number)
"""

STUDENT_DATA_AUDIT_SQL = f"""
WITH {ROSTER_LENIENT_CTE}, {MARKS_LENIENT_CTE},
ids AS (SELECT id FROM roster UNION SELECT id FROM marks UNION SELECT student_id FROM class_members
        UNION SELECT stuid FROM student_records UNION SELECT student_id FROM exam_scores)
SELECT id,
  (SELECT count(*) FROM (SELECT DISTINCT id, name, classname FROM roster) r WHERE r.id = ids.id) AS roster_versions,
  (SELECT count(*) FROM (SELECT DISTINCT id, chinese, math, english FROM marks) m WHERE m.id = ids.id) AS mark_versions,
  (SELECT count(*) FROM (SELECT DISTINCT student_id, class_name FROM class_members) c WHERE c.student_id = ids.id) AS n_classes,
  (SELECT count(*) FROM (SELECT DISTINCT stuid, stuname, stuaddr, stusex FROM student_records) s WHERE s.stuid = ids.id) AS record_versions,
  (SELECT count(*) FROM exam_scores e WHERE e.student_id = ids.id) AS n_sheets,
  (SELECT bool_or(c.class_name IS NOT DISTINCT FROM r.classname) FROM class_members c
     JOIN (SELECT id, arg_max(classname, line_no) AS classname FROM roster GROUP BY id) r ON r.id = c.student_id
   WHERE c.student_id = ids.id) AS class_agrees
FROM ids WHERE id IS NOT NULL
"""
