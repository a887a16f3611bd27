"""Expected-result SQL (DuckDB dialect) of the live window jobs, corrections, ranking and rejects."""

from riverbed.plans.other_sql import CARS_CTE
from riverbed.plans.school_sql import MARKS_LENIENT_CTE, ROSTER_LENIENT_CTE
from riverbed.plans.ticks_sql import TICKS_CTE, TICKS_EARLIER_CTE

_WINDOWS_CTE = f"""{TICKS_EARLIER_CTE},
placed AS (SELECT *, event_ms - (event_ms % 3000 + 3000) % 3000 AS ws FROM marked),
flagged AS (SELECT *, coalesce(ws + 2999 <= max_earlier - 2000, false) AS late FROM placed)"""

_BOUNDS = "make_timestamp(ws * 1000)::TIMESTAMPTZ AS window_start, make_timestamp((ws + 3000) * 1000)::TIMESTAMPTZ AS window_end"

LATE_PRICE_CORRECTIONS_SQL = f"""
WITH {_WINDOWS_CTE}
SELECT product, {_BOUNDS}, max(price) FILTER (NOT late) AS live_price, max(price) AS full_price,
       count(*) FILTER (late) AS n_late
FROM flagged GROUP BY product, ws
HAVING max(price) FILTER (NOT late) IS NULL OR max(price) FILTER (NOT late) < max(price)
"""

PRODUCT_PRICE_CANDLES_SQL = f"""
WITH {_WINDOWS_CTE}
SELECT product, {_BOUNDS}, count(*) AS n, first(price ORDER BY event_ms, recv_ts, msg_id) AS open,
       max(price) AS high, min(price) AS low, last(price ORDER BY event_ms, recv_ts, msg_id) AS close
FROM flagged WHERE NOT late GROUP BY product, ws
"""

SELLER_SESSIONS_LIVE_SQL = f"""
WITH {TICKS_EARLIER_CTE},
on_time AS (SELECT * FROM marked WHERE NOT coalesce(event_ms + 29999 <= max_earlier - 2000, false)),
gaps AS (SELECT *, event_ms - lag(event_ms) OVER (PARTITION BY seller ORDER BY event_ms, msg_id) AS gap FROM on_time),
numbered AS (SELECT *, sum(CASE WHEN gap < 30000 THEN 0 ELSE 1 END)
                       OVER (PARTITION BY seller ORDER BY event_ms, msg_id ROWS UNBOUNDED PRECEDING) AS session FROM gaps)
SELECT seller, make_timestamp(min(event_ms) * 1000)::TIMESTAMPTZ AS session_start,
       make_timestamp((max(event_ms) + 30000) * 1000)::TIMESTAMPTZ AS session_end, count(*) AS n_ticks, sum(price) AS total_price
FROM numbered GROUP BY seller, session
"""

PRICE_RALLIES_SQL = f"""
WITH {TICKS_EARLIER_CTE},
steps AS (SELECT *, lag(price) OVER (PARTITION BY product ORDER BY event_ms, recv_ts, msg_id) AS before
          FROM marked WHERE NOT coalesce(event_ms <= max_earlier - 2000, false)),
runs AS (SELECT *, sum(CASE WHEN price < before THEN 1 ELSE 0 END)
                   OVER (PARTITION BY product ORDER BY event_ms, recv_ts, msg_id ROWS UNBOUNDED PRECEDING) AS run FROM steps)
SELECT product, first(msg_id ORDER BY event_ms, recv_ts, msg_id) AS start_msg_id, min(event_ms) AS start_ms, max(event_ms) AS end_ms,
       count(*) FILTER (price > before) AS n_rises, min(price) AS start_price, max(price) AS top_price
FROM runs GROUP BY product, run HAVING count(*) FILTER (price > before) >= 3
"""

CAR_TRAFFIC_LIVE_SQL = f"""
WITH {CARS_CTE},
starts AS (SELECT *, epoch_us(recv_ts) // 3000000 * 3000000 AS ws FROM cars),
windows AS (SELECT 3 AS size_s, car_id, count, ws FROM starts
            UNION ALL SELECT 6, car_id, count, ws FROM starts
            UNION ALL SELECT 6, car_id, count, ws - 3000000 FROM starts)
SELECT size_s, car_id, make_timestamp(ws)::TIMESTAMPTZ AS window_start,
       make_timestamp(ws + size_s * 1000000)::TIMESTAMPTZ AS window_end, count(*) AS n, CAST(sum(count) AS BIGINT) AS count_sum
FROM windows GROUP BY size_s, car_id, ws
"""

CLASS_RANKING_SQL = f"""
WITH {ROSTER_LENIENT_CTE}, {MARKS_LENIENT_CTE},
s AS (SELECT * FROM roster WHERE id IS NOT NULL QUALIFY row_number() OVER (PARTITION BY id ORDER BY line_no DESC) = 1),
m AS (SELECT * FROM marks WHERE id IS NOT NULL QUALIFY row_number() OVER (PARTITION BY id ORDER BY line_no DESC) = 1),
t AS (SELECT s.classname, s.id, s.name, chinese, math, english, CAST(chinese AS BIGINT) + math + english AS total
      FROM s JOIN m ON s.id = m.id)
SELECT classname, CASE WHEN total IS NOT NULL
                       THEN CAST(rank() OVER (PARTITION BY classname ORDER BY total DESC NULLS LAST) AS INTEGER) END AS place,
       id, name, chinese, math, english, total
FROM t
"""

REJECTED_RECORDS_SQL = f"""
WITH {TICKS_CTE}, {CARS_CTE}, {ROSTER_LENIENT_CTE}, {MARKS_LENIENT_CTE},
bad AS (
  SELECT DISTINCT 'tick_feed' AS source, msg_id AS record_id, value, 4 AS fields
  FROM tick_feed WHERE msg_id NOT IN (SELECT msg_id FROM ticks)
  UNION ALL SELECT DISTINCT 'car_feed', msg_id, value, 2 FROM car_feed WHERE msg_id NOT IN (SELECT msg_id FROM cars)
  UNION ALL SELECT 'roster_lines', line_no, value, 3 FROM roster_lines WHERE line_no NOT IN (SELECT line_no FROM roster)
  UNION ALL SELECT 'mark_lines', line_no, value, 4 FROM mark_lines WHERE line_no NOT IN (SELECT line_no FROM marks))
SELECT source, record_id, value,
       CASE WHEN value IS NULL THEN 'null_value' WHEN len(string_split(value, ',')) < fields THEN 'too_few_fields'
            ELSE 'bad_number' END AS reason
FROM bad
"""

BEST_SELLERS_SQL = f"""
WITH {TICKS_CTE},
sales AS (SELECT DISTINCT ON (f.value) t.* FROM ticks t JOIN tick_feed f USING (msg_id)),
sums AS (SELECT event_ms - (event_ms % 3600000 + 3600000) % 3600000 AS hour_ms, product, count(*) AS n_sales,
                sum(price) AS turnover FROM sales GROUP BY 1, 2)
SELECT make_timestamp(hour_ms * 1000)::TIMESTAMPTZ AS hour_start,
       CAST(row_number() OVER (PARTITION BY hour_ms ORDER BY n_sales DESC, product) AS INTEGER) AS place, product, n_sales, turnover
FROM sums QUALIFY place <= 10
"""
