"""Expected-result SQL (DuckDB dialect) stating what each tick job returns.

Arrival order is ``(recv_ts, msg_id)``; a watermark is the running maximum of earlier
event times minus the delay, written here as a plain window function over the whole
table (fine for a single-node check, not how the Spark jobs compute it).
"""

# Valid ticks, one per message.
TICKS_CTE = """
ticks AS (
  SELECT msg_id, recv_ts, TRY_CAST(f[1] AS BIGINT) AS event_ms,
         make_timestamp(TRY_CAST(f[1] AS BIGINT) * 1000)::TIMESTAMPTZ AS event_ts,
         f[2] AS seller, f[3] AS product, TRY_CAST(f[4] AS DOUBLE) AS price
  FROM (SELECT DISTINCT ON (msg_id) msg_id, recv_ts, string_split(value, ',') AS f
        FROM tick_feed WHERE value IS NOT NULL)
  WHERE len(f) >= 4
    AND regexp_full_match(f[1], '-?[0-9]+') AND TRY_CAST(f[1] AS BIGINT) IS NOT NULL
    AND regexp_full_match(f[4], '[+-]?[0-9]+(\\.[0-9]+)?([eE][+-]?[0-9]+)?')
)"""

# Valid ticks with the largest earlier event time in arrival order.
TICKS_EARLIER_CTE = f"""{TICKS_CTE},
marked AS (
  SELECT *, max(event_ms) OVER (ORDER BY recv_ts, msg_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
            AS max_earlier
  FROM ticks
)"""

TICK_PARSE_SQL = f"WITH {TICKS_CTE} SELECT * FROM ticks"

TICK_EVENT_TIME_CLAMP_SQL = f"""
WITH {TICKS_CTE}
SELECT msg_id, event_ms,
       greatest(max(event_ms) OVER (ORDER BY recv_ts, msg_id ROWS UNBOUNDED PRECEDING), 0) AS clamped_ms
FROM ticks
"""

TICK_LATE_FLAGS_SQL = f"""
WITH {TICKS_EARLIER_CTE}
SELECT msg_id, event_ms, event_ms - (event_ms % 3000 + 3000) % 3000 + 3000 AS window_end_ms,
       max_earlier - 2000 AS watermark_ms,
       coalesce(event_ms - (event_ms % 3000 + 3000) % 3000 + 3000 - 1 <= max_earlier - 2000, false) AS late
FROM marked
"""

TICK_LATENESS_PER_HOUR_SQL = f"""
WITH {TICKS_EARLIER_CTE}
SELECT date_trunc('hour', recv_ts) AS hour, count(*) AS ticks,
       CAST(sum(CASE WHEN coalesce(event_ms - (event_ms % 3000 + 3000) % 3000 + 3000 - 1 <= max_earlier - 2000, false)
                     THEN 1 ELSE 0 END) AS BIGINT) AS late_ticks,
       CAST(coalesce(max(greatest(max_earlier - event_ms, 0)), 0) AS BIGINT) AS max_behind_ms
FROM marked GROUP BY 1
"""

TICK_WINDOW_MAX_PROCESSING_SQL = f"""
WITH {TICKS_CTE},
w AS (SELECT *, epoch_us(recv_ts) // 3000000 * 3000000 AS ws FROM ticks),
r AS (SELECT *, row_number() OVER (PARTITION BY product, ws ORDER BY recv_ts, msg_id) AS rn,
             max(price) OVER (PARTITION BY product, ws) AS top FROM w)
SELECT make_timestamp(ws)::TIMESTAMPTZ AS window_start, make_timestamp(ws + 3000000)::TIMESTAMPTZ AS window_end,
       product, event_ms, seller, top AS price
FROM r WHERE rn = 1
"""

# On-time ticks of tumbling windows of {size} ms under a watermark {delay} ms behind.
_ON_TIME = """
on_time AS (
  SELECT *, event_ms - (event_ms % {size} + {size}) % {size} AS ws FROM marked
  WHERE NOT coalesce(event_ms - (event_ms % {size} + {size}) % {size} + {size} - 1 <= max_earlier - {delay}, false)
)"""

TICK_WINDOW_MAX_EVENT_TIME_SQL = f"""
WITH {TICKS_EARLIER_CTE}, {_ON_TIME.format(size=3000, delay=0)},
r AS (SELECT *, row_number() OVER (PARTITION BY product, ws ORDER BY recv_ts, msg_id) AS rn,
             max(price) OVER (PARTITION BY product, ws) AS top FROM on_time)
SELECT make_timestamp(ws * 1000)::TIMESTAMPTZ AS window_start, make_timestamp((ws + 3000) * 1000)::TIMESTAMPTZ AS window_end,
       product, event_ms, seller, top AS price
FROM r WHERE rn = 1
"""

TICK_WINDOW_MAX_BY_LATE_DROP_SQL = f"""
WITH {TICKS_EARLIER_CTE}, {_ON_TIME.format(size=3000, delay=2000)},
r AS (SELECT *, row_number() OVER (PARTITION BY product, ws ORDER BY price DESC, recv_ts, msg_id) AS rn FROM on_time)
SELECT make_timestamp(ws * 1000)::TIMESTAMPTZ AS window_start, make_timestamp((ws + 3000) * 1000)::TIMESTAMPTZ AS window_end,
       product, msg_id, event_ms, seller, price
FROM r WHERE rn = 1
"""

TICK_WINDOW_MAX_BY_CLAMP_SQL = f"""
WITH {TICKS_CTE},
c AS (SELECT *, greatest(max(event_ms) OVER (ORDER BY recv_ts, msg_id ROWS UNBOUNDED PRECEDING), 0) AS clamped
      FROM ticks),
w AS (SELECT *, clamped - (clamped % 3000 + 3000) % 3000 AS ws FROM c),
r AS (SELECT *, row_number() OVER (PARTITION BY product, ws ORDER BY price DESC, recv_ts, msg_id) AS rn FROM w)
SELECT make_timestamp(ws * 1000)::TIMESTAMPTZ AS window_start, make_timestamp((ws + 3000) * 1000)::TIMESTAMPTZ AS window_end,
       product, msg_id, event_ms, seller, price
FROM r WHERE rn = 1
"""

TICK_WINDOW_APPLY_SQL = f"""
WITH {TICKS_EARLIER_CTE}, {_ON_TIME.format(size=3000, delay=2000)}
SELECT make_timestamp(ws * 1000)::TIMESTAMPTZ AS window_start, make_timestamp((ws + 3000) * 1000)::TIMESTAMPTZ AS window_end,
       product, count(*) AS n, list(msg_id ORDER BY recv_ts, msg_id) AS msg_ids
FROM on_time GROUP BY ws, product
"""

TICK_SQL_WINDOW_BOUNDS_SQL = f"""
WITH {TICKS_EARLIER_CTE}, {_ON_TIME.format(size=5000, delay=2000)}
SELECT product, make_timestamp(ws * 1000)::TIMESTAMPTZ AS window_start,
       make_timestamp((ws + 5000) * 1000)::TIMESTAMPTZ AS window_end, max(price) AS price
FROM on_time GROUP BY ws, product
"""

TICK_SQL_TUMBLE_MAX_SQL = f"""
WITH {TICKS_EARLIER_CTE}, {_ON_TIME.format(size=5000, delay=2000)}
SELECT true AS is_add, max(price) AS price FROM on_time GROUP BY ws, product
"""

TICK_SQL_HOP_MAX_SQL = f"""
WITH {TICKS_EARLIER_CTE},
hops AS (SELECT m.*, (event_ms - (event_ms % 5000 + 5000) % 5000) - k * 5000 AS ws
         FROM marked m, range(0, 2) AS t(k)),
counted AS (SELECT * FROM hops WHERE NOT coalesce(ws + 10000 - 1 <= max_earlier - 2000, false))
SELECT product, make_timestamp(ws * 1000)::TIMESTAMPTZ AS window_start,
       make_timestamp((ws + 10000) * 1000)::TIMESTAMPTZ AS window_end, max(price) AS price
FROM counted GROUP BY ws, product
"""

SELLER_SESSIONS_SQL = f"""
WITH {TICKS_CTE},
g AS (SELECT *, CASE WHEN lag(event_ms) OVER (PARTITION BY seller ORDER BY event_ms, msg_id) IS NULL
                       OR event_ms - lag(event_ms) OVER (PARTITION BY seller ORDER BY event_ms, msg_id) >= 30000
                     THEN 1 ELSE 0 END AS starts FROM ticks),
s AS (SELECT *, sum(starts) OVER (PARTITION BY seller ORDER BY event_ms, msg_id ROWS UNBOUNDED PRECEDING) AS sid FROM g)
SELECT seller, make_timestamp(min(event_ms) * 1000)::TIMESTAMPTZ AS session_start,
       make_timestamp((max(event_ms) + 30000) * 1000)::TIMESTAMPTZ AS session_end,
       count(*) AS n_ticks, sum(price) AS total_price
FROM s GROUP BY seller, sid
"""

TICK_CHANGELOG_MAX_SQL = f"""
WITH {TICKS_CTE},
p AS (SELECT *, max(price) OVER (PARTITION BY product ORDER BY recv_ts, msg_id
                                 ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev FROM ticks)
SELECT msg_id, 2 AS change, true AS is_add, product, price FROM p WHERE prev IS NULL OR price > prev
UNION ALL
SELECT msg_id, 1 AS change, false AS is_add, product, prev AS price FROM p WHERE price > prev
"""

# DuckDB prints doubles like the JVM only between 10^-3 and 10^7 (and zero); the scientific
# form outside that range is checked by a unit test on hand-made ticks instead.
LATEST_PRICE_PER_PRODUCT_SQL = f"""
WITH {TICKS_CTE}
SELECT product, CAST(price AS VARCHAR) AS price FROM (
  SELECT *, row_number() OVER (PARTITION BY product ORDER BY recv_ts DESC, msg_id DESC) AS rn FROM ticks)
WHERE rn = 1
"""

TICK_FEED_READ_SQL = "SELECT DISTINCT ON (msg_id) msg_id, recv_ts, value FROM tick_feed"
