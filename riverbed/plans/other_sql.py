"""Expected-result SQL (DuckDB dialect) for the car, word, node and feed jobs."""

# Valid car records, one per message.
CARS_CTE = """
cars AS (
  SELECT msg_id, recv_ts, TRY_CAST(f[1] AS INTEGER) AS car_id, TRY_CAST(f[2] AS INTEGER) AS count
  FROM (SELECT DISTINCT ON (msg_id) msg_id, recv_ts, string_split(value, ',') AS f FROM car_feed)
  WHERE len(f) >= 2
    AND regexp_full_match(f[1], '-?[0-9]+') AND TRY_CAST(f[1] AS INTEGER) IS NOT NULL
    AND regexp_full_match(f[2], '-?[0-9]+') AND TRY_CAST(f[2] AS INTEGER) IS NOT NULL
)"""

CAR_PARSE_SQL = f"WITH {CARS_CTE} SELECT * FROM cars"

CAR_COUNT_ROUTE_EVEN_ODD_SQL = f"WITH {CARS_CTE} SELECT msg_id, car_id, count FROM cars WHERE count % 2 = 0"

CAR_TIME_WINDOW_TUMBLING_SQL = f"""
WITH {CARS_CTE}, w AS (SELECT *, epoch_us(recv_ts) // 3000000 * 3000000 AS ws FROM cars)
SELECT car_id, make_timestamp(ws)::TIMESTAMPTZ AS window_start, make_timestamp(ws + 3000000)::TIMESTAMPTZ AS window_end,
       count(*) AS n, CAST(sum(count) AS BIGINT) AS count_sum
FROM w GROUP BY car_id, ws
"""

CAR_TIME_WINDOW_SLIDING_SQL = f"""
WITH {CARS_CTE},
w AS (SELECT c.*, epoch_us(recv_ts) // 3000000 * 3000000 - k * 3000000 AS ws FROM cars c, range(0, 2) AS t(k))
SELECT car_id, make_timestamp(ws)::TIMESTAMPTZ AS window_start, make_timestamp(ws + 6000000)::TIMESTAMPTZ AS window_end,
       count(*) AS n, CAST(sum(count) AS BIGINT) AS count_sum
FROM w GROUP BY car_id, ws
"""

_COUNT_WINDOW = """
WITH {cars},
r AS (SELECT *, row_number() OVER (PARTITION BY car_id ORDER BY recv_ts, msg_id) AS r,
             sum(count) OVER (PARTITION BY car_id ORDER BY recv_ts, msg_id
                              ROWS BETWEEN {back} PRECEDING AND CURRENT ROW) AS s FROM cars)
SELECT car_id, CAST(r / 3 AS BIGINT) AS fire_no, msg_id, CAST(s AS BIGINT) AS count_sum FROM r WHERE r % 3 = 0
"""

CAR_COUNT_WINDOW_SLIDING_SQL = _COUNT_WINDOW.format(cars=CARS_CTE, back=5)

CAR_COUNT_WINDOW_TUMBLING_SQL = _COUNT_WINDOW.format(cars=CARS_CTE, back=2)

# Comma tokens: lower-case, split on commas, trailing empty pieces removed.
WORD_COUNT_BATCH_SQL = """
WITH t AS (
  SELECT CASE WHEN value = '' THEN ['']
              WHEN regexp_replace(lower(value), ',+$', '') = '' THEN []::VARCHAR[]
              ELSE string_split(regexp_replace(lower(value), ',+$', ''), ',') END AS toks
  FROM text_feed)
SELECT word, count(*) AS n FROM (SELECT unnest(toks) AS word FROM t) GROUP BY word
"""

# Word tokens with their 1-based position among the non-empty pieces of a non-empty line.
_WORDS_CTE = """
words AS (
  SELECT line_id, recv_ts, CAST(generate_subscripts(toks, 1) AS INTEGER) AS pos, unnest(toks) AS word
  FROM (SELECT line_id, recv_ts,
               list_filter(regexp_split_to_array(lower(value), '[^A-Za-z0-9_]+'), lambda x: x <> '') AS toks
        FROM text_feed WHERE value <> '')
)"""

WORD_COUNT_RUNNING_SQL = f"""
WITH {_WORDS_CTE}
SELECT line_id, pos, word,
       count(*) OVER (PARTITION BY word ORDER BY recv_ts, line_id, pos ROWS UNBOUNDED PRECEDING) AS running_n
FROM words
"""

WORD_TOTALS_STREAM_SQL = f"WITH {_WORDS_CTE} SELECT word, count(*) AS n FROM words GROUP BY word"

LINES_CONTAINING_SQL = "SELECT line_id, recv_ts, value FROM text_feed WHERE contains(value, 'scala')"

CACHE_NODE_ENDPOINTS_SQL = """
WITH d AS (
  SELECT doc_id, json_extract_string(try_cast(body AS JSON), '$.shardInfo') AS info FROM node_docs),
p AS (SELECT doc_id, string_split(regexp_replace(info, ' +$', ''), ' ') AS pieces FROM d
      WHERE info IS NOT NULL AND regexp_replace(info, ' +$', '') <> ''),
ok AS (SELECT * FROM p WHERE list_bool_and(list_transform(pieces, lambda x:
         x <> '' AND len(string_split(regexp_replace(x, ':+$', ''), ':')) >= 2
         AND regexp_full_match(string_split(x, ':')[2], '-?[0-9]+')
         AND TRY_CAST(string_split(x, ':')[2] AS INTEGER) IS NOT NULL)))
SELECT DISTINCT doc_id, string_split(piece, ':')[1] AS host, CAST(string_split(piece, ':')[2] AS INTEGER) AS port
FROM (SELECT doc_id, unnest(pieces) AS piece FROM ok)
"""

FEED_VALUES_UNION_SQL = """
SELECT value FROM tick_feed UNION ALL SELECT value FROM car_feed UNION ALL SELECT value FROM text_feed
"""

STUDENT_RECORDS_SQL = "SELECT stuid, stuname, stuaddr, stusex FROM student_records"

# Hourly feed health. A tick or car value is valid by the same rules as the parsers.
FEED_QUALITY_PER_HOUR_SQL = """
WITH t AS (
  SELECT 'tick_feed' AS feed, date_trunc('hour', recv_ts) AS hour, msg_id, recv_ts, value,
         coalesce(regexp_full_match(value, '-?[0-9]+,[^,]*,[^,]*,[+-]?[0-9]+(\\.[0-9]+)?([eE][+-]?[0-9]+)?(,.*)?', 's')
                  AND TRY_CAST(split_part(value, ',', 1) AS BIGINT) IS NOT NULL, false) AS ok
  FROM tick_feed
  UNION ALL
  SELECT 'car_feed', date_trunc('hour', recv_ts), msg_id, recv_ts, value,
         coalesce(regexp_full_match(value, '-?[0-9]+,-?[0-9]+(,.*)?', 's')
                  AND TRY_CAST(split_part(value, ',', 1) AS INTEGER) IS NOT NULL
                  AND TRY_CAST(split_part(value, ',', 2) AS INTEGER) IS NOT NULL, false)
  FROM car_feed),
landed AS (SELECT feed, hour, count(*) AS landed_rows FROM t GROUP BY feed, hour),
msgs AS (SELECT feed, hour, count(*) AS messages, CAST(sum(CASE WHEN ok THEN 0 ELSE 1 END) AS BIGINT) AS malformed
         FROM (SELECT DISTINCT feed, hour, msg_id, recv_ts, value, ok FROM t) GROUP BY feed, hour)
SELECT l.feed, l.hour, l.landed_rows, m.messages, l.landed_rows - m.messages AS copies, m.malformed
FROM landed l JOIN msgs m ON l.feed = m.feed AND l.hour = m.hour
"""
