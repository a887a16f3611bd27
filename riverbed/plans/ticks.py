"""Sale tick jobs: parsing, event time, watermarks, windows, SQL views and changelogs.

Every job starts from :func:`riverbed.sources.feeds.parse_ticks` (valid ticks, one per
message). Order-dependent steps (watermarks, clamped time, running maxima per product)
use the blocked running scan of :mod:`riverbed.operators.ordered`, with block bounds taken
from the raw feed's arrival times (one cheap column scan).

Lateness follows one rule everywhere: a tick is late for a window when the window's last
millisecond is at or behind the tick's watermark (largest earlier event time minus the
delay). A real Structured Streaming query advances its watermark once per micro-batch, so
these batch jobs are the exact form, and the streaming jobs in :mod:`riverbed.streaming`
that carry the largest event time in their own state give the same rows.
"""

from __future__ import annotations

from collections.abc import Callable

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riverbed import tables
from riverbed.functions.render import double_text
from riverbed.operators.best import best_row
from riverbed.operators.changelog import rising_max_changelog
from riverbed.operators.grouping import apply_in_order
from riverbed.operators.layout import hash_partition, rebalance
from riverbed.operators.sessions import session_totals
from riverbed.operators.windows import (
    is_late, minus_delay, window_bounds, window_end_ms, window_start_ms, with_clamped_ms, with_max_earlier, with_watermark_ms,
)
from riverbed.session import fresh_dir
from riverbed.sinks.kv import latest_entries, open_store
from riverbed.sources.feeds import ARRIVAL_ORDER, event_timestamp, parse_ticks, parse_ticks_strict, tick_is_valid

WINDOW_MS = 3000
WATERMARK_DELAY_MS = 2000
MAX_INT64 = 9_223_372_036_854_775_807


def _feed(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.load(spark, data_dir, "tick_feed")


def _ticks(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    feed = _feed(spark, data_dir)
    return parse_ticks(feed), feed.select("recv_ts")


def _on_time(ticks: DataFrame, bounds: DataFrame | None, size_ms: int, delay_ms: int) -> DataFrame:
    """Ticks not late for their tumbling window, with ``_ws`` (window start in ms)."""
    marked = with_watermark_ms(ticks, delay_ms, bounds_from=bounds)
    marked = marked.withColumn("_ws", window_start_ms("event_ms", size_ms))
    return marked.filter(~is_late(window_end_ms("event_ms", size_ms), F.col("watermark_ms")))


# ---------------------------------------------------------------- parsing


def tick_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid ticks, one per message."""
    return parse_ticks(_feed(spark, data_dir))


def tick_parse_strict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid ticks, or ``MalformedInputError`` naming a malformed message."""
    return parse_ticks_strict(_feed(spark, data_dir))


# ---------------------------------------------------------------- event time and lateness


def tick_event_time_clamp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each tick stamped with the largest event time seen so far (never below 0)."""
    ticks, bounds = _ticks(spark, data_dir)
    return with_clamped_ms(ticks, bounds_from=bounds).select("msg_id", "event_ms", "clamped_ms")


def tick_late_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Late or on time for 3 s windows under a watermark 2 s behind the largest earlier time."""
    ticks, bounds = _ticks(spark, data_dir)
    marked = with_watermark_ms(ticks, WATERMARK_DELAY_MS, bounds_from=bounds)
    end = window_end_ms("event_ms", WINDOW_MS)
    return marked.select(
        "msg_id",
        "event_ms",
        end.alias("window_end_ms"),
        "watermark_ms",
        is_late(end, F.col("watermark_ms")).alias("late"),
    )


def tick_lateness_per_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per arrival hour: ticks, ticks late for 3 s windows under the 2 s watermark, and the
    largest disorder (how far a tick's event time lies behind the largest earlier one)."""
    ticks, bounds = _ticks(spark, data_dir)
    marked = with_max_earlier(ticks, "_me", bounds_from=bounds)
    end = window_end_ms("event_ms", WINDOW_MS)
    late = is_late(end, minus_delay(F.col("_me"), WATERMARK_DELAY_MS))
    behind = F.when(F.col("_me") > F.col("event_ms"), F.coalesce(F.try_subtract("_me", "event_ms"), F.lit(MAX_INT64)))
    return marked.groupBy(F.date_trunc("hour", "recv_ts").alias("hour")).agg(
        F.count(F.lit(1)).alias("ticks"),
        F.sum(late.cast("bigint")).alias("late_ticks"),
        F.coalesce(F.max(behind), F.lit(0)).cast("bigint").alias("max_behind_ms"),
    )


def late_price_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Product windows whose live top price was missing or too low because ticks came late."""
    ticks, bounds = _ticks(spark, data_dir)
    marked = with_watermark_ms(ticks, WATERMARK_DELAY_MS, bounds_from=bounds)
    marked = marked.withColumn("_ws", window_start_ms("event_ms", WINDOW_MS))
    late = is_late(window_end_ms("event_ms", WINDOW_MS), F.col("watermark_ms"))
    tops = marked.groupBy("product", "_ws").agg(
        F.any_value("event_ms").alias("_any"),
        F.max(F.when(~late, F.col("price"))).alias("live_price"),
        F.max("price").alias("full_price"),
        F.count_if(late).alias("n_late"),
    )
    wrong = tops.filter(F.col("live_price").isNull() | (F.col("live_price") < F.col("full_price")))
    return wrong.select(
        "product",
        *window_bounds("_any", WINDOW_MS),
        *["live_price", "full_price", "n_late"],
    )


# ---------------------------------------------------------------- windows


def tick_window_max_processing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top price per product per 3 s arrival-time window; other fields from its first tick."""
    ticks = tick_parse(spark, data_dir)
    first = F.min_by(F.struct("event_ms", "seller"), F.struct(*ARRIVAL_ORDER))
    grouped = ticks.groupBy(F.window("recv_ts", f"{WINDOW_MS // 1000} seconds").alias("w"), "product").agg(
        F.max("price").alias("price"), first.alias("_first")
    )
    return grouped.select(
        F.col("w.start").alias("window_start"),
        F.col("w.end").alias("window_end"),
        "product",
        F.col("_first.event_ms").alias("event_ms"),
        F.col("_first.seller").alias("seller"),
        "price",
    )


def top_price_first_fields(ticks: DataFrame, bounds: DataFrame | None = None, delay_ms: int = 0) -> DataFrame:
    """Top on-time price per product and 3 s window; event_ms and seller of its first on-time tick."""
    on_time = _on_time(ticks, bounds, WINDOW_MS, delay_ms)
    first = F.min_by(F.struct("event_ms", "seller"), F.struct(*ARRIVAL_ORDER))
    grouped = on_time.groupBy("_ws", "product").agg(F.max("price").alias("price"), first.alias("_first"))
    return grouped.select(
        *window_bounds("_first.event_ms", WINDOW_MS),
        "product",
        F.col("_first.event_ms").alias("event_ms"),
        F.col("_first.seller").alias("seller"),
        "price",
    )


def tick_window_max_event_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top price per product per 3 s event-time window, zero-delay watermark, late ticks dropped."""
    ticks, bounds = _ticks(spark, data_dir)
    return top_price_first_fields(ticks, bounds, 0)


def _dearest(ticks: DataFrame, time_col: str) -> DataFrame:
    """The dearest tick per product and window of ``time_col``."""
    best = best_row(
        ticks.withColumn("_ws", window_start_ms(time_col, WINDOW_MS)).withColumn("_time", F.col(time_col)),
        ["_ws", "product"],
        ["msg_id", "event_ms", "seller", "price", "_time"],
        [-F.col("price"), F.col("recv_ts"), F.col("msg_id")],
    )
    return best.select(*window_bounds("_time", WINDOW_MS), "product", "msg_id", "event_ms", "seller", "price")


def dearest_tick_per_window(ticks: DataFrame, bounds: DataFrame | None = None) -> DataFrame:
    """Dearest on-time tick per product and 3 s window (2 s watermark), earliest arrival on ties."""
    return _dearest(_on_time(ticks, bounds, WINDOW_MS, WATERMARK_DELAY_MS), "event_ms")


def tick_window_max_by_late_drop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dearest tick per product per 3 s event-time window; late ticks dropped."""
    ticks, bounds = _ticks(spark, data_dir)
    return dearest_tick_per_window(ticks, bounds)


def dearest_tick_clamped(ticks: DataFrame, bounds: DataFrame | None = None) -> DataFrame:
    """Dearest tick per product and 3 s window of the clamped event time; nothing is late."""
    return _dearest(with_clamped_ms(ticks, bounds_from=bounds), "clamped_ms")


def tick_window_max_by_clamp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dearest tick per product per 3 s window of the clamped event time; nothing is late."""
    ticks, bounds = _ticks(spark, data_dir)
    return dearest_tick_clamped(ticks, bounds)


def identity_window_function(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
    """The default window function: hands back the window's ticks unchanged."""
    return rows


def window_apply(
    ticks: DataFrame,
    bounds: DataFrame | None,
    fn: Callable[[tuple, pd.DataFrame], pd.DataFrame] = identity_window_function,
) -> DataFrame:
    """Call ``fn`` once per product and 3 s window with its on-time ticks in arrival order.

    The rows ``fn`` returns are summarised per window as ``n`` and the list of msg_ids.
    One call holds one window of one product in memory.
    """
    on_time = _on_time(ticks, bounds, WINDOW_MS, WATERMARK_DELAY_MS).select(
        "_ws", "product", "msg_id", "recv_ts", "event_ms", "seller", "price"
    )
    schema = "any_ms bigint, product string, n bigint, msg_ids array<bigint>"

    def summarise(key: tuple, rows: pd.DataFrame) -> list[tuple]:
        out = fn(key, rows)
        return [(int(rows["event_ms"].iloc[0]), key[1], len(out), out["msg_id"].to_numpy().tolist())]

    applied = apply_in_order(on_time, ["_ws", "product"], ARRIVAL_ORDER, summarise, schema)
    return applied.select(*window_bounds("any_ms", WINDOW_MS), "product", "n", "msg_ids")


def tick_window_apply(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every product's on-time ticks of each 3 s window, in arrival order, through a user function."""
    ticks, bounds = _ticks(spark, data_dir)
    return window_apply(ticks, bounds)


# ---------------------------------------------------------------- streaming SQL forms

# Ticks in each of their windows, without the late ones. Windows are worked out on whole milliseconds,
# as a timestamp cannot hold every event time; a start or end beyond 64 bits is null.
WINDOWED_TICKS_SQL = """
SELECT product, price, start_ms
FROM (
    SELECT *, explode(transform(sequence(0, {size_ms} div {slide_ms} - 1),
        k -> try_subtract(event_ms, pmod(event_ms, {slide_ms}) + bigint(k) * {slide_ms}))) AS start_ms
    FROM {view}
)
WHERE watermark_ms IS NULL OR coalesce(try_add(start_ms, {size_ms} - 1) > watermark_ms, start_ms > 0)
"""


def on_time_window_sql(view: str, size_s: int, slide_s: int | None = None) -> str:
    """SQL for the largest on-time price per product and window of ``size_s``, every ``slide_s`` seconds."""
    windowed = WINDOWED_TICKS_SQL.format(view=view, size_ms=size_s * 1000, slide_ms=(slide_s or size_s) * 1000)
    return f"SELECT product, start_ms, max(price) AS price FROM ({windowed}) GROUP BY start_ms, product"


def with_window_bounds(rows: DataFrame, size_s: int) -> DataFrame:
    """Turn ``start_ms`` into timestamps; a bound that no timestamp can hold is null."""
    end = event_timestamp(F.try_add("start_ms", F.lit(size_s * 1000)))
    return rows.select("product", event_timestamp(F.col("start_ms")).alias("window_start"), end.alias("window_end"), "price")


SESSION_SQL = """
SELECT seller, session_window.start AS session_start, session_window.end AS session_end,
       count(*) AS n_ticks, sum(price) AS total_price
FROM {view}
GROUP BY seller, session_window(event_ts, '{gap}')
"""


def _watermarked_view(spark: SparkSession, data_dir: str, name: str) -> str:
    ticks, bounds = _ticks(spark, data_dir)
    with_watermark_ms(ticks, WATERMARK_DELAY_MS, bounds_from=bounds).createOrReplaceTempView(name)
    return name


def tick_sql_window_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """SQL: largest on-time price per product per 5 s window, with the window bounds."""
    view = _watermarked_view(spark, data_dir, "ticks_watermarked")
    return with_window_bounds(spark.sql(on_time_window_sql(view, 5)), 5)


def tick_sql_tumble_max(spark: SparkSession, data_dir: str) -> DataFrame:
    """SQL: largest on-time price per product per 5 s window, only the price, as added rows."""
    return tick_sql_window_bounds(spark, data_dir).select(F.lit(True).alias("is_add"), "price")


def tick_sql_hop_max(spark: SparkSession, data_dir: str, size_s: int = 10, slide_s: int = 5) -> DataFrame:
    """SQL: largest on-time price per product over overlapping windows."""
    view = _watermarked_view(spark, data_dir, "ticks_watermarked")
    return with_window_bounds(spark.sql(on_time_window_sql(view, size_s, slide_s)), size_s)


def seller_sessions_sql(spark: SparkSession, data_dir: str, gap_s: int = 30) -> DataFrame:
    """The same sessions through SQL ``session_window`` (the form that also runs on a stream)."""
    tick_parse(spark, data_dir).createOrReplaceTempView("ticks_valid")
    return spark.sql(SESSION_SQL.format(view="ticks_valid", gap=f"{gap_s} seconds"))


def seller_sessions(spark: SparkSession, data_dir: str, gap_s: int = 30) -> DataFrame:
    """Bursts of each seller's ticks (gap ``gap_s``) with their count and total price.

    Blocked sessionizing (see :mod:`riverbed.operators.sessions`) keeps a hot seller out
    of a single task; the result equals :func:`seller_sessions_sql`.
    """
    feed = _feed(spark, data_dir)
    # Block bounds need only the event times of valid messages, not the de-duplicated ticks.
    times = feed.filter(tick_is_valid(F.col("value"))).select(
        F.split("value", ",").getItem(0).try_cast("bigint").alias("event_ms")
    )
    totals = session_totals(parse_ticks(feed), "seller", "event_ms", gap_s * 1000, "msg_id", "price", bounds_from=times)
    return totals.select(
        "seller", "session_start", "session_end", F.col("n").alias("n_ticks"), F.col("total").alias("total_price")
    )


# ---------------------------------------------------------------- changelog and key-value hash


def tick_changelog_max(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running top price per product as withdrawals (change 1) and additions (change 2)."""
    ticks, bounds = _ticks(spark, data_dir)
    return rising_max_changelog(ticks, "product", "price", ARRIVAL_ORDER, "msg_id", bounds_from=bounds)


def latest_prices(ticks: DataFrame) -> DataFrame:
    """Per product the price text of its last tick in arrival order, as hash entries."""
    return latest_entries(ticks, "product", double_text("price"), [F.unix_micros("recv_ts"), F.col("msg_id")])


def write_latest_prices(spark: SparkSession, feed_path: str, hash_name: str, connection: dict) -> None:
    """Upsert each product's latest price into hash ``hash_name`` of the store in ``connection``."""
    ticks = parse_ticks(spark.read.parquet(feed_path))
    open_store(spark, connection).upsert(hash_name, latest_prices(ticks))


def latest_price_per_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the latest prices into a file-backed hash on shared storage and return its entries."""
    root = fresh_dir(spark, "price_hashes")
    connection = {"kind": "file", "root": root}
    write_latest_prices(spark, tables.table_path(data_dir, "tick_feed"), "latest_price", connection)
    stored = open_store(spark, connection).read("latest_price")
    return stored.select(F.col("field").alias("product"), F.col("value").alias("price"))


# ---------------------------------------------------------------- layout


def hash_partition_by_product(spark: SparkSession, data_dir: str, n: int = 8) -> DataFrame:
    """Ticks in ``n`` partitions, equal products together."""
    return hash_partition(tick_parse(spark, data_dir).select("msg_id", "product", "price"), n, ["product"])


def tick_rebalance_tagged(spark: SparkSession, data_dir: str, n: int = 8) -> DataFrame:
    """Ticks spread round-robin over ``n`` partitions, tagged with the partition index."""
    return rebalance(tick_parse(spark, data_dir).select("msg_id", "product", "price"), n)

