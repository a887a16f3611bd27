"""Resumable stream jobs that write each closed window, session or leaderboard once.

Input arrives in arrival order, as for :mod:`riverbed.streaming.jobs`. ``close_at_end`` says that the
input has ended and closes what is still open.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riverbed.operators.windows import is_late, window_bounds, window_end_ms, window_start_ms
from riverbed.session import ship_code
from riverbed.sources.feeds import event_timestamp, tick_is_valid, typed_cars
from riverbed.streaming.closing import WATERMARK_DELAY_MS, append_closed, closing_time, marked_ticks
from riverbed.streaming.jobs import WINDOW_MS
from riverbed.streaming.keyed import keyed_scan, rising_runs
from riverbed.streaming.running import Locations, append_to_files, run_available
from riverbed.streaming.sources import once_each, stream_lines, stream_table
from riverbed.streaming.state import VersionedTable

HOUR_MS = 3_600_000


# ---------------------------------------------------------------- car totals per window


def car_traffic_stream(
    spark: SparkSession, source: str, loc: Locations, close_at_end: bool = False, max_files: int | None = None
) -> DataFrame:
    """Each car's records and count sum per 3 s window, and per 6 s window every 3 s, of arrival time.

    Windows of both sizes share one aggregation: each record goes to one short and two long ones.
    """
    cars = typed_cars(once_each(stream_table(spark, source, max_files_per_trigger=max_files)))
    start = window_start_ms(F.unix_millis("recv_ts"), 3000)
    windows = [F.struct(F.lit(size).alias("size_s"), (start - F.lit(back)).alias("start_ms")) for size, back in ((3, 0), (6, 0), (6, 3000))]
    rows = cars.select("car_id", "count", F.explode(F.array(*windows)).alias("w")).select("car_id", "count", "w.*")
    rows = rows.withColumn("closes", closing_time(F.col("start_ms") + F.col("size_s") * 1000))

    def totals(timed: DataFrame) -> DataFrame:
        sums = timed.groupBy("closes", "size_s", "car_id", "start_ms").agg(F.count("count").alias("n"), F.sum("count").alias("count_sum"))
        bounds = [F.timestamp_millis("start_ms").alias("window_start"), F.timestamp_millis(F.col("start_ms") + F.col("size_s") * 1000).alias("window_end")]
        return sums.select("size_s", "car_id", *bounds, "n", "count_sum")

    found = append_closed(loc, rows, 6000, totals, False)
    # More than one micro-batch may have been read, so the end is declared only after all of them.
    return append_closed(loc, rows, 6000, totals, True) if close_at_end else found


# ---------------------------------------------------------------- price candles


def price_candle(key: tuple, ticks: dict[str, np.ndarray]) -> tuple:
    """Tick count, opening, highest, lowest and closing price of one window's ticks in event order."""
    price = ticks["price"]
    return len(price), price[0], price.max(), price.min(), price[-1]


def price_candles_stream(
    spark: SparkSession, source: str, loc: Locations, close_at_end: bool = False, max_files: int | None = None
) -> DataFrame:
    """Candles per product and 3 s event-time window, by :func:`price_candle` on each closed window."""
    ship_code(spark)
    ticks = marked_ticks(spark, source, loc, max_files)
    end = window_end_ms("event_ms", WINDOW_MS)
    rows = ticks.filter(~is_late(end, F.col("watermark_ms"))).withColumn("start_ms", window_start_ms("event_ms", WINDOW_MS)).withColumn("closes", closing_time(end))
    order = ["event_ms", "recv_ts", "msg_id"]

    def apply(batches):
        schema = pa.schema([("product", pa.string()), ("any_ms", pa.int64()), ("n", pa.int64()), *((name, pa.float64()) for name in ("open", "high", "low", "close"))])
        for windows in batches:
            sizes = pc.list_value_length(windows.column("ticks")).to_numpy()
            held = windows.column("ticks").flatten()
            ticks = pd.DataFrame({field.name: values.to_numpy(zero_copy_only=False) for field, values in zip(held.type, held.flatten())})
            ticks["window"] = np.repeat(np.arange(len(sizes)), sizes)
            ticks = ticks.sort_values(["window", *order], ignore_index=True)
            fields = {name: ticks[name].to_numpy() for name in [*order, "price"]}
            ends = np.cumsum(sizes)
            keys = zip(windows.column("start_ms").to_pylist(), windows.column("product").to_pylist())
            found = [price_candle(key, {name: values[stop - size : stop] for name, values in fields.items()}) for key, size, stop in zip(keys, sizes, ends)]
            candles = [pa.array(values, kind) for values, kind in zip(zip(*found), schema.types[2:])] if found else [pa.array([], kind) for kind in schema.types[2:]]
            yield pa.RecordBatch.from_arrays([windows.column("product").cast(pa.string()), pa.array(fields["event_ms"][ends - 1]), *candles], schema=schema)

    def candles(timed: DataFrame) -> DataFrame:
        held = F.collect_list(F.struct("event_ms", F.unix_micros("recv_ts").alias("recv_ts"), "msg_id", "price")).alias("ticks")
        windows = timed.groupBy("closes", "start_ms", "product").agg(held).select("product", "start_ms", "ticks")
        applied = windows.mapInArrow(apply, "product string, any_ms long, n long, open double, high double, low double, close double")
        return applied.select("product", *window_bounds("any_ms", WINDOW_MS), "n", "open", "high", "low", "close")

    return append_closed(loc, rows, WINDOW_MS + WATERMARK_DELAY_MS, candles, close_at_end)


# ---------------------------------------------------------------- sessions


def seller_sessions_stream(
    spark: SparkSession,
    source: str,
    loc: Locations,
    gap_ms: int = 30_000,
    close_at_end: bool = False,
    max_files: int | None = None,
) -> DataFrame:
    """Bursts of each seller's on-time ticks, each written when no on-time tick can extend it.

    State holds one row per open session, never its ticks.
    """
    ticks = marked_ticks(spark, source, loc, max_files)
    on_time = ticks.filter(~is_late(F.try_add("event_ms", F.lit(gap_ms)), F.col("watermark_ms")))

    def sessions(timed: DataFrame) -> DataFrame:
        # A tick that comes a full gap after the last one starts a new session.
        windows = F.session_window("closes", f"{gap_ms * 1000 - 1} microseconds")
        bounds = [F.min("event_ms").alias("first_ms"), F.max("event_ms").alias("last_ms")]
        totals = timed.groupBy(windows, "seller").agg(*bounds, F.count("event_ms").alias("n_ticks"), F.sum("price").alias("total_price"))
        end = event_timestamp(F.try_add("last_ms", F.lit(gap_ms))).alias("session_end")
        return totals.select("seller", event_timestamp(F.col("first_ms")).alias("session_start"), end, "n_ticks", "total_price")

    # Until the watermark is two gaps behind, a tick that is just on time could still extend the session.
    return append_closed(loc, on_time.withColumn("closes", closing_time(F.col("event_ms"))), gap_ms + WATERMARK_DELAY_MS, sessions, close_at_end)


# ---------------------------------------------------------------- price rallies


def price_rallies_stream(
    spark: SparkSession,
    source: str,
    loc: Locations,
    min_rises: int = 3,
    close_at_end: bool = False,
    max_files: int | None = None,
) -> DataFrame:
    """Runs of a product's on-time ticks whose prices never fall and rise ``min_rises`` times or more.

    A run is written once, when a later tick of the product shows that it is over. ``close_at_end``
    ends the runs of all products seen so far.
    """
    first, last = -(2**63), 2**63 - 1
    ticks = marked_ticks(spark, source, loc, max_files).filter(F.coalesce(F.col("event_ms") > F.col("watermark_ms"), F.lit(True)))
    watermark = F.coalesce("watermark_ms", F.lit(first)).alias("watermark_ms")
    on_time = ticks.select("product", "event_ms", F.unix_micros("recv_ts").alias("recv_us"), "msg_id", "price", watermark, F.lit(False).alias("ended"))

    folder = f"{loc.checkpoint}/ended"
    spark.createDataFrame([], "product string").write.mode("ignore").parquet(f"{folder}/before")
    if close_at_end:
        spark.read.parquet(f"{loc.checkpoint}/marked/*").select("product").distinct().write.mode("ignore").parquet(f"{folder}/after")
    zero = F.lit(0).cast("bigint")
    ends = spark.readStream.schema("product string").parquet(f"{folder}/*/*.parquet")
    ends = ends.select("product", zero.alias("event_ms"), zero.alias("recv_us"), zero.alias("msg_id"), F.lit(0.0).alias("price"), F.lit(last).alias("watermark_ms"), F.lit(True).alias("ended"))

    taken = {"event_ms": "bigint", "recv_us": "bigint", "msg_id": "bigint", "price": "double", "watermark_ms": "bigint", "ended": "boolean"}
    given = {"start_msg_id": "bigint", "start_ms": "bigint", "end_ms": "bigint", "n_rises": "bigint", "start_price": "double", "top_price": "double"}
    runs = keyed_scan(on_time.unionByName(ends), "product", taken, ["event_ms", "recv_us", "msg_id"], given, rising_runs(min_rises))
    return append_to_files(runs, f"{loc.checkpoint}/closed", loc.output)


# ---------------------------------------------------------------- leaderboard


def best_sellers_stream(
    spark: SparkSession, folder: str, loc: Locations, k: int = 10, max_files: int | None = None
) -> DataFrame:
    """The ``k`` products sold most often in each hour, from a stream of plain sale lines.

    Equal lines are one sale delivered again. Spark keeps the totals per hour and product; the
    leaderboard is written anew after each micro-batch.
    """
    board = VersionedTable(spark, loc.output)
    lines = stream_lines(spark, folder, max_files).filter(tick_is_valid(F.col("value"))).dropDuplicates(["value"])
    parts = F.split("value", ",", -1)
    sales = lines.select(window_start_ms(parts[0].try_cast("bigint"), HOUR_MS).alias("hour_ms"), parts[2].alias("product"), parts[3].try_cast("double").alias("price"))
    totals = sales.groupBy("hour_ms", "product").agg(F.count("product").alias("n_sales"), F.sum("price").alias("turnover"))

    def rank(found: DataFrame, batch_id: int) -> None:
        best_first = Window.partitionBy("hour_ms").orderBy(F.desc("n_sales"), "product")
        ranked = found.withColumn("place", F.row_number().over(best_first)).filter(F.col("place") <= k)
        board.write(ranked.select(event_timestamp(F.col("hour_ms")).alias("hour_start"), "place", "product", "n_sales", "turnover"), batch_id)

    writer = totals.writeStream.outputMode("complete").foreachBatch(rank)
    run_available(writer.option("checkpointLocation", f"{loc.checkpoint}/query"))
    if board.latest_version() is None:
        rank(spark.createDataFrame([], totals.schema), 0)
    return board.latest()
