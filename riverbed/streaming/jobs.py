"""Resumable stream jobs. Each takes its input, checkpoint and output locations.

Micro-batches must arrive in arrival order (a file stream reads its files in order); the
jobs then give exactly the rows of their batch forms, however the input is cut into
micro-batches and however often the job is stopped and restarted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riverbed.operators.windows import is_late, window_bounds, window_end_ms, window_start_ms
from riverbed.plans.words import word_occurrences
from riverbed.sources.feeds import parse_ticks, typed_cars, typed_ticks
from riverbed.streaming.closing import WATERMARK_DELAY_MS, append_closed, closing_time, marked_ticks
from riverbed.streaming.keyed import count_so_far, keyed_scan, last_records_sum, rising_maximum
from riverbed.streaming.running import Locations, append_to_files, run_available, run_batches
from riverbed.streaming.sources import once_each, stream_table
from riverbed.streaming.state import VersionedTable, read_if_exists

WINDOW_MS = 3000


# ---------------------------------------------------------------- raw feed read


def read_feed_once(
    spark: SparkSession, source: str, loc: Locations, max_files: int | None = None
) -> DataFrame:
    """Stream the feed's messages once each into Parquet files; the checkpoint keeps the position."""
    stream = once_each(stream_table(spark, source, max_files_per_trigger=max_files))
    return append_to_files(stream, f"{loc.checkpoint}/query", loc.output)


# ---------------------------------------------------------------- merge on msg_id


def land_ticks(
    spark: SparkSession, source: str, target: str, checkpoint: str, max_files: int | None = None
) -> DataFrame:
    """Merge valid ticks into ``target`` on msg_id, inserting only absent messages.

    The target is partitioned by arrival hour; copies of a message share their arrival
    time, so the anti-join only reads the hours present in the micro-batch.
    """

    def merge(batch: DataFrame, batch_id: int) -> None:
        ticks = parse_ticks(batch).withColumn("recv_hour", F.date_format("recv_ts", "yyyy-MM-dd-HH")).checkpoint()
        existing = read_if_exists(batch.sparkSession, target)
        if existing is not None:
            # A micro-batch spans few arrival hours; only those partitions of the target are read.
            hours = ticks.select("recv_hour").distinct()
            present = existing.select("recv_hour", "msg_id").join(hours, "recv_hour", "left_semi")
            ticks = ticks.join(present, ["recv_hour", "msg_id"], "left_anti")
        ticks.write.mode("append").partitionBy("recv_hour").parquet(target)

    stream = stream_table(spark, source, max_files_per_trigger=max_files)
    run_batches(stream, merge, f"{checkpoint}/query")
    return spark.read.parquet(target).drop("recv_hour")


# ---------------------------------------------------------------- running word count


def running_word_count_stream(
    spark: SparkSession, source: str, loc: Locations, max_files: int | None = None
) -> DataFrame:
    """Every word occurrence with the word's count so far, across micro-batches and restarts."""
    words = word_occurrences(stream_table(spark, source, max_files_per_trigger=max_files))
    taken = {"at": "bigint", "line_id": "bigint", "pos": "int"}
    given = {"line_id": "bigint", "pos": "int", "running_n": "bigint"}
    counted = keyed_scan(words.withColumn("at", F.unix_micros("recv_ts")), "word", taken, list(taken), given, count_so_far)
    return append_to_files(counted.select("line_id", "pos", "word", "running_n"), f"{loc.checkpoint}/query", loc.output)


# ---------------------------------------------------------------- word totals table


def word_totals_stream(spark: SparkSession, source: str, loc: Locations, max_files: int | None = None) -> DataFrame:
    """Streaming aggregation of word totals, upserting the changed totals into a table each batch."""
    table = VersionedTable(spark, loc.output)

    def upsert(changed: DataFrame, batch_id: int) -> None:
        prior = table.before(batch_id)
        merged = changed if prior is None else prior.join(changed, "word", "left_anti").unionByName(changed)
        table.write(merged, batch_id)

    stream = stream_table(spark, source, max_files_per_trigger=max_files)
    counts = word_occurrences(stream).groupBy("word").agg(F.count(F.lit(1)).alias("n"))
    writer = (
        counts.writeStream.outputMode("update")
        .foreachBatch(upsert)
        .option("checkpointLocation", f"{loc.checkpoint}/query")
    )
    run_available(writer)
    return table.latest()


# ---------------------------------------------------------------- count windows


def count_window_stream(
    spark: SparkSession,
    source: str,
    loc: Locations,
    size: int = 6,
    slide: int = 3,
    max_files: int | None = None,
) -> DataFrame:
    """Per car, on every ``slide``-th record, the sum of its last ``size`` counts."""
    cars = typed_cars(once_each(stream_table(spark, source, max_files_per_trigger=max_files)))
    taken = {"at": "bigint", "msg_id": "bigint", "count": "int"}
    given = {"fire_no": "bigint", "msg_id": "bigint", "count_sum": "bigint"}
    fold = last_records_sum(size, slide)
    fired = keyed_scan(cars.withColumn("at", F.unix_micros("recv_ts")), "car_id", taken, ["at", "msg_id"], given, fold)
    return append_to_files(fired, f"{loc.checkpoint}/query", loc.output)


# ---------------------------------------------------------------- watermarked windows


def dearest_tick_stream(
    spark: SparkSession,
    source: str,
    loc: Locations,
    close_at_end: bool = False,
    max_files: int | None = None,
    timing: str = "late_drop",
) -> DataFrame:
    """Dearest tick per product and 3 s window, each window appended once when it closes.

    ``timing="late_drop"``: windows of the event time; late ticks are dropped.
    ``timing="clamp"``: each tick is timed by the largest event time so far (never below 0), so none
    is late. ``close_at_end`` says that the input has ended and closes the remaining windows.
    """
    ticks = marked_ticks(spark, source, loc, max_files)
    if timing == "clamp":
        ticks = ticks.withColumn("at", F.greatest("max_earlier_ms", "event_ms", F.lit(0).cast("bigint")))
    else:
        ticks = ticks.withColumn("at", F.col("event_ms")).filter(~is_late(window_end_ms("event_ms", WINDOW_MS), F.col("watermark_ms")))
    rows = ticks.withColumn("start_ms", window_start_ms("at", WINDOW_MS)).withColumn("closes", closing_time(window_end_ms("at", WINDOW_MS)))
    kept = ["at", "msg_id", "event_ms", "seller", "price"]

    def dearest(timed: DataFrame) -> DataFrame:
        best = F.min_by(F.struct(*kept), F.struct(-F.col("price"), F.col("recv_ts"), F.col("msg_id"))).alias("best")
        best_rows = timed.groupBy("closes", "start_ms", "product").agg(best).select("product", "best.*")
        return best_rows.select(*window_bounds("at", WINDOW_MS), "product", *kept[1:])

    return append_closed(loc, rows, WINDOW_MS + WATERMARK_DELAY_MS, dearest, close_at_end)


# ---------------------------------------------------------------- key-value hash


def latest_prices_stream(
    spark: SparkSession,
    source: str,
    hash_name: str,
    connection: dict,
    checkpoint: str,
    max_files: int | None = None,
) -> None:
    """Upsert each product's latest price into a key-value hash, one upsert per micro-batch.

    Entries carry their arrival position as version, so a replayed or reordered batch
    never overwrites a newer price.
    """
    from riverbed.plans.ticks import latest_prices
    from riverbed.sinks.kv import open_store

    def upsert(batch: DataFrame, batch_id: int) -> None:
        open_store(batch.sparkSession, connection).upsert(hash_name, latest_prices(parse_ticks(batch)))

    stream = stream_table(spark, source, max_files_per_trigger=max_files)
    run_available(stream.writeStream.foreachBatch(upsert).option("checkpointLocation", f"{checkpoint}/query"))


# ---------------------------------------------------------------- native watermark windows

# Streaming SQL over a watermarked view: one row per product and window, written once.
STREAM_WINDOW_MAX_SQL = """
SELECT product, window.start AS window_start, window.end AS window_end, max(price) AS price
FROM {view}
GROUP BY window(event_ts, '{size}'), product
"""


def windowed_max_native(
    spark: SparkSession,
    source: str,
    loc: Locations,
    size: str = "5 seconds",
    delay: str = "2 seconds",
    max_files: int | None = None,
) -> DataFrame:
    """Largest price per product and event-time window with Spark's own watermark.

    The stream is registered as a view and queried in SQL; ``withWatermark`` plus the
    windowed aggregate in append mode: each window is written
    once, after the watermark passes its end, and Spark keeps window state and the read
    position in the checkpoint. Spark moves the watermark between micro-batches, so a
    late tick is dropped only when it arrives in a later micro-batch than the ticks that
    made it late; the per-tick rule of the batch jobs is exact for any batching. Copies of
    a message cannot change a maximum, so no de-duplication state is kept.
    """
    messages = stream_table(spark, source, max_files_per_trigger=max_files)
    typed_ticks(messages).withWatermark("event_ts", delay).createOrReplaceTempView("ticks_stream")
    out = spark.sql(STREAM_WINDOW_MAX_SQL.format(view="ticks_stream", size=size))
    writer = (
        out.writeStream.format("parquet")
        .outputMode("append")
        .option("checkpointLocation", f"{loc.checkpoint}/query")
        .option("path", loc.output)
    )
    run_available(writer)
    return spark.read.parquet(loc.output)


# ---------------------------------------------------------------- changelog


def rising_max_changelog_stream(
    spark: SparkSession,
    source: str,
    loc: Locations,
    max_files: int | None = None,
) -> DataFrame:
    """Running top price per product as a stream of withdrawals (change 1) and additions (change 2)."""
    ticks = typed_ticks(once_each(stream_table(spark, source, max_files_per_trigger=max_files)))
    taken = {"at": "bigint", "msg_id": "bigint", "price": "double"}
    given = {"msg_id": "bigint", "change": "int", "is_add": "boolean", "price": "double"}
    changes = keyed_scan(ticks.withColumn("at", F.unix_micros("recv_ts")), "product", taken, ["at", "msg_id"], given, rising_maximum)
    return append_to_files(changes.select("msg_id", "change", "is_add", "product", "price"), f"{loc.checkpoint}/query", loc.output)


# ---------------------------------------------------------------- SQL windows, exact lateness


def sql_window_max_stream(
    spark: SparkSession,
    source: str,
    loc: Locations,
    size_s: int = 5,
    slide_s: int | None = None,
    close_at_end: bool = False,
    max_files: int | None = None,
) -> DataFrame:
    """Largest on-time price per product and window, the stream of ticks queried in SQL.

    The marked ticks are a view. One query deals them to their windows (tumbling, or hopping when
    ``slide_s`` is given) without the late ones, another aggregates each window.
    """
    from riverbed.plans.ticks import WINDOWED_TICKS_SQL, with_window_bounds

    marked_ticks(spark, source, loc, max_files).createOrReplaceTempView("marked_ticks")
    sql = WINDOWED_TICKS_SQL.format(view="marked_ticks", size_ms=size_s * 1000, slide_ms=(slide_s or size_s) * 1000)
    rows = spark.sql(sql).withColumn("closes", closing_time(F.try_add("start_ms", F.lit(size_s * 1000))))

    def largest(timed: DataFrame) -> DataFrame:
        timed.createOrReplaceTempView("windowed_ticks")
        found = spark.sql("SELECT product, start_ms, max(price) AS price FROM windowed_ticks GROUP BY closes, start_ms, product")
        return with_window_bounds(found, size_s)

    return append_closed(loc, rows, size_s * 1000 + WATERMARK_DELAY_MS, largest, close_at_end)
