"""Stream jobs over the feed tables, each run to the end of the available input.

Every job gets a fresh checkpoint and output folder under the shared scratch root and
returns what its sink holds afterwards. The resumable entry points in
:mod:`riverbed.streaming.jobs` take those locations explicitly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riverbed import tables
from riverbed.session import fresh_dir, ship_code
from riverbed.streaming import jobs, live


def _locations(spark: SparkSession, label: str) -> jobs.Locations:
    base = fresh_dir(spark, label)
    return jobs.Locations(checkpoint=f"{base}/checkpoint", output=f"{base}/output")


def tick_feed_read(spark: SparkSession, data_dir: str) -> DataFrame:
    """The feed's messages once each, read as a stream into Parquet files."""
    return jobs.read_feed_once(spark, tables.table_path(data_dir, "tick_feed"), _locations(spark, "tick_feed_read"))


def tick_dedup_land(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid ticks merged into a table on msg_id."""
    base = fresh_dir(spark, "tick_landing")
    return jobs.land_ticks(spark, tables.table_path(data_dir, "tick_feed"), f"{base}/table", f"{base}/checkpoint")


def word_count_running(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running word count, the text feed read as a stream."""
    ship_code(spark)
    loc = _locations(spark, "word_count_running")
    return jobs.running_word_count_stream(spark, tables.table_path(data_dir, "text_feed"), loc)


def word_count_resumable(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running word count with checkpointed state, one file per input file and micro-batch."""
    ship_code(spark)
    loc = _locations(spark, "word_count_resumable")
    return jobs.running_word_count_stream(spark, tables.table_path(data_dir, "text_feed"), loc, max_files=1)


def word_totals_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest total per word after the whole feed was streamed."""
    loc = _locations(spark, "word_totals")
    return jobs.word_totals_stream(spark, tables.table_path(data_dir, "text_feed"), loc)


def car_count_window_sliding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Six-of-three count windows, the car feed read as a stream."""
    loc = _locations(spark, "car_count_window")
    return jobs.count_window_stream(spark, tables.table_path(data_dir, "car_feed"), loc, 6, 3)


def car_count_window_resumable(spark: SparkSession, data_dir: str) -> DataFrame:
    """Six-of-three count windows with checkpointed per-car state."""
    loc = _locations(spark, "car_count_window_resumable")
    return jobs.count_window_stream(spark, tables.table_path(data_dir, "car_feed"), loc, 6, 3, max_files=1)


def tick_window_max_by_resumable(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dearest tick per product and window, each closed window appended once."""
    loc = _locations(spark, "dearest_tick")
    return jobs.dearest_tick_stream(spark, tables.table_path(data_dir, "tick_feed"), loc, close_at_end=True, max_files=1)


def tick_changelog_max(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running top price per product, the feed read as a stream, as withdrawals and additions."""
    loc = _locations(spark, "tick_changelog")
    return jobs.rising_max_changelog_stream(spark, tables.table_path(data_dir, "tick_feed"), loc)


def tick_sql_window_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Streaming SQL: largest on-time price per product per 5 s window, with its bounds."""
    loc = _locations(spark, "tick_sql_window_bounds")
    return jobs.sql_window_max_stream(spark, tables.table_path(data_dir, "tick_feed"), loc, 5, close_at_end=True)


def tick_sql_tumble_max(spark: SparkSession, data_dir: str) -> DataFrame:
    """Streaming SQL: largest on-time price per product per 5 s window, as added rows of prices."""
    return tick_sql_window_bounds(spark, data_dir).select(F.lit(True).alias("is_add"), "price")


def tick_sql_hop_max(spark: SparkSession, data_dir: str) -> DataFrame:
    """Streaming SQL: largest on-time price per product over 10 s windows every 5 s."""
    loc = _locations(spark, "tick_sql_hop_max")
    return jobs.sql_window_max_stream(spark, tables.table_path(data_dir, "tick_feed"), loc, 10, 5, close_at_end=True)


def car_traffic_live(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each car's totals over 3 s windows and over 6 s windows every 3 s, each window written once."""
    loc = _locations(spark, "car_traffic")
    return live.car_traffic_stream(spark, tables.table_path(data_dir, "car_feed"), loc, close_at_end=True)


def product_price_candles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Opening, highest, lowest and closing price of each product per 3 s event-time window."""
    loc = _locations(spark, "price_candles")
    return live.price_candles_stream(spark, tables.table_path(data_dir, "tick_feed"), loc, close_at_end=True)


def seller_sessions_live(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bursts of each seller's ticks under a 2 s watermark, each session written once it is over."""
    loc = _locations(spark, "seller_sessions")
    return live.seller_sessions_stream(spark, tables.table_path(data_dir, "tick_feed"), loc, close_at_end=True)


def price_rally_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each product's runs of rising prices, with three rises or more, each written once it is over."""
    loc = _locations(spark, "price_rallies")
    return live.price_rallies_stream(spark, tables.table_path(data_dir, "tick_feed"), loc, close_at_end=True)
