"""Jobs over the raw message feeds as a whole."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riverbed import tables
from riverbed.plans.school import MARKS_SCHEMA, ROSTER_SCHEMA
from riverbed.session import fresh_dir
from riverbed.sources.delimited import line_is_valid, split_fields
from riverbed.sources.feeds import car_is_valid, tick_is_valid

FEEDS = ["tick_feed", "car_feed", "text_feed"]


def feed_values_union(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every value of the three feeds in one column, duplicates and nulls kept."""
    parts = [tables.load(spark, data_dir, name).select("value") for name in FEEDS]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def feed_quality(feed: DataFrame, name: str, is_valid) -> DataFrame:
    """Per arrival hour: landed rows, distinct messages, extra copies and malformed messages."""
    hour = F.date_trunc("hour", "recv_ts").alias("hour")
    landed = feed.groupBy(hour).agg(F.count(F.lit(1)).alias("landed_rows"))
    messages = feed.select("msg_id", "recv_ts", "value").distinct()
    per_hour = messages.groupBy(hour).agg(
        F.count(F.lit(1)).alias("messages"),
        F.sum(F.when(is_valid(F.col("value")), 0).otherwise(1)).cast("bigint").alias("malformed"),
    )
    return landed.join(per_hour, "hour").select(
        F.lit(name).alias("feed"),
        "hour",
        "landed_rows",
        "messages",
        (F.col("landed_rows") - F.col("messages")).alias("copies"),
        "malformed",
    )


def feed_quality_per_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly health of the tick and car feeds: how much was landed twice or does not parse."""
    ticks = feed_quality(tables.load(spark, data_dir, "tick_feed"), "tick_feed", tick_is_valid)
    cars = feed_quality(tables.load(spark, data_dir, "car_feed"), "car_feed", car_is_valid)
    return ticks.unionByName(cars)


def rejected(records: DataFrame, source: str, id_col: str, valid: Column, n_fields: int) -> DataFrame:
    """Records that do not parse, once each, with the first reason that applies."""
    reason = (
        F.when(F.col("value").isNull(), "null_value")
        .when(F.size(split_fields("value")) < n_fields, "too_few_fields")
        .otherwise("bad_number")
    )
    bad = records.filter(~valid).select(F.col(id_col).alias("record_id"), "value").distinct()
    return bad.select(F.lit(source).alias("source"), "record_id", "value", reason.alias("reason"))


def write_rejected_records(spark: SparkSession, data_dir: str, out_path: str) -> DataFrame:
    """Write every message and line that the parsing jobs skip to ``out_path``, to be repaired and sent again."""

    def lines_valid(schema: list) -> Column:
        return line_is_valid(split_fields("value"), schema, empty_numbers_ok=True)

    sources = [
        ("tick_feed", "msg_id", tick_is_valid(F.col("value")), 4),
        ("car_feed", "msg_id", car_is_valid(F.col("value")), 2),
        ("roster_lines", "line_no", lines_valid(ROSTER_SCHEMA), len(ROSTER_SCHEMA)),
        ("mark_lines", "line_no", lines_valid(MARKS_SCHEMA), len(MARKS_SCHEMA)),
    ]
    parts = [rejected(tables.load(spark, data_dir, name), name, key, valid, n) for name, key, valid, n in sources]
    parts[0].unionByName(parts[1]).unionByName(parts[2]).unionByName(parts[3]).write.parquet(out_path)
    return spark.read.parquet(out_path)


def rejected_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Malformed messages and lines with the reason, written to a table of their own."""
    return write_rejected_records(spark, data_dir, fresh_dir(spark, "rejected_records"))
