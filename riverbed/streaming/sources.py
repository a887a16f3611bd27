"""Streaming inputs: Parquet tables played as streams, and Kafka topics."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def stream_table(
    spark: SparkSession,
    path: str,
    schema: T.StructType | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Read a Parquet table (a folder of files, or one file) as a stream.

    The schema is taken from the table unless given. A single file is addressed by a
    one-file glob under its folder, because a file stream source needs a folder.
    """
    schema = schema or spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    local = path[len("file:") :] if path.startswith("file:") else path
    if "://" not in local and os.path.isfile(local):
        folder, name = os.path.split(local.rstrip("/"))
        reader = reader.option("basePath", folder)
        return reader.parquet(f"{folder}/{name[:-1]}[{name[-1]}]")
    return reader.parquet(path)


def once_each(messages: DataFrame) -> DataFrame:
    """Stream messages once each by ``msg_id``, whichever micro-batch or run their copies arrive in.

    Spark keeps the ids already seen in its state store. There is no watermark, so a first
    delivery is never dropped, however late it comes.
    """
    return messages.select("msg_id", "recv_ts", "value").dropDuplicates(["msg_id"])


def kafka_values(
    spark: SparkSession,
    bootstrap_servers: str,
    topic: str,
    starting_offsets: str = "latest",
    min_partitions: int | None = None,
    options: dict[str, str] | None = None,
) -> DataFrame:
    """Topic messages as ``(topic, partition, offset, timestamp, value)`` with a text value.

    Offsets are kept in the query's checkpoint; ``starting_offsets`` applies to a fresh
    checkpoint only. Needs the Spark Kafka connector on the classpath.
    """
    reader = (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap_servers)
        .option("subscribe", topic)
        .option("startingOffsets", starting_offsets)
    )
    if min_partitions:
        reader = reader.option("minPartitions", int(min_partitions))
    for key, value in (options or {}).items():
        reader = reader.option(key, value)
    return decode_kafka_records(reader.load())


def decode_kafka_records(records: DataFrame) -> DataFrame:
    """Kafka source rows with the value decoded as UTF-8 text."""
    return records.select("topic", "partition", "offset", "timestamp", F.col("value").cast("string").alias("value"))


def stream_lines(spark: SparkSession, folder: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Text lines arriving as files in ``folder``, as column ``value`` (like a socket source)."""
    reader = spark.readStream.format("text")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    return reader.load(folder)
