"""Appending rows to a database table, in batches, every column bound by name.

The stream form appends each micro-batch through ``foreachBatch``; a replayed batch may
insert its rows again, so delivery is at least once.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from riverbed.sources.jdbc import STUDENT_COLUMNS
from riverbed.streaming.sources import stream_table


def append_rows(df: DataFrame, url: str, table: str, properties: dict, columns: Sequence[str], batch_size: int = 1000) -> None:
    """Insert ``columns`` of ``df`` into ``table``; the writer binds columns by name."""
    options = dict(properties)
    options["batchsize"] = str(batch_size)
    df.select(*columns).write.mode("append").jdbc(url, table, properties=options)


def append_stream(
    spark: SparkSession,
    source: str,
    url: str,
    table: str,
    properties: dict,
    checkpoint: str,
    columns: Sequence[str] = tuple(STUDENT_COLUMNS),
    batch_size: int = 1000,
) -> None:
    """Stream the Parquet table at ``source`` into the database table, one append per micro-batch."""

    def write(batch: DataFrame, batch_id: int) -> None:
        append_rows(batch, url, table, properties, columns, batch_size)

    query = (
        stream_table(spark, source)
        .writeStream.foreachBatch(write)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
