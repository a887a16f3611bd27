"""Placing rows in partitions: by hash, by range, round-robin, with a sort inside.

Each function returns the rows with their partition index (``spark_partition_id``) so the
placement can be checked. An explicit partition count is honoured by adaptive execution
(it never coalesces a repartition with a given number).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# monotonically_increasing_id keeps the record number within a partition in its low 33 bits.
_RECORD_BITS = (1 << 33) - 1


def tag_partition(df: DataFrame, out: str = "partition") -> DataFrame:
    """Add the index of the partition holding each row."""
    return df.withColumn(out, F.spark_partition_id())


def hash_partition(df: DataFrame, n: int, keys: Sequence[str], out: str = "partition") -> DataFrame:
    """Equal keys share a partition."""
    return tag_partition(df.repartition(n, *keys), out)


def range_partition(df: DataFrame, n: int, keys: Sequence[str], out: str = "partition") -> DataFrame:
    """Partitions hold disjoint, ordered key ranges; nulls share the first one."""
    return tag_partition(df.repartitionByRange(n, *keys), out)


def rebalance(df: DataFrame, n: int, out: str = "partition") -> DataFrame:
    """Round-robin: partitions differ by at most one row per input partition, whatever the skew."""
    return tag_partition(df.repartition(n), out)


def sort_partitions(
    df: DataFrame,
    n: int,
    order: Sequence[Column],
    out: str = "partition",
    pos: str = "pos",
) -> DataFrame:
    """Round-robin into ``n`` partitions, sort each, and number rows 1.. inside each."""
    sorted_parts = df.repartition(n).sortWithinPartitions(*order)
    return sorted_parts.withColumn(out, F.spark_partition_id()).withColumn(
        pos, (F.monotonically_increasing_id().bitwiseAND(F.lit(_RECORD_BITS)) + 1).cast("bigint")
    )


def first_rows(df: DataFrame, n: int) -> DataFrame:
    """Any ``n`` rows; no order is implied."""
    return df.limit(n)
