"""Enriching rows from side data: one output row per input row, last side row winning.

The side is first reduced to one row per key (the row with the highest ordering value),
so the enrichment never fans out. It is then shipped to every worker as a broadcast when
its measured size is under a limit; above it, the same left join runs as a shuffle join.
The measurement is one aggregate over the reduced side: row count and the exact bytes of
its string columns.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

DEFAULT_BROADCAST_LIMIT = 256 * 1024 * 1024
_FIXED_BYTES = 16


def latest_per_key(side: DataFrame, key: str, payload: Sequence[str], order: Column | str) -> DataFrame:
    """One row per ``key``: the ``payload`` of the row with the greatest ``order``."""
    order = F.col(order) if isinstance(order, str) else order
    best = F.max_by(F.struct(*[F.col(c) for c in payload]), order)
    return (
        side.filter(F.col(key).isNotNull())
        .groupBy(key)
        .agg(best.alias("_s"))
        .select(key, *[F.col(f"_s.{c}").alias(c) for c in payload])
    )


def measured_bytes(df: DataFrame) -> int:
    """Bytes the rows would take in memory, from one aggregate over ``df``."""
    strings = [f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType)]
    fixed = len(df.schema.fields) * _FIXED_BYTES
    size = F.count(F.lit(1)) * F.lit(fixed)
    for name in strings:
        size = size + F.coalesce(F.sum(F.octet_length(name)), F.lit(0))
    row = df.agg(size.alias("b")).first()
    return int(row["b"] or 0)


def enrich(
    df: DataFrame,
    side: DataFrame,
    left_key: str,
    side_key: str,
    broadcast_limit: int = DEFAULT_BROADCAST_LIMIT,
) -> DataFrame:
    """Left-join ``side`` (already one row per key) onto ``df``; misses get nulls."""
    renamed = side.withColumnRenamed(side_key, "_side_key")
    if measured_bytes(renamed) <= broadcast_limit:
        renamed = F.broadcast(renamed)
    joined = df.join(renamed, df[left_key] == renamed["_side_key"], "left")
    return joined.drop("_side_key")
