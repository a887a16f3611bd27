"""Session windows per key without sorting a hot key's rows in one task.

A session is a maximal run of a key's events, ordered by time, in which each event is
less than ``gap`` after the previous one. Spark's ``session_window`` groups by key and
merges sessions after the shuffle, so every event of a hot key is sorted by one task.
Here the time order is cut into blocks (quantiles of the event time) and each
(key, block) is sessionized by its own window task:

1. inside a block, ``lag`` finds the previous event, so starts after the first row are
   known locally; each block reports its first and last time and its last local start;
2. over the small (key, block) table, a prefix gives each block the last time and the
   last session start of all earlier blocks, which decides its first row;
3. each event's session start is the latest start at or before it.

The result groups by ``(key, session_start)`` with a map-side partial aggregate.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riverbed.operators.ordered import BLOCK, add_blocks
from riverbed.sources.feeds import event_timestamp


def gap_reached(later: Column, earlier: Column, gap_ms: int) -> Column:
    """Whether ``gap_ms`` or more lie between two times, also where their distance exceeds 64 bits."""
    apart = F.coalesce(F.try_subtract(later, earlier) >= gap_ms, F.lit(True))
    return F.when(later.isNotNull() & earlier.isNotNull(), apart)


def with_session_start(
    df: DataFrame,
    key: str,
    time_ms: str,
    gap_ms: int,
    tie: str,
    out: str = "session_start_ms",
    blocks: int | None = None,
    bounds_from: DataFrame | None = None,
) -> DataFrame:
    """Add ``out``: the time of the first event of each event's session.

    ``tie`` orders events with equal times.
    """
    blocked = add_blocks(df, time_ms, blocks=blocks, bounds_from=bounds_from)
    part = [key, BLOCK]
    in_block = Window.partitionBy(*part).orderBy(time_ms, tie)
    local_prev = F.lag(time_ms).over(in_block)
    rows = blocked.withColumn("_lp", local_prev).withColumn(
        "_ls", F.when(gap_reached(F.col(time_ms), F.col("_lp"), gap_ms), F.col(time_ms))
    )
    summary = rows.groupBy(*part).agg(
        F.min(time_ms).alias("_first"), F.max(time_ms).alias("_last"), F.max("_ls").alias("_last_local_start")
    )
    earlier = Window.partitionBy(key).orderBy(BLOCK).rowsBetween(Window.unboundedPreceding, -1)
    summary = summary.withColumn("_prior_last", F.max("_last").over(earlier))
    first_starts = F.col("_prior_last").isNull() | gap_reached(F.col("_first"), F.col("_prior_last"), gap_ms)
    summary = summary.withColumn(
        "_block_start", F.greatest(F.col("_last_local_start"), F.when(first_starts, F.col("_first")))
    ).withColumn("_prior_start", F.max("_block_start").over(earlier))
    joined = rows.join(
        summary.select(*part, "_prior_last", "_prior_start"), part, "inner"
    )
    starts_here = F.when(
        F.col("_ls").isNotNull(), F.col("_ls")
    ).when(
        F.col("_lp").isNull() & (F.col("_prior_last").isNull() | gap_reached(F.col(time_ms), F.col("_prior_last"), gap_ms)),
        F.col(time_ms),
    )
    running = Window.partitionBy(*part).orderBy(time_ms, tie).rowsBetween(Window.unboundedPreceding, 0)
    return (
        joined.withColumn("_st", starts_here)
        .withColumn(out, F.greatest(F.max("_st").over(running), F.col("_prior_start")))
        .drop("_lp", "_ls", "_prior_last", "_prior_start", "_st", BLOCK)
    )


def session_totals(
    df: DataFrame,
    key: str,
    time_ms: str,
    gap_ms: int,
    tie: str,
    value: str,
    blocks: int | None = None,
    bounds_from: DataFrame | None = None,
) -> DataFrame:
    """One row per session: key, start and end (last event plus gap), event count and value sum.

    A start or end that no timestamp can hold is null.
    """
    marked = with_session_start(df, key, time_ms, gap_ms, tie, blocks=blocks, bounds_from=bounds_from)
    grouped = marked.groupBy(key, "session_start_ms").agg(
        F.max(time_ms).alias("_last"), F.count(F.lit(1)).alias("n"), F.sum(value).alias("total")
    )
    return grouped.select(
        key,
        event_timestamp(F.col("session_start_ms")).alias("session_start"),
        event_timestamp(F.try_add("_last", F.lit(gap_ms))).alias("session_end"),
        "n",
        "total",
    )
