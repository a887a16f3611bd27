"""Event-time helpers: watermarks, lateness and window bounds on epoch milliseconds.

The watermark of a tick is the largest event time of all strictly earlier ticks in
arrival order, minus the allowed delay; the first tick has none. A tick is late for a
window when ``window_end - 1 <= watermark`` (the window's last millisecond is already
behind the watermark). The largest earlier time is a running maximum computed without
funnelling the feed into one task (see :mod:`riverbed.operators.ordered`).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riverbed.operators.ordered import BLOCK, add_blocks, running_aggregate
from riverbed.sources.feeds import ARRIVAL_ORDER, event_timestamp


def window_start_ms(ms: Column | str, size_ms: int) -> Column:
    """Start of the epoch-aligned tumbling window holding ``ms``; null if it lies below 64 bits."""
    ms = F.col(ms) if isinstance(ms, str) else ms
    return F.try_subtract(ms, F.pmod(ms, F.lit(size_ms)))


def window_end_ms(ms: Column | str, size_ms: int) -> Column:
    """End of the epoch-aligned tumbling window holding ``ms``; null if it lies above 64 bits."""
    ms = F.col(ms) if isinstance(ms, str) else ms
    return F.try_add(ms, F.lit(size_ms) - F.pmod(ms, F.lit(size_ms)))


def window_bounds(ms: Column | str, size_ms: int) -> list[Column]:
    """``window_start`` and ``window_end``; a bound that no timestamp can hold is null."""
    return [
        event_timestamp(window_start_ms(ms, size_ms)).alias("window_start"),
        event_timestamp(window_end_ms(ms, size_ms)).alias("window_end"),
    ]


def minus_delay(ms: Column, delay_ms: int) -> Column:
    """A watermark; null where it lies below 64 bits, as nothing can be that late."""
    return F.try_subtract(ms, F.lit(delay_ms).cast("bigint"))


def with_max_earlier(
    ticks: DataFrame,
    out: str = "max_earlier_ms",
    inclusive: bool = False,
    bounds_from: DataFrame | None = None,
    blocks: int | None = None,
) -> DataFrame:
    """Add the largest ``event_ms`` of earlier ticks (and this one if ``inclusive``)."""
    blocked = add_blocks(ticks, "recv_ts", blocks=blocks, bounds_from=bounds_from)
    scanned = running_aggregate(blocked, "event_ms", ARRIVAL_ORDER, "max", out, inclusive=inclusive)
    return scanned.drop(BLOCK)


def with_watermark_ms(
    ticks: DataFrame,
    delay_ms: int,
    out: str = "watermark_ms",
    bounds_from: DataFrame | None = None,
    blocks: int | None = None,
) -> DataFrame:
    """Add the per-tick watermark: largest earlier ``event_ms`` minus ``delay_ms``."""
    scanned = with_max_earlier(ticks, "_max_earlier", bounds_from=bounds_from, blocks=blocks)
    return scanned.withColumn(out, minus_delay(F.col("_max_earlier"), delay_ms)).drop("_max_earlier")


def is_late(window_end_ms: Column, watermark_ms: Column) -> Column:
    """Late when the window's last millisecond is at or behind the watermark.

    A null end lies above every watermark, and a null watermark below every end.
    """
    return F.coalesce(window_end_ms - F.lit(1) <= watermark_ms, F.lit(False))


def with_clamped_ms(
    ticks: DataFrame,
    out: str = "clamped_ms",
    bounds_from: DataFrame | None = None,
    blocks: int | None = None,
) -> DataFrame:
    """Add the largest event time of this and all earlier ticks, never below 0."""
    scanned = with_max_earlier(ticks, "_max_so_far", inclusive=True, bounds_from=bounds_from, blocks=blocks)
    return scanned.withColumn(out, F.greatest(F.col("_max_so_far"), F.lit(0).cast("bigint"))).drop("_max_so_far")
