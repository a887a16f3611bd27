"""Count windows: per key, on every ``slide``-th record, the sum of its last ``size`` values.

Record numbers ``r`` and prefix sums ``S(r)`` come from one blocked running scan (no hot
key lands in one task). The window sum is then ``S(r) - S(r - size)``; ``S(r - size)`` is
fetched with an equi-join on ``(key, r)``, whose keys are unique, so the join is balanced
whatever the skew of the key. The first windows are partial and a trailing run shorter
than ``slide`` never fires.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riverbed.operators.ordered import BLOCK, add_blocks, running_aggregates


def count_window_sums(
    records: DataFrame,
    key: str,
    value: str,
    order: Sequence[str],
    size: int,
    slide: int,
    carry: Sequence[str] = (),
    out: str = "count_sum",
    blocks: int | None = None,
    bounds_from: DataFrame | None = None,
) -> DataFrame:
    """Rows ``key, fire_no, *carry, out``: one per firing, ``carry`` taken from the firing record."""
    blocked = add_blocks(records, order[0], blocks=blocks, bounds_from=bounds_from)
    scanned = running_aggregates(
        blocked,
        [(F.lit(1).cast("bigint"), "sum", "_r"), (F.col(value).cast("bigint"), "sum", "_s")],
        order,
        keys=[key],
    ).drop(BLOCK)
    fires = scanned.filter(F.col("_r") % slide == 0)
    # Only multiples of the slide are ever looked up when the size is one.
    lookups = fires if size % slide == 0 else scanned
    earlier = lookups.select(key, (F.col("_r") + size).alias("_r"), F.col("_s").alias("_s_before"))
    joined = fires.join(earlier, [key, "_r"], "left")
    return joined.select(
        key,
        (F.col("_r") / slide).cast("bigint").alias("fire_no"),
        *carry,
        (F.col("_s") - F.coalesce(F.col("_s_before"), F.lit(0))).cast("bigint").alias(out),
    )
