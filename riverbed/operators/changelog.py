"""Changelogs: rows as additions (``is_add`` true) and withdrawals of earlier rows.

A running maximum per key changes only when a value beats the current maximum; the change
withdraws the old row and adds the new one. The previous maximum comes from a blocked
running scan (see :mod:`riverbed.operators.ordered`), so a hot key is not funnelled into
one task. Applying the changelog (adds minus withdrawals) leaves each key's overall
maximum.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riverbed.operators.ordered import BLOCK, add_blocks, running_aggregate


def rising_max_changelog(
    rows: DataFrame,
    key: str,
    value: str,
    order: Sequence[str],
    id_col: str,
    blocks: int | None = None,
    bounds_from: DataFrame | None = None,
    seed: DataFrame | None = None,
) -> DataFrame:
    """Rows ``id_col, change, is_add, key, value``: change 1 withdraws, change 2 adds.

    ``seed`` (columns ``key`` and ``value``) holds maxima from earlier input, for a stream
    that carries them from one micro-batch to the next.
    """
    blocked = add_blocks(rows, order[0], blocks=blocks, bounds_from=bounds_from)
    scanned = running_aggregate(blocked, value, order, "max", "_prev", keys=[key], inclusive=False).drop(BLOCK)
    if seed is not None:
        scanned = scanned.join(seed.select(key, F.col(value).alias("_seed")), key, "left").withColumn(
            "_prev", F.greatest("_prev", "_seed")
        ).drop("_seed")
    entry = "struct<change:int,is_add:boolean,v:double>"
    add = F.struct(F.lit(2).alias("change"), F.lit(True).alias("is_add"), F.col(value).alias("v"))
    withdraw = F.struct(F.lit(1).alias("change"), F.lit(False).alias("is_add"), F.col("_prev").alias("v"))
    changes = (
        F.when(F.col("_prev").isNull(), F.array(add))
        .when(F.col(value) > F.col("_prev"), F.array(withdraw, add))
        .otherwise(F.array().cast(f"array<{entry}>"))
    )
    exploded = scanned.select(id_col, key, F.explode(changes).alias("_c"))
    return exploded.select(
        id_col,
        F.col("_c.change").alias("change"),
        F.col("_c.is_add").alias("is_add"),
        key,
        F.col("_c.v").alias(value),
    )
