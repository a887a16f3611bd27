"""Running aggregates along an arrival order, without funnelling rows into one task.

Many jobs need "the largest event time of all earlier ticks" or "this car's count so far".
A window with no partition (or partitioned only by a hot key) would put every row through
one task. Instead the order is cut into *blocks*, contiguous ranges of the arrival time:

1. the order column alone is range-partitioned, and the lowest value of each partition starts a
   block, so blocks hold about the same number of rows whatever the skew of keys or time;
2. a grouped aggregate gives one value per (key, block) (with a map-side partial step);
3. a window over those few values gives, per (key, block), the aggregate of all earlier
   blocks: that table has at most keys x blocks rows;
4. a window partitioned by (key, block) gives the running aggregate inside the block, and
   the two are combined.

The block table is joined back on (key, block), which is also the window's partitioning,
so the large side is shuffled once. Block boundaries are a bounded list of numbers (at most
``blocks``) read back to the driver; each comes from one partition, so no task sees more than
its own share of the order column.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import Window
from pyspark.sql import functions as F

BLOCK = "_block"

_AGG = {"max": F.max, "min": F.min, "sum": F.sum}
# How per-block values combine across blocks.
_COMBINE = {"max": F.max, "min": F.min, "sum": F.sum}


def default_blocks(spark: SparkSession) -> int:
    """Four blocks per shuffle partition: enough to spread block windows over all tasks."""
    return max(1, 4 * int(spark.conf.get("spark.sql.shuffle.partitions", "200")))


def _position(df: DataFrame, column: str) -> Column:
    """The order column as a whole number; a timestamp in microseconds."""
    is_time = df.schema[column].dataType.typeName().startswith("timestamp")
    return F.unix_micros(column) if is_time else F.col(column)


def arrival_bounds(df: DataFrame, order_col: str, blocks: int) -> list[float]:
    """The lowest value of each of ``blocks`` range partitions of the order column, but the first."""
    if blocks <= 1:
        return []
    places = df.select(_position(df, order_col).cast("double").alias("at")).dropna()
    ranges = places.repartitionByRange(blocks, "at").withColumn("part", F.spark_partition_id())
    lowest = ranges.groupBy("part").agg(F.min("at").alias("at"))
    return sorted({row["at"] for row in lowest.collect()})[1:]


def with_blocks(df: DataFrame, order_col: str, bounds: Sequence[float], out: str = BLOCK) -> DataFrame:
    """Add the block index: the number of bounds at or below the row's place in the order."""
    if not bounds:
        return df.withColumn(out, F.lit(0))
    from pyspark.ml.feature import Bucketizer

    splits = [float("-inf"), *bounds, float("inf")]
    tmp = f"{out}_t"
    staged = df.withColumn(tmp, _position(df, order_col).cast("double"))
    bucketed = Bucketizer(splits=splits, inputCol=tmp, outputCol=out, handleInvalid="keep").transform(staged)
    # A non-null block keeps the optimizer from inferring null filters on one branch only,
    # so both reads of the input stay identical and share one exchange.
    return bucketed.withColumn(out, F.coalesce(F.col(out).cast("int"), F.lit(0))).drop(tmp)


def add_blocks(
    df: DataFrame,
    order_col: str = "recv_ts",
    blocks: int | None = None,
    bounds_from: DataFrame | None = None,
) -> DataFrame:
    """Add :data:`BLOCK` to ``df``; bounds may come from a cheaper source with the same order column."""
    n = blocks if blocks is not None else default_blocks(df.sparkSession)
    bounds = arrival_bounds(bounds_from if bounds_from is not None else df, order_col, n)
    return with_blocks(df, order_col, bounds)


def running_aggregates(
    df: DataFrame,
    specs: Sequence[tuple[Column | str, str, str]],
    order: Sequence[str],
    keys: Sequence[str] = (),
    inclusive: bool = True,
) -> DataFrame:
    """Add one running aggregate per ``(value, how, out)`` spec, in a single pass.

    ``how`` is "max", "min" or "sum". Rows are ordered by ``order`` within each key;
    ``df`` must already carry :data:`BLOCK`, a function of ``order[0]`` that never
    decreases along the order (see :func:`add_blocks`). ``inclusive`` adds the current
    row. With no earlier row a max or min is null and a sum is 0.
    """
    part = [*keys, BLOCK]
    # A column that is there already is not copied, as a copy would be shuffled beside it.
    values = [value if isinstance(value, str) else f"_v{i}" for i, (value, _, _) in enumerate(specs)]
    staged = df.withColumns({name: value for name, (value, _, _) in zip(values, specs) if not isinstance(value, str)})

    in_block = (
        Window.partitionBy(*part)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, 0 if inclusive else -1)
    )
    rows = staged
    for i, (_, how, _) in enumerate(specs):
        rows = rows.withColumn(f"_l{i}", _AGG[how](values[i]).over(in_block))

    per_block = staged.groupBy(*part).agg(*[_AGG[how](values[i]).alias(f"_b{i}") for i, (_, how, _) in enumerate(specs)])
    # Without keys this window sees one row per block (a bounded table), so one task is fine.
    earlier = (Window.partitionBy(*keys) if keys else Window.partitionBy()).orderBy(BLOCK)
    earlier = earlier.rowsBetween(Window.unboundedPreceding, -1)
    prior = per_block.select(
        *part, *[_COMBINE[how](f"_b{i}").over(earlier).alias(f"_p{i}") for i, (_, how, _) in enumerate(specs)]
    )

    joined = rows.join(prior, part, "inner")
    for i, (_, how, out) in enumerate(specs):
        p, loc = F.col(f"_p{i}"), F.col(f"_l{i}")
        if how == "max":
            merged = F.greatest(p, loc)
        elif how == "min":
            merged = F.least(p, loc)
        else:
            merged = F.coalesce(p, F.lit(0)) + F.coalesce(loc, F.lit(0))
        joined = joined.withColumn(out, merged).drop(f"_v{i}", f"_l{i}", f"_p{i}")
    return joined


def running_aggregate(
    df: DataFrame,
    value: Column | str,
    order: Sequence[str],
    how: str,
    out: str,
    keys: Sequence[str] = (),
    inclusive: bool = True,
) -> DataFrame:
    """Add ``out``: the ``how`` of ``value`` over earlier rows (see :func:`running_aggregates`)."""
    return running_aggregates(df, [(value, how, out)], order, keys, inclusive)


def running_count(
    df: DataFrame,
    order: Sequence[str],
    out: str,
    keys: Sequence[str] = (),
    inclusive: bool = True,
) -> DataFrame:
    """Add ``out``: how many rows of the same key come before (and with ``inclusive``, at) this one."""
    return running_aggregate(df, F.lit(1).cast("bigint"), order, "sum", out, keys, inclusive)
