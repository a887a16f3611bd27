"""The best offer of anybody else within a span of time, without comparing sales in pairs.

Time is cut into buckets as long as the span. A sale's span then covers the start of its own bucket,
up to the sale, and the end of the bucket before, from the same offset on. Both are running minima, one
forwards and one backwards, so a bucket costs a sort however many sales it holds.

Sales are shuffled once, by product and stretch: a few buckets in a row. The last bucket of a stretch is also
sent to the next one, whose first sales look back at it, so each sale meets all its rivals in one task. A
product that outsells all others is spread over its stretches.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Buckets in a stretch. A longer stretch repeats fewer sales, but spreads a product over fewer tasks.
STRETCH = 4


def _part(value: Column, length: int) -> Column:
    """The number of the part of time, ``length`` long, that holds ``value``."""
    # "div" rounds toward zero, so a value below 0 inside a part belongs to the part below.
    return F.call_function("div", value, F.lit(length)) - (value % length < 0).cast("bigint")


def _best_of_others(rows: DataFrame, order: Column, out: str) -> DataFrame:
    """Add ``out``: the lowest ``offer`` up to each row, and at its place in the order, of another seller.

    The lowest offer of all may be the row's own seller's. The lowest one of the remaining sellers is
    then needed too: it is the smallest among offers that did not lead when they came, or that
    another seller's offer replaced as leader.
    """
    bucket = Window.partitionBy("product", "stretch", "bucket")
    ordered = bucket.orderBy(order, "msg_id")
    leader = F.min("offer").over(ordered.rowsBetween(Window.unboundedPreceding, 0))
    replaced = F.min("offer").over(ordered.rowsBetween(Window.unboundedPreceding, -1))
    led = rows.withColumns({"leader": leader, "replaced": replaced})
    beaten = F.when(F.col("leader.seller") != F.col("offer.seller"), F.col("offer")).when(
        F.col("offer").isNotNull() & (F.col("replaced.seller") != F.col("leader.seller")), F.col("replaced")
    )
    so_far = bucket.orderBy(order).rangeBetween(Window.unboundedPreceding, Window.currentRow)
    found = led.withColumn("beaten", beaten).withColumns({"first": F.min("offer").over(so_far), "second": F.min("beaten").over(so_far)})
    best = F.when(F.col("first.seller") != F.col("seller"), F.col("first")).otherwise(F.col("second"))
    return found.withColumn(out, best).drop("leader", "replaced", "beaten", "first", "second")


def undercut(sales: DataFrame, span_ms: int) -> DataFrame:
    """Sales for which another seller had a lower price for the product within the last ``span_ms``.

    ``sales`` has unique ``msg_id``, and ``event_ms``, ``seller``, ``product`` and ``price`` without nulls.
    Both ends of the span count. Adds ``rival_price``, the lowest of those prices, and ``rival_seller``,
    the first seller by name who had it. ``span_ms`` is at least 2.
    """
    columns = ["msg_id", "event_ms", "seller", "product", "price"]
    bucket = _part(F.col("event_ms"), int(span_ms))
    stretches = F.array_distinct(F.array(_part(bucket, STRETCH), _part(bucket + 1, STRETCH)))
    dealt = sales.select(*columns, F.explode(stretches).alias("stretch")).repartition("product", "stretch")
    rows = dealt.withColumns({"bucket": bucket, "offset": F.pmod("event_ms", F.lit(int(span_ms)))})
    # A sale that comes more than once counts once. Its copies lie side by side in this order, which the running minima use too.
    in_order = Window.partitionBy("product", "stretch", "bucket").orderBy("offset", "msg_id", "seller", "price")
    repeated = reduce(Column.__and__, [F.col(c).eqNullSafe(F.lag(c).over(in_order)) for c in ("event_ms", "msg_id", "seller", "price")])
    rows = rows.withColumn("repeated", repeated).where(~F.col("repeated")).drop("repeated")
    rows = _best_of_others(rows.withColumn("offer", F.struct("price", "seller")), F.asc("offset"), "earlier")

    # Each sale is an offer in its own bucket and, in its own stretch only, looks for offers in the bucket before.
    offers = F.struct("bucket", F.lit(False).alias("looks"))
    looks = F.struct((F.col("bucket") - 1).alias("bucket"), F.lit(True).alias("looks"))
    places = F.when(_part(F.col("bucket"), STRETCH) == F.col("stretch"), F.array(offers, looks)).otherwise(F.array(offers))
    placed = rows.select("stretch", *columns, "offset", "earlier", F.explode(places).alias("at")).select("*", "at.*").drop("at")
    placed = placed.withColumn("offer", F.when(~F.col("looks"), F.struct("price", "seller")))
    found = _best_of_others(placed, F.desc("offset"), "later").where("looks").withColumn("rival", F.least("earlier", "later"))

    undercut_by = found.where(F.col("rival.price") < F.col("price"))
    # Adding 0.0 turns a price of -0.0 into 0.0.
    own = ["msg_id", "event_ms", "seller", "product", (F.col("price") + 0.0).alias("price")]
    return undercut_by.select(*own, F.col("rival.price").alias("rival_price"), F.col("rival.seller").alias("rival_seller"))
