"""Mixing sources to target weights, by budgets over a tree of domains, languages and sources.

A token budget is handed down the tree by weight. A node that cannot use its share, because its
documents run out, leaves the rest to its siblings; only what a whole subtree cannot use moves to
the siblings of its parent. Each leaf then reads its documents in seeded random order, epoch after
epoch, and stops at the end of a document that is nearest to its budget, but not before its first
document, so that no source with a budget is left out. The stopping point of a leaf is one document, so the selection
itself is a comparison and moves no text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riverbed.llm.batches import materialise
from riverbed.tables import load

LEVELS = ("domain", "lang", "source")
LONG_FORM_CHARS = 20_000


def count_words(text: Column) -> Column:
    """Words of a text, the token measure where a table has no token counts; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def _weight(level: str, weights: dict[str, dict[str, float]]) -> Column:
    given = weights.get(level)
    if not given:
        return F.lit(1.0)
    table = F.create_map(*[F.lit(x) for name, w in given.items() for x in (name, float(w))])
    return F.coalesce(table[F.col(level)], F.lit(0.0))


def share_budget(leaves: DataFrame, levels: tuple[str, ...], weights: dict[str, dict[str, float]], total: Column) -> DataFrame:
    """Add ``budget`` to ``leaves``, which hold the ``levels`` and a ``capacity`` in tokens.

    On each level a node's share is its weight among its siblings. Nodes are filled in order of
    capacity per weight: those that the common level of filling would overflow get their capacity,
    the others divide what remains.
    """
    nodes = None
    for depth, level in enumerate(levels):
        above, here = list(levels[:depth]), list(levels[: depth + 1])
        children = leaves.groupBy(*here).agg(F.sum("capacity").alias("capacity")).withColumn("weight", _weight(level, weights)).where("weight > 0")
        children = children.join(nodes, above) if nodes else children.withColumn("budget", total.cast("double"))
        siblings = Window.partitionBy(*(above or [F.lit(0)]))
        order = siblings.orderBy(F.col("capacity") / F.col("weight"), level)
        filled = F.coalesce(F.sum("capacity").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
        open_weight = F.sum("weight").over(order.rowsBetween(0, Window.unboundedFollowing))
        children = children.withColumn("short", filled + F.col("capacity") / F.col("weight") * open_weight <= F.col("budget"))
        spent = F.coalesce(F.sum(F.when(F.col("short"), F.col("capacity"))).over(siblings), F.lit(0))
        shared = F.sum(F.when(~F.col("short"), F.col("weight"))).over(siblings)
        budget = F.when(F.col("short"), F.col("capacity")).otherwise((F.col("budget") - spent) * F.col("weight") / shared)
        nodes = children.select(*here, budget.cast("double").alias("budget"))
    return leaves.join(nodes, list(levels))


def _order(seed: int, epoch: Column, key: Column) -> Column:
    return F.xxhash64(F.lit(seed), epoch, key)


def plan_leaves(sized: DataFrame, levels: tuple[str, ...], weights: dict[str, dict[str, float]], share: float, epochs: int, seed: int) -> DataFrame:
    """Per leaf: ``whole`` epochs to read, and ``last``, the end of the prefix of the next one.

    ``sized`` holds the levels, ``key`` and ``tokens``. Running totals go over 1,024 buckets of the
    random order first and over single documents only in the bucket where the budget ends, so
    that a leaf with most documents is not sorted in one task.
    """
    leaves = sized.groupBy(*levels).agg(F.sum("tokens").alias("supply")).where("supply > 0").withColumn("capacity", F.col("supply") * epochs)
    leaves = materialise(leaves, "leaves")
    total = F.lit(share) * leaves.agg(F.sum("supply")).first()[0] if not leaves.isEmpty() else F.lit(0.0)
    planned = share_budget(leaves, levels, weights, total)
    whole = F.floor((F.col("budget") + 1e-6) / F.col("supply"))
    planned = materialise(planned.select(*levels, whole.alias("whole"), F.floor(F.col("budget") + 1e-6 - whole * F.col("supply")).alias("rest")), "budgets")

    ordered = sized.join(planned.where("rest > 0"), list(levels)).withColumn("order", _order(seed, F.col("whole") + 1, F.col("key")))
    ordered = ordered.withColumn("bucket", F.shiftright("order", 54))
    buckets = ordered.groupBy(*levels, "bucket", "rest").agg(F.sum("tokens").alias("tokens"), F.max(F.struct("order", "key")).alias("end"))
    by_leaf = Window.partitionBy(*levels).orderBy("bucket")
    buckets = materialise(buckets.withColumn("sum", F.sum("tokens").over(by_leaf)), "buckets")
    full = buckets.where("sum <= rest").groupBy(*levels).agg(F.max("end").alias("full_end"))
    split = buckets.where("sum > rest and sum - tokens <= rest").select(*levels, "bucket", (F.col("sum") - F.col("tokens")).alias("before"))
    inside = ordered.join(split, [*levels, "bucket"])
    running = F.sum("tokens").over(Window.partitionBy(*levels, "bucket").orderBy("order", "key"))
    own = F.sum("tokens").over(Window.partitionBy(*levels, "bucket", "order", "key"))
    inside = inside.withColumn("running", F.col("before") + running).withColumn("reached", F.col("running") - own)
    fitting = inside.where("running <= rest or reached < rest and (running - rest < rest - reached or whole = 0 and reached = 0)")
    partial = fitting.groupBy(*levels).agg(F.max(F.struct("order", "key")).alias("split_end"))
    ends = planned.join(full, list(levels), "left").join(partial, list(levels), "left")
    return materialise(ends.select(*levels, "whole", F.greatest("full_end", "split_end").alias("last")), "plan")


def mix_sources(docs: DataFrame, levels: dict[str, Column], tokens: Column, id_col: str = "doc_id", weights: dict[str, dict[str, float]] | None = None, share: float = 0.5, epochs: int = 4, seed: int = 1) -> DataFrame:
    """Select documents so that the branches of a tree get tokens by weight.

    ``levels`` names the levels from the root down and the column for each; a null value is the
    branch ``unknown``. ``weights`` gives weights by level and value; levels it leaves out weigh
    their branches equally, values it leaves out of a level get nothing. The budget is ``share``
    of all tokens, and no document is used more than ``epochs`` times. Returns the rows of
    ``docs`` with ``epoch``, once for each epoch that reaches them. The last document of a branch is
    kept whole if that comes nearer to the budget, or if it is the only one. Documents without tokens are never selected. Rows repeating an id are
    selected together. An existing column named ``epoch`` is replaced.
    """
    names = {f"level_{k}": F.coalesce(c.cast("string"), F.lit("unknown")) for k, c in enumerate(levels.values())}
    keys = tuple(names)
    given = {f"level_{k}": (weights or {}).get(level) for k, level in enumerate(levels)}
    key = F.coalesce(F.col(id_col).cast("string"), F.lit(""))
    sized = docs.select(*[c.alias(n) for n, c in names.items()], key.alias("key"), tokens.cast("long").alias("tokens"))
    plan = plan_leaves(materialise(sized.where("tokens > 0"), "sized"), keys, {k: w for k, w in given.items() if w}, share, epochs, seed)

    plan = plan.select(*[F.col(k).alias(f"plan_{k}") for k in keys], F.struct("whole", "last").alias("plan_of_leaf"))
    on = [names[k] == plan[f"plan_{k}"] for k in keys]
    whole, last = plan["plan_of_leaf"]["whole"], plan["plan_of_leaf"]["last"]
    place = F.struct(_order(seed, whole + 1, key).alias("order"), key.alias("key"))
    reached = whole + F.coalesce(place <= last, F.lit(False)).cast("long")
    chosen = docs.where(tokens > 0).join(plan, on).withColumn("epoch", reached).where("epoch > 0")
    return chosen.withColumn("epoch", F.explode(F.sequence(F.lit(1).cast("long"), "epoch"))).select(*[c for c in docs.columns if c != "epoch"], "epoch")


def document_levels() -> dict[str, Column]:
    """Domain (long or short form, by length), language and source of a documents table."""
    domain = F.when(F.length("text") >= LONG_FORM_CHARS, "long form").otherwise("short form")
    return {"domain": domain, "lang": F.col("lang"), "source": F.col("source")}


def document_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Half of the corpus by tokens, its domains, languages and sources weighed equally."""
    docs = load(spark, data_dir, "documents").select("doc_id", "text", "lang", "source")
    mixed = mix_sources(docs, document_levels(), count_words(F.col("text")))
    return mixed.select("doc_id", document_levels()["domain"].alias("domain"), "lang", "source", "epoch")
