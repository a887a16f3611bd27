"""Connected components of a link table, without collecting links or growing one task.

Each round gives every node the smallest node among itself and its neighbours, follows those
parents twice, and replaces the links by links between parents. Links inside a component
vanish, so long chains shrink by a large factor per round. Minima are combined on the map
side, which keeps a node with very many links from filling one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riverbed.llm.batches import materialise


def components(links: DataFrame) -> DataFrame:
    """Smallest reachable node for every node of ``links`` (two id columns ``a`` and ``b``).

    Returns ``node`` and ``component``. Links with a null end and links of a node to itself
    add nothing; an empty table gives an empty table.
    """
    links = materialise(links.select("a", "b").where("a <> b").distinct(), "links")
    labels = None
    while not links.isEmpty():
        both = links.union(links.select("b", "a"))
        nearest = both.groupBy("a").agg(F.min("b").alias("b")).select(F.col("a").alias("node"), F.least("a", "b").alias("parent"))
        parents = materialise(_follow(materialise(nearest, "parents")), "parents")
        if labels is None:
            labels = parents
        else:
            step = parents.select(F.col("node").alias("parent"), F.col("parent").alias("next"))
            labels = labels.join(step, "parent", "left").select("node", F.coalesce("next", "parent").alias("parent"))
            labels = materialise(labels, "labels")
        a = parents.select(F.col("node").alias("a"), F.col("parent").alias("pa"))
        b = parents.select(F.col("node").alias("b"), F.col("parent").alias("pb"))
        moved = links.join(a, "a").join(b, "b").where("pa <> pb")
        links = materialise(moved.select(F.least("pa", "pb").alias("a"), F.greatest("pa", "pb").alias("b")).distinct(), "links")
    if labels is None:
        return links.select(F.col("a").alias("node"), F.col("b").alias("component"))
    return labels.select("node", F.col("parent").alias("component"))


def _follow(parents: DataFrame) -> DataFrame:
    """Replace each parent by its grandparent, twice over."""
    step = parents.select(F.col("node").alias("parent"), F.col("parent").alias("next"))
    once = parents.join(step, "parent").select("node", F.col("next").alias("parent"))
    return once.join(step, "parent").select("node", F.col("next").alias("parent"))
