"""Near-duplicate embeddings by an epsilon grid order join.

A cosine of ``c`` between unit vectors is a distance of ``sqrt(2 - 2c)``. The vectors are
projected on their leading principal axes, sorted by the grid cells of that width, and cut into
blocks of equal size. Pairs of sequence intervals are then split in halves, level by level, and
dropped as soon as their bounding boxes lie further apart than the distance, so that only block
pairs that may hold links are compared. Near pairs are compared in square tiles of blocks, so that a
block travels once per tile and not once per pair. Inside a tile, strips of rows skip distant leaves
in the same way, over all axes.

Comparing two blocks gives counts and a spanning forest of their links, never all links, so a
dense group costs comparisons but no output. Exact copies are merged beforehand.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riverbed.llm.batches import materialise
from riverbed.llm.components import components
from riverbed.session import ship_code
from riverbed.tables import load

BLOCK_ROWS = 4096
TILE_BLOCKS = 8
LEAF_ROWS = 256
AXES = 8


def matrix(column: pa.Array | pa.ChunkedArray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """The vectors as rows, shorter ones filled with zeros, and their own lengths."""
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    sizes = pc.fill_null(column.value_lengths(), 0).to_numpy(zero_copy_only=False)
    out = np.zeros((len(sizes), width))
    out[np.arange(width) < sizes[:, None]] = column.flatten().to_numpy(zero_copy_only=False)
    return out, sizes


def unit_vectors(vectors: DataFrame) -> DataFrame:
    """Scale ``vector`` to length 1 in double precision, as ``unit``; null if it has no direction."""

    def scale(batches):
        for batch in batches:
            vector = batch.column("vector").cast(pa.list_(pa.float64()))
            rows, sizes = matrix(vector, int(pc.max(vector.value_lengths()).as_py() or 0))
            top = np.abs(rows).max(axis=1, initial=0.0)
            with np.errstate(all="ignore"):
                rows = rows / top[:, None]
                rows /= np.sqrt((rows * rows).sum(axis=1, keepdims=True))
            units = [r[:n] if n and 0 < t < np.inf else None for r, n, t in zip(rows, sizes, top)]
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(units, pa.list_(pa.float64()))], names=["id", "unit"])

    return vectors.mapInArrow(scale, "id long, unit array<double>")


def principal_axes(vectors: DataFrame, width: int) -> np.ndarray:
    """Eigenvectors of the covariance of ``unit``, largest first, from sums over all rows."""

    def sums(batches):
        total = np.zeros((width + 1, width + 1))
        for batch in batches:
            for at in range(0, batch.num_rows, 4096):
                rows, _ = matrix(batch.column("unit").slice(at, 4096), width)
                rows = np.hstack((rows, np.ones((len(rows), 1))))
                total += rows.T @ rows
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(total.size)), pa.array(total.ravel())], names=["cell", "value"])

    cells = vectors.select("unit").mapInArrow(sums, "cell long, value double").groupBy("cell").agg(F.sum("value"))
    total = np.zeros((width + 1) ** 2)
    for cell, value in cells.collect():
        total[cell] = value
    total = total.reshape(width + 1, width + 1)
    mean = total[-1, :-1] / total[-1, -1]
    return np.linalg.eigh(total[:-1, :-1] / total[-1, -1] - np.outer(mean, mean))[1][:, ::-1]


def grid_order(vectors: DataFrame, axes: np.ndarray, cell: float) -> DataFrame:
    """Add ``place`` (leading coordinates), ``row`` (number in grid order) and ``block``, its stretch of rows."""
    width = len(axes)
    lead = axes[:, :AXES]

    def project(batches):
        for batch in batches:
            rows, _ = matrix(batch.column("unit"), width)
            place = rows @ lead
            added = [pa.array(list(place)), pa.array(list(np.floor(place / cell).astype(np.int32)))]
            yield pa.RecordBatch.from_arrays([*batch.columns, *added], names=[*batch.schema.names, "place", "cells"])

    placed = vectors.mapInArrow(project, "id long, weight long, unit array<double>, place array<double>, cells array<int>")
    sorted_rows = placed.repartitionByRange("cells", "id").sortWithinPartitions("cells", "id").drop("cells")
    numbered = sorted_rows.withColumn("part", F.spark_partition_id())
    numbered = materialise(numbered.withColumn("row", F.monotonically_increasing_id().bitwiseAND(F.lit((1 << 33) - 1))), "ordered")
    sizes = numbered.groupBy("part").count()
    before = F.sum("count").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1))
    offsets = sizes.select("part", F.coalesce(before, F.lit(0)).alias("offset"))
    row = F.col("offset") + F.col("row")
    return numbered.join(offsets, "part").select("id", "weight", "unit", "place", row.alias("row"), F.floor(row / BLOCK_ROWS).alias("block"))


def near_blocks(rows: DataFrame, distance: float) -> DataFrame:
    """Pairs of blocks (``a`` <= ``b``) whose boxes on the leading axes come within ``distance``."""
    width = min(AXES, rows.select(F.max(F.size("place"))).first()[0])
    sides = [f(F.col("place")[k]).alias(f"{name}{k}") for k in range(width) for name, f in (("lo", F.min), ("hi", F.max))]
    boxes = materialise(rows.groupBy("block").agg(*sides), "boxes")
    levels = int(boxes.agg(F.max("block")).first()[0]).bit_length()
    pairs = boxes.sparkSession.range(1).select(F.lit(0).cast("long").alias("a"), F.lit(0).cast("long").alias("b"))
    for level in range(levels + 1):
        if level:
            halves = [F.struct((2 * F.col("a") + i).alias("a"), (2 * F.col("b") + j).alias("b")) for i in (0, 1) for j in (0, 1)]
            pairs = pairs.select(F.explode(F.array(*halves)).alias("pair")).select("pair.*").where("a <= b")
        node = F.shiftright("block", levels - level)
        united = boxes.groupBy(node.alias("node")).agg(*[(F.min if c.startswith("lo") else F.max)(c).alias(c) for c in boxes.columns[1:]])
        left = united.select(F.col("node").alias("a"), *[F.col(c).alias(f"a_{c}") for c in boxes.columns[1:]])
        right = united.select(F.col("node").alias("b"), *[F.col(c).alias(f"b_{c}") for c in boxes.columns[1:]])
        gaps = [F.greatest(F.lit(0.0), F.col(f"a_lo{k}") - F.col(f"b_hi{k}"), F.col(f"b_lo{k}") - F.col(f"a_hi{k}")) for k in range(width)]
        squared = sum((g * g for g in gaps), F.lit(0.0))
        pairs = pairs.join(left, "a").join(right, "b").where(squared <= distance**2 + 1e-9).select("a", "b")
    return materialise(pairs, "block_pairs")


def _leaf_gaps(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Squared distances between the bounding boxes of the leaves of two stretches of rows."""
    boxes = []
    for rows in (a, b):
        starts = np.arange(0, len(rows), LEAF_ROWS)
        boxes.append((np.minimum.reduceat(rows, starts), np.maximum.reduceat(rows, starts)))
    (a_lo, a_hi), (b_lo, b_hi) = boxes
    gap = np.maximum(0, np.maximum(a_lo[:, None] - b_hi[None], b_lo[None] - a_hi[:, None]))
    return (gap * gap).sum(axis=2)


def _forest(rows: np.ndarray, cols: np.ndarray, size: int) -> np.ndarray:
    """Label each of ``size`` nodes with the smallest node it reaches over the given links."""
    label = np.arange(size)
    while True:
        before = label.copy()
        low = np.minimum(label[rows], label[cols])
        np.minimum.at(label, rows, low)
        np.minimum.at(label, cols, low)
        label = label[label]
        if np.array_equal(label, before):
            return label


def compare_blocks(a: dict, b: dict | None, axes: np.ndarray, threshold: float) -> dict:
    """Links between two stretches of rows, or inside one if ``b`` is None.

    Each has ``id``, ``weight``, ``unit`` and ``size`` arrays. Returns for each linked row
    its ``id``, the summed ``links`` and a ``root`` that all rows it is linked with here share.
    """
    other = a if b is None else b
    gaps = _leaf_gaps(a["unit"] @ axes, other["unit"] @ axes)
    near = gaps <= 2 - 2 * threshold + 1e-9
    n, offset = len(a["id"]), 0 if b is None else len(a["id"])
    links = np.zeros(offset + len(other["id"]), np.int64)
    kept_rows, kept_cols = [], []
    leaves = np.arange(len(other["id"])) // LEAF_ROWS
    mixed = len(np.unique(np.concatenate((a["size"], other["size"])))) > 1
    for leaf in range(len(gaps)):
        at = np.arange(leaf * LEAF_ROWS, min(n, (leaf + 1) * LEAF_ROWS))
        cols = np.flatnonzero(near[leaf][leaves])
        hit = a["unit"][at] @ other["unit"][cols].T >= threshold
        if mixed:
            hit &= a["size"][at][:, None] == other["size"][cols]
        if b is None:
            hit &= at[:, None] != cols
        i, j = np.nonzero(hit)
        if not len(i):
            continue
        i, j = at[i], cols[j]
        np.add.at(links, i, other["weight"][j])
        if b is not None:
            np.add.at(links, offset + j, a["weight"][i])
        label = _forest(i, offset + j, len(links))
        changed = np.flatnonzero(label != np.arange(len(links)))
        kept_rows.append(changed)
        kept_cols.append(label[changed])
    found = np.flatnonzero(links)
    if not len(found):
        return {"id": found, "links": found, "root": found}
    ids = a["id"] if b is None else np.concatenate((a["id"], b["id"]))
    label = _forest(np.concatenate(kept_rows), np.concatenate(kept_cols), len(links))
    return {"id": ids[found], "links": links[found], "root": ids[label[found]]}


def link_vectors(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", threshold: float = 0.95) -> DataFrame:
    """Link every two vectors whose cosine, in double precision, is at least ``threshold``.

    Returns ``id_col``, ``n_links`` (other vectors linked directly), ``component_id`` (smallest
    id reachable over links) and ``kept`` (true for that vector). Vectors that are null, empty,
    zero, or hold a null or non-finite component link with nothing, nor do rows without an id or
    vectors of different lengths. A repeated row counts as a vector of its own. Other columns
    are ignored.
    """
    ship_code(vectors.sparkSession)
    rows = unit_vectors(vectors.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).alias("vector")))
    rows = rows.withColumns({"print_a": F.xxhash64("unit"), "print_b": F.xxhash64("unit", F.lit(1))})
    usable = rows.where("id is not null and unit is not null")
    classes = usable.groupBy("print_a", "print_b").agg(F.min("id").alias("id"), F.count("*").alias("weight"), F.first("unit").alias("unit"))
    classes = materialise(classes, "vectors")
    width = classes.select(F.max(F.size("unit"))).first()[0]
    if width is None:
        return rows.select(F.col("id").alias(id_col), F.lit(0).cast("long").alias("n_links"), F.col("id").alias("component_id"), F.lit(True).alias("kept"))

    axes = principal_axes(classes, width)
    distance = float(np.sqrt(max(0.0, 2 - 2 * threshold)))
    blocks = grid_order(classes.select("id", "weight", "unit"), axes, max(distance, 1e-6))
    pairs = near_blocks(blocks, distance)
    tile = lambda side: F.floor(F.col(side) / TILE_BLOCKS).alias(f"tile_{side}")
    sides = pairs.select(tile("a"), tile("b"), F.explode(F.array("a", "b")).alias("block")).distinct()

    def compare(table: pa.Table) -> pa.Table:
        table = table.sort_by("row")
        unit, size = matrix(table.column("unit"), width)
        data = {"id": table.column("id").to_numpy(), "weight": table.column("weight").to_numpy(), "unit": unit, "size": size}
        first = table.column("block").to_numpy() // TILE_BLOCKS == table.column("tile_a").to_numpy()
        left, right = ({k: v[mask] for k, v in data.items()} for mask in (first, ~first))
        return pa.table(compare_blocks(left, right if len(right["id"]) else None, axes, threshold))

    compared = blocks.drop("place").join(sides, "block").groupBy("tile_a", "tile_b").applyInArrow(compare, "id long, links long, root long")
    found = materialise(compared, "links")
    counts = found.groupBy("id").agg(F.sum("links").alias("links"))
    labels = components(found.select(F.col("id").alias("a"), F.col("root").alias("b"))).withColumnRenamed("node", "id")
    known = classes.select("print_a", "print_b", "id", "weight").join(counts, "id", "left").join(labels, "id", "left")
    known = known.select("print_a", "print_b", (F.col("weight") - 1 + F.coalesce("links", F.lit(0))).alias("links"), F.coalesce("component", "id").alias("component"))
    plain = rows.select("id", *[F.when(F.col("id").isNotNull() & F.col("unit").isNotNull(), F.col(c)).alias(c) for c in ("print_a", "print_b")])
    out = plain.join(known, ["print_a", "print_b"], "left")
    component = F.coalesce("component", "id")
    return out.select(F.col("id").alias(id_col), F.coalesce("links", F.lit(0)).alias("n_links"), component.alias("component_id"), F.col("id").eqNullSafe(component).alias("kept"))


def near_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of embeddings with a cosine of 0.95 or more, over the whole table."""
    return link_vectors(load(spark, data_dir, "embeddings"))
