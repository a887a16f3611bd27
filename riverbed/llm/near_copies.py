"""Near-duplicate documents by fast similarity sketching, banding and exact verification.

The sketch (Dahlgaard, Knudsen and Thorup, 2017) throws every shingle into random bins, round
after round, until each bin holds a value; rounds past the number of bins fill the bins one by
one, so every coordinate fills for any non-empty set. Two sets agree on a coordinate with a
probability equal to their Jaccard similarity, as concentrated as with independent hashes.

Documents with equal shingle sets are merged first. Bands of coordinates then propose
candidates: each bucket compares its members with the one that shares most buckets with others,
usually the text that the copies were made from. Members that this leaves outside the largest
component of their bucket are then compared, in blocks, with that component and with each other,
so no pair that could join two components stays untested and none is written out only to be
tested. Every link is confirmed on the full shingle sets.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riverbed.llm.batches import map_texts, materialise
from riverbed.llm.components import components
from riverbed.llm.words import mix, shingle_set, words_by_text
from riverbed.tables import load

BINS = 128
BAND_ROWS = 4
BLOCK_ROWS = 256
SALTS = 64
_U64 = np.uint64


def fast_sketch(items: np.ndarray, bins: int = BINS) -> np.ndarray:
    """The sketch of a non-empty set of 64-bit hashes; ``bins`` is a power of two."""
    sketch = np.full(bins, np.iinfo(_U64).max, _U64)
    shift = _U64(64 - (bins.bit_length() - 1))
    for turn in range(2 * bins):
        hashed = mix(items + _U64((turn + 1) * 0x9E3779B97F4A7C15 % (1 << 64)))
        value = (_U64(turn) << _U64(48)) | (hashed & _U64((1 << 48) - 1))
        if turn < bins:
            np.minimum.at(sketch, (hashed >> shift).astype(np.int64), value)
        else:
            sketch[turn - bins] = min(sketch[turn - bins], value.min())
        if sketch.max() < np.iinfo(_U64).max:
            break
    return sketch


def bands(sketch: np.ndarray, rows: int = BAND_ROWS) -> np.ndarray:
    """One hash for each run of ``rows`` coordinates, different for each band."""
    grouped = sketch.reshape(-1, rows)
    total = np.arange(len(grouped), dtype=_U64)
    for k in range(rows):
        total = mix(total + grouped[:, k])
    return total


def sketch_documents(docs: DataFrame, id_col: str, text_col: str, shingle: int) -> DataFrame:
    """Per document: size and fingerprint of its shingle set, and its band hashes."""

    def sketch(batch):
        sets = [shingle_set(w, shingle) for w in words_by_text(batch.column("text").to_pylist(), fold_case=True)]
        prints = [(s.sum(dtype=_U64), mix(s).sum(dtype=_U64)) for s in sets]
        return {
            "id": batch.column("id"),
            "n_shingles": [len(s) for s in sets],
            "print_a": np.array([p[0] for p in prints], _U64).view(np.int64),
            "print_b": np.array([p[1] for p in prints], _U64).view(np.int64),
            "bands": [bands(fast_sketch(s)).view(np.int64) if len(s) else [] for s in sets],
        }

    chosen = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    return map_texts(chosen, "text", "id long, n_shingles long, print_a long, print_b long, bands array<long>", sketch)


def shingle_sets(docs: DataFrame, ids: DataFrame, id_col: str, text_col: str, shingle: int) -> DataFrame:
    """The full sets (``id``, ``items``) of the documents whose ``id`` is in ``ids``."""

    def shingles(batch):
        sets = [shingle_set(w, shingle) for w in words_by_text(batch.column("text").to_pylist(), fold_case=True)]
        return {"id": batch.column("id"), "items": [s.view(np.int64) for s in sets]}

    chosen = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text")).join(ids.distinct(), "id", "left_semi")
    sets = map_texts(chosen, "text", "id long, items array<long>", shingles).dropDuplicates(["id"])
    return materialise(sets, "shingles")


def confirm(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs (``a``, ``b``) whose full shingle sets have at least ``percent`` similarity."""
    joined = pairs.join(sets.select(F.col("id").alias("a"), F.col("items").alias("items_a")), "a")
    joined = joined.join(sets.select(F.col("id").alias("b"), F.col("items").alias("items_b")), "b")
    shared = joined.select("a", "b", F.size(F.array_intersect("items_a", "items_b")).cast("long").alias("shared"), (F.size("items_a") + F.size("items_b")).cast("long").alias("total"))
    return shared.where(100 * F.col("shared") >= percent * (F.col("total") - F.col("shared"))).select("a", "b")


def _label(members: DataFrame, labels: DataFrame) -> DataFrame:
    known = labels.select(F.col("node").alias("id"), "component")
    return members.join(known, "id", "left").withColumn("component", F.coalesce("component", "id"))


def find_outliers(members: DataFrame, labels: DataFrame) -> DataFrame:
    """Members outside the largest component of a bucket (``id``, ``component``), with that ``main`` one."""
    marked = _label(members, labels)
    sizes = marked.groupBy("bucket", "component").count()
    largest = sizes.groupBy("bucket").agg(F.max(F.struct("count", "component")).alias("top"), F.count("*").alias("parts"))
    spread = largest.where("parts > 1").select("bucket", F.col("top.component").alias("main"))
    return marked.join(spread, "bucket").where("component <> main").select("main", "id", "component").distinct()


def compare_sets(table: pa.Table, percent: int) -> pa.Table:
    """Links from the queries of a block to its rows, one for each component they reach."""
    query = table.column("query").to_numpy()
    ids, parts = table.column("id").to_numpy(), table.column("component").to_numpy()
    sets = table.column("items").combine_chunks()
    sizes, items = sets.value_lengths().to_numpy(), sets.flatten().to_numpy().view(_U64)
    ends = np.cumsum(sizes)
    rows = np.flatnonzero(~query)
    row_items = np.concatenate([items[ends[k] - sizes[k] : ends[k]] for k in rows]) if len(rows) else items[:0]
    firsts = np.cumsum(sizes[rows]) - sizes[rows]
    links = []
    for k in np.flatnonzero(query) if len(rows) else ():
        own = items[ends[k] - sizes[k] : ends[k]]
        place = np.minimum(np.searchsorted(own, row_items), len(own) - 1)
        shared = np.add.reduceat((own[place] == row_items).astype(np.int64), firsts)
        near = (100 * shared >= percent * (sizes[rows] + sizes[k] - shared)) & (parts[rows] != parts[k])
        hits = rows[near]
        links += [(ids[k], ids[hits[j]]) for j in np.unique(parts[hits], return_index=True)[1]]
    return pa.table({"a": pa.array([a for a, _ in links], pa.int64()), "b": pa.array([b for _, b in links], pa.int64())})


def link_outliers(outliers: DataFrame, labelled: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Links between outliers and all texts of their main component, and among its outliers.

    A component can hold a large part of all texts, so they find its number of blocks by its id and
    a salt, and no task gets all of them.
    """
    inside = labelled.select(F.col("component").alias("main"), "id", "component", F.lit(False).alias("query"))
    rows = inside.unionByName(outliers.withColumn("query", F.explode(F.array(F.lit(False), F.lit(True)))))
    blocks = lambda n: F.ceil(n / BLOCK_ROWS)
    sizes = rows.groupBy("main").agg(blocks(F.count_if(~F.col("query"))).alias("row_blocks"), blocks(F.count_if("query")).alias("query_blocks"))
    counts = sizes.where("query_blocks > 0").withColumn("salt", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(SALTS - 1).cast("long"))))
    placed = rows.withColumn("salt", F.pmod(F.xxhash64("id", F.lit(SALTS)), F.lit(SALTS))).join(counts, ["main", "salt"])
    own = lambda count: F.array(F.pmod(F.xxhash64("id"), F.col(count)))
    every = lambda count: F.sequence(F.lit(0).cast("long"), F.col(count) - 1)
    placed = placed.withColumn("i", F.explode(F.when(F.col("query"), every("row_blocks")).otherwise(own("row_blocks"))))
    placed = placed.withColumn("j", F.explode(F.when(F.col("query"), own("query_blocks")).otherwise(every("query_blocks"))))
    columns = placed.select("main", "id", "component", "query", "i", "j")
    return columns.join(sets, "id").groupBy("main", "i", "j").applyInArrow(lambda t: compare_sets(t, percent), "a long, b long")


def link_near_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = 5, percent: int = 75) -> DataFrame:
    """Group documents whose sets of ``shingle``-word runs are at least ``percent`` similar.

    Returns ``id_col``, ``n_shingles``, ``component_id`` (smallest id reachable over links) and
    ``kept`` (true for that document). Only A to Z are lower-cased. A text with fewer words
    counts as one shingle. Null, empty and blank texts have no shingles and link with nothing.
    Rows that repeat an id share its result. A row without an id belongs to the group of the
    documents with an equal set, if any, and is kept otherwise. Other columns are ignored.
    """
    sketches = materialise(sketch_documents(docs, id_col, text_col, shingle), "sketches")
    prints = ["n_shingles", "print_a", "print_b"]
    filled = sketches.where("n_shingles > 0")
    classes = materialise(filled.groupBy(*prints).agg(F.min("id").alias("id"), F.first("bands").alias("bands")), "classes")

    hashed = classes.where("id is not null").select("id", F.explode("bands").alias("bucket"))
    shared = hashed.groupBy("bucket").agg(F.count("*").alias("size")).where("size > 1")
    members = materialise(hashed.join(shared, "bucket"), "buckets")
    reach = members.groupBy("id").agg(F.sum("size").alias("reach"))
    leaders = members.join(reach, "id").groupBy("bucket").agg(F.max_by("id", F.struct("reach", "id")).alias("leader"))
    pairs = members.join(leaders, "bucket").where("id <> leader")
    pairs = materialise(pairs.select(F.least("leader", "id").alias("a"), F.greatest("leader", "id").alias("b")).distinct(), "pairs")
    sets = shingle_sets(docs, members.select("id"), id_col, text_col, shingle)
    links = materialise(confirm(pairs, sets, percent), "confirmed")
    labels = components(links)
    outliers = materialise(find_outliers(members, labels), "outliers")
    if not outliers.isEmpty():
        labelled = _label(members.select("id").distinct(), labels)
        more = materialise(link_outliers(outliers, labelled, sets, percent), "confirmed")
        labels = components(links.union(more))

    grouped = _label(classes, labels).select(*prints, "component")
    out = sketches.join(grouped, prints, "left")
    component = F.coalesce("component", "id")
    return out.select(F.col("id").alias(id_col), "n_shingles", component.alias("component_id"), F.col("id").eqNullSafe(component).alias("kept"))


def drop_near_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with one document of each near-duplicate group, all columns unchanged."""
    dropped = link_near_copies(docs, id_col, text_col).where("not kept").select(F.col(id_col).alias("dropped_id")).distinct()
    return docs.join(dropped, docs[id_col] == dropped["dropped_id"], "left_anti")


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate groups of all documents: five-word shingles, similarity 0.75 or more."""
    return link_near_copies(load(spark, data_dir, "documents"))
