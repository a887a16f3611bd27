"""Byte-level BPE encoding of texts of any length, and decoding.

Long texts are cut into chunks that overlap. Each chunk is pre-tokenised on its own, in
parallel. Its first pre-tokens may be wrong, because it begins in the middle of one, but from the
first boundary that both neighbours have in their overlap they agree. There the chunks are
stitched, and the pieces between the stitches are encoded in parallel. Where an overlap has no
common boundary (one run of letters longer than the overlap, say) the rest of the text stays in
one piece, so that results never depend on the chunks. Short texts are a single piece.
Decoding concatenates the bytes of the tokens.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riverbed.llm.batches import map_texts, tokenizer_file
from riverbed.llm.fertility import BYTE_VOCABULARY, SPLIT_PATTERN, encode_text, rank_encoder
from riverbed.session import ship_code
from riverbed.tables import load

CHUNK_CHARS = 1 << 16
OVERLAP_CHARS = 1 << 10
# Pre-tokens that end this close to the end of a chunk could be longer in the whole text.
UNSURE_CHARS = 8


@lru_cache(maxsize=1)
def _splitter():
    import regex

    return regex.compile(SPLIT_PATTERN)


def boundaries(text: str) -> np.ndarray:
    """Offsets where a pre-token ends, except after white space.

    The split pattern looks one character past white space, so cutting there could change how
    the piece before the cut is split.
    """
    ends = [m.end() for m in _splitter().finditer(text)]
    return np.array([e for e in ends if not text[e - 1].isspace()], np.int64)


def cut_chunks(texts: DataFrame, chunk: int, overlap: int) -> DataFrame:
    """One row per chunk (``key``, ``chunk``, ``last``, ``text``) of ``texts`` (``key``, ``text``)."""

    def run(batches):
        for batch in batches:
            for k in range(batch.num_rows):
                text = batch.column("text")[k].as_py()
                starts = range(0, len(text), chunk)
                columns = [[batch.column("key")[k].as_py()] * len(starts), list(starts), [s + chunk >= len(text) for s in starts], [text[s : s + chunk + overlap] for s in starts]]
                yield pa.RecordBatch.from_arrays([pa.array(columns[0], pa.int64()), pa.array([s // chunk for s in starts], pa.int64()), pa.array(columns[2]), pa.array(columns[3])], names=["key", "chunk", "last", "text"])

    return texts.mapInArrow(run, "key long, chunk long, last boolean, text string")


def stitch(chunks: DataFrame, chunk: int, overlap: int) -> DataFrame:
    """Pieces (``key``, ``piece``, ``text``) that can be encoded alone, from overlapping chunks."""

    def ends(batch):
        head, tail = [], []
        for text, last in zip(batch.column("text").to_pylist(), batch.column("last").to_pylist()):
            found = boundaries(text)
            head.append(found[found <= overlap])
            tail.append(found[(found > chunk) & (found < len(text) - (0 if last else UNSURE_CHARS))] - chunk)
        return {**{c: batch.column(c) for c in ("key", "chunk", "last", "text")}, "head": head, "tail": tail}

    order = Window.partitionBy("key").orderBy("chunk")
    split = map_texts(chunks, "text", "key long, chunk long, last boolean, text string, head array<long>, tail array<long>", ends)
    meet = F.array_min(F.array_intersect(F.lag("tail").over(order), "head"))
    met = split.withColumn("start", F.when(F.col("chunk") == 0, 0).otherwise(meet)).drop("head", "tail")
    broken = F.max(F.col("start").isNull()).over(order)
    whole = met.withColumn("start", F.when(~broken, F.col("start")))
    piece = F.last(F.when(F.col("start").isNotNull(), F.col("chunk")), ignorenulls=True).over(order)
    whole = whole.withColumn("piece", piece).withColumn("stop", F.lead("start").over(order))
    # A chunk contributes its own characters, less those before its stitch, plus the overlap up to the next stitch.
    begin = F.coalesce("start", F.lit(0))
    part = F.col("text").substr((begin + 1).cast("int"), F.when(F.col("last"), F.length("text")).otherwise(chunk + F.coalesce("stop", F.lit(0)) - begin).cast("int"))
    parts = whole.select("key", "piece", F.struct("chunk", part.alias("text")).alias("part"))
    joined = parts.groupBy("key", "piece").agg(F.sort_array(F.collect_list("part")).alias("parts"))
    return joined.select("key", "piece", F.array_join("parts.text", "").alias("text"))


def encode_pieces(pieces: DataFrame, path: str) -> DataFrame:
    """Add ``ids`` to rows with ``key``, ``piece`` and ``text``."""

    def run(batch):
        ids = [encode_text(t or "", path).astype(np.int32) for t in batch.column("text").to_pylist()]
        return {"key": batch.column("key"), "piece": batch.column("piece"), "ids": ids}

    return map_texts(pieces.select("key", "piece", "text"), "text", "key long, piece long, ids array<int>", run)


def encode(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", ranks: str | None = None, chunk: int = CHUNK_CHARS, overlap: int = OVERLAP_CHARS) -> DataFrame:
    """Token ids of every text: ``id_col`` and ``ids``, equal to encoding the whole text at once.

    Special tokens are ordinary text. Null and empty texts have no ids. Texts longer than
    ``chunk`` characters are encoded in parallel; they need distinct ids that are not null, and
    equal rows are encoded once and returned as often as they occur. Other columns are ignored.
    """
    path = ranks or tokenizer_file(BYTE_VOCABULARY)
    ship_code(docs.sparkSession)
    rows = docs.select(F.col(id_col).cast("long").alias("key"), F.lit(0).cast("long").alias("piece"), F.col(text_col).alias("text"))
    is_long = F.coalesce(F.length("text") > chunk, F.lit(False))
    short = encode_pieces(rows.where(~is_long), path).select("key", "ids")
    long_rows = rows.where(is_long).groupBy("key", "text").agg(F.count("*").alias("copies"))
    return short.select(F.col("key").alias(id_col), "ids").unionByName(_encode_long(long_rows, path, chunk, overlap).withColumnRenamed("key", id_col))


def _encode_long(rows: DataFrame, path: str, chunk: int, overlap: int) -> DataFrame:
    named = rows.select("key", "copies", "text", F.xxhash64("key", "text").alias("name"))
    chunks = cut_chunks(named.select(F.col("name").alias("key"), "text"), chunk, overlap).repartition("key", "chunk")
    pieces = encode_pieces(stitch(chunks, chunk, overlap).repartition("key", "piece"), path)
    ids = pieces.groupBy("key").agg(F.sort_array(F.collect_list(F.struct("piece", "ids"))).alias("pieces"))
    ids = ids.select(F.col("key").alias("name"), F.flatten("pieces.ids").alias("ids"))
    times = F.explode(F.sequence(F.lit(1).cast("long"), "copies"))
    return named.drop("text").join(ids, "name").select("key", "ids", times.alias("copy")).drop("copy")


@lru_cache(maxsize=4)
def token_bytes(path: str) -> list[bytes]:
    """The bytes of each token id of a rank file."""
    encoder = rank_encoder(path)
    return [encoder.decode_single_token_bytes(i) for i in range(encoder.n_vocab)]


def decode(encoded: DataFrame, id_col: str = "doc_id", ranks: str | None = None) -> DataFrame:
    """Add ``decoded``, the concatenated bytes of ``ids``; a null list gives no bytes."""
    path = ranks or tokenizer_file(BYTE_VOCABULARY)
    ship_code(encoded.sparkSession)

    def run(batches):
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                part, table = batch.slice(at, 256), token_bytes(path)
                texts = [b"".join(map(table.__getitem__, ids or ())) for ids in part.column("ids").to_pylist()]
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(texts, pa.binary())], names=[*part.schema.names, "decoded"])

    return encoded.select(id_col, "ids").mapInArrow(run, f"`{id_col}` long, ids array<int>, decoded binary")


def encode_and_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode all documents, decode the ids, and return both results as digests."""
    decoded = decode(encode(load(spark, data_dir, "documents")))
    return decoded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"), F.sha2(F.array_join("ids", ","), 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))
