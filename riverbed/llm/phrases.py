"""Phrases of two to four words that occur together more often than their parts suggest.

Counting follows Toivonen. A sample proposes the frequent phrases. One pass over all texts then counts
every word and every phrase whose two shorter parts were proposed: these are the proposed phrases and
their negative border, the smallest phrases that the sample left out. If one of the border turns out to
be frequent, longer phrases may have been missed; a further pass counts just those, until no border
phrase is new. As phrases have at most four words, that takes three such passes at most.

Most border phrases are rare, so these passes count 64-bit keys instead of texts. Two phrases with one
key can only raise its count, so no frequent phrase is lost, and a last pass counts the texts of the
frequent keys exactly. Sets of keys are sent to the tasks as a bit sieve of bounded size; what passes it
by accident is counted for nothing and never affects the result.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riverbed.llm.batches import materialise, text_slices
from riverbed.llm.words import hash_words, mix
from riverbed.session import ship_code
from riverbed.tables import load

LONGEST = 4
MIN_COUNT = 30
SAMPLE = 0.1
COVERED_PERCENT = 80
PER_LANG = 2000
NO_LANG = "und"
SLICE_BYTES = 1 << 22
# The sieve takes 16 bits for each proposed phrase, within these bounds.
SIEVE_BITS = (1 << 15, 1 << 27)
BITMAP_BITS = 1 << 15
# Frequent words are looked up by many phrases, so each has this many copies in those joins.
SPREAD = 16

SPACES = np.isin(np.arange(256), [9, 32])
BREAKS = np.isin(np.arange(256), list(b".,;:!?\n\x0b\x0c\r"))
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32
# The top bits of a key hold the number of words, less one.
SIZE_SHIFT = 62


class Sieve(NamedTuple):
    """A bit for each known phrase, at its key modulo the number of bits."""

    bits: np.ndarray

    def has(self, keys: np.ndarray) -> np.ndarray:
        at = (keys & np.uint64(len(self.bits) * 8 - 1)).astype(np.int64)
        return (self.bits[at >> 3] >> (at & 7).astype(np.uint8) & 1).astype(bool)


def _known(sieve: Sieve | None, keys: np.ndarray) -> np.ndarray:
    return np.ones(len(keys), bool) if sieve is None else sieve.has(keys)


def _firsts(codes: np.ndarray, size: int) -> np.ndarray:
    """Where each code occurs first."""
    first = np.empty(size, np.int64)
    first[codes[::-1]] = np.arange(len(codes) - 1, -1, -1)
    return first


class Counts(NamedTuple):
    """Phrases of one length in a slice of texts: their keys, counts and first places."""

    size: int
    keys: np.ndarray
    n: np.ndarray
    first: np.ndarray


def _split_words(texts: list[str]) -> tuple[np.ndarray, np.ndarray, pa.DictionaryArray]:
    """Every word's piece number, its hash, and the lower-cased words themselves."""
    data = LOWER[np.frombuffer("\n".join(texts).encode(), np.uint8)]
    breaks = BREAKS[data]
    inside = ~(breaks | SPACES[data])
    starts, hashes = hash_words(np.where(inside, data, np.uint8(32)))
    pieces = np.cumsum(breaks, dtype=np.int32)[starts]
    ends = np.flatnonzero(inside & ~np.append(inside[1:], False)) + 1
    offsets = np.concatenate(([0], np.cumsum(ends - starts))).astype(np.int32)
    words = pa.StringArray.from_buffers(len(starts), pa.py_buffer(offsets), pa.py_buffer(data[inside]))
    return pieces, hashes, words.dictionary_encode()


def slice_counts(pieces: np.ndarray, hashes: np.ndarray, words: pa.DictionaryArray, longest: int, sieve: Sieve | None, counted: Sieve | None, seed: int) -> list[Counts]:
    """Counts of the phrases whose parts one word shorter are both known to ``sieve``.

    Phrases that ``counted`` admits in the same way are left out: an earlier pass had them. Without
    ``counted`` words are counted too.
    """
    total = len(pieces)
    if not total:
        return []
    sized = lambda keys, size: keys >> np.uint64(2) | np.uint64(size - 1 << SIZE_SHIFT)
    word = words.indices.to_numpy().astype(np.int64)
    word_keys = mix(hashes ^ np.uint64(seed))
    codes, n_codes = word, len(words.dictionary)
    first = _firsts(word, n_codes)
    keys = sized(word_keys[first], 1)
    out = [] if counted else [Counts(1, keys, np.bincount(word, minlength=n_codes), first)]
    known = _known(sieve, keys)[word]
    before = counted.has(keys)[word] if counted else np.zeros(total, bool)
    for size in range(2, longest + 1):
        whole = pieces[: total - size + 1] == pieces[size - 1 :]
        at = np.flatnonzero(whole & known[: len(whole)] & known[1 : len(whole) + 1])
        if not len(at):
            break
        found, pairs = pd.factorize(codes[at] * n_codes + word[at + size - 1])
        first = at[_firsts(found, len(pairs))]
        keys = sized(mix(keys[codes[first]] * np.uint64(0x9E3779B97F4A7C15) + word_keys[first + size - 1]), size)
        fresh = ~(before[first] & before[first + 1])
        out.append(Counts(size, keys[fresh], np.bincount(found, minlength=len(pairs))[fresh], first[fresh]))
        known, before, codes = np.zeros(total, bool), np.zeros(total, bool), np.zeros(total, np.int64)
        known[at] = _known(sieve, keys)[found]
        before[at] = (counted.has(keys) & ~fresh)[found] if counted else False
        codes[at] = found
    return out


def _by_lang(batches):
    """The words of each language in slices of the texts, with a number for the language."""
    for part in text_slices(batches, "text", SLICE_BYTES):
        langs = part.column("lang").to_pylist()
        for lang in sorted(set(langs)):
            texts = part.column("text").filter(pa.array([one == lang for one in langs])).to_pylist()
            yield lang, int(pd.util.hash_array(np.array([lang], object))[0]), _split_words(texts)


def count_keys(docs: DataFrame, longest: int, min_count: int, sieve: Sieve | None = None, counted: Sieve | None = None) -> DataFrame:
    """Keys (``key``) of the phrases that :func:`slice_counts` admits and that occur ``min_count`` times."""

    def run(batches):
        for _, seed, words in _by_lang(batches):
            for counts in slice_counts(*words, longest, sieve, counted, seed):
                yield pa.RecordBatch.from_arrays([pa.array(counts.keys.view(np.int64)), pa.array(counts.n.astype(np.int64))], names=["key", "n"])

    ship_code(docs.sparkSession)
    totals = docs.mapInArrow(run, "key long, n long").groupBy("key").agg(F.sum("n").alias("n"))
    return materialise(totals.where(F.col("n") >= min_count).select("key"), "phrase-keys")


def count_texts(docs: DataFrame, longest: int, frequent: Sieve) -> DataFrame:
    """Exact counts of the phrases whose keys are ``frequent``; size 0 holds all words of a language."""

    def run(batches):
        names = ["lang", "phrase", "size", "n"]
        for lang, seed, words in _by_lang(batches):
            word, vocabulary = words[2].indices.to_numpy(), words[2].dictionary
            for size, keys, n, first in slice_counts(*words, longest, frequent, None, seed):
                if size == 1:
                    yield pa.RecordBatch.from_arrays([pa.array([lang]), pa.nulls(1, pa.string()), pa.array([0], pa.int32()), pa.array([n.sum()], pa.int64())], names=names)
                kept = frequent.has(keys)
                parts = [vocabulary.take(pa.array(word[first[kept] + k])) for k in range(size)]
                phrases = pc.binary_join_element_wise(*parts, " ")
                columns = [pa.array([lang] * len(phrases), pa.string()), phrases, pa.array(np.full(len(phrases), size, np.int32))]
                yield pa.RecordBatch.from_arrays([*columns, pa.array(n[kept].astype(np.int64))], names=names)

    ship_code(docs.sparkSession)
    counts = docs.mapInArrow(run, "lang string, phrase string, size int, n long")
    return counts.groupBy("lang", "phrase", "size").agg(F.sum("n").alias("n"))


def key_bits(keys: DataFrame, size: int) -> np.ndarray:
    """A row of ``size`` bits, packed, with those of every ``key`` set."""
    bit = F.col("key").bitwiseAND(F.lit(size - 1)) + 1
    rows = keys.groupBy(F.bitmap_bucket_number(bit).alias("bucket")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(bit)).alias("bits"))
    bits = np.zeros(size // 8, np.uint8)
    for bucket, part in rows.collect():
        bits[(bucket - 1) * BITMAP_BITS // 8 :][: BITMAP_BITS // 8] = np.frombuffer(part, np.uint8)
    return bits


def frequent_phrases(docs: DataFrame, min_count: int = MIN_COUNT, sample: float = SAMPLE, longest: int = LONGEST) -> DataFrame:
    """Exact counts ``n`` of all phrases that occur ``min_count`` times, per ``lang``; size 0 has all words."""
    rows = docs.select(F.coalesce("lang", F.lit(NO_LANG)).alias("lang"), F.coalesce("text", F.lit("")).alias("text"))
    # A lower threshold than the sample's share makes up for chance.
    proposed = count_keys(rows.sample(sample, 1), longest - 1, max(2, int(0.7 * sample * min_count)))
    size = min(max(1 << (16 * proposed.count()).bit_length(), SIEVE_BITS[0]), SIEVE_BITS[1])
    counted, sieve = None, Sieve(key_bits(proposed, size))
    frequent = np.zeros(size // 8, np.uint8)
    while True:
        keys = count_keys(rows, longest, min_count, sieve, counted)
        frequent |= key_bits(keys, size)
        extended = key_bits(keys.where(F.shiftrightunsigned("key", SIZE_SHIFT) + 1 < longest), size)
        if not (extended & ~sieve.bits).any():
            break
        counted, sieve = sieve, Sieve(sieve.bits | extended)
    exact = count_texts(rows, longest, Sieve(frequent))
    return materialise(exact.where((F.col("n") >= min_count) | (F.col("size") == 0)), "frequent-phrases")


def _part(start: Column | int, size: Column | int) -> Column:
    return F.array_join(F.slice("words", start, size), " ")


def score_phrases(frequent: DataFrame) -> DataFrame:
    """``lang``, ``phrase``, ``a``, ``l``, ``r`` and ``score`` of phrases that no longer one stands for."""
    counts = frequent.where("size > 0")
    phrases = counts.where("size > 1").select("lang", "phrase", "size", F.col("n").alias("a"), F.split("phrase", " ").alias("words"))
    cuts = phrases.withColumn("k", F.explode(F.sequence(F.lit(1), F.col("size") - 1)))
    copy = F.pmod(F.xxhash64("phrase"), F.lit(SPREAD)).cast("int")
    cuts = cuts.select("lang", "phrase", "a", "k", _part(F.lit(1), F.col("k")).alias("first"), _part(F.col("k") + 1, F.col("size") - F.col("k")).alias("rest"), copy.alias("copy"))
    # Sizes are estimated from the stored file, which is far smaller than these rows, so a broadcast is ruled out.
    copies = counts.withColumn("copy", F.explode(F.sequence(F.lit(0), F.lit(SPREAD - 1))))
    for part, count in (("first", "l"), ("rest", "r")):
        cuts = cuts.join(copies.select("lang", F.col("phrase").alias(part), "copy", F.col("n").alias(count)).hint("merge"), ["lang", part, "copy"])
    score = F.expr("(cast(a as decimal(25,0)) * 2000000) div (cast(l as decimal(20,0)) + r)").alias("score")
    scored = cuts.groupBy("lang", "phrase", "a").agg(F.min(F.struct(score, "k", "l", "r")).alias("cut"))

    longer = phrases.where("size > 2").withColumn("inner", F.explode(F.sequence(F.lit(2), F.col("size") - 1)))
    longer = longer.withColumn("start", F.explode(F.sequence(F.lit(1), F.col("size") - F.col("inner") + 1)))
    cover = longer.groupBy("lang", _part(F.col("start"), F.col("inner")).alias("phrase")).agg(F.max("a").alias("cover"))
    covered = F.col("cover").cast("decimal(25,0)") * 100 >= F.col("a").cast("decimal(25,0)") * COVERED_PERCENT
    kept = scored.join(cover.hint("merge"), ["lang", "phrase"], "left").where(~F.coalesce(covered, F.lit(False)))
    return kept.select("lang", "phrase", "a", "cut.l", "cut.r", "cut.score")


def collocations(docs: DataFrame, per_lang: int = PER_LANG, min_count: int = MIN_COUNT, sample: float = SAMPLE) -> DataFrame:
    """The best phrases of each language: ``lang``, ``rank``, ``phrase``, ``a``, ``l``, ``r``, ``n`` and ``score``.

    ``docs`` has ``lang`` and ``text``; other columns are ignored. A missing language is ``und``. Null,
    empty and blank texts have no words, and a table without words has no phrases. Repeated texts
    count as often as they occur. Ties in ``score`` go to the more frequent phrase, then to the
    first in byte order.
    """
    frequent = frequent_phrases(docs, min_count, sample)
    words = frequent.where("size = 0").select("lang", F.col("n"))
    best = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    ranked = score_phrases(frequent).withColumn("rank", F.row_number().over(best).cast("long")).where(F.col("rank") <= per_lang)
    return ranked.join(words, "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score")


def document_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """The best phrases of all documents, per language."""
    return collocations(load(spark, data_dir, "documents"))
