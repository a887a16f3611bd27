"""Word counting over the text feed, in batch.

Two tokenizations exist (see :mod:`riverbed.functions.text`): comma tokens that keep
empty tokens (batch counts) and word tokens split on non-word runs (running counts).
Counting is a grouped aggregate with a map-side partial step, so a hot word costs one row
per map task in the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riverbed import tables
from riverbed.functions.text import comma_tokens, word_tokens
from riverbed.operators.grouping import add_counts, group_fold
from riverbed.operators.ordered import BLOCK, add_blocks, running_count


def _lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.load(spark, data_dir, "text_feed")


def comma_token_rows(lines: DataFrame) -> DataFrame:
    return lines.select(F.explode(comma_tokens("value")).alias("word"))


def word_count_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Occurrences of each lower-cased comma token, empty token included."""
    return comma_token_rows(_lines(spark, data_dir)).groupBy("word").agg(F.count(F.lit(1)).alias("n"))


def word_count_reduce_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """The same counts, folded per word group by a user function that adds the counts."""
    pairs = comma_token_rows(_lines(spark, data_dir)).withColumn("one", F.lit(1).cast("bigint"))
    return group_fold(pairs, ["word"], "one", add_counts, "n", "bigint")


def word_occurrences(lines: DataFrame) -> DataFrame:
    """One row per word occurrence of the non-empty lines: line_id, recv_ts, pos, word."""
    kept = lines.filter(F.col("value") != F.lit(""))
    return kept.select("line_id", "recv_ts", F.posexplode(word_tokens("value")).alias("p", "word")).select(
        "line_id", "recv_ts", (F.col("p") + 1).cast("int").alias("pos"), "word"
    )


def running_word_counts(lines: DataFrame, bounds: DataFrame | None = None) -> DataFrame:
    """Each word occurrence with its count so far in arrival order (recv_ts, line_id, pos)."""
    words = add_blocks(word_occurrences(lines), "recv_ts", bounds_from=bounds)
    counted = running_count(words, ["recv_ts", "line_id", "pos"], "running_n", keys=["word"])
    return counted.drop(BLOCK).select("line_id", "pos", "word", "running_n")


def word_count_running_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running word count over the whole feed (batch form)."""
    lines = _lines(spark, data_dir)
    return running_word_counts(lines, lines.select("recv_ts"))


def word_totals(lines: DataFrame) -> DataFrame:
    """Occurrences of each word token over all non-empty lines."""
    return word_occurrences(lines).groupBy("word").agg(F.count(F.lit(1)).alias("n"))


def lines_containing(spark: SparkSession, data_dir: str, s: str = "scala") -> DataFrame:
    """Lines passed through an identity per-partition map, kept when they contain ``s``."""
    from riverbed.operators.user_functions import identity_partitions, map_partitions

    lines = _lines(spark, data_dir).select("line_id", "recv_ts", "value")
    mapped = map_partitions(lines, identity_partitions)
    return mapped.filter(F.col("value").contains(s))
