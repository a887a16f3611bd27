"""From raw documents to token ids: the stages of a training corpus, in order.

Each stage takes ``(spark, docs, data_dir)`` and works on all documents that the stage before it
kept. Its result is written to the shared scratch folder and read again, so a lost executor or a
failed stage never repeats the earlier ones. All stages but the last return the columns of the
documents table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riverbed.llm.batches import materialise
from riverbed.llm.budgets import count_words, document_levels, mix_sources
from riverbed.llm.chunked_bpe import encode
from riverbed.llm.credentials import redact_secrets
from riverbed.llm.fertility import keep_good
from riverbed.llm.near_copies import drop_near_copies
from riverbed.tables import load

MIXED_SHARE = 0.8


def quality_rules(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Reject short, repetitive and garbled documents."""
    return keep_good(docs)


def near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return drop_near_copies(docs)


def secret_scan(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace secrets by a placeholder; every document stays."""
    return redact_secrets(docs)


def source_mix(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Select most of the corpus with its sources in balance, each document at most once."""
    mixed = mix_sources(docs, document_levels(), count_words(F.col("text")), share=MIXED_SHARE, epochs=1)
    return mixed.select(*docs.columns)


def token_ids(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Encode every document: ``doc_id``, ``n_tokens`` and ``ids``."""
    return encode(docs).select("doc_id", F.size("ids").cast("long").alias("n_tokens"), "ids")


STAGES = [
    ("quality rules", quality_rules),
    ("near duplicates", near_duplicates),
    ("secret scan", secret_scan),
    ("source mix", source_mix),
    ("token ids", token_ids),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents table."""
    docs = load(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = materialise(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
