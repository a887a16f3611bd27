"""Cache-node discovery documents: the distinct endpoints each document lists.

A document is a JSON object whose ``shardInfo`` string lists ``host:port`` endpoints
separated by single spaces. A document with a bad endpoint (an empty piece from a double
or leading space, no port, or a port that is not a 32-bit integer) contributes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riverbed import tables
from riverbed.functions.fields import is_int32, split_like_java


def endpoints(docs: DataFrame) -> DataFrame:
    """Distinct ``(doc_id, host, port)`` of the valid documents."""
    # Read as the only element of an array, so that text after the object makes it invalid.
    wrapped = F.concat(F.lit("["), F.col("body"), F.lit("]"))
    parsed_body = F.from_json(wrapped, "array<struct<shardInfo string>>", {"allowSingleQuotes": "false"})
    info = F.when(F.size(parsed_body) == 1, F.get(parsed_body, F.lit(0)).getField("shardInfo"))
    pieces = split_like_java(info, " ")
    parsed = docs.select("doc_id", pieces.alias("pieces")).filter(F.size("pieces") > 0)

    def piece_ok(p):
        parts = split_like_java(p, ":")
        return (p != F.lit("")) & (F.size(parts) >= 2) & is_int32(parts.getItem(1))

    valid = parsed.filter(F.forall("pieces", piece_ok))
    exploded = valid.select("doc_id", F.explode("pieces").alias("piece"))
    parts = split_like_java(F.col("piece"), ":")
    return exploded.select(
        "doc_id", parts.getItem(0).alias("host"), parts.getItem(1).try_cast("int").alias("port")
    ).distinct()


def cache_node_endpoints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct host and port endpoints of each discovery document."""
    return endpoints(tables.load(spark, data_dir, "node_docs"))
