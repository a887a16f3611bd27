"""Access to the raw input tables, one Parquet file or folder per table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def load(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read table ``name`` from ``data_dir``."""
    return spark.read.parquet(table_path(data_dir, name))


TABLES = [
    "tick_feed", "car_feed", "text_feed", "roster_lines", "mark_lines", "exam_scores",
    "class_members", "student_records", "node_docs",
]


def register_view(df: DataFrame, name: str, columns: list[str] | None = None) -> DataFrame:
    """Name ``df`` (a table or a stream) as a temporary view, optionally renaming its columns by position."""
    named = df.toDF(*columns) if columns else df
    named.createOrReplaceTempView(name)
    return named


def register_tables(spark: SparkSession, data_dir: str, names: list[str] | None = None) -> list[str]:
    """Register the input tables under their own names so SQL can query them."""
    chosen = names or TABLES
    for name in chosen:
        register_view(load(spark, data_dir, name), name)
    return chosen
