"""Reading a database table in parallel ranges of a numeric column.

Connection settings are always arguments. The range bounds come from one small query
(``min`` and ``max`` of the column), then Spark opens ``num_partitions`` connections,
each reading one stride of the column. SQL nulls stay null.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

STUDENT_COLUMNS = ["stuid", "stuname", "stuaddr", "stusex"]


def column_bounds(spark: SparkSession, url: str, table: str, column: str, properties: dict) -> tuple[int, int] | None:
    """``(min, max)`` of ``column``, or None for an empty table."""
    query = f"(SELECT MIN({column}) AS lo, MAX({column}) AS hi FROM {table}) bounds"
    row = spark.read.jdbc(url, query, properties=properties).first()
    if row is None or row[0] is None:
        return None
    return int(row[0]), int(row[1])


def read_table_parallel(
    spark: SparkSession,
    url: str,
    table: str,
    column: str,
    num_partitions: int,
    properties: dict,
    columns: list[str] | None = None,
) -> DataFrame:
    """Read ``table`` with ``num_partitions`` range reads over ``column``."""
    bounds = column_bounds(spark, url, table, column, properties)
    if bounds is None:
        df = spark.read.jdbc(url, table, properties=properties)
    else:
        lo, hi = bounds
        df = spark.read.jdbc(
            url,
            table,
            column=column,
            lowerBound=lo,
            upperBound=hi + 1,
            numPartitions=max(1, num_partitions),
            properties=properties,
        )
    wanted = columns or df.columns
    lower = {c.lower(): c for c in df.columns}
    return df.select(*[df[lower[c.lower()]].alias(c) for c in wanted])


def read_students(spark: SparkSession, url: str, table: str, properties: dict, num_partitions: int = 8) -> DataFrame:
    """The four student columns, read in parallel ranges of ``stuid``."""
    return read_table_parallel(spark, url, table, "stuid", num_partitions, properties, STUDENT_COLUMNS)
