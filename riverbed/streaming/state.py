"""Versioned tables on shared storage: state and output of ``foreachBatch`` jobs."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_if_exists(spark: SparkSession, path: str) -> DataFrame | None:
    """The Parquet table at ``path``, or None when nothing was written there yet."""
    try:
        return spark.read.parquet(path)
    except AnalysisException as err:
        # A folder without any data file was written from an empty table.
        if err.getCondition() not in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            raise
        return None


class VersionedTable:
    """One full copy of a table per micro-batch id, plus a log of written versions."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def path(self, version: int) -> str:
        return f"{self.root}/v={version}"

    def write(self, df: DataFrame, version: int) -> None:
        df.write.mode("overwrite").parquet(self.path(version))
        marker = self.spark.createDataFrame([(int(version),)], "version long")
        marker.write.mode("overwrite").parquet(f"{self.root}/_versions/v={version}")

    def read(self, version: int) -> DataFrame | None:
        if version < 0:
            return None
        return read_if_exists(self.spark, self.path(version))

    def latest_version(self) -> int | None:
        log = read_if_exists(self.spark, f"{self.root}/_versions")
        if log is None:
            return None
        row = log.agg(F.max("version").alias("v")).first()
        return None if row is None or row["v"] is None else int(row["v"])

    def before(self, batch_id: int) -> DataFrame | None:
        """The state a micro-batch starts from: the newest version below ``batch_id``."""
        found = self.read(batch_id - 1)
        if found is not None or batch_id <= 0:
            return found
        log = read_if_exists(self.spark, f"{self.root}/_versions")
        if log is None:
            return None
        row = log.filter(F.col("version") < batch_id).agg(F.max("version").alias("v")).first()
        return None if row is None or row["v"] is None else self.read(int(row["v"]))

    def latest(self) -> DataFrame | None:
        v = self.latest_version()
        return None if v is None else self.read(v)


class BatchOutput:
    """Per-batch output folders ``batch=<id>``, overwritten when a batch is replayed."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def write(self, df: DataFrame, batch: int | str) -> None:
        df.write.mode("overwrite").parquet(f"{self.root}/batch={batch}")

    def read(self) -> DataFrame | None:
        found = read_if_exists(self.spark, self.root)
        return None if found is None else found.drop("batch")
