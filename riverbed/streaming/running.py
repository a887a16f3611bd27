"""Running a stream to the end of its available input, and where jobs keep their files."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

from riverbed.streaming.state import read_if_exists

# Counting the rows of the state costs one more lookup for each write, and nothing here reads that number.
STATE_STORE = {
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


@dataclass(frozen=True)
class Locations:
    """Where a job keeps its checkpoint, its state tables and its output."""

    checkpoint: str
    output: str

    @property
    def state(self) -> str:
        return f"{self.checkpoint}/state"


def run_available(stream_writer) -> None:
    """Run a stream to the end of its available input, its state in RocksDB files, not on the heap."""
    spark = SparkSession.active()
    before = {key: spark.conf.get(key, None) for key in STATE_STORE}
    for key, value in STATE_STORE.items():
        spark.conf.set(key, value)
    try:
        query = stream_writer.trigger(availableNow=True).start()
    finally:
        for key, value in before.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)
    query.awaitTermination()


def once_per_batch(process: Callable[[DataFrame, int], None]) -> Callable[[DataFrame, int], None]:
    """Wrap a ``foreachBatch`` function so its several actions read the micro-batch once.

    The batch is persisted (memory and disk) only while the function runs; a lost block is
    recomputed from the micro-batch's own lineage. An empty micro-batch (Spark runs one to
    advance a watermark) changes no state and writes nothing: the next batch starts from
    the newest state version below it.
    """

    def run(batch: DataFrame, batch_id: int) -> None:
        batch.persist(StorageLevel.MEMORY_AND_DISK)
        try:
            if not batch.isEmpty():
                process(batch, batch_id)
        finally:
            batch.unpersist()

    return run


def run_batches(stream: DataFrame, process: Callable[[DataFrame, int], None], checkpoint: str) -> None:
    """Hand every micro-batch that is available now to ``process``."""
    run_available(stream.writeStream.foreachBatch(once_per_batch(process)).option("checkpointLocation", checkpoint))


def append_to_files(stream: DataFrame, checkpoint: str, output: str) -> DataFrame:
    """Append the stream's rows to Parquet files, each once, and return all that were written so far."""
    run_available(stream.writeStream.format("parquet").option("checkpointLocation", checkpoint).option("path", output))
    found = read_if_exists(stream.sparkSession, output)
    return stream.sparkSession.createDataFrame([], stream.schema) if found is None else found
