"""User functions over whole partitions and over rows after a once-per-task setup.

Functions receive Arrow record batches, which keep every value as it is (a long column with
nulls would lose digits in pandas).
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

from riverbed.session import ship_code

PartitionFn = Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]


def identity_partitions(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A partition function that returns its input."""
    yield from batches


def map_partitions(df: DataFrame, fn: PartitionFn, schema: str | None = None) -> DataFrame:
    """Run ``fn`` over each partition's Arrow batches; the schema defaults to the input's."""
    ship_code(df.sparkSession)
    return df.mapInArrow(fn, schema or df.schema)


def map_with_setup(
    df: DataFrame,
    setup: Callable[[], object],
    fn: Callable[[object, pa.RecordBatch], pa.RecordBatch],
    schema: str | None = None,
) -> DataFrame:
    """Call ``setup()`` once per task (it may read ``TaskContext``), then ``fn(ctx, batch)``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ctx = setup()
        for batch in batches:
            yield fn(ctx, batch)

    ship_code(df.sparkSession)
    return df.mapInArrow(run, schema or df.schema)
