"""Arrow helpers shared by the operators that run NumPy code inside Spark tasks."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from riverbed.session import fresh_dir, ship_code

SLICE_BYTES = 1 << 20


def text_slices(batches: Iterator[pa.RecordBatch], column: str, max_bytes: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut batches so that each slice holds about ``max_bytes`` of text, or one longer text.

    Working memory then follows the longest text and not the number of rows in a batch.
    """
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        ends = np.cumsum(sizes, dtype=np.int64)
        start, done = 0, 0
        while start < batch.num_rows:
            stop = max(start + 1, int(np.searchsorted(ends, done + max_bytes, "right")))
            yield batch.slice(start, stop - start)
            start, done = stop, int(ends[stop - 1])


def map_texts(df: DataFrame, text_col: str, schema: str, fn: Callable[[pa.RecordBatch], dict]) -> DataFrame:
    """Run ``fn`` on slices of ``df`` in Arrow tasks; it returns one value list per output column."""
    from pyspark.sql.pandas.types import to_arrow_schema
    from pyspark.sql.types import StructType

    ship_code(df.sparkSession)
    target = to_arrow_schema(StructType.fromDDL(schema))

    def typed(values, kind: pa.DataType) -> pa.Array:
        # Stated types, because a slice with only empty lists does not tell its own.
        return values.cast(kind) if isinstance(values, pa.Array) else pa.array(values, kind)

    def run(batches):
        for part in text_slices(batches, text_col):
            columns = fn(part)
            yield pa.RecordBatch.from_arrays([typed(columns[f.name], f.type) for f in target], schema=target)

    return df.mapInArrow(run, schema)


def materialise(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` to the shared scratch folder and read it back.

    The stored table cuts the lineage, survives lost executors and carries real sizes, so
    later joins are planned from them.
    """
    path = fresh_dir(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Path of a vocabulary file in ``folder``, by default the folder that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)
