"""Writing rows through user code: ``open``, ``process`` per row, ``close``.

:func:`write_stream_with` runs a stream into any object with those three methods
(Spark's ``foreach`` sink); Spark calls ``open(partition_id, epoch_id)`` once per task
and micro-batch, so a writer can make each (partition, epoch) output replace-safe.
:class:`JsonLinesWriter` is such a writer for a mounted shared folder: each task writes
a temporary file and renames it into place only when the task succeeds.
"""

from __future__ import annotations

import json
import os

from pyspark.sql import DataFrame


class JsonLinesWriter:
    """One JSON-lines file per partition and micro-batch under ``root``."""

    def __init__(self, root: str):
        self.root = root.rstrip("/")
        self._handle = None
        self._path = None

    def open(self, partition_id: int, epoch_id: int) -> bool:
        folder = os.path.join(self.root, f"epoch={epoch_id}")
        os.makedirs(folder, exist_ok=True)
        self._path = os.path.join(folder, f"part-{partition_id:05d}.jsonl")
        self._handle = open(self._path + ".tmp", "w", encoding="utf-8")
        return True

    def process(self, row) -> None:
        self._handle.write(json.dumps(row.asDict(recursive=True), default=str, ensure_ascii=False) + "\n")

    def close(self, error) -> None:
        if self._handle is None:
            return
        self._handle.close()
        if error is None:
            os.replace(self._path + ".tmp", self._path)
        else:
            os.remove(self._path + ".tmp")


def write_stream_with(stream: DataFrame, writer, checkpoint: str) -> None:
    """Run ``stream`` to the end of its available input through ``writer``."""
    from riverbed.session import ship_code

    ship_code(stream.sparkSession)
    query = stream.writeStream.foreach(writer).option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()
