"""A store of JSON-lines files, read and written by user code through Spark's Python data source API.

Register it once per session with :func:`register_sources`. Then
``df.write.format("riverbed_jsonl").mode("append").save(folder)`` adds rows, and
``spark.read`` or ``spark.readStream`` with ``.format("riverbed_jsonl").schema(...).load(folder)`` gets them.

Every task writes a file of its own. The write is complete once its list of files stands in the
``_commits`` folder; files that no list names are never read, so a task or job that fails leaves no
rows. A stream's offset is the last list it has read. The lists also hold the smallest and largest
number of each column, by which a filter skips whole files. The folder may be a path or the URI of any
file system that pyarrow opens, and every worker must reach it.
"""

from __future__ import annotations

import io
import json
import math
import time
import uuid
from dataclasses import dataclass, field

from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.datasource import (
    DataSource, DataSourceReader, DataSourceStreamReader, DataSourceWriter, EqualTo, GreaterThan, GreaterThanOrEqual,
    InputPartition, LessThan, LessThanOrEqual, WriterCommitMessage,
)

FORMAT = "riverbed_jsonl"
# For each filter, whether a file with these bounds can hold a match.
_MAY_MATCH = {
    EqualTo: lambda low, high, value: low <= value <= high,
    GreaterThan: lambda low, high, value: high > value,
    GreaterThanOrEqual: lambda low, high, value: high >= value,
    LessThan: lambda low, high, value: low < value,
    LessThanOrEqual: lambda low, high, value: low <= value,
}


def _open_store(location: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(location) if "://" in location else (fs.LocalFileSystem(), location.removeprefix("file:"))


def _list(store: fs.FileSystem, folder: str, recursive: bool = False) -> list[str]:
    found = store.get_file_info(fs.FileSelector(folder, allow_not_found=True, recursive=recursive))
    return sorted(f.path for f in found if f.type == fs.FileType.File)


@dataclass
class _File(InputPartition, WriterCommitMessage):
    path: str
    bounds: dict = field(default_factory=dict)


def _committed(location: str, after: str = "", upto: str | None = None) -> list[_File]:
    """Files of the writes whose lists come after ``after``; an overwriting one hides those before it."""
    store, root = _open_store(location)
    files: list[_File] = []
    for path in _list(store, f"{root}/_commits"):
        name = path.rsplit("/", 1)[1]
        if name > after and (upto is None or name <= upto):
            with store.open_input_stream(path) as handle:
                commit = json.loads(handle.read())
            files = ([] if commit["overwrite"] else files) + [_File(f"{root}/{name}", bounds) for name, bounds in commit["files"]]
    return files


def _read_rows(location: str, path: str, names: list[str]):
    store, _ = _open_store(location)
    with io.TextIOWrapper(store.open_input_file(path), encoding="utf-8", newline="\n") as lines:
        for line in lines:
            if line.strip():
                record = json.loads(line)
                yield tuple(record.get(name) for name in names)


class _Reader(DataSourceReader):
    def __init__(self, location: str, names: list[str]):
        self.location, self.names, self.filters = location, names, []

    def pushFilters(self, filters):
        # Bounds only rule out files, so Spark still checks every row.
        for one in filters:
            if type(one) in _MAY_MATCH and len(one.attribute) == 1 and isinstance(one.value, (int, float)):
                self.filters.append((one.attribute[0], _MAY_MATCH[type(one)], one.value))
            yield one

    def partitions(self):
        store, root = _open_store(self.location)
        if not _list(store, f"{root}/_commits"):
            return [_File(path) for path in _list(store, root, recursive=True) if path.endswith(".jsonl")]
        may_match = lambda file: all(c not in file.bounds or test(*file.bounds[c], value) for c, test, value in self.filters)
        return [file for file in _committed(self.location) if may_match(file)]

    def read(self, partition):
        return _read_rows(self.location, partition.path, self.names)


class _StreamReader(DataSourceStreamReader):
    def __init__(self, location: str, names: list[str]):
        self.location, self.names = location, names

    def initialOffset(self):
        return {"commit": ""}

    def latestOffset(self):
        store, root = _open_store(self.location)
        return {"commit": max((path.rsplit("/", 1)[1] for path in _list(store, f"{root}/_commits")), default="")}

    def partitions(self, start, end):
        return _committed(self.location, start["commit"], end["commit"])

    def read(self, partition):
        return _read_rows(self.location, partition.path, self.names)


class _Writer(DataSourceWriter):
    def __init__(self, location: str, overwrite: bool):
        self.location, self.overwrite = location, overwrite

    def write(self, iterator):
        store, root = _open_store(self.location)
        store.create_dir(f"{root}/data")
        name, bounds = f"data/{uuid.uuid4().hex}.jsonl", {}
        try:
            with store.open_output_stream(f"{root}/{name}") as out:
                for row in iterator:
                    record = row.asDict(recursive=True)
                    out.write((json.dumps(record, default=str, ensure_ascii=False) + "\n").encode())
                    for column, value in record.items():
                        if type(value) in (int, float) and not math.isnan(value):
                            low, high = bounds.get(column, (value, value))
                            bounds[column] = (min(low, value), max(high, value))
        except BaseException:
            store.delete_file(f"{root}/{name}")
            raise
        return _File(name, bounds)

    def commit(self, messages):
        store, root = _open_store(self.location)
        store.create_dir(f"{root}/_commits")
        files = [(m.path, m.bounds) for m in messages if m is not None]
        name = f"{root}/_commits/{time.time_ns():020d}-{uuid.uuid4().hex[:8]}.json"
        with store.open_output_stream(f"{name}.part") as out:
            out.write(json.dumps({"overwrite": self.overwrite, "files": files}).encode())
        store.move(f"{name}.part", name)

    def abort(self, messages):
        store, root = _open_store(self.location)
        for message in messages:
            if message is not None:
                store.delete_file(f"{root}/{message.path}")


class JsonLinesSource(DataSource):
    """``format("riverbed_jsonl")``: the rows of the store in the ``path`` folder."""

    @classmethod
    def name(cls) -> str:
        return FORMAT

    def schema(self):
        raise ValueError(f"{FORMAT} needs an explicit schema")

    def reader(self, schema):
        return _Reader(self.options["path"], schema.names)

    def streamReader(self, schema):
        return _StreamReader(self.options["path"], schema.names)

    def writer(self, schema, overwrite):
        return _Writer(self.options["path"], overwrite)


def register_sources(spark: SparkSession) -> None:
    """Make the custom format available to this session, with filters passed on to its reader."""
    from riverbed.session import ship_code

    ship_code(spark)
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    spark.dataSource.register(JsonLinesSource)


def transfer_rows(spark: SparkSession, source: str, target: str, schema: str) -> DataFrame:
    """Add all rows of one store to another, and return what the target then holds."""
    register_sources(spark)
    spark.read.format(FORMAT).schema(schema).load(source).write.format(FORMAT).mode("append").save(target)
    return spark.read.format(FORMAT).schema(schema).load(target)
