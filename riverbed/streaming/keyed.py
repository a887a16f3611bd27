"""Running results per key over a stream, with each key's state in Spark's state store.

A fold sees one key's new records in order, together with what it kept of the earlier ones, so a
micro-batch costs what its own records cost, however long the stream has run. Records travel to their
key as packed numbers, one packet per key and batch of rows, and folds work on whole arrays. All
records that one key has in a micro-batch are in one task, at 8 bytes a field; bound the micro-batches
(``maxFilesPerTrigger``) to what a task can hold.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Row
from pyspark.sql.streaming.stateful_processor import StatefulProcessor

from riverbed.llm.batches import text_slices
from riverbed.session import ship_code

Fields = dict[str, np.ndarray]
Fold = Callable[[np.ndarray | None, Fields], tuple[np.ndarray, Fields]]

# Results leave in packets of this many records, and are unpacked this many bytes at a time.
PACKET_RECORDS = 1 << 14
UNPACKED_BYTES = 1 << 22

_KINDS = {"bigint": np.int64, "int": np.int32, "double": np.float64, "boolean": np.bool_}


def _record_type(fields: dict[str, str]) -> np.dtype:
    return np.dtype([(name, _KINDS[kind]) for name, kind in fields.items()])


class _KeyedFold(StatefulProcessor):
    def __init__(self, key: str, order: Sequence[str], taken: np.dtype, given: np.dtype, fold: Fold):
        self.key, self.order, self.taken, self.given, self.fold = key, list(order), taken, given, fold

    def init(self, handle) -> None:
        self.kept = handle.getValueState("kept", "kind string, data binary")

    def handleInputRows(self, key, rows, timerValues):
        records = np.frombuffer(b"".join(bytes(r.records) for r in rows), self.taken)
        records = records[np.lexsort([records[c] for c in reversed(self.order)])]
        kept = self.kept.get()
        earlier = None if kept is None else np.frombuffer(bytes(kept[1]), kept[0])
        state, found = self.fold(earlier, {c: records[c] for c in self.taken.names})
        self.kept.update((state.dtype.str, state.tobytes()))
        out = np.empty(len(next(iter(found.values()))), self.given)
        for name in self.given.names:
            out[name] = found[name]
        for start in range(0, len(out), PACKET_RECORDS):
            yield Row(**{self.key: key[0], "records": out[start : start + PACKET_RECORDS].tobytes()})

    def close(self) -> None:
        pass


def keyed_scan(stream: DataFrame, key: str, taken: dict[str, str], order: Sequence[str], given: dict[str, str], fold: Fold) -> DataFrame:
    """Rows ``key`` and ``given`` that ``fold`` makes of each key's records, sorted by ``order``.

    ``taken`` and ``given`` name the fields and their types (bigint, int, double or boolean); the
    fields taken may not be null. ``fold(kept, fields)`` returns what to keep and the new rows.
    """
    ship_code(stream.sparkSession)
    taken_type, given_type = _record_type(taken), _record_type(given)
    key_type = stream.schema[key].dataType.simpleString()

    def pack(batches):
        for batch in batches:
            codes, _ = pd.factorize(batch.column(key).to_pandas(), use_na_sentinel=False)
            rows = np.argsort(codes, kind="stable")
            records = np.empty(len(rows), taken_type)
            for name in taken:
                records[name] = batch.column(name).to_numpy(zero_copy_only=False)[rows]
            starts = np.flatnonzero(np.diff(codes[rows], prepend=-1))
            packets = [part.tobytes() for part in np.split(records, starts[1:])] if len(rows) else []
            yield pa.RecordBatch.from_arrays([batch.column(key).take(pa.array(rows[starts])), pa.array(packets, pa.binary())], names=[key, "records"])

    def unpack(batches):
        for batch in text_slices(batches, "records", UNPACKED_BYTES):
            packets = batch.column("records").to_pylist()
            records = np.frombuffer(b"".join(packets), given_type)
            owner = np.repeat(np.arange(len(packets)), [len(p) // given_type.itemsize for p in packets])
            columns = [pa.array(np.ascontiguousarray(records[name])) for name in given]
            yield pa.RecordBatch.from_arrays([batch.column(key).take(pa.array(owner)), *columns], names=[key, *given])

    packed = f"`{key}` {key_type}, records binary"
    packets = stream.select(key, *taken).mapInArrow(pack, packed)
    folded = packets.groupBy(key).transformWithState(_KeyedFold(key, order, taken_type, given_type, fold), packed, "Append", "None")
    return folded.mapInArrow(unpack, f"`{key}` {key_type}, " + ", ".join(f"`{n}` {t}" for n, t in given.items()))


# ---------------------------------------------------------------- folds


def count_so_far(kept: np.ndarray | None, fields: Fields) -> tuple[np.ndarray, Fields]:
    """Number the records of a key on from the earlier ones, as ``running_n``."""
    before = 0 if kept is None else int(kept[0])
    numbers = before + np.arange(1, len(next(iter(fields.values()))) + 1)
    return numbers[-1:], fields | {"running_n": numbers}


def last_records_sum(size: int, slide: int) -> Fold:
    """On every ``slide``-th record of a key, the sum of ``count`` over its last ``size`` records."""

    def fold(kept: np.ndarray | None, fields: Fields) -> tuple[np.ndarray, Fields]:
        seen, recent = (0, np.zeros(0, np.int64)) if kept is None else (int(kept[0]), kept[1:])
        counts = np.concatenate((np.zeros(size - len(recent), np.int64), recent, fields["count"]))
        sums = np.cumsum(np.concatenate(([0], counts)))
        numbers = seen + np.arange(1, len(fields["count"]) + 1)
        fires = numbers % slide == 0
        window = (sums[size + 1 :] - sums[1:-size])[fires]
        state = np.concatenate((numbers[-1:], counts[-min(size, int(numbers[-1])) :]))
        return state, {"fire_no": numbers[fires] // slide, "msg_id": fields["msg_id"][fires], "count_sum": window}

    return fold


def rising_maximum(kept: np.ndarray | None, fields: Fields) -> tuple[np.ndarray, Fields]:
    """Each rise of a key's top price: change 1 withdraws the old price, change 2 adds the new one."""
    prices = fields["price"]
    known = prices if kept is None else np.concatenate((kept, prices))
    top = np.maximum.accumulate(known)
    rises = np.flatnonzero(known[1:] > top[:-1]) + 1
    first = np.zeros(0 if kept is not None else 1, np.int64)
    at = np.concatenate((first, rises, rises))
    change = np.repeat([2, 1, 2], [len(first), len(rises), len(rises)])
    price = np.where(change == 1, top[at - 1], known[at])
    return top[-1:], {"msg_id": fields["msg_id"][at - len(known) + len(prices)], "change": change, "is_add": change == 2, "price": price}


# A run of prices that never fall; a single tick is the shortest one.
_RUN = np.dtype([("start_ms", "i8"), ("recv_us", "i8"), ("start_msg_id", "i8"), ("start_price", "f8"), ("end_ms", "i8"), ("top_price", "f8"), ("n_rises", "i8")])


def rising_runs(min_rises: int) -> Fold:
    """Runs of a key's prices, in event order, that never fall and rise at least ``min_rises`` times.

    A tick takes its place in the order once the watermark has passed it, and a run is over once a
    cheaper tick has its place. Kept are the open run, as one record, and the ticks still ahead of the
    watermark. A record marked ``ended`` is no tick: it closes the open run.
    """

    def fold(kept: np.ndarray | None, fields: Fields) -> tuple[np.ndarray, Fields]:
        is_tick = ~fields["ended"]
        runs = np.zeros(np.count_nonzero(is_tick), _RUN)
        for name, source in (("start_ms", "event_ms"), ("recv_us", "recv_us"), ("start_msg_id", "msg_id"), ("start_price", "price"), ("end_ms", "event_ms"), ("top_price", "price")):
            runs[name] = fields[source][is_tick]
        if kept is not None:
            runs = np.concatenate((kept.view(_RUN), runs))
        runs = runs[np.lexsort((runs["start_msg_id"], runs["recv_us"], runs["start_ms"]))]
        placed = np.searchsorted(runs["start_ms"], fields["watermark_ms"].max(), "right")
        ready, ahead = runs[:placed], runs[placed:]
        if len(ready):
            price, before = ready["start_price"][1:], ready["top_price"][:-1]
            starts = np.flatnonzero(np.concatenate(([True], price < before)))
            rises = ready["n_rises"] + np.concatenate(([False], price > before))
            ends = np.append(starts[1:], len(ready)) - 1
            merged = ready[starts]
            merged["end_ms"], merged["top_price"] = ready["end_ms"][ends], ready["top_price"][ends]
            merged["n_rises"] = np.add.reduceat(rises, starts)
            ready = merged
        over = len(ready) if fields["ended"].any() else max(0, len(ready) - 1)
        found = ready[:over][ready["n_rises"][:over] >= min_rises]
        state = np.concatenate((ready[over:], ahead)).view(np.int64)
        return state, {name: found[name] for name in _RUN.names if name != "recv_us"}

    return fold
