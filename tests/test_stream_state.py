"""What stream jobs keep and hand on, without running a stream."""

from types import SimpleNamespace

import numpy as np
from riverbed.streaming.keyed import PACKET_RECORDS, _KeyedFold, _record_type, count_so_far
from riverbed.streaming.live import price_candle
from riverbed.streaming.running import Locations, run_available


def test_a_frequent_key_leaves_in_small_packets():
    kept = SimpleNamespace(get=lambda: None, update=lambda state: None)
    taken, given = _record_type({"at": "bigint"}), _record_type({"at": "bigint", "running_n": "bigint"})
    fold = _KeyedFold("word", ["at"], taken, given, count_so_far)
    fold.init(SimpleNamespace(getValueState=lambda name, schema: kept))
    size = 3 * PACKET_RECORDS + 5
    rows = [SimpleNamespace(records=np.arange(size)[::-1].astype(taken).tobytes())]
    packets = [np.frombuffer(row.records, given) for row in fold.handleInputRows(("the",), iter(rows), None)]
    assert [len(p) for p in packets] == [PACKET_RECORDS] * 3 + [5]
    assert (np.concatenate(packets)["running_n"] == np.arange(1, size + 1)).all()


def test_state_rows_are_not_counted_on_every_write(spark):
    key, seen = "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows", []
    before = spark.conf.get(key, None)
    query = SimpleNamespace(awaitTermination=lambda: None)
    start = lambda: seen.append(spark.conf.get(key)) or query
    run_available(SimpleNamespace(trigger=lambda availableNow: SimpleNamespace(start=start)))
    assert seen == ["false"] and spark.conf.get(key, None) == before


def test_a_candle_is_made_from_plain_arrays():
    ticks = {"event_ms": np.array([1, 2, 3]), "price": np.array([2.0, 5.0, 1.0])}
    assert price_candle((0, "k1"), ticks) == (3, 2.0, 5.0, 1.0, 1.0)
