"""Live jobs write each window or session once, across a restart and with a file delivered twice."""

import tempfile

import numpy as np
import oracle
import pytest
from test_streams import _land, _locations, _split

from riverbed.plans import live_sql
from riverbed.streaming import live
from riverbed.streaming.keyed import rising_runs

CASES = [
    (live.car_traffic_stream, "car_feed", live_sql.CAR_TRAFFIC_LIVE_SQL),
    (live.price_candles_stream, "tick_feed", live_sql.PRODUCT_PRICE_CANDLES_SQL),
    (live.seller_sessions_stream, "tick_feed", live_sql.SELLER_SESSIONS_LIVE_SQL),
    (live.price_rallies_stream, "tick_feed", live_sql.PRICE_RALLIES_SQL),
]


@pytest.mark.parametrize("job,table,sql", CASES, ids=lambda v: getattr(v, "__name__", None))
def test_windows_are_written_once_across_a_restart(spark, data_dir, duck_con, job, table, sql):
    scratch = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    chunks = _split(f"{data_dir}/{table}.parquet", ["recv_ts", "msg_id"], 2)
    chunks.insert(1, chunks[0])
    src, loc = f"{scratch}/in", _locations(scratch)
    _land(chunks, src, 0, 1)
    job(spark, src, loc, max_files=1)
    _land(chunks, src, 1, len(chunks))
    rows = oracle.spark_rows(job(spark, src, loc, close_at_end=True, max_files=1))
    want = oracle.duck_rows(duck_con, sql)
    assert rows == want, oracle.diff(rows, want)


def test_rising_runs_wait_for_the_watermark():
    fold = rising_runs(2)

    def feed(kept, ticks, watermark, ended=False):
        rows = [(ms, k, k, price, watermark, False) for k, ms, price in ticks] + [(0, 0, 0, 0.0, watermark, True)] * ended
        names = ["event_ms", "recv_us", "msg_id", "price", "watermark_ms", "ended"]
        kept, found = fold(kept, {n: np.array(c, bool if n == "ended" else None) for n, c in zip(names, zip(*rows))})
        return kept, list(zip(*(found[n].tolist() for n in ("start_msg_id", "end_ms", "n_rises", "start_price", "top_price"))))

    # Tick 3 comes last but belongs between 1 and 2; the equal price is no rise; the fall at 50 is seen only once it has its place.
    kept, found = feed(None, [(1, 10, 1.0), (2, 30, 3.0), (3, 20, 2.0), (4, 30, 3.0), (5, 50, 1.0)], 40)
    assert found == []
    kept, found = feed(kept, [(6, 60, 5.0)], 55)
    assert found == [(1, 30, 2, 1.0, 3.0)]
    kept, found = feed(kept, [(7, 70, 6.0)], 2**63 - 1, ended=True)
    assert found == [(5, 70, 2, 1.0, 6.0)] and len(kept) == 0
    assert feed(kept, [], 2**63 - 1, ended=True)[1] == []
