"""The blocked running scan equals a plain ordered cumulative computation."""

import datetime as dt

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from riverbed.operators.ordered import BLOCK, add_blocks, running_aggregates


def _frame(seed: int, n: int = 400) -> pd.DataFrame:
    rng = np.random.default_rng(seed)
    # Arrival times with many ties; one key holds about a third of the rows.
    seconds = np.sort(rng.integers(0, 60, n))
    keys = np.where(rng.random(n) < 0.35, "hot", rng.choice(["a", "b", "c", "d"], n))
    values = rng.integers(-50, 50, n).astype("int64")
    values[rng.random(n) < 0.05] = 0
    start = dt.datetime(2026, 3, 2, 8, 0, tzinfo=dt.timezone.utc)
    return pd.DataFrame(
        {
            "id": rng.permutation(n).astype("int64"),
            "ts": [start + dt.timedelta(seconds=int(s)) for s in seconds],
            "k": keys,
            "v": values,
        }
    )


@pytest.mark.parametrize("seed,blocks", [(1, 1), (2, 3), (3, 7), (4, 40)])
def test_running_scan_matches_cumulative(spark, seed, blocks):
    pdf = _frame(seed)
    df = spark.createDataFrame(pdf, "id long, ts timestamp, k string, v long")
    blocked = add_blocks(df, "ts", blocks=blocks)
    keyed = running_aggregates(
        blocked, [("v", "max", "mx"), ("v", "sum", "sm")], ["ts", "id"], keys=["k"], inclusive=True
    ).drop(BLOCK)
    global_prev = running_aggregates(blocked, [("v", "max", "prev")], ["ts", "id"], inclusive=False).drop(BLOCK)

    ordered = pdf.sort_values(["ts", "id"]).reset_index(drop=True)
    ordered["mx"] = ordered.groupby("k")["v"].cummax()
    ordered["sm"] = ordered.groupby("k")["v"].cumsum()
    ordered["prev"] = ordered["v"].cummax().shift(1)

    got = {r.id: (r.mx, r.sm) for r in keyed.collect()}
    want = {int(r.id): (int(r.mx), int(r.sm)) for r in ordered.itertuples()}
    assert got == want
    got_prev = {r.id: r.prev for r in global_prev.collect()}
    want_prev = {int(r.id): (None if pd.isna(r.prev) else int(r.prev)) for r in ordered.itertuples()}
    assert got_prev == want_prev


def test_running_scan_over_missing_values_and_copies(spark):
    start = dt.datetime(2026, 3, 2, 8, 0, tzinfo=dt.timezone.utc)
    values = [None, 3, 1, 1, None, 7]
    rows = [(min(i, 3), start + dt.timedelta(seconds=min(i, 3)), v) for i, v in enumerate(values)]
    df = spark.createDataFrame(rows, "id long, ts timestamp, v long")
    specs = [("v", "max", "top"), (F.col("v") * 2, "min", "low"), ("v", "sum", "v")]
    scanned = running_aggregates(add_blocks(df, "ts", blocks=3), specs, ["ts", "id"]).drop(BLOCK)
    assert scanned.columns == ["id", "ts", "v", "top", "low"]
    assert sorted(tuple(r) for r in scanned.where("id < 3").select("id", "v", F.coalesce("top", F.lit(-1)), F.coalesce("low", F.lit(-1))).collect()) == [(0, 0, -1, -1), (1, 3, 3, 6), (2, 4, 3, 2)]
    assert scanned.where("id = 3").agg(F.count("*"), F.max("top"), F.max("v")).first() == (3, 7, 12)
    assert running_aggregates(add_blocks(df.limit(0), "ts", blocks=3), specs, ["ts", "id"]).collect() == []
