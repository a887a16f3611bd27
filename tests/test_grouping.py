"""User folds over groups that span batches, have null keys or are hot. Rows are made up."""

import pandas as pd
import pytest

from riverbed.operators import grouping


@pytest.mark.parametrize("size", [1, 2, 3, 7, 100])
def test_groups_stay_whole_however_batches_are_cut(size):
    keys = ["a", "a", "a", "b", None, None, "c", "c", "c", "c", "c", "d"]
    rows = pd.DataFrame({"k": keys, "v": range(len(keys))})
    batches = [rows.iloc[i : i + size] for i in range(0, len(rows), size)]
    frames = list(grouping.complete_groups([rows.iloc[:0], *batches], ["k"]))
    assert pd.concat(frames)["v"].tolist() == rows["v"].tolist()
    owners = [set(frame["k"].fillna("none")) for frame in frames]
    assert sum(map(len, owners)) == len(set().union(*owners)) == 5


def test_fold_calls_each_group_and_merges_partials(spark, monkeypatch):
    monkeypatch.setattr(grouping, "HELD_ROWS", 50)
    rows = [("hot" if i % 3 else None if i % 2 else f"k{i}", i) for i in range(600)]
    df = spark.createDataFrame(rows, "k string, v long").repartition(5)
    found = {r.k: r.top for r in grouping.group_fold(df, ["k"], "v", lambda values: int(values.max()), "top", "bigint").collect()}
    expected = {}
    for k, v in rows:
        expected[k] = max(v, expected.get(k, v))
    assert found == expected
