"""Values at the edges of the parsers: line breaks, far dates, large marks, text after JSON. All rows are made up."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from riverbed.functions.fields import is_int32, split_like_java
from riverbed.operators.sessions import session_totals
from riverbed.operators.user_functions import identity_partitions, map_partitions
from riverbed.plans import school, streams, ticks
from riverbed.plans.nodes import endpoints
from riverbed.sources.feeds import parse_ticks
from riverbed.streaming import jobs

T0 = dt.datetime(2026, 3, 2, 8)
FAR_MS = 9_972_028_800_000  # in the year 2286


def _feed(spark, values):
    rows = [(k, T0 + dt.timedelta(seconds=k), v) for k, v in enumerate(values)]
    return spark.createDataFrame(rows, "msg_id long, recv_ts timestamp, value string")


def test_fields_may_not_end_in_a_line_break(spark):
    df = spark.createDataFrame([("70",), ("70\r",), ("70\n",)], "v string")
    assert [r[0] for r in df.select(is_int32("v")).collect()] == [True, False, False]
    assert parse_ticks(_feed(spark, ["1,a,b,2.5", "1,a,b,2.5\n", "1,a,b,2.5\r"])).count() == 1
    tokens = spark.createDataFrame([("a,\n",)], "v string").select(split_like_java("v")).first()[0]
    assert tokens == ["a", "\n"]


# Made-up times that no timestamp can hold, after ordinary ticks and so without effect on them.
FAR = [10**17, 2**63 - 1, -(2**63), -(2**63) + 5000]
NEAR = ["1772000000000,ann,p1,1.0", f"{FAR_MS},ann,p1,2.0"]


@pytest.fixture()
def feeds(spark):
    """Ordinary ticks, and the same with far ones behind them."""
    return _feed(spark, NEAR), _feed(spark, NEAR + [f"{ms},bo,p2,1.5" for ms in FAR])


def _tables(tmp_path, feeds):
    for name, feed in zip(("near", "far"), feeds):
        feed.coalesce(1).write.parquet(str(tmp_path / name / "tick_feed.parquet"))
        yield str(tmp_path / name)


JOBS = [
    ticks.tick_window_max_by_late_drop, ticks.tick_window_max_event_time, ticks.tick_window_max_by_clamp, ticks.tick_window_apply,
    ticks.seller_sessions, ticks.late_price_corrections, ticks.tick_late_flags, ticks.tick_event_time_clamp, ticks.tick_sql_window_bounds,
    ticks.tick_sql_hop_max, streams.tick_window_max_by_resumable, streams.tick_sql_window_bounds, streams.product_price_candles,
    streams.seller_sessions_live,
]


@pytest.mark.parametrize("job", JOBS, ids=lambda job: f"{job.__module__.split('.')[-1]}-{job.__name__}")
def test_far_times_leave_other_rows_alone(spark, tmp_path, feeds, job):
    near, far = (sorted(map(tuple, job(spark, folder).collect()), key=repr) for folder in _tables(tmp_path, feeds))
    assert [row for row in near if row not in far] == [] and len(far) >= len(near)
    # The far ticks are on time only in so far as nothing newer came before: 10 ** 17 and the largest number.
    if job in (ticks.tick_window_apply, streams.product_price_candles, ticks.tick_window_max_by_late_drop):
        assert len(far) == len(near) + 2


def test_sessions_split_at_any_distance(spark, feeds):
    found = session_totals(parse_ticks(feeds[1]), "seller", "event_ms", 30_000, "msg_id", "price").collect()
    assert sorted((r.seller, r.n) for r in found) == [("ann", 1), ("ann", 1), ("bo", 1), ("bo", 1), ("bo", 2)]


def test_many_separators_split_at_once(spark):
    df = spark.createDataFrame([("," * 1_000_000 + "a" + "," * 1_000_000,), ("," * 1_000_000,)], "v string")
    assert [r.n for r in df.select(F.size(split_like_java("v")).alias("n")).collect()] == [1_000_001, 0]


def test_only_one_valid_json_object_counts(spark):
    good = '{"shardInfo": "a:1 b:2"}'
    bodies = [good, good + " x", good + "," + good, good.replace('"', "'"), "", None]
    docs = spark.createDataFrame(list(enumerate(bodies)), "doc_id long, body string")
    assert sorted(map(tuple, endpoints(docs).collect())) == [(0, "a", 1), (0, "b", 2)]


def _lines(spark, folder, name, values):
    path = f"{folder}/{name}.parquet"
    spark.createDataFrame(list(enumerate(values, 1)), "line_no long, value string").write.parquet(path)
    return path


def test_class_report_keeps_names_and_adds_large_marks(spark, tmp_path):
    roster = _lines(spark, tmp_path, "roster", ["1,a,c1\r", "2,b,c2"])
    marks = _lines(spark, tmp_path, "marks", ["1,1,2,3", "2,2000000000,2000000000,-2000000000"])
    rows = school.write_class_report(spark, roster, marks, str(tmp_path / "out")).collect()
    assert [tuple(r) for r in rows] == [("c1\r", 1, 2, 3, 6), ("c2", 2_000_000_000, 2_000_000_000, -2_000_000_000, 2_000_000_000)]


def test_identity_map_keeps_large_nullable_longs(spark):
    df = spark.createDataFrame([(9007199254740993,), (None,)], "v long")
    assert {r.v for r in map_partitions(df, identity_partitions).collect()} == {9007199254740993, None}


def test_stream_job_on_an_empty_feed_gives_an_empty_table(spark, tmp_path):
    _feed(spark, []).write.parquet(str(tmp_path / "feed"))
    loc = jobs.Locations(checkpoint=str(tmp_path / "check"), output=str(tmp_path / "out"))
    found = jobs.rising_max_changelog_stream(spark, str(tmp_path / "feed"), loc)
    assert found.count() == 0 and "product" in found.columns
