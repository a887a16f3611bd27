"""Reports on small made-up tables, each row there for one rule."""

import datetime as dt
import random

from riverbed.operators.rivals import undercut
from riverbed.plans import reports
from riverbed.sources.feeds import parse_ticks

T0 = dt.datetime(2026, 3, 2, 8, tzinfo=dt.timezone.utc)


def feed(spark, rows):
    return parse_ticks(spark.createDataFrame([(k, T0 + dt.timedelta(seconds=s), v) for k, (s, v) in enumerate(rows)], "msg_id long, recv_ts timestamp, value string"))


def test_price_board_fills_quiet_minutes(spark):
    # A price from before the start, two in one minute, one exactly on a minute, one after the end.
    ticks = feed(spark, [(-500, "1,a,k,1"), (61, "1,a,k,2"), (62, "1,a,k,3"), (240, "1,a,k,4"), (900, "1,a,k,9"), (130, "1,b,late,5")])
    board = reports.price_board(ticks, T0, T0 + dt.timedelta(minutes=5)).orderBy("product", "minute").collect()
    assert [(r.price, r.n_ticks) for r in board if r["product"] == "k"] == [(1.0, 0), (1.0, 0), (3.0, 2), (3.0, 0), (4.0, 1), (4.0, 0)]
    assert [r.n_ticks for r in board if r["product"] == "late"] == [1, 0, 0]


def test_sales_before_1970_and_empty_names(spark):
    found = reports.summarise_sales(feed(spark, [(1, "-1,,k,2"), (2, "0,,k,3"), (3, "3600000,a,,4")]))
    rows = {(r.level, r.hour, r.seller, r["product"]): (r.n_sales, r.n_sellers, r.n_products, r.turnover) for r in found.collect()}
    assert rows["total", None, None, None] == (3, 2, 2, 9.0) and rows["hour", -1, None, None] == (1, 1, 1, 2.0)
    assert rows["seller", None, "", None] == (2, 1, 1, 5.0) and rows["hour_product", 1, None, ""] == (1, 1, 1, 4.0)
    assert len(rows) == 1 + 3 + 2 + 2 + 3 + 3
    assert reports.summarise_sales(feed(spark, [])).collect() == []


def test_sales_levels_do_not_multiply_their_rows(spark):
    plan = reports.summarise_sales(feed(spark, [(1, "1,a,k,2")]))._jdf.queryExecution().executedPlan().toString()
    assert "Expand" not in plan


def test_cluster_changes_pass_over_failed_lookups(spark):
    bodies = ['{"shardInfo":"x:1 y:2"}', "broken", '{"shardInfo":"y:2 y:2 z:3"}', '{"shardInfo":"x:1"}']
    docs = spark.createDataFrame([(9 - k, T0 + dt.timedelta(seconds=k), b) for k, b in enumerate(bodies)], "doc_id long, fetched_ts timestamp, body string")
    found = sorted((-r.doc_id, r.change, r.host) for r in reports.endpoint_changes(docs).collect())
    assert found == [(-9, "joined", "x"), (-9, "joined", "y"), (-7, "joined", "z"), (-7, "left", "x"), (-6, "joined", "x"), (-6, "left", "y"), (-6, "left", "z")]


def test_audit_counts_nulls_as_values(spark):
    roster = spark.createDataFrame([(1, 1, "a", "c1"), (2, 1, "a", "c2"), (3, None, "b", "c1")], "line_no long, id int, name string, classname string")
    marks = spark.createDataFrame([(1, 1, None, 2, 3), (2, 1, 1, 2, 3), (3, 4, 1, 1, 1)], "line_no long, id int, chinese int, math int, english int")
    members = spark.createDataFrame([(1, "c1"), (1, None), (1, "c1"), (5, "c9")], "student_id int, class_name string")
    records = spark.createDataFrame([(1, None, "x", None)] * 2, "stuid int, stuname string, stuaddr string, stusex string")
    sheets = spark.createDataFrame([(1, 1), (2, 1), (3, None)], "sheet_id long, student_id int")
    found = sorted(map(tuple, reports.audit_students(roster, marks, members, records, sheets).collect()))
    assert found == [(1, 2, 2, 2, 1, 2, False), (4, 0, 1, 0, 0, 0, None), (5, 0, 0, 1, 0, 0, None)]


def test_undercut_sales_equal_all_pairs(spark):
    # Few sellers, prices and times, so leaders change, tie and undercut themselves; times on both sides of 1970.
    rng = random.Random(11)
    sales = [(k, rng.randrange(-40, 40), rng.choice("abc"), rng.choice("xy"), float(rng.randrange(6))) for k in range(400)]
    sales += [(900, -(2**63), "a", "x", 1.0), (901, -(2**63), "b", "x", 2.0), (902, 2**63 - 1, "a", "x", 2.0), (903, 2**63 - 8, "b", "x", 1.0)]
    want = {}
    for k, ms, seller, product, price in sales:
        rivals = [(p, s) for _, t, s, of, p in sales if of == product and s != seller and ms - 7 <= t <= ms and p < price]
        if rivals:
            want[k] = min(rivals)
    found = undercut(spark.createDataFrame(sales, "msg_id long, event_ms long, seller string, product string, price double"), 7)
    assert {r.msg_id: (r.rival_price, r.rival_seller) for r in found.collect()} == want and {901, 902} <= set(want)


def test_undercut_sales_that_come_twice_or_without_names(spark):
    # The same sale under one id counts once; under two ids it is two sales, and neither is a rival of the other.
    sales = [(1, 0, "", "", 1.0), (2, 5, "a", "", 2.0), (2, 5, "a", "", 2.0), (3, 5, "a", "", 2.0), (4, 27, "b", "", 3.0), (5, 28, "c", "", 4.0), (6, 35, "b", "", 5.0)]
    rows = lambda some: spark.createDataFrame(some, "msg_id long, event_ms long, seller string, product string, price double")
    assert sorted((r.msg_id, r.rival_price, r.rival_seller) for r in undercut(rows(sales), 7).collect()) == [(2, 1.0, ""), (3, 1.0, ""), (5, 3.0, "b"), (6, 4.0, "c")]
    assert undercut(rows([]), 7).collect() == []
    # Copies are told apart from other sales under the same id.
    mixed = [(1, 0, "z", "x", -2.0), (2, 3, "a", "x", 2.0), (2, 3, "b", "x", 2.0), (2, 3, "a", "x", 2.0), (3, 3, "c", "x", -0.0)]
    found = sorted((r.msg_id, r.seller, str(r.price), r.rival_price) for r in undercut(rows(mixed), 7).collect())
    assert found == [(2, "a", "2.0", -2.0), (2, "b", "2.0", -2.0), (3, "c", "0.0", -2.0)]
