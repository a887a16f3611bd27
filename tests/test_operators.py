"""Operators on small hand-made inputs, odd rows included."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F
from riverbed.operators.lookup import enrich, latest_per_key
from riverbed.plans import cars, nodes, school, ticks, words
from riverbed.sources.feeds import parse_cars, parse_ticks

T0 = dt.datetime(2026, 3, 2, 8, 0, 0)


def _lines(spark, values, id_col="line_no"):
    return spark.createDataFrame([(i, v) for i, v in enumerate(values)], f"{id_col} long, value string")


def _feed(spark, values):
    rows = [(i, T0 + dt.timedelta(seconds=i), v) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, "msg_id long, recv_ts timestamp, value string")


def test_lenient_roster_keeps_five_of_seven(spark):
    lines = ["1,a,c1", "x,b,c1", "3,c", "4,d,c2,extra", ",e,c2", "6,,c3", '7,"q",c3']
    got = school.parse_roster(_lines(spark, lines)).orderBy("line_no").collect()
    assert [(r.id, r.name, r.classname) for r in got] == [
        (1, "a", "c1"), (4, "d", "c2"), (None, "e", "c2"), (6, "", "c3"), (7, '"q"', "c3"),
    ]
    assert school.parse_roster(_lines(spark, lines)).select("name").count() == 5


def test_lookup_keeps_every_row_and_last_side_row_wins(spark):
    # Rules: the row with the highest sequence number wins; no match and a null key give null.
    orders = spark.createDataFrame([("o1", 70), ("o2", 70), ("o3", 71), ("o4", None)], "o string, key long")
    side = spark.createDataFrame([(70, "new", 5), (70, "old", 4), (72, "unused", 1)], "key long, text string, seq int")
    reduced = latest_per_key(side, "key", ["text"], "seq")
    found = {r.o: r.text for r in enrich(orders, reduced, "key", "key").collect()}
    assert found == {"o1": "new", "o2": "new", "o3": None, "o4": None}


def _parsed_plan(df, capsys) -> str:
    df.explain(mode="extended")
    text = capsys.readouterr().out
    return text.split("== Analyzed Logical Plan ==")[0]


def test_lookup_broadcasts_only_under_the_limit(spark, capsys):
    people = spark.createDataFrame([(1, 1)], "id int, key long")
    side = spark.createDataFrame([(1, "x")], "key long, text string")
    assert "broadcast" in _parsed_plan(enrich(people, side, "key", "key"), capsys).lower()
    assert "broadcast" not in _parsed_plan(enrich(people, side, "key", "key", broadcast_limit=0), capsys).lower()


def test_comma_tokens_keep_inner_empty_tokens(spark):
    lines = spark.createDataFrame([("A,b,,a,,",), (",,",), ("b",), ("",)], "value string")
    got = {r.word: r.n for r in words.comma_token_rows(lines).groupBy("word").count().withColumnRenamed("count", "n").collect()}
    assert got == {"a": 2, "b": 2, "": 2}


def test_running_word_count_per_occurrence(spark):
    rows = [(0, T0, "To be, or"), (1, T0 + dt.timedelta(seconds=1), "not to be"), (2, T0 + dt.timedelta(seconds=2), "")]
    lines = spark.createDataFrame(rows, "line_id long, recv_ts timestamp, value string")
    got = words.running_word_counts(lines).orderBy("line_id", "pos").collect()
    assert [(r.word, r.running_n) for r in got] == [("to", 1), ("be", 1), ("or", 1), ("not", 1), ("to", 2), ("be", 2)]


# Made-up ticks in arrival order, for 3 s windows. Two equal prices share a window; the third tick
# moves the watermark to 18000, so the fourth is late by a hair and the fifth is not.
SALES = ["12000,ines,k1,8", "14999,omar,k1,8", "20000,ines,k2,1", "17999,omar,k1,99", "18001,ines,k1,3", "20500,ines,k1"]


def _windows(df):
    return {(r.product, int(r.window_start.replace(tzinfo=dt.timezone.utc).timestamp() * 1000)): (r.price, r.msg_id)
            for r in df.collect()}


def test_late_drop_and_clamp_windows(spark):
    sales = parse_ticks(_feed(spark, SALES))
    assert _windows(ticks.dearest_tick_per_window(sales)) == {("k1", 12000): (8.0, 0), ("k2", 18000): (1.0, 2), ("k1", 18000): (3.0, 4)}
    assert _windows(ticks.dearest_tick_clamped(sales)) == {("k1", 12000): (8.0, 0), ("k2", 18000): (1.0, 2), ("k1", 18000): (99.0, 3)}


def test_window_max_takes_other_fields_from_first_tick(spark):
    sales = parse_ticks(_feed(spark, ["3100,ines,k1,2", "3200,omar,k1,6"]))
    assert [(r.event_ms, r.seller, r.price) for r in ticks.top_price_first_fields(sales).collect()] == [(3100, "ines", 6.0)]


def test_latest_price_text(spark):
    entries = ticks.latest_prices(parse_ticks(_feed(spark, ["1,a,k1,7", "2,a,k2,0.25", "0,b,k1,12500000"])))
    assert {r.field: r.value for r in entries.collect()} == {"k1": "1.25E7", "k2": "0.25"}


def test_changelog_withdraws_and_adds(spark):
    from riverbed.operators.changelog import rising_max_changelog

    # An equal and a lower price change nothing.
    sales = parse_ticks(_feed(spark, ["1,a,k1,4", "2,a,k1,4", "3,a,k1,9", "4,a,k1,5", "5,a,k2,-1"]))
    log = rising_max_changelog(sales, "product", "price", ["recv_ts", "msg_id"], "msg_id").collect()
    assert sorted((r.msg_id, r.change, r.is_add, r.price) for r in log) == [(0, 2, True, 4.0), (2, 1, False, 4.0), (2, 2, True, 9.0), (4, 2, True, -1.0)]


def test_count_windows(spark):
    values = [f"1,{c}" for c in range(1, 11)] + [f"2,{c}" for c in (10, 20, 30, 40)] + ["x7,7", "12.5", "3"]
    records = parse_cars(_feed(spark, values))
    sliding = cars.count_windows(records, 6, 3).orderBy("car_id", "fire_no").collect()
    tumbling = cars.count_windows(records, 3, 3).orderBy("car_id", "fire_no").collect()
    assert [(r.car_id, r.count_sum) for r in sliding] == [(1, 6), (1, 21), (1, 39), (2, 60)]
    assert [(r.car_id, r.count_sum) for r in tumbling] == [(1, 6), (1, 15), (1, 24), (2, 60)]


def test_route_even_keeps_even_counts_only(spark):
    records = parse_cars(_feed(spark, [f"1,{c}" for c in (1, 2, 3, 4, 5, 6, -1, -2)]))
    got = cars.route(records, cars.parity_tags(), ["even"]).orderBy("msg_id").collect()
    assert [r["count"] for r in got] == [2, 4, 6, -2]


def test_endpoints_per_document(spark):
    bodies = ['{"shardInfo":"h1:7000 h2:7001 h1:7000"}', '{"shardInfo":""}', "{}", None,
              '{"shardInfo":"h1:7000  h2:7001"}', '{"shardInfo":"h3:7o03"}', '{"shardInfo":"h4:7004 "}', '{"shard']
    docs = spark.createDataFrame([(i, b) for i, b in enumerate(bodies)], "doc_id long, body string")
    got = sorted(tuple(r) for r in nodes.endpoints(docs).collect())
    assert got == [(0, "h1", 7000), (0, "h2", 7001), (6, "h4", 7004)]


@pytest.mark.parametrize("blocks", [1, 3, 6, 20])
def test_sessions_across_many_small_blocks(spark, blocks):
    from riverbed.operators.sessions import session_totals

    # Made-up events: one busy key spread over many blocks, gaps of exactly and just under 30 s.
    times = [0, 10, 29_999, 59_999, 89_999, 119_998, 200_000, 200_000, 229_999, 400_000]
    rows = [("hot", i, t, 1.0) for i, t in enumerate(times)] + [("cold", 100 + i, t * 7, 2.0) for i, t in enumerate(times[:4])]
    df = spark.createDataFrame(rows, "k string, id long, ms long, v double")
    got = session_totals(df, "k", "ms", 30_000, "id", "v", blocks=blocks).collect()
    found = sorted((r.k, int(r.session_start.replace(tzinfo=dt.timezone.utc).timestamp() * 1000), r.n) for r in got)
    assert found == [
        ("cold", 0, 2), ("cold", 209_993, 1), ("cold", 419_993, 1),
        ("hot", 0, 3), ("hot", 59_999, 1), ("hot", 89_999, 2), ("hot", 200_000, 3), ("hot", 400_000, 1),
    ]


def test_report_sql_form_equals_dataframe_form(spark):
    # Empty ids match nothing, and an empty mark counts as missing.
    students = school.parse_roster(_lines(spark, ["10,ana,red", "11,ben,red", "12,cem,blue", ",dee,blue"]))
    marks = school.parse_marks(_lines(spark, ["10,50,60,70", "11,51,61,", "12,8,9,10", ",5,5,5"]))
    api = sorted(tuple(r) for r in school.report_rows(students, marks).collect())
    sql = school.report_rows_sql(spark, students, marks)
    assert sql.schema == school.REPORT_STRUCT
    assert sorted(tuple(r) for r in sql.collect()) == api and [r[0] for r in api] == ["blue", "red"]


def test_map_with_setup_sees_its_task(spark):
    from riverbed.operators.user_functions import map_with_setup

    import pyarrow as pa

    def _task_partition():
        from pyspark import TaskContext

        return TaskContext.get().partitionId()

    def _tag_with_partition(partition, batch):
        return batch.append_column("task_partition", pa.array([partition] * batch.num_rows, pa.int32()))

    df = spark.range(0, 200, numPartitions=4).withColumn("pid", F.spark_partition_id())
    tagged = map_with_setup(df, _task_partition, _tag_with_partition, "id long, pid int, task_partition int")
    rows = tagged.collect()
    assert len(rows) == 200
    assert all(r.pid == r.task_partition for r in rows)


def test_views_rename_columns_and_answer_sql(spark, data_dir):
    from riverbed import tables

    tables.register_tables(spark, data_dir, ["exam_scores"])
    tables.register_view(spark.createDataFrame([(1, "x")], "a int, b string"), "pairs", ["id", "label"])
    n = spark.sql("SELECT count(*) AS n FROM exam_scores").first().n
    assert n == spark.read.parquet(f"{data_dir}/exam_scores.parquet").count()
    assert spark.sql("SELECT label FROM pairs WHERE id = 1").first().label == "x"


def test_sheet_export_is_one_file_in_sheet_order(spark, data_dir, tmp_path):
    sheets = school._sheets(spark, data_dir).repartition(4)
    out = str(tmp_path / "sheets")
    school.write_sheets_text(spark, sheets, out)
    school.write_sheets_text(spark, sheets, out)
    files = [f for f in os.listdir(out) if f.startswith("part-")]
    assert len(files) == 1
    with open(os.path.join(out, files[0]), encoding="utf-8") as fh:
        ids = [int(line[1:].split(",", 1)[0]) for line in fh.read().splitlines()]
    assert ids == sorted(ids) and len(ids) == sheets.count()
