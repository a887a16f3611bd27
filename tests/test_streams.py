"""Stream jobs give their batch results however the input is cut and restarted.

Each feed is cut into files in arrival order. The job first runs over some files, stops,
and then runs again from the same checkpoint after the remaining files arrive.
"""

import os
import tempfile

import oracle
import pyarrow.parquet as pq
import pytest

from riverbed.plans import other_sql, ticks_sql
from riverbed.streaming import jobs


def _split(table_path: str, order: list[str], parts: int) -> list:
    frame = pq.read_table(table_path).to_pandas().sort_values(order, kind="stable").reset_index(drop=True)
    size = -(-len(frame) // parts)
    return [frame.iloc[i : i + size] for i in range(0, len(frame), size)]


def _land(chunks, folder: str, start: int, stop: int) -> None:
    os.makedirs(folder, exist_ok=True)
    for i in range(start, stop):
        path = os.path.join(folder, f"part-{i:05d}.parquet")
        chunks[i].to_parquet(path, index=False, coerce_timestamps="us", allow_truncated_timestamps=True)
        os.utime(path, (1_700_000_000 + i, 1_700_000_000 + i))


def _run_twice(run, chunks, folder, cut):
    _land(chunks, folder, 0, cut)
    run()
    _land(chunks, folder, cut, len(chunks))
    return run()


@pytest.fixture()
def scratch():
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


def _locations(scratch):
    return jobs.Locations(checkpoint=f"{scratch}/checkpoint", output=f"{scratch}/output")


def test_running_word_count_across_restart(spark, data_dir, duck_con, scratch):
    chunks = _split(f"{data_dir}/text_feed.parquet", ["recv_ts", "line_id"], 4)
    src, loc = f"{scratch}/in", _locations(scratch)
    got = _run_twice(lambda: jobs.running_word_count_stream(spark, src, loc, max_files=1), chunks, src, 2)
    want = oracle.duck_rows(duck_con, other_sql.WORD_COUNT_RUNNING_SQL)
    rows = oracle.spark_rows(got)
    assert rows == want, oracle.diff(rows, want)


def test_word_totals_across_restart(spark, data_dir, duck_con, scratch):
    chunks = _split(f"{data_dir}/text_feed.parquet", ["recv_ts", "line_id"], 3)
    src, loc = f"{scratch}/in", _locations(scratch)
    got = _run_twice(lambda: jobs.word_totals_stream(spark, src, loc, max_files=1), chunks, src, 1)
    want = oracle.duck_rows(duck_con, other_sql.WORD_TOTALS_STREAM_SQL)
    rows = oracle.spark_rows(got)
    assert rows == want, oracle.diff(rows, want)


def test_count_windows_across_restart(spark, data_dir, duck_con, scratch):
    chunks = _split(f"{data_dir}/car_feed.parquet", ["recv_ts", "msg_id"], 5)
    src, loc = f"{scratch}/in", _locations(scratch)
    got = _run_twice(lambda: jobs.count_window_stream(spark, src, loc, 6, 3, max_files=1), chunks, src, 2)
    want = oracle.duck_rows(duck_con, other_sql.CAR_COUNT_WINDOW_SLIDING_SQL)
    rows = oracle.spark_rows(got)
    assert rows == want, oracle.diff(rows, want)


def test_dearest_tick_windows_across_restart(spark, data_dir, duck_con, scratch):
    chunks = _split(f"{data_dir}/tick_feed.parquet", ["recv_ts", "msg_id"], 4)
    src, loc = f"{scratch}/in", _locations(scratch)
    _land(chunks, src, 0, 2)
    jobs.dearest_tick_stream(spark, src, loc, close_at_end=False, max_files=1)
    _land(chunks, src, 2, len(chunks))
    got = jobs.dearest_tick_stream(spark, src, loc, close_at_end=True, max_files=1)
    want = oracle.duck_rows(duck_con, ticks_sql.TICK_WINDOW_MAX_BY_LATE_DROP_SQL)
    rows = oracle.spark_rows(got)
    assert rows == want, oracle.diff(rows, want)


def test_feed_read_across_restart(spark, data_dir, duck_con, scratch):
    chunks = _split(f"{data_dir}/tick_feed.parquet", ["recv_ts", "msg_id"], 3)
    src, loc = f"{scratch}/in", _locations(scratch)
    got = _run_twice(lambda: jobs.read_feed_once(spark, src, loc, max_files=1), chunks, src, 1)
    want = oracle.duck_rows(duck_con, ticks_sql.TICK_FEED_READ_SQL)
    rows = oracle.spark_rows(got)
    assert rows == want, oracle.diff(rows, want)


def test_landing_ignores_redelivered_files(spark, data_dir, duck_con, scratch):
    chunks = _split(f"{data_dir}/tick_feed.parquet", ["recv_ts", "msg_id"], 3)
    src, target, ck = f"{scratch}/in", f"{scratch}/table", f"{scratch}/checkpoint"
    _land(chunks, src, 0, 2)
    jobs.land_ticks(spark, src, target, ck, max_files=1)
    # The second file lands again under a new name, as a redelivery would.
    chunks.append(chunks[1])
    _land(chunks, src, 2, len(chunks))
    got = jobs.land_ticks(spark, src, target, ck, max_files=1)
    want = oracle.duck_rows(duck_con, ticks_sql.TICK_PARSE_SQL)
    rows = oracle.spark_rows(got)
    assert rows == want, oracle.diff(rows, want)


def test_foreach_writer_receives_every_row(spark, data_dir, scratch):
    import glob
    import json

    from riverbed.sinks.foreach import JsonLinesWriter, write_stream_with
    from riverbed.streaming.sources import stream_table

    stream = stream_table(spark, f"{data_dir}/student_records.parquet")
    write_stream_with(stream, JsonLinesWriter(f"{scratch}/out"), f"{scratch}/checkpoint")
    rows = []
    for path in glob.glob(f"{scratch}/out/epoch=*/part-*.jsonl"):
        with open(path, encoding="utf-8") as fh:
            rows.extend(json.loads(line) for line in fh)
    want = spark.read.parquet(f"{data_dir}/student_records.parquet").collect()
    key = lambda r: tuple((v is None, str(v)) for v in r)
    got = sorted((r["stuid"], r["stuname"], r["stuaddr"], r["stusex"]) for r in rows)
    assert sorted(got, key=key) == sorted([tuple(r) for r in want], key=key)


def test_custom_source_reads_back_what_the_writer_wrote(spark, data_dir, scratch):
    from riverbed.sinks.foreach import JsonLinesWriter, write_stream_with
    from riverbed.sources.custom import register_sources
    from riverbed.streaming.sources import stream_table

    table = f"{data_dir}/student_records.parquet"
    write_stream_with(stream_table(spark, table), JsonLinesWriter(f"{scratch}/out"), f"{scratch}/checkpoint")
    register_sources(spark)
    schema = "stuid int, stuname string, stuaddr string, stusex string"
    back = spark.read.format("riverbed_jsonl").schema(schema).load(f"{scratch}/out")
    assert oracle.spark_rows(back) == oracle.spark_rows(spark.read.parquet(table))


def _tick_files(folder, batches):
    import datetime as dt

    import pandas as pd

    os.makedirs(folder, exist_ok=True)
    msg = 0
    for i, values in enumerate(batches):
        rows = []
        for v in values:
            start = dt.datetime(2026, 3, 2, 8, 0, 0, tzinfo=dt.timezone.utc)
            rows.append({"msg_id": msg, "recv_ts": start + dt.timedelta(seconds=msg), "value": v})
            msg += 1
        path = os.path.join(folder, f"part-{i:05d}.parquet")
        pd.DataFrame(rows).to_parquet(path, index=False, coerce_timestamps="us")
        os.utime(path, (1_700_000_000 + i, 1_700_000_000 + i))


def test_native_watermark_drops_a_tick_arriving_after_the_watermark(spark, scratch):
    # Made-up ticks, one file per micro-batch, for 5 s windows. The second file moves the watermark past the
    # first window, which takes effect after the third; the price of 50 in the fourth comes too late.
    batches = [["1000,ines,k1,2", "4000,omar,k1,3"], ["12000,ines,k2,1"], ["12100,omar,k2,1"], ["3000,omar,k1,50"], ["90000,ines,k3,1"]]
    src = f"{scratch}/in"
    _tick_files(src, batches)
    got = jobs.windowed_max_native(spark, src, _locations(scratch), max_files=1).collect()
    assert {(r.product, r.window_start.second): r.price for r in got} == {("k1", 0): 3.0, ("k2", 10): 1.0}


def test_clamped_windows_across_restart(spark, data_dir, duck_con, scratch):
    chunks = _split(f"{data_dir}/tick_feed.parquet", ["recv_ts", "msg_id"], 4)
    src, loc = f"{scratch}/in", _locations(scratch)
    _land(chunks, src, 0, 2)
    jobs.dearest_tick_stream(spark, src, loc, close_at_end=False, max_files=1, timing="clamp")
    _land(chunks, src, 2, len(chunks))
    got = jobs.dearest_tick_stream(spark, src, loc, close_at_end=True, max_files=1, timing="clamp")
    want = oracle.duck_rows(duck_con, ticks_sql.TICK_WINDOW_MAX_BY_CLAMP_SQL)
    rows = oracle.spark_rows(got)
    assert rows == want, oracle.diff(rows, want)


def test_changelog_stream_across_restart(spark, data_dir, duck_con, scratch):
    chunks = _split(f"{data_dir}/tick_feed.parquet", ["recv_ts", "msg_id"], 4)
    src, loc = f"{scratch}/in", _locations(scratch)
    got = _run_twice(lambda: jobs.rising_max_changelog_stream(spark, src, loc, max_files=1), chunks, src, 2)
    want = oracle.duck_rows(duck_con, ticks_sql.TICK_CHANGELOG_MAX_SQL)
    rows = oracle.spark_rows(got)
    assert rows == want, oracle.diff(rows, want)


@pytest.mark.parametrize("slide,sql_name", [(None, "TICK_SQL_WINDOW_BOUNDS_SQL"), (5, "TICK_SQL_HOP_MAX_SQL")])
def test_sql_windows_across_restart(spark, data_dir, duck_con, scratch, slide, sql_name):
    chunks = _split(f"{data_dir}/tick_feed.parquet", ["recv_ts", "msg_id"], 4)
    src, loc = f"{scratch}/in", _locations(scratch)
    size = 10 if slide else 5
    _land(chunks, src, 0, 2)
    jobs.sql_window_max_stream(spark, src, loc, size, slide, close_at_end=False, max_files=1)
    _land(chunks, src, 2, len(chunks))
    got = jobs.sql_window_max_stream(spark, src, loc, size, slide, close_at_end=True, max_files=1)
    want = oracle.duck_rows(duck_con, getattr(ticks_sql, sql_name))
    rows = oracle.spark_rows(got)
    assert rows == want, oracle.diff(rows, want)


def test_count_windows_ignore_copies_in_later_batches(spark, data_dir, duck_con, scratch):
    chunks = _split(f"{data_dir}/car_feed.parquet", ["recv_ts", "msg_id"], 3)
    # The first file arrives again at the end, as a redelivery would.
    chunks.append(chunks[0])
    src, loc = f"{scratch}/in", _locations(scratch)
    got = _run_twice(lambda: jobs.count_window_stream(spark, src, loc, 6, 3, max_files=1), chunks, src, 2)
    want = oracle.duck_rows(duck_con, other_sql.CAR_COUNT_WINDOW_SLIDING_SQL)
    rows = oracle.spark_rows(got)
    assert rows == want, oracle.diff(rows, want)


def test_kafka_records_decode_values_as_text(spark):
    import datetime as dt

    from riverbed.streaming.sources import decode_kafka_records

    # Made-up topic records with the Kafka source's columns; the value bytes are UTF-8.
    when = dt.datetime(2026, 3, 2, 8, 0, tzinfo=dt.timezone.utc)
    rows = [("ticks", 0, 7, when, bytearray("5,ines,k1,2".encode())), ("ticks", 1, 3, when, None)]
    records = spark.createDataFrame(rows, "topic string, partition int, offset long, timestamp timestamp, value binary")
    got = decode_kafka_records(records).orderBy("partition").collect()
    assert [r.value for r in got] == ["5,ines,k1,2", None]
