"""Physical plan shapes that the jobs rely on for scale."""

import re

from riverbed.plans import cars, reports, school, ticks, words

PYTHON_STEPS = ("ArrowEvalPython", "BatchEvalPython", "MapInPandas", "FlatMapGroupsInPandas", "PythonMapInArrow")


def _physical(df, capsys) -> str:
    df.explain(mode="formatted")
    return capsys.readouterr().out


def test_lookup_side_is_broadcast(spark, data_dir, capsys):
    plan = _physical(school.enrich_scores_by_broadcast(spark, data_dir), capsys)
    assert "BroadcastHashJoin" in plan or "BroadcastExchange" in plan


def test_best_row_has_a_partial_aggregate(spark, data_dir, capsys):
    plan = _physical(school.lowest_scoring_sheet_per_subject(spark, data_dir), capsys)
    assert "partial_min_by" in plan


def test_built_in_jobs_have_no_python_step(spark, data_dir, capsys):
    for job in (ticks.tick_parse, ticks.tick_late_flags, ticks.tick_window_max_by_late_drop, cars.car_count_window_tumbling,
                words.word_count_batch, school.class_subject_avg_scores):
        plan = _physical(job(spark, data_dir), capsys)
        assert not any(step in plan for step in PYTHON_STEPS), job.__name__


def test_filters_and_columns_reach_the_scan(spark, data_dir, capsys):
    plan = _physical(school.lowest_scoring_sheet_per_subject(spark, data_dir), capsys)
    assert "PushedFilters: [IsNotNull(score)]" in plan
    top = _physical(school.top_score_per_subject(spark, data_dir), capsys)
    assert re.search(r"ReadSchema: struct<subject:string,score:double>", top)


def test_watermark_scan_keeps_rows_out_of_a_single_partition(spark, data_dir, capsys):
    plan = _physical(ticks.tick_late_flags(spark, data_dir), capsys)
    # The only single-partition exchange carries one row per block, after a grouped aggregate.
    singles = [m.start() for m in re.finditer(r"Exchange SinglePartition", plan)]
    assert len(singles) <= 1
    assert "hashpartitioning(_block" in plan


def test_undercut_sales_are_dealt_out_once(spark, data_dir, capsys):
    reports.undercut_sales(spark, data_dir).explain()
    # One shuffle leaves each message once, the other brings sales and their rivals together.
    assert capsys.readouterr().out.count("Exchange hashpartitioning") == 2


def test_running_scan_shuffles_each_column_once(spark, data_dir, capsys):
    plan = _physical(ticks.tick_late_flags(spark, data_dir), capsys)
    shuffled = re.search(r"Exchange\nInput \[\d+\]: \[([^\]]*)\]\nArguments: hashpartitioning\(_block", plan).group(1)
    assert sorted(re.sub(r"#\d+L?", "", shuffled).split(", ")) == ["_block", "event_ms", "msg_id", "recv_ts"]
