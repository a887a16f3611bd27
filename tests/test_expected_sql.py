"""Each job against its expected-result SQL, run by DuckDB over the same sf0.01 tables."""

import oracle
import pytest

from riverbed.plans import cars, feeds, live_sql, nodes, other_sql, reports, reports_sql, school, school_sql, ticks, ticks_sql, words

CASES = [
    (school.roster_parse_lenient, school_sql.ROSTER_PARSE_LENIENT_SQL),
    (school.marks_parse_lenient, school_sql.MARKS_PARSE_LENIENT_SQL),
    (school.class_report, school_sql.CLASS_REPORT_SQL),
    (school.class_report_from_tables, school_sql.CLASS_REPORT_SQL),
    (school.best_score_per_class_subject, school_sql.BEST_SCORE_PER_CLASS_SUBJECT_SQL),
    (school.class_subject_avg_scores, school_sql.CLASS_SUBJECT_AVG_SCORES_SQL),
    (school.top_score_per_subject, school_sql.TOP_SCORE_PER_SUBJECT_SQL),
    (school.lowest_score_per_subject, school_sql.LOWEST_SCORE_PER_SUBJECT_SQL),
    (school.lowest_scoring_sheet_per_subject, school_sql.LOWEST_SCORING_SHEET_PER_SUBJECT_SQL),
    (school.first_sheet_per_subject, school_sql.FIRST_SHEET_PER_SUBJECT_SQL),
    (school.enrich_scores_by_broadcast, school_sql.ENRICH_SCORES_BY_BROADCAST_SQL),
    (school.class_enrich_from_file, school_sql.CLASS_ENRICH_FROM_FILE_SQL),
    (school.exam_scores_text_export, school_sql.EXAM_SCORES_TEXT_EXPORT_SQL),
    (ticks.tick_parse, ticks_sql.TICK_PARSE_SQL),
    (ticks.tick_event_time_clamp, ticks_sql.TICK_EVENT_TIME_CLAMP_SQL),
    (ticks.tick_late_flags, ticks_sql.TICK_LATE_FLAGS_SQL),
    (ticks.tick_lateness_per_hour, ticks_sql.TICK_LATENESS_PER_HOUR_SQL),
    (ticks.tick_window_max_processing, ticks_sql.TICK_WINDOW_MAX_PROCESSING_SQL),
    (ticks.tick_window_max_event_time, ticks_sql.TICK_WINDOW_MAX_EVENT_TIME_SQL),
    (ticks.tick_window_max_by_late_drop, ticks_sql.TICK_WINDOW_MAX_BY_LATE_DROP_SQL),
    (ticks.tick_window_max_by_clamp, ticks_sql.TICK_WINDOW_MAX_BY_CLAMP_SQL),
    (ticks.tick_window_apply, ticks_sql.TICK_WINDOW_APPLY_SQL),
    (ticks.tick_sql_window_bounds, ticks_sql.TICK_SQL_WINDOW_BOUNDS_SQL),
    (ticks.tick_sql_tumble_max, ticks_sql.TICK_SQL_TUMBLE_MAX_SQL),
    (ticks.tick_sql_hop_max, ticks_sql.TICK_SQL_HOP_MAX_SQL),
    (ticks.seller_sessions, ticks_sql.SELLER_SESSIONS_SQL),
    (ticks.tick_changelog_max, ticks_sql.TICK_CHANGELOG_MAX_SQL),
    (ticks.latest_price_per_product, ticks_sql.LATEST_PRICE_PER_PRODUCT_SQL),
    (cars.car_parse, other_sql.CAR_PARSE_SQL),
    (cars.car_count_route_even_odd, other_sql.CAR_COUNT_ROUTE_EVEN_ODD_SQL),
    (cars.car_time_window_tumbling, other_sql.CAR_TIME_WINDOW_TUMBLING_SQL),
    (cars.car_time_window_sliding, other_sql.CAR_TIME_WINDOW_SLIDING_SQL),
    (cars.car_count_window_tumbling, other_sql.CAR_COUNT_WINDOW_TUMBLING_SQL),
    (cars.car_count_window_sliding_batch, other_sql.CAR_COUNT_WINDOW_SLIDING_SQL),
    (words.word_count_batch, other_sql.WORD_COUNT_BATCH_SQL),
    (words.word_count_reduce_group, other_sql.WORD_COUNT_BATCH_SQL),
    (words.word_count_running_batch, other_sql.WORD_COUNT_RUNNING_SQL),
    (words.lines_containing, other_sql.LINES_CONTAINING_SQL),
    (nodes.cache_node_endpoints, other_sql.CACHE_NODE_ENDPOINTS_SQL),
    (feeds.feed_values_union, other_sql.FEED_VALUES_UNION_SQL),
    (feeds.feed_quality_per_hour, other_sql.FEED_QUALITY_PER_HOUR_SQL),
    (ticks.late_price_corrections, live_sql.LATE_PRICE_CORRECTIONS_SQL),
    (feeds.rejected_records, live_sql.REJECTED_RECORDS_SQL),
    (school.class_ranking, live_sql.CLASS_RANKING_SQL),
    (reports.sales_summary, reports_sql.SALES_SUMMARY_SQL),
    (reports.price_board_per_minute, reports_sql.PRICE_BOARD_PER_MINUTE_SQL),
    (reports.undercut_sales, reports_sql.UNDERCUT_SALES_SQL),
    (reports.cache_node_changes, reports_sql.CACHE_NODE_CHANGES_SQL),
    (reports.student_data_audit, reports_sql.STUDENT_DATA_AUDIT_SQL),
    (ticks.seller_sessions_sql, ticks_sql.SELLER_SESSIONS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_expected_sql(spark, data_dir, duck_con, job, sql):
    got = oracle.spark_rows(job(spark, data_dir))
    want = oracle.duck_rows(duck_con, sql)
    assert got == want, oracle.diff(got, want)
