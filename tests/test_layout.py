"""Placement laws of the partitioning jobs, checked on the sf0.01 tables."""

from collections import defaultdict

from riverbed.plans import school, ticks


def test_hash_partition_keeps_products_together(spark, data_dir):
    placed = ticks.hash_partition_by_product(spark, data_dir, 8).collect()
    where = defaultdict(set)
    for r in placed:
        where[r.product].add(r.partition)
    assert all(len(p) == 1 for p in where.values())
    assert {r.partition for r in placed} <= set(range(8))
    assert sorted(r.msg_id for r in placed) == sorted(r.msg_id for r in ticks.tick_parse(spark, data_dir).collect())


def test_rebalance_spreads_a_skewed_feed_evenly(spark, data_dir):
    placed = ticks.tick_rebalance_tagged(spark, data_dir, 8).collect()
    sizes = defaultdict(int)
    for r in placed:
        sizes[r.partition] += 1
    mean = len(placed) / 8
    assert set(sizes) == set(range(8))
    assert all(0.9 * mean <= n <= 1.1 * mean for n in sizes.values())
    assert len({r.msg_id for r in placed}) == len(placed)


def test_range_partition_has_disjoint_ordered_ranges(spark, data_dir):
    placed = school.range_partition_by_score(spark, data_dir, 4).collect()
    ranges = defaultdict(list)
    nulls = set()
    for r in placed:
        if r.score is None:
            nulls.add(r.partition)
        else:
            ranges[r.partition].append(r.score)
    order = sorted(ranges)
    for a, b in zip(order, order[1:]):
        assert max(ranges[a]) < min(ranges[b])
    assert len(nulls) <= 1
    assert len(placed) == school._sheets(spark, data_dir).count()


def test_sort_within_partitions_numbers_each_partition(spark, data_dir):
    placed = school.sort_within_partitions(spark, data_dir, 4).collect()
    parts = defaultdict(list)
    for r in placed:
        parts[r.partition].append((r.pos, r.score))
    for rows in parts.values():
        rows.sort()
        assert [p for p, _ in rows] == list(range(1, len(rows) + 1))
        scores = [s for _, s in rows]
        non_null = [s for s in scores if s is not None]
        assert non_null == sorted(non_null, reverse=True)
        assert scores[len(non_null):] == [None] * (len(scores) - len(non_null))


def test_first_n_rows_is_a_subset(spark, data_dir):
    got = school.first_n_rows(spark, data_dir, 2).collect()
    assert len(got) == 2 and len({r.sheet_id for r in got}) == 2
    everything = {tuple(r) for r in school._sheets(spark, data_dir).collect()}
    assert all(tuple(r) in everything for r in got)
