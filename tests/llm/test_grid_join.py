import numpy as np

from riverbed.llm import grid_join

SCHEMA = "vec_id long, embedding array<float>, id string, unit string, block string"


def brute_force(rows):
    ids = [i for i, _ in rows]
    units = []
    for _, v in rows:
        usable = v is not None and len(v) and all(x is not None and np.isfinite(x) for x in v) and any(v)
        units.append(np.float32(v).astype(float) / np.linalg.norm(np.float32(v).astype(float)) if usable else None)
    linked = [[a is not b and u is not None and w is not None and len(u) == len(w) and u @ w >= 0.95 for b, w in enumerate(units)] for a, u in enumerate(units)]
    for k in range(len(ids)):
        linked[k][k] = False
    label = list(ids)
    while True:
        new = [min([label[k], *(label[j] for j, hit in enumerate(linked[k]) if hit)]) for k in range(len(ids))]
        if new == label:
            return {i: (sum(linked[k]), label[k], label[k] == i) for k, i in enumerate(ids)}
        label = new


def test_links_equal_brute_force(spark, monkeypatch):
    monkeypatch.setattr(grid_join, "BLOCK_ROWS", 16)
    monkeypatch.setattr(grid_join, "TILE_BLOCKS", 3)
    rng = np.random.default_rng(3)
    rows = [(1, None), (2, []), (3, [0.0] * 8), (4, [1.0, None] + [0.0] * 6), (5, [float("nan")] * 8), (6, [float("inf")] * 8), (7, [1.0, 0.0])]
    for _ in range(40):
        centre = rng.normal(size=8)
        rows += [(10 + len(rows) + k, [float(np.float32(x)) for x in centre + rng.normal(size=8) * 0.15]) for k in range(5)]
        rows.append((10 + len(rows) + 5, rows[-1][1]))
    rows = [(n, v) for n, (_, v) in enumerate(rows)]
    table = spark.createDataFrame([(i, v, "a", "b", "c") for i, v in rows], SCHEMA)
    found = {r[0]: tuple(r)[1:] for r in grid_join.link_vectors(table).collect()}
    assert found == brute_force(rows)


def test_tables_without_vectors(spark):
    assert grid_join.link_vectors(spark.createDataFrame([], SCHEMA)).collect() == []
    only_null = spark.createDataFrame([(1, None, None, None, None)], SCHEMA)
    assert [tuple(r) for r in grid_join.link_vectors(only_null).collect()] == [(1, 0, 1, True)]
