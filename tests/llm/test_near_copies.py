import random

import numpy as np

from riverbed.llm import near_copies
from riverbed.llm.near_copies import drop_near_copies, fast_sketch, link_near_copies


def shingles(text):
    words = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "").split()
    return {tuple(words[k : k + 5]) for k in range(max(1, len(words) - 4))} if words else set()


def brute_force(rows):
    sets = {i: shingles(t) for i, t in rows}
    label = {i: i for i in sets}
    changed = True
    while changed:
        changed = False
        for a in sets:
            for b in sets:
                if sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]) and label[b] < label[a]:
                    label[a], changed = label[b], True
    return {i: (len(sets[i]), label[i], label[i] == i) for i in sets}


def test_groups_equal_brute_force(make_docs, odd_rows):
    rng = random.Random(5)
    rows = list(odd_rows)
    for group in range(12):
        words = [f"w{rng.randrange(400)}" for _ in range(rng.choice([3, 6, 40, 200]))]
        for _ in range(8):
            rows.append((100 + len(rows), " ".join(words).upper() if rng.random() < 0.3 else " ".join(words)))
            words[rng.randrange(len(words))] = f"w{rng.randrange(400)}"
    found = {r[0]: tuple(r)[1:] for r in link_near_copies(make_docs(rows)).collect()}
    assert found == brute_force(rows)


def test_one_document_of_a_group_stays(make_docs, odd_rows):
    kept = drop_near_copies(make_docs(odd_rows))
    assert sorted(r.doc_id for r in kept.collect()) == [1, 2, 3, 4, 5, 8, 9]
    assert "component" in kept.columns


def test_empty_table(make_docs):
    assert link_near_copies(make_docs([])).collect() == []


def test_sketch_estimates_similarity():
    items = np.random.default_rng(1).integers(0, 1 << 63, 1500, dtype=np.uint64)
    a, b = fast_sketch(items[:1000], 1024), fast_sketch(items[500:], 1024)
    assert abs((a == b).mean() - 1 / 3) < 0.08
    assert fast_sketch(items[:1]).max() < np.iinfo(np.uint64).max


def test_outliers_reach_every_block_of_their_component(spark, monkeypatch):
    monkeypatch.setattr(near_copies, "BLOCK_ROWS", 8)
    rng = random.Random(2)
    # Component 1 is large, 500 is small, 900 has no outliers; sets drift, so that some outliers are near and some are not.
    labelled = [(i, 1) for i in range(1, 80)] + [(i, 500) for i in range(500, 504)] + [(i, 900) for i in range(900, 930)]
    outliers = [(1, i, i) for i in range(200, 230)] + [(500, i, i) for i in range(220, 235)]
    sets = {i: sorted(rng.sample(range(12), 9)) for i in {r[0] for r in labelled} | {r[1] for r in outliers}}
    part = dict(labelled) | {i: c for _, i, c in outliers}
    want = set()
    for main, query, _ in outliers:
        for other in [i for i, c in labelled if c == main] + [i for m, i, _ in outliers if m == main and i != query]:
            shared = len(set(sets[query]) & set(sets[other]))
            if 100 * shared >= 75 * (18 - shared):
                want.add((query, part[other]))
    found = near_copies.link_outliers(
        spark.createDataFrame(outliers, "main long, id long, component long"),
        spark.createDataFrame(labelled, "id long, component long"),
        spark.createDataFrame(list(sets.items()), "id long, items array<long>"),
        75,
    )
    assert {(r.a, part[r.b]) for r in found.collect()} == want and len(want) > 30
