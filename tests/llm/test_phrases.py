"""Phrase counts and scores against plain Python, on texts drawn for the test."""

import random
import re
from collections import Counter

import pytest

from riverbed.llm.phrases import collocations, frequent_phrases, score_phrases

SCHEMA = "doc_id long, lang string, text string, phrase string, size long, key string, n string"


def table(spark, rows):
    return spark.createDataFrame([(k, lang, text, "p", 7, "k", "n") for k, (lang, text) in enumerate(rows)], SCHEMA)


def brute_counts(rows):
    counts = Counter()
    for lang, text in rows:
        lowered = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lowered):
            words = re.findall(r"[^\x20\x09]+", piece)
            for size in range(1, 5):
                counts.update((lang or "und", tuple(words[k : k + size])) for k in range(len(words) - size + 1))
    return counts


def brute_force(rows, min_count, per_lang):
    counts = brute_counts(rows)
    phrases = {p: a for p, a in counts.items() if len(p[1]) > 1 and a >= min_count}
    found = {}
    for (lang, words), a in phrases.items():
        cuts = [(counts[lang, words[:k]], counts[lang, words[k:]]) for k in range(1, len(words))]
        score, _, l, r = min((2_000_000 * a // (l + r), k, l, r) for k, (l, r) in enumerate(cuts))
        inside = lambda longer: any(longer[k : k + len(words)] == words for k in range(len(longer) - len(words) + 1))
        if not any(o == lang and len(w) > len(words) and 100 * b >= 80 * a and inside(w) for (o, w), b in phrases.items()):
            found.setdefault(lang, []).append((-score, -a, " ".join(words).encode(), l, r))
    total = Counter()
    for (lang, words), a in counts.items():
        total[lang] += a * (len(words) == 1)
    return sorted((lang, k + 1, p.decode(), -a, l, r, total[lang], -s) for lang, all_ in found.items() for k, (s, a, p, l, r) in enumerate(sorted(all_)[:per_lang]))


def random_rows(seed=3, n=260):
    rng = random.Random(seed)
    words = ["The", "the", "cat", "sat", "on", "New", "york", "É", "é", "漢字", "a\x01b", "'s", "x", "🙂"]
    fixed = ["New York city hall", "one off phrase", "kept together always now"]
    rows = []
    for k in range(n):
        parts = [rng.choice(words) if rng.random() < 0.9 else rng.choice(fixed) for _ in range(rng.randint(0, 40))]
        rows.append((rng.choice(["en", "en", "en", "de", None]), "".join(p + rng.choice([" ", " ", " ", "\t", "  ", ". ", ",", "\n", "\x0b"]) for p in parts)))
    return rows + [("en", None), ("en", ""), ("fr", " \n "), ("en", "again and again and again " * 3000)] + [rows[0]] * 40


@pytest.mark.parametrize("sample", [0.0001, 0.3, 1.0])
def test_equals_plain_counting_whatever_the_sample(spark, sample):
    rows = random_rows()
    found = collocations(table(spark, rows).repartition(5), per_lang=60, min_count=12, sample=sample).collect()
    assert sorted(map(tuple, found)) == brute_force(rows, 12, 60)


def test_all_frequent_phrases_are_counted(spark):
    rows = random_rows(9, 120)
    found = {(r.lang, tuple(r.phrase.split(" "))): r.n for r in frequent_phrases(table(spark, rows), 5, 0.05).where("size > 0").collect()}
    assert found == {p: a for p, a in brute_counts(rows).items() if a >= 5}


@pytest.mark.parametrize("rows", [[], [("en", None)], [(None, " . ")], [("en", "too few words")]])
def test_no_phrases(spark, rows):
    assert collocations(table(spark, rows)).collect() == []


def test_counts_are_not_gathered_in_the_driver(spark):
    frequent = frequent_phrases(table(spark, random_rows(5, 60)), 5, 0.3)
    assert "Broadcast" not in score_phrases(frequent)._jdf.queryExecution().executedPlan().toString()
