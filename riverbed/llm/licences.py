"""Licence notices by a trained paragraph classifier.

A logistic regression over hashed word unigrams and bigrams names the licence family of each
paragraph, or none. It is trained here, on variations of the notices below and on ordinary
paragraphs of the corpus. A second, held-out part sets how sure a prediction must be; anything
less is unknown. A prediction counts only if the paragraph also contains most of a notice of that
family. Notices wrapped over several lines are found by classifying neighbouring lines together.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riverbed.llm.batches import map_texts
from riverbed.llm.words import hash_words, join_texts, mix
from riverbed.tables import load

# Usual wording of licence notices, by family.
NOTICES = {
    "apache": [
        "Licensed under the Apache License, Version 2.0",
        "Licensed under the Apache License, Version 2.0 (the License); you may not use this file except in compliance with the License",
        "Released under the Apache License 2.0",
        "This project is licensed under the Apache License",
    ],
    "bsd": [
        "Released under the BSD License",
        "Licensed under the BSD 3-Clause License",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met",
    ],
    "creative commons": [
        "Licensed under CC BY 4.0",
        "Licensed under CC BY-NC 4.0",
        "Licensed under CC BY-SA 3.0",
        "This work is licensed under a Creative Commons Attribution 4.0 International License",
    ],
    "gpl": [
        "This work is licensed under the GNU General Public License, version 3",
        "Licensed under the GNU General Public License v2",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License",
        "Licensed under the GNU Lesser General Public License",
    ],
    "mit": [
        "Released under the MIT License",
        "Licensed under the MIT License",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files, to deal in the Software without restriction",
    ],
    "mozilla": [
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0",
        "Licensed under the Mozilla Public License 2.0",
    ],
}
FAMILIES = [None, *NOTICES]
FEATURES = 1 << 15
SAMPLE_PARAGRAPHS = 2000
SAMPLE_CHARS = 5000
VARIATIONS = 60
CONFIRMED_SHARE = 0.6
# Least words of the runs of lines that are classified together: for short notices, and for the longest.
WRAPPED_WORDS = (8, 16, 40)
_LETTERS = np.arange(256, dtype=np.uint8)
_LETTERS[65:91] += 32
_LETTERS[[b for b in range(128) if not chr(b).isalnum() and b != 10]] = 32


def paragraph_features(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Feature, paragraph and text number of each word and each pair of neighbours.

    Paragraphs are lines, numbered over all texts. Case and punctuation are ignored.
    """
    data, bounds = join_texts(texts)
    starts, words = hash_words(_LETTERS[data])
    breaks = np.cumsum(data == 10)
    line = breaks[starts]
    pairs = mix(words[:-1] * np.uint64(3) + words[1:])[line[:-1] == line[1:]]
    features = np.concatenate((words, pairs))
    lines = np.concatenate((line, line[:-1][line[:-1] == line[1:]]))
    line_text = np.searchsorted(breaks[bounds[1:] - 1], np.arange(breaks[-1]), "right") if len(texts) else breaks
    order = np.argsort(lines, kind="stable")
    return features[order], lines[order], line_text


def _slots(features: np.ndarray) -> np.ndarray:
    return (features % np.uint64(FEATURES)).astype(np.int64)


def _sums(features: np.ndarray, lines: np.ndarray, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Where each paragraph begins, its number of features and the sum of their weights by class."""
    firsts = np.flatnonzero(np.diff(lines, prepend=-1))
    slots = _slots(features)
    return firsts, np.diff(np.append(firsts, len(lines))), np.stack([np.add.reduceat(w[slots], firsts) for w in weights[:, :-1]], axis=1)


def _chances(sums: np.ndarray, sizes: np.ndarray, weights: np.ndarray) -> np.ndarray:
    logits = sums / np.sqrt(sizes)[:, None] + weights[:, -1]
    odds = np.exp(logits - logits.max(axis=1, keepdims=True))
    return odds / odds.sum(axis=1, keepdims=True)


def scores(features: np.ndarray, lines: np.ndarray, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Paragraph numbers and class probabilities."""
    firsts, sizes, sums = _sums(features, lines, weights)
    return lines[firsts], _chances(sums, sizes, weights)


def wrapped_scores(features: np.ndarray, lines: np.ndarray, line_text: np.ndarray, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First line, last line and class probabilities of runs of lines without a blank one between.

    From each line on, a run takes in lines until it has as many words as ``WRAPPED_WORDS`` says,
    so that a notice lies in one of them wherever it begins and however it is wrapped. Scores of
    runs are differences of running totals; no word is hashed again.
    """
    firsts, sizes, sums = _sums(features, lines, weights)
    seen, words = lines[firsts], (sizes + 1) // 2
    joined = (np.diff(seen) == 1) & (line_text[seen[1:]] == line_text[seen[:-1]])
    # The pair of the last word of a line and the first of the next belongs to neither line.
    bridges = mix(features[(firsts + words - 1)[:-1]] * np.uint64(3) + features[firsts[1:]])
    total, count = sums.copy(), sizes.copy()
    total[1:] += weights[:, _slots(bridges)].T * joined[:, None]
    count[1:] += joined
    total, count, reached = total.cumsum(axis=0), count.cumsum(), words.cumsum()
    here = np.arange(len(seen))
    breaks = np.append(np.flatnonzero(~joined), len(seen) - 1)
    block_end = breaks[np.searchsorted(breaks, here)]
    ends = [np.minimum(np.searchsorted(reached, reached - words + n), block_end) for n in WRAPPED_WORDS]
    a, b = np.divmod(np.unique(np.concatenate([(here * len(here) + end)[end > here] for end in ends])), len(here))
    return seen[a], seen[b], _chances(total[b] - total[a] + sums[a], count[b] - count[a] + sizes[a], weights)


def fit(paragraphs: list[str], labels: np.ndarray, steps: int = 150, rate: float = 2.0, decay: float = 1e-4) -> np.ndarray:
    """Weights of a multinomial logistic regression, one row per class, the constant last."""
    features, lines, _ = paragraph_features(paragraphs)
    slots = (features % np.uint64(FEATURES)).astype(np.int64)
    sizes = np.bincount(lines, minlength=len(paragraphs))
    target = np.eye(len(FAMILIES))[labels]
    share = 1 / np.bincount(labels, minlength=len(FAMILIES))[labels]
    weights = np.zeros((len(FAMILIES), FEATURES + 1))
    for _ in range(steps):
        seen, chances = scores(features, lines, weights)
        error = (target[seen] - chances) * share[seen][:, None]
        spread = (error / np.sqrt(sizes[seen])[:, None])[np.searchsorted(seen, lines)]
        step = np.stack([np.bincount(slots, spread[:, k], FEATURES) for k in range(len(FAMILIES))])
        weights[:, :-1] += rate * (step - decay * weights[:, :-1])
        weights[:, -1] += rate * error.sum(axis=0) / len(FAMILIES)
    return weights


def training_set(ordinary: list[str], seed: int) -> tuple[list[str], np.ndarray]:
    """Ordinary paragraphs, and notices with words lost, changed or surrounded by other text."""
    rng = np.random.default_rng(seed)
    filler = [w for p in ordinary[:200] for w in p.split()[:30]] or ["text"]
    some = lambda most: [filler[k] for k in rng.integers(0, len(filler), rng.integers(0, most + 1))]
    texts, labels = list(ordinary), [0] * len(ordinary)
    for label, family in enumerate(FAMILIES[1:], 1):
        for notice in NOTICES[family]:
            for _ in range(VARIATIONS):
                words = [w for w in notice.split() if rng.random() > 0.05]
                texts.append(" ".join([*some(6), *words, *some(6)]))
                labels.append(label)
    return texts, np.array(labels)


def calibrate(weights: np.ndarray, paragraphs: list[str], labels: np.ndarray) -> float:
    """The least probability above which no held-out paragraph gets a wrong family."""
    features, lines, _ = paragraph_features(paragraphs)
    seen, chances = scores(features, lines, weights)
    named = chances.argmax(axis=1)
    wrong = (named > 0) & (named != labels[seen])
    return float(max(0.5, chances.max(axis=1)[wrong].max(initial=0.0)))


def train(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", sample: int = SAMPLE_PARAGRAPHS) -> tuple[np.ndarray, float]:
    """Fit on at most ``sample`` paragraphs of ``docs``, half of them held out for calibration.

    Examples have at most ``SAMPLE_CHARS`` characters. They are drawn by document and position, so
    a line that many documents share does not fill the sample: the lowest hash of each of
    ``sample`` slots, which leaves no more than the sample itself for the driver. Those that contain
    a notice, or are part of a wrapped one, are no examples of ordinary text and are left out.
    """
    lines = docs.select(F.col(id_col).alias("id"), F.posexplode(F.split(text_col, "\n")).alias("pos", "line"))
    usable = lines.where((F.trim("line") != "") & (F.length("line") <= SAMPLE_CHARS))
    usable = usable.withColumn("draw", F.xxhash64("id", "pos"))
    drawn = usable.groupBy(F.pmod("draw", F.lit(sample)).alias("slot")).agg(F.min("draw").alias("draw")).select("draw")
    rows = usable.join(F.broadcast(drawn), "draw", "left_semi").groupBy("draw").agg(F.min("line").alias("line")).orderBy("draw").select("line").collect()
    ordinary = [r[0] for r in rows if not any(contained(r[0], k) >= CONFIRMED_SHARE or part_of_notice(r[0], k) for k in range(1, len(FAMILIES)))]
    half = len(ordinary) // 2
    weights = fit(*training_set(ordinary[:half], 1))
    return weights, calibrate(weights, *training_set(ordinary[half:], 2))


def _word_pairs(text: str) -> set[int]:
    features, _, _ = paragraph_features([text.replace("\n", " ")])
    return set(features.tolist())


_NOTICE_PAIRS = {label: [_word_pairs(n) for n in NOTICES[family]] for label, family in enumerate(FAMILIES) if family}


def contained(paragraph: str, label: int) -> float:
    """Largest share of a notice of the family whose words and word pairs occur in the paragraph."""
    found = _word_pairs(paragraph)
    return max(len(found & notice) / len(notice) for notice in _NOTICE_PAIRS[label])


def part_of_notice(line: str, label: int) -> bool:
    """Whether most words and word pairs of the line are those of one notice of the family."""
    found = _word_pairs(line)
    return any(2 * len(found & notice) > len(found) for notice in _NOTICE_PAIRS[label])


def scan_licences(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", model: tuple[np.ndarray, float] | None = None) -> DataFrame:
    """Licence families that the paragraphs of each document name.

    Returns ``id_col``, ``n_paragraphs``, ``n_licensed``, ``families`` (sorted, distinct) and
    ``n_unknown``: paragraphs that look like a notice but are not sure or not confirmed. Each line
    is a paragraph; a notice wrapped over several lines counts once in ``n_licensed``. Null
    and empty texts have zeros and no family. ``model`` comes from ``train``, by default on
    ``docs`` itself. Repeated rows are scanned one by one; other columns are ignored.
    """
    weights, threshold = model or train(docs, id_col, text_col)
    shared = docs.sparkSession.sparkContext.broadcast(weights)

    def run(batch):
        texts = batch.column("text").to_pylist()
        features, lines, line_text = paragraph_features(texts)
        n = len(texts)
        out = {"id": batch.column("id"), "n_paragraphs": np.zeros(n, np.int64), "n_licensed": np.zeros(n, np.int64), "families": [set() for _ in texts], "n_unknown": np.zeros(n, np.int64)}
        if len(lines):
            seen, chances = scores(features, lines, shared.value)
            np.add.at(out["n_paragraphs"], line_text[seen], 1)
            first = np.searchsorted(line_text, np.arange(n))
            split = lru_cache(maxsize=1)(lambda text: texts[text].split("\n"))
            likely = lambda chances: np.flatnonzero((chances.argmax(axis=1) > 0) & (chances.max(axis=1) > threshold))

            def confirmed(start, stop, label):
                text = line_text[start]
                return contained(" ".join(split(text)[start - first[text] : stop + 1 - first[text]]), label) >= CONFIRMED_SHARE

            # The last line of the latest notice of each family, and all lines that belong to one.
            ends, licensed = {}, set()
            lone = {int(seen[k]): int(chances[k].argmax()) for k in likely(chances)}
            lone = {line: label for line, label in lone.items() if confirmed(line, line, label)}
            starts, stops, joint = wrapped_scores(features, lines, line_text, shared.value)
            found = [(line, line, label) for line, label in lone.items()]
            for k in likely(joint):
                start, stop, label = int(starts[k]), int(stops[k]), int(joint[k].argmax())
                if start > ends.get(label, -1) and not any(lone.get(line) == label for line in range(start, stop + 1)) and confirmed(start, stop, label):
                    ends[label] = stop
                    found.append((start, stop, label))
            for start, stop, label in found:
                licensed.update(range(start, stop + 1))
                out["n_licensed"][line_text[start]] += 1
                out["families"][line_text[start]].add(FAMILIES[label])
            unknown = [line for line in seen[chances.argmax(axis=1) > 0].tolist() if line not in licensed]
            np.add.at(out["n_unknown"], line_text[unknown], 1)
        out["families"] = [sorted(f) for f in out["families"]]
        return out

    chosen = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    schema = "id long, n_paragraphs long, n_licensed long, families array<string>, n_unknown long"
    return map_texts(chosen, "text", schema, run).withColumnRenamed("id", id_col)


def document_licences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licence families of all documents."""
    return scan_licences(load(spark, data_dir, "documents"))
