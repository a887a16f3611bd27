"""Words and word shingles of many texts at once, as 64-bit hashes.

A word is a run of bytes other than space, tab, line feed, vertical tab, form feed and
carriage return. Hashes are polynomial over a random byte table, taken from prefix sums, so
a whole slice of texts is hashed without a Python loop over words. They are equal in every
process.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np

WINDOW = 1 << 19
WHITE_SPACE = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])
_BASE = 0x9E3779B97F4A7C15
_U64 = np.uint64
_EXACT = np.random.default_rng(20260302).integers(1, 1 << 63, 256, dtype=_U64)
_FOLDED = _EXACT.copy()
_FOLDED[65:91] = _EXACT[97:123]


def mix(x: np.ndarray) -> np.ndarray:
    """The finaliser of splitmix64: spreads every input bit over the result."""
    x = (x ^ (x >> _U64(30))) * _U64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> _U64(27))) * _U64(0x94D049BB133111EB)
    return x ^ (x >> _U64(31))


@lru_cache(maxsize=4)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    inverse = pow(_BASE, -1, 1 << 64)
    up, down = (np.full(size, b, dtype=_U64) for b in (_BASE, inverse))
    up[0] = down[0] = 1
    return np.cumprod(up), np.cumprod(down)


def _hash_window(data: np.ndarray, table: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    inside = np.concatenate(([False], ~WHITE_SPACE[data], [False]))
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    starts, ends = edges[::2], edges[1::2]
    up, down = _powers(1 << max(10, int(len(data)).bit_length()))
    sums = np.concatenate((np.zeros(1, _U64), np.cumsum(table[data] * up[: len(data)], dtype=_U64)))
    return starts, mix((sums[ends] - sums[starts]) * down[starts])


def hash_words(data: np.ndarray, fold_case: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """Start offsets and hashes of the words in UTF-8 bytes; ``fold_case`` lower-cases A to Z."""
    table = _FOLDED if fold_case else _EXACT
    starts, hashes, at = [], [], 0
    while at < len(data):
        stop = min(at + WINDOW, len(data))
        while stop < len(data) and not WHITE_SPACE[data[stop]]:
            gap = np.flatnonzero(WHITE_SPACE[data[stop : stop + WINDOW]])
            stop = stop + int(gap[0]) if len(gap) else min(stop + WINDOW, len(data))
        s, h = _hash_window(data[at:stop], table)
        starts.append(s + at)
        hashes.append(h)
        at = stop
    if not starts:
        return np.zeros(0, np.int64), np.zeros(0, _U64)
    return np.concatenate(starts), np.concatenate(hashes)


def join_texts(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """The texts as one byte array, a line feed after each, and the offset where each begins."""
    raw = [(t or "").encode() for t in texts]
    starts = np.concatenate(([0], np.cumsum([len(r) + 1 for r in raw], dtype=np.int64)))
    return np.frombuffer(b"".join(r + b"\n" for r in raw), np.uint8), starts


def words_by_text(texts: list[str | None], fold_case: bool = False) -> list[np.ndarray]:
    """Word hashes of each text, in order."""
    data, bounds = join_texts(texts)
    starts, hashes = hash_words(data, fold_case)
    cuts = np.searchsorted(starts, bounds)
    return [hashes[a:b] for a, b in zip(cuts[:-1], cuts[1:])]


def windows(words: np.ndarray, size: int) -> np.ndarray:
    """Hashes of the runs of ``size`` words, in order; of the whole sequence if it is shorter."""
    size = min(size, len(words))
    if not size:
        return words
    total = np.zeros(len(words) - size + 1, _U64)
    for k in range(size):
        total = total * _U64(_BASE) + words[k : len(words) - size + 1 + k]
    return mix(total ^ _U64(size))


def shingle_set(words: np.ndarray, size: int) -> np.ndarray:
    """Sorted distinct hashes of the runs of ``size`` words."""
    return np.unique(windows(words, size))
