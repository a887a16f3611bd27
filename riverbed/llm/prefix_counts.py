"""Exact token counts at every prefix of a text, by dynamic programming.

Truncating a text to a budget, or asking how many tokens its first characters take, needs no new
encoding once the count of every prefix is known. In byte-pair encoding the last token of a
prefix is the one suffix that is a token and may follow the last token of what stands before it,
so counts and last tokens follow from those of shorter prefixes. Pre-tokens are encoded apart,
which lets a table per distinct pre-token serve all its occurrences.

Two kinds of prefixes need care, because cutting there changes the pre-tokens: runs of white
space, which give their last character to the next word, and contractions such as ``'ll``.
"""

from __future__ import annotations

import json
import re
from array import array
from collections.abc import Callable
from functools import lru_cache

import numpy as np
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riverbed.llm.batches import map_texts, tokenizer_file
from riverbed.llm.fertility import SPLIT_PATTERN
from riverbed.tables import load

VOCABULARY = "byte_bpe_50k.json"
TOKEN_LIMIT = 1024
TABLE_ENTRIES = 300_000
LONGEST_KEPT = 64
CONTRACTIONS = {"'s", "'t", "'re", "'ve", "'m", "'ll", "'d"}
_SPACES = regex.compile(r"\s\s")


def _plain_splitter(last: int = 0x4FF) -> tuple[re.Pattern, re.Pattern]:
    """The split pattern over characters up to ``last``, and a search for any later one.

    Listing the few classes makes it several times faster than the general pattern, and these
    characters have the same classes in every Unicode version.
    """
    members = lambda kind: "".join(re.escape(c) for c in map(chr, range(last + 1)) if regex.match(kind, c))
    pattern = SPLIT_PATTERN.replace(r"[^\s\p{L}\p{N}]", "[^" + "".join(map(members, (r"\s", r"\p{L}", r"\p{N}"))) + "]")
    for kind in (r"\p{L}", r"\p{N}", r"\s"):
        pattern = pattern.replace(kind, f"[{members(kind)}]")
    pattern = pattern.replace(r"\S", f"[^{members(chr(92) + 's')}]")
    return re.compile(pattern), re.compile(f"[^{chr(0)}-{chr(last)}]")


_SPLIT, _LATER = _plain_splitter()


def byte_alphabet() -> dict[str, int]:
    """The printable character that stands for each byte in byte-level vocabularies."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    moved = [b for b in range(256) if b not in set(plain)]
    return {chr(b): b for b in plain} | {chr(256 + k): b for k, b in enumerate(moved)}


class PieceTables(dict):
    """Tables by pre-token, made when first asked for. Those of long pre-tokens are not kept."""

    def __init__(self, make: Callable[[str], bytes]):
        self.make = make

    def __missing__(self, piece: str) -> bytes:
        if len(self) > TABLE_ENTRIES:
            self.clear()
        found = self.make(piece)
        if len(piece) <= LONGEST_KEPT:
            self[piece] = found
        return found


class PrefixCounter:
    """Counts the tokens of every prefix of a text, as the tokenizer file at ``path`` splits it."""

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        alphabet = byte_alphabet()
        as_bytes = lambda token: bytes(alphabet[c] for c in token)
        special = {t["content"] for t in spec["added_tokens"]}
        self.tokens = {as_bytes(t) for t in spec["model"]["vocab"] if t not in special}
        pairs = (m.split(" ") if isinstance(m, str) else m for m in spec["model"]["merges"])
        self.ranks = {(as_bytes(a), as_bytes(b)): k for k, (a, b) in enumerate(pairs)}
        self.special = regex.compile("|".join(map(regex.escape, sorted(special, key=len, reverse=True)))) if special else None
        self.library = Tokenizer.from_file(path).pre_tokenizer
        self.follows: dict[tuple[bytes, bytes], bool] = {}
        self.tables = PieceTables(self.table)

    def pieces(self, text: str) -> list[str]:
        if _LATER.search(text):
            return [text[a:b] for _, (a, b) in self.library.pre_tokenize_str(text)]
        return _SPLIT.findall(text)

    def may_follow(self, a: bytes, b: bytes) -> bool:
        """Whether merging the bytes of ``a`` and ``b`` by rank ends with these two tokens."""
        parts = [bytes([x]) for x in a + b]
        while len(parts) > 1:
            ranks = [self.ranks.get(pair, 1 << 30) for pair in zip(parts, parts[1:])]
            best = min(ranks)
            if best == 1 << 30:
                break
            at = ranks.index(best)
            parts[at : at + 2] = [parts[at] + parts[at + 1]]
        if len(self.follows) > 4 * TABLE_ENTRIES:
            self.follows.clear()
        self.follows[a, b] = parts == [a, b]
        return parts == [a, b]

    def table(self, piece: str) -> bytes:
        """Token counts of the prefixes of one pre-token, one 32-bit number per character."""
        raw = piece.encode()
        counts, last = [0] * (len(raw) + 1), [b""] * (len(raw) + 1)
        tokens, follows = self.tokens, self.follows
        for end in range(1, len(raw) + 1):
            for start in range(end - 1, -1, -1):
                token = raw[start:end]
                if token in tokens:
                    before = last[start]
                    known = follows.get((before, token)) if start else True
                    if known or known is None and self.may_follow(before, token):
                        counts[end], last[end] = counts[start] + 1, token
                        break
        if len(raw) > len(piece):
            counts = [n for n, following in zip(counts, raw + b"\n") if following & 0xC0 != 0x80]
        values = array("i", counts[1:])
        if piece in CONTRACTIONS and len(piece) == 3:
            values[1] = 2
        return values.tobytes()

    def _ordinary(self, text: str) -> np.ndarray:
        pieces = self.pieces(text)
        counts = np.frombuffer(b"".join(map(self.tables.__getitem__, pieces)), np.int32)
        sizes = np.fromiter(map(len, pieces), np.int64, len(pieces))
        ends = np.cumsum(sizes)
        totals = np.cumsum(counts[ends - 1])
        before = totals - counts[ends - 1]
        counts = counts + np.repeat(before, sizes).astype(np.int32)
        if _SPACES.search(text):
            for k in range(len(pieces) - 1):
                if pieces[k].isspace() and pieces[k + 1][0].isspace():
                    run = np.frombuffer(self.table(pieces[k] + pieces[k + 1][0]), np.int32)
                    counts[ends[k]] = before[k] + run[-1]
        return counts

    def counts(self, text: str) -> np.ndarray:
        """For each character, the tokens of the text up to and including it."""
        parts, at, base = [], 0, 0
        for match in self.special.finditer(text) if self.special else ():
            part = self._ordinary(text[at : match.end()])
            size = match.start() - at
            part[-1] = (part[size - 1] if size else 0) + 1
            parts.append(part + base)
            at, base = match.end(), int(parts[-1][-1])
        if at < len(text):
            parts.append(self._ordinary(text[at:]) + base)
        return np.concatenate(parts) if parts else np.zeros(0, np.int32)


@lru_cache(maxsize=2)
def prefix_counter(path: str) -> PrefixCounter:
    return PrefixCounter(path)


def _texts(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    return docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))


def prefix_counts(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", vocabulary: str | None = None) -> DataFrame:
    """``id_col`` and ``counts``: the tokens of every prefix of the text, one per character.

    Null and empty texts have an empty list. Repeated rows are counted one by one.
    """
    path = vocabulary or tokenizer_file(VOCABULARY)

    def run(batch):
        return {"id": batch.column("id"), "counts": [prefix_counter(path).counts(t or "") for t in batch.column("text").to_pylist()]}

    return map_texts(_texts(docs, id_col, text_col), "text", "id long, counts array<int>", run).withColumnRenamed("id", id_col)


def token_budget(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", limit: int = TOKEN_LIMIT, vocabulary: str | None = None) -> DataFrame:
    """Size of every text and how much of it fits into ``limit`` tokens.

    Returns ``id_col``, ``n_bytes`` (UTF-8), ``n_tokens``, ``over_limit`` and ``fitting_chars``,
    the length of the longest prefix of at most ``limit`` tokens. A special token written out in
    a text counts as one token. Null and empty texts have zeros.
    """
    path = vocabulary or tokenizer_file(VOCABULARY)

    def run(batch):
        texts = [t or "" for t in batch.column("text").to_pylist()]
        counts = [prefix_counter(path).counts(t) for t in texts]
        totals = [int(c[-1]) if len(c) else 0 for c in counts]
        fitting = [int(np.flatnonzero(c <= limit)[-1]) + 1 if len(c) and limit > 0 else 0 for c in counts]
        return {"id": batch.column("id"), "n_bytes": [len(t.encode()) for t in texts], "n_tokens": totals, "over_limit": [n > limit for n in totals], "fitting_chars": fitting}

    schema = "id long, n_bytes long, n_tokens long, over_limit boolean, fitting_chars long"
    return map_texts(_texts(docs, id_col, text_col), "text", schema, run).withColumnRenamed("id", id_col)


def document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token counts of all documents and what fits into 1,024 tokens."""
    return token_budget(load(spark, data_dir, "documents"))
