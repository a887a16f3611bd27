"""Quality rules: plain counts of words and repeats, and how well public vocabularies fit a text.

Prose in a language that a vocabulary was built for needs few tokens; markup, shouting, encoding
faults and random strings need many. Three measures are taken per document: characters per token
and the entropy of its tokens under a byte-level vocabulary, and the share of its characters that
a piece vocabulary has no piece for, so that it falls back to bytes. A document is rejected when
a measure leaves the band of its language, or of its script where the language has no band.
"""

from __future__ import annotations

import base64
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riverbed.llm.batches import map_texts, text_slices, tokenizer_file
from riverbed.llm.words import WHITE_SPACE, hash_words, join_texts, windows
from riverbed.session import ship_code
from riverbed.tables import load

BYTE_VOCABULARY = "byte_bpe_multi_50k.tiktoken"
PIECE_VOCABULARY = "piece_bpe_32k.model"
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

# Accepted ranges: characters per token, largest share of characters without a piece, and
# entropy of the tokens in bits.
BANDS = {
    "en": ((2.2, 9.0), 0.2, (4.5, 13.0)),
    "de": ((2.2, 9.0), 0.2, (4.5, 13.0)),
    "fr": ((2.1, 9.0), 0.2, (4.5, 13.0)),
    "es": ((2.1, 9.0), 0.2, (4.5, 13.0)),
    "latin": ((1.9, 9.0), 0.2, (4.5, 13.0)),
    "other": ((0.4, 6.0), 0.7, (3.5, 13.0)),
}
LONG_BLANKS = 10_000
MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
LATIN_END = 0x250
_SYMBOLS = np.isin(np.arange(256), list(b"#*$%&|<>"))

VERDICT_SCHEMA = (
    "id long, n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, base_failed boolean,"
    " kept boolean, chars_per_token double, fallback_share double, token_entropy double"
)


@lru_cache(maxsize=4)
def rank_encoder(path: str):
    """A tiktoken encoder for a file of byte-level ranks, without special tokens."""
    import tiktoken

    with open(path, "rb") as lines:
        ranks = {base64.b64decode(a): int(b) for a, b in (line.split() for line in lines if line.strip())}
    return tiktoken.Encoding(path, pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})


@lru_cache(maxsize=4)
def piece_encoder(path: str):
    """As ``rank_encoder``, but a text is one pre-token."""
    import tiktoken

    return tiktoken.Encoding(path + " unsplit", pat_str=r"[\s\S]+", mergeable_ranks=rank_encoder(path)._mergeable_ranks, special_tokens={})


def encode_text(text: str, path: str) -> np.ndarray:
    """Token ids of a text of any kind, special tokens read as ordinary text.

    The split pattern runs out of stack on about a million blanks in a row. Such a run is one
    pre-token, less its last character where other text follows, so it is encoded apart.
    """
    try:
        return rank_encoder(path).encode_to_numpy(text, disallowed_special=())
    except ValueError:
        runs = [m.span() for m in regex.finditer(r"\p{White_Space}{%d,}" % LONG_BLANKS, text)]
        if not runs:
            raise
    ids, at = [], 0
    for start, stop in runs:
        stop -= stop < len(text)
        ids += [encode_text(text[at:start], path), piece_encoder(path).encode_to_numpy(text[start:stop], disallowed_special=())]
        at = stop
    return np.concatenate([*ids, encode_text(text[at:], path)])


@lru_cache(maxsize=1)
def letters() -> np.ndarray:
    """For each code point, whether it is a letter."""
    return np.fromiter((chr(c).isalpha() for c in range(0x110000)), bool, 0x110000)


@lru_cache(maxsize=4)
def characters_with_piece(path: str) -> np.ndarray:
    """For each code point, whether the piece vocabulary can write it without falling back to bytes."""
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=path)
    known = np.zeros(0x110000, bool)
    known[[ord(p) for p in map(model.id_to_piece, range(model.get_piece_size())) if len(p) == 1]] = True
    known[[9, 10, 11, 12, 13, 32]] = True
    return known


def _repeated_words(words: np.ndarray) -> int:
    """Words inside runs of three that occur at least twice in the text."""
    if len(words) < 3:
        return 0
    _, which, counts = np.unique(windows(words, 3), return_inverse=True, return_counts=True)
    covered = np.zeros(len(words), bool)
    again = np.flatnonzero(counts[which] > 1)
    for k in range(3):
        covered[again + k] = True
    return int(covered.sum())


def _repeated_lines(text: str) -> int:
    lines = [line for line in text.split("\n") if line.strip(" \t\n\v\f\r")]
    return len(lines) - len(set(lines))


def _fits(points: np.ndarray, lang: str | None, chars_per_token: float, fallback: float, entropy: float) -> bool:
    if lang not in BANDS:
        written = points[letters()[points]]
        lang = "latin" if 2 * np.count_nonzero(written < LATIN_END) >= len(written) else "other"
    (low, high), most, (least_bits, most_bits) = BANDS[lang]
    return low <= chars_per_token <= high and fallback <= most and least_bits <= entropy <= most_bits


def judge(texts: list[str | None], langs: list[str | None], byte_vocabulary: str, piece_vocabulary: str) -> dict:
    """The columns of ``VERDICT_SCHEMA`` after ``id``, for a slice of texts."""
    data, bounds = join_texts(texts)
    starts, hashes = hash_words(data)
    cuts = np.searchsorted(starts, bounds)
    inside = np.concatenate(([0], np.cumsum(~WHITE_SPACE[data] & ((data & 0xC0) != 0x80))))
    symbols = np.concatenate(([0], np.cumsum(_SYMBOLS[data])))
    known = characters_with_piece(piece_vocabulary)
    out = {
        "n_words": np.diff(cuts), "word_chars": np.diff(inside[bounds]), "n_symbols": np.diff(symbols[bounds]),
        "n_dup_lines": [], "n_repeat_words": [], "base_failed": [], "kept": [],
        "chars_per_token": [], "fallback_share": [], "token_entropy": [],
    }
    for k, text in enumerate(texts):
        text, n = text or "", int(cuts[k + 1] - cuts[k])
        repeated = _repeated_words(hashes[cuts[k] : cuts[k + 1]])
        failed = n < MIN_WORDS or 100 * repeated > MAX_REPEATED_PERCENT * n
        ids = encode_text(text, byte_vocabulary)
        points = np.frombuffer(text.encode("utf-32-le"), np.uint32)
        _, counts = np.unique(ids, return_counts=True)
        shares = counts / max(1, len(ids))
        measures = (len(text) / max(1, len(ids)), float(1 - known[points].mean()) if len(points) else 0.0, float(-(shares * np.log2(shares)).sum()) + 0.0)
        row = (_repeated_lines(text), repeated, failed, not failed and _fits(points, langs[k], *measures), *measures)
        for name, value in zip(list(out)[3:], row):
            out[name].append(value)
    return out


def judge_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang", tokenizer_dir: str | None = None) -> DataFrame:
    """Word counts, vocabulary measures and the verdict for every document.

    ``base_failed``: fewer than 50 words, or over half of them in three-word runs that repeat.
    ``kept``: not ``base_failed`` and all measures inside their bands. Null and empty texts have
    zero counts and fail. A null or unknown language is judged by script. Repeated rows are
    judged one by one; other columns are ignored.
    """
    files = [tokenizer_file(name, tokenizer_dir) for name in (BYTE_VOCABULARY, PIECE_VOCABULARY)]
    chosen = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"), F.col(lang_col).alias("lang"))

    def run(batch):
        return {"id": batch.column("id"), **judge(batch.column("text").to_pylist(), batch.column("lang").to_pylist(), *files)}

    return map_texts(chosen, "text", VERDICT_SCHEMA, run).withColumnRenamed("id", id_col)


def keep_good(docs: DataFrame, text_col: str = "text", lang_col: str = "lang", tokenizer_dir: str | None = None) -> DataFrame:
    """The rows of ``docs`` whose verdict is ``kept``, unchanged and with all their columns."""
    files = [tokenizer_file(name, tokenizer_dir) for name in (BYTE_VOCABULARY, PIECE_VOCABULARY)]
    ship_code(docs.sparkSession)

    def run(batches):
        for batch in text_slices(batches, text_col):
            verdict = judge(batch.column(text_col).to_pylist(), batch.column(lang_col).to_pylist(), *files)
            yield batch.filter(pa.array(verdict["kept"], pa.bool_()))

    return docs.mapInArrow(run, docs.schema)


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality measures and verdicts for all documents."""
    return judge_documents(load(spark, data_dir, "documents"))
