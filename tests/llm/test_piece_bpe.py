"""Piece encoding against the library, on made-up texts with runs, unknown characters and special strings."""

import os
import random

import pytest
from sentencepiece import SentencePieceProcessor

from riverbed.llm.piece_bpe import PieceEncoder, decode, encode, piece_encoder

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
PARTS = ["a", "e", "s", " ", "  ", "    ", "\n", "the", "ing", "aaaa", "12", "!", "é", "漢", "😀", "<s>", "<0x0A>", "▁", "\t", "\x00", "er", "tion"]


@pytest.fixture(scope="module")
def library():
    return SentencePieceProcessor(model_file=PATH)


def test_whole_texts_equal_the_library(make_docs, odd_rows, library):
    rng = random.Random(11)
    rows = odd_rows + [(100 + k, "".join(rng.choices(PARTS, k=rng.randint(0, 60)))) for k in range(400)]
    rows += [(900, "a" * 50_000), (901, " " * 30_000 + "x"), (902, "ab" * 20_000), (902, "ab" * 20_000)]
    found = decode(encode(make_docs(rows))).collect()
    assert len(found) == len(rows)
    texts = {i: t or "" for i, t in rows}
    for r in found:
        ids = library.encode(texts[r.doc_id])
        assert r.ids == ids and r.decoded == library.decode(ids), repr(texts[r.doc_id][:80])


def test_backtracking_equals_plain_merging():
    encoder, rng = piece_encoder(PATH), random.Random(5)
    for _ in range(3000):
        word = "".join(rng.choices("▁aeinrstho", k=rng.randint(1, 14)))
        assert encoder.pieces(word) == encoder.merge(word)


def test_new_words_are_encoded_together(library, monkeypatch):
    encoder, rng = PieceEncoder(PATH), random.Random(7)
    monkeypatch.setattr(encoder, "pieces", None)
    texts = [" ".join("".join(rng.choices("aeinrsthoé", k=rng.randint(1, 20))) for _ in range(50)) for _ in range(40)]
    assert [ids.tolist() for ids in encoder.encode([*texts, None, ""])] == [*map(library.encode, texts), [], []]


def test_broken_bytes_decode_like_the_library(library):
    encoder, rng = piece_encoder(PATH), random.Random(3)
    for _ in range(2000):
        ids = [rng.choice([rng.randrange(3, 259), rng.randrange(259, 32_000)]) for _ in range(7)]
        assert encoder.decode(ids) == library.decode(ids)


def test_empty_table(make_docs):
    assert decode(encode(make_docs([]))).collect() == []
