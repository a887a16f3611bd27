import os
import random

import pytest

from riverbed.llm.chunked_bpe import decode, encode
from riverbed.llm.fertility import encode_text, judge_documents, keep_good, rank_encoder
from riverbed.llm.prefix_counts import prefix_counts, token_budget

FOLDER = os.environ["TOKENIZER_DIR"]
PARTS = ["a", "b", "'", "s", "ll", " ", "  ", "\n", "the", "ing", "12", "!", "é", "漢", "<|endoftext|>", "tion", "\t"]


def random_texts(n, size):
    rng = random.Random(7)
    return ["".join(rng.choice(PARTS) for _ in range(size)) for _ in range(n)]


def test_long_texts_encode_as_a_whole(make_docs, odd_rows):
    rows = odd_rows + [(20, "a b's  \n\n x " * 60), (21, "ab" * 900 + " c d" * 90), (22, " " * 700 + "x"), (23, "don't we'll " * 80)]
    rows += [(30 + k, t) for k, t in enumerate(random_texts(30, 200))]
    encoder = rank_encoder(os.path.join(FOLDER, "byte_bpe_multi_50k.tiktoken"))
    encoded = encode(make_docs(rows), chunk=150, overlap=40)
    texts = {i: t or "" for i, t in rows}
    found = {r.doc_id: (r.ids, r.decoded) for r in decode(encoded).collect()}
    assert found == {i: (encoder.encode_ordinary(t), t.encode()) for i, t in texts.items()}


def test_endless_blanks():
    path = os.path.join(FOLDER, "byte_bpe_multi_50k.tiktoken")
    library = rank_encoder(path)
    for head, blank, tail in [("a", " ", "b c"), ("", "\n", "x"), ("don't", "\t ", ""), ("é", " \n", "!")]:
        short, long = (encode_text(head + blank * n + tail, path) for n in (12_000, 1_500_000))
        assert short.tolist() == library.encode_ordinary(head + blank * 12_000 + tail)
        assert library.decode(long.tolist()) == head + blank * 1_500_000 + tail
        assert long[:20].tolist() == short[:20].tolist() and long[-2:].tolist() == short[-2:].tolist()


def test_repeated_long_rows_are_all_returned(make_docs):
    rows = [(1, "some words " * 50)] * 3
    assert encode(make_docs(rows), chunk=100, overlap=20).count() == 3


def test_every_prefix_has_the_library_count(make_docs):
    from tokenizers import Tokenizer

    library = Tokenizer.from_file(os.path.join(FOLDER, "byte_bpe_50k.json"))
    count = lambda t: len(library.encode(t, add_special_tokens=False).ids)
    rows = list(enumerate(random_texts(60, 12) + ["", "x   \n  y   ", "I've 'll 'lx ''s"])) + [(99, None)]
    for r in prefix_counts(make_docs(rows)).collect():
        text = dict(rows)[r.doc_id] or ""
        assert r.counts == [count(text[: k + 1]) for k in range(len(text))]


def test_longest_prefix_within_a_budget(make_docs, odd_rows):
    counts = {r.doc_id: r.counts for r in prefix_counts(make_docs(odd_rows)).collect()}
    for r in token_budget(make_docs(odd_rows), limit=50).collect():
        own = counts[r.doc_id]
        assert r.n_tokens == (own[-1] if own else 0) and r.over_limit == (r.n_tokens > 50)
        assert r.fitting_chars == max([k + 1 for k, n in enumerate(own) if n <= 50], default=0)


@pytest.fixture(scope="module")
def quality_rows(odd_rows):
    words = "people town river every morning because water there clear cold boats wrote letter about number house green garden bread market winter small children songs window paper silver mountain bridge farmer summer stone".split()
    rng = random.Random(3)
    prose = ". ".join(" ".join(["The", *rng.sample(words, 8)]) for _ in range(20))
    shouting = " ".join(f"XQ{k}ZK%%% WVJ{k}&&&" for k in range(60))
    return odd_rows + [(20, prose), (21, shouting), (22, "same line here\n" * 40)]


def test_quality_counts_and_verdicts(make_docs, quality_rows):
    found = {r.doc_id: r for r in judge_documents(make_docs(quality_rows)).collect()}
    for i, text in quality_rows:
        words = (text or "").split()
        triples = [tuple(words[k : k + 3]) for k in range(len(words) - 2)]
        repeated = {k + j for k, t in enumerate(triples) if triples.count(t) > 1 for j in range(3)} if len(words) < 2000 else None
        assert found[i].n_words == len(words) and found[i].word_chars == sum(map(len, words))
        assert repeated is None or found[i].n_repeat_words == len(repeated)
    assert found[20].kept and not found[21].kept and not found[21].base_failed
    assert found[22].n_dup_lines == 39 and found[22].base_failed and not found[1].kept


def test_kept_rows_are_unchanged(make_docs, quality_rows):
    docs = make_docs(quality_rows)
    good = {r.doc_id for r in judge_documents(docs).where("kept").collect()}
    assert sorted(map(tuple, keep_good(docs).collect()), key=str) == sorted((tuple(r) for r in docs.collect() if r.doc_id in good), key=str)
