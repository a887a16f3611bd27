"""The stages in sequence, over a small corpus made up for the test."""

import random
import tempfile

import corpus_pipeline
from riverbed.llm.chunked_bpe import decode

WORDS = "the river bed holds stones and clear water where small fish rest below old trees while people walk along its quiet banks every morning".split()


def test_all_stages_in_sequence(spark, make_docs):
    rng = random.Random(4)
    prose = {k: " ".join(rng.choice(WORDS) + rng.choice(["", "s", "ing"]) for _ in range(120)) for k in range(1, 41)}
    secret = "password: Zx81kQ0pLm37TyUv"  # made up
    rows = [*prose.items(), (50, prose[7]), (51, prose[8] + " end"), (52, None), (53, ""), (54, "too short"), (55, "same words again " * 60)]
    rows = [(i, f"{t} {secret}" if i == 9 else t) for i, t in rows]
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    make_docs(rows).write.parquet(f"{folder}/documents.parquet")

    found = corpus_pipeline.run(spark, folder)
    texts = {r.doc_id: bytes(r.decoded).decode() for r in decode(found).collect()}
    assert set(texts) <= set(prose) and len(texts) >= 0.6 * len(prose)
    assert all(text == prose[i] for i, text in texts.items() if i != 9)
    assert "Zx81kQ0pLm37TyUv" not in texts.get(9, "")
