import pytest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, id string, piece string, component string, epoch string"
PROSE = " ".join(f"word{k % 97} other{k * 7 % 89}" for k in range(120))


@pytest.fixture(scope="session")
def make_docs(spark):
    """A documents table from (doc_id, text) rows, with extra columns that clash with internal names."""

    def make(rows):
        full = [(i, t, "en" if n % 3 else None, f"src{n % 2}", len(t) if t else None, "x", "y", "z", "w") for n, (i, t) in enumerate(rows)]
        return spark.createDataFrame(full, SCHEMA)

    return make


@pytest.fixture(scope="session")
def odd_rows():
    """Null, empty, blank, one-word, repeated and very long texts."""
    long_text = "\n".join(f"{PROSE} line {k}" for k in range(120))
    return [(1, None), (2, ""), (3, " \n\t "), (4, "one"), (5, PROSE), (6, PROSE), (7, PROSE + " end"), (8, long_text), (9, "É漢字 😀 " * 40)]
