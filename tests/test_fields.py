"""Field splitting and integer checks against plain statements of their rules."""

import re

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from riverbed.functions.fields import is_int32, split_like_java
from riverbed.functions.text import word_tokens


def java_split(text: str, sep: str = ",") -> list[str]:
    """String.split: split everywhere, then drop trailing empty pieces; "" gives [""]."""
    if text == "":
        return [""]
    pieces = text.split(sep)
    while pieces and pieces[-1] == "":
        pieces.pop()
    return pieces


TEXTS = st.text(alphabet=st.sampled_from(["a", "B", ",", " ", "é"]), max_size=12)


@settings(max_examples=5, deadline=None)
@given(st.lists(TEXTS, min_size=30, max_size=30))
def test_split_like_java(spark, texts):
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    got = {r.i: r.p for r in df.select("i", split_like_java(F.col("t"), ",").alias("p")).collect()}
    assert all(got[i] == java_split(t) for i, t in enumerate(texts))


@settings(max_examples=5, deadline=None)
@given(st.lists(st.text(alphabet=st.sampled_from(list("0123456789-+ ax")), max_size=12), min_size=40, max_size=40))
def test_is_int32(spark, texts):
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    got = {r.i: r.ok for r in df.select("i", is_int32(F.col("t")).alias("ok")).collect()}
    for i, t in enumerate(texts):
        want = bool(re.fullmatch(r"-?[0-9]+", t)) and -(2**31) <= int(t) < 2**31
        assert got[i] == want, t


def test_word_tokens_split_on_non_ascii_letters(spark):
    df = spark.createDataFrame([("Héllo, wörld_1 流式云 x",)], "t string")
    assert df.select(word_tokens("t").alias("w")).first().w == ["h", "llo", "w", "rld_1", "x"]
