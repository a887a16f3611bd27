"""Tokenizers for word counting.

* Comma tokens (batch word count): lower-case, split on single commas like the JVM does,
  keep empty tokens, never trim.
* Word tokens (streaming word count): lower-case, split on runs of characters other than
  ASCII letters, digits and underscore (the JVM ``\\W+``), drop empty pieces. Accented and
  Chinese letters therefore separate words.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from riverbed.functions.fields import split_like_java

NON_WORD_RUN = "[^A-Za-z0-9_]+"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def comma_tokens(text: Column | str) -> Column:
    """Array of comma-separated tokens of the lower-cased text."""
    return split_like_java(F.lower(_col(text)), ",")


def word_tokens(text: Column | str) -> Column:
    """Array of non-empty word tokens of the lower-cased text."""
    pieces = F.split(F.lower(_col(text)), NON_WORD_RUN, -1)
    return F.filter(pieces, lambda w: w != F.lit(""))
