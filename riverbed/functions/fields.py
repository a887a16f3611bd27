"""Splitting delimited text and checking field types, as JVM-side column expressions.

Two split flavours exist because the jobs need both:

* :func:`split_keep_all` keeps every piece, trailing empty ones included (CSV fields,
  where ``1,a,`` has an empty third field);
* :func:`split_like_java` follows ``java.lang.String.split``: trailing empty pieces are
  removed, an empty string gives one empty piece and a string made only of separators
  gives no piece at all (word tokens).
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# A 32- or 64-bit integer field: optional minus sign, then digits, nothing else.
INTEGER_PATTERN = r"^-?[0-9]+\z"
# A decimal number: optional sign, digits, optional point and digits, optional exponent.
DECIMAL_PATTERN = r"^[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def split_keep_all(text: Column | str, sep: str = ",") -> Column:
    """Split on a literal separator keeping every piece (``"a,,b,"`` -> 4 pieces)."""
    return F.split(_col(text), re.escape(sep), -1)


def split_like_java(text: Column | str, sep: str = ",") -> Column:
    """Split on one character like ``String.split``: drop trailing empty pieces only."""
    text = _col(text)
    stripped = F.rtrim(text, F.lit(sep))
    return (
        F.when(text == F.lit(""), F.array(F.lit("")))
        .when(stripped == F.lit(""), F.array().cast("array<string>"))
        .otherwise(F.split(stripped, re.escape(sep), -1))
    )


def is_int32(text: Column | str) -> Column:
    """True when the text is a plain integer that fits 32 bits."""
    text = _col(text)
    return F.coalesce(text.rlike(INTEGER_PATTERN) & text.try_cast("int").isNotNull(), F.lit(False))


def is_int64(text: Column | str) -> Column:
    """True when the text is a plain integer that fits 64 bits."""
    text = _col(text)
    return F.coalesce(text.rlike(INTEGER_PATTERN) & text.try_cast("bigint").isNotNull(), F.lit(False))


def is_decimal(text: Column | str) -> Column:
    """True when the text is a decimal number that reads as a finite double."""
    text = _col(text)
    return F.coalesce(text.rlike(DECIMAL_PATTERN) & text.try_cast("double").isNotNull(), F.lit(False))


def empty_or(check: Column, text: Column | str) -> Column:
    """Accept an empty field (read as null) or one that passes ``check``."""
    return (_col(text) == F.lit("")) | check


def as_int32(text: Column | str) -> Column:
    """The integer value, or null for an empty or invalid field."""
    text = _col(text)
    return F.when(text.rlike(INTEGER_PATTERN), text.try_cast("int"))


def as_int64(text: Column | str) -> Column:
    text = _col(text)
    return F.when(text.rlike(INTEGER_PATTERN), text.try_cast("bigint"))


def as_double(text: Column | str) -> Column:
    text = _col(text)
    return F.when(text.rlike(DECIMAL_PATTERN), text.try_cast("double"))
