"""Personal numbers and dates replaced by pseudonyms of the same format.

Card numbers, phone numbers, network addresses and dates are validated and then permuted within
their own format by a keyed Feistel network: halves of the value are added to keyed digests of one
another, round after round, which is a bijection on all values of the format. Equal values
therefore get equal pseudonyms in every document, different values never share one, and nobody
can undo it without the key. E-mail addresses keep their domain and get a keyed name. All of it
is DataFrame functions inside one pass over the table; nothing is shuffled.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riverbed.tables import load

ROUNDS = 10
_EMAIL = r"(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]++@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)++"
_ADDRESS = r"(?<![\w.])(?:(?:25[0-5]|2[0-4][0-9]|1[0-9]{2}|[1-9]?[0-9])\.){3}(?:25[0-5]|2[0-4][0-9]|1[0-9]{2}|[1-9]?[0-9])(?!\.?[0-9A-Za-z_])"
# The next digit of a phone number, with what may stand before it.
_NEXT = r"(?:(?:[ ./-]?\(|\)[ ./-]?|[ ./-])?[0-9])"
_TRUNK = r"(?:[ .-]?\(0\))?"
# Under codes whose numbers all have one length, a number ends there and not in digits that follow it.
_PHONE = rf"(?<!\w)\+(?:(?:1|7|44{_TRUNK}){_NEXT}{{10}}|(?:31|33|34|41|48|61){_TRUNK}{_NEXT}{{9}}|[0-9]{_NEXT}{{8,14}})(?!\w)"
# Country codes: no code begins with another one.
_COUNTRY = r"^(?:1|7|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]|[0-9]{3})"
_YEAR, _MONTH, _DAY = "(?:19|20)[0-9]{2}", "(?:0[1-9]|1[0-2])", "(?:0[1-9]|[12][0-9]|3[01])"
_DATE = "|".join([
    rf"(?<![\w.-]){_YEAR}-{_MONTH}-{_DAY}(?:(?![\w-])|(?=T[0-9]{{2}}))",
    rf"(?<![\w.]){_DAY}\.{_MONTH}\.{_YEAR}(?!\w)",
    rf"(?<![\w./-])(?:{_DAY}/{_MONTH}|{_MONTH}/{_DAY})/{_YEAR}(?![\w/])",
    rf"(?<![\w./-]){_YEAR}/{_MONTH}/{_DAY}(?![\w/])",
])
# Ways to write a date; the first that fits is taken, so 03/04/2020 is a day in April.
DATE_FORMATS = ("yyyy-MM-dd", "dd.MM.yyyy", "dd/MM/yyyy", "MM/dd/yyyy", "yyyy/MM/dd")
_CARD = r"(?<!\w)(?:[0-9]{13,19}|[0-9]{4}([ -])[0-9]{4}\1[0-9]{4}\1[0-9]{4})(?!\w)"
PATTERN = f"{_CARD}|{_EMAIL}|{_ADDRESS}|{_PHONE}|{_DATE}"
# Days from 1900-01-01 to 2099-12-31, as a product of two factors.
DAY_FACTORS = (17, 4297)


def _digest(key: str, turn: Column, value: Column, context: Column) -> Column:
    text = F.concat_ws("|", F.lit(key), context, turn.cast("string"), value.cast("string"))
    return F.conv(F.substring(F.sha2(text, 256), 1, 13), 16, 10).cast("long")


def permute(high: Column, low: Column, high_size: Column, low_size: Column, key: str, context: Column) -> Column:
    """A keyed bijection on pairs with ``high`` below ``high_size`` and ``low`` below ``low_size``.

    Returns a struct with the fields ``high`` and ``low``.
    """

    def turn(state: Column, k: Column) -> Column:
        new_high = F.pmod(state["high"] + _digest(key, k, state["low"], context), high_size)
        new_low = F.pmod(state["low"] + _digest(key, k, state["high"], context), low_size)
        even = k % 2 == 0
        return F.struct(F.when(even, new_high).otherwise(state["high"]).alias("high"), F.when(even, state["low"]).otherwise(new_low).alias("low"))

    start = F.struct(high.cast("long").alias("high"), low.cast("long").alias("low"))
    return F.aggregate(F.sequence(F.lit(0), F.lit(ROUNDS - 1)), start, turn)


def _permute_digits(digits: Column, key: str, context: str) -> Column:
    """Another string of as many digits (at most 18)."""
    size = F.length(digits)
    left = F.floor(size / 2).cast("int")
    ten = lambda n: F.pow(F.lit(10), n).cast("long")
    moved = permute(F.substr(digits, F.lit(1), left), F.substr(digits, left + 1), ten(left), ten(size - left), key, F.concat_ws("|", F.lit(context), size.cast("string")))
    return F.transform(F.array(moved), lambda m: F.concat(F.lpad(m["high"].cast("string"), left, F.lit("0")), F.lpad(m["low"].cast("string"), size - left, F.lit("0"))))[0]


def _in_format(value: Column, digits: Column) -> Column:
    """``value`` with its digits replaced one by one, except for a trunk prefix (0)."""
    gaps = F.split(value, r"(?!(?<=\()0\))[0-9]")
    return F.array_join(F.zip_with(gaps, F.split(digits, "(?<=.)(?=.)"), lambda gap, digit: F.concat(gap, F.coalesce(digit, F.lit("")))), "")


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _valid_card(digits: Column) -> Column:
    return F.call_function("luhn_check", digits)


def card_pseudonym(value: Column, key: str) -> Column:
    """Another valid card number with the same first digit and length."""
    digits = _digits(value)
    body = F.concat(F.substr(digits, F.lit(1), F.lit(1)), _permute_digits(F.substr(digits, F.lit(2), F.length(digits) - 2), key, "card"))
    checked = F.flatten(F.transform(F.array(body), lambda b: F.transform(F.sequence(F.lit(0), F.lit(9)), lambda d: F.concat(b, d.cast("string")))))
    return F.when(_valid_card(digits), _in_format(value, F.filter(checked, _valid_card)[0])).otherwise(value)


def phone_pseudonym(value: Column, key: str) -> Column:
    """Another number under the same country code, grouped in the same way.

    The code is read from the digits alone, so every spacing of a number gets the same digits.
    """
    digits = _digits(F.regexp_replace(value, r"\(0\)", ""))
    code = F.regexp_extract(digits, _COUNTRY, 0)
    return _in_format(value, F.concat(code, _permute_digits(F.substr(digits, F.length(code) + 1), key, "phone")))


def address_pseudonym(value: Column, key: str) -> Column:
    """Another IPv4 address."""
    parts = F.transform(F.split(value, r"\."), lambda p: p.cast("long"))
    size = F.lit(65536).cast("long")
    moved = permute(parts[0] * 256 + parts[1], parts[2] * 256 + parts[3], size, size, key, F.lit("address"))
    halves = F.transform(F.array(moved), lambda m: F.concat_ws(".", *[x.cast("string") for half in (m["high"], m["low"]) for x in (F.floor(half / 256), half % 256)]))
    return halves[0]


def date_pseudonym(value: Column, key: str) -> Column:
    """Another day from 1900 to 2099, written in the same way; impossible dates stay."""
    day = F.coalesce(*[F.try_to_date(value, f) for f in DATE_FORMATS])
    high, low = DAY_FACTORS
    number = F.datediff(day, F.lit("1900-01-01").cast("date"))
    moved = permute(F.floor(number / low), number % low, F.lit(high).cast("long"), F.lit(low).cast("long"), key, F.lit("date"))
    new_day = F.transform(F.array(moved), lambda m: F.date_add(F.lit("1900-01-01").cast("date"), (m["high"] * low + m["low"]).cast("int")))[0]
    written = [F.when(F.try_to_date(value, f).isNotNull(), F.date_format(new_day, f)) for f in DATE_FORMATS]
    return F.coalesce(*written, value)


def email_pseudonym(value: Column, key: str) -> Column:
    """A keyed name at the same domain."""
    return F.concat(F.lit("u"), F.substring(F.sha2(F.concat_ws("|", F.lit(key), F.lit("email"), F.lower(value)), 256), 1, 12), F.lit("@"), F.substring_index(value, "@", -1))


def _pseudonym(value: Column, key: str) -> Column:
    choices = [
        (value.contains("@"), email_pseudonym),
        (value.startswith("+"), phone_pseudonym),
        (value.rlike(f"^(?:{_DATE})$"), date_pseudonym),
        (value.contains("."), address_pseudonym),
    ]
    chain = reduce(lambda done, c: done.when(c[0], c[1](value, key)), choices[1:], F.when(choices[0][0], choices[0][1](value, key)))
    return chain.otherwise(card_pseudonym(value, key))


def pseudonymise(docs: DataFrame, key: str, text_col: str = "text") -> DataFrame:
    """``docs`` with personal numbers, dates and addresses in ``text_col`` replaced.

    Adds ``n_replaced``. Card numbers need a valid check digit, dates must exist, network
    addresses must have parts up to 255; anything else stays as it is, as do null and empty
    texts. All rows and columns are kept; an existing column named ``n_replaced`` is replaced.
    """
    text = F.col(text_col)
    found = F.regexp_extract_all(text, F.lit(PATTERN), F.lit(0))
    zipped = F.arrays_zip(F.split(text, PATTERN).alias("gap"), found.alias("value"))
    replaced = F.transform(zipped, lambda m: F.struct(m["gap"].alias("gap"), m["value"].alias("value"), _pseudonym(m["value"], key).alias("new")))
    parts = docs.withColumn("n_replaced", F.when(text.rlike(PATTERN), replaced))
    joined = F.array_join(F.transform("n_replaced", lambda p: F.concat(p["gap"], F.coalesce(p["new"], F.lit("")))), "")
    new_text = F.when(F.col("n_replaced").isNull(), text).otherwise(joined)
    count = F.coalesce(F.size(F.filter("n_replaced", lambda p: p["value"] != p["new"])), F.lit(0)).cast("long")
    columns = [new_text.alias(c) if c == text_col else F.col(c) for c in docs.columns if c != "n_replaced"]
    return parts.select(*columns, F.greatest(count, F.lit(0).cast("long")).alias("n_replaced"))


def private_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents with pseudonyms in place of personal numbers and dates, under a key for trying it out.

    Everybody can read that key here. To keep the originals secret, call :func:`pseudonymise` with your own.
    """
    return pseudonymise(load(spark, data_dir, "documents").select("doc_id", "text"), "sample key, known to all")
