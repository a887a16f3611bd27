"""Secrets in texts, with weak candidates confirmed by their complementary parts.

Three kinds are reported wherever they stand: assignments to names such as ``password``, cloud
access identifiers, and long hexadecimal strings. Three more are too common to report alone: a
string that could be a secret key, a user name, and an endpoint. An interval join within a scope
of neighbouring characters reports them only where a complementary part co-occurs, as a key next
to an access identifier does. Everything is a DataFrame operation; only texts that hold a
candidate are taken apart.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riverbed.llm.batches import materialise
from riverbed.tables import load

SCOPE_CHARS = 200
PLACEHOLDER = "[secret]"
_VALUE = r"[A-Za-z0-9+/_.=-]+"
# Kind: (pattern, group that must be long enough, its least length), in reporting order. Runs of
# one class of characters state the length in the pattern, since most runs are short; a short
# assignment must still be matched, because it hides any that begins inside it.
KINDS = {
    "assign": (r"(?i)(password|passwd|secret|token|api_?key)[\"']?\x20*[:=]\x20*[\"']?(" + _VALUE + ")", 2, 12),
    "access": (r"AKIA[A-Z0-9]{14,}", 0, 18),
    "hex": (r"[0-9a-f]{16,}", 0, 16),
    "key": (r"(?<![A-Za-z0-9+/=_-])[A-Za-z0-9+/]{40}(?![A-Za-z0-9+/=_-])", 0, 40),
    "user": (r"(?i)\b(user|username|login|client_?id|account)[\"']?\x20*[:=]\x20*[\"']?([A-Za-z0-9._@-]+)", 2, 3),
    "endpoint": (r"(?i)\b(https?|ftp|jdbc:[a-z]+|postgres|mysql|mongodb)://[^\s\"'<>]+", 0, 10),
}
ALWAYS = ["assign", "access", "hex"]
COMPLEMENTS = {"key": ["access", "user", "endpoint"], "user": ["assign", "key"], "endpoint": ["assign", "access", "key"]}
# Any text with a reportable part matches one of these.
_CANDIDATE = r"(?i:password|passwd|secret|token|api_?key)[\"']?\x20*[:=]|AKIA[A-Z0-9]{14}|[0-9a-f]{16}|[A-Za-z0-9+/]{40}"


def may_hold_secrets(text: Column) -> Column:
    """Whether a text needs to be taken apart; false for nulls."""
    return F.coalesce(text.rlike(_CANDIDATE), F.lit(False))


def _matches(text: Column, kind: str) -> Column:
    """All leftmost matches of a kind with the length of the gap before each."""
    pattern, group, _ = KINDS[kind]
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    value = F.regexp_extract_all(text, F.lit(pattern), F.lit(group)) if group else found
    zipped = F.arrays_zip(F.split(text, pattern).alias("gap"), found.alias("whole"), value.alias("value"))
    full = F.filter(zipped, lambda m: m["whole"].isNotNull())
    return F.transform(full, lambda m, k: F.struct(F.lit(kind).alias("kind"), k.alias("k"), F.length(m["gap"]).alias("gap"), F.length(m["whole"]).alias("size"), F.length(m["value"]).alias("value")))


def find_parts(docs: DataFrame) -> DataFrame:
    """Spans of every kind (``id``, ``print``, ``kind``, ``start``, ``stop``) in ``id``, ``text`` rows.

    Offsets are code points, the end exclusive. ``print`` tells texts under one id apart.
    """
    texts = docs.where(may_hold_secrets(F.col("text"))).select("id", F.xxhash64("text").alias("print"), "text", F.monotonically_increasing_id().alias("row"))
    found = texts.select("id", "print", "row", F.explode(F.concat(*[_matches(F.col("text"), kind) for kind in KINDS])).alias("m"))
    parts = materialise(found.select("id", "print", "row", "m.*"), "parts")
    order = Window.partitionBy("row", "kind").orderBy("k")
    stop = F.sum(F.col("gap") + F.col("size")).over(order)
    placed = parts.withColumn("stop", stop).withColumn("start", F.col("stop") - F.col("size"))
    least = F.create_map(*[F.lit(x) for kind, (_, _, n) in KINDS.items() for x in (kind, n)])
    return placed.where(F.col("value") >= least[F.col("kind")]).select("id", "print", "kind", "start", "stop").distinct()


def link_parts(parts: DataFrame, scope: int = SCOPE_CHARS) -> DataFrame:
    """``parts`` without the weak ones that have no complementary part within ``scope`` characters."""
    wanted = [F.struct(F.lit(kind).alias("weak"), F.lit(other).alias("kind")) for kind, others in COMPLEMENTS.items() for other in others]
    bins = F.sequence(F.floor((F.col("start") - scope) / scope), F.floor((F.col("stop") + scope) / scope))
    near = parts.select("id", "print", F.col("kind").alias("other"), F.col("start").alias("from"), F.col("stop").alias("to"), F.explode(bins).alias("bin"))
    roles = near.select("*", F.explode(F.filter(F.array(*wanted), lambda w: w["kind"] == F.col("other"))).alias("role"))
    roles = roles.select("print", F.col("id").alias("other_id"), "bin", "from", "to", F.col("role.weak").alias("kind"))
    # Parts within the scope of each other share a bin, since both fill all bins from end to end.
    covered = F.sequence(F.floor(F.col("start") / scope), F.floor(F.col("stop") / scope))
    weak = parts.where(~F.col("kind").isin(ALWAYS)).withColumn("bin", F.explode(covered))
    inside = (F.col("from") <= F.col("w.stop") + scope) & (F.col("to") >= F.col("w.start") - scope)
    same = F.col("w.id").eqNullSafe(F.col("other_id")) & (F.col("w.print") == F.col("r.print")) & (F.col("w.bin") == F.col("r.bin")) & (F.col("w.kind") == F.col("r.kind"))
    linked = weak.alias("w").join(roles.alias("r"), same & inside, "left_semi").drop("bin").distinct()
    return parts.where(F.col("kind").isin(ALWAYS)).unionByName(linked)


def _count(spans: str, kind: str) -> Column:
    return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long")


def _listed(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["stop"].cast("string"))), ",")


def scan_secrets(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", scope: int = SCOPE_CHARS) -> DataFrame:
    """Secrets of every text.

    Returns ``id_col``, the counts ``n_assign``, ``n_access`` and ``n_hex``, ``base_spans`` (those
    three kinds) and ``spans`` (with linked weak parts), both as ``kind:start:end`` joined by
    commas, by start and kind. Null and empty texts have none. Repeated rows give equal results;
    other columns are ignored.
    """
    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    number = F.create_map(*[F.lit(x) for k, kind in enumerate(KINDS) for x in (kind, k)])
    linked = link_parts(materialise(find_parts(rows), "spans"), scope)
    by_text = linked.groupBy("id", "print").agg(F.sort_array(F.collect_list(F.struct("start", number[F.col("kind")].alias("no"), "stop", "kind"))).alias("all"))
    base = F.filter("all", lambda s: s["no"] < len(ALWAYS))
    counts = [_count("all", kind).alias(f"n_{kind}") for kind in ALWAYS]
    found = by_text.select(F.col("id").alias("found_id"), F.col("print").alias("found_print"), *counts, _listed(base).alias("base_spans"), _listed(F.col("all")).alias("spans"))
    every = rows.select("id", F.xxhash64("text").alias("print"))
    out = every.join(found, F.col("id").eqNullSafe(F.col("found_id")) & (F.col("print") == F.col("found_print")), "left")
    filled = [F.coalesce(f"n_{kind}", F.lit(0)).cast("long").alias(f"n_{kind}") for kind in ALWAYS]
    return out.select(F.col("id").alias(id_col), *filled, *[F.coalesce(c, F.lit("")).alias(c) for c in ("base_spans", "spans")])


def redact_secrets(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", size_col: str | None = "n_chars", scope: int = SCOPE_CHARS) -> DataFrame:
    """``docs`` with every reported span replaced by a placeholder, all rows and columns kept.

    ``size_col``, if the table has it, is set to the new length of changed texts. Texts without
    a secret pass through untouched and are not shuffled.
    """
    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    spans = link_parts(materialise(find_parts(rows), "spans"), scope)
    order = Window.partitionBy("id", "print").orderBy("start", "stop")
    reached = F.max("stop").over(order.rowsBetween(Window.unboundedPreceding, -1))
    apart = spans.withColumn("new", F.coalesce(F.col("start") > reached, F.lit(True)).cast("int")).withColumn("run", F.sum("new").over(order))
    runs = apart.groupBy("id", "print", "run").agg(F.min("start").alias("start"), F.max("stop").alias("stop"))
    # A text is rebuilt from what stands between its secrets: from the end of one to the start of the next.
    before = F.coalesce(F.lag("stop").over(Window.partitionBy("id", "print").orderBy("run")), F.lit(0))
    kept = runs.withColumn("from", before).groupBy("id", "print").agg(F.sort_array(F.collect_list(F.struct("from", "start"))).alias("keep"), F.max("stop").alias("rest"))
    kept = materialise(kept.select(F.col("id").alias("found_id"), F.col("print").alias("found_print"), "keep", "rest"), "kept")

    held = may_hold_secrets(F.col(text_col))
    text = docs[text_col]
    same = docs[id_col].cast("long").eqNullSafe(kept["found_id"]) & (F.xxhash64(text) == kept["found_print"])
    pieces = F.transform(kept["keep"], lambda p: F.substr(text, p["from"].cast("int") + 1, (p["start"] - p["from"]).cast("int")))
    clean = F.concat(F.array_join(pieces, PLACEHOLDER), F.lit(PLACEHOLDER), F.substr(text, kept["rest"].cast("int") + 1))
    new_text = F.when(kept["keep"].isNull(), text).otherwise(clean)
    columns = []
    for c in docs.columns:
        if c == text_col:
            columns.append(new_text.alias(c))
        elif c == size_col:
            columns.append(F.when(kept["keep"].isNull(), docs[c]).otherwise(F.length(clean)).cast(docs.schema[c].dataType).alias(c))
        else:
            columns.append(docs[c])
    changed = docs.where(held).join(kept, same, "left").select(*columns)
    return docs.where(~held).unionByName(changed)


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets of all documents, with a digest of the spans that are always reported."""
    found = scan_secrets(load(spark, data_dir, "documents"))
    return found.select("doc_id", "n_assign", "n_access", "n_hex", F.sha2("base_spans", 256).alias("base_sha256"), "spans")
