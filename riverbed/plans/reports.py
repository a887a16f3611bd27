"""Reports over the feeds and the student tables: sales with subtotals, price boards, cluster changes, data audits."""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riverbed import tables
from riverbed.llm.batches import materialise
from riverbed.operators.ordered import BLOCK, add_blocks, running_count
from riverbed.operators.rivals import undercut
from riverbed.plans.nodes import endpoints
from riverbed.plans.school import parse_marks, parse_roster
from riverbed.sources.feeds import parse_ticks

HOUR_MS = 3_600_000
BOARD_START, BOARD_END = (dt.datetime(2026, 3, 2, hour, tzinfo=dt.timezone.utc) for hour in (8, 14))


# ---------------------------------------------------------------- sales


def summarise_sales(ticks: DataFrame) -> DataFrame:
    """Sales, turnover, sellers and products at every level of the report.

    Sales are first added up per hour, seller and product, and each level from a finer one. A finer
    level has one row for each seller or product, so these are counted without collecting them.
    """
    # DIV rounds toward zero, so a time before 1970 inside an hour belongs to the hour below.
    hour = F.expr(f"event_ms DIV {HOUR_MS} - IF(event_ms % {HOUR_MS} < 0, 1, 0)")
    sums = ticks.groupBy(hour.alias("hour"), "seller", "product").agg(F.count("*").alias("n_sales"), F.sum("price").alias("turnover"))
    sums = materialise(sums, "sales")
    totals = [F.sum("n_sales").alias("n_sales"), F.sum("turnover").alias("turnover")]
    one, none = F.lit(1).cast("bigint"), F.lit(0).cast("bigint")

    def per_seller(rows: DataFrame, *keys: str) -> DataFrame:
        return rows.groupBy(*keys, "seller").agg(*totals, F.count("*").alias("n_products")).withColumn("n_sellers", one)

    def per_product(rows: DataFrame, *keys: str) -> DataFrame:
        return rows.groupBy(*keys, "product").agg(*totals, F.count("*").alias("n_sellers")).withColumn("n_products", one)

    def together(sellers: DataFrame, products: DataFrame, *keys: str) -> DataFrame:
        # Sales are added up over the sellers; the products are only counted.
        rows = sellers.select(*keys, "n_sales", "turnover", "n_sellers", none.alias("n_products")).unionByName(
            products.select(*keys, none.alias("n_sales"), F.lit(0.0).alias("turnover"), none.alias("n_sellers"), "n_products")
        )
        return rows.groupBy(*keys).agg(*totals, F.sum("n_sellers").alias("n_sellers"), F.sum("n_products").alias("n_products"))

    pairs = sums.groupBy("seller", "product").agg(*totals)
    levels = {"seller": per_seller(pairs), "product": per_product(pairs), "hour_seller": per_seller(sums, "hour"), "hour_product": per_product(sums, "hour")}
    levels["total"] = together(levels["seller"], levels["product"])
    levels["hour"] = together(levels["hour_seller"], levels["hour_product"], "hour")
    kinds = {"hour": "bigint", "seller": "string", "product": "string"}

    def named(level: str, rows: DataFrame) -> DataFrame:
        keys = [F.col(c) if c in level.split("_") else F.lit(None).cast(kind).alias(c) for c, kind in kinds.items()]
        return rows.where("n_sales > 0").select(F.lit(level).alias("level"), *keys, "n_sales", "n_sellers", "n_products", "turnover")

    return reduce(DataFrame.unionByName, [named(level, rows) for level, rows in levels.items()])


def sales_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """The sales report with subtotals."""
    return summarise_sales(parse_ticks(tables.load(spark, data_dir, "tick_feed")))


def price_board(ticks: DataFrame, start: dt.datetime, end: dt.datetime) -> DataFrame:
    """Each product's last known price at every full minute from ``start`` to ``end``."""
    minute = F.timestamp_seconds(F.expr("(unix_micros(recv_ts) + 59999999) DIV 60000000 * 60"))
    timed = ticks.withColumn("own", minute).withColumn("minute", F.greatest("own", F.lit(start))).where(F.col("minute") <= F.lit(end))
    last = F.max_by(F.struct("price", "recv_ts"), F.struct("recv_ts", "msg_id")).alias("last")
    known = timed.groupBy("product", "minute").agg(last, F.count_if(F.col("own") == F.col("minute")).alias("n"))
    # A price stands until the minute before the next one; a product has at most one row a minute here.
    following = F.lead("minute").over(Window.partitionBy("product").orderBy("minute"))
    until = F.coalesce(following - F.expr("INTERVAL 1 MINUTE"), F.lit(end))
    filled = known.withColumn("until", until).withColumn("at", F.explode(F.expr("sequence(minute, until, INTERVAL 1 MINUTE)")))
    n_ticks = F.when(F.col("at") == F.col("minute"), F.col("n")).otherwise(0).cast("bigint").alias("n_ticks")
    return filled.select("product", F.col("at").alias("minute"), "last.price", F.col("last.recv_ts").alias("price_ts"), n_ticks)


def price_board_per_minute(spark: SparkSession, data_dir: str) -> DataFrame:
    """The price board over the feed's whole span."""
    return price_board(parse_ticks(tables.load(spark, data_dir, "tick_feed")), BOARD_START, BOARD_END)


def undercut_sales(spark: SparkSession, data_dir: str, span_ms: int = 60_000) -> DataFrame:
    """Sales that another seller had undercut within the last minute, with the best price and its seller."""
    return undercut(parse_ticks(tables.load(spark, data_dir, "tick_feed")), span_ms)


# ---------------------------------------------------------------- cache cluster


def endpoint_changes(docs: DataFrame) -> DataFrame:
    """Endpoints that joined or left between one successful discovery response and the next.

    Responses are numbered in order, so each is compared with the one before it by a join on the
    number and the endpoint, and never all in one task.
    """
    listed = endpoints(docs)
    counted = docs.select("doc_id", "fetched_ts").join(listed.select("doc_id").distinct(), "doc_id")
    numbered = running_count(add_blocks(counted, "fetched_ts"), ["fetched_ts", "doc_id"], "number").drop(BLOCK)
    here = numbered.select("doc_id", "number").join(listed, "doc_id").select("number", "host", "port", F.lit(True).alias("here"))
    before = here.select(F.col("number") + 1, "host", "port", F.lit(True).alias("before")).toDF("number", "host", "port", "before")
    changed = here.join(before, ["number", "host", "port"], "full").where("here IS NULL OR before IS NULL")
    change = F.when(F.col("here"), "joined").otherwise("left").alias("change")
    return changed.join(numbered, "number").select("doc_id", "fetched_ts", "host", "port", change)


def cache_node_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Changes of the cache cluster over all discovery responses."""
    return endpoint_changes(tables.load(spark, data_dir, "node_docs"))


# ---------------------------------------------------------------- student data


def audit_students(roster: DataFrame, marks: DataFrame, members: DataFrame, records: DataFrame, sheets: DataFrame) -> DataFrame:
    """For each student, how many different versions each source has and whether the classes agree."""
    versions = lambda df, name, *columns: df.groupBy("id").agg(F.count_distinct(F.struct(*columns)).alias(name))
    classes = members.select(F.col("student_id").alias("id"), "class_name").distinct()
    newest = roster.groupBy("id").agg(F.max_by("classname", "line_no").alias("classname"))
    agrees = classes.join(newest, "id").groupBy("id").agg(F.max(F.col("class_name").eqNullSafe(F.col("classname"))).alias("class_agrees"))
    sources = [
        versions(roster, "roster_versions", "name", "classname"),
        versions(marks, "mark_versions", "chinese", "math", "english"),
        versions(classes, "n_classes", "class_name"),
        versions(records.withColumnRenamed("stuid", "id"), "record_versions", "stuname", "stuaddr", "stusex"),
        sheets.groupBy(F.col("student_id").alias("id")).agg(F.count("*").alias("n_sheets")),
    ]
    found = reduce(lambda a, b: a.join(b, "id", "full"), [one.where("id IS NOT NULL") for one in sources]).join(agrees, "id", "left")
    counts = ["roster_versions", "mark_versions", "n_classes", "record_versions", "n_sheets"]
    return found.select("id", *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in counts], "class_agrees")


def student_data_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """The audit over the roster, marks, class, database and exam tables."""
    load = lambda name: tables.load(spark, data_dir, name)
    lines = parse_roster(load("roster_lines")), parse_marks(load("mark_lines"))
    return audit_students(*lines, load("class_members"), load("student_records"), load("exam_scores"))
