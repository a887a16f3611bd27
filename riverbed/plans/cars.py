"""Car counter jobs: parsing, routing, time windows and count windows.

Arrival time ``recv_ts`` stands for the processing clock of the windows. Count windows
number each car's records in arrival order ``(recv_ts, msg_id)``; see
:mod:`riverbed.operators.count_windows` for how a hot car is kept out of a single task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riverbed import tables
from riverbed.operators.count_windows import count_window_sums
from riverbed.sources.feeds import ARRIVAL_ORDER, parse_cars

WINDOW_COLUMNS = ["car_id", "window_start", "window_end", "n", "count_sum"]


def _feed(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.load(spark, data_dir, "car_feed")


def car_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid car records, one per message."""
    return parse_cars(_feed(spark, data_dir))


def parity_tags(count_col: str = "count"):
    """``["even"]`` or ``["odd"]`` by the non-negative remainder of the count (so -1 is odd)."""
    return F.when(F.pmod(F.col(count_col), F.lit(2)) == 0, F.array(F.lit("even"))).otherwise(F.array(F.lit("odd")))


def route(df: DataFrame, tags, keep: Sequence[str]) -> DataFrame:
    """Keep the rows whose tag list names one of the ``keep`` branches."""
    wanted = F.array(*[F.lit(name) for name in keep])
    return df.filter(F.arrays_overlap(tags, wanted))


def car_count_route_even_odd(spark: SparkSession, data_dir: str, keep: Sequence[str] = ("even",)) -> DataFrame:
    """Car records of the selected parity branches."""
    cars = car_parse(spark, data_dir)
    return route(cars, parity_tags(), keep).select("msg_id", "car_id", "count")


def _time_window_sums(cars: DataFrame, size: str, slide: str | None) -> DataFrame:
    window = F.window("recv_ts", size, slide) if slide else F.window("recv_ts", size)
    grouped = cars.groupBy("car_id", window.alias("w")).agg(
        F.count(F.lit(1)).alias("n"), F.sum(F.col("count").cast("bigint")).alias("count_sum")
    )
    return grouped.select(
        "car_id", F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "n", "count_sum"
    )


def car_time_window_tumbling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum of counts per car over 3 s windows of arrival time."""
    return _time_window_sums(car_parse(spark, data_dir), "3 seconds", None)


def car_time_window_sliding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum of counts per car over 6 s windows every 3 s."""
    return _time_window_sums(car_parse(spark, data_dir), "6 seconds", "3 seconds")


def count_windows(cars: DataFrame, size: int, slide: int, bounds: DataFrame | None = None) -> DataFrame:
    """Per car, on every ``slide``-th record, the sum of its last ``size`` counts."""
    return count_window_sums(
        cars, "car_id", "count", ARRIVAL_ORDER, size, slide, carry=["msg_id"], bounds_from=bounds
    ).select("car_id", "fire_no", "msg_id", "count_sum")


def car_count_window_tumbling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per car, the sum of each successive run of three records."""
    feed = _feed(spark, data_dir)
    return count_windows(parse_cars(feed), 3, 3, feed.select("recv_ts"))


def car_count_window_sliding_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per car, on every third record, the sum of its last six counts (batch form)."""
    feed = _feed(spark, data_dir)
    return count_windows(parse_cars(feed), 6, 3, feed.select("recv_ts"))
