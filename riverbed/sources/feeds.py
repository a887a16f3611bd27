"""Message feeds landed at least once: sale ticks and car counters.

Each feed row carries ``msg_id``, ``recv_ts`` and a text ``value``. Rows with the same
``msg_id`` are copies of one message and are read once. Arrival order, which every
order-dependent job uses, is ``(recv_ts, msg_id)``.

Invalid values are dropped before the de-duplication shuffle (copies share their value,
so the order of the two steps does not change the result). Copies are exact, so the
de-duplication is a ``distinct`` over ``(msg_id, recv_ts, value)``: a hash aggregate on
keys only, with a map-side partial step, so even a message copied a million times costs
one row per map task in the shuffle. Jobs that read the ticks twice (a running scan and
its block summary) share that one exchange.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riverbed.functions import fields as fx
from riverbed.sources.delimited import MalformedInputError

ARRIVAL_ORDER = ["recv_ts", "msg_id"]

# Epoch milliseconds that still fit a 64-bit count of microseconds.
_MAX_EVENT_MS = 9_223_372_036_854_775

TICK_COLUMNS = ["msg_id", "recv_ts", "event_ms", "event_ts", "seller", "product", "price"]
CAR_COLUMNS = ["msg_id", "recv_ts", "car_id", "count"]


# A whole tick value: integer time, seller, product, decimal price, then any extra fields.
TICK_PATTERN = r"(?s)^-?[0-9]+,[^,]*,[^,]*,[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?(,.*)?\z"
# A whole car value: two integers, then any extra fields.
CAR_PATTERN = r"(?s)^-?[0-9]+,-?[0-9]+(,.*)?\z"


def _field(value: Column, i: int) -> Column:
    """Field ``i`` (0-based) of a comma-separated value, without splitting all of it."""
    head = F.substring_index(value, ",", i + 1)
    return head if i == 0 else F.substring_index(head, ",", -1)


def tick_is_valid(value: Column) -> Column:
    """``event_ms,seller,product,price`` with a 64-bit integer time and a decimal price.

    One anchored pattern over the whole value checks the shape (far cheaper than splitting
    the value for each test); a cast of the first field checks that the time fits 64 bits.
    """
    return F.coalesce(value.rlike(TICK_PATTERN) & _field(value, 0).try_cast("bigint").isNotNull(), F.lit(False))


def event_timestamp(event_ms: Column) -> Column:
    """The UTC timestamp of an epoch time; null only where a timestamp cannot hold it."""
    fits = event_ms.between(-_MAX_EVENT_MS, _MAX_EVENT_MS)
    return F.when(fits, F.timestamp_millis(event_ms))


def _tick_columns(value: Column) -> list[Column]:
    parts = fx.split_keep_all(value, ",")
    event_ms = parts.getItem(0).try_cast("bigint")
    return [
        F.col("msg_id"),
        F.col("recv_ts"),
        event_ms.alias("event_ms"),
        event_timestamp(event_ms).alias("event_ts"),
        parts.getItem(1).alias("seller"),
        parts.getItem(2).alias("product"),
        parts.getItem(3).try_cast("double").alias("price"),
    ]


def parse_ticks(feed: DataFrame) -> DataFrame:
    """Valid ticks, one per message: msg_id, recv_ts, event_ms, event_ts, seller, product, price."""
    value = F.col("value")
    return (
        feed.select("msg_id", "recv_ts", "value")
        .filter(tick_is_valid(value))
        .distinct()
        .select(*_tick_columns(value))
    )


def typed_ticks(messages: DataFrame) -> DataFrame:
    """Valid ticks of messages that are already once each (for streams de-duplicated upstream)."""
    value = F.col("value")
    return messages.filter(tick_is_valid(value)).select(*_tick_columns(value))


def parse_ticks_strict(feed: DataFrame) -> DataFrame:
    """Like :func:`parse_ticks`, but one malformed message fails the job, naming its msg_id."""
    bad = feed.filter(~tick_is_valid(F.col("value"))).select("msg_id").limit(1).collect()
    if bad:
        raise MalformedInputError(f"malformed message in tick_feed: msg_id={bad[0][0]}")
    return parse_ticks(feed)


def car_is_valid(value: Column) -> Column:
    """``car_id,count`` with two 32-bit integers; extra fields are ignored."""
    fits = _field(value, 0).try_cast("int").isNotNull() & _field(value, 1).try_cast("int").isNotNull()
    return F.coalesce(value.rlike(CAR_PATTERN) & fits, F.lit(False))


def typed_cars(messages: DataFrame) -> DataFrame:
    """Valid car records of messages that are already once each."""
    value = F.col("value")
    parts = fx.split_keep_all(value, ",")
    return messages.filter(car_is_valid(value)).select(
        "msg_id",
        "recv_ts",
        parts.getItem(0).try_cast("int").alias("car_id"),
        parts.getItem(1).try_cast("int").alias("count"),
    )


def parse_cars(feed: DataFrame) -> DataFrame:
    """Valid car records, one per message: msg_id, recv_ts, car_id, count."""
    return typed_cars(distinct_messages(feed.filter(car_is_valid(F.col("value")))))


def distinct_messages(feed: DataFrame) -> DataFrame:
    """Raw messages once each, value untouched (null and malformed kept)."""
    return feed.select("msg_id", "recv_ts", "value").distinct()
