"""Parsing for the raw order and delivery feeds. A resent message is an exact duplicate, including ``message_id``."""

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import isnotnull, isnull, struct, when

from platewise.functions.feed_text import (
    feed_id_list,
    feed_kilometres,
    feed_minutes,
    feed_text,
    feed_time,
    is_unparseable,
)
from platewise.operators.ranking import latest_per_key

LOADED = "loaded"

# Sort columns for an order's delivery messages; the last message holds the current state.
MESSAGE_ORDER = ("sent_at", "message_id")

_ORDER_PARSERS = {
    "order_time": feed_time,
    "exclusions": feed_id_list,
    "extras": feed_id_list,
}
_DELIVERY_PARSERS = {
    "pickup_time": feed_time,
    "distance": feed_kilometres,
    "duration": feed_minutes,
}


def parse_order_messages(feed: DataFrame) -> DataFrame:
    """Parse order messages into typed rows, preserving the original text in ``raw``.

    ``status`` is ``loaded``, or the first validation error among ``no_order``, ``bad_time`` and ``bad_list``.
    """
    status = (
        when(isnull("order_id"), "no_order")
        .when(isnull("order_time"), "bad_time")
        .when(
            is_unparseable("raw.exclusions", "exclusions")
            | is_unparseable("raw.extras", "extras"),
            "bad_list",
        )
        .otherwise(LOADED)
    )
    return _parse_columns(feed, _ORDER_PARSERS).withColumn("status", status)


def delivery_messages(feed: DataFrame) -> DataFrame:
    """Parse delivery messages, with the original text in ``raw`` and a parse failure count in ``unreadable_fields``."""
    parse_error_flags = (
        is_unparseable(f"raw.{name}", name).cast("int") for name in _DELIVERY_PARSERS
    )
    return _parse_columns(feed, _DELIVERY_PARSERS).withColumns(
        {
            "cancellation": feed_text("cancellation"),
            "unreadable_fields": sum(parse_error_flags),
        }
    )


def deduplicate_messages(messages: DataFrame) -> DataFrame:
    """Deduplicate on ``message_id``. Duplicates are dropped within each partition before the shuffle."""
    return messages.dropDuplicates(["message_id"])


def get_latest_states(messages: DataFrame) -> DataFrame:
    """Return the latest delivery message for each order."""
    return latest_per_key(
        messages.filter(isnotnull("order_id")), ["order_id"], MESSAGE_ORDER
    )


def get_newer_states(messages: DataFrame, stored_df: DataFrame) -> DataFrame:
    """Return each order's latest message if it is newer than its row in ``stored_df``, which is included as ``old``.

    Comparing against the stored message makes late, out-of-order and replayed batches safe to apply. A stored row
    with a null ``message_id`` is treated as older than any message.
    """
    latest_df = get_latest_states(messages)
    old_sort_key = struct(*(f"old.{name}" for name in MESSAGE_ORDER))
    joined_df = latest_df.join(
        stored_df.select("order_id", struct("*").alias("old")), "order_id", "left"
    )
    return joined_df.filter(
        isnull("old.message_id") | (struct(*MESSAGE_ORDER) > old_sort_key)
    )


def _parse_columns(
    feed: DataFrame, parsers: Mapping[str, Callable[[str], Column]]
) -> DataFrame:
    parsed_columns = {name: parse(name) for name, parse in parsers.items()}
    return feed.withColumns(parsed_columns | {"raw": struct(*parsers)})
