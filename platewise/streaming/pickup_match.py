"""Join the order stream to the delivery stream. Either side may arrive first, and lateness is unbounded."""

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, floor, sequence, when

from platewise.functions.clock import add_minutes, epoch_minute, seconds_between
from platewise.functions.feed_text import feed_time
from platewise.sources.folders import make_unique_path, materialize, scratch_folder
from platewise.sources.inputs import NewFileValidator, stream_table
from platewise.sources.stored import StoredTable
from platewise.streaming.runner import Flow, run_flows

PICKUPS_SCHEMA = "order_id bigint, pickup_time timestamp_ntz"
MATCHES_SCHEMA = "order_id bigint, order_time timestamp_ntz, pickup_time timestamp_ntz, wait_seconds bigint"


def union_order_events(order_feed: DataFrame, delivery_feed: DataFrame) -> DataFrame:
    """Union both feeds into events with an ``order_id`` and either a parsed ``order_time`` or ``pickup_time``."""

    def to_events(feed: DataFrame, time_col: str) -> DataFrame:
        return feed.select("order_id", feed_time(time_col).alias(time_col)).dropna()

    return to_events(order_feed, "order_time").unionByName(
        to_events(delivery_feed, "pickup_time"), allowMissingColumns=True
    )


def match_pickups(
    orders: DataFrame, pickups: DataFrame, within_minutes: int = 60
) -> DataFrame:
    """Return each order's earliest time and its first pickup in the following ``within_minutes``, or null if none.

    The join key is the order ID and hour bucket. Feed timestamps have second precision, so at most 3,600 distinct
    pickups share a join key, however many an order has.
    """
    order_times = orders.groupBy("order_id").agg(
        F.min("order_time").alias("order_time")
    )
    window_start = col("order_time")
    window_end = add_minutes(col("order_time"), within_minutes)
    in_window = col("pickup_time").between(window_start, window_end)
    return (
        order_times.withColumn(
            "hour",
            explode(sequence(_epoch_hour(window_start), _epoch_hour(window_end))),
        )
        .join(
            pickups.withColumn("hour", _epoch_hour("pickup_time")),
            ["order_id", "hour"],
            "left",
        )
        .groupBy("order_id", "order_time")
        .agg(F.min(when(in_window, col("pickup_time"))).alias("pickup_time"))
        .withColumn("wait_seconds", seconds_between("order_time", "pickup_time"))
    )


def apply_events(
    pickups: StoredTable, matches: StoredTable, events: DataFrame, version: int
) -> None:
    """Recompute and upsert the match for every order in a micro-batch from ``union_order_events``.

    All distinct pickup times are retained for each order, because a late-arriving order line may move the order
    time earlier and bring a different pickup into the match window.
    """
    with scratch_folder(matches.spark, "pickup-match") as scratch_dir:
        aggregated_df = events.groupBy("order_id", "pickup_time").agg(
            F.min("order_time").alias("order_time")
        )
        batch_df = materialize(aggregated_df, scratch_dir, matches.spark)
        affected_keys = batch_df.select("order_id")
        old_pickups = pickups.lookup(affected_keys, version - 1)
        new_pickups = (
            batch_df.select(old_pickups.columns)
            .dropna()
            .join(old_pickups, old_pickups.columns, "left_anti")
        )
        old_orders = matches.lookup(affected_keys, version - 1).select(
            "order_id", "order_time"
        )
        orders = batch_df.select(old_orders.columns).dropna().union(old_orders)
        pickups.append(new_pickups.sortWithinPartitions("order_id"), version)
        matches.merge(
            match_pickups(orders, new_pickups.union(old_pickups)),
            ["order_id"],
            version=version,
        )


def stream_order_pickup_match(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Maintain each order's pickup wait time, which stays null for orders not picked up within an hour."""
    output_dir = output_dir or make_unique_path(spark, "pickup-match")
    events = union_order_events(
        stream_table(spark, input_dir, "order_feed"),
        stream_table(spark, input_dir, "delivery_feed"),
    )
    pickups = StoredTable(spark, f"{output_dir}/reported_pickups", PICKUPS_SCHEMA)
    matches = StoredTable(spark, f"{output_dir}/order_pickups", MATCHES_SCHEMA)
    flows = [Flow("order_pickups", events, partial(apply_events, pickups, matches))]
    run_flows(
        spark,
        output_dir,
        flows,
        NewFileValidator(spark, input_dir, "order_feed", "delivery_feed"),
        every,
    )
    return matches.read()


def _epoch_hour(timestamp: Column | str) -> Column:
    return floor(epoch_minute(timestamp) / 60)
