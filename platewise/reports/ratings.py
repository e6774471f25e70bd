"""Delivery rating reports. The ratings table has no constraints, so each report documents which rows it includes."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, isnull, spark_partition_id, when

from platewise.functions.clock import minutes_between
from platewise.operators.joins import salted_join, two_way_salted_join
from platewise.operators.skew import hot_keys
from platewise.reports.delivery import speed_km_per_hour
from platewise.rules import is_delivered, is_valid_rating

ACCEPTED = "accepted"


def aggregate_ratings(ratings: DataFrame) -> DataFrame:
    """Compute the sum, count and mean of each order's in-range ratings, including duplicates."""
    return (
        ratings.filter(is_valid_rating())
        .groupBy("order_id")
        .agg(F.sum("ratings").alias("rating_sum"), count("*").alias("rating_count"))
        .withColumn("mean_rating", col("rating_sum") / col("rating_count"))
    )


def rated_delivery_report(
    ratings: DataFrame, lines: DataFrame, deliveries: DataFrame
) -> DataFrame:
    """Return every submitted rating with its order's customer, runner, wait time, speed and size.

    Cancelled orders are included. An order with conflicting customer ids or order times appears once per combination.
    """
    orders = lines.groupBy("order_id", "customer_id", "order_time").count()
    hot_rating_keys = hot_keys(ratings, "order_id")
    rated_trips = salted_join(
        ratings, deliveries, ["order_id"], find_hot=lambda: hot_rating_keys
    )
    return (
        two_way_salted_join(
            rated_trips,
            orders,
            "order_id",
            hot_rating_keys,
            hot_keys(lines, "order_id"),
        )
        # Use the source partition id as a secondary sort key so the sort can split a hot order across tasks.
        .withColumn("source_partition", spark_partition_id())
        .orderBy("order_id", "source_partition")
        .select(
            "customer_id",
            "order_id",
            "runner_id",
            "ratings",
            "order_time",
            "pickup_time",
            minutes_between("order_time", "pickup_time").alias(
                "time_between_order_and_pickup"
            ),
            col("duration").alias("delivery_duration"),
            speed_km_per_hour().alias("avg_speed_km_per_hr"),
            col("count").alias("total_no_of_pizza_per_order"),
        )
    )


def validate_ratings(ratings: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Validate each distinct (order, rating) pair, allowing one in-range rating per delivered order.

    ``status`` is the first failed check, or ``accepted``. ``copies`` is the number of rows submitted for the pair.
    """
    delivery_status = deliveries.select("order_id", is_delivered().alias("delivered"))
    # Each out-of-range value gets its own window partition, which bounds partition size by the number of valid values.
    valid_rating_count = count_if(is_valid_rating()).over(
        Window.partitionBy("order_id", "off_scale")
    )
    status = (
        when(isnull("order_id") | isnull("ratings"), "incomplete")
        .when(~is_valid_rating(), "out_of_range")
        .when(isnull("delivered"), "unknown_order")
        .when(~col("delivered"), "cancelled_order")
        .when(valid_rating_count > 1, "conflict")
        .otherwise(ACCEPTED)
    )
    return (
        ratings.groupBy("order_id", "ratings")
        .agg(count("*").alias("copies"))
        .join(delivery_status, "order_id", "left")
        .withColumn("off_scale", when(~is_valid_rating(), col("ratings")))
        .select("order_id", "ratings", "copies", status.alias("status"))
    )
