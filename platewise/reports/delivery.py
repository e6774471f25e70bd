"""Courier performance: waits, distances, speeds and cancellations.

One runner may hold much of ``deliveries``, so pickups are numbered with ``with_time_rank`` rather than with a
window over each runner.
"""

from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    avg,
    col,
    count,
    count_if,
    covar_pop,
    isnotnull,
    lit,
    regr_intercept,
    regr_slope,
    stddev_pop,
    try_divide,
    when,
)

from platewise.functions.clock import minutes_between, seconds_between
from platewise.functions.nulls import all_not_null
from platewise.functions.numbers import (
    percentage,
    rounded_mean,
    rounded_ratio,
    to_hundredths,
    has_multiple_values,
)
from platewise.operators.joins import salted_join
from platewise.operators.running import with_time_rank_for_subset, with_time_rank
from platewise.operators.skew import hot_keys
from platewise.rules import is_delivered
from platewise.sources.folders import materialize


def speed_km_per_hour() -> Column:
    """A delivery's speed to two places; null without a distance or a non-zero duration."""
    return rounded_ratio(
        to_hundredths(col("distance")) * 60, col("duration").cast("long") * 100
    )


def avg_pickup_minutes(lines: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Each runner's mean wait from order to pickup over delivered orders, in whole minutes.

    An order whose lines carry several times counts once for each.
    """
    return avg_wait_by_runner(build_order_trips(lines, deliveries, "order_time"))


def avg_wait_by_runner(trips: DataFrame) -> DataFrame:
    """``avg_pickup_minutes`` from ``order_trips`` by order time."""
    return (
        _filter_by_grain(trips, "order_time")
        .select("runner_id", minutes_between("order_time", "pickup_time").alias("wait"))
        .groupBy("runner_id")
        .agg(
            rounded_mean("wait", places=0)
            .cast("long")
            .alias("avg_time_needed_for_pickup_min")
        )
        .orderBy(asc_nulls_last("runner_id"))
    )


def prep_time_by_order_size(lines: DataFrame, deliveries: DataFrame) -> DataFrame:
    """The mean seconds from order to pickup for each size of delivered order."""
    return avg_wait_by_order_size(build_order_trips(lines, deliveries, "order_time"))


def avg_wait_by_order_size(trips: DataFrame) -> DataFrame:
    """``prep_time_by_order_size`` from ``order_trips`` by order time."""
    return (
        _select_size_and_wait(trips)
        .groupBy(col("size").alias("number_of_pizza_per_order"))
        .agg(rounded_mean("wait").alias("avg_time_needed_for_pickup_second"))
    )


def prep_time_correlation(lines: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Pearson's correlation of order size and wait, and the least-squares line of wait on size."""
    spread = stddev_pop("size") * stddev_pop("wait")
    timed = lines.filter(isnotnull("order_time")), deliveries.filter(
        isnotnull("pickup_time")
    )
    return _select_size_and_wait(build_order_trips(*timed, "order_time")).agg(
        count("*").alias("points"),
        when(
            has_multiple_values("size") & has_multiple_values("wait"),
            try_divide(covar_pop("size", "wait"), spread),
        ).alias("correlation"),
        when(has_multiple_values("size"), regr_slope("wait", "size")).alias(
            "seconds_per_pizza"
        ),
        when(has_multiple_values("size"), regr_intercept("wait", "size")).alias(
            "base_seconds"
        ),
    )


def avg_distance_by_customer(lines: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Each customer's mean delivery distance. An order weighs the same whatever its size."""
    return avg_trip_distance_by_customer(
        build_order_trips(lines, deliveries, "customer_id")
    )


def avg_trip_distance_by_customer(trips: DataFrame) -> DataFrame:
    """``avg_distance_by_customer`` from ``order_trips`` by customer."""
    mean = rounded_ratio(F.sum(to_hundredths(col("distance"))), count("distance") * 100)
    return (
        _filter_by_grain(trips, "customer_id")
        .groupBy("customer_id")
        .agg(mean.alias("avg_distance_per_customer"))
    )


def delivery_duration_spread(deliveries: DataFrame) -> DataFrame:
    """The longest duration minus the shortest, cancelled trips included."""
    return deliveries.agg(
        (F.max("duration").cast("long") - F.min("duration")).alias(
            "max_duration_diff_in_min"
        )
    )


def extreme_deliveries(deliveries: DataFrame) -> DataFrame:
    """The longest and the shortest trips, each numbered among all its runner's pickups, cancelled ones too."""
    durations = deliveries.agg(F.min("duration"), F.max("duration")).first()
    extremes = materialize(
        deliveries.filter(col("duration").isin(*durations)).drop("cancellation")
    )
    ranked = with_time_rank_for_subset(
        extremes, deliveries, "runner_id", "pickup_time", "number_of_pickup"
    )
    return ranked.select(
        "order_id", "runner_id", "distance", "duration", "number_of_pickup"
    )


def delivery_speed(deliveries: DataFrame) -> DataFrame:
    """The speed of every delivered order, numbered and sorted in its runner's pickup order."""
    return (
        with_time_rank(
            deliveries.filter(is_delivered()),
            "runner_id",
            "pickup_time",
            "number_of_pickup",
        )
        # The order id lets the sort divide a long run of ties between tasks.
        .orderBy(asc_nulls_last("runner_id"), "number_of_pickup", "order_id").select(
            "number_of_pickup",
            "runner_id",
            "distance",
            "duration",
            speed_km_per_hour().alias("speed_km_per_hour"),
        )
    )


def runner_speed_trend(deliveries: DataFrame) -> DataFrame:
    """Each runner's mean speed, and the km/h gained per trip by a least-squares line through their trips."""
    measured = all_not_null("runner_id", "pickup_time", "distance") & (
        col("duration") > 0
    )
    trips = deliveries.filter(is_delivered() & measured)
    speeds = trips.withColumn(
        "speed", (col("distance") * 60).cast("double") / col("duration")
    )
    return (
        with_time_rank(speeds, "runner_id", "pickup_time", "number")
        .groupBy("runner_id")
        .agg(
            count("*").alias("trips"),
            avg("speed").alias("mean_speed"),
            when(has_multiple_values("number"), regr_slope("speed", "number")).alias(
                "speed_change_per_trip"
            ),
        )
    )


def runner_success_rate(deliveries: DataFrame) -> DataFrame:
    """The percentage of each runner's orders that were delivered, to two places."""
    rate = percentage(count_if(is_delivered()), count("*"))
    return deliveries.groupBy("runner_id").agg(
        rate.alias("successful_delivery_percentage")
    )


def runner_cancellations(deliveries: DataFrame, below: float = 100) -> DataFrame:
    """The cancelled orders of runners whose rounded success rate is under ``below``, numbered by pickup time."""
    flagged = runner_success_rate(deliveries).filter(
        col("successful_delivery_percentage") < below
    )
    cancelled = deliveries.filter(~is_delivered() & isnotnull("runner_id"))
    ranked = with_time_rank(
        cancelled, "runner_id", "pickup_time", "number_of_cancellation"
    )
    kept = salted_join(
        ranked,
        flagged,
        ["runner_id"],
        "left_semi",
        lambda: hot_keys(cancelled, "runner_id"),
    )
    return kept.select(
        "runner_id", "order_id", "cancellation", "number_of_cancellation"
    )


def build_order_trips(
    lines: DataFrame, deliveries: DataFrame, *grains: str
) -> DataFrame:
    """Each delivered order with its trip and ``size``, once for every value that its lines have in a ``grain`` column.

    Several reports can share one join by asking for all their grains at once.
    """
    sizes = (
        lines.groupBy("order_id", grain).agg(
            lit(grain).alias("grain"), count("pizza_id").alias("size")
        )
        for grain in grains
    )
    orders = reduce(partial(DataFrame.unionByName, allowMissingColumns=True), sizes)
    delivered = deliveries.filter(is_delivered()).select(
        "order_id", "runner_id", "pickup_time", "distance"
    )
    return salted_join(
        orders, delivered, ["order_id"], find_hot=lambda: hot_keys(lines, "order_id")
    ).drop("order_id")


def _filter_by_grain(trips: DataFrame, grain: str) -> DataFrame:
    return trips.filter(col("grain") == grain)


def _select_size_and_wait(trips: DataFrame) -> DataFrame:
    return _filter_by_grain(trips, "order_time").select(
        "size", seconds_between("order_time", "pickup_time").alias("wait")
    )
