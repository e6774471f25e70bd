"""Queries on deliveries and runners."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from platewise.functions.clock import DAYS_PER_WEEK
from platewise.plans.binding import run_report
from platewise.reports import delivery, estimates, fleet
from platewise.rules import FIRST_WEEK_START


def signups_by_period(
    spark: SparkSession,
    input_dir: str,
    anchor: date = FIRST_WEEK_START,
    days: int = DAYS_PER_WEEK,
) -> DataFrame:
    """Runner sign-ups per week, counted from the first day of 2021."""
    return run_report(
        fleet.signups_by_period, spark, input_dir, "runners", anchor=anchor, days=days
    )


def signup_week_calendar(
    spark: SparkSession,
    input_dir: str,
    anchor: date = FIRST_WEEK_START,
    days: int = DAYS_PER_WEEK,
) -> DataFrame:
    """Weekly runner sign-ups and fleet size, including weeks with no sign-ups."""
    return run_report(
        fleet.signup_week_calendar,
        spark,
        input_dir,
        "runners",
        anchor=anchor,
        days=days,
    )


def fleet_workload(
    spark: SparkSession, input_dir: str, weeks: int = 4, anchor: date = FIRST_WEEK_START
) -> DataFrame:
    """Deliveries per registered runner over the trailing four weeks, to show whether hiring keeps up with demand."""
    return run_report(
        fleet.fleet_workload,
        spark,
        input_dir,
        "runners",
        "deliveries",
        weeks=weeks,
        anchor=anchor,
    )


def avg_pickup_minutes(spark: SparkSession, input_dir: str) -> DataFrame:
    """Each runner's average minutes from order to pickup."""
    return run_report(
        delivery.avg_pickup_minutes, spark, input_dir, "order_lines", "deliveries"
    )


def prep_time_by_order_size(spark: SparkSession, input_dir: str) -> DataFrame:
    """Average seconds from order to pickup for each order size."""
    return run_report(
        delivery.prep_time_by_order_size, spark, input_dir, "order_lines", "deliveries"
    )


def prep_time_correlation(spark: SparkSession, input_dir: str) -> DataFrame:
    """Correlation between preparation time and order size."""
    return run_report(
        delivery.prep_time_correlation, spark, input_dir, "order_lines", "deliveries"
    )


def approx_pickup_quantiles(spark: SparkSession, input_dir: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of pickup wait time, by hour of day."""
    return run_report(
        estimates.pickup_quantiles, spark, input_dir, "order_lines", "deliveries"
    )


def avg_distance_by_customer(spark: SparkSession, input_dir: str) -> DataFrame:
    """Average delivery distance for each customer."""
    return run_report(
        delivery.avg_distance_by_customer, spark, input_dir, "order_lines", "deliveries"
    )


def delivery_duration_spread(spark: SparkSession, input_dir: str) -> DataFrame:
    """Difference between the longest and the shortest delivery time."""
    return run_report(delivery.delivery_duration_spread, spark, input_dir, "deliveries")


def extreme_deliveries(spark: SparkSession, input_dir: str) -> DataFrame:
    """The longest and shortest deliveries, numbered in their runner's pickup order."""
    return run_report(delivery.extreme_deliveries, spark, input_dir, "deliveries")


def delivery_speed(spark: SparkSession, input_dir: str) -> DataFrame:
    """Speed of every delivery, in each runner's pickup order."""
    return run_report(delivery.delivery_speed, spark, input_dir, "deliveries")


def runner_speed_trend(spark: SparkSession, input_dir: str) -> DataFrame:
    """Trend in each runner's speed over successive deliveries."""
    return run_report(delivery.runner_speed_trend, spark, input_dir, "deliveries")


def runner_success_rate(spark: SparkSession, input_dir: str) -> DataFrame:
    """Percentage of each runner's orders that were delivered."""
    return run_report(delivery.runner_success_rate, spark, input_dir, "deliveries")


def runner_cancellations(
    spark: SparkSession, input_dir: str, below: float = 100.0
) -> DataFrame:
    """The cancelled orders of runners whose success rate is below 100 percent."""
    return run_report(
        delivery.runner_cancellations, spark, input_dir, "deliveries", below=below
    )


def runner_scorecard(spark: SparkSession, input_dir: str) -> DataFrame:
    """Each runner's deliveries, cancellations, distance, speed, median duration and rating."""
    return run_report(
        fleet.runner_scorecard,
        spark,
        input_dir,
        "runners",
        "deliveries",
        "runner_ratings",
    )


def peak_concurrent_deliveries(spark: SparkSession, input_dir: str) -> DataFrame:
    """Peak number of concurrent deliveries per day."""
    return run_report(fleet.peak_concurrent_deliveries, spark, input_dir, "deliveries")
