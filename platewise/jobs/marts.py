"""Jobs that each build one reusable data mart table."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from platewise.functions.clock import month_start
from platewise.jobs.steps import write_tables_concurrently
from platewise.operators.columns import cast_output_types
from platewise.operators.pruning import filter_by_keys
from platewise.reports import customers, estimates, fleet, ingredients, pricing
from platewise.rules import (
    FIRST_WEEK_START,
    STANDARD_POINTS,
    STANDARD_TARIFF,
    PointsScheme,
    Tariff,
)
from platewise.sources.feeds import delivery_messages, get_latest_states
from platewise.sources.folders import make_unique_path
from platewise.sources.inputs import read_table, read_tables
from platewise.sources.stored import store


def customer_loyalty_profile(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    scheme: PointsScheme = STANDARD_POINTS,
) -> DataFrame:
    """Write one row per restaurant customer with visits, spend, points, membership and favourite product."""
    tables = read_tables(spark, input_dir, "purchases", "menu", "members")
    profiles = customers.customer_loyalty_profile(*tables, scheme)
    return cast_output_types(
        store(
            profiles,
            output_dir or make_unique_path(spark, "marts"),
            "customer_loyalty_profile",
        )
    )


def order_topping_changes(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Explode the exclusion and extra lists and write one row per changed topping."""
    changes = ingredients.order_topping_changes(
        *read_tables(spark, input_dir, "order_lines", "pizza_toppings")
    )
    return cast_output_types(
        store(
            changes,
            output_dir or make_unique_path(spark, "marts"),
            "order_topping_changes",
        )
    )


def order_fact_table(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    tariff: Tariff = STANDARD_TARIFF,
) -> DataFrame:
    """Write one row per pizza order, partitioned by ``order_month``. Undated orders go to the null partition."""
    tables = read_tables(
        spark, input_dir, "order_lines", "deliveries", "pizza_names", "runner_ratings"
    )
    facts = pricing.order_facts(*tables, tariff).withColumn(
        "order_month", month_start("order_time")
    )
    rebalanced_df = facts.hint("rebalance", "order_month")
    stored_df = store(
        rebalanced_df,
        output_dir or make_unique_path(spark, "marts"),
        "order_facts",
        partition_by=["order_month"],
    )
    return cast_output_types(stored_df.drop("order_month"))


def runner_weekly_pay(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    tariff: Tariff = STANDARD_TARIFF,
    anchor: date = FIRST_WEEK_START,
) -> DataFrame:
    """Write each runner's weekly pay, and quarantine completed deliveries that cannot be paid."""
    deliveries = read_table(spark, input_dir, "deliveries")
    tables = {
        "runner_weekly_pay": fleet.runner_weekly_pay(deliveries, tariff, anchor),
        "unpayable_deliveries": fleet.unpayable_deliveries(deliveries),
    }
    return cast_output_types(
        write_tables_concurrently(
            spark, output_dir or make_unique_path(spark, "marts"), tables
        )["runner_weekly_pay"]
    )


def runner_pay_adjustments(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    tariff: Tariff = STANDARD_TARIFF,
    anchor: date = FIRST_WEEK_START,
) -> DataFrame:
    """Write pay adjustments for already-paid trips corrected by the delivery feed. A rerun overwrites them."""
    deliveries, feed = read_tables(spark, input_dir, "deliveries", "delivery_feed")
    paid_deliveries = filter_by_keys(deliveries, feed.select("order_id"))
    adjustments = fleet.compute_pay_adjustments(
        paid_deliveries, get_latest_states(delivery_messages(feed)), tariff, anchor
    )
    return cast_output_types(
        store(
            adjustments,
            output_dir or make_unique_path(spark, "marts"),
            "runner_pay_adjustments",
        )
    )


def approx_active_customers(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write daily sketches of pizza customers and use them to estimate daily, monthly and total distinct counts."""
    sketches = estimates.daily_customer_sketches(
        read_table(spark, input_dir, "order_lines")
    )
    stored_df = store(
        sketches,
        output_dir or make_unique_path(spark, "marts"),
        "daily_customer_sketches",
    )
    return estimates.active_customers(stored_df)
