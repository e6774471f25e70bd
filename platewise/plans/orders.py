"""Queries on pizza order volumes."""

from pyspark.sql import DataFrame, SparkSession

from platewise.plans.binding import run_report
from platewise.reports import estimates, orders


def items_ordered(spark: SparkSession, input_dir: str) -> DataFrame:
    """Number of pizzas ordered."""
    return run_report(orders.items_ordered, spark, input_dir, "order_lines")


def distinct_customers(spark: SparkSession, input_dir: str) -> DataFrame:
    """Number of distinct customers who ordered pizza."""
    return run_report(orders.distinct_customers, spark, input_dir, "order_lines")


def distinct_orders(spark: SparkSession, input_dir: str) -> DataFrame:
    """Number of distinct orders placed."""
    return run_report(orders.distinct_orders, spark, input_dir, "order_lines")


def successful_deliveries(spark: SparkSession, input_dir: str) -> DataFrame:
    """Number of orders delivered."""
    return run_report(orders.successful_deliveries, spark, input_dir, "deliveries")


def successful_deliveries_by_runner(spark: SparkSession, input_dir: str) -> DataFrame:
    """Number of orders that each runner delivered."""
    return run_report(
        orders.successful_deliveries, spark, input_dir, "deliveries", by=["runner_id"]
    )


def delivered_by_product(spark: SparkSession, input_dir: str) -> DataFrame:
    """Number of delivered pizzas of each type."""
    return run_report(
        orders.delivered_by_product,
        spark,
        input_dir,
        "order_lines",
        "deliveries",
        "pizza_names",
    )


def ordered_by_customer_product(spark: SparkSession, input_dir: str) -> DataFrame:
    """Number of pizzas of each type that each customer ordered."""
    return run_report(
        orders.ordered_by_customer_product,
        spark,
        input_dir,
        "order_lines",
        "pizza_names",
    )


def largest_delivered_order(spark: SparkSession, input_dir: str) -> DataFrame:
    """Maximum number of pizzas delivered in a single order."""
    return run_report(
        orders.largest_delivered_order, spark, input_dir, "order_lines", "deliveries"
    )


def delivered_by_change_status(spark: SparkSession, input_dir: str) -> DataFrame:
    """Each customer's delivered pizzas with and without changes."""
    return run_report(
        orders.delivered_by_change_status, spark, input_dir, "order_lines", "deliveries"
    )


def delivered_with_both_changes(spark: SparkSession, input_dir: str) -> DataFrame:
    """Number of delivered pizzas with both exclusions and extras."""
    return run_report(
        orders.delivered_with_both_changes,
        spark,
        input_dir,
        "order_lines",
        "deliveries",
    )


def items_by_hour(spark: SparkSession, input_dir: str) -> DataFrame:
    """Pizzas ordered in each hour of the day."""
    return run_report(orders.items_by_hour, spark, input_dir, "order_lines")


def orders_by_weekday(spark: SparkSession, input_dir: str) -> DataFrame:
    """Orders placed on each day of the week."""
    return run_report(orders.orders_by_weekday, spark, input_dir, "order_lines")


def approx_popular_variants(spark: SparkSession, input_dir: str) -> DataFrame:
    """Frequently ordered pizza customisations, as candidates for new menu items."""
    return run_report(estimates.popular_variants, spark, input_dir, "order_lines")
