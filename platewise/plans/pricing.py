"""Queries on pizza revenue, profit and ratings."""

from pyspark.sql import DataFrame, SparkSession

from platewise.plans.binding import run_report
from platewise.reports import price_history, pricing, ratings
from platewise.rules import STANDARD_TARIFF, Tariff


def delivered_revenue(
    spark: SparkSession, input_dir: str, tariff: Tariff = STANDARD_TARIFF
) -> DataFrame:
    """Revenue from delivered pizzas, with no charge for changes."""
    return run_report(
        pricing.delivered_revenue,
        spark,
        input_dir,
        "order_lines",
        "deliveries",
        "pizza_names",
        tariff=tariff,
    )


def revenue_with_extras(
    spark: SparkSession, input_dir: str, tariff: Tariff = STANDARD_TARIFF
) -> DataFrame:
    """Revenue from delivered pizzas, including a charge of 1 per extra."""
    tables = ("order_lines", "deliveries", "pizza_names")
    return run_report(
        pricing.revenue_with_extras, spark, input_dir, *tables, tariff=tariff
    )


def net_profit(
    spark: SparkSession, input_dir: str, tariff: Tariff = STANDARD_TARIFF
) -> DataFrame:
    """Revenue from delivered pizzas, net of runner pay."""
    return run_report(
        pricing.net_profit,
        spark,
        input_dir,
        "order_lines",
        "deliveries",
        "pizza_names",
        tariff=tariff,
    )


def revenue_rollup(
    spark: SparkSession, input_dir: str, tariff: Tariff = STANDARD_TARIFF
) -> DataFrame:
    """Delivered orders, pizzas and revenue by month and pizza, with subtotals."""
    return run_report(
        pricing.revenue_rollup,
        spark,
        input_dir,
        "order_lines",
        "deliveries",
        "pizza_names",
        tariff=tariff,
    )


def cancellation_losses(
    spark: SparkSession, input_dir: str, tariff: Tariff = STANDARD_TARIFF
) -> DataFrame:
    """Lost orders, pizzas and revenue by cancellation reason."""
    tables = ("order_lines", "deliveries", "pizza_names")
    return run_report(
        pricing.cancellation_losses, spark, input_dir, *tables, tariff=tariff
    )


def unpriced_pizzas(
    spark: SparkSession, input_dir: str, tariff: Tariff = STANDARD_TARIFF
) -> DataFrame:
    """Delivered pizzas that have no price and so contribute nothing to the revenue reports."""
    return run_report(
        pricing.unpriced_pizzas,
        spark,
        input_dir,
        "order_lines",
        "deliveries",
        "pizza_names",
        tariff=tariff,
    )


def rated_delivery_report(spark: SparkSession, input_dir: str) -> DataFrame:
    """Every rated order with its customer, runner, wait time, speed and order size."""
    return run_report(
        ratings.rated_delivery_report,
        spark,
        input_dir,
        "runner_ratings",
        "order_lines",
        "deliveries",
    )


def priced_revenue(
    spark: SparkSession, input_dir: str, tariff: Tariff = STANDARD_TARIFF
) -> DataFrame:
    """Revenue and profit by month, using the price in effect when each pizza was ordered."""
    tables = ("order_lines", "deliveries", "pizza_names", "pizza_prices")
    return run_report(
        price_history.priced_revenue, spark, input_dir, *tables, tariff=tariff
    )
