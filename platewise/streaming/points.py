"""Streaming loyalty point balances."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnotnull

from platewise.functions.numbers import from_hundredths, sum_or_zero
from platewise.operators.columns import cast_output_types
from platewise.operators.joins import salted_join
from platewise.operators.skew import HotKeys, hot_keys
from platewise.reports.loyalty import join_menu_prices
from platewise.rules import STANDARD_POINTS, PointsScheme
from platewise.sources.folders import make_unique_path
from platewise.sources.inputs import NewFileValidator, read_tables, stream_table
from platewise.sources.stored import StoredTable
from platewise.streaming.runner import Flow, make_upsert_writer, run_flows


def points_balances(
    purchases: DataFrame,
    menu: DataFrame,
    members: DataFrame,
    get_hot_keys: Callable[[], HotKeys],
    scheme: PointsScheme = STANDARD_POINTS,
) -> DataFrame:
    """Aggregate streamed purchases into each customer's units, points balance and last visit.

    ``get_hot_keys`` returns the skewed customer IDs to salt. The aggregates are sums and a maximum, so Spark's
    state store maintains them incrementally and each micro-batch updates only the customers it contains.
    """
    joined_df = salted_join(
        purchases.filter(isnotnull("customer_id")),
        members,
        ["customer_id"],
        "left",
        get_hot_keys,
    )
    points = col("cents") * scheme.rate(
        scheme.is_bonus_product() | scheme.in_welcome_period()
    )
    return (
        join_menu_prices(joined_df, menu)
        .groupBy("customer_id")
        .agg(
            count("*").alias("units"),
            from_hundredths(sum_or_zero(points)).cast("decimal(38,2)").alias("balance"),
            F.max("order_date").alias("last_visit"),
        )
    )


def stream_points_balance(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    every: str | None = None,
    scheme: PointsScheme = STANDARD_POINTS,
) -> DataFrame:
    """Maintain each restaurant customer's units, points balance and last visit as purchases arrive."""
    output_dir = output_dir or make_unique_path(spark, "points-balances")
    existing_purchases, menu, members = read_tables(
        spark, input_dir, "purchases", "menu", "members"
    )
    purchases = stream_table(spark, input_dir, "purchases")
    totals = points_balances(
        purchases,
        menu,
        members,
        lambda: hot_keys(existing_purchases, "customer_id"),
        scheme,
    )
    balances_table = StoredTable(spark, f"{output_dir}/points_balances", totals.schema)
    flows = [
        Flow(
            "points_balances",
            totals,
            make_upsert_writer(balances_table, ["customer_id"]),
        )
    ]
    run_flows(
        spark, output_dir, flows, NewFileValidator(spark, input_dir, "purchases"), every
    )
    return cast_output_types(balances_table.read())
