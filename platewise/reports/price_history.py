"""Revenue at the price in effect when each pizza was ordered, so price changes do not alter historical figures."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    count,
    count_if,
    explode,
    isnotnull,
    isnull,
    lead,
    struct,
    to_date,
    unix_date,
)

from platewise.functions.clock import month_start
from platewise.functions.numbers import from_hundredths, sum_or_zero, to_hundredths
from platewise.operators.sizes import broadcast_if_small, is_small_dimension
from platewise.rules import STANDARD_TARIFF, Tariff, is_delivered


def build_price_periods(prices: DataFrame) -> DataFrame:
    """Convert the price list into non-overlapping validity periods, at most two per input row.

    ``valid_from`` is inclusive and ``valid_to`` is exclusive, or open-ended if null. Overlaps are resolved by latest
    ``valid_from``, then by lowest price. Rows with a null price are ignored.
    """
    priced = prices.filter(isnotnull("price"))
    bounds = (
        priced.select(
            "pizza_id", explode(array("valid_from", "valid_to")).alias("start")
        )
        .dropna()
        .distinct()
    )
    effective_record = F.min(struct(-unix_date("valid_from"), "price"))
    return (
        bounds.withColumn(
            "end", lead("start").over(Window.partitionBy("pizza_id").orderBy("start"))
        )
        .join(priced, "pizza_id")
        .filter(_is_valid_on(col("start")))
        .groupBy("pizza_id", "start", "end")
        .agg(effective_record["price"])
        .toDF("pizza_id", "valid_from", "valid_to", "price")
    )


def priced_revenue(
    lines: DataFrame,
    deliveries: DataFrame,
    names: DataFrame,
    prices: DataFrame,
    tariff: Tariff = STANDARD_TARIFF,
) -> DataFrame:
    """Return monthly delivered orders, pizzas, revenue, runner pay and profit, counting only pizzas in ``names``.

    Each line is priced as of its own date, and adds no revenue if that date is null or has no price. An order is
    assigned to the month of its earliest line. Only ``pay_per_km`` is used from the tariff.
    """
    periods = build_price_periods(prices).withColumnRenamed("pizza_id", "priced_id")
    join_condition = (col("pizza_id") == col("priced_id")) & _is_valid_on(col("day"))
    orders = (
        lines.join(broadcast_if_small(names), "pizza_id", "left_semi")
        .withColumn("day", to_date("order_time"))
        .join(
            broadcast(periods) if is_small_dimension(prices) else periods,
            join_condition,
            "left",
        )
        .groupBy("order_id")
        .agg(
            month_start(F.min("day")).alias("order_month"),
            count("*").alias("pizzas"),
            count_if(isnull("price")).alias("unpriced_lines"),
            F.sum(to_hundredths(col("price"))).alias("cents"),
        )
    )
    return (
        orders.join(deliveries.filter(is_delivered()), "order_id")
        .groupBy("order_month")
        .agg(
            count("*").alias("order_count"),
            F.sum("pizzas").alias("pizzas"),
            F.sum("unpriced_lines").alias("unpriced_lines"),
            from_hundredths(sum_or_zero("cents")).alias("revenue"),
            tariff.runner_pay(sum_or_zero("distance")).alias("runner_pay"),
        )
        .withColumn("net_profit", col("revenue") - col("runner_pay"))
    )


def _is_valid_on(day: Column) -> Column:
    return (col("valid_from") <= day) & (isnull("valid_to") | (day < col("valid_to")))
