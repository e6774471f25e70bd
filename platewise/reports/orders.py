"""Pizza order volume reports.

Each ``lines`` row is one pizza ordered, so duplicate rows all count. ``deliveries`` has one row per order.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    count,
    count_distinct,
    count_if,
    dayname,
    dayofweek,
    hour,
    when,
)

from platewise.functions.nulls import all_not_null
from platewise.operators.joins import salted_join
from platewise.operators.sizes import broadcast_if_small
from platewise.rules import has_changes, is_delivered


def get_delivered_order_ids(deliveries: DataFrame) -> DataFrame:
    """Return the ids of delivered orders."""
    return deliveries.filter(is_delivered()).select("order_id")


def filter_delivered_lines(lines: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Filter lines to delivered orders. The join is salted to spread very large orders across tasks."""
    return salted_join(
        lines, get_delivered_order_ids(deliveries), ["order_id"], "left_semi"
    )


def items_ordered(lines: DataFrame) -> DataFrame:
    """Count the pizzas ordered, including cancelled ones."""
    return lines.agg(count("*").alias("count_pizza_order"))


def distinct_customers(lines: DataFrame) -> DataFrame:
    """Return the exact distinct count of non-null customers who ordered."""
    return lines.agg(count_distinct("customer_id").alias("count_distinct_customers"))


def distinct_orders(lines: DataFrame) -> DataFrame:
    """Return the exact distinct count of orders placed."""
    return lines.agg(count_distinct("order_id").alias("count_distinct_orders"))


def successful_deliveries(deliveries: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Count delivered orders, optionally grouped by the ``by`` columns."""
    return (
        deliveries.filter(is_delivered())
        .groupBy(*by)
        .agg(count("*").alias("count_successful_delivery"))
    )


def delivered_by_product(
    lines: DataFrame, deliveries: DataFrame, names: DataFrame
) -> DataFrame:
    """Count delivered pizzas by pizza name."""
    return count_by_pizza_name(filter_delivered_lines(lines, deliveries), names)


def count_by_pizza_name(delivered_lines: DataFrame, names: DataFrame) -> DataFrame:
    """Compute ``delivered_by_product`` from the output of ``filter_delivered_lines``."""
    pizza_counts = (
        delivered_lines.groupBy("pizza_id")
        .count()
        .join(broadcast_if_small(names), "pizza_id")
    )
    return pizza_counts.groupBy("pizza_name").agg(
        F.sum("count").alias("count_pizza_delivered")
    )


def ordered_by_customer_product(lines: DataFrame, names: DataFrame) -> DataFrame:
    """Count ordered pizzas by customer and pizza name. Guests (null ``customer_id``) form one group, sorted last."""
    return (
        lines.join(broadcast_if_small(names), "pizza_id")
        .groupBy("customer_id", "pizza_name")
        .agg(count("*").alias("count_pizza_ordered"))
        .orderBy(asc_nulls_last("customer_id"), "pizza_name")
    )


def largest_delivered_order(lines: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Return the maximum number of pizzas delivered in one order, ignoring lines with a null ``pizza_id``."""
    return get_max_order_size(
        compute_order_sizes(lines).join(get_delivered_order_ids(deliveries), "order_id")
    )


def compute_order_sizes(lines: DataFrame) -> DataFrame:
    """Count the lines with a non-null ``pizza_id`` in each order."""
    return lines.groupBy("order_id").agg(count("pizza_id").alias("pizzas"))


def get_max_order_size(order_sizes: DataFrame) -> DataFrame:
    """Return the maximum order size from the output of ``compute_order_sizes``."""
    return order_sizes.agg(F.max("pizzas").alias("max_count_pizza_per_order"))


def delivered_by_change_status(lines: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Count each customer's delivered pizzas with and without changes."""
    return count_by_change_status(
        filter_delivered_lines(with_change_flags(lines), deliveries)
    )


def with_change_flags(lines: DataFrame) -> DataFrame:
    """Replace ``exclusions`` and ``extras`` with ``any_change`` and ``both_changes`` flags to reduce shuffle size."""
    flags = {
        "any_change": has_changes(),
        "both_changes": all_not_null("exclusions", "extras"),
    }
    return lines.withColumns(flags).drop("exclusions", "extras")


def count_by_change_status(delivered_lines: DataFrame) -> DataFrame:
    """Compute ``delivered_by_change_status`` from delivered lines with change flags."""
    label = when(col("any_change"), "At least 1 change").otherwise("No Changes")
    return (
        delivered_lines.groupBy("customer_id", label.alias("change_on_pizza"))
        .agg(count("*").alias("count_pizza_delivered"))
        .orderBy(asc_nulls_last("customer_id"), "change_on_pizza")
    )


def delivered_with_both_changes(lines: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Count delivered pizzas that had both exclusions and extras."""
    return count_with_both_changes(
        filter_delivered_lines(
            with_change_flags(lines).filter("both_changes"), deliveries
        )
    )


def count_with_both_changes(delivered_lines: DataFrame) -> DataFrame:
    """Compute ``delivered_with_both_changes`` from delivered lines with change flags."""
    return delivered_lines.agg(
        count_if("both_changes").alias(
            "count_pizza_delivered_both_exclusions_and_extras"
        )
    )


def items_by_hour(lines: DataFrame) -> DataFrame:
    """Count ordered pizzas by hour of day. Lines with a null ``order_time`` are grouped in the last row."""
    return (
        lines.groupBy(hour("order_time").alias("order_hour"))
        .agg(count("pizza_id").alias("count_pizza"))
        .orderBy(asc_nulls_last("order_hour"))
    )


def orders_by_weekday(lines: DataFrame) -> DataFrame:
    """Count distinct orders by weekday, Sunday first. Those with a null ``order_time`` are grouped in the last row."""
    return (
        lines.groupBy(
            dayofweek("order_time").alias("weekday"),
            dayname("order_time").alias("day_name"),
        )
        .agg(count_distinct("order_id").alias("count_order"))
        .orderBy(asc_nulls_last("weekday"))
        .drop("weekday")
    )
