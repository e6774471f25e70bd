"""Data quality checks for the other reports' assumptions. A failing row is returned once per check it fails."""

from collections.abc import Mapping, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    inline,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
)

from platewise.functions.id_lists import is_tidy_list
from platewise.functions.nulls import all_not_null
from platewise.operators.joins import salted_join
from platewise.operators.sizes import broadcast_if_small
from platewise.rules import is_delivered

CHECK_NAMES = (
    "purchase_incomplete",
    "purchase_off_menu",
    "line_unnamed",
    "line_without_recipe",
    "line_without_delivery",
    "line_bad_list",
    "order_conflict",
    "delivery_without_lines",
    "delivery_unknown_runner",
    "delivered_incomplete",
    "pickup_before_order",
)


def offending_purchases(purchases: DataFrame, menu: DataFrame) -> DataFrame:
    """Return purchases with a null column or a product that is not on the menu."""
    checks = {
        "purchase_incomplete": ~all_not_null("customer_id", "order_date", "product_id"),
        "purchase_off_menu": isnotnull("product_id") & isnull("on_menu"),
    }
    flagged = purchases.join(
        _build_existence_lookup(broadcast_if_small(menu), "product_id", "on_menu"),
        "product_id",
        "left",
    )
    return _find_failing_rows(flagged, purchases.columns, checks)


def offending_lines(
    lines: DataFrame, deliveries: DataFrame, names: DataFrame, recipes: DataFrame
) -> DataFrame:
    """Return order lines with no matching pizza name, recipe or delivery, or with id lists not in canonical format."""
    checks = {
        "line_unnamed": isnotnull("pizza_id") & isnull("named"),
        "line_without_recipe": isnotnull("pizza_id") & isnull("has_recipe"),
        "line_without_delivery": isnull("has_delivery"),
        "line_bad_list": ~is_tidy_list(col("exclusions"))
        | ~is_tidy_list(col("extras")),
    }
    flagged = (
        salted_join(
            lines,
            _build_existence_lookup(deliveries, "order_id", "has_delivery"),
            ["order_id"],
            "left",
        )
        .join(
            _build_existence_lookup(broadcast_if_small(names), "pizza_id", "named"),
            "pizza_id",
            "left",
        )
        .join(
            _build_existence_lookup(
                broadcast_if_small(recipes), "pizza_id", "has_recipe"
            ),
            "pizza_id",
            "left",
        )
    )
    return _find_failing_rows(flagged, lines.columns, checks)


def find_conflicting_orders(lines: DataFrame) -> DataFrame:
    """Return orders whose lines have conflicting customer ids or order times, with the min and max of each."""
    summaries = _summarize_orders(lines)
    has_conflict = (col("lowest_customer_id") != col("highest_customer_id")) | (
        col("earliest") != col("latest")
    )
    return _find_failing_rows(
        summaries, summaries.columns, {"order_conflict": has_conflict}
    )


def offending_deliveries(
    deliveries: DataFrame, lines: DataFrame, runners: DataFrame
) -> DataFrame:
    """Return deliveries with no lines, an unknown runner, missing trip metrics or a pickup before the order time."""
    checks = {
        "delivery_without_lines": isnull("lines"),
        "delivery_unknown_runner": isnotnull("runner_id") & isnull("registered"),
        "delivered_incomplete": is_delivered()
        & ~all_not_null("pickup_time", "distance", "duration"),
        "pickup_before_order": col("pickup_time") < col("earliest"),
    }
    flagged = salted_join(
        deliveries,
        _build_existence_lookup(runners, "runner_id", "registered"),
        ["runner_id"],
        "left",
    )
    return _find_failing_rows(
        flagged.join(_summarize_orders(lines), "order_id", "left"),
        deliveries.columns,
        checks,
    )


def count_check_failures(failure_dfs: Sequence[DataFrame]) -> DataFrame:
    """Count the failing rows per check, reporting zero for checks with no failures."""
    failures = reduce(DataFrame.union, (df.select("check_name") for df in failure_dfs))
    counts = failures.agg(
        *(count_if(col("check_name") == name).alias(name) for name in CHECK_NAMES)
    )
    return counts.unpivot([], list(CHECK_NAMES), "check_name", "failed")


def profile_columns(df: DataFrame, table_name: str) -> DataFrame:
    """Compute the row count, null count and exact distinct count of each column in a single table scan."""
    profiles = [
        struct(
            lit(table_name).alias("table_name"),
            lit(name).alias("column_name"),
            count("*").alias("row_count"),
            count_if(isnull(name)).alias("null_count"),
            count_distinct(name).alias("distinct_count"),
        )
        for name in df.columns
    ]
    return df.agg(array(*profiles).alias("profiles")).select(inline("profiles"))


def _summarize_orders(lines: DataFrame) -> DataFrame:
    return lines.groupBy("order_id").agg(
        count("*").alias("lines"),
        F.min("customer_id").alias("lowest_customer_id"),
        F.max("customer_id").alias("highest_customer_id"),
        F.min("order_time").alias("earliest"),
        F.max("order_time").alias("latest"),
    )


def _build_existence_lookup(
    lookup: DataFrame, join_key: str, flag_col: str
) -> DataFrame:
    return lookup.select(join_key, lit(True).alias(flag_col))


def _find_failing_rows(
    df: DataFrame, columns: Sequence[str], checks: Mapping[str, Column]
) -> DataFrame:
    failed_checks = array(
        *(when(condition, name) for name, condition in checks.items())
    )
    failing_rows = df.filter(reduce(or_, checks.values()))
    return failing_rows.select(
        explode(failed_checks).alias("check_name"), *columns
    ).filter(isnotnull("check_name"))
