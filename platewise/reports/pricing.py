"""Revenue, runner pay and profit reports for the pizza business, priced using a ``Tariff``."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    get,
    isnotnull,
    isnull,
    lit,
    row_number,
    struct,
    to_date,
    trim,
    when,
)

from platewise.functions.clock import minutes_between, month_start
from platewise.functions.id_lists import count_ids
from platewise.functions.numbers import coalesce_zero, sum_or_zero
from platewise.operators.sizes import broadcast_if_small, estimate_task_count
from platewise.operators.skew import hot_keys, null_safe_isin
from platewise.reports.orders import (
    filter_delivered_lines,
    get_delivered_order_ids,
    distinct_customers,
    items_ordered,
    successful_deliveries,
)
from platewise.reports.ratings import aggregate_ratings
from platewise.rules import STANDARD_TARIFF, Tariff, has_changes, is_delivered


def aggregate_order_totals(
    lines: DataFrame, names: DataFrame, tariff: Tariff = STANDARD_TARIFF
) -> DataFrame:
    """Aggregate lines to one row per order, making ``order_id`` a unique join key.

    ``revenue`` is null for an order with no priced pizza. Spark prunes any columns the caller does not use.
    """
    return (
        lines.join(_build_price_lookup(names, tariff), "pizza_id", "left")
        .groupBy("order_id")
        .agg(
            F.min("customer_id").alias("customer_id"),
            F.min("order_time").alias("order_time"),
            count("*").alias("pizzas"),
            count_if(has_changes()).alias("changed_pizzas"),
            count("pizza_name").alias("named_pizzas"),
            F.sum(count_ids("extras")).alias("extras"),
            F.sum("price").alias("revenue"),
        )
    )


def compute_financial_totals(
    lines: DataFrame,
    deliveries: DataFrame,
    names: DataFrame,
    tariff: Tariff = STANDARD_TARIFF,
) -> DataFrame:
    """Compute ``delivered_revenue``, ``revenue_with_extras`` and ``net_profit`` as one row in a single pass."""
    revenue = F.sum("revenue")
    paid_km = F.sum(when(col("named_pizzas") > 0, col("distance")))
    return (
        aggregate_order_totals(lines, names, tariff)
        .join(deliveries.filter(is_delivered()), "order_id")
        .agg(
            revenue.alias("delivered_revenue"),
            (revenue + F.sum("extras") * lit(tariff.extra_fee)).alias(
                "revenue_with_extras"
            ),
            (revenue - tariff.runner_pay(paid_km)).alias("net_profit"),
        )
    )


def delivered_revenue(
    lines: DataFrame,
    deliveries: DataFrame,
    names: DataFrame,
    tariff: Tariff = STANDARD_TARIFF,
) -> DataFrame:
    """Return the total revenue from delivered pizzas, or null if none has a price."""
    return compute_financial_totals(lines, deliveries, names, tariff).select(
        col("delivered_revenue").alias("total_revenue")
    )


def revenue_with_extras(
    lines: DataFrame,
    deliveries: DataFrame,
    names: DataFrame,
    tariff: Tariff = STANDARD_TARIFF,
) -> DataFrame:
    """Return ``delivered_revenue`` plus a fee for each id in a delivered line's extras, even on unpriced pizzas."""
    return compute_financial_totals(lines, deliveries, names, tariff).select(
        col("revenue_with_extras").alias("total_revenue")
    )


def net_profit(
    lines: DataFrame,
    deliveries: DataFrame,
    names: DataFrame,
    tariff: Tariff = STANDARD_TARIFF,
) -> DataFrame:
    """Return ``delivered_revenue`` minus runner pay, counted once per delivered order with a pizza in ``names``."""
    return compute_financial_totals(lines, deliveries, names, tariff).select(
        "net_profit"
    )


def cancellation_losses(
    lines: DataFrame,
    deliveries: DataFrame,
    names: DataFrame,
    tariff: Tariff = STANDARD_TARIFF,
) -> DataFrame:
    """Return lost orders, pizzas and revenue by cancellation reason, with the number of orders already picked up."""
    return (
        deliveries.filter(~is_delivered())
        .join(aggregate_order_totals(lines, names, tariff), "order_id", "left")
        .groupBy(trim("cancellation").alias("reason"))
        .agg(
            count("*").alias("order_count"),
            count("pickup_time").alias("picked_up"),
            sum_or_zero("pizzas").alias("pizzas"),
            sum_or_zero("revenue").alias("lost_revenue"),
        )
    )


def unpriced_pizzas(
    lines: DataFrame,
    deliveries: DataFrame,
    names: DataFrame,
    tariff: Tariff = STANDARD_TARIFF,
) -> DataFrame:
    """Count the delivered pizzas that the revenue reports treat as free because their name or price is missing."""
    return (
        filter_delivered_lines(lines, deliveries)
        .groupBy("pizza_id")
        .agg(count("*").alias("pizzas"))
        .join(_build_price_lookup(names, tariff), "pizza_id", "left")
        .filter(isnull("price"))
        .select("pizza_id", "pizza_name", "pizzas")
    )


def headline_figures(
    lines: DataFrame,
    deliveries: DataFrame,
    names: DataFrame,
    tariff: Tariff = STANDARD_TARIFF,
) -> DataFrame:
    """Return one row with pizza, customer and delivery counts plus the ``compute_financial_totals`` columns."""
    return compute_financial_totals(lines, deliveries, names, tariff).select(
        items_ordered(lines).scalar().alias("items_ordered"),
        distinct_customers(lines).scalar().alias("distinct_customers"),
        successful_deliveries(deliveries).scalar().alias("successful_deliveries"),
        "*",
    )


def order_ledger(
    lines: DataFrame,
    deliveries: DataFrame,
    names: DataFrame,
    tariff: Tariff = STANDARD_TARIFF,
) -> DataFrame:
    """Return each dated order's date, revenue and ``trip`` struct, counting only pizzas in ``names``."""
    return (
        lines.join(_build_price_lookup(names, tariff), "pizza_id")
        .groupBy("order_id")
        .agg(
            to_date(F.min("order_time")).alias("order_date"),
            sum_or_zero("price").alias("revenue"),
        )
        .filter(isnotnull("order_date"))
        .join(
            deliveries.select("order_id", _make_trip_struct().alias("trip")),
            "order_id",
            "left",
        )
    )


def daily_profit(ledger: DataFrame, tariff: Tariff = STANDARD_TARIFF) -> DataFrame:
    """Aggregate the output of ``order_ledger`` to daily delivered orders, revenue, runner pay and profit."""
    return (
        ledger.filter(col("trip.delivered"))
        .groupBy("order_date")
        .agg(
            count("*").alias("order_count"),
            F.sum("revenue").alias("revenue"),
            tariff.runner_pay(sum_or_zero("trip.distance")).alias("runner_pay"),
        )
        .withColumn("net_profit", col("revenue") - col("runner_pay"))
    )


def order_facts(
    lines: DataFrame,
    deliveries: DataFrame,
    names: DataFrame,
    ratings: DataFrame,
    tariff: Tariff = STANDARD_TARIFF,
) -> DataFrame:
    """Return one row per order in ``lines`` or ``deliveries`` with its size, status, wait time, amounts and rating.

    An order without a delivery row has status ``open``. Revenue and runner pay are zero unless it was delivered.
    """
    trips = deliveries.withColumn(
        "status", when(is_delivered(), "delivered").otherwise("cancelled")
    )
    mean_ratings = aggregate_ratings(ratings).select("order_id", "mean_rating")

    def zero_unless_delivered(amount: Column) -> Column:
        return coalesce_zero(when(col("status") == "delivered", amount))

    def with_rating(orders: DataFrame, rating_col: str) -> DataFrame:
        return orders.join(
            mean_ratings.withColumnRenamed("mean_rating", rating_col),
            "order_id",
            "left",
        )

    # Join ratings to both sides first: a full outer join loses its partitioning, so a later join would shuffle again.
    return (
        with_rating(aggregate_order_totals(lines, names, tariff), "order_rating")
        .join(with_rating(trips, "trip_rating"), "order_id", "full")
        .select(
            "order_id",
            "customer_id",
            "order_time",
            coalesce_zero("pizzas").alias("pizzas"),
            coalesce_zero("changed_pizzas").alias("changed_pizzas"),
            "runner_id",
            coalesce("status", lit("open")).alias("status"),
            minutes_between("order_time", "pickup_time").alias("wait_minutes"),
            zero_unless_delivered(col("revenue")).alias("revenue"),
            zero_unless_delivered(tariff.runner_pay(col("distance"))).alias(
                "runner_pay"
            ),
            coalesce("order_rating", "trip_rating").alias("mean_rating"),
        )
    )


def revenue_rollup(
    lines: DataFrame,
    deliveries: DataFrame,
    names: DataFrame,
    tariff: Tariff = STANDARD_TARIFF,
) -> DataFrame:
    """Return delivered orders, pizzas and revenue by month and pizza name, with both subtotals and the grand total.

    A distinct count inside a cube would shuffle every order four more times. Instead, each order's first row in
    every grouping set is flagged while the data is partitioned by order, and the cube only counts flagged rows.

    The window functions sort each whole partition, so the partition count scales with the input size. Only hot
    orders are pre-aggregated before that shuffle: the others would fill a hash table and barely reduce the row count.
    """
    group_cols = ["order_id", "order_month", "pizza_name"]
    sum_exprs = [F.sum(name).alias(name) for name in ("pizzas", "revenue", "extras")]

    def is_first_row(*partition_cols: str) -> Column:
        # Ordering by the remaining grouping columns lets the total and month windows share one sort.
        sort_cols = [
            name for name in ("order_month", "pizza_name") if name not in partition_cols
        ]
        return (
            row_number().over(
                Window.partitionBy("order_id", *partition_cols).orderBy(*sort_cols)
            )
            == 1
        )

    sales = (
        lines.filter(isnotnull("order_time"))
        .join(_build_price_lookup(names, tariff), "pizza_id")
        .withColumn("order_month", month_start("order_time"))
        .select(
            *group_cols,
            lit(1).alias("pizzas"),
            col("price").alias("revenue"),
            count_ids("extras").alias("extras"),
        )
    )
    if hot_order_ids := hot_keys(lines, "order_id"):
        is_hot = null_safe_isin("order_id", hot_order_ids)
        sales = sales.filter(~is_hot).unionByName(
            sales.filter(is_hot).groupBy(group_cols).agg(*sum_exprs)
        )
    num_partitions = estimate_task_count(lines, deliveries)
    pre_aggregated = (
        sales.repartition(num_partitions, "order_id")
        .groupBy(group_cols)
        .agg(*sum_exprs)
        .join(
            get_delivered_order_ids(deliveries).repartition(num_partitions, "order_id"),
            "order_id",
        )
        .withColumns(
            {
                "in_total": is_first_row(),
                "in_month": is_first_row("order_month"),
                "in_pizza": is_first_row("pizza_name"),
            }
        )
        .groupBy("order_month", "pizza_name", "in_total", "in_month", "in_pizza")
        .agg(count("*").alias("orders"), *sum_exprs)
    )
    # Entry order must match the cube's grouping ids.
    flags_by_grain = {
        "month_pizza": lit(True),
        "month": col("in_month"),
        "pizza": col("in_pizza"),
        "total": col("in_total"),
    }
    order_counts = array(
        *(F.sum(when(flag, col("orders"))) for flag in flags_by_grain.values())
    )
    grouping_id = F.grouping_id().cast("int")
    totals = pre_aggregated.cube("order_month", "pizza_name").agg(
        get(lit(list(flags_by_grain)), grouping_id).alias("grain"),
        get(order_counts, grouping_id).alias("order_count"),
        F.sum("pizzas").alias("pizzas"),
        sum_or_zero("revenue").alias("pizza_revenue"),
        (F.sum("extras") * lit(tariff.extra_fee)).alias("extras_revenue"),
    )
    return totals.select("grain", *(name for name in totals.columns if name != "grain"))


def _build_price_lookup(names: DataFrame, tariff: Tariff) -> DataFrame:
    return broadcast_if_small(names.withColumn("price", tariff.pizza_price()))


def _make_trip_struct() -> Column:
    return struct(is_delivered().alias("delivered"), "distance")
