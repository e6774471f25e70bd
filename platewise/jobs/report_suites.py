"""Jobs that store a whole family of reports, each as a table of its own, and return their row counts."""

import inspect
from collections.abc import Callable, Sequence
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from platewise.jobs.steps import count_rows_by_table, run_concurrently
from platewise.operators.columns import cast_output_types
from platewise.plans import delivery, ingredients, loyalty, orders
from platewise.reports import delivery as delivery_reports
from platewise.reports import orders as order_reports
from platewise.rules import FIRST_WEEK_START, STANDARD_POINTS, PointsScheme
from platewise.sources.folders import make_unique_path, materialize, scratch_folder
from platewise.sources.inputs import read_tables
from platewise.sources.stored import store

Query = Callable[[SparkSession, str], DataFrame]

LOYALTY_REPORTS = (
    loyalty.customer_spend,
    loyalty.customer_visit_days,
    loyalty.first_purchase,
    loyalty.best_selling_product,
    loyalty.customer_favourite_products,
    loyalty.first_purchase_after_joining,
    loyalty.last_purchase_before_joining,
    loyalty.pre_membership_spend,
    loyalty.loyalty_points,
    loyalty.promotion_points,
    loyalty.sales_with_membership,
    loyalty.member_purchase_ranking,
)

ORDER_REPORTS = (
    orders.items_ordered,
    orders.distinct_customers,
    orders.successful_deliveries,
    orders.delivered_by_product,
    orders.ordered_by_customer_product,
    orders.largest_delivered_order,
    orders.delivered_by_change_status,
    orders.delivered_with_both_changes,
    orders.items_by_hour,
    orders.orders_by_weekday,
)

DELIVERY_REPORTS = (
    delivery.signups_by_period,
    delivery.avg_pickup_minutes,
    delivery.prep_time_by_order_size,
    delivery.avg_distance_by_customer,
    delivery.delivery_duration_spread,
    delivery.extreme_deliveries,
    delivery.delivery_speed,
    delivery.runner_success_rate,
    delivery.runner_cancellations,
)

INGREDIENT_REPORTS = (
    ingredients.standard_ingredients,
    ingredients.most_common_extra,
    ingredients.most_common_exclusion,
    ingredients.order_item_labels,
    ingredients.order_ingredient_lists,
    ingredients.ingredient_usage,
)


def loyalty_report_job(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    scheme: PointsScheme = STANDARD_POINTS,
    bonus_product_id: int = 2,
    before_month: int = 2,
) -> DataFrame:
    """Store the twelve reports on restaurant sales and loyalty."""
    rules = {
        "scheme": scheme,
        "bonus_product_id": bonus_product_id,
        "before_month": before_month,
    }
    return write_reports(
        spark,
        input_dir,
        output_dir,
        ["purchases", "menu", "members"],
        LOYALTY_REPORTS,
        **rules,
    )


def order_metrics_job(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Store the ten reports on pizza order volumes."""
    inputs = ["order_lines", "deliveries", "pizza_names"]
    return write_reports(
        spark, input_dir, output_dir, inputs, ORDER_REPORTS, _from_delivered_lines
    )


def delivery_report_job(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    anchor: date = FIRST_WEEK_START,
) -> DataFrame:
    """Store the nine reports on courier performance."""
    inputs = ["order_lines", "deliveries", "runners"]
    return write_reports(
        spark,
        input_dir,
        output_dir,
        inputs,
        DELIVERY_REPORTS,
        _from_order_trips,
        anchor=anchor,
    )


def ingredient_report_job(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Store the six reports on recipes and ingredients."""
    inputs = [
        "order_lines",
        "deliveries",
        "pizza_names",
        "pizza_recipes",
        "pizza_toppings",
    ]
    return write_reports(spark, input_dir, output_dir, inputs, INGREDIENT_REPORTS)


def write_reports(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None,
    inputs: Sequence[str],
    reports: Sequence[Query],
    share: Callable[..., dict[Query, DataFrame]] | None = None,
    **rules: object,
) -> DataFrame:
    """Store each report under its own name, giving it those of the ``rules`` that it takes.

    All ``inputs`` are checked first, so a bad one replaces no report. ``share`` gets a scratch folder and the
    inputs, and returns the results of those reports that can be made from one stored join.
    """
    output_dir = output_dir or make_unique_path(spark, "reports")
    tables = read_tables(spark, input_dir, *inputs)
    with scratch_folder(spark, "shared-join") as scratch:
        shared = share(scratch, *tables) if share else {}

        def store_report(report: Query) -> DataFrame:
            taken = {
                name: rule
                for name, rule in rules.items()
                if name in inspect.signature(report).parameters
            }
            rows = (
                cast_output_types(shared[report])
                if report in shared
                else report(spark, input_dir, **taken)
            )
            return store(rows, output_dir, report.__name__)

        stored = run_concurrently(
            spark,
            {report.__name__: partial(store_report, report) for report in reports},
        )
    return count_rows_by_table(stored, "report")


def _from_delivered_lines(
    scratch: str, lines: DataFrame, deliveries: DataFrame, names: DataFrame
) -> dict[Query, DataFrame]:
    flagged = order_reports.with_change_flags(lines).drop("order_time")
    delivered = materialize(
        order_reports.filter_delivered_lines(flagged, deliveries), scratch
    )
    return {
        orders.delivered_by_product: order_reports.count_by_pizza_name(
            delivered, names
        ),
        orders.largest_delivered_order: order_reports.get_max_order_size(
            order_reports.compute_order_sizes(delivered)
        ),
        orders.delivered_by_change_status: order_reports.count_by_change_status(
            delivered
        ),
        orders.delivered_with_both_changes: order_reports.count_with_both_changes(
            delivered
        ),
    }


def _from_order_trips(
    scratch: str, lines: DataFrame, deliveries: DataFrame, *_: DataFrame
) -> dict[Query, DataFrame]:
    trips = materialize(
        delivery_reports.build_order_trips(
            lines, deliveries, "order_time", "customer_id"
        ),
        scratch,
    )
    return {
        delivery.avg_pickup_minutes: delivery_reports.avg_wait_by_runner(trips),
        delivery.prep_time_by_order_size: delivery_reports.avg_wait_by_order_size(
            trips
        ),
        delivery.avg_distance_by_customer: delivery_reports.avg_trip_distance_by_customer(
            trips
        ),
    }
