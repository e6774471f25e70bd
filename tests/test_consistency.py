"""Test that reports are mutually consistent and independent of input column types and partitioning."""

from decimal import Decimal

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from platewise.reports import (
    customers,
    delivery,
    fleet,
    ingredients,
    loyalty,
    orders,
    pricing,
    tickets,
)
from platewise.rules import Tariff
from platewise.sources.inputs import read_tables
from tests.builders import to_multiset, collect_scalar

RESTAURANT_TABLE_NAMES = ("purchases", "menu", "members")
PIZZA_TABLE_NAMES = ("order_lines", "deliveries", "pizza_names")


def total(df, column):
    return collect_scalar(df.agg(F.sum(column)))


def test_restaurant_spend_reconciles_across_reports(spark, awkward_dir):
    purchases, menu, members = read_tables(spark, awkward_dir, *RESTAURANT_TABLE_NAMES)
    spend = loyalty.customer_spend(purchases, menu)
    assert total(spend, "total_amount") == total(
        loyalty.sales_with_membership(purchases, menu, members), "price"
    )
    profiles = customers.customer_loyalty_profile(purchases, menu, members)
    assert total(spend.filter("customer_id IS NOT NULL"), "total_amount") == total(
        profiles, "total_amount"
    )


def test_pizza_revenue_reconciles_across_reports(spark, awkward_dir):
    *pizza_dfs, ratings = read_tables(
        spark, awkward_dir, *PIZZA_TABLE_NAMES, "runner_ratings"
    )
    revenue = collect_scalar(pricing.delivered_revenue(*pizza_dfs))
    assert (
        collect_scalar(
            pricing.revenue_with_extras(*pizza_dfs, Tariff(extra_fee=Decimal(0)))
        )
        == revenue
    )
    assert total(pricing.order_facts(*pizza_dfs, ratings), "revenue") == revenue


def test_delivery_counts_reconcile_across_reports(spark, awkward_dir):
    runners, deliveries, ratings = read_tables(
        spark, awkward_dir, "runners", "deliveries", "runner_ratings"
    )
    delivered_count = collect_scalar(
        orders.successful_deliveries(deliveries.filter("runner_id IS NOT NULL"))
    )
    assert (
        total(fleet.runner_scorecard(runners, deliveries, ratings), "delivered")
        == delivered_count
    )


@pytest.mark.parametrize(
    ("report", "tables"),
    [
        (loyalty.member_purchase_ranking, RESTAURANT_TABLE_NAMES),
        (loyalty.first_purchase_after_joining, ("purchases", "members", "menu")),
        (loyalty.promotion_points, ("purchases", "members", "menu")),
        (delivery.avg_distance_by_customer, ("order_lines", "deliveries")),
        (delivery.delivery_speed, ("deliveries",)),
        (
            tickets.order_ingredient_lists,
            ("order_lines", "pizza_recipes", "pizza_names", "pizza_toppings"),
        ),
        (
            ingredients.ingredient_usage,
            ("order_lines", "deliveries", "pizza_recipes", "pizza_toppings"),
        ),
    ],
)
def test_reports_are_invariant_to_column_types_and_partitioning(
    spark, awkward_dir, as_if_large, report, tables
):
    types = {
        "customer_id": "string",
        "pizza_id": "int",
        "topping_id": "int",
        "price": "double",
        "distance": "double",
    }

    def cast_columns(df):
        return df.withColumns(
            {name: col(name).cast(types[name]) for name in df.columns if name in types}
        )

    inputs = read_tables(spark, awkward_dir, *tables)
    assert to_multiset(
        report(*(cast_columns(df).repartition(5) for df in inputs))
    ) == to_multiset(cast_columns(report(*inputs)))
