"""Example-based tests for report business rules and options."""

from datetime import date, datetime
from decimal import Decimal

import pytest

from platewise.reports import (
    baskets,
    customers,
    delivery,
    fleet,
    ingredients,
    loyalty,
    orders,
    pricing,
    tickets,
)
from platewise.reports.ratings import rated_delivery_report
from platewise.rules import PointsScheme, Tariff
from tests.builders import to_multiset, collect_rows, collect_scalar


@pytest.fixture
def menu(table):
    return table("menu", (2, "curry", 1), (4, "ramen", 1), (7, "sushi", 1))


@pytest.fixture
def garden(table):
    """Return the recipe, name and topping DataFrames for a single pizza named Garden."""
    toppings = table("pizza_toppings", (1, "Olive"), (2, "Basil"), (3, "Corn"))
    return (
        table("pizza_recipes", (1, "1, 2")),
        table("pizza_names", (1, "Garden")),
        toppings,
    )


def test_first_purchase_is_lowest_menu_product_id_on_earliest_date(table, menu):
    first_day, second_day = "2021-01-01", "2021-01-02"
    purchases = table(
        "purchases",
        (1, first_day, 7),
        (1, first_day, 4),
        (1, first_day, 1),
        (1, None, 2),
        (2, first_day, 99),
        (2, second_day, 2),
    )
    assert collect_rows(loyalty.first_purchase(purchases, menu)) == [(1, "ramen")]


def test_top_products_keep_ties_and_are_empty_when_top_product_is_not_on_menu(
    table, menu
):
    tied_rows = [(1, None, 2), (1, None, 4)]
    assert to_multiset(
        loyalty.best_selling_product(table("purchases", *tied_rows), menu)
    ) == to_multiset([("curry", 1), ("ramen", 1)])
    assert loyalty.customer_favourite_products(
        table("purchases", *tied_rows, (1,), (1,)), menu
    ).isEmpty()


def test_join_day_counts_as_before_joining_by_default(table, menu):
    purchases = table(
        "purchases",
        (1, "2021-03-09", 2),
        (1, "2021-03-10", 4),
        *[(1, "2021-03-11", 7)] * 2,
    )
    inputs = (purchases, table("members", (1, "2021-03-10")), menu)
    assert (
        collect_rows(loyalty.first_purchase_after_joining(*inputs))
        == [(1, "sushi")] * 2
    )
    assert collect_rows(
        loyalty.first_purchase_after_joining(*inputs, include_join_day=True)
    ) == [(1, "ramen")]
    assert collect_rows(loyalty.last_purchase_before_joining(*inputs)) == [(1, "ramen")]
    assert collect_rows(
        loyalty.last_purchase_before_joining(*inputs, include_join_day=False)
    ) == [(1, "curry")]
    assert collect_rows(loyalty.pre_membership_spend(*inputs)) == [(1, 1, 1)]


def test_loyalty_points_apply_points_scheme(table, menu):
    purchases = table("purchases", (1, None, 7), (1, None, 4), (2, None, 99))
    assert dict(collect_rows(loyalty.loyalty_points(purchases, menu))) == {
        1: 30,
        2: None,
    }
    assert collect_rows(loyalty.customer_spend(purchases, menu)) == [(1, 2)]
    scheme = PointsScheme(base_rate=1, bonus_rate=5, bonus_product_name="ramen")
    assert dict(collect_rows(loyalty.loyalty_points(purchases, menu, scheme)))[1] == 6


def test_welcome_week_covers_days_zero_to_six(table, menu):
    order_dates = ["2021-01-09", "2021-01-10", "2021-01-16", "2021-01-17", "2021-02-01"]
    inputs = (
        table("purchases", *((1, order_date, 4) for order_date in order_dates)),
        table("members", (1, "2021-01-10")),
        menu,
    )
    assert collect_rows(loyalty.promotion_points(*inputs)) == [(1, 60)]
    assert collect_rows(
        loyalty.promotion_points(*inputs, bonus_product_id=4, before_month=3)
    ) == [(1, 100)]


def test_same_day_member_purchases_share_rank_and_skip_next_rank(table, menu):
    purchases = table(
        "purchases", *((1, f"2021-01-{day:02}", 4) for day in (9, 10, 10, 11))
    )
    ranked_df = loyalty.member_purchase_ranking(
        purchases, menu, table("members", (1, "2021-01-10"))
    )
    sorted_df = ranked_df.orderBy("order_date").select("member", "ranking")
    assert collect_rows(sorted_df) == [("N", None), ("Y", 1), ("Y", 1), ("Y", 3)]


def test_tied_customers_get_equal_rfm_scores(table, menu):
    purchases = table(
        "purchases",
        *((customer_id, "2021-01-01", 4) for customer_id in (1, 2, 3, 4, 5, 5)),
    )
    scores_df = customers.customer_value_scores(purchases, menu).select(
        "recency_score", "frequency_score", "spend_score"
    )
    assert to_multiset(scores_df) == to_multiset([(1, 1, 1)] * 4 + [(1, 1, 5)])


def test_frequent_product_sets_min_support_is_half_a_percent_inclusive(table):
    basket_products = [(1, 2, 3)] * 3 + [(4, 5)] * 2 + [(9,)] * 595
    purchases = [
        (customer_id, "2021-01-01", product_id)
        for customer_id, basket in enumerate(basket_products)
        for product_id in basket
    ]
    itemsets_df = baskets.frequent_product_sets(table("purchases", *purchases))
    assert sorted(row.product_ids for row in itemsets_df.collect()) == [
        "1, 2",
        "1, 2, 3",
        "1, 3",
        "2, 3",
    ]


def test_scalar_order_metrics_on_empty_input(table):
    assert collect_scalar(orders.items_ordered(table("order_lines"))) == 0
    assert (
        collect_scalar(
            orders.largest_delivered_order(table("order_lines"), table("deliveries"))
        )
        is None
    )


def test_signups_before_anchor_date_count_only_towards_fleet_size(table):
    runners = table(
        "runners",
        *enumerate(["2020-12-31", "2021-01-01", "2021-01-07", "2021-01-15", None]),
    )
    week_starts = [date(2021, 1, day) for day in (1, 8, 15)]
    assert collect_rows(fleet.signups_by_period(runners)) == [
        (week_starts[0], 2),
        (week_starts[2], 1),
    ]
    assert sorted(collect_rows(fleet.signup_week_calendar(runners))) == list(
        zip(week_starts, [2, 0, 1], [3, 3, 4])
    )
    assert collect_rows(
        fleet.signups_by_period(runners, anchor=date(2020, 12, 1), days=60)
    ) == [(date(2020, 12, 1), 4)]


def test_signup_calendar_spans_any_number_of_weeks(table):
    assert (
        fleet.signup_week_calendar(table("runners", (1, "2121-01-01"))).count() == 5218
    )


def test_pickup_minutes_count_minute_boundaries_crossed(table):
    order_lines = table("order_lines", (1, 1, 1, "2021-01-01 10:00:50"))
    assert collect_rows(
        delivery.avg_pickup_minutes(
            order_lines, table("deliveries", (1, 9, "2021-01-01 10:01:10"))
        )
    ) == [(9, 1)]


def test_delivery_speed_rounds_exactly_and_sorts_null_pickup_times_last(table):
    deliveries = table(
        "deliveries", (1, 9, None, "5.0", 0), (2, 9, "2021-01-01 10:00:00", "6.7", 400)
    )
    speeds_df = delivery.delivery_speed(deliveries).select(
        "number_of_pickup", "speed_km_per_hour"
    )
    assert collect_rows(speeds_df) == [(1, 1.01), (2, None)]


@pytest.mark.parametrize(
    ("trips", "rate", "listed_cancellations"),
    [(3, 66.67, 1), (19_999, 99.99, 1), (20_000, 100, 0)],
)
def test_cancellations_are_filtered_on_rounded_success_rate(
    table, trips, rate, listed_cancellations
):
    deliveries = table(
        "deliveries",
        (0, 9, None, None, None, ""),
        *((order_id, 9) for order_id in range(1, trips)),
    )
    assert collect_rows(delivery.runner_success_rate(deliveries)) == [(9, rate)]
    assert delivery.runner_cancellations(deliveries).count() == listed_cancellations


def test_cancelled_trips_with_null_pickup_time_tie_after_delivered_trip(table):
    cancelled_rows = [(order_id, 9, None, None, None, "rain") for order_id in (1, 2)]
    deliveries = table(
        "deliveries", *cancelled_rows, (3, 9, "2021-01-01 10:00:00", 2, 15)
    )
    assert collect_rows(
        delivery.extreme_deliveries(deliveries).select("order_id", "number_of_pickup")
    ) == [(3, 1)]
    assert collect_rows(delivery.runner_success_rate(deliveries)) == [(9, 33.33)]
    assert to_multiset(delivery.runner_cancellations(deliveries)) == to_multiset(
        [(9, 1, "rain", 1), (9, 2, "rain", 1)]
    )


def test_constant_prep_time_has_regression_line_but_null_correlation(table):
    order_lines = table(
        "order_lines",
        *((order_id, 1, 1, "2021-01-01 10:00:00") for order_id in (1, 2, 2, 3, 3, 3)),
    )
    deliveries = table(
        "deliveries", *((order_id, 9, "2021-01-01 10:00:07") for order_id in (1, 2, 3))
    )
    assert collect_rows(delivery.prep_time_correlation(order_lines, deliveries)) == [
        pytest.approx((3, None, 0, 7))
    ]


def test_peak_concurrency_spans_midnight_and_excludes_trip_end_time(table):
    deliveries = table(
        "deliveries",
        (1, 9, "2021-01-01 23:00:00", None, 49 * 60),
        (2, 9, "2021-01-03 08:00:00", None, 30),
        (3, 9, "2021-01-03 08:30:00", None, 30),
    )
    peaks = sorted(
        collect_rows(
            fleet.peak_concurrent_deliveries(deliveries).select(
                "peak_time", "peak_deliveries"
            )
        )
    )
    assert peaks == [
        (datetime(2021, 1, 1, 23), 1),
        (datetime(2021, 1, 2), 1),
        (datetime(2021, 1, 3, 8), 2),
    ]


@pytest.mark.parametrize(
    ("exclusions", "extras", "label", "kitchen_list", "used"),
    [
        (None, None, "Garden", "Basil, Olive", {"Olive": 1, "Basil": 1}),
        (None, "99", "Garden", "Basil, Olive", {"Olive": 1, "Basil": 1}),
        (
            None,
            "1, 1",
            "Garden - Extra Olive, Olive",
            "Basil, 2xOlive",
            {"Olive": 3, "Basil": 1},
        ),
        (
            "1, 2",
            None,
            "Garden - Exclude Olive, Basil",
            "Basil, Olive",
            {"Olive": 0, "Basil": 0},
        ),
        (
            "1, 2",
            "3",
            "Garden - Exclude Olive, Basil - Extra Corn",
            "Corn",
            {"Olive": 0, "Basil": 0, "Corn": 1},
        ),
        (
            "3",
            None,
            "Garden - Exclude Corn",
            "Basil, Olive",
            {"Olive": 1, "Basil": 1, "Corn": -1},
        ),
    ],
)
def test_label_ingredient_list_and_usage_for_single_pizza(
    table, garden, exclusions, extras, label, kitchen_list, used
):
    recipes, pizza_names, toppings = garden
    order_lines = table("order_lines", (1, 1, 1, None, exclusions, extras))
    assert (
        tickets.order_item_labels(order_lines, pizza_names, toppings).first().order_item
        == label
    )
    assert (
        tickets.order_ingredient_lists(order_lines, *garden).first().ingredient_list
        == f"Garden: {kitchen_list}"
    )
    assert (
        dict(
            collect_rows(
                ingredients.ingredient_usage(
                    order_lines, table("deliveries", (1,)), recipes, toppings
                )
            )
        )
        == used
    )


def test_most_common_topping_breaks_ties_alphabetically(table, garden):
    order_lines = table(
        "order_lines", (1, 1, 1, None, None, "1"), (1, 1, 1, None, None, "2, 99, 99")
    )
    assert (
        collect_scalar(ingredients.most_common_extra(order_lines, garden[2])) == "Basil"
    )
    assert (
        collect_scalar(ingredients.most_common_exclusion(order_lines, garden[2]))
        is None
    )


def test_duplicate_order_lines_each_get_an_ingredient_list(table, garden):
    ingredient_lists_df = tickets.order_ingredient_lists(
        table("order_lines", (1, 1, 1), (1, 1, 1)), *garden
    )
    assert (
        collect_rows(ingredient_lists_df.select("ingredient_list"))
        == [("Garden: Basil, Olive",)] * 2
    )


def test_financial_totals_apply_tariff(table):
    order_lines = table(
        "order_lines", (1, 1, 1), (1, 1, 1), (2, 1, 99, None, None, "1, 1")
    )
    inputs = (
        order_lines,
        table("deliveries", (1, 9, None, 10), (2, 9, None, 50)),
        table("pizza_names", (1, "Meatlovers")),
    )
    assert collect_rows(pricing.compute_financial_totals(*inputs)) == [(24, 26, 21)]
    tariff = Tariff(
        {"Meatlovers": Decimal("9.99")}, extra_fee=Decimal("0.5"), pay_per_km=Decimal(1)
    )
    assert collect_rows(pricing.compute_financial_totals(*inputs, tariff)) == [
        (Decimal("19.98"), Decimal("20.98"), Decimal("9.98"))
    ]


def test_rated_cancelled_order_is_reported_with_null_metrics(table):
    cancelled_df = table("deliveries", (1, 9, None, None, None, "rain"))
    report_df = rated_delivery_report(
        table("runner_ratings", (1, 8)), table("order_lines", (1, 5)), cancelled_df
    )
    assert collect_rows(report_df) == [(5, 1, 9, 8, None, None, None, None, None, 1)]
