"""Test entry points on small synthetic inputs against hand-calculated results."""

from collections import defaultdict
from datetime import date, timedelta

import pytest

from platewise.registry import discover_entry_points
from tests.builders import to_multiset, collect_rows, write_tables

QUERIES = discover_entry_points()
MENU = [(1, "sushi", 10), (2, "curry", 15), (3, "water", None)]
PIZZA_NAMES = [(1, "Meatlovers"), (2, "Vegetarian"), (3, "Garden")]
RECIPE_TABLES = {
    "pizza_recipes": [(1, "2, 1, 2"), (2, "3, 99")],
    "pizza_toppings": [(1, "Ham"), (2, "Cheese"), (3, "Corn")],
}


def january_date(day: int) -> date:
    return date(2021, 1, 1) + timedelta(day - 1)


def noon_timestamp(day: int, minute: int = 0) -> str:
    return f"{january_date(day)} 12:{minute:02}:00"


@pytest.fixture
def run(spark, tmp_path):
    return lambda name, tables, **kwargs: to_multiset(
        QUERIES[name](spark, write_tables(tmp_path / name, **tables), **kwargs)
    )


def test_sushi_and_first_week_bonuses_double_points_without_stacking(run):
    day_product_pairs = [(9, 2), (10, 2), (10, 1), (16, 2), (17, 2), (17, 1), (18, 3)]
    purchases = [
        *((1, january_date(day), product_id) for day, product_id in day_product_pairs),
        (2, None, 2),
        (None, january_date(1), 1),
    ]
    tables = {"purchases": purchases, "menu": MENU, "members": [(1, january_date(10))]}
    expected_ledger = [
        (9, 150, 150),
        (10, 500, 650),
        (16, 300, 950),
        (17, 350, 1_300),
        (18, 0, 1_300),
    ]
    assert run("points_ledger", tables) == to_multiset(
        [(1, january_date(day), *points) for day, *points in expected_ledger]
    )
    assert run("stream_points_balance", tables) == to_multiset(
        [(1, 7, 1_300, january_date(18)), (2, 1, 150, None)]
    )


def test_points_are_redeemed_fifo_and_expire_on_day_366(run):
    purchases = [
        (customer_id, january_date(day), 2)
        for customer_id in (1, 2)
        for day in (1, 200)
    ]
    redemptions = [
        (1, january_date(365), 100),
        (2, january_date(366), 200),
        (2, january_date(0), 7),
        (3, january_date(5), 9),
        (4, None, 1),
    ]
    tables = {
        "purchases": purchases,
        "menu": MENU,
        "members": [],
        "point_redemptions": redemptions,
    }
    assert run("points_expiry", tables) == to_multiset(
        [
            (1, 300, 100, 0, 50, 150, january_date(565)),
            (2, 300, 150, 57, 150, 0, None),
            (3, 0, 0, 9, 0, 0, None),
        ]
    )


@pytest.mark.parametrize("cutoff", [date(2021, 12, 30), date(2022, 3, 31)])
def test_points_expiry_matches_fifo_reference_implementation(
    spark, awkward_rows, awkward_dir, cutoff
):
    lots = defaultdict(dict)
    redemptions = defaultdict(list)
    validity_period = timedelta(365)
    for customer_id, day, points, _ in sorted(
        collect_rows(QUERIES["points_ledger"](spark, awkward_dir))
    ):
        if day <= cutoff:
            lots[customer_id][day] = max(round(100 * points), 0)
    for customer_id, day, points in awkward_rows["point_redemptions"]:
        if None not in (customer_id, day, points) and day <= cutoff and points > 0:
            redemptions[customer_id].append((day, 100 * points))
    result = {
        row[0]: row[1:]
        for row in collect_rows(QUERIES["points_expiry"](spark, awkward_dir, cutoff))
    }
    assert result.keys() == lots.keys() | redemptions.keys()
    for customer_id, row in result.items():
        lot_balances, rejected = dict(lots[customer_id]), 0
        for day, outstanding in sorted(redemptions[customer_id]):
            for earned_on in (
                lot_date
                for lot_date in lot_balances
                if lot_date <= day < lot_date + validity_period
            ):
                redeemed = min(outstanding, lot_balances[earned_on])
                lot_balances[earned_on], outstanding = (
                    lot_balances[earned_on] - redeemed,
                    outstanding - redeemed,
                )
            rejected += outstanding
        earned = sum(lots[customer_id].values())
        unspent = sum(lot_balances.values())
        available_by_expiry = {
            day + validity_period: points
            for day, points in lot_balances.items()
            if points and day + validity_period > cutoff
        }
        expected_amounts = (
            earned,
            earned - unspent,
            rejected,
            unspent - sum(available_by_expiry.values()),
            sum(available_by_expiry.values()),
        )
        assert row == (
            *(pytest.approx(amount / 100, rel=1e-12) for amount in expected_amounts),
            min(available_by_expiry, default=None),
        )


def test_uplift_compares_28_days_before_and_after_join_date(run):
    day_product_pairs = [(2, 1), (3, 1), (31, 2), (32, 2), (32, 1), (59, 3), (60, 2)]
    tables = {
        "purchases": [
            (1, january_date(day), product_id) for day, product_id in day_product_pairs
        ],
        "menu": MENU,
    }
    members = [
        (1, january_date(31)),
        (2, january_date(5)),
        (3, january_date(32)),
        (4, None),
    ]
    assert run("membership_uplift", tables | {"members": members}) == to_multiset(
        [
            (january_date(1), 2, 1, 2, 10, 25, 2.5),
            (january_date(32), 1, 0, 0, 0, 0, None),
        ]
    )


def test_cohort_retention_groups_by_calendar_month(run):
    purchases = [
        (1, january_date(31)),
        (1, january_date(32)),
        (1, january_date(33)),
        (2, january_date(1)),
        (2, january_date(366)),
        (3, None),
    ]
    assert run("cohort_retention", {"purchases": purchases}) == to_multiset(
        [
            (january_date(1), 0, 2, 2, 1),
            (january_date(1), 1, 1, 2, 0.5),
            (january_date(1), 12, 1, 2, 0.5),
        ]
    )


def test_lift_counts_baskets_of_every_size(run):
    baskets = [[1, 2, 2], [1, 2, 3], [3], [4]]
    purchases = [
        (1, january_date(day), product_id)
        for day, product_ids in enumerate(baskets)
        for product_id in product_ids
    ]
    assert run("product_pair_affinity", {"purchases": purchases}) == to_multiset(
        [(1, 2, 2, 2), (1, 3, 1, 1), (2, 3, 1, 1)]
    )


def test_orders_by_weekday_counts_distinct_orders_per_weekday(run):
    order_lines = [
        (1, 1, 1, noon_timestamp(1)),
        (1, 1, 2, noon_timestamp(1)),
        (1, 1, 1, noon_timestamp(3)),
        (2, 1, 1, noon_timestamp(8)),
        (3,),
    ]
    assert run("orders_by_weekday", {"order_lines": order_lines}) == to_multiset(
        [("Sun", 1), ("Fri", 2), (None, 1)]
    )


def test_prep_time_is_averaged_over_delivered_orders_by_size(run):
    order_lines = [
        (order_id, 1, pizza_id, noon_timestamp(1))
        for order_id, pizza_id in [(1, 1), (2, 1), (2, None), (3, 1), (3, 1), (4, 1)]
    ]
    deliveries = [
        (1, 1, noon_timestamp(1, 10)),
        (2, 1, noon_timestamp(1, 15)),
        (3, 1, noon_timestamp(1, 20)),
        (4, 1, noon_timestamp(1, 59), 1, 1, ""),
    ]
    tables = {"order_lines": order_lines, "deliveries": deliveries}
    assert run("prep_time_by_order_size", tables) == to_multiset([(1, 750), (2, 1_200)])


def test_speed_trend_is_regression_slope_over_trips_with_valid_speed(run):
    trips = [
        (1, 1, 10, 60),
        (1, 2, 10, 30),
        (1, 3, 10, 0),
        (1, 4, 10, 20),
        (2, 1, 5, 60),
        (2, 1, 15, 60),
    ]
    deliveries = [
        (order_id, runner_id, noon_timestamp(day), km, minutes)
        for order_id, (runner_id, day, km, minutes) in enumerate(trips)
    ]
    trends = run("runner_speed_trend", {"deliveries": deliveries})
    assert sorted(trends) == [(1, 3, 20, pytest.approx(10)), (2, 2, 10, None)]


def test_fleet_workload_includes_weeks_after_last_signup(run):
    deliveries = [
        (1, 1, noon_timestamp(2)),
        (2, 1, noon_timestamp(70)),
        (3, 1, noon_timestamp(71)),
        (4, 1, noon_timestamp(200), 1, 1, "rain"),
    ]
    result = run(
        "fleet_workload",
        {
            "runners": [(1, january_date(0)), (2, january_date(8))],
            "deliveries": deliveries,
        },
    )
    expected_by_week = [
        (1, 1, 1),
        *[(2, 1, 0.5)] * 3,
        *[(2, 0, 0)] * 5,
        (2, 1, 0.5),
        (2, 2, 1),
    ]
    assert result == to_multiset(
        [
            (january_date(1 + 7 * week_index), *metrics)
            for week_index, metrics in enumerate(expected_by_week)
        ]
    )


def test_recipes_with_same_pizza_name_are_concatenated_in_order(run):
    tables = RECIPE_TABLES | {"pizza_names": [(2, "House"), (1, "House"), (3, "Plain")]}
    assert run("standard_ingredients", tables) == to_multiset(
        [("House", "Cheese, Ham, Cheese, Corn")]
    )


def test_daily_demand_fills_date_gaps_and_computes_seven_day_rolling_sum(run):
    order_lines = [
        (1, 1, 1, noon_timestamp(1), None, "2"),
        (1, 1, 2, noon_timestamp(8), "2"),
        (2, 1, 1, noon_timestamp(20)),
    ]
    tables = RECIPE_TABLES | {
        "order_lines": order_lines,
        "deliveries": [(1,)],
        "pizza_toppings": [(2, "Cheese")],
    }
    expected_by_day = [(3, 3), *[(0, 3)] * 6, (-1, -1)]
    assert run("daily_ingredient_demand", tables) == to_multiset(
        [
            (january_date(day), 2, *totals)
            for day, totals in enumerate(expected_by_day, 1)
        ]
    )


def test_recipe_changes_are_counted_once_per_order_line(run):
    changes = [("1, 1", "3"), ("3", "3"), (None, "99"), (None, None)]
    tables = RECIPE_TABLES | {
        "order_lines": [(1, 1, 1, None, *change) for change in changes]
    }
    assert run("recipe_change_rates", tables) == to_multiset(
        [
            (1, 1, True, 4, 1, 0, 0.25, 0),
            (1, 2, True, 4, 0, 0, 0, 0),
            (1, 3, False, 4, 1, 2, 0.25, 0.5),
        ]
    )
    assert run("impossible_changes", tables) == to_multiset([(1, 3, 1, 1, 1)])


def test_revenue_rollup_counts_distinct_orders_per_subtotal(run):
    order_lines = [
        (1, 1, 1, noon_timestamp(31), None, "1, 1"),
        (1, 1, 2, noon_timestamp(31)),
        (1, 1, 1, noon_timestamp(32)),
        (2, 1, 1, noon_timestamp(1)),
    ]
    assert run(
        "revenue_rollup",
        {"order_lines": order_lines, "deliveries": [(1,)], "pizza_names": PIZZA_NAMES},
    ) == to_multiset(
        [
            ("month_pizza", january_date(1), "Meatlovers", 1, 1, 12, 2),
            ("month_pizza", january_date(1), "Vegetarian", 1, 1, 10, 0),
            ("month_pizza", january_date(32), "Meatlovers", 1, 1, 12, 0),
            ("month", january_date(1), None, 1, 2, 22, 2),
            ("month", january_date(32), None, 1, 1, 12, 0),
            ("pizza", None, "Meatlovers", 1, 2, 24, 2),
            ("pizza", None, "Vegetarian", 1, 1, 10, 0),
            ("total", None, None, 1, 3, 34, 2),
        ]
    )


def test_cancellation_losses_and_unpriced_pizzas_are_reported(run):
    order_lines = [
        (1, 1, 1),
        (1, 1, 2),
        (2, 1, 3),
        (4, 1, 1),
        (4, 1, 3),
        (4, 1, 3),
        (4, 1, 9),
    ]
    deliveries = [
        (1, 1, noon_timestamp(1), 1, 1, "rain"),
        (2, 1, None, 1, 1, " rain"),
        (3, 1, None, 1, 1, ""),
        (4,),
    ]
    tables = {
        "order_lines": order_lines,
        "deliveries": deliveries,
        "pizza_names": PIZZA_NAMES,
    }
    assert run("cancellation_losses", tables) == to_multiset(
        [("rain", 2, 1, 3, 22), ("", 1, 0, 0, 0)]
    )
    assert run("unpriced_pizzas", tables) == to_multiset(
        [(3, "Garden", 2), (9, None, 1)]
    )


def test_promotional_price_overrides_list_price_until_it_expires(run):
    prices = [
        (1, january_date(2), None, 10),
        (1, january_date(5), january_date(7), 8),
        (1, january_date(5), january_date(6), 6),
    ]
    prices.append((1, january_date(3), None, None))
    order_lines = [
        *((1, 1, 1, noon_timestamp(day)) for day in (1, 4, 5, 6, 7, 40)),
        (2, 1, 1),
        (2, 1, 9, noon_timestamp(4)),
    ]
    deliveries = [(1, 1, None, 10), (2,)]
    tables = {
        "order_lines": order_lines,
        "deliveries": deliveries,
        "pizza_names": PIZZA_NAMES,
        "pizza_prices": prices,
    }
    assert run("priced_revenue", tables) == to_multiset(
        [(january_date(1), 1, 6, 1, 44, 3, 41), (None, 1, 1, 1, 0, 0, 0)]
    )


def test_launch_pizza_lists_all_toppings_in_numeric_order(run):
    tables = {
        "pizza_names": [(7, "Old")],
        "pizza_recipes": [(7, " 9")],
        "pizza_toppings": [(10, "a"), (9, "b")],
    }
    expected_names = [("pizza_names", 7, "Old"), ("pizza_names", 7, "New")]
    expected_recipes = [("pizza_recipes", 7, " 9"), ("pizza_recipes", 7, "9, 10")]
    assert run("launch_pizza", tables, pizza_id=7, pizza_name="New") == to_multiset(
        expected_names + expected_recipes
    )
