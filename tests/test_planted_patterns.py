"""Test that each model recovers a known signal from small synthetic tables, on held-out rows and despite dirty data."""

import random
from datetime import date, datetime, timedelta

import pytest

from platewise.models.lapse import customer_lapse_model
from platewise.models.order_outcomes import (
    cancellation_risk_model,
    delivery_time_model,
    open_order_risk,
    rating_model,
)
from platewise.models.recommendations import product_recommendations
from platewise.models.tastes import customer_taste_segments
from platewise.sources.stored import StoredTable
from tests import measures
from tests.builders import write_tables

NUM_TASTE_GROUPS = 4


@pytest.fixture(scope="module")
def shop_dir(tmp_path_factory):
    """Write synthetic order, delivery and rating tables and return their directory.

    Each pizza adds 2 minutes of preparation time, and each kilometre adds `runner_id` minutes of travel time.
    Night orders and orders from customer 1 have a higher cancellation rate.
    """
    rng = random.Random(0)
    order_lines, deliveries, ratings = [], [], []
    for order_id in range(3_000):
        order_time = datetime(2021, 10, 1) + timedelta(hours=order_id)
        customer_id, runner_id, num_pizzas, distance_km = (
            rng.randint(1, upper_bound) for upper_bound in (5, 4, 5, 10)
        )
        prep_minutes = 8 + 2 * num_pizzas
        travel_minutes = runner_id * distance_km
        is_cancelled = rng.random() < 0.03 + 0.4 * (order_time.hour < 5) + 0.4 * (
            customer_id == 1
        )
        order_lines += [(order_id, customer_id, 1, order_time)] * num_pizzas
        deliveries.append(
            (
                order_id,
                runner_id,
                order_time + timedelta(minutes=prep_minutes),
                distance_km,
                travel_minutes,
                "" if is_cancelled else None,
            )
        )
        ratings.append(
            (
                order_id,
                round(5.4 - (prep_minutes + travel_minutes) / 16) - (customer_id == 2),
            )
        )
    order_lines += [
        (-1, None, None, "2021-11-01 12:00:00"),
        (-2, 1, 1, None),
        (-3, None, 1, "2022-01-05 12:00:00"),
    ]
    deliveries += [
        (-1, None, "1999-01-01 00:00:00", "99999.9", 10**9),
        (-2, 1),
        (-3, 99, "2022-01-05 12:10:00", 2, 5),
    ]
    order_lines += [
        (-4, 1, 1, "2022-02-05 02:00:00"),
        (-5, 3, 1, "2022-02-05 15:00:00"),
        (-6,),
    ]
    ratings += [(None, 3), (7, 55), (-1, 1)]
    tables = {
        "order_lines": order_lines,
        "deliveries": deliveries,
        "runner_ratings": ratings,
    }
    return write_tables(tmp_path_factory.mktemp("shop"), **tables)


@pytest.fixture(scope="module")
def restaurant_dir(tmp_path_factory):
    """Write synthetic purchase, menu and member tables and return their directory.

    Each customer buys one of the 20 products in their taste group every 10 days until they churn.
    """
    rng = random.Random(0)
    purchases = [
        (None, "2021-12-01", 1),
        (1, None, None),
        *[(0, "2021-12-01", 0)] * 2_000,
    ]
    for customer_id in range(400):
        for day_offset in range(rng.randrange(10), rng.randint(90, 400), 10):
            product_id = 100 * (customer_id % NUM_TASTE_GROUPS) + rng.randrange(20)
            purchases.append(
                (customer_id, date(2021, 5, 1) + timedelta(day_offset), product_id)
            )
    menu = [
        (100 * taste_group + product_index, "dish", 5)
        for taste_group in range(NUM_TASTE_GROUPS)
        for product_index in range(20)
    ]
    return write_tables(
        tmp_path_factory.mktemp("restaurant"),
        purchases=purchases,
        menu=menu,
        members=[(1, None)],
    )


def test_delivery_time_model_learns_order_size_distance_and_runner_effects(
    spark, shop_dir
):
    assert (
        measures.delivery_time_error_ratio(
            delivery_time_model(spark, shop_dir).toPandas(), shop_dir
        )
        < 0.25
    )


def test_cancellation_risk_model_learns_hour_and_customer_effects(spark, shop_dir):
    predictions = cancellation_risk_model(spark, shop_dir).toPandas()
    assert measures.roc_auc(predictions.cancelled, predictions.risk) > 0.8


def test_open_orders_are_scored_and_model_is_trained_only_once(
    spark, shop_dir, tmp_path
):
    risk_by_order = {
        row.order_id: row.risk
        for row in open_order_risk(spark, shop_dir, str(tmp_path)).collect()
    }
    assert risk_by_order.keys() == {-4, -5, -6}
    assert (
        0 < risk_by_order[-5] < 0.15
        and 0.6 < risk_by_order[-4] < 1
        and 0 < risk_by_order[-6] < 1
    )
    assert {
        row.order_id: row.risk
        for row in open_order_risk(spark, shop_dir, str(tmp_path)).collect()
    } == risk_by_order
    assert StoredTable(spark, f"{tmp_path}/cancellation_risk/weights").version() == 1


def test_rating_model_learns_delivery_time_and_customer_effects(spark, shop_dir):
    assert (
        measures.rating_error_ratio(rating_model(spark, shop_dir).toPandas(), shop_dir)
        < 0.5
    )


def test_lapse_model_learns_recency_effect(spark, restaurant_dir):
    predictions = customer_lapse_model(spark, restaurant_dir).toPandas()
    assert measures.roc_auc(predictions.lapsed, predictions.risk) > 0.9


def test_each_segment_contains_one_taste_group(spark, restaurant_dir):
    segments = customer_taste_segments(spark, restaurant_dir).toPandas()
    assert (segments.customer_id % NUM_TASTE_GROUPS).groupby(
        segments.segment
    ).nunique().to_dict() == dict.fromkeys(range(8), 1)


def test_top_recommendation_matches_customer_taste_group(spark, restaurant_dir):
    top_recommendations = (
        product_recommendations(spark, restaurant_dir).where("place = 1").toPandas()
    )
    assert len(top_recommendations) == 400
    assert (
        top_recommendations.product_id // 100
        == top_recommendations.customer_id % NUM_TASTE_GROUPS
    ).all()
