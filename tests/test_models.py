"""Test the ML models for holdout accuracy, absence of data leakage, and reuse of saved models."""

from datetime import date, datetime

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col

from platewise.models import order_outcomes
from platewise.models.additive import AdditiveModel, ModelSpec, Offset
from platewise.models.demand import (
    aggregate_daily_demand,
    forecast_demand,
    pizza_demand_forecast,
)
from platewise.models.fair_ratings import adjusted_runner_ratings
from platewise.models.lapse import customer_lapse_model
from platewise.models.lookalikes import lookalike_members
from platewise.models.order_outcomes import (
    cancellation_risk_model,
    delivery_time_model,
    rating_model,
)
from platewise.models.recommendations import product_recommendations
from platewise.models.tastes import (
    assign_segments,
    customer_taste_segments,
    build_taste_vectors,
)
from platewise.sources.inputs import read_table, read_tables
from platewise.sources.stored import read_stored_table
from tests import measures
from tests.builders import to_multiset, collect_rows, write_tables

MODELS = [
    delivery_time_model,
    cancellation_risk_model,
    order_outcomes.open_order_risk,
    rating_model,
    customer_lapse_model,
    pizza_demand_forecast,
    customer_taste_segments,
    product_recommendations,
    lookalike_members,
    adjusted_runner_ratings,
]

ORDERS_FROM_CLAUSE = """deliveries
    LEFT JOIN (SELECT order_id, min(order_time) AS placed FROM order_lines GROUP BY ALL) USING (order_id)"""

# Per model: SQL for the rows it must score, with their labels, and its prediction bounds. Delivery time bounds are
# learned: the edge-case data spans -600 to 4,300 minutes, and the upper bound extends three times that span above it.
SCORED_ROWS = {
    delivery_time_model: (
        f"""SELECT order_id, date_diff('second', placed, pickup_time) / 60 + duration AS actual_minutes FROM {ORDERS_FROM_CLAUSE}
            WHERE cancellation IS NULL AND distance IS NOT NULL AND actual_minutes IS NOT NULL
                AND year(placed) >= 2022""",
        (-600, 4_300 + 3 * 4_900),
    ),
    cancellation_risk_model: (
        f"SELECT order_id, cancellation IS NOT NULL AS cancelled FROM {ORDERS_FROM_CLAUSE} WHERE year(placed) >= 2022",
        (0, 1),
    ),
    rating_model: (
        """SELECT order_id, avg(ratings) FILTER (ratings BETWEEN 1 AND 5) AS actual_rating
           FROM deliveries LEFT JOIN runner_ratings USING (order_id)
           WHERE cancellation IS NULL AND year(pickup_time) >= 2022 GROUP BY ALL""",
        (1, 5),
    ),
    customer_lapse_model: (
        """SELECT customer_id, NOT bool_or(order_date BETWEEN '2022-01-01' AND '2022-03-31') AS lapsed FROM purchases
           WHERE customer_id IS NOT NULL
           GROUP BY ALL HAVING bool_or(order_date BETWEEN '2021-10-03' AND '2021-12-31')""",
        (0, 1),
    ),
}


def index_by_key(pdf: pd.DataFrame) -> pd.DataFrame:
    return pdf.set_index(pdf.columns[0]).sort_index()


@pytest.mark.parametrize("model", MODELS)
def test_empty_input_returns_no_rows(spark, empty_dir, model):
    assert model(spark, empty_dir).count() == 0


@pytest.mark.parametrize("model", SCORED_ROWS)
def test_edge_case_rows_are_scored_within_bounds(
    spark, awkward_dir, as_if_large, model
):
    sql, bounds = SCORED_ROWS[model]
    result = index_by_key(model(spark, awkward_dir).toPandas())
    expected = index_by_key(measures.run_sql(awkward_dir, sql))
    assert len(expected) > 0
    pd.testing.assert_frame_equal(result.iloc[:, :-1], expected)
    assert result.iloc[:, -1].between(*bounds).all()


def test_delivery_time_predictions_beat_median_baseline_and_match_saved_model(
    spark, small_dir, tmp_path
):
    result = index_by_key(
        delivery_time_model(spark, small_dir, str(tmp_path)).toPandas()
    )
    assert measures.delivery_time_error_ratio(result, small_dir) <= 0.75

    loaded_model = AdditiveModel.load(
        spark, order_outcomes.DELIVERY_TIME_SPEC, f"{tmp_path}/delivery_time"
    )
    lines, deliveries = read_tables(spark, small_dir, "order_lines", "deliveries")
    inference_features = order_outcomes.build_trip_features(lines, deliveries).drop(
        "pickup_time", "duration", "wait_minutes"
    )
    rescored = index_by_key(
        loaded_model.predict(inference_features, "minutes")
        .select("order_id", "minutes")
        .toPandas()
    )
    np.testing.assert_allclose(rescored.minutes[result.index], result.predicted_minutes)


def test_learned_ranges_adapt_to_tenfold_distances(spark, small_dir, tmp_path):
    lines, deliveries = read_tables(spark, small_dir, "order_lines", "deliveries")
    types = dict(deliveries.dtypes)
    scaled_columns = {
        name: (col(name) * 10.0).try_cast(types[name])
        for name in ("distance", "duration")
    }
    lines.write.parquet(f"{tmp_path}/order_lines.parquet")
    deliveries.withColumns(scaled_columns).write.parquet(
        f"{tmp_path}/deliveries.parquet"
    )
    result = delivery_time_model(spark, str(tmp_path), str(tmp_path)).toPandas()
    assert measures.delivery_time_error_ratio(result, str(tmp_path)) <= 0.5
    ranges = AdditiveModel.load(
        spark, order_outcomes.DELIVERY_TIME_SPEC, f"{tmp_path}/delivery_time"
    ).ranges
    assert (
        100 < ranges["distance"][1] < 2_000
        and 500 < ranges["actual_minutes"][1] < 5_000
    )


def test_held_minutes_is_set_only_when_most_order_lines_are_late(table):
    early = "2022-01-01 10:00:00"
    late = "2022-01-02 10:00:00"
    times_by_order = {
        1: [early, late, late, None],
        2: [early, early, late],
        3: [early, late],
        4: [None],
    }
    lines = table(
        "order_lines",
        *(
            (order_id, 1, 1, time)
            for order_id, times in times_by_order.items()
            for time in times
        ),
    )
    held_minutes = order_outcomes.build_order_features(lines).select(
        "order_id", "held_minutes"
    )
    assert dict(collect_rows(held_minutes)) == {1: 24 * 60, 2: None, 3: None, 4: None}


def test_cancellation_risk_meets_auc_threshold_and_is_calibrated(spark, small_dir):
    result = cancellation_risk_model(spark, small_dir).toPandas()
    assert measures.roc_auc(result.cancelled, result.risk) >= 0.58
    assert result.risk.mean() == pytest.approx(result.cancelled.mean(), abs=0.03)


def test_predicted_ratings_beat_mean_baseline(spark, small_dir):
    assert (
        measures.rating_error_ratio(
            rating_model(spark, small_dir).toPandas(), small_dir
        )
        <= 0.93
    )


def test_lapse_risk_meets_auc_threshold(spark, small_dir):
    result = customer_lapse_model(spark, small_dir).toPandas()
    assert measures.roc_auc(result.lapsed, result.risk) >= 0.65


def test_lapse_risk_ignores_data_on_or_after_cutoff(
    spark, awkward_rows, awkward_dir, tmp_path
):
    pre_cutoff_tables = {
        name: [
            row
            for row in awkward_rows[name]
            if row[1] is not None and row[1] < date(2022, 1, 1)
        ]
        for name in ("purchases", "members")
    }
    pre_cutoff_result = index_by_key(
        customer_lapse_model(
            spark, write_tables(tmp_path, **pre_cutoff_tables)
        ).toPandas()
    )
    np.testing.assert_allclose(
        pre_cutoff_result.risk,
        index_by_key(customer_lapse_model(spark, awkward_dir).toPandas()).risk,
        atol=1e-4,
    )


def test_rating_model_does_not_leak_holdout_labels(
    spark, awkward_rows, awkward_dir, tmp_path
):
    result = index_by_key(rating_model(spark, awkward_dir).toPandas())
    other_ratings = [
        row for row in awkward_rows["runner_ratings"] if row[0] not in result.index
    ]
    unlabelled_result = rating_model(
        spark,
        write_tables(tmp_path, **awkward_rows | {"runner_ratings": other_ratings}),
    )
    np.testing.assert_allclose(
        index_by_key(unlabelled_result.toPandas()).predicted_rating,
        result.predicted_rating,
        atol=1e-6,
    )


def test_additive_model_recovers_linear_trend_and_group_offsets(spark, tmp_path):
    spec = ModelSpec(
        "y",
        ["x"],
        ["x"],
        bounds=(-1e3, 1e3),
        offsets=[Offset("shift", "group", prior=1e-6)],
    )
    train_df = spark.range(400).selectExpr(
        "id % 2 AS group", "id div 2 AS x", "3 * (id div 2) + 10 * (id % 2) AS y"
    )
    model = AdditiveModel.fit(spec, train_df, str(tmp_path))
    test_df = spark.sql(
        "VALUES (0L, 50), (1L, 50), (7L, 50), (NULL, NULL) AS rows(group, x)"
    )
    predicted = dict(collect_rows(model.predict(test_df, "y").select("group", "y")))
    assert predicted == pytest.approx({0: 150, 1: 160, 7: 155, None: 5}, abs=0.01)


def test_load_rejects_model_saved_with_different_features(spark, tmp_path):
    AdditiveModel.fit(
        ModelSpec("id", ["id"], ["id % 3"], bounds=(0.0, 9.0)),
        spark.range(9),
        str(tmp_path),
    )
    with pytest.raises(ValueError, match="other features"):
        AdditiveModel.load(
            spark, ModelSpec("id", ["id"], ["id % 4"], bounds=(0.0, 9.0)), str(tmp_path)
        )


def test_forecast_beats_previous_month_mean_baseline(spark, small_dir):
    result = pizza_demand_forecast(spark, small_dir).toPandas()
    assert len(result) == 28 * read_table(spark, small_dir, "pizza_names").count()
    assert measures.forecast_error_ratio(result, small_dir) <= 0.95


def test_forecast_captures_weekly_seasonality_and_ignores_future_data(table):
    monday_lines = [
        (1, 1, 7, datetime(2022, 2, day, 12)) for day in (7, 14, 21, 28)
    ] * 3
    future_lines = [(2, 1, 8, datetime(2022, 3, 2, 12))] * 50
    demand = aggregate_daily_demand(table("order_lines", *monday_lines, *future_lines))
    forecast = collect_rows(
        forecast_demand(
            demand,
            table("pizza_names", (7, "a"), (8, "b")),
            date(2022, 3, 1),
            horizon=7,
        )
    )
    assert len(forecast) == 14
    assert [row for row in forecast if row[2] != 0] == [
        (7, date(2022, 3, 7), pytest.approx(3))
    ]


def test_segments_are_compact_and_reproducible_from_saved_centroids(
    spark, small_dir, tmp_path
):
    result = customer_taste_segments(spark, small_dir, str(tmp_path))
    result_pdf = result.toPandas()
    assert set(result_pdf.segment) == set(range(8))
    assert measures.segment_spread_ratio(result_pdf, small_dir) <= 0.85

    taste_vectors = build_taste_vectors(read_table(spark, small_dir, "purchases"))
    centroids = read_stored_table(spark, str(tmp_path), "taste_centres")
    assert to_multiset(
        assign_segments(taste_vectors, centroids).drop("distance")
    ) == to_multiset(result)


def test_customers_with_proportional_purchases_share_a_segment(spark, tmp_path):
    products_by_customer = {
        1: [5, 6],
        2: [5, 5, 5, 6, 6, 6],
        3: [9],
        4: [None],
        None: [5],
    }
    purchases = [
        (customer, None, product)
        for customer, products in products_by_customer.items()
        for product in products
    ]
    result = index_by_key(
        customer_taste_segments(
            spark, write_tables(tmp_path, purchases=purchases)
        ).toPandas()
    )
    assert result.units.to_dict() == {1: 2, 2: 6, 3: 1}
    assert result.segment[1] == result.segment[2] != result.segment[3]


def test_no_segment_is_empty_with_few_customers(spark, tmp_path):
    purchases = [(customer, None, 4_099 * customer) for customer in range(12)]
    result = customer_taste_segments(
        spark, write_tables(tmp_path, purchases=purchases), segments=4
    )
    assert {row.segment for row in result.collect()} == {0, 1, 2, 3}


def test_recommendations_beat_popularity_baseline(spark, small_dir):
    assert (
        measures.recommendation_hit_ratio(
            product_recommendations(spark, small_dir).toPandas(), small_dir
        )
        >= 1.1
    )


def test_segments_and_recommendations_handle_sparse_high_cardinality_product_ids(
    spark, small_dir, tmp_path
):
    purchases, menu = read_tables(spark, small_dir, "purchases", "menu")
    rare_products = spark.range(10_000, 15_000)
    tables = {
        "purchases": purchases.union(
            rare_products.selectExpr("-1 - id % 5", "DATE'2021-06-01'", "id")
        ),
        "menu": menu.union(rare_products.selectExpr("id", "'rare'", "NULL")),
    }
    for name, df in tables.items():
        df.withColumn("product_id", col("product_id") * 4_099).write.parquet(
            f"{tmp_path}/{name}.parquet"
        )
    input_dir = str(tmp_path)
    assert (
        measures.segment_spread_ratio(
            customer_taste_segments(spark, input_dir).toPandas(), input_dir
        )
        <= 0.85
    )
    assert (
        measures.recommendation_hit_ratio(
            product_recommendations(spark, input_dir).toPandas(), input_dir
        )
        >= 1.1
    )


def test_recommends_up_to_five_unpurchased_menu_items(spark, awkward_rows, awkward_dir):
    menu_ids = {row[0] for row in awkward_rows["menu"]}
    products_by_customer = {}
    for customer, day, product in awkward_rows["purchases"]:
        if (
            customer is not None
            and day is not None
            and day.year < 2022
            and product in menu_ids
        ):
            products_by_customer.setdefault(customer, set()).add(product)
    result = product_recommendations(spark, awkward_dir).toPandas()
    assert set(result.customer_id) <= set(products_by_customer)
    for customer, products in products_by_customer.items():
        recommendations = result[result.customer_id == customer]
        assert sorted(recommendations.place) == list(
            range(1, min(5, len(menu_ids - products)) + 1)
        )
        assert (
            recommendations.product_id.is_unique
            and set(recommendations.product_id) <= menu_ids - products
        )


@pytest.mark.parametrize("folder", ["awkward_dir", "small_dir"])
def test_lookalikes_match_brute_force_with_few_members(spark, request, folder):
    input_dir = request.getfixturevalue(folder)
    result = index_by_key(lookalike_members(spark, input_dir).toPandas())
    similarities = measures.compute_jaccard_matrix(input_dir)
    assert result.similarity.to_dict() == similarities.max(axis=1).to_dict()
    assert all(
        similarities.at[row.Index, row.member_id] == row.similarity
        for row in result.itertuples()
    )


def test_lookalike_is_null_when_no_member_shares_a_product(spark, tmp_path):
    purchases = [
        (customer, None, 10 * customer + product)
        for customer in (1, 2)
        for product in range(5)
    ]
    input_dir = write_tables(
        tmp_path, purchases=[*purchases, (3, None, 10)], members=[(1,)]
    )
    assert collect_rows(lookalike_members(spark, input_dir)) == [(2, None, 0.0)]


@pytest.mark.parametrize(
    "members", [[], [(1,)]], ids=["no members", "members with too few products"]
)
def test_lookalike_is_null_without_eligible_members(spark, tmp_path, members):
    purchases = [(1, None, 0), *((2, None, product) for product in range(5))]
    input_dir = write_tables(tmp_path, purchases=purchases, members=members)
    assert collect_rows(lookalike_members(spark, input_dir)) == [(2, None, 0)]


def assert_exact_ratings(spark, input_dir):
    result = index_by_key(adjusted_runner_ratings(spark, input_dir).toPandas())
    pd.testing.assert_frame_equal(
        result, measures.exact_adjusted_ratings(input_dir), rtol=0, atol=1e-8
    )


def test_adjusted_ratings_converge_to_exact_solution(spark, small_dir):
    assert_exact_ratings(spark, small_dir)


def test_adjusted_ratings_converge_to_exact_solution_with_hot_keys(
    spark, awkward_dir, as_if_large
):
    assert_exact_ratings(spark, awkward_dir)
