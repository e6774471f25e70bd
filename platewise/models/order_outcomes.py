"""Models for pizza order outcomes: delivery time, cancellation risk and rating."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    hour,
    isnotnull,
    to_date,
    weekday,
    when,
)

from platewise.functions.clock import epoch_minute, seconds_between
from platewise.functions.nulls import all_not_null
from platewise.models.additive import AdditiveModel, OneHotFeature, ModelSpec, Offset
from platewise.reports.ratings import aggregate_ratings
from platewise.rules import MAX_RATING, MIN_RATING, has_changes, is_delivered
from platewise.sources.folders import make_unique_path, materialize, scratch_folder
from platewise.sources.inputs import read_tables
from platewise.sources.stored import store

CUTOFF = date(2022, 1, 1)

_ORDER_SIZE_FEATURES = ("pizzas", "ln(1 + pizzas)", "changed_pizzas")
_TIME_OF_WEEK_FEATURES = (
    OneHotFeature("order_hour", 24),
    OneHotFeature("order_weekday", 7),
)

# Preparation time depends on order size and kitchen load; travel time depends on distance, traffic and the runner.
DELIVERY_TIME_SPEC = ModelSpec(
    label="actual_minutes",
    inputs=(
        "pizzas",
        "changed_pizzas",
        "order_hour",
        "order_weekday",
        "bround(distance) AS distance",
    ),
    features=(*_ORDER_SIZE_FEATURES, "distance"),
    levels=(
        *_TIME_OF_WEEK_FEATURES,
        OneHotFeature("order_hour", 24, exposure="distance"),
    ),
    offsets=(
        Offset("runner_pace", "runner_id", prior=100.0, exposure="distance"),
        Offset("runner_delay", "runner_id", prior=10.0),
    ),
    clipped=("pizzas", "changed_pizzas", "distance"),
    known="held_minutes",
)

CANCELLATION_RISK_SPEC = ModelSpec(
    label="cancelled",
    inputs=("pizzas", "changed_pizzas", "order_hour", "order_weekday"),
    features=_ORDER_SIZE_FEATURES,
    levels=_TIME_OF_WEEK_FEATURES,
    offsets=(Offset("customer_risk", "customer_id", prior=4.0),),
    bounds=(0.0, 1.0),
    clipped=("pizzas", "changed_pizzas"),
    logistic=True,
)

RATING_SPEC = ModelSpec(
    label="actual_rating",
    inputs=(
        "bround(distance) AS distance",
        "duration",
        "bround(wait_minutes) AS wait_minutes",
    ),
    features=(
        "distance",
        "distance is null",
        "greatest(duration, 0)",
        "duration > 0",
        "greatest(wait_minutes, 0)",
        "wait_minutes >= 0",
    ),
    offsets=(
        Offset("runner_manner", "runner_id", prior=8.0),
        Offset("customer_generosity", "customer_id", prior=2.0),
    ),
    bounds=(float(MIN_RATING), float(MAX_RATING)),
    clipped=("distance",),
    screened=("duration", "wait_minutes"),
)


def build_order_features(order_lines_df: DataFrame) -> DataFrame:
    """Build the features available at order time, which cover all inputs of ``CANCELLATION_RISK_SPEC``.

    An order's timestamp is that of its earliest line. If most lines came later, ``held_minutes`` is the gap between
    the first and last line.
    """
    first_minute = epoch_minute(F.min("order_time"))
    last_minute = epoch_minute(F.max("order_time"))
    is_held = avg(epoch_minute("order_time")) * 2 > first_minute + last_minute
    return (
        order_lines_df.groupBy("order_id")
        .agg(
            F.min("customer_id").alias("customer_id"),
            F.min("order_time").alias("order_time"),
            count("*").alias("pizzas"),
            count_if(has_changes()).alias("changed_pizzas"),
            when(is_held, last_minute - first_minute).alias("held_minutes"),
        )
        .withColumns(
            {"order_hour": hour("order_time"), "order_weekday": weekday("order_time")}
        )
    )


def build_trip_features(
    order_lines_df: DataFrame, deliveries_df: DataFrame
) -> DataFrame:
    """Add order features and the pickup wait to each delivery, for ``DELIVERY_TIME_SPEC`` and ``RATING_SPEC``."""
    trips_df = deliveries_df.join(
        build_order_features(order_lines_df), "order_id", "left"
    )
    wait_minutes = seconds_between("order_time", "pickup_time") / 60
    return trips_df.withColumns(
        {"distance": col("distance").cast("double"), "wait_minutes": wait_minutes}
    )


def delivery_time_model(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    cutoff: date = CUTOFF,
) -> DataFrame:
    """Fit the delivery time model and predict order-to-door minutes for deliveries ordered on or after ``cutoff``."""
    order_lines_df, deliveries_df = read_tables(
        spark, input_dir, "order_lines", "deliveries"
    )
    examples_df = (
        build_trip_features(order_lines_df, deliveries_df.filter(is_delivered()))
        .filter(all_not_null("order_time", "pickup_time", "distance", "duration"))
        .withColumn("actual_minutes", col("wait_minutes") + col("duration"))
        .drop("customer_id", "cancellation", "pickup_time", "duration", "wait_minutes")
    )
    output_dir = output_dir or make_unique_path(spark, "models")
    return _backtest(
        DELIVERY_TIME_SPEC,
        examples_df,
        "order_time",
        cutoff,
        "predicted_minutes",
        f"{output_dir}/delivery_time",
    )


def cancellation_risk_model(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    cutoff: date = CUTOFF,
) -> DataFrame:
    """Fit the cancellation risk model and score the orders placed on or after ``cutoff``."""
    examples_df = _build_order_outcomes(
        *read_tables(spark, input_dir, "order_lines", "deliveries")
    )
    output_dir = output_dir or make_unique_path(spark, "models")
    return _backtest(
        CANCELLATION_RISK_SPEC,
        examples_df,
        "order_time",
        cutoff,
        "risk",
        f"{output_dir}/cancellation_risk",
    )


def open_order_risk(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the cancellation risk of every order that has no delivery row yet, for dispatchers to monitor.

    Uses the model saved in ``output_dir`` by ``cancellation_risk_model``. If there is none, first fits one on all
    closed orders.
    """
    order_lines_df, deliveries_df = read_tables(
        spark, input_dir, "order_lines", "deliveries"
    )
    output_dir = output_dir or make_unique_path(spark, "models")
    model_dir = f"{output_dir}/cancellation_risk"
    try:
        model = AdditiveModel.load(spark, CANCELLATION_RISK_SPEC, model_dir)
    except FileNotFoundError:
        with scratch_folder(spark, "examples") as scratch_dir:
            closed_orders_df = _build_order_outcomes(
                order_lines_df, deliveries_df
            ).filter(isnotnull("order_time"))
            model = AdditiveModel.fit(
                CANCELLATION_RISK_SPEC,
                materialize(closed_orders_df, scratch_dir),
                model_dir,
            )
    scored_df = model.predict(
        build_order_features(order_lines_df).join(
            deliveries_df, "order_id", "left_anti"
        ),
        "risk",
    )
    return store(
        scored_df.select("order_id", "customer_id", "order_time", "risk"),
        output_dir,
        "open_order_risk",
    )


def rating_model(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    cutoff: date = CUTOFF,
) -> DataFrame:
    """Fit the rating model and score all deliveries picked up on or after ``cutoff``, including unrated ones."""
    ratings_df, deliveries_df, order_lines_df = read_tables(
        spark, input_dir, "runner_ratings", "deliveries", "order_lines"
    )
    labels_df = aggregate_ratings(ratings_df).select(
        "order_id", col("mean_rating").alias("actual_rating")
    )
    examples_df = (
        build_trip_features(order_lines_df, deliveries_df.filter(is_delivered()))
        .select(
            "order_id",
            "runner_id",
            "customer_id",
            "pickup_time",
            "distance",
            "duration",
            "wait_minutes",
        )
        .join(labels_df, "order_id", "left")
    )
    output_dir = output_dir or make_unique_path(spark, "models")
    return _backtest(
        RATING_SPEC,
        examples_df,
        "pickup_time",
        cutoff,
        "predicted_rating",
        f"{output_dir}/rating",
    )


def _build_order_outcomes(
    order_lines_df: DataFrame, deliveries_df: DataFrame
) -> DataFrame:
    outcomes_df = deliveries_df.select("order_id", (~is_delivered()).alias("cancelled"))
    return (
        build_order_features(order_lines_df)
        .drop("held_minutes")
        .join(outcomes_df, "order_id")
    )


def _backtest(
    spec: ModelSpec,
    examples_df: DataFrame,
    time_col: str,
    cutoff: date,
    prediction_col: str,
    model_dir: str,
) -> DataFrame:
    """Fit on the labelled examples before ``cutoff`` and write predictions for the examples on or after it."""
    is_before_cutoff = to_date(time_col) < cutoff
    with scratch_folder(examples_df.sparkSession, "examples") as scratch_dir:
        materialized_df = materialize(examples_df, scratch_dir)
        model = AdditiveModel.fit(
            spec,
            materialized_df.filter(is_before_cutoff & isnotnull(spec.label)),
            model_dir,
        )
        predictions_df = model.predict(
            materialized_df.filter(~is_before_cutoff), prediction_col
        ).select("order_id", spec.label, prediction_col)
        return store(predictions_df, model_dir, "predictions")
