"""Lapse (churn) prediction for recently active restaurant customers."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, datediff, lit, when

from platewise.functions.nulls import all_not_null
from platewise.models.additive import AdditiveModel, ModelSpec
from platewise.sources.folders import make_unique_path, materialize, scratch_folder
from platewise.sources.inputs import read_tables

CUTOFF = date(2022, 1, 1)
HORIZON_DAYS = 90

LAPSE_SPEC = ModelSpec(
    label="lapsed",
    inputs=(
        "days_away",
        "days_known",
        "visits",
        "recent_visits",
        "latest_visits",
        "is_member",
    ),
    features=(
        "days_away",
        "ln(days_away)",
        "ln(days_known)",
        "ln(visits)",
        "ln(recent_visits)",
        "ln(1 + latest_visits)",
        # Expected number of visits missed since the last one, at the customer's historical visit rate.
        "ln(1 + days_away * visits / days_known)",
        "is_member",
    ),
    bounds=(0.0, 1.0),
    logistic=True,
)


def build_customer_features(
    purchases_df: DataFrame,
    members_df: DataFrame,
    as_of: date,
    horizon: int = HORIZON_DAYS,
) -> DataFrame:
    """Build one feature row per customer active in the ``horizon`` days before ``as_of``.

    The ``lapsed`` label is true if the customer made no purchase in the ``horizon`` days starting at ``as_of``. All
    other columns use only data from before that date.
    """
    age_days = col("age")
    past_age_days = when(age_days > 0, age_days)
    return (
        purchases_df.filter(all_not_null("customer_id", "order_date"))
        .select("customer_id", datediff(lit(as_of), "order_date").alias("age"))
        .distinct()
        .groupBy("customer_id")
        .agg(
            F.min(past_age_days).alias("days_away"),
            F.max(past_age_days).alias("days_known"),
            count(past_age_days).alias("visits"),
            count_if(past_age_days <= horizon).alias("recent_visits"),
            count_if(past_age_days <= horizon // 3).alias("latest_visits"),
            (count_if(age_days.between(1 - horizon, 0)) == 0).alias("lapsed"),
        )
        .filter(col("recent_visits") > 0)
        .join(
            members_df.select(
                "customer_id", (col("join_date") < as_of).alias("is_member")
            ),
            "customer_id",
            "left",
        )
    )


def customer_lapse_model(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    cutoff: date = CUTOFF,
) -> DataFrame:
    """Estimate each recently active customer's risk of lapsing after ``cutoff``.

    The model is trained on a snapshot from one horizon earlier, so all its labels are observed by the cutoff.
    """
    purchases_df, members_df = read_tables(spark, input_dir, "purchases", "members")
    output_dir = output_dir or make_unique_path(spark, "models")
    with scratch_folder(spark, "examples") as scratch_dir:
        train_df = materialize(
            build_customer_features(
                purchases_df, members_df, cutoff - timedelta(HORIZON_DAYS)
            ),
            scratch_dir,
        )
        model = AdditiveModel.fit(LAPSE_SPEC, train_df, f"{output_dir}/customer_lapse")
    return model.predict(
        build_customer_features(purchases_df, members_df, cutoff), "risk"
    ).select("customer_id", "lapsed", "risk")
