"""Daily demand forecasts for each pizza.

A forecast is the product of the shop's weekday baseline, the recent demand level relative to that baseline, and the
pizza's share of total volume. Low-volume pizzas thus inherit a weekly seasonality that their own data is too sparse for.
"""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    datediff,
    lit,
    to_date,
    try_divide,
    weekday,
)

from platewise.functions.clock import date_spine
from platewise.functions.nulls import all_not_null
from platewise.functions.numbers import coalesce_zero
from platewise.sources.folders import make_unique_path, materialize, scratch_folder
from platewise.sources.inputs import read_tables
from platewise.sources.stored import store

CUTOFF = date(2022, 3, 1)
HORIZON_DAYS = 28

# Half-lives for exponential decay weighting. The level adapts faster than the weekday baselines and pizza shares.
PATTERN_HALF_LIFE_DAYS = 180
LEVEL_HALF_LIFE_DAYS = 21


def aggregate_daily_demand(order_lines_df: DataFrame) -> DataFrame:
    """Count order lines per pizza and date. Dates without order lines are omitted."""
    valid_df = order_lines_df.filter(all_not_null("pizza_id", "order_time"))
    return valid_df.groupBy("pizza_id", to_date("order_time").alias("order_date")).agg(
        count("*").alias("pizzas")
    )


def forecast_demand(
    demand_df: DataFrame,
    pizza_names_df: DataFrame,
    cutoff: date,
    horizon: int = HORIZON_DAYS,
) -> DataFrame:
    """Compute ``forecast_pizzas`` for each listed pizza over ``horizon`` days from ``cutoff``, using only prior demand."""

    def decay_weight(half_life: int) -> Column:
        return F.pow(0.5, datediff(lit(cutoff), "order_date") / half_life)

    pattern_weight = decay_weight(PATTERN_HALF_LIFE_DAYS)
    level_weight = decay_weight(LEVEL_HALF_LIFE_DAYS)
    history_df = demand_df.filter(col("order_date") < cutoff)
    calendar_df = history_df.agg(F.min("order_date").alias("first")).select(
        date_spine(col("first"), lit(cutoff - timedelta(1))).alias("order_date"),
        lit(1).alias("days"),
    )
    weekday_stats_df = (
        history_df.unionByName(calendar_df, allowMissingColumns=True)
        .groupBy(weekday("order_date").alias("weekday"))
        .agg(
            try_divide(
                F.sum(pattern_weight * col("pizzas")),
                F.sum(pattern_weight * col("days")),
            ).alias("usual"),
            F.sum(level_weight * col("pizzas")).alias("recent_pizzas"),
            F.sum(level_weight * col("days")).alias("recent_days"),
        )
    )
    level_df = weekday_stats_df.agg(
        try_divide(F.sum("recent_pizzas"), F.sum(col("usual") * col("recent_days")))
    )
    volumes_df = history_df.groupBy("pizza_id").agg(
        F.sum(pattern_weight * col("pizzas")).alias("volume")
    )
    share = try_divide("volume", volumes_df.agg(F.sum("volume")).scalar())
    return (
        pizza_names_df.select(
            "pizza_id",
            date_spine(lit(cutoff), lit(cutoff + timedelta(horizon - 1))).alias(
                "order_date"
            ),
        )
        .withColumn("weekday", weekday("order_date"))
        .join(volumes_df, "pizza_id", "left")
        .join(weekday_stats_df, "weekday", "left")
        .select(
            "pizza_id",
            "order_date",
            coalesce_zero(col("usual") * level_df.scalar() * share).alias(
                "forecast_pizzas"
            ),
        )
    )


def pizza_demand_forecast(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    cutoff: date = CUTOFF,
) -> DataFrame:
    """Write a four-week forecast starting at ``cutoff``, alongside the actual demand."""
    order_lines_df, pizza_names_df = read_tables(
        spark, input_dir, "order_lines", "pizza_names"
    )
    join_keys = ["pizza_id", "order_date"]
    with scratch_folder(spark, "demand") as scratch_dir:
        demand_df = materialize(aggregate_daily_demand(order_lines_df), scratch_dir)
        forecast_df = forecast_demand(demand_df, pizza_names_df, cutoff).join(
            demand_df, join_keys, "left"
        )
        result_df = forecast_df.select(
            *join_keys,
            coalesce_zero("pizzas").alias("actual_pizzas"),
            "forecast_pizzas"
        )
        return store(
            result_df,
            output_dir or make_unique_path(spark, "models"),
            "pizza_demand_forecast",
        )
