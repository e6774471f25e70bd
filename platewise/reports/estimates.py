"""Approximate dashboard metrics for the pizza business, trading a small error for summaries of bounded size."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    grouping,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    hour,
    isnotnull,
    percentile_approx,
    to_date,
    when,
)

from platewise.functions.clock import month_start, seconds_between
from platewise.functions.id_lists import normalize_id_set
from platewise.functions.nulls import all_not_null
from platewise.rules import has_changes, is_delivered

PICKUP_QUANTILES = {"p50_seconds": 0.5, "p90_seconds": 0.9, "p99_seconds": 0.99}


def daily_customer_sketches(lines: DataFrame, precision_bits: int = 14) -> DataFrame:
    """Build a HyperLogLog sketch of each day's customers. At 14 bits it uses at most 16 KB with about 0.8% error."""
    return (
        lines.filter(all_not_null("customer_id", "order_time"))
        .groupBy(to_date("order_time").alias("day"))
        .agg(hll_sketch_agg("customer_id", precision_bits).alias("sketch"))
    )


def active_customers(sketches: DataFrame) -> DataFrame:
    """Estimate the distinct customer count per day, per month and overall by merging the daily sketches."""
    grain = (
        when(grouping("day") == 0, "day")
        .when(grouping("month") == 0, "month")
        .otherwise("all")
    )
    return (
        sketches.withColumn("month", month_start("day"))
        .rollup("month", "day")
        .agg(
            grain.alias("grain"),
            hll_sketch_estimate(hll_union_agg("sketch")).alias("customers"),
        )
        .select("grain", coalesce("day", "month").alias("period_start"), "customers")
    )


def pickup_quantiles(
    lines: DataFrame, deliveries: DataFrame, accuracy: int = 2_000
) -> DataFrame:
    """Estimate quantiles of the seconds to pickup by order hour. Relative rank error is at most ``1 / accuracy``."""
    quantiles = percentile_approx("wait", list(PICKUP_QUANTILES.values()), accuracy)
    return (
        lines.filter(isnotnull("order_time"))
        .groupBy("order_id")
        .agg(F.min("order_time").alias("order_time"))
        .join(deliveries.filter(is_delivered() & isnotnull("pickup_time")), "order_id")
        .withColumn("wait", seconds_between("order_time", "pickup_time").cast("double"))
        .groupBy(hour("order_time").alias("order_hour"))
        .agg(
            count("*").alias("order_count"),
            *(
                quantiles[index].alias(name)
                for index, name in enumerate(PICKUP_QUANTILES)
            ),
        )
    )


def popular_variants(lines: DataFrame, one_in: int = 500) -> DataFrame:
    """Return the pizza variants that account for at least ``1 / one_in`` of all customised order lines.

    Id lists are normalised, so order, whitespace and duplicates are ignored. Identical lines are pre-aggregated
    before the shuffle, which keeps it small enough to compute exact counts.
    """
    variants = (
        lines.filter(isnotnull("pizza_id") & has_changes())
        .groupBy("pizza_id", "exclusions", "extras")
        .count()
        .groupBy(
            "pizza_id",
            normalize_id_set("exclusions").alias("exclusion_ids"),
            normalize_id_set("extras").alias("extra_ids"),
        )
        .agg(F.sum("count").alias("lines"))
    )
    has_topping_ids = (col("exclusion_ids") != "") | (col("extra_ids") != "")
    variant_counts = variants.withColumn(
        "pizzas", when(has_topping_ids, col("lines"))
    ).drop("lines")
    return variant_counts.filter(
        col("pizzas") * one_in >= variant_counts.agg(F.sum("pizzas")).scalar()
    )
