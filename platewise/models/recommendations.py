"""Menu recommendations: products that a customer has not bought but that are popular in their taste segment."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_union,
    col,
    collect_list,
    count,
    least,
    log1p,
    posexplode,
    size,
    sort_array,
    sqrt,
    struct,
    when,
)

from platewise.functions.numbers import sum_or_zero
from platewise.models.tastes import (
    fit_segments,
    aggregate_product_units,
    with_normalized_weights,
)
from platewise.operators.columns import cast_output_types
from platewise.operators.sizes import broadcast_if_small, inline_if_small
from platewise.sources.folders import make_unique_path, materialize, scratch_folder
from platewise.sources.inputs import read_tables
from platewise.sources.stored import store

CUTOFF = date(2022, 1, 1)


def build_tfidf_taste_vectors(product_units_df: DataFrame) -> DataFrame:
    """Build TF-IDF vectors from materialized ``aggregate_product_units`` output, down-weighting repeats and popular products."""
    buyer_counts_df = product_units_df.groupBy("product_id").agg(
        count("*").alias("buyers")
    )
    idf = log1p(buyer_counts_df.agg(F.max("buyers")).scalar() / col("buyers"))
    weighted_df = product_units_df.join(
        inline_if_small(buyer_counts_df.select("product_id", idf.alias("rarity"))),
        "product_id",
    )
    return with_normalized_weights(weighted_df, sqrt("units") * col("rarity"))


def recommend_products(
    tastes_df: DataFrame, assignments_df: DataFrame, menu_df: DataFrame, top_n: int = 5
) -> DataFrame:
    """Return each customer's ``top_n`` unpurchased products, ranked by buyer count within their segment.

    When a segment has too few products, falls back to those of similar segments, then to the rest of the menu by
    overall buyer count. Each customer takes one pass over a ranked menu, which avoids a cross join with other
    customers or with all products.
    """
    overall_ranking = sort_array(collect_list(struct(-col("buyers"), "product_id")))[
        "product_id"
    ]
    segment_purchases_df = tastes_df.join(
        assignments_df.select("customer_id", "segment"), "customer_id"
    )
    buyer_counts_df = segment_purchases_df.groupBy("segment", "product_id").agg(
        count("*").alias("buyers")
    )
    overall_counts_df = (
        menu_df.join(buyer_counts_df, "product_id", "left")
        .groupBy("product_id")
        .agg(sum_or_zero("buyers").alias("buyers"))
    )
    segment_ranking = sort_array(
        collect_list(struct(-col("buyers"), -col("nearby"), "product_id"))
    )["product_id"]
    rankings_df = (
        _with_similar_segment_buyers(buyer_counts_df)
        .groupBy("segment")
        .agg(segment_ranking.alias("own"))
        .select(
            "segment",
            array_union("own", overall_counts_df.agg(overall_ranking).scalar()).alias(
                "ranking"
            ),
        )
    )
    candidates = F.slice("ranking", 1, size("tried") + top_n)
    return (
        segment_purchases_df.groupBy("customer_id", "segment")
        .agg(collect_list("product_id").alias("tried"))
        .join(inline_if_small(rankings_df), "segment")
        .withColumn("untried", array_except(candidates, "tried"))
        .select(
            "customer_id",
            posexplode(F.slice("untried", 1, top_n)).alias("place", "product_id"),
        )
        .withColumn("place", col("place") + 1)
    )


def _with_similar_segment_buyers(buyer_counts_df: DataFrame) -> DataFrame:
    """Return ``buyers`` per segment and product, plus ``nearby``: all segments' buyers weighted by purchase overlap."""
    other_segments_df = buyer_counts_df.toDF("other", "product_id", "theirs")
    overlap = F.sum(least("buyers", "theirs")).cast("double").alias("in_common")
    return (
        buyer_counts_df.join(other_segments_df, "product_id")
        .groupBy("segment", "other")
        .agg(overlap)
        .join(other_segments_df, "other")
        .groupBy("segment", "product_id")
        .agg(
            sum_or_zero(when(col("segment") == col("other"), col("theirs"))).alias(
                "buyers"
            ),
            F.sum(col("in_common") * col("theirs")).alias("nearby"),
        )
    )


def product_recommendations(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    cutoff: date = CUTOFF,
    segments: int = 16,
) -> DataFrame:
    """Write the top five unpurchased menu items for each customer, based on menu purchases before ``cutoff``."""
    purchases_df, menu_df = read_tables(spark, input_dir, "purchases", "menu")
    history_df = purchases_df.filter(col("order_date") < cutoff).join(
        broadcast_if_small(menu_df), "product_id", "left_semi"
    )
    with scratch_folder(spark, "tastes") as scratch_dir:
        tastes_df = materialize(
            build_tfidf_taste_vectors(
                materialize(aggregate_product_units(history_df), scratch_dir)
            ),
            scratch_dir,
        )
        _, assignments_df = fit_segments(tastes_df, segments, scratch_dir)
        recommendations_df = recommend_products(tastes_df, assignments_df, menu_df)
        return cast_output_types(
            store(
                recommendations_df,
                output_dir or make_unique_path(spark, "models"),
                "product_recommendations",
            )
        )
