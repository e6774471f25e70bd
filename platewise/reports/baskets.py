"""Market basket analysis of restaurant purchases. A basket is one identified customer's purchases on one day."""

import math
from fractions import Fraction

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_intersect,
    array_union,
    col,
    collect_set,
    count,
    explode,
    size,
    sort_array,
)

from platewise.functions.id_lists import format_ids
from platewise.functions.nulls import all_not_null
from platewise.operators.cooccurrence import cooccurrence_counts
from platewise.sources.folders import materialize, scratch_folder


def baskets(purchases: DataFrame) -> DataFrame:
    """Return one row per basket with its distinct ``products``. The array size is bounded by the product catalogue."""
    return (
        purchases.filter(all_not_null("customer_id", "order_date", "product_id"))
        .groupBy("customer_id", "order_date")
        .agg(collect_set("product_id").alias("products"))
        .select("products")
    )


def product_pair_affinity(purchases: DataFrame) -> DataFrame:
    """Return the basket count and lift for each pair of products bought together."""
    baskets_df = materialize(baskets(purchases))
    product_counts = (
        baskets_df.select(explode("products").alias("product"))
        .groupBy("product")
        .count()
    )
    total_baskets = baskets_df.agg(count("*")).scalar()
    expected_count = col("with_a").cast("double") * col("with_b") / total_baskets
    return (
        cooccurrence_counts(baskets_df, "products")
        .toDF("product_a", "product_b", "baskets")
        .join(product_counts.toDF("product_a", "with_a"), "product_a")
        .join(product_counts.toDF("product_b", "with_b"), "product_b")
        .select(
            "product_a",
            "product_b",
            "baskets",
            (col("baskets") / expected_count).alias("lift"),
        )
    )


def frequent_product_sets(
    purchases: DataFrame, min_share: Fraction = Fraction(1, 200), min_baskets: int = 2
) -> DataFrame:
    """Return itemsets of two or more products with support >= ``min_share`` and basket count >= ``min_baskets``.

    Only products that occur in a frequent pair can belong to such an itemset, so the rest are pruned before
    FP-growth builds its trees. The number of remaining products is at most the mean basket size divided by
    ``min_share``, regardless of the number of baskets.
    """
    with scratch_folder(purchases.sparkSession, "baskets") as scratch_dir:
        return materialize(
            _mine_frequent_itemsets(
                materialize(baskets(purchases), scratch_dir),
                min_share,
                min_baskets,
                scratch_dir,
            )
        )


def _mine_frequent_itemsets(
    baskets_df: DataFrame, min_share: Fraction, min_baskets: int, scratch_dir: str
) -> DataFrame:
    total_baskets = baskets_df.count()
    min_count = max(min_baskets, math.ceil(min_share * total_baskets))
    frequent_pairs = cooccurrence_counts(baskets_df, "products").filter(
        col("sets") >= min_count
    )
    candidate_products = frequent_pairs.agg(
        array_union(collect_set("item_a"), collect_set("item_b"))
    ).scalar()
    pruned_baskets = baskets_df.select(
        array_intersect("products", candidate_products).alias("products")
    )
    candidate_baskets = materialize(
        pruned_baskets.filter(size("products") >= 2), scratch_dir
    )
    # FP-growth uses ceil(minSupport * row count), so subtract 0.5 to guard against floating-point error.
    fp_growth = FPGrowth(
        itemsCol="products",
        minSupport=(min_count - 0.5) / max(candidate_baskets.count(), min_count),
    )
    return (
        fp_growth.fit(candidate_baskets)
        .freqItemsets.filter(size("items") >= 2)
        .select(
            format_ids(sort_array("items")).alias("product_ids"),
            size("items").alias("set_size"),
            col("freq").alias("baskets"),
            (col("freq") / total_baskets).alias("support"),
        )
    )
