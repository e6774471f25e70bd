"""Lookalike matching of non-members to members who buy similar products."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import collect_set, isnotnull, lit, size

from platewise.functions.nulls import all_not_null
from platewise.operators.similarity import nearest_sets
from platewise.sources.inputs import read_tables


def build_product_sets(
    purchases_df: DataFrame, members_df: DataFrame, min_products: int = 5
) -> DataFrame:
    """Return the product set and membership flag of each customer with at least ``min_products`` distinct products."""
    return (
        purchases_df.filter(all_not_null("customer_id", "product_id"))
        .groupBy("customer_id")
        .agg(collect_set("product_id").alias("products"))
        .filter(size("products") >= min_products)
        .join(
            members_df.select("customer_id", lit(True).alias("enrolled")),
            "customer_id",
            "left",
        )
        .select("customer_id", "products", isnotnull("enrolled").alias("is_member"))
    )


def find_lookalikes(
    purchases_df: DataFrame, members_df: DataFrame, min_products: int = 5
) -> DataFrame:
    """Return the most similar member found for each non-member, with the exact Jaccard similarity of their product sets."""
    product_sets_df = build_product_sets(purchases_df, members_df, min_products).toDF(
        "id", "items", "is_candidate"
    )
    return nearest_sets(product_sets_df).toDF("customer_id", "member_id", "similarity")


def lookalike_members(spark: SparkSession, input_dir: str) -> DataFrame:
    """Match each non-member to a member with similar purchases, for targeting loyalty invitations."""
    return find_lookalikes(*read_tables(spark, input_dir, "purchases", "members"))
