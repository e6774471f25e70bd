"""Queries on restaurant customers' behaviour and baskets."""

from pyspark.sql import DataFrame, SparkSession

from platewise.plans.binding import run_report
from platewise.reports import baskets, customers


def membership_uplift(spark: SparkSession, input_dir: str, days: int = 28) -> DataFrame:
    """Members' visits and spend in the four weeks before and after joining."""
    return run_report(
        customers.membership_uplift,
        spark,
        input_dir,
        "purchases",
        "menu",
        "members",
        days=days,
    )


def cohort_retention(spark: SparkSession, input_dir: str) -> DataFrame:
    """Retention rate of each monthly cohort of new customers in later months."""
    return run_report(customers.cohort_retention, spark, input_dir, "purchases")


def customer_value_scores(spark: SparkSession, input_dir: str) -> DataFrame:
    """Recency, frequency and monetary (RFM) scores from 1 to 5 for each customer."""
    return run_report(
        customers.customer_value_scores, spark, input_dir, "purchases", "menu"
    )


def product_pair_affinity(spark: SparkSession, input_dir: str) -> DataFrame:
    """Product pairs bought together, with their lift."""
    return run_report(baskets.product_pair_affinity, spark, input_dir, "purchases")


def frequent_product_sets(spark: SparkSession, input_dir: str) -> DataFrame:
    """Frequent itemsets of products bought in one visit, as candidates for set meals."""
    return run_report(baskets.frequent_product_sets, spark, input_dir, "purchases")
