"""Queries on restaurant sales and the loyalty scheme."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from platewise.plans.binding import run_report
from platewise.reports import expiry, loyalty
from platewise.rules import STANDARD_POINTS, PointsScheme


def customer_spend(spark: SparkSession, input_dir: str) -> DataFrame:
    """Total spend per restaurant customer."""
    return run_report(loyalty.customer_spend, spark, input_dir, "purchases", "menu")


def customer_visit_days(spark: SparkSession, input_dir: str) -> DataFrame:
    """Number of days on which each customer visited."""
    return run_report(loyalty.customer_visit_days, spark, input_dir, "purchases")


def first_purchase(spark: SparkSession, input_dir: str) -> DataFrame:
    """The first menu item that each customer bought."""
    return run_report(loyalty.first_purchase, spark, input_dir, "purchases", "menu")


def best_selling_product(spark: SparkSession, input_dir: str) -> DataFrame:
    """The most purchased menu item and its purchase count."""
    return run_report(
        loyalty.best_selling_product, spark, input_dir, "purchases", "menu"
    )


def customer_favourite_products(spark: SparkSession, input_dir: str) -> DataFrame:
    """Each customer's most purchased items, including ties."""
    return run_report(
        loyalty.customer_favourite_products, spark, input_dir, "purchases", "menu"
    )


def first_purchase_after_joining(
    spark: SparkSession, input_dir: str, include_join_day: bool = False
) -> DataFrame:
    """Each member's first purchase after joining."""
    tables = ("purchases", "members", "menu")
    return run_report(
        loyalty.first_purchase_after_joining,
        spark,
        input_dir,
        *tables,
        include_join_day=include_join_day
    )


def last_purchase_before_joining(
    spark: SparkSession, input_dir: str, include_join_day: bool = True
) -> DataFrame:
    """Each member's last purchase before joining."""
    tables = ("purchases", "members", "menu")
    return run_report(
        loyalty.last_purchase_before_joining,
        spark,
        input_dir,
        *tables,
        include_join_day=include_join_day
    )


def pre_membership_spend(spark: SparkSession, input_dir: str) -> DataFrame:
    """Each member's item count and total spend before joining."""
    return run_report(
        loyalty.pre_membership_spend, spark, input_dir, "purchases", "members", "menu"
    )


def loyalty_points(
    spark: SparkSession, input_dir: str, scheme: PointsScheme = STANDARD_POINTS
) -> DataFrame:
    """Total points per customer, with double points for the bonus product."""
    return run_report(
        loyalty.loyalty_points, spark, input_dir, "purchases", "menu", scheme=scheme
    )


def promotion_points(
    spark: SparkSession,
    input_dir: str,
    scheme: PointsScheme = STANDARD_POINTS,
    bonus_product_id: int = 2,
    before_month: int = 2,
) -> DataFrame:
    """Members' January points, doubled in their first week and on the promoted product."""
    options = {
        "scheme": scheme,
        "bonus_product_id": bonus_product_id,
        "before_month": before_month,
    }
    return run_report(
        loyalty.promotion_points,
        spark,
        input_dir,
        "purchases",
        "members",
        "menu",
        **options
    )


def sales_with_membership(spark: SparkSession, input_dir: str) -> DataFrame:
    """Every menu sale, flagged by whether the customer was a member on the purchase date."""
    return run_report(
        loyalty.sales_with_membership, spark, input_dir, "purchases", "menu", "members"
    )


def member_purchase_ranking(spark: SparkSession, input_dir: str) -> DataFrame:
    """Every sale with its rank by date among the customer's purchases as a member."""
    return run_report(
        loyalty.member_purchase_ranking,
        spark,
        input_dir,
        "purchases",
        "menu",
        "members",
    )


def points_ledger(
    spark: SparkSession, input_dir: str, scheme: PointsScheme = STANDARD_POINTS
) -> DataFrame:
    """Each customer's points per visit day, with the running balance."""
    return run_report(
        loyalty.points_ledger,
        spark,
        input_dir,
        "purchases",
        "menu",
        "members",
        scheme=scheme,
    )


def points_expiry(
    spark: SparkSession,
    input_dir: str,
    cutoff: date = expiry.STATEMENT_DATE,
    scheme: PointsScheme = STANDARD_POINTS,
) -> DataFrame:
    """Each customer's available points, with FIFO redemption and expiry after one year."""
    tables = ("purchases", "menu", "members", "point_redemptions")
    return run_report(
        expiry.points_expiry, spark, input_dir, *tables, cutoff=cutoff, scheme=scheme
    )
