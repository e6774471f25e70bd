"""Restaurant customer reports: loyalty profiles, cohort retention, RFM scores and membership uplift."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    datediff,
    floor,
    isnotnull,
    lit,
    month,
    signum,
    sqrt,
    struct,
    try_divide,
    unix_date,
    when,
    year,
)

from platewise.functions.clock import month_start
from platewise.functions.nulls import all_not_null
from platewise.functions.numbers import from_hundredths, coalesce_zero, sum_or_zero
from platewise.operators.running import with_exclusive_running_sum
from platewise.operators.sizes import broadcast_if_small
from platewise.reports.loyalty import aggregate_daily_spend, join_menu_prices
from platewise.rules import STANDARD_POINTS, PointsScheme, is_member_sale
from platewise.sources.folders import materialize


def customer_loyalty_profile(
    purchases: DataFrame,
    menu: DataFrame,
    members: DataFrame,
    scheme: PointsScheme = STANDARD_POINTS,
) -> DataFrame:
    """Return one row per identified buyer or member, with visits, spend, points and favourite menu product."""
    identified_purchases = purchases.filter(isnotnull("customer_id"))
    totals = (
        aggregate_daily_spend(
            join_menu_prices(identified_purchases, menu),
            scheme.rate(scheme.is_bonus_product()),
        )
        .join(members, "customer_id", "full")
        .groupBy("customer_id", "join_date")
        .agg(
            sum_or_zero("units").alias("units"),
            sum_or_zero(when(is_member_sale(), col("units"))).alias("member_units"),
            count("order_date").alias("visit_days"),
            F.min("order_date").alias("first_visit"),
            F.max("order_date").alias("last_visit"),
            from_hundredths(sum_or_zero("cents")).alias("total_amount"),
            from_hundredths(sum_or_zero("point_hundredths")).alias("total_point"),
        )
    )
    favourites = (
        identified_purchases.join(broadcast_if_small(menu), "product_id", "left_semi")
        .groupBy("customer_id", "product_id")
        .count()
        .groupBy("customer_id")
        .agg(
            F.min(struct(-col("count"), "product_id"))["product_id"].alias(
                "favourite_product_id"
            )
        )
    )
    return totals.join(favourites, "customer_id", "left")


def membership_uplift(
    purchases: DataFrame, menu: DataFrame, members: DataFrame, days: int = 28
) -> DataFrame:
    """Compare visits and spend in the ``days`` before and after joining, by join month. The join date is excluded."""
    days_since_join = datediff("order_date", "join_date")
    in_pre_period = days_since_join.between(-days, -1)
    in_post_period = days_since_join.between(1, days)
    per_member = (
        members.filter(isnotnull("join_date"))
        .join(
            aggregate_daily_spend(join_menu_prices(purchases, menu)),
            "customer_id",
            "left",
        )
        .groupBy("customer_id", "join_date")
        .agg(
            count_if(in_pre_period).alias("visits_before"),
            count_if(in_post_period).alias("visits_after"),
            from_hundredths(F.sum(when(in_pre_period, col("cents")))).alias(
                "spend_before"
            ),
            from_hundredths(F.sum(when(in_post_period, col("cents")))).alias(
                "spend_after"
            ),
        )
    )
    measures = ("visits_before", "visits_after", "spend_before", "spend_after")
    return (
        per_member.groupBy(month_start("join_date").alias("join_month"))
        .agg(
            count("*").alias("member_count"),
            *(sum_or_zero(name).alias(name) for name in measures),
        )
        .withColumn(
            "spend_ratio", try_divide(col("spend_after").cast("double"), "spend_before")
        )
    )


def cohort_retention(purchases: DataFrame) -> DataFrame:
    """Return the share of each monthly cohort of new customers who purchased again in each later month."""
    active_months = (
        purchases.filter(all_not_null("customer_id", "order_date"))
        .select("customer_id", month_start("order_date").alias("month"))
        .distinct()
        .withColumn(
            "cohort_month", F.min("month").over(Window.partitionBy("customer_id"))
        )
    )
    months_since = (
        (year("month") - year("cohort_month")) * 12
        + month("month")
        - month("cohort_month")
    )
    return (
        active_months.groupBy("cohort_month", months_since.alias("months_since"))
        .agg(count("*").alias("active_customers"))
        # The whole cohort is active in its first month, so the maximum count is the cohort size.
        .withColumn(
            "cohort_size",
            F.max("active_customers").over(Window.partitionBy("cohort_month")),
        )
        .withColumn("retention", col("active_customers") / col("cohort_size"))
    )


def customer_value_scores(
    purchases: DataFrame, menu: DataFrame, grades: int = 5
) -> DataFrame:
    """Score each customer from 1 to ``grades`` on recency, frequency and spend (RFM).

    A score is based on the share of customers with a strictly worse value, so ties get the same score. To avoid
    ranking every customer, the score thresholds are computed from a histogram and each customer is compared to them.
    """
    sales = join_menu_prices(
        purchases.filter(all_not_null("customer_id", "order_date")), menu
    )
    customers = materialize(
        aggregate_daily_spend(sales)
        .groupBy("customer_id")
        .agg(
            unix_date(F.max("order_date")).alias("last_day"),
            count("*").alias("visit_days"),
            from_hundredths(sum_or_zero("cents")).alias("spend"),
        )
    )
    score_measures = {
        "recency_score": "last_day",
        "frequency_score": "visit_days",
        "spend_score": "spend",
    }
    thresholds = _compute_score_thresholds(
        customers, list(score_measures.values()), grades
    )

    def compute_score(measure: str) -> Column:
        threshold_checks = (
            col(measure) >= col("steps")[measure][index] for index in range(grades - 1)
        )
        return sum(
            (coalesce_zero(check.cast("int")) for check in threshold_checks), lit(1)
        )

    return customers.withColumn("steps", thresholds.scalar()).select(
        "customer_id",
        (customers.agg(F.max("last_day")).scalar() - col("last_day")).alias(
            "recency_days"
        ),
        "visit_days",
        "spend",
        *(
            compute_score(measure).alias(name)
            for name, measure in score_measures.items()
        ),
    )


def _compute_score_thresholds(
    customers: DataFrame, measures: list[str], grades: int
) -> DataFrame:
    """Return a single struct holding, for each measure, the minimum value for each score from 2 to ``grades``."""
    histogram = (
        customers.unpivot([], measures, "measure", "value")
        .groupBy("measure", "value")
        .count()
    )
    # Bucketing by square root keeps both the bucket count and the number of distinct values per bucket small.
    bucket = floor(signum("value") * sqrt(F.abs("value")))
    cumulative_counts = with_exclusive_running_sum(
        histogram, ["measure"], "value", bucket, "count", "worse"
    )
    cumulative_counts = cumulative_counts.withColumn(
        "customers", customers.agg(count("*")).scalar()
    )

    def compute_threshold(measure: str, quantile_index: int) -> Column:
        reaches_quantile = col("worse") * grades >= col("customers") * quantile_index
        return F.min(when((col("measure") == measure) & reaches_quantile, col("value")))

    thresholds = [
        array(*(compute_threshold(name, index) for index in range(1, grades))).alias(
            name
        )
        for name in measures
    ]
    return cumulative_counts.agg(struct(*thresholds))
