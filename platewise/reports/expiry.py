"""First-in, first-out (FIFO) redemption and expiry of loyalty points.

Redemption and expiry both consume a customer's oldest points first, so the state reduces to a single offset into
the cumulative points earned: the number of points consumed so far.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    date_add,
    datediff,
    get,
    greatest,
    isnotnull,
    least,
    lit,
    sort_array,
    struct,
    unix_date,
    when,
)

from platewise.functions.numbers import from_hundredths, coalesce_zero, sum_or_zero
from platewise.reports.loyalty import compute_daily_points
from platewise.rules import STANDARD_POINTS, PointsScheme

STATEMENT_DATE = date(2022, 3, 31)


def points_expiry(
    purchases: DataFrame,
    menu: DataFrame,
    members: DataFrame,
    redemptions: DataFrame,
    cutoff: date = STATEMENT_DATE,
    scheme: PointsScheme = STANDARD_POINTS,
) -> DataFrame:
    """Return each customer's earned, redeemed, refused, expired and usable points and next expiry as of ``cutoff``.

    The cutoff is inclusive. Points are valid for the scheme's lifetime, starting on the day they are earned. Any
    part of a redemption that exceeds the balance is refused and is not carried forward. Earnings and redemptions
    are first aggregated by day, so even the busiest account has at most one entry per calendar day.
    """
    eligible_purchases = purchases.filter(
        isnotnull("customer_id") & (col("order_date") <= cutoff)
    )
    earnings = compute_daily_points(eligible_purchases, menu, members, scheme).select(
        "customer_id",
        col("order_date").alias("day"),
        greatest("point_hundredths", lit(0)).alias("earned"),
    )
    requests = redemptions.filter(
        isnotnull("customer_id") & (col("redeemed_on") <= cutoff) & (col("points") > 0)
    )
    requests = requests.select(
        "customer_id", "redeemed_on", col("points").cast("decimal(22,0)")
    )
    running_window = Window.partitionBy("customer_id").orderBy(unix_date("day"))
    expired_window = running_window.rangeBetween(
        Window.unboundedPreceding, -scheme.lifetime_days
    )
    daily_ledger = (
        earnings.unionByName(
            requests.toDF("customer_id", "day", "asked"), allowMissingColumns=True
        )
        .groupBy("customer_id", "day")
        .agg(sum_or_zero("earned").alias("earned"), sum_or_zero("asked").alias("asked"))
        .withColumns(
            {
                "total": F.sum("earned").over(running_window),
                "lapsed": coalesce_zero(F.sum("earned").over(expired_window)),
            }
        )
        .withColumn("wanted", least(col("asked") * 100, "total").cast("long"))
    )
    is_expired = datediff(lit(cutoff), "day") >= scheme.lifetime_days
    customers = daily_ledger.groupBy("customer_id").agg(
        F.sum("earned").alias("earned"),
        F.sum("asked").alias("asked"),
        sum_or_zero(when(is_expired, col("earned"))).alias("lapsed"),
        sort_array(collect_list(struct("day", "total", "lapsed", "wanted"))).alias(
            "days"
        ),
    )
    zero = lit(0).cast("long")
    final_states = customers.withColumn(
        "end", aggregate("days", _make_account_state(zero, zero), _apply_redemption)
    )
    consumed = greatest("end.used_up", "lapsed")
    redeemed = col("end.redeemed")
    oldest_usable_date = get(F.filter("days", lambda day: day["total"] > consumed), 0)[
        "day"
    ]
    return final_states.select(
        "customer_id",
        from_hundredths(col("earned")).alias("points_earned"),
        from_hundredths(redeemed).alias("points_redeemed"),
        (col("asked") - from_hundredths(redeemed)).alias("points_refused"),
        from_hundredths(consumed - redeemed).alias("points_expired"),
        from_hundredths(col("earned") - consumed).alias("usable_points"),
        date_add(oldest_usable_date, scheme.lifetime_days).alias("next_expiry"),
    )


def _make_account_state(consumed: Column, redeemed: Column) -> Column:
    return struct(consumed.alias("used_up"), redeemed.alias("redeemed"))


def _apply_redemption(account: Column, day: Column) -> Column:
    consumed = greatest(account["used_up"], day["lapsed"])
    redeemable = least(day["wanted"], day["total"] - consumed)
    return _make_account_state(consumed + redeemable, account["redeemed"] + redeemable)
