"""Runner fleet reports: sign-ups, scorecards, pay and capacity planning."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    date_add,
    date_sub,
    greatest,
    hour,
    isnotnull,
    lit,
    stack,
    struct,
    to_date,
    try_divide,
    when,
)

from platewise.functions.clock import (
    DAYS_PER_WEEK,
    add_minutes,
    date_spine,
    period_start,
)
from platewise.functions.nulls import all_not_null
from platewise.functions.numbers import coalesce_zero, sum_or_zero
from platewise.operators.joins import range_join
from platewise.operators.running import with_exclusive_running_sum
from platewise.reports.ratings import aggregate_ratings
from platewise.rules import FIRST_WEEK_START, STANDARD_TARIFF, Tariff, is_delivered


def signups_by_period(
    runners: DataFrame, anchor: date = FIRST_WEEK_START, days: int = DAYS_PER_WEEK
) -> DataFrame:
    """Count sign-ups in each period of ``days`` starting from ``anchor``. Periods with no sign-ups are omitted."""
    return (
        runners.filter(col("registration_date") >= anchor)
        .groupBy(period_start("registration_date", anchor, days).alias("week_start"))
        .agg(count("*").alias("count_runners_signed_up"))
        .orderBy("week_start")
    )


def signup_week_calendar(
    runners: DataFrame, anchor: date = FIRST_WEEK_START, days: int = DAYS_PER_WEEK
) -> DataFrame:
    """Return sign-ups and fleet size for every period from ``anchor`` to the latest sign-up, without gaps.

    Runners who signed up before ``anchor`` count towards the fleet size but not towards any period's sign-ups.
    """
    return _build_fleet_calendar(
        runners, runners.select(col("registration_date").alias("day")), anchor, days
    )


def _build_fleet_calendar(
    runners: DataFrame, activity_dates: DataFrame, anchor: date, days: int
) -> DataFrame:
    """Return sign-ups and fleet size for every period from ``anchor`` to the latest ``day`` in ``activity_dates``."""
    start_date = lit(anchor)
    period_signups = (
        runners.filter(isnotnull("registration_date"))
        .groupBy(
            greatest(period_start("registration_date", anchor, days), start_date).alias(
                "week_start"
            )
        )
        .agg(
            count_if(col("registration_date") >= start_date).alias("signups"),
            count("*").alias("arrivals"),
        )
    )
    calendar = activity_dates.agg(
        greatest(F.max("day"), start_date).alias("last")
    ).select(date_spine(start_date, col("last"), days).alias("week_start"))
    # An unpartitioned window is safe here because there is only one row per period.
    fleet_size = F.sum("arrivals").over(Window.orderBy("week_start"))
    return calendar.join(period_signups, "week_start", "left").select(
        "week_start",
        coalesce_zero("signups").alias("signups"),
        coalesce_zero(fleet_size).alias("fleet_size"),
    )


def fleet_workload(
    runners: DataFrame,
    deliveries: DataFrame,
    weeks: int = 4,
    anchor: date = FIRST_WEEK_START,
) -> DataFrame:
    """Count delivered orders over the trailing ``weeks`` at the end of each week, in total and per registered runner.

    The weeks run from ``anchor`` to the last sign-up or the last delivered pickup, whichever is later.
    """
    pickups = deliveries.filter(is_delivered()).select(
        to_date("pickup_time").alias("day")
    )
    calendar = _build_fleet_calendar(
        runners,
        pickups.union(runners.select("registration_date")),
        anchor,
        DAYS_PER_WEEK,
    )
    period_end = date_add("week_start", DAYS_PER_WEEK)
    periods = calendar.select(
        "week_start",
        date_sub(period_end, weeks * DAYS_PER_WEEK).alias("start"),
        period_end.alias("end"),
    )
    daily_counts = pickups.groupBy("day").count()
    trips = (
        range_join(daily_counts, periods, "day", "start", "end")
        .groupBy("week_start")
        .agg(F.sum("count").alias("trips"))
    )
    return (
        calendar.join(trips, "week_start", "left")
        .select("week_start", "fleet_size", coalesce_zero("trips").alias("trips"))
        .withColumn("trips_per_runner", try_divide("trips", "fleet_size"))
    )


def runner_scorecard(
    runners: DataFrame, deliveries: DataFrame, ratings: DataFrame
) -> DataFrame:
    """Return one row of performance metrics per registered or active runner.

    Distance, speed, duration and rating cover delivered orders only. Trips are pre-aggregated to one row per runner
    and duration. The exact median is computed from that histogram, so no single task holds all of a busy runner's
    trips.
    """
    delivered = is_delivered()
    histogram = (
        deliveries.filter(isnotnull("runner_id"))
        .join(aggregate_ratings(ratings), "order_id", "left")
        .groupBy(
            "runner_id", when(delivered, col("duration")).cast("long").alias("duration")
        )
        .agg(
            count_if(delivered).alias("trips"),
            count_if(~delivered).alias("cancelled"),
            count(when(delivered, col("distance"))).alias("measured_trips"),
            F.sum(when(delivered, col("distance"))).alias("km"),
            F.sum(when(delivered, col("rating_sum"))).alias("rating_sum"),
            F.sum(when(delivered, col("rating_count"))).alias("rating_count"),
        )
    )
    timed_trips = F.sum(when(isnotnull("duration"), col("trips")))
    runner_window = Window.partitionBy("runner_id")
    cumulative_trips = timed_trips.over(runner_window.orderBy("duration"))
    total_trips = timed_trips.over(runner_window)
    is_median_bin = (2 * (cumulative_trips - col("trips")) <= total_trips) & (
        2 * cumulative_trips >= total_trips
    )
    has_positive_duration = col("duration") > 0
    moving_km = F.sum(when(has_positive_duration, col("km"))).cast("double")
    moving_minutes = F.sum(
        when(has_positive_duration, col("duration") * col("measured_trips"))
    )
    performance = (
        histogram.withColumn("holds_middle", is_median_bin)
        .groupBy("runner_id")
        .agg(
            F.sum("trips").alias("delivered"),
            F.sum("cancelled").alias("cancelled"),
            F.sum("km").alias("total_km"),
            try_divide(moving_km * 60, moving_minutes).alias("speed_km_per_hour"),
            avg(when(col("holds_middle"), col("duration"))).alias("median_duration"),
            try_divide(F.sum("rating_sum"), F.sum("rating_count")).alias("mean_rating"),
        )
    )
    zero_filled_totals = {
        name: coalesce_zero(name) for name in ("delivered", "cancelled", "total_km")
    }
    return runners.join(performance, "runner_id", "full").withColumns(
        zero_filled_totals
    )


def runner_weekly_pay(
    deliveries: DataFrame,
    tariff: Tariff = STANDARD_TARIFF,
    anchor: date = FIRST_WEEK_START,
) -> DataFrame:
    """Return each runner's weekly pay for delivered kilometres, with a running total."""
    return (
        deliveries.filter(is_delivered() & _is_payable())
        .groupBy("runner_id", period_start("pickup_time", anchor).alias("week_start"))
        .agg(count("*").alias("trips"), F.sum("distance").alias("total_km"))
        .withColumn("pay", tariff.runner_pay(col("total_km")))
        .withColumn(
            "pay_to_date",
            F.sum("pay").over(Window.partitionBy("runner_id").orderBy("week_start")),
        )
    )


def compute_pay_adjustments(
    paid_deliveries: DataFrame,
    updates: DataFrame,
    tariff: Tariff = STANDARD_TARIFF,
    anchor: date = FIRST_WEEK_START,
) -> DataFrame:
    """Return the pay adjustments from upserting ``updates``, one row per order, into ``paid_deliveries``.

    Pay is keyed by order, runner and week. A trip that moves to another runner or week produces a reversal row and
    a new pay row. Only updated orders are compared, since the rest cannot have changed.
    """

    def build_pay_entries(deliveries: DataFrame, amount_col: str) -> DataFrame:
        week = period_start("pickup_time", anchor).alias("week_start")
        pay = tariff.runner_pay(col("distance"))
        return deliveries.filter(is_delivered() & _is_payable()).select(
            "order_id", "runner_id", week, pay.alias(amount_col)
        )

    return (
        build_pay_entries(
            paid_deliveries.join(updates, "order_id", "left_semi"), "paid"
        )
        .unionByName(build_pay_entries(updates, "due"), allowMissingColumns=True)
        .groupBy("order_id", "runner_id", "week_start")
        .agg(sum_or_zero("paid").alias("paid"), sum_or_zero("due").alias("due"))
        .withColumn("adjustment", col("due") - col("paid"))
        .filter(col("adjustment") != 0)
    )


def unpayable_deliveries(deliveries: DataFrame) -> DataFrame:
    """Return delivered orders that cannot be paid because the runner, pickup time or distance is null."""
    return deliveries.filter(is_delivered() & ~_is_payable())


def peak_concurrent_deliveries(deliveries: DataFrame) -> DataFrame:
    """Return each day's peak number of concurrent deliveries and the time it was first reached.

    Uses a sweep line: each trip emits +1 at pickup and -1 on arrival. Trips still in progress at midnight are
    carried over by an event at that instant, so each day can be processed independently.
    """
    trips = deliveries.filter(
        is_delivered() & isnotnull("pickup_time") & (col("duration") > 0)
    ).select(
        col("pickup_time").alias("start"),
        add_minutes(col("pickup_time"), col("duration")).alias("end"),
    )
    trip_events = trips.select(
        stack(lit(2), "start", lit(1), "end", lit(-1)).alias("instant", "change")
    )
    carryover_events = (
        trips.groupBy(
            to_date("start").alias("first_day"), to_date("end").alias("last_day")
        )
        .count()
        .select(
            date_spine(date_add("first_day", 1), col("last_day")).alias("day"), "count"
        )
        .select(
            col("day").cast("timestamp_ntz").alias("instant"),
            col("count").alias("change"),
        )
    )
    net_changes = (
        trip_events.unionByName(carryover_events)
        .groupBy("instant")
        .agg(F.sum("change").alias("change"))
        .withColumn("trip_date", to_date("instant"))
    )
    return (
        with_exclusive_running_sum(
            net_changes, ["trip_date"], "instant", hour("instant"), "change", "earlier"
        )
        .withColumn("on_road", col("earlier") + col("change"))
        .filter(col("on_road") > 0)
        .groupBy("trip_date")
        .agg(
            F.max("on_road").alias("peak_deliveries"),
            F.min(struct(-col("on_road"), "instant"))["instant"].alias("peak_time"),
        )
    )


def _is_payable() -> Column:
    return all_not_null("runner_id", "pickup_time", "distance")
