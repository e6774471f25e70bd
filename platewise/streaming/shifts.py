"""Sessionize each runner's pickups into shifts separated by long breaks."""

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, floor, lit

from platewise.functions.clock import add_minutes, epoch_minute
from platewise.functions.nulls import all_not_null
from platewise.functions.numbers import sum_or_zero
from platewise.operators.columns import cast_output_types
from platewise.sources.folders import make_unique_path, materialize, scratch_folder
from platewise.sources.inputs import NewFileValidator, stream_table
from platewise.sources.stored import StoredTable
from platewise.streaming.runner import Flow, run_flows

MAX_BREAK_MINUTES = 120

SHIFT_KEY = ["runner_id", "first_pickup"]
SHIFTS_SCHEMA = "runner_id bigint, first_pickup timestamp_ntz, last_pickup timestamp_ntz, pickups bigint, total_km decimal(18,1)"


def build_shift_segments(
    deliveries: DataFrame, break_minutes: int = MAX_BREAK_MINUTES
) -> DataFrame:
    """Pre-aggregate pickups into one shift segment per runner and tumbling window of ``break_minutes``.

    No gap within a window can exceed ``break_minutes``, so its pickups belong to the same shift.
    Even the busiest runner has only a few segments per day.
    """
    pickups_df = deliveries.filter(all_not_null("runner_id", "pickup_time")).select(
        "runner_id",
        col("pickup_time").alias("first_pickup"),
        col("pickup_time").alias("last_pickup"),
        lit(1).alias("pickups"),
        col("distance").alias("total_km"),
    )
    return _aggregate_segments(
        pickups_df, floor(epoch_minute("first_pickup") / break_minutes)
    )


def merge_shift_segments(
    segments_df: DataFrame, break_minutes: int = MAX_BREAK_MINUTES
) -> DataFrame:
    """Merge each runner's segments into shifts where they overlap or are at most ``break_minutes`` apart."""
    runner_window = Window.partitionBy("runner_id").orderBy("first_pickup")
    max_previous_pickup = F.max("last_pickup").over(
        runner_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    flagged_df = segments_df.withColumn(
        "after_break",
        col("first_pickup") > add_minutes(max_previous_pickup, break_minutes),
    )
    return _aggregate_segments(flagged_df, count_if("after_break").over(runner_window))


def add_deliveries(
    shifts: StoredTable,
    deliveries: DataFrame,
    version: int,
    break_minutes: int = MAX_BREAK_MINUTES,
) -> None:
    """Merge a micro-batch with the stored shifts within ``break_minutes`` of each runner's pickup time range.

    A late-arriving pickup may extend a shift or merge two shifts.
    """
    with scratch_folder(shifts.spark, "shifts") as scratch_dir:
        segments_df = materialize(
            build_shift_segments(deliveries, break_minutes), scratch_dir, shifts.spark
        )
        time_bounds_df = segments_df.groupBy("runner_id").agg(
            add_minutes(F.min("first_pickup"), -break_minutes).alias("reach_from"),
            add_minutes(F.max("last_pickup"), break_minutes).alias("reach_to"),
        )
        affected_shifts_df = (
            shifts.read(version - 1)
            .filter(
                col("last_pickup") >= time_bounds_df.agg(F.min("reach_from")).scalar()
            )
            .join(time_bounds_df, "runner_id")
            .filter(
                (col("last_pickup") >= col("reach_from"))
                & (col("first_pickup") <= col("reach_to"))
            )
            .select(segments_df.columns)
        )
        merged_df = merge_shift_segments(
            segments_df.union(affected_shifts_df), break_minutes
        )
        shifts.merge(
            merged_df,
            SHIFT_KEY,
            removed=affected_shifts_df.join(merged_df, SHIFT_KEY, "left_anti"),
            version=version,
        )


def stream_runner_shifts(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Incrementally update each runner's shifts, including open shifts, as deliveries arrive."""
    output_dir = output_dir or make_unique_path(spark, "runner-shifts")
    shifts = StoredTable(spark, f"{output_dir}/runner_shifts", SHIFTS_SCHEMA)
    deliveries = stream_table(spark, input_dir, "deliveries")
    flows = [Flow("runner_shifts", deliveries, partial(add_deliveries, shifts))]
    run_flows(
        spark,
        output_dir,
        flows,
        NewFileValidator(spark, input_dir, "deliveries"),
        every,
    )
    return cast_output_types(shifts.read())


def _aggregate_segments(segments_df: DataFrame, group_key: Column) -> DataFrame:
    return (
        segments_df.withColumn("group", group_key)
        .groupBy("runner_id", "group")
        .agg(
            F.min("first_pickup").alias("first_pickup"),
            F.max("last_pickup").alias("last_pickup"),
            F.sum("pickups").alias("pickups"),
            sum_or_zero("total_km").cast("decimal(18,1)").alias("total_km"),
        )
        .drop("group")
    )
