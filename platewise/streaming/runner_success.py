"""Streaming success rates per runner, updated as orders are cancelled, reinstated or reassigned."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, lit, when

from platewise.functions.feed_text import feed_text
from platewise.functions.numbers import percentage
from platewise.sources.feeds import MESSAGE_ORDER, get_newer_states
from platewise.sources.folders import make_unique_path, materialize, scratch_folder
from platewise.sources.inputs import NewFileValidator, stream_table
from platewise.sources.stored import StoredTable
from platewise.streaming.runner import Flow, run_flows

SUCCESS_RATES_SCHEMA = "runner_id bigint, order_count bigint, cancelled bigint, successful_delivery_percentage double"


def order_states(feed_df: DataFrame) -> DataFrame:
    """Extract the order's runner and cancellation status from each delivery message."""
    is_cancelled = feed_text("cancellation").isNotNull().alias("is_cancelled")
    return feed_df.filter(isnotnull("order_id")).select(
        "order_id", "runner_id", is_cancelled, *MESSAGE_ORDER
    )


def apply_states(
    states: StoredTable, rates: StoredTable, messages: DataFrame, version: int
) -> None:
    """Apply a micro-batch of ``order_states``, adding each newer state to its runner's counts and retracting the old one."""
    with scratch_folder(states.spark, "runner-success") as scratch_dir:
        stored_states_df = states.lookup(messages.select("order_id"), version - 1)
        changes_df = materialize(
            get_newer_states(messages, stored_states_df), scratch_dir, states.spark
        )
        deltas_df = _to_count_deltas(changes_df, 1).union(
            _to_count_deltas(changes_df.filter(isnotnull("old")).select("old.*"), -1)
        )
        previous_counts_df = rates.lookup(
            deltas_df.select("runner_id"), version - 1
        ).select(deltas_df.columns)
        delivered_count = col("order_count") - col("cancelled")
        updated_rates_df = (
            deltas_df.union(previous_counts_df)
            .groupBy("runner_id")
            .agg(
                F.sum("order_count").alias("order_count"),
                F.sum("cancelled").alias("cancelled"),
            )
            .withColumn(
                "successful_delivery_percentage",
                percentage(delivered_count, col("order_count")),
            )
        )
        has_orders = col("order_count") > 0
        states.merge(changes_df.drop("old"), ["order_id"], version=version)
        rates.merge(
            updated_rates_df.filter(has_orders),
            ["runner_id"],
            removed=updated_rates_df.filter(~has_orders),
            version=version,
        )


def stream_runner_success(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Incrementally update each order's latest state and each runner's success rate from the delivery feed."""
    output_dir = output_dir or make_unique_path(spark, "runner-success")
    messages = order_states(stream_table(spark, input_dir, "delivery_feed"))
    states = StoredTable(spark, f"{output_dir}/order_states", messages.schema)
    rates = StoredTable(spark, f"{output_dir}/runner_success", SUCCESS_RATES_SCHEMA)
    flows = [Flow("runner_success", messages, partial(apply_states, states, rates))]
    run_flows(
        spark,
        output_dir,
        flows,
        NewFileValidator(spark, input_dir, "delivery_feed"),
        every,
    )
    return rates.read()


def _to_count_deltas(states: DataFrame, sign: int) -> DataFrame:
    cancelled_delta = when(col("is_cancelled"), sign).otherwise(0)
    return states.select(
        "runner_id", lit(sign).alias("order_count"), cancelled_delta.alias("cancelled")
    )
