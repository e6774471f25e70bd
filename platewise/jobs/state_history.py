"""Delivery state history (SCD Type 2), used to reproduce figures that were published before a correction."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull, isnull, lit, struct, zeroifnull

from platewise.jobs.feeds import append_new_messages, get_or_create_working_copy
from platewise.operators.columns import cast_output_types
from platewise.operators.joins import salted_join
from platewise.operators.ranking import latest_per_key
from platewise.operators.running import with_time_rank
from platewise.operators.skew import hot_keys
from platewise.sources.feeds import MESSAGE_ORDER, delivery_messages
from platewise.sources.folders import make_unique_path, materialize, scratch_folder
from platewise.sources.inputs import read_tables
from platewise.sources.stored import StoredTable

STATE_COLUMNS = ("runner_id", "pickup_time", "distance", "duration", "cancellation")
_KEY_COLUMNS = ["order_id", "version"]


def merge_state_history(
    feed: DataFrame, deliveries: DataFrame, output_dir: str
) -> DataFrame:
    """Merge a feed batch into the history table, which is initialized from ``deliveries``, and return the history.

    All messages are logged, including no-ops, since a late-arriving message may fall between two identical states.
    All versions of the orders in the batch are then recomputed, so batches can be replayed or arrive out of order.
    """
    spark = feed.sparkSession
    null_timestamp = lit(None).cast("timestamp_ntz")
    version_cols = (
        lit(1).cast("long").alias("version"),
        null_timestamp.alias("valid_from"),
        null_timestamp.alias("valid_to"),
    )
    history = get_or_create_working_copy(
        deliveries.select("order_id", *version_cols, *STATE_COLUMNS),
        f"{output_dir}/delivery_state_history",
    )
    keyed_feed = feed.filter(isnotnull("order_id"))
    messages = delivery_messages(keyed_feed).select(
        "order_id", *MESSAGE_ORDER, *STATE_COLUMNS
    )
    order_ids = keyed_feed[["order_id"]]
    message_log = StoredTable(
        spark, f"{output_dir}/delivery_message_log", messages.schema
    )
    append_new_messages(message_log, messages, keyed_feed)
    with scratch_folder(spark, "state-history") as scratch:
        existing = materialize(history.lookup(order_ids), scratch)
        updated = materialize(
            build_state_versions(
                existing.filter(isnull("valid_from")),
                message_log.lookup(order_ids),
                scratch,
            ),
            scratch,
        )
        history.merge(
            updated,
            _KEY_COLUMNS,
            removed=existing.join(updated, _KEY_COLUMNS, "left_anti"),
        )
    return history.read()


def build_state_versions(
    deliveries: DataFrame, messages: DataFrame, scratch: str
) -> DataFrame:
    """Return one row per order and ``version``: its ``deliveries`` row, if any, followed by each state change.

    Messages with the same order and timestamp are deduplicated, keeping the highest message id. States are ranked
    and self-joined on adjacent ranks, because a window would send all messages of a hot order to a single task.
    """
    state = struct(*STATE_COLUMNS).alias("state")
    initial = deliveries.select(
        "order_id", lit(None).cast("timestamp_ntz").alias("valid_from"), state
    )
    deduped = latest_per_key(messages, ["order_id", "sent_at"], ["message_id"])
    deduped = materialize(
        deduped.select("order_id", col("sent_at").alias("valid_from"), state), scratch
    )
    states = with_time_rank(deduped, "order_id", "valid_from", "step").unionByName(
        initial.withColumn("step", lit(0))
    )
    previous = states.select(
        "order_id", (col("step") + 1).alias("step"), col("state").alias("previous")
    )
    changes = states.join(previous, ["order_id", "step"], "left").filter(
        ~col("state").eqNullSafe(col("previous"))
    )
    changes = materialize(
        changes.filter(col("step") > 0).select(initial.columns), scratch
    )

    ranked = with_time_rank(changes, "order_id", "valid_from", "version")
    version_offsets = deliveries.select("order_id", lit(1).alias("head_start"))
    change_versions = salted_join(
        ranked,
        version_offsets,
        ["order_id"],
        "left",
        lambda: hot_keys(changes, "order_id"),
    )
    change_versions = change_versions.withColumn(
        "version", col("version") + zeroifnull("head_start")
    ).drop("head_start")
    versions = materialize(
        change_versions.unionByName(initial.withColumn("version", lit(1))), scratch
    )
    end_times = versions.select(
        "order_id",
        (col("version") - 1).alias("version"),
        col("valid_from").alias("valid_to"),
    )
    return versions.join(end_times, _KEY_COLUMNS, "left").select(
        *_KEY_COLUMNS, "valid_from", "valid_to", "state.*"
    )


def deliveries_as_of(history: DataFrame, as_of: datetime) -> DataFrame:
    """Return a snapshot of the deliveries table at the given wall-clock time, usable as input to any report."""
    as_of_ts = lit(as_of.isoformat()).cast("timestamp_ntz")
    has_started = isnull("valid_from") | (col("valid_from") <= as_of_ts)
    return history.filter(
        has_started & (isnull("valid_to") | (col("valid_to") > as_of_ts))
    ).select("order_id", *STATE_COLUMNS)


def delivery_state_history(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the state history of each delivery, with a validity interval for every version."""
    feed, deliveries = read_tables(spark, input_dir, "delivery_feed", "deliveries")
    return cast_output_types(
        merge_state_history(
            feed, deliveries, output_dir or make_unique_path(spark, "state-history")
        )
    )
