"""Jobs that ingest the raw feeds.

The first run against an output directory creates a working copy of the historical data there. Each run then applies
only new messages to that copy, so ingestion is idempotent and independent of batching and arrival order.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnull, lit, when

from platewise.jobs.steps import run_concurrently
from platewise.operators.columns import cast_output_types
from platewise.reports.pricing import headline_figures
from platewise.rules import STANDARD_TARIFF, Tariff
from platewise.sources.feeds import (
    LOADED,
    MESSAGE_ORDER,
    delivery_messages,
    get_newer_states,
    parse_order_messages,
    deduplicate_messages,
)
from platewise.sources.folders import make_unique_path
from platewise.sources.inputs import read_table, read_tables
from platewise.sources.stored import StoredTable, store


def load_order_feed(
    feed: DataFrame, order_lines: DataFrame, output_dir: str
) -> tuple[DataFrame, DataFrame]:
    """Append valid messages to the working copy of ``order_lines`` and quarantine the rest. Returns both tables.

    Appended lines keep their ``message_id``, so a single write both adds a line and marks its message as processed.
    """
    messages = parse_order_messages(feed)
    is_valid = col("status") == LOADED

    def append_lines() -> DataFrame:
        table = get_or_create_working_copy(
            order_lines.withColumn("message_id", lit(None).cast("long")),
            f"{output_dir}/order_lines",
        )
        return append_new_messages(
            table,
            messages.filter(is_valid).select(*order_lines.columns, "message_id"),
            feed,
        )

    def quarantine() -> DataFrame:
        return _quarantine(
            messages.filter(~is_valid), f"{output_dir}/quarantined_order_messages", feed
        )

    return tuple(
        run_concurrently(
            feed.sparkSession, {"lines": append_lines, "quarantine": quarantine}
        ).values()
    )


def merge_delivery_feed(
    feed: DataFrame, deliveries: DataFrame, output_dir: str
) -> DataFrame:
    """Upsert each order's latest message into the working copy of ``deliveries``, and return that table.

    Each row records the timestamp and id of its source message, and its ``outcome`` relative to the history.
    """
    messages = delivery_messages(feed)

    def upsert() -> DataFrame:
        null_metadata = {
            name: lit(None).cast(messages.schema[name].dataType)
            for name in MESSAGE_ORDER
        }
        history_df = deliveries.withColumns(null_metadata | {"outcome": lit("kept")})
        table = get_or_create_working_copy(history_df, f"{output_dir}/deliveries")
        existing_df = table.lookup(feed.select("order_id").dropna())
        outcome = when(col("old.outcome") != "inserted", "replaced").otherwise(
            "inserted"
        )
        table.merge(
            get_newer_states(messages, existing_df)
            .withColumn("outcome", outcome)
            .select(history_df.columns),
            ["order_id"],
        )
        return table.read()

    def quarantine() -> DataFrame:
        null_key_df = feed.filter(isnull("order_id"))
        return _quarantine(
            null_key_df, f"{output_dir}/quarantined_delivery_messages", null_key_df
        )

    return run_concurrently(
        feed.sparkSession, {"merge": upsert, "quarantine": quarantine}
    )["merge"]


def order_feed_load(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the order feed and return the stored record and status of each of its messages."""
    feed, order_lines = read_tables(spark, input_dir, "order_feed", "order_lines")
    loaded_df, quarantined_df = load_order_feed(
        feed, order_lines, output_dir or make_unique_path(spark, "order-feed")
    )
    columns = ["message_id", *order_lines.columns, "status"]
    messages = (
        loaded_df.withColumn("status", lit(LOADED))
        .select(columns)
        .union(quarantined_df.select(columns))
    )
    return messages.join(
        feed.select("message_id").distinct(), "message_id", "left_semi"
    )


def delivery_feed_clean(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the delivery feed as typed rows, and separately save the raw text of messages with unparseable fields."""
    messages = delivery_messages(
        deduplicate_messages(read_table(spark, input_dir, "delivery_feed"))
    )
    output_dir = output_dir or make_unique_path(spark, "delivery-feed")
    has_parse_errors = col("unreadable_fields") > 0
    stored_df = store(
        messages.withColumn("raw", when(has_parse_errors, col("raw"))),
        output_dir,
        "delivery_messages",
    )
    store(
        stored_df.filter(has_parse_errors), output_dir, "unreadable_delivery_messages"
    )
    return cast_output_types(stored_df.drop("raw"))


def delivery_upsert(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert the delivery feed and return each order's current row with its outcome: kept, replaced or inserted."""
    feed, deliveries = read_tables(spark, input_dir, "delivery_feed", "deliveries")
    merged_df = merge_delivery_feed(
        feed, deliveries, output_dir or make_unique_path(spark, "upsert")
    )
    return cast_output_types(merged_df.select(*deliveries.columns, "outcome"))


def nightly_refresh_job(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    tariff: Tariff = STANDARD_TARIFF,
) -> DataFrame:
    """Ingest both feeds, then write the summary metrics from before and after ingestion."""
    order_feed, delivery_feed, order_lines, deliveries, pizza_names = read_tables(
        spark,
        input_dir,
        "order_feed",
        "delivery_feed",
        "order_lines",
        "deliveries",
        "pizza_names",
    )
    output_dir = output_dir or make_unique_path(spark, "nightly")
    ingest_steps = {
        "lines": lambda: load_order_feed(order_feed, order_lines, output_dir)[0],
        "deliveries": lambda: merge_delivery_feed(
            delivery_feed, deliveries, output_dir
        ),
    }
    updated_tables = run_concurrently(spark, ingest_steps)
    before_df = headline_figures(order_lines, deliveries, pizza_names, tariff).select(
        lit("before").alias("stage"), "*"
    )
    after_df = headline_figures(*updated_tables.values(), pizza_names, tariff).select(
        lit("after").alias("stage"), "*"
    )
    return store(
        cast_output_types(before_df.union(after_df)), output_dir, "headline_figures"
    )


def get_or_create_working_copy(history_df: DataFrame, path: str) -> StoredTable:
    """Return the table at ``path``, initializing it from ``history_df`` if it does not exist yet."""
    table = StoredTable(history_df.sparkSession, path, history_df.schema)
    if not table.version():
        table.replace(history_df)
    return table


def _quarantine(messages: DataFrame, path: str, feed: DataFrame) -> DataFrame:
    return append_new_messages(
        StoredTable(messages.sparkSession, path, messages.schema), messages, feed
    )


def append_new_messages(
    table: StoredTable, messages: DataFrame, feed: DataFrame
) -> DataFrame:
    """Deduplicate ``messages``, append those whose ``message_id`` is not already stored, and return the table."""
    existing_df = table.lookup(feed.select("message_id"))
    table.append(
        deduplicate_messages(messages).join(existing_df, "message_id", "left_anti")
    )
    return table.read()
