"""Streaming kitchen metrics computed from the raw order feed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_if, isnotnull, lit, stack, when

from platewise.functions.clock import hour_start
from platewise.functions.feed_text import feed_time
from platewise.operators.sizes import broadcast_if_small
from platewise.reports.ingredients import VARIANT_COLUMNS, compute_topping_quantities
from platewise.sources.feeds import deduplicate_messages
from platewise.sources.folders import make_unique_path
from platewise.sources.inputs import NewFileValidator, read_tables, stream_table
from platewise.sources.stored import StoredTable
from platewise.streaming.runner import Flow, make_upsert_writer, run_flows


def hourly_orders(messages: DataFrame) -> DataFrame:
    """Compute exact counts of pizzas and distinct orders per ``hour_start`` from a stream of messages.

    Streaming queries do not support distinct aggregations. Instead, each message is unpivoted into an order row and
    a pizza row, which are deduplicated and then counted. The state store holds one small entry per distinct row
    rather than one growing set per hour.
    """
    pizza_message_id = when(isnotnull("pizza_id"), col("message_id"))
    stacked_ids = stack(
        lit(2), lit(True), "order_id", lit(False), pizza_message_id
    ).alias("is_order", "id")
    return (
        messages.select("hour_start", stacked_ids)
        .filter(isnotnull("id"))
        .dropDuplicates()
        .groupBy("hour_start")
        .agg(
            count_if(~col("is_order")).alias("count_pizza"),
            count_if("is_order").alias("count_order"),
        )
    )


def ingredient_totals(
    feed: DataFrame, recipes: DataFrame, toppings: DataFrame
) -> DataFrame:
    """Compute the net quantity of each topping from a stream of order messages, ignoring duplicate messages."""
    pizzas = deduplicate_messages(
        feed.filter(isnotnull("order_id")).select("message_id", *VARIANT_COLUMNS)
    )
    totals = compute_topping_quantities(pizzas.withColumn("pizzas", lit(1)), recipes)
    joined_df = totals.join(broadcast_if_small(toppings), "topping_id")
    return joined_df.select(
        "topping_id", "topping_name", col("quantity").alias("total_qty")
    )


def stream_hourly_orders(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Maintain hourly pizza and order counts. Messages lacking an order ID or a parseable time are quarantined."""
    output_dir = output_dir or make_unique_path(spark, "hourly-orders")
    feed = stream_table(spark, input_dir, "order_feed")
    messages = feed.withColumn("hour_start", hour_start(feed_time("order_time")))
    is_valid = isnotnull("order_id") & feed_time("order_time").isNotNull()
    counts = hourly_orders(messages.filter(is_valid))
    hourly_table = StoredTable(spark, f"{output_dir}/hourly_orders", counts.schema)
    skipped_table = StoredTable(
        spark, f"{output_dir}/skipped_order_messages", feed.schema
    )
    flows = [
        Flow("hourly_orders", counts, make_upsert_writer(hourly_table, ["hour_start"])),
        Flow(
            "skipped_order_messages",
            deduplicate_messages(feed.filter(~is_valid)),
            skipped_table.append,
        ),
    ]
    run_flows(
        spark,
        output_dir,
        flows,
        NewFileValidator(spark, input_dir, "order_feed"),
        every,
    )
    return hourly_table.read()


def stream_ingredient_usage(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Maintain the total quantity of each topping as order messages arrive."""
    output_dir = output_dir or make_unique_path(spark, "ingredient-totals")
    dimension_dfs = read_tables(spark, input_dir, "pizza_recipes", "pizza_toppings")
    totals = ingredient_totals(
        stream_table(spark, input_dir, "order_feed"), *dimension_dfs
    )
    table = StoredTable(spark, f"{output_dir}/ingredient_totals", totals.schema)
    flows = [
        Flow("ingredient_totals", totals, make_upsert_writer(table, ["topping_id"]))
    ]
    run_flows(
        spark,
        output_dir,
        flows,
        NewFileValidator(spark, input_dir, "order_feed"),
        every,
    )
    return table.read()
