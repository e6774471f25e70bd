"""Publish the current orders and deliveries as plain tables for consumers that do not use this library."""

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, count_distinct, lit

from platewise.functions.clock import month_start
from platewise.jobs.feeds import load_order_feed, merge_delivery_feed
from platewise.jobs.steps import run_concurrently
from platewise.sources.catalog import Namespace
from platewise.sources.folders import make_unique_path
from platewise.sources.inputs import read_table, read_tables
from platewise.sources.schemas import SCHEMAS

_TIME_COLUMNS = {"order_lines": "order_time", "deliveries": "pickup_time"}


def publish_current_tables(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    namespace: str = "pizza_current",
) -> DataFrame:
    """Publish the order lines and deliveries, ingest the feeds, republish both tables, and return monthly counts.

    Each table is registered as ``NAMESPACE.TABLE`` in the catalog and stored at ``OUTPUT/NAMESPACE/TABLE.parquet``.
    A rerun never reverts to the historical data: readers see the last published version until the feeds are ingested.
    """
    order_feed, delivery_feed, lines, deliveries = read_tables(
        spark, input_dir, "order_feed", "delivery_feed", "order_lines", "deliveries"
    )
    output_dir = output_dir or make_unique_path(spark, "publish")
    catalog = Namespace(spark, namespace, f"{output_dir}/{namespace}")
    feed_loaders = {
        "order_lines": lambda: load_order_feed(order_feed, lines, output_dir)[0],
        "deliveries": lambda: merge_delivery_feed(
            delivery_feed, deliveries, output_dir
        ),
    }

    def refresh_table(table: str) -> DataFrame:
        if not catalog.is_published(table):
            catalog.publish(
                table, read_table(spark, f"{output_dir},{input_dir}", table)
            )
        catalog.publish(table, feed_loaders[table]().select(SCHEMAS[table].names))
        return _count_by_month(catalog.table(table), table)

    return reduce(
        DataFrame.union,
        run_concurrently(
            spark, {table: partial(refresh_table, table) for table in feed_loaders}
        ).values(),
    )


def _count_by_month(df: DataFrame, table: str) -> DataFrame:
    by_month = df.groupBy(
        lit(table).alias("table_name"),
        month_start(_TIME_COLUMNS[table]).alias("month_start"),
    )
    return by_month.agg(
        count("*").alias("row_count"), count_distinct("order_id").alias("order_count")
    )
