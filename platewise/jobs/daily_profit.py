"""Incrementally maintain a daily profit table from new orders, late-arriving order lines and delivery corrections."""

from collections.abc import Mapping, Sequence
from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, isnull, lit, struct, xxhash64

from platewise.functions.clock import month_start
from platewise.operators.columns import cast_output_types
from platewise.operators.pruning import filter_by_keys
from platewise.reports.pricing import daily_profit, order_ledger
from platewise.rules import STANDARD_TARIFF, Tariff
from platewise.sources.feeds import (
    LOADED,
    delivery_messages,
    get_newer_states,
    parse_order_messages,
    deduplicate_messages,
)
from platewise.sources.folders import make_unique_path, materialize, scratch_folder
from platewise.sources.inputs import read_tables
from platewise.sources.stored import StoredTable

_LINE_COLUMNS = ("order_id", "pizza_id", "order_time")
_TRIP_COLUMNS = ("order_id", "distance", "cancellation")
_FACT_COLUMNS = ("order_date", "revenue", "trip", "order_month")

_LEDGER_SCHEMA = (
    "order_id bigint, order_date date, revenue decimal(18,2),"
    " trip struct<delivered:boolean,distance:decimal(6,1)>, order_month date"
)
_ADDED_LINES_SCHEMA = "feed string, message_id bigint, order_id bigint, pizza_id bigint, order_time timestamp_ntz"
_CORRECTIONS_SCHEMA = "order_id bigint, distance decimal(6,1), cancellation string, sent_at timestamp_ntz, message_id bigint"
_PROGRESS_SCHEMA = "stale_days array<date>, settled_for string"


class DailyProfit:
    """Maintains the daily profit table, its underlying order ledger, and the messages ingested so far.

    An update finds the orders whose ledger rows changed and recomputes both their old and new order dates. It
    checkpoints those dates before modifying the ledger, and records a fingerprint of its sources on completion.
    This lets the next run recover from an interrupted one, regardless of which messages it receives. Call ``build``
    first in every run.
    """

    def __init__(
        self, spark: SparkSession, output_dir: str, tariff: Tariff = STANDARD_TARIFF
    ):
        self.spark = spark
        self.tariff = tariff
        self.days = StoredTable(spark, f"{output_dir}/daily_profit")
        self.ledger = StoredTable(spark, f"{output_dir}/order_ledger", _LEDGER_SCHEMA)
        self.added_lines = StoredTable(
            spark, f"{output_dir}/added_lines", _ADDED_LINES_SCHEMA
        )
        self.corrections = StoredTable(
            spark, f"{output_dir}/delivery_corrections", _CORRECTIONS_SCHEMA
        )
        self._progress = StoredTable(
            spark, f"{output_dir}/daily_profit_progress", _PROGRESS_SCHEMA
        )
        self._history: tuple[DataFrame, ...] = ()
        self._checksum = ""

    def build(
        self, order_lines: DataFrame, deliveries: DataFrame, pizza_names: DataFrame
    ) -> None:
        """Build the table from historical data. If it already exists, update only the dates whose data changed.

        Unchanged history is detected by checksum, which requires a scan but no shuffle.
        """
        self._history = (
            order_lines.select(*_LINE_COLUMNS),
            deliveries.select(*_TRIP_COLUMNS),
            pizza_names,
        )
        self._checksum = _checksum(self._history)
        if not self.days.version():
            orders = (
                self._orders()
                .hint("rebalance", "order_month")
                .sortWithinPartitions("order_month", "order_id")
            )
            self.days.replace(
                daily_profit(self.ledger.replace(orders, ["order_month"]), self.tariff)
            )
            self._note([], self._sources())
        elif self._noted()[1] != self._sources():
            self._update(self._orders(), self.ledger.read())

    def refresh(
        self,
        delivery_feed: DataFrame | None = None,
        order_feeds: Mapping[str, DataFrame] | None = None,
    ) -> list[date]:
        """Ingest feed messages and return the recomputed dates. Message ids are scoped to each named order feed."""
        order_id_dfs = [
            self._record_lines(feed_name, feed)
            for feed_name, feed in (order_feeds or {}).items()
        ]
        if delivery_feed is not None:
            order_id_dfs.append(self._record_corrections(delivery_feed))
        if not order_id_dfs:
            return []
        order_ids = reduce(DataFrame.union, order_id_dfs)
        return self._update(self._orders(order_ids), self.ledger.lookup(order_ids))

    def _record_lines(self, feed_name: str, feed: DataFrame) -> DataFrame:
        valid_df = (
            parse_order_messages(feed)
            .filter(col("status") == LOADED)
            .select("message_id", *_LINE_COLUMNS)
        )
        existing_df = self.added_lines.lookup(feed.select("message_id")).filter(
            col("feed") == feed_name
        )
        new_df = deduplicate_messages(valid_df).join(
            existing_df, "message_id", "left_anti"
        )
        self.added_lines.append(new_df.select(lit(feed_name).alias("feed"), "*"))
        return feed.select("order_id").dropna()

    def _record_corrections(self, feed: DataFrame) -> DataFrame:
        order_ids = feed.select("order_id").dropna()
        existing_df = self.corrections.lookup(order_ids)
        self.corrections.merge(
            get_newer_states(delivery_messages(feed), existing_df).select(
                existing_df.columns
            ),
            ["order_id"],
        )
        return order_ids

    def _orders(self, order_ids: DataFrame | None = None) -> DataFrame:
        """Compute ledger rows from the history and all ingested messages, optionally filtered to ``order_ids``."""
        order_lines, deliveries, pizza_names = self._history
        corrections = self.corrections.read().select(*_TRIP_COLUMNS)
        order_lines = order_lines.union(self.added_lines.read().select(*_LINE_COLUMNS))
        trips = deliveries.join(corrections, "order_id", "left_anti").union(corrections)
        if order_ids is not None:
            order_lines = filter_by_keys(order_lines, order_ids)
            trips = filter_by_keys(trips, order_ids)
        return order_ledger(order_lines, trips, pizza_names, self.tariff).withColumn(
            "order_month", month_start("order_date")
        )

    def _update(self, current_df: DataFrame, existing_df: DataFrame) -> list[date]:
        new, old = col("new"), col("old")
        joined_df = current_df.select(
            "order_id", struct(*_FACT_COLUMNS).alias("new")
        ).join(
            existing_df.select("order_id", struct(*_FACT_COLUMNS).alias("old")),
            "order_id",
            "full",
        )
        with scratch_folder(self.spark, "ledger-changes") as scratch_dir:
            changes_df = materialize(
                joined_df.filter(~new.eqNullSafe(old)), scratch_dir
            )
            new_dates, old_dates = changes_df.agg(
                collect_set("new.order_date"), collect_set("old.order_date")
            ).first()
            stale_dates = sorted({*self._noted()[0], *new_dates, *old_dates})
            if stale_dates:
                self._note(stale_dates, None)
                upserts_df = changes_df.filter(new.isNotNull()).select(
                    "order_id", "new.*"
                )
                self.ledger.merge(
                    upserts_df, ["order_id"], removed=changes_df.filter(new.isNull())
                )
                self._recompute(stale_dates, scratch_dir)
        self._note([], self._sources())
        return stale_dates

    def _recompute(self, dates: list[date], scratch_dir: str) -> None:
        """Recompute ``dates`` from their monthly ledger partitions, deleting dates that no longer have orders."""
        date_filter = col("order_date").isin(dates)
        months = sorted({day.replace(day=1) for day in dates})
        affected_df = self.ledger.read().filter(
            col("order_month").isin(months) & date_filter
        )
        recomputed_df = materialize(daily_profit(affected_df, self.tariff), scratch_dir)
        deletes_df = (
            self.days.read()
            .filter(date_filter)
            .join(recomputed_df, "order_date", "left_anti")
        )
        self.days.merge(recomputed_df, ["order_date"], removed=deletes_df)

    def _sources(self) -> str:
        return f"{self._checksum} {self.added_lines.version()} {self.corrections.version()} {self.tariff}"

    def _note(self, stale_dates: list[date], source_fingerprint: str | None) -> None:
        stale_dates_col = lit(stale_dates).cast("array<date>").alias("stale_days")
        fingerprint_col = lit(source_fingerprint).cast("string").alias("settled_for")
        self._progress.replace(
            self.spark.range(1, numPartitions=1).select(
                stale_dates_col, fingerprint_col
            )
        )

    def _noted(self) -> tuple[list[date], str | None]:
        return self._progress.read().first() or ([], None)


def daily_profit_refresh(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    tariff: Tariff = STANDARD_TARIFF,
) -> DataFrame:
    """Sync the daily profit table with the history, then recompute the dates affected by the delivery feed."""
    feed, *history = read_tables(
        spark, input_dir, "delivery_feed", "order_lines", "deliveries", "pizza_names"
    )
    profit = DailyProfit(
        spark, output_dir or make_unique_path(spark, "daily-profit"), tariff
    )
    profit.build(*history)
    profit.refresh(feed)
    return cast_output_types(profit.days.read())


def daily_profit_with_new_orders(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    tariff: Tariff = STANDARD_TARIFF,
) -> DataFrame:
    """Update the daily profit table from both feeds, then from the backfill, which may change an order's date."""
    order_feed, delivery_feed, backfill, *history = read_tables(
        spark,
        input_dir,
        "order_feed",
        "delivery_feed",
        "order_backfill",
        "order_lines",
        "deliveries",
        "pizza_names",
    )
    profit = DailyProfit(
        spark, output_dir or make_unique_path(spark, "daily-profit"), tariff
    )
    profit.build(*history)
    profit.refresh(delivery_feed, {"order_feed": order_feed})
    profit.refresh(order_feeds={"order_backfill": backfill})
    return cast_output_types(profit.days.read())


def _checksum(dfs: Sequence[DataFrame]) -> str:
    """Compute a checksum over all rows. ``xxhash64`` skips nulls, so each column's null flag is hashed too."""
    hash_dfs = (
        df.select(
            xxhash64(lit(index), *df.columns, *map(isnull, df.columns)).alias("hash")
        )
        for index, df in enumerate(dfs)
    )
    return str(
        reduce(DataFrame.union, hash_dfs)
        .agg(F.sum(col("hash").cast("decimal(38,0)")))
        .first()[0]
    )
