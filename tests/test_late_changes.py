"""Example-based tests for jobs that process new orders, late-arriving order lines and corrections."""

from datetime import date, datetime

import pyarrow.parquet as pq
import pytest

from platewise.jobs.catalog_tables import append_ratings, rebuild_ratings
from platewise.jobs.daily_profit import DailyProfit, daily_profit_refresh
from platewise.jobs.feeds import nightly_refresh_job
from platewise.jobs.marts import runner_pay_adjustments
from platewise.jobs.publishing import publish_current_tables
from platewise.jobs.state_history import deliveries_as_of, merge_state_history
from platewise.sources.catalog import Namespace
from platewise.sources.schemas import SCHEMAS
from tests.builders import to_multiset, collect_rows, write_tables
from tests.stops import InjectedFailure, stop_at_write

JANUARY, FEBRUARY, MARCH = (date(2021, month, 1) for month in (1, 2, 3))
NOON, ONE, TWO, THREE = (datetime(2022, 4, 1, hour) for hour in (12, 13, 14, 15))

# Order 1 receives a late-arriving line dated January, and order 2 is new.
BASE_TABLES = {
    "pizza_names": [(1, "Meatlovers")],
    "order_lines": [(1, 1, 1, f"{FEBRUARY} 12:00:00")],
    "deliveries": [(1, 7, f"{FEBRUARY} 12:10:00", 10)],
    "order_feed": [
        (1, NOON, 1, 1, 1, f"{JANUARY} 12:00:00"),
        (2, NOON, 2, 1, 1, f"{MARCH} 12:00:00"),
    ],
    "delivery_feed": [(1, NOON, 2, 7, f"{MARCH} 12:10:00", "20km")],
}


def test_profit_refresh_picks_up_nightly_refresh_changes(spark, tmp_path):
    input_dir = write_tables(tmp_path / "in", **BASE_TABLES)
    output_dir = str(tmp_path)
    assert collect_rows(daily_profit_refresh(spark, input_dir, output_dir)) == [
        (FEBRUARY, 1, 12, 3, 9)
    ]
    nightly_refresh_job(spark, input_dir, output_dir)
    refreshed = daily_profit_refresh(spark, f"{output_dir},{input_dir}", output_dir)
    assert sorted(collect_rows(refreshed)) == [
        (JANUARY, 1, 24, 3, 21),
        (MARCH, 1, 12, 6, 6),
    ]


@pytest.mark.parametrize(
    "write", [1, 2, 3, 4], ids=["lines", "stale days", "ledger", "days"]
)
def test_backdated_order_is_removed_from_old_day_after_failure_at_any_write(
    spark, table, tmp_path, write
):
    base_dfs = [
        table(name, *BASE_TABLES[name])
        for name in ("order_lines", "deliveries", "pizza_names")
    ]
    failed_job = DailyProfit(spark, str(tmp_path))
    restarted_job = DailyProfit(spark, str(tmp_path))
    failed_job.build(*base_dfs)
    with stop_at_write(tmp_path, write, finished=True), pytest.raises(InjectedFailure):
        failed_job.refresh(
            order_feeds={"order_feed": table("order_feed", *BASE_TABLES["order_feed"])}
        )
    restarted_job.build(*base_dfs)
    assert collect_rows(restarted_job.days.read()) == [(JANUARY, 1, 24, 3, 21)]


def test_published_tables_are_plain_parquet_with_only_current_rows(spark, tmp_path):
    input_dir = write_tables(tmp_path / "in", **BASE_TABLES)
    for _ in range(2):
        publish_current_tables(spark, input_dir, str(tmp_path), namespace="shop")
        for name, order_ids in (("order_lines", [1, 1, 2]), ("deliveries", [1, 2])):
            arrow_table = pq.read_table(tmp_path / "shop" / f"{name}.parquet")
            assert (
                arrow_table.column_names == SCHEMAS[name].names
                and sorted(arrow_table["order_id"].to_pylist()) == order_ids
            )
            catalog_df = spark.table(f"shop.{name}")
            assert catalog_df.schema == SCHEMAS[name] and catalog_df.count() == len(
                order_ids
            )


def test_late_message_splits_version_and_superseding_message_merges_it_back(
    table, tmp_path
):
    def merge(*messages):
        return merge_state_history(
            table("delivery_feed", *messages),
            table("deliveries", (1, 7)),
            str(tmp_path),
        )

    def collect_versions(history):
        return sorted(
            collect_rows(
                history.select("version", "valid_from", "valid_to", "runner_id")
            )
        )

    initial_versions = [(1, None, ONE, 7), (2, ONE, None, 8)]
    assert (
        collect_versions(merge((1, NOON, 1, 7), (2, ONE, 1, 8), (3, THREE, 1, 8)))
        == initial_versions
    )
    history = merge((4, TWO, 1, 9))
    assert collect_versions(history) == [
        (1, None, ONE, 7),
        (2, ONE, TWO, 8),
        (3, TWO, THREE, 9),
        (4, THREE, None, 8),
    ]
    assert [
        deliveries_as_of(history, timestamp).first().runner_id
        for timestamp in (NOON, TWO)
    ] == [7, 9]
    assert collect_versions(merge((5, TWO, 1, 8))) == initial_versions


def test_pay_adjustments_increase_reassign_or_reverse_pay(spark, tmp_path):
    pickup = "2021-01-07 12:00:00"
    updates = [
        (1, 7, pickup, "20"),
        (2, 8, pickup, "10"),
        (3, 7, pickup, "10", None, "rain"),
        (4, 7, pickup, "10 km"),
    ]
    feed = [(message_id, NOON, *update) for message_id, update in enumerate(updates)]
    input_dir = write_tables(
        tmp_path,
        deliveries=[(order_id, 7, pickup, 10) for order_id in range(1, 6)],
        delivery_feed=feed,
    )
    for _ in range(2):
        assert sorted(
            collect_rows(runner_pay_adjustments(spark, input_dir, f"{tmp_path}/out"))
        ) == [
            (1, 7, JANUARY, 3, 6, 3),
            (2, 7, JANUARY, 3, 0, -3),
            (2, 8, JANUARY, 0, 3, 3),
            (3, 7, JANUARY, 3, 0, -3),
        ]


def test_append_ratings_keeps_all_rows_and_existing_files(spark, table, tmp_path):
    namespace = Namespace(spark, "appending", str(tmp_path))
    original_files = set(
        rebuild_ratings(
            namespace, table("runner_ratings", (1, 5), (None, None))
        ).inputFiles()
    )
    batch = table("runner_ratings", (1, 5), (2, 9), (2, 9), (None, None)).select(
        "ratings", "order_id"
    )
    assert to_multiset(append_ratings(namespace, batch)) == to_multiset(
        [(1, 5, 1, 2), (2, 9, 0, 2), (None, None, 1, 2)]
    )
    assert to_multiset(append_ratings(namespace, batch)) == to_multiset(
        [(1, 5, 2, 3), (2, 9, 2, 4), (None, None, 2, 3)]
    )
    assert original_files <= set(spark.table("appending.runner_ratings").inputFiles())
