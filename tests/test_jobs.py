"""Test batch job outputs and their idempotency across interruptions, reruns and replays."""

from datetime import date
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import month

from platewise.definitions import load_sql_definitions
from platewise.jobs import audits, catalog_tables, feeds, marts, report_suites
from platewise.jobs.daily_profit import (
    DailyProfit,
    daily_profit_refresh,
    daily_profit_with_new_orders,
)
from platewise.jobs.publishing import publish_current_tables
from platewise.jobs.state_history import delivery_state_history
from platewise.plans.pricing import net_profit
from platewise.sources.inputs import read_table
from platewise.sources.schemas import SchemaError
from platewise.sources.stored import read_stored_table
from tests.builders import to_multiset, collect_rows, collect_scalar, write_tables
from tests.comparison import assert_matches_sql, connect_duckdb

SQL_DEFINITIONS = load_sql_definitions()
SENT_AT = "2022-04-01 12:00:00"
FEED_JOBS = [
    feeds.nightly_refresh_job,
    daily_profit_refresh,
    daily_profit_with_new_orders,
    delivery_state_history,
    publish_current_tables,
]


def get_expected_row_count(query_name, input_dir):
    return len(connect_duckdb(input_dir).sql(SQL_DEFINITIONS[query_name]))


def test_report_suite_includes_empty_reports(spark, empty_dir):
    assert [
        count
        for _, count in collect_rows(report_suites.loyalty_report_job(spark, empty_dir))
    ] == [0] * 12


def test_report_suite_fails_on_invalid_schema_before_writing(spark, tmp_path):
    input_dir = write_tables(
        tmp_path / "in", purchases=[(1, "2021-01-01", 1)], menu=[(1, "soup", 4)]
    )
    pq.write_table(pa.table({"customer_id": [1]}), tmp_path / "in" / "members.parquet")
    with pytest.raises(SchemaError, match="join_date"):
        report_suites.loyalty_report_job(spark, input_dir, str(tmp_path / "out"))
    assert not (tmp_path / "out").exists()


def test_pricing_job_is_idempotent(spark, awkward_rows, awkward_dir, tmp_path):
    reports = [
        "delivered_revenue",
        "revenue_with_extras",
        "rated_delivery_report",
        "net_profit",
    ]
    expected = {
        report: get_expected_row_count(report, awkward_dir) for report in reports
    } | {
        "runner_ratings": len(awkward_rows["runner_ratings"]),
        "pizza_names": len(awkward_rows["pizza_names"]) + 1,
        "pizza_recipes": len(awkward_rows["pizza_recipes"]) + 1,
    }
    for _ in range(2):
        assert (
            dict(
                collect_rows(
                    catalog_tables.pricing_and_ratings_job(
                        spark, awkward_dir, str(tmp_path)
                    )
                )
            )
            == expected
        )
    for report in reports:
        assert_matches_sql(
            read_stored_table(spark, str(tmp_path), report),
            SQL_DEFINITIONS[report],
            awkward_dir,
        )


def test_catalog_reload_overwrites_tables(spark, awkward_dir, empty_dir, tmp_path):
    profile = collect_rows(catalog_tables.catalog_load(spark, empty_dir, str(tmp_path)))
    assert len(profile) == 30 and {row[2:] for row in profile} == {(0, 0, 0)}
    for _ in range(2):
        catalog_tables.catalog_load(spark, awkward_dir, str(tmp_path))
    assert to_multiset(spark.table("restaurant.purchases")) == to_multiset(
        read_table(spark, awkward_dir, "purchases")
    )
    assert (
        spark.table("pizza_delivery.deliveries").schema
        == read_table(spark, awkward_dir, "deliveries").schema
    )
    catalog_profit = net_profit(spark, "catalog:restaurant,catalog:pizza_delivery")
    assert_matches_sql(catalog_profit, SQL_DEFINITIONS["net_profit"], awkward_dir)


def test_reports_run_on_refreshed_tables(spark, awkward_dir, tmp_path):
    metrics = {
        row.stage: row
        for row in feeds.nightly_refresh_job(
            spark, awkward_dir, str(tmp_path)
        ).collect()
    }
    assert (
        collect_scalar(net_profit(spark, f"{tmp_path},{awkward_dir}"))
        == metrics["after"].net_profit
    )
    assert (
        collect_scalar(net_profit(spark, f"{awkward_dir},{tmp_path}"))
        == metrics["before"].net_profit
    )
    assert metrics["after"].net_profit != metrics["before"].net_profit


def test_order_feed_replay_is_idempotent_and_quarantines_raw_values(spark, tmp_path):
    valid, same_payload, invalid = (
        (id_, SENT_AT, 7, 1, 1, SENT_AT, text)
        for id_, text in [(1, " 04,5"), (2, " 04,5"), (3, "4,")]
    )
    input_dir = write_tables(
        tmp_path / "in",
        order_feed=[valid, valid, same_payload, invalid, invalid],
        order_lines=[(5,), (5,)],
    )
    for _ in range(2):
        statuses = feeds.order_feed_load(spark, input_dir, str(tmp_path)).select(
            "message_id", "status"
        )
        assert to_multiset(statuses) == to_multiset(
            [(1, "loaded"), (2, "loaded"), (3, "bad_list")]
        )
    lines = read_stored_table(spark, str(tmp_path), "order_lines").select(
        "order_id", "exclusions"
    )
    assert to_multiset(lines) == to_multiset(
        [(5, None), (5, None), (7, "4, 5"), (7, "4, 5")]
    )
    quarantined = read_stored_table(spark, str(tmp_path), "quarantined_order_messages")
    assert collect_rows(quarantined.select("raw.exclusions", "status")) == [
        ("4,", "bad_list")
    ]


def test_invalid_delivery_messages_are_quarantined(spark, tmp_path):
    feed = [(1, SENT_AT, None, 4, SENT_AT, "2km"), (2, SENT_AT, 7, 4, "null", "7,5 km")]
    input_dir = write_tables(tmp_path / "in", delivery_feed=feed * 2, deliveries=[])
    output_dir = str(tmp_path)
    feeds.delivery_feed_clean(spark, input_dir, output_dir)
    malformed = read_stored_table(spark, output_dir, "unreadable_delivery_messages")
    assert collect_rows(malformed.select("raw.distance")) == [("7,5 km",)]
    for _ in range(2):
        assert collect_rows(
            feeds.delivery_upsert(spark, input_dir, output_dir).select("outcome")
        ) == [("inserted",)]
    assert collect_rows(
        read_stored_table(spark, output_dir, "quarantined_delivery_messages").select(
            "message_id"
        )
    ) == [(1,)]


def test_profit_refresh_updates_only_corrected_days_and_drops_empty_days(
    spark, table, tmp_path
):
    days = [date(2021, 1, 1), date(2021, 2, 1), date(2021, 3, 1)]
    profit = DailyProfit(spark, str(tmp_path))
    profit.build(
        table(
            "order_lines",
            *((order_id, 1, 1, f"{day} 12:00:00") for order_id, day in enumerate(days)),
        ),
        table("deliveries", *((order_id, 1, None, 10) for order_id in range(3))),
        table("pizza_names", (1, "Meatlovers")),
    )
    feed = table(
        "delivery_feed",
        (1, SENT_AT, 0, 1, None, None, None, "rain"),
        (2, SENT_AT, 1, 1, None, "20 km"),
    )
    assert profit.refresh(feed) == days[:2]
    assert to_multiset(profit.days.read()) == to_multiset(
        [(days[1], 1, 12, 6, 6), (days[2], 1, 12, 3, 9)]
    )


def test_audit_stores_each_violation_with_its_check_name(spark, awkward_dir, tmp_path):
    counts = dict(
        collect_rows(audits.input_quality_audit(spark, awkward_dir, str(tmp_path)))
    )
    violation_dfs = [
        read_stored_table(spark, str(tmp_path), table_dir.name)
        for table_dir in tmp_path.iterdir()
    ]
    assert {
        name: count
        for df in violation_dfs
        for name, count in collect_rows(df.groupBy("check_name").count())
    } == counts


def test_screening_accepts_at_most_one_rating_per_order(
    spark, awkward_rows, awkward_dir, tmp_path
):
    screened = audits.ratings_screening(spark, awkward_dir, str(tmp_path))
    assert sum(row.copies for row in screened.collect()) == len(
        awkward_rows["runner_ratings"]
    )
    assert set(
        to_multiset(
            read_stored_table(spark, str(tmp_path), "accepted_ratings").select(
                "order_id"
            )
        ).values()
    ) == {1}


def test_order_facts_are_partitioned_by_month(spark, awkward_dir, tmp_path):
    facts = marts.order_fact_table(spark, awkward_dir, str(tmp_path))
    (march_partition,) = Path(tmp_path).glob("order_facts/*/order_month=2021-03-01")
    march_orders = facts.filter(month("order_time") == 3).select("order_id")
    assert to_multiset(
        spark.read.parquet(str(march_partition)).select("order_id")
    ) == to_multiset(march_orders)


def test_every_delivered_trip_is_paid_once_or_quarantined(
    spark, awkward_rows, awkward_dir, tmp_path
):
    marts.runner_weekly_pay(spark, awkward_dir, str(tmp_path))
    paid_count = sum(
        row.trips
        for row in marts.runner_weekly_pay(spark, awkward_dir, str(tmp_path)).collect()
    )
    unpayable_count = read_stored_table(
        spark, str(tmp_path), "unpayable_deliveries"
    ).count()
    assert unpayable_count > 0
    assert paid_count + unpayable_count == sum(
        row[-1] is None for row in awkward_rows["deliveries"]
    )
