"""Test that streaming results match batch results regardless of micro-batch boundaries, arrival order and restarts."""

import os
import threading
import time
from datetime import datetime, timedelta

import pytest
from platewise.registry import discover_entry_points
from platewise.sources.stored import StoredTable, read_stored_table
from platewise.streaming.kitchen import stream_hourly_orders
from platewise.streaming.pickup_match import (
    PICKUPS_SCHEMA,
    match_pickups,
    stream_order_pickup_match,
)
from platewise.streaming.runner import STATE_STORE_DEFAULTS
from platewise.streaming.runner_success import stream_runner_success
from platewise.streaming.shifts import stream_runner_shifts
from tests.builders import to_multiset, collect_rows, write_tables

STREAMS = [
    entry_point
    for name, entry_point in discover_entry_points().items()
    if name.startswith("stream_")
]
STREAMED_TABLES = ("order_feed", "delivery_feed", "purchases", "deliveries")
SENT_AT = "2022-04-01 12:00:00"


def test_invalid_order_messages_are_quarantined_once(spark, tmp_path):
    null_id_message = (1, SENT_AT, None, 1, 1, SENT_AT)
    invalid_time_message = (2, SENT_AT, 7, 1, 1, "soon")
    input_dir = write_tables(
        tmp_path / "in",
        order_feed=[
            null_id_message,
            invalid_time_message,
            (3, SENT_AT, 7, 1, 1, SENT_AT),
        ],
    )
    stream_hourly_orders(spark, input_dir, str(tmp_path))
    hourly_df = stream_hourly_orders(
        spark, write_tables(input_dir, order_feed=[invalid_time_message]), str(tmp_path)
    )
    assert collect_rows(hourly_df) == [(datetime(2022, 4, 1, 12), 1, 1)]
    skipped_df = read_stored_table(spark, str(tmp_path), "skipped_order_messages")
    assert to_multiset(skipped_df.select("message_id", "order_time")) == to_multiset(
        [(1, SENT_AT), (2, "soon")]
    )
    assert all(spark.conf.get(key, None) is None for key in STATE_STORE_DEFAULTS)


def test_late_arriving_pickup_merges_two_shifts(spark, tmp_path):
    def run_stream(*deliveries):
        return to_multiset(
            stream_runner_shifts(
                spark,
                write_tables(tmp_path / "in", deliveries=deliveries),
                str(tmp_path),
            )
        )

    eight_am, ten_am, noon = (datetime(2022, 4, 1, hour) for hour in (8, 10, 12))
    assert run_stream((1, 9, eight_am, "1.5"), (2, 9, noon)) == to_multiset(
        [(9, eight_am, eight_am, 1, 1.5), (9, noon, noon, 1, 0)]
    )
    assert run_stream((3, 9, ten_am, "2.0")) == to_multiset(
        [(9, eight_am, noon, 3, 3.5)]
    )


def test_file_with_old_modification_time_is_processed(spark, tmp_path):
    input_dir = write_tables(tmp_path / "in", deliveries=[(1, 8, SENT_AT)])
    stream_runner_shifts(spark, input_dir, str(tmp_path))
    processed_files = set(tmp_path.glob("in/*/*"))
    write_tables(input_dir, deliveries=[(2, 9, SENT_AT)])
    (late_file,) = set(tmp_path.glob("in/*/*")) - processed_files
    os.utime(late_file, (1_000_000_000, 1_000_000_000))
    assert stream_runner_shifts(spark, input_dir, str(tmp_path)).count() == 2


def test_reassignment_removes_previous_runner_and_stale_message_is_ignored(
    spark, tmp_path
):
    def run_stream(message_id, hour, runner_id, cancellation):
        message = (
            message_id,
            datetime(2022, 4, 1, hour),
            7,
            runner_id,
            None,
            None,
            None,
            cancellation,
        )
        input_dir = write_tables(tmp_path / "in", delivery_feed=[message])
        return collect_rows(stream_runner_success(spark, input_dir, str(tmp_path)))

    assert run_stream(1, 10, None, "rain") == [(None, 1, 1, 0.0)]
    assert run_stream(2, 12, 5, " NaN ") == [(5, 1, 0, 100.0)]
    assert run_stream(3, 11, 6, "rain") == [(5, 1, 0, 100.0)]


def test_late_arriving_order_line_moves_match_window_to_earlier_pickup(spark, tmp_path):
    def run_stream(order_feed, delivery_feed):
        input_dir = write_tables(
            tmp_path / "in", order_feed=order_feed, delivery_feed=delivery_feed
        )
        return collect_rows(stream_order_pickup_match(spark, input_dir, str(tmp_path)))

    eight_am, ten_am, eleven_am, noon = (
        datetime(2022, 4, 1, hour) for hour in (8, 10, 11, 12)
    )
    assert (
        run_stream([], [(1, SENT_AT, 7, 1, eleven_am), (2, SENT_AT, 7, 1, noon)]) == []
    )
    assert run_stream([(1, SENT_AT, 7, 1, 1, noon)], []) == [(7, noon, noon, 0)]
    assert run_stream([(2, SENT_AT, 7, 1, 1, ten_am)], []) == [
        (7, ten_am, eleven_am, 3600)
    ]
    assert run_stream([(3, SENT_AT, 7, 1, 1, eight_am)], []) == [
        (7, eight_am, None, None)
    ]


def test_order_with_many_pickups_is_matched_across_hour_boundary(spark):
    # Daylight saving time skips 02:00-03:00 on this date in many time zones.
    order_time = datetime(2022, 3, 13, 1, 59, 59)
    pickup_offsets = {1: range(-43_197, 43_200, 10), 2: [-1, 3_600], 3: [3_601]}
    pickup_rows = [
        (order_id, order_time + timedelta(seconds=offset))
        for order_id in pickup_offsets
        for offset in pickup_offsets[order_id]
    ]
    orders_df = spark.createDataFrame(
        [(order_id, order_time) for order_id in pickup_offsets],
        "order_id bigint, order_time timestamp_ntz",
    )
    for max_wait_minutes, expected in [
        (60, {1: 3, 2: 3_600, 3: None}),
        (150, {1: 3, 2: 3_600, 3: 3_601}),
    ]:
        matched_df = match_pickups(
            orders_df,
            spark.createDataFrame(pickup_rows, PICKUPS_SCHEMA),
            max_wait_minutes,
        )
        assert to_multiset(
            matched_df.select("order_id", "wait_seconds")
        ) == to_multiset(list(expected.items()))


def test_stream_with_trigger_interval_runs_until_stopped(spark, tmp_path):
    shifts_table = StoredTable(spark, f"{tmp_path}/runner_shifts")

    def wait_for_version(version):
        deadline = time.monotonic() + 120
        while shifts_table.version() < version and time.monotonic() < deadline:
            time.sleep(0.2)

    input_dir = write_tables(tmp_path / "in", deliveries=[(1, 8, SENT_AT)])
    stream_thread = threading.Thread(
        target=stream_runner_shifts, args=(spark, input_dir, str(tmp_path), "1 second")
    )
    stream_thread.start()
    try:
        wait_for_version(1)
        write_tables(input_dir, deliveries=[(2, 9, SENT_AT)])
        wait_for_version(2)
    finally:
        for query in spark.streams.active:
            query.processAllAvailable()
            query.stop()
        stream_thread.join()
    assert to_multiset(shifts_table.read().select("runner_id")) == to_multiset(
        [(8,), (9,)]
    )
