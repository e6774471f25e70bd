"""Test the approximate reports against exact results."""

import math
import re
from collections import Counter

import pytest

from platewise.jobs.marts import approx_active_customers
from platewise.plans.delivery import approx_pickup_quantiles
from platewise.plans.orders import approx_popular_variants
from tests.builders import to_multiset, collect_rows
from tests.comparison import connect_duckdb


@pytest.fixture(params=["awkward_dir", "small_dir", "empty_dir"])
def input_dir(request):
    return request.getfixturevalue(request.param)


def test_active_customer_counts_are_within_five_percent(spark, input_dir):
    periods_sql = """
        SELECT unnest(['day', 'month', 'all']), unnest([order_time::DATE, date_trunc('month', order_time)::DATE, NULL]),
            customer_id
        FROM order_lines WHERE order_time IS NOT NULL AND customer_id IS NOT NULL"""
    counts = connect_duckdb(input_dir).sql(
        f"SELECT #1, #2, count(DISTINCT customer_id) FROM ({periods_sql}) GROUP BY ALL"
    )
    exact = {(grain, start): count for grain, start, count in counts.fetchall()}
    result = collect_rows(approx_active_customers(spark, input_dir))
    assert len(result) == len(exact)
    assert {(grain, start): count for grain, start, count in result} == pytest.approx(
        exact, rel=0.05, abs=2
    )


def test_active_customers_reads_only_stored_sketches(spark, awkward_dir):
    files = approx_active_customers(spark, awkward_dir).inputFiles()
    assert files and all("daily_customer_sketches" in file for file in files)


def test_pickup_quantile_rank_error_is_within_half_a_percent(spark, input_dir):
    waits_by_hour = dict(
        connect_duckdb(input_dir)
        .sql(
            """SELECT hour(placed), list_sort(list(date_diff('second', placed, pickup_time)))
               FROM (SELECT order_id, min(order_time) AS placed FROM order_lines GROUP BY ALL)
               JOIN deliveries USING (order_id)
               WHERE cancellation IS NULL AND placed IS NOT NULL AND pickup_time IS NOT NULL GROUP BY ALL"""
        )
        .fetchall()
    )
    result = collect_rows(approx_pickup_quantiles(spark, input_dir))
    assert to_multiset([row[:2] for row in result]) == to_multiset(
        [(hour, len(waits)) for hour, waits in waits_by_hour.items()]
    )
    for hour, count, *estimates in result:
        for quantile, estimate in zip((0.5, 0.9, 0.99), estimates):
            min_rank = max(math.floor((quantile - 0.005) * count), 1)
            max_rank = min(math.ceil((quantile + 0.005) * count), count)
            assert (
                waits_by_hour[hour][min_rank - 1]
                <= estimate
                <= waits_by_hour[hour][max_rank - 1]
            )


def test_popular_variants_match_exact_counts(spark, input_dir):
    def normalize_ids(text):
        ids = {
            int(token)
            for token in (text or "").split(",")
            if re.fullmatch(" *[0-9]{1,18} *", token)
        }
        return ", ".join(map(str, sorted(ids)))

    lines = connect_duckdb(input_dir).sql(
        "SELECT pizza_id, exclusions, extras FROM order_lines WHERE pizza_id IS NOT NULL"
    )
    variants = [
        (pizza_id, normalize_ids(exclusions), normalize_ids(extras))
        for pizza_id, exclusions, extras in lines.fetchall()
    ]
    counts = Counter(variant for variant in variants if any(variant[1:]))
    expected = [
        (*variant, count)
        for variant, count in counts.items()
        if count * 500 >= counts.total()
    ]
    assert to_multiset(approx_popular_variants(spark, input_dir)) == to_multiset(
        expected
    )
