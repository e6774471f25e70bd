"""Tests for result ordering and physical plan structure."""

import re
from pathlib import Path

import pytest

from platewise.definitions import load_sql_definitions
from platewise.registry import discover_entry_points
from platewise.settings import TASK_BYTES
from tests.builders import collect_rows, write_tables
from tests.comparison import connect_duckdb
from tests.executions import count_matching_nodes, executed_nodes, rows_shuffled

QUERIES = {
    name: query
    for name, query in discover_entry_points().items()
    if query.__module__.startswith("platewise.plans")
}

SORT_COLUMNS = {
    "customer_favourite_products": ["customer_id"],
    "pre_membership_spend": ["amount_spent"],
    "ordered_by_customer_product": ["customer_id", "pizza_name"],
    "delivered_by_change_status": ["customer_id", "change_on_pizza"],
    "items_by_hour": ["order_hour"],
    "orders_by_weekday": ["day_name"],
    "signups_by_period": ["week_start"],
    "avg_pickup_minutes": ["runner_id"],
    "delivery_speed": ["runner_id", "number_of_pickup"],
    "ingredient_usage": ["total_qty"],
    "rated_delivery_report": ["order_id"],
}

# These queries use the sign-up calendar, whose window is unpartitioned but processes only one row per week.
SINGLE_WINDOW_QUERIES = {"signup_week_calendar", "fleet_workload"}


@pytest.fixture
def plan_of(spark, tiny_dir, capsys):
    def explain(name, mode="simple"):
        QUERIES[name](spark, tiny_dir).explain(mode=mode)
        return capsys.readouterr().out

    return explain


@pytest.fixture
def nodes_of(spark, tiny_dir):
    def collect_executed_nodes(name):
        with executed_nodes(spark) as nodes:
            discover_entry_points()[name](spark, tiny_dir).collect()
        return nodes

    return collect_executed_nodes


@pytest.fixture
def rollup_of(spark, tmp_path_factory):
    """Return a factory that builds the revenue rollup from one delivered pizza per entry in `order_ids`."""

    def build_rollup(order_ids):
        input_dir = write_tables(
            tmp_path_factory.mktemp("orders"),
            order_lines=[
                (order_id, 1, 1, "2021-01-05 12:00:00") for order_id in order_ids
            ],
            deliveries=[(order_id,) for order_id in set(order_ids)],
            pizza_names=[(1, "Meatlovers")],
        )
        return QUERIES["revenue_rollup"](spark, input_dir)

    return build_rollup


@pytest.mark.parametrize("name", SORT_COLUMNS)
def test_sort_order_matches_sql_definition(spark, awkward_dir, name):
    result = QUERIES[name](spark, awkward_dir).toArrow()
    expected = (
        connect_duckdb(awkward_dir).sql(load_sql_definitions()[name]).to_arrow_table()
    )
    assert (
        result.select(SORT_COLUMNS[name]).to_pylist()
        == expected.select(SORT_COLUMNS[name]).to_pylist()
    )


@pytest.mark.parametrize("name", QUERIES)
def test_large_inputs_avoid_cross_joins_forced_broadcasts_and_unpartitioned_windows(
    plan_of, as_if_large, name
):
    plan = plan_of(name)
    assert not re.search("CartesianProduct|Broadcast|BatchEvalPython", plan)
    unpartitioned_window = re.search(
        r"Window .*\n.*Sort .*\n.*Exchange SinglePartition", plan
    )
    assert bool(unpartitioned_window) == (name in SINGLE_WINDOW_QUERIES)


def test_order_item_labels_do_not_shuffle(nodes_of):
    assert count_matching_nodes(nodes_of("order_item_labels"), "partitioning") == 0


def test_ingredient_lists_scan_order_lines_twice_and_shuffle_only_counts(
    nodes_of, plan_of
):
    nodes = nodes_of("order_ingredient_lists")
    assert count_matching_nodes(nodes, "FileScan.*exclusions") == 2
    assert count_matching_nodes(nodes, "Exchange .*partitioning") == 1
    assert "partitioning" not in plan_of("order_ingredient_lists")


def test_extreme_deliveries_use_counts_instead_of_rank_window(nodes_of, as_if_large):
    nodes = nodes_of("extreme_deliveries")
    assert count_matching_nodes(nodes, r"rank\(") == 0
    assert 0 < count_matching_nodes(nodes, "FileScan.*deliveries") <= 4


@pytest.mark.parametrize("orders", [10_000, 40_000])
def test_rollup_sorts_bounded_number_of_orders_per_task(
    spark, rollup_of, configure, orders
):
    configure(TASK_BYTES.key, 8 * 1024)
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    rollup_df = rollup_of(range(orders))
    with executed_nodes(spark) as nodes:
        assert ("total", None, None, orders, orders, 12 * orders, 0) in collect_rows(
            rollup_df
        )
    partition_counts = [
        int(count)
        for count in re.findall(
            r"Exchange hashpartitioning\(order_id.*, (\d+)\)", "\n".join(nodes)
        )
    ]
    assert orders / min(partition_counts) < 1_000
    assert len(partition_counts) == 2
    assert count_matching_nodes(nodes, "^Sort .*order_month") == 2


def test_rollup_pre_aggregates_skewed_order_before_shuffle(spark, rollup_of):
    assert ("total", None, None, 3, 100_002, 1_200_024, 0) in collect_rows(
        rollup_of([1, 2, *[3] * 100_000])
    )
    assert rows_shuffled(spark) < 100


@pytest.mark.parametrize("name", ["order_metrics_job", "delivery_report_job"])
def test_job_joins_order_lines_to_deliveries_once(nodes_of, as_if_large, name):
    assert count_matching_nodes(nodes_of(name), r"Join.* \[order_id") == 1


def test_hot_key_detection_runs_once_per_table_and_key(nodes_of, as_if_large):
    assert count_matching_nodes(nodes_of("runner_cancellations"), "^Sample") <= 2
    assert count_matching_nodes(nodes_of("runner_cancellations"), "^Sample") == 0


@pytest.mark.parametrize(
    "name", ["order_ingredient_lists", "frequent_product_sets", "lookalike_members"]
)
def test_query_leaves_no_unreferenced_intermediate_folders(spark, tiny_dir, name):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    existing_folders = set(checkpoint_dir.iterdir())
    input_files = " ".join(discover_entry_points()[name](spark, tiny_dir).inputFiles())
    assert all(
        folder.name in input_files
        for folder in set(checkpoint_dir.iterdir()) - existing_folders
    )


def test_menu_is_broadcast_based_on_size_but_members_are_not(plan_of, configure):
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    assert re.findall(
        r"BroadcastHashJoin \[(\w+)", plan_of("sales_with_membership")
    ) == ["product_id"]


def test_predicate_pushdown_and_column_pruning(plan_of):
    plan = plan_of("delivered_with_both_changes", "formatted")
    assert re.search(
        r"PushedFilters: \[.*IsNotNull\(exclusions\), IsNotNull\(extras\)", plan
    )
    assert re.search(r"PushedFilters: \[.*IsNull\(cancellation\)", plan)
    assert "ReadSchema: struct<order_id:bigint,pizza_id:bigint>" in plan_of(
        "delivered_revenue", "formatted"
    )
