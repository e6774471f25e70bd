"""Tests for input readers and for the stored tables and folders that jobs write."""

from pathlib import Path
from types import SimpleNamespace

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from platewise.settings import COMPACT_AFTER_CHANGES
from platewise.sources.catalog import Namespace
from platewise.sources.folders import (
    ManagedFolder,
    materialize,
    scratch_folder,
    get_shared_root,
)
from platewise.sources.inputs import NewFileValidator, read_table, stream_table
from platewise.sources.schemas import SCHEMAS, SchemaError
from platewise.sources.stored import StoredTable
from platewise.streaming.runner import Flow, run_flows
from tests.builders import build_arrow_table, to_multiset, collect_rows, write_tables
from tests.executions import rows_scanned
from tests.stops import InjectedFailure, stop_at_write


@pytest.fixture
def ratings(table):
    return lambda *rows: table("runner_ratings", *rows)


@pytest.mark.parametrize("read", [read_table, stream_table])
def test_missing_or_mistyped_column_raises_schema_error(spark, tmp_path, read):
    pq.write_table(
        pa.table({"product_id": ["1"], "product_name": ["soup"]}),
        tmp_path / "menu.parquet",
    )
    with pytest.raises(
        SchemaError, match="product_id is string, not bigint; price is missing"
    ):
        read(spark, str(tmp_path), "menu")


@pytest.mark.parametrize("read", [read_table, stream_table])
def test_table_missing_from_all_sources_raises_file_not_found(spark, tmp_path, read):
    with pytest.raises(FileNotFoundError, match="menu"):
        read(spark, f"{tmp_path},catalog:nowhere", "menu")


@pytest.mark.parametrize(
    "column", ["cancellation", "pickup_time", "distance", "duration", "runner_id"]
)
def test_missing_column_in_later_file_raises_schema_error(spark, tmp_path, column):
    input_dir = write_tables(tmp_path / "a b+c", deliveries=[(1,)])
    pq.write_table(
        build_arrow_table("deliveries", [(2,)]).drop(column),
        f"{input_dir}/deliveries.parquet/z.parquet",
    )
    with pytest.raises(SchemaError, match=f"{column} is missing"):
        read_table(spark, input_dir, "deliveries")


@pytest.mark.parametrize("wrong", [pa.string(), pa.int32()])
def test_mistyped_column_in_later_file_raises_schema_error(spark, tmp_path, wrong):
    input_dir = write_tables(tmp_path, members=[(1,)])
    mistyped_table = build_arrow_table("members", [(2,)]).set_column(
        0, "customer_id", pa.array([2]).cast(wrong)
    )
    pq.write_table(mistyped_table, f"{input_dir}/members.parquet/z.parquet")
    with pytest.raises(SchemaError, match="different types"):
        read_table(spark, input_dir, "members")


def test_extreme_values_and_all_null_columns_pass_schema_validation(spark, tmp_path):
    input_dir = write_tables(
        tmp_path,
        files=2,
        deliveries=[(1, None, "9999-12-30 00:00:00", "-99998.7"), (2,)],
    )
    assert read_table(spark, input_dir, "deliveries").count() == 2


def test_new_file_with_invalid_schema_fails_stream_before_write(spark, tmp_path):
    input_dir = write_tables(tmp_path, members=[(1,)])
    written_batches = []
    flow = Flow(
        "members",
        stream_table(spark, input_dir, "members"),
        lambda *batch: written_batches.append(batch),
    )
    validator = NewFileValidator(spark, input_dir, "members")
    pq.write_table(
        pa.table({"customer_id": [2]}), f"{input_dir}/members.parquet/z.parquet"
    )
    with pytest.raises(SchemaError, match="join_date is missing"):
        run_flows(spark, input_dir, [flow], validator)
    assert not written_batches


def test_lookup_with_outlier_key_scans_small_fraction_of_large_table(spark, tmp_path):
    stored_table = StoredTable(spark, str(tmp_path))
    stored_table.merge(
        spark.range(1_000_000, numPartitions=2).selectExpr(
            "id * 7 % 1000000 AS id", "id AS value"
        ),
        ["id"],
    )
    matched_df = stored_table.lookup(
        spark.range(999_900, 1_000_000).union(spark.range(5, 6))
    )
    assert len(matched_df.collect()) == 101
    assert 0 < rows_scanned(spark) < 100_000


def test_columns_are_resolved_by_name_and_modified_file_is_revalidated(spark, tmp_path):
    path = tmp_path / "runner_ratings.parquet"
    pq.write_table(
        pa.table(
            {"note": ["x"], "ratings": pa.array([4], pa.int32()), "order_id": [9]}
        ),
        path,
    )
    assert collect_rows(read_table(spark, str(tmp_path), "runner_ratings")) == [(9, 4)]
    pq.write_table(pa.table({"order_id": [9]}), path)
    with pytest.raises(SchemaError):
        read_table(spark, str(tmp_path), "runner_ratings")


def test_scratch_folder_is_created_in_checkpoint_dir_and_removed_on_exit(spark):
    with scratch_folder(spark, "trial") as scratch_dir:
        assert materialize(spark.range(3), scratch_dir).count() == 3
        assert Path(scratch_dir).parent == Path(spark.conf.get("spark.checkpoint.dir"))
    assert not Path(scratch_dir).exists()


def test_shared_root_requires_checkpoint_dir_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_root(SimpleNamespace(sparkContext=spark_context, conf={}))


def test_reading_unwritten_table_raises_unless_schema_is_given(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        StoredTable(spark, str(tmp_path)).read()
    assert StoredTable(spark, str(tmp_path), "id bigint").read().isEmpty()


def test_replace_does_not_affect_existing_readers(spark, ratings, tmp_path):
    stored_table = StoredTable(spark, str(tmp_path))
    previous_df = stored_table.replace(ratings((1, 1), (1, 1)))
    stored_table.replace(ratings((2, 2)))
    assert collect_rows(stored_table.read()) == [(2, 2)]
    assert collect_rows(previous_df) == [(1, 1), (1, 1)]


def test_interrupted_write_is_not_committed(spark, ratings, tmp_path):
    stored_table = StoredTable(spark, str(tmp_path))
    stored_table.replace(ratings((1, 1)))
    with stop_at_write(tmp_path, 1, finished=False), pytest.raises(InjectedFailure):
        stored_table.append(ratings((2, 2)))
    assert collect_rows(stored_table.read()) == [(1, 1)]
    stored_table.append(ratings((3, 4)).select("ratings", "order_id"))
    assert to_multiset(stored_table.read()) == to_multiset([(1, 1), (3, 4)])


@pytest.mark.parametrize("compact_after", [2, 32])
def test_merge_upserts_and_deletes_rows(
    spark, ratings, configure, tmp_path, compact_after
):
    configure(COMPACT_AFTER_CHANGES.key, compact_after)
    stored_table = StoredTable(spark, str(tmp_path))
    stored_table.merge(ratings((1, 1), (2, 1), (3, 1), (None, 1)), ["order_id"])
    stored_table.merge(
        ratings((2, 2), (None, 2), (4, 2)), ["order_id"], removed=ratings((1,))
    )
    stored_table.merge(ratings((1, 3)), ["order_id"], removed=ratings((4,)))
    stored_table.merge(ratings((2, 4)), ["order_id"])
    reopened_table = StoredTable(spark, str(tmp_path))
    assert to_multiset(reopened_table.read()) == to_multiset(
        [(1, 3), (2, 4), (3, 1), (None, 2)]
    )
    assert to_multiset(reopened_table.read(2)) == to_multiset(
        [(2, 2), (3, 1), (4, 2), (None, 2)]
    )
    keys_df = ratings((1,), (3,), (3,), (None,)).select("order_id")
    assert to_multiset(reopened_table.lookup(keys_df)) == to_multiset(
        [(1, 3), (3, 1), (None, 2)]
    )
    assert reopened_table.lookup(ratings().select("order_id")).isEmpty()
    assert len(reopened_table.superseded_folders()) == (3 if compact_after == 2 else 0)


def test_long_running_writer_deletes_only_its_own_superseded_folders(
    spark, ratings, configure, tmp_path
):
    configure(COMPACT_AFTER_CHANGES.key, 2)
    StoredTable(spark, str(tmp_path)).replace(ratings((0, 5)))
    spark.range(1).write.parquet(f"{tmp_path}/someone-elses")
    existing_folders = set(tmp_path.iterdir())
    writer = StoredTable(spark, str(tmp_path))
    for order_id in range(1, 9):
        writer.append(ratings((order_id, 5)))
    assert to_multiset(writer.read()) == to_multiset(
        [(order_id, 5) for order_id in range(9)]
    )
    assert existing_folders <= set(tmp_path.iterdir())
    retained_versions = sorted(
        int(folder.name[:10]) for folder in set(tmp_path.iterdir()) - existing_folders
    )
    assert retained_versions == [7, 8, 9, 9]
    with pytest.raises(FileNotFoundError, match="version 4"):
        writer.read(4)


@pytest.mark.parametrize("merging", [False, True])
def test_small_changes_are_compacted_without_rewriting_large_table(
    spark, ratings, configure, tmp_path, merging
):
    configure(COMPACT_AFTER_CHANGES.key, 3)
    stored_table = StoredTable(spark, str(tmp_path))
    stored_table.replace(
        spark.range(100_000).selectExpr("id AS order_id", "0 AS ratings")
    )
    for step in range(1, 9):
        if merging:
            stored_table.merge(
                ratings((0, step)), ["order_id"], removed=ratings((step,))
            )
        else:
            stored_table.append(ratings((0, step)))
    expected_after_appends = [(order_id, 0) for order_id in range(10)] + [
        (0, step) for step in range(1, 9)
    ]
    result_df = StoredTable(spark, str(tmp_path)).read()
    assert to_multiset(result_df.filter("order_id < 10")) == to_multiset(
        [(0, 8), (9, 0)] if merging else expected_after_appends
    )
    assert len({Path(file).parent for file in result_df.inputFiles()}) == 3
    assert [folder.name[:10] for folder in tmp_path.glob("*-snapshot")] == [
        "0000000001"
    ]


def test_merge_after_append_is_rejected(spark, ratings, tmp_path):
    stored_table = StoredTable(spark, str(tmp_path))
    stored_table.replace(ratings((1, 1)))
    stored_table.append(ratings((1, 2)))
    with pytest.raises(ValueError, match="not both"):
        stored_table.merge(ratings((1, 3)), ["order_id"])


def test_managed_folder_rejects_existing_path(spark, tmp_path):
    with pytest.raises(FileExistsError):
        ManagedFolder(spark, str(tmp_path))


def test_rewriting_latest_version_is_idempotent_and_older_version_is_rejected(
    spark, ratings, tmp_path
):
    stored_table = StoredTable(spark, str(tmp_path))
    for version in (1, 2, 2):
        stored_table.append(ratings((version, 5)), version)
    assert to_multiset(stored_table.read()) == to_multiset([(1, 5), (2, 5)])
    with pytest.raises(ValueError, match="later ones"):
        stored_table.append(ratings((9, 5)), 1)


def test_catalog_table_appends_by_column_name_and_is_recreated_empty_after_drop(
    spark, ratings, tmp_path
):
    namespace = Namespace(spark, "trial", str(tmp_path))
    for rating in (3, 4):
        namespace.drop("ratings")
        namespace.create("ratings", SCHEMAS["runner_ratings"])
        namespace.append("ratings", ratings((9, rating)).select("ratings", "order_id"))
        assert collect_rows(spark.table("trial.ratings")) == [(9, rating)]


def test_replace_does_not_drop_managed_table_created_elsewhere(
    spark, ratings, tmp_path
):
    namespace = Namespace(spark, "shared", str(tmp_path))
    ratings((1, 1)).write.saveAsTable("shared.ratings")
    with pytest.raises(ValueError, match="managed table"):
        namespace.replace("ratings", ratings((2, 2)))
    assert collect_rows(spark.table("shared.ratings")) == [(1, 1)]
