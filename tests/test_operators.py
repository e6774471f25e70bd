"""Test that skew-safe operators match their plain equivalents and distribute hot keys across partitions."""

import itertools
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    floor,
    isnull,
    length,
    rank,
    spark_partition_id,
    to_date,
    to_json,
    zeroifnull,
)

from platewise.operators.cooccurrence import cooccurrence_counts
from platewise.operators.joins import (
    asof_join,
    range_join,
    salted_join,
    two_way_salted_join,
)
from platewise.operators.lookups import with_precomputed_results, with_toppings
from platewise.operators.running import (
    with_time_rank_for_subset,
    with_time_rank,
    with_exclusive_running_sum,
)
from platewise.operators.similarity import nearest_sets
from platewise.operators.sizes import inline_if_small, estimate_task_count
from platewise.operators.skew import hot_keys
from platewise.settings import (
    CATALOGUE_BYTES,
    HOT_KEY_ROWS,
    INLINE_LOOKUP_ROWS,
    TASK_BYTES,
)
from platewise.sources.inputs import read_table, read_tables
from tests.builders import to_multiset, collect_rows


@pytest.fixture
def skewed(spark, configure):
    """Return 30,000 rows: a third are duplicates with key 7, a sixth have a null key, and the rest use keys 0-999."""
    configure(HOT_KEY_ROWS.key, 1_000)
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    configure("spark.sql.adaptive.enabled", False)
    return spark.range(30_000, numPartitions=32).selectExpr(
        "CASE WHEN id % 3 = 0 THEN 7 WHEN id % 6 != 1 THEN id % 1000 END AS key",
        """CASE WHEN id % 3 = 0 THEN TIMESTAMP_NTZ'2021-01-05'
            WHEN id % 11 > 0 THEN TIMESTAMP_NTZ'2021-01-01' + make_dt_interval(0, pmod(hash(id), 2000)) END AS time""",
    )


def get_max_partition_fraction(df):
    sizes = [
        size
        for _, size in collect_rows(
            df.select(spark_partition_id().alias("task")).groupBy("task").count()
        )
    ]
    return max(sizes) / sum(sizes)


def test_hot_keys_include_null_and_scale_salt_buckets_with_row_count(skewed, configure):
    assert hot_keys(skewed, "key") == {7: 8, None: 8}
    configure("spark.sql.shuffle.partitions", 1_000)
    configure(HOT_KEY_ROWS.key, 2_000)
    assert hot_keys(skewed, "key") == {7: 16, None: 4}


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_plain_join(spark, skewed, how):
    lookup = spark.range(1, 1000, 2).selectExpr("id AS key", "id * 10 AS value")
    assert to_multiset(salted_join(skewed, lookup, ["key"], how)) == to_multiset(
        skewed.join(lookup, "key", how)
    )


def test_salted_join_distributes_duplicate_rows_across_partitions(
    spark, skewed, configure
):
    configure("spark.sql.shuffle.partitions", 32)
    lookup = spark.range(1000).selectExpr("id AS key")
    assert get_max_partition_fraction(skewed.join(lookup, "key", "left")) > 0.33
    assert (
        get_max_partition_fraction(salted_join(skewed, lookup, ["key"], "left")) < 0.1
    )


def test_two_way_salted_join_matches_plain_join(spark, configure):
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    left = spark.range(300).selectExpr("least(id % 50, 30) AS key", "id AS a")
    right = spark.range(300).selectExpr(
        "greatest(least(id % 50, 30), 10) AS key", "id AS b"
    )
    joined = two_way_salted_join(
        left, right, "key", {30: 4, 12: 16}, {10: 8, 30: 4, None: 4}
    )
    assert to_multiset(joined) == to_multiset(left.join(right, "key"))


def test_task_count_scales_with_source_size_including_joins(spark, configure):
    configure(TASK_BYTES.key, 8_000)
    left = spark.range(100_000)
    right = spark.range(50_000)
    assert estimate_task_count(left) == 100
    assert (
        estimate_task_count(left, right)
        == estimate_task_count(left.join(right, "id"))
        == 150
    )


def test_task_count_uses_default_parallelism_if_small_and_shuffle_partitions_if_size_unknown(
    spark, configure
):
    configure("spark.sql.shuffle.partitions", 5_000)
    assert estimate_task_count(spark.range(0)) == spark.sparkContext.defaultParallelism
    assert (
        estimate_task_count(
            spark.createDataFrame(spark.sparkContext.emptyRDD(), "id long")
        )
        == 5_000
    )


def test_time_rank_matches_window_rank(skewed):
    window_rank = rank().over(Window.partitionBy("key").orderBy(asc_nulls_last("time")))
    assert to_multiset(with_time_rank(skewed, "key", "time", "rank")) == to_multiset(
        skewed.withColumn("rank", window_rank)
    )


def test_time_rank_for_subset_matches_filtered_window_rank(skewed):
    window_rank = rank().over(Window.partitionBy("key").orderBy(asc_nulls_last("time")))
    in_subset = isnull("time") | (F.hash("key", "time") % 50 == 0)
    ranked = with_time_rank_for_subset(
        skewed.filter(in_subset), skewed, "key", "time", "rank"
    )
    assert to_multiset(ranked) == to_multiset(
        skewed.withColumn("rank", window_rank).filter(in_subset)
    )


def test_exclusive_running_sum_matches_window_sum(spark):
    df = spark.range(-50, 50).selectExpr(
        "nullif(id % 2, 0) AS group", "nullif(id, 10) AS place", "id * id AS value"
    )
    window = (
        Window.partitionBy("group")
        .orderBy(asc_nulls_last("place"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    result = with_exclusive_running_sum(
        df, ["group"], "place", floor(col("place") / 7), "value", "total"
    )
    assert to_multiset(result) == to_multiset(
        df.withColumn("total", zeroifnull(F.sum("value").over(window)))
    )


def test_asof_join_rejects_unknown_direction(table):
    with pytest.raises(ValueError, match="direction"):
        asof_join(
            table("purchases"),
            table("members"),
            "customer_id",
            "order_date",
            "join_date",
            "nearest",
            True,
        )


def test_range_join_matches_non_equi_join(spark, skewed):
    df = skewed.select(to_date("time").alias("day"))
    ranges = spark.range(-2, 9).selectExpr(
        "DATE'2021-01-01' + int(id) AS start", "start + int(nullif(id, 3)) AS end"
    )
    expected = df.join(ranges, (col("day") >= col("start")) & (col("day") < col("end")))
    assert to_multiset(range_join(df, ranges, "day", "start", "end")) == to_multiset(
        expected
    )


def test_inlined_and_joined_topping_lookups_match(spark, awkward_dir, configure):
    lines, toppings = read_tables(spark, awkward_dir, "order_lines", "pizza_toppings")

    def collect_toppings():
        return to_multiset(
            with_toppings(lines, toppings, {"added": "extras"}).select(
                "extras", to_json("added")
            )
        )

    inlined = collect_toppings()
    configure(INLINE_LOOKUP_ROWS.key, 3)
    assert collect_toppings() == inlined


def test_lookup_is_inlined_only_within_row_and_byte_limits(
    spark, awkward_dir, configure
):
    menu = read_table(spark, awkward_dir, "menu")
    configure(INLINE_LOOKUP_ROWS.key, menu.count())
    assert (
        to_multiset(inline_if_small(menu)) == to_multiset(menu)
        and not inline_if_small(menu).inputFiles()
    )
    configure(INLINE_LOOKUP_ROWS.key, menu.count() - 1)
    assert inline_if_small(menu) is menu
    configure(INLINE_LOOKUP_ROWS.key, menu.count())
    configure(CATALOGUE_BYTES.key, 50)
    assert inline_if_small(menu) is menu


@pytest.mark.parametrize("most_common", [3, 1_000])
def test_with_precomputed_results_preserves_all_rows(spark, awkward_dir, most_common):
    lines = read_table(spark, awkward_dir, "order_lines")
    result = with_precomputed_results(
        lines,
        lines.select("extras").dropna(),
        lambda df: df.withColumn("size", length("extras")),
        most_common,
    )
    assert to_multiset(result.drop("size")) == to_multiset(lines)
    precomputed = dict(collect_rows(result.select("extras", "size").dropna()))
    repeated = [
        text
        for (text,), count in to_multiset(lines.select("extras").dropna()).items()
        if count > 1
    ]
    assert len(precomputed) == min(most_common, len(repeated)) and all(
        len(text) == precomputed[text] for text in precomputed
    )


def test_cooccurrence_counts_match_brute_force(spark):
    rng = random.Random(0)
    sets = [
        rng.sample([-5, 2**40, *range(60)], rng.choice([0, 1, 2, 3, 5, 62]))
        for _ in range(300)
    ]
    pair_counts = Counter(
        pair for items in sets for pair in itertools.combinations(sorted(items), 2)
    )
    result = cooccurrence_counts(
        spark.createDataFrame(pa.table({"items": sets})), "items"
    )
    assert to_multiset(result) == to_multiset(
        [(*pair, count) for pair, count in pair_counts.items()]
    )


def test_nearest_sets_approximate_brute_force_regardless_of_partitioning(spark):
    rng = random.Random(0)
    item_pools = [range(start, start + 30) for start in range(0, 140, 20)]
    sets = [
        [1, 2, 3, 4, 5] if id_ % 3 == 0 else rng.sample(item_pools[id_ % 7], 8)
        for id_ in range(3_000)
    ]
    multi_hot = np.array(
        [np.isin(np.arange(150), items) for items in sets], dtype=float
    )
    intersection_sizes = multi_hot @ multi_hot.T
    jaccard = intersection_sizes / (
        np.add.outer(multi_hot.sum(axis=1), multi_hot.sum(axis=1)) - intersection_sizes
    )
    ids = np.arange(len(sets))
    df = spark.createDataFrame(
        pa.table({"id": ids, "items": sets, "is_candidate": ids % 2 == 0})
    )

    def find_matches(num_partitions):
        return collect_rows(
            nearest_sets(
                df.repartition(num_partitions), block_size=32, probes_per_task=50
            )
        )

    matches = find_matches(1)
    assert sorted(id_ for id_, _, _ in matches) == list(ids[1::2])
    assert all(
        match_id % 2 == 0 and similarity == jaccard[id_, match_id]
        for id_, match_id, similarity in matches
    )
    assert (
        sum(similarity for _, _, similarity in matches)
        >= 0.95 * jaccard[1::2, ::2].max(axis=1).sum()
    )
    assert to_multiset(find_matches(5)) == to_multiset(matches)
