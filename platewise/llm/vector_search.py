"""Exact top-k search by inner product.

Data and queries are both hash-partitioned into shards of bounded size, and each shard is indexed once as a cover
tree. Each task searches one query tree against several data trees, reusing the k-th best scores as pruning bounds,
and a final ranking merges the per-task results. Neither side is broadcast, so both can be arbitrarily large.
"""

import math
from collections.abc import Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    explode,
    floor,
    forall,
    isnotnull,
    lit,
    pmod,
    row_number,
    sequence,
    size,
    transform,
    when,
)

from platewise.llm.arrays import (
    get_list_offsets,
    offsets_to_segment_ids,
    serialize_arrays,
    ranges,
    deserialize_arrays,
)
from platewise.llm.cover_tree import CoverTree, DualTreeSearch
from platewise.llm.documents import has_duplicates
from platewise.llm.tasks import ddl_to_arrow_schema, map_groups

_MAX_TREES_PER_TASK = 16
_MATCHES_SCHEMA = "query_id long, vec_id long, score long"


def quantize(vector: Column | str, scale: int = 1024) -> Column:
    """Map each component to ``floor(scale * x)`` so that scores are exact. Return null if any is null or non-finite."""
    is_finite = forall(vector, lambda x: F.abs(x) < math.inf)
    return when(is_finite, transform(vector, lambda x: floor(x.cast("double") * scale)))


def top_inner_products(
    queries: DataFrame,
    data: DataFrame,
    k: int = 10,
    skip_own_id: bool = True,
    shard_components: int = 1 << 20,
) -> DataFrame:
    """Return up to ``k`` highest inner products per query: ``query_id``, ``rank``, ``vec_id`` and ``score``.

    Both inputs need ``vec_id`` and ``vector``, an integer array such as the output of ``quantize``; other columns
    are ignored. Ties are broken by the smaller ``vec_id``. ``skip_own_id`` excludes the row with the query's own id.
    Each shard holds about ``shard_components`` vector components, which bounds memory and never affects the result.

    Rows with a null id, vector or component are dropped. Shorter vectors, including empty ones, are zero-padded.
    Rows are deduplicated by id, keeping the smallest vector. Scores saturate at the 64-bit limits. If either input
    is empty, the result is empty.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    queries, data = _deduplicate_by_id(queries), _deduplicate_by_id(data)
    (n_queries, query_width), (n_data, data_width) = (
        rows.agg(F.count("vector"), F.max(size("vector"))).first()
        for rows in (queries, data)
    )
    width = max(query_width or 0, data_width or 0, 1)
    parallelism = data.sparkSession.sparkContext.defaultParallelism
    n_query_shards = max(math.ceil(n_queries * max(width, k) / shard_components), 1)
    n_data_shards = max(math.ceil(n_data * width / shard_components), parallelism)
    n_data_buckets = max(
        math.ceil(n_data_shards / _MAX_TREES_PER_TASK),
        math.ceil(parallelism / n_query_shards),
    )
    arrow_schema = ddl_to_arrow_schema(_MATCHES_SCHEMA)

    def search_cogroup(query_tree: pa.Table, data_trees: pa.Table) -> pa.Table:
        if not len(query_tree):
            return arrow_schema.empty_table()
        searcher = DualTreeSearch(
            CoverTree(*deserialize_arrays(query_tree["tree"][0].as_py())),
            k,
            skip_own_id,
        )
        for tree in data_trees["tree"]:
            searcher.visit(CoverTree(*deserialize_arrays(tree.as_py())))
        return pa.table(list(searcher.results()), schema=arrow_schema)

    query_trees = _build_shard_trees(queries, n_query_shards, width).select(
        col("shard").alias("block"), _explode_range(n_data_buckets, "lane"), "tree"
    )
    data_trees = _build_shard_trees(data, n_data_shards, width).withColumn(
        "lane", col("shard") % n_data_buckets
    )
    data_trees = data_trees.select(
        _explode_range(n_query_shards, "block"), "lane", "tree"
    )
    cogrouped = query_trees.groupBy("block", "lane").cogroup(
        data_trees.groupBy("block", "lane")
    )
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    ranked = cogrouped.applyInArrow(search_cogroup, _MATCHES_SCHEMA).select(
        "query_id", rank.alias("rank"), "vec_id", "score"
    )
    return ranked.filter(col("rank") <= k)


def _deduplicate_by_id(rows: DataFrame) -> DataFrame:
    """Keep at most one row per non-null ``vec_id``. Shards are assigned by id, so duplicates could skew a shard."""
    rows = rows.select(col("vec_id").cast("long"), "vector").filter(isnotnull("vec_id"))
    if not has_duplicates(rows, "vec_id"):
        return rows
    valid_rows = rows.filter(forall("vector", lambda component: component.isNotNull()))
    return valid_rows.groupBy("vec_id").agg(F.min("vector").alias("vector"))


def _explode_range(count: int, name: str) -> Column:
    return explode(sequence(lit(0), lit(count - 1))).alias(name)


def _build_shard_trees(rows: DataFrame, n_shards: int, width: int) -> DataFrame:
    sharded = rows.withColumn("shard", pmod(F.hash("vec_id"), lit(n_shards)))
    return map_groups(
        sharded, ["shard"], partial(_build_tree, width=width), "shard int, tree binary"
    )


def _build_tree(rows: pa.RecordBatch, width: int) -> Sequence:
    ids = rows["vec_id"].to_numpy()
    vectors = rows["vector"]
    offsets = get_list_offsets(vectors)
    components = vectors.flatten()
    row_indices = offsets_to_segment_ids(offsets)
    points = np.zeros((len(rows), width), np.int64)
    points[row_indices, ranges(0, np.diff(offsets))] = components.fill_null(
        0
    ).to_numpy()
    is_valid = vectors.is_valid().to_numpy(zero_copy_only=False)
    is_valid[row_indices[components.is_null().to_numpy(zero_copy_only=False)]] = False
    order = np.argsort(ids)
    order = order[is_valid[order]]
    if not len(order):
        return [], []
    return rows["shard"][:1], [
        serialize_arrays(CoverTree.build(ids[order], points[order]))
    ]
