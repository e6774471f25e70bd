"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    greatest,
    least,
    posexplode,
    when,
)

from platewise.operators.joins import salted_join
from platewise.sources.folders import materialize


def connected_components(pairs: DataFrame, folder: str) -> DataFrame:
    """Map each linked ``node`` to the smallest id in its component, as ``parent``. That root has no row of its own.

    ``pairs`` has two id columns, in either order. The number of iterations is logarithmic in the longest path. Each
    iteration is materialized in ``folder`` to truncate the lineage. Adjacency lists are never collected: every step
    is a min aggregation, which benefits from map-side partial aggregation, and a join that salts hot nodes.
    """
    endpoints = greatest(*pairs.columns).alias("node"), least(*pairs.columns).alias(
        "parent"
    )
    edges = materialize(
        pairs.select(*endpoints).filter(col("node") != col("parent")).distinct(), folder
    )
    while not _is_star_forest(edges):
        edges = materialize(
            _small_star(materialize(_large_star(edges, folder), folder)), folder
        )
    return edges


def _find_min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("parent").alias("lowest"))


def _large_star(edges: DataFrame, folder: str) -> DataFrame:
    """Connect each node's larger neighbours to its minimum neighbour.

    Only internal nodes (both parent and child) have edges to rewire. This small set is materialized first, so Spark
    knows its size and can avoid shuffling the edges by parent, a key that a large cluster of duplicates would skew.
    """
    internal_nodes = (
        _find_min_neighbours(edges)
        .toDF("parent", "lowest")
        .join(edges.select("parent").distinct(), "parent")
    )
    joined = salted_join(edges, materialize(internal_nodes, folder), ["parent"], "left")
    return joined.select("node", coalesce("lowest", "parent").alias("parent"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    rewired_node = when(col("parent") == col("lowest"), col("node")).otherwise(
        col("parent")
    )
    joined = salted_join(edges, _find_min_neighbours(edges), ["node"])
    return joined.select(
        rewired_node.alias("node"), col("lowest").alias("parent")
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node that has a parent appears in exactly one edge."""
    endpoints = edges.select(
        posexplode(array("parent", "node")).alias("is_child", "id")
    )
    degrees = endpoints.groupBy("id").agg(
        F.max("is_child").alias("is_child"), count("*").alias("edges")
    )
    return degrees.filter((col("is_child") == 1) & (col("edges") > 1)).count() == 0
