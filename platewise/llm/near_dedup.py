"""Near-duplicate document detection using locality-sensitive hashing (LSH).

1. Compute a similarity sketch for each text. Texts with identical shingle sets are linked immediately, and only one
   representative continues to the next step.
2. Hash each sketch band to an LSH bucket. Merge overlapping buckets into *cells*, so a cluster of near duplicates is
   fetched about once rather than once per band. Any two documents that share a bucket also share a cell.
3. Verify the candidates in each cell on their full shingle sets, in tiles of bounded size. A tile emits at most one
   edge per document instead of all matching pairs.
4. Hash-partition oversized cells into blocks twice, which connects their largest component in linear work. Only
   documents left outside that component are then compared against every block, so no link is missed.

Steps 2 to 4 identify rows by a ``key`` that only identical rows share, so duplicate ids cannot inflate a tile.
"""

from collections.abc import Callable, Sequence
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from platewise.llm.arrays import to_list_column
from platewise.llm.components import connected_components
from platewise.llm.documents import has_duplicates, select_docs_with_id
from platewise.llm.shingles import ShingleSets
from platewise.llm.tasks import map_groups, map_slices
from platewise.operators.joins import salted_join
from platewise.operators.sizes import broadcast_if_small
from platewise.settings import Setting
from platewise.sources.folders import materialize, scratch_folder

# Target bytes of text per block of a cell. A tile contains one or two blocks.
COMPARISON_BLOCK_BYTES = Setting("spark.platewise.comparisonBlockBytes", 2 * 1024**2)

# Minimum size in bytes attributed to a text, which also bounds the number of documents per block.
_MIN_DOC_WEIGHT = 4 * 1024

_DIGEST_COLUMNS = ["digest_high", "digest_low"]
_SKETCH_SCHEMA = "doc_id long, key long, n_shingles long, weight long, digest_high long, digest_low long, buckets array<long>"


def group_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 5,
    similarity: float = 0.8,
    bands: int = 64,
    band_bins: int = 8,
) -> DataFrame:
    """Cluster near duplicates, returning ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` per document.

    Texts are split on ASCII whitespace, with A-Z lowercased, and are never truncated. A document's shingle set holds
    its distinct n-grams of ``shingle_words`` words, or a single shingle of all its words if it has fewer. Two
    documents are linked if their Jaccard similarity, verified on the full sets, is at least ``similarity``.
    ``component_id`` is the smallest id in the connected component, and that document is marked ``kept``. A pair with
    similarity s shares no LSH bucket with probability about ``(1 - s**band_bins)**bands``: by default 8e-6 at 0.8
    and 1e-9 at 0.85.

    Null or blank texts have an empty set and no links. Rows with a null id are excluded. Rows with the same id each
    produce an output row and belong to the same component. Empty input returns an empty result.
    """
    if not 0 < similarity <= 1 or min(shingle_words, bands, band_bins) < 1:
        raise ValueError(
            "similarity must lie above 0 and up to 1, and the other parameters must be positive"
        )
    spark, texts = docs.sparkSession, select_docs_with_id(docs)
    # Ids compress better than hashes in a shuffle, so use them as the key when they are unique.
    has_duplicate_ids = has_duplicates(texts, "doc_id")
    texts = texts.withColumn(
        "key", xxhash64("doc_id", "text") if has_duplicate_ids else col("doc_id")
    )
    block_bytes = COMPARISON_BLOCK_BYTES.value(spark)
    threshold = Fraction(similarity).limit_denominator(1_000_000)

    def sketch_batch(batch: pa.RecordBatch) -> Sequence:
        shingle_sets = ShingleSets.of(batch["text"], shingle_words)
        weights = np.clip(
            pc.binary_length(batch["text"]).to_numpy(), _MIN_DOC_WEIGHT, block_bytes
        )
        buckets = to_list_column(
            shingle_sets.buckets(bands, band_bins).ravel(),
            np.arange(len(batch) + 1) * bands,
        )
        return (
            batch["doc_id"],
            batch["key"],
            shingle_sets.sizes,
            weights,
            *shingle_sets.digests(),
            buckets,
        )

    with scratch_folder(spark, "near-duplicates") as scratch:
        checkpoint = partial(materialize, folder=scratch)

        def verify_candidates(tiles: DataFrame) -> DataFrame:
            tile_texts = texts.join(broadcast_if_small(checkpoint(tiles)), "key").drop(
                "key"
            )
            tile_texts = tile_texts.distinct() if has_duplicate_ids else tile_texts
            find_edges = partial(
                _find_tile_edges, shingle_words=shingle_words, threshold=threshold
            )
            return checkpoint(
                map_groups(
                    tile_texts,
                    ["cell", "row", "column"],
                    find_edges,
                    "doc_id long, other long",
                )
            )

        sketches = checkpoint(map_slices(texts, sketch_batch, _SKETCH_SCHEMA))
        non_empty = sketches.filter(col("n_shingles") > 0)
        exact_duplicates = _find_exact_duplicates(non_empty, checkpoint)
        representatives = non_empty.join(
            broadcast_if_small(exact_duplicates),
            ["doc_id", *_DIGEST_COLUMNS],
            "left_anti",
        )
        members = _assign_cell_members(representatives, block_bytes, checkpoint)
        edges = verify_candidates(_build_initial_tiles(members))
        large_cell_members = members.filter(col("blocks") > 1)
        if not large_cell_members.isEmpty():
            initial_components = connected_components(edges, scratch)
            edges = initial_components.union(
                verify_candidates(
                    _build_final_tiles(
                        large_cell_members, initial_components, block_bytes, checkpoint
                    )
                )
            )
        components = connected_components(
            edges.union(exact_duplicates.select("doc_id", "original")), scratch
        )
        grouped = _with_component_id(
            sketches.select("doc_id", "n_shingles"), components
        )
        return materialize(
            grouped.withColumn("kept", col("doc_id") == col("component_id"))
        )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 5, similarity: float = 0.8
) -> DataFrame:
    """Keep rows with the smallest id in their cluster, and rows with a null id. All columns are preserved."""
    groups = group_near_duplicates(docs, shingle_words, similarity)
    duplicate_ids = broadcast_if_small(groups.filter(~col("kept")).select("doc_id"))
    return docs.join(
        duplicate_ids, docs["doc_id"] == duplicate_ids["doc_id"], "left_anti"
    )


def _find_exact_duplicates(
    sketches: DataFrame, checkpoint: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Return documents whose shingle set also occurs under a smaller id, with the smallest such id as ``original``.

    The duplicate digests are materialized before the join. Directly after the aggregation, Spark could neither
    estimate their size nor split a skewed group of duplicates across tasks.
    """
    digests = sketches.select("doc_id", *_DIGEST_COLUMNS)
    duplicate_digests = checkpoint(
        _find_shared_values(digests, _DIGEST_COLUMNS, "doc_id").withColumnRenamed(
            "leader", "original"
        )
    )
    return checkpoint(
        salted_join(digests, duplicate_digests, _DIGEST_COLUMNS).filter(
            col("doc_id") != col("original")
        )
    )


def _find_shared_values(
    df: DataFrame, columns: Sequence[str], id_column: str
) -> DataFrame:
    """Return the values of ``columns`` shared by several distinct ids, with the smallest id as ``leader``."""
    id_ranges = df.groupBy(*columns).agg(
        F.min(id_column).alias("leader"), F.max(id_column).alias("last")
    )
    return id_ranges.filter(col("leader") < col("last")).drop("last")


def _assign_cell_members(
    sketches: DataFrame, block_bytes: int, checkpoint: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Return one row per ``cell`` and ``key``, with its ``doc_id``, ``weight`` and the cell's number of ``blocks``.

    A bucket's cell is the smallest key that shares any bucket with its leader. Propagating only one hop merges the
    buckets of a near-duplicate cluster without letting random collisions chain the whole corpus together.
    """
    bucket_entries = sketches.select("key", explode("buckets").alias("bucket"))
    leaders = checkpoint(_find_shared_values(bucket_entries, ["bucket"], "key"))
    leader_edges = checkpoint(
        salted_join(bucket_entries, leaders, ["bucket"])
        .select("leader", "key")
        .distinct()
    )
    leader_cells = checkpoint(
        leader_edges.groupBy("key").agg(F.min("leader")).toDF("leader", "cell")
    )
    members = (
        salted_join(leader_edges, leader_cells, ["leader"])
        .select("cell", "key")
        .distinct()
    )
    weights = sketches.groupBy("key").agg(
        F.min("doc_id").alias("doc_id"), F.max("weight").alias("weight")
    )
    members = checkpoint(members.join(weights, "key"))
    cells = members.groupBy("cell").agg(
        _block_count(col("weight"), block_bytes).alias("blocks")
    )
    return checkpoint(salted_join(members, cells, ["cell"]))


def _block_count(weight: Column, block_bytes: int) -> Column:
    return ceil(F.sum(weight) / block_bytes)


def _build_initial_tiles(members: DataFrame) -> DataFrame:
    """Build one tile per small cell. Hash-partition large cells twice, so each pass connects the other's blocks."""
    pass_ids = sequence(lit(0), least(col("blocks") - 1, lit(1)))
    replicated = members.withColumn("row", explode(pass_ids))
    return replicated.select(
        "key", "cell", "row", pmod(xxhash64("key", "row"), "blocks").alias("column")
    )


def _build_final_tiles(
    members: DataFrame,
    components: DataFrame,
    block_bytes: int,
    checkpoint: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Build tiles that compare each document outside its cell's largest component with the rest of the cell.

    Those documents fill the first (outer) blocks of a cell, and the largest component fills the remaining (inner)
    blocks. Tile (r, c) contains blocks r and c, where r is an outer block and c >= r.
    """
    members = checkpoint(
        _with_component_id(
            members.select("cell", "key", "doc_id", "weight"), components
        )
    )
    weights = members.groupBy("cell", "component_id").agg(
        F.sum("weight").alias("weight")
    )
    cells = weights.groupBy("cell").agg(
        F.max(struct("weight", "component_id"))["component_id"].alias("bulk"),
        ceil((F.sum("weight") - F.max("weight")) / block_bytes).alias("outer"),
        ceil(F.max("weight") / block_bytes).alias("inner"),
    )
    n_outer = col("outer")
    n_inner = col("inner")
    key_hash = xxhash64("key")
    in_largest_component = col("component_id") == col("bulk")
    block_pairs = salted_join(members, cells.filter(n_outer > 0), ["cell"]).select(
        "key",
        "cell",
        when(in_largest_component, n_outer + pmod(key_hash, n_inner))
        .otherwise(pmod(key_hash, n_outer))
        .alias("own"),
        explode(
            sequence(
                lit(0),
                when(in_largest_component, n_outer).otherwise(n_outer + n_inner) - 1,
            )
        ).alias("met"),
    )
    return block_pairs.select(
        "key",
        "cell",
        least("own", "met").alias("row"),
        greatest("own", "met").alias("column"),
    )


def _with_component_id(df: DataFrame, components: DataFrame) -> DataFrame:
    joined = df.join(
        broadcast_if_small(components).toDF("doc_id", "component_id"), "doc_id", "left"
    )
    return joined.withColumn("component_id", coalesce("component_id", "doc_id"))


def _find_tile_edges(
    tile: pa.RecordBatch, shingle_words: int, threshold: Fraction
) -> Sequence:
    """Return an edge from each document to the smallest id in its connected component within the tile."""
    tile = tile.sort_by("doc_id")
    doc_ids = tile["doc_id"].to_numpy()
    adjacency = ShingleSets.of(tile["text"], shingle_words).similar(threshold)
    root_ids = doc_ids.copy()
    unvisited = adjacency.sum(axis=1) > 1
    while unvisited.any():
        root = unvisited.argmax()
        frontier = adjacency[root]
        while frontier.any():
            root_ids[frontier], unvisited[frontier] = doc_ids[root], False
            frontier = adjacency[frontier].any(axis=0) & unvisited
    has_edge = root_ids != doc_ids
    return doc_ids[has_edge], root_ids[has_edge]
