"""Approximate nearest-neighbour search by Jaccard similarity, in time linear in the number of sets.

Candidates are sorted by a MinHash code, which places similar sets close together, and split into equal-sized
blocks. Each probe is compared exactly with the candidates in the block its code falls into. Several independent
orderings recover matches lost at block boundaries (Bawa, Condie and Ganesan, "LSH Forest", 2005). Blocks are assigned
by position rather than hash equality, so popular items cannot skew block sizes and every set is in every ordering.
"""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    ceil,
    coalesce,
    col,
    count,
    count_if,
    explode,
    floor,
    greatest,
    lit,
    pmod,
    posexplode,
    sequence,
    shiftright,
    shiftrightunsigned,
    struct,
    try_mod,
    when,
    xxhash64,
)

from platewise.functions.numbers import coalesce_zero
from platewise.operators.joins import salted_join
from platewise.operators.running import with_exclusive_running_sum
from platewise.sources.folders import materialize, scratch_folder

_HASHES_PER_CODE = 10
_BITS_PER_HASH = 6


def nearest_sets(
    sets_df: DataFrame,
    num_orderings: int = 8,
    block_size: int = 1_024,
    probes_per_task: int = 4_096,
) -> DataFrame:
    """Return, for each probe, the ``match_id`` of the most similar candidate found and their exact ``similarity``.

    ``sets_df`` has a unique ``id``, non-empty ``items`` (distinct integers) and an ``is_candidate`` flag; all other
    rows are probes. A probe that shares no item with any candidate it is compared to gets a null match and
    similarity 0. The result is independent of partitioning, and is exact when all candidates fit in one block.
    """
    with scratch_folder(sets_df.sparkSession, "nearest-sets") as scratch_dir:
        return materialize(
            _find_best_matches(
                sets_df, num_orderings, block_size, probes_per_task, scratch_dir
            )
        )


def _find_best_matches(
    sets_df: DataFrame,
    num_orderings: int,
    block_size: int,
    probes_per_task: int,
    scratch_dir: str,
) -> DataFrame:
    hashed_df = materialize(
        sets_df.withColumn("codes", _compute_lsh_codes(col("items"), num_orderings)),
        scratch_dir,
    )
    codes_df = hashed_df.select(
        *sets_df.columns, posexplode("codes").alias("ordering", "code")
    )
    blocks_df = materialize(
        _with_block_id(codes_df, block_size).select(
            *sets_df.columns, "block", "ordering"
        ),
        scratch_dir,
    )
    block_keys = ["block", "ordering"]
    # Salt blocks that have many probes, replicating the block's candidates for every salt.
    probes_df = blocks_df.filter(~col("is_candidate"))
    salt_counts_df = probes_df.groupBy(*block_keys).agg(
        ceil(count("*") / probes_per_task).alias("shares")
    )
    probe_salt = array(pmod(xxhash64("id", "block"), "shares"))
    all_salts = sequence(lit(0), col("shares") - 1)
    best_match = F.min(struct(-col("similarity"), "match_id"))
    matches_df = (
        salted_join(blocks_df, salt_counts_df, block_keys)
        .withColumn(
            "share", explode(when(col("is_candidate"), all_salts).otherwise(probe_salt))
        )
        .select(*block_keys, "share", "id", "items", "is_candidate")
        .groupBy(*block_keys, "share")
        .applyInArrow(
            _make_block_matcher(), "id bigint, match_id bigint, similarity double"
        )
        .filter(col("similarity") > 0)
        .groupBy("id")
        .agg(
            best_match["match_id"].alias("match_id"),
            F.max("similarity").alias("similarity"),
        )
    )
    all_probes_df = hashed_df.filter(~col("is_candidate")).join(
        matches_df, "id", "left"
    )
    return all_probes_df.select(
        "id", "match_id", coalesce_zero("similarity").alias("similarity")
    )


def _with_block_id(codes_df: DataFrame, block_size: int) -> DataFrame:
    """Assign each set a block by its position among the sorted candidates, spreading equal codes by ID hash."""
    counts_df = codes_df.groupBy("ordering", "code").agg(
        count_if("is_candidate").alias("candidates")
    )
    code_prefix = shiftright("code", _BITS_PER_HASH * (_HASHES_PER_CODE - 3))
    offsets_df = with_exclusive_running_sum(
        counts_df, ["ordering"], "code", code_prefix, "candidates", "before"
    )
    offset_in_code = try_mod(
        shiftrightunsigned(xxhash64("id", "ordering"), 1), "candidates"
    )
    position = coalesce(
        col("before") + offset_in_code, greatest(col("before") - 1, lit(0))
    )
    return salted_join(codes_df, offsets_df, ["code", "ordering"]).withColumn(
        "block", floor(position / block_size)
    )


def _compute_lsh_codes(items: Column, num_orderings: int) -> Column:
    """Compute one LSH code per ordering by concatenating the low bits of several MinHashes, most significant first."""
    seeds = (
        np.random.default_rng(0).integers(
            2**63, size=(num_orderings, _HASHES_PER_CODE, 2), dtype=np.uint64
        )
        * 2
        + 1
    )
    bits = _BITS_PER_HASH

    @arrow_udf("array<bigint>")
    def encode(sets: pa.Array) -> pa.Array:
        values = sets.flatten().to_numpy().astype(np.uint64)
        sizes = sets.value_lengths().to_numpy()
        offsets = np.cumsum(sizes) - sizes
        codes = np.zeros((len(sets), num_orderings), dtype=np.uint64)
        for ordering, seed_pairs in enumerate(seeds):
            for seed_a, seed_b in seed_pairs:
                hashed = (values + seed_b) * seed_a
                min_hashes = np.minimum.reduceat(
                    (hashed ^ (hashed >> 32)) * seed_b, offsets
                )
                codes[:, ordering] = codes[:, ordering] << bits | min_hashes % 2**bits
        return pa.ListArray.from_arrays(
            np.arange(0, codes.size + 1, num_orderings), codes.ravel().astype(np.int64)
        )

    return encode(items)


def _make_block_matcher() -> Callable[[pa.Table], pa.Table]:
    """Return the per-block matching function. It is a closure so that executors need not import this package."""

    def match_block(block: pa.Table) -> pa.Table:
        block = block.sort_by("id")
        ids = block["id"].to_numpy()
        is_candidate = block["is_candidate"].to_numpy()
        if not is_candidate.any():
            return pa.table(
                {"id": ids[:0], "match_id": ids[:0], "similarity": np.zeros(0)}
            )
        items = block["items"].combine_chunks()
        values = items.flatten().to_numpy()
        sizes = items.value_lengths().to_numpy()
        row_indices = np.repeat(np.arange(len(ids)), sizes)
        # Only items found in both probes and candidates can be in an intersection, so only they need a matrix column.
        common_items = np.intersect1d(
            values[is_candidate[row_indices]], values[~is_candidate[row_indices]]
        )
        is_common = np.isin(values, common_items)
        item_matrix = np.zeros((len(ids), len(common_items)), dtype=np.float32)
        item_matrix[
            row_indices[is_common], np.searchsorted(common_items, values[is_common])
        ] = 1
        intersection_sizes = (
            item_matrix[~is_candidate] @ item_matrix[is_candidate].T
        ).astype(np.float64)
        similarity = intersection_sizes / (
            sizes[~is_candidate, None] + sizes[is_candidate] - intersection_sizes
        )
        return pa.table(
            {
                "id": ids[~is_candidate],
                "match_id": ids[is_candidate][similarity.argmax(axis=1)],
                "similarity": similarity.max(axis=1),
            }
        )

    return match_block
