"""Detect documents that contain benchmark items, even when the sentences are reordered or scattered.

Each word n-gram of an item is a *seed*. The corpus is hash-joined against the broadcast seeds during the scan, so no
text is shuffled. The seeds that a document shares with an item give an upper bound on coverage, and greedy string
tiling runs only on the pairs whose bound meets the threshold.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_distinct,
    isnotnull,
    lit,
    octet_length,
    pmod,
    struct,
    xxhash64,
)

from platewise.llm.arrays import lengths_to_offsets, is_run_start, ranges
from platewise.llm.documents import select_docs_with_id, join_results
from platewise.llm.tasks import map_slices
from platewise.llm.tiling import Tile, greedy_string_tiling
from platewise.llm.words import RollingHash, Words, is_alphanumeric
from platewise.operators.sizes import broadcast_if_small
from platewise.settings import Setting
from platewise.sources.folders import materialize, scratch_folder

# Approximate amount of benchmark text per broadcast seed index. Larger benchmarks require multiple corpus scans.
BENCHMARK_PART_BYTES = Setting("spark.platewise.benchmarkPartBytes", 16 * 1024**2)

_LEAKS_SCHEMA = (
    "doc_id long, item_id long, coverage double, longest_tile long,"
    " tiles array<struct<item_start:bigint,doc_start:bigint,length:bigint>>"
)


@dataclass(frozen=True)
class LeakRule:
    """Thresholds for deciding whether a benchmark item has leaked into a document.

    Tiles have at least ``min_tile`` words. An item has leaked if tiles cover at least ``min_coverage`` of its words,
    or if one tile has at least ``sure_tile`` words, which is too long to match by chance. Set ``sure_tile`` to
    ``None`` to disable the second check.
    """

    min_tile: int = 4
    min_coverage: float = 0.6
    sure_tile: int | None = 13

    def is_met(
        self, n_covered: np.ndarray, longest_tile: np.ndarray, item_length: np.ndarray
    ) -> np.ndarray:
        """Return whether the coverage or the longest tile meets its threshold. All arguments are word counts."""
        return (n_covered / item_length >= self.min_coverage) | (
            longest_tile >= (self.sure_tile or math.inf)
        )


DEFAULT_LEAK_RULE = LeakRule()


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    rule: LeakRule = DEFAULT_LEAK_RULE,
    folder: str | None = None,
) -> DataFrame:
    """Return one row per document and leaked benchmark item.

    The output columns are ``doc_id``, ``item_id``, ``coverage``, ``longest_tile`` and ``tiles``. ``benchmark`` must
    have ``item_id`` and ``text``. Texts are tokenized into lowercase alphanumeric words, so punctuation and spacing
    are ignored, and tile positions are word offsets. Texts are never truncated. The result is materialized under
    ``folder``, which defaults to a new directory.

    Rows in either input are skipped if the id is null or the text is null or shorter than the minimum tile. Rows
    with duplicate ids are matched independently. The result is empty if either input is empty.
    """
    spark = docs.sparkSession
    items = benchmark.select(col("item_id").cast("long"), "text").dropna().distinct()
    total_bytes = items.agg(F.sum(octet_length("text") + 8)).first()[0] or 1
    n_parts = math.ceil(total_bytes / BENCHMARK_PART_BYTES.value(spark))
    leak_dfs = []
    for part in range(n_parts):
        part_items = items.filter(
            pmod(xxhash64("item_id", "text"), lit(n_parts)) == part
        ).toArrow()
        seeds = spark.sparkContext.broadcast(_SeedIndex(part_items, rule))
        leak_dfs.append(
            materialize(
                map_slices(
                    select_docs_with_id(docs),
                    partial(_find_batch_leaks, seeds=seeds),
                    _LEAKS_SCHEMA,
                ),
                folder,
            )
        )
        seeds.unpersist()
    return reduce(DataFrame.union, leak_dfs)


def flag_contaminated(
    docs: DataFrame, benchmark: DataFrame, rule: LeakRule = DEFAULT_LEAK_RULE
) -> DataFrame:
    """Add ``contaminated``, ``n_items``, ``item_id`` and ``coverage`` columns to each document.

    ``n_items`` counts the leaked items. ``item_id`` and ``coverage`` describe the one with the highest coverage,
    with ties broken by the smallest item id. Clean documents and rows with a null id or text get a null ``item_id``
    and a coverage of 0. Rows with the same id get the same result. See ``find_leaks`` for the matching rules.
    """
    with scratch_folder(docs.sparkSession, "leaks") as scratch_dir:
        leaks = find_leaks(docs, benchmark, rule, scratch_dir)
        summary = leaks.groupBy("doc_id").agg(
            count_distinct("item_id").alias("n_items"),
            F.min(struct(-col("coverage"), "item_id"))["item_id"].alias("item_id"),
            F.max("coverage").alias("coverage"),
        )
        flagged = join_results(docs, materialize(summary))
    defaults = {
        "n_items": coalesce("n_items", lit(0)),
        "coverage": coalesce("coverage", lit(0.0)),
    }
    return flagged.withColumns({**defaults, "contaminated": isnotnull("item_id")})


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, rule: LeakRule = DEFAULT_LEAK_RULE
) -> DataFrame:
    """Filter out the rows that ``flag_contaminated`` would flag, preserving all columns."""
    contaminated_ids = broadcast_if_small(
        find_leaks(docs, benchmark, rule).select("doc_id")
    )
    return docs.join(
        contaminated_ids, docs["doc_id"] == contaminated_ids["doc_id"], "left_anti"
    )


class _SeededTexts:
    """Tokenized texts (``tokens``, ``offsets``) with their seed ``hashes`` and seed token positions (``places``)."""

    def __init__(self, texts: pa.Array, seed_length: int):
        words = Words.of(pc.utf8_lower(texts), is_alphanumeric)
        self.tokens = words.hashes()
        self.offsets = words.offsets
        self.places = ranges(
            words.offsets[:-1], np.maximum(words.counts - seed_length + 1, 0)
        )
        self.hashes = RollingHash(self.tokens).of(self.places, seed_length)

    def texts_at(self, positions: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.offsets, positions, "right") - 1


class _SeedIndex:
    """Sorted index of benchmark seed hashes, with a bitmap prefilter that quickly rejects most non-matches."""

    def __init__(self, items: pa.Table, rule: LeakRule):
        self.rule = rule
        self.item_ids = items["item_id"].to_numpy()
        self._items = _SeededTexts(items["text"].combine_chunks(), rule.min_tile)
        order = np.argsort(self._items.hashes)
        self._hashes, self._places = (
            self._items.hashes[order],
            self._items.places[order],
        )
        self._shift = 64 - min(len(order).bit_length() + 6, 25)
        self._is_occupied = np.zeros(1 << (64 - self._shift), bool)
        self._is_occupied[self._hashes >> self._shift] = True

    def shared(self, hashes: np.ndarray) -> np.ndarray:
        """Return the indices of the hashes that match a seed of any item."""
        candidates = np.flatnonzero(
            self._is_occupied[(hashes >> self._shift).view(np.int64)]
        )
        return candidates[
            self._hashes.take(
                np.searchsorted(self._hashes, hashes[candidates]), mode="clip"
            )
            == hashes[candidates]
        ]

    def leaks(
        self, tokens: np.ndarray, positions: np.ndarray, hashes: np.ndarray
    ) -> Iterator[tuple]:
        """Yield the leaks in one document, given its tokens and the positions and hashes of its matched seeds."""
        items = self._items
        rule = self.rule
        order = np.argsort(hashes)
        positions = positions[order]
        hashes = hashes[order]
        for item in self._candidates(hashes[is_run_start(hashes)]):
            bounds = items.offsets[item : item + 2]
            item_seeds = np.unique(
                items.hashes[slice(*np.searchsorted(items.places, bounds))]
            )
            tiles = _find_tiles_near_seeds(
                items.tokens[slice(*bounds)],
                tokens,
                positions[_find_matching_indices(hashes, item_seeds)],
                rule,
            )
            lengths = [tile.length for tile in tiles]
            item_length = bounds[1] - bounds[0]
            if tiles and rule.is_met(sum(lengths), lengths[0], item_length):
                yield self.item_ids[item], sum(lengths) / item_length, lengths[
                    0
                ], sorted(map(tuple, tiles))

    def _candidates(self, hashes: np.ndarray) -> np.ndarray:
        """Return the items where these seeds span enough words for a leak. Tiles cannot cover any other words."""
        positions = np.sort(self._places[_find_matching_indices(self._hashes, hashes)])
        seed_length = self.rule.min_tile
        item_indices = self._items.texts_at(positions)
        run_starts = np.flatnonzero(is_run_start(item_indices))
        max_covered = np.add.reduceat(
            np.minimum(
                np.diff(positions, append=positions[-1] + seed_length), seed_length
            ),
            run_starts,
        )
        items = item_indices[run_starts]
        return items[
            self.rule.is_met(
                max_covered,
                max_covered,
                self._items.offsets[items + 1] - self._items.offsets[items],
            )
        ]


def _find_matching_indices(
    sorted_values: np.ndarray, targets: np.ndarray
) -> np.ndarray:
    """Return the indices of all occurrences of ``targets`` in a sorted array."""
    starts = np.searchsorted(sorted_values, targets)
    return ranges(starts, np.searchsorted(sorted_values, targets, "right") - starts)


def _find_tiles_near_seeds(
    item_tokens: np.ndarray,
    doc_tokens: np.ndarray,
    seed_positions: np.ndarray,
    rule: LeakRule,
) -> list[Tile]:
    """Tile an item against only the document spans that match its seeds, separated by a zero sentinel token."""
    matched_positions = np.unique(seed_positions[:, None] + np.arange(rule.min_tile))
    gaps = np.flatnonzero(np.diff(matched_positions) > 1) + 1
    doc_positions = np.insert(matched_positions, gaps, -1)
    tiles = greedy_string_tiling(
        item_tokens, np.insert(doc_tokens[matched_positions], gaps, 0), rule.min_tile
    )
    return [
        tile._replace(text_start=int(doc_positions[tile.text_start])) for tile in tiles
    ]


def _find_batch_leaks(batch: pa.RecordBatch, seeds: Broadcast) -> Sequence:
    index = seeds.value
    doc_ids = batch["doc_id"].to_numpy()
    texts = _SeededTexts(batch["text"], index.rule.min_tile)
    matches = index.shared(texts.hashes)
    counts = np.bincount(texts.texts_at(texts.places[matches]))
    offsets, leaks = lengths_to_offsets(counts), []
    for row in np.flatnonzero(counts):
        doc_matches, (start, stop) = (
            matches[offsets[row] : offsets[row + 1]],
            texts.offsets[row : row + 2],
        )
        doc_leaks = index.leaks(
            texts.tokens[start:stop],
            texts.places[doc_matches] - start,
            texts.hashes[doc_matches],
        )
        leaks += [(doc_ids[row], *leak) for leak in doc_leaks]
    return [[leak[column] for leak in leaks] for column in range(5)]
