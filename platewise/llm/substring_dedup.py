"""Exact substring deduplication: remove long passages that already appear in an earlier document.

A difference cover is a set of residues modulo a period such that, for any two positions, some common shift smaller
than the period puts both in the set. Short n-grams (*anchors*) are hashed only at those positions, about a fifth of
the total, and two copies of a long window are still guaranteed to contain the same anchor at the same offset.

Each anchor shared by two documents is then extended to the full windows that contain it. Windows are grouped by
fingerprint rather than compared pairwise, so the row count is linear, not quadratic, in the copies of a passage.

Results are joined on ``key``: the document id XORed with a ``variant`` that distinguishes texts with the same id.
"""

from collections.abc import Iterator, Sequence
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, lit, struct, when, xxhash64

from platewise.llm.arrays import (
    to_binary_column,
    get_list_offsets,
    mix64,
    lengths_to_offsets,
    is_run_start,
    offsets_to_segment_ids,
    ranges,
    segment_sums,
)
from platewise.llm.documents import (
    has_duplicates,
    id_and_text_columns,
    select_docs_with_id,
    join_results,
)
from platewise.llm.tasks import map_slices, temp_column_name, with_computed_columns
from platewise.llm.words import SPACE, RollingHash, Words
from platewise.operators.sizes import broadcast_if_small
from platewise.sources.folders import materialize, scratch_folder

# Perfect difference sets by period: each non-zero residue is the difference of exactly one pair of members.
DIFFERENCE_COVERS = {
    1: (0,),
    3: (0, 1),
    7: (0, 1, 3),
    13: (0, 1, 3, 9),
    21: (0, 1, 4, 14, 16),
    31: (0, 1, 3, 8, 12, 18),
    57: (0, 1, 3, 13, 32, 36, 43, 52),
    73: (0, 1, 3, 7, 15, 31, 36, 54, 63),
    91: (0, 1, 3, 9, 27, 49, 56, 61, 77, 81),
}

# Duplicates within a slice are resolved map-side, so even the most common passage shuffles one document per slice.
_SLICE_BYTES = 4 * 1024**2

# Each row is a hash occurrence at ``start`` or, if ``settled`` > 0, a span of that length resolved within its slice.
_OCCURRENCES_SCHEMA = (
    "doc_id long, variant long, start int, settled int, hash long, check int"
)


class _Stretches(NamedTuple):
    """Half-open spans of word positions. ``owners`` holds the document key or row index of each span."""

    owners: np.ndarray
    starts: np.ndarray
    stops: np.ndarray

    @classmethod
    def listed_in(cls, span_lists: pa.ListArray, limits: np.ndarray) -> "_Stretches":
        """Build merged spans from a list column, keyed by row index and clipped to each row's limit."""
        owners = offsets_to_segment_ids(get_list_offsets(span_lists))
        bounds = span_lists.flatten()
        starts, stops = (
            np.clip(bounds.field(name).to_numpy(), 0, limits[owners])
            for name in ("start", "stop")
        )
        return cls(owners, starts, stops).merged()

    def merged(self) -> "_Stretches":
        """Sort the spans and merge those that overlap or are adjacent within each owner."""
        owners, starts, stops = (
            column[np.lexsort((self.starts, self.owners))] for column in self
        )
        owner_offsets = np.cumsum(is_run_start(owners)) << 33
        running_max_stop = np.maximum.accumulate(stops + owner_offsets)
        group_starts = np.flatnonzero(
            starts + owner_offsets > np.append(0, running_max_stop[:-1])
        )
        return _Stretches(
            owners[group_starts],
            starts[group_starts],
            np.maximum.reduceat(stops, group_starts),
        )


def remove_repeated_passages(docs: DataFrame, window: int = 50) -> DataFrame:
    """Remove passages that appear in earlier documents, adding ``kept_text``, ``n_words`` and ``n_removed``.

    Texts are split on ASCII whitespace and words are compared without normalization. A word is removed if it is in a
    sequence of ``window`` words that also appears in a document with a smaller ``doc_id``. Sequences are matched
    against the original input by 96-bit fingerprint, and repeats within a single document are kept. The remaining
    words are joined with single spaces. Long texts are never truncated.

    A null text has no words. Rows with a null id are excluded from matching. Rows that share an id are never
    deduplicated against each other, and each is evaluated on its own text. Empty input returns an empty result.
    """
    if window < 1:
        raise ValueError("A window has at least one word")
    # A longer period needs fewer anchors, but they are shorter and match more often between unrelated texts.
    period = max(
        period
        for period in DIFFERENCE_COVERS
        if period == 1 or 3 * period <= 2 * window
    )
    texts = select_docs_with_id(docs)
    spans_column = temp_column_name()
    has_duplicate_ids = has_duplicates(texts, "doc_id")
    # A constant zero adds almost nothing to the shuffle size, so only hash the texts when ids are not unique.
    variant = xxhash64("text") if has_duplicate_ids else lit(0).cast("long")
    by_fingerprint = Window.partitionBy("hash", "check", "settled")
    min_doc_id = F.min("doc_id").over(by_fingerprint)
    max_doc_id = F.max("doc_id").over(by_fingerprint)

    with scratch_folder(docs.sparkSession, "anchors") as scratch:
        texts = materialize(texts.distinct(), scratch) if has_duplicate_ids else texts
        texts = texts.withColumn("variant", variant)
        anchors = map_slices(
            texts,
            partial(_find_anchor_occurrences, window=window, period=period),
            _OCCURRENCES_SCHEMA,
            _SLICE_BYTES,
        )
        candidate_spans = materialize(
            _collect_matching_spans(anchors, min_doc_id < max_doc_id, period), scratch
        )
        candidate_docs = texts.withColumn("key", _document_key(variant)).join(
            broadcast_if_small(candidate_spans), "key"
        )
        windows = map_slices(
            candidate_docs,
            partial(_extend_shared_anchors, window=window),
            _OCCURRENCES_SCHEMA,
            _SLICE_BYTES,
        )
        duplicate_spans = materialize(
            _collect_matching_spans(windows, col("doc_id") > min_doc_id, window)
        )
    docs_with_spans = join_results(
        docs,
        duplicate_spans.withColumnRenamed("stretches", spans_column),
        _document_key(variant),
    )
    inputs = [*id_and_text_columns(), col(spans_column).alias("stretches")]
    return with_computed_columns(
        docs_with_spans,
        inputs,
        _remove_spans,
        "kept_text string, n_words long, n_removed long",
    ).drop(spans_column)


def _document_key(variant: Column) -> Column:
    return col("doc_id").cast("long").bitwiseXOR(variant)


def _find_anchor_occurrences(
    batch: pa.RecordBatch, window: int, period: int
) -> Sequence:
    """Return anchor occurrences. Each represents the ``period`` windows that contain it and starts at the first."""
    words = Words.of(batch["text"])
    anchor_length = window - period + 1
    n_positions = np.where(words.counts >= window, words.counts - anchor_length + 1, 0)
    n_periods = -(-n_positions // period)
    cover = np.array(DIFFERENCE_COVERS[period])
    rows = np.repeat(np.arange(len(batch)), n_periods * len(cover))
    positions = (ranges(0, n_periods)[:, None] * period + cover).ravel()
    in_bounds = positions < n_positions[rows]
    rows = rows[in_bounds]
    positions = positions[in_bounds]
    hashes = RollingHash(words.hashes()).of(
        words.offsets[rows] + positions, anchor_length
    )
    doc_ids = batch["doc_id"].to_numpy()[rows]
    checksums = np.zeros(len(rows), np.int32)
    min_ids, max_ids = _doc_id_range_by_fingerprint(doc_ids, hashes, checksums)
    return _build_occurrence_rows(
        batch,
        rows,
        positions - period + 1,
        hashes,
        checksums,
        doc_ids == min_ids,
        min_ids < max_ids,
        period,
    )


def _extend_shared_anchors(batch: pa.RecordBatch, window: int) -> Sequence:
    """Return occurrences of the windows that contain a shared anchor."""
    words = Words.of(batch["text"])
    rows, starts, stops = _Stretches.listed_in(
        batch["stretches"], np.maximum(words.counts - window + 1, 0)
    )
    rows = np.repeat(rows, stops - starts)
    positions = ranges(starts, stops - starts)
    tokens = words.hashes()
    window_starts = words.offsets[rows] + positions
    hashes = RollingHash(tokens).of(window_starts, window)
    checksums = (RollingHash(mix64(tokens)).of(window_starts, window) >> 32).astype(
        np.int32
    )
    doc_ids = batch["doc_id"].to_numpy()[rows]
    min_ids, _ = _doc_id_range_by_fingerprint(doc_ids, hashes, checksums)
    return _build_occurrence_rows(
        batch,
        rows,
        positions,
        hashes,
        checksums,
        doc_ids == min_ids,
        doc_ids > min_ids,
        window,
    )


def _doc_id_range_by_fingerprint(
    doc_ids: np.ndarray, hashes: np.ndarray, checksums: np.ndarray
) -> Iterator[np.ndarray]:
    """For each occurrence, return the minimum and maximum document id with the same fingerprint in this slice."""
    order = np.argsort(hashes)
    is_group_start = is_run_start(hashes[order], checksums[order])
    group_ids = np.empty(len(order), np.int64)
    group_ids[order] = np.cumsum(is_group_start) - 1
    return (
        ufunc.reduceat(doc_ids[order], np.flatnonzero(is_group_start))[group_ids]
        for ufunc in (np.minimum, np.maximum)
    )


def _build_occurrence_rows(
    batch: pa.RecordBatch,
    rows: np.ndarray,
    starts: np.ndarray,
    hashes: np.ndarray,
    checksums: np.ndarray,
    should_emit: np.ndarray,
    is_resolved: np.ndarray,
    length: int,
) -> Sequence:
    """Build the rows to shuffle. Locally resolved spans use their document key as the hash to avoid skew."""
    doc_ids = batch["doc_id"].to_numpy()
    variants = batch["variant"].to_numpy()
    span_rows, span_starts, span_stops = _Stretches(
        rows[is_resolved], starts[is_resolved], starts[is_resolved] + length
    ).merged()
    occurrences = rows, starts, np.zeros_like(starts), hashes.view(np.int64), checksums
    resolved_spans = (
        span_rows,
        span_starts,
        span_stops - span_starts,
        (doc_ids ^ variants)[span_rows],
        np.zeros(len(span_rows), np.int32),
    )
    rows, *other_columns = (
        np.concatenate([column[should_emit], span_column])
        for column, span_column in zip(occurrences, resolved_spans)
    )
    return doc_ids[rows], variants[rows], *other_columns


def _collect_matching_spans(
    occurrences: DataFrame, condition: Column, length: int
) -> DataFrame:
    """Collect into ``stretches``, per ``key``, the spans that are resolved or whose occurrence meets ``condition``."""
    is_resolved = col("settled") > 0
    stop = col("start") + when(is_resolved, col("settled")).otherwise(length)
    matches = occurrences.withColumn("found", is_resolved | condition).filter("found")
    spans = matches.select(_document_key(col("variant")).alias("key"), "start", stop)
    sorted_spans = spans.repartition("key").sortWithinPartitions("key", "start")
    merged = map_slices(
        sorted_spans,
        _merge_span_rows,
        "key long, start int, stop int",
        4 * _SLICE_BYTES,
    )
    return merged.groupBy("key").agg(
        collect_list(struct("start", "stop")).alias("stretches")
    )


def _merge_span_rows(batch: pa.RecordBatch) -> Sequence:
    return _Stretches(*(column.to_numpy() for column in batch.columns)).merged()


def _remove_spans(batch: pa.RecordBatch) -> Sequence:
    words = Words.of(batch["text"])
    rows, starts, stops = _Stretches.listed_in(batch["stretches"], words.counts)
    keep_mask = np.ones(len(words.starts), bool)
    keep_mask[ranges(words.offsets[rows] + starts, stops - starts)] = False
    n_kept = segment_sums(keep_mask, words.offsets, np.int64)

    # Even entries of ``segments`` are words with one trailing space; odd entries are the remaining whitespace.
    words.data[words.ends] = SPACE
    segments = to_binary_column(
        words.data,
        np.append(np.column_stack([words.starts, words.ends + 1]), len(words.data)),
    )
    kept_words = pa.LargeListArray.from_arrays(
        lengths_to_offsets(n_kept), segments.take(2 * np.flatnonzero(keep_mask))
    )
    joined = pc.binary_join(kept_words, pa.scalar(b"", pa.large_binary())).cast(
        pa.string()
    )
    return pc.ascii_rtrim(joined, " "), words.counts, words.counts - n_kept
