"""Word shingle sets, with fast similarity sketches and exact Jaccard comparison."""

from fractions import Fraction
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from platewise.llm.arrays import (
    GOLDEN_RATIO_64,
    mix64,
    lengths_to_offsets,
    is_run_start,
    offsets_to_segment_ids,
    ranges,
    segment_sums,
)
from platewise.llm.words import RollingHash, Words

EMPTY_BIN = np.iinfo(np.uint64).max

# Sketch values pack the round number above this many hash bits, so earlier rounds always have smaller values.
_HASH_BITS = 48
_MAX_MATRIX_CELLS = 1 << 22


class ShingleSets(NamedTuple):
    """A batch of shingle sets. Set ``s`` holds the distinct 64-bit hashes ``hashes[offsets[s]:offsets[s + 1]]``."""

    hashes: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, shingle_words: int) -> "ShingleSets":
        """Build each text's word n-gram set, with A-Z lowercased. Fewer than ``shingle_words`` words form one shingle."""
        words = Words.of(pc.ascii_lower(texts))
        counts = np.maximum(words.counts - shingle_words + 1, words.counts > 0)
        lengths = np.repeat(np.minimum(words.counts, shingle_words), counts)
        hashes = RollingHash(words.hashes()).of(
            ranges(words.offsets[:-1], counts), lengths
        )
        offsets = lengths_to_offsets(counts)
        for start, stop in pairwise(offsets.tolist()):
            hashes[start:stop].sort()
        is_first = is_run_start(hashes, offsets_to_segment_ids(offsets))
        return cls(
            hashes[is_first],
            lengths_to_offsets(segment_sums(is_first, offsets, np.int64)),
        )

    @property
    def sizes(self) -> np.ndarray:
        """The number of shingles in each set."""
        return np.diff(self.offsets)

    def digests(self) -> tuple[np.ndarray, np.ndarray]:
        """Return a 128-bit digest of each set as two 64-bit halves. Equal sets have equal digests."""
        mixed = mix64(self.hashes)
        return segment_sums(mixed, self.offsets).view(np.int64), segment_sums(
            mix64(mixed), self.offsets
        ).view(np.int64)

    def sketches(self, n_bins: int) -> np.ndarray:
        """Return ``n_bins`` values per set. Two sets match in a bin with probability equal to their Jaccard similarity.

        Implements the fast similarity sketch of Dahlgaard, Knudsen and Thorup (2017). In each of the first ``n_bins``
        rounds, every shingle is hashed to a bin, which keeps its minimum value. In round ``n_bins + b`` all shingles
        go to bin ``b``, so a non-empty set has no empty bins. A set is skipped once all its bins are filled, which
        takes about ``n_bins * log(n_bins)`` insertions. The number of matching bins satisfies Chernoff bounds.
        """
        sketches = np.full((len(self.sizes), n_bins), EMPTY_BIN, np.uint64)
        unfilled = np.flatnonzero(self.sizes)
        start_round = 0
        while len(unfilled):
            # Process rounds in growing batches. Extra rounds are harmless, since they only produce larger values.
            end_round = (
                min(start_round + start_round // 3 + 1, n_bins)
                if start_round < n_bins
                else 2 * n_bins
            )
            rounds = np.arange(start_round, end_round, dtype=np.uint64)[:, None]
            sizes = self.sizes[unfilled]
            hashed = mix64(
                self.hashes[ranges(self.offsets[unfilled], sizes)]
                + (rounds + np.uint64(1)) * GOLDEN_RATIO_64
            )
            bin_ids = (
                ((hashed & 0xFFFFFFFF) * np.uint64(n_bins)) >> 32
                if start_round < n_bins
                else rounds - np.uint64(n_bins)
            )
            flat_indices = np.repeat(unfilled * n_bins, sizes) + bin_ids.view(np.int64)
            values = (hashed >> (64 - _HASH_BITS)) | (rounds << _HASH_BITS)
            np.minimum.at(sketches.ravel(), flat_indices.ravel(), values.ravel())
            unfilled = unfilled[sketches[unfilled].max(axis=1) == EMPTY_BIN]
            start_round = end_round
        return sketches

    def buckets(self, bands: int, band_bins: int) -> np.ndarray:
        """Return one row of LSH buckets per set, with one hash per sketch band."""
        bin_hashes = mix64(
            self.sketches(bands * band_bins)
            + np.arange(bands * band_bins, dtype=np.uint64) * GOLDEN_RATIO_64
        )
        return bin_hashes.reshape(-1, bands, band_bins).sum(axis=2).view(np.int64)

    def similar(self, threshold: Fraction) -> np.ndarray:
        """Return a boolean matrix of pairs with Jaccard similarity at least ``threshold``. Sets must be non-empty."""
        n_sets = len(self.sizes)
        order = np.argsort(self.hashes)
        is_first = is_run_start(self.hashes[order])
        is_shared = ~(is_first & np.append(is_first[1:], True))
        rows = offsets_to_segment_ids(self.offsets)[order[is_shared]]
        columns = np.cumsum(is_first[is_shared]) - 1
        n_columns = np.count_nonzero(is_first[is_shared])
        chunk_width = _MAX_MATRIX_CELLS // n_sets
        intersections = np.zeros((n_sets, n_sets), np.int64)
        for start in range(0, n_columns, chunk_width):
            chunk = slice(*np.searchsorted(columns, [start, start + chunk_width]))
            incidence = np.zeros(
                (n_sets, min(chunk_width, n_columns - start)), np.float32
            )
            incidence[rows[chunk], columns[chunk] - start] = 1
            intersections += (incidence @ incidence.T).astype(np.int64)
        np.fill_diagonal(intersections, self.sizes)
        return (
            intersections * threshold.denominator
            >= (np.add.outer(self.sizes, self.sizes) - intersections)
            * threshold.numerator
        )
