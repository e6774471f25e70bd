"""Apply byte-pair encoding (BPE) merges in rank order, breaking ties from left to right."""

import heapq
from collections.abc import Sequence
from itertools import pairwise

import numpy as np

from platewise.llm.arrays import lengths_to_offsets

# Sentinel that separates fragments and marks symbols that were merged into their left neighbour.
_SEPARATOR_ID = (1 << 31) - 1
_NO_MERGE = np.iinfo(np.int64).max

# The vectorized loop needs one iteration per merge in a fragment, so longer fragments are merged individually.
_MAX_VECTORIZED_LENGTH = 48


class MergeTable:
    """Lookup table of BPE merges, built from ``(left, right, merged)`` ids in rank order."""

    def __init__(self, merges: Sequence[tuple[int, int, int]]):
        self._rank_of = {
            (left, right): rank for rank, (left, right, _) in enumerate(merges)
        }
        self._merged = np.array([merged for *_, merged in merges], np.int64)
        sorted_entries = sorted(
            (left << 31 | right, rank) for (left, right), rank in self._rank_of.items()
        )
        self._pairs, self._ranks = np.array([*sorted_entries, (_NO_MERGE, 0)]).T.copy()

    def apply(
        self, symbols: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Merge each fragment independently, vectorized across fragments. Return the ids and their offsets."""
        ids = np.insert(symbols.astype(np.int64), offsets, _SEPARATOR_ID)
        separators = offsets + np.arange(len(offsets))
        for fragment in np.flatnonzero(np.diff(offsets) > _MAX_VECTORIZED_LENGTH):
            padded_slice = slice(separators[fragment], separators[fragment + 1] + 1)
            ids[padded_slice] = self._merge_one(ids[padded_slice].tolist())
        prev_pos = np.arange(len(ids)) - 1
        next_pos = np.arange(len(ids)) + 1
        priorities = self._claims(ids, np.roll(ids, -1), np.arange(len(ids)))
        while len(
            best_merges := (
                min_priorities := np.minimum.reduceat(priorities, separators)
            )[min_priorities < _NO_MERGE]
        ):
            positions = best_merges & 0xFFFFFFFF
            rights = next_pos[positions]
            ids[positions], ids[rights], priorities[rights] = (
                self._merged[best_merges >> 32],
                _SEPARATOR_ID,
                _NO_MERGE,
            )
            next_pos[positions] = next_pos[rights]
            prev_pos[next_pos[positions]] = positions
            lefts = np.concatenate([prev_pos[positions], positions])
            priorities[lefts] = self._claims(ids[lefts], ids[next_pos[lefts]], lefts)
        return (
            ids[ids != _SEPARATOR_ID],
            lengths_to_offsets(ids != _SEPARATOR_ID)[separators],
        )

    def _claims(
        self, left_ids: np.ndarray, right_ids: np.ndarray, positions: np.ndarray
    ) -> np.ndarray:
        """Return each pair's merge priority (rank in the high bits, position in the low bits), or ``_NO_MERGE``."""
        pairs = left_ids << 31 | right_ids
        indices = np.searchsorted(self._pairs, pairs)
        return np.where(
            self._pairs[indices] == pairs,
            self._ranks[indices] << 32 | positions,
            _NO_MERGE,
        )

    def _merge_one(self, ids: list[int]) -> list[int]:
        """Merge a single fragment, with a separator at each end, in O(n log n) time."""
        get_rank = self._rank_of.get
        prev_pos = list(range(-1, len(ids)))
        next_pos = list(range(1, len(ids) + 1))
        heap = [
            (rank, position)
            for position, rank in enumerate(map(get_rank, pairwise(ids)))
            if rank is not None
        ]
        heapq.heapify(heap)
        while heap:
            rank, position = heapq.heappop(heap)
            right = next_pos[position]
            if get_rank((ids[position], ids[right])) != rank:
                continue
            ids[position], ids[right] = int(self._merged[rank]), _SEPARATOR_ID
            next_pos[position] = next_pos[right]
            prev_pos[next_pos[position]] = position
            for left in (prev_pos[position], position):
                if (
                    next_rank := get_rank((ids[left], ids[next_pos[left]]))
                ) is not None:
                    heapq.heappush(heap, (next_rank, left))
        return ids
