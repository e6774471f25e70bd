"""Greedy string tiling with running Karp-Rabin matching (Wise, 1993)."""

from collections import defaultdict, deque
from typing import NamedTuple

import numpy as np

from platewise.llm.words import RollingHash


class Tile(NamedTuple):
    """A run of tokens that a pattern and a text have in common."""

    pattern_start: int
    text_start: int
    length: int


class _TokenSequence:
    """A token sequence that tracks which tokens are marked as part of a tile."""

    def __init__(self, tokens: np.ndarray):
        self.tokens = tokens
        self.is_marked = np.zeros(len(tokens), bool)
        self._rolling = RollingHash(tokens)

    def free_runs(self, length: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the start positions and hashes of all runs of ``length`` unmarked tokens."""
        cumulative_marked = np.append(0, np.cumsum(self.is_marked))
        starts = np.flatnonzero(
            cumulative_marked[length:] == cumulative_marked[:-length]
        )
        return starts, self._rolling.of(starts, length)

    def is_free(self, start: int, length: int) -> bool:
        """Return whether a run is still unmarked, assuming it was unmarked before the pass for this tile length."""
        return not (self.is_marked[start] or self.is_marked[start + length - 1])


def greedy_string_tiling(
    pattern: np.ndarray, text: np.ndarray, min_length: int
) -> list[Tile]:
    """Repeatedly mark the longest common run of unmarked tokens, down to ``min_length``, and return the tiles.

    Tokens are unsigned 64-bit hashes, and each belongs to at most one tile. Ties are broken by earliest position in
    the pattern, then in the text. The longest match length is found by binary search over Karp-Rabin hashes, so
    matching pairs are never enumerated and repetitive texts cost no more than others.
    """
    sequences = (_TokenSequence(pattern), _TokenSequence(text))
    tiles = []
    max_length = min(len(pattern), len(text))
    while (
        length := _longest_match_length(*sequences, min_length, max_length)
    ) >= min_length:
        tiles += _mark_tiles(*sequences, length)
        max_length = min(length - 1, np.count_nonzero(~sequences[0].is_marked))
    return tiles


def _longest_match_length(
    pattern: _TokenSequence, text: _TokenSequence, min_length: int, max_length: int
) -> int:
    """Binary search for the length of the longest common unmarked run. Return ``min_length - 1`` if none is in range."""
    best_length = min_length - 1
    candidate_length = max_length
    while best_length < max_length:
        if set(pattern.free_runs(candidate_length)[1].tolist()).isdisjoint(
            text.free_runs(candidate_length)[1].tolist()
        ):
            max_length = candidate_length - 1
        else:
            best_length = candidate_length
        candidate_length = (best_length + max_length + 1) // 2
    return best_length


def _mark_tiles(
    pattern: _TokenSequence, text: _TokenSequence, length: int
) -> list[Tile]:
    text_starts_by_hash = defaultdict(deque)
    tiles = []
    for start, run_hash in zip(*(column.tolist() for column in text.free_runs(length))):
        text_starts_by_hash[run_hash].append(start)
    for start, run_hash in zip(
        *(column.tolist() for column in pattern.free_runs(length))
    ):
        while text_starts_by_hash.get(run_hash) and pattern.is_free(start, length):
            text_start = text_starts_by_hash[run_hash].popleft()
            pattern_slice = slice(start, start + length)
            text_slice = slice(text_start, text_start + length)
            if text.is_free(text_start, length) and np.array_equal(
                pattern.tokens[pattern_slice], text.tokens[text_slice]
            ):
                pattern.is_marked[pattern_slice] = text.is_marked[text_slice] = True
                tiles.append(Tile(start, text_start, length))
    return tiles
