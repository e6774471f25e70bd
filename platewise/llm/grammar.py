"""Re-Pair compression of a sequence of ids (Larsson and Moffat, 2000), with random-access decompression."""

from typing import NamedTuple

import numpy as np

from platewise.llm.arrays import GOLDEN_RATIO_64, lengths_to_offsets, is_run_start

# A rule costs about three symbols to store and saves one per use.
_MIN_PAIR_COUNT = 4

# Each round lowers the pair frequency threshold by this factor.
_MAX_FREQUENCY_RATIO = 8

# Once the threshold reaches its minimum, stop when a round shrinks the sequence by less than this fraction.
_MIN_COMPRESSION_GAIN = 0.02


class Grammar(NamedTuple):
    """A sequence of ids compressed into terminals and pair rules.

    Symbol ``s`` is the id ``terminals[s]`` if ``s < len(terminals)``, and otherwise the pair of symbols
    ``rules[s - len(terminals)]``. ``lengths`` holds the number of ids that each rule expands to.
    """

    terminals: np.ndarray
    rules: np.ndarray
    lengths: np.ndarray
    sequence: np.ndarray

    @classmethod
    def compress(cls, ids: np.ndarray) -> "Grammar":
        """Compress vocabulary ids by repeatedly replacing frequent adjacent pairs with new symbols.

        Each round replaces all pairs of similar frequency at once. On overlap, the more frequent pair takes priority.
        """
        is_used = np.bincount(ids) > 0
        terminals = np.flatnonzero(is_used)
        sequence = (np.cumsum(is_used) - 1).astype(np.uint32)[ids]
        rules = np.zeros((0, 2), np.int64)
        lengths = np.ones(len(terminals), np.int64)
        min_count = len(ids)
        while len(sequence) > _MIN_PAIR_COUNT:
            n_symbols = len(lengths)
            prev_length = len(sequence)
            keys = (
                sequence[:-1].astype(np.uint32 if n_symbols < 1 << 16 else np.uint64)
                * n_symbols
                + sequence[1:]
            )
            pairs, counts = _find_frequent_keys(keys)
            min_count = max(
                min(min_count, counts.max(initial=0)) // _MAX_FREQUENCY_RATIO,
                _MIN_PAIR_COUNT,
            )
            is_eligible = counts >= min_count
            sequence, replaced_pairs = _replace(
                sequence, keys, pairs[is_eligible], counts[is_eligible], n_symbols
            )
            new_rules = np.column_stack(
                np.divmod(replaced_pairs.astype(np.int64), n_symbols)
            )
            rules = np.concatenate([rules, new_rules])
            lengths = np.append(lengths, lengths[new_rules].sum(axis=1))
            if (
                min_count == _MIN_PAIR_COUNT
                and len(sequence) > (1 - _MIN_COMPRESSION_GAIN) * prev_length
            ):
                break
        return cls(
            *map(_downcast, (terminals, rules, lengths[len(terminals) :], sequence))
        )

    def expand(self, start: int = 0, stop: int | None = None) -> np.ndarray:
        """Decompress the ids in ``[start, stop)``, expanding only the rules that overlap that range."""
        n_terminals = len(self.terminals)
        lengths = np.append(
            np.ones(n_terminals, np.int64), self.lengths.astype(np.int64)
        )
        lefts, rights = (
            np.append(np.zeros(n_terminals, np.int64), side.astype(np.int64))
            for side in self.rules.T
        )
        positions = lengths_to_offsets(lengths[self.sequence])
        start = max(start, 0)
        stop = positions[-1] if stop is None else min(stop, positions[-1])
        if start >= stop:
            return np.zeros(0, np.uint32)
        covering_slice = slice(
            np.searchsorted(positions, start, "right") - 1,
            np.searchsorted(positions, stop),
        )
        symbols = self.sequence[covering_slice].astype(np.int64)
        positions = positions[covering_slice] - start
        # Each symbol is written at its start position, then overwritten by its left child until a terminal remains.
        expanded = np.zeros(stop - start + 1, np.int64)
        while len(symbols):
            expanded[np.clip(positions, -1, stop - start)] = symbols
            nonterminals = np.flatnonzero(symbols >= n_terminals)
            symbols = symbols[nonterminals]
            positions = positions[nonterminals]
            overlaps_range = (positions < stop - start) & (
                positions + lengths[symbols] > 0
            )
            symbols = symbols[overlaps_range]
            positions = positions[overlaps_range]
            positions = np.concatenate([positions, positions + lengths[lefts[symbols]]])
            symbols = np.concatenate([lefts[symbols], rights[symbols]])
        return self.terminals.astype(np.uint32)[expanded[:-1]]


def _find_frequent_keys(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the keys that occur at least ``_MIN_PAIR_COUNT`` times, and their counts."""
    sorted_keys = np.sort(keys)
    lag = _MIN_PAIR_COUNT - 1
    repeated_keys = sorted_keys[lag:][sorted_keys[lag:] == sorted_keys[:-lag]]
    run_starts = np.flatnonzero(is_run_start(repeated_keys))
    return (
        repeated_keys[run_starts],
        np.diff(run_starts, append=len(repeated_keys)) + lag,
    )


def _replace(
    sequence: np.ndarray,
    keys: np.ndarray,
    pairs: np.ndarray,
    counts: np.ndarray,
    next_symbol: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Replace pairs with symbols numbered from ``next_symbol``. Return the new sequence and the replaced pairs."""
    if not len(pairs):
        return sequence, pairs
    key_bits = 8 * keys.itemsize
    table_bits = len(pairs).bit_length() + 4
    multiplier = (GOLDEN_RATIO_64 >> np.uint64(64 - key_bits)).astype(keys.dtype)
    # Break frequency ties by hash so that a repeated passage shrinks along its entire length.
    ranked_pairs = pairs[np.lexsort((pairs * multiplier, counts))]
    # On a hash collision, the less frequent pair is deferred to a later round.
    rank_table = np.zeros(1 << table_bits, np.int32)
    rank_table[(ranked_pairs * multiplier) >> (key_bits - table_bits)] = np.arange(
        1, len(ranked_pairs) + 1
    )
    ranks = rank_table.take((keys * multiplier) >> (key_bits - table_bits))
    ranks *= np.append(ranked_pairs[:1], ranked_pairs).take(ranks) == keys

    # Adjacent pairs tie only within a run of the same symbol, where every second position is selected.
    priorities = np.pad(2 * ranks, 1)
    priorities[1::2] += priorities[1::2] > 0
    positions = np.flatnonzero(
        (priorities[1:-1] > priorities[:-2]) & (priorities[1:-1] > priorities[2:])
    )
    pair_indices = ranks[positions].astype(np.int64) - 1
    is_frequent = (
        np.bincount(pair_indices, minlength=len(ranked_pairs)) >= _MIN_PAIR_COUNT
    )
    positions = positions[is_frequent[pair_indices]]
    pair_indices = pair_indices[is_frequent[pair_indices]]
    sequence[positions] = (next_symbol - 1 + np.cumsum(is_frequent))[pair_indices]
    keep_mask = np.ones(len(sequence), bool)
    keep_mask[positions + 1] = False
    return sequence.take(np.flatnonzero(keep_mask)), ranked_pairs[is_frequent]


def _downcast(values: np.ndarray) -> np.ndarray:
    return values.astype(np.min_scalar_type(values.max(initial=0)))
