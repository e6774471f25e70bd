"""A minimal perfect hash function for 128-bit keys, using under four bits per key (Limasset et al., 2017).

Each level is a bit array with two bits per remaining key. A key that hashes to a position without a collision sets
that bit, and colliding keys move to the next level. A key's slot is its rank: the number of set bits before its own.
"""

import numpy as np

from platewise.llm.arrays import GOLDEN_RATIO_64, mix64, lengths_to_offsets


class PerfectHash:
    """Maps ``n`` keys, each a row of two 64-bit integers, one-to-one onto the slots ``0..n-1``."""

    def __init__(self, level_sizes: np.ndarray, bits: np.ndarray):
        self.level_sizes = level_sizes
        self.bits = bits
        self._set_before = lengths_to_offsets(np.bitwise_count(bits))

    @classmethod
    def build(cls, keys: np.ndarray) -> "PerfectHash":
        """Build the hash function for the given keys, which must be unique."""
        levels = []
        while len(keys):
            size = -(-2 * len(keys) // 64) * 64
            positions = _hash_positions(keys, len(levels), size)
            is_singleton = np.bincount(positions, minlength=size) == 1
            if not is_singleton.any() and len(np.unique(keys, axis=0)) < len(keys):
                raise ValueError("A perfect hash needs keys that all differ")
            levels.append(is_singleton)
            keys = keys[~is_singleton[positions]]
        bits = np.packbits(
            np.concatenate([np.zeros(0, bool), *levels]), bitorder="little"
        ).view("<u8")
        return cls(np.array([len(level) for level in levels], np.int64), bits)

    def slots(self, keys: np.ndarray) -> np.ndarray:
        """Return the slot of each key. Unknown keys map to either -1 or an arbitrary slot."""
        slots = np.full(len(keys), -1)
        pending = np.arange(len(keys))
        for level, (bit_offset, size) in enumerate(
            zip(lengths_to_offsets(self.level_sizes), self.level_sizes)
        ):
            if not len(pending):
                break
            word_index, shift = np.divmod(
                bit_offset + _hash_positions(keys[pending], level, size), 64
            )
            bit_mask = np.uint64(1) << shift.view(np.uint64)
            found = (self.bits[word_index] & bit_mask) != 0
            word_index = word_index[found]
            lower_mask = bit_mask[found] - np.uint64(1)
            slots[pending[found]] = self._set_before[word_index] + np.bitwise_count(
                self.bits[word_index] & lower_mask
            )
            pending = pending[~found]
        return slots


def _hash_positions(keys: np.ndarray, level: int, size: int) -> np.ndarray:
    first, second = keys.astype(np.uint64).T
    return (
        mix64(first + mix64(second + np.uint64(level)) * GOLDEN_RATIO_64)
        % np.uint64(size)
    ).view(np.int64)
