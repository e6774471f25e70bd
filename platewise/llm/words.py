"""Vectorized word splitting for text columns, and hashing of words and word n-grams."""

from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from platewise.llm.arrays import GOLDEN_RATIO_64, get_bytes_and_offsets, mix64

WHITE_SPACE = " \t\n\x0b\x0c\r"
SPACE = ord(" ")

# Words up to this length are hashed in vectorized 8-byte blocks; longer words are hashed individually.
_SHORT_WORD_BYTES = 40
_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def is_visible(data: np.ndarray) -> np.ndarray:
    """Return a mask of the bytes that are not ASCII whitespace."""
    return (data != SPACE) & ((data < 0x09) | (data > 0x0D))


def is_alphanumeric(data: np.ndarray) -> np.ndarray:
    """Return a mask of the bytes in lowercased UTF-8 that belong to a letter or digit.

    Outside ASCII, only U+0080 to U+00BF and U+2000 to U+207F (typographic spaces, quotes and dashes) are excluded.
    """
    mask = (
        (data >= 0x80)
        | ((data >= ord("a")) & (data <= ord("z")))
        | ((data >= ord("0")) & (data <= ord("9")))
    )
    mask[np.flatnonzero(data[:-1] == 0xC2)[:, None] + np.arange(2)] = False
    mask[
        np.flatnonzero((data[:-2] == 0xE2) & (data[1:-1] <= 0x81))[:, None]
        + np.arange(3)
    ] = False
    return mask


class Words(NamedTuple):
    """Word ``w`` is ``data[starts[w]:ends[w]]``, and text ``t`` has the words ``offsets[t]:offsets[t + 1]``."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(
        cls,
        texts: pa.Array,
        is_word_byte: Callable[[np.ndarray], np.ndarray] = is_visible,
    ) -> "Words":
        """Split texts into maximal runs of bytes that satisfy ``is_word_byte``. A null text has no words."""
        data, text_offsets = get_bytes_and_offsets(
            pc.binary_join_element_wise(texts.cast(pa.string()), "", " ")
        )
        data = np.concatenate([data, np.full(8, SPACE, np.uint8)])
        boundaries = np.flatnonzero(np.diff(is_word_byte(data), prepend=False))
        starts = boundaries[0::2].copy()
        ends = boundaries[1::2].copy()
        return cls(data, starts, ends, np.searchsorted(starts, text_offsets))

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.offsets)

    def hashes(self) -> np.ndarray:
        """Return an unsigned 64-bit hash of each word."""
        uint64_view = np.ndarray(len(self.data) - 7, "<u8", self.data, strides=(1,))
        lengths = self.ends - self.starts
        hashes = mix64(
            (uint64_view[self.starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)])
            + lengths.view(np.uint64) * GOLDEN_RATIO_64
        )
        pending = np.flatnonzero(lengths > 8)
        for byte_offset in range(8, _SHORT_WORD_BYTES, 8):
            remaining_bytes = lengths[pending] - byte_offset
            block = (
                uint64_view[self.starts[pending] + byte_offset]
                & _LOW_BYTE_MASKS[np.minimum(remaining_bytes, 8)]
            )
            hashes[pending] = mix64(hashes[pending] ^ block)
            pending = pending[remaining_bytes > 8]
        for word_index in pending:
            hashes[word_index] = xxhash.xxh3_64_intdigest(
                self.data[self.starts[word_index] : self.ends[word_index]]
            )
        return hashes


class RollingHash:
    """Constant-time Karp-Rabin hash of any run of tokens, computed as a polynomial in an odd base modulo 2**64."""

    def __init__(self, tokens: np.ndarray, base: int = 0xD6E8FEB86659FD93):
        self._prefixes = np.zeros(len(tokens) + 1, np.uint64)
        np.cumsum(
            tokens * np.cumprod(np.full(len(tokens), base, np.uint64)),
            out=self._prefixes[1:],
        )
        self._inverse_powers = np.cumprod(
            np.full(len(tokens), pow(base, -1, 1 << 64), np.uint64)
        )

    def of(self, starts: np.ndarray, length: np.ndarray | int) -> np.ndarray:
        """Hash the ``length`` tokens from each start. Equal runs have equal hashes regardless of position."""
        return (
            self._prefixes[starts + length] - self._prefixes[starts]
        ) * self._inverse_powers[starts]
