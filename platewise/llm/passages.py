"""Split texts into passages and extract language-independent features from each passage."""

import string
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from platewise.llm.arrays import (
    GOLDEN_RATIO_64,
    mix64,
    lengths_to_offsets,
    offsets_to_segment_ids,
    ranges,
    segment_sums,
)
from platewise.llm.words import Words

PASSAGE_WORDS = 48

# Bytes are counted by class: one per group below, one per ASCII punctuation mark, and one for all other bytes.
_BYTE_GROUPS = [
    *(
        group.encode()
        for group in (
            string.ascii_lowercase,
            string.ascii_uppercase,
            string.digits,
            " ",
            "\n",
        )
    ),
    bytes(range(0x80, 0x100)),
    *(char.encode() for char in string.punctuation),
]
_BYTE_CLASS_LOOKUP = np.array(
    [
        next(
            (
                class_id
                for class_id, group in enumerate(_BYTE_GROUPS, 1)
                if byte in group
            ),
            0,
        )
        for byte in range(256)
    ]
)
_MAX_WORD_LENGTH = 16
_WORD_BUCKET_BITS = 5


class Bags(NamedTuple):
    """Passage features by text. Text ``t`` has the rows ``features[offsets[t]:offsets[t + 1]]``, at least one."""

    features: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Bags":
        """Split each text evenly into passages of up to ``PASSAGE_WORDS`` words. Blank texts get one empty passage."""
        words = Words.of(texts)
        n_passages = np.maximum(-(-words.counts // PASSAGE_WORDS), 1)
        offsets = lengths_to_offsets(n_passages)
        text_ids = offsets_to_segment_ids(offsets)
        passage_starts = (
            words.offsets[text_ids]
            + ranges(0, n_passages) * words.counts[text_ids] // n_passages[text_ids]
        )
        return cls(
            _extract_features(words, np.append(passage_starts, len(words.starts))),
            offsets,
        )

    def take(self, indices: np.ndarray) -> "Bags":
        """Return the bags of the texts at the given indices."""
        sizes = np.diff(self.offsets)[indices]
        return Bags(
            self.features[ranges(self.offsets[indices], sizes)],
            lengths_to_offsets(sizes),
        )


def _extract_features(words: Words, offsets: np.ndarray) -> np.ndarray:
    """Compute each passage's byte class, word length and word hash frequencies, repetition rates and length feature."""
    n_words = np.diff(offsets)
    passage_ids = offsets_to_segment_ids(offsets)
    hashes = words.hashes()
    lengths = words.ends - words.starts

    # Count the bytes of each word in a passage, plus the separator byte that follows it.
    is_counted = np.zeros(len(words.data) + 1, bool)
    is_counted[words.starts] = True
    is_counted[words.ends + 1] ^= True
    data = words.data[np.logical_xor.accumulate(is_counted[:-1])]
    byte_passage_ids = offsets_to_segment_ids(
        lengths_to_offsets(segment_sums(lengths + 1, offsets))
    )

    text_ids = offsets_to_segment_ids(words.offsets)
    prev_hashes = _previous_word_hashes(hashes, text_ids)
    trigram_hashes = hashes + GOLDEN_RATIO_64 * (
        prev_hashes + GOLDEN_RATIO_64 * _previous_word_hashes(prev_hashes, text_ids)
    )
    repeat_masks = (
        hashes == prev_hashes,
        _is_repeat_in_group(hashes, passage_ids),
        _is_repeat_in_group(trigram_hashes, text_ids),
    )
    frequencies = [
        _category_frequencies(
            byte_passage_ids,
            _BYTE_CLASS_LOOKUP.take(data),
            len(n_words),
            len(_BYTE_GROUPS) + 1,
        ),
        _category_frequencies(
            passage_ids,
            np.minimum(lengths, _MAX_WORD_LENGTH) - 1,
            len(n_words),
            _MAX_WORD_LENGTH,
        ),
        _category_frequencies(
            passage_ids,
            (hashes >> (64 - _WORD_BUCKET_BITS)).view(np.int64),
            len(n_words),
            1 << _WORD_BUCKET_BITS,
        ),
    ]
    repeat_rates = [
        segment_sums(mask, offsets, np.int64) / np.maximum(n_words, 1)
        for mask in repeat_masks
    ]
    length_feature = 1 - np.log1p(n_words) / np.log1p(PASSAGE_WORDS)
    return np.column_stack([*map(np.sqrt, frequencies), *repeat_rates, length_feature])


def _category_frequencies(
    passage_ids: np.ndarray, categories: np.ndarray, n_passages: int, n_categories: int
) -> np.ndarray:
    counts = np.bincount(
        passage_ids * n_categories + categories, minlength=n_passages * n_categories
    ).reshape(-1, n_categories)
    return counts / np.maximum(counts.sum(axis=1, keepdims=True), 1)


def _previous_word_hashes(hashes: np.ndarray, text_ids: np.ndarray) -> np.ndarray:
    return np.roll(hashes, 1) * (np.diff(text_ids, prepend=-1) == 0)


def _is_repeat_in_group(hashes: np.ndarray, group_ids: np.ndarray) -> np.ndarray:
    """Flag hashes that occur earlier in the same group. Each index is packed into the low bits of its sort key."""
    index_bits = len(hashes).bit_length()
    sort_keys = np.sort(
        mix64(hashes + group_ids.view(np.uint64)) << index_bits
        | np.arange(len(hashes), dtype=np.uint64)
    )
    is_repeat = np.zeros(len(hashes), bool)
    is_repeat[
        sort_keys[1:][(sort_keys[1:] ^ sort_keys[:-1]) >> index_bits == 0]
        & ((1 << index_bits) - 1)
    ] = True
    return is_repeat
