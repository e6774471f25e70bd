"""Test word splitting, hashing and batch slicing against plain Python."""

import re

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from platewise.llm.tasks import iter_slices
from platewise.llm.words import RollingHash, Words, is_alphanumeric

TEXTS = st.lists(
    st.none() | st.text("ab\x00é🍕 \n\t\x0b\x1f\u00a0", max_size=90), max_size=6
)


def decode_words(words: Words) -> list[str]:
    return [
        words.data[start:end].tobytes().decode()
        for start, end in zip(words.starts, words.ends)
    ]


@settings(deadline=None, database=None)
@given(TEXTS)
def test_words_and_hashes_match_regex_tokenization(texts):
    words = Words.of(pa.array(["before", *texts], pa.string())[1:])
    expected = [re.findall(r"[^\x20\x09-\x0D]+", text or "") for text in texts]
    assert decode_words(words) == sum(expected, [])
    assert words.counts.tolist() == list(map(len, expected))
    hashes = words.hashes().tolist()
    assert (
        len(set(zip(decode_words(words), hashes)))
        == len(set(hashes))
        == len(set(decode_words(words)))
    )


def test_hash_depends_on_every_byte_of_long_word():
    variants = ["x" * index + "y" + "x" * (99 - index) for index in range(100)]
    assert len(set(Words.of(pa.array(variants)).hashes().tolist())) == 100


def test_splits_alphanumeric_words_on_unicode_punctuation():
    words = Words.of(pa.array(["“café”—l’été\u00a0no.5 «x»"]), is_alphanumeric)
    assert decode_words(words) == ["café", "l", "été", "no", "5", "x"]


def test_rolling_hash_is_position_independent_and_order_sensitive():
    rolling_hash = RollingHash(Words.of(pa.array(["a b c x a b c b a c"])).hashes())
    first, repeated, reordered = rolling_hash.of(np.array([0, 4, 7]), 3)
    assert first == repeated != reordered


def test_slices_preserve_all_rows_and_have_bounded_size():
    batch = pa.record_batch(
        {"text": ["x" * 3_000] * 20 + ["y" * 50_000, None] + [""] * 30}
    )
    slices = list(iter_slices([batch.slice(0, 0), batch], slice_bytes=10_000))
    assert pa.concat_batches(slices) == batch
    assert all(
        0 < len(batch_slice) <= 10 and batch_slice.slice(1).nbytes <= 10_000
        for batch_slice in slices
    )
