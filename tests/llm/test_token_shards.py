"""Test that grammar compression and token stores round-trip losslessly for full and range reads."""

import random
from itertools import accumulate

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from platewise.llm.arrays import serialize_arrays
from platewise.llm.grammar import Grammar
from platewise.llm.pieces import get_tokenizer_path
from platewise.llm.queries import BYTE_TOKENIZER_FILE
from platewise.llm.token_shards import (
    read_documents,
    read_token_range,
    write_token_shards,
)
from tests.llm.samples import EDGE_CASE_TEXTS, documents, with_colliding_columns, words

PHRASES = st.lists(
    st.tuples(st.lists(st.integers(0, 4), max_size=6), st.integers(1, 40)), max_size=8
)


@settings(deadline=None, database=None, max_examples=300)
@given(PHRASES, st.integers(0, 300), st.integers(0, 300))
def test_grammar_round_trips_any_range(phrases, start, stop):
    ids = np.array(
        [token for phrase, repeats in phrases for token in phrase * repeats], np.int32
    )
    grammar = Grammar.compress(ids)
    assert grammar.expand().tolist() == ids.tolist()
    assert grammar.expand(start, stop).tolist() == ids[start:stop].tolist()


def test_repeated_passages_compress_to_nested_rules():
    ids = np.tile(np.arange(1_000), 200)
    grammar = Grammar.compress(ids)
    assert len(grammar.sequence) < 50 and grammar.lengths.max() >= 1_000
    assert len(serialize_arrays(grammar)) < 2 * len(ids) / 20


def test_grammar_supports_symbols_beyond_16_bits():
    ids = np.tile(np.random.default_rng(1).integers(0, 200_000, 90_000), 5)
    grammar = Grammar.compress(ids)
    assert len(grammar.sequence) < len(ids) / 10 and (grammar.expand() == ids).all()


@pytest.fixture(scope="module")
def stored(spark, tmp_path_factory):
    """Write a token store with many small shards and return its path and expected ``(doc_id, start, ids)`` rows."""
    rng = random.Random(2)
    store_path = str(tmp_path_factory.mktemp("tokens") / "store")
    texts = [*EDGE_CASE_TEXTS, "a <|endoftext|>", " ".join(words(rng, 50_000))]
    texts += [" ".join(words(rng, 80, vocabulary=30)) for _ in range(150)]
    rows = [
        *zip(rng.sample(range(-500, 500), len(texts)), texts),
        (None, "left out"),
        (900, "b"),
        *[(900, "a")] * 2,
    ]
    # AQE would otherwise coalesce a table this small into a single partition.
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        docs = with_colliding_columns(documents(spark, rows))
        write_token_shards(
            docs,
            store_path,
            get_tokenizer_path(BYTE_TOKENIZER_FILE),
            end_id=7,
            shard_bytes=10_000,
        )
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    tokenizer = Tokenizer.from_file(get_tokenizer_path(BYTE_TOKENIZER_FILE))
    doc_ids, sorted_texts = zip(
        *sorted((doc_id, text or "") for doc_id, text in rows if doc_id is not None)
    )
    encoded = [
        tokenizer.encode(text, add_special_tokens=False).ids + [7]
        for text in sorted_texts
    ]
    return store_path, list(
        zip(doc_ids, accumulate(map(len, encoded), initial=0), encoded)
    )


def decode_token_rows(rows):
    assert all(4 * row.n_tokens == len(row.token_ids) for row in rows)
    return sorted(
        (row.doc_id, row.start, np.frombuffer(row.token_ids, "<u4").tolist())
        for row in rows
    )


def test_documents_round_trip_in_id_order(spark, stored):
    store_path, expected = stored
    shards = spark.read.parquet(f"{store_path}/shards")
    assert shards.count() > shards.select("part").distinct().count() > 1
    assert decode_token_rows(read_documents(spark, store_path).collect()) == expected


@pytest.mark.parametrize("lowest, highest", [(-40, 75), (900, 900), (600, 700)])
def test_random_access_by_id(spark, stored, lowest, highest):
    store_path, expected = stored
    actual = decode_token_rows(
        read_documents(spark, store_path, (lowest, highest)).collect()
    )
    assert actual == [row for row in expected if lowest <= row[0] <= highest]


@pytest.mark.parametrize(
    "start, stop", [(0, 1), (1_234, 170_000), (500, 500), (160_000, 10**12)]
)
def test_random_access_by_position(spark, stored, start, stop):
    store_path, expected = stored
    actual = sorted(read_token_range(spark, store_path, start, stop).collect())
    assert [token for row in actual for token in row.token_ids] == [
        t for *_, ids in expected for t in ids
    ][start:stop]


def test_empty_table(spark, tmp_path):
    write_token_shards(
        documents(spark, []), str(tmp_path), get_tokenizer_path(BYTE_TOKENIZER_FILE)
    )
    assert read_documents(spark, str(tmp_path)).collect() == []
    assert read_token_range(spark, str(tmp_path), 0, 9).collect() == []
