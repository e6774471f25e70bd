"""Test BPE encoding and decoding against the tokenizers package."""

import json
import random
from functools import cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from platewise.llm.bpe import FragmentEncoder, decode_documents, encode_documents
from platewise.llm.pieces import (
    PieceEncoder,
    supports_piecewise_encoding,
    get_tokenizer_path,
)
from platewise.llm.queries import BYTE_TOKENIZER_FILE, WORD_TOKENIZER_FILE
from platewise.llm.token_shards import build_tokenizers_encoder
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    assert_columns_preserved,
    documents,
    with_colliding_columns,
)

PARAMETRIZE_TOKENIZERS = pytest.mark.parametrize(
    "name", [WORD_TOKENIZER_FILE, BYTE_TOKENIZER_FILE]
)
TEXT_FRAGMENTS = [
    "<|endoftext|>",
    "<|ENDOFTEXT|>",
    "<|",
    "'s",
    "'ll",
    "the",
    "aaa",
    "ΣΣ",
]
TEXT_FRAGMENTS += " \n\t\x1c\x85\u00a0\u2003\u0301.,!'é1A"
TEXTS = st.lists(
    st.lists(st.sampled_from(TEXT_FRAGMENTS) | st.text(max_size=4), max_size=25).map(
        "".join
    ),
    max_size=5,
)


@cache
def definition(name: str) -> dict:
    return json.loads(Path(get_tokenizer_path(name)).read_text(encoding="utf-8"))


@cache
def encoders(name: str) -> tuple[FragmentEncoder, Tokenizer]:
    return FragmentEncoder(definition(name)), Tokenizer.from_file(
        get_tokenizer_path(name)
    )


@cache
def remembering(name: str) -> PieceEncoder:
    return build_tokenizers_encoder(definition(name))


def assert_encoding_matches(
    encoder: PieceEncoder, tokenizer: Tokenizer, texts: list[str]
) -> None:
    ids, offsets = encoder.encode(pa.array(texts, pa.string()))
    expected = [tokenizer.encode(text, add_special_tokens=False).ids for text in texts]
    assert [
        ids[start:stop].tolist() for start, stop in zip(offsets, offsets[1:])
    ] == expected


@PARAMETRIZE_TOKENIZERS
@settings(deadline=None, database=None, max_examples=400)
@given(TEXTS)
@example(["a\n\n", "b\n\n<|endoftext|>", "c\n\n\xa0", ",d"])
def test_piecewise_encoding_matches_full_text_encoding(name, texts):
    fragment_encoder, tokenizer = encoders(name)
    assert supports_piecewise_encoding(definition(name))
    assert_encoding_matches(
        PieceEncoder(definition(name), fragment_encoder.encode, memory_bytes=500),
        tokenizer,
        texts,
    )
    assert_encoding_matches(remembering(name), tokenizer, texts)


@PARAMETRIZE_TOKENIZERS
def test_boundaries_split_exactly_the_bigrams_absent_from_vocab(name):
    tokens = [
        token.removesuffix("</w>") for token in definition(name)["model"]["vocab"]
    ]
    vocab_bigrams = {
        token[index : index + 2] for token in tokens for index in range(len(token) - 1)
    }
    alphabet = {token for token in tokens if len(token) == 1}
    all_bigrams = "".join(a + b for a in alphabet for b in alphabet)
    boundaries = set(
        encoders(name)[0].boundaries(np.array(list(map(ord, all_bigrams)))).tolist()
    )
    unsplit_bigrams = {
        all_bigrams[index - 1 : index + 1]
        for index in range(1, len(all_bigrams))
        if index not in boundaries
    }
    assert (
        unsplit_bigrams == vocab_bigrams
        and len(vocab_bigrams) < len(alphabet) ** 2 / 10
    )


def test_cache_eviction_does_not_change_encoding():
    (fragment_encoder, tokenizer), rng = encoders(BYTE_TOKENIZER_FILE), random.Random(1)
    encoder = PieceEncoder(
        definition(BYTE_TOKENIZER_FILE), fragment_encoder.encode, memory_bytes=500
    )
    for _ in range(20):
        assert_encoding_matches(
            encoder, tokenizer, ["".join(rng.choices("abc ", k=300)), "x" * 1_000]
        )


def test_unsupported_normalizer_falls_back_to_full_text_encoding():
    modified_definition = definition(BYTE_TOKENIZER_FILE) | {
        "normalizer": {"type": "Prepend", "prepend": "_"}
    }
    encoder = PieceEncoder(
        modified_definition,
        FragmentEncoder(modified_definition).encode,
        memory_bytes=500,
    )
    assert_encoding_matches(
        encoder,
        Tokenizer.from_str(json.dumps(modified_definition)),
        ["one two, three", ""],
    )


@pytest.mark.parametrize(
    "name, packed", [(WORD_TOKENIZER_FILE, True), (BYTE_TOKENIZER_FILE, False)]
)
def test_encode_and_decode_match_reference_on_edge_cases(spark, name, packed):
    long_word = "".join(random.Random(2).choices("etaoin", k=100_000))
    rows = [
        *enumerate([*EDGE_CASE_TEXTS, "a<|endoftext|> b", long_word, "So. " * 100_000]),
        (None, "x"),
        (5, "one"),
    ]
    path = get_tokenizer_path(name)
    tokenizer = encoders(name)[1]
    encoded_df = encode_documents(
        with_colliding_columns(documents(spark, rows)), path, packed
    )
    result = decode_documents(encoded_df, path).collect()
    assert len(result) == len(rows)
    for row in result:
        ids = tokenizer.encode(row.text or "", add_special_tokens=False).ids
        assert row.token_ids == (
            b"".join(token.to_bytes(4, "little") for token in ids) if packed else ids
        )
        assert (row.n_tokens, row.decoded) == (
            len(ids),
            tokenizer.decode(ids, skip_special_tokens=False),
        )
        assert name == WORD_TOKENIZER_FILE or row.decoded == (row.text or "")
    assert_columns_preserved(result, "token_ids")


def test_decodes_arbitrary_token_ids(spark):
    rng = random.Random(3)
    tokenizer = encoders(BYTE_TOKENIZER_FILE)[1]
    id_lists = [
        None,
        [],
        [64, None, -1, 10**6, 65],
        *([rng.randrange(300) for _ in range(20)] for _ in range(50)),
    ]
    tokens_df = spark.createDataFrame(
        [(ids,) for ids in id_lists], "token_ids array<int>"
    )
    decoded = [
        row.decoded
        for row in decode_documents(
            tokens_df, get_tokenizer_path(BYTE_TOKENIZER_FILE)
        ).collect()
    ]
    assert decoded == ["", "", "ab", *map(tokenizer.decode, id_lists[3:])]


def test_rejects_non_byte_level_tokenizer(spark, tmp_path):
    path = tmp_path / "tokenizer.json"
    path.write_text(
        json.dumps(
            definition(BYTE_TOKENIZER_FILE) | {"pre_tokenizer": {"type": "Whitespace"}}
        )
    )
    with pytest.raises(ValueError, match="byte-level"):
        encode_documents(documents(spark, []), str(path))


def test_empty_table(spark):
    path = get_tokenizer_path(WORD_TOKENIZER_FILE)
    assert (
        decode_documents(encode_documents(documents(spark, []), path), path).collect()
        == []
    )
