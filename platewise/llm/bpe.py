"""Byte-pair encoding (BPE) using forced boundaries, and decoding.

If two bytes are never adjacent in any vocabulary token, no merge can join them. A word can safely be split at such a
boundary, its fragments merged independently, and their ids concatenated. Because the fragments are short and
independent, thousands are merged at once with vectorized array operations.

The vocabulary is loaded from a ``tokenizer.json`` file. The tokenizers package is used only for that file's text
normalization and pre-tokenization.
"""

import json
import re
from collections.abc import Sequence
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from platewise.llm.arrays import (
    to_binary_column,
    get_bytes_and_offsets,
    to_list_column,
    get_list_offsets,
    lengths_to_offsets,
    segment_sums,
)
from platewise.llm.merges import MergeTable
from platewise.llm.pieces import PieceEncoder, broadcast_tokenizer, get_stage_steps
from platewise.llm.tasks import with_computed_columns

_CACHE_BYTES = 12 * 1024**2
_UNSUPPORTED_OPTIONS = (
    "dropout",
    "continuing_subword_prefix",
    "byte_fallback",
    "ignore_merges",
)


def encode_documents(
    docs: DataFrame, tokenizer_file: str, packed: bool = False, decode: bool = False
) -> DataFrame:
    """Tokenize each ``text`` with a byte-level BPE tokenizer, adding ``token_ids`` and ``n_tokens``.

    The ids are an array or, if ``packed``, a binary value of little-endian uint32s. No special tokens, padding or
    truncation are applied, but a special token that appears in the text is encoded as its own id. With ``decode``,
    the same pass also adds ``decoded`` as ``decode_documents`` would, which avoids a second Python worker per task.

    Null or empty text yields no tokens. Each row is encoded independently, regardless of its id or any duplicates.
    Empty input yields an empty result.
    """
    config_broadcast = broadcast_tokenizer(docs.sparkSession, tokenizer_file)
    _check_supported(json.loads(config_broadcast.value))

    def encode_batch(batch: pa.RecordBatch) -> Sequence:
        ids, offsets = _get_encoder(config_broadcast).encode(batch["text"])
        columns = [
            (
                to_binary_column(ids.astype("<u4"), offsets)
                if packed
                else to_list_column(ids, offsets)
            ),
            np.diff(offsets),
        ]
        return (
            [*columns, _get_decoder(config_broadcast).decode(ids, offsets)]
            if decode
            else columns
        )

    schema = f"token_ids {'binary' if packed else 'array<int>'}, n_tokens long{', decoded string' if decode else ''}"
    return with_computed_columns(docs, ["text"], encode_batch, schema)


def decode_documents(encoded: DataFrame, tokenizer_file: str) -> DataFrame:
    """Decode ``token_ids`` (array or packed binary) into a ``decoded`` text column, keeping special tokens.

    A byte-level decoder restores the text, replacing invalid UTF-8 with U+FFFD. If the file defines no decoder, the
    raw token strings are joined with spaces. Null and unknown ids are skipped, and rows without ids yield empty text.
    """
    config_broadcast = broadcast_tokenizer(encoded.sparkSession, tokenizer_file)
    _check_supported(json.loads(config_broadcast.value))

    def decode_batch(batch: pa.RecordBatch) -> Sequence:
        return [
            _get_decoder(config_broadcast).decode(
                *_unpack_token_ids(batch["token_ids"])
            )
        ]

    return with_computed_columns(encoded, ["token_ids"], decode_batch, "decoded string")


class FragmentEncoder:
    """Encodes strings by splitting their words at forced boundaries.

    Words use the vocabulary's byte-level alphabet, with one character per byte. Each added token is represented as
    a single-character word outside that alphabet.
    """

    def __init__(self, config: dict):
        model = config["model"]
        added_tokens = config["added_tokens"]
        vocabulary = model["vocab"]
        end_of_word_suffix = model.get("end_of_word_suffix") or ""
        merges = [
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in model["merges"]
        ]
        self._merges = MergeTable(
            [(vocabulary[a], vocabulary[b], vocabulary[a + b]) for a, b in merges]
        )

        alphabet = list(map(chr, range(ord(max(_build_char_to_byte_map())) + 1)))
        self._inner_ids, self._last_ids = (
            np.array(
                [vocabulary.get(char + suffix, -1) for char in alphabet]
                + [token["id"] for token in added_tokens]
            )
            for suffix in ("", end_of_word_suffix)
        )
        # Every adjacent byte pair in a token was joined by one of its merges, so checking the merges is sufficient.
        self._is_boundary = np.ones((len(self._inner_ids),) * 2, bool)
        self._is_boundary[
            [ord(left[-1]) for left, _ in merges],
            [ord(right[0]) for _, right in merges],
        ] = False

        self._added = {
            token["content"]: chr(code_point)
            for code_point, token in enumerate(added_tokens, len(alphabet))
        }
        longest_first = sorted(self._added, key=len, reverse=True)
        self._added_pattern = re.compile(
            f"({'|'.join(map(re.escape, longest_first)) or '(?!)'})"
        )
        preprocessor = Tokenizer.from_str(
            json.dumps(config | {"model": {"type": "BPE", "vocab": {}, "merges": []}})
        )
        self._normalize = (
            preprocessor.normalizer.normalize_str if preprocessor.normalizer else str
        )
        self._split = preprocessor.pre_tokenizer.pre_tokenize_str

    def encode(self, texts: list[str]) -> pa.ListArray:
        """Return the token ids of each string."""
        words_per_text = list(map(self._words, texts))
        words = list(chain.from_iterable(words_per_text))
        code_points = np.frombuffer("".join(words).encode("utf-32-le"), "<u4")
        word_offsets = lengths_to_offsets(list(map(len, words)))
        symbols = self._inner_ids[code_points]
        word_ends = word_offsets[1:] - 1
        symbols[word_ends] = self._last_ids[code_points[word_ends]]
        if (symbols < 0).any():
            raise ValueError("The vocabulary does not have a token for every byte")
        fragment_offsets = np.union1d(word_offsets, self.boundaries(code_points))
        ids, offsets = self._merges.apply(symbols, fragment_offsets)
        text_starts = word_offsets[lengths_to_offsets(list(map(len, words_per_text)))]
        return to_list_column(
            ids.astype(np.int32),
            offsets[np.searchsorted(fragment_offsets, text_starts)],
        )

    def boundaries(self, code_points: np.ndarray) -> np.ndarray:
        """Return the positions of forced boundaries, which no token can span."""
        return np.flatnonzero(self._is_boundary[code_points[:-1], code_points[1:]]) + 1

    def _words(self, text: str) -> list[str]:
        words = []
        for part in self._added_pattern.split(text):
            if part in self._added:
                words.append(self._added[part])
            else:
                words += [word for word, _ in self._split(self._normalize(part))]
        return words


class _Decoder:
    def __init__(self, config: dict):
        id_to_token = {
            token_id: token for token, token_id in config["model"]["vocab"].items()
        }
        id_to_token |= {
            token["id"]: token["content"] for token in config["added_tokens"]
        }
        to_bytes = _token_to_bytes if config["decoder"] else str.encode
        self._separator = b"" if config["decoder"] else b" "
        tokens = [
            to_bytes(id_to_token[token_id]) if token_id in id_to_token else None
            for token_id in range(max(id_to_token) + 1)
        ]
        self._tokens = pa.array([*tokens, None], pa.binary())

    def decode(self, ids: np.ndarray, offsets: np.ndarray) -> list[str]:
        tokens = self._tokens.take(
            np.minimum(ids.astype(np.uint64), len(self._tokens) - 1)
        )
        if tokens.null_count:
            offsets = lengths_to_offsets(
                segment_sums(
                    tokens.is_valid().to_numpy(zero_copy_only=False), offsets, np.int64
                )
            )
        texts = pc.binary_join(
            to_list_column(tokens.drop_null(), offsets), self._separator
        )
        return [text.decode(errors="replace") for text in texts.to_pylist()]


@lru_cache(maxsize=1)
def _get_encoder(shipped: Broadcast) -> PieceEncoder:
    config = json.loads(shipped.value)
    return PieceEncoder(config, FragmentEncoder(config).encode, _CACHE_BYTES)


@lru_cache(maxsize=1)
def _get_decoder(shipped: Broadcast) -> _Decoder:
    return _Decoder(json.loads(shipped.value))


@lru_cache(maxsize=1)
def _build_char_to_byte_map() -> dict[str, int]:
    """Map the byte-level alphabet to bytes. Printable Latin-1 bytes represent themselves; the rest start at U+0100."""
    printable = [byte for byte in range(0x21, 256) if chr(byte).isprintable()]
    non_printable = [byte for byte in range(256) if byte not in printable]
    return {chr(byte): byte for byte in printable} | {
        chr(256 + index): byte for index, byte in enumerate(non_printable)
    }


def _token_to_bytes(token: str) -> bytes:
    char_to_byte = _build_char_to_byte_map()
    return (
        bytes(map(char_to_byte.get, token))
        if char_to_byte.keys() >= set(token)
        else token.encode()
    )


def _unpack_token_ids(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    if pa.types.is_list(column.type):
        return column.flatten().fill_null(-1).to_numpy(), get_list_offsets(column)
    data, offsets = get_bytes_and_offsets(column)
    return data.view("<u4"), offsets // 4


def _check_supported(config: dict) -> None:
    model = config["model"]
    decoder = config["decoder"] or {"type": "ByteLevel"}
    is_byte_level = any(
        step["type"] == "ByteLevel" for step in get_stage_steps(config["pre_tokenizer"])
    )
    if (
        model.get("type", "BPE") != "BPE"
        or not is_byte_level
        or decoder["type"] != "ByteLevel"
    ):
        raise ValueError("Only byte-level BPE tokenizers are supported")
    flags = ["lstrip", "rstrip", "single_word"] + ["normalized"] * bool(
        config["normalizer"]
    )
    unsupported = [name for name in _UNSUPPORTED_OPTIONS if model.get(name)]
    unsupported += [
        flag for flag in flags if any(token[flag] for token in config["added_tokens"])
    ]
    if unsupported:
        raise ValueError(
            f"Tokenizers that use {', '.join(unsupported)} are not supported"
        )
