"""Cached tokenization that encodes each distinct word once per worker rather than once per occurrence."""

import os
from collections.abc import Callable
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import SparkSession

from platewise.llm.arrays import (
    to_binary_column,
    get_bytes_and_offsets,
    get_list_offsets,
)
from platewise.llm.words import WHITE_SPACE, is_visible

_ENCODE_BATCH_SIZE = 2_000

# Split pattern used by tokenizers that discard whitespace.
_WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_TRAILING_PUNCTUATION = b"!,."

# UTF-8 lead bytes of all non-ASCII whitespace characters.
_UNICODE_SPACE_LEAD_BYTES = (0xC2, 0xE1, 0xE2, 0xE3)

_BYTES = np.arange(256)
_IS_NON_SPACE_START = (_BYTES > 0x20) & ~np.isin(_BYTES, _UNICODE_SPACE_LEAD_BYTES)
_IS_LETTER = np.array([bytes([value]).isalpha() for value in range(256)])
_IS_TRAILING_PUNCTUATION = np.isin(_BYTES, list(_TRAILING_PUNCTUATION))


def get_tokenizer_path(file_name: str, folder: str | None = None) -> str:
    """Return the path of a tokenizer file in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], file_name)


def broadcast_tokenizer(spark: SparkSession, tokenizer_file: str) -> Broadcast:
    """Broadcast the JSON text of a local tokenizer file. Its size depends only on the vocabulary."""
    return spark.sparkContext.broadcast(
        Path(tokenizer_file).read_text(encoding="utf-8")
    )


def find_piece_starts(data: np.ndarray) -> np.ndarray:
    """Flag bytes that start a piece: the last whitespace before a word, or trailing punctuation after a letter."""
    starts = np.zeros(len(data) + 1, bool)
    candidates = np.flatnonzero(data[1:-1] <= max(_TRAILING_PUNCTUATION)) + 1
    precedes_word = (
        ~is_visible(data[candidates]) & _IS_NON_SPACE_START[data[candidates + 1]]
    )
    starts[candidates] = precedes_word | (
        _IS_TRAILING_PUNCTUATION[data[candidates]] & _IS_LETTER[data[candidates - 1]]
    )
    return starts


def supports_piecewise_encoding(tokenizer_config: dict) -> bool:
    """Return whether every tokenizer step is known to process the pieces of a text independently."""

    def is_supported_normalizer(step: dict) -> bool:
        collapses_spaces = step == {
            "type": "Replace",
            "pattern": {"Regex": r"\s+"},
            "content": " ",
        }
        return step["type"] in ("NFC", "Lowercase") or (
            collapses_spaces and drops_spaces
        )

    def is_supported_token(token: dict) -> bool:
        delimiters = WHITE_SPACE + _TRAILING_PUNCTUATION.decode()
        return not (
            token["lstrip"]
            or token["rstrip"]
            or token["single_word"]
            or set(token["content"]) & set(delimiters)
        )

    *split_steps, last_step = get_stage_steps(tokenizer_config["pre_tokenizer"]) or [{}]
    drops_spaces = split_steps == [
        {
            "type": "Split",
            "pattern": {"Regex": _WORD_PATTERN},
            "behavior": "Removed",
            "invert": True,
        }
    ]
    return (
        last_step.get("type") == "ByteLevel"
        and not last_step["add_prefix_space"]
        and (drops_spaces or (not split_steps and last_step.get("use_regex", True)))
        and all(
            map(
                is_supported_normalizer, get_stage_steps(tokenizer_config["normalizer"])
            )
        )
        and all(map(is_supported_token, tokenizer_config["added_tokens"]))
    )


def get_stage_steps(stage: dict | None) -> list[dict]:
    """Return the steps of a tokenizer's normalizer or pre-tokenizer."""
    return (
        []
        if stage is None
        else stage.get("normalizers") or stage.get("pretokenizers") or [stage]
    )


class PieceEncoder:
    """Encodes texts piece by piece with a cache of ``memory_bytes``. Token ids match those of whole-text encoding.

    ``encode_pieces`` returns the token ids of each string in a list. If the tokenizer is not known to support
    splitting, each text is treated as a single piece.
    """

    def __init__(
        self,
        tokenizer_config: dict,
        encode_pieces: Callable[[list[str]], pa.ListArray],
        memory_bytes: int,
    ):
        self._memory_bytes = memory_bytes
        self._may_cut = supports_piecewise_encoding(tokenizer_config)
        self._added_leads = {
            token["content"].encode()[0] for token in tokenizer_config["added_tokens"]
        }
        self._encode_pieces = encode_pieces
        self._pieces = pa.array([], pa.large_binary())
        self._ids = pa.array([], pa.list_(pa.int32()))

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and their offsets. Null texts are treated as empty."""
        data, text_offsets = get_bytes_and_offsets(texts)
        is_boundary = (
            find_piece_starts(data) if self._may_cut else np.zeros(len(data) + 1, bool)
        )
        # Whitespace is tokenized differently at the end of a text, and an added token also ends the preceding text.
        is_boundary[text_offsets - 1] = False
        for lead_byte in self._added_leads:
            is_boundary[np.flatnonzero(data[1:] == lead_byte)] = False
        is_boundary[text_offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        pieces = to_binary_column(data, boundaries).dictionary_encode()
        ids = self._ids_of(pieces.dictionary).take(pieces.indices)
        return (
            ids.flatten().to_numpy(),
            get_list_offsets(ids)[np.searchsorted(boundaries, text_offsets)],
        )

    def _ids_of(self, pieces: pa.Array) -> pa.ListArray:
        # Evict the newest entries, since the earliest pieces tend to be the most frequent.
        while self._pieces.nbytes + self._ids.nbytes > self._memory_bytes:
            n_retained = len(self._pieces) * 3 // 4
            self._pieces, self._ids = self._pieces[:n_retained], self._ids[:n_retained]
        input_indices = (
            pc.index_in(self._pieces, value_set=pieces).fill_null(-1).to_numpy()
        )
        cache_hits = np.flatnonzero(input_indices >= 0)
        cache_indices = np.full(len(pieces), -1)
        cache_indices[input_indices[cache_hits]] = cache_hits
        uncached = pieces.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._pieces) + np.arange(len(uncached))
        batches = (
            uncached.slice(start, _ENCODE_BATCH_SIZE)
            for start in range(0, len(uncached), _ENCODE_BATCH_SIZE)
        )
        self._ids = pa.concat_arrays([self._ids, *map(self._encode_new, batches)])
        self._pieces = pa.concat_arrays([self._pieces, uncached])
        return self._ids.take(cache_indices)

    def _encode_new(self, pieces: pa.Array) -> pa.ListArray:
        return self._encode_pieces(
            pieces.cast(pa.large_string()).to_numpy(zero_copy_only=False).tolist()
        )
