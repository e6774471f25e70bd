"""Store a corpus as a single stream of token ids, in grammar-compressed shards that support random access.

A store is a directory with two Parquet tables. Spark writes both, so losing an executor only reruns its own task::

    shards/  one row per shard of whole documents, in ascending doc_id order:
             part, offset (token offset within the partition), n_tokens, first_doc_id, last_doc_id,
             doc_ids, doc_tokens (one entry per document), grammar (the four arrays of a ``Grammar``, as .npy)
    parts/   one row per written partition: part, part_start (total tokens in all earlier partitions)

``parts`` is written last, so its presence marks the store as complete.
"""

import json
import os
from collections.abc import Iterator, Sequence
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, greatest, least, lit, when
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from platewise.functions.numbers import coalesce_zero
from platewise.llm.arrays import (
    to_binary_column,
    get_bytes_and_offsets,
    to_list_column,
    lengths_to_offsets,
    serialize_arrays,
    deserialize_arrays,
)
from platewise.llm.documents import select_docs_with_id
from platewise.llm.grammar import Grammar
from platewise.llm.pieces import (
    PieceEncoder,
    broadcast_tokenizer,
    supports_piecewise_encoding,
)
from platewise.llm.tasks import (
    ddl_to_arrow_schema,
    map_slices,
    ship_library,
    iter_slices,
)
from platewise.operators.running import with_exclusive_running_sum
from platewise.operators.sizes import broadcast_if_small

_SHARDS_SCHEMA = (
    "part int, offset long, n_tokens long, first_doc_id long, last_doc_id long,"
    " doc_ids array<long>, doc_tokens array<long>, grammar binary"
)
_PARTS_SCHEMA = "part int, part_start long"
_RUN_CHARACTERS = 600
_CACHE_BYTES = 40 * 1024**2

# Shard rows are large, so Parquet must run its size check after every row. Small row groups let readers skip shards.
_WRITE_OPTIONS = {
    "parquet.block.size": 8 * 1024**2,
    "parquet.page.size.row.check.min": 1,
    "parquet.enable.dictionary": False,
}


def write_token_shards(
    docs: DataFrame,
    store_path: str,
    tokenizer_file: str,
    end_id: int = 0,
    shard_bytes: int = 4 * 1024**2,
) -> None:
    """Encode each full text with the tokenizers package, append ``end_id``, and write a new store to ``store_path``.

    Each shard covers about ``shard_bytes`` of input text; a longer document is never split.

    A null or empty text is encoded as just ``end_id``. Rows with a null id are dropped. Rows with duplicate ids are
    all stored, ordered by text. Other columns are ignored, and empty input produces an empty store.
    """
    spark = docs.sparkSession
    ship_library(spark)
    tokenizer_broadcast = broadcast_tokenizer(spark, tokenizer_file)
    arrow_schema = ddl_to_arrow_schema(_SHARDS_SCHEMA)

    def compress_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        partition_id = TaskContext.get().partitionId()
        offset = 0
        for shard in iter_slices(batches, shard_bytes):
            token_ids, offsets = _get_encoder(tokenizer_broadcast).encode(shard["text"])
            token_ids = np.insert(token_ids, offsets[1:], end_id)
            doc_ids = shard["doc_id"].to_numpy()
            grammar = serialize_arrays(Grammar.compress(token_ids))
            row = (
                partition_id,
                offset,
                len(token_ids),
                doc_ids[0],
                doc_ids[-1],
                doc_ids,
                np.diff(offsets) + 1,
                grammar,
            )
            yield pa.record_batch([[value] for value in row], schema=arrow_schema)
            offset += len(token_ids)

    sorted_docs = (
        select_docs_with_id(docs)
        .repartitionByRange("doc_id")
        .sortWithinPartitions("doc_id", "text")
    )
    sorted_docs.mapInArrow(compress_partition, _SHARDS_SCHEMA).write.options(
        **_WRITE_OPTIONS
    ).parquet(f"{store_path}/shards")

    part_sizes = (
        spark.read.schema(_SHARDS_SCHEMA)
        .parquet(f"{store_path}/shards")
        .groupBy("part")
        .agg(F.sum("n_tokens").alias("size"))
    )
    parts = with_exclusive_running_sum(
        part_sizes, [], "part", floor(col("part") / 1024), "size", "part_start"
    )
    parts.select("part", "part_start").write.parquet(f"{store_path}/parts")


def read_documents(
    spark: SparkSession, store_path: str, doc_ids: tuple[int, int] | None = None
) -> DataFrame:
    """Return one row per stored document: ``doc_id``, ``start`` (stream offset), ``n_tokens`` and ``token_ids``.

    ``token_ids`` is a binary column of little-endian uint32 values, including the end token. If ``doc_ids`` is given
    as an inclusive (min, max) range, only those documents are decompressed and only their shards are read.
    """
    min_id, max_id = doc_ids or (np.iinfo(np.int64).min, np.iinfo(np.int64).max)
    if min_id > max_id:
        raise ValueError("doc_ids must name the lowest id first")

    def decompress_shard(shard: pa.RecordBatch) -> Sequence:
        shard_doc_ids, lengths = (
            shard[name].flatten().to_numpy() for name in ("doc_ids", "doc_tokens")
        )
        first = np.searchsorted(shard_doc_ids, min_id)
        stop = np.searchsorted(shard_doc_ids, max_id, "right")
        offsets = lengths_to_offsets(lengths)[first : stop + 1]
        token_ids = (
            _load_grammar(shard)
            .expand(offsets[0], offsets[-1])
            .astype("<u4", copy=False)
        )
        starts = shard["start"][0].as_py() + offsets[:-1]
        return (
            shard_doc_ids[first:stop],
            starts,
            lengths[first:stop],
            to_binary_column(token_ids, offsets - offsets[0]),
        )

    shards = _read_shards(spark, store_path).filter(
        (col("last_doc_id") >= min_id) & (col("first_doc_id") <= max_id)
    )
    schema = "doc_id long, start long, n_tokens long, token_ids binary"
    return map_slices(
        shards.select("start", "doc_ids", "doc_tokens", "grammar"),
        decompress_shard,
        schema,
        slice_bytes=1,
    )


def read_token_range(
    spark: SparkSession, store_path: str, start: int, stop: int
) -> DataFrame:
    """Read stream positions ``[start, stop)`` as one row per overlapping shard: ``start`` and a ``token_ids`` array."""

    def decompress_shard(shard: pa.RecordBatch) -> Sequence:
        shard_start = shard["start"][0].as_py()
        token_ids = (
            _load_grammar(shard)
            .expand(start - shard_start, stop - shard_start)
            .astype(np.int32)
        )
        return [max(start, shard_start)], to_list_column(token_ids, [0, len(token_ids)])

    part_bounds = (
        coalesce_zero(F.max(when(col("part_start") <= position, col("part"))))
        for position in (start, stop)
    )
    in_part_range = col("part").between(
        *_read_parts(spark, store_path).agg(*part_bounds).first()
    )
    overlaps = greatest("start", lit(start)) < least(
        col("start") + col("n_tokens"), lit(stop)
    )
    shards = _read_shards(spark, store_path).filter(in_part_range & overlaps)
    return map_slices(
        shards.select("start", "grammar"),
        decompress_shard,
        "start long, token_ids array<int>",
        slice_bytes=1,
    )


def _read_parts(spark: SparkSession, store_path: str) -> DataFrame:
    return spark.read.schema(_PARTS_SCHEMA).parquet(f"{store_path}/parts")


def _read_shards(spark: SparkSession, store_path: str) -> DataFrame:
    """Read the shards and add ``start``, each shard's offset in the token stream."""
    parts = broadcast_if_small(_read_parts(spark, store_path))
    shards = (
        spark.read.schema(_SHARDS_SCHEMA)
        .parquet(f"{store_path}/shards")
        .join(parts, "part")
    )
    return shards.withColumn("start", col("part_start") + col("offset"))


def _load_grammar(shard: pa.RecordBatch) -> Grammar:
    return Grammar(*deserialize_arrays(shard["grammar"][0].as_py()))


class _TokenizersEncoder:
    """Encodes pieces with the tokenizers package.

    The per-call overhead is about the cost of encoding one word. So if the tokenizer preserves the text byte for
    byte, pieces that it is guaranteed to split again are concatenated and encoded together, and the resulting ids
    are mapped back to pieces using the byte length of each token.
    """

    def __init__(self, definition: dict):
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(
            json.dumps(definition | {"truncation": None, "padding": None})
        )
        self._token_bytes = _token_bytes(definition)

    def encode(self, pieces: list[str]) -> pa.ListArray:
        if self._token_bytes is None:
            return self._encode_each(pieces)
        chunks = [""]
        for piece in pieces:
            if (
                piece[0] == " "
                and piece[1:2].isalpha()
                and len(chunks[-1]) < _RUN_CHARACTERS
            ):
                chunks[-1] += piece
            else:
                chunks.append(piece)
        token_ids = self._encode_each(chunks).flatten().to_numpy()
        _, piece_offsets = get_bytes_and_offsets(pa.array(pieces))
        return to_list_column(
            token_ids,
            np.searchsorted(
                lengths_to_offsets(self._token_bytes[token_ids]), piece_offsets
            ),
        )

    def _encode_each(self, texts: list[str]) -> pa.ListArray:
        encodings = self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return pa.array([encoding.ids for encoding in encodings], pa.list_(pa.int32()))


def _token_bytes(definition: dict) -> np.ndarray | None:
    """Return the byte length of each token, indexed by id, or None if the tokenizer may change or drop bytes."""
    model = definition["model"]
    added_tokens = definition["added_tokens"]
    if (
        not supports_piecewise_encoding(definition)
        or (
            definition["normalizer"],
            definition["pre_tokenizer"]["type"],
            model["type"],
        )
        != (None, "ByteLevel", "BPE")
        or any(map(model.get, ("end_of_word_suffix", "continuing_subword_prefix")))
        or not model["vocab"].keys() >= set(ByteLevel.alphabet())
        or any(token["content"][0].isalpha() for token in added_tokens)
    ):
        return None
    lengths = {token_id: len(token) for token, token_id in model["vocab"].items()}
    lengths |= {token["id"]: len(token["content"].encode()) for token in added_tokens}
    return np.array([lengths.get(token_id, 0) for token_id in range(max(lengths) + 1)])


def build_tokenizers_encoder(definition: dict) -> PieceEncoder:
    """Build a full-text encoder that uses the tokenizers package for uncached pieces."""
    return PieceEncoder(definition, _TokenizersEncoder(definition).encode, _CACHE_BYTES)


@lru_cache(maxsize=1)
def _get_encoder(shipped: Broadcast) -> PieceEncoder:
    return build_tokenizers_encoder(json.loads(shipped.value))
