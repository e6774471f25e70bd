"""Line-level deduplication: remove long boilerplate lines that appear in many documents.

Lines are counted by 128-bit hash, and hashes found in more than one document are partitioned into shards. In each
shard, a minimal perfect hash indexes three arrays: fingerprints, document counts and keepers (the id of the document
that retains each line). Documents then probe this index, so line text is never shuffled or joined.
"""

import math
from collections.abc import Sequence
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    collect_set,
    count,
    explode,
    isnotnull,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)

from platewise.llm.arrays import (
    to_list_column,
    get_list_offsets,
    lengths_to_offsets,
    is_run_start,
    offsets_to_segment_ids,
    serialize_arrays,
    deserialize_arrays,
)
from platewise.llm.documents import (
    id_and_text_columns,
    select_docs_with_id,
    join_results,
)
from platewise.llm.perfect_hash import PerfectHash
from platewise.llm.tasks import (
    map_groups,
    map_slices,
    temp_column_name,
    with_computed_columns,
)
from platewise.llm.words import WHITE_SPACE
from platewise.operators.joins import salted_join
from platewise.settings import SHUFFLE_PARTITIONS, Setting
from platewise.sources.folders import materialize, scratch_folder

# Broadcast threshold for the index. Above it, line hashes are shuffled to the index shards instead.
LINE_INDEX_BYTES = Setting("spark.platewise.lineIndexBytes", 32 * 1024**2)

# Approximate limit on the number of keys per shard, and on the number of probe keys per task.
LINE_SHARD_KEYS = Setting("spark.platewise.lineShardKeys", 500_000)

_MAX_BYTES_PER_KEY = 25
_PROBE_SLICE_BYTES = 2 * 1024**2
_RESULT_COLUMNS = ("kept_text", "n_lines", "n_dropped")


class LineIndex(NamedTuple):
    """Materialized index of line keys of at least ``min_length`` found in multiple documents, one row per shard."""

    shards: DataFrame
    n_shards: int
    n_keys: int
    min_length: int


def drop_repeated_lines(
    docs: DataFrame, min_documents: int = 5, min_length: int = 40
) -> DataFrame:
    """Remove lines repeated across documents, adding ``kept_text``, ``n_lines`` and ``n_dropped`` columns.

    Texts are split on line feeds and never truncated. A line's key is the line with ASCII whitespace trimmed and A-Z
    lowercased. If a key has at least ``min_length`` code points and appears in at least ``min_documents`` documents,
    its lines are removed from all of them except the one with the largest ``doc_id``.

    A null or empty text counts as one empty line. Duplicate rows count as separate documents, and all rows with the
    largest id retain the line. Rows with a null id are not counted and retain all their lines. Empty input produces
    an empty result.
    """
    return probe_line_index(docs, build_line_index(docs, min_length), min_documents)


def strip_repeated_lines(
    docs: DataFrame, min_documents: int = 5, min_length: int = 40
) -> DataFrame:
    """Like ``drop_repeated_lines``, but overwrite ``text`` instead of adding columns. Null texts stay null."""
    temp_columns = [temp_column_name() for _ in _RESULT_COLUMNS]
    deduplicated = probe_line_index(
        docs, build_line_index(docs, min_length), min_documents, temp_columns
    )
    return deduplicated.withColumn(
        "text", when(isnotnull("text"), col(temp_columns[0]))
    ).drop(*temp_columns)


def build_line_index(docs: DataFrame, min_length: int = 40) -> LineIndex:
    """Count documents per line key and materialize the index, omitting keys found in only one document."""
    spark = docs.sparkSession
    counts = _build_key_table(docs, min_length).groupBy("hash", "fingerprint")
    counts = counts.agg(count("*").alias("documents"), F.max("doc_id").alias("keeper"))
    with scratch_folder(spark, "line-counts") as scratch_dir:
        duplicate_keys = materialize(counts.filter(col("documents") > 1), scratch_dir)
        n_keys = duplicate_keys.count()
        parallelism = min(
            spark.sparkContext.defaultParallelism, SHUFFLE_PARTITIONS.value(spark)
        )
        n_shards = max(math.ceil(n_keys / LINE_SHARD_KEYS.value(spark)), parallelism)
        sharded_keys = duplicate_keys.withColumn("shard", _shard_id(n_shards))
        shards = materialize(
            map_groups(
                sharded_keys, ["shard"], _build_shard, "shard long, arrays binary"
            )
        )
    return LineIndex(shards, n_shards, n_keys, min_length)


def probe_line_index(
    docs: DataFrame,
    index: LineIndex,
    min_documents: int = 5,
    output_columns: Sequence[str] = _RESULT_COLUMNS,
) -> DataFrame:
    """Add the ``drop_repeated_lines`` columns as ``output_columns``. One index supports any ``min_documents`` >= 2."""
    if min_documents < 2:
        raise ValueError("A line is repeated only if at least 2 documents hold it")
    can_broadcast = index.n_keys * _MAX_BYTES_PER_KEY <= LINE_INDEX_BYTES.value(
        docs.sparkSession
    )
    probe = _probe_with_broadcast if can_broadcast else _probe_with_shuffle
    return probe(
        docs,
        index,
        min_documents,
        "{} string, {} long, {} long".format(*output_columns),
    )


class _Shard:
    """A deserialized index shard. Fingerprints reject unindexed keys that hash to an occupied slot."""

    def __init__(self, packed: bytes):
        level_sizes, bits, self._fingerprints, self._counts, self._keepers = (
            deserialize_arrays(packed)
        )
        self._function = PerfectHash(level_sizes, bits)

    def drops(
        self, keys: np.ndarray, doc_ids: np.ndarray, min_documents: int
    ) -> np.ndarray:
        slots = self._function.slots(keys)
        is_indexed = (slots >= 0) & (self._fingerprints[slots] == keys[:, 1])
        return (
            is_indexed
            & (self._counts[slots] >= min_documents)
            & (self._keepers[slots] != doc_ids)
        )


class _Lines:
    """Texts split into lines. Lines of at least ``min_length`` have hashes (``keys``) and text indices (``rows``)."""

    def __init__(self, texts: pa.Array, min_length: int):
        line_lists = pc.split_pattern(texts.cast(pa.string()), "\n")
        self._lines = line_lists.flatten()
        self._offsets = get_list_offsets(line_lists)
        keys = pc.ascii_lower(pc.ascii_trim(self._lines, WHITE_SPACE))
        self._keyed = np.flatnonzero(pc.utf8_length(keys).to_numpy() >= min_length)
        digests = map(
            xxhash.xxh3_128_digest,
            keys.take(self._keyed).cast(pa.binary()).to_numpy(zero_copy_only=False),
        )
        self.keys = np.frombuffer(b"".join(digests), "<i8").reshape(-1, 2)
        self.rows = offsets_to_segment_ids(self._offsets)[self._keyed]

    def without(self, drop_mask: np.ndarray) -> Sequence:
        """Return the result columns after removing the keyed lines selected by ``drop_mask``."""
        keep_mask = np.ones(len(self._lines), bool)
        keep_mask[self._keyed[drop_mask]] = False
        n_lines = np.diff(self._offsets)
        n_dropped = np.bincount(self.rows[drop_mask], minlength=len(n_lines))
        kept_lines = to_list_column(
            self._lines.filter(keep_mask), lengths_to_offsets(n_lines - n_dropped)
        )
        return pc.binary_join(kept_lines, "\n"), n_lines, n_dropped


def _build_key_table(docs: DataFrame, min_length: int) -> DataFrame:
    """Return one row per document and distinct line key."""
    extract_keys = partial(_extract_distinct_keys, min_length=min_length)
    return map_slices(
        select_docs_with_id(docs),
        extract_keys,
        "doc_id long, hash long, fingerprint long",
    )


def _extract_distinct_keys(batch: pa.RecordBatch, min_length: int) -> Sequence:
    lines = _Lines(batch["text"], min_length)
    order = np.lexsort(lines.keys.T)
    first_indices = order[is_run_start(lines.rows[order], *lines.keys[order].T)]
    return (
        batch["doc_id"].take(lines.rows[first_indices]),
        lines.keys[first_indices, 0],
        lines.keys[first_indices, 1],
    )


def _shard_id(n_shards: int) -> Column:
    return pmod("hash", lit(n_shards))


def _keys_to_numpy(rows: pa.RecordBatch | pa.Table) -> np.ndarray:
    return np.column_stack([rows["hash"].to_numpy(), rows["fingerprint"].to_numpy()])


def _build_shard(rows: pa.RecordBatch) -> Sequence:
    keys = _keys_to_numpy(rows)
    perfect_hash = PerfectHash.build(keys)
    slot_order = np.argsort(perfect_hash.slots(keys))
    fingerprints, counts, keepers = (
        rows[name].to_numpy()[slot_order]
        for name in ("fingerprint", "documents", "keeper")
    )
    downcast_counts = counts.astype(np.min_scalar_type(counts.max()))
    return rows["shard"][:1], [
        serialize_arrays(
            [
                perfect_hash.level_sizes,
                perfect_hash.bits,
                fingerprints,
                downcast_counts,
                keepers,
            ]
        )
    ]


def _probe_with_broadcast(
    docs: DataFrame, index: LineIndex, min_documents: int, schema: str
) -> DataFrame:
    shards_by_id = {
        shard_id: _Shard(arrays) for shard_id, arrays in index.shards.collect()
    }
    broadcast_shards = docs.sparkSession.sparkContext.broadcast(shards_by_id)
    n_shards = index.n_shards
    min_length = index.min_length

    def probe(batch: pa.RecordBatch) -> Sequence:
        lines = _Lines(batch["text"], min_length)
        doc_ids = batch["doc_id"].fill_null(0).to_numpy()[lines.rows]
        shard_ids = lines.keys[:, 0] % n_shards
        drop_mask = np.zeros(len(shard_ids), bool)
        for shard_id, shard in broadcast_shards.value.items():
            line_indices = np.flatnonzero(shard_ids == shard_id)
            drop_mask[line_indices] = shard.drops(
                lines.keys[line_indices], doc_ids[line_indices], min_documents
            )
        return lines.without(
            drop_mask
            & batch["doc_id"].is_valid().to_numpy(zero_copy_only=False)[lines.rows]
        )

    return with_computed_columns(
        docs, id_and_text_columns(), probe, schema, _PROBE_SLICE_BYTES
    )


def _probe_with_shuffle(
    docs: DataFrame, index: LineIndex, min_documents: int, schema: str
) -> DataFrame:
    temp_column = temp_column_name()
    min_length = index.min_length

    def drop_lines(batch: pa.RecordBatch) -> Sequence:
        lines = _Lines(batch["text"], min_length)
        fingerprint_lists = batch[temp_column]
        # Add the row index to each fingerprint so that it only matches within its own row.
        keys_to_drop = fingerprint_lists.flatten().to_numpy() + offsets_to_segment_ids(
            get_list_offsets(fingerprint_lists)
        )
        return lines.without(np.isin(lines.keys[:, 1] + lines.rows, keys_to_drop))

    joined = join_results(
        docs,
        _find_keys_to_drop(docs, index, min_documents).withColumnRenamed(
            "fingerprints", temp_column
        ),
    )
    return with_computed_columns(
        joined, [*id_and_text_columns(), temp_column], drop_lines, schema
    ).drop(temp_column)


def _find_keys_to_drop(
    docs: DataFrame, index: LineIndex, min_documents: int
) -> DataFrame:
    """Return the fingerprints of the lines to drop from each document.

    To handle skew, probes are salted and each shard is replicated once per salt value (``lane``), with the number of
    salts proportional to the shard's probe count.
    """
    spark = docs.sparkSession

    def probe(probes: pa.Table, shard_table: pa.Table) -> pa.Table:
        candidates = probes.select(["doc_id", "fingerprint"])
        if not len(probes) or not len(shard_table):
            return candidates.slice(0, 0)
        shard = _Shard(shard_table["arrays"][0].as_py())
        return candidates.filter(
            shard.drops(
                _keys_to_numpy(probes), probes["doc_id"].to_numpy(), min_documents
            )
        )

    with scratch_folder(spark, "line-probes") as scratch_dir:
        keys = _build_key_table(docs, index.min_length)
        probes = materialize(keys, scratch_dir).withColumn(
            "shard", _shard_id(index.n_shards)
        )
        salt_counts = probes.groupBy("shard").agg(
            ceil(count("*") / LINE_SHARD_KEYS.value(spark)).alias("lanes")
        )
        salt_counts = materialize(salt_counts, scratch_dir)
        salted_probes = salted_join(probes, salt_counts, ["shard"]).withColumn(
            "lane", pmod(xxhash64("doc_id"), "lanes")
        )
        exploded_salts = explode(sequence(lit(0), col("lanes") - 1)).alias("lane")
        replicated_shards = index.shards.join(salt_counts, "shard").select(
            "shard", exploded_salts, "arrays"
        )
        cogrouped = salted_probes.groupBy("shard", "lane").cogroup(
            replicated_shards.groupBy("shard", "lane")
        )
        keys_to_drop = cogrouped.applyInArrow(probe, "doc_id long, fingerprint long")
        return materialize(
            keys_to_drop.groupBy("doc_id").agg(
                collect_set("fingerprint").alias("fingerprints")
            )
        )
