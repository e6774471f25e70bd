"""Language identification using multinomial naive Bayes over hashed character n-grams."""

from collections.abc import Iterator, Sequence
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from platewise.llm.arrays import lengths_to_offsets, segment_sums
from platewise.llm.model_files import load_arrays, save_arrays
from platewise.llm.tasks import ship_library, iter_slices, with_computed_columns
from platewise.sources.folders import materialize, scratch_folder

UNDETERMINED = "und"

_LETTER_PATTERN = r"\pL"
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
_IS_SEPARATOR = np.array(
    [not chr(code_point).isalpha() for code_point in range(128)] + [False]
)

# The weight matrix is broadcast, so its size is capped at 128 MiB.
_MAX_WEIGHTS = 1 << 25

# A task flushes its buffered counts to Spark once the buffer exceeds this many entries.
_MAX_BUFFERED_COUNTS = 1 << 23


class LanguageModel(NamedTuple):
    """Naive Bayes model. ``weights[language, bucket]`` is an n-gram bucket's log-probability, or 0 if unseen."""

    languages: np.ndarray
    log_priors: np.ndarray
    weights: np.ndarray
    longest_gram: int

    def save(self, spark: SparkSession, folder: str) -> None:
        """Save the model to a new directory."""
        save_arrays(spark, folder, self)

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "LanguageModel":
        """Load a saved model from a directory."""
        return cls(*load_arrays(spark, folder))


def train_language_model(
    examples: DataFrame,
    longest_gram: int = 4,
    bucket_bits: int = 18,
    smoothing: float = 0.1,
) -> LanguageModel:
    """Train a model by counting the n-grams of 1 to ``longest_gram`` characters in ``text`` for each ``lang``.

    Texts are lowercased and never truncated, and each run of non-letter ASCII characters collapses to one space.
    Counts are pre-aggregated in each task, so the shuffle and model sizes are bounded by the number of languages
    times ``2**bucket_bits``, regardless of data skew.

    Rows with a null ``lang`` or no letters are ignored. Duplicate rows are all counted. If there are no examples,
    the model has no languages.
    """
    spark = examples.sparkSession
    n_buckets = 1 << bucket_bits
    ship_library(spark)
    labelled = examples.select("text", col("lang").cast("string")).dropna()
    count_fn = partial(_count_ngrams, longest_gram=longest_gram, bits=bucket_bits)
    counts = labelled.mapInArrow(
        count_fn, "lang string, bucket long, count long"
    ).groupBy("lang", "bucket")
    with scratch_folder(spark, "gram-counts") as scratch_dir:
        counts = materialize(counts.agg(F.sum("count").alias("count")), scratch_dir)
        doc_counts = counts.filter(col("bucket") == n_buckets).select("lang", "count")
        doc_counts = dict(sorted(doc_counts.take(_MAX_WEIGHTS // n_buckets + 1)))
        if len(doc_counts) * n_buckets > _MAX_WEIGHTS:
            raise ValueError(
                f"There are too many languages for {bucket_bits} bucket bits; use fewer bits"
            )
        ngram_counts = counts.filter(col("bucket") < n_buckets).toArrow()
    weights = np.zeros((len(doc_counts), n_buckets), np.float32)
    lang_indices = pc.index_in(
        ngram_counts["lang"], value_set=pa.array(doc_counts, ngram_counts["lang"].type)
    )
    weights[lang_indices.to_numpy(), ngram_counts["bucket"].to_numpy()] = ngram_counts[
        "count"
    ].to_numpy()
    is_observed = weights.any(axis=0)
    smoothed = weights[:, is_observed] + np.float32(smoothing)
    weights[:, is_observed] = np.log(
        smoothed / smoothed.sum(axis=1, keepdims=True, dtype=float)
    )
    priors = np.array(list(doc_counts.values()), float)
    return LanguageModel(
        np.array(list(doc_counts), str),
        np.log(priors / priors.sum()),
        weights,
        longest_gram,
    )


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred``, the most likely language of each ``text``, and ``score``, its probability.

    Only ``text`` is read, and it is never truncated. Ties are broken alphabetically. Texts that are null or have no
    letters get ``und`` and a score of 0, as do all texts if the model has no languages. Rows are scored
    independently, regardless of ids or duplicates. Empty input produces an empty result.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)

    def predict(batch: pa.RecordBatch) -> Sequence:
        return _predict(batch["text"].fill_null(""), broadcast_model.value)

    return with_computed_columns(
        docs, ["text"], predict, "lang_pred string, score double"
    )


def _hash_ngrams(
    texts: pa.Array, longest_gram: int, bits: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield a sparse text-by-bucket matrix per n-gram length: the n-gram bucket at each character, and text offsets.

    Each text is prefixed with a space and padded with zeros, so n-grams never cross text boundaries.
    """
    lowercased = pc.binary_join_element_wise(
        "", pc.utf8_lower(texts).cast(pa.string()), "", " "
    )
    code_points = np.frombuffer(
        "".join(lowercased.to_pylist()).encode("utf-32-le"), "<u4"
    )
    text_offsets = lengths_to_offsets(pc.utf8_length(lowercased).to_numpy())
    is_separator = _IS_SEPARATOR.take(code_points, mode="clip")
    keep_mask = np.append(True, ~(is_separator[1:] & is_separator[:-1]))
    keep_mask[text_offsets[:-1]] = True
    code_points = np.where(is_separator, np.uint32(ord(" ")), code_points)[keep_mask]
    offsets = lengths_to_offsets(segment_sums(keep_mask, text_offsets, np.int64))
    hashes = np.ones(len(code_points), np.uint32)
    for _ in range(longest_gram):
        hashes = (
            (hashes ^ (hashes >> 15)) * _HASH_MULTIPLIER + code_points
        ) * _HASH_MULTIPLIER
        yield (hashes >> (32 - bits)).astype(np.intp), offsets
        code_points = np.roll(code_points, -1)
        code_points[offsets[1:] - 1] = 0


def _count_ngrams(
    batches: Iterator[pa.RecordBatch], longest_gram: int, bits: int
) -> Iterator[pa.RecordBatch]:
    """Yield a partition's n-gram counts by language and bucket. An extra final bucket holds the document count."""
    buffered_counts: dict[str, np.ndarray] = {}

    def flush() -> Iterator[pa.RecordBatch]:
        while buffered_counts:
            language, counts = buffered_counts.popitem()
            nonzero = np.flatnonzero(counts)
            yield pa.record_batch(
                {
                    "lang": pa.repeat(language, len(nonzero)),
                    "bucket": nonzero,
                    "count": counts[nonzero],
                }
            )

    filtered_batches = (
        batch.filter(pc.match_substring_regex(batch["text"], _LETTER_PATTERN))
        for batch in batches
    )
    for batch_slice in iter_slices(batch.sort_by("lang") for batch in filtered_batches):
        for language in batch_slice["lang"].unique():
            if len(buffered_counts) << bits > _MAX_BUFFERED_COUNTS:
                yield from flush()
            texts = batch_slice["text"].filter(pc.equal(batch_slice["lang"], language))
            counts = buffered_counts.setdefault(
                language.as_py(), np.zeros((1 << bits) + 1, np.int64)
            )
            counts[-1] += len(texts)
            for buckets, _ in _hash_ngrams(texts, longest_gram, bits):
                counts += np.bincount(buckets, minlength=len(counts))
    yield from flush()


def _predict(texts: pa.Array, model: LanguageModel) -> Sequence:
    if not len(model.languages):
        return [UNDETERMINED] * len(texts), np.zeros(len(texts))
    scores = np.tile(model.log_priors[:, None], len(texts))
    for buckets, offsets in _hash_ngrams(
        texts, int(model.longest_gram), model.weights.shape[1].bit_length() - 1
    ):
        for score, weights in zip(scores, model.weights):
            score += segment_sums(weights.take(buckets), offsets)
    has_letter = pc.match_substring_regex(texts, _LETTER_PATTERN).to_numpy(
        zero_copy_only=False
    )
    predictions = np.where(
        has_letter, model.languages[scores.argmax(axis=0)], UNDETERMINED
    )
    return predictions.tolist(), has_letter / np.exp(scores - scores.max(axis=0)).sum(
        axis=0
    )
