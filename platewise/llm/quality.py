"""Train a text quality classifier on labelled documents and use it to score a corpus."""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, broadcast, col, octet_length, xxhash64

from platewise.llm.arrays import to_list_column, get_list_offsets
from platewise.llm.attention import AttentionNetwork
from platewise.llm.documents import select_docs_with_id
from platewise.llm.model_files import load_arrays, save_arrays
from platewise.llm.passages import Bags
from platewise.llm.tasks import map_slices, temp_column_name, with_computed_columns

_N_FEATURES = Bags.of(pa.array([""])).features.shape[1]
_EXAMPLE_KEY_COLUMNS = ["doc_id", "text_hash"]


class QualityModel(NamedTuple):
    """A trained network and its number of training examples."""

    network: AttentionNetwork
    n_examples: int

    def save(self, spark: SparkSession, folder: str) -> None:
        """Save the model to a new folder."""
        save_arrays(spark, folder, [*self.network, self.n_examples])

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "QualityModel":
        """Load a saved model from a folder."""
        *weights, n_examples = load_arrays(spark, folder)
        return cls(AttentionNetwork(*weights), int(n_examples))


def train_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    most_documents: int = 8_000,
    most_bytes: int = 32 * 1024**2,
) -> QualityModel:
    """Train a model to predict ``labels.quality`` (1 for good, 0 for bad) from texts joined on ``doc_id``.

    The model is fitted on whole documents, sampled in id hash order up to a limit of ``most_documents`` documents
    or ``most_bytes`` of text. Passage features are extracted on the executors, so no text is collected to the
    driver. The sample, and therefore the model, is independent of input partitioning.

    Null ids and labels other than 0 and 1 are ignored. Duplicate rows count once, and conflicting labels are
    averaged. Null texts are treated as empty. With no training examples, the model scores every text 0.5.
    """
    texts = select_docs_with_id(docs).withColumn("text_hash", xxhash64("text"))
    valid_labels = (
        labels.filter(col("quality").isin(0, 1))
        .groupBy("doc_id")
        .agg(avg("quality").alias("label"))
    )
    candidates = (
        texts.select(*_EXAMPLE_KEY_COLUMNS, octet_length("text").alias("size"))
        .distinct()
        .join(valid_labels, "doc_id")
    )
    hash_ordered = candidates.filter(col("size") <= most_bytes).orderBy(
        xxhash64("doc_id"), *_EXAMPLE_KEY_COLUMNS
    )
    sample_keys = hash_ordered.limit(most_documents).toArrow()
    sample_keys = sample_keys.slice(
        0,
        np.searchsorted(np.cumsum(sample_keys["size"].to_numpy()), most_bytes, "right"),
    )
    if not len(sample_keys):
        return QualityModel(AttentionNetwork.untrained(_N_FEATURES), 0)

    sample = texts.join(
        broadcast(docs.sparkSession.createDataFrame(sample_keys)), _EXAMPLE_KEY_COLUMNS
    )
    featurized = map_slices(
        sample,
        _featurize_batch,
        "doc_id long, text_hash long, label double, features array<float>",
    )
    examples = (
        featurized.dropDuplicates(_EXAMPLE_KEY_COLUMNS)
        .toArrow()
        .sort_by([(name, "ascending") for name in _EXAMPLE_KEY_COLUMNS])
    )
    features = examples["features"].combine_chunks()
    bags = Bags(
        features.flatten().to_numpy().reshape(-1, _N_FEATURES),
        get_list_offsets(features) // _N_FEATURES,
    )
    return QualityModel(
        AttentionNetwork.fit(bags, examples["label"].to_numpy()), len(examples)
    )


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Add ``score``, the probability that a text is high quality, and ``attention``, the weight of each passage.

    Only ``text`` is read, and it is never truncated. A null or empty text is scored as one empty passage. Rows are
    scored independently, regardless of ids or duplicates. Empty input returns an empty result.
    """

    def score_batch(batch: pa.RecordBatch) -> Sequence:
        bags = Bags.of(batch["text"])
        result = model.network.forward(bags)
        return result.scores, to_list_column(
            result.attention.astype(np.float32), bags.offsets
        )

    return with_computed_columns(
        docs, ["text"], score_batch, "score double, attention array<float>"
    )


def drop_low_quality(
    docs: DataFrame, model: QualityModel, min_score: float
) -> DataFrame:
    """Keep rows that score at least ``min_score``. If the model had no training examples, keep all rows."""
    if not model.n_examples:
        return docs
    flag_column = temp_column_name()

    def meets_threshold(batch: pa.RecordBatch) -> Sequence:
        return [model.network.forward(Bags.of(batch["text"])).scores >= min_score]

    return (
        with_computed_columns(docs, ["text"], meets_threshold, f"{flag_column} boolean")
        .filter(col(flag_column))
        .drop(flag_column)
    )


def _featurize_batch(batch: pa.RecordBatch) -> Sequence:
    bags = Bags.of(batch["text"])
    features = to_list_column(
        bags.features.astype(np.float32).ravel(), bags.offsets * _N_FEATURES
    )
    return batch["doc_id"], batch["text_hash"], batch["label"], features
