"""Convert raw documents to token ids: quality filtering, deduplication, decontamination and tokenization.

Every stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the input directory, and processes the full output
of the previous stage. Each result is materialized as Parquet, so no stage is recomputed.

In every stage, extra columns pass through regardless of name, texts are never truncated, and empty input produces
empty output. Rows with a null id cannot be compared with other rows, so only the first stage may drop them.
To bound executor memory, the stages limit the session's Arrow batch size unless a limit is already set.

    spark-submit --conf spark.checkpoint.dir=SHARED_FOLDER corpus_pipeline.py INPUT_FOLDER OUTPUT_FOLDER
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length, sha2

from platewise.llm.bpe import encode_documents
from platewise.llm.decontamination import drop_contaminated
from platewise.llm.line_dedup import strip_repeated_lines
from platewise.llm.near_dedup import drop_near_duplicates
from platewise.llm.pieces import get_tokenizer_path
from platewise.llm.quality import drop_low_quality
from platewise.llm.queries import (
    QUALITY_THRESHOLD,
    WORD_TOKENIZER_FILE,
    fit_corpus_quality_model,
)
from platewise.llm.tables import read_corpus_table
from platewise.llm.tasks import limit_arrow_batch_size
from platewise.session import build_session
from platewise.sources.folders import ManagedFolder, make_unique_path, materialize


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by a quality model trained on ``labels``. Null texts are scored as empty strings.

    Duplicate rows get the same prediction. If no document is labeled, all documents are kept.
    """
    limit_arrow_batch_size(spark)
    return drop_low_quality(
        docs, fit_corpus_quality_model(docs, sf_dir), QUALITY_THRESHOLD
    )


def dedup_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove boilerplate lines from each text and update ``n_chars``. No rows are dropped; null texts stay null."""
    limit_arrow_batch_size(spark)
    stripped_df = strip_repeated_lines(docs, min_documents=5, min_length=40)
    return (
        stripped_df.withColumn("n_chars", length("text").cast("long"))
        if "n_chars" in docs.columns
        else stripped_df
    )


def dedup_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep all rows with the smallest id in each near-duplicate cluster. Texts with no words are always kept."""
    limit_arrow_batch_size(spark)
    return drop_near_duplicates(docs, shingle_words=5, similarity=0.8)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a ``benchmark`` item, along with all rows that share their id."""
    limit_arrow_batch_size(spark)
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each text with ``token_ids``, ``n_tokens`` and a hash of the decoded text. Null texts have no tokens."""
    limit_arrow_batch_size(spark)
    tokenized_df = encode_documents(
        docs, get_tokenizer_path(WORD_TOKENIZER_FILE), decode=True
    )
    return tokenized_df.withColumn("decoded_sha256", sha2("decoded", 256)).drop(
        "text", "decoded"
    )


STAGES = [
    ("quality_classifier", filter_quality),
    ("line_dedup", dedup_lines),
    ("near_dedup", dedup_documents),
    ("decontamination", decontaminate),
    ("bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table. Each stage's output is deleted once the next one is written."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    previous_folder = None
    for name, stage in STAGES:
        stage_path = make_unique_path(spark, name)
        folder = ManagedFolder(spark, stage_path)
        docs = materialize(stage(spark, docs, sf_dir), stage_path)
        if previous_folder:
            previous_folder.remove()
        previous_folder = folder
    return docs


def main() -> None:
    """Run the pipeline from the command line."""
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "input", help="the folder holding documents, labels and benchmark"
    )
    parser.add_argument("output", help="a new folder for the encoded documents")
    parser.add_argument(
        "--local-cores", type=int, help="run on this machine with so many cores"
    )
    args = parser.parse_args()
    run(build_session("corpus pipeline", args.local_cores), args.input).write.parquet(
        args.output
    )


if __name__ == "__main__":
    main()
