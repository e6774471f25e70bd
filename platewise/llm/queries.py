"""Queries that run each corpus operator with its production parameters on the full tables in an input folder.

They return counts and digests instead of texts and ids, so two runs can be compared cheaply. Call the operators
directly to get the texts, spans and ids.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    sha2,
    size,
    transform,
)

from platewise.llm.bpe import encode_documents
from platewise.llm.decontamination import flag_contaminated
from platewise.llm.language_id import identify_languages, train_language_model
from platewise.llm.line_dedup import drop_repeated_lines
from platewise.llm.near_dedup import group_near_duplicates
from platewise.llm.pieces import get_tokenizer_path
from platewise.llm.quality import QualityModel, score_quality, train_quality_model
from platewise.llm.secret_scan import STRONG_KIND_NAMES, find_secrets
from platewise.llm.substring_dedup import remove_repeated_passages
from platewise.llm.tables import is_held_out, read_corpus_table
from platewise.llm.token_shards import read_documents, write_token_shards
from platewise.llm.vector_search import quantize, top_inner_products
from platewise.sources.folders import make_unique_path

WORD_TOKENIZER_FILE = "word_bpe_49k.json"
BYTE_TOKENIZER_FILE = "byte_bpe_50k.json"

# Minimum quality score for a document to be accepted.
QUALITY_THRESHOLD = 0.7


def line_dedup(spark: SparkSession, input_dir: str) -> DataFrame:
    """Remove lines of 40 or more characters that occur in five or more documents, and summarize what remains."""
    deduplicated = drop_repeated_lines(
        _read_documents(spark, input_dir), min_documents=5, min_length=40
    )
    return deduplicated.select(
        "doc_id", "n_lines", "n_dropped", _sha256("kept_text", "kept")
    )


def secret_scan(spark: SparkSession, input_dir: str) -> DataFrame:
    """Scan each document for credentials, returning counts and a digest of strong spans, and a list of all spans."""

    def filter_spans(*kind_names: str) -> Column:
        return F.filter("secrets", lambda span: span["kind"].isin(*kind_names))

    def format_spans(spans: Column | str) -> Column:
        return array_join(
            transform(
                spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    return find_secrets(_read_documents(spark, input_dir)).select(
        "doc_id",
        *(
            size(filter_spans(name)).cast("long").alias(f"n_{name}")
            for name in STRONG_KIND_NAMES
        ),
        _sha256(format_spans(filter_spans(*STRONG_KIND_NAMES)), "base"),
        format_spans("secrets").alias("spans"),
    )


def nearest_vectors(spark: SparkSession, input_dir: str) -> DataFrame:
    """Find the ten nearest neighbours by inner product of each vector whose id is a multiple of 100."""
    vectors = read_corpus_table(spark, input_dir, "embeddings").select(
        "vec_id", quantize("embedding").alias("vector")
    )
    return top_inner_products(vectors.filter(col("vec_id") % 100 == 0), vectors, k=10)


def near_dedup(spark: SparkSession, input_dir: str) -> DataFrame:
    """Cluster documents with a word-bigram Jaccard similarity of at least 0.8, and flag which ones to keep."""
    return group_near_duplicates(
        _read_documents(spark, input_dir), shingle_words=2, similarity=0.8
    )


def bpe_round_trip(
    spark: SparkSession, input_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode each document with the end-of-word vocabulary, returning its token count and both digests."""
    tokenizer_path = get_tokenizer_path(WORD_TOKENIZER_FILE, tokenizer_dir)
    decoded = encode_documents(
        _read_documents(spark, input_dir), tokenizer_path, packed=True, decode=True
    )
    return decoded.select(
        "doc_id", "n_tokens", _sha256("token_ids", "ids"), _sha256("decoded", "decoded")
    )


def substring_dedup(spark: SparkSession, input_dir: str) -> DataFrame:
    """Remove passages of 50 or more words that occur in an earlier document, and summarize what remains."""
    deduplicated = remove_repeated_passages(
        _read_documents(spark, input_dir), window=50
    )
    return deduplicated.select(
        "doc_id", "n_words", "n_removed", _sha256("kept_text", "kept")
    )


def language_id(spark: SparkSession, input_dir: str) -> DataFrame:
    """Predict each document's language with a model trained on the ``lang`` of documents that are not held out."""
    docs = _read_documents(spark, input_dir)
    predictions = identify_languages(
        docs, train_language_model(docs.filter(~is_held_out()))
    )
    return predictions.select(
        "doc_id", is_held_out().alias("held_out"), "lang_pred", "score"
    )


def quality_scores(spark: SparkSession, input_dir: str) -> DataFrame:
    """Score and classify each document with a quality model trained on the labels that are not held out."""
    docs = _read_documents(spark, input_dir)
    scored = score_quality(docs, fit_corpus_quality_model(docs, input_dir))
    meets_threshold = (col("score") >= QUALITY_THRESHOLD).cast("int")
    return scored.select(
        "doc_id",
        is_held_out().alias("held_out"),
        "score",
        meets_threshold.alias("predicted"),
    )


def token_shards(
    spark: SparkSession, input_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Write the corpus as compressed token id shards, then read back each document's offset and checksum."""
    shard_dir = make_unique_path(spark, "token-shards")
    write_token_shards(
        _read_documents(spark, input_dir),
        shard_dir,
        get_tokenizer_path(BYTE_TOKENIZER_FILE, tokenizer_dir),
        end_id=0,
    )
    return read_documents(spark, shard_dir).select(
        "doc_id", "start", "n_tokens", crc32("token_ids").alias("ids_crc32")
    )


def decontamination(spark: SparkSession, input_dir: str) -> DataFrame:
    """Flag documents that contain a benchmark item, and report the item with the highest coverage."""
    flagged = flag_contaminated(
        _read_documents(spark, input_dir),
        read_corpus_table(spark, input_dir, "benchmark"),
    )
    return flagged.select("doc_id", "contaminated", "n_items", "item_id", "coverage")


def fit_corpus_quality_model(docs: DataFrame, input_dir: str) -> QualityModel:
    """Train a quality model on ``docs``, using the labels in ``input_dir`` that are not held out."""
    return train_quality_model(
        docs,
        read_corpus_table(docs.sparkSession, input_dir, "labels").filter(
            ~is_held_out()
        ),
    )


def _read_documents(spark: SparkSession, input_dir: str) -> DataFrame:
    return read_corpus_table(spark, input_dir, "documents")


def _sha256(column: Column | str, prefix: str) -> Column:
    return sha2(column, 256).alias(f"{prefix}_sha256")
