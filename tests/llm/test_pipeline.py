"""Test that every corpus pipeline stage takes effect without dropping clean documents."""

import random

import pytest

import corpus_pipeline
from platewise.llm.tasks import ARROW_BATCH_SETTING, SLICE_BYTES, limit_arrow_batch_size
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    assert_columns_preserved,
    documents,
    with_colliding_columns,
    words,
)

FOOTER = "subscribe to our newsletter for weekly offers"


def write_inputs(spark, folder, rows, labels, benchmark_items) -> str:
    docs = with_colliding_columns(documents(spark, rows)).selectExpr(
        "*", "bigint(length(text)) AS n_chars"
    )
    docs.write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame(labels, "doc_id long, quality int").write.parquet(
        f"{folder}/labels.parquet"
    )
    spark.createDataFrame(benchmark_items, "item_id long, text string").write.parquet(
        f"{folder}/benchmark.parquet"
    )
    return str(folder)


@pytest.fixture(scope="module")
def after(spark, tmp_path_factory):
    """Return each stage's output rows, keyed by stage name. IDs from 100 are deliberately corrupted texts."""
    rng = random.Random(1)
    texts = [" ".join(words(rng, 150)) for _ in range(100)]
    benchmark_text = " ".join(words(rng, 30))
    rows = [
        (doc_id, f"{texts[doc_id]}\n{FOOTER}" if doc_id < 6 else texts[doc_id])
        for doc_id in range(60)
    ]
    rows += [
        (70, texts[10]),
        (71, texts[10] + " w1"),
        (72, f"{texts[60]} {benchmark_text}"),
        (73, " ".join(words(rng, 90_000))),
    ]
    rows += [
        (100 + index, text.upper().replace(" ", "!! "))
        for index, text in enumerate(texts[61:])
    ]
    labels = [(doc_id, int(doc_id < 100)) for doc_id, _ in rows]
    rows += [rows[20], (None, texts[30]), *enumerate(EDGE_CASE_TEXTS, 200)]
    folder = write_inputs(
        spark, tmp_path_factory.mktemp("corpus"), rows, labels, [(1, benchmark_text)]
    )
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    results = {}
    for name, stage in corpus_pipeline.STAGES:
        result = stage(spark, docs, folder)
        assert name == "bpe" or result.dtypes == docs.dtypes
        result.write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
        results[name] = docs.collect()
    return results


def ids(rows) -> set[int]:
    return {row.doc_id for row in rows if row.doc_id is not None and row.doc_id < 200}


def test_each_stage_drops_only_expected_documents(after):
    clean_ids = {*range(60), 73}
    assert (
        ids(after["quality_classifier"])
        == ids(after["line_dedup"])
        == clean_ids | {70, 71, 72}
    )
    assert ids(after["near_dedup"]) == clean_ids | {72}
    assert ids(after["decontamination"]) == ids(after["bpe"]) == clean_ids


def test_line_dedup_keeps_one_copy_of_boilerplate(after):
    assert [
        row.doc_id for row in after["line_dedup"] if FOOTER in (row.text or "")
    ] == [5]
    assert all(
        row.n_chars == (None if row.text is None else len(row.text))
        for row in after["line_dedup"]
    )


def test_preserves_edge_case_rows_and_extra_columns(after):
    final_rows = after["bpe"]
    assert [
        sum(row.doc_id == doc_id for row in final_rows) for doc_id in (20, None)
    ] == [2, 1]
    assert all(row.n_tokens == len(row.token_ids) for row in final_rows)
    assert_columns_preserved(final_rows, "token_ids")


def test_limits_arrow_batch_size_unless_already_configured(spark):
    default_session = spark.newSession()
    configured_session = spark.newSession()
    configured_session.conf.set(ARROW_BATCH_SETTING, "1000")
    for session, expected in [
        (default_session, 3 * SLICE_BYTES),
        (configured_session, 1000),
    ]:
        limit_arrow_batch_size(session)
        assert session.conf.get(ARROW_BATCH_SETTING) == str(expected)


@pytest.mark.parametrize("texts", [[], EDGE_CASE_TEXTS], ids=["empty", "odd"])
def test_encodes_all_texts_without_labels_or_benchmark(spark, tmp_path, texts):
    result = corpus_pipeline.run(
        spark, write_inputs(spark, tmp_path, list(enumerate(texts)), [], [])
    )
    assert sorted((row.doc_id, row.n_tokens > 0) for row in result.collect()) == [
        (doc_id, bool((text or "").strip())) for doc_id, text in enumerate(texts)
    ]
