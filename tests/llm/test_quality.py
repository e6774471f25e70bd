"""Test the quality classifier's gradients, attention weights and held-out accuracy."""

import random

import numpy as np
import pyarrow as pa
import pytest

from platewise.llm import queries
from platewise.llm.attention import AttentionNetwork
from platewise.llm.passages import PASSAGE_WORDS, Bags
from platewise.llm.quality import (
    QualityModel,
    drop_low_quality,
    score_quality,
    train_quality_model,
)
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    assert_columns_preserved,
    documents,
    with_colliding_columns,
    words,
)

LABELS_SCHEMA = "doc_id long, quality int"


def generate_article(rng, n_passages, corrupted_index=None):
    """Generate synthetic text, optionally corrupting the passage at ``corrupted_index``."""
    passages = [" ".join(words(rng, PASSAGE_WORDS)) for _ in range(n_passages)]
    return " ".join(
        passage.upper().replace(" ", "!! ") if index == corrupted_index else passage
        for index, passage in enumerate(passages)
    )


@pytest.fixture(scope="module")
def training(spark):
    rng = random.Random(1)
    rows = [
        (doc_id, generate_article(rng, 6, None if doc_id % 2 else rng.randrange(6)))
        for doc_id in range(200)
    ]
    labels = [(doc_id, doc_id % 2) for doc_id in range(201)] + [
        (0, 0),
        (1, None),
        (2, 7),
        (None, 1),
        (999, 1),
    ]
    docs = documents(spark, [*rows, rows[0], (200, None), (None, "x")])
    return with_colliding_columns(docs), spark.createDataFrame(labels, LABELS_SCHEMA)


@pytest.fixture(scope="module")
def model(training):
    return train_quality_model(*training)


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(2)
    bags = Bags(rng.random((7, 5)), np.array([0, 1, 4, 7]))
    labels = np.array([1, 0, 1])
    network = AttentionNetwork(
        *(
            rng.normal(0, 0.5, weights.shape)
            for weights in AttentionNetwork.untrained(5)
        )
    )

    def compute_loss(perturbed_network):
        return -np.log(
            np.abs(1 - labels - perturbed_network.forward(bags).scores)
        ).mean()

    for name, gradient in network.gradients(bags, labels)._asdict().items():
        step = rng.normal(0, 1e-6, gradient.shape)
        loss_plus, loss_minus = (
            compute_loss(
                network._replace(**{name: getattr(network, name) + sign * step})
            )
            for sign in (1, -1)
        )
        assert (loss_plus - loss_minus) / 2 == pytest.approx(
            (gradient * step).sum(), rel=1e-4
        )


def test_passage_features_are_independent_of_other_texts_in_batch():
    texts = pa.array(
        [
            *EDGE_CASE_TEXTS,
            "a a a",
            "a a a ",
            generate_article(random.Random(3), 3) + " more",
        ]
    )
    batch_bags = Bags.of(texts)
    assert np.diff(batch_bags.offsets).tolist() == [1] * (len(texts) - 1) + [4]
    for row in range(len(texts)):
        assert np.array_equal(
            batch_bags.take(np.array([row])).features,
            Bags.of(texts[row : row + 1]).features,
        )


def test_attention_locates_corrupted_passage_at_any_position(spark, model):
    rng = random.Random(4)
    rows = [(index, generate_article(rng, 30, index)) for index in (0, 13, 29)] + [
        (-1, generate_article(rng, 30))
    ]
    *corrupted_rows, clean_row = score_quality(documents(spark, rows), model).collect()
    assert model.n_examples == 201 and clean_row.score > 0.9
    assert all(
        row.score < 0.3 and np.argmax(row.attention) == row.doc_id
        for row in corrupted_rows
    )


def test_training_sample_is_bounded_and_independent_of_partitioning(training):
    docs, labels = training
    first, second = (
        train_quality_model(df, labels, most_documents=40)
        for df in (docs, docs.repartition(5))
    )
    assert first.n_examples == 40 and all(
        map(np.array_equal, first.network, second.network)
    )
    assert 5 <= train_quality_model(docs, labels, most_bytes=20_000).n_examples <= 13


def test_scores_edge_case_rows(spark, model):
    rows = [
        *enumerate(
            [
                *EDGE_CASE_TEXTS,
                generate_article(random.Random(5), 6_000),
                "x" * 1_000_000,
            ]
        ),
        (None, "one"),
        (5, "one"),
    ]
    result = score_quality(
        with_colliding_columns(documents(spark, rows)), model
    ).collect()
    assert (
        len(result) == len(rows)
        and len(result[len(EDGE_CASE_TEXTS)].attention) == 6_000
    )
    assert all(
        0 <= row.score <= 1 and sum(row.attention) == pytest.approx(1) for row in result
    )
    assert result[0].score == pytest.approx(result[1].score) and result[
        5
    ].score == pytest.approx(result[-1].score)
    assert_columns_preserved(result, "score")


def test_model_save_load_round_trip(spark, model, tmp_path):
    model.save(spark, f"{tmp_path}/model")
    loaded = QualityModel.load(spark, f"{tmp_path}/model")
    assert loaded.n_examples == model.n_examples and all(
        map(np.array_equal, loaded.network, model.network)
    )


def test_held_out_accuracy(spark, small_dir):
    labels = spark.read.parquet(f"{small_dir}/labels.parquet")
    rows = (
        queries.quality_scores(spark, small_dir)
        .filter("held_out")
        .join(labels, "doc_id")
        .collect()
    )
    for quality in (0, 1):
        assert (
            np.mean(
                [row.predicted == quality for row in rows if row.quality == quality]
            )
            >= 0.9
        )


def test_empty_tables(spark, model):
    docs = documents(spark, [(1, "words")])
    untrained_model = train_quality_model(
        docs, spark.createDataFrame([], LABELS_SCHEMA)
    )
    assert score_quality(docs, untrained_model).first().score == 0.5
    assert drop_low_quality(docs, untrained_model, 0.7).count() == 1
    assert score_quality(documents(spark, []), model).collect() == []
