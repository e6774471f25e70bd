"""Test language identification on held-out documents and against naive Bayes without feature hashing."""

import math
import re
from collections import Counter

import numpy as np
import pytest

from platewise.llm import queries
from platewise.llm.language_id import (
    LanguageModel,
    identify_languages,
    train_language_model,
)
from tests.llm.samples import (
    assert_columns_preserved,
    documents,
    with_colliding_columns,
)

EXAMPLES = [
    ("the cat and the dog", "en"),
    ("The other, thing!", "en"),
    ("der Hund und die Katze", "de"),
    ("кошка и собака", "ru"),
]


@pytest.fixture(scope="module")
def model(spark):
    rows = [*EXAMPLES, (None, "fr"), ("123", "fr"), ("le chat", None)]
    return train_language_model(
        spark.createDataFrame(rows, "text string, lang string"),
        bucket_bits=22,
        smoothing=5,
    )


def extract_ngrams(text):
    normalized = re.sub(r"[^a-z\x80-\U0010ffff]+", " ", f" {text.lower()} ")
    return [
        (normalized + "\0\0\0")[start : start + size]
        for size in range(1, 5)
        for start in range(len(normalized))
    ]


def test_probabilities_match_reference_naive_bayes(spark, model):
    label_counts = Counter(lang for _, lang in EXAMPLES)
    counts_by_lang = {
        lang: Counter(
            ngram
            for text, label in EXAMPLES
            if label == lang
            for ngram in extract_ngrams(text)
        )
        for lang in label_counts
    }
    vocabulary = set().union(*counts_by_lang.values())
    docs_df = documents(
        spark, [(1, "und"), (2, "A dog?"), (3, "и"), (4, "q")], partitions=1
    )
    for row in identify_languages(docs_df, model).collect():
        known_ngrams = [
            ngram for ngram in extract_ngrams(row.text) if ngram in vocabulary
        ]
        scores = {
            lang: label_counts[lang]
            * math.prod(
                (counts[ngram] + 5) / (counts.total() + 5 * len(vocabulary))
                for ngram in known_ngrams
            )
            for lang, counts in counts_by_lang.items()
        }
        assert row.lang_pred == max(scores, key=scores.get)
        assert row.score == pytest.approx(
            max(scores.values()) / sum(scores.values()), rel=1e-4
        )


def test_handles_edge_case_rows(spark, model):
    mixed_language_text = "the cat " * 20_000 + "der Hund " * 200_000
    rows = [
        (1, None),
        (2, ""),
        (3, " 12, 🍕!"),
        (None, "СОБАКА"),
        (4, mixed_language_text),
        *[(5, "the\0cat")] * 2,
    ]
    result = identify_languages(
        with_colliding_columns(documents(spark, rows)), model
    ).collect()
    assert [row.lang_pred for row in result] == [
        "und",
        "und",
        "und",
        "ru",
        "de",
        "en",
        "en",
    ]
    assert [row.score for row in result[:3]] == [0, 0, 0] and all(
        1 / 3 < row.score <= 1 for row in result[3:]
    )
    assert_columns_preserved(result, "lang_pred", "score")


def test_breaks_ties_alphabetically(spark):
    tied_model = train_language_model(
        spark.createDataFrame(
            [("same", "nn"), ("same", "nb")], "text string, lang string"
        )
    )
    assert identify_languages(documents(spark, [(1, "same")]), tied_model).first()[
        2:
    ] == ("nb", 0.5)


def test_model_save_load_round_trip(spark, model, tmp_path):
    model.save(spark, f"{tmp_path}/model")
    assert all(
        map(np.array_equal, LanguageModel.load(spark, f"{tmp_path}/model"), model)
    )


def test_held_out_accuracy(spark, small_dir):
    ground_truth_df = spark.read.parquet(f"{small_dir}/documents.parquet")
    rows = (
        queries.language_id(spark, small_dir)
        .filter("held_out")
        .join(ground_truth_df, "doc_id")
        .collect()
    )
    assert (
        len(rows) > 200 and np.mean([row.lang_pred == row.lang for row in rows]) > 0.98
    )


def test_empty_tables(spark, model):
    empty_model = train_language_model(
        spark.createDataFrame([], "text string, lang string")
    )
    assert identify_languages(documents(spark, [(1, "words")]), empty_model).first()[
        2:
    ] == ("und", 0)
    assert identify_languages(documents(spark, []), model).collect() == []
