"""Test substring deduplication against a brute-force index of all word windows."""

import random

import pytest

from platewise.llm.substring_dedup import DIFFERENCE_COVERS, remove_repeated_passages
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    assert_columns_preserved,
    documents,
    sort_rows_null_safe,
    with_colliding_columns,
    words,
)

RESULT_COLUMNS = "doc_id", "kept_text", "n_words", "n_removed"


def brute_force_substring_dedup(rows, window):
    tokenized = [(doc_id, (text or "").encode().split()) for doc_id, text in rows]
    min_doc_ids = {}
    for doc_id, tokens in sorted(row for row in tokenized if row[0] is not None):
        for start in range(len(tokens) - window + 1):
            min_doc_ids.setdefault(tuple(tokens[start : start + window]), doc_id)
    for doc_id, tokens in tokenized:
        starts = range(len(tokens) - window + 1 if doc_id is not None else 0)
        duplicate_starts = [
            start
            for start in starts
            if min_doc_ids[tuple(tokens[start : start + window])] < doc_id
        ]
        removed_indices = {
            start + offset for start in duplicate_starts for offset in range(window)
        }
        kept_text = b" ".join(
            word for index, word in enumerate(tokens) if index not in removed_indices
        )
        yield doc_id, kept_text.decode(), len(tokens), len(removed_indices)


@pytest.mark.parametrize("period", DIFFERENCE_COVERS)
def test_difference_cover_generates_all_residues(period):
    cover = DIFFERENCE_COVERS[period]
    assert {(first - second) % period for first in cover for second in cover} == set(
        range(period)
    )


def test_detects_window_length_passage_at_every_alignment(spark):
    rng, rows = random.Random(1), []
    for index in range(31 * 31):
        passage = words(rng, 50)
        rows.append((index, " ".join(["first"] * (index // 31) + passage)))
        rows.append((1_000 + index, " ".join(["second"] * (index % 31) + passage)))
        rows.append(
            (2_000 + index, " ".join(["third"] * (index % 31) + passage[:49] + ["end"]))
        )
    rng.shuffle(rows)
    result = remove_repeated_passages(documents(spark, rows, partitions=8)).collect()
    assert {(row.doc_id // 1_000, row.n_removed) for row in result} == {
        (0, 0),
        (1, 50),
        (2, 0),
    }


@pytest.mark.parametrize("window, vocabulary", [(1, 3_000), (14, 2), (50, 3)])
def test_matches_brute_force_on_edge_cases(spark, window, vocabulary):
    rng = random.Random(window)
    source = words(rng, 400, vocabulary)

    def generate_overlapping_text():
        starts = [rng.randrange(400) for _ in range(3)]
        segments = [
            source[start : start + rng.randint(10, 90)]
            + words(rng, rng.randint(0, 30), vocabulary)
            for start in starts
        ]
        return "".join(
            word + rng.choice([" ", " ", "\n", " \t "])
            for segment in segments
            for word in segment
        )

    texts = [
        *(generate_overlapping_text() for _ in range(60)),
        *EDGE_CASE_TEXTS,
        "la " * 200,
        "la " * 70,
        "La " * 70,
    ]
    texts.append(" ".join(words(rng, 60_000, vocabulary) + source))
    rows = [
        *zip(rng.sample(range(-100, 100), len(texts)), texts),
        (None, texts[0]),
        *[(-500, texts[1])] * 2,
    ]
    result = remove_repeated_passages(
        with_colliding_columns(documents(spark, rows)), window
    ).collect()
    assert sort_rows_null_safe(
        [row[name] for name in RESULT_COLUMNS] for row in result
    ) == sort_rows_null_safe(brute_force_substring_dedup(rows, window))
    assert_columns_preserved(result, *RESULT_COLUMNS)


def test_keeps_frequent_passage_only_in_lowest_doc_id(spark, as_if_large):
    rng = random.Random(2)
    passage = words(rng, 60)
    rows = [
        (doc_id, " ".join([f"own{doc_id}"] * rng.randint(0, 40) + passage))
        for doc_id in range(300, 0, -1)
    ]
    result = (
        remove_repeated_passages(documents(spark, rows))
        .select(*RESULT_COLUMNS)
        .collect()
    )
    assert sorted(result) == sorted(brute_force_substring_dedup(rows, 50))


def test_texts_sharing_doc_id_are_deduplicated_independently(spark):
    rows = [(1, "a b c"), (2, "x a b c"), (2, "p q")]
    result = (
        remove_repeated_passages(documents(spark, rows), window=3)
        .select("doc_id", "kept_text")
        .collect()
    )
    assert sorted(result) == [(1, "a b c"), (2, "p q"), (2, "x")]


def test_handles_skewed_doc_id(spark, as_if_large):
    rng = random.Random(3)
    passage = words(rng, 60)
    other_passage = words(rng, 60)
    texts = [
        " ".join(
            words(rng, rng.randint(0, 90)) + rng.choice([passage, other_passage, []])
        )
        for _ in range(150)
    ]
    rows = [
        (1, " ".join(passage)),
        *((2, text) for text in texts + texts[:3] * 300),
        (2, None),
        (3, " ".join(other_passage)),
    ]
    result = (
        remove_repeated_passages(documents(spark, rows))
        .select(*RESULT_COLUMNS)
        .collect()
    )
    assert sorted(result) == sorted(brute_force_substring_dedup(rows, 50))


def test_empty_table(spark):
    assert remove_repeated_passages(documents(spark, [])).collect() == []
