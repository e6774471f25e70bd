"""Test near-duplicate grouping against a brute-force pairwise Jaccard comparison."""

import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from platewise.llm.components import connected_components
from platewise.llm.near_dedup import (
    COMPARISON_BLOCK_BYTES,
    drop_near_duplicates,
    group_near_duplicates,
)
from platewise.llm.shingles import EMPTY_BIN, ShingleSets
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    assert_columns_preserved,
    documents,
    sort_rows_null_safe,
    with_colliding_columns,
    words,
)


def brute_force_near_dedup(rows, shingle_size):
    def get_shingles(text):
        tokens = (text or "").encode().lower().split()
        return {
            tuple(tokens[start : start + shingle_size])
            for start in range(max(len(tokens) - shingle_size + 1, bool(tokens)))
        }

    shingle_sets = [
        (doc_id, get_shingles(text)) for doc_id, text in rows if doc_id is not None
    ]
    groups = {doc_id: {doc_id} for doc_id, _ in shingle_sets}
    for (left_id, left), (right_id, right) in combinations(shingle_sets, 2):
        if (
            left
            and right
            and 100 * len(left & right)
            >= 80 * (len(left) + len(right) - len(left & right))
        ):
            merged = groups[left_id] | groups[right_id]
            groups.update(dict.fromkeys(merged, merged))
    return sorted(
        (doc_id, len(shingles), min(groups[doc_id]), doc_id == min(groups[doc_id]))
        for doc_id, shingles in shingle_sets
    )


def apply_random_edits(rng, original, n_edits):
    replacements = dict(
        zip(rng.sample(range(len(original)), n_edits), words(rng, n_edits))
    )
    return [replacements.get(index, word) for index, word in enumerate(original)]


def test_sketch_has_no_empty_bins_for_non_empty_sets():
    texts = pa.array(["", "one", "one two", " ".join(words(random.Random(1), 5_000))])
    sketches = ShingleSets.of(texts, 1).sketches(512)
    assert (sketches[0] == EMPTY_BIN).all() and (sketches[1:] != EMPTY_BIN).all()
    assert (ShingleSets.of(texts[2:3], 1).sketches(512) == sketches[2]).all()


def test_union_sketch_equals_elementwise_minimum():
    small = "a b c"
    large = " ".join(words(random.Random(2), 300))
    first, second, union = ShingleSets.of(
        pa.array([small, large, f"{small} {large}"]), 1
    ).sketches(128)
    assert (np.minimum(first, second) == union).all()


@pytest.mark.parametrize("size", [5, 100, 2_000])
def test_sketch_agreement_estimates_jaccard_similarity(size):
    word_lists = [[f"{pair}-{word}" for word in range(size)] for pair in range(200)]
    texts = [
        " ".join(variant)
        for word_list in word_lists
        for variant in (word_list, word_list[size // 5 :])
    ]
    shingle_sets = ShingleSets.of(pa.array(texts), 1)
    sketches = shingle_sets.sketches(512)
    buckets = shingle_sets.buckets(64, 8)
    agreement = (sketches[0::2] == sketches[1::2]).mean(axis=1)
    assert agreement.mean() == pytest.approx(0.8, abs=0.005)
    assert agreement.std() < 1.1 * np.sqrt(0.8 * 0.2 / 512)
    assert (buckets[0::2] == buckets[1::2]).any(axis=1).all()


def test_matches_brute_force_on_edge_cases(spark):
    rng = random.Random(3)
    originals = [words(rng, rng.choice([3, 12, 40, 150])) for _ in range(25)] + [
        words(rng, 120_000)
    ]
    texts = [
        " ".join(apply_random_edits(rng, original, n_edits))
        for original in originals
        for n_edits in (0, 1, 3)
    ]
    texts += [
        "a b c d e f",
        "A  b\tc d e",
        "a b c d",
        "ONE",
        "É",
        "é",
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
    ]
    rng.shuffle(texts)
    rows = [
        *enumerate(texts, -9),
        (None, texts[0]),
        (500, "x y z"),
        (500, "x y z"),
        (500, "p q r"),
        (499, "p q r"),
    ]
    actual = group_near_duplicates(
        with_colliding_columns(documents(spark, rows)), shingle_words=2
    ).collect()
    assert sorted(actual) == brute_force_near_dedup(rows, 2)


def test_finds_all_matches_when_group_spans_multiple_tasks(
    spark, configure, as_if_large
):
    configure(COMPARISON_BLOCK_BYTES.key, 80_000)
    rng = random.Random(4)
    original = words(rng, 100)
    variants = [
        apply_random_edits(rng, original, rng.randint(1, 8)) for _ in range(150)
    ]
    variants += [apply_random_edits(rng, variant, 4) for variant in variants[:40]] + [
        variants[0]
    ] * 100
    rng.shuffle(variants)
    rows = list(enumerate(map(" ".join, variants)))
    expected = brute_force_near_dedup(rows, 2)
    assert 20 < sum(row[3] for row in expected) < 120
    assert (
        sorted(group_near_duplicates(documents(spark, rows), shingle_words=2).collect())
        == expected
    )


def test_handles_skewed_doc_id_and_does_not_match_blank_texts(spark):
    rng = random.Random(7)
    original = words(rng, 100)
    # Documents 1 and 3 are similar enough to be a candidate pair, but fall below the match threshold.
    near_duplicate = apply_random_edits(rng, original, 1)
    below_threshold = original[:86] + words(rng, 14)
    rows = [
        (1, " ".join(original)),
        (2, " ".join(near_duplicate)),
        (3, " ".join(below_threshold)),
        (1, None),
        (3, " "),
    ]
    rows += [(1, " ".join(words(rng, 20))) for _ in range(50)]
    expected = brute_force_near_dedup(rows, 2)
    assert {(row[0], row[2]) for row in expected} == {(1, 1), (2, 1), (3, 3)}
    actual = group_near_duplicates(
        documents(spark, rows + rows[:1] * 3_000), shingle_words=2
    ).collect()
    assert sorted(actual) == sorted(
        expected + brute_force_near_dedup(rows[:1], 2) * 3_000
    )


def test_drop_keeps_one_document_per_group_and_preserves_columns(spark):
    original = words(random.Random(5), 200)
    rows = [
        (7, " ".join(original)),
        (3, " ".join(original[:-5])),
        (9, "other"),
        (None, "other"),
        (1, None),
        (2, None),
    ]
    deduplicated = drop_near_duplicates(
        with_colliding_columns(documents(spark, rows))
    ).collect()
    assert sort_rows_null_safe(row[:2] for row in deduplicated) == sort_rows_null_safe(
        rows[1:]
    )
    assert_columns_preserved(deduplicated)


def test_connected_components_on_long_path(spark, tmp_path):
    path = random.Random(6).sample(range(10, 70), 60)
    edges = spark.createDataFrame(
        [*zip(path, path[1:]), (1, 2), (2, 1), (5, 5)], "one long, other long"
    )
    assert dict(connected_components(edges, str(tmp_path)).collect()) == {
        2: 1
    } | dict.fromkeys(range(11, 70), 10)


def test_empty_table(spark):
    assert group_near_duplicates(documents(spark, [])).collect() == []
