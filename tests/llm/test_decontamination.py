"""Test greedy string tiling against a brute-force reference, and leak detection on synthetic benchmark items."""

import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from platewise.llm.arrays import mix64
from platewise.llm.decontamination import (
    BENCHMARK_PART_BYTES,
    LeakRule,
    drop_contaminated,
    find_leaks,
    flag_contaminated,
)
from platewise.llm.tiling import greedy_string_tiling
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    assert_columns_preserved,
    documents,
    sort_rows_null_safe,
    with_colliding_columns,
    words,
)

ITEMS_SCHEMA = "item_id long, text string"
TOKENS = st.lists(st.integers(1, 3), max_size=30)


def brute_force_tiling(pattern, text, min_length):
    """Repeatedly select the longest common substring and mask it in both sequences.

    Ties are broken by the earliest position in the pattern, then in the text.
    """
    pattern, text, tiles = [*pattern, "end of pattern"], [*text, "end of text"], []
    while True:
        matches = []
        for pattern_start in range(len(pattern)):
            for text_start in range(len(text)):
                length = next(
                    offset
                    for offset in range(len(pattern))
                    if pattern[pattern_start + offset] != text[text_start + offset]
                )
                matches.append((-length, pattern_start, text_start))
        length, pattern_start, text_start = -min(matches)[0], *min(matches)[1:]
        if length < min_length:
            return tiles
        (
            pattern[pattern_start : pattern_start + length],
            text[text_start : text_start + length],
        ) = ["taken"] * length, ["used"] * length
        tiles.append((pattern_start, text_start, length))


@settings(deadline=None, database=None, max_examples=300)
@given(TOKENS, TOKENS, st.integers(1, 4))
def test_tiling_matches_brute_force(pattern, text, min_length):
    hashed = (mix64(np.array(tokens, np.uint64)) for tokens in (pattern, text))
    assert greedy_string_tiling(*hashed, min_length) == brute_force_tiling(
        pattern, text, min_length
    )


@pytest.mark.parametrize("part_bytes", [10**6, 400])
def test_seed_filtering_has_no_false_negatives(spark, configure, part_bytes):
    configure(BENCHMARK_PART_BYTES.key, part_bytes)
    rng = random.Random(1)
    rule = LeakRule(min_tile=3, min_coverage=0.7, sure_tile=7)
    items = [words(rng, rng.randint(0, 20), 4) for _ in range(20)]
    docs = [words(rng, rng.randint(0, 50), 4) for _ in range(30)]
    expected = []
    for doc_id, doc in enumerate(docs):
        for item_id, item in enumerate(items):
            tiles = brute_force_tiling(item, doc, 3)
            if tiles and (
                (coverage := sum(tile[2] for tile in tiles) / len(item)) >= 0.7
                or tiles[0][2] >= 7
            ):
                expected.append((doc_id, item_id, coverage, tiles[0][2], sorted(tiles)))
    benchmark_df = spark.createDataFrame(
        list(enumerate(map(" ".join, items))), ITEMS_SCHEMA
    )
    assert len(expected) > 20
    docs_df = documents(spark, list(enumerate(map(" ".join, docs))))
    assert sorted(find_leaks(docs_df, benchmark_df, rule).collect()) == expected


def test_detects_reordered_items_and_keeps_clean_documents(spark):
    rng = random.Random(2)
    item = words(rng, 30)
    clauses = [item[start : start + 5] + words(rng, 20) for start in range(25, -1, -5)]
    texts = {
        1: " ".join(words(rng, 200_000) + item),
        2: ", ".join(word.upper() for clause in clauses for word in clause),
        3: " ".join(item[:13]),
        4: " ".join(item[:12] * 10),
        5: " ".join(reversed(item)),
    }
    rows = [
        *texts.items(),
        *enumerate(EDGE_CASE_TEXTS, 10),
        (3, texts[3]),
        (None, " ".join(item)),
    ]
    items = [
        (8, " ".join(item)),
        (7, " ".join(item)),
        (7, " ".join(item)),
        (1, None),
        (2, "one"),
        (None, texts[5]),
    ]
    docs_df = with_colliding_columns(documents(spark, rows))
    benchmark_df = spark.createDataFrame(items, ITEMS_SCHEMA)
    result = flag_contaminated(docs_df, benchmark_df).collect()
    flagged = sorted(
        (row.doc_id, row.n_items, row.item_id, row.coverage)
        for row in result
        if row.contaminated
    )
    assert flagged == [
        (1, 2, 7, 1),
        (2, 2, 7, 1),
        (3, 2, 7, 13 / 30),
        (3, 2, 7, 13 / 30),
    ]
    assert {
        (row.n_items, row.item_id, row.coverage)
        for row in result
        if not row.contaminated
    } == {(0, None, 0)}
    assert_columns_preserved(result, "item_id", "coverage")

    clean_rows = drop_contaminated(docs_df, benchmark_df).collect()
    assert sort_rows_null_safe(row[:2] for row in clean_rows) == sort_rows_null_safe(
        row for row in rows if row[0] not in (1, 2, 3)
    )
    assert_columns_preserved(clean_rows)


def test_detects_repetitive_item_in_repetitive_document(spark):
    benchmark_df = spark.createDataFrame([(1, "la " * 3_000)], ITEMS_SCHEMA)
    (leak,) = find_leaks(
        documents(spark, [(1, ("la " * 10 + "di ") * 20_000)]), benchmark_df
    ).collect()
    assert (leak.coverage, leak.longest_tile, len(leak.tiles)) == (1, 10, 300)


def test_empty_tables(spark):
    docs_df = documents(spark, [(1, "a b c d")])
    benchmark_df = spark.createDataFrame([(1, "a b c d")], ITEMS_SCHEMA)
    assert flag_contaminated(documents(spark, []), benchmark_df).collect() == []
    assert (
        not flag_contaminated(docs_df, spark.createDataFrame([], ITEMS_SCHEMA))
        .first()
        .contaminated
    )
