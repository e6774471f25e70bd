"""Test line deduplication against a brute-force reference, using both broadcast and sharded index lookups."""

import random
import string
from collections import defaultdict

import numpy as np
import pytest

from platewise.llm import line_dedup
from platewise.llm.line_dedup import (
    build_line_index,
    drop_repeated_lines,
    probe_line_index,
    strip_repeated_lines,
)
from platewise.llm.perfect_hash import PerfectHash
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    assert_columns_preserved,
    documents,
    sort_rows_null_safe,
    with_colliding_columns,
    words,
)

FOOTER = "Subscribe to our newsletter for weekly offers"
RESULT_COLUMNS = "doc_id", "kept_text", "n_lines", "n_dropped"


@pytest.fixture(params=["index to documents", "hashes to shards"])
def either_way(request, configure):
    if request.param == "hashes to shards":
        configure(line_dedup.LINE_INDEX_BYTES.key, -1)
        configure(line_dedup.LINE_SHARD_KEYS.key, 10)


def brute_force_line_dedup(rows, min_documents=5):
    def normalize(line):
        return line.strip(" \t\n\x0b\x0c\r").translate(
            str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
        )

    doc_ids_by_line = defaultdict(list)
    for doc_id, text in rows:
        for normalized_line in {normalize(line) for line in (text or "").split("\n")}:
            doc_ids_by_line[normalized_line] += [doc_id] * (
                doc_id is not None and len(normalized_line) >= 40
            )
    for doc_id, text in rows:
        lines = [
            (line, doc_ids_by_line[normalize(line)])
            for line in (text or "").split("\n")
        ]
        kept_lines = [
            line
            for line, doc_ids in lines
            if doc_id is None or len(doc_ids) < min_documents or max(doc_ids) == doc_id
        ]
        yield doc_id, "\n".join(kept_lines), len(lines), len(lines) - len(kept_lines)


@pytest.mark.parametrize("count", [0, 1, 2, 63, 20_000])
def test_perfect_hash_is_minimal_and_compact(count):
    keys = np.random.default_rng(count).integers(-(2**63), 2**63, (count, 2))
    keys[: count // 2, 0] = 7
    perfect_hash = PerfectHash.build(keys)
    assert sorted(perfect_hash.slots(keys)) == list(range(count))
    assert perfect_hash.bits.nbytes * 8 <= 4 * count + 256
    assert (perfect_hash.slots(keys + 1) < count).all()


def test_perfect_hash_rejects_duplicate_keys():
    with pytest.raises(ValueError, match="differ"):
        PerfectHash.build(np.array([[1, 2], [3, 4], [1, 2]]))


def test_keeps_repeated_line_only_in_document_with_highest_id(spark, either_way):
    rows = [
        (1, f"hello\n  {FOOTER.upper()}\r\nbye\n{FOOTER}"),
        *((doc_id, FOOTER) for doc_id in (2, 3, 4)),
    ]
    rows.append((5, f"{FOOTER}\n{FOOTER}\n"))
    assert sorted(
        drop_repeated_lines(documents(spark, rows)).select(*RESULT_COLUMNS).collect()
    ) == [
        (1, "hello\nbye", 4, 2),
        (2, "", 1, 1),
        (3, "", 1, 1),
        (4, "", 1, 1),
        (5, f"{FOOTER}\n{FOOTER}\n", 3, 0),
    ]


def test_matches_brute_force_on_edge_cases(spark, either_way):
    rng = random.Random(1)
    line_pool = [" ".join(words(rng, rng.randint(5, 10))) for _ in range(60)] + [
        "é" * 39,
        "é" * 40,
        "É" * 40,
        "",
    ]
    formatters = [str, str.upper, " {}\t".format, "\u00a0{}".format]
    texts = [
        "\n".join(rng.choice(formatters)(line) for line in rng.choices(line_pool, k=5))
        for _ in range(90)
    ]
    texts += [
        *EDGE_CASE_TEXTS,
        *["é" * 39 + "\n" + "é" * 40] * 5,
        "\n".join(line_pool * 2_000),
        *[FOOTER] * 50,
    ]
    rows = [
        *enumerate(texts, -20),
        (None, FOOTER),
        (3, texts[0]),
        *[(2**62, line_pool[0])] * 2,
    ]
    result = drop_repeated_lines(
        with_colliding_columns(documents(spark, rows))
    ).collect()
    assert sort_rows_null_safe(
        [row[name] for name in RESULT_COLUMNS] for row in result
    ) == sort_rows_null_safe(brute_force_line_dedup(rows))
    assert_columns_preserved(result, *RESULT_COLUMNS)


def test_index_is_reusable_across_thresholds(spark):
    rows = [
        (doc_id, "\n".join(f"{FOOTER} {number}" for number in range(doc_id)))
        for doc_id in range(9)
    ]
    docs_df = documents(spark, rows)
    index = build_line_index(docs_df)
    assert index.n_keys == 7
    for min_documents in (2, 7):
        assert sorted(
            probe_line_index(docs_df, index, min_documents)
            .select(*RESULT_COLUMNS)
            .collect()
        ) == list(brute_force_line_dedup(rows, min_documents))


def test_strip_repeated_lines_changes_only_text_column(spark):
    docs_df = with_colliding_columns(
        documents(spark, [(1, f"a\n{FOOTER}"), (2, FOOTER), (3, None)])
    )
    stripped_rows = strip_repeated_lines(docs_df, min_documents=2).collect()
    assert [row.text for row in sorted(stripped_rows)] == ["a", FOOTER, None]
    assert_columns_preserved(stripped_rows)


def test_empty_table(spark, either_way):
    assert drop_repeated_lines(documents(spark, [])).collect() == []
