"""Test detected credential spans against Python's regular expressions. All credentials here are fake."""

import hashlib
import random
import re

from pyspark.sql import functions as F

from platewise.llm import queries
from platewise.llm.secret_scan import (
    KIND_NAMES,
    STRONG_KIND_NAMES,
    credential_parts,
    find_secrets,
    link_credential_parts,
)
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    assert_columns_preserved,
    documents,
    sort_rows_null_safe,
    with_colliding_columns,
)

FAKE_ACCESS_KEY = "AKIA" + "MADEUP0123456789"
FAKE_BASE64_SECRET = "MadeUp/" * 5 + "00000"
FAKE_HEX_SECRET = "0123456789abcdef" * 2
ASSIGNMENT_PATTERN = r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""


def find_strong_match_spans(text):
    matches_by_kind = [
        [
            match
            for match in re.finditer(ASSIGNMENT_PATTERN, text or "", re.I | re.A)
            if len(match[2]) >= 6
        ],
        [
            match
            for match in re.finditer("AKIA[A-Z0-9]+", text or "")
            if len(match[0]) >= 20
        ],
        [
            match
            for match in re.finditer("[0-9a-f]+", text or "")
            if len(match[0]) >= 24
        ],
    ]
    sorted_spans = sorted(
        (match.start(), kind, match.end())
        for kind, matches in enumerate(matches_by_kind)
        for match in matches
    )
    return [(STRONG_KIND_NAMES[kind], start, end) for start, kind, end in sorted_spans]


def generate_random_text(rng, n_fragments):
    fragments = [
        "token",
        "API_KEY",
        "paſſword",
        "=",
        ": ",
        '"',
        " ",
        "\n",
        "\n\n",
        "🍕",
        "abc",
        "abcdefg",
        "AKIA",
    ]
    fragments.append("z" * 70)
    return "".join(
        rng.choices(
            [
                *fragments,
                FAKE_ACCESS_KEY,
                FAKE_HEX_SECRET,
                FAKE_HEX_SECRET[:12],
                " user=bob ",
                " pin=12 ",
                " ftp://a.test ",
            ],
            k=n_fragments,
        )
    )


def test_strong_spans_match_brute_force_on_edge_cases(spark):
    rng = random.Random(2)
    texts = [generate_random_text(rng, 40) for _ in range(200)]
    texts += ["token=token: abcdefgh", "a" * 300_000, generate_random_text(rng, 60_000)]
    rows = [
        *enumerate(texts + EDGE_CASE_TEXTS),
        (0, texts[0]),
        (0, texts[1]),
        (None, texts[2]),
        (None, texts[3]),
    ]
    result = find_secrets(with_colliding_columns(documents(spark, rows))).collect()
    actual = [
        (
            row.doc_id,
            [span[:3] for span in row.secrets if span.kind in STRONG_KIND_NAMES],
        )
        for row in result
    ]
    assert sort_rows_null_safe(actual) == sort_rows_null_safe(
        (doc_id, find_strong_match_spans(text)) for doc_id, text in rows
    )
    for row in result:
        assert row.secrets == sorted(
            row.secrets, key=lambda span: (span.start, KIND_NAMES.index(span.kind))
        )
    assert_columns_preserved(result, "secrets")


def test_weak_matches_require_nearby_complementary_match(spark):
    cases = {
        f"see {FAKE_BASE64_SECRET} here": [],
        "user=bob at https://example.test": [],
        "pin=12 and password=abc": [],
        f"{FAKE_ACCESS_KEY} {FAKE_BASE64_SECRET}": [
            ("access", FAKE_ACCESS_KEY),
            ("key_blob", FAKE_BASE64_SECRET),
        ],
        "🍕 user=bob\npassword=abc": [
            ("user", "user=bob"),
            ("short_assign", "password=abc"),
        ],
        "pwd=x1; host=db.test:5432": [
            ("passphrase", "pwd=x1"),
            ("host", "host=db.test:5432"),
        ],
        f"server: https://a.test/x {FAKE_HEX_SECRET}": [
            ("url", "https://a.test"),
            ("hex", FAKE_HEX_SECRET),
        ],
        "user=bob\n \npassword=abc": [],
        "user=bob\n[staging]\npassword=abcdef": [("assign", "password=abcdef")],
        f"user=bob{'!' * 200}pin=12": [("user", "user=bob"), ("passphrase", "pin=12")],
        f"user=bob{'!' * 201}pin=12": [],
        f"user={FAKE_HEX_SECRET}": [("hex", FAKE_HEX_SECRET)],
    }
    result = find_secrets(documents(spark, list(enumerate(cases)))).collect()
    assert {
        row.text: [(kind, row.text[start:end]) for kind, start, end, _ in row.secrets]
        for row in result
    } == cases


def test_interval_join_returns_exactly_the_pairs_within_max_distance(spark):
    rng = random.Random(3)
    parts = credential_parts(
        documents(
            spark, [(doc_id, generate_random_text(rng, 150)) for doc_id in range(12)]
        )
    )
    rows = parts.collect()
    expected = [
        (secret.document, secret[3:], partner[3:])
        for secret in rows
        for partner in rows
        if secret[:2] == partner[:2] and secret.role == "secret" != partner.role
        if 0 <= max(partner.start - secret.end, secret.start - partner.end) <= 50
    ]
    assert len(expected) > 100
    assert sorted(link_credential_parts(parts, reach=50).collect()) == sorted(expected)


def test_query_matches_reference_without_python_udfs_or_nested_loop_joins(
    spark, small_dir
):
    docs = spark.read.parquet(f"{small_dir}/documents.parquet")
    texts = dict(docs.select("doc_id", "text").collect())
    result = queries.secret_scan(spark, small_dir)
    for row in result.collect():
        spans = find_strong_match_spans(texts.pop(row.doc_id))
        assert row[1:4] == tuple(
            sum(span[0] == name for span in spans) for name in STRONG_KIND_NAMES
        )
        assert (
            row.base_sha256
            == hashlib.sha256(
                ",".join("%s:%d:%d" % span for span in spans).encode()
            ).hexdigest()
        )
    assert not texts and result.agg(F.sum("n_assign")).first()[0] > 0
    for df in (result, link_credential_parts(credential_parts(docs))):
        assert not re.search(
            "Python|Arrow|Pandas|NestedLoop",
            df._jdf.queryExecution().executedPlan().toString(),
        )


def test_empty_table(spark):
    assert find_secrets(documents(spark, [])).collect() == []
