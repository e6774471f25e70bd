"""Test the corpus queries on the sample tables against their SQL definitions or the tokenizers package."""

import hashlib
import zlib
from itertools import accumulate

import duckdb
import numpy as np
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from platewise.llm import queries
from platewise.llm.definitions import load_sql_definition
from platewise.llm.pieces import get_tokenizer_path


def read_texts_by_id(folder: str, table: str = "documents") -> dict[int, str]:
    ids, texts, *_ = pq.read_table(f"{folder}/{table}.parquet").to_pydict().values()
    return dict(sorted(zip(ids, texts)))


@pytest.mark.parametrize(
    "name", ["line_dedup", "nearest_vectors", "near_dedup", "substring_dedup"]
)
def test_query_matches_sql_definition(spark, small_dir, name):
    with duckdb.connect() as connection:
        for table in ("documents", "embeddings"):
            connection.execute(
                f"CREATE VIEW {table} AS FROM '{small_dir}/{table}.parquet'"
            )
        expected = connection.sql(load_sql_definition(name))
        result = getattr(queries, name)(spark, small_dir)
        assert result.columns == expected.columns
        assert sorted(result.collect()) == sorted(expected.fetchall())


def test_round_trip_digests(spark, tiny_dir):
    tokenizer = Tokenizer.from_file(get_tokenizer_path(queries.WORD_TOKENIZER_FILE))
    expected = []
    for doc_id, text in read_texts_by_id(tiny_dir).items():
        ids = tokenizer.encode(text, add_special_tokens=False).ids
        contents = (
            np.array(ids, "<u4").tobytes(),
            tokenizer.decode(ids, skip_special_tokens=False).encode(),
        )
        expected.append(
            (
                doc_id,
                len(ids),
                *(hashlib.sha256(content).hexdigest() for content in contents),
            )
        )
    assert sorted(queries.bpe_round_trip(spark, tiny_dir).collect()) == expected


def test_token_shard_checksums(spark, tiny_dir):
    tokenizer = Tokenizer.from_file(get_tokenizer_path(queries.BYTE_TOKENIZER_FILE))
    texts = read_texts_by_id(tiny_dir)
    encoded = [
        np.array([*tokenizer.encode(text, add_special_tokens=False).ids, 0], "<u4")
        for text in texts.values()
    ]
    expected = zip(
        texts,
        accumulate(map(len, encoded), initial=0),
        map(len, encoded),
        map(zlib.crc32, encoded),
    )
    assert sorted(queries.token_shards(spark, tiny_dir).collect()) == list(expected)


def test_flags_documents_containing_benchmark_text(spark, small_dir):
    benchmark_texts = read_texts_by_id(small_dir, "benchmark").values()
    contaminated_ids = {
        doc_id
        for doc_id, text in read_texts_by_id(small_dir).items()
        if any(item in text for item in benchmark_texts)
    }
    flagged_ids = {
        row.doc_id
        for row in queries.decontamination(spark, small_dir)
        .filter("contaminated")
        .collect()
    }
    assert (
        contaminated_ids
        and contaminated_ids <= flagged_ids
        and len(flagged_ids) <= 1.5 * len(contaminated_ids)
    )
