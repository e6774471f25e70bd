"""Synthetic texts and document DataFrames for the corpus tests."""

import random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

# Names that the operators use for their output and intermediate columns.
COLLIDING_COLUMN_NAMES = (
    "hash",
    "fingerprint",
    "shard",
    "start",
    "stretches",
    "cell",
    "bucket",
    "document",
    "kind",
    "label",
    "part",
    "kept_text",
    "n_lines",
    "n_words",
    "score",
    "token_ids",
    "item_id",
    "coverage",
    "secrets",
    "lang_pred",
    "a.b",
    "key",
    "variant",
)

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\n\n",
    "\t\x0b\x0c\r \n",
    "one",
    "\x00",
    "Straße İstanbul ΟΔΟΣ e\u0301 \u0301x",
    "日本語のテキスト\u3000\u00a0  and \u2003\u2003wide spaces\x85",
    "🍕🍕 👩\u200d👩\u200d👧 \U0010ffff",
    "it's  they'll\n\n  x\r\n1234, 5.6!! ,.",
]


def words(rng: random.Random, count: int, vocabulary: int = 5_000) -> list[str]:
    """Sample ``count`` words uniformly from a vocabulary of the given size."""
    return [f"w{rng.randrange(vocabulary)}" for _ in range(count)]


def documents(spark: SparkSession, rows: list[tuple], partitions: int = 3) -> DataFrame:
    """Build a DataFrame from ``(doc_id, text)`` rows."""
    return spark.createDataFrame(
        spark.sparkContext.parallelize(rows, partitions), "doc_id long, text string"
    )


def with_colliding_columns(docs_df: DataFrame) -> DataFrame:
    """Add a column for each name in ``COLLIDING_COLUMN_NAMES``, set to the sentinel value "mine"."""
    return docs_df.withColumns(dict.fromkeys(COLLIDING_COLUMN_NAMES, lit("mine")))


def assert_columns_preserved(rows: list, *replaced_columns: str) -> None:
    """Assert that column names are unique and that colliding columns not in ``replaced_columns`` are unchanged."""
    assert rows and len(set(rows[0].__fields__)) == len(rows[0])
    assert all(
        row[name] == "mine"
        for row in rows
        for name in COLLIDING_COLUMN_NAMES
        if name not in replaced_columns
    )


def sort_rows_null_safe(rows) -> list[tuple]:
    """Return the rows as tuples in a deterministic, null-safe order."""
    return sorted(map(tuple, rows), key=repr)
