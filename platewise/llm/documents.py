"""Helpers for selecting the id and text columns of a document table and joining operator results back to it."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, isnotnull, lit

from platewise.llm.tasks import temp_column_name
from platewise.operators.sizes import broadcast_if_small


def id_and_text_columns() -> list[Column]:
    """Return ``doc_id`` cast to long and ``text`` with nulls replaced by empty strings."""
    return [
        col("doc_id").cast("long").alias("doc_id"),
        coalesce("text", lit("")).alias("text"),
    ]


def select_docs_with_id(docs: DataFrame) -> DataFrame:
    """Select the id and text of rows with a non-null id. Only these rows can be compared with other documents."""
    return docs.select(*id_and_text_columns()).filter(isnotnull("doc_id"))


def has_duplicates(df: DataFrame, column: str) -> bool:
    """Return whether a column contains duplicate values. Triggers one job, which scans only that column."""
    return df.groupBy(column).count().filter(col("count") > 1).count() > 0


def join_results(
    docs: DataFrame, results: DataFrame, key: Column | None = None
) -> DataFrame:
    """Left-join ``results`` to ``docs``, adding its non-key columns and replacing any with the same name.

    ``results`` must be materialized, and its first column must be a unique join key. That column is matched against
    ``key``, which defaults to ``doc_id``. Unmatched documents get nulls. No text is shuffled as long as ``results``
    is small enough to broadcast.
    """
    key = col("doc_id") if key is None else key
    right_key = temp_column_name()
    right_df = broadcast_if_small(results).withColumnRenamed(
        results.columns[0], right_key
    )
    return (
        docs.drop(*right_df.columns)
        .join(right_df, key == col(right_key), "left")
        .drop(right_key)
    )
