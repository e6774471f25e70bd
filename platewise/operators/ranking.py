"""Top-ranked row selection and deduplication by key."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc


def top_with_ties(df: DataFrame, order_col: str, per: Sequence[str] = ()) -> DataFrame:
    """Return all rows with the maximum ``order_col``, either overall or within each ``per`` group.

    Spark also applies the rank limit before the shuffle, so each task shuffles only its top rows for each group.
    """
    if not per:
        return df.filter(col(order_col) == df.agg(F.max(order_col)).scalar())
    rank = F.rank().over(Window.partitionBy(*per).orderBy(desc(order_col)))
    return df.withColumn("_place", rank).filter(col("_place") == 1).drop("_place")


def latest_per_key(
    df: DataFrame, key_cols: Sequence[str], order_cols: Sequence[str]
) -> DataFrame:
    """Deduplicate by key, keeping the latest row by ``order_cols``. Each task shuffles only one row per key."""
    row_number = F.row_number().over(
        Window.partitionBy(*key_cols).orderBy(*map(desc, order_cols))
    )
    return df.withColumn("_place", row_number).filter(col("_place") == 1).drop("_place")
