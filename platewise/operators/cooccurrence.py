"""Co-occurrence counts for items in the same set."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, posexplode, size, sort_array


def cooccurrence_counts(sets_df: DataFrame, items_col: str) -> DataFrame:
    """Count the sets that contain each co-occurring pair of items, with ``item_a < item_b``.

    ``items_col`` must be an array of distinct integers. Pairs are aggregated map-side, so the shuffle size is
    bounded by item cardinality rather than by the number of sets.
    """
    sorted_sets_df = sets_df.filter(size(items_col) >= 2).select(
        sort_array(items_col).cast("array<bigint>").alias("items")
    )
    subsequent_items = F.slice(
        "items", col("place") + 2, size("items") - col("place") - 1
    )
    return (
        sorted_sets_df.select("items", posexplode("items").alias("place", "item_a"))
        .select("item_a", explode(subsequent_items).alias("item_b"))
        .groupBy("item_a", "item_b")
        .agg(count("*").alias("sets"))
    )
