"""Running totals and ranks over groups that are too large for one task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    lit,
    struct,
    to_date,
    when,
    xxhash64,
)

from platewise.functions.numbers import coalesce_zero
from platewise.operators.joins import join_null_safe, salted_join
from platewise.operators.skew import hot_keys, null_safe_isin


def with_exclusive_running_sum(
    df: DataFrame,
    group_cols: Sequence[str],
    order_col: str,
    bucket: Column,
    value_col: str,
    output_col: str,
) -> DataFrame:
    """Add ``output_col``: the sum of ``value_col`` over the preceding rows of the group, ordered by ``order_col``.

    ``order_col`` must be unique within a group, and nulls sort last. ``bucket`` splits it into ranges: it must be
    non-decreasing in ``order_col`` and null only where ``order_col`` is null. Each bucket is summed in its own
    window partition, so only a group's bucket totals go through a single task.
    """

    def sum_preceding(partition_cols: Sequence[str], sort_col: str) -> Column:
        window = Window.partitionBy(*partition_cols).orderBy(asc_nulls_last(sort_col))
        return coalesce_zero(
            F.sum(value_col).over(window.rowsBetween(Window.unboundedPreceding, -1))
        )

    bucket_keys = [*group_cols, "_block"]
    bucketed_df = df.withColumn("_block", bucket)
    totals_df = bucketed_df.groupBy(*bucket_keys).agg(F.sum(value_col).alias(value_col))
    offsets_df = totals_df.select(
        *bucket_keys, sum_preceding(group_cols, "_block").alias("_carried")
    )
    partial_sums_df = bucketed_df.withColumn(
        output_col, sum_preceding(bucket_keys, order_col)
    )
    joined_df = join_null_safe(partial_sums_df, offsets_df, bucket_keys)
    return joined_df.withColumn(output_col, col(output_col) + col("_carried")).drop(
        "_block", "_carried"
    )


def with_time_rank(df: DataFrame, key: str, time_col: str, rank_col: str) -> DataFrame:
    """Add ``rank_col``: each row's rank by ``time_col`` within its key. Null timestamps tie and rank last.

    Non-skewed keys use a single window. For hot keys, rows are counted per timestamp, the counts are accumulated in
    daily buckets, and the ranks are joined back, so no task has to sort all rows of a hot key.
    """
    rank = (
        F.rank()
        .over(Window.partitionBy(key).orderBy(asc_nulls_last(time_col)))
        .cast("long")
    )
    skewed_keys = hot_keys(df, key)
    if not skewed_keys:
        return df.withColumn(rank_col, rank)
    is_hot = null_safe_isin(key, skewed_keys)
    counts_df = df.filter(is_hot).groupBy(key, time_col).count()
    running_counts_df = with_exclusive_running_sum(
        counts_df, [key], time_col, to_date(time_col), "count", rank_col
    )
    # A struct key makes the join null-safe. The hash goes first so that hot (key, timestamp) pairs are salted too.
    join_keys = {"_hash": xxhash64(key, time_col), "_instant": struct(key, time_col)}
    ranks_df = running_counts_df.withColumns(join_keys).select(
        *join_keys, (col(rank_col) + 1).alias(rank_col)
    )
    ranked_hot_df = salted_join(
        df.filter(is_hot).withColumns(join_keys), ranks_df, list(join_keys)
    ).drop(*join_keys)
    return df.filter(~is_hot).withColumn(rank_col, rank).unionByName(ranked_hot_df)


def with_time_rank_for_subset(
    subset_df: DataFrame, df: DataFrame, key: str, time_col: str, rank_col: str
) -> DataFrame:
    """Add to a materialized ``subset_df`` the rank that ``with_time_rank`` would assign its rows within ``df``.

    Rows of ``df`` are only counted: per timestamp on days when their key appears in the subset, otherwise per day.
    """
    day = to_date(time_col)
    subset_days_df = subset_df.select(
        key, day.alias("_day"), lit(True).alias("_wanted")
    ).distinct()
    flagged_df = join_null_safe(
        df.select(key, time_col, day.alias("_day")),
        subset_days_df,
        [key, "_day"],
        "left",
    )
    time_bucket = when(col("_wanted"), col(time_col)).otherwise(
        day.cast(df.schema[time_col].dataType)
    )
    counts_df = join_null_safe(
        flagged_df.groupBy(key, time_bucket.alias(time_col)).count(),
        subset_df.select(key),
        [key],
        "left_semi",
    )
    ranks_df = with_exclusive_running_sum(
        counts_df, [key], time_col, day, "count", rank_col
    ).select(key, time_col, (col(rank_col) + 1).alias(rank_col))
    return join_null_safe(subset_df, ranks_df, [key, time_col])
