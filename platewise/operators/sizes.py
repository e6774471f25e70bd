"""Size estimates for deciding when to broadcast and how many shuffle partitions to use."""

import math

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from platewise.settings import (
    CATALOGUE_BYTES,
    INLINE_LOOKUP_ROWS,
    SHUFFLE_PARTITIONS,
    TASK_BYTES,
)


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether the estimated size of ``df`` is within Spark's auto-broadcast join threshold."""
    return (
        estimate_size_bytes(df) <= df.sparkSession._jconf.autoBroadcastJoinThreshold()
    )


def is_small_dimension(dimension_df: DataFrame) -> bool:
    """Return whether a dimension table, which is expected to stay small, fits within ``CATALOGUE_BYTES``."""
    return estimate_size_bytes(dimension_df) <= CATALOGUE_BYTES.value(
        dimension_df.sparkSession
    )


def broadcast_if_small(dimension_df: DataFrame) -> DataFrame:
    """Add a broadcast hint to a dimension table if it is small enough, since sales are skewed towards a few products.

    Larger tables fall back to a shuffle join, where adaptive query execution splits skewed partitions.
    """
    return broadcast(dimension_df) if is_small_dimension(dimension_df) else dimension_df


def inline_if_small(lookup_df: DataFrame) -> DataFrame:
    """Collect and broadcast a derived lookup table if it is within the row and byte limits; otherwise return it as is.

    Spark estimates the size of a join as the product of its inputs, so it would shuffle a large, skewed table
    rather than broadcast a lookup table derived from a join.
    """
    spark = lookup_df.sparkSession
    max_inline_rows = INLINE_LOOKUP_ROWS.value(spark)
    arrow_table = lookup_df.limit(max_inline_rows + 1).toArrow()
    is_small = (
        arrow_table.num_rows <= max_inline_rows
        and arrow_table.nbytes <= CATALOGUE_BYTES.value(spark)
    )
    return (
        broadcast(spark.createDataFrame(arrow_table, lookup_df.schema))
        if is_small
        else lookup_df
    )


def estimate_task_count(*dfs: DataFrame) -> int:
    """Estimate a task count that keeps the cores busy and bounds the input size per task.

    The estimate uses the sizes of the underlying sources, since Spark greatly overestimates join output sizes.
    If any source size is unknown, the result is at least the session's number of shuffle partitions.
    """
    spark = dfs[0].sparkSession
    sizes = [size for df in dfs for size in _get_source_sizes(df)]
    known_sizes = [size for size in sizes if size < spark._jconf.defaultSizeInBytes()]
    min_tasks = SHUFFLE_PARTITIONS.value(spark)
    if known_sizes == sizes:
        min_tasks = min(min_tasks, spark.sparkContext.defaultParallelism)
    return max(min_tasks, math.ceil(sum(known_sizes) / TASK_BYTES.value(spark)))


def estimate_size_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate, which is based on file sizes and does not trigger a job."""
    return df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()


def _get_source_sizes(df: DataFrame) -> list[int]:
    sources = df._jdf.queryExecution().optimizedPlan().collectLeaves()
    return [sources.apply(i).stats().sizeInBytes() for i in range(sources.size())]
