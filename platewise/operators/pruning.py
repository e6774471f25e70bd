"""Key lookups on large tables that use predicate pushdown to avoid a full scan."""

from functools import reduce
from itertools import pairwise
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, isnull, lit, shiftright

from platewise.operators.joins import join_null_safe

_NUM_KEY_BUCKETS = 4_096
_MAX_RANGES = 32


def filter_by_keys(df: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Return the rows that match the single integer column of ``keys_df``, using null-safe equality.

    A few range predicates covering all the keys are pushed down to the scan. If the table is sorted by key, Parquet
    skips pages outside those ranges, so an old key among recent ones reads one extra page, not every page in between.
    """
    return join_null_safe(
        df.filter(_build_range_predicate(keys_df)),
        keys_df.distinct(),
        keys_df.columns,
        "left_semi",
    )


def _build_range_predicate(keys_df: DataFrame) -> Column:
    (key,) = keys_df.columns
    min_key, max_key, has_null = keys_df.agg(
        F.min(key), F.max(key), bool_or(isnull(key))
    ).first()
    ranges = [] if min_key is None else [(min_key, max_key)]
    if ranges and (shift := ((max_key - min_key) // _NUM_KEY_BUCKETS).bit_length()):
        buckets_df = (
            keys_df.dropna()
            .groupBy(shiftright(key, shift).alias("block"))
            .agg(F.min(key), F.max(key))
        )
        ranges = _merge_ranges(sorted(buckets_df.drop("block").collect()))
    return reduce(
        or_,
        (col(key).between(*bounds) for bounds in ranges),
        isnull(key) if has_null else lit(False),
    )


def _merge_ranges(ranges: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Merge sorted ranges into at most ``_MAX_RANGES`` ranges, keeping only the widest gaps."""
    indices_by_gap = sorted(
        range(1, len(ranges)), key=lambda i: ranges[i - 1][1] - ranges[i][0]
    )
    split_points = [0, *sorted(indices_by_gap[: _MAX_RANGES - 1]), len(ranges)]
    return [
        (ranges[start][0], ranges[stop - 1][1])
        for start, stop in pairwise(split_points)
    ]
