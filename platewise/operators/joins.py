"""Null-safe, salted, as-of and range joins."""

from collections.abc import Callable, Sequence
from functools import partial, reduce
from operator import and_
from typing import Literal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, date_sub

from platewise.functions.clock import date_spine
from platewise.operators.sizes import fits_broadcast
from platewise.operators.skew import (
    HotKeys,
    explode_salts,
    hot_keys,
    assign_salt,
    get_salt_count,
)

LookupJoinType = Literal["inner", "left", "left_semi", "left_anti"]


def join_null_safe(
    left: DataFrame, right: DataFrame, on: Sequence[str], how: LookupJoinType = "inner"
) -> DataFrame:
    """Join on shared column names using null-safe equality, so null keys match as they do in ``groupBy``."""
    right_aliases = {name: f"_right_{name}" for name in on}
    condition = reduce(
        and_,
        (col(name).eqNullSafe(col(alias)) for name, alias in right_aliases.items()),
    )
    return left.join(right.withColumnsRenamed(right_aliases), condition, how).drop(
        *right_aliases.values()
    )


def salted_join(
    df: DataFrame,
    lookup_df: DataFrame,
    on: Sequence[str],
    how: LookupJoinType = "inner",
    find_hot: Callable[[], HotKeys] | None = None,
) -> DataFrame:
    """Join a skewed table to a lookup table that has few rows per key but may be too large to broadcast.

    Only hot keys in the first join column are salted, and only their lookup rows are replicated for each salt.
    If ``df`` is streaming or expensive to compute, pass ``find_hot`` to detect hot keys from a cheaper source.
    """
    find_hot = find_hot or partial(hot_keys, df, on[0])
    salt_counts = (
        {}
        if fits_broadcast(lookup_df) or (not df.isStreaming and fits_broadcast(df))
        else find_hot()
    )
    if not salt_counts:
        return df.join(lookup_df, list(on), how)
    num_salts = get_salt_count(on[0], salt_counts)
    salted_df = df.withColumn("_salt", assign_salt(num_salts))
    replicated_df = lookup_df.withColumn("_salt", explode_salts(num_salts))
    return salted_df.join(replicated_df, [*on, "_salt"], how).drop("_salt")


def two_way_salted_join(
    left: DataFrame,
    right: DataFrame,
    key: str,
    left_hot_keys: HotKeys,
    right_hot_keys: HotKeys,
) -> DataFrame:
    """Perform a many-to-many inner join, salting each side's hot keys and replicating their rows on the other side."""
    salt_cols = []
    if left_hot_keys:
        num_salts = get_salt_count(key, left_hot_keys)
        left = left.withColumn("_left", assign_salt(num_salts))
        right = right.withColumn("_left", explode_salts(num_salts))
        salt_cols.append("_left")
    if right_hot_keys:
        num_salts = get_salt_count(key, right_hot_keys)
        left = left.withColumn("_right", explode_salts(num_salts))
        right = right.withColumn("_right", assign_salt(num_salts))
        salt_cols.append("_right")
    return left.join(right, [key, *salt_cols]).drop(*salt_cols)


def asof_join(
    df: DataFrame,
    anchors_df: DataFrame,
    key: str,
    date_col: str,
    anchor_col: str,
    direction: Literal["forward", "backward"],
    inclusive: bool,
) -> DataFrame:
    """Return all rows on the nearest date after (forward) or before (backward) their key's anchor date.

    ``anchors_df`` has one row per key, and ``inclusive`` controls whether the anchor date itself matches. The search
    runs over each key's distinct dates, so its size is bounded by the date range even for hot keys.
    """
    if direction == "forward":
        agg_fn = F.min
        strict_condition = col(date_col) > col(anchor_col)
    elif direction == "backward":
        agg_fn = F.max
        strict_condition = col(date_col) < col(anchor_col)
    else:
        raise ValueError(
            f"direction must be 'forward' or 'backward', not {direction!r}"
        )
    condition = (
        strict_condition | (col(date_col) == col(anchor_col))
        if inclusive
        else strict_condition
    )
    dates_df = (
        df.select(key, date_col).distinct().join(anchors_df, key).filter(condition)
    )
    return salted_join(
        df,
        dates_df.groupBy(key).agg(agg_fn(date_col).alias(date_col)),
        [key, date_col],
        "left_semi",
    )


def range_join(
    df: DataFrame, ranges_df: DataFrame, date_col: str, start_col: str, end_col: str
) -> DataFrame:
    """Join each row to every date range where ``start_col <= date_col < end_col``.

    Spark would plan the inequalities as a nested loop join. Exploding each range into dates allows an equi-join.
    """
    dates_df = ranges_df.withColumn(
        date_col, date_spine(col(start_col), date_sub(end_col, 1))
    )
    return salted_join(df, dates_df, [date_col])
