"""Hot key detection and salting for skewed data."""

import math
from collections.abc import Collection

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    desc,
    explode,
    isnotnull,
    isnull,
    lit,
    sequence,
    spark_partition_id,
    when,
)

from platewise.operators.sizes import estimate_size_bytes
from platewise.settings import HOT_KEY_ROWS, SHUFFLE_PARTITIONS

# Maps each hot key value, which may be null, to its number of salts.
HotKeys = dict[object, int]

# Any key outside the top 10,000 accounts for under 0.01% of the rows, which one task can handle.
MAX_HOT_KEYS = 10_000

# Expected sample size for a key right at the hot key threshold. Keeps its estimated row count within about 10%.
_SAMPLES_PER_HOT_KEY = 100

_MAX_CACHE_ENTRIES = 256
_hot_key_cache: dict[tuple, HotKeys] = {}


def hot_keys(rows: DataFrame, key: str) -> HotKeys:
    """Return the values of ``key`` that have too many rows for one task, with the number of salts for each.

    Runs one job that scans the column and counts a small sample, so very little data is shuffled. The result only
    affects the query plan, never the output, so it is cached for as long as the table's estimated size is unchanged.
    """
    threshold, num_partitions = (
        setting.value(rows.sparkSession)
        for setting in (HOT_KEY_ROWS, SHUFFLE_PARTITIONS)
    )
    keys_df = rows.select(key)
    cache_key = (
        keys_df.semanticHash(),
        *keys_df.dtypes,
        str(estimate_size_bytes(keys_df)),
        threshold,
        num_partitions,
    )
    if (salt_counts := _hot_key_cache.get(cache_key)) is None:
        if len(_hot_key_cache) >= _MAX_CACHE_ENTRIES:
            _hot_key_cache.clear()
        salt_counts = _hot_key_cache[cache_key] = _detect_hot_keys(
            keys_df, key, threshold, num_partitions
        )
    return salt_counts


def _detect_hot_keys(
    keys_df: DataFrame, key: str, threshold: int, num_partitions: int
) -> HotKeys:
    sample_threshold = min(threshold, _SAMPLES_PER_HOT_KEY)
    counts_df = (
        keys_df.sample(sample_threshold / threshold, seed=0).groupBy(key).count()
    )
    top_keys = (
        counts_df.filter(col("count") > sample_threshold)
        .orderBy(desc("count"))
        .take(MAX_HOT_KEYS)
    )
    # Rounding up to a power of four leaves few distinct salt counts, which keeps ``get_salt_count`` cheap.
    return {
        value: min(
            4 ** math.ceil(math.log(count / sample_threshold, 4)), num_partitions
        )
        for value, count in top_keys
    }


def null_safe_isin(key: str, values: Collection) -> Column:
    """Return whether ``key`` is in ``values``. Unlike ``isin``, this matches nulls and never evaluates to null."""
    in_values = col(key).isin([value for value in values if value is not None])
    return isnull(key) | in_values if None in values else isnotnull(key) & in_values


def get_salt_count(key: str, salt_counts: HotKeys) -> Column:
    """Return the number of salts for each row's key, which is 1 unless the key is hot."""
    result = lit(1)
    for num_salts in sorted(set(salt_counts.values())):
        result = when(
            null_safe_isin(
                key, [value for value in salt_counts if salt_counts[value] == num_salts]
            ),
            num_salts,
        ).otherwise(result)
    return result


def assign_salt(num_salts: Column) -> Column:
    """Return a salt in ``[0, num_salts)`` that spreads even identical rows, provided they are in different partitions.

    The salt is derived from the partition ID rather than a random number or row position, so a task retried after
    an executor failure sends every row to the same shuffle partition.
    """
    return spark_partition_id() % num_salts


def explode_salts(num_salts: Column) -> Column:
    """Replicate the row once for each salt that ``assign_salt`` can produce."""
    return explode(sequence(lit(0), num_salts - 1))
