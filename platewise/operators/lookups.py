"""Row-level lookups that avoid a shuffle when the lookup data is small enough."""

from collections.abc import Callable, Mapping
from functools import partial

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    collect_list,
    create_map,
    desc,
    isnull,
    lit,
    posexplode,
    sort_array,
    struct,
    transform,
    when,
)

from platewise.functions.id_lists import parse_ids
from platewise.operators.joins import join_null_safe, salted_join
from platewise.operators.sizes import broadcast_if_small
from platewise.operators.skew import hot_keys
from platewise.settings import CATALOGUE_BYTES, INLINE_LOOKUP_ROWS

_TOPPINGS_TYPE = "array<struct<name:string,id:bigint>>"


def with_precomputed_results(
    df: DataFrame,
    keys_df: DataFrame,
    compute_fn: Callable[[DataFrame], DataFrame],
    max_keys: int = 4_000,
) -> DataFrame:
    """Precompute the expensive ``compute_fn`` for the most frequent keys and join the added columns onto ``df``.

    ``keys_df`` is a projection of ``df``. Up to ``max_keys`` repeated keys are computed once each, and the results
    are truncated to fit ``CATALOGUE_BYTES`` and broadcast. Other rows get nulls for the caller to fill in the same scan.
    """
    spark, key_cols = df.sparkSession, keys_df.columns
    repeated_keys_df = keys_df.groupBy(*key_cols).count().filter(col("count") > 1)
    results_df = compute_fn(
        repeated_keys_df.orderBy(desc("count"), *key_cols).limit(max_keys).drop("count")
    )
    arrow_table = results_df.toArrow()
    while len(arrow_table) and arrow_table.nbytes > CATALOGUE_BYTES.value(spark):
        arrow_table = arrow_table.slice(0, len(arrow_table) // 2)
    lookup_df = (
        broadcast(spark.createDataFrame(arrow_table, results_df.schema))
        if len(arrow_table)
        else results_df.limit(0)
    )
    return join_null_safe(df, lookup_df, key_cols, "left")


def with_toppings(
    df: DataFrame, toppings_df: DataFrame, column_mapping: Mapping[str, str]
) -> DataFrame:
    """Decode topping ID lists. ``column_mapping`` maps each output column name to its source ID-list column.

    Each output column is a non-null array of ``(name, id)`` structs that preserves order and duplicates and omits
    unknown IDs. A small toppings table is inlined in the plan to avoid a shuffle. A larger one is joined to the
    distinct lists, and the decoded lists are joined back.
    """
    max_inline_rows = INLINE_LOOKUP_ROWS.value(df.sparkSession)
    topping_rows = toppings_df.select("topping_id", "topping_name").take(
        max_inline_rows + 1
    )
    if len(topping_rows) <= max_inline_rows:
        name_map = _build_name_map(topping_rows)
        return df.withColumns(
            {
                output_col: _decode_inline(ids_col, name_map)
                for output_col, ids_col in column_mapping.items()
            }
        )
    result_df = df
    for output_col, ids_col in column_mapping.items():
        decoded_df = _decode_toppings_with_join(
            df.select(ids_col).distinct(), toppings_df, ids_col, output_col
        )
        result_df = salted_join(
            result_df, decoded_df, [ids_col], "left", partial(hot_keys, df, ids_col)
        )
        result_df = result_df.withColumn(
            output_col, coalesce(output_col, array().cast(_TOPPINGS_TYPE))
        )
    return result_df


def _build_name_map(topping_rows: list[Row]) -> Column:
    return create_map(
        *(lit(value) for topping in topping_rows for value in topping)
    ).cast("map<bigint,string>")


def _decode_inline(ids_col: str, name_map: Column) -> Column:
    toppings = transform(
        parse_ids(ids_col),
        lambda id_: struct(name_map[id_].alias("name"), id_.alias("id")),
    )
    known_toppings = F.filter(toppings, lambda topping: topping["name"].isNotNull())
    return when(isnull(ids_col), array().cast(_TOPPINGS_TYPE)).otherwise(known_toppings)


def _decode_toppings_with_join(
    id_lists_df: DataFrame, toppings_df: DataFrame, ids_col: str, output_col: str
) -> DataFrame:
    exploded_df = id_lists_df.select(
        ids_col, posexplode(parse_ids(ids_col)).alias("place", "topping_id")
    )
    topping = struct(
        col("topping_name").alias("name"), col("topping_id").alias("id")
    ).alias("topping")
    ordered = sort_array(collect_list(struct("place", topping)))
    return (
        exploded_df.join(broadcast_if_small(toppings_df), "topping_id")
        .groupBy(ids_col)
        .agg(ordered["topping"].alias(output_col))
    )
