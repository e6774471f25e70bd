"""Helpers for running the independent steps of a job concurrently."""

from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor
from functools import partial, reduce
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, lit

from platewise.sources.stored import store

Result = TypeVar("Result")

# High enough to keep executors busy during a step's straggler tasks, and low enough to limit live shuffle files.
MAX_CONCURRENT_STEPS = 6


def run_concurrently(
    spark: SparkSession, steps: Mapping[str, Callable[[], Result]]
) -> dict[str, Result]:
    """Run the steps concurrently and return their results by name. Errors are raised only after all steps finish."""
    with ThreadPoolExecutor(MAX_CONCURRENT_STEPS) as pool:
        futures = {
            name: pool.submit(inheritable_thread_target(spark)(step))
            for name, step in steps.items()
        }
    return {name: future.result() for name, future in futures.items()}


def write_tables_concurrently(
    spark: SparkSession, output_dir: str, tables: Mapping[str, DataFrame]
) -> dict[str, DataFrame]:
    """Overwrite several tables concurrently and return DataFrames that read the written data."""
    return run_concurrently(
        spark,
        {name: partial(store, df, output_dir, name) for name, df in tables.items()},
    )


def count_rows_by_table(tables: Mapping[str, DataFrame], name_col: str) -> DataFrame:
    """Return one row per table, including empty tables, with its name in ``name_col`` and its ``row_count``."""
    counts = (
        df.agg(lit(name).alias(name_col), count("*").alias("row_count"))
        for name, df in tables.items()
    )
    return reduce(DataFrame.union, counts)
