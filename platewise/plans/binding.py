"""Helper for running a report on the tables in an input directory."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from platewise.operators.columns import cast_output_types
from platewise.sources.inputs import read_tables


def run_report(
    report: Callable[..., DataFrame],
    spark: SparkSession,
    input_dir: str,
    *tables: str,
    **options
) -> DataFrame:
    """Apply a report to the named tables and cast its numeric columns to the published output types."""
    return cast_output_types(report(*read_tables(spark, input_dir, *tables), **options))
