"""Distributed validation of every file in a table against its declared schema.

Spark reads a column missing from a file as nulls, and a null ``cancellation`` would count as a delivery. Schema
merging detects type mismatches but hides missing columns. To find those, each column is given a sentinel default,
which Spark fills in for files that lack the column, and the table is scanned for the sentinels. Valid files are
skipped using Parquet footer statistics, except for timestamp columns, where Spark does not push down filters.
"""

from collections.abc import Sequence
from functools import reduce
from operator import or_

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit, replace, url_decode
from pyspark.sql.types import StructField, StructType, TimestampNTZType

from platewise.sources.schemas import SCHEMAS, SchemaError, validate_schema

# A sentinel value for each type, outside the range expected in real data.
_SENTINEL_DEFAULTS = {
    "long": "-9223372036854775001",
    "integer": "-2147483001",
    "decimal": "-99998.7",
    "string": "'\U0010fffd'",
    "date": "'9999-12-30'",
    "timestamp_ntz": "'9999-12-30 00:00:00'",
}


def validate_file_schemas(
    spark: SparkSession, table: str, paths: Sequence[str]
) -> None:
    """Raise ``SchemaError`` if any file under ``paths`` is missing a declared column or has a type mismatch."""
    inferred_df = spark.read.parquet(*paths)
    validate_schema(table, inferred_df.schema)
    if len(inferred_df._jdf.inputFiles()) == 1:
        return
    try:
        validate_schema(table, spark.read.parquet(*paths, mergeSchema=True).schema)
    except (Py4JJavaError, PySparkException) as error:
        if "CANNOT_MERGE" not in str(error):
            raise
        raise SchemaError(
            f"The files of table {table} hold a column with different types"
        ) from error
    candidate_files = _find_files_with_sentinels(spark, table, paths)
    # Real data could contain a sentinel value, so confirm against each file's own schema.
    for (file,) in candidate_files.toLocalIterator():
        validate_schema(table, spark.read.parquet(file).schema)


def _find_files_with_sentinels(
    spark: SparkSession, table: str, paths: Sequence[str]
) -> DataFrame:
    def sentinel_sql(field: StructField) -> str:
        return f"CAST({_SENTINEL_DEFAULTS[field.dataType.typeName()]} AS {field.dataType.simpleString()})"

    def find_files(fields: list[StructField]) -> DataFrame:
        has_sentinel = reduce(
            or_,
            (col(field.name) == expr(sentinel_sql(field)) for field in fields),
            lit(False),
        )
        return df.filter(has_sentinel).select(
            url_decode(replace("_metadata.file_path", lit("+"), lit("%2B")))
        )

    schema = SCHEMAS[table]
    sentinel_fields = [
        StructField(f.name, f.dataType, metadata={"EXISTS_DEFAULT": sentinel_sql(f)})
        for f in schema
    ]
    df = spark.read.schema(StructType(sentinel_fields)).parquet(*paths)
    ts_fields = [field for field in schema if field.dataType == TimestampNTZType()]
    return (
        find_files([field for field in schema if field not in ts_fields])
        .union(find_files(ts_fields))
        .distinct()
    )
