"""Helpers for building input tables from tuples and collecting results."""

import uuid
from collections import Counter
from collections.abc import Sequence
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from platewise.sources.schemas import SCHEMAS


def build_arrow_table(table: str, rows: Sequence[tuple]) -> pa.Table:
    """Build an Arrow table with an input table's schema.

    Dates and decimals may be given as strings, and short rows are padded with nulls.
    """
    schema = to_arrow_schema(SCHEMAS[table])
    columns = []
    for index, field in enumerate(schema):
        values = [row[index] if index < len(row) else None for row in rows]
        string_array = pa.array(
            [None if value is None else str(value) for value in values], pa.string()
        )
        columns.append(string_array.cast(field.type))
    return pa.table(columns, schema=schema)


def frame(spark: SparkSession, table: str, *rows: tuple) -> DataFrame:
    """Build a DataFrame with an input table's schema."""
    return spark.createDataFrame(build_arrow_table(table, rows), SCHEMAS[table])


def write_tables(folder: Path | str, files: int = 1, **tables: Sequence[tuple]) -> str:
    """Append rows to the tables in an input directory as new Parquet files."""
    for table, rows in tables.items():
        table_dir = Path(folder, f"{table}.parquet")
        table_dir.mkdir(parents=True, exist_ok=True)
        for file_index in range(files):
            pq.write_table(
                build_arrow_table(table, rows[file_index::files]),
                table_dir / f"{uuid.uuid4().hex}.parquet",
            )
    return str(folder)


def collect_rows(df: DataFrame) -> list[tuple]:
    """Collect a DataFrame as a list of tuples, preserving row order."""
    return list(zip(*(column.to_pylist() for column in df.toArrow().columns)))


def to_multiset(rows: DataFrame | Sequence[tuple]) -> Counter:
    """Return the rows as a multiset, ignoring order but preserving duplicates."""
    return Counter(collect_rows(rows) if isinstance(rows, DataFrame) else rows)


def collect_scalar(df: DataFrame) -> object:
    """Return the value of a single-row, single-column DataFrame."""
    [(value,)] = collect_rows(df)
    return value
