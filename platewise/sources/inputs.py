"""Batch and streaming readers for the input tables.

An ``input_dir`` is usually a single directory containing a Parquet file or directory named ``NAME.parquet`` for each
table. It can also be a comma-separated list of sources, in which case each table is read from the first source that
has it. A source can be a job's output directory or ``catalog:NAMESPACE``. For example, ``/results,/tables`` runs any
report on the orders and deliveries as updated by the feeds.
"""

from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession

from platewise.settings import STREAM_BATCH_BYTES
from platewise.sources.file_checks import validate_file_schemas
from platewise.sources.folders import get_mtime_and_size
from platewise.sources.schemas import SCHEMAS, validate_schema
from platewise.sources.stored import StoredTable

CATALOG_PREFIX = "catalog:"

# File validation triggers Spark jobs, so a table is revalidated only after it changes.
_validation_cache: dict[str, tuple[int, int]] = {}


def read_table(spark: SparkSession, input_dir: str, table: str) -> DataFrame:
    """Read all rows of a table with its declared schema. Raises ``SchemaError`` on a schema mismatch."""
    for source in str(input_dir).split(","):
        if _has_validated_files(spark, source, table):
            return spark.read.schema(SCHEMAS[table]).parquet(
                f"{source}/{table}.parquet"
            )
        managed_df = _read_managed_table(spark, source, table)
        if managed_df is not None:
            validate_schema(table, managed_df.schema)
            return managed_df.select(SCHEMAS[table].names)
    raise FileNotFoundError(f"There is no table {table} in {input_dir}")


def read_tables(spark: SparkSession, input_dir: str, *tables: str) -> list[DataFrame]:
    """Read multiple tables and return them in the order given."""
    return [read_table(spark, input_dir, table) for table in tables]


def stream_table(spark: SparkSession, input_dir: str, table: str) -> DataFrame:
    """Read a table as a stream of its Parquet files, in micro-batches of bounded size."""
    # By default, Spark ignores new files whose timestamp is more than a week older than the newest file's.
    options = {
        "maxBytesPerTrigger": STREAM_BATCH_BYTES.value(spark),
        "maxFileAge": "36500d",
    }
    # The file source accepts a directory or a glob, but not a single file. A one-name glob matches a file or directory.
    pattern = f"{_resolve_file_source(spark, input_dir, table)}/{{{table}}}.parquet"
    return spark.readStream.schema(SCHEMAS[table]).options(**options).parquet(pattern)


class NewFileValidator:
    """Validates the schemas of files added to streamed tables after the initial validation at startup."""

    def __init__(self, spark: SparkSession, input_dir: str, *tables: str):
        self._spark = spark
        self._paths = {
            table: f"{_resolve_file_source(spark, input_dir, table)}/{table}.parquet"
            for table in tables
        }
        self._known = {table: self._files(table) for table in tables}

    def check(self) -> None:
        """Raise ``SchemaError`` if any file added since the last call does not match the declared schema."""
        for table, known_files in self._known.items():
            if new_files := self._files(table) - known_files:
                validate_file_schemas(
                    self._spark, table, [unquote(file) for file in sorted(new_files)]
                )
                known_files |= new_files

    def _files(self, table: str) -> set[str]:
        return set(
            self._spark.read.schema(SCHEMAS[table])
            .parquet(self._paths[table])
            .inputFiles()
        )


def _resolve_file_source(spark: SparkSession, input_dir: str, table: str) -> str:
    for source in str(input_dir).split(","):
        if _has_validated_files(spark, source, table):
            return source
    raise FileNotFoundError(f"There is no {table}.parquet in {input_dir}")


def _has_validated_files(spark: SparkSession, source: str, table: str) -> bool:
    """Return whether the source has files for the table. Validates them, as Spark reads missing columns as nulls."""
    path = f"{source}/{table}.parquet"
    fingerprint = (
        None if source.startswith(CATALOG_PREFIX) else get_mtime_and_size(spark, path)
    )
    if fingerprint is None:
        return False
    if not any(fingerprint) or _validation_cache.get(path) != fingerprint:
        validate_file_schemas(spark, table, [path])
        _validation_cache[path] = fingerprint
    return True


def _read_managed_table(
    spark: SparkSession, source: str, table: str
) -> DataFrame | None:
    """Read the table from a catalog namespace or a job's output directory, or return ``None`` if it is missing."""
    if source.startswith(CATALOG_PREFIX):
        name = f"{source.removeprefix(CATALOG_PREFIX)}.{table}"
        return spark.table(name) if spark.catalog.tableExists(name) else None
    stored_table = StoredTable(spark, f"{source}/{table}")
    return stored_table.read() if stored_table.version() else None
