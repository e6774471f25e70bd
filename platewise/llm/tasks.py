"""Run NumPy code inside Spark tasks, on size-limited slices of Arrow batches to bound memory usage."""

import io
import uuid
import zipfile
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise
from pathlib import Path
from weakref import WeakSet

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, col, struct
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from platewise.sources.folders import make_unique_path, write_file

# Maps a record batch to output columns, returned as NumPy or Arrow arrays in schema order.
BatchFunction = Callable[[pa.RecordBatch], Sequence]

# Keeps the intermediate arrays of a slice close to the CPU cache size.
SLICE_BYTES = 1 << 20

# Fixed overhead added to each row's size, which caps the row count of a slice when rows are very short.
_ROW_OVERHEAD_BYTES = 1 << 10

ARROW_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"

_shipped_contexts: WeakSet = WeakSet()


def ship_library(spark: SparkSession) -> None:
    """Distribute this package to the executors so they can import it without having it installed."""
    if spark.sparkContext in _shipped_contexts:
        return
    package_dir = Path(__file__).parents[1]
    buffer = io.BytesIO()
    # If the package is not a directory, it was imported from an archive that ``--py-files`` already distributed.
    if package_dir.is_dir():
        with zipfile.ZipFile(buffer, "w") as zip_file:
            for source in package_dir.rglob("*.py"):
                zip_file.writestr(
                    source.relative_to(package_dir.parent).as_posix(),
                    source.read_bytes(),
                )
        zip_path = f"{make_unique_path(spark, package_dir.name)}.zip"
        write_file(spark, zip_path, buffer.getvalue())
        spark.sparkContext.addPyFile(zip_path)
    _shipped_contexts.add(spark.sparkContext)


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Cap the session's Arrow batch size at a few slices, unless a limit is already configured.

    A task holds several off-heap copies of each batch, and by default a batch of texts can reach 64 MiB.
    """
    if spark.conf.get(ARROW_BATCH_SETTING, None) is None:
        spark.conf.set(ARROW_BATCH_SETTING, 3 * SLICE_BYTES)


def iter_slices(
    batches: Iterable[pa.RecordBatch], slice_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Yield non-empty slices in row order, each at most ``slice_bytes`` in size excluding its first row."""
    for batch in filter(len, batches):
        row_sizes = sum(
            map(_value_bytes, batch.columns), np.full(len(batch), _ROW_OVERHEAD_BYTES)
        )
        split_points = np.flatnonzero(np.diff(np.cumsum(row_sizes) // slice_bytes)) + 1
        for start, stop in pairwise([0, *split_points, len(batch)]):
            yield batch.slice(start, stop - start)
        # Python workers are reused across tasks, and Arrow's memory pool would otherwise retain its peak allocation.
        pa.default_memory_pool().release_unused()


def ddl_to_arrow_schema(schema: str) -> pa.Schema:
    """Convert a Spark DDL schema string to an Arrow schema."""
    return to_arrow_schema(StructType.fromDDL(schema))


def map_slices(
    df: DataFrame, func: BatchFunction, schema: str, slice_bytes: int = SLICE_BYTES
) -> DataFrame:
    """Apply ``func`` to each slice of ``df``. It may return any number of rows."""
    ship_library(df.sparkSession)
    arrow_schema = ddl_to_arrow_schema(schema)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch_slice in iter_slices(batches, slice_bytes):
            yield pa.record_batch(list(func(batch_slice)), schema=arrow_schema)

    return df.mapInArrow(process_partition, schema)


def map_groups(
    df: DataFrame, keys: Sequence[str], func: BatchFunction, schema: str
) -> DataFrame:
    """Apply ``func`` to each group of ``df``. The caller is responsible for bounding the group size."""
    ship_library(df.sparkSession)
    arrow_schema = ddl_to_arrow_schema(schema)

    def process_group(group: pa.Table) -> pa.Table:
        return pa.table(
            list(func(pa.concat_batches(group.to_batches()))), schema=arrow_schema
        )

    return df.groupBy(*keys).applyInArrow(process_group, schema)


def with_computed_columns(
    df: DataFrame,
    inputs: Sequence[Column | str],
    func: BatchFunction,
    schema: str,
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Add or replace the ``schema`` columns with the row-aligned output of ``func``. Only ``inputs`` leave the JVM."""
    ship_library(df.sparkSession)
    arrow_schema = ddl_to_arrow_schema(schema)

    @arrow_udf(schema)
    def compute_columns(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch_slice in iter_slices(
            map(pa.RecordBatch.from_struct_array, batches), slice_bytes
        ):
            yield pa.record_batch(
                list(func(batch_slice)), schema=arrow_schema
            ).to_struct_array()

    struct_column = temp_column_name()
    with_struct = df.withColumn(struct_column, compute_columns(struct(*inputs)))
    return with_struct.withColumns(
        {name: col(struct_column)[name] for name in arrow_schema.names}
    ).drop(struct_column)


def temp_column_name() -> str:
    """Return a unique temporary column name that will not collide with the caller's columns."""
    return f"_{uuid.uuid4().hex}"


def _value_bytes(column: pa.Array) -> np.ndarray | int:
    if pa.types.is_list(column.type):
        return 4 * column.value_lengths().fill_null(0).to_numpy().astype(np.int64)
    return (
        0
        if pa.types.is_primitive(column.type)
        else pc.binary_length(column).fill_null(0).to_numpy()
    )
