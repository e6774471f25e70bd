"""Fault injection that simulates a cluster failure between a job's writes."""

import itertools
from collections.abc import Iterator
from contextlib import contextmanager
from pathlib import Path
from unittest import mock

from pyspark.sql import DataFrameWriter


class InjectedFailure(Exception):
    """Simulated failure raised to abort a run."""


@contextmanager
def stop_at_write(output_dir: Path, number: int, finished: bool) -> Iterator[None]:
    """Fail Parquet writes to ``output_dir``, starting with write ``number`` (1-based).

    If ``finished``, that write completes just before the failure. Otherwise it leaves files but no ``_SUCCESS`` marker.
    """
    original_parquet = DataFrameWriter.parquet
    write_counter = itertools.count(1)

    def write_or_fail(writer: DataFrameWriter, path: str, **options) -> None:
        write_number = next(write_counter) if path.startswith(str(output_dir)) else 0
        if write_number == number and not finished:
            writer.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false")
        if write_number <= number:
            original_parquet(writer, path, **options)
        if write_number >= number:
            raise InjectedFailure

    with mock.patch.object(DataFrameWriter, "parquet", write_or_fail):
        yield
