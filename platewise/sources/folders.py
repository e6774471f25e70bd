"""File system helpers for storage shared by all executors, using Spark's Hadoop FileSystem API."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import closing, contextmanager

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, SparkSession

from platewise.settings import is_local_mode

CHECKPOINT_SETTING = "spark.checkpoint.dir"


def get_shared_root(spark: SparkSession) -> str:
    """The folder that the cluster names in ``spark.checkpoint.dir``.

    Only a single-machine session may leave it unset; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    root = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if root:
        return root.rstrip("/")
    if not is_local_mode(spark):
        raise RuntimeError(
            f"Set {CHECKPOINT_SETTING} to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="platewise-"))
    return sc.getCheckpointDir()


def make_unique_path(spark: SparkSession, label: str) -> str:
    """Return a unique path under the shared root."""
    return f"{get_shared_root(spark)}/{label}-{uuid.uuid4().hex}"


class ManagedFolder:
    """A directory created by the current run. These are the only directories the library ever deletes."""

    def __init__(self, spark: SparkSession, location: str):
        self._file_system, self._path = _get_filesystem_and_path(spark, location)
        if self._file_system.exists(self._path):
            raise FileExistsError(location)
        self._file_system.mkdirs(self._path)

    def remove(self) -> None:
        """Delete the directory recursively."""
        self._file_system.delete(self._path, True)


@contextmanager
def scratch_folder(spark: SparkSession, label: str) -> Iterator[str]:
    """Yield a temporary directory for intermediate tables and delete it on exit."""
    location = make_unique_path(spark, label)
    folder = ManagedFolder(spark, location)
    try:
        yield location
    finally:
        folder.remove()


def materialize(
    rows: DataFrame, folder: str | None = None, spark: SparkSession | None = None
) -> DataFrame:
    """Write rows to shared storage and read them back, so they are computed once and survive executor loss.

    ``folder`` defaults to a new directory. The result is read with ``spark``, which defaults to the input's session.
    """
    spark = spark or rows.sparkSession
    path = f"{folder}/{uuid.uuid4().hex}" if folder else make_unique_path(spark, "rows")
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def write_file(spark: SparkSession, location: str, content: bytes) -> None:
    """Write a small file, failing if it already exists."""
    file_system, path = _get_filesystem_and_path(spark, location)
    with closing(file_system.create(path, False)) as stream:
        stream.write(content)


def move_folder(spark: SparkSession, source: str, target: str) -> None:
    """Move a directory to ``target``, which must not already exist."""
    file_system, path = _get_filesystem_and_path(spark, target)
    file_system.mkdirs(path.getParent())
    if file_system.exists(path) or not file_system.rename(
        _get_filesystem_and_path(spark, source)[1], path
    ):
        raise OSError(f"{source} could not be moved to {target}")


def list_subfolders_with_file(
    spark: SparkSession, folder: str, file_name: str
) -> list[str]:
    """Return the sorted names of the subdirectories that contain ``file_name``."""
    file_system, pattern = _get_filesystem_and_path(spark, f"{folder}/*/{file_name}")
    return sorted(
        status.getPath().getParent().getName()
        for status in file_system.globStatus(pattern) or ()
    )


def get_mtime_and_size(spark: SparkSession, location: str) -> tuple[int, int] | None:
    """Return a path's mtime and size, or ``None`` if it is missing. Object stores report ``(0, 0)`` for directories."""
    file_system, path = _get_filesystem_and_path(spark, location)
    if not file_system.exists(path):
        return None
    status = file_system.getFileStatus(path)
    return status.getModificationTime(), status.getLen()


def qualify_path(spark: SparkSession, location: str) -> str:
    """Return the fully qualified URI. The catalog would resolve a relative path against its warehouse directory."""
    file_system, path = _get_filesystem_and_path(spark, location)
    return file_system.makeQualified(path).toString()


def _get_filesystem_and_path(
    spark: SparkSession, location: str
) -> tuple[JavaObject, JavaObject]:
    path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path
