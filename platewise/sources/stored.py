"""Versioned result tables with atomic overwrite, append and merge.

Plain Parquet has no transactions, and an overwrite deletes the old rows before the new ones exist. Each write
therefore goes to a new subdirectory and is committed only once Spark writes its ``_SUCCESS`` marker. A table
consists of its latest snapshot plus all subsequent change sets::

    deliveries/
        0000000001-<attempt>-snapshot/
        0000000002-<attempt>-merged/

Only changed rows are written, and an interrupted write leaves the table unchanged. Accumulated change sets are
compacted into one, or into a new snapshot once they reach a significant fraction of the table's size. A long-running
writer deletes its own directories once they are two compactions old. Directories from other runs are never deleted;
``superseded_folders`` lists those a retention policy may remove. Concurrent writers are not supported.
"""

import re
import time
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from platewise.operators.joins import join_null_safe
from platewise.operators.pruning import filter_by_keys
from platewise.operators.ranking import latest_per_key
from platewise.operators.sizes import estimate_size_bytes
from platewise.settings import COMPACT_AFTER_CHANGES
from platewise.sources.folders import ManagedFolder, list_subfolders_with_file

_SNAPSHOT = "snapshot"
_APPENDED = "appended"
_MERGED = "merged"
_VERSION_FOLDER_PATTERN = re.compile(
    rf"(?P<version>\d+)-\d+-(?P<kind>{_SNAPSHOT}|{_APPENDED}|{_MERGED})(?P<cumulative>-all)?"
)

# Changes smaller than this fraction of the snapshot's size do not justify rewriting it.
_REWRITE_FRACTION = 0.1

# Extra columns in a merge change set. The second stores the merge key in its column metadata, for readers.
_VERSION_COLUMN = "_version"
_REMOVED_COLUMN = "_removed"


class _Commit(NamedTuple):
    version: int
    kind: str
    folder: str
    # Whether this commit contains all changes since the snapshot and so supersedes earlier change sets.
    cumulative: bool = False


class StoredTable:
    """A versioned Parquet table under ``path``. If ``schema`` is given, it reads as empty before the first write."""

    def __init__(
        self, spark: SparkSession, path: str, schema: StructType | str | None = None
    ):
        self.spark = spark
        self.path = path
        self._schema = schema
        self._folder_schemas: dict[str, StructType] = {}
        self._own_folders: dict[str, ManagedFolder] = {}

    def version(self) -> int:
        """Return the latest committed version, or 0 if there is none."""
        return max((commit.version for commit in self._writes()), default=0)

    def read(self, version: int | None = None) -> DataFrame:
        """Read the table as of ``version`` (default: latest). Later writes are not visible in the result."""
        commits = self._live_writes(version)
        if not commits:
            if self._schema is None:
                raise FileNotFoundError(f"No table has been stored at {self.path}")
            return self.spark.createDataFrame([], self._schema).limit(0)
        snapshot = self._scan(commits[:1])
        if len(commits) == 1:
            return snapshot
        changes = self._net_changes(commits[1:])
        if commits[-1].kind == _APPENDED:
            return snapshot.unionByName(changes)
        key = _get_merge_key(changes)
        unchanged_df = join_null_safe(
            snapshot, self._scan(commits[1:]).select(*key), key, "left_anti"
        )
        return unchanged_df.unionByName(
            changes.filter(~col(_REMOVED_COLUMN)).drop(_VERSION_COLUMN, _REMOVED_COLUMN)
        )

    def lookup(self, keys: DataFrame, version: int | None = None) -> DataFrame:
        """Return rows matching the single column of ``keys``. Merges sort by key, so most other data is skipped."""
        rows = self.read(version)
        return filter_by_keys(rows, keys) if self._live_writes(version) else rows

    def replace(
        self,
        rows: DataFrame,
        partition_by: Sequence[str] = (),
        version: int | None = None,
    ) -> DataFrame:
        """Overwrite the table with ``rows`` and return a DataFrame over the written files."""
        commit = self._write(
            rows, version or self.version() + 1, _SNAPSHOT, partition_by
        )
        return self._scan([commit])

    def append(self, rows: DataFrame, version: int | None = None) -> None:
        """Append rows, matching columns by name. Rewriting a ``version`` replaces that commit."""
        version = version or self.version() + 1
        self._add_changes(_APPENDED, rows, rows, version)

    def merge(
        self,
        rows: DataFrame,
        key: Sequence[str],
        removed: DataFrame | None = None,
        version: int | None = None,
    ) -> None:
        """Upsert ``rows`` by ``key`` and delete the keys in ``removed``. Keys must be unique across both inputs.

        Rewriting a ``version`` replaces that commit, which makes micro-batch replays idempotent.
        """
        version = version or self.version() + 1
        changes = rows.withColumn(_REMOVED_COLUMN, lit(False))
        if removed is not None:
            changes = changes.unionByName(
                removed.select(*key, lit(True).alias(_REMOVED_COLUMN)),
                allowMissingColumns=True,
            )
        changes = changes.withColumn(
            _VERSION_COLUMN, lit(version).cast("long")
        ).withMetadata(_REMOVED_COLUMN, {"key": list(key)})
        self._add_changes(
            _MERGED,
            changes.sortWithinPartitions(*key),
            rows.sortWithinPartitions(*key),
            version,
        )

    def current_folders(self) -> list[str]:
        """Return the directories of the latest snapshot (plain Parquet) and any subsequent change sets, in order."""
        return [commit.folder for commit in self._live_writes()]

    def superseded_folders(self) -> list[str]:
        """Return committed directories needed by neither the latest version nor the previous one (read on replay)."""
        retained = {
            *self._live_writes(),
            *self._live_writes(max(self.version() - 1, 0)),
        }
        return [commit.folder for commit in self._writes() if commit not in retained]

    def _add_changes(
        self, kind: str, changes: DataFrame, initial_snapshot: DataFrame, version: int
    ) -> None:
        prior_commits = self._live_writes(version - 1)
        if not prior_commits:
            self._write(initial_snapshot, version, _SNAPSHOT)
            return
        if prior_commits[-1].kind not in (_SNAPSHOT, kind):
            raise ValueError(f"{self.path} can take appends or merges, but not both")
        self._write(changes, version, kind)
        if len(prior_commits) >= COMPACT_AFTER_CHANGES.value(self.spark):
            self._compact(version)
            # Retain the directories just compacted, because a reader or a replay may still be using them.
            self._remove_own(
                [
                    c
                    for c in self._writes()
                    if c.version < version and c not in prior_commits
                ]
            )

    def _compact(self, version: int) -> None:
        snapshot, *change_sets = self._live_writes(version)
        changes = self._scan(change_sets)
        kind = change_sets[-1].kind
        is_rewrite = estimate_size_bytes(
            changes
        ) >= _REWRITE_FRACTION * estimate_size_bytes(self._scan([snapshot]))
        rows = self.read(version) if is_rewrite else self._net_changes(change_sets)
        if kind == _MERGED:
            rows = rows.orderBy(*_get_merge_key(changes))
        self._write(
            rows, version, _SNAPSHOT if is_rewrite else kind, cumulative=not is_rewrite
        )

    def _net_changes(self, commits: list[_Commit]) -> DataFrame:
        """Return all rows for appends, or the latest change per key for merges."""
        changes = self._scan(commits)
        if commits[-1].kind == _APPENDED or len(commits) == 1:
            return changes
        return latest_per_key(changes, _get_merge_key(changes), [_VERSION_COLUMN])

    def _remove_own(self, commits: list[_Commit]) -> None:
        for folder in self._own_folders.keys() & {commit.folder for commit in commits}:
            self._own_folders.pop(folder).remove()
            self._folder_schemas.pop(folder, None)

    def _write(
        self,
        rows: DataFrame,
        version: int,
        kind: str,
        partition_by: Sequence[str] = (),
        cumulative: bool = False,
    ) -> _Commit:
        if version < self.version():
            raise ValueError(
                f"Version {version} of {self.path} cannot be written, because later ones build on it"
            )
        folder = f"{self.path}/{version:010d}-{time.time_ns()}-{kind}" + (
            "-all" if cumulative else ""
        )
        self._own_folders[folder] = ManagedFolder(self.spark, folder)
        writer = rows.write.mode("append").option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", "true"
        )
        writer.parquet(folder, partitionBy=list(partition_by) or None)
        self._folder_schemas[folder] = rows.schema
        return _Commit(version, kind, folder, cumulative)

    def _scan(self, commits: list[_Commit]) -> DataFrame:
        schema = self._folder_schemas.get(
            commits[-1].folder, self._schema if commits[-1].kind == _SNAPSHOT else None
        )
        reader = self.spark.read if schema is None else self.spark.read.schema(schema)
        rows = reader.parquet(*(commit.folder for commit in commits))
        self._folder_schemas[commits[-1].folder] = rows.schema
        return rows

    def _writes(self) -> list[_Commit]:
        """Return all commits, oldest first."""
        matches = filter(
            None,
            map(
                _VERSION_FOLDER_PATTERN.fullmatch,
                list_subfolders_with_file(self.spark, self.path, "_SUCCESS"),
            ),
        )
        return [
            _Commit(
                int(match["version"]),
                match["kind"],
                f"{self.path}/{match[0]}",
                bool(match["cumulative"]),
            )
            for match in matches
        ]

    def _live_writes(self, version: int | None = None) -> list[_Commit]:
        """Return the snapshot and change sets that make up a version, using the latest attempt of each."""
        latest_attempts = {
            c.version: c
            for c in self._writes()
            if version is None or c.version <= version
        }
        live_commits: list[_Commit] = []
        for commit in latest_attempts.values():
            if commit.kind == _SNAPSHOT:
                live_commits.clear()
            elif commit.cumulative:
                del live_commits[1:]
            live_commits.append(commit)
        if version and version not in latest_attempts:
            raise FileNotFoundError(f"{self.path} does not hold version {version}")
        return live_commits


def store(
    rows: DataFrame, output_dir: str, name: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Overwrite the table ``name`` in ``output_dir`` with ``rows`` and return a DataFrame over the written files."""
    return StoredTable(rows.sparkSession, f"{output_dir}/{name}").replace(
        rows, partition_by
    )


def read_stored_table(spark: SparkSession, output_dir: str, name: str) -> DataFrame:
    """Read the latest version of a table stored in ``output_dir``."""
    return StoredTable(spark, f"{output_dir}/{name}").read()


def _get_merge_key(changes: DataFrame) -> list[str]:
    return changes.schema[_REMOVED_COLUMN].metadata["key"]
