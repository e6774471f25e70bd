"""Named tables in the Spark session catalog.

Tables are external, and each new table gets a unique directory. Dropping a table therefore deletes no files, and
a new table never picks up rows from a previous table or an interrupted run.
"""

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from platewise.sources.folders import get_mtime_and_size, move_folder, qualify_path


class Namespace:
    """A catalog database whose table files are stored under ``location``."""

    def __init__(self, spark: SparkSession, name: str, location: str):
        self.spark = spark
        self.name = name
        self.location = qualify_path(spark, location)
        spark.sql(
            "CREATE DATABASE IF NOT EXISTS IDENTIFIER(:name) LOCATION :location",
            args={"name": name, "location": self.location},
        )

    def table(self, table: str) -> DataFrame:
        """Read a table from this namespace."""
        return self.spark.table(self._full_name(table))

    def drop(self, table: str) -> None:
        """Drop a table; do nothing if there is none. A managed table is refused, as it would lose its files."""
        name = self._full_name(table)
        catalog = self.spark.catalog
        if catalog.tableExists(name) and catalog.getTable(name).tableType == "MANAGED":
            raise ValueError(
                f"{name} is a managed table that was made elsewhere; drop it or use another namespace"
            )
        self.spark.sql("DROP TABLE IF EXISTS IDENTIFIER(:name)", args={"name": name})

    def create(self, table: str, schema: StructType) -> None:
        """Create an empty table."""
        empty_df = self.spark.createDataFrame([], schema).limit(0)
        empty_df.write.saveAsTable(
            self._full_name(table), format="parquet", path=self._new_folder(table)
        )

    def append(self, table: str, rows: DataFrame) -> None:
        """Append rows, matching columns by name rather than by position."""
        rows.to(self.table(table).schema).write.insertInto(self._full_name(table))

    def replace(self, table: str, rows: DataFrame) -> None:
        """Overwrite the table with ``rows``. The catalog entry is updated only after the write completes."""
        folder = self._new_folder(table)
        rows.write.parquet(folder)
        self.drop(table)
        self.spark.catalog.createTable(
            self._full_name(table), path=folder, source="parquet", schema=rows.schema
        )

    def publish(self, table: str, rows: DataFrame) -> None:
        """Overwrite the table with ``rows``, exposing it in the catalog and as plain Parquet at ``published_folder``.

        Rows are written to a staging directory and then moved into place, so readers never see a mix of old and new
        data. The previous directory is archived with the table's other directories, for a retention policy to
        clean up. An interrupted publish can be completed by retrying.
        """
        staging_path = self._new_folder(table)
        target_path = self.published_folder(table)
        rows.write.parquet(staging_path)
        if self.is_published(table):
            move_folder(
                self.spark, target_path, f"{self._new_folder(table)}-superseded"
            )
        move_folder(self.spark, staging_path, target_path)
        self.drop(table)
        self.spark.catalog.createTable(
            self._full_name(table),
            path=target_path,
            source="parquet",
            schema=rows.schema,
        )
        self.spark.catalog.refreshTable(self._full_name(table))

    def published_folder(self, table: str) -> str:
        """Return the fixed path that a table is published to."""
        return f"{self.location}/{table}.parquet"

    def is_published(self, table: str) -> bool:
        """Return whether the table's published path exists."""
        return get_mtime_and_size(self.spark, self.published_folder(table)) is not None

    def _full_name(self, table: str) -> str:
        return f"{self.name}.{table}"

    def _new_folder(self, table: str) -> str:
        return f"{self.location}/{table}/{uuid.uuid4().hex}"
