"""Size thresholds for choosing execution plans. They are read from the Spark session and never affect results."""

from dataclasses import dataclass

from pyspark.sql import SparkSession


@dataclass(frozen=True)
class Setting:
    """An integer Spark configuration key and its default value."""

    key: str
    default: int

    def value(self, spark: SparkSession) -> int:
        """Return the session's configured value, or the default if unset."""
        return int(spark.conf.get(self.key, str(self.default)))


# A key with more rows than this is treated as skewed and spread across multiple tasks.
HOT_KEY_ROWS = Setting("spark.platewise.hotKeyRows", 50_000)

# Maximum on-disk size for broadcasting a dimension table, such as the menu; larger tables are shuffled.
CATALOGUE_BYTES = Setting("spark.platewise.catalogueBytes", 10 * 1024**2)

# Maximum row count for inlining a lookup table in the query plan; larger tables are joined.
INLINE_LOOKUP_ROWS = Setting("spark.platewise.inlineLookupRows", 500)

# Target on-disk bytes per task when a shuffle's partition count is derived from its input size.
TASK_BYTES = Setting("spark.platewise.taskBytes", 8 * 1024**2)

# Number of change sets that triggers compaction of a stored table.
COMPACT_AFTER_CHANGES = Setting("spark.platewise.compactAfterChanges", 32)

# Maximum bytes of new files per micro-batch; remaining files are deferred to later batches.
STREAM_BATCH_BYTES = Setting("spark.platewise.streamBatchBytes", 8 * 1024**3)

SHUFFLE_PARTITIONS = Setting("spark.sql.shuffle.partitions", 200)


def is_local_mode(spark: SparkSession) -> bool:
    """Return whether the session runs in local mode rather than on a cluster."""
    return spark.sparkContext.master.startswith("local")
