"""Run streaming queries that write to stored tables."""

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from platewise.settings import SHUFFLE_PARTITIONS, is_local_mode
from platewise.sources.inputs import NewFileValidator
from platewise.sources.stored import StoredTable

# State grows unbounded without a watermark, so store it on disk rather than on the executor heap.
STATE_STORE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


@dataclass(frozen=True)
class Flow:
    """A streaming DataFrame and the writer for each micro-batch of its new and updated rows.

    ``write`` receives the micro-batch and the table version to write. A replayed micro-batch gets the same
    version, so a ``write`` that reads only earlier versions has exactly-once semantics.
    """

    name: str
    rows: DataFrame
    write: Callable[[DataFrame, int], None]


def make_upsert_writer(
    table: StoredTable, key_columns: Sequence[str]
) -> Callable[[DataFrame, int], None]:
    """Return a ``Flow.write`` callback that upserts the updated rows of a streaming aggregate into a table."""
    return lambda batch_df, version: table.merge(batch_df, key_columns, version=version)


def run_flows(
    spark: SparkSession,
    output_dir: str,
    flows: Sequence[Flow],
    validator: NewFileValidator,
    trigger_interval: str | None = None,
) -> None:
    """Run the flows until all available data is processed, or every ``trigger_interval`` until one stops or fails.

    ``validator`` checks new files before each micro-batch, so no rows are ingested from a file with a schema mismatch.
    """
    queries: list[StreamingQuery] = []
    try:
        with _state_store_defaults(spark):
            for flow in flows:
                queries.append(
                    _start_query(flow, output_dir, validator, trigger_interval)
                )
        should_stop = any if trigger_interval else all
        while not should_stop([query.awaitTermination(timeout=1) for query in queries]):
            continue
    except StreamingQueryException:
        # If an input file caused the failure, raise the underlying SchemaError instead.
        validator.check()
        raise
    finally:
        for query in queries:
            query.stop()


def _start_query(
    flow: Flow,
    output_dir: str,
    validator: NewFileValidator,
    trigger_interval: str | None,
) -> StreamingQuery:
    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        validator.check()
        flow.write(batch_df, batch_id + 1)

    trigger = (
        {"processingTime": trigger_interval}
        if trigger_interval
        else {"availableNow": True}
    )
    return (
        flow.rows.writeStream.outputMode("update")
        .option("checkpointLocation", f"{output_dir}/checkpoints/{flow.name}")
        .foreachBatch(process_batch)
        .trigger(**trigger)
        .start()
    )


@contextmanager
def _state_store_defaults(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply defaults for unset session configs, which streaming queries copy when they start."""
    defaults = dict(STATE_STORE_DEFAULTS)
    if is_local_mode(spark):
        # Every shuffle partition opens a state store, and adaptive query execution cannot coalesce them.
        defaults[SHUFFLE_PARTITIONS.key] = str(spark.sparkContext.defaultParallelism)
    unset_keys = [key for key in defaults if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, defaults[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
