"""Helpers for streaming Parquet files and processing micro-batches with exactly-once semantics."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from twinshelf.session import session_settings
from twinshelf.sources import files
from twinshelf.sources.batch_table import BatchTable
from twinshelf.sources.store import Store
from twinshelf.sources.workspace import materialize, scratch_scope

# The jobs accept arbitrarily late data, so state is never evicted. RocksDB keeps it on disk and off the JVM heap.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


@dataclass(frozen=True)
class StreamJob:
    """A started streaming query and a function that reads its current output."""

    query: StreamingQuery
    read: Callable[[], DataFrame]

    def result(self) -> DataFrame:
        """Wait for the query to terminate and return its output table."""
        self.query.awaitTermination()
        return self.read()


def read_stream(
    spark: SparkSession,
    path: str,
    schema: str | StructType,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Read a directory of incoming Parquet files, or a single file, as a stream."""
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    if files.is_folder(spark, path):
        return reader.parquet(path)
    # The file source accepts only directories and globs, so use a glob that matches just this file.
    parent_dir, separator, file_name = path.rpartition("/")
    return reader.parquet(f"{parent_dir}{separator}{{{file_name}}}")


def start(
    stream_df: DataFrame,
    output: str,
    batch_handler: Callable[[DataFrame, int], None],
    trigger_interval: str | None,
) -> StreamingQuery:
    """Start a query that calls ``batch_handler`` with each micro-batch of new or updated rows and its 1-based number.

    The query runs every ``trigger_interval`` or, if that is unset, stops after processing all available data. It is
    checkpointed under ``output``; on restart, an uncommitted batch is replayed with the same number.
    """
    spark = stream_df.sparkSession

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        # Materializing updates the streaming state exactly once, however many actions the handler runs. It also moves
        # the batch to the job's own session, where adaptive query execution is enabled and handles skewed joins.
        with scratch_scope(spark):
            batch_handler(materialize(batch_df, spark), batch_id + 1)

    trigger = (
        {"processingTime": trigger_interval}
        if trigger_interval
        else {"availableNow": True}
    )
    writer = (
        stream_df.writeStream.outputMode("update")
        .foreachBatch(process_batch)
        .option("checkpointLocation", f"{output}/_progress")
        .trigger(**trigger)
    )
    with session_settings(spark, STATE_SETTINGS):
        return writer.start()


def write_stream_to_table(
    stream_df: DataFrame,
    output: str,
    trigger_interval: str | None,
    keys: Sequence[str] = (),
) -> StreamJob:
    """Append a stream to the table at ``output``, or upsert it if ``keys`` are given."""
    table = BatchTable(Store(stream_df.sparkSession, output), stream_df.schema, keys)
    return StreamJob(
        start(
            stream_df,
            output,
            lambda batch_df, batch_number: table.add(batch_number, batch_df),
            trigger_interval,
        ),
        table.read,
    )
