"""Run configuration for streaming jobs: checkpointing, triggers and late data handling."""

from __future__ import annotations

import threading
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from wordtide.settings import (
    non_negative_duration_ms,
    is_single_machine,
    session_defaults,
)
from wordtide.sinks.batches import Batch, new_writer_id
from wordtide.storage import StoredPath

_STREAM_DEFAULTS = {
    # Per-word state outgrows the heap, so store it on executor disks and upload only the changelog.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
    # Spark's default INT96 timestamps have no statistics, which prevents data skipping on time filters.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Let AQE coalesce partitions of small cached batches to avoid many small tasks and files.
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true",
    # Merge a high-volume sender's records into sessions before the shuffle.
    "spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition": "true",
}

# On a local filesystem, the default checkpoint file manager spawns several shell processes per file commit.
_LOCAL_CHECKPOINT_DEFAULTS = {
    "spark.sql.streaming.checkpointFileManagerClass": (
        "org.apache.spark.sql.execution.streaming.checkpointing.FileSystemBasedCheckpointFileManager"
    ),
}

# PySpark starts its callback server on the first foreachBatch call, and that startup is not thread-safe.
_CALLBACK_LOCK = threading.Lock()


@dataclass(frozen=True)
class StreamRun:
    """Settings shared by all streaming jobs.

    checkpoint: shared directory for offsets and state. A new checkpoint restarts from the earliest record.
    catch_up: process all available data and then stop, leaving open windows for the next run.
    interval_seconds: trigger interval, the minimum time between batches of a long-running job.
    disorder_seconds: how far out of arrival order records may be read, for example because one partition
        lags behind the others. Windows stay open that much longer.
    backlog: the input is historical, so a batch spans many windows. Results are the same, but windowed word
        counts run much faster. This cannot be changed for an existing checkpoint.
    late_path: directory for records read after their window has closed. If unset, late records fail a catch-up
        run, while a long-running job writes them to ``late-records`` under its checkpoint.
    in_order: the input is known to be in arrival order, as in a replay, so late record detection is skipped.
    """

    checkpoint: str
    catch_up: bool = False
    interval_seconds: float = 1
    disorder_seconds: float = 0
    backlog: bool = False
    late_path: str | None = None
    in_order: bool = False

    @property
    def disorder_ms(self) -> int:
        return non_negative_duration_ms(self.disorder_seconds, "disorder_seconds")

    def part(self, name: str) -> StreamRun:
        """Return a copy with its own checkpoint subdirectory, for one query of a multi-query job."""
        return replace(self, checkpoint=f"{self.checkpoint}/{name}")

    def pinned(self, spark: SparkSession, name: str, value: str) -> str:
        """Return the value stored for ``name`` in this checkpoint, persisting ``value`` on the first run."""
        directory = StoredPath(spark, f"{self.checkpoint}/{name}")
        if not directory.names():
            StoredPath(spark, f"{self.checkpoint}/{name}/{value}").make_folder()
        return directory.names()[0]

    def for_each_batch(
        self,
        df: DataFrame,
        handler: Callable[[DataFrame, Batch], None],
        output_mode: str = "append",
    ) -> StreamingQuery:
        """Start a ``foreachBatch`` query. After a failure, ``handler`` receives the same rows and batch again."""
        writer_id = self.pinned(df.sparkSession, "writer", new_writer_id())
        with _CALLBACK_LOCK:
            writer = df.writeStream.foreachBatch(
                lambda batch_df, batch_id: handler(batch_df, Batch(writer_id, batch_id))
            )
        return self._start(df.sparkSession, writer.outputMode(output_mode))

    def append_files(
        self, df: DataFrame, path: str, partition_by: Sequence[str] = ()
    ) -> StreamingQuery:
        """Start a query that appends every row exactly once to a Parquet table."""
        writer = (
            df.writeStream.format("parquet")
            .option("path", path)
            .partitionBy(*partition_by)
        )
        return self._start(df.sparkSession, writer)

    def _start(self, spark: SparkSession, writer: DataStreamWriter) -> StreamingQuery:
        if self.catch_up:
            writer = writer.trigger(availableNow=True)
        else:
            interval_ms = non_negative_duration_ms(
                self.interval_seconds, "interval_seconds"
            )
            writer = writer.trigger(processingTime=f"{interval_ms} milliseconds")
        with session_defaults(spark, self._spark_defaults(spark)):
            return writer.option("checkpointLocation", self.checkpoint).start()

    def _spark_defaults(self, spark: SparkSession) -> dict[str, str]:
        """Return Spark config defaults. They are only needed at startup, when the query copies the session config."""
        defaults = dict(_STREAM_DEFAULTS)
        if is_single_machine(spark):
            # Every batch commits every state partition, and the default of 200 is far too many for one machine.
            defaults["spark.sql.shuffle.partitions"] = str(
                spark.sparkContext.defaultParallelism
            )
        if StoredPath(spark, self.checkpoint).uri().startswith("file:"):
            defaults |= _LOCAL_CHECKPOINT_DEFAULTS
        return defaults


def await_all(queries: StreamingQuery | Sequence[StreamingQuery]) -> None:
    """Wait for all queries to terminate. If one fails, stop the others and raise its error."""
    active_queries = [queries] if isinstance(queries, StreamingQuery) else list(queries)
    try:
        while active_queries:
            active_queries = [
                query
                for query in active_queries
                if not query.awaitTermination(timeout=1)
            ]
    finally:
        for query in active_queries:
            query.stop()
