"""Helpers for running a streaming job once over all records of a stored table."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import AbstractContextManager, ExitStack, contextmanager

from pyspark.sql import DataFrame, SparkSession

from wordtide.sources.folders import ParquetFolder
from wordtide.sources.replay import required_batch_count, replay
from wordtide.sources.tables import SCHEMAS, table_path
from wordtide.sources.topics import FolderTopic
from wordtide.storage import new_folder, scratch_folder
from wordtide.streaming.run import StreamRun

# The schema that most word jobs read, and a variant with event time. A replay copies only the listed columns.
TEXT_COLUMNS = "record_key binary, record_value binary, arrival_ts timestamp"
STAMPED_TEXT_COLUMNS = f"{TEXT_COLUMNS}, event_ts timestamp"


def new_run(spark: SparkSession) -> StreamRun:
    """Create a run that uses a fresh checkpoint and stops at the end of its input."""
    return StreamRun(
        new_folder(spark, "checkpoint"), catch_up=True, backlog=True, in_order=True
    )


def new_topic(spark: SparkSession) -> FolderTopic:
    return FolderTopic(new_folder(spark, "topic"))


def stream_in_place(
    spark: SparkSession, data_dir: str, name: str = "topic_records"
) -> DataFrame:
    """Stream the table's files without copying them, for jobs that do not depend on record order."""
    return ParquetFolder(table_path(data_dir, name), SCHEMAS[name]).read_stream(spark)


def stream_in_order(
    spark: SparkSession, data_dir: str, columns: str = TEXT_COLUMNS
) -> AbstractContextManager[DataFrame]:
    """Replay ``columns`` of the text topic as micro-batches in arrival order, followed by an end-of-input marker."""
    return _replay_table(
        spark, ParquetFolder(table_path(data_dir, "topic_records"), columns)
    )


def stream_in_batches(
    spark: SparkSession, data_dir: str
) -> AbstractContextManager[DataFrame]:
    """Replay the text topic as micro-batches with no ordering guarantee."""
    return _replay_table(
        spark,
        ParquetFolder(table_path(data_dir, "topic_records"), TEXT_COLUMNS),
        in_order=False,
    )


@contextmanager
def streams_in_step(
    spark: SparkSession, data_dir: str, *names: str
) -> Iterator[list[DataFrame]]:
    """Replay topics with the same number of micro-batches, so that a small one does not run far ahead of a large one."""
    tables = [ParquetFolder(table_path(data_dir, name), TEXT_COLUMNS) for name in names]
    batch_count = max(required_batch_count(spark, table) for table in tables)
    with ExitStack() as stack:
        yield [
            stack.enter_context(_replay_table(spark, table, min_batches=batch_count))
            for table in tables
        ]


@contextmanager
def _replay_table(
    spark: SparkSession, table: ParquetFolder, **settings
) -> Iterator[DataFrame]:
    """Replay ``table`` as a stream, and delete any temporary replay files on exit."""
    with scratch_folder(spark, "replay") as folder:
        yield replay(spark, table, folder, **settings).read_stream(spark)
