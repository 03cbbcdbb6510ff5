"""Topics that jobs write binary messages to and read records from.

A topic is backed by Kafka or by a directory. Both return the ``RECORD_SCHEMA`` columns plus
``headers``, so one job's output can be the next job's input regardless of the backend.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wordtide.settings import task_slots
from wordtide.sinks.batches import Batch, BatchLog
from wordtide.sources.folders import ParquetFolder
from wordtide.storage import StoredPath

STORED_MESSAGE_SCHEMA = "key binary, value binary, headers array<struct<key: string, value: binary>>, timestamp timestamp"

# Kafka's timestamp type codes.
NO_TIMESTAMP = -1
CREATE_TIME = 0
LOG_APPEND_TIME = 1

# Without a rate limit, a stream's first micro-batch would read the topic's entire backlog.
BATCH_RECORDS_PER_CORE = 1_000_000


class Topic(Protocol):
    def read(self, spark: SparkSession) -> DataFrame:
        """Read all records currently in the topic."""

    def read_stream(self, spark: SparkSession) -> DataFrame:
        """Stream the topic's records, starting from the earliest offset."""

    def write(self, messages: DataFrame, batch: Batch | None = None) -> None:
        """Publish rows of ``key``, ``value`` and ``headers``. Streaming callers pass the current micro-batch."""


@dataclass(frozen=True)
class KafkaTopic:
    """A Kafka topic with at-least-once writes. Requires Spark's Kafka connector.

    ``options`` are passed through to the connector, for example ``maxOffsetsPerTrigger`` or security settings.
    ``connector`` may name another data source with the same options and columns.
    """

    bootstrap_servers: str
    name: str
    options: Mapping[str, str] = field(default_factory=dict)
    connector: str = "kafka"

    def read_options(self) -> dict[str, str]:
        return {
            "kafka.bootstrap.servers": self.bootstrap_servers,
            "subscribe": self.name,
            "startingOffsets": "earliest",
            "includeHeaders": "true",
            **self.options,
        }

    def write_options(self) -> dict[str, str]:
        return {
            "kafka.bootstrap.servers": self.bootstrap_servers,
            "topic": self.name,
            **self.options,
        }

    def read(self, spark: SparkSession) -> DataFrame:
        return records_from_kafka(
            spark.read.format(self.connector).options(**self.read_options()).load()
        )

    def read_stream(self, spark: SparkSession) -> DataFrame:
        options = {
            "maxOffsetsPerTrigger": BATCH_RECORDS_PER_CORE * task_slots(spark),
            **self.read_options(),
        }
        return records_from_kafka(
            spark.readStream.format(self.connector).options(**options).load()
        )

    def write(self, messages: DataFrame, batch: Batch | None = None) -> None:
        messages.write.format(self.connector).options(**self.write_options()).mode(
            "append"
        ).save()


def records_from_kafka(kafka_df: DataFrame) -> DataFrame:
    """Convert rows from Spark's Kafka connector to the record schema.

    Kafka stores one timestamp per record. A broker timestamp becomes the arrival time, and a producer
    timestamp the event time. Without a broker timestamp, the arrival time is the processing time.
    """
    timestamp_type = F.col("timestampType")
    return kafka_df.select(
        F.col("partition").cast("long").alias("partition_id"),
        F.col("offset").alias("record_offset"),
        F.col("key").alias("record_key"),
        F.col("value").alias("record_value"),
        F.when(timestamp_type == CREATE_TIME, F.col("timestamp")).alias("event_ts"),
        F.when(timestamp_type == LOG_APPEND_TIME, F.col("timestamp"))
        .otherwise(F.current_timestamp())
        .alias("arrival_ts"),
        timestamp_type.alias("timestamp_type"),
        "topic",
        "headers",
    )


class FolderTopic:
    """A topic backed by Parquet files. Each message appears exactly once, even if its batch is retried.

    On read, each file is treated as a partition and the row index as the offset.
    """

    def __init__(self, path: str):
        self.path = path.rstrip("/")
        self._log = BatchLog(self.path, STORED_MESSAGE_SCHEMA, stamp_messages)
        self._files = ParquetFolder(self.path, STORED_MESSAGE_SCHEMA)

    def read(self, spark: SparkSession) -> DataFrame:
        StoredPath(spark, self.path).make_folder()
        return self._as_records(self._files.read(spark))

    def read_stream(self, spark: SparkSession) -> DataFrame:
        StoredPath(spark, self.path).make_folder()
        return self._as_records(self._files.read_stream(spark))

    def read_last_batch(self, spark: SparkSession) -> DataFrame:
        """Read the latest batch of messages. For a running aggregate, this is its current value."""
        folders = list(self._log.folders(spark).values())
        if not folders:
            return self.read(spark)
        return self._as_records(
            ParquetFolder(folders[-1], STORED_MESSAGE_SCHEMA).read(spark)
        )

    def write(self, messages: DataFrame, batch: Batch | None = None) -> None:
        self._log.append(messages, batch or Batch.single())

    def _as_records(self, messages: DataFrame) -> DataFrame:
        return messages.select(
            F.xxhash64("_metadata.file_name").alias("partition_id"),
            F.col("_metadata.row_index").alias("record_offset"),
            F.col("key").alias("record_key"),
            F.col("value").alias("record_value"),
            F.lit(None).cast("timestamp").alias("event_ts"),
            F.col("timestamp").alias("arrival_ts"),
            F.lit(NO_TIMESTAMP).alias("timestamp_type"),
            F.lit(self.path.rpartition("/")[2]).alias("topic"),
            "headers",
        )


def stamp_messages(messages: DataFrame) -> DataFrame:
    """Add a write timestamp to file-backed messages, like a broker's log append time."""
    return messages.withColumn("timestamp", F.current_timestamp())
