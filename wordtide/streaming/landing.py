"""Ingestion jobs that land a topic in storage: decoded for querying, or raw for later replay."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from wordtide.functions.clock import floor_to_multiple, hour_start
from wordtide.operators.records import (
    NUMBERED_SCHEMA,
    decode_numbered_records,
    decode_records,
    key_status,
)
from wordtide.sinks.batches import Batch, BatchLog
from wordtide.sinks.tables import HourlyTable, KeyedTable
from wordtide.sources.tables import RECORD_ID, RECORD_SCHEMA
from wordtide.storage import cached
from wordtide.streaming.run import StreamRun

_OFFSETS_PER_BLOCK = 1 << 16


def store_decoded_records(
    records: DataFrame, path: str, run: StreamRun
) -> StreamingQuery:
    """Decode every record of a text topic and append it to a table exactly once."""
    return run.append_files(decode_records(records), path)


def numbered_log(path: str) -> BatchLog:
    return BatchLog(f"{path}/records", NUMBERED_SCHEMA)


def quarantine_log(path: str) -> BatchLog:
    """Return the log of invalid records, stored with their raw bytes."""
    return BatchLog(f"{path}/quarantine", RECORD_SCHEMA)


def store_numbered_records(
    records: DataFrame, path: str, run: StreamRun
) -> StreamingQuery:
    """Decode a numeric-key topic into :func:`numbered_log`. Keys of invalid length go to :func:`quarantine_log`."""
    table = numbered_log(path)
    quarantine = quarantine_log(path)

    def route_batch(batch_df: DataFrame, batch: Batch) -> None:
        has_invalid_key = key_status() == "invalid"
        with cached(batch_df):
            quarantine.append(batch_df.filter(has_invalid_key), batch)
            table.append(
                decode_numbered_records(batch_df.filter(~has_invalid_key)), batch
            )

    return run.for_each_batch(records, route_batch)


def archive_table(path: str) -> HourlyTable:
    return HourlyTable(path, RECORD_SCHEMA, clock="arrival")


def archive_topic(records: DataFrame, path: str, run: StreamRun) -> StreamingQuery:
    """Deduplicate records and append them unchanged to :func:`archive_table`.

    A redelivered record may have a new arrival time, so duplicates are matched on partition and offset. An index maps
    each block of offsets to the hourly partitions that contain it, and only those are scanned. This needs no streaming
    state, detects duplicates however late they arrive, and makes batch retries idempotent.
    """
    archive = archive_table(path)
    block_keys = ["offset_block", "partition_id"]
    index = KeyedTable(
        f"{path}/_offsets",
        "offset_block long, partition_id long, hour_start_ms long",
        [*block_keys, "hour_start_ms"],
    )

    def build_index_entries(df: DataFrame) -> DataFrame:
        offset_block = floor_to_multiple("record_offset", _OFFSETS_PER_BLOCK).alias(
            "offset_block"
        )
        return df.select(
            offset_block, "partition_id", hour_start("arrival_ts")
        ).distinct()

    def archive_batch(batch_df: DataFrame, batch: Batch) -> None:
        with cached(batch_df.dropDuplicates(list(RECORD_ID))) as deduped, cached(
            build_index_entries(deduped)
        ) as entries:
            indexed = index.read(
                batch_df.sparkSession, matching=entries.select(*block_keys)
            )
            candidates = archive.read_hours_of(
                indexed.select(F.timestamp_millis("hour_start_ms").alias("arrival_ts"))
            )
            offset_range = deduped.agg(
                F.min("record_offset"), F.max("record_offset")
            ).first()
            # Update the index first, so that a retry finds any records written by a failed attempt.
            index.merge(entries)
            existing = candidates.filter(F.col("record_offset").between(*offset_range))
            archive.append(deduped.join(existing, list(RECORD_ID), "left_anti"))

    return run.for_each_batch(records, archive_batch)
