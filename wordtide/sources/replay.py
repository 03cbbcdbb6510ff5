"""Replay a stored table as a stream, so that streaming jobs can also backfill historical data.

A table is unordered, but windowed jobs need their micro-batches in arrival order. A replay lists the table's files in
a manifest, grouped into slices that each cover one time range, and the stream reads one slice per batch. An archive
partitioned by hour, or any table whose files do not overlap in time, is therefore read in place. A table is rewritten
only if its files cannot be grouped into such slices, and then just once and with only the requested columns.
"""

from __future__ import annotations

import json
import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from wordtide.settings import task_slots
from wordtide.sources.folders import (
    BATCH_BYTES_PER_CORE,
    ParquetFolder,
    file_stream_reader,
)
from wordtide.storage import ManagedFolder, StoredPath

# Sentinel arrival time that marks the end of input: around the year 200,000, later than any event time.
END_OF_INPUT_MS = 6_250_000_000_000_000

# Split even small tables into several batches, so that windows close incrementally as in a live stream.
DEFAULT_MIN_BATCHES = 3


def is_end_of_input() -> Column:
    return F.unix_millis("arrival_ts") == END_OF_INPUT_MS


@dataclass(frozen=True)
class Replay:
    """A streaming source backed by the replay manifest under ``path``."""

    path: str
    schema: str

    def read_stream(self, spark: SparkSession) -> DataFrame:
        slice_reader = file_stream_reader(spark).options(
            maxBytesPerTrigger=1, maxCachedFiles=0
        )
        return slice_reader.schema(self.schema).parquet(self.path)


def required_batch_count(
    spark: SparkSession, table: ParquetFolder, min_batches: int = DEFAULT_MIN_BATCHES
) -> int:
    """Return a batch count that scales with table size, keeping the work and state per batch constant."""
    return max(
        min_batches,
        math.ceil(StoredPath(spark, table.path).size() / _batch_bytes(spark)),
    )


def replay(
    spark: SparkSession,
    table: ParquetFolder,
    path: str,
    *,
    in_order: bool = True,
    min_batches: int = DEFAULT_MIN_BATCHES,
) -> Replay:
    """Prepare a replay of ``table`` under ``path`` with at least ``min_batches`` batches, given enough rows.

    ``in_order`` orders the batches by ``arrival_ts`` and appends a control record to the last one. That record
    has no text and closes every window. A completed replay at ``path`` is reused, which lets an interrupted
    job resume from its checkpoint.
    """
    completion_marker = StoredPath(spark, f"{path}/_FINISHED")
    if not completion_marker.exists():
        df = table.read(spark)
        num_batches = required_batch_count(spark, table, min_batches)
        groups = (
            _group_overlapping_files(df, in_order)
            if len(df.inputFiles()) >= min_batches
            else []
        )
        sizes = [sum(file.size for file in group) for group in groups]
        if len(groups) >= min_batches and max(sizes) <= _batch_bytes(spark):
            slices = _pack_file_groups(groups, sizes, sum(sizes) / num_batches)
        else:
            slices = _write_slices(
                df, ManagedFolder(spark, path, "files"), in_order, num_batches
            )
        if in_order:
            sentinel = spark.range(1, numPartitions=1).select(
                F.timestamp_millis(F.lit(END_OF_INPUT_MS)).alias("arrival_ts")
            )
            slices[-1] += _written(sentinel, ManagedFolder(spark, path, "end"))
        _write_manifest(StoredPath(spark, f"{path}/_spark_metadata/0"), slices)
        completion_marker.write_text("")
    return Replay(path, table.schema)


def _batch_bytes(spark: SparkSession) -> int:
    return BATCH_BYTES_PER_CORE * task_slots(spark)


def _group_overlapping_files(df: DataFrame, in_order: bool) -> list[list[Row]]:
    """Group the table's files by overlapping arrival time ranges. Scans at most one column."""
    arrival = F.unix_micros("arrival_ts") if in_order else F.lit(0)
    by_file = df.groupBy(
        F.col("_metadata.file_path").alias("uri"),
        F.col("_metadata.file_size").alias("size"),
    )
    file_ranges = (
        by_file.agg(F.min(arrival).alias("first"), F.max(arrival).alias("last"))
        .fillna(0)
        .collect()
    )
    groups, max_arrival = [], -math.inf
    for file in sorted(file_ranges, key=lambda file: (file.first, file.last, file.uri)):
        if file.first >= max_arrival:
            groups.append([])
        groups[-1].append(file)
        max_arrival = max(max_arrival, file.last)
    return groups


def _pack_file_groups(
    groups: list[list[Row]], sizes: list[int], slice_bytes: float
) -> list[list[str]]:
    slices, remaining_bytes = [], 0.0
    for group, size in zip(groups, sizes):
        if size > remaining_bytes:
            slices.append([])
            remaining_bytes = slice_bytes
        slices[-1] += [file.uri for file in group]
        remaining_bytes -= size
    return slices


def _write_slices(
    df: DataFrame, folder: ManagedFolder, in_order: bool, num_batches: int
) -> list[list[str]]:
    """Repartition and write ``df`` as ``num_batches`` slices, each with one file per core."""
    cores = task_slots(df.sparkSession)
    # Salt with the source file and row index, so that even duplicate records spread across many files.
    df = df.withColumn(
        "place", F.xxhash64("_metadata.file_path", "_metadata.row_index")
    )
    if in_order:
        df = df.repartitionByRange(num_batches * cores, "arrival_ts", "place")
    else:
        df = df.repartition(num_batches * cores, "place")
    files = _written(df.drop("place"), folder)
    boundaries = sorted({len(files) * i // num_batches for i in range(num_batches + 1)})
    return [files[start:end] for start, end in zip(boundaries, boundaries[1:])]


def _written(df: DataFrame, folder: ManagedFolder) -> list[str]:
    """Write ``df`` as Parquet and return the output files sorted by partition ID."""
    df.write.parquet(folder.path)
    return sorted(
        df.sparkSession.read.schema(df.schema).parquet(folder.path).inputFiles(),
        key=_parse_partition_id,
    )


def _write_manifest(manifest: StoredPath, slices: list[list[str]]) -> None:
    """Write a manifest in Spark's file sink log format, which a stream uses instead of listing the file system.

    The file source orders files by modification time and limits batches by size. Each file's time is therefore set
    to its slice index, and the first file of each slice is given size 1, the entire byte limit of a batch.
    """
    common_fields = {
        "isDir": False,
        "blockReplication": 1,
        "blockSize": 1,
        "action": "add",
    }
    entries = [
        json.dumps(
            {
                "path": uri,
                "size": int(file_index == 0),
                "modificationTime": slice_index,
                **common_fields,
            }
        )
        for slice_index, files in enumerate(slices)
        for file_index, uri in enumerate(files)
    ]
    manifest.write_text("\n".join(["v1", *entries]))


def _parse_partition_id(file: str) -> int:
    """Parse the partition ID from a name like ``part-00017-...``. Sorting by name breaks beyond five digits."""
    return int(file.rpartition("/")[2].split("-")[1])
