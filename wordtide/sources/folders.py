"""Batch and streaming sources for folders of Parquet and plain text files."""

from __future__ import annotations

from contextlib import AbstractContextManager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from wordtide.functions.text import split_lines, decode_utf8
from wordtide.settings import session_defaults, task_slots
from wordtide.sources.tables import RECORD_SCHEMA
from wordtide.storage import StoredPath

# Input bytes per core in each micro-batch, unless files_per_batch is set.
BATCH_BYTES_PER_CORE = 128 << 20

# By default Spark skips files a week older than the newest it has seen, which would miss a copied-in backlog.
_ANY_FILE_AGE = "365000d"

_WHOLE_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length long, content binary"
)


def file_stream_reader(
    spark: SparkSession, files_per_batch: int | None = None
) -> DataStreamReader:
    """Create a stream reader that processes each file once, oldest first, in micro-batches of bounded size."""
    reader = spark.readStream.option("recursiveFileLookup", True).option(
        "maxFileAge", _ANY_FILE_AGE
    )
    if files_per_batch is not None:
        # Spark truncates a batch at the end of its cached file listing, so cache a multiple of the batch size.
        return reader.options(
            maxFilesPerTrigger=files_per_batch, maxCachedFiles=1000 * files_per_batch
        )
    return reader.option("maxBytesPerTrigger", BATCH_BYTES_PER_CORE * task_slots(spark))


def tune_for_small_files(spark: SparkSession) -> AbstractContextManager[None]:
    """Return a context manager that tunes the session for streaming many small files.

    Spark would otherwise launch one listing task per file and read at most 32 files per task.
    """
    defaults = {
        "spark.sql.sources.parallelPartitionDiscovery.parallelism": str(
            task_slots(spark)
        ),
        "spark.sql.files.openCostInBytes": "256k",
    }
    return session_defaults(spark, defaults)


@dataclass(frozen=True)
class ParquetFolder:
    """A Parquet source that reads a folder recursively, or a single file. Defaults to the topic record schema."""

    path: str
    schema: str = RECORD_SCHEMA
    files_per_batch: int | None = None

    def read(self, spark: SparkSession) -> DataFrame:
        return (
            spark.read.schema(self.schema)
            .option("recursiveFileLookup", True)
            .parquet(self.path)
        )

    def read_stream(self, spark: SparkSession) -> DataFrame:
        path = self.path
        if StoredPath(spark, path).is_file():
            # A file stream requires a directory or a glob, so use a glob that matches only this file.
            path = f"{path[:-1]}[{path[-1]}]"
        return (
            file_stream_reader(spark, self.files_per_batch)
            .schema(self.schema)
            .parquet(path)
        )


@dataclass(frozen=True)
class TextFolder:
    """A text source that reads ``path`` recursively into a ``line`` column. Large files are read in parallel.

    With ``whole_files``, a stream loads each file in full and then splits it into lines. This is faster for many
    small files, as Spark's line reader copies the entire Hadoop configuration per file. Every file must then be
    uncompressed and fit in a task's memory, and invalid UTF-8 is replaced with U+FFFD.
    """

    path: str
    files_per_batch: int | None = None
    whole_files: bool = False

    def read(self, spark: SparkSession) -> DataFrame:
        return spark.read.text(self.path, recursiveFileLookup=True).toDF("line")

    def read_stream(self, spark: SparkSession) -> DataFrame:
        reader = file_stream_reader(spark, self.files_per_batch)
        if not self.whole_files:
            return reader.text(self.path).toDF("line")
        files_df = (
            reader.format("binaryFile").schema(_WHOLE_FILE_SCHEMA).load(self.path)
        )
        # Strip a leading byte order mark to match Spark's line reader.
        text = F.regexp_replace(decode_utf8("content"), r"\A\uFEFF", "")
        return files_df.select(F.explode(split_lines(text)).alias("line"))

    def read_files(self, spark: SparkSession) -> DataFrame:
        """Read one row per file, using the ``text_files`` schema. ``file_id`` is a hash of the file path."""
        files_df = (
            spark.read.format("binaryFile")
            .option("recursiveFileLookup", True)
            .load(self.path)
        )
        return files_df.select(
            F.xxhash64("path").alias("file_id"),
            F.col("path").alias("file_path"),
            F.col("modificationTime").alias("modified_ts"),
            F.col("content").alias("file_bytes"),
        )
