"""Shared cluster storage, and the few file system operations that Spark has no Python API for.

Intermediate results are written under ``spark.checkpoint.dir``, so they survive executor loss.
"""

from __future__ import annotations

import itertools
import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from wordtide.memory import trim_native_heap
from wordtide.settings import is_single_machine, session_defaults

# Materializes a DataFrame to shared storage and returns a DataFrame that reads it back.
Store = Callable[[DataFrame], DataFrame]

# Shuffle files are not needed once a step is materialized, so clean them up without waiting for garbage collection.
_RELEASE_SHUFFLES = {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"}


class StoredPath:
    """A file or directory on any Hadoop-compatible file system that the session can access."""

    def __init__(self, spark: SparkSession, path: str):
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
        self._fs = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def uri(self) -> str:
        return self._fs.makeQualified(self._path).toString()

    def exists(self) -> bool:
        return self._fs.exists(self._path)

    def is_file(self) -> bool:
        return self._fs.isFile(self._path)

    def size(self) -> int:
        """Return the size in bytes of the file, or of all files under the directory."""
        return self._fs.getContentSummary(self._path).getLength()

    def names(self) -> list[str]:
        """List the directory's entries sorted by name, excluding those that Spark treats as hidden."""
        if not self.exists():
            return []
        names = (
            status.getPath().getName() for status in self._fs.listStatus(self._path)
        )
        return sorted(name for name in names if not name.startswith(("_", ".")))

    def make_folder(self) -> None:
        self._fs.mkdirs(self._path)

    def write_text(self, text: str) -> None:
        stream = self._fs.create(self._path, True)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def read_text(self) -> str:
        stream = self._fs.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()


class ManagedFolder(StoredPath):
    """A new directory owned by the library. This is the only kind of path that the library ever deletes.

    Its name is ``label`` plus a random suffix. ``exact`` omits the suffix and raises if the path already exists.
    """

    def __init__(
        self, spark: SparkSession, parent: str, label: str, exact: bool = False
    ):
        self.path = f"{parent.rstrip('/')}/{label}" + (
            "" if exact else f"-{uuid.uuid4().hex}"
        )
        super().__init__(spark, self.path)
        if exact and self.exists():
            raise FileExistsError(self.path)

    def remove(self) -> None:
        self._fs.delete(self._path, True)


def shared_root(spark: SparkSession) -> str:
    """Return the checkpoint directory shared by all executors. Only a single-machine session may leave it unset."""
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root:
        return root
    if not is_single_machine(spark):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="wordtide-"))
    return sc.getCheckpointDir()


def new_folder(spark: SparkSession, label: str) -> str:
    """Return a unique path in shared storage for results that the caller reads later."""
    return ManagedFolder(spark, shared_root(spark), f"wordtide-{label}").path


@contextmanager
def scratch_folder(spark: SparkSession, label: str) -> Iterator[str]:
    """Yield a unique temporary path in shared storage and delete it on exit."""
    folder = ManagedFolder(spark, shared_root(spark), f"wordtide-{label}")
    try:
        yield folder.path
    finally:
        folder.remove()


def materialize(rows: DataFrame, path: str | None = None) -> DataFrame:
    """Write ``rows`` to shared storage and return a DataFrame that reads them back.

    This truncates lineage and gives Spark accurate size statistics, so a join broadcasts the result
    only if it is below ``spark.sql.autoBroadcastJoinThreshold`` and shuffles it otherwise.
    """
    spark = rows.sparkSession
    path = path or new_folder(spark, "rows")
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


@contextmanager
def stored(rows: DataFrame) -> Iterator[DataFrame]:
    """Context manager version of :func:`materialize` that deletes the files on exit."""
    with scratch_folder(rows.sparkSession, "rows") as folder:
        yield materialize(rows, folder)


@contextmanager
def scratch_tables(spark: SparkSession, label: str) -> Iterator[Store]:
    """Yield a function to :func:`materialize` a job's intermediate tables, all of which are deleted on exit.

    The native heap is trimmed after each step, so that freed memory does not accumulate over a job with many steps.
    """

    def materialize_step(rows: DataFrame) -> DataFrame:
        table = materialize(rows, f"{folder}/{next(step_ids)}")
        trim_native_heap(spark)
        return table

    step_ids = itertools.count()
    with scratch_folder(spark, label) as folder, session_defaults(
        spark, _RELEASE_SHUFFLES
    ):
        yield materialize_step


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` in executor memory or on disk for reuse within a block, and unpersist on exit."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def read_parquet(spark: SparkSession, schema: str, paths: list[str]) -> DataFrame:
    """Recursively read all Parquet files under ``paths``. Return an empty DataFrame if there are no paths."""
    return spark.read.schema(schema).parquet(*paths, recursiveFileLookup=True)


def read_parquet_table(spark: SparkSession, schema: str, path: str) -> DataFrame:
    """Read a Parquet table, partitioned or not. Return an empty DataFrame if it does not exist yet."""
    return spark.read.schema(schema).parquet(
        *([path] if StoredPath(spark, path).exists() else [])
    )
