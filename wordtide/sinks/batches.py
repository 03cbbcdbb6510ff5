"""Exactly-once Parquet output for ``foreachBatch``.

Spark may retry a micro-batch after a failure, so each batch is written to a folder named after its number and
then committed with a marker file. A retry writes nothing if the marker exists, and adds only the missing rows if
the folder exists without it. No files are renamed, so the guarantee also holds on object stores.
"""

from __future__ import annotations

import json
import time
import uuid
from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from wordtide.storage import ManagedFolder, StoredPath, cached, read_parquet

_PREFIX = "batch-"
_COMMIT_MARKER = "_COMMITTED"


def new_writer_id() -> str:
    """Generate a unique ID for a sequence of batches. IDs sort by creation time."""
    return f"{time.time_ns():020d}{uuid.uuid4().hex[:8]}"


class Batch(NamedTuple):
    """A micro-batch identifier. Includes the writer ID because batch numbers restart with each new checkpoint."""

    writer: str
    number: int

    @classmethod
    def single(cls) -> Batch:
        """Create the identifier for the only batch of a non-streaming job."""
        return cls(new_writer_id(), 0)

    @classmethod
    def from_folder_name(cls, name: str) -> Batch:
        writer_id, _, batch_number = name.removeprefix(_PREFIX).rpartition("-")
        return cls(writer_id, int(batch_number))

    def folder_name(self) -> str:
        return f"{_PREFIX}{self.writer}-{self.number:010d}"


class BatchMetadataStore:
    """A store for small metadata passed from one micro-batch to the next. Reads and writes trigger no Spark job.

    Only the latest batch is ever retried, so alternating between two files is sufficient.
    """

    def __init__(self, path: str):
        self._path = path

    def write(self, spark: SparkSession, batch: Batch, metadata: list) -> None:
        StoredPath(spark, f"{self._path}/{batch.number % 2}.json").write_text(
            json.dumps(metadata)
        )

    def before(self, spark: SparkSession, batch: Batch) -> list:
        """Return the previous batch's metadata, or an empty list for the first batch."""
        if not batch.number:
            return []
        return json.loads(
            StoredPath(spark, f"{self._path}/{(batch.number - 1) % 2}.json").read_text()
        )


class BatchLog:
    """A folder with one subfolder of Parquet files per batch.

    A retried batch must contain the same rows. ``add_audit_cols`` adds columns that may differ, such as write time.
    """

    def __init__(
        self,
        path: str,
        schema: str,
        add_audit_cols: Callable[[DataFrame], DataFrame] = lambda df: df,
    ):
        self.path = path.rstrip("/")
        self.schema = schema
        self._stamp = add_audit_cols
        self._written: dict[Batch, ManagedFolder] = {}

    def append(self, df: DataFrame, batch: Batch) -> None:
        """Append the batch's rows permanently. Empty batches are skipped."""
        with cached(self._own_columns(df)) as df:
            if not df.isEmpty():
                self._commit(df, batch)

    def add_version(self, df: DataFrame, batch: Batch) -> None:
        """Write the batch, even if empty, as a version that :meth:`expire` may remove later."""
        if folder := self._commit(self._own_columns(df), batch):
            self._written[batch] = folder

    def expire(self, before: Batch) -> None:
        """Remove versions older than ``before`` that this instance wrote. Versions from earlier runs are retained."""
        for batch in [batch for batch in self._written if batch < before]:
            self._written.pop(batch).remove()

    def folders(
        self, spark: SparkSession, before: Batch | None = None
    ) -> dict[Batch, str]:
        """Return the committed batches and their folders, oldest first.

        Pass ``before`` when a stream reads its own earlier output: it excludes anything committed by a failed
        attempt at that batch, and raises ``ValueError`` for output written under another checkpoint.
        """
        names = [
            name
            for name in StoredPath(spark, self.path).names()
            if name.startswith(_PREFIX)
        ]
        folders = {
            Batch.from_folder_name(name): f"{self.path}/{name}" for name in names
        }
        # A writer commits batches sequentially, so only its last batch can be missing the commit marker.
        for last_batch in {batch.writer: batch for batch in folders}.values():
            if not StoredPath(
                spark, f"{folders[last_batch]}/{_COMMIT_MARKER}"
            ).exists():
                del folders[last_batch]
        if before is None:
            return folders
        if any(batch.writer != before.writer for batch in folders):
            raise ValueError(
                f"{self.path} belongs to another checkpoint; resume that one or use a new folder"
            )
        return {batch: folder for batch, folder in folders.items() if batch < before}

    def read(self, spark: SparkSession) -> DataFrame:
        return read_parquet(spark, self.schema, list(self.folders(spark).values()))

    def read_last(self, spark: SparkSession, before: Batch | None = None) -> DataFrame:
        """Read only the latest committed batch."""
        return read_parquet(
            spark, self.schema, list(self.folders(spark, before).values())[-1:]
        )

    def _own_columns(self, df: DataFrame) -> DataFrame:
        return df.to(
            StructType(
                [
                    field
                    for field in StructType.fromDDL(self.schema)
                    if field.name in df.columns
                ]
            )
        )

    def _commit(self, df: DataFrame, batch: Batch) -> ManagedFolder | None:
        """Write and commit the batch idempotently. Return its folder if this attempt created it."""
        spark = df.sparkSession
        batch_path = f"{self.path}/{batch.folder_name()}"
        marker = StoredPath(spark, f"{batch_path}/{_COMMIT_MARKER}")
        if marker.exists():
            # A stateful stream only saves its state when the batch is evaluated, so force it with a no-op write.
            df.write.format("noop").mode("append").save()
            return None
        if is_retry := StoredPath(spark, batch_path).exists():
            df = df.exceptAll(
                read_parquet(spark, self.schema, [batch_path]).select(*df.columns)
            )
            folder = ManagedFolder(spark, batch_path, "rest")
        else:
            folder = ManagedFolder(spark, self.path, batch.folder_name(), exact=True)
        self._stamp(df).write.parquet(folder.path)
        marker.write_text("")
        return None if is_retry else folder
