"""Parquet tables maintained by a stream: snapshot, keyed (upsert), expiring and hourly partitioned tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wordtide.functions.clock import utc_date, utc_hour
from wordtide.operators.joins import join_null_safe
from wordtide.sinks.batches import Batch, BatchLog, BatchMetadataStore
from wordtide.storage import StoredPath, read_parquet, read_parquet_table

# Maximum number of keys pushed down to a Parquet scan as an IN list. Larger sets use a min/max range filter.
_MAX_PUSHED_KEYS = 1000

# Number of compaction levels, each with larger segments. The last is reached after millions of batches.
_MERGED_LEVELS = 5

# Superseded versions are retained for this many batches, so that in-flight reads can finish.
_RETAINED_BATCHES = 10


class SnapshotTable:
    """A table that is fully replaced on each write, such as a leaderboard."""

    def __init__(self, path: str, schema: str):
        self._versions = BatchLog(path, schema)

    def read(self, spark: SparkSession, before: Batch | None = None) -> DataFrame:
        """Read the latest snapshot, or the snapshot as of the start of batch ``before``."""
        return self._versions.read_last(spark, before)

    def replace(self, df: DataFrame, batch: Batch) -> None:
        previous_batches = list(self._versions.folders(df.sparkSession, before=batch))
        self._versions.add_version(df, batch)
        if len(previous_batches) > _RETAINED_BATCHES:
            self._versions.expire(before=previous_batches[-_RETAINED_BATCHES])


class KeyedTable:
    """A table with one row per key that supports upserts and deletes.

    Each batch writes only its changed rows, as one segment. Every ``compact_after`` segments are compacted into one
    at the next level, so a row is rewritten a logarithmic number of times. Segments are sorted by key, which
    enables data skipping on lookups.

    ``combine`` lists the aggregates that merge a key's rows into one, such as sums of increments. By default
    the row from the latest batch is kept. A merged row that matches ``deleted`` is treated as a tombstone.
    """

    def __init__(
        self,
        path: str,
        schema: str,
        keys: Sequence[str],
        combine: Sequence[Column] = (),
        deleted: Column | None = None,
        compact_after: int = 20,
    ):
        self._schema = f"{schema}, batch_number long"
        self._keys = list(keys)
        self._combine = list(combine)
        self._deleted = deleted
        self._compact_after = compact_after
        level_names = [
            "changes",
            *(f"merged-{level + 1}" for level in range(_MERGED_LEVELS)),
        ]
        self._levels = [
            BatchLog(f"{path}/{name}", self._schema) for name in level_names
        ]

    def read(
        self,
        spark: SparkSession,
        before: Batch | None = None,
        matching: DataFrame | None = None,
    ) -> DataFrame:
        """Read the current rows, or the rows as of the start of batch ``before``.

        ``matching`` restricts the scan to the given keys. It must hold the first key column and may hold others.
        """
        df = self._rows_of(spark, self._parts(spark, before))
        if matching is not None:
            candidates_df = df.filter(_pushdown_predicate(matching, self._keys[0]))
            df = join_null_safe(candidates_df, matching, matching.columns, "left_semi")
        return self._without_deleted(self._fold(df)).drop("batch_number")

    def merge(self, changes_df: DataFrame, batch: Batch | None = None) -> None:
        """Apply a batch's changes, at most one row per key. Reapplying the same batch is a no-op.

        ``batch`` may be omitted if the changes are idempotent, in which case the table is not tied to a checkpoint.
        """
        spark = changes_df.sparkSession
        batch = batch or Batch(
            "any",
            max((prev.number for prev in self._levels[0].folders(spark)), default=-1)
            + 1,
        )
        segments = self._parts(spark, before=batch)
        versioned_df = changes_df.withColumn("batch_number", F.lit(batch.number))
        self._levels[0].add_version(
            versioned_df.sortWithinPartitions(*self._keys), batch
        )
        for level_idx, (level, next_level) in enumerate(
            zip(self._levels, self._levels[1:])
        ):
            segments[level_idx][batch] = f"{level.path}/{batch.folder_name()}"
            if len(segments[level_idx]) < self._compact_after:
                break
            compacted_df = self._fold(
                self._rows_of(spark, [segments[level_idx]]).repartitionByRange(
                    *self._keys
                )
            )
            if not any(segments[level_idx + 1 :]):
                compacted_df = self._without_deleted(compacted_df)
            next_level.add_version(
                compacted_df.sortWithinPartitions(*self._keys), batch
            )
            level.expire(before=min(segments[level_idx]))

    def _parts(
        self, spark: SparkSession, before: Batch | None
    ) -> list[dict[Batch, str]]:
        """Return each level's segment folders that are not yet compacted into a higher level."""
        levels = [level.folders(spark, before) for level in self._levels]
        return [
            {
                batch: folder
                for batch, folder in level.items()
                if not next_level or batch > max(next_level)
            }
            for level, next_level in zip(levels, [*levels[1:], {}])
        ]

    def _rows_of(
        self, spark: SparkSession, segments: list[dict[Batch, str]]
    ) -> DataFrame:
        return read_parquet(
            spark,
            self._schema,
            [folder for level in segments for folder in level.values()],
        )

    def _fold(self, df: DataFrame) -> DataFrame:
        value_cols = [
            name for name in df.columns if name not in (*self._keys, "batch_number")
        ]
        agg_exprs = self._combine or [
            F.max_by(name, "batch_number").alias(name) for name in value_cols
        ]
        return df.groupBy(*self._keys).agg(
            *agg_exprs, F.max("batch_number").alias("batch_number")
        )

    def _without_deleted(self, df: DataFrame) -> DataFrame:
        return df if self._deleted is None else df.filter(~self._deleted)


def _pushdown_predicate(keys_df: DataFrame, name: str) -> Column:
    """Build a Parquet pushdown predicate that matches at least all values of column ``name`` in ``keys_df``."""
    keys = [
        key
        for (key,) in keys_df.select(name)
        .distinct()
        .limit(_MAX_PUSHED_KEYS + 1)
        .collect()
    ]
    if len(keys) > _MAX_PUSHED_KEYS:
        return (
            F.col(name).between(*keys_df.agg(F.min(name), F.max(name)).first())
            | F.col(name).isNull()
        )
    return F.col(name).isin([key for key in keys if key is not None]) | (
        F.col(name).isNull() & F.lit(None in keys)
    )


class ExpiringTable:
    """Streaming state whose rows expire at their ``due_ms``. Every micro-batch must call :meth:`add`.

    Each batch writes its rows as one segment. An existing segment is not rewritten until some of its rows expire.
    """

    def __init__(self, path: str, schema: str, due_ms: Column):
        self._parts = BatchLog(path, schema)
        self._due_ms = due_ms
        # One entry per segment: [batch number, earliest expiry time, latest expiry time].
        self._index = BatchMetadataStore(f"{path}/index")

    def read(self, spark: SparkSession, before: Batch) -> DataFrame:
        """Read the rows that had not expired at the start of batch ``before``."""
        return self._rows_of(spark, self._index.before(spark, before), before.writer)

    def add(
        self,
        df: DataFrame,
        expiry_range_ms: Sequence[int] | None,
        now_ms: int,
        batch: Batch,
    ) -> None:
        """Add ``df``, whose rows (if any) expire within ``expiry_range_ms``, and evict rows expired by ``now_ms``."""
        spark = df.sparkSession
        entries = self._index.before(spark, batch)
        retained = [entry for entry in entries if entry[1] > now_ms]
        partially_expired = [
            entry for entry in entries if entry[1] <= now_ms < entry[2]
        ]
        bounds_ms = [
            *(expiry_range_ms or ()),
            *(ms for _, *range_ms in partially_expired for ms in range_ms),
        ]
        if max(bounds_ms, default=now_ms) > now_ms:
            df = df.unionByName(self._rows_of(spark, partially_expired, batch.writer))
            self._parts.add_version(df.filter(self._due_ms > now_ms), batch)
            retained.append(
                [batch.number, max(min(bounds_ms), now_ms + 1), max(bounds_ms)]
            )
        self._index.write(spark, batch, retained)
        self._parts.expire(
            before=Batch(
                batch.writer, min((entry[0] for entry in entries), default=batch.number)
            )
        )

    def _rows_of(self, spark: SparkSession, entries: list, writer_id: str) -> DataFrame:
        folders = [
            f"{self._parts.path}/{Batch(writer_id, batch_number).folder_name()}"
            for batch_number, *_ in entries
        ]
        return read_parquet(spark, self._parts.schema, folders)


class HourlyTable:
    """An append-only table partitioned by the UTC date and hour of its ``<clock>_ts`` column."""

    def __init__(self, path: str, schema: str, clock: str):
        self._path = path.rstrip("/")
        self._timestamp = f"{clock}_ts"
        self._date = f"{clock}_date"
        self._hour = f"{clock}_hour"
        self._schema = schema

    def append(self, df: DataFrame) -> None:
        self._with_hour(df).write.partitionBy(self._date, self._hour).mode(
            "append"
        ).parquet(self._path)

    def read(self, spark: SparkSession) -> DataFrame:
        """Read all rows, including the date and hour columns that enable partition pruning."""
        return read_parquet_table(
            spark, f"{self._schema}, {self._date} date, {self._hour} long", self._path
        )

    def read_hours_of(self, df: DataFrame) -> DataFrame:
        """Read the hourly partitions that cover the timestamps in ``df``, without listing any others."""
        spark = df.sparkSession
        partitions = (
            self._with_hour(df)
            .select(F.col(self._date).cast("string"), self._hour)
            .distinct()
            .collect()
        )
        folders = [
            f"{self._path}/{self._date}={date}/{self._hour}={hour}"
            for date, hour in partitions
        ]
        return read_parquet(
            spark,
            self._schema,
            [path for path in folders if StoredPath(spark, path).exists()],
        )

    def read_times_of(self, df: DataFrame) -> DataFrame:
        """Read the same partitions as :meth:`read_hours_of`, filtered to the timestamp range of ``df``."""
        micros = F.unix_micros(self._timestamp)
        bounds = df.agg(F.min(micros), F.max(micros)).first()
        min_ts, max_ts = (F.timestamp_micros(F.lit(bound or 0)) for bound in bounds)
        return self.read_hours_of(df).filter(
            F.col(self._timestamp).between(min_ts, max_ts)
        )

    def _with_hour(self, df: DataFrame) -> DataFrame:
        epoch_ms = F.unix_millis(self._timestamp)
        return df.withColumns(
            {self._date: utc_date(epoch_ms), self._hour: utc_hour(epoch_ms)}
        )
