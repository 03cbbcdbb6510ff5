"""Arrival-time watermark tracking and late record detection."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from wordtide.sinks.batches import Batch, BatchLog, BatchMetadataStore
from wordtide.sources.replay import END_OF_INPUT_MS
from wordtide.sources.tables import RECORD_SCHEMA
from wordtide.storage import cached
from wordtide.streaming.run import StreamRun

_MIN_ARRIVAL_MS = -END_OF_INPUT_MS


class OutOfOrderError(RuntimeError):
    """Raised when the input exceeds the run's out-of-order tolerance, so the results would miss records."""


@dataclass(frozen=True)
class ClockAdvance:
    """The watermark before and after a batch, and the min and max deadline of its records, if any."""

    before_ms: int
    now_ms: int
    deadlines_ms: tuple[int, int] | None

    def closes(self, closing_ms: Column) -> Column:
        return (closing_ms > self.before_ms) & (closing_ms <= self.now_ms)

    def leaves_open(self, closing_ms: Column) -> Column:
        return closing_ms > self.now_ms


def late_records_log(run: StreamRun) -> BatchLog:
    """Return the log of records that the run read after their window had closed."""
    return BatchLog(run.late_path or f"{run.checkpoint}/late-records", RECORD_SCHEMA)


class ArrivalClock:
    """A checkpointed watermark: the maximum arrival time seen, minus the run's out-of-order tolerance.

    ``deadline_ms`` is the time by which a record must be read to be fully counted; null means no deadline. A late
    record goes to :func:`late_records_log`, or fails a catch-up run that has no ``late_path``. ``lagging`` checks
    lateness against the watermark from one batch earlier, as Spark does.

    With multiple ``sources``, each row identifies its source in a ``source`` column, and the watermark follows the
    slowest source. It never decreases, even if a later run raises the out-of-order tolerance.
    """

    def __init__(
        self,
        run: StreamRun,
        deadline_ms: Column,
        sources: Sequence[str] = (),
        lagging: bool = False,
    ):
        self._run = run
        self._deadline_ms = deadline_ms
        self._lagging = lagging
        self._readings = BatchMetadataStore(f"{run.checkpoint}/arrival-clock")
        arrival_ms = F.unix_millis("arrival_ts")
        self._arrivals = [
            F.when(F.col("source") == source, arrival_ms) for source in sources
        ] or [arrival_ms]

    def advance(self, records: DataFrame, batch: Batch) -> ClockAdvance:
        """Advance the watermark using the batch's ``arrival_ts`` values. Idempotent across batch retries."""
        spark = records.sparkSession
        deadline_ms = self._deadline_ms
        initial_state = [_MIN_ARRIVAL_MS] * (2 + len(self._arrivals))
        lagged_watermark_ms, prev_watermark_ms, *max_arrivals_ms = (
            self._readings.before(spark, batch) or initial_state
        )
        is_late = deadline_ms <= (
            lagged_watermark_ms if self._lagging else prev_watermark_ms
        )
        late_count, min_ms, max_ms, *batch_max_ms = records.agg(
            F.count_if(is_late),
            F.min(deadline_ms),
            F.max(deadline_ms),
            *map(F.max, self._arrivals),
        ).first()
        if late_count:
            self._set_aside(records.filter(is_late), late_count, batch)
        max_arrivals_ms = [
            old if new is None else max(old, new)
            for old, new in zip(max_arrivals_ms, batch_max_ms)
        ]
        watermark_ms = max(
            prev_watermark_ms, min(max_arrivals_ms) - self._run.disorder_ms
        )
        self._readings.write(
            spark, batch, [prev_watermark_ms, watermark_ms, *max_arrivals_ms]
        )
        return ClockAdvance(
            prev_watermark_ms,
            watermark_ms,
            None if min_ms is None else (min_ms, max_ms),
        )

    def _set_aside(self, late_records: DataFrame, count: int, batch: Batch) -> None:
        if self._run.catch_up and not self._run.late_path:
            raise OutOfOrderError(
                f"batch {batch.number} holds {count} records whose windows have closed. Replay the input in order, "
                "start again with more disorder_seconds, or give a late_path to set such records aside"
            )
        late_records_log(self._run).append(late_records, batch)


def for_each_watermarked_batch(
    results: DataFrame,
    handler: Callable[[DataFrame, Batch], None],
    run: StreamRun,
    records: DataFrame,
    deadline_ms: Column,
    output_mode: str = "append",
) -> StreamingQuery:
    """Start a query over ``results``, an aggregation of ``records`` in which Spark would silently drop late data.

    Unless the input is known to be ordered, it is unioned into each batch so :class:`ArrivalClock` can check lateness.
    """
    if run.in_order:
        return run.for_each_batch(results, handler, output_mode)
    clock = ArrivalClock(run, deadline_ms, lagging=output_mode == "append")

    def process_batch(batch_df: DataFrame, batch: Batch) -> None:
        with cached(batch_df):
            clock.advance(batch_df.select("record.*"), batch)
            handler(
                batch_df.filter(F.col("result").isNotNull()).select("result.*"), batch
            )

    results = results.select(F.struct("*").alias("result"))
    records = records.select(F.struct("*").alias("record"))
    return run.for_each_batch(
        results.unionByName(records, allowMissingColumns=True),
        process_batch,
        output_mode,
    )
