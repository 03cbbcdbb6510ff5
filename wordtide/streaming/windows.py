"""Streaming windowed word counts. Each window's final counts are emitted once, when it closes.

The watermark is always driven by ``arrival_ts``. Event time may determine a record's window, but never
when a window closes: a single record timestamped a year in the future would make all others late.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from wordtide.functions import ColumnOrName
from wordtide.functions.clock import overdue_ms, window_start
from wordtide.functions.text import concat_raw_text
from wordtide.operators.records import raw_lines
from wordtide.operators.words import count_words, record_words, tokenize
from wordtide.settings import (
    DEFAULT_WINDOW_SECONDS,
    non_negative_duration_ms,
    positive_duration_ms,
)
from wordtide.sinks.batches import Batch
from wordtide.storage import cached
from wordtide.streaming.arrival_clock import ArrivalClock, for_each_watermarked_batch
from wordtide.streaming.open_windows import OpenWindowStore
from wordtide.streaming.run import StreamRun


def with_arrival_watermark(records: DataFrame, disorder_ms: int = 0) -> DataFrame:
    """Add a watermark on ``arrival_ts``. Apply before tokenizing so records with no words also advance it.

    Watermarks start at the Unix epoch. An earlier arrival fails the job rather than being dropped as late.
    """
    pre_epoch_error = F.raise_error(
        F.lit("a record arrived before 1970, which a watermark cannot handle")
    )
    validated_ts = F.when(F.unix_micros("arrival_ts") < 0, pre_epoch_error).otherwise(
        F.col("arrival_ts")
    )
    return records.withColumn("arrival_ts", validated_ts).withWatermark(
        "arrival_ts", f"{disorder_ms} milliseconds"
    )


def window_bounds() -> list[Column]:
    """Return the bounds of Spark's ``window`` column as ``window_start_ms`` and ``window_end_ms``."""
    return [
        F.unix_millis(f"window.{bound}").alias(f"window_{bound}_ms")
        for bound in ("start", "end")
    ]


@dataclass(frozen=True)
class ArrivalWindows:
    """Tumbling arrival-time windows that accept every record and close at the window end."""

    window_seconds: float = DEFAULT_WINDOW_SECONDS
    include_key: bool = True

    @property
    def window_ms(self) -> int:
        return positive_duration_ms(self.window_seconds)

    @property
    def open_ms(self) -> int:
        """The time from a window's start until it closes."""
        return self.window_ms

    def deadline_ms(self) -> Column:
        """Return the close time of each record's window."""
        return window_start("arrival_ts", self.window_ms) + self.open_ms

    def lines(self, records: DataFrame, *extra_cols: ColumnOrName) -> DataFrame:
        """Select ``extra_cols`` plus each record's ``window_start_ms`` and ``line``."""
        return raw_lines(
            records,
            *extra_cols,
            window_start("arrival_ts", self.window_ms),
            include_key=self.include_key,
        )

    def words(self, records: DataFrame, disorder_ms: int = 0) -> DataFrame:
        """Return one row per ``word`` with its watermarked ``window``."""
        window = F.window("arrival_ts", f"{self.window_ms} milliseconds")
        return record_words(
            with_arrival_watermark(records, disorder_ms),
            window,
            include_key=self.include_key,
        )

    def counts(self, records: DataFrame, disorder_ms: int = 0) -> DataFrame:
        """Build the streaming aggregation that counts words per window."""
        counts_df = count_words(self.words(records, disorder_ms))
        return counts_df.select(
            F.unix_millis("window.start").alias("window_start_ms"), "word", "cnt"
        )


@dataclass(frozen=True)
class EventTimeWindows:
    """Tumbling event-time windows with limits on lateness and producer clock skew.

    lateness_seconds: allowed lateness after the window end. None keeps windows open indefinitely.
    max_ahead_seconds: how far event time may be ahead of arrival time. None disables the check.

    Whether a record is accepted depends only on its own two timestamps, not on batching or other records.
    """

    window_seconds: float = DEFAULT_WINDOW_SECONDS
    lateness_seconds: float | None = 0
    max_ahead_seconds: float | None = None

    @property
    def window_ms(self) -> int:
        return positive_duration_ms(self.window_seconds)

    @property
    def open_ms(self) -> int:
        """The time from a window's start until it closes."""
        return self.window_ms + self._wait_ms()

    def refusal(self) -> Column:
        """Return each record's rejection reason (``unstamped``, ``ahead`` or ``late``), or null if accepted."""
        reason = F.when(F.col("event_ts").isNull(), "unstamped")
        if self.max_ahead_seconds is not None:
            skew_micros = F.unix_micros("event_ts") - F.unix_micros("arrival_ts")
            max_skew_micros = 1000 * non_negative_duration_ms(
                self.max_ahead_seconds, "max_ahead_seconds"
            )
            reason = reason.when(skew_micros > max_skew_micros, "ahead")
        if self.lateness_seconds is not None:
            reason = reason.when(
                overdue_ms("event_ts", "arrival_ts", self.window_ms) >= self._wait_ms(),
                "late",
            )
        return reason

    def deadline_ms(self) -> Column:
        """Return the close time of each record's window, or null if the record is rejected."""
        return F.when(
            self.refusal().isNull(),
            window_start("event_ts", self.window_ms) + self.open_ms,
        )

    def lines(self, records: DataFrame, *extra_cols: ColumnOrName) -> DataFrame:
        """Select ``extra_cols`` plus each record's ``window_start_ms`` and ``line``.

        Rejected records are kept with a null ``line`` because their arrival must still advance the watermark.
        """
        line = F.when(
            self.refusal().isNull(), concat_raw_text("record_key", "record_value")
        ).alias("line")
        return records.select(
            *extra_cols, window_start("event_ts", self.window_ms), line
        )

    def watermarked_lines(
        self, records: DataFrame, *extra_cols: ColumnOrName, disorder_ms: int = 0
    ) -> DataFrame:
        """Return :meth:`lines`, adding a watermarked ``closes_at`` grouping key if lateness is bounded."""
        if self.lateness_seconds is None:
            return self.lines(records, *extra_cols)
        watermarked_df = with_arrival_watermark(records, disorder_ms)
        # Spark finalizes a group when the watermark passes the grouping key that has the watermark
        # metadata. Copying that metadata to closes_at lets the arrival watermark close event-time windows.
        closes_at = F.timestamp_millis(
            window_start("event_ts", self.window_ms) + self.open_ms
        ).alias("closes_at", metadata=watermarked_df.schema["arrival_ts"].metadata)
        return self.lines(watermarked_df, *extra_cols, closes_at)

    def counts(self, records: DataFrame, disorder_ms: int = 0) -> DataFrame:
        """Build the streaming aggregation that counts words per window over accepted records."""
        return count_words(
            tokenize(self.watermarked_lines(records, disorder_ms=disorder_ms))
        ).drop("closes_at")

    def _wait_ms(self) -> int:
        return non_negative_duration_ms(self.lateness_seconds, "lateness_seconds")


def on_window_close(
    records: DataFrame,
    windows: ArrivalWindows | EventTimeWindows,
    run: StreamRun,
    handler: Callable[[DataFrame, Batch], None],
) -> StreamingQuery:
    """Start a query that calls ``handler`` with ``(window_start_ms, word, cnt)`` for the windows each batch closes.

    In live mode, a window spans many micro-batches, so its counts are kept in the state store. In backlog mode,
    a batch spans many windows, and round-tripping every count through the state store would double the work.
    """
    mode = "backlog" if run.backlog else "live"
    if run.pinned(records.sparkSession, "windows", mode) != mode:
        raise ValueError(
            f"{run.checkpoint} was not started as a {mode} run and cannot become one"
        )
    if not run.backlog:
        counts_df = windows.counts(records, run.disorder_ms)
        return for_each_watermarked_batch(
            counts_df, handler, run, records, windows.deadline_ms()
        )

    clock = ArrivalClock(run, windows.deadline_ms())
    window_store = OpenWindowStore(run, windows.window_ms, windows.open_ms)

    def process_batch(batch_df: DataFrame, batch: Batch) -> None:
        with cached(batch_df):
            if closed_counts_df := window_store.add(
                windows.lines(batch_df), clock.advance(batch_df, batch), batch
            ):
                handler(closed_counts_df, batch)

    return run.for_each_batch(records, process_batch)
