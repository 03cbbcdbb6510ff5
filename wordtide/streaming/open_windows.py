"""Windowed word counts inside ``foreachBatch``, persisting only open windows as state for the next batch.

Use this where a streaming aggregation does not work: it has a single output, cannot follow a step that reads
stored data, and checkpoints only one watermark. This also suits backfills, where most windows open and close within
one batch and never need to be persisted. Each batch stores partial counts, which are merged when a window closes.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wordtide.functions.stats import total
from wordtide.operators.words import tokenize
from wordtide.sinks.batches import Batch
from wordtide.sinks.tables import ExpiringTable
from wordtide.streaming.arrival_clock import ClockAdvance
from wordtide.streaming.run import StreamRun


class OpenWindowStore:
    """Word count state for windows that start every ``step_ms`` and expire ``open_ms`` later in arrival time.

    The clock passed with each batch sets a record's deadline to ``deadline_ms`` after its window start, which
    defaults to the window's close time. With multiple ``sources``, each line identifies its source in a ``source``
    column, and per-source counts are also tracked as ``<source>_cnt``.
    """

    def __init__(
        self,
        run: StreamRun,
        step_ms: int,
        open_ms: int,
        deadline_ms: int | None = None,
        sources: Sequence[str] = (),
    ):
        self._step_ms = step_ms
        self._open_ms = open_ms
        self._after_deadline_ms = open_ms - (deadline_ms or open_ms)
        self._closing_ms = F.col("window_start_ms") + open_ms
        self._tallies = {"cnt": F.lit(1)} | {
            f"{name}_cnt": F.when(F.col("source") == name, 1) for name in sources
        }
        schema = ", ".join(
            [
                "window_start_ms long",
                "word string",
                *(f"{name} long" for name in self._tallies),
            ]
        )
        self._carried = ExpiringTable(
            f"{run.checkpoint}/open-windows", schema, self._closing_ms
        )

    def closing_count(self, clock: ClockAdvance) -> int:
        """Return the number of windows closed by this clock advance, including empty ones."""
        return (clock.now_ms - self._open_ms) // self._step_ms - (
            clock.before_ms - self._open_ms
        ) // self._step_ms

    def add(
        self, lines: DataFrame, clock: ClockAdvance, batch: Batch
    ) -> DataFrame | None:
        """Add a batch of ``(window_start_ms, line)`` rows and return the final counts of the windows it closes.

        Returns None if no window closes. Window filters are pushed down ahead of tokenization, so each line is
        tokenized only once: either for a closing window or for one that stays open.
        """
        counts = self.add_and_merge(lines, clock, batch)
        return None if counts is None else counts.filter(clock.closes(self._closing_ms))

    def add_and_merge(
        self, lines: DataFrame, clock: ClockAdvance, batch: Batch
    ) -> DataFrame | None:
        """Like :meth:`add`, but return the running counts of all windows that were open before the batch."""
        words = tokenize(lines).withColumns(self._tallies)
        expiry_range_ms = clock.deadlines_ms and [
            ms + self._after_deadline_ms for ms in clock.deadlines_ms
        ]
        self._carried.add(self._merged(words), expiry_range_ms, clock.now_ms, batch)
        if not self.closing_count(clock):
            return None
        return self._merged(
            words.unionByName(
                self._carried.read(lines.sparkSession, batch), allowMissingColumns=True
            )
        )

    def _merged(self, partial_counts: DataFrame) -> DataFrame:
        return partial_counts.groupBy("window_start_ms", "word").agg(
            *map(total, self._tallies)
        )
