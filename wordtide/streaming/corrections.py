"""Top words per event-time window, published on time and corrected as late records arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from wordtide.functions.clock import overdue_ms
from wordtide.operators.ranking import prune_top_k_candidates, refresh_top_k
from wordtide.operators.words import tokenize
from wordtide.settings import (
    DEFAULT_K,
    DEFAULT_WINDOW_SECONDS,
    check_k,
    positive_duration_ms,
)
from wordtide.sinks.batches import Batch, BatchLog
from wordtide.sinks.tables import KeyedTable, SnapshotTable
from wordtide.storage import cached, stored
from wordtide.streaming.arrival_clock import (
    ArrivalClock,
    ClockAdvance,
    for_each_watermarked_batch,
)
from wordtide.streaming.run import StreamRun
from wordtide.streaming.windows import EventTimeWindows

_LIST_SCHEMA = "window_start_ms long, word string, cnt long, rnk long"
_WINDOW = ["window_start_ms"]


def keep_corrected_top_words(
    records: DataFrame,
    path: str,
    run: StreamRun,
    *,
    window_seconds: float = DEFAULT_WINDOW_SECONDS,
    k: int = DEFAULT_K,
    horizon_seconds: float | None = None,
) -> StreamingQuery:
    """Publish each event-time window's top words on time, and correct them in :class:`CorrectedTopWords`.

    A late record can move any word into the top k, so all of a window's counts stay in the state store, where a
    batch updates only the words it contains. ``horizon_seconds`` is the allowed lateness and bounds that state:
    that long after a window ends, its counts are evicted and its ranking is final.
    """
    windows = EventTimeWindows(window_seconds, lateness_seconds=horizon_seconds)
    top_words = CorrectedTopWords(path, window_seconds, k)
    arrival_clock = ArrivalClock(
        run.part("first-lists"), deadline_ms=F.lit(None).cast("long")
    )

    def process_batch(totals: DataFrame, batch: Batch) -> None:
        flagged = totals.withColumn("is_word", F.col("word").isNotNull())
        # Materialize instead of caching: a self-join misses the cache and would rerun the stateful aggregation.
        with stored(
            prune_top_k_candidates(
                flagged, k, [*_WINDOW, "is_word"], ["cnt", "on_time_cnt"]
            )
        ) as pruned:
            clock = arrival_clock.advance(
                pruned.select(F.timestamp_millis("arrival_ms").alias("arrival_ts")),
                batch,
            )
            top_words.publish_first(pruned.filter("is_word"), clock, batch)
            top_words.correct(pruned.filter("is_word"), batch)

    totals = _running_totals(records, windows, run.disorder_ms)
    on_time_deadline_ms = EventTimeWindows(window_seconds).deadline_ms()
    return for_each_watermarked_batch(
        totals, process_batch, run, records, on_time_deadline_ms, "update"
    )


def _running_totals(
    records: DataFrame, windows: EventTimeWindows, disorder_ms: int
) -> DataFrame:
    """Compute running word counts per window, over all records and over on-time records only."""
    on_time = (overdue_ms("event_ts", "arrival_ts", windows.window_ms) < 0).alias(
        "on_time"
    )
    arrival_ms = F.unix_millis("arrival_ts").alias("arrival_ms")
    lines = windows.watermarked_lines(
        records, on_time, arrival_ms, disorder_ms=disorder_ms
    )
    # Every record also emits a null word, whose aggregate row tracks the maximum arrival time.
    words = tokenize(
        lines.withColumn("line", F.explode(F.array("line", F.lit("")))),
        keep_wordless=True,
    )
    return words.groupBy(*words.drop("on_time", "arrival_ms").columns).agg(
        F.count("*").alias("cnt"),
        F.count_if("on_time").alias("on_time_cnt"),
        F.max("arrival_ms").alias("arrival_ms"),
    )


class CorrectedTopWords:
    """The initial and corrected top-k tables under ``path``.

    ``first_lists`` stores each window's ranking once, as of when arrival time reached the end of the window.
    ``current_lists`` always holds the rankings over all records processed so far.
    """

    def __init__(
        self,
        path: str,
        window_seconds: float = DEFAULT_WINDOW_SECONDS,
        k: int = DEFAULT_K,
    ):
        self._window_ms = positive_duration_ms(window_seconds)
        self._k = check_k(k)
        self.first_lists = BatchLog(f"{path}/first_lists", _LIST_SCHEMA)
        self.current_lists = KeyedTable(
            f"{path}/current_lists",
            _LIST_SCHEMA,
            keys=[*_WINDOW, "word"],
            deleted=F.col("rnk").isNull(),
        )
        self._unpublished = SnapshotTable(f"{path}/unpublished", _LIST_SCHEMA)

    def compare(self, spark: SparkSession) -> DataFrame:
        """Full outer join each window's initial and current rankings; count and rank are null for unranked words."""
        initial = self.first_lists.read(spark).toDF(
            *_WINDOW, "word", "first_cnt", "first_rnk"
        )
        current = self.current_lists.read(spark).toDF(
            *_WINDOW, "word", "final_cnt", "final_rnk"
        )
        return initial.join(current, [*_WINDOW, "word"], "full")

    def publish_first(
        self, totals: DataFrame, clock: ClockAdvance, batch: Batch
    ) -> None:
        """Merge updated on-time totals into the rankings of open windows, and publish the windows that close."""
        window_end = F.col("window_start_ms") + self._window_ms
        on_time = totals.withColumn("cnt", F.col("on_time_cnt")).filter(
            (F.col("cnt") > 0) & (window_end > clock.before_ms)
        )
        pending = self._unpublished.read(totals.sparkSession, before=batch)
        with cached(refresh_top_k(pending, on_time, self._k, _WINDOW)) as rankings:
            self.first_lists.append(rankings.filter(clock.closes(window_end)), batch)
            self._unpublished.replace(
                rankings.filter(clock.leaves_open(window_end)), batch
            )

    def correct(self, totals: DataFrame, batch: Batch) -> None:
        """Merge updated totals into the current rankings, writing only the rows that change."""
        current = self.current_lists.read(
            totals.sparkSession,
            before=batch,
            matching=totals.select(*_WINDOW).distinct(),
        )
        old = current.withColumnsRenamed({"cnt": "old_cnt", "rnk": "old_rnk"})
        # A word that drops out of the top k gets a null rank from this join, which deletes it from the table.
        joined = refresh_top_k(current, totals, self._k, _WINDOW).join(
            old, [*_WINDOW, "word"], "full"
        )
        is_unchanged = F.col("cnt").eqNullSafe(F.col("old_cnt")) & F.col(
            "rnk"
        ).eqNullSafe(F.col("old_rnk"))
        self.current_lists.merge(joined.filter(~is_unchanged), batch)
