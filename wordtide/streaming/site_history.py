"""Cumulative mean word length per site and minute, from collector reports that may be late or duplicated."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from wordtide.functions.clock import minute_start
from wordtide.functions.stats import mean_length
from wordtide.sinks.batches import Batch
from wordtide.sinks.tables import HourlyTable, KeyedTable
from wordtide.storage import cached
from wordtide.streaming.run import StreamRun

_COUNTERS = ("sum_length", "word_count")


def keep_site_history(reports: DataFrame, path: str, run: StreamRun) -> StreamingQuery:
    """Merge each report into :class:`SiteHistory` exactly once. A late report updates its minute and all later ones."""
    return run.for_each_batch(
        reports.select("report_id", "site", "period_ts", *_COUNTERS),
        SiteHistory(path).apply,
    )


class SiteHistory:
    """The ``history`` table and its deduplication ledger of processed reports, both stored under ``path``.

    Reports can arrive arbitrarily late, so the ledger is a table partitioned by hour rather than streaming state.
    Each batch reads only the partitions that its reports fall in.
    """

    def __init__(self, path: str):
        self.history = KeyedTable(
            f"{path}/history",
            "site string, minute_start_ms long, sum_length long, word_count long, avg_length double",
            keys=["site", "minute_start_ms"],
        )
        self._ledger = HourlyTable(
            f"{path}/merged_reports",
            "report_id long, period_ts timestamp, batch_number long",
            clock="period",
        )

    def apply(self, reports: DataFrame, batch: Batch) -> None:
        spark = reports.sparkSession
        with cached(reports.distinct()) as deduplicated:
            # Ignore ledger entries from a failed attempt at this batch so that the retry reprocesses its reports.
            processed = self._ledger.read_times_of(deduplicated).filter(
                F.col("batch_number") < batch.number
            )
            with cached(
                deduplicated.join(processed, "report_id", "left_anti")
            ) as new_reports:
                stored_history = self.history.read(
                    spark, before=batch, matching=new_reports.select("site").distinct()
                )
                self.history.merge(revise_history(stored_history, new_reports), batch)
                batch_number = F.lit(batch.number).cast("long").alias("batch_number")
                self._ledger.append(
                    new_reports.select("report_id", "period_ts", batch_number)
                )


def revise_history(stored_history: DataFrame, reports: DataFrame) -> DataFrame:
    """Return the history rows to upsert for new reports, covering each report's minute and all later ones."""
    combined = stored_history.drop("avg_length").unionByName(
        reports.select(
            "site",
            minute_start("period_ts"),
            *[F.col(name).alias(f"added_{name}") for name in _COUNTERS],
        ),
        allowMissingColumns=True,
    )
    minute_stats = combined.groupBy("site", "minute_start_ms").agg(
        *[F.max(name).alias(name) for name in _COUNTERS],
        *[F.sum(f"added_{name}").alias(f"added_{name}") for name in _COUNTERS],
    )
    # Each window partition has only one row per minute, regardless of how many reports the site sends.
    cumulative_window = Window.partitionBy("site").orderBy("minute_start_ms")
    updated_counters = [
        (
            F.coalesce(F.last(name, ignorenulls=True).over(cumulative_window), F.lit(0))
            + F.sum(f"added_{name}").over(cumulative_window)
        ).alias(name)
        for name in _COUNTERS
    ]
    updates = minute_stats.select("site", "minute_start_ms", *updated_counters).filter(
        F.col("word_count").isNotNull()
    )
    return updates.select("*", mean_length())
