"""Sessionize records by sender and compute word statistics for each session."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from wordtide.functions.stats import mean_length
from wordtide.operators.lengths import line_stats, line_stats_aggregates
from wordtide.operators.records import raw_lines
from wordtide.settings import positive_duration_ms
from wordtide.sinks.batches import Batch, BatchLog
from wordtide.streaming.arrival_clock import for_each_watermarked_batch
from wordtide.streaming.run import StreamRun
from wordtide.streaming.windows import with_arrival_watermark


def session_log(path: str) -> BatchLog:
    return BatchLog(
        path,
        "key_hex string, first_ms long, last_ms long, row_count long, word_count long, avg_length double, "
        "longest_word string",
    )


def store_key_sessions(
    records: DataFrame, path: str, run: StreamRun, *, gap_seconds: float = 60
) -> StreamingQuery:
    """Append each session to :func:`session_log` once its sender has been inactive for more than ``gap_seconds``.

    Records with a null key have no sender and produce no session.
    """
    gap_ms = positive_duration_ms(gap_seconds, "gap_seconds")
    truncated_to_ms = records.withColumn(
        "arrival_ts", F.timestamp_millis(F.unix_millis("arrival_ts"))
    )
    # A record exactly one gap after the previous one is still in the session, so delay the watermark by 1 ms.
    watermarked = with_arrival_watermark(truncated_to_ms, run.disorder_ms + 1)
    arrival_ms = F.unix_millis("arrival_ts").alias("arrival_ms")
    lines = raw_lines(
        watermarked, "record_key", "arrival_ts", arrival_ms, include_key=False
    )
    sessions = (
        line_stats(lines)
        .groupBy("record_key", F.session_window("arrival_ts", f"{gap_ms} milliseconds"))
        .agg(
            F.min("arrival_ms").alias("first_ms"),
            F.max("arrival_ms").alias("last_ms"),
            F.count("*").alias("row_count"),
            *line_stats_aggregates(),
        )
    )
    log = session_log(path)

    def append_sessions(closed_sessions: DataFrame, batch: Batch) -> None:
        # Filter null keys here. In the streaming plan, Spark would push the filter down ahead of the watermark.
        keyed_sessions = closed_sessions.filter(F.col("record_key").isNotNull())
        log.append(
            keyed_sessions.select(
                "*", F.hex("record_key").alias("key_hex"), mean_length()
            ),
            batch,
        )

    deadline_ms = F.when(
        F.col("record_key").isNotNull(), F.unix_millis("arrival_ts") + gap_ms + 1
    )
    return for_each_watermarked_batch(
        sessions, append_sessions, run, records, deadline_ms
    )
