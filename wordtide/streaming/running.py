"""Jobs that maintain all-time running aggregates, with no lateness cutoff or state expiry."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from wordtide.functions.stats import (
    longest_word_agg,
    longest_word_sort_key,
    mean_length,
)
from wordtide.functions.text import has_words, decode_utf8
from wordtide.operators.lengths import (
    line_stats,
    line_stats_aggregates,
    length_counter_aggregates,
)
from wordtide.operators.ranking import refresh_top_k, top_k
from wordtide.operators.records import raw_lines
from wordtide.operators.words import count_words, record_words
from wordtide.settings import DEFAULT_K, check_k
from wordtide.sinks.batches import Batch, BatchLog
from wordtide.sinks.messages import (
    average_length_messages,
    longest_word_messages,
    with_constant_key,
)
from wordtide.sinks.tables import KeyedTable, SnapshotTable
from wordtide.sources.topics import Topic
from wordtide.storage import cached
from wordtide.streaming.arrival_clock import for_each_watermarked_batch
from wordtide.streaming.run import StreamRun
from wordtide.streaming.windows import ArrivalWindows, with_arrival_watermark

_STATS_SCHEMA = (
    "sum_length long, word_count long, avg_length double, longest_word string"
)


def running_totals(
    lines: DataFrame, aggregates: Sequence[Column], by: Sequence[str] = ()
) -> DataFrame:
    """Compute all-time ``aggregates`` over the line statistics of a stream.

    In update mode, a group is emitted exactly when a batch contains words for it, even if its result is
    unchanged. A global aggregate would be emitted after every batch, so a constant grouping key is used instead.
    Partial aggregation limits the shuffle to one row per task and group.
    """
    stats = with_constant_key(line_stats(lines.filter(has_words("line"))))
    return stats.groupBy(*(by or ["key"])).agg(*aggregates)


def publish_longest_word(
    records: DataFrame, output: Topic, run: StreamRun, *, include_key: bool = True
) -> StreamingQuery:
    """Publish the longest word seen so far after every batch that contains words."""
    longest_word = running_totals(
        raw_lines(records, include_key=include_key), [longest_word_agg("longest_word")]
    )
    return run.for_each_batch(
        longest_word,
        lambda batch_df, batch: output.write(longest_word_messages(batch_df), batch),
        "update",
    )


def publish_average_length(
    records: DataFrame, output: Topic, run: StreamRun, *, include_key: bool = True
) -> StreamingQuery:
    """Publish the running mean word length after every batch that contains words."""
    counters = running_totals(
        raw_lines(records, include_key=include_key), length_counter_aggregates()
    )
    return run.for_each_batch(
        counters.select("*", mean_length()),
        lambda batch_df, batch: output.write(average_length_messages(batch_df), batch),
        "update",
    )


def sender_stats_table(path: str) -> KeyedTable:
    return KeyedTable(path, f"key_text string, {_STATS_SCHEMA}", keys=["key_text"])


def keep_sender_stats(records: DataFrame, path: str, run: StreamRun) -> StreamingQuery:
    """Maintain each sender's mean word length and longest word in :func:`sender_stats_table`.

    Each batch upserts only the senders that have words in that batch.
    """
    lines = raw_lines(
        records, decode_utf8("record_key").alias("key_text"), include_key=False
    )
    stats = running_totals(lines, line_stats_aggregates(), by=["key_text"]).select(
        "*", mean_length()
    )
    return run.for_each_batch(stats, sender_stats_table(path).merge, "update")


def leaderboard_table(path: str) -> SnapshotTable:
    return SnapshotTable(path, "word string, cnt long, rnk long")


def keep_leaderboard(
    records: DataFrame, path: str, run: StreamRun, *, k: int = DEFAULT_K
) -> StreamingQuery:
    """Maintain the all-time top ``k`` words in :func:`leaderboard_table`, with exact counts.

    The state store holds every word's count. Each batch ranks only its updated words against the previous top ``k``.
    """
    check_k(k)
    leaderboard = leaderboard_table(path)

    def refresh_leaderboard(updated_counts: DataFrame, batch: Batch) -> None:
        with cached(top_k(updated_counts, k)) as candidates:
            if candidates.count():
                previous_top_k = leaderboard.read(
                    updated_counts.sparkSession, before=batch
                )
                leaderboard.replace(refresh_top_k(previous_top_k, candidates, k), batch)

    return run.for_each_batch(
        count_words(record_words(records)), refresh_leaderboard, "update"
    )


def minute_history(path: str) -> BatchLog:
    return BatchLog(path, f"minute_start_ms long, {_STATS_SCHEMA}")


def keep_minute_history(
    records: DataFrame, path: str, run: StreamRun
) -> StreamingQuery:
    """Append cumulative statistics to :func:`minute_history` whenever a one-minute window containing words closes."""
    history = minute_history(path)
    last_entry_table = SnapshotTable(f"{run.checkpoint}/last-entry", history.schema)
    lines = raw_lines(
        with_arrival_watermark(records, run.disorder_ms),
        F.window("arrival_ts", "1 minute"),
    )
    minute_stats = line_stats(lines).groupBy("window").agg(*line_stats_aggregates())

    def append_history(closed_windows: DataFrame, batch: Batch) -> None:
        new_stats = closed_windows.filter(F.col("word_count") > 0).withColumn(
            "minute_start_ms", F.unix_millis("window.start")
        )
        last_entry = last_entry_table.read(closed_windows.sparkSession, before=batch)
        entries = _to_cumulative_stats(
            new_stats.unionByName(
                last_entry.drop("avg_length"), allowMissingColumns=True
            )
        )
        with cached(entries.filter(F.col("window").isNotNull())) as new_entries:
            if new_entries.count():
                history.append(new_entries, batch)
                last_entry_table.replace(
                    new_entries.orderBy(F.desc("minute_start_ms")).limit(1), batch
                )

    return for_each_watermarked_batch(
        minute_stats, append_history, run, records, ArrivalWindows(60).deadline_ms()
    )


def _to_cumulative_stats(minute_stats: DataFrame) -> DataFrame:
    """Convert the few per-minute rows of a single batch into cumulative statistics."""
    cumulative_window = Window.orderBy("minute_start_ms")
    cumulative_columns = {
        "sum_length": F.sum("sum_length").over(cumulative_window),
        "word_count": F.sum("word_count").over(cumulative_window),
        "longest_word": F.min(longest_word_sort_key("longest_word")).over(
            cumulative_window
        )["word"],
    }
    return minute_stats.withColumns(cumulative_columns).select("*", mean_length())
