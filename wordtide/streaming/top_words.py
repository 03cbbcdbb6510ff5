"""Jobs that publish the most frequent words of each tumbling window once, when it closes.

Spark cannot rank a streaming DataFrame, but all counts for a window are emitted in the same micro-batch.
Ranking each micro-batch of closed windows is therefore exact.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from wordtide.operators.ranking import top_k
from wordtide.settings import DEFAULT_K, DEFAULT_WINDOW_SECONDS, check_k
from wordtide.sinks.batches import Batch, BatchLog
from wordtide.sinks.messages import word_count_messages
from wordtide.sources.replay import is_end_of_input
from wordtide.sources.topics import Topic
from wordtide.streaming.run import StreamRun
from wordtide.streaming.windows import ArrivalWindows, EventTimeWindows, on_window_close


def publish_top_words(
    records: DataFrame,
    output: Topic,
    run: StreamRun,
    *,
    window_seconds: float = DEFAULT_WINDOW_SECONDS,
    k: int = DEFAULT_K,
    include_key: bool = True,
    ignored: DataFrame | None = None,
) -> StreamingQuery:
    """Publish the ``k`` most frequent words of each arrival-time window.

    ``ignored`` is a table of stop words with a ``word`` column. They are removed before ranking but after
    aggregation, when each stop word has only one row per window.
    """
    windows = ArrivalWindows(window_seconds, include_key)
    write_top_words = make_top_words_writer(output, windows.window_ms, k)

    def publish_batch(closed_counts: DataFrame, batch: Batch) -> None:
        write_top_words(
            (
                closed_counts
                if ignored is None
                else closed_counts.join(ignored, "word", "left_anti")
            ),
            batch,
        )

    return on_window_close(records, windows, run, publish_batch)


def publish_top_words_by_sender_time(
    records: DataFrame,
    output: Topic,
    run: StreamRun,
    *,
    set_aside_path: str,
    window_seconds: float = DEFAULT_WINDOW_SECONDS,
    k: int = DEFAULT_K,
    lateness_seconds: float = 30,
    max_ahead_seconds: float = 60,
) -> list[StreamingQuery]:
    """Publish the top words of each event-time window, ``lateness_seconds`` after it ends.

    Records that are ``unstamped``, too far ``ahead`` or too ``late`` are quarantined in a table at
    ``set_aside_path``, partitioned by ``reason``.
    """
    windows = EventTimeWindows(window_seconds, lateness_seconds, max_ahead_seconds)
    classified_records = records.filter(~is_end_of_input()).withColumn(
        "reason", windows.refusal()
    )
    rejected_records = classified_records.filter(F.col("reason").isNotNull())
    return [
        on_window_close(
            records,
            windows,
            run.part("top-words"),
            make_top_words_writer(output, windows.window_ms, k),
        ),
        run.part("set-aside").append_files(
            rejected_records, set_aside_path, partition_by=["reason"]
        ),
    ]


def closed_counts_log(path: str) -> BatchLog:
    return BatchLog(path, "window_start_ms long, word string, cnt long")


def store_closed_window_counts(
    records: DataFrame,
    path: str,
    run: StreamRun,
    *,
    window_seconds: float = DEFAULT_WINDOW_SECONDS,
    lateness_seconds: float = 0,
) -> StreamingQuery:
    """Append the final word counts of each event-time window to :func:`closed_counts_log` when it closes."""
    windows = EventTimeWindows(window_seconds, lateness_seconds)
    return on_window_close(records, windows, run, closed_counts_log(path).append)


def make_top_words_writer(
    output: Topic, window_ms: int, k: int
) -> Callable[[DataFrame, Batch], None]:
    """Return a batch handler that ranks final word counts and publishes the top ``k`` words per window."""
    check_k(k)

    def write_top_words(closed_counts: DataFrame, batch: Batch) -> None:
        top_words = top_k(closed_counts, k, ["window_start_ms"]).withColumn(
            "window_end_ms", F.col("window_start_ms") + window_ms
        )
        output.write(word_count_messages(top_words), batch)

    return write_top_words
