"""Exact counts for a watchlist of words, which are usually too rare to appear in top-k results."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from wordtide.operators.words import count_words, prefilter_words
from wordtide.sinks.batches import Batch
from wordtide.sinks.messages import word_count_messages
from wordtide.sources.topics import Topic
from wordtide.streaming.arrival_clock import for_each_watermarked_batch
from wordtide.streaming.run import StreamRun
from wordtide.streaming.windows import ArrivalWindows, window_bounds


def publish_watched_word_counts(
    records: DataFrame,
    output: Topic,
    run: StreamRun,
    *,
    watched: DataFrame,
    window_seconds: float = 60,
) -> StreamingQuery:
    """Publish the count of each watched word per arrival-time window, when the window closes.

    ``watched`` is a table with a ``word`` column. No message is emitted for a word that is absent from a window.
    """
    windows = ArrivalWindows(window_seconds)
    words = windows.words(records, run.disorder_ms)
    counts = count_words(prefilter_words(words, watched.select("word"))).select(
        *window_bounds(), "word", "cnt"
    )

    def publish_batch(closed_counts: DataFrame, batch: Batch) -> None:
        output.write(
            word_count_messages(closed_counts.join(watched, "word", "left_semi")), batch
        )

    return for_each_watermarked_batch(
        counts, publish_batch, run, records, windows.deadline_ms()
    )
