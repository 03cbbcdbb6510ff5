"""Compute top words, longest word and mean word length in a single job that reads the topic once."""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from wordtide.functions.stats import mean_length
from wordtide.operators.lengths import line_stats, line_stats_aggregates
from wordtide.settings import DEFAULT_K, DEFAULT_WINDOW_SECONDS
from wordtide.sinks.batches import Batch, BatchMetadataStore
from wordtide.sinks.messages import average_length_messages, longest_word_messages
from wordtide.sources.topics import Topic
from wordtide.storage import cached
from wordtide.streaming.arrival_clock import ArrivalClock
from wordtide.streaming.open_windows import OpenWindowStore
from wordtide.streaming.run import StreamRun
from wordtide.streaming.top_words import make_top_words_writer
from wordtide.streaming.windows import ArrivalWindows

# The topics on which consumers expect the top words, the longest word and the mean length.
OUTPUT_TOPIC_NAMES = ("topK", "maxWordLength", "averageWordLength")

_STATS_COLUMN_TYPES = {
    "sum_length": "long",
    "word_count": "long",
    "longest_word": "string",
}


class AnalyticsOutputs(NamedTuple):
    top_words: Topic
    longest_word: Topic
    average_length: Topic

    @classmethod
    def named(cls, topic_factory: Callable[[str], Topic]) -> AnalyticsOutputs:
        """Create the three outputs by calling ``topic_factory`` with each default topic name."""
        return cls(*map(topic_factory, OUTPUT_TOPIC_NAMES))


def publish_all_analytics(
    records: DataFrame,
    outputs: AnalyticsOutputs,
    run: StreamRun,
    *,
    window_seconds: float = DEFAULT_WINDOW_SECONDS,
    k: int = DEFAULT_K,
    include_key: bool = True,
) -> StreamingQuery:
    """Publish the same messages as the three separate jobs, reading each batch only once."""
    windows = ArrivalWindows(window_seconds, include_key)
    write_top_words = make_top_words_writer(outputs.top_words, windows.window_ms, k)
    clock = ArrivalClock(run, windows.deadline_ms())
    open_windows = OpenWindowStore(run, windows.window_ms, windows.open_ms)
    stats_store = BatchMetadataStore(f"{run.checkpoint}/all-time")

    def publish_batch(batch_df: DataFrame, batch: Batch) -> None:
        spark = batch_df.sparkSession
        prev_stats = stats_store.before(spark, batch) or [0, 0, None]
        with cached(batch_df):
            lines = windows.lines(batch_df)
            if closed_windows := open_windows.add(
                lines, clock.advance(batch_df, batch), batch
            ):
                write_top_words(closed_windows, batch)
            partial_stats = line_stats(lines.select("line")).unionByName(
                _stats_row(spark, prev_stats)
            )
            stats = list(
                partial_stats.agg(*line_stats_aggregates())
                .select(*_STATS_COLUMN_TYPES)
                .first()
            )
        stats_store.write(spark, batch, stats)
        if stats != prev_stats:
            running_stats = _stats_row(spark, stats).select("*", mean_length())
            outputs.longest_word.write(longest_word_messages(running_stats), batch)
            outputs.average_length.write(average_length_messages(running_stats), batch)

    return run.for_each_batch(records, publish_batch)


def _stats_row(spark: SparkSession, stats: list) -> DataFrame:
    columns = [
        F.lit(value).cast(dtype).alias(name)
        for value, (name, dtype) in zip(stats, _STATS_COLUMN_TYPES.items())
    ]
    return spark.range(1, numPartitions=1).select(*columns)
