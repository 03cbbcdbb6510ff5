"""Top words per window over the union of a topic with text keys and a topic with numeric keys."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from wordtide.settings import DEFAULT_K, DEFAULT_WINDOW_SECONDS
from wordtide.sinks.batches import Batch
from wordtide.sources.topics import Topic
from wordtide.storage import cached
from wordtide.streaming.arrival_clock import ArrivalClock
from wordtide.streaming.open_windows import OpenWindowStore
from wordtide.streaming.run import StreamRun
from wordtide.streaming.top_words import make_top_words_writer
from wordtide.streaming.windows import ArrivalWindows


def publish_top_words_of_two_topics(
    text_records: DataFrame,
    output: Topic,
    run: StreamRun,
    *,
    numbered_records: DataFrame,
    window_seconds: float = DEFAULT_WINDOW_SECONDS,
    k: int = DEFAULT_K,
) -> StreamingQuery:
    """Publish each window's top words across two topics, once both have advanced past the window or ended.

    The keys of ``numbered_records`` are not text and are not tokenized. The ``text_cnt`` and
    ``numbered_cnt`` headers break down each word's count by source.

    Per-topic progress is stored with the checkpoint. Two watermarks would not work: only the minimum
    survives a restart, so a topic that had already ended would hold every window open.
    """
    windows = ArrivalWindows(window_seconds)
    sources = ["text", "numbered"]
    write_top_words = make_top_words_writer(output, windows.window_ms, k)
    clock = ArrivalClock(run, windows.deadline_ms(), sources)
    open_windows = OpenWindowStore(
        run, windows.window_ms, windows.open_ms, sources=sources
    )
    text_key = F.when(F.col("source") == "text", F.col("record_key"))

    def publish_batch(batch_df: DataFrame, batch: Batch) -> None:
        with cached(batch_df):
            lines = windows.lines(batch_df.withColumn("record_key", text_key), "source")
            if closed_counts := open_windows.add(
                lines, clock.advance(batch_df, batch), batch
            ):
                write_top_words(closed_counts, batch)

    text_df = text_records.withColumn("source", F.lit("text"))
    numbered_df = numbered_records.withColumn("source", F.lit("numbered"))
    return run.for_each_batch(
        text_df.unionByName(numbered_df, allowMissingColumns=True), publish_batch
    )
