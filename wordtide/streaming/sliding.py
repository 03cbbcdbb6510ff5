"""Top words, mean word length and longest word over sliding windows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from wordtide.functions.stats import mean_length, total
from wordtide.operators.lengths import line_stats, line_stats_aggregates
from wordtide.operators.records import raw_lines
from wordtide.operators.sliding import sliding_top_k
from wordtide.settings import (
    DEFAULT_K,
    DEFAULT_WINDOW_SECONDS,
    check_k,
    positive_duration_ms,
)
from wordtide.sinks.batches import Batch, BatchLog
from wordtide.sinks.messages import word_count_messages
from wordtide.sources.topics import Topic
from wordtide.storage import cached
from wordtide.streaming.arrival_clock import ArrivalClock, for_each_watermarked_batch
from wordtide.streaming.open_windows import OpenWindowStore
from wordtide.streaming.run import StreamRun
from wordtide.streaming.top_words import make_top_words_writer
from wordtide.streaming.windows import (
    ArrivalWindows,
    window_bounds,
    with_arrival_watermark,
)


def publish_sliding_top_words(
    records: DataFrame,
    output: Topic,
    run: StreamRun,
    *,
    window_seconds: float = 60,
    slide_seconds: float = DEFAULT_WINDOW_SECONDS,
    k: int = DEFAULT_K,
) -> StreamingQuery:
    """Publish the top words over the last ``window_seconds`` of arrival time, every ``slide_seconds``.

    Each word is counted and stored once, in a pane one slide long, rather than in every overlapping window.
    """
    check_k(k)
    window_ms, slide_ms = _window_and_slide_ms(window_seconds, slide_seconds)
    slides = ArrivalWindows(slide_seconds)
    clock = ArrivalClock(run, slides.deadline_ms())
    open_panes = OpenWindowStore(run, slide_ms, window_ms, slide_ms)
    window_end = F.col("window_start_ms") + window_ms
    write_top_words = make_top_words_writer(output, window_ms, k)

    def publish_batch(batch_df: DataFrame, batch: Batch) -> None:
        with cached(batch_df):
            advance = clock.advance(batch_df, batch)
            panes = open_panes.add_and_merge(slides.lines(batch_df), advance, batch)
            if open_panes.closing_count(advance) == 1:
                # Fast path for live streams: windows close one at a time, so each count is needed only once.
                start_ms = advance.now_ms // slide_ms * slide_ms - window_ms
                window_panes = panes.filter(
                    F.col("window_start_ms").between(
                        start_ms, start_ms + window_ms - slide_ms
                    )
                )
                counts = window_panes.groupBy("word").agg(total("cnt"))
                write_top_words(
                    counts.withColumn("window_start_ms", F.lit(start_ms).cast("long")),
                    batch,
                )
            elif panes:
                with (
                    cached(
                        panes.withColumnRenamed("window_start_ms", "pane_start_ms")
                    ) as panes,
                    sliding_top_k(
                        panes, window_ms, slide_ms, k, wanted=advance.closes(window_end)
                    ) as top_words,
                ):
                    output.write(
                        word_count_messages(
                            top_words.withColumn("window_end_ms", window_end)
                        ),
                        batch,
                    )

    return run.for_each_batch(records, publish_batch)


def sliding_lengths_log(path: str) -> BatchLog:
    return BatchLog(
        path,
        "window_start_ms long, window_end_ms long, sum_length long, word_count long, avg_length double, "
        "longest_word string",
    )


def store_sliding_length_stats(
    records: DataFrame,
    path: str,
    run: StreamRun,
    *,
    window_seconds: float = 60,
    slide_seconds: float = DEFAULT_WINDOW_SECONDS,
) -> StreamingQuery:
    """Append the mean word length and longest word of the last ``window_seconds`` to :func:`sliding_lengths_log`.

    All-time aggregates converge quickly, whereas these reflect input changes immediately. Records are pre-aggregated
    per slide, so only partial aggregates feed the overlapping windows. Windows without words produce no row.
    """
    window, slide = (
        f"{ms} milliseconds"
        for ms in _window_and_slide_ms(window_seconds, slide_seconds)
    )
    lines = raw_lines(
        with_arrival_watermark(records, run.disorder_ms), F.window("arrival_ts", slide)
    )
    panes = line_stats(lines).groupBy("window").agg(*line_stats_aggregates())
    windows = panes.groupBy(F.window("window", window, slide)).agg(
        *line_stats_aggregates()
    )
    stats = windows.filter(F.col("word_count") > 0).select(
        "*", *window_bounds(), mean_length()
    )
    deadline_ms = ArrivalWindows(slide_seconds).deadline_ms()
    return for_each_watermarked_batch(
        stats, sliding_lengths_log(path).append, run, records, deadline_ms
    )


def _window_and_slide_ms(
    window_seconds: float, slide_seconds: float
) -> tuple[int, int]:
    window_ms = positive_duration_ms(window_seconds)
    slide_ms = positive_duration_ms(slide_seconds, "slide_seconds")
    if window_ms % slide_ms:
        raise ValueError(
            f"window_seconds must be a multiple of slide_seconds, got {window_seconds}/{slide_seconds}"
        )
    return window_ms, slide_ms
