"""Approximate top words over long windows, using fixed-size state."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from wordtide.operators.ranking import top_k
from wordtide.operators.sketches import frequent_items
from wordtide.settings import DEFAULT_K, check_k
from wordtide.sinks.batches import BatchLog
from wordtide.streaming.arrival_clock import for_each_watermarked_batch
from wordtide.streaming.run import StreamRun
from wordtide.streaming.windows import ArrivalWindows


def hourly_top_log(path: str) -> BatchLog:
    return BatchLog(
        path,
        "hour_start_ms long, rnk long, word string, cnt_estimate long, total_words long",
    )


def store_hourly_top_words(
    records: DataFrame,
    path: str,
    run: StreamRun,
    *,
    k: int = DEFAULT_K,
    max_error_share: float = 0.001,
) -> StreamingQuery:
    """Append each hour's estimated top words to :func:`hourly_top_log` when its window closes.

    The error of each estimate is at most ``max_error_share`` of the hour's total word count. State per hour is ``k``
    frequent-item sketches, one per hash bucket of the vocabulary, regardless of the number of words.
    """
    check_k(k)
    windows = ArrivalWindows(window_seconds=3600)
    sketches = (
        windows.words(records, run.disorder_ms)
        .groupBy("window", F.pmod(F.xxhash64("word"), F.lit(k)).alias("part"))
        .agg(
            frequent_items("word", k, max_error_share / 2).alias("items"),
            F.min("word").alias("spare_word"),
            F.count("*").alias("word_count"),
        )
    )
    log = hourly_top_log(path)
    return for_each_watermarked_batch(
        sketches,
        lambda df, batch: log.append(_merge_and_rank_sketches(df, k), batch),
        run,
        records,
        windows.deadline_ms(),
    )


def _merge_and_rank_sketches(sketches: DataFrame, k: int) -> DataFrame:
    """Merge each hour's per-bucket sketches into a single top-k list.

    A sketch returns no items if all its counts are within twice its error bound of zero. Any word is then an
    equally valid result, so one fallback word from each bucket is added to fill the list.
    """
    fallback_item = F.struct(
        F.col("spare_word").alias("item"), F.lit(1).cast("long").alias("count")
    )
    hourly_items = sketches.select(
        F.unix_millis("window.start").alias("hour_start_ms"),
        F.array_append("items", fallback_item).alias("items"),
        "word_count",
    ).withColumn(
        "total_words", F.sum("word_count").over(Window.partitionBy("hour_start_ms"))
    )
    estimates = (
        hourly_items.select(
            "hour_start_ms", "total_words", F.inline("items").alias("word", "cnt")
        )
        .groupBy("hour_start_ms", "total_words", "word")
        .agg(F.max("cnt").alias("cnt"))
    )
    return top_k(estimates, k, ["hour_start_ms"]).withColumnRenamed(
        "cnt", "cnt_estimate"
    )
