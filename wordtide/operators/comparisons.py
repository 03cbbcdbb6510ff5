"""Compare top words across job settings: record key inclusion, arrival versus event time, and allowed lateness."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wordtide.functions.clock import overdue_ms, window_start
from wordtide.functions.stats import total
from wordtide.operators.lengths import line_stats
from wordtide.operators.ranking import collect_in_rank_order, top_k_per_metric
from wordtide.operators.records import raw_lines
from wordtide.operators.words import key_and_value_counts, record_words, tokenize
from wordtide.settings import (
    DEFAULT_K,
    DEFAULT_WINDOW_SECONDS,
    non_negative_duration_ms,
    positive_duration_ms,
)

DEFAULT_LATENESS_CHOICES = (0, 5, 30, 300, 3600)


def key_effect_on_top_words(
    records: DataFrame,
    window_seconds: float = DEFAULT_WINDOW_SECONDS,
    k: int = DEFAULT_K,
) -> DataFrame:
    """Compare each window's top words with and without record keys. Count and rank are null outside the top ``k``."""
    metrics = ["with_keys", "values_only"]
    counts = key_and_value_counts(records, positive_duration_ms(window_seconds))
    pivot_cols = [
        F.max(F.when(F.col("tally") == metric, F.col(value_col))).alias(
            f"{value_col}_{metric}"
        )
        for metric in metrics
        for value_col in ("cnt", "rnk")
    ]
    top_words = top_k_per_metric(counts, k, ["window_start_ms"], metrics)
    return top_words.groupBy("window_start_ms", "word").agg(*pivot_cols)


def clock_effect_on_top_words(
    records: DataFrame,
    window_seconds: float = DEFAULT_WINDOW_SECONDS,
    k: int = DEFAULT_K,
) -> DataFrame:
    """Return each window's top words by arrival time and by event time, and the size of their overlap."""
    window_ms = positive_duration_ms(window_seconds)
    clocks = ["arrival", "event"]
    lines = raw_lines(
        records,
        *[window_start(f"{clock}_ts", window_ms).alias(clock) for clock in clocks],
    )
    # Most records have the same arrival and event window. Those are tokenized and counted once for both.
    windows = F.explode(
        F.array_distinct(F.array("arrival", F.coalesce("event", "arrival")))
    )
    counts = (
        tokenize(lines.withColumn("window_start_ms", windows))
        .groupBy("window_start_ms", "word")
        .agg(
            *[
                F.count_if(F.col(clock) == F.col("window_start_ms")).alias(clock)
                for clock in clocks
            ]
        )
    )
    return (
        top_k_per_metric(counts, k, ["window_start_ms"], clocks)
        .groupBy("window_start_ms")
        .agg(
            *[_collect_ranked_words(clock).alias(f"{clock}_words") for clock in clocks]
        )
        .withColumn(
            "shared_words",
            F.array_size(F.array_intersect("arrival_words", "event_words")).cast(
                "long"
            ),
        )
    )


def lateness_tradeoff(
    records: DataFrame,
    allowed_seconds: Sequence[int] = DEFAULT_LATENESS_CHOICES,
    window_seconds: float = DEFAULT_WINDOW_SECONDS,
    k: int = DEFAULT_K,
) -> DataFrame:
    """Count dropped rows, dropped words and windows whose top words change for each allowed lateness."""
    window_ms = positive_duration_ms(window_seconds)
    thresholds_ms = {
        seconds: non_negative_duration_ms(seconds, "allowed_seconds")
        for seconds in allowed_seconds
    }
    timestamped = records.filter(F.col("event_ts").isNotNull()).withColumn(
        "overdue_ms", overdue_ms("event_ts", "arrival_ts", window_ms)
    )
    return (
        _count_dropped_by_lateness(timestamped, thresholds_ms)
        .unionByName(
            _count_changed_by_lateness(timestamped, thresholds_ms, window_ms, k),
            allowMissingColumns=True,
        )
        .groupBy("allowed_seconds")
        .agg(total("dropped_rows"), total("dropped_words"), total("changed_windows"))
    )


def _count_dropped_by_lateness(
    records: DataFrame, thresholds_ms: dict[int, int]
) -> DataFrame:
    lateness = F.col("overdue_ms")
    late_stats = line_stats(
        raw_lines(records.filter(lateness >= min(thresholds_ms.values())), "overdue_ms")
    )
    aggregates = {
        seconds: [
            F.count_if(lateness >= threshold).alias("dropped_rows"),
            F.sum(F.when(lateness >= threshold, F.col("word_count"))).alias(
                "dropped_words"
            ),
        ]
        for seconds, threshold in thresholds_ms.items()
    }
    return _aggregate_per_lateness(late_stats, aggregates)


def _count_changed_by_lateness(
    records: DataFrame, thresholds_ms: dict[int, int], window_ms: int, k: int
) -> DataFrame:
    on_time_counts = {
        f"within_{threshold}": F.count_if(F.col("overdue_ms") < threshold)
        for threshold in thresholds_ms.values()
    }
    metrics = {"all": F.count("*"), **on_time_counts}
    counts = (
        record_words(records, window_start("event_ts", window_ms), "overdue_ms")
        .groupBy("window_start_ms", "word")
        .agg(*[count.alias(name) for name, count in metrics.items()])
    )
    top_words = (
        top_k_per_metric(counts, k, ["window_start_ms"], list(metrics))
        .groupBy("window_start_ms")
        .agg(
            *[F.sort_array(_collect_ranked_words(name)).alias(name) for name in metrics]
        )
    )
    aggregates = {
        seconds: [
            F.count_if(F.col(f"within_{threshold}") != F.col("all")).alias(
                "changed_windows"
            )
        ]
        for seconds, threshold in thresholds_ms.items()
    }
    return _aggregate_per_lateness(top_words, aggregates)


def _aggregate_per_lateness(
    df: DataFrame, aggregates: dict[int, list[Column]]
) -> DataFrame:
    """Return one row of global aggregates per lateness threshold, even if ``df`` is empty."""
    entries = [
        F.struct(F.lit(seconds).cast("long").alias("allowed_seconds"), *agg_cols)
        for seconds, agg_cols in aggregates.items()
    ]
    return df.agg(F.array(*entries).alias("entries")).select(F.inline("entries"))


def _collect_ranked_words(metric: str) -> Column:
    return collect_in_rank_order(F.col("word"), F.col("tally") == metric)
