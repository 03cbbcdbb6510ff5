"""Frequency ranking and growth metrics for the full vocabulary."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wordtide.functions.clock import minute_start
from wordtide.operators.scan import running_sum, with_running_aggregates
from wordtide.operators.words import count_words, record_words


def rank_vocabulary(records: DataFrame) -> DataFrame:
    """Rank all words by frequency and compute the cumulative share of word occurrences at each rank."""
    aggregates = {"rnk": running_sum(F.lit(1)), "cumulative_cnt": running_sum("cnt")}
    ranked = with_running_aggregates(
        count_words(record_words(records)), [F.desc("cnt"), "word"], aggregates
    )
    total_words = ranked.agg(F.sum("cnt")).scalar()
    return ranked.withColumn("coverage", F.col("cumulative_cnt") / total_words)


def vocabulary_growth(records: DataFrame) -> DataFrame:
    """Compute the distinct word count, new word count and cumulative vocabulary size for each minute."""
    minute_words = record_words(records, minute_start("arrival_ts")).distinct()
    # After deduplication, each word has at most one row per minute regardless of its frequency.
    is_new = F.col("minute_start_ms") == F.min("minute_start_ms").over(
        Window.partitionBy("word")
    )
    minute_stats = (
        minute_words.withColumn("is_new", is_new)
        .groupBy("minute_start_ms")
        .agg(
            F.count("*").alias("distinct_words"),
            F.count_if("is_new").alias("new_words"),
        )
    )
    # With one row per minute, this unpartitioned window scales with the time range rather than the data volume.
    return minute_stats.withColumn(
        "vocabulary_size", F.sum("new_words").over(Window.orderBy("minute_start_ms"))
    )
