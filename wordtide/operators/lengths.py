"""Longest word and mean word length as global, grouped and running aggregates.

The mean is always stored as the counters ``sum_length`` and ``word_count``. These partial aggregates can be
summed to get the exact overall mean, which averaging the partial means would not give.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wordtide.functions.clock import explode_periods, minute_start, window_start
from wordtide.functions.stats import (
    longest_word_agg,
    longest_word_sort_key,
    array_longest_word,
    mean_length,
    array_most_frequent_word,
    total,
    total_length,
    word_length,
)
from wordtide.functions.text import has_words, split_lines, decode_utf8, extract_words
from wordtide.operators.ranking import top_k
from wordtide.operators.records import raw_lines
from wordtide.operators.scan import (
    running_max,
    running_min,
    running_sum,
    with_running_aggregates,
)
from wordtide.operators.words import (
    count_words,
    minute_word_counts,
    record_words,
    tokenize,
)
from wordtide.settings import DEFAULT_K, DEFAULT_WINDOW_SECONDS, positive_duration_ms
from wordtide.sources.tables import RECORD_ID, RECORD_ORDER


def line_stats(lines: DataFrame) -> DataFrame:
    """Replace ``line`` with its ``sum_length``, ``word_count`` and ``longest_word``.

    Words are aggregated within each row rather than exploded, and Spark prunes any unused columns.
    """
    tokenized = lines.withColumn("words", extract_words(F.coalesce("line", F.lit(""))))
    stats = {
        "sum_length": total_length("words"),
        "word_count": F.array_size("words").cast("long"),
        "longest_word": array_longest_word("words"),
    }
    return tokenized.withColumns(stats).drop("line", "words")


def length_counter_aggregates() -> list[Column]:
    """Return aggregate expressions that merge length counters."""
    return [total("sum_length"), total("word_count")]


def line_stats_aggregates() -> list[Column]:
    """Return aggregate expressions that merge all columns of :func:`line_stats`."""
    return [*length_counter_aggregates(), longest_word_agg("longest_word")]


def longest_word(lines: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return ``longest_word`` and its ``word_length`` per group; both are null for groups with no words."""
    longest = line_stats(lines).groupBy(*by).agg(longest_word_agg("longest_word"))
    return longest.withColumn("word_length", word_length("longest_word"))


def merge_length_stats(counters: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Sum length counters per group and compute the weighted ``avg_length``."""
    return (
        counters.groupBy(*by)
        .agg(*length_counter_aggregates())
        .select("*", mean_length())
    )


def average_word_length(
    lines: DataFrame, by: Sequence[str] = (), with_defaults: bool = True
) -> DataFrame:
    """Return the mean word length per group. Groups with no words get NaN, or no row if ``with_defaults`` is False."""
    means = merge_length_stats(line_stats(lines), by)
    return means if with_defaults else means.filter(F.col("word_count") > 0)


def site_length_stats(reports: DataFrame) -> DataFrame:
    """Deduplicate resent collector reports, then aggregate them per site and overall."""
    deduplicated = reports.select(
        "report_id", "site", "sum_length", "word_count"
    ).distinct()
    per_site = deduplicated.groupBy("site").agg(
        F.count("*").alias("report_count"), *length_counter_aggregates()
    )
    overall = per_site.agg(total("report_count"), *length_counter_aggregates())
    return (
        per_site.select(F.lit("site").alias("grain"), "*")
        .unionByName(
            overall.withColumn("grain", F.lit("all")), allowMissingColumns=True
        )
        .select("*", mean_length())
    )


def minute_length_counters(records: DataFrame) -> DataFrame:
    """Compute length counters for every minute in which a record arrived."""
    per_record = line_stats(raw_lines(records, minute_start("arrival_ts")))
    return per_record.groupBy("minute_start_ms").agg(*length_counter_aggregates())


def roll_up_length_counters(minute_counters: DataFrame) -> DataFrame:
    """Roll up minute counters into mean word lengths by minute, hour, day and all time."""
    exploded = minute_counters.select(
        explode_periods("minute_start_ms"), "sum_length", "word_count"
    )
    per_period = merge_length_stats(exploded, ["grain", "period_start_ms"])
    overall = merge_length_stats(minute_counters).withColumn("grain", F.lit("all"))
    return per_period.unionByName(overall, allowMissingColumns=True)


def running_aggregate(records: DataFrame) -> DataFrame:
    """Compute cumulative statistics as of each stored record that contains words."""
    per_row = line_stats(raw_lines(records, *RECORD_ORDER).filter(has_words("line")))
    per_record = per_row.groupBy(*RECORD_ORDER).agg(
        *length_counter_aggregates(),
        F.max(word_length("longest_word")).alias("longest_length"),
    )
    aggregates = {
        "sum_length": running_sum("sum_length"),
        "word_count": running_sum("word_count"),
        "longest_length": running_max("longest_length"),
    }
    cumulative = with_running_aggregates(per_record, RECORD_ORDER, aggregates)
    return cumulative.select(
        *RECORD_ID, "sum_length", "word_count", mean_length(), "longest_length"
    )


def longest_word_changes(records: DataFrame) -> DataFrame:
    """Return the records that changed the running longest word, each with the word it replaced."""
    per_row = line_stats(raw_lines(records, *RECORD_ORDER).filter(has_words("line")))
    # A word can only become the running longest the first time it is a record's longest word.
    first_occurrences = per_row.groupBy("longest_word").agg(
        F.min(F.struct(*RECORD_ORDER)).alias("first")
    )
    sort_key = longest_word_sort_key("longest_word")
    with_previous_longest = with_running_aggregates(
        first_occurrences.select("first.*", "longest_word"),
        RECORD_ORDER,
        {"leader": running_min(sort_key)},
        include_current=False,
    )
    return with_previous_longest.filter(
        F.col("leader").isNull() | (sort_key < F.col("leader"))
    ).select(
        *RECORD_ID,
        F.unix_millis("arrival_ts").alias("arrival_ms"),
        "longest_word",
        word_length("longest_word").alias("word_length"),
        F.col("leader.word").alias("previous_word"),
    )


def longest_words_per_minute(records: DataFrame, k: int = DEFAULT_K) -> DataFrame:
    """Return the ``k`` longest distinct words per minute, with their counts."""
    counts = minute_word_counts(records).select(
        "minute_start_ms", "word", word_length("word").alias("word_length"), "cnt"
    )
    return top_k(counts, k, ["minute_start_ms"], [F.desc("word_length"), "word"])


def word_length_histogram(records: DataFrame) -> DataFrame:
    """Count occurrences and distinct words per word length, with the cumulative share of all occurrences."""
    histogram = (
        count_words(record_words(records))
        .groupBy(word_length("word").alias("word_length"))
        .agg(F.sum("cnt").alias("word_count"), F.count("*").alias("distinct_words"))
    )
    # Only one row per length remains, so these unpartitioned windows stay small regardless of text volume.
    cumulative_window = Window.orderBy("word_length")
    total_window = cumulative_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    share = F.sum("word_count").over(cumulative_window) / F.sum("word_count").over(
        total_window
    )
    return histogram.withColumn("cumulative_share", share)


def window_word_stats(
    records: DataFrame, window_seconds: float = DEFAULT_WINDOW_SECONDS
) -> DataFrame:
    """Compute volume, vocabulary size, mean length and longest word for every arrival window that has a record."""
    window_ms = positive_duration_ms(window_seconds)
    lines = raw_lines(records, window_start("arrival_ts", window_ms))
    counts = (
        tokenize(lines, with_position=True, keep_wordless=True)
        .groupBy("window_start_ms", "word")
        .agg(
            F.count("word").alias("cnt"),
            F.count_if(F.col("pos") == 0).alias("rows_begun"),
        )
    )
    return counts.groupBy("window_start_ms").agg(
        (F.col("window_start_ms") + window_ms).alias("window_end_ms"),
        F.sum("rows_begun").alias("row_count"),
        F.sum("cnt").alias("word_count"),
        F.count("word").alias("distinct_words"),
        mean_length(F.sum(word_length("word") * F.col("cnt")), F.sum("cnt")),
        longest_word_agg("word"),
    )


def file_word_stats(files: DataFrame) -> DataFrame:
    """Compute line and word statistics per file. Each file is one row, so no shuffle is needed."""
    texts = files.select("file_id", decode_utf8("file_bytes").alias("text"))
    return texts.withColumn("words", extract_words("text")).select(
        "file_id",
        F.array_size(split_lines("text")).cast("long").alias("line_count"),
        F.array_size("words").cast("long").alias("word_count"),
        mean_length(total_length("words"), F.array_size("words")),
        array_most_frequent_word("words").alias("top_word"),
        array_longest_word("words").alias("longest_word"),
    )
