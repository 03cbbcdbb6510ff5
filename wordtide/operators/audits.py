"""Data quality checks for the inputs and published output of the top-words jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wordtide.functions.stats import total
from wordtide.functions.text import is_word
from wordtide.operators.top_words import top_words_per_window
from wordtide.operators.words import (
    IGNORE_LIST,
    WATCH_LIST,
    count_words,
    prefilter_words,
    record_words,
)
from wordtide.settings import DEFAULT_K, DEFAULT_WINDOW_SECONDS
from wordtide.sinks.messages import decode_word_counts


def audit_word_lists(listed_words: DataFrame, records: DataFrame) -> DataFrame:
    """Return each distinct word list entry with its occurrence count ``cnt`` in the text and its first ``problem``.

    The lists are maintained manually and matched exactly, so a mistyped entry silently has no effect. ``problem`` is
    ``unknown_list``, ``not_one_word``, ``on_both_lists`` or ``never_seen``, or null for a valid entry.
    """
    entries = listed_words.groupBy("list_name", "word").agg(
        F.count("*").alias("times_listed")
    )
    counts = count_words(
        prefilter_words(record_words(records), listed_words.select("word"))
    )
    on_known_list = F.coalesce(
        F.col("list_name").isin(IGNORE_LIST, WATCH_LIST), F.lit(False)
    )
    problem = (
        F.when(~on_known_list, "unknown_list")
        .when(~is_word("word"), "not_one_word")
        .when(
            F.count_if(on_known_list).over(Window.partitionBy("word")) > 1,
            "on_both_lists",
        )
        .when(F.col("cnt") == 0, "never_seen")
    )
    entries_with_counts = entries.join(counts, "word", "left").fillna({"cnt": 0})
    return entries_with_counts.select(
        "list_name", "word", "times_listed", "cnt", problem.alias("problem")
    )


def audit_published_top_words(
    messages: DataFrame,
    records: DataFrame,
    *,
    window_seconds: float = DEFAULT_WINDOW_SECONDS,
    k: int = DEFAULT_K,
    include_key: bool = True,
) -> DataFrame:
    """Reconcile a top-words topic against results recomputed from the stored records, per window.

    Counts ``missing_words``, ``extra_words``, words with ``wrong_counts``, and ``resent_messages`` (duplicates from a
    producer restart). All four are 0 for a correctly published window.
    """
    join_keys = ["window_start_ms", "word"]
    expected = top_words_per_window(
        records, "arrival_ts", window_seconds, k, include_key
    ).select(*join_keys, "cnt")
    published = (
        decode_word_counts(messages)
        .groupBy(*join_keys)
        .agg(
            F.min("cnt").alias("lowest"),
            F.max("cnt").alias("highest"),
            (F.count("*") - 1).alias("resent_messages"),
        )
    )
    expected_count = F.col("cnt")
    return (
        expected.join(published, join_keys, "full")
        .groupBy("window_start_ms")
        .agg(
            F.count_if(F.col("resent_messages").isNull()).alias("missing_words"),
            F.count_if(expected_count.isNull()).alias("extra_words"),
            F.count_if(
                (F.col("lowest") != expected_count)
                | (F.col("highest") != expected_count)
            ).alias("wrong_counts"),
            total("resent_messages"),
        )
    )
