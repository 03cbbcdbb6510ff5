"""Batch top-k word rankings by window, period and sender, and their trends over time."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wordtide.functions.clock import (
    GRAIN_MS,
    MINUTE_MS,
    explode_periods,
    floor_to_multiple,
    minute_start,
)
from wordtide.functions.text import decode_utf8
from wordtide.operators.ranking import collect_in_rank_order, top_k
from wordtide.operators.words import (
    count_words,
    minute_word_counts,
    prefilter_words,
    record_words,
    window_word_counts,
    record_bigrams,
)
from wordtide.settings import DEFAULT_K, DEFAULT_WINDOW_SECONDS, positive_duration_ms
from wordtide.storage import materialize


def top_words_per_window(
    records: DataFrame,
    clock: str = "arrival_ts",
    window_seconds: float = DEFAULT_WINDOW_SECONDS,
    k: int = DEFAULT_K,
    include_key: bool = True,
) -> DataFrame:
    """Return the ``k`` most frequent words per tumbling window over the timestamp column ``clock``."""
    return top_k(
        window_word_counts(records, clock, window_seconds, include_key),
        k,
        ["window_start_ms"],
    )


def top_word_lists(records: DataFrame, k: int = DEFAULT_K) -> DataFrame:
    """Return a ranked array of top words and the total word count for each minute, hour and day.

    Each grain is rolled up from the full counts of the next finer grain, so the text is tokenized only once.
    """
    minute_counts = minute_word_counts(records).withColumnRenamed(
        "minute_start_ms", "period_start_ms"
    )
    counts, rankings = minute_counts, []
    for grain, grain_ms in GRAIN_MS.items():
        if grain_ms > MINUTE_MS:
            period = floor_to_multiple("period_start_ms", grain_ms).alias(
                "period_start_ms"
            )
            counts = counts.groupBy(period, "word").agg(F.sum("cnt").alias("cnt"))
        rankings.append(
            top_k(counts, k, ["period_start_ms"]).withColumn("grain", F.lit(grain))
        )
    word_totals = (
        minute_counts.groupBy(F.col("period_start_ms").alias("minute_start_ms"))
        .agg(F.sum("cnt").alias("word_count"))
        .select(explode_periods("minute_start_ms"), "word_count")
    )
    return (
        reduce(DataFrame.unionByName, rankings)
        .unionByName(word_totals, allowMissingColumns=True)
        .groupBy("grain", "period_start_ms")
        .agg(
            collect_in_rank_order(
                F.struct("word", "cnt"), F.col("rnk").isNotNull()
            ).alias("top_words"),
            F.sum("word_count").alias("word_count"),
        )
    )


def top_words_per_key(records: DataFrame, k: int = DEFAULT_K) -> DataFrame:
    """Return the top ``k`` words in each sender's record values. Null keys are grouped as a single sender."""
    words = record_words(
        records, decode_utf8("record_key").alias("key_text"), include_key=False
    )
    return top_k(count_words(words), k, ["key_text"])


def top_word_pairs(records: DataFrame, k: int = DEFAULT_K) -> DataFrame:
    """Return the ``k`` most frequent bigrams in record values for each minute."""
    bigrams = record_bigrams(records, minute_start("arrival_ts")).filter(
        F.col("next_word").isNotNull()
    )
    counts = count_words(
        bigrams.withColumnsRenamed({"word": "first_word", "next_word": "second_word"})
    )
    return top_k(
        counts, k, ["minute_start_ms"], [F.desc("cnt"), "first_word", "second_word"]
    )


def trending_words(records: DataFrame, k: int = DEFAULT_K) -> DataFrame:
    """Return the ``k`` words per minute with the largest count increase over the immediately preceding minute."""
    # After aggregation, even the most frequent word has only one row per minute, which limits skew.
    word_window = Window.partitionBy("word").orderBy("minute_start_ms")
    is_consecutive = (
        F.lag("minute_start_ms").over(word_window)
        == F.col("minute_start_ms") - MINUTE_MS
    )
    increases = (
        minute_word_counts(records)
        .withColumn(
            "previous_cnt",
            F.when(is_consecutive, F.lag("cnt").over(word_window)).otherwise(0),
        )
        .withColumn("rise", F.col("cnt") - F.col("previous_cnt"))
        .filter(F.col("rise") > 0)
    )
    return top_k(increases, k, ["minute_start_ms"], [F.desc("rise"), "word"])


def top_word_streaks(
    records: DataFrame,
    window_seconds: float = DEFAULT_WINDOW_SECONDS,
    k: int = DEFAULT_K,
) -> DataFrame:
    """Find each run of consecutive windows in which a word ranked in the top ``k``."""
    top_words = top_words_per_window(records, window_seconds=window_seconds, k=k)
    # Gaps and islands: a word appears at most once per window, so start - row_num * duration is constant in a streak.
    row_num = (
        F.row_number()
        .over(Window.partitionBy("word").orderBy("window_start_ms"))
        .cast("long")
    )
    return (
        top_words.withColumn(
            "streak",
            F.col("window_start_ms") - row_num * positive_duration_ms(window_seconds),
        )
        .groupBy("word", "streak")
        .agg(
            F.min("window_start_ms").alias("start_ms"),
            F.max("window_end_ms").alias("end_ms"),
            F.count("*").alias("window_count"),
            F.min("rnk").alias("best_rnk"),
            F.sum("cnt").alias("cnt"),
        )
        .drop("streak")
    )


def top_word_senders(records: DataFrame, k: int = DEFAULT_K) -> DataFrame:
    """Return the sender count and the most frequent sender for each minute's top words.

    Grouping by minute, word and sender barely reduces the row count. Scanning the text twice, and grouping
    only the top words by sender in the second pass, is much cheaper than shuffling all those counts.
    """
    group_cols = ["minute_start_ms", "word", "cnt", "rnk"]
    join_keys = ["minute_start_ms", "word"]
    ranked = materialize(top_k(minute_word_counts(records), k, ["minute_start_ms"]))
    words = prefilter_words(
        record_words(records, minute_start("arrival_ts"), "record_key"),
        ranked.select(*join_keys),
    )
    sender_counts = (
        count_words(words).withColumnRenamed("cnt", "uses").join(ranked, join_keys)
    )
    top_sender = F.min(F.struct((-F.col("uses")).alias("lightness"), "record_key"))
    return sender_counts.groupBy(*group_cols).agg(
        F.count("*").alias("sender_count"),
        F.hex(top_sender["record_key"]).alias("top_sender_hex"),
        F.max("uses").alias("top_sender_cnt"),
    )
