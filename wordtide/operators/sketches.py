"""Approximate aggregations using fixed-size sketches, for when exact per-word counts would be too large."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wordtide.functions.clock import (
    explode_periods,
    floor_to_multiple,
    hour_start,
    minute_start,
)
from wordtide.functions.stats import total
from wordtide.operators.scan import running_sum, with_running_aggregates
from wordtide.operators.words import record_words
from wordtide.storage import materialize

# 2**14 HyperLogLog registers: 16 KB per sketch and a standard error of 0.8%.
_HLL_LOG_REGISTERS = 14

# With these dimensions, a count-min sketch (Cormode and Muthukrishnan, 2005) overestimates by more than 0.01% of
# the total word count for at most one word in 1,800. It is stored in pages to keep rows small.
_COUNT_MIN_DEPTH = 4
_COUNT_MIN_WIDTH = 1 << 16
_COUNTERS_PER_PAGE = 1 << 10

_MERGE_BRANCHES = 1024

DEFAULT_PERCENTILES = (1, 50, 90, 95, 99)


def vocabulary_sketches(records: DataFrame) -> DataFrame:
    """Compute the exact word count and a mergeable HyperLogLog sketch of distinct words for each minute."""
    return (
        record_words(records, minute_start("arrival_ts"))
        .groupBy("minute_start_ms")
        .agg(
            F.count("*").alias("word_count"),
            F.hll_sketch_agg("word", _HLL_LOG_REGISTERS).alias("sketch"),
        )
    )


def estimate_vocabulary_sizes(sketches: DataFrame) -> DataFrame:
    """Estimate distinct word counts per minute, per hour and overall from :func:`vocabulary_sketches`."""
    estimate = F.coalesce(F.hll_sketch_estimate(F.hll_union_agg("sketch")), F.lit(0))
    aggregates = [total("word_count"), estimate.alias("distinct_estimate")]
    periods = (
        sketches.select(
            explode_periods("minute_start_ms", ("minute", "hour")),
            "word_count",
            "sketch",
        )
        .groupBy("grain", "period_start_ms")
        .agg(*aggregates)
    )
    return periods.unionByName(
        sketches.agg(*aggregates).withColumn("grain", F.lit("all")),
        allowMissingColumns=True,
    )


def frequent_items(word: str, k: int, max_error_share: float) -> Column:
    """Aggregate up to ``k`` of the most frequent words into an array of ``(item, count)``.

    Counts are never underestimated, and are overestimated by at most ``max_error_share`` of the total word count.
    Words too rare to distinguish from that error are omitted.
    """
    return F.call_function(
        "approx_top_k", F.col(word), F.lit(k), _items_to_track(k, max_error_share)
    )


def frequent_words(records: DataFrame, inverse_support: int = 1000) -> DataFrame:
    """Find all words with a relative frequency of at least ``1 / inverse_support``, in one pass and bounded memory.

    Counts are overestimated by at most a quarter of that threshold, so slightly rarer words may also be returned.
    """
    num_candidates = 2 * inverse_support
    capacity = _items_to_track(num_candidates, max_error_share=0.25 / inverse_support)
    # Each task builds a sketch. Merge them in two stages, because a single task could not hold them all.
    partial_sketches = (
        record_words(
            records,
            F.pmod(F.spark_partition_id(), F.lit(_MERGE_BRANCHES)).alias("branch"),
        )
        .groupBy("branch")
        .agg(
            F.call_function("approx_top_k_accumulate", "word", capacity).alias(
                "sketch"
            ),
            F.count("*").alias("cnt"),
        )
    )
    merged_sketch = F.call_function("approx_top_k_combine", "sketch", capacity)
    # Without a grouping key, a task with no sketches would emit an empty partial merge, which Spark cannot serialize.
    summary = partial_sketches.groupBy(F.lit("all")).agg(
        F.call_function(
            "approx_top_k_estimate", merged_sketch, F.lit(num_candidates)
        ).alias("items"),
        F.sum("cnt").alias("total_words"),
    )
    estimates = summary.select(
        F.inline("items").alias("word", "cnt_estimate"), "total_words"
    )
    return estimates.filter(
        F.col("cnt_estimate") * inverse_support >= F.col("total_words")
    )


def frequency_sketches(records: DataFrame) -> DataFrame:
    """Build a count-min sketch of each hour's words, as ``(hour_start_ms, page, counters, total_words)`` rows.

    Every page of an hour is emitted, even if empty, so a lookup only needs an inner join on ``page``.
    """
    counters = (
        record_words(records, hour_start("arrival_ts"))
        .select("hour_start_ms", _counter_indices("word"))
        .groupBy("hour_start_ms", "slot")
        .agg(F.count("*").alias("cnt"))
    )
    page_starts = F.sequence(
        F.lit(0),
        F.lit(_COUNT_MIN_DEPTH * _COUNT_MIN_WIDTH - 1),
        F.lit(_COUNTERS_PER_PAGE),
    )
    empty_pages = (
        counters.groupBy("hour_start_ms")
        .agg(
            F.sum(F.when(F.col("slot") < _COUNT_MIN_WIDTH, F.col("cnt"))).alias(
                "total_words"
            )
        )
        .withColumn("page", F.explode(page_starts))
    )
    entries = counters.select(
        "hour_start_ms", _page_of("slot"), F.struct("slot", "cnt").alias("entry")
    )
    return (
        entries.unionByName(empty_pages, allowMissingColumns=True)
        .groupBy("hour_start_ms", "page")
        .agg(
            F.map_from_entries(F.collect_list("entry")).alias("counters"),
            total("total_words"),
        )
    )


def estimate_word_counts(sketches: DataFrame, words: DataFrame) -> DataFrame:
    """Estimate the hourly count of each of the distinct ``words`` from :func:`frequency_sketches`."""
    lookups = words.select("word", _counter_indices("word")).select(
        "*", _page_of("slot")
    )
    counter = F.coalesce(F.try_element_at("counters", "slot"), F.lit(0))
    return (
        sketches.join(lookups, "page")
        .groupBy("hour_start_ms", "word")
        .agg(
            F.min(counter).alias("cnt_estimate"),
            F.max("total_words").alias("total_words"),
        )
    )


def delay_quantiles(
    records: DataFrame, percentiles: Sequence[int] = DEFAULT_PERCENTILES
) -> DataFrame:
    """Compute hourly percentiles of the delay between event time and arrival time.

    Each task pre-aggregates record counts by hour and delay in milliseconds. A distributed running sum ordered by
    delay then gives exact ranks without collecting a whole hour in one task.
    """
    delay_ms = (F.unix_millis("arrival_ts") - F.unix_millis("event_ts")).alias(
        "delay_ms"
    )
    timestamped = records.filter(F.col("event_ts").isNotNull())
    counts = materialize(
        timestamped.groupBy(hour_start("arrival_ts"), delay_ms).count()
    )
    hourly_totals = counts.groupBy("hour_start_ms").agg(
        F.sum("count").alias("row_count")
    )
    target_rank = F.greatest(
        F.ceil(F.col("row_count") * F.col("percentile") / 100), F.lit(1)
    )
    return (
        with_running_aggregates(
            counts,
            ["delay_ms"],
            {"last_rank": running_sum("count")},
            within=["hour_start_ms"],
        )
        .join(F.broadcast(hourly_totals), "hour_start_ms")
        .withColumn(
            "percentile", F.explode(F.lit(list(percentiles)).cast("array<long>"))
        )
        .filter(
            target_rank.between(
                F.col("last_rank") - F.col("count") + 1, F.col("last_rank")
            )
        )
        .select("hour_start_ms", "percentile", "delay_ms", "row_count")
    )


def _items_to_track(k: int, max_error_share: float) -> Column:
    """Size a frequent-items sketch: its error is at most 3.5 / slots, with at least 4/3 slots per tracked item."""
    return F.lit(max(k, math.ceil(3.5 * 0.75 / max_error_share)))


def _counter_indices(word: str) -> Column:
    """Explode a word into one counter index per count-min sketch row, using a flattened row-major layout."""
    slots = [
        row * _COUNT_MIN_WIDTH
        + F.pmod(F.xxhash64(F.lit(row), word), F.lit(_COUNT_MIN_WIDTH))
        for row in range(_COUNT_MIN_DEPTH)
    ]
    return F.explode(F.array(*slots)).alias("slot")


def _page_of(slot: str) -> Column:
    return floor_to_multiple(slot, _COUNTERS_PER_PAGE).alias("page")
