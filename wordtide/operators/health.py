"""Health checks for an input topic: data quality auditing and idle period detection.

Both compare consecutive records within a topic partition, and partitions may be heavily skewed. They therefore
pre-aggregate small buckets in parallel and sort only the bucket summaries within each partition.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.window import WindowSpec

from wordtide.functions.clock import floor_to_multiple
from wordtide.functions.stats import total
from wordtide.operators.records import record_is_malformed
from wordtide.settings import DEFAULT_WINDOW_SECONDS, positive_duration_ms
from wordtide.sources.tables import RECORD_ID

OFFSETS_PER_BUCKET = 1 << 16


def audit_topic(records: DataFrame) -> DataFrame:
    """Report redeliveries, offset gaps, nulls, malformed text and out-of-order event timestamps per partition."""
    quality_checks = {
        "null_keys": F.col("record_key").isNull(),
        "null_values": F.col("record_value").isNull(),
        "malformed_records": record_is_malformed(),
        "unstamped_records": F.col("event_ts").isNull(),
    }
    distinct_records = (
        records.withColumns(quality_checks)
        .groupBy(*RECORD_ID, "event_ts", *quality_checks)
        .agg(F.count("*").alias("row_count"))
        .withColumn("stretch", floor_to_multiple("record_offset", OFFSETS_PER_BUCKET))
    )

    bucket_window = Window.partitionBy("partition_id", "stretch").orderBy(
        "record_offset"
    )
    timestamped_offset = F.when(F.col("event_ts").isNotNull(), F.col("record_offset"))
    bucket_stats = (
        distinct_records.withColumn(
            "steps_back",
            F.col("event_ts") < _previous_non_null("event_ts", bucket_window),
        )
        .groupBy("partition_id", "stretch")
        .agg(
            total("row_count"),
            F.count("*").alias("record_count"),
            F.min("record_offset").alias("first_offset"),
            F.max("record_offset").alias("last_offset"),
            *[F.count_if(name).alias(name) for name in quality_checks],
            F.count_if("steps_back").alias("backward_steps"),
            F.min_by("event_ts", timestamped_offset).alias("first_stamp"),
            F.max_by("event_ts", timestamped_offset).alias("last_stamp"),
        )
    )

    partition_window = Window.partitionBy("partition_id").orderBy("stretch")
    return (
        bucket_stats.withColumn(
            "steps_back",
            F.col("first_stamp") < _previous_non_null("last_stamp", partition_window),
        )
        .groupBy("partition_id")
        .agg(
            total("row_count"),
            total("record_count"),
            F.min("first_offset").alias("first_offset"),
            F.max("last_offset").alias("last_offset"),
            (
                F.max("last_offset") - F.min("first_offset") - F.sum("record_count") + 1
            ).alias("missing_offsets"),
            *[total(name) for name in quality_checks],
            (F.sum("backward_steps") + F.count_if("steps_back")).alias(
                "backward_steps"
            ),
        )
    )


def idle_periods(
    records: DataFrame,
    min_idle_seconds: float = 10,
    window_seconds: float = DEFAULT_WINDOW_SECONDS,
) -> DataFrame:
    """Find idle periods between consecutive records of a partition, and count the empty windows in each."""
    idle_ms = positive_duration_ms(min_idle_seconds, "min_idle_seconds")
    window_ms = positive_duration_ms(window_seconds)
    arrival_ms = F.unix_millis("arrival_ts")
    # An idle period cannot fit inside a bucket of width idle_ms, so only each bucket's first and last arrival matter.
    bucket_bounds = records.groupBy(
        "partition_id", floor_to_multiple(arrival_ms, idle_ms).alias("stretch")
    ).agg(F.min(arrival_ms).alias("first_ms"), F.max(arrival_ms).alias("last_ms"))
    gaps = bucket_bounds.select(
        "partition_id",
        F.lag("last_ms")
        .over(Window.partitionBy("partition_id").orderBy("stretch"))
        .alias("idle_from_ms"),
        F.col("first_ms").alias("idle_until_ms"),
    )
    windows_apart = (
        floor_to_multiple("idle_until_ms", window_ms)
        - floor_to_multiple("idle_from_ms", window_ms)
    ) / window_ms
    return gaps.filter(
        F.col("idle_until_ms") - F.col("idle_from_ms") >= idle_ms
    ).withColumn("empty_windows", F.greatest(windows_apart.cast("long") - 1, F.lit(0)))


def _previous_non_null(col_name: str, window_spec: WindowSpec) -> Column:
    """Return the last non-null value before the current row."""
    return F.last(col_name, ignorenulls=True).over(
        window_spec.rowsBetween(Window.unboundedPreceding, -1)
    )
