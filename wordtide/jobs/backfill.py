"""Recompute top words from stored records by event time. All records are available, so none are dropped as late.

Each run appends its own ``run_id`` partition under each date, then logs the dates it covers. Readers load each date
from the latest run that covers it. A rerun therefore replaces its dates atomically, even if its output is empty, and
a failed run replaces nothing. Superseded partitions can be deleted at any time.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wordtide.functions.clock import utc_date, window_start
from wordtide.operators.top_words import top_words_per_window
from wordtide.settings import DEFAULT_K, DEFAULT_WINDOW_SECONDS, positive_duration_ms
from wordtide.sinks.batches import Batch, BatchLog
from wordtide.sources.tables import RECORD_SCHEMA
from wordtide.storage import read_parquet_table


def backfill_top_words(
    records: DataFrame,
    path: str,
    *,
    first_date: str | None = None,
    last_date: str | None = None,
    window_seconds: float = DEFAULT_WINDOW_SECONDS,
    k: int = DEFAULT_K,
) -> None:
    """Write date-partitioned ``top_words`` under ``path``, and records with no event time to ``unstamped``.

    Rebuilds exactly the UTC dates from ``first_date`` to ``last_date`` inclusive, even if the input has records
    outside that range. Without a range, it rebuilds every event date in the input, and for ``unstamped`` every
    arrival date, so specify the range unless ``records`` contains the full history.
    """
    window_date = utc_date(
        window_start("event_ts", positive_duration_ms(window_seconds))
    )
    arrival_date = utc_date(F.unix_millis("arrival_ts"))
    events = records
    null_ts_records = records.filter(F.col("event_ts").isNull())
    covered_dates = records.select(
        window_date.alias("window_date"), arrival_date.alias("arrival_date")
    ).distinct()
    if first_date or last_date:
        start, end = _parse_date_bounds(first_date, last_date)
        events = events.filter(window_date.between(start, end))
        null_ts_records = null_ts_records.filter(arrival_date.between(start, end))
        dates = records.sparkSession.range(1).select(
            F.explode(F.sequence(start, end)).alias("window_date")
        )
        covered_dates = dates.withColumn("arrival_date", F.col("window_date"))

    run = Batch.single()
    top_words = top_words_per_window(events, "event_ts", window_seconds, k).drop(
        "window_end_ms"
    )
    _write_date_partitions(
        top_words, "window_date", utc_date("window_start_ms"), f"{path}/top_words", run
    )
    _write_date_partitions(
        null_ts_records, "arrival_date", arrival_date, f"{path}/unstamped", run
    )
    _get_coverage_log(path).append(
        covered_dates.withColumn("run_id", F.lit(run.writer)), run
    )


def read_backfill(spark: SparkSession, path: str) -> DataFrame:
    df = _read_current_partitions(
        spark,
        path,
        "top_words",
        "window_start_ms long, word string, cnt long, rnk long",
        "window",
    )
    return df.select("window_date", "window_start_ms", "word", "cnt", "rnk")


def read_unstamped(spark: SparkSession, path: str) -> DataFrame:
    return _read_current_partitions(spark, path, "unstamped", RECORD_SCHEMA, "arrival")


def _parse_date_bounds(
    first_date: str | None, last_date: str | None
) -> tuple[Column, Column]:
    if not (first_date and last_date) or date.fromisoformat(
        first_date
    ) > date.fromisoformat(last_date):
        raise ValueError(
            f"first_date and last_date must both be given, in order; got {first_date} and {last_date}"
        )
    return F.lit(date.fromisoformat(first_date)), F.lit(date.fromisoformat(last_date))


def _get_coverage_log(path: str) -> BatchLog:
    return BatchLog(
        f"{path}/coverage", "window_date date, arrival_date date, run_id string"
    )


def _write_date_partitions(
    df: DataFrame, date_col: str, date_expr: Column, path: str, run: Batch
) -> None:
    # Rebalancing coalesces a small date partition into one file and splits a skewed one across tasks.
    rebalanced = df.withColumns(
        {date_col: date_expr, "run_id": F.lit(run.writer)}
    ).hint("rebalance", date_col)
    rebalanced.write.partitionBy(date_col, "run_id").mode("append").parquet(path)


def _read_current_partitions(
    spark: SparkSession, path: str, table: str, schema: str, date_prefix: str
) -> DataFrame:
    date_col = f"{date_prefix}_date"
    # The broadcast has one row per date regardless of data volume. It also lets the scan prune superseded partitions.
    latest_runs = (
        _get_coverage_log(path)
        .read(spark)
        .groupBy(date_col)
        .agg(F.max("run_id").alias("run_id"))
    )
    df = read_parquet_table(
        spark, f"{schema}, {date_col} date, run_id string", f"{path}/{table}"
    )
    return df.join(F.broadcast(latest_runs), [date_col, "run_id"], "left_semi").drop(
        "run_id"
    )
