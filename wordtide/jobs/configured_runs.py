"""Execute multiple top-words runs, each with its own settings, in a single pass over the text."""

from __future__ import annotations

import math
from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from wordtide.functions.clock import SECOND_MS, floor_to_multiple
from wordtide.operators.ranking import top_k
from wordtide.operators.words import key_and_value_counts
from wordtide.sinks.messages import decode_word_counts, word_count_messages
from wordtide.sources.topics import (
    STORED_MESSAGE_SCHEMA,
    FolderTopic,
    Topic,
    stamp_messages,
)
from wordtide.storage import materialize, read_parquet_table, stored

# Maximum number of settings ranked per Spark job. Longer lists are split across jobs to keep query plans small.
_SETTINGS_PER_JOB = 16


def validate_runs(requests: DataFrame) -> DataFrame:
    """Add ``status`` (``ok`` or ``rejected``) and a rejection ``reason``. ``include_key`` defaults to true."""
    errors = [
        F.when(F.coalesce(name, F.lit(0)) < 1, f"{name} must be at least 1")
        for name in ("window_seconds", "top_k")
    ]
    reason = F.coalesce(*errors)
    return requests.withColumns(
        {
            "include_key": F.coalesce("include_key", F.lit(True)),
            "status": F.when(reason.isNull(), "ok").otherwise("rejected"),
            "reason": reason,
        }
    )


def carry_out_runs(records: DataFrame, requests: DataFrame, path: str) -> None:
    """Write each request's validation status to ``runs`` under the new folder ``path``, and run the valid ones.

    Words are counted once, in panes whose length divides every run's window length. Runs that share a window
    length and ``include_key`` are also ranked together. Each run writes to its own :func:`get_run_output_topic`.
    """
    runs = materialize(validate_runs(requests), f"{path}/runs")
    valid_runs = runs.filter(F.col("status") == "ok")
    settings = (
        valid_runs.groupBy("window_seconds", "include_key")
        .agg(F.max("top_k").alias("k"))
        .collect()
    )
    if not settings:
        return
    pane_ms = SECOND_MS * math.gcd(*[setting["window_seconds"] for setting in settings])
    with stored(key_and_value_counts(records, pane_ms)) as panes:
        for start in range(0, len(settings), _SETTINGS_PER_JOB):
            rankings = [
                _top_words_for_setting(panes, setting)
                for setting in settings[start : start + _SETTINGS_PER_JOB]
            ]
            run_results = (
                reduce(DataFrame.unionByName, rankings)
                .join(valid_runs, ["window_seconds", "include_key"])
                .filter(F.col("rnk") <= F.col("top_k"))
                .select(
                    "run_id", "window_start_ms", "window_end_ms", "word", "cnt", "rnk"
                )
            )
            messages = stamp_messages(word_count_messages(run_results, keep=["run_id"]))
            messages.write.partitionBy("run_id").mode("append").parquet(
                f"{path}/messages"
            )


def get_run_output_topic(path: str, run_id: int) -> FolderTopic:
    """Return the topic that holds a run's output messages."""
    return FolderTopic(f"{path}/messages/run_id={run_id}")


def publish_run_results(
    spark: SparkSession, path: str, open_topic: Callable[[str], Topic]
) -> None:
    """Publish the messages of each valid run under ``path`` to its ``output_topic``, if one is configured."""
    runs = read_parquet_table(
        spark, "run_id long, status string, output_topic string", f"{path}/runs"
    )
    for run in runs.filter(
        (F.col("status") == "ok") & (F.col("output_topic") != "")
    ).toLocalIterator():
        records = (
            get_run_output_topic(path, run["run_id"])
            .read(spark)
            .select("record_key", "record_value", "headers")
        )
        open_topic(run["output_topic"]).write(records.toDF("key", "value", "headers"))


def read_run_results(spark: SparkSession, path: str) -> DataFrame:
    """Return the published rows of all valid runs, plus one row with null results per rejected run."""
    messages = read_parquet_table(
        spark, f"{STORED_MESSAGE_SCHEMA}, run_id long", f"{path}/messages"
    )
    published = decode_word_counts(
        messages.withColumnsRenamed({"key": "record_key", "value": "record_value"})
    )
    rejected_runs = read_parquet_table(
        spark, "run_id long, status string", f"{path}/runs"
    ).filter(F.col("status") == "rejected")
    results = published.select(
        "run_id", F.lit("ok").alias("status"), "window_start_ms", "word", "cnt", "rnk"
    )
    return results.unionByName(rejected_runs, allowMissingColumns=True)


def _top_words_for_setting(panes: DataFrame, setting: Row) -> DataFrame:
    window_ms = SECOND_MS * setting["window_seconds"]
    count_col = F.col("with_keys" if setting["include_key"] else "values_only")
    counts = (
        panes.filter(count_col > 0)
        .groupBy(
            floor_to_multiple("window_start_ms", window_ms).alias("window_start_ms"),
            "word",
        )
        .agg(F.sum(count_col).alias("cnt"))
    )
    return top_k(counts, setting["k"], ["window_start_ms"]).withColumns(
        {
            "window_end_ms": F.col("window_start_ms") + window_ms,
            "window_seconds": F.lit(setting["window_seconds"]),
            "include_key": F.lit(setting["include_key"]),
        }
    )
