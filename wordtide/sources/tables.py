"""Schemas and readers for the tables in a data directory, each stored as ``<name>.parquet``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# A topic record. event_ts is the producer's event time; arrival_ts is the topic's ingestion time.
RECORD_SCHEMA = (
    "partition_id long, record_offset long, record_key binary, record_value binary, "
    "event_ts timestamp, arrival_ts timestamp, timestamp_type int, topic string"
)

# The unique key of a record. Rows that share it are duplicate deliveries.
RECORD_ID = ("partition_id", "record_offset")

# The sort key that orders records across all partitions of a topic.
RECORD_ORDER = ("arrival_ts", *RECORD_ID)

# Per-minute word-length counters reported by a remote collector.
REPORT_SCHEMA = (
    "report_id long, shard_id long, site string, period_ts timestamp, sent_ts timestamp, "
    "sum_length long, word_count long"
)

SCHEMAS = {
    "topic_records": RECORD_SCHEMA,
    "numbered_records": RECORD_SCHEMA,
    "outbox_pairs": "pair_key long, pair_value string",
    "text_files": "file_id long, file_path string, modified_ts timestamp, file_bytes binary",
    "shard_reports": REPORT_SCHEMA,
    "job_params": "run_id long, window_seconds int, top_k int, include_key boolean, output_topic string",
    "listed_words": "word string, list_name string",
    "documents": "doc_id long, source string, text string",
}


def table_path(data_dir: str, name: str) -> str:
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"


def read_table(
    spark: SparkSession, data_dir: str, name: str = "topic_records"
) -> DataFrame:
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))
