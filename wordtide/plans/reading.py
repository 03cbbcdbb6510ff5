"""Plans that read, decode, tokenize and archive the input."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wordtide.operators import records, words
from wordtide.plans import sql
from wordtide.plans.one_off import new_run, stream_in_place
from wordtide.sources.tables import RECORD_ID, read_table
from wordtide.storage import new_folder, read_parquet_table
from wordtide.streaming import landing

_LINE = f"coalesce({sql.text('record_key')}, '') || ' ' || coalesce({sql.text('record_value')}, '')"


def read_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the text topic into a table of decoded keys, values and lines, tolerating malformed bytes."""
    path = new_folder(spark, "decoded")
    landing.store_decoded_records(
        stream_in_place(spark, data_dir), path, new_run(spark)
    ).awaitTermination()
    return read_parquet_table(spark, records.DECODED_SCHEMA, path)


READ_RECORDS_SQL = f"""
SELECT partition_id, record_offset, {sql.text("record_key")} AS key_text, {sql.text("record_value")} AS value_text,
       {_LINE} AS line, {sql.MALFORMED_RECORD} AS malformed, {sql.millis("event_ts")} AS event_ms
FROM topic_records
"""


def read_numbered_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the numbered topic into output and quarantine tables, and return the decoded records from both."""
    path = new_folder(spark, "numbered")
    stream = stream_in_place(spark, data_dir, "numbered_records")
    landing.store_numbered_records(stream, path, new_run(spark)).awaitTermination()
    quarantined = records.decode_numbered_records(
        landing.quarantine_log(path).read(spark)
    )
    return landing.numbered_log(path).read(spark).unionByName(quarantined)


READ_NUMBERED_RECORDS_SQL = f"""
SELECT partition_id, record_offset,
       CASE WHEN record_key IS NULL THEN 'missing' WHEN octet_length(record_key) = 8 THEN 'ok' ELSE 'invalid' END
           AS key_status,
       CASE WHEN key_status = 'ok' THEN record_key::BIT::BIGINT END AS key_number,
       {sql.text("record_value")} AS value_text
FROM numbered_records
"""


def read_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each text file into numbered lines, regardless of line ending style."""
    return records.file_lines(read_table(spark, data_dir, "text_files"))


READ_LINES_SQL = f"SELECT file_id, line_no, line FROM {sql.FILE_LINES}"


def record_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each text topic record as the line that the word jobs read: its key and value separated by a space."""
    return records.record_lines(
        read_table(spark, data_dir, "topic_records"), *RECORD_ID
    )


RECORD_LINES_SQL = (
    f"SELECT partition_id, record_offset, {_LINE} AS line FROM topic_records"
)


def value_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each numbered topic record's value as a line, omitting the key because it is not text."""
    return records.value_lines(
        read_table(spark, data_dir, "numbered_records"), *RECORD_ID
    )


VALUE_LINES_SQL = f"""
SELECT partition_id, record_offset, coalesce({sql.text("record_value")}, '') AS line FROM numbered_records
"""


def tokenize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokenize each record into words and their positions, with the key's words first."""
    return words.tokenize(
        records.record_lines(read_table(spark, data_dir), *RECORD_ID),
        with_position=True,
    )


TOKENIZE_SQL = f"""
SELECT partition_id, record_offset, generate_subscripts(list, 1) - 1 AS pos, unnest(list) AS word
FROM (SELECT *, {sql.words("record_key")} || {sql.words("record_value")} AS list FROM topic_records)
"""


def tumbling_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each record to a five-second tumbling window by event time."""
    windowed = records.tumbling_window(
        read_table(spark, data_dir, "topic_records"), "event_ts"
    )
    return windowed.select(*RECORD_ID, "window_start_ms", "window_end_ms")


TUMBLING_WINDOW_SQL = f"""
SELECT partition_id, record_offset, {sql.start("event_ts", 5000)} AS window_start_ms,
       window_start_ms + 5000 AS window_end_ms
FROM topic_records WHERE event_ts IS NOT NULL
"""


def archive_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive the deduplicated raw topic in hourly folders, and summarize the archive per hour and topic partition."""
    path = new_folder(spark, "archive")
    landing.archive_topic(
        stream_in_place(spark, data_dir), path, new_run(spark)
    ).awaitTermination()
    byte_totals = [
        F.coalesce(F.sum(F.octet_length(f"record_{field}")), F.lit(0)).alias(
            f"{field}_bytes"
        )
        for field in ("key", "value")
    ]
    archive = landing.archive_table(path).read(spark)
    return archive.groupBy("arrival_date", "arrival_hour", "partition_id").agg(
        F.count("*").alias("record_count"),
        F.min("record_offset").alias("first_offset"),
        F.max("record_offset").alias("last_offset"),
        *byte_totals,
    )


ARCHIVE_TOPIC_SQL = """
SELECT make_timestamp(epoch_us(arrival_ts))::DATE AS arrival_date,
       hour(make_timestamp(epoch_us(arrival_ts))) AS arrival_hour, partition_id,
       count(*) AS record_count, min(record_offset) AS first_offset, max(record_offset) AS last_offset,
       coalesce(sum(octet_length(record_key)), 0)::BIGINT AS key_bytes,
       coalesce(sum(octet_length(record_value)), 0)::BIGINT AS value_bytes
FROM (SELECT DISTINCT * FROM topic_records) GROUP BY ALL
"""
