"""Decode raw records and files into text and lines. None of these transformations shuffle."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wordtide.functions import ColumnOrName
from wordtide.functions.clock import window_start
from wordtide.functions.text import (
    is_invalid_utf8,
    concat_key_value,
    split_lines,
    concat_raw_text,
    decode_utf8,
    decode_value,
)
from wordtide.functions.wire import bytes_to_long, has_number_width
from wordtide.settings import DEFAULT_WINDOW_SECONDS, positive_duration_ms
from wordtide.sources.tables import RECORD_ID

DECODED_SCHEMA = (
    "partition_id long, record_offset long, key_text string, value_text string, line string, "
    "malformed boolean, event_ms long"
)
NUMBERED_SCHEMA = "partition_id long, record_offset long, key_status string, key_number long, value_text string"


def record_lines(
    records: DataFrame, *keep: ColumnOrName, include_key: bool = True
) -> DataFrame:
    """Select the ``keep`` columns and a ``line`` holding each record's key and value, separated by a space.

    The key (the sender's name) is therefore treated as text unless ``include_key`` is false.
    """
    line = (
        concat_key_value("record_key", "record_value")
        if include_key
        else decode_value("record_value")
    )
    return records.select(*keep, line.alias("line"))


def value_lines(records: DataFrame, *keep: ColumnOrName) -> DataFrame:
    """Build lines from record values only, for topics with non-text keys."""
    return record_lines(records, *keep, include_key=False)


def raw_lines(
    records: DataFrame, *keep: ColumnOrName, include_key: bool = True
) -> DataFrame:
    """Build lines with the same words as :func:`record_lines`, intended for tokenization rather than display."""
    text_cols = ["record_key", "record_value"] if include_key else ["record_value"]
    return records.select(*keep, concat_raw_text(*text_cols).alias("line"))


def record_is_malformed() -> Column:
    return is_invalid_utf8("record_key") | is_invalid_utf8("record_value")


def decode_records(records: DataFrame) -> DataFrame:
    """Decode records with text keys, flagging those that contain invalid UTF-8 as ``malformed``."""
    return record_lines(
        records,
        *RECORD_ID,
        decode_utf8("record_key").alias("key_text"),
        decode_utf8("record_value").alias("value_text"),
        record_is_malformed().alias("malformed"),
        F.unix_millis("event_ts").alias("event_ms"),
    ).select(*RECORD_ID, "key_text", "value_text", "line", "malformed", "event_ms")


def key_status() -> Column:
    """Classify a numbered record's key as ``ok``, ``missing`` (null) or ``invalid`` (wrong byte length)."""
    key = F.col("record_key")
    return (
        F.when(key.isNull(), "missing")
        .when(has_number_width(key), "ok")
        .otherwise("invalid")
    )


def decode_numbered_records(records: DataFrame) -> DataFrame:
    """Decode records in the publisher's format. ``key_number`` is null unless the key status is ``ok``."""
    return records.select(
        *RECORD_ID,
        key_status().alias("key_status"),
        bytes_to_long("record_key").alias("key_number"),
        decode_utf8("record_value").alias("value_text"),
    )


def file_lines(files: DataFrame) -> DataFrame:
    """Split files into ``(file_id, line_no, line)`` rows with 1-based line numbers."""
    lines = files.select(
        "file_id",
        F.posexplode(split_lines(decode_utf8("file_bytes"))).alias("index", "line"),
    )
    return lines.select(
        "file_id", (F.col("index").cast("long") + 1).alias("line_no"), "line"
    )


def tumbling_window(
    df: DataFrame,
    timestamp_col: str = "arrival_ts",
    window_seconds: float = DEFAULT_WINDOW_SECONDS,
) -> DataFrame:
    """Add epoch-aligned window bounds (end exclusive) to each row, dropping rows with a null timestamp."""
    window_ms = positive_duration_ms(window_seconds)
    windowed = df.filter(F.col(timestamp_col).isNotNull()).select(
        "*", window_start(timestamp_col, window_ms)
    )
    return windowed.withColumn("window_end_ms", F.col("window_start_ms") + window_ms)
