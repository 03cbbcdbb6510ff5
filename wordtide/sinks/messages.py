"""Encoders and decoders for the messages that the jobs publish.

A basic consumer needs only the key and value: text is UTF-8 and numbers are eight big-endian bytes.
Additional metadata about a result, such as its window, is stored in the headers.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wordtide.functions.text import decode_utf8
from wordtide.functions.wire import (
    bytes_to_double,
    bytes_to_long,
    double_to_bytes,
    long_to_bytes,
    decode_number_header,
    encode_number_headers,
)

_HEADERS_TYPE = "array<struct<key: string, value: binary>>"


def with_constant_key(df: DataFrame) -> DataFrame:
    """Set ``key`` to the empty string on every row.

    Unlike a null key, this routes all updates of a running aggregate to one partition, preserving their order.
    """
    return df.withColumn("key", F.lit(""))


def pair_messages(pairs_df: DataFrame) -> DataFrame:
    """Encode messages with a numeric key and a text value. Nulls are preserved."""
    return pairs_df.select(_message(long_to_bytes("key"), F.col("value")))


def word_count_messages(top_words_df: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Encode the word as key, its count as value, and all other columns, such as window and rank, as headers.

    The ``keep`` columns are passed through instead, so that a writer can use them for routing.
    """
    header_cols = [
        name for name in top_words_df.columns if name not in ("word", "cnt", *keep)
    ]
    return top_words_df.select(
        *_message(F.col("word"), long_to_bytes("cnt"), *header_cols), *keep
    )


def longest_word_messages(df: DataFrame) -> DataFrame:
    """Encode the longest word as a message with the constant key."""
    return with_constant_key(df).select(_message(F.col("key"), F.col("longest_word")))


def average_length_messages(df: DataFrame) -> DataFrame:
    """Encode the mean word length as a message with the constant key, and its sum and count as headers."""
    value = double_to_bytes("avg_length")
    return with_constant_key(df).select(
        _message(F.col("key"), value, "sum_length", "word_count")
    )


def decode_word_counts(records: DataFrame) -> DataFrame:
    """Add the columns that :func:`word_count_messages` encoded."""
    return records.select(
        "*",
        decode_number_header("window_start_ms"),
        decode_number_header("window_end_ms"),
        decode_utf8("record_key").alias("word"),
        bytes_to_long("record_value").alias("cnt"),
        decode_number_header("rnk"),
    )


def decode_longest_word(records: DataFrame) -> DataFrame:
    """Add the column that :func:`longest_word_messages` encoded."""
    return records.withColumn("longest_word", decode_utf8("record_value"))


def decode_average_length(records: DataFrame) -> DataFrame:
    """Add the columns that :func:`average_length_messages` encoded."""
    return records.select(
        "*",
        decode_number_header("sum_length"),
        decode_number_header("word_count"),
        bytes_to_double("record_value").alias("avg_length"),
    )


def message_key() -> Column:
    """Decode the key of a result message as UTF-8 text."""
    return decode_utf8("record_key").alias("message_key")


def value_hex() -> Column:
    """Return the raw bytes of a message's value as a hex string."""
    return F.hex("record_value").alias("value_hex")


def _message(key: Column, value: Column, *header_cols: str) -> list[Column]:
    return [
        key.cast("binary").alias("key"),
        value.cast("binary").alias("value"),
        encode_number_headers(*header_cols).cast(_HEADERS_TYPE).alias("headers"),
    ]
