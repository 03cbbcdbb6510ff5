"""Test column expressions against plain Python reference implementations."""

import itertools
import math
import struct
from collections import Counter
from datetime import date

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.support import tokenize_texts
from wordtide.functions import clock, stats, text, wire

few_examples = settings(max_examples=8, deadline=None, database=None)


def evaluate_expression(spark, data_type, values, expression):
    df = spark.createDataFrame(list(enumerate(values)), f"position int, x {data_type}")
    return [value for _, value in sorted(df.select("position", expression).collect())]


def test_extract_words_matches_ascii_tokens_and_preserves_case(spark):
    expected = {
        "hi there": ["hi", "there"],
        " hi": ["hi"],
        "": [],
        "?!": [],
        "don't e-mail": ["don", "t", "e", "mail"],
        "a_b 3.14": ["a_b", "3", "14"],
        "Hi hi HI": ["Hi", "hi", "HI"],
        "café naïve": ["caf", "na", "ve"],
        "你好 ٣": [],
        "a😀b": ["a", "b"],
        "a\tb\r\nc": ["a", "b", "c"],
    }
    assert evaluate_expression(
        spark, "string", expected, text.extract_words("x")
    ) == list(expected.values())
    assert evaluate_expression(spark, "string", expected, text.has_words("x")) == [
        bool(words) for words in expected.values()
    ]


def test_invalid_utf8_is_replaced_per_unicode_recommendation(spark):
    # Synthetic corrupt input: every short sequence of UTF-8 boundary bytes.
    boundary_bytes = bytes.fromhex("41 80 8f 90 9f a0 bf c1 c2 e0 ed ef f0 f4 f5")
    samples = [
        bytes(seq)
        for size in range(5)
        for seq in itertools.product(boundary_bytes, repeat=size)
    ]
    decoded_samples = [sample.decode(errors="replace") for sample in samples]
    words = text.extract_words(text.decode_utf8("x"))
    raw_words = text.extract_words(text.concat_raw_text("x"))
    expression = F.struct(
        text.decode_utf8("x"), text.is_invalid_utf8("x"), words, raw_words
    )
    assert [
        tuple(row) for row in evaluate_expression(spark, "binary", samples, expression)
    ] == [
        (
            decoded,
            decoded.encode() != sample,
            tokenize_texts(sample),
            tokenize_texts(sample),
        )
        for sample, decoded in zip(samples, decoded_samples)
    ]


@few_examples
@given(
    st.lists(st.text("ab \r\n\x0c\x85\u2028😀", max_size=8), min_size=40, max_size=40)
)
def test_split_lines_splits_only_on_lf_cr_or_crlf(spark, texts):
    expected = [
        [line.decode() for line in sample.encode().splitlines()] for sample in texts
    ]
    assert (
        evaluate_expression(spark, "string", texts, text.split_lines("x")) == expected
    )


@few_examples
@given(
    st.lists(
        st.lists(st.text("aB_", min_size=1, max_size=3), max_size=9),
        min_size=40,
        max_size=40,
    )
)
def test_array_statistics_break_ties_by_byte_order(spark, arrays):
    def expected_stats(words):
        counts = Counter(words)
        return (
            min(words, key=lambda word: (-len(word), word), default=None),
            min(words, key=lambda word: (-counts[word], word), default=None),
            sum(map(len, words)),
        )

    expression = F.struct(
        stats.array_longest_word("x"),
        stats.array_most_frequent_word("x"),
        stats.total_length("x"),
    )
    assert [
        tuple(row)
        for row in evaluate_expression(spark, "array<string>", arrays, expression)
    ] == list(map(expected_stats, arrays))


def test_longs_serialize_as_big_endian_twos_complement(spark):
    numbers = [0, 5, -1, 255, 256, 2**32, 2**63 - 1, -(2**63), -(2**63) + 1]
    packed = [struct.pack(">q", number) for number in numbers]
    assert evaluate_expression(
        spark, "long", [*numbers, None], wire.long_to_bytes("x")
    ) == [*packed, None]
    assert (
        evaluate_expression(spark, "binary", packed, wire.bytes_to_long("x")) == numbers
    )
    assert evaluate_expression(spark, "int", [-1], wire.long_to_bytes("x")) == [
        b"\xff" * 8
    ]


def test_wrong_length_bytes_deserialize_to_null(spark):
    invalid_values = [None, b"", b"1234567", b"\xff" * 9]
    assert (
        evaluate_expression(spark, "binary", invalid_values, wire.bytes_to_long("x"))
        == [None] * 4
    )
    assert (
        evaluate_expression(spark, "binary", invalid_values, wire.bytes_to_double("x"))
        == [None] * 4
    )


def test_doubles_serialize_as_big_endian_ieee_754(spark):
    numbers = [2.7, 3.5, 17 / 6, 0.0, -1.5, 5e-324, math.inf, math.nan]
    packed = [struct.pack(">d", number) for number in numbers]
    assert evaluate_expression(
        spark, "double", [*numbers, None], wire.double_to_bytes("x")
    ) == [*packed, None]
    assert [
        struct.pack(">d", decoded)
        for decoded in evaluate_expression(
            spark, "binary", packed, wire.bytes_to_double("x")
        )
    ] == packed


def test_windows_and_dates_align_to_utc_including_before_epoch(spark):
    ms = F.unix_millis(F.timestamp_micros("x"))
    expression = F.struct(
        clock.window_start(F.timestamp_micros("x"), 5000),
        clock.utc_date(ms),
        clock.utc_hour(ms),
    )
    assert [
        tuple(row)
        for row in evaluate_expression(
            spark, "long", [-1, 0, 4_999_999, 5_000_000], expression
        )
    ] == [
        (-5000, date(1969, 12, 31), 23),
        (0, date(1970, 1, 1), 0),
        (0, date(1970, 1, 1), 0),
        (5000, date(1970, 1, 1), 0),
    ]
