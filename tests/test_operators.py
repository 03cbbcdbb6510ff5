"""Test batch operators on small inputs against hand-computed or brute-force results."""

import itertools
import math
import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from tests.support import T0, create_df, number_key, make_record, to_sorted_tuples
from wordtide.operators import audits, health, lengths, words
from wordtide.operators.ranking import refresh_top_k, top_k
from wordtide.operators.records import (
    decode_numbered_records,
    record_lines,
    tumbling_window,
    value_lines,
)
from wordtide.operators.scan import (
    running_max,
    running_min,
    running_sum,
    with_running_aggregates,
)
from wordtide.operators.sliding import sliding_top_k
from wordtide.operators.top_words import (
    top_word_lists,
    top_word_senders,
    top_words_per_window,
)
from wordtide.operators.words import count_words, tokenize
from wordtide.sinks.messages import word_count_messages

GREETINGS = ["hi there", "hi", "hi sue bob", "hi sue", "hi bob"]


def lines(spark, texts):
    return spark.createDataFrame([(text,) for text in texts], "line string")


def rank_top_k(counts, k):
    return [
        (word, cnt, rnk)
        for rnk, (word, cnt) in enumerate(sorted(counts.items(), key=by_count)[:k], 1)
    ]


def by_count(entry):
    return -entry[1], entry[0]


def test_lines_keep_separator_and_treat_nulls_as_empty(spark):
    pairs = [("k", "v"), (None, "v"), ("k", None), (None, None)]
    records_df = create_df(
        spark,
        [
            make_record(0, value, key, offset=offset)
            for offset, (key, value) in enumerate(pairs)
        ],
    )
    assert to_sorted_tuples(record_lines(records_df, "record_offset")) == [
        (0, "k v"),
        (1, " v"),
        (2, "k "),
        (3, " "),
    ]
    assert to_sorted_tuples(value_lines(records_df, "record_offset")) == [
        (0, "v"),
        (1, "v"),
        (2, ""),
        (3, ""),
    ]


def test_numeric_keys_are_classified_as_ok_missing_or_invalid(spark):
    records_df = create_df(
        spark,
        [make_record(0, "v", key) for key in (number_key(-2), None, b"", b"123456789")],
    )
    assert to_sorted_tuples(
        decode_numbered_records(records_df), "key_status", "key_number"
    ) == [
        ("invalid", None),
        ("invalid", None),
        ("missing", None),
        ("ok", -2),
    ]


def test_tokenize_keeps_lines_without_words_only_when_requested(spark):
    lines_df = lines(spark, ["b a", "?!", None])
    assert to_sorted_tuples(tokenize(lines_df, with_position=True)) == [
        (0, "b"),
        (1, "a"),
    ]
    assert to_sorted_tuples(tokenize(lines_df, keep_wordless=True)) == [
        (None,),
        (None,),
        ("a",),
        ("b",),
    ]


def test_computes_top_words_longest_word_and_average_length(spark):
    lines_df = lines(spark, GREETINGS)
    assert to_sorted_tuples(
        top_k(count_words(tokenize(lines_df)), 5), "rnk", "word", "cnt"
    ) == [
        (1, "hi", 5),
        (2, "bob", 2),
        (3, "sue", 2),
        (4, "there", 1),
    ]
    assert to_sorted_tuples(lengths.longest_word(lines_df)) == [("there", 5)]
    assert to_sorted_tuples(lengths.average_word_length(lines_df)) == [(27, 10, 2.7)]


def test_window_end_is_exclusive_and_ties_break_by_word(spark):
    records_df = create_df(
        spark,
        [
            make_record(0, "a a b"),
            make_record(4999, "b a c"),
            make_record(5000, "f e d"),
            make_record(15_000, "g"),
        ],
    )
    assert to_sorted_tuples(top_words_per_window(records_df, k=2)) == [
        (0, 5000, "a", 3, 1),
        (0, 5000, "b", 2, 2),
        (5000, 10_000, "d", 1, 1),
        (5000, 10_000, "e", 1, 2),
        (15_000, 20_000, "g", 1, 1),
    ]


def test_tumbling_window_drops_null_timestamps(spark):
    records_df = create_df(
        spark, [make_record(0, "a", sent=None), make_record(0, "b", sent=-1)]
    )
    assert to_sorted_tuples(
        tumbling_window(records_df, "event_ts", 2), "window_start_ms", "window_end_ms"
    ) == [(-2000, 0)]


@pytest.mark.parametrize(
    "settings", [{"k": 0}, {"k": 2.5}, {"window_seconds": 0}, {"window_seconds": -5}]
)
def test_rejects_invalid_settings(spark, settings):
    with pytest.raises(ValueError):
        top_words_per_window(create_df(spark, []), **settings)


def test_length_stats_handle_input_without_words(spark):
    no_words_df = lines(spark, ["?!", None])
    sum_length, word_count, mean = lengths.average_word_length(no_words_df).first()
    assert (sum_length, word_count) == (0, 0) and math.isnan(mean)
    assert lengths.average_word_length(no_words_df, with_defaults=False).isEmpty()
    assert to_sorted_tuples(lengths.longest_word(no_words_df)) == [(None, None)]


def test_merge_length_stats_computes_weighted_mean(spark):
    partial_stats_df = spark.createDataFrame(
        [(7, 2), (2, 1), (0, 0)], "sum_length long, word_count long"
    )
    assert to_sorted_tuples(lengths.merge_length_stats(partial_stats_df)) == [
        (9, 3, 3.0)
    ]


def test_top_k_supports_k_above_window_group_limit_threshold(spark):
    counts_df = spark.range(9000).selectExpr(
        "id % 2 AS part", "string(id) AS word", "id % 97 AS cnt"
    )
    expected = [
        (part, *entry)
        for part in (0, 1)
        for entry in rank_top_k({str(i): i % 97 for i in range(part, 9000, 2)}, 1500)
    ]
    assert to_sorted_tuples(top_k(counts_df, 1500, ["part"])) == sorted(expected)


def test_refresh_top_k_matches_full_recompute(spark):
    rng, totals, top_rows = random.Random(1), Counter(), []
    for _ in range(6):
        batch = Counter(rng.choices("abcdefghij", k=7))
        totals += batch
        previous, updated = top_rows, [(word, totals[word], 0) for word in batch]
        previous, updated = (
            spark.createDataFrame(rows, "word string, cnt long, rnk long")
            for rows in (previous, updated)
        )
        top_rows = to_sorted_tuples(refresh_top_k(previous, updated, 3))
        assert top_rows == sorted(rank_top_k(totals, 3))


@pytest.mark.parametrize("include_current", [True, False])
def test_running_aggregates_carry_across_blocks_and_nulls(spark, include_current):
    rng = random.Random(2)
    values = (
        [None] * 40
        + [rng.choice([None, rng.randint(-99, 99)]) for _ in range(100)]
        + [None] * 40
        + [500]
    )
    df = spark.createDataFrame(
        rng.sample(list(enumerate(values)), len(values)), "position long, x long"
    )
    aggregates = {
        "total": running_sum("x"),
        "low": running_min("x"),
        "high": running_max("x"),
    }
    expected = []
    for position, value in enumerate(values):
        prefix = [x for x in values[: position + include_current] if x is not None]
        expected.append(
            (
                position,
                value,
                *([sum(prefix), min(prefix), max(prefix)] if prefix else [None] * 3),
            )
        )
    assert (
        to_sorted_tuples(
            with_running_aggregates(df, ["position"], aggregates, include_current)
        )
        == expected
    )


@pytest.mark.parametrize("spread", [1, 3, 60])
def test_sliding_top_k_matches_brute_force(spark, spread):
    rng = random.Random(spread)
    pane_counts = {
        (pane, f"w{word}"): rng.randint(1, spread)
        for pane in range(-20, 200, 10)
        for word in rng.sample(range(25), 9)
    }
    # "steady" is never in a single pane's top k, but ranks first in every window spanning several of these panes.
    pane_counts |= {(pane, "steady"): 50 for pane in range(500, 560, 10)}
    pane_counts |= {
        (pane, f"burst{pane}_{n}"): 70
        for pane, n in itertools.product(range(500, 560, 10), range(3))
    }
    window_counts = defaultdict(Counter)
    for ((pane, word), cnt), offset_ms in itertools.product(
        pane_counts.items(), range(0, 40, 10)
    ):
        window_counts[pane - offset_ms][word] += cnt
    schema = "pane_start_ms long, word string, cnt long"
    df = spark.createDataFrame(
        [(*key, cnt) for key, cnt in pane_counts.items()], schema
    )
    with sliding_top_k(df, 40, 10, 3) as top_k_df:
        assert sorted(map(tuple, top_k_df.collect())) == sorted(
            (start, *entry)
            for start, counts in window_counts.items()
            for entry in rank_top_k(counts, 3)
        )


def test_hourly_top_word_need_not_rank_first_in_any_minute(spark):
    records_df = create_df(
        spark,
        [
            make_record(60_000 * minute, f"steady m{minute} m{minute}")
            for minute in range(3)
        ],
    )
    hour_row = top_word_lists(records_df, k=1).filter(F.col("grain") == "hour").first()
    assert (
        [tuple(entry) for entry in hour_row["top_words"]],
        hour_row["word_count"],
    ) == ([("steady", 3)], 9)


@pytest.mark.parametrize("broadcast_limit", [words.MAX_BROADCAST_BYTES, 0])
def test_sender_ties_break_by_unsigned_byte_order_with_nulls_first(
    spark, monkeypatch, broadcast_limit
):
    monkeypatch.setattr(words, "MAX_BROADCAST_BYTES", broadcast_limit)
    occurrences = [("x", None), ("x", b""), ("y", b"\x80"), ("y", b"\x7f")]
    result_df = top_word_senders(
        create_df(spark, [make_record(0, word, key) for word, key in occurrences])
    )
    assert to_sorted_tuples(result_df, "word", "sender_count", "top_sender_hex") == [
        ("x", 2, None),
        ("y", 2, "7F"),
    ]


def test_audit_detects_out_of_order_timestamps_across_null_only_buckets(spark):
    bucket_size = health.OFFSETS_PER_BUCKET
    event_ms_by_offset = {
        0: 10,
        1: 30,
        bucket_size: None,
        2 * bucket_size: None,
        2 * bucket_size + 1: 20,
        3 * bucket_size: 20,
    }
    records_df = create_df(
        spark,
        [
            make_record(0, "a", sent=event_ms, offset=offset)
            for offset, event_ms in event_ms_by_offset.items()
        ],
    )
    assert to_sorted_tuples(
        health.audit_topic(records_df), "backward_steps", "unstamped_records"
    ) == [(1, 2)]


def test_idle_period_threshold_is_ten_seconds_inclusive(spark):
    records_df = create_df(
        spark,
        [make_record(arrival_ms, None) for arrival_ms in (1, 10_000, 20_000, 34_999)],
    )
    assert to_sorted_tuples(health.idle_periods(records_df)) == [
        (0, 10_000, 20_000, 1),
        (0, 20_000, 34_999, 1),
    ]


def test_word_list_audit_reports_first_problem_per_entry(spark):
    entries = [
        ("a", "ignore"),
        ("a", "ignore"),
        ("a", "Watch"),
        ("b", "ignore"),
        ("b", "watch"),
        ("c", "watch"),
    ]
    word_lists_df = spark.createDataFrame(
        [*entries, ("a\n", "watch"), (None, "watch")], "word string, list_name string"
    )
    assert to_sorted_tuples(
        audits.audit_word_lists(
            word_lists_df, create_df(spark, [make_record(0, "a b a")])
        )
    ) == [
        ("Watch", "a", 1, 2, "unknown_list"),
        ("ignore", "a", 2, 2, None),
        ("ignore", "b", 1, 1, "on_both_lists"),
        ("watch", None, 1, 0, "not_one_word"),
        ("watch", "a\n", 1, 0, "not_one_word"),
        ("watch", "b", 1, 1, "on_both_lists"),
        ("watch", "c", 1, 0, "never_seen"),
    ]


def test_published_top_words_audit_distinguishes_discrepancy_types(spark):
    records_df = create_df(
        spark, [make_record(arrival_ms, "a a b") for arrival_ms in (0, 5000, 10_000)]
    )
    published = [
        (T0, "a", 2),
        (T0, "b", 1),
        (T0, "b", 1),
        (T0 + 5000, "a", 2),
        (T0 + 5000, "a", 3),
        (T0 + 5000, "z", 1),
    ]
    messages_df = word_count_messages(
        spark.createDataFrame(published, "window_start_ms long, word string, cnt long")
    )
    findings_df = audits.audit_published_top_words(
        messages_df.toDF("record_key", "record_value", "headers"), records_df
    )
    assert to_sorted_tuples(findings_df) == [
        (0, 0, 0, 0, 1),
        (5000, 1, 1, 1, 1),
        (10_000, 2, 0, 0, 0),
    ]
