"""Test that estimates stay within their stated error bounds, using exact values computed in plain Python."""

import bisect
import math
import random
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest

from tests import sample_tables
from tests.support import make_record, tokenize_texts
from wordtide.functions.clock import GRAIN_MS, HOUR_MS
from wordtide.plans import estimates
from wordtide.settings import create_isolated_session


@pytest.fixture(scope="module")
def flooded_dir(tmp_path_factory):
    """Write an hour of unique words, then an hour mixing unique words with word counts around every threshold."""
    rng = random.Random(3)
    second_hour_words = [f"n{i}" for i in range(100_000)]
    second_hour_words += [f"w{cnt}" for cnt in range(20, 500, 4) for _ in range(cnt)]
    rng.shuffle(second_hour_words)
    records = []
    for hour, words in enumerate(
        [[f"u{i}" for i in range(150_000)], second_hour_words]
    ):
        for start in range(0, len(words), 10):
            arrival_ms = hour * HOUR_MS + start
            records.append(
                make_record(
                    arrival_ms,
                    " ".join(words[start : start + 10]),
                    sent=arrival_ms - rng.gauss(0, 1e5),
                )
            )
    watched_words = [f"{prefix}{i}" for prefix in "unw" for i in range(200)]
    listed_words = [{"word": word, "list_name": "watch"} for word in watched_words]
    tables = {"topic_records": records, "listed_words": listed_words}
    return sample_tables.write_tables(tmp_path_factory.mktemp("flooded"), tables)


@pytest.fixture(params=["typical", "flooded", "awkward", "wordless", "empty"])
def data_dir(request):
    return request.getfixturevalue(f"{request.param}_dir")


def read_stored_records(data_dir):
    """Return ``(arrival_ms, event_ms, words)`` for each row of ``topic_records``."""
    table = pq.read_table(f"{data_dir}/topic_records.parquet")
    arrival_times, event_times = (
        table[name].cast("int64").to_pylist() for name in ("arrival_ts", "event_ts")
    )
    key_values = zip(table["record_key"].to_pylist(), table["record_value"].to_pylist())
    return [
        (
            arrival_us // 1000,
            None if event_us is None else event_us // 1000,
            tokenize_texts(*key_value),
        )
        for arrival_us, event_us, key_value in zip(
            arrival_times, event_times, key_values
        )
    ]


def exact_counts(data_dir, period_ms=None):
    counts_by_period = defaultdict(Counter)
    for arrival_ms, _, words in read_stored_records(data_dir):
        if words:
            counts_by_period[period_ms and arrival_ms - arrival_ms % period_ms].update(
                words
            )
    return counts_by_period


def test_vocabulary_sizes(spark, data_dir):
    exact = {("all", None): exact_counts(data_dir)[None]}
    for grain in ("minute", "hour"):
        exact |= {
            (grain, start): counts
            for start, counts in exact_counts(data_dir, GRAIN_MS[grain]).items()
        }
    rows = estimates.approx_distinct_words(spark, data_dir).collect()
    assert Counter(row[:2] for row in rows) == Counter(exact.keys())
    for grain, start, word_count, estimate in rows:
        counts = exact[grain, start]
        assert word_count == counts.total()
        assert abs(estimate - len(counts)) <= 0.05 * len(counts)


def test_frequent_words(spark, data_dir):
    counts = exact_counts(data_dir)[None]
    rows = estimates.approx_frequent_words(spark, data_dir).collect()
    exact_total = counts.total()
    assert {word for word, cnt in counts.items() if cnt >= exact_total / 1000} <= {
        row["word"] for row in rows
    }
    for word, estimate, total_words in rows:
        assert total_words == exact_total and counts[word] >= exact_total / 2000
        assert 0 <= estimate - counts[word] <= exact_total / 4000


def test_frequent_words_when_some_tasks_have_no_sketch_to_merge(spark, awkward_dir):
    test_frequent_words(
        create_isolated_session(spark, {"spark.sql.adaptive.enabled": "false"}),
        awkward_dir,
    )


def test_hourly_top_words(spark, data_dir):
    counts_by_hour = exact_counts(data_dir, HOUR_MS)
    top_words_by_hour = defaultdict(list)
    for row in sorted(estimates.approx_top_words_per_hour(spark, data_dir).collect()):
        top_words_by_hour[row["hour_start_ms"]].append(row)
    assert top_words_by_hour.keys() == counts_by_hour.keys()
    for hour, top_rows in top_words_by_hour.items():
        counts, exact_total, words = (
            counts_by_hour[hour],
            counts_by_hour[hour].total(),
            {row["word"] for row in top_rows},
        )
        assert [row["rnk"] for row in top_rows] == list(
            range(1, min(5, len(counts)) + 1)
        )
        assert top_rows == sorted(
            top_rows, key=lambda row: (-row["cnt_estimate"], row["word"])
        )
        assert len(words) == len(top_rows) and words <= counts.keys()
        assert all(row["total_words"] == exact_total for row in top_rows)
        assert all(
            abs(row["cnt_estimate"] - counts[row["word"]]) <= exact_total / 1000
            for row in top_rows
        )
        max_omitted_count = max(
            (cnt for word, cnt in counts.items() if word not in words), default=0
        )
        assert (
            max_omitted_count - min(counts[word] for word in words) <= exact_total / 500
        )


def test_watched_word_counts(spark, data_dir):
    counts_by_hour = exact_counts(data_dir, HOUR_MS)
    totals_by_hour = {hour: counts.total() for hour, counts in counts_by_hour.items()}
    listed_words = pq.read_table(f"{data_dir}/listed_words.parquet").to_pylist()
    watched_words = {
        row["word"] for row in listed_words if row["list_name"] == "watch"
    } - {None}
    rows = estimates.approx_watched_word_counts(spark, data_dir).collect()
    assert sorted(row[:2] for row in rows) == sorted(
        (hour, word) for hour in counts_by_hour for word in watched_words
    )
    outlier_count = 0
    for hour, word, estimate, total_words in rows:
        assert total_words == totals_by_hour[hour]
        assert (
            0 <= estimate - counts_by_hour[hour][word] <= math.ceil(total_words / 1000)
        )
        outlier_count += estimate - counts_by_hour[hour][word] > math.ceil(
            total_words / 10_000
        )
    assert outlier_count <= 0.01 * len(rows)


def test_delay_quantiles(spark, data_dir):
    delays_by_hour = defaultdict(list)
    for arrival_ms, event_ms, _ in read_stored_records(data_dir):
        if event_ms is not None:
            bisect.insort(
                delays_by_hour[arrival_ms - arrival_ms % HOUR_MS], arrival_ms - event_ms
            )
    rows = sorted(estimates.approx_delay_quantiles(spark, data_dir).collect())
    assert [row[:2] for row in rows] == [
        (hour, pct) for hour in sorted(delays_by_hour) for pct in (1, 50, 90, 95, 99)
    ]
    assert rows == sorted(rows, key=lambda row: (row["hour_start_ms"], row["delay_ms"]))
    for hour, percentile, delay_ms, row_count in rows:
        min_rank = bisect.bisect_left(delays_by_hour[hour], delay_ms) + 1
        max_rank = bisect.bisect_right(delays_by_hour[hour], delay_ms)
        rank_tolerance = row_count / 500 + 1
        assert row_count == len(delays_by_hour[hour]) and min_rank <= max_rank
        assert (
            min_rank - rank_tolerance
            <= row_count * percentile / 100
            <= max_rank + rank_tolerance
        )
