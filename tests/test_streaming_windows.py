"""Tests for when windowed jobs emit results and which records they count. Each step restarts from the checkpoint."""

from dataclasses import replace
from types import SimpleNamespace

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from tests.support import (
    END_OF_INPUT_RECORD,
    T0,
    MicroBatchSource,
    number_key,
    make_record,
    to_sorted_tuples,
)
from wordtide.cli import STREAM_COMMANDS
from wordtide.functions.wire import decode_number_header
from wordtide.operators import words
from wordtide.sinks.messages import decode_word_counts
from wordtide.sources.topics import FolderTopic
from wordtide.streaming import top_words
from wordtide.streaming.arrival_clock import late_records_log
from wordtide.streaming.corrections import CorrectedTopWords, keep_corrected_top_words
from wordtide.streaming.repeats import publish_top_words_without_repeats
from wordtide.streaming.run import StreamRun, await_all
from wordtide.streaming.sessions import session_log, store_key_sessions
from wordtide.streaming.sliding import (
    publish_sliding_top_words,
    sliding_lengths_log,
    store_sliding_length_stats,
)
from wordtide.streaming.two_topics import publish_top_words_of_two_topics
from wordtide.streaming.wall_clock import stop_when_quiet, with_processing_time
from wordtide.streaming.watched import publish_watched_word_counts

YEAR_MS = 365 * 86_400_000


@pytest.fixture
def topic(out):
    return FolderTopic(out)


@pytest.fixture(params=["live", "backlog"])
def either_run(request, run, tmp_path):
    return replace(
        run, backlog=request.param == "backlog", late_path=str(tmp_path / "late")
    )


def read_published_counts(spark, topic, *extra_columns):
    return to_sorted_tuples(
        decode_word_counts(topic.read(spark)),
        "window_start_ms",
        "word",
        "cnt",
        *extra_columns,
    )


def test_window_is_published_once_when_watermark_reaches_window_end(
    spark, feed, topic, either_run
):
    def run_batch(*records):
        top_words.publish_top_words(
            feed.add(*records).stream(), topic, either_run, k=2
        ).awaitTermination()
        return read_published_counts(spark, topic)

    first_window = [(0, "a", 3), (0, "b", 2)]
    assert run_batch(make_record(0, "a a b"), make_record(4999, "c")) == []
    assert run_batch(make_record(4999, "b a")) == []
    assert run_batch(make_record(5000, None)) == first_window
    assert (
        run_batch(make_record(1000, "z z z z"), make_record(6000, "e")) == first_window
    )
    assert run_batch(END_OF_INPUT_RECORD) == [*first_window, (5000, "e", 1)]


def test_watermark_delay_keeps_window_open_for_lagging_partition(
    spark, feed, topic, either_run
):
    feed.add(make_record(0, "a"), make_record(7000, "b")).add(
        make_record(7500, "b")
    ).add(make_record(4000, "a", partition=1)).add(END_OF_INPUT_RECORD)
    run_with_delay = replace(either_run, disorder_seconds=3)
    top_words.publish_top_words(feed.stream(), topic, run_with_delay).awaitTermination()
    assert read_published_counts(spark, topic) == [(0, "a", 2), (5000, "b", 2)]


def test_out_of_order_records_are_either_counted_or_logged_as_late(
    spark, feed, topic, either_run
):
    feed.add(make_record(9000, "b")).add(make_record(4000, "a1")).add(
        make_record(4000, "a2"), make_record(5000, "b")
    ).add(END_OF_INPUT_RECORD)
    top_words.publish_top_words(
        feed.stream(), topic, replace(either_run, disorder_seconds=3)
    ).awaitTermination()
    late_counts = [
        (0, value.decode(), 1)
        for (value,) in to_sorted_tuples(
            late_records_log(either_run).read(spark), "record_value"
        )
    ]
    assert (0, "a2", 1) in late_counts
    assert sorted(read_published_counts(spark, topic) + late_counts) == [
        (0, "a1", 1),
        (0, "a2", 1),
        (5000, "b", 2),
    ]


@pytest.mark.parametrize(
    "name",
    [name for name, command in STREAM_COMMANDS.items() if command.closes_windows],
)
def test_catch_up_with_one_file_per_partition_fails_on_late_records(
    spark, feed, out, run, tmp_path, name
):
    for partition in range(3):
        feed.add(
            *[
                make_record(arrival_ms, "a", key="k", partition=partition)
                for arrival_ms in (0, 7_200_000)
            ]
        )
    kwargs_by_command = {
        "top-words-sender-time": {"set_aside_path": str(tmp_path / "aside")},
        "top-words-two-topics": {"numbered_records": feed.stream()},
        "watched-words": {"watched": spark.sql("SELECT 'a' AS word")},
    }
    command = STREAM_COMMANDS[name]
    with pytest.raises(
        StreamingQueryException, match="records whose windows have closed"
    ):
        output = command.open_output(out, SimpleNamespace(kafka_option=[]))
        await_all(
            command.job(feed.stream(), output, run, **kwargs_by_command.get(name, {}))
        )


def test_long_running_job_logs_late_records_by_default(spark, feed, topic, run):
    live_run = replace(run, catch_up=False, interval_seconds=0)
    feed.add(make_record(9000, "b")).add(make_record(9000, "b")).add(
        make_record(0, "late")
    )
    query = top_words.publish_top_words(feed.stream(), topic, live_run)
    try:
        query.processAllAvailable()
    finally:
        query.stop()
    assert to_sorted_tuples(late_records_log(live_run).read(spark), "record_value") == [
        (b"late",)
    ]


def test_arrival_time_before_unix_epoch_fails_query(feed, out, run):
    with pytest.raises(StreamingQueryException, match="before 1970"):
        store_key_sessions(
            feed.add(make_record(-T0 - 1, "a", key="k")).stream(), out, run
        ).awaitTermination()


def test_changing_watermark_delay_does_not_skip_or_duplicate_windows(
    spark, feed, topic, either_run
):
    def run_batch(delay_seconds, *records):
        run_with_delay = replace(either_run, disorder_seconds=delay_seconds)
        top_words.publish_top_words(
            feed.add(*records).stream(), topic, run_with_delay
        ).awaitTermination()
        return read_published_counts(spark, topic)

    assert run_batch(60, make_record(0, "a"), make_record(6000, None)) == []
    assert run_batch(0, make_record(7000, None)) == [(0, "a", 1)]
    assert run_batch(60, make_record(1000, "late"), END_OF_INPUT_RECORD) == [
        (0, "a", 1)
    ]


def test_checkpoint_rejects_switch_between_live_and_backlog_modes(
    spark, feed, topic, either_run
):
    top_words.publish_top_words(
        feed.add(make_record(0, "a")).stream(), topic, either_run
    ).awaitTermination()
    other_mode_run = replace(either_run, backlog=not either_run.backlog)
    with pytest.raises(ValueError, match="cannot become one"):
        top_words.publish_top_words(
            feed.add(make_record(1, "a"), END_OF_INPUT_RECORD).stream(),
            topic,
            other_mode_run,
        )
    top_words.publish_top_words(feed.stream(), topic, either_run).awaitTermination()
    assert read_published_counts(spark, topic) == [(0, "a", 2)]


@pytest.mark.parametrize(
    "settings", [{"k": 0}, {"window_seconds": 0}, {"window_seconds": -1}]
)
def test_invalid_settings_raise_before_query_starts(spark, feed, topic, run, settings):
    with pytest.raises(ValueError):
        top_words.publish_top_words(feed.stream(), topic, run, **settings)
    assert not spark.streams.active


def test_future_event_time_does_not_make_other_records_late(
    spark, feed, out, either_run
):
    def run_batch(*records):
        top_words.store_closed_window_counts(
            feed.add(*records).stream(), out, either_run
        ).awaitTermination()
        return to_sorted_tuples(top_words.closed_counts_log(out).read(spark))

    assert run_batch(make_record(0, "a"), make_record(1, "future", sent=YEAR_MS)) == []
    assert run_batch(make_record(4999, "a", sent=10)) == []
    assert run_batch(make_record(5000, "a", sent=20)) == [(0, "a", 2)]
    assert run_batch(
        make_record(6000, "b"), make_record(10_000, "unstamped", sent=None)
    ) == [(0, "a", 2), (5000, "b", 1)]
    assert run_batch(END_OF_INPUT_RECORD) == [
        (0, "a", 2),
        (5000, "b", 1),
        (YEAR_MS, "future", 1),
    ]


def test_rejected_records_are_quarantined_with_reason(
    spark, feed, topic, either_run, tmp_path
):
    quarantine_path = str(tmp_path / "aside")

    def run_batch(*records):
        stream_df = feed.add(*records).stream()
        await_all(
            top_words.publish_top_words_by_sender_time(
                stream_df, topic, either_run, set_aside_path=quarantine_path
            )
        )
        return read_published_counts(spark, topic)

    initial_records = [
        make_record(0, "edge", sent=60_000),
        make_record(0, "fast", sent=60_000.5),
        make_record(0, "blank", sent=None),
    ]
    assert run_batch(*initial_records, make_record(34_999, "just", sent=0)) == []
    assert run_batch(make_record(35_000, "missed", sent=0)) == [(0, "just", 1)]
    assert run_batch(END_OF_INPUT_RECORD) == [(0, "just", 1), (60_000, "edge", 1)]
    assert to_sorted_tuples(
        spark.read.parquet(quarantine_path), "reason", "record_value"
    ) == [
        ("ahead", b"fast"),
        ("late", b"missed"),
        ("unstamped", b"blank"),
    ]


def test_two_topic_windows_wait_for_slower_topic(spark, feed, topic, run, tmp_path):
    numeric_key_feed = MicroBatchSource(spark, tmp_path / "numbered")

    def run_query():
        query = publish_top_words_of_two_topics(
            feed.stream(), topic, run, numbered_records=numeric_key_feed.stream()
        )
        query.awaitTermination()
        return read_published_counts(spark, topic, decode_number_header("numbered_cnt"))

    feed.add(make_record(0, "a", key="k")).add(END_OF_INPUT_RECORD)
    assert run_query() == []
    numeric_key_feed.add(make_record(1000, "a a", key=number_key(65)))
    assert run_query() == []
    numeric_key_feed.add(make_record(5000, "b"))
    assert run_query() == [(0, "a", 3, 2), (0, "k", 1, 0)]
    numeric_key_feed.add(END_OF_INPUT_RECORD)
    assert run_query()[2:] == [(5000, "b", 1, 1)]


def test_sliding_windows_close_at_slide_intervals(spark, feed, topic, run):
    def run_batch(*records):
        stream_df = feed.add(*records).stream()
        publish_sliding_top_words(
            stream_df, topic, run, window_seconds=15, k=1
        ).awaitTermination()
        return read_published_counts(spark, topic)

    assert run_batch(make_record(0, "a a")) == []
    assert run_batch(make_record(5000, "a b")) == [(-10_000, "a", 2)]
    assert run_batch(make_record(15_000, None)) == [
        (-10_000, "a", 2),
        (-5000, "a", 3),
        (0, "a", 3),
    ]
    assert run_batch(END_OF_INPUT_RECORD)[3:] == [(5000, "a", 1)]


def test_sliding_length_stats_exclude_words_outside_window(spark, feed, out, run):
    def run_batch(*records):
        store_sliding_length_stats(
            feed.add(*records).stream(), out, run, window_seconds=10
        ).awaitTermination()
        return to_sorted_tuples(
            sliding_lengths_log(out).read(spark),
            "window_end_ms",
            "avg_length",
            "longest_word",
        )

    assert run_batch(make_record(0, "giant"), make_record(5000, "a")) == [
        (5000, 5.0, "giant")
    ]
    assert run_batch(make_record(10_000, None), make_record(20_000, None))[1:] == [
        (10_000, 3.0, "giant"),
        (15_000, 1.0, "a"),
    ]


@pytest.mark.parametrize("broadcast_limit", [words.MAX_BROADCAST_BYTES, 0])
def test_word_outside_watchlist_still_closes_window(
    spark, feed, topic, run, monkeypatch, broadcast_limit
):
    monkeypatch.setattr(words, "MAX_BROADCAST_BYTES", broadcast_limit)
    stream_df = feed.add(
        make_record(0, "rare the the rare"), make_record(60_000, "the")
    ).stream()
    watchlist_df = spark.sql(
        "SELECT explode(array('rare', 'rare', 'absent', NULL)) AS word"
    )
    publish_watched_word_counts(
        stream_df, topic, run, watched=watchlist_df
    ).awaitTermination()
    assert read_published_counts(spark, topic) == [(0, "rare", 2)]


def test_window_duration_must_be_multiple_of_slide_duration(feed, topic, run):
    with pytest.raises(ValueError, match="multiple"):
        publish_sliding_top_words(feed.stream(), topic, run, window_seconds=12)


def test_dropped_duplicate_extends_deduplication_window(spark, feed, topic, run):
    for arrivals in ([0, 0], [0], [60_000], [120_000], [180_000.5]):
        feed.add(
            *[make_record(arrival_ms, "retry", sent=None) for arrival_ms in arrivals]
        )
        publish_top_words_without_repeats(feed.stream(), topic, run).awaitTermination()
    feed.add(make_record(180_001, "retry", key=b"", sent=None), END_OF_INPUT_RECORD)
    publish_top_words_without_repeats(feed.stream(), topic, run).awaitTermination()
    assert read_published_counts(spark, topic) == [
        (0, "retry", 1),
        (180_000, "retry", 2),
    ]


def test_duplicates_count_once_until_gap_exceeds_deduplication_window(
    spark, feed, topic, run
):
    arrivals = [*range(0, 300_001, 100), 360_000, 420_000.001]
    feed.add(
        *[make_record(arrival_ms, "flood", sent=None) for arrival_ms in arrivals],
        END_OF_INPUT_RECORD,
    )
    publish_top_words_without_repeats(feed.stream(), topic, run).awaitTermination()
    assert read_published_counts(spark, topic) == [
        (0, "flood", 1),
        (420_000, "flood", 1),
    ]


def test_session_stays_open_for_gap_of_exactly_one_minute(spark, feed, out, run):
    def run_batch(*records):
        store_key_sessions(feed.add(*records).stream(), out, run).awaitTermination()
        return to_sorted_tuples(
            session_log(out).read(spark),
            "key_hex",
            "first_ms",
            "last_ms",
            "row_count",
            "longest_word",
        )

    assert (
        run_batch(make_record(0, "ab", key="k"), make_record(60_000, "keyless")) == []
    )
    assert run_batch(make_record(60_000.5, None, key="k")) == []
    assert run_batch(make_record(120_001, "keyless")) == [("6B", 0, 60_000, 2, "ab")]


def test_late_records_update_current_ranking_but_not_initial_ranking(
    spark, feed, out, run
):
    tables = CorrectedTopWords(out)

    def run_batch(*records):
        keep_corrected_top_words(
            feed.add(*records).stream(), out, run, k=2
        ).awaitTermination()
        return [
            to_sorted_tuples(table.read(spark), "rnk", "word", "cnt")
            for table in (tables.first_lists, tables.current_lists)
        ]

    initial_ranking = [(1, "a", 3), (2, "b", 2)]
    assert run_batch(make_record(0, "a a a b b c"))[0] == []
    assert run_batch(make_record(5000, None)) == [initial_ranking, initial_ranking]
    assert run_batch(make_record(YEAR_MS, "c c c", sent=1)) == [
        initial_ranking,
        [(1, "c", 4), (2, "a", 3)],
    ]


def test_corrections_update_state_once_per_batch(feed, out, run):
    query = keep_corrected_top_words(
        feed.add(make_record(0, "a b c")).stream(), out, run
    )
    query.awaitTermination()
    expected_updated_rows = 4  # One state row per word, plus one for the arrival time.
    assert query.lastProgress.stateOperators[0].numRowsUpdated == expected_updated_rows


def test_correction_horizon_finalizes_old_rankings_and_evicts_state(
    spark, feed, out, run
):
    feed.add(make_record(0, "a")).add(make_record(14_999, "b b", sent=1)).add(
        make_record(15_000, "c c c", sent=1)
    ).add(END_OF_INPUT_RECORD)
    keep_corrected_top_words(
        feed.stream(), out, run, k=1, horizon_seconds=10
    ).awaitTermination()
    assert to_sorted_tuples(CorrectedTopWords(out).compare(spark)) == [
        (0, "a", 1, 1, None, None),
        (0, "b", None, None, 2, 1),
    ]
    assert (
        spark.read.format("statestore")
        .load(run.checkpoint)
        .filter("key.word IS NOT NULL")
        .isEmpty()
    )


def test_processing_time_closes_last_window_of_idle_topic(spark, feed, topic, tmp_path):
    feed.add(make_record(0, "a a b"), make_record(YEAR_MS, "a")).add(
        make_record(-YEAR_MS, "b c")
    )
    live_run = StreamRun(str(tmp_path / "checkpoint"), interval_seconds=0.2)
    query = top_words.publish_top_words(
        with_processing_time(feed.stream()), topic, live_run, window_seconds=1
    )
    stop_when_quiet(query, window_seconds=1)
    counts_df = decode_word_counts(topic.read(spark))
    assert to_sorted_tuples(counts_df.groupBy("word").sum("cnt")) == [
        ("a", 3),
        ("b", 2),
        ("c", 1),
    ]
    publish_latency_ms = F.unix_millis("arrival_ts") - F.col("window_end_ms")
    assert counts_df.filter(~publish_latency_ms.between(0, 60_000)).isEmpty()
