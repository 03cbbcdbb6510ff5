"""Tests for the per-batch output of running aggregations and table maintenance jobs."""

import os
from pathlib import Path

from pyspark.sql import functions as F

from tests.sample_tables import make_report
from tests.support import (
    END_OF_INPUT_RECORD,
    MicroBatchSource,
    number_key,
    make_record,
    to_sorted_tuples,
)
from wordtide.sinks.messages import (
    decode_average_length,
    decode_longest_word,
    decode_word_counts,
    word_count_messages,
)
from wordtide.sources.folders import ParquetFolder, TextFolder
from wordtide.sources.tables import REPORT_SCHEMA
from wordtide.sources.topics import FolderTopic
from wordtide.streaming import landing, running, totals
from wordtide.streaming.combined import AnalyticsOutputs, publish_all_analytics
from wordtide.streaming.current_values import CurrentValues, keep_current_word_counts
from wordtide.streaming.site_history import SiteHistory, keep_site_history

GREETINGS = ["?!", "hi there", "hi", None, "hi sue bob", "hi sue", "hi bob"]
GREETING_MEANS = [3.5, 3.0, 17 / 6, 2.75, 2.7]


def add_greeting_batches(feed):
    for second, text in enumerate(GREETINGS):
        feed.add(make_record(1000 * second, text))
    return feed


def in_order(messages_df, column):
    return [row[column] for row in messages_df.orderBy("arrival_ts").collect()]


def test_average_length_is_published_only_for_batches_with_words(spark, feed, out, run):
    running.publish_average_length(
        add_greeting_batches(feed).stream(), FolderTopic(out), run
    ).awaitTermination()
    assert (
        in_order(decode_average_length(FolderTopic(out).read(spark)), "avg_length")
        == GREETING_MEANS
    )


def test_longest_word_is_republished_when_unchanged_and_length_never_decreases(
    spark, feed, out, run
):
    for text in ("?!", "bb", "c", "aa", "", "ccc"):
        feed.add(make_record(0, text))
    running.publish_longest_word(
        feed.stream(), FolderTopic(out), run
    ).awaitTermination()
    assert in_order(
        decode_longest_word(FolderTopic(out).read(spark)), "longest_word"
    ) == ["bb", "bb", "aa", "ccc"]


def test_combined_analytics_reads_source_once_for_all_sinks(spark, feed, out, run):
    outputs = AnalyticsOutputs.named(lambda name: FolderTopic(f"{out}/{name}"))
    query = publish_all_analytics(
        add_greeting_batches(feed).stream(), outputs, run, k=1
    )
    query.awaitTermination()
    assert sum(progress.numInputRows for progress in query.recentProgress) == len(
        GREETINGS
    )
    assert (
        in_order(
            decode_average_length(outputs.average_length.read(spark)), "avg_length"
        )
        == GREETING_MEANS
    )
    assert (
        in_order(decode_longest_word(outputs.longest_word.read(spark)), "longest_word")
        == ["there"] * 5
    )
    assert to_sorted_tuples(
        decode_word_counts(outputs.top_words.read(spark)),
        "window_start_ms",
        "word",
        "cnt",
    ) == [(0, "hi", 3)]


def test_leaderboard_retains_counts_for_words_outside_top_k(spark, feed, out, run):
    def run_batch(text):
        running.keep_leaderboard(
            feed.add(make_record(0, text)).stream(), out, run, k=1
        ).awaitTermination()
        return to_sorted_tuples(running.leaderboard_table(out).read(spark))

    assert run_batch("a a a b") == [("a", 3, 1)]
    assert run_batch("b b") == [("a", 3, 1)]
    assert run_batch("b") == run_batch("?!") == [("b", 4, 1)]


def test_sender_stats_emits_only_senders_with_words_in_batch(spark, feed, out, run):
    feed.add(make_record(0, "one", key="x"), make_record(0, "three", key="y"))
    feed.add(make_record(1, "a", key="x"), make_record(1, "?!", key="y"))
    running.keep_sender_stats(feed.stream(), out, run).awaitTermination()
    latest_changes_df = spark.read.parquet(
        str(max(Path(out, "changes").glob("batch-*")))
    )
    assert to_sorted_tuples(latest_changes_df.drop("batch_number")) == [
        ("x", 4, 2, 2.0, "one")
    ]


def test_minute_history_appends_rows_as_windows_close(spark, feed, out, run):
    def run_batch(*records):
        running.keep_minute_history(
            feed.add(*records).stream(), out, run
        ).awaitTermination()
        return to_sorted_tuples(running.minute_history(out).read(spark))

    assert run_batch(make_record(0, "abc"), make_record(60_000, None)) == [
        (0, 3, 1, 3.0, "abc")
    ]
    assert run_batch(make_record(120_000, "z")) == [(0, 3, 1, 3.0, "abc")]
    assert run_batch(END_OF_INPUT_RECORD)[1:] == [(120_000, 4, 2, 2.0, "abc")]


def test_stale_update_does_not_restore_deleted_key(spark, feed, out, run):
    tables = CurrentValues(out)
    key_1 = number_key(1)
    key_2 = number_key(2)

    def run_batch(*records):
        keep_current_word_counts(
            feed.add(*records).stream(), out, run
        ).awaitTermination()
        return to_sorted_tuples(tables.counts.read(spark))

    assert run_batch(
        make_record(1, "a a b", key_1),
        make_record(1, "a", key_2),
        make_record(1, "x", b"odd"),
    ) == [("a", 3, 2), ("b", 1, 1)]
    assert run_batch(
        make_record(5, None, key_1), make_record(5, "a c", key_2), make_record(5, "y")
    ) == [("a", 1, 1), ("c", 1, 1)]
    assert run_batch(make_record(3, "stale", key_1)) == [("a", 1, 1), ("c", 1, 1)]
    assert to_sorted_tuples(tables.live_values(spark)) == [(2, "a c")]
    assert to_sorted_tuples(
        tables.quarantine.read(spark), "record_key", "record_value"
    ) == [(None, b"y"), (b"odd", b"x")]


def test_site_history_applies_late_reports_and_ignores_duplicates(
    spark, tmp_path, out, run
):
    feed = MicroBatchSource(spark, tmp_path / "reports", REPORT_SCHEMA)

    def run_batch(*reports):
        keep_site_history(feed.add(*reports).stream(), out, run).awaitTermination()
        return to_sorted_tuples(
            SiteHistory(out).history.read(spark),
            "minute_start_ms",
            "sum_length",
            "word_count",
        )

    first_report = make_report(1, None, 0, 10, 1)
    last_report = make_report(2, None, 2, 20, 2)
    assert run_batch(first_report, last_report) == [(0, 10, 1), (120_000, 30, 3)]
    assert run_batch(make_report(3, None, 1, 5, 5), first_report, last_report) == [
        (0, 10, 1),
        (60_000, 15, 6),
        (120_000, 35, 8),
    ]


def test_archive_is_idempotent_on_topic_redelivery(spark, feed, out, run):
    # The second value is synthetic, intentionally invalid UTF-8 to verify that raw bytes are preserved.
    records = [
        make_record(0, "a", offset=0),
        make_record(-1, b"\xff", key=b"", offset=1),
        make_record(0, "a", offset=2),
    ]
    feed.add(*records[:2], records[0]).add(*records)
    for delivery in ("first", "second"):
        landing.archive_topic(feed.stream(), out, run.part(delivery)).awaitTermination()
    archived_df = landing.archive_table(out).read(spark)
    assert to_sorted_tuples(
        archived_df, "record_offset", "record_key", "record_value", "arrival_hour"
    ) == [
        (0, None, b"a", 0),
        (1, b"", b"\xff", 23),
        (2, None, b"a", 0),
    ]


def test_archive_deduplicates_records_with_different_arrival_times(
    spark, feed, out, run
):
    feed.add(make_record(0, "a", offset=5)).add(
        make_record(9e9, "a", offset=5), make_record(9e9, "b", partition=1, offset=5)
    )
    landing.archive_topic(feed.stream(), out, run).awaitTermination()
    assert to_sorted_tuples(
        ParquetFolder(out).read(spark), "partition_id", "record_value"
    ) == [(0, b"a"), (1, b"b")]


def test_decoding_resumes_without_losing_or_rewriting_rows(spark, feed, out, run):
    def run_batch_and_list_files(text):
        landing.store_decoded_records(
            feed.add(make_record(0, text, key="k")).stream(), out, run
        ).awaitTermination()
        return {(file, file.stat().st_mtime_ns) for file in Path(out).glob("*.parquet")}

    assert run_batch_and_list_files("one") < run_batch_and_list_files("two")
    assert to_sorted_tuples(spark.read.parquet(out), "line") == [("k one",), ("k two",)]


def test_latest_top_counts_deduplicates_messages_resent_years_later(
    spark, tmp_path, out, run
):
    topic_dir = str(tmp_path / "top")
    for window_start_ms, year in [
        (0, 2020),
        (5000, 2024),
        (10_000, 2025),
        (0, 2026),
        (15_000, 2019),
    ]:
        counts_df = spark.sql(
            f"SELECT {window_start_ms}L AS window_start_ms, 'a' AS word, {year}L AS cnt"
        )
        timestamp = F.lit(f"{year}-01-01").cast("timestamp")
        word_count_messages(counts_df).withColumn("timestamp", timestamp).write.parquet(
            topic_dir, mode="append"
        )
        totals.keep_latest_top_counts(
            FolderTopic(topic_dir).read_stream(spark), out, run
        ).awaitTermination()
    assert [
        tuple(row) for row in totals.latest_counts_table(out).read(spark).collect()
    ] == [("a", 2019, 15_000, 4)]


def test_record_with_invalid_key_length_is_quarantined_with_raw_bytes(
    spark, feed, out, run
):
    # The last record's corrupt bytes are synthetic test data.
    feed.add(
        make_record(0, "fine", number_key(7)),
        make_record(0, "keyless"),
        make_record(0, b"\xfe", b"\xff\x00"),
    )
    landing.store_numbered_records(feed.stream(), out, run).awaitTermination()
    assert to_sorted_tuples(
        landing.numbered_log(out).read(spark), "key_number", "value_text"
    ) == [(None, "keyless"), (7, "fine")]
    assert to_sorted_tuples(
        landing.quarantine_log(out).read(spark), "record_key", "record_value"
    ) == [(b"\xff\x00", b"\xfe")]


def test_latest_top_counts_keeps_latest_window_and_ignores_duplicates(
    spark, tmp_path, out, run
):
    topic = FolderTopic(str(tmp_path / "top"))
    for window_start_ms, cnt in [(5000, 2), (0, 9), (5000, 2)]:
        top_words_df = spark.range(1).select(
            F.lit(window_start_ms).alias("window_start_ms"), F.lit("a").alias("word")
        )
        topic.write(word_count_messages(top_words_df.withColumn("cnt", F.lit(cnt))))
        totals.keep_latest_top_counts(
            topic.read_stream(spark), out, run
        ).awaitTermination()
    assert [
        tuple(row) for row in totals.latest_counts_table(out).read(spark).collect()
    ] == [("a", 2, 5000, 2)]


def test_new_file_is_processed_regardless_of_modification_time(
    spark, tmp_path, out, run
):
    input_dir = tmp_path / "texts"
    input_dir.mkdir()
    for filename, mtime in [("new.txt", 2e9), ("ancient.txt", 1)]:
        (input_dir / filename).write_bytes(b"\xef\xbb\xbfa b\ra\xffa")
        os.utime(input_dir / filename, (mtime, mtime))
        totals.keep_word_counts(
            TextFolder(str(input_dir)).read_stream(spark), out, run
        ).awaitTermination()
    assert to_sorted_tuples(totals.word_counts_table(out).read(spark)) == [
        ("a", 6),
        ("b", 2),
    ]
