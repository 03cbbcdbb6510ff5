"""Tests for topic, folder and replay sources."""

import struct
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from tests.support import (
    KAFKA_SCHEMA,
    T0,
    MicroBatchSource,
    to_datetime,
    number_key,
    make_record,
    to_sorted_tuples,
)
from wordtide.jobs.publish import publish_pairs
from wordtide.operators.records import file_lines
from wordtide.sinks import messages
from wordtide.sources.folders import ParquetFolder, TextFolder
from wordtide.sources.pairs import records_from_pairs
from wordtide.sources.replay import END_OF_INPUT_MS, _parse_partition_id, replay
from wordtide.sources.tables import RECORD_ID
from wordtide.sources.topics import FolderTopic, KafkaTopic, records_from_kafka


def collect_arrivals_by_batch(stream_df, run):
    batches = []
    arrivals_df = stream_df.select(F.unix_millis("arrival_ts"))
    run.for_each_batch(
        arrivals_df,
        lambda batch_df, _: batches.append(sorted(ms for (ms,) in batch_df.collect())),
    ).awaitTermination()
    return batches


def test_published_pairs_round_trip_with_unique_record_ids(spark, out):
    topic = FolderTopic(out)
    pairs = [(1, "hi there"), (1, "hi there"), (-1, ""), (None, None)]
    publish_pairs(spark, pairs, topic)
    publish_pairs(spark, [(2, "é\n")], topic)
    records_df = topic.read(spark)
    assert to_sorted_tuples(records_df, "record_key", "record_value") == [
        (None, None),
        (number_key(1), b"hi there"),
        (number_key(1), b"hi there"),
        (number_key(2), "é\n".encode()),
        (number_key(-1), b""),
    ]
    assert records_df.select(*RECORD_ID).distinct().count() == 5
    assert to_sorted_tuples(topic.read_last_batch(spark), "record_key") == [
        (number_key(2),)
    ]


def test_records_from_pairs_requires_two_columns(spark):
    with pytest.raises(ValueError, match="key column"):
        records_from_pairs(spark, spark.range(1))


def test_result_messages_use_standard_wire_format(spark):
    stats_df = spark.sql(
        "SELECT 'there' AS longest_word, 27L AS sum_length, 10L AS word_count, 2.7D AS avg_length"
    )
    counts_df = spark.sql("SELECT 5000L AS window_start_ms, 'hi' AS word, 5L AS cnt")
    assert to_sorted_tuples(messages.longest_word_messages(stats_df)) == [
        (b"", b"there", [])
    ]
    assert to_sorted_tuples(
        messages.average_length_messages(stats_df), "key", "value"
    ) == [(b"", struct.pack(">d", 2.7))]
    assert to_sorted_tuples(messages.word_count_messages(counts_df)) == [
        (b"hi", number_key(5), [("window_start_ms", number_key(5000))])
    ]


def test_records_from_kafka_matches_folder_schema_and_maps_timestamps(spark, out):
    rows = [
        (
            b"k",
            b"v",
            "words",
            3,
            timestamp_type + 1,
            to_datetime(7),
            timestamp_type,
            None,
        )
        for timestamp_type in (-1, 0, 1)
    ]
    records_df = records_from_kafka(spark.createDataFrame(rows, KAFKA_SCHEMA))
    assert records_df.dtypes == FolderTopic(out).read(spark).dtypes
    uses_processing_time = F.col("arrival_ts") == F.current_timestamp()
    assert to_sorted_tuples(
        records_df,
        "timestamp_type",
        F.unix_millis("event_ts").alias("event_ms"),
        uses_processing_time,
    ) == [
        (-1, None, True),
        (0, 7, True),
        (1, None, False),
    ]


def test_kafka_topic_options_default_to_earliest_offsets():
    topic = KafkaTopic("broker:9092", "words", {"maxOffsetsPerTrigger": "10"})
    expected = {
        "subscribe": "words",
        "startingOffsets": "earliest",
        "maxOffsetsPerTrigger": "10",
    }
    assert expected.items() <= topic.read_options().items()
    assert {
        "kafka.bootstrap.servers": "broker:9092",
        "topic": "words",
    }.items() <= topic.write_options().items()


def test_line_and_whole_file_reads_return_same_lines(spark, tmp_path):
    (tmp_path / "deep").mkdir()
    (tmp_path / "deep" / "mixed.txt").write_bytes(b"one\r\ntwo\r\rfour\n")
    (tmp_path / "open.txt").write_bytes(b"last")
    source = TextFolder(str(tmp_path))
    lines_df = file_lines(source.read_files(spark))
    assert to_sorted_tuples(lines_df, "line_no", "line") == [
        (1, "last"),
        (1, "one"),
        (2, "two"),
        (3, ""),
        (4, "four"),
    ]
    assert to_sorted_tuples(source.read(spark)) == to_sorted_tuples(lines_df, "line")


def test_whole_file_stream_reads_each_line_once_across_restarts(spark, tmp_path, run):
    # Synthetic file contents; one is intentionally invalid UTF-8.
    contents = [
        b"\xef\xbb\xbfa\r\n\xef\xbb\xbfb\r\rc\n",
        b"",
        b"\n",
        b"caf\xe9 au\x00lait",
        b"same",
        b"same",
    ]
    input_dir, lines = tmp_path / "some texts", []
    source = TextFolder(str(input_dir), files_per_batch=4, whole_files=True)
    for day in ("monday", "tuesday"):
        (input_dir / day).mkdir(parents=True)
        for index, content in enumerate(contents):
            (input_dir / day / f"{index}.txt").write_bytes(content)
        run.for_each_batch(
            source.read_stream(spark),
            lambda batch_df, _: lines.extend(to_sorted_tuples(batch_df)),
        ).awaitTermination()
    assert len(lines) == 16 and sorted(lines) == to_sorted_tuples(source.read(spark))


def test_replay_emits_all_rows_in_order_then_end_of_input_marker(
    spark, awkward_dir, out, run
):
    table = ParquetFolder(f"{awkward_dir}/topic_records.parquet")
    batches = collect_arrivals_by_batch(
        replay(spark, table, out, min_batches=4).read_stream(spark), run
    )
    expected_arrivals = sorted(
        ms for (ms,) in table.read(spark).select(F.unix_millis("arrival_ts")).collect()
    )
    assert len(batches) == 4
    assert [ms for batch in batches for ms in batch] == [
        *expected_arrivals,
        END_OF_INPUT_MS,
    ]


def test_replay_reads_files_with_sequential_time_ranges_in_place(
    spark, tmp_path, out, run
):
    feed = MicroBatchSource(spark, tmp_path / "hour=0 a%20b")
    for arrivals in ([90, 99], [0, 30], [50, 60], [10, 40], [60, 70]):
        feed.add(*[make_record(arrival_ms, "x") for arrival_ms in arrivals])
    batches = collect_arrivals_by_batch(
        replay(spark, ParquetFolder(str(feed.path)), out).read_stream(spark), run
    )
    expected = [[0, 10, 30, 40], [50, 60], [60, 70], [90, 99, END_OF_INPUT_MS - T0]]
    assert [[ms - T0 for ms in batch] for batch in batches] == expected
    assert not list(Path(out).glob("files-*"))


def test_replay_copies_only_requested_columns(spark, awkward_dir, out):
    replay(
        spark,
        ParquetFolder(
            f"{awkward_dir}/topic_records.parquet",
            "record_key binary, arrival_ts timestamp",
        ),
        out,
    )
    (staging_dir,) = Path(out).glob("files-*")
    assert spark.read.parquet(str(staging_dir)).columns == ["record_key", "arrival_ts"]


def test_replay_files_sort_by_partition_id_beyond_five_digits():
    filenames = [
        "part-09999-x.parquet",
        "part-10001-x.parquet",
        "part-100000-x.parquet",
    ]
    assert (
        sorted(reversed(filenames), key=_parse_partition_id)
        == filenames
        != sorted(filenames)
    )


@pytest.mark.parametrize("in_order", [True, False])
def test_replay_distributes_duplicate_records_across_batches(
    spark, awkward_dir, tmp_path, out, run, in_order
):
    single_record_df = (
        ParquetFolder(f"{awkward_dir}/topic_records.parquet").read(spark).limit(1)
    )
    single_record_df.withColumn(
        "copy", F.explode(F.sequence(F.lit(1), F.lit(6000)))
    ).write.parquet(str(tmp_path / "copies"))
    source = replay(
        spark,
        ParquetFolder(str(tmp_path / "copies")),
        out,
        in_order=in_order,
        min_batches=3,
    )
    batch_sizes = [
        len(batch)
        for batch in collect_arrivals_by_batch(source.read_stream(spark), run)
    ]
    assert sum(batch_sizes) == 6000 + in_order and max(batch_sizes) < 3000
