"""Test the output that batch jobs write to storage."""

import os

import pytest

from tests.support import create_df, make_record, to_sorted_tuples
from wordtide.jobs import backfill, configured_runs
from wordtide.sinks.messages import decode_word_counts
from wordtide.sources.tables import SCHEMAS
from wordtide.sources.topics import FolderTopic


def requests(spark, *settings):
    rows = [(run_id, *setting, "same-topic") for run_id, setting in enumerate(settings)]
    return spark.createDataFrame(rows, SCHEMAS["job_params"])


def test_backfill_overwrites_only_affected_date_partitions(spark, out):
    record_without_event_time = make_record(5, "lost", sent=None)
    backfill.backfill_top_words(
        create_df(
            spark,
            [
                make_record(0, "eve", sent=-1),
                make_record(0, "draft"),
                record_without_event_time,
            ],
        ),
        out,
    )
    for _ in range(2):
        backfill.backfill_top_words(
            create_df(spark, [make_record(7000, "final"), record_without_event_time]),
            out,
        )
    assert to_sorted_tuples(
        backfill.read_backfill(spark, out), "window_start_ms", "word"
    ) == [(-5000, "eve"), (5000, "final")]
    assert {"window_date=2023-12-31", "window_date=2024-01-01"} <= set(
        os.listdir(f"{out}/top_words")
    )
    assert to_sorted_tuples(backfill.read_unstamped(spark, out), "record_value") == [
        (b"lost",)
    ]


def test_backfill_without_words_clears_date_partition(spark, out):
    backfill.backfill_top_words(
        create_df(
            spark,
            [
                make_record(-1, "eve"),
                make_record(0, "draft"),
                make_record(5, "x", sent=None),
            ],
        ),
        out,
    )
    backfill.backfill_top_words(create_df(spark, [make_record(0, "?!")]), out)
    assert to_sorted_tuples(backfill.read_backfill(spark, out), "word") == [("eve",)]
    assert backfill.read_unstamped(spark, out).isEmpty()


def test_late_record_does_not_overwrite_partition_outside_date_range(spark, out):
    backfill.backfill_top_words(
        create_df(
            spark,
            [
                make_record(-9000, "eve"),
                make_record(0, "draft"),
                make_record(9e7, "next"),
            ],
        ),
        out,
    )
    records_df = create_df(
        spark, [make_record(0, "final"), make_record(1, "straggler", sent=-1)]
    )
    backfill.backfill_top_words(
        records_df, out, first_date="2024-01-01", last_date="2024-01-02"
    )
    assert to_sorted_tuples(backfill.read_backfill(spark, out), "word") == [
        ("eve",),
        ("final",),
    ]
    with pytest.raises(ValueError, match="both be given"):
        backfill.backfill_top_words(records_df, out, first_date="2024-01-01")


def test_run_results_are_published_to_configured_topics(spark, out, tmp_path):
    run_requests = [
        (1, 5, 1, True, "first"),
        (2, 5, 2, True, "second"),
        (3, 5, 1, True, None),
        (4, 0, 1, True, "first"),
    ]
    run_requests = spark.createDataFrame(run_requests, SCHEMAS["job_params"])
    configured_runs.carry_out_runs(
        create_df(spark, [make_record(0, "a a b")]), run_requests, out
    )
    topics = {name: FolderTopic(str(tmp_path / name)) for name in ("first", "second")}
    configured_runs.publish_run_results(spark, out, topics.get)
    assert [
        to_sorted_tuples(topic.read(spark), "record_key") for topic in topics.values()
    ] == [[(b"a",)], [(b"a",), (b"b",)]]


def test_valid_runs_write_separate_outputs_despite_invalid_run(spark, out):
    records_df = create_df(
        spark, [make_record(0, "b", key="a"), make_record(6000, "c c", key="a")]
    )
    configured_runs.carry_out_runs(
        records_df, requests(spark, (0, 1, True), (5, 1, None), (10, 2, False)), out
    )
    published = [
        to_sorted_tuples(
            decode_word_counts(
                configured_runs.get_run_output_topic(out, run_id).read(spark)
            ),
            "window_end_ms",
            "word",
            "cnt",
        )
        for run_id in range(3)
    ]
    assert published == [
        [],
        [(5000, "a", 1), (10_000, "c", 2)],
        [(10_000, "b", 1), (10_000, "c", 2)],
    ]
    rejected_df = spark.read.parquet(f"{out}/runs").filter("status = 'rejected'")
    assert to_sorted_tuples(rejected_df, "run_id", "reason") == [
        (0, "window_seconds must be at least 1")
    ]


def test_executes_every_run_in_long_request_list(spark, out):
    requests_df = requests(spark, *[(seconds, 1, True) for seconds in range(1, 19)])
    configured_runs.carry_out_runs(
        create_df(spark, [make_record(0, "a")]), requests_df, out
    )
    assert to_sorted_tuples(
        configured_runs.read_run_results(spark, out), "run_id", "word"
    ) == [(n, "a") for n in range(18)]


def test_rejects_rerun_into_same_output_directory(spark, out):
    records_df = create_df(spark, [make_record(0, "a")])
    requests_df = requests(spark, (5, 1, True))
    configured_runs.carry_out_runs(records_df, requests_df, out)
    with pytest.raises(Exception, match="already exists"):
        configured_runs.carry_out_runs(records_df, requests_df, out)
    assert configured_runs.read_run_results(spark, out).count() == 1
