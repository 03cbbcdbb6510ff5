"""Test the CLI end to end, from argument parsing to stored results."""

import pytest

from tests.support import assert_matches_sql, number_key, to_sorted_tuples
from wordtide import cli
from wordtide.jobs.backfill import read_backfill
from wordtide.plans.auditing import IDLE_PERIODS_SQL
from wordtide.plans.live_top_words import TOP_WORDS_IGNORING_LISTED_SQL
from wordtide.sinks.messages import decode_average_length, decode_word_counts
from wordtide.sources.topics import FolderTopic, KafkaTopic


def wordtide(*args):
    cli.main([str(arg) for arg in args])


def test_open_topic_resolves_kafka_and_folder_uris():
    assert cli.open_topic("kafka://[::1]:9092,b:9092/words", {}) == KafkaTopic(
        "[::1]:9092,b:9092", "words"
    )
    assert isinstance(cli.open_topic("hdfs:///topics/words", {}), FolderTopic)
    with pytest.raises(ValueError):
        cli.open_topic("kafka://broker:9092", {})


def test_average_length_consumes_published_pairs(spark, tmp_path, out):
    topic_path = tmp_path / "greetings"
    wordtide("publish", topic_path, "--pair", 65, "hi there", "--pair", -2, "hi")
    options = [
        "--checkpoint",
        tmp_path / "checkpoint",
        "--catch-up",
        "--messages",
        "--no-include-key",
    ]
    wordtide("average-length", topic_path, out, *options)
    assert to_sorted_tuples(FolderTopic(str(topic_path)).read(spark), "record_key") == [
        (number_key(65),),
        (number_key(-2),),
    ]
    assert to_sorted_tuples(
        decode_average_length(FolderTopic(out).read(spark)), "avg_length"
    ) == [(3.0,)]


def test_show_decodes_published_messages(spark, out, capsys):
    wordtide("publish", out, "--pair", -2, "older")
    wordtide("publish", out, "--pair", 65, "newer")
    wordtide("show", "publish", out, "--last", 1)
    stdout = capsys.readouterr().out
    assert "|65 " in stdout and "newer" in stdout and "older" not in stdout


def test_replay_is_idempotent(spark, awkward_dir, tmp_path, out):
    options = [
        "--checkpoint",
        tmp_path / "checkpoint",
        "--replay",
        "--ignored",
        f"{awkward_dir}/listed_words.parquet",
    ]
    for _ in range(2):
        wordtide("top-words", f"{awkward_dir}/topic_records.parquet", out, *options)
    top_words_df = decode_word_counts(FolderTopic(out).read(spark)).select(
        "window_start_ms", "word", "cnt", "rnk"
    )
    assert_matches_sql(top_words_df, TOP_WORDS_IGNORING_LISTED_SQL, awkward_dir)


def test_backfill_reads_from_archive(spark, awkward_dir, tmp_path, out):
    archive_path = tmp_path / "archive"
    wordtide(
        "archive",
        f"{awkward_dir}/topic_records.parquet",
        archive_path,
        "--checkpoint",
        tmp_path / "c",
        "--catch-up",
    )
    wordtide("backfill", archive_path, out, "--k", 1, "--window-seconds", 3600)
    rows = read_backfill(spark, out).collect()
    assert rows and all(
        row["rnk"] == 1 and row["window_start_ms"] % 3_600_000 == 0 for row in rows
    )


def test_audit_reports_no_discrepancies_for_clean_run(
    spark, awkward_dir, tmp_path, out
):
    records_path = f"{awkward_dir}/topic_records.parquet"
    topic_path = tmp_path / "top"
    wordtide(
        "top-words",
        records_path,
        topic_path,
        "--checkpoint",
        tmp_path / "checkpoint",
        "--replay",
        "--k",
        2,
    )
    wordtide("audit-published", topic_path, records_path, out, "--k", 2)
    assert set(to_sorted_tuples(spark.read.parquet(out).drop("window_start_ms"))) == {
        (0, 0, 0, 0)
    }


def test_report_writes_to_output_path(spark, awkward_dir, out):
    wordtide("report", "idle_periods", awkward_dir, "--output", out)
    assert_matches_sql(spark.read.parquet(out), IDLE_PERIODS_SQL, awkward_dir)


@pytest.mark.parametrize("setting", [("--k", 0), ("--window-seconds", 0)])
def test_invalid_setting_exits_with_usage_error(
    spark, feed, tmp_path, out, capsys, setting
):
    with pytest.raises(SystemExit):
        wordtide(
            "top-words",
            feed.path,
            out,
            "--checkpoint",
            tmp_path / "checkpoint",
            *setting,
        )
    assert "must be" in capsys.readouterr().err


@pytest.mark.parametrize("command", cli.STREAM_COMMANDS)
def test_every_streaming_command_starts_with_its_defaults(
    spark, awkward_dir, feed, tmp_path, out, command
):
    required_args = {
        "top-words-sender-time": ["--set-aside-path", tmp_path / "aside"],
        "watched-words": ["--watched", f"{awkward_dir}/listed_words.parquet"],
        "top-words-two-topics": ["--numbered-records", feed.path],
    }
    wordtide(
        command,
        feed.path,
        out,
        "--checkpoint",
        tmp_path / "checkpoint",
        "--catch-up",
        *required_args.get(command, []),
    )
    assert any((tmp_path / "checkpoint").rglob("metadata"))
