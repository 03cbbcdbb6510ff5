"""Jobs produce the same results when they crash and restart after every write."""

import pytest
from pyspark.errors import StreamingQueryException

from tests.support import assert_matches_sql
from wordtide.plans.catalog import all_plans, get_plan_sql
from wordtide.sinks.tables import HourlyTable
from wordtide.storage import StoredPath
from wordtide.streaming.run import StreamRun

SELF_COMMITTING_PLANS = [
    "top_words_per_window",
    "running_longest_word",
    "running_average_length",
    "all_analytics_one_read",
    "closed_window_counts",
    "sliding_top_words",
    "top_words_two_topics",
    "top_words_without_repeats",
    "top_words_late_corrections",
    "latest_top_counts",
    "running_top_words",
    "running_stats_per_key",
    "running_results_by_minute",
    "running_site_length_stats",
    "word_totals_upsert",
    "current_word_counts",
    "key_sessions",
    "sliding_length_stats",
    "watched_word_counts",
    "archive_topic",
    "read_numbered_records",
]


@pytest.fixture
def crashes(monkeypatch):
    """Crash and restart the stream after each successful write. Return the writes that triggered a crash."""
    crashed_writes, active_runs = [], []
    write_text = StoredPath.write_text
    append = HourlyTable.append
    start = StreamRun._start

    def inject_crash(write):
        crashed_writes.append(write)
        raise ConnectionError("planned crash")

    def write_and_crash(file, text):
        write_text(file, text)
        # Skip the archive's offset index: every attempt appends to it, so the job would never make progress.
        if (
            active_runs
            and (file.uri(), text) not in crashed_writes
            and "_offsets" not in file.uri()
        ):
            inject_crash((file.uri(), text))

    def append_and_crash(table, rows):
        append(table, rows)
        if crashed_writes[-1:] != [table]:
            inject_crash(table)

    def start_with_retries(run, spark, writer):
        while True:
            active_runs.append(run)
            try:
                query = start(run, spark, writer)
                query.awaitTermination()
                return query
            except StreamingQueryException as error:
                if "planned crash" not in str(error):
                    raise
            finally:
                active_runs.pop()

    monkeypatch.setattr(StoredPath, "write_text", write_and_crash)
    monkeypatch.setattr(HourlyTable, "append", append_and_crash)
    monkeypatch.setattr(StreamRun, "_start", start_with_retries)
    return crashed_writes


@pytest.mark.parametrize("name", SELF_COMMITTING_PLANS)
def test_crashes_change_nothing(spark, awkward_dir, crashes, name):
    plan = all_plans()[name]
    assert_matches_sql(plan(spark, awkward_dir), get_plan_sql(plan), awkward_dir)
    assert crashes


@pytest.mark.parametrize("name", ["top_words_per_window", "top_words_ignoring_listed"])
def test_crashes_change_nothing_in_the_state_store(
    spark, awkward_dir, crashes, live_runs, name
):
    test_crashes_change_nothing(spark, awkward_dir, crashes, name)
