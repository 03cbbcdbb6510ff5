"""Test that the cost of a live micro-batch scales with its input, not with the job's stored state."""

from pathlib import Path

import pytest

from tests.support import MicroBatchSource, make_record, to_sorted_tuples
from wordtide.sources.topics import FolderTopic
from wordtide.streaming.combined import AnalyticsOutputs, publish_all_analytics
from wordtide.streaming.repeats import publish_top_words_without_repeats
from wordtide.streaming.sliding import publish_sliding_top_words
from wordtide.streaming.two_topics import publish_top_words_of_two_topics


@pytest.mark.parametrize(
    ("job", "most_spark_jobs"),
    [
        (publish_sliding_top_words, 5),
        (publish_all_analytics, 11),
        (publish_top_words_without_repeats, 11),
        (publish_top_words_of_two_topics, 5),
    ],
)
def test_single_record_batch_does_not_rewrite_other_counts(
    spark, feed, out, run, tmp_path, job, most_spark_jobs
):
    output, job_kwargs = FolderTopic(out), {}
    if job is publish_all_analytics:
        output = AnalyticsOutputs.named(lambda name: FolderTopic(f"{out}/{name}"))
    if job is publish_top_words_of_two_topics:
        job_kwargs["numbered_records"] = (
            MicroBatchSource(spark, tmp_path / "numbered")
            .add(make_record(9000, None))
            .stream()
        )

    def run_and_count_spark_jobs(arrival_ms, text):
        query = job(
            feed.add(make_record(arrival_ms, text)).stream(), output, run, **job_kwargs
        )
        query.awaitTermination()
        return len(
            spark.sparkContext.statusTracker().getJobIdsForGroup(str(query.runId))
        )

    run_and_count_spark_jobs(0, "many other words")
    assert run_and_count_spark_jobs(1, "one") <= most_spark_jobs
    latest_batch_dir = max(Path(run.checkpoint, "open-windows").glob("batch-*"))
    assert to_sorted_tuples(spark.read.parquet(str(latest_batch_dir)), "word") == [
        ("one",)
    ]
