"""Test that every plan with an exact result matches its reference SQL in DuckDB."""

from concurrent.futures import ThreadPoolExecutor

import pyarrow.parquet as pq
import pytest

from tests.support import assert_matches_sql
from wordtide.plans.catalog import all_plans, get_plan_sql
from wordtide.sources import folders, replay
from wordtide.sources.tables import SCHEMAS

EXACT_PLANS = {name: plan for name, plan in all_plans().items() if get_plan_sql(plan)}


@pytest.fixture
def data_dirs(typical_dir, awkward_dir, wordless_dir, empty_dir):
    return [typical_dir, awkward_dir, wordless_dir, empty_dir]


@pytest.mark.parametrize("name", EXACT_PLANS)
def test_plan_matches_its_sql(spark, data_dirs, name):
    """Run the plan on all datasets concurrently, which also verifies that plans can share a session."""
    plan = EXACT_PLANS[name]
    with ThreadPoolExecutor() as pool:
        list(
            pool.map(
                lambda data_dir: assert_matches_sql(
                    plan(spark, data_dir), get_plan_sql(plan), data_dir
                ),
                data_dirs,
            )
        )


@pytest.mark.parametrize(
    "name", ["top_words_per_window", "closed_window_counts", "top_words_event_time"]
)
def test_live_run_matches_backlog_run(spark, data_dirs, live_runs, name):
    test_plan_matches_its_sql(spark, data_dirs, name)


@pytest.fixture
def oversized_dir(spark, awkward_dir, tmp_path, monkeypatch):
    """Split the edge-case tables into multiple files and lower the batch size limit to simulate very large tables."""
    for name in SCHEMAS:
        table = pq.read_table(f"{awkward_dir}/{name}.parquet")
        (tmp_path / f"{name}.parquet").mkdir()
        for part in range(3):
            pq.write_table(
                table[part::3], tmp_path / f"{name}.parquet" / f"{part}.parquet"
            )
    for module in (folders, replay):
        monkeypatch.setattr(
            module,
            "BATCH_BYTES_PER_CORE",
            12_000 // spark.sparkContext.defaultParallelism,
        )
    return str(tmp_path)


@pytest.mark.parametrize(
    "name",
    [
        "top_words_two_topics",
        "running_average_length",
        "word_totals_upsert",
        "current_word_counts",
        "archive_topic",
    ],
)
def test_plan_matches_its_sql_across_many_batches(spark, oversized_dir, name):
    test_plan_matches_its_sql(spark, [oversized_dir], name)


def test_only_approximate_model_and_wall_clock_plans_lack_sql():
    assert set(all_plans()) - set(EXACT_PLANS) == {
        "approx_delay_quantiles",
        "approx_distinct_words",
        "approx_frequent_words",
        "approx_top_words_per_hour",
        "approx_watched_word_counts",
        "key_clusters",
        "keyword_rank",
        "top_words_wall_clock",
        "window_themes",
    }
