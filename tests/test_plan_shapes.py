"""Test the physical plan properties that let reports scale to very large tables."""

import inspect
import re

import pytest

from wordtide.operators import scan, sketches
from wordtide.plans import auditing, estimates, lengths, stored_top_words
from wordtide.plans.catalog import all_plans

REPORTS = {
    name: plan
    for name, plan in all_plans().items()
    if inspect.getmodule(plan) in (lengths, stored_top_words)
}

# Reports whose first shuffle reads materialized intermediate rows, which are already aggregated and evenly distributed.
BLOCK_BASED_PLANS = {"running_aggregate", "longest_word_changes", "vocabulary_ranked"}


@pytest.fixture
def physical_plan(spark, awkward_dir, capsys):
    def explain(plan, mode="simple"):
        plan(spark, awkward_dir).explain(mode)
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize("name", REPORTS)
def test_report_runs_in_jvm_and_aggregates_before_shuffle(physical_plan, name):
    plan = physical_plan(REPORTS[name])
    assert not re.search("Python|Pandas|Cartesian|NestedLoop", plan)
    if name not in BLOCK_BASED_PLANS:
        nodes = re.findall(r"\bExchange|Aggregate|FileScan", plan)
        assert "Exchange FileScan" not in " ".join(nodes)


@pytest.mark.parametrize(
    "plan",
    [
        stored_top_words.top_k,
        stored_top_words.top_words_per_key,
        lengths.longest_words_ranked,
    ],
)
def test_top_k_applies_partial_window_group_limit_before_shuffle(physical_plan, plan):
    assert re.search(r"Exchange.*\n.*WindowGroupLimit.*5, Partial", physical_plan(plan))


@pytest.mark.parametrize("name", sorted(BLOCK_BASED_PLANS))
def test_running_aggregate_shuffles_one_row_per_block_to_single_partition(
    physical_plan, name
):
    exchange_inputs = re.findall(
        r"Exchange SinglePartition.*\n(.*)", physical_plan(REPORTS[name])
    )
    assert exchange_inputs and all(
        re.search(r"Aggregate\(keys?=\[(_block#\d+)?\]", node)
        for node in exchange_inputs
    )


@pytest.mark.parametrize(
    ("plan", "columns"),
    [
        (
            stored_top_words.count_words,
            "record_key:binary,record_value:binary,event_ts:timestamp",
        ),
        (stored_top_words.top_word_pairs, "record_value:binary,arrival_ts:timestamp"),
        (auditing.idle_periods, "partition_id:bigint,arrival_ts:timestamp"),
    ],
)
def test_unused_columns_are_pruned(physical_plan, plan, columns):
    assert f"ReadSchema: struct<{columns}>" in physical_plan(plan, "formatted")


def test_null_timestamp_filter_is_pushed_down(physical_plan):
    assert "PushedFilters: [IsNotNull(event_ts)]" in physical_plan(
        stored_top_words.count_words, "formatted"
    )


def test_vocabulary_growth_scans_and_tokenizes_once(physical_plan):
    plan = physical_plan(lengths.vocabulary_growth)
    assert plan.count("FileScan") == plan.count("Generate") == 1


def test_delay_quantiles_preserve_scan_parallelism(physical_plan, monkeypatch):
    for module in (sketches, scan):
        monkeypatch.setattr(module, "materialize", lambda df: df)
    assert "Coalesce" not in physical_plan(estimates.approx_delay_quantiles)
