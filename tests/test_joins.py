"""Test that hot keys are distributed across tasks without broadcast joins or adaptive query execution."""

import pytest
from pyspark.sql import functions as F

from tests.support import create_df, make_record, to_sorted_tuples
from wordtide.operators.components import connected_components
from wordtide.operators.graph import keyword_rank
from wordtide.operators.joins import join_spread
from wordtide.operators.scan import running_sum, with_running_aggregates
from wordtide.settings import session_defaults
from wordtide.storage import scratch_tables


@pytest.fixture(autouse=True)
def unaided(spark, spread_joins):
    with session_defaults(spark, {"spark.sql.adaptive.enabled": "false"}):
        yield


@pytest.fixture
def skewed(spark):
    return spark.range(4000).selectExpr(
        "id", "CASE WHEN id % 2 = 0 THEN 0 WHEN id > 9 THEN id END AS key"
    )


def max_partition_rows(df):
    return max(
        count for _, count in df.groupBy(F.spark_partition_id()).count().collect()
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi"])
def test_join_spread_matches_plain_join_without_partition_skew(spark, skewed, how):
    lookup_df = spark.range(3000).selectExpr("id AS key", "-id AS value")
    spread_df = join_spread(skewed, lookup_df, ["key"], how)
    plain_df = skewed.join(lookup_df, "key", how)
    assert to_sorted_tuples(spread_df) == to_sorted_tuples(plain_df)
    assert max_partition_rows(spread_df) < 800 < 2000 < max_partition_rows(plain_df)


def test_running_sum_resets_per_group_on_skewed_data(skewed):
    numbered_df = with_running_aggregates(
        skewed, ["id"], {"nth": running_sum(F.lit(1))}, within=["key"]
    )
    assert to_sorted_tuples(numbered_df, "id", "nth") == [
        (n, 1 if n % 2 and n > 9 else n // 2 + 1) for n in range(4000)
    ]


def test_connected_components_separates_star_and_chain(spark):
    edges_df = spark.range(1, 1040).selectExpr("id", "if(id < 1000, 0, id + 1)")
    with scratch_tables(spark, "test") as store:
        assert to_sorted_tuples(
            connected_components(edges_df, store).groupBy("component").count(), "count"
        ) == [(41,), (1000,)]


def test_hub_word_gets_about_half_of_total_score(spark):
    ranks_df = keyword_rank(
        create_df(spark, [make_record(0, f"the w{i}") for i in range(500)])
    )
    assert to_sorted_tuples(ranks_df.filter("word = 'the'")) == [
        ("the", 500, pytest.approx((1 + 0.85 * 500) / 1.85))
    ]
