"""Test that jobs keep driver memory usage low."""

import platform
import re
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from tests.support import to_sorted_tuples
from wordtide.operators.joins import prefilter_by_keys
from wordtide.storage import scratch_tables


def get_resident_memory_mb(spark):
    status = Path(
        f"/proc/{spark._jvm.ProcessHandle.current().pid()}/status"
    ).read_text()
    return int(re.search(r"RssAnon:\s+(\d+)", status)[1]) // 1024


def test_bitmap_broadcast_stays_small_for_millions_of_keys(spark, capsys):
    count_df = (
        prefilter_by_keys(spark.range(1000), spark.range(2_000_000)).groupBy().count()
    )
    assert count_df.collect() == [(1000,)]
    count_df.explain("formatted")
    size_match = re.search(
        r"BroadcastQueryStage .*sizeInBytes=([\d.]+) MiB", capsys.readouterr().out
    )
    assert float(size_match[1]) < 20


@pytest.mark.parametrize("count", [0, 50, 300_000])
def test_prefilter_matches_semi_join_on_bitmap_position(spark, count):
    df = spark.range(-20_000, 20_000).selectExpr("nullif(id, 0) AS key")
    keys_df = spark.range(count).selectExpr("nullif(id div 2, 0) AS key")
    bit = F.pmod(F.xxhash64("key"), F.lit(1 << 26))
    expected_df = df.join(
        keys_df.select(bit.alias("bit")), bit == F.col("bit"), "left_semi"
    )
    assert to_sorted_tuples(prefilter_by_keys(df, keys_df)) == to_sorted_tuples(
        expected_df
    )


@pytest.mark.skipif(
    platform.libc_ver()[0] != "glibc",
    reason="only glibc is asked to return freed memory",
)
def test_scratch_table_write_releases_freed_native_memory(spark):
    jvm_platform = spark._jvm.org.apache.spark.unsafe.Platform
    with scratch_tables(spark, "test") as store:
        store(spark.range(1))
        blocks = [jvm_platform.allocateMemory(100_000) for _ in range(4000)]
        for block in blocks:
            jvm_platform.setMemory(None, block, 100_000, 1)
        # Keep some blocks allocated so the allocator cannot trim the heap automatically.
        retained_blocks = set(blocks[::40])
        for block in set(blocks) - retained_blocks:
            jvm_platform.freeMemory(block)
        rss_before_mb = get_resident_memory_mb(spark)
        store(spark.range(1))
        rss_after_mb = get_resident_memory_mb(spark)
    for block in retained_blocks:
        jvm_platform.freeMemory(block)
    assert rss_after_mb < rss_before_mb - 100
