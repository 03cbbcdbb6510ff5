"""Tests for shared storage and streaming sinks."""

import os
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from tests.support import create_df, make_record, to_sorted_tuples
from wordtide.functions.stats import total
from wordtide.settings import session_defaults, create_isolated_session
from wordtide.sinks.batches import Batch, BatchLog
from wordtide.sinks.tables import ExpiringTable, HourlyTable, KeyedTable, SnapshotTable
from wordtide.sources.tables import RECORD_SCHEMA
from wordtide.storage import StoredPath, materialize, scratch_folder, shared_root

COUNTS_SCHEMA = "word string, cnt long"


def counts(spark, **word_counts):
    return spark.createDataFrame(list(word_counts.items()), COUNTS_SCHEMA).coalesce(1)


def make_batch(batch_id):
    return Batch("writer", batch_id)


def mock_cluster_session(conf):
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    return SimpleNamespace(conf=conf, sparkContext=spark_context)


def test_shared_root_requires_checkpoint_dir_on_cluster():
    assert (
        shared_root(mock_cluster_session({"spark.checkpoint.dir": "hdfs:///shared"}))
        == "hdfs:///shared"
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_root(mock_cluster_session({}))


def test_scratch_folder_is_cleaned_up_on_error(spark):
    with pytest.raises(ZeroDivisionError), scratch_folder(spark, "test") as scratch_dir:
        assert scratch_dir.startswith(shared_root(spark))
        materialize(spark.range(3), scratch_dir).count() / 0
    assert not StoredPath(spark, scratch_dir).exists()


def test_session_defaults_preserve_user_config_and_reset_on_exit(spark):
    unset_key = "spark.sql.files.maxRecordsPerFile"
    configured_key = "spark.sql.shuffle.partitions"
    with session_defaults(spark, {unset_key: "7", configured_key: "99"}):
        assert (spark.conf.get(unset_key), spark.conf.get(configured_key)) == ("7", "8")
    assert (spark.conf.get(unset_key, None), spark.conf.get(configured_key)) == (
        None,
        "8",
    )


def test_isolated_session_inherits_config_without_modifying_parent(spark):
    inherited_key = "spark.sql.files.maxRecordsPerFile"
    overridden_key = "spark.sql.shuffle.partitions"
    with session_defaults(spark, {inherited_key: "7"}):
        isolated_spark = create_isolated_session(spark, {overridden_key: "3"})
    assert (
        isolated_spark.conf.get(inherited_key),
        isolated_spark.conf.get(overridden_key),
        spark.conf.get(overridden_key),
    ) == ("7", "3", "8")


def test_batch_log_append_is_idempotent_and_skips_empty_batches(spark, out):
    log = BatchLog(out, COUNTS_SCHEMA)
    assert log.read(spark).isEmpty()
    log.append(counts(spark, a=1), make_batch(0))
    log.append(counts(spark, a=1), make_batch(0))
    log.append(counts(spark), make_batch(1))
    assert to_sorted_tuples(log.read(spark)) == [("a", 1)]
    assert list(log.folders(spark)) == [make_batch(0)]


def test_failed_batch_leaves_no_partial_output(spark, out):
    log = BatchLog(out, COUNTS_SCHEMA)
    failing_df = spark.range(8, numPartitions=8).selectExpr(
        "'a' AS word", "if(id = 7, raise_error('lost'), id) AS cnt"
    )
    with pytest.raises(Exception, match="lost"):
        log.append(failing_df, make_batch(0))
    log.append(counts(spark, b=2), make_batch(0))
    assert to_sorted_tuples(
        spark.read.option("recursiveFileLookup", True).parquet(out)
    ) == [("b", 2)]


def test_uncommitted_batch_is_hidden_until_retry_completes(spark, out):
    log = BatchLog(out, COUNTS_SCHEMA)
    df = spark.range(8, numPartitions=4).selectExpr("'a' AS word", "id % 3 AS cnt")
    df.filter("id < 4").write.parquet(f"{out}/{make_batch(0).folder_name()}")
    assert log.read(spark).isEmpty()
    log.append(df, make_batch(0))
    assert (
        to_sorted_tuples(log.read(spark))
        == to_sorted_tuples(spark.read.parquet(out, recursiveFileLookup=True))
        == to_sorted_tuples(df)
    )


def test_new_checkpoint_is_accepted_by_batch_log_but_rejected_by_keyed_table(
    spark, out
):
    log = BatchLog(f"{out}/log", COUNTS_SCHEMA)
    table = KeyedTable(f"{out}/table", COUNTS_SCHEMA, ["word"])
    log.append(counts(spark, a=1), make_batch(0))
    log.append(counts(spark, a=2), Batch("other", 0))
    assert to_sorted_tuples(log.read(spark)) == [("a", 1), ("a", 2)]
    table.merge(counts(spark, a=1), make_batch(0))
    with pytest.raises(ValueError, match="another checkpoint"):
        table.merge(counts(spark, a=2), Batch("other", 0))


def test_keyed_table_inserts_updates_and_deletes(spark, out):
    table = KeyedTable(
        out, COUNTS_SCHEMA, ["word"], deleted=F.col("cnt").isNull(), compact_after=2
    )
    table.merge(counts(spark, a=1, b=1), make_batch(0))
    table.merge(counts(spark, a=None, b=5, c=1), make_batch(1))
    assert to_sorted_tuples(table.read(spark)) == [("b", 5), ("c", 1)]
    table.merge(counts(spark, a=9, c=None), make_batch(2))
    assert to_sorted_tuples(table.read(spark)) == [("a", 9), ("b", 5)]
    assert to_sorted_tuples(
        table.read(spark, matching=counts(spark, b=0, z=0).select("word"))
    ) == [("b", 5)]


def test_compaction_preserves_sums_and_prior_state_for_retries(spark, out):
    table = KeyedTable(
        out, COUNTS_SCHEMA, ["word"], combine=[total("cnt")], compact_after=2
    )
    for batch_id in range(6):
        for _ in ("first attempt", "retry"):
            assert to_sorted_tuples(table.read(spark, before=make_batch(batch_id))) == (
                [("a", batch_id)] if batch_id else []
            )
            table.merge(counts(spark, a=1), make_batch(batch_id))
    assert to_sorted_tuples(table.read(spark)) == [("a", 6)]
    assert len(StoredPath(spark, f"{out}/changes").names()) < 6


def test_merge_avoids_full_table_rewrite(spark, out):
    table = KeyedTable(
        out, COUNTS_SCHEMA, ["word"], deleted=F.col("cnt").isNull(), compact_after=2
    )
    for batch_id, changes in enumerate(
        [{"a": 1}, {"b": 1}, {"c": 1}, {"d": 1}, {"a": None}, {"e": 1}]
    ):
        table.merge(counts(spark, **changes), make_batch(batch_id))
    compacted_df = spark.read.parquet(f"{out}/merged-1/{make_batch(5).folder_name()}")
    assert to_sorted_tuples(compacted_df, "word", "cnt") == [("a", None), ("e", 1)]
    assert to_sorted_tuples(table.read(spark), "word") == [
        ("b",),
        ("c",),
        ("d",),
        ("e",),
    ]


def test_key_lookup_scan_size_is_independent_of_table_size(spark, out):
    def count_scanned_rows(num_rows):
        table = KeyedTable(f"{out}/{num_rows}", "id long, value long", ["id"])
        table.merge(
            spark.range(num_rows, numPartitions=2).withColumn("value", -F.col("id")),
            make_batch(0),
        )
        with session_defaults(spark, {"spark.sql.adaptive.enabled": "false"}):
            matched_df = table.read(spark, matching=spark.range(7, 8))
            assert matched_df.collect() == [(7, -7)]
        file_scan = (
            matched_df._jdf.queryExecution().executedPlan().collectLeaves().head()
        )
        return file_scan.metrics().apply("numOutputRows").value()

    assert count_scanned_rows(100_000) == count_scanned_rows(1_000_000) < 100_000


def test_expiring_table_rewrites_only_partially_expired_batches(spark, out):
    table = ExpiringTable(out, COUNTS_SCHEMA, due_ms=F.col("cnt"))
    table.add(counts(spark, a=10, b=30), (10, 30), 0, make_batch(0))
    table.add(counts(spark, c=40), (40, 40), 5, make_batch(1))
    table.add(counts(spark, d=15, e=50), (15, 50), 20, make_batch(2))
    rows_by_batch = [
        to_sorted_tuples(
            spark.read.parquet(f"{out}/{make_batch(batch_id).folder_name()}"), "word"
        )
        for batch_id in (1, 2)
    ]
    assert rows_by_batch == [[("c",)], [("b",), ("e",)]]
    assert to_sorted_tuples(table.read(spark, make_batch(3)), "word") == [
        ("b",),
        ("c",),
        ("e",),
    ]


def test_snapshot_table_expires_only_versions_from_current_run(spark, out):
    SnapshotTable(out, COUNTS_SCHEMA).replace(counts(spark, earlier=0), make_batch(0))
    table = SnapshotTable(out, COUNTS_SCHEMA)
    for batch_id in range(1, 14):
        table.replace(
            spark.sql(f"SELECT 'a' AS word, {batch_id}L AS cnt"), make_batch(batch_id)
        )
    retained_versions = StoredPath(spark, out).names()
    assert (
        make_batch(0).folder_name() in retained_versions
        and make_batch(1).folder_name() not in retained_versions
    )
    assert to_sorted_tuples(table.read(spark, before=make_batch(13))) == [("a", 12)]
    table.replace(counts(spark), make_batch(14))
    assert table.read(spark).isEmpty()


def test_hourly_table_filters_by_time_and_prunes_partitions(spark, out):
    table = HourlyTable(out, RECORD_SCHEMA, clock="arrival")
    table.append(
        create_df(
            spark,
            [
                make_record(-1, "old"),
                make_record(0, "new"),
                make_record(59_001, "later"),
                make_record(3.6e6, "next"),
            ],
        )
    )
    assert sorted(os.listdir(f"{out}/arrival_date=2024-01-01")) == [
        "arrival_hour=0",
        "arrival_hour=1",
    ]
    matched_df = table.read_times_of(
        create_df(spark, [make_record(59_000, None), make_record(-9e6, None)])
    )
    assert to_sorted_tuples(matched_df, "record_value") == [(b"new",)]
    assert all("arrival_hour=0" in path for path in matched_df.inputFiles())
