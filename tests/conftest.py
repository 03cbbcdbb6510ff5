from __future__ import annotations

import os
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from tests import sample_tables
from tests.support import MicroBatchSource
from wordtide.operators import joins
from wordtide.plans import one_off
from wordtide.settings import session_defaults
from wordtide.streaming.run import StreamRun


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> SparkSession:
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.driver.memory", "6g")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.warehouse.dir", str(tmp_path_factory.mktemp("warehouse")))
        # Use a large, fractional-hour UTC offset to expose any dependence on the session time zone.
        .config("spark.sql.session.timeZone", "Asia/Kathmandu")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def data_root() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("TEST_DATA_DIR does not name the folder of sample tables")
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def typical_dir(data_root) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    return sample_tables.write_tables(
        tmp_path_factory.mktemp("awkward"), sample_tables.make_edge_case_tables()
    )


@pytest.fixture(scope="session")
def wordless_dir(tmp_path_factory) -> str:
    return sample_tables.write_tables(
        tmp_path_factory.mktemp("wordless"), sample_tables.make_tables_without_words()
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    return sample_tables.write_tables(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture
def feed(spark, tmp_path) -> MicroBatchSource:
    return MicroBatchSource(spark, tmp_path / "input")


@pytest.fixture
def run(tmp_path) -> StreamRun:
    return StreamRun(str(tmp_path / "checkpoint"), catch_up=True)


@pytest.fixture
def live_runs(monkeypatch) -> None:
    """Make the plans compute windowed counts in the state store, as a live streaming job does."""
    monkeypatch.setattr(
        one_off,
        "StreamRun",
        lambda checkpoint, **_: StreamRun(checkpoint, catch_up=True),
    )


@pytest.fixture
def spread_joins(spark, monkeypatch) -> Iterator[None]:
    """Simulate joins on very large tables: disable automatic broadcasts and treat keys with a few rows as hot keys."""
    monkeypatch.setattr(joins, "ROWS_PER_PIECE", 8)
    with session_defaults(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield


@pytest.fixture
def out(tmp_path) -> str:
    return str(tmp_path / "output")
