"""Helpers for building small test inputs and comparing results."""

from __future__ import annotations

import itertools
import math
import os
import re
from collections.abc import Iterable
from datetime import UTC, datetime, timedelta
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from wordtide.sources.folders import ParquetFolder
from wordtide.sources.replay import END_OF_INPUT_MS
from wordtide.sources.tables import RECORD_SCHEMA, SCHEMAS

# 2024-01-01T00:00:00Z. Test timestamps are millisecond offsets from this instant.
T0 = 1_704_067_200_000

# Schema of Spark's Kafka connector.
KAFKA_SCHEMA = (
    "key binary, value binary, topic string, partition int, offset long, timestamp timestamp, timestampType int, "
    "headers array<struct<key: string, value: binary>>"
)

_ARROW_TYPES = {
    "long": pa.int64(),
    "int": pa.int32(),
    "boolean": pa.bool_(),
    "string": pa.string(),
    "binary": pa.binary(),
    "timestamp": pa.timestamp("us", tz="UTC"),
}

_offsets = itertools.count()
_SAME_AS_ARRIVAL = object()

END_OF_INPUT_RECORD = {"arrival_ts": END_OF_INPUT_MS * 1000}


def to_epoch_micros(ms_after_t0: float | None) -> int | None:
    return None if ms_after_t0 is None else T0 * 1000 + round(ms_after_t0 * 1000)


def to_datetime(ms_after_t0: float) -> datetime:
    return datetime.fromtimestamp(0, UTC) + timedelta(
        microseconds=to_epoch_micros(ms_after_t0)
    )


def make_record(
    arrival_ms, value, key=None, sent=_SAME_AS_ARRIVAL, partition=0, offset=None
) -> dict:
    """Build a record arriving ``arrival_ms`` after ``T0``. The event time, ``sent``, defaults to the arrival time."""
    sent = arrival_ms if sent is _SAME_AS_ARRIVAL else sent
    return {
        "partition_id": partition,
        "record_offset": next(_offsets) if offset is None else offset,
        "record_key": key.encode() if isinstance(key, str) else key,
        "record_value": value.encode() if isinstance(value, str) else value,
        "event_ts": to_epoch_micros(sent),
        "arrival_ts": to_epoch_micros(arrival_ms),
        "timestamp_type": -1 if sent is None else 0,
        "topic": "test",
    }


def number_key(number: int) -> bytes:
    return number.to_bytes(8, "big", signed=True)


def create_arrow_table(rows: Iterable[dict], schema: str) -> pa.Table:
    fields = [field.split() for field in schema.split(",")]
    return pa.Table.from_pylist(
        list(rows),
        pa.schema([(name, _ARROW_TYPES[type_name]) for name, type_name in fields]),
    )


def create_df(
    spark: SparkSession, rows: Iterable[dict], schema: str = RECORD_SCHEMA
) -> DataFrame:
    return spark.createDataFrame(create_arrow_table(rows, schema))


def tokenize_texts(*texts: bytes | None) -> list[str]:
    return [
        word.decode()
        for text in texts
        for word in re.findall(rb"[A-Za-z0-9_]+", text or b"")
    ]


def to_sorted_tuples(df: DataFrame, *columns) -> list[tuple]:
    """Collect the rows as sorted tuples, converting ``..._ms`` columns to offsets from ``T0``."""
    df = df.select(*columns) if columns else df
    time_column_mask = [name.endswith("_ms") for name in df.columns]
    shifted_rows = [
        tuple(
            value - T0 if is_time and value is not None else value
            for value, is_time in zip(row, time_column_mask)
        )
        for row in df.collect()
    ]
    return sorted(
        shifted_rows, key=lambda row: [(value is not None, value) for value in row]
    )


class MicroBatchSource:
    """A streaming file source to which a test adds one micro-batch at a time."""

    def __init__(self, spark: SparkSession, path: Path, schema: str = RECORD_SCHEMA):
        self._spark = spark
        self.path = path
        self._schema = schema
        self._batches = itertools.count()
        path.mkdir()

    def add(self, *rows: dict) -> MicroBatchSource:
        batch_id = next(self._batches)
        staging_path = self.path / f"_{batch_id}.parquet"
        pq.write_table(create_arrow_table(rows, self._schema), staging_path)
        os.utime(staging_path, (T0 // 1000 + batch_id,) * 2)
        staging_path.rename(self.path / f"{batch_id}.parquet")
        return self

    def stream(self) -> DataFrame:
        return ParquetFolder(
            str(self.path), self._schema, files_per_batch=1
        ).read_stream(self._spark)


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Return a DuckDB connection with a view for each table in ``data_dir``."""
    connection = duckdb.connect()
    for name in SCHEMAS:
        table_path = Path(data_dir, f"{name}.parquet")
        connection.read_parquet(
            str(table_path / "*.parquet" if table_path.is_dir() else table_path)
        ).create_view(name)
    return connection


def assert_matches_sql(result_df: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that column names, types and rows match the DuckDB query, ignoring row order and float rounding error."""
    connection = connect_duckdb(data_dir)
    connection.execute(f"CREATE TABLE expected AS {sql}")
    connection.register("actual", result_df.toArrow())
    actual, expected = (
        connection.sql(f"FROM {name} ORDER BY ALL") for name in ("actual", "expected")
    )
    assert list(zip(actual.columns, map(str, actual.types))) == list(
        zip(expected.columns, map(str, expected.types))
    )
    for got, wanted in itertools.zip_longest(actual.fetchall(), expected.fetchall()):
        assert (
            got and wanted and all(map(_values_match, got, wanted))
        ), f"{got} != {wanted} on {data_dir}"


def _values_match(got, wanted) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9) or (
            math.isnan(got) and math.isnan(wanted)
        )
    return got == wanted
