"""Key-value pairs to publish, with integer keys and string values."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

Pairs = DataFrame | Iterable[tuple[int | None, str | None]]


def records_from_pairs(spark: SparkSession, pairs: Pairs) -> DataFrame:
    """Build a batch ``(key, value)`` DataFrame from an iterable of pairs or a two-column DataFrame, key first."""
    if not isinstance(pairs, DataFrame):
        return spark.createDataFrame(list(pairs), "key long, value string")
    if len(pairs.columns) != 2:
        raise ValueError(
            f"expected a key column and a value column, got {pairs.columns}"
        )
    return pairs.toDF("key", "value").select(
        F.col("key").cast("long"), F.col("value").cast("string")
    )
