"""Convert word counts to fixed-length feature vectors for ML models."""

from __future__ import annotations

import json
from collections.abc import Sequence

from pyspark.ml.feature import VectorAssembler, VectorSizeHint
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def build_count_vectors(
    counts: DataFrame, by: str, vocabulary: Sequence[str]
) -> DataFrame:
    """Build a ``counts`` array per ``by`` group, with one entry per vocabulary word, and its sum ``feature_count``.

    The input has columns ``by``, ``word`` and ``cnt``. Duplicate pairs are summed; out-of-vocabulary words are dropped.
    """
    # The vocabulary is a fixed-size model parameter, so it is always safe to broadcast.
    vocabulary_df = counts.sparkSession.range(1).select(
        F.posexplode(
            F.from_json(F.lit(json.dumps(list(vocabulary))), "array<string>")
        ).alias("feature", "word")
    )
    return build_feature_vectors(
        counts.join(F.broadcast(vocabulary_df), "word"), by, len(vocabulary)
    )


def build_feature_vectors(counts: DataFrame, by: str, size: int) -> DataFrame:
    """Build the same vectors as :func:`build_count_vectors` from rows with a ``feature`` index instead of a word."""
    sparse = (
        counts.groupBy(by, "feature")
        .agg(F.sum("cnt").alias("cnt"))
        .groupBy(by)
        .agg(
            F.sort_array(F.collect_list(F.struct("feature", "cnt"))).alias("entries"),
            F.sum("cnt").alias("feature_count"),
        )
    )
    return sparse.select(
        by, _to_dense_array(F.col("entries"), size).alias("counts"), "feature_count"
    )


def with_features(df: DataFrame, array_col: str, size: int) -> DataFrame:
    """Add a ``features`` vector from ``array_col``. Mostly-zero vectors are sparse, so models can skip the zeros."""
    dense = VectorSizeHint(
        inputCol="dense", size=size, handleInvalid="optimistic"
    ).transform(df.withColumn("dense", array_to_vector(array_col)))
    return (
        VectorAssembler(inputCols=["dense"], outputCol="features")
        .transform(dense)
        .drop("dense")
    )


def _to_dense_array(entries: Column, size: int) -> Column:
    """Convert sorted ``(feature, cnt)`` entries to a dense array, filling missing features with zeros."""

    def zeros_between(previous: Column, feature: Column | int) -> Column:
        return F.array_repeat(
            F.lit(0).cast("long"),
            feature - F.coalesce(previous["feature"], F.lit(-1)) - 1,
        )

    def left_pad_entry(entry: Column, index: Column) -> Column:
        return F.concat(
            zeros_between(F.get(entries, index - 1), entry["feature"]),
            F.array(entry["cnt"]),
        )

    return F.concat(
        F.flatten(F.transform(entries, left_pad_entry)),
        zeros_between(F.element_at(entries, -1), size),
    )
