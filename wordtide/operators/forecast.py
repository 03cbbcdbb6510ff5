"""Forecast each minute's word volume from the previous minute, for capacity planning of the streaming jobs."""

from __future__ import annotations

from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wordtide.functions.clock import MINUTE_MS
from wordtide.operators.lengths import minute_length_counters
from wordtide.storage import materialize

DEFAULT_TRAINING_SHARE = Fraction(4, 5)


@dataclass(frozen=True)
class VolumeModel:
    """Linear regression of a minute's word count on the previous minute's count."""

    intercept: float
    slope: float

    @classmethod
    def fit(cls, examples: DataFrame) -> VolumeModel | None:
        """Fit by least squares. Fall back to the mean if the predictor is constant; return None for empty input."""
        stats = examples.agg(
            F.avg("word_count").alias("mean"),
            (F.min("previous_count") < F.max("previous_count")).alias("varies"),
            F.regr_intercept("word_count", "previous_count").alias("intercept"),
            F.regr_slope("word_count", "previous_count").alias("slope"),
        ).first()
        if stats["mean"] is None:
            return None
        return (
            cls(stats["intercept"], stats["slope"])
            if stats["varies"]
            else cls(stats["mean"], 0.0)
        )

    def predict(self, examples: DataFrame) -> DataFrame:
        return examples.withColumn(
            "predicted_count", self.intercept + self.slope * F.col("previous_count")
        )


def build_volume_examples(minute_counters: DataFrame) -> DataFrame:
    """Pair each minute's word count with that of the immediately preceding minute, where both are nonzero."""
    # The input has one row per minute, so a global sort is cheap regardless of text volume.
    time_order = Window.orderBy("minute_start_ms")
    return (
        minute_counters.filter(F.col("word_count") > 0)
        .withColumn("previous_start_ms", F.lag("minute_start_ms").over(time_order))
        .withColumn("previous_count", F.lag("word_count").over(time_order))
        .filter(F.col("minute_start_ms") - F.col("previous_start_ms") == MINUTE_MS)
        .select("minute_start_ms", "previous_count", "word_count")
    )


def forecast_word_volume(
    records: DataFrame, train_fraction: Fraction = DEFAULT_TRAINING_SHARE
) -> DataFrame:
    """Split the examples chronologically, train on the earlier ones and return predictions for the holdout set."""
    examples = build_volume_examples(minute_length_counters(records))
    numbered = materialize(
        examples.withColumn(
            "nth", F.row_number().over(Window.orderBy("minute_start_ms"))
        )
    )
    is_training = F.col("nth") <= int(numbered.count() * train_fraction)
    model = VolumeModel.fit(numbered.filter(is_training))
    holdout = numbered.filter(~is_training).drop("nth")
    if model is None:
        return holdout.limit(0).withColumn(
            "predicted_count", F.lit(None).cast("double")
        )
    return model.predict(holdout)
