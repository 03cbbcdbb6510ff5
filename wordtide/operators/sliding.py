"""Exact top-k words over sliding windows, computed from per-pane word counts.

Replicating each count to every window that covers it would multiply the whole vocabulary by the number of
panes per window. Replicating only the top-k candidates gives the same result.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wordtide.functions.clock import floor_to_multiple
from wordtide.operators.ranking import top_k
from wordtide.storage import materialize, scratch_folder


@contextmanager
def sliding_top_k(
    panes: DataFrame,
    window_ms: int,
    slide_ms: int,
    k: int,
    wanted: Column | None = None,
) -> Iterator[DataFrame]:
    """Yield the top ``k`` words per sliding window. The result is only valid inside the ``with`` block.

    ``panes`` holds ``(pane_start_ms, word, cnt)`` rows per slide interval. It is read three times and should be
    cached or materialized. The tables joined to it are materialized too, so Spark knows their size and can avoid
    shuffling the panes. ``wanted`` is an optional filter on ``window_start_ms``.
    """

    def assign_windows(df: DataFrame) -> DataFrame:
        windowed = df.withColumn(
            "window_start_ms",
            _explode_time_steps("pane_start_ms", -slide_ms, window_ms),
        )
        return windowed if wanted is None else windowed.filter(wanted)

    pane_thresholds = (
        _window_thresholds(assign_windows(top_k(panes, k, ["pane_start_ms"])), k)
        .select(
            _explode_time_steps("window_start_ms", slide_ms, window_ms).alias(
                "pane_start_ms"
            ),
            "floor",
        )
        .groupBy("pane_start_ms")
        .agg(F.min("floor").alias("floor"))
    )
    # Bucket time by window length. The windows covering a pane extend no further than the adjacent buckets.
    bucket = floor_to_multiple("pane_start_ms", window_ms)
    nearby_buckets = F.explode(
        F.array(bucket - window_ms, bucket, bucket + window_ms)
    ).alias("stretch")
    with scratch_folder(panes.sparkSession, "sliding") as folder:
        with_thresholds = panes.join(
            materialize(pane_thresholds, f"{folder}/floors"), "pane_start_ms"
        )
        candidates = (
            with_thresholds.filter(F.col("cnt") >= F.col("floor"))
            .select("word", nearby_buckets)
            .distinct()
        )
        candidate_counts = panes.withColumn("stretch", bucket).join(
            materialize(candidates, f"{folder}/contenders"),
            ["word", "stretch"],
            "left_semi",
        )
        counts = (
            assign_windows(candidate_counts)
            .groupBy("window_start_ms", "word")
            .agg(F.sum("cnt").alias("cnt"))
        )
        yield top_k(counts, k, ["window_start_ms"])


def _window_thresholds(pane_top_words: DataFrame, k: int) -> DataFrame:
    """Compute a per-window count that each top-k word must reach in at least one pane (Cao and Wang, PODC 2004).

    Summing only each pane's top words gives a lower bound on the window's k-th highest count.
    A word that reaches this bound has a count of at least bound / (number of non-empty panes) in some pane.
    """
    sums = pane_top_words.groupBy("window_start_ms", "word").agg(
        F.sum("cnt").alias("cnt"), F.count_if(F.col("rnk") == 1).alias("panes_led")
    )
    # The collected list is bounded by k words per pane.
    kth_count = F.get(F.sort_array(F.collect_list("cnt"), asc=False), k - 1)
    return sums.groupBy("window_start_ms").agg(
        (F.coalesce(kth_count, F.lit(0)) / F.sum("panes_led")).alias("floor")
    )


def _explode_time_steps(start_col: str, step_ms: int, window_ms: int) -> Column:
    """Explode into timestamps within one window length of ``start_col``, stepping forwards or backwards."""
    end = F.col(start_col) + step_ms * (window_ms // abs(step_ms) - 1)
    return F.explode(F.sequence(start_col, end, F.lit(step_ms).cast("long")))
