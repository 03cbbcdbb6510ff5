"""Cluster senders by word usage."""

from __future__ import annotations

import json
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wordtide.operators.features import build_count_vectors, with_features
from wordtide.operators.ranking import top_k
from wordtide.operators.words import count_words, record_words
from wordtide.storage import cached, materialize

_MAX_ITERATIONS = 200
_MAX_STARTS = 20

# k-means has converged when no centroid moves further than this.
_CONVERGENCE_TOLERANCE = 1e-5


def build_sender_profiles(
    records: DataFrame, vocab_size: int = 200, min_occurrences: int = 20
) -> DataFrame:
    """Build each sender's ``profile``: its L1-normalised counts of the ``vocab_size`` most frequent words overall.

    Senders with fewer than ``min_occurrences`` uses of those words have too little data to cluster and are excluded.
    """
    keyed_records = records.filter(F.col("record_key").isNotNull())
    words = record_words(keyed_records, "record_key", include_key=False)
    top_words = top_k(count_words(words.select("word")), vocab_size).collect()
    vectors = build_count_vectors(
        words.withColumn("cnt", F.lit(1)),
        "record_key",
        [row["word"] for row in top_words],
    )
    return vectors.filter(F.col("feature_count") >= min_occurrences).select(
        "record_key",
        "feature_count",
        F.transform("counts", lambda count: count / F.col("feature_count")).alias(
            "profile"
        ),
    )


def cluster_senders(
    profiles: DataFrame, num_clusters: int = 8, num_starts: int = 3, seed: int = 0
) -> DataFrame:
    """Add a zero-based ``cluster_id`` using the best of ``num_starts`` k-means runs. No cluster is empty.

    If there are at most ``num_clusters`` distinct profiles, each gets its own cluster.
    """
    profiles = materialize(profiles)
    distinct_sample = (
        profiles.select("profile").distinct().limit(num_clusters + 1).collect()
    )
    if len(distinct_sample) <= num_clusters:
        centroids = F.from_json(
            F.lit(json.dumps(sorted(row["profile"] for row in distinct_sample))),
            "array<array<double>>",
        )
        return profiles.withColumn(
            "cluster_id", F.array_position(centroids, F.col("profile")) - 1
        )

    points = with_features(profiles, "profile", len(distinct_sample[0]["profile"]))
    with cached(points.select("features")) as training:
        model = _fit_best_model(training, num_clusters, num_starts, seed)
    return model.transform(points).select(
        *profiles.columns, F.col("prediction").cast("long").alias("cluster_id")
    )


def _fit_best_model(
    points: DataFrame, num_clusters: int, num_starts: int, seed: int
) -> KMeansModel:
    """Return the lowest-cost model from ``num_starts`` runs. Runs with an empty cluster are retried with a new seed.

    Each iteration is a short job that leaves most cores idle, so the models are fitted concurrently.
    """

    @inheritable_thread_target(points.sparkSession)
    def fit(run_seed: int) -> KMeansModel | None:
        model = KMeans(
            k=num_clusters,
            seed=run_seed,
            maxIter=_MAX_ITERATIONS,
            tol=_CONVERGENCE_TOLERANCE,
        ).fit(points)
        return model if min(model.summary.clusterSizes) > 0 else None

    seeds = range(seed, seed + max(num_starts, _MAX_STARTS))
    models = []
    with ThreadPoolExecutor(num_starts) as pool:
        while seeds and (remaining := num_starts - len(models)):
            models += filter(None, pool.map(fit, seeds[:remaining]))
            seeds = seeds[remaining:]
    if not models:
        raise RuntimeError(
            f"k-means left one of {num_clusters} clusters empty from every start"
        )
    return min(models, key=lambda model: model.summary.trainingCost)
