"""Topic modeling of recurring themes with latent Dirichlet allocation (LDA), treating each minute as a document."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

import pyarrow as pa
from pyspark.ml.clustering import LDA, LDAModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wordtide.operators.features import build_feature_vectors, with_features
from wordtide.operators.ranking import top_k
from wordtide.operators.words import minute_word_counts
from wordtide.settings import task_slots
from wordtide.storage import materialize, scratch_tables

THEME_MIX_SCHEMA = (
    "minute_start_ms long, theme_id long, share double, leading_words array<string>"
)

# Weight per occurrence of a word that is equally frequent in every minute.
_BACKGROUND_WORD_WEIGHT = 0.01

# Use a uniform document prior and discard the random initialization immediately. Otherwise the theme that happens to
# grow first outweighs the prior over the many features and dominates every minute.
_INITIAL_LDA_PARAMS = {
    "docConcentration": [1.0],
    "topicConcentration": 0.001,
    "learningOffset": 0.001,
}


def extract_minute_themes(
    records: DataFrame,
    themes: int = 8,
    num_features: int = 4096,
    leading_words: int = 10,
    iterations: int = 30,
    num_runs: int = 4,
    seed: int = 0,
) -> DataFrame:
    """Return each theme's ``share`` and ``leading_words`` for every minute that contains a word.

    Shares sum to 1 within a minute. All words are included by hashing them into ``num_features`` features, which
    keeps the model size independent of the vocabulary size.
    """
    spark = records.sparkSession
    with scratch_tables(spark, "themes") as store:
        feature = F.pmod(F.hash("word"), F.lit(num_features))
        weighted = store(
            _weight_by_burstiness(store(minute_word_counts(records))).withColumn(
                "feature", feature
            )
        )
        if weighted.isEmpty():
            return spark.createDataFrame([], THEME_MIX_SCHEMA)
        vectors = with_features(
            build_feature_vectors(weighted, "minute_start_ms", num_features),
            "counts",
            num_features,
        )
        corpus = store(vectors.select("minute_start_ms", "features"))
        model = _fit_best_model(
            corpus, themes, iterations, seeds=range(seed, seed + num_runs)
        )
        shares = vector_to_array("topicDistribution").alias("shares")
        mixtures = materialize(
            model.transform(corpus).select("minute_start_ms", shares)
        )
        top_words = materialize(
            _top_words_per_theme(model, weighted, mixtures, leading_words)
        )
    df = mixtures.select("*", F.posexplode("shares").alias("theme_id", "share")).join(
        F.broadcast(top_words), "theme_id"
    )
    return df.select(
        "minute_start_ms", F.col("theme_id").cast("long"), "share", "leading_words"
    )


def _fit_best_model(
    corpus: DataFrame, themes: int, iterations: int, seeds: range
) -> LDAModel:
    """Fit one model per seed and return the one with the highest log-likelihood.

    A single fit often merges two themes and leaves another unused.
    """

    def fit(seed: int) -> tuple[float, int, LDAModel]:
        model = LDA(
            k=themes,
            maxIter=iterations,
            seed=seed,
            subsamplingRate=1.0,
            **_INITIAL_LDA_PARAMS,
        ).fit(corpus)
        return model.logLikelihood(corpus), seed, model

    corpus = corpus.repartition(task_slots(corpus.sparkSession), "minute_start_ms")
    with ThreadPoolExecutor() as pool:
        return max(pool.map(fit, seeds))[2]


def _weight_by_burstiness(counts: DataFrame) -> DataFrame:
    """Weight each ``cnt`` based on the fraction of the word's occurrences that exceed its baseline rate.

    This downweights filler words, which are frequent in every minute and do not help distinguish between them.
    """
    minute_totals = counts.groupBy("minute_start_ms").agg(F.sum("cnt").alias("volume"))
    # After aggregation, even the most frequent word has only one row per minute, which limits skew.
    word_window = Window.partitionBy("word")
    baseline_rate = F.sum("cnt").over(word_window) / counts.agg(F.sum("cnt")).scalar()
    expected = F.col("expected")
    excess_count = F.greatest(
        F.col("cnt") - expected - 2 * F.sqrt(expected) - 1, F.lit(0)
    )
    weight = _BACKGROUND_WORD_WEIGHT + F.sqrt(
        F.sum(excess_count).over(word_window) / F.sum("cnt").over(word_window)
    )
    return (
        counts.join(F.broadcast(minute_totals), "minute_start_ms")
        .withColumn("expected", baseline_rate * F.col("volume"))
        .select("minute_start_ms", "word", (F.col("cnt") * weight).alias("cnt"))
    )


def _top_words_per_theme(
    model: LDAModel, weighted: DataFrame, mixtures: DataFrame, k: int
) -> DataFrame:
    """Return each theme's top ``k`` words, allocating per-minute word counts to themes by posterior probability.

    Words that hash to the same feature are thus distinguished by the minutes in which they occur. Only the
    per-feature and per-minute tables are broadcast.
    """
    matrix = model.topicsMatrix().toArray()
    features = pa.table(
        {"feature": range(len(matrix)), "rates": list(matrix / matrix.sum(axis=0))}
    )
    features = weighted.sparkSession.createDataFrame(features)
    df = weighted.join(F.broadcast(features), "feature").join(
        F.broadcast(mixtures), "minute_start_ms"
    )
    probs = F.zip_with("rates", "shares", lambda rate, share: rate * share)
    scale = F.try_divide(
        "cnt", F.aggregate(probs, F.lit(0.0), lambda acc, x: acc + x)
    ).alias("scale")
    exploded = df.select("word", scale, probs.alias("odds")).select(
        "*", F.posexplode("odds").alias("theme_id", "part")
    )
    scored = exploded.groupBy("theme_id", "word").agg(
        F.sum(F.col("part") * F.col("scale")).alias("cnt")
    )
    ranked_words = F.sort_array(F.collect_list(F.struct("rnk", "word")))["word"]
    return (
        top_k(scored, k, ["theme_id"])
        .groupBy("theme_id")
        .agg(ranked_words.alias("leading_words"))
    )
