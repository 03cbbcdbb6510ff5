"""Quality rules: fixed thresholds, plus robust outlier detection per language and source.

Each document is represented by a feature vector of transformed text statistics. For each group, the minimum covariance
determinant estimator (Rousseeuw and Van Driessen, 1999) finds the most tightly clustered 75% of the vectors. Their mean
and covariance describe the group's typical text regardless of how extreme the rest is, and a document is rejected if
its Mahalanobis distance under that model is too large.

Everything is implemented as Spark expressions. The statistics require no shuffle, and each fitting step is a single
aggregation with map-side partial aggregation, so groups can be arbitrarily large.
"""

from __future__ import annotations

import itertools
import math
from collections.abc import Sequence
from statistics import NormalDist

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wordtide.llm.rows import (
    join_annotations,
    bind_once,
    pack_rows,
    row_key,
    unpack_rows,
)
from wordtide.operators.joins import join_spread
from wordtide.storage import Store, materialize, scratch_tables

# Fixed thresholds: the minimum word count, and the maximum percentage of words covered by repeated windows.
MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30
REPEAT_WINDOW = 8

# Characters that are counted as symbols.
SYMBOLS = "#*$%&|<>"

# Maps each feature's SQL expression to its minimum standard deviation. Most good documents have no symbols or repeats,
# so without this regularisation the covariance would be singular and a single symbol would give an infinite distance.
FEATURES = {
    "ln(word_chars / n_words)": 0.08,
    "sqrt(n_symbols / word_chars)": 0.04,
    "sqrt(n_capitals / word_chars)": 0.07,
    "n_dup_lines / n_lines": 0.15,
    "n_repeat_words / n_words": 0.10,
}

_DIMENSIONS = range(len(FEATURES))
_TRIANGLE = [(row, column) for row in _DIMENSIONS for column in range(row + 1)]

# Squared distances are ranked in log-scale buckets of 0.5%, which needs an aggregation instead of a full sort.
_RINGS_PER_LOG = 200

# The fit has converged when the mean log determinant across groups decreases by less than this.
_TOLERANCE = 0.005
_MAX_STEPS = 20

# Maximum number of models to broadcast (about 250 bytes each).
_MAX_BROADCAST_MODELS = 50_000


def with_text_statistics(docs: DataFrame) -> DataFrame:
    """Add counts computed over the full ``text``, and a ``base_failed`` flag for texts that fail the fixed thresholds.

    The counts are ``n_words``, ``word_chars`` (code points in words), ``n_symbols``, ``n_capitals``, ``n_lines``
    (non-blank lines), ``n_dup_lines`` (duplicates of an earlier line) and ``n_repeat_words`` (words in any eight-word
    window that occurs more than once). All are 0 for a null or empty text, which therefore fails.
    """
    text = F.coalesce("text", F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    words = F.array_remove(
        F.split(_replace_characters(text, "\t\n\x0b\x0c\r", " "), " "), ""
    )

    def compute_counts(tokens: Column) -> Column:
        count_exprs = {
            "n_words": F.size(tokens.words),
            "word_chars": F.length(F.array_join(tokens.words, "")),
            "n_symbols": F.octet_length(text)
            - F.octet_length(_replace_characters(text, SYMBOLS, "")),
            "n_capitals": F.regexp_count(text, F.lit(r"\p{Lu}")),
            "n_lines": F.size(tokens.lines),
            "n_dup_lines": F.size(tokens.lines)
            - F.size(F.array_distinct(tokens.lines)),
            "n_repeat_words": bind_once(
                _window_hashes(tokens.words), _count_repeated_words
            ),
        }
        return F.struct(
            *[expr.cast("long").alias(name) for name, expr in count_exprs.items()]
        )

    tokens = F.struct(words.alias("words"), lines.alias("lines"))
    # Use a generator so the struct is evaluated once per row, however many columns and filters reference its fields.
    counts_df = docs.select(
        F.struct("*").alias("row"), F.inline(F.array(bind_once(tokens, compute_counts)))
    )
    n_words = F.col("n_words")
    fails_thresholds = (n_words < MIN_WORDS) | (
        100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * n_words
    )
    return unpack_rows(
        counts_df,
        {name: F.col(name) for name in counts_df.columns[1:]}
        | {"base_failed": fails_thresholds},
    )


def flag_outliers(
    statistics: DataFrame,
    group_by: Sequence[str] = ("lang", "source"),
    support: float = 0.75,
    confidence: float = 0.9999,
    min_group: int = 50,
) -> DataFrame:
    """Materialize the output of :func:`with_text_statistics` and add ``distance`` and ``kept`` columns.

    Models are fitted on all documents that pass the fixed thresholds. ``support`` is the fraction of vectors used to
    estimate a model, and ``confidence`` is the fraction of normally distributed vectors it would keep. Vectors are
    deduplicated, so neither duplicate rows nor heavily copied documents can bias the fit. Vectors with tied distances
    are included in or excluded from the support together.

    Nulls in ``group_by`` are treated as regular values. A group with fewer than ``min_group`` vectors falls back to the
    model of the next coarser group (source, then language, then corpus). If the corpus is also too small, only the
    fixed thresholds apply and ``distance`` is null. It is also null for documents that fail those thresholds, which
    are always rejected.
    """
    if not 0.5 <= support < 1 or not 0.5 < confidence < 1:
        raise ValueError("support must be in [0.5, 1) and confidence in (0.5, 1)")
    feature_vector = F.when(~F.col("base_failed"), F.array(*map(F.expr, FEATURES)))
    rollup_keys = [
        F.to_json(F.struct(F.lit(level), *group_by[:level]))
        for level in range(len(group_by), -1, -1)
    ]
    groups = F.array(*rollup_keys).alias("groups")
    features_df = materialize(statistics).select(
        F.struct("*").alias("row"), feature_vector.alias("x"), groups
    )
    with scratch_tables(statistics.sparkSession, "outliers") as store:
        vectors_df = store(
            features_df.filter(F.col("x").isNotNull()).select("groups", "x").distinct()
        )
        models_df, model_count = _fit_group_models(
            vectors_df.select(F.explode("groups").alias("group"), "x"),
            support,
            min_group,
            store,
        )
        candidates_df = (
            vectors_df.select("groups")
            .distinct()
            .select(F.col("groups")[0].alias("own"), F.posexplode("groups"))
        )
        group_models_df = _join_models(
            candidates_df.toDF("own", "level", "group"), models_df, model_count
        )
        group_models_df = materialize(
            group_models_df.groupBy(F.col("own").alias("group")).agg(
                F.min_by("model", "level").alias("model")
            )
        )
    joined_df = _join_models(
        features_df.withColumn("group", F.col("groups")[0]),
        group_models_df,
        group_models_df.count(),
        "left",
    )
    is_inlier = F.coalesce(
        F.col("squared") <= _chi_square_quantile(confidence), F.lit(True)
    )
    output_columns = {
        "distance": F.sqrt("squared"),
        "kept": F.col("x").isNotNull() & is_inlier,
    }
    return unpack_rows(_with_squared_distance(joined_df), output_columns)


def drop_low_quality(
    docs: DataFrame, group_by: Sequence[str] = ("lang", "source"), **outlier_options
) -> DataFrame:
    """Return the rows of ``docs`` that :func:`flag_outliers` keeps, unchanged. Only statistics are materialized."""
    statistics_df = with_text_statistics(
        docs.select(row_key(*group_by), "text", *group_by)
    ).drop("text")
    rejected_df = (
        flag_outliers(statistics_df, group_by, **outlier_options)
        .filter(~F.col("kept"))
        .select("row_key")
        .distinct()
    )
    return unpack_rows(
        join_annotations(
            pack_rows(docs, group_by), materialize(rejected_df), "left_anti"
        )
    )


def _replace_characters(text: Column, characters: str, by: str) -> Column:
    for character in characters:
        text = F.replace(text, F.lit(character), F.lit(by))
    return text


def _window_hashes(words: Column) -> Column:
    """Compute a 64-bit hash of each sliding window of words by combining the hashes of half-width windows."""
    hashes = F.transform(words, lambda word: F.xxhash64(word))
    for offset in (1 << bit for bit in range(REPEAT_WINDOW.bit_length() - 1)):
        hashes = bind_once(
            hashes,
            lambda arr, offset=offset: F.zip_with(
                arr, _drop_first(arr, offset), lambda a, b: F.xxhash64(a, b)
            ),
        )
    return F.slice(hashes, 1, F.greatest(F.size(words) - (REPEAT_WINDOW - 1), F.lit(0)))


def _drop_first(values: Column, n: int) -> Column:
    return F.slice(values, n + 1, F.size(values))


def _count_repeated_words(windows: Column) -> Column:
    """Count the words covered by repeated windows.

    Sorting makes duplicate hashes adjacent. Each repeated window contributes the words up to the start of the next
    one, capped at ``REPEAT_WINDOW``, so overlaps are counted once.
    """

    def find_repeated_starts(sorted_windows: Column) -> Column:
        def has_duplicate(window: Column, i: Column) -> Column:
            return (F.get(sorted_windows, i - 1).hash == window.hash) | (
                F.get(sorted_windows, i + 1).hash == window.hash
            )

        return F.sort_array(F.filter(sorted_windows, has_duplicate).start)

    def count_covered_words(starts: Column) -> Column:
        lengths = F.zip_with(
            starts,
            _drop_first(starts, 1),
            lambda start, next_start: F.least(next_start - start, F.lit(REPEAT_WINDOW)),
        )
        return F.aggregate(lengths, F.lit(0), lambda acc, length: acc + length)

    indexed_windows = F.transform(
        windows, lambda value, i: F.struct(value.alias("hash"), i.alias("start"))
    )
    has_repeats = F.size(F.array_distinct(windows)) < F.size(windows)
    return F.when(
        has_repeats,
        bind_once(
            bind_once(F.sort_array(indexed_windows), find_repeated_starts),
            count_covered_words,
        ),
    ).otherwise(0)


def _fit_group_models(
    vectors_df: DataFrame, support: float, min_group: int, store: Store
) -> tuple[DataFrame, int]:
    """Fit a ``model`` for each ``group`` with at least ``min_group`` vectors, and return the models and their count.

    Models are initialised from medians and quartiles. Each concentration step refits a model on its closest vectors,
    which lowers the covariance determinant. The standard reweighting step then refits it on all inliers.
    """
    quartiles = [
        F.percentile_approx(F.col("x")[axis], [0.25, 0.5, 0.75], 1000)
        for axis in _DIMENSIONS
    ]
    robust_stddevs = [
        (quartile[2] - quartile[0]) / (2 * NormalDist().inv_cdf(0.75))
        for quartile in quartiles
    ]
    diagonal_covariance = [
        robust_stddevs[row] ** 2 if row == column else F.lit(0.0)
        for row, column in _TRIANGLE
    ]
    initial_estimates_df = vectors_df.groupBy("group").agg(
        F.count("*").alias("size"),
        F.array(*[quartile[1] for quartile in quartiles]).alias("centre"),
        F.array(*diagonal_covariance).alias("scatter"),
    )
    models_df = store(
        _with_cholesky_factor(initial_estimates_df.filter(F.col("size") >= min_group))
    )
    model_count = models_df.count()
    prev_mean_log_det = math.inf
    for _ in range(_MAX_STEPS if model_count else 0):
        models_df = store(
            _run_concentration_step(
                _with_squared_distance(
                    _join_models(vectors_df, models_df, model_count)
                ),
                support,
            )
        )
        mean_log_det = models_df.agg(F.avg("log_determinant")).first()[0]
        if prev_mean_log_det - mean_log_det < _TOLERANCE:
            break
        prev_mean_log_det = mean_log_det
    inliers_df = _with_squared_distance(
        _join_models(vectors_df, models_df, model_count)
    )
    inliers_df = inliers_df.filter(F.col("squared") <= _chi_square_quantile(0.975))
    return (
        store(
            _models_from_moments(
                inliers_df.groupBy("group").agg(*_moment_aggregates()), 0.975
            )
        ),
        model_count,
    )


def _run_concentration_step(distances_df: DataFrame, support: float) -> DataFrame:
    distance_bucket = F.floor(F.log1p("squared") * _RINGS_PER_LOG).alias("ring")
    buckets_df = distances_df.groupBy("group", distance_bucket).agg(
        *_moment_aggregates()
    )
    group_window = Window.partitionBy("group")
    preceding_count = F.sum("n").over(group_window.orderBy("ring")) - F.col("n")
    support_df = buckets_df.withColumn(
        "inside", preceding_count < support * F.sum("n").over(group_window)
    ).filter("inside")
    return _models_from_moments(
        support_df.groupBy("group").agg(
            *[F.sum(name).alias(name) for name in buckets_df.columns[2:]]
        ),
        support,
    )


def _moment_aggregates() -> list[Column]:
    sums = [f"sum(x[{axis}]) AS s{axis}" for axis in _DIMENSIONS]
    products = [
        f"sum(x[{row}] * x[{column}]) AS s{row}_{column}" for row, column in _TRIANGLE
    ]
    return [F.expr(moment) for moment in ("count(*) AS n", *sums, *products)]


def _models_from_moments(moments_df: DataFrame, share: float) -> DataFrame:
    """Build models from the moments of the innermost fraction (``share``) of each group.

    A consistency factor corrects for the covariance lost when normally distributed data is truncated this way.
    """
    consistency_factor = share / _chi_square_cdf(
        _chi_square_quantile(share), len(FEATURES) + 2
    )
    mean_sql = ", ".join(f"s{axis} / n" for axis in _DIMENSIONS)
    covariance_sql = ", ".join(
        f"{consistency_factor}D * (s{a}_{b} / n - s{a} / n * s{b} / n)"
        for a, b in _TRIANGLE
    )
    return _with_cholesky_factor(
        moments_df.selectExpr(
            "group",
            f"array({mean_sql}) AS centre",
            f"array({covariance_sql}) AS scatter",
        )
    )


def _with_cholesky_factor(estimates_df: DataFrame) -> DataFrame:
    """Add the minimum variances to the diagonal of ``scatter`` and compute its Cholesky factor entry by entry."""
    min_stddevs = list(FEATURES.values())
    entry_exprs = []
    for i, (row, column) in enumerate(_TRIANGLE):
        residual_sql = " - ".join(
            [f"scatter[{i}]", *(f"l{row}_{k} * l{column}_{k}" for k in range(column))]
        )
        entry_sql = (
            f"sqrt({residual_sql} + {min_stddevs[row] ** 2}D)"
            if row == column
            else f"({residual_sql}) / l{column}_{column}"
        )
        entry_exprs.append(f"{entry_sql} AS l{row}_{column}")
    factor_sql = ", ".join(itertools.starmap("l{}_{}".format, _TRIANGLE))
    diagonal_product_sql = " * ".join(f"l{axis}_{axis}" for axis in _DIMENSIONS)
    return estimates_df.selectExpr("group", "centre", *entry_exprs).selectExpr(
        "group",
        f"struct(centre, array({factor_sql}) AS factor) AS model",
        f"2 * ln({diagonal_product_sql}) AS log_determinant",
    )


def _with_squared_distance(df: DataFrame) -> DataFrame:
    """Add the ``squared`` Mahalanobis distance of ``x`` from ``model``, computed by forward substitution."""
    whitened_exprs = []
    for row in _DIMENSIONS:
        row_offset = _TRIANGLE.index((row, 0))
        residual_sql = " - ".join(
            [
                f"x[{row}] - model.centre[{row}]",
                *(f"model.factor[{row_offset + k}] * z{k}" for k in range(row)),
            ]
        )
        whitened_exprs.append(
            f"({residual_sql}) / model.factor[{row_offset + row}] AS z{row}"
        )
    squared_distance_sql = " + ".join(f"z{axis} * z{axis}" for axis in _DIMENSIONS)
    return df.selectExpr("*", *whitened_exprs).select(
        *df.columns, F.expr(squared_distance_sql).alias("squared")
    )


def _join_models(
    df: DataFrame, models_df: DataFrame, count: int, how: str = "inner"
) -> DataFrame:
    if count <= _MAX_BROADCAST_MODELS:
        return df.join(F.broadcast(models_df), "group", how)
    return join_spread(
        df.withColumn("draw", F.xxhash64(F.to_json(F.struct("*")))),
        models_df,
        ["group"],
        how,
    )


def _chi_square_cdf(value: float, degrees_of_freedom: int) -> float:
    """Evaluate the chi-square CDF using the series expansion of the incomplete gamma function."""
    x, shape = value / 2, degrees_of_freedom / 2
    return sum(
        math.exp((shape + k) * math.log(x) - x - math.lgamma(shape + k + 1))
        for k in range(400)
    )


def _chi_square_quantile(share: float) -> float:
    low, high = 0.0, 200.0
    while high - low > 1e-6:
        middle = (low + high) / 2
        low, high = (
            (middle, high)
            if _chi_square_cdf(middle, len(FEATURES)) < share
            else (low, middle)
        )
    return high
