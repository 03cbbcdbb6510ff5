"""Toxicity severity scoring with cumulative-link ordinal regression (McCullagh, 1980).

Grades are ordinal, with 0 meaning non-toxic. A single sparse weight vector maps each text to a latent score, and
ordered thresholds divide the scores into grades: ``P(grade > k) = sigmoid(weights . features - threshold[k])``. The
expected severity is the sum of those probabilities.

The features are the rates of hashed words and word stems. Spark counts them by label and selects those most strongly
associated with toxicity; the weights are then fitted on a bounded sample. Scoring requires no shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wordtide.llm import arrays
from wordtide.llm.learning import Weights, labelled_sample, minimise_with_adam, sigmoid
from wordtide.llm.rows import unpack_rows
from wordtide.storage import Store, scratch_tables

# A stem is the first six bytes of a word, which lets rare forms of a word share its weight.
_STEM_BYTES = 6

# Rates are per 100 words. This is added to each text's word count so that one word cannot dominate a short text.
_SMOOTHING_WORDS = 50

# Minimum G-test statistic for selecting a feature that is overrepresented in toxic texts.
_MIN_EVIDENCE = 12.0

_STEPS, _RATE, _PENALTY = 600, 0.3, 0.02

# ASCII letters and digits, and all bytes of multibyte characters, count as part of a word.
_IS_WORD_BYTE = np.array([byte >= 0x80 or chr(byte).isalnum() for byte in range(256)])


class FeatureRateMatrix(NamedTuple):
    """A sparse matrix of feature rates in coordinate (COO) format, with one row for each of ``count`` texts."""

    count: int
    text: np.ndarray
    feature: np.ndarray
    rate: np.ndarray

    def times(self, weights: np.ndarray) -> np.ndarray:
        return np.bincount(self.text, self.rate * weights[self.feature], self.count)


@dataclass(frozen=True)
class SeverityModel:
    """A fitted model: sorted hashes of the ``features``, their shared ``weights``, and a threshold per grade above 0."""

    features: np.ndarray
    weights: np.ndarray
    thresholds: np.ndarray

    def judge(self, texts: pa.Array) -> pa.Array:
        exceedance_probs = sigmoid(
            _compute_feature_rates(texts, self.features).times(self.weights)[:, None]
            - self.thresholds
        )
        predictions = [
            exceedance_probs.sum(axis=1),
            (exceedance_probs >= 0.5).sum(axis=1, dtype=np.int32),
            exceedance_probs[:, 0],
        ]
        return pa.StructArray.from_arrays(
            predictions, ["expected_severity", "grade", "toxic_score"]
        )


def fit_severity_model(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str = "grade",
    split_toxic: int = 1,
    max_documents: int = 40_000,
    max_features: int = 2048,
) -> SeverityModel:
    """Fit a model to the grades 0, 1, 2 ... in ``label_col``, using a :func:`labelled_sample` of whole documents.

    For binary labels, ``split_toxic`` divides the toxic texts into that many equal-sized grades by the density of the
    selected features. A sparse matrix of at most ``max_documents`` rows and ``max_features`` columns is collected to
    the driver. If there are no toxic examples, the model classifies every text as non-toxic.
    """
    if split_toxic < 1:
        raise ValueError(f"split_toxic must be at least 1, got {split_toxic!r}")
    with scratch_tables(docs.sparkSession, "severity") as store:
        sample = store(labelled_sample(docs, labels, label_col, max_documents))
        features = _select_features(sample, max_features, store)
        rates, grades = _collect_training_data(sample, features)
    if grades.min(initial=0) < 0:
        raise ValueError("grades must not be negative")
    if split_toxic > 1 and grades.any():
        density = rates.times(np.ones(len(features)))
        quantiles = np.quantile(
            density[grades > 0], np.arange(1, split_toxic) / split_toxic
        )
        grades = np.where(grades > 0, 1 + np.searchsorted(quantiles, density), 0)
    initial_params = {
        "weights": np.zeros(len(features)),
        "steps": np.ones(grades.max(initial=1)),
    }
    fitted_params = minimise_with_adam(
        initial_params,
        lambda params: loss_gradients(params, rates, grades),
        _STEPS,
        _RATE,
    )
    return SeverityModel(
        features, fitted_params["weights"], steps_to_thresholds(fitted_params["steps"])
    )


def score_severity(docs: DataFrame, model: SeverityModel) -> DataFrame:
    """Add ``expected_severity``, the median ``grade``, and ``toxic_score``, the probability of a grade above 0.

    Scores use the full ``text`` and no other column, ignoring case and punctuation. Null or empty text scores the same
    as any text with no known features. Identical texts get identical scores; ties go to the higher grade.
    """
    prediction_type = (
        "struct<expected_severity: double, grade: int, toxic_score: double>"
    )
    prediction = arrays.map_texts("text", model.judge, prediction_type)
    scored = docs.select(F.struct("*").alias("row"), prediction.alias("verdict"))
    return unpack_rows(
        scored,
        {
            name: F.col("verdict")[name]
            for name in ("expected_severity", "grade", "toxic_score")
        },
    )


def steps_to_thresholds(steps: np.ndarray) -> np.ndarray:
    """Convert ``steps`` to increasing thresholds. The first is unconstrained, and each later one adds ``exp(step)``."""
    return np.cumsum(np.append(steps[0], np.exp(steps[1:])))


def loss_gradients(
    params: Weights, rates: FeatureRateMatrix, grades: np.ndarray
) -> Weights:
    """Compute the gradients of the negative log-likelihood with an L2 penalty on the weights."""
    weights = params["weights"]
    steps = params["steps"]
    bounds = np.concatenate(([-np.inf], steps_to_thresholds(steps), [np.inf]))
    score = rates.times(weights)
    lower = bounds[grades]
    upper = bounds[grades + 1]
    # A grade's probability factors into sigmoid(upper - score) * sigmoid(score - lower) * (1 - exp(lower - upper)).
    gap_term = np.exp(lower - upper) / -np.expm1(lower - upper)
    grad_upper = -sigmoid(score - upper) - gap_term
    grad_lower = sigmoid(lower - score) + gap_term
    grad_bounds = np.bincount(grades, grad_lower, len(bounds)) + np.bincount(
        grades + 1, grad_upper, len(bounds)
    )
    grad_weights = np.bincount(
        rates.feature, -(grad_upper + grad_lower)[rates.text] * rates.rate, len(weights)
    )
    grad_steps = np.cumsum(grad_bounds[-2:0:-1])[::-1] * np.append(
        1.0, np.exp(steps[1:])
    )
    return {"weights": grad_weights + _PENALTY * weights, "steps": grad_steps}


def _extract_feature_occurrences(
    texts: pa.Array,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the text index and hash of every word or stem occurrence, and the word count of each text."""
    words = arrays.split_words(pc.utf8_lower(texts))
    starts, ends = arrays.find_true_runs(_IS_WORD_BYTE.take(words.data))
    word_counts = np.diff(np.searchsorted(starts, words.bounds))
    text_idx = np.repeat(np.arange(len(texts)), word_counts)
    has_stem = ends - starts >= _STEM_BYTES
    stem_hashes = arrays.mix64(
        arrays.sliding_uint64(words.data)[starts[has_stem]]
        & arrays.BYTE_MASKS[_STEM_BYTES]
    )
    hashes = np.concatenate(
        (arrays.word_hashes(words._replace(starts=starts, ends=ends)), stem_hashes)
    )
    return (
        np.concatenate((text_idx, text_idx[has_stem])),
        (hashes >> 24).view(np.int64),
        word_counts,
    )


def _compute_feature_rates(texts: pa.Array, features: np.ndarray) -> FeatureRateMatrix:
    text_idx, hashes, word_counts = _extract_feature_occurrences(texts)
    feature_idx = (
        pc.index_in(hashes, pa.array(features, pa.int64())).fill_null(-1).to_numpy()
    )
    packed_indices, counts = np.unique(
        text_idx[feature_idx >= 0] << 32 | feature_idx[feature_idx >= 0],
        return_counts=True,
    )
    text_idx, feature_idx = np.divmod(packed_indices, 1 << 32)
    return FeatureRateMatrix(
        len(texts),
        text_idx,
        feature_idx,
        100 * counts / (word_counts[text_idx] + _SMOOTHING_WORDS),
    )


def _select_features(sample: DataFrame, max_features: int, store: Store) -> np.ndarray:
    """Return the feature hashes most overrepresented in toxic texts, using a G-test on document frequencies."""

    def count_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in arrays.split_batches(batches):
            text_idx, hashes, _ = _extract_feature_occurrences(batch["text"])
            hashes, text_idx = np.divmod(
                arrays.distinct(hashes * len(batch) + text_idx), len(batch)
            )
            group_starts = np.flatnonzero(np.diff(hashes, prepend=-1))
            toxic = np.add.reduceat(
                batch["label"].to_numpy()[text_idx] > 0, group_starts
            )
            yield pa.record_batch(
                {
                    "hash": hashes[group_starts],
                    "toxic": toxic,
                    "all": np.diff(group_starts, append=len(text_idx)),
                }
            )

    partial_counts = sample.select("label", "text").mapInArrow(
        count_features, "hash long, toxic long, all long"
    )
    sums = [F.sum("toxic").alias("toxic"), F.sum("all").alias("all")]
    counts = store(partial_counts.groupBy("hash").agg(*sums))
    toxic_total, total = counts.agg(*sums).first()
    if not toxic_total or toxic_total == total:
        return np.zeros(0, np.int64)
    toxic = F.col("toxic")
    non_toxic = F.col("all") - F.col("toxic")
    expected = F.col("all") * (toxic_total / total)
    non_toxic_term = F.zeroifnull(
        non_toxic * F.ln(non_toxic / (F.col("all") - expected))
    )
    g_statistic = 2 * (toxic * F.ln(toxic / expected) + non_toxic_term)
    selected = (
        counts.filter((toxic > expected) & (g_statistic >= _MIN_EVIDENCE))
        .orderBy(F.desc(g_statistic), "hash")
        .limit(max_features)
    )
    return np.sort(selected.toArrow()["hash"].to_numpy())


def _collect_training_data(
    sample: DataFrame, features: np.ndarray
) -> tuple[FeatureRateMatrix, np.ndarray]:
    def to_sparse_rows(texts: pa.Array) -> pa.Array:
        rates = _compute_feature_rates(texts, features)
        fields = [rates.feature.astype(np.int32), rates.rate.astype(np.float32)]
        entries = pa.StructArray.from_arrays(fields, ["i", "x"])
        return arrays.to_list_array(
            entries, np.searchsorted(rates.text, np.arange(len(texts) + 1))
        )

    entries = arrays.map_texts(
        "text", to_sparse_rows, "array<struct<i: int, x: float>>"
    ).alias("entries")
    table = sample.select("draw", "label", entries).toArrow().sort_by("draw")
    rows = table["entries"].combine_chunks()
    text_idx = np.repeat(np.arange(len(rows)), rows.value_lengths().to_numpy())
    return (
        FeatureRateMatrix(
            len(rows),
            text_idx,
            *(field.to_numpy() for field in rows.flatten().flatten()),
        ),
        table["label"].to_numpy(),
    )
