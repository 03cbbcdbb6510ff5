"""A quality classifier using attention-based multiple-instance learning (Ilse, Tomczak and Welling, ICML 2018).

Each document is a bag of passages, labelled only at the bag level. A small network encodes each passage, a gated
attention layer learns which passages determine the label, and the score is computed from the attention-weighted sum of
the encodings. One bad passage can therefore outweigh about as many good ones as it had to during training, and the
passage with the highest attention weight shows which part of the document to inspect.

The model is fitted on a bounded sample. Scoring reads every passage of every text and requires no shuffle.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wordtide.llm import arrays
from wordtide.llm.learning import Weights, labelled_sample, minimise_with_adam, sigmoid
from wordtide.llm.rows import unpack_rows
from wordtide.storage import stored

PASSAGE_WORDS = 64

# Byte classes whose relative frequencies are used as passage features. All other bytes fall into one extra class.
_BYTE_CLASSES = [
    b"aeiou",
    b"bcdfghjklmnpqrstvwxyz",
    b"ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    b"0123456789",
    b" ",
    b"\n",
    b".",
    b",;:",
    b"!?",
    b"\"'()-",
    b"#$%&*+/<=>@[\\]^_`{|}~",
    bytes(range(0x80, 0x100)),
]
_BYTE_TO_CLASS = np.array(
    [
        [*(byte in byte_class for byte_class in _BYTE_CLASSES), True].index(True)
        for byte in range(256)
    ]
)

# The cap on word length (in bytes) for the length histogram, and the word n-gram sizes used to measure repetition.
_MAX_WORD_LENGTH = 14
_REPEAT_WIDTHS = (1, 2, 4)

_FEATURE_COUNT = len(_BYTE_CLASSES) + 1 + _MAX_WORD_LENGTH + len(_REPEAT_WIDTHS) + 2
_ENCODING_SIZE, _ATTENTION_SIZE = 32, 16

_STEPS = 1500
_DOCUMENTS_PER_STEP = 64
_RATE = 0.01
_DECAY = 1e-4


class _ForwardOutput(NamedTuple):
    """Forward-pass activations: one row per bag for ``pooled`` and ``score``, and one per passage for the rest."""

    encoded: np.ndarray
    content: np.ndarray
    gate: np.ndarray
    attention: np.ndarray
    pooled: np.ndarray
    score: np.ndarray


@dataclass(frozen=True)
class QualityModel:
    """Network weights, with the mean (``centre``) and scale (``spread``) used to standardise the input features."""

    centre: np.ndarray
    spread: np.ndarray
    weights: Weights

    def judge(self, texts: pa.Array) -> pa.Array:
        features, passage_counts = extract_passage_features(texts)
        result = forward(
            self.weights, (features - self.centre) / self.spread, passage_counts
        )
        bag_offsets = arrays.counts_to_offsets(passage_counts)[:-1]
        top_passages = (
            np.lexsort((-result.attention, np.repeat(bag_offsets, passage_counts)))[
                bag_offsets
            ]
            - bag_offsets
        )
        return pa.StructArray.from_arrays(
            [result.score, passage_counts, top_passages],
            ["score", "n_passages", "top_passage"],
        )


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    label: str = "quality",
    max_documents: int = 20_000,
    max_passages: int = 250_000,
) -> QualityModel:
    """Fit a classifier for the 0/1 column ``label`` on a :func:`labelled_sample` of whole documents.

    The sample stops at ``max_documents`` or after the document that reaches ``max_passages`` (128 bytes per passage).
    If there are no labelled documents, the model scores everything 0.5. Training is deterministic for a given sample.
    """

    def extract_flat_features(texts: pa.Array) -> pa.Array:
        features, passage_counts = extract_passage_features(texts)
        return arrays.to_list_array(
            features.astype(np.float32).ravel(),
            arrays.counts_to_offsets(passage_counts * _FEATURE_COUNT),
        )

    sample_df = labelled_sample(docs, labels, label, max_documents)
    features_df = sample_df.select(
        "draw",
        "label",
        arrays.map_texts("text", extract_flat_features, "array<float>").alias("x"),
    )
    with stored(features_df) as bags_df:
        bag_sizes = (
            bags_df.select("draw", (F.size("x") / _FEATURE_COUNT).alias("passages"))
            .toArrow()
            .sort_by("draw")
        )
        selected_keys = bag_sizes["draw"].to_numpy()[
            arrays.counts_to_offsets(bag_sizes["passages"].to_numpy())[:-1]
            < max_passages
        ]
        if not len(selected_keys):
            return QualityModel(
                np.zeros(_FEATURE_COUNT), np.ones(_FEATURE_COUNT), initialise_weights()
            )
        train_table = (
            bags_df.filter(F.col("draw") <= int(selected_keys[-1]))
            .toArrow()
            .sort_by("draw")
        )
    feature_lists = train_table["x"].combine_chunks()
    features = feature_lists.flatten().to_numpy().reshape(-1, _FEATURE_COUNT)
    return _train(
        features,
        feature_lists.value_lengths().to_numpy() // _FEATURE_COUNT,
        train_table["label"].to_numpy() > 0,
    )


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Add ``score`` (0 to 1, higher is better), ``n_passages`` and ``top_passage`` (the index with most attention).

    Scoring uses only ``text``, without truncation. A null or empty text is scored as a single empty passage. Identical
    texts get identical scores, and ties in attention weight go to the first passage.
    """
    prediction = arrays.map_texts(
        "text",
        model.judge,
        "struct<score: double, n_passages: long, top_passage: long>",
    )
    scored_df = docs.select(F.struct("*").alias("row"), prediction.alias("verdict"))
    return unpack_rows(
        scored_df,
        {
            name: F.col("verdict")[name]
            for name in ("score", "n_passages", "top_passage")
        },
    )


def extract_passage_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Split each text into evenly sized passages and return their feature matrix and the passage count per text."""
    words = arrays.split_words(texts)
    word_counts = np.diff(words.offsets)
    passage_counts = np.maximum(-(-word_counts // PASSAGE_WORDS), 1)
    text_ids = np.repeat(np.arange(len(texts)), passage_counts)
    positions = arrays.concat_ranges(0, passage_counts)
    word_offsets = np.append(
        words.offsets[text_ids]
        + positions * word_counts[text_ids] // passage_counts[text_ids],
        len(words.starts),
    )
    byte_offsets = np.append(words.starts, len(words.data))[word_offsets]
    byte_offsets[:-1][positions == 0] = words.bounds[:-1]
    passage_sizes = np.diff(word_offsets)
    word_to_passage, byte_to_passage = (
        np.repeat(np.arange(len(text_ids)), np.diff(offsets))
        for offsets in (word_offsets, byte_offsets)
    )

    def compute_sqrt_frequencies(
        passage_ids: np.ndarray, bin_ids: np.ndarray, n_bins: int
    ) -> np.ndarray:
        histogram = np.bincount(
            passage_ids * n_bins + bin_ids, minlength=len(text_ids) * n_bins
        ).reshape(-1, n_bins)
        return np.sqrt(histogram / np.maximum(histogram.sum(axis=1, keepdims=True), 1))

    def compute_repetition_rate(width: int) -> np.ndarray:
        shingles = arrays.shingle_hashes(hashes, width)
        passage_ids = word_to_passage[: len(shingles)]
        keys = np.sort(
            (passage_ids << 32 | (shingles >> 32).view(np.int64))[
                passage_ids == word_to_passage[width - 1 :]
            ]
        )
        return np.bincount(
            keys[1:][keys[1:] == keys[:-1]] >> 32, minlength=len(text_ids)
        ) / np.maximum(passage_sizes, 1)

    hashes = arrays.word_hashes(words)
    features = [
        compute_sqrt_frequencies(
            byte_to_passage, _BYTE_TO_CLASS.take(words.data), len(_BYTE_CLASSES) + 1
        ),
        compute_sqrt_frequencies(
            word_to_passage,
            np.minimum(words.ends - words.starts, _MAX_WORD_LENGTH) - 1,
            _MAX_WORD_LENGTH,
        ),
        *map(compute_repetition_rate, _REPEAT_WIDTHS),
        passage_sizes / PASSAGE_WORDS,
        np.log1p(passage_sizes),
    ]
    return np.column_stack(features), passage_counts


def initialise_weights() -> Weights:
    rng = np.random.default_rng(0)
    layer_shapes = {
        "encoder": (_FEATURE_COUNT, _ENCODING_SIZE),
        "content": (_ENCODING_SIZE, _ATTENTION_SIZE),
        "gate": (_ENCODING_SIZE, _ATTENTION_SIZE),
        "attention": (_ATTENTION_SIZE,),
    }
    random_weights = {
        name: rng.normal(0, 0.5 / shape[0] ** 0.5, shape)
        for name, shape in layer_shapes.items()
    }
    return random_weights | {
        "offset": np.zeros(_ENCODING_SIZE),
        "output": np.zeros(_ENCODING_SIZE),
        "bias": np.zeros(1),
    }


def forward(
    weights: Weights, features: np.ndarray, passage_counts: np.ndarray
) -> _ForwardOutput:
    bag_offsets = arrays.counts_to_offsets(passage_counts)[:-1]
    encoded = np.tanh(features @ weights["encoder"] + weights["offset"])
    content = np.tanh(encoded @ weights["content"])
    gate = sigmoid(encoded @ weights["gate"])
    attention_logits = (content * gate) @ weights["attention"]
    attention = np.exp(
        attention_logits
        - np.repeat(np.maximum.reduceat(attention_logits, bag_offsets), passage_counts)
    )
    attention /= np.repeat(np.add.reduceat(attention, bag_offsets), passage_counts)
    pooled = np.add.reduceat(attention[:, None] * encoded, bag_offsets)
    return _ForwardOutput(
        encoded,
        content,
        gate,
        attention,
        pooled,
        sigmoid(pooled @ weights["output"] + weights["bias"]),
    )


def loss_gradients(
    weights: Weights,
    features: np.ndarray,
    passage_counts: np.ndarray,
    labels: np.ndarray,
) -> Weights:
    """Compute the gradients of the mean bag-level cross-entropy loss by backpropagation."""
    encoded, content, gate, attention, pooled, score = forward(
        weights, features, passage_counts
    )
    grad_logits = (score - labels) / len(labels)
    grad_passage = np.repeat(grad_logits, passage_counts) * attention
    grad_attention_logits = grad_passage * (
        encoded @ weights["output"]
        - np.repeat(pooled @ weights["output"], passage_counts)
    )
    grad_product = np.outer(grad_attention_logits, weights["attention"])
    grad_content = grad_product * gate * (1 - content**2)
    grad_gate = grad_product * content * gate * (1 - gate)
    grad_encoded = (
        np.outer(grad_passage, weights["output"]) + grad_content @ weights["content"].T
    )
    grad_preactivation = (grad_encoded + grad_gate @ weights["gate"].T) * (
        1 - encoded**2
    )
    return {
        "encoder": features.T @ grad_preactivation,
        "offset": grad_preactivation.sum(axis=0),
        "content": encoded.T @ grad_content,
        "gate": encoded.T @ grad_gate,
        "attention": grad_attention_logits @ (content * gate),
        "output": grad_logits @ pooled,
        "bias": grad_logits.sum(keepdims=True),
    }


def _train(
    features: np.ndarray, passage_counts: np.ndarray, labels: np.ndarray
) -> QualityModel:
    mean = features.mean(axis=0, dtype=float)
    scale = features.std(axis=0) + 0.02
    bag_offsets = arrays.counts_to_offsets(passage_counts)
    rng = np.random.default_rng(0)

    def compute_batch_gradients(weights: Weights) -> Weights:
        bag_ids = rng.integers(len(labels), size=_DOCUMENTS_PER_STEP)
        inputs = (
            features[
                arrays.concat_ranges(bag_offsets[bag_ids], passage_counts[bag_ids])
            ]
            - mean
        ) / scale
        gradients = loss_gradients(
            weights, inputs, passage_counts[bag_ids], labels[bag_ids]
        )
        return {
            name: gradient + _DECAY * weights[name]
            for name, gradient in gradients.items()
        }

    return QualityModel(
        mean,
        scale,
        minimise_with_adam(
            initialise_weights(), compute_batch_gradients, _STEPS, _RATE
        ),
    )
