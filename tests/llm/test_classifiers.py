"""Test the quality and toxicity classifiers with finite-difference gradient checks and held-out accuracy."""

import zlib

import numpy as np
import pytest

from tests.llm.corpus import (
    assert_clashing_columns_preserved,
    create_documents_df,
    random_words,
    table,
    with_clashing_columns,
)
from tests.support import to_sorted_tuples
from wordtide.llm import plans, quality_classifier, toxicity
from wordtide.llm.learning import labelled_sample, sigmoid
from wordtide.llm.quality_classifier import fit_quality_model, score_quality
from wordtide.llm.toxicity import fit_severity_model, score_severity

# Nonsense words used as placeholders for insults.
INSULTS = ["grobble", "SNARF!", "Wuzzock,"]

EDGE_CASE_ROWS = [(None, None), (-1, ""), (-2, " \n"), (-3, "ba é 😀"), (-3, "ba é 😀")]


def assert_gradients_match_numerical(gradients, loss_fn, weights):
    rng = np.random.default_rng(2)
    for name, gradient in gradients.items():
        delta = 1e-6 * rng.normal(size=gradient.shape)
        loss_diff = loss_fn(weights | {name: weights[name] + delta}) - loss_fn(
            weights | {name: weights[name] - delta}
        )
        assert loss_diff / 2 == pytest.approx((gradient * delta).sum(), rel=1e-4)


def test_attention_gradients_match_finite_differences():
    rng = np.random.default_rng(1)
    weights = {
        name: rng.normal(0, 0.3, initial.shape)
        for name, initial in quality_classifier.initialise_weights().items()
    }
    features = rng.normal(size=(9, len(weights["encoder"])))
    counts = np.array([1, 5, 3])
    labels = np.array([1, 0, 1])

    def compute_loss(weights):
        score = quality_classifier.forward(weights, features, counts).score
        return -np.log(np.where(labels, score, 1 - score)).mean()

    assert_gradients_match_numerical(
        quality_classifier.loss_gradients(weights, features, counts, labels),
        compute_loss,
        weights,
    )


def test_ordinal_gradients_match_finite_differences(monkeypatch):
    monkeypatch.setattr(toxicity, "_PENALTY", 0)
    rng = np.random.default_rng(1)
    rates = toxicity.FeatureRateMatrix(
        8, rng.integers(8, size=30), rng.integers(5, size=30), rng.random(30)
    )
    grades = np.arange(8) % 4

    def compute_loss(weights):
        thresholds = np.concatenate(
            ([-np.inf], toxicity.steps_to_thresholds(weights["steps"]), [np.inf])
        )
        scores = rates.times(weights["weights"])
        return -np.log(
            sigmoid(thresholds[grades + 1] - scores)
            - sigmoid(thresholds[grades] - scores)
        ).sum()

    weights = {"weights": rng.normal(size=5), "steps": rng.normal(size=3)}
    assert_gradients_match_numerical(
        toxicity.loss_gradients(weights, rates, grades), compute_loss, weights
    )


def test_attention_locates_low_quality_passage_from_document_labels(spark, dice):
    rows, bad_passage_by_doc = [], {}
    for doc_id in range(300):
        passages = [
            random_words(dice, 64)
            for _ in range(400 if doc_id == 299 else dice.randint(2, 12))
        ]
        if doc_id % 2:
            bad_passage_by_doc[doc_id] = dice.randrange(len(passages))
            passages[bad_passage_by_doc[doc_id]] = [
                f"{word.upper()}$$" for word in random_words(dice, 64)
            ]
        rows.append((doc_id, sum(passages, [])))
    docs = with_clashing_columns(
        create_documents_df(spark, rows + EDGE_CASE_ROWS), "score", "verdict"
    )
    labels_df = table(
        spark,
        [(doc_id, 1 - doc_id % 2) for doc_id in range(200)],
        "doc_id long, quality int",
    )
    scored_rows = score_quality(docs, fit_quality_model(docs, labels_df)).collect()
    for row in (row for row in scored_rows if (row["doc_id"] or 0) >= 200):
        if row["n_passages"] <= 12:
            assert (row["score"] < 0.5) == (row["doc_id"] in bad_passage_by_doc)
        assert row["top_passage"] == bad_passage_by_doc.get(
            row["doc_id"], row["top_passage"]
        )
    assert len(scored_rows) == 305 and all(
        0 <= row["score"] <= 1 and row["n_passages"] >= 1 for row in scored_rows
    )
    assert_clashing_columns_preserved(scored_rows)


def test_severity_model_predicts_held_out_grades_with_ordered_thresholds(spark, dice):
    rows = [
        (doc_id, random_words(dice, 150) + dice.choices(INSULTS, k=3 * (doc_id % 4)))
        for doc_id in range(400)
    ]
    docs = with_clashing_columns(
        create_documents_df(
            spark, [*rows, *EDGE_CASE_ROWS, (-4, random_words(dice, 60_000))]
        ),
        "grade",
        "label",
    )
    labels_df = table(
        spark, [(doc_id, doc_id % 4) for doc_id in range(300)], "doc_id long, grade int"
    )
    model = fit_severity_model(docs, labels_df)
    scored_rows = score_severity(docs, model).collect()
    held_out_rows = [row for row in scored_rows if (row["doc_id"] or 0) >= 300]
    assert (np.diff(model.thresholds) > 0).all() and len(model.thresholds) == 3
    assert all(
        row["grade"] == row["doc_id"] % 4 == round(row["expected_severity"])
        for row in held_out_rows
    )
    assert [
        row["grade"]
        for row in scored_rows
        if row["doc_id"] is None or row["doc_id"] < 0
    ] == [0] * 6
    assert_clashing_columns_preserved(scored_rows)


def test_labelled_sample_respects_limit_and_deduplicates_by_id(spark):
    docs = create_documents_df(
        spark, [(1, "b"), (1, "a"), (2, None), (3, "c"), (None, "d")]
    )
    labels_df = table(
        spark,
        [(1, 0), (1, 1), (2, 0), (3, None), (None, 1)],
        "doc_id long, quality int",
    )
    assert to_sorted_tuples(
        labelled_sample(docs, labels_df, "quality", 9), "label", "text"
    ) == [(0, None), (1, "a")]
    assert labelled_sample(docs, labels_df, "quality", 1).count() == 1


@pytest.mark.parametrize("rows", [[], [(1, "some text")]])
def test_models_return_neutral_predictions_without_labels(spark, rows):
    docs = create_documents_df(spark, rows)
    labels_df = table(spark, [], "doc_id long, quality int, grade int")
    assert to_sorted_tuples(
        score_quality(docs, fit_quality_model(docs, labels_df)), "score"
    ) == [(0.5,)] * len(rows)
    assert to_sorted_tuples(
        score_severity(docs, fit_severity_model(docs, labels_df, split_toxic=3)),
        "grade",
    ) == [(0,)] * len(rows)


@pytest.mark.parametrize(
    ("plan", "verdict", "label"),
    [
        (plans.quality_scores, "predicted", "quality"),
        (plans.toxicity_severity, "toxic", "toxic"),
    ],
)
def test_plan_has_high_per_class_recall_on_held_out_split(
    spark, typical_dir, plan, verdict, label
):
    true_labels = dict(
        to_sorted_tuples(
            plans.read_corpus_table(spark, typical_dir, "labels"), "doc_id", label
        )
    )
    rows = to_sorted_tuples(plan(spark, typical_dir), "doc_id", "held_out", verdict)
    assert all(
        held_out == (zlib.crc32(str(doc_id).encode()) % 3 == 1)
        for doc_id, held_out, _ in rows
    )
    for target in (0, 1):
        correct = [
            predicted == target
            for doc_id, held_out, predicted in rows
            if held_out and true_labels.get(doc_id) == target
        ]
        assert np.mean(correct) > 0.8
