"""Test text statistics against reference SQL, and robust outlier detection with injected outliers."""

import itertools
import re
from pathlib import Path

import numpy as np
import pytest

from tests.llm.corpus import (
    assert_clashing_columns_preserved,
    assert_same_rows,
    create_documents_df,
    random_words,
    with_clashing_columns,
)
from wordtide.llm import plans, quality_rules
from wordtide.llm.quality_rules import (
    drop_low_quality,
    flag_outliers,
    with_text_statistics,
)
from wordtide.storage import scratch_tables


def test_statistics_match_reference_sql_on_edge_cases(spark, dice, capsys):
    ngram = random_words(dice, 8)
    texts = [
        None,
        "",
        " \t\n",
        "a\nb\na\n\n \n \na\r\n",
        "é😀 \x0b#*$%&|<>\xa0!",
        ["a"] * 8,
        ["a"] * 9,
        ngram[:7] * 2,
    ]
    texts += [
        ngram + ["between"] + ngram,
        random_words(dice, 19),
        random_words(dice, 20),
        random_words(dice, 50_000) + ngram * 2,
    ]
    texts += [dice.choices("ab", k=60) for _ in range(20)]
    docs = create_documents_df(spark, [*enumerate(texts), (None, ngram), (None, ngram)])
    stats_df = with_text_statistics(with_clashing_columns(docs, "n_words"))
    assert_same_rows(stats_df, plans.TEXT_STATISTICS_SQL, documents=docs)
    stats_df.explain()
    assert not re.search("Python|Exchange", capsys.readouterr().out)


def test_plan_keeps_high_quality_and_rejects_low_quality_documents(spark, typical_dir):
    flagged_df = plans.quality_outliers(spark, typical_dir)
    assert_same_rows(
        flagged_df,
        plans.TEXT_STATISTICS_SQL,
        documents=Path(typical_dir, "documents.parquet"),
    )
    rows = flagged_df.join(
        plans.read_corpus_table(spark, typical_dir, "labels"), "doc_id"
    ).collect()
    assert not any(row["kept"] for row in rows if row["base_failed"])
    assert (
        np.mean(
            [row["kept"] for row in rows if row["quality"] and not row["base_failed"]]
        )
        > 0.99
    )
    assert np.mean([row["kept"] for row in rows if not row["quality"]]) < 0.05


@pytest.mark.parametrize("broadcast_limit", [1000, 0])
def test_per_group_models_are_robust_to_outliers_and_duplicates(
    spark, dice, monkeypatch, broadcast_limit
):
    monkeypatch.setattr(quality_rules, "_MAX_BROADCAST_MODELS", broadcast_limit)

    def make_symbol_words():
        return [f"{word}#" for word in random_words(dice, dice.randint(80, 200))]

    valid_rows = [
        (random_words(dice, dice.randint(80, 200)), "en", source)
        for source in ("web", None)
        for _ in range(150)
    ]
    valid_rows += [(make_symbol_words(), "en", "code") for _ in range(55)] + [
        (random_words(dice, 90), None, "tiny")
    ] * 2
    invalid_rows = [(make_symbol_words(), "en", "web") for _ in range(30)] + [
        (make_symbol_words(), "en", "tiny"),
        (None, None, None),
    ]
    invalid_rows += [(make_symbol_words(), "en", "web")] * 600
    docs = create_documents_df(
        spark,
        [
            (None, *valid_rows[0]),
            *((doc_id, *row) for doc_id, row in enumerate(valid_rows + invalid_rows)),
        ],
    )
    retained_rows = drop_low_quality(with_clashing_columns(docs, "kept")).collect()
    assert {row["doc_id"] for row in retained_rows} == {None, *range(len(valid_rows))}
    assert_clashing_columns_preserved(retained_rows)


def test_fit_matches_brute_force_minimum_covariance_determinant(spark):
    regularizer = np.diag(np.square(list(quality_rules.FEATURES.values())))
    points = np.random.default_rng(1).normal(size=(16, 5)) @ np.triu(
        np.full((5, 5), 0.03)
    )
    points[:4] += 2
    subsets = (points[list(subset)] for subset in itertools.combinations(range(16), 12))
    best_subset = min(
        subsets,
        key=lambda subset: np.linalg.det(np.cov(subset.T, bias=True) + regularizer),
    )
    features_df = spark.createDataFrame(
        [("all", point) for point in points.tolist()], "group string, x array<double>"
    )
    with scratch_tables(spark, "test") as store:
        centre, cholesky_entries = quality_rules._fit_group_models(
            store(features_df), 0.75, 10, store
        )[0].first()["model"]
    cholesky = np.zeros((5, 5))
    cholesky[np.tril_indices(5)] = cholesky_entries
    assert centre == pytest.approx(best_subset.mean(axis=0))
    assert cholesky @ cholesky.T == pytest.approx(
        1.0555 * np.cov(best_subset.T, bias=True) + regularizer, rel=1e-3
    )


@pytest.mark.parametrize("count", [0, 3])
def test_only_fixed_thresholds_apply_to_tiny_corpus(spark, dice, count):
    rows = [
        (0, random_words(dice, 30)),
        (1, [f"{word}###" for word in random_words(dice, 30)]),
        (2, "short"),
    ][:count]
    flagged_rows = (
        flag_outliers(with_text_statistics(create_documents_df(spark, rows)))
        .orderBy("doc_id")
        .collect()
    )
    assert [(row["kept"], row["distance"]) for row in flagged_rows] == [
        (True, None),
        (True, None),
        (False, None),
    ][:count]
