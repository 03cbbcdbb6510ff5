"""Test the Jaccard similarity join against a brute-force pairwise comparison."""

import itertools
from fractions import Fraction

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import (
    assert_clashing_columns_preserved,
    create_documents_df,
    replace_random_words,
    random_words,
    with_clashing_columns,
    split_on_whitespace,
)
from tests.support import to_sorted_tuples
from wordtide.llm.near_duplicates import drop_near_duplicates, near_duplicate_groups
from wordtide.llm.parity_sketch import ParitySketcher, compute_folded_sketch


def brute_force_groups(rows, width, threshold):
    tokenized = [
        [word.encode().lower() for word in split_on_whitespace(text)]
        for _, text in rows
    ]
    shingle_sets = [
        {tuple(words[i : i + width]) for i in range(max(len(words) - width + 1, 1))}
        - {()}
        for words in tokenized
    ]
    groups = [{i} for i in range(len(rows))]
    for (a, left), (b, right) in itertools.combinations(enumerate(shingle_sets), 2):
        if (
            left
            and groups[a] is not groups[b]
            and len(left & right) >= Fraction(str(threshold)) * len(left | right)
        ):
            groups[a] |= groups[b]
            for member in groups[b]:
                groups[member] = groups[a]
    component_ids = [
        min({rows[member][0] for member in group} - {None}, default=None)
        for group in groups
    ]
    return [
        (row[0], len(shingles), component_id, len(group))
        for row, shingles, component_id, group in zip(
            rows, shingle_sets, component_ids, groups
        )
    ]


def make_edge_case_corpus(rng):
    """Build near duplicates around the threshold, a transitive chain, boilerplate and sizes around a band boundary."""
    cluster_base = random_words(rng, 120)
    boilerplate = random_words(rng, 70)
    chain_words = random_words(rng, 400)
    long_doc = random_words(rng, 30_000)
    texts = [
        replace_random_words(rng, cluster_base, rng.randint(0, 4)) for _ in range(90)
    ]
    texts += [boilerplate + random_words(rng, rng.randint(2, 20)) for _ in range(60)]
    texts += [chain_words[start : start + 104] for start in range(0, 250, 11)]
    texts += [chain_words[: size + 4][::-1] for size in (2, 3, 4, 5)] + [
        long_doc,
        replace_random_words(rng, long_doc, 500),
        long_doc[:20_000],
    ]
    for size, larger_size in [(104, 130), (104, 131), (208, 260), (4, 5), (4, 6)]:
        words = random_words(rng, larger_size + 4)
        texts += [words, words[: size + 4]]
    rng.shuffle(texts)
    rows = list(enumerate(map(" ".join, texts), start=10))
    edge_cases = [
        None,
        None,
        "",
        " \n",
        "Two  WORDS",
        "two\twords",
        "two words more",
        "É",
        "é",
        "a a a a a",
        "a a a a a a a",
    ]
    rows += enumerate(edge_cases, start=-5)
    rows += [rows[0], (None, rows[1][1]), (None, "no id and no partner")]
    return [*rows, (rows[2][0], rows[3][1]), (1, "own text")]


@pytest.mark.parametrize(("width", "threshold"), [(5, 0.8), (2, 0.55)])
def test_groups_match_brute_force(spark, dice, spread_joins, width, threshold):
    rows = make_edge_case_corpus(dice)
    groups_df = near_duplicate_groups(
        with_clashing_columns(create_documents_df(spark, rows), "n_shingles"),
        width,
        threshold,
    )
    assert sorted(to_sorted_tuples(groups_df), key=repr) == sorted(
        brute_force_groups(rows, width, threshold), key=repr
    )


def test_keeps_one_row_per_duplicate_group(spark, dice):
    words = random_words(dice, 200)
    rows = [
        (7, words),
        (3, replace_random_words(dice, words, 1)),
        (None, words),
        (8, "twice"),
        (8, "twice"),
        (9, None),
        (9, None),
    ]
    deduped_rows = drop_near_duplicates(
        with_clashing_columns(
            create_documents_df(spark, [*rows, (None, "alone")]), "is_first"
        )
    ).collect()
    assert sorted((row["doc_id"] for row in deduped_rows), key=str) == [
        3,
        8,
        9,
        9,
        None,
    ]
    assert_clashing_columns_preserved(deduped_rows)


def test_empty_table_has_no_groups(spark):
    groups_df = near_duplicate_groups(create_documents_df(spark, []))
    assert groups_df.dtypes[:3] == [
        ("doc_id", "bigint"),
        ("n_shingles", "bigint"),
        ("component_id", "bigint"),
    ]
    assert groups_df.isEmpty()


@given(st.integers(1, 1500), st.floats(0, 1), st.integers(0, 2**32))
@settings(deadline=None, max_examples=300)
def test_sets_at_similarity_threshold_pass_all_filters(n_shared, split_ratio, seed):
    sketcher = ParitySketcher(5, Fraction(4, 5))
    n_unshared = n_shared // 4
    hashes = np.random.default_rng(seed).integers(
        0, 2**64, n_shared + n_unshared, dtype=np.uint64
    )
    left = np.sort(hashes[: n_shared + round(split_ratio * n_unshared)])
    right = np.sort(hashes[round(split_ratio * n_unshared) :])
    assert (
        np.bitwise_count(
            compute_folded_sketch(left) ^ compute_folded_sketch(right)
        ).sum()
        <= n_unshared
    )
    for probe, candidate in ((left, right), (right, left)):
        unshared_keys = set(sketcher.screening_keys(probe)) - set(
            sketcher.screening_keys(candidate)
        )
        assert len(unshared_keys) <= sketcher.max_unshared(len(probe))
