"""Test graph scores against reference solutions, and models on synthetic data with known structure."""

import itertools
import random
from collections import Counter, defaultdict

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.support import T0, create_df, make_record, to_sorted_tuples, tokenize_texts
from wordtide.operators import centrality
from wordtide.operators.audiences import cluster_senders, build_sender_profiles
from wordtide.operators.forecast import forecast_word_volume
from wordtide.operators.graph import keyword_rank, find_word_groups
from wordtide.operators.themes import extract_minute_themes
from wordtide.plans import models


def solve_scores(texts):
    """Return each word's degree and PageRank score, solving the linear system directly."""
    pairs = {
        pair
        for text in texts
        for pair in itertools.pairwise(text.split())
        if pair[0] != pair[1]
    }
    index = {
        word: position
        for position, word in enumerate({word for pair in pairs for word in pair})
    }
    adjacency = np.zeros((len(index), len(index)))
    for src, dst in pairs:
        adjacency[index[src], index[dst]] = adjacency[index[dst], index[src]] = 1
    degrees = adjacency.sum(axis=0)
    scores = np.linalg.solve(
        np.eye(len(index)) - 0.85 * adjacency / degrees, np.full(len(index), 0.15)
    )
    return {
        word: (degrees[position], scores[position]) for word, position in index.items()
    }


def test_keyword_scores_match_exact_solution_for_hubs_chains_and_disconnected_components(
    spark, monkeypatch
):
    monkeypatch.setattr(centrality, "LINKS_PER_CHUNK", 16)
    rng = random.Random(4)
    texts = [f"hub leaf{i}" for i in range(300)] + [
        " ".join(f"link{i}" for i in range(80))
    ]
    texts += [
        " ".join(rng.choices([f"leaf{n}" for n in range(40)], k=6)) for _ in range(30)
    ]
    texts += ["x y", "x y", "y x", "echo echo", "alone"]
    expected = solve_scores(texts)
    rows = keyword_rank(
        create_df(spark, [make_record(0, text, key="sender") for text in texts])
    ).collect()
    assert sorted(row["word"] for row in rows) == sorted(expected)
    for word, neighbour_count, score in rows:
        assert (neighbour_count, score) == pytest.approx(expected[word], rel=1e-7)


def test_pagerank_iterates_over_chunks_instead_of_per_word_rows(spark, monkeypatch):
    def cached_spy(df, cached=centrality.cached):
        row_counts.append(df.count())
        return cached(df)

    rng, row_counts = random.Random(6), []
    monkeypatch.setattr(centrality, "LINKS_PER_CHUNK", 1000)
    monkeypatch.setattr(centrality, "cached", cached_spy)
    texts = [f"the w{i} w{rng.randrange(1000)}" for i in range(1000)]
    expected = solve_scores(texts)
    rows = keyword_rank(
        create_df(spark, [make_record(0, text) for text in texts])
    ).collect()
    assert row_counts == [3] and len(rows) == len(expected)
    for word, neighbour_count, score in rows:
        assert (neighbour_count, score) == pytest.approx(expected[word], rel=1e-7)


def test_keyword_scores_match_power_iteration_on_typical_data(spark, typical_dir):
    values = pq.read_table(f"{typical_dir}/topic_records.parquet")[
        "record_value"
    ].to_pylist()
    pairs = {
        pair
        for value in values
        for pair in itertools.pairwise(tokenize_texts(value))
        if pair[0] != pair[1]
    }
    index = {
        word: position
        for position, word in enumerate({word for pair in pairs for word in pair})
    }
    edges = pairs | {pair[::-1] for pair in pairs}
    sources, targets = np.array([(index[src], index[dst]) for src, dst in edges]).T
    degrees = np.bincount(sources)
    scores = np.ones(len(index))
    for _ in range(300):
        scores = 0.15 + 0.85 * np.bincount(targets, (scores / degrees)[sources])

    rows = sorted(
        models.keyword_rank(spark, typical_dir).collect(),
        key=lambda row: index[row["word"]],
    )
    assert [row["neighbour_count"] for row in rows] == list(degrees)
    np.testing.assert_allclose([row["score"] for row in rows], scores, rtol=1e-7)


def test_long_chain_forms_single_word_group(spark):
    chain = [f"w{i:03}" for i in random.Random(5).sample(range(600), 600)]
    texts = [" ".join(chain), "salt pepper"] * 3 + ["met twice"] * 2
    groups_df = find_word_groups(
        create_df(spark, [make_record(0, text) for text in texts])
    )
    assert to_sorted_tuples(groups_df) == [
        ("pepper", 3, "pepper", 2),
        ("salt", 3, "pepper", 2),
        *[(word, 3, "w000", 600) for word in sorted(chain)],
    ]


def test_word_groups_keep_all_edges_at_max_degree(spark):
    texts = [f"left{i} centre right{i}" for i in range(10)] * 3
    groups_df = find_word_groups(
        create_df(spark, [make_record(0, text) for text in texts])
    )
    assert (
        to_sorted_tuples(groups_df, "group_word", "group_size") == [("centre", 21)] * 21
    )
    assert find_word_groups(
        create_df(spark, [make_record(0, text) for text in [*texts, "centre"]])
    ).isEmpty()


@pytest.mark.parametrize(
    ("volumes", "expected"),
    [
        ([1, 3, 7, 15, 31, 50], [(300_000, 31, 50, pytest.approx(63))]),
        ([2, 2, 2, 2, 6, 9], [(300_000, 6, 9, 3.0)]),
        ([4, 5], []),
        ([4, 0, 5, 0, 6], []),
    ],
    ids=[
        "a line",
        "equal inputs give the mean",
        "nothing to train on",
        "no two minutes in a row",
    ],
)
def test_forecasts_held_out_minutes(spark, volumes, expected):
    records_df = create_df(
        spark,
        [
            make_record(60_000 * minute, "w " * word_count)
            for minute, word_count in enumerate(volumes)
        ],
    )
    assert to_sorted_tuples(forecast_word_volume(records_df)) == expected


def test_cluster_senders_recovers_known_clusters(spark):
    rng = random.Random(6)
    records = [
        make_record(
            0,
            " ".join(rng.choices([f"topic{group}", "the", "a"], [8, 1, 1], k=60)),
            key=bytes([group, sender]),
        )
        for group in range(8)
        for sender in range(12)
    ]
    assignments = to_sorted_tuples(
        cluster_senders(build_sender_profiles(create_df(spark, records))),
        "record_key",
        "cluster_id",
    )
    assert len(assignments) == 96
    assert sorted(
        cluster for _, cluster in {(key[0], cluster) for key, cluster in assignments}
    ) == list(range(8))


def test_each_distinct_profile_gets_own_cluster_when_fewer_than_k(spark):
    texts = {
        b"p": "a b " * 10,
        b"q": "a b " * 30,
        b"r": "a " * 20,
        b"quiet": "a " * 19,
        None: "a " * 50,
    }
    profiles_df = build_sender_profiles(
        create_df(spark, [make_record(0, text, key) for key, text in texts.items()])
    )
    assert to_sorted_tuples(
        cluster_senders(profiles_df), "record_key", "feature_count", "cluster_id"
    ) == [
        (b"p", 20, 0),
        (b"q", 60, 0),
        (b"r", 20, 1),
    ]


def test_no_empty_clusters_when_most_profiles_are_identical(spark):
    texts = ["a " * 20] * 400 + ["a " * (1000 + i) + "b" for i in range(8)]
    profiles_df = build_sender_profiles(
        create_df(
            spark, [make_record(0, text, str(key)) for key, text in enumerate(texts)]
        )
    )
    assert {row["cluster_id"] for row in cluster_senders(profiles_df).collect()} == set(
        range(8)
    )


def test_senders_are_assigned_to_nearest_centroid(spark, typical_dir):
    counts_by_sender = defaultdict(Counter)
    total_counts = Counter()
    for row in pq.read_table(f"{typical_dir}/topic_records.parquet").to_pylist():
        if row["record_key"] is not None:
            counts_by_sender[row["record_key"].hex().upper()].update(
                tokenize_texts(row["record_value"])
            )
            total_counts.update(tokenize_texts(row["record_value"]))
    features = sorted(total_counts, key=lambda word: (-total_counts[word], word))[:200]
    vectors = {
        key: np.array([counts[word] for word in features])
        for key, counts in counts_by_sender.items()
    }

    rows = models.key_clusters(spark, typical_dir).collect()
    assert sorted(row[:2] for row in rows) == sorted(
        (key, vec.sum()) for key, vec in vectors.items() if vec.sum() >= 20
    )
    points = np.array([vectors[key] / feature_count for key, feature_count, _ in rows])
    labels = np.array([row["cluster_id"] for row in rows])
    assert set(labels) == set(range(8))
    centroids = np.array(
        [points[labels == cluster].mean(axis=0) for cluster in range(8)]
    )
    nearest = ((points[:, None] - centroids) ** 2).sum(axis=2).argmin(axis=1)
    assert (nearest == labels).mean() >= 0.99


def test_recovers_known_themes_despite_stop_words(spark):
    rng = random.Random(8)
    theme_words = [
        [f"{theme}{i}" for i in range(5)] for theme in ("sea", "sky", "soil")
    ]
    records = [
        make_record(
            60_000 * minute,
            " ".join(rng.choices(theme_words[minute % 3], k=40) + ["the", "of"] * 50),
        )
        for minute in range(45)
    ]
    distributions = defaultdict(list)
    for row in extract_minute_themes(
        create_df(spark, records), themes=3, leading_words=5
    ).collect():
        distributions[(row["minute_start_ms"] - T0) // 60_000].append(
            (row["share"], sorted(row["leading_words"]))
        )
    assert len(distributions) == 45
    for minute, distribution in distributions.items():
        share, top_words = max(distribution)
        assert sum(share for share, _ in distribution) == pytest.approx(1)
        assert share > 0.9 and top_words == theme_words[minute % 3]


def test_theme_shares_sum_to_one_for_every_minute_with_words(spark, data_root):
    data_dir = str(data_root / "sf0.001")
    records = pq.read_table(f"{data_dir}/topic_records.parquet").to_pylist()
    records_with_words = [
        row for row in records if tokenize_texts(row["record_key"], row["record_value"])
    ]
    share_totals = (
        models.window_themes(spark, data_dir)
        .groupBy("minute_start_ms")
        .sum("share")
        .collect()
    )
    assert dict(share_totals) == pytest.approx(
        {row["arrival_ts"].timestamp() // 60 * 60_000: 1 for row in records_with_words}
    )


def test_extracts_themes_when_word_frequencies_are_constant(spark):
    records_df = create_df(
        spark, [make_record(60_000 * minute, "a a b") for minute in range(4)]
    )
    themes_df = extract_minute_themes(records_df, themes=2, iterations=3)
    expected = [
        (60_000 * minute, theme, ["a", "b"])
        for minute in range(4)
        for theme in range(2)
    ]
    assert (
        to_sorted_tuples(
            themes_df, "minute_start_ms", "theme_id", F.sort_array("leading_words")
        )
        == expected
    )


@pytest.mark.parametrize(
    "plan", [models.keyword_rank, models.key_clusters, models.window_themes]
)
@pytest.mark.parametrize("tables", ["wordless", "empty"])
def test_models_return_no_rows_for_input_without_words(spark, request, tables, plan):
    assert plan(spark, request.getfixturevalue(f"{tables}_dir")).collect() == []
