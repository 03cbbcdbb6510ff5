"""Keyword ranking and word grouping on the co-occurrence graph of adjacent words."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wordtide.operators.centrality import centrality
from wordtide.operators.components import connected_components
from wordtide.operators.joins import join_spread
from wordtide.operators.ranking import top_k
from wordtide.operators.words import record_bigrams
from wordtide.storage import materialize, scratch_tables


def keyword_rank(
    records: DataFrame, damping: float = 0.85, tolerance: float = 1e-7
) -> DataFrame:
    """Score each word by its centrality in the co-occurrence graph (TextRank; Mihalcea and Tarau, 2004)."""
    pairs = record_bigrams(records).filter(F.col("word") != F.col("next_word"))
    return centrality(
        pairs.select(*_canonical_pair("word", "next_word")).distinct(),
        damping,
        tolerance,
    )


def find_word_groups(
    records: DataFrame, min_cooccurrences: int = 3, max_occurrence_ratio: int = 10
) -> DataFrame:
    """Group words that frequently co-occur, labelling each group with its first word in byte order.

    Two words share an edge if they are adjacent at least ``min_cooccurrences`` times, and at least once per
    ``max_occurrence_ratio`` occurrences of the more frequent word. Each connected component is a group.
    """
    with scratch_tables(records.sparkSession, "word-groups") as store:
        pair_counts = store(_count_pairs(records))
        word_counts = store(
            _word_counts_from_pairs(pair_counts).filter(
                2 * F.col("cnt") >= min_cooccurrences
            )
        )
        frequent_pairs = pair_counts.filter(
            (F.col("word") != F.col("neighbour"))
            & (F.col("meetings") >= min_cooccurrences)
        )
        # An occurrence has up to two adjacent words, so at most 2 * max_occurrence_ratio neighbours can qualify.
        # Pruning to those loses no edges and removes hot keys from the join.
        top_neighbours = top_k(
            _symmetrize_edges(frequent_pairs),
            2 * max_occurrence_ratio,
            ["word"],
            [F.desc("meetings"), "neighbour"],
        )
        edges = (
            top_neighbours.join(word_counts, "word")
            .filter(F.col("meetings") * max_occurrence_ratio >= F.col("cnt"))
            .groupBy(*_canonical_pair("word", "neighbour"))
            .agg(F.count("*").alias("agreeing_ends"))
            .filter(F.col("agreeing_ends") == 2)
            .drop("agreeing_ends")
        )
        members = materialize(
            connected_components(edges, store)
            .toDF("word", "component")
            .join(word_counts, "word")
        )
    groups = materialize(
        members.groupBy("component").agg(
            F.min("word").alias("group_word"), F.count("*").alias("group_size")
        )
    )
    labelled = join_spread(
        members, groups, ["component"], sizes=groups.select("component", "group_size")
    )
    return labelled.select("word", "cnt", "group_word", "group_size")


def _count_pairs(records: DataFrame) -> DataFrame:
    """Count each pair's co-occurrences and how often ``word`` is ``first``. A value's last word pairs with itself."""
    is_word_first = F.col("word") == F.least("word", "next_word")
    pairs = record_bigrams(records).select(
        *_canonical_pair("word", "next_word"), is_word_first.alias("word_first")
    )
    aggregates = [
        F.count("*").alias("meetings"),
        F.count_if("word_first").alias("first"),
    ]
    return pairs.groupBy("word", "neighbour").agg(*aggregates)


def _word_counts_from_pairs(pair_counts: DataFrame) -> DataFrame:
    """Derive word counts without rescanning the text, since every occurrence starts exactly one bigram."""
    endpoint_counts = F.stack(
        F.lit(2), "word", "first", "neighbour", F.col("meetings") - F.col("first")
    ).alias("word", "cnt")
    return (
        pair_counts.select(endpoint_counts)
        .filter(F.col("cnt") > 0)
        .groupBy("word")
        .agg(F.sum("cnt").alias("cnt"))
    )


def _canonical_pair(first: str, second: str) -> list[Column]:
    """Return two words in sorted order as ``word`` and ``neighbour``."""
    return [
        F.least(first, second).alias("word"),
        F.greatest(first, second).alias("neighbour"),
    ]


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    other_cols = [name for name in edges.columns if name not in ("word", "neighbour")]
    reversed_edge = F.struct(
        F.col("neighbour").alias("word"), F.col("word").alias("neighbour")
    )
    return edges.select(
        F.inline(F.array(F.struct("word", "neighbour"), reversed_edge)), *other_cols
    )
