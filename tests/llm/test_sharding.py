"""Test that shards are balanced, have contiguous slots and co-locate linked documents."""

import zlib
from collections import Counter, defaultdict

from tests.llm.corpus import (
    create_documents_df,
    random_words,
    table,
    with_clashing_columns,
)
from tests.support import to_sorted_tuples
from wordtide.llm import plans
from wordtide.llm.sharding import shard_documents


def get_validated_shard_sizes(rows):
    """Assert that each shard's slots are contiguous from zero and return the size of each shard in bytes."""
    slots_by_shard = defaultdict(list)
    shard_sizes = Counter()
    for row in rows:
        slots_by_shard[row["shard"]].append(row["slot"])
        shard_sizes[row["shard"]] += row["size"]
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )
    return shard_sizes


def test_plan_creates_forty_balanced_shards_without_splitting_groups(
    spark, typical_dir
):
    texts = dict(
        to_sorted_tuples(plans.read_corpus_table(spark, typical_dir), "doc_id", "text")
    )
    rows = plans.balanced_shards(spark, typical_dir).collect()
    expected = [
        (doc_id, len(text.encode()) + 16, zlib.crc32(text.encode()), "bytes")
        for doc_id, text in texts.items()
    ]
    assert sorted(row[:4] for row in rows) == expected
    shard_sizes = get_validated_shard_sizes(rows)
    assert set(shard_sizes) == set(range(40)) and max(shard_sizes.values()) < 1.1 * min(
        shard_sizes.values()
    )
    assert len({(texts[row["doc_id"]], row["shard"]) for row in rows}) == len(
        set(texts.values())
    )


def test_oversized_group_fills_a_shard_and_edge_case_rows_are_assigned(spark, dice):
    rows = [
        (doc_id, "x" * 100 if doc_id % 3 == 0 else " ".join(random_words(dice, 17)))
        for doc_id in range(600)
    ]
    rows += [
        (None, None),
        (None, "no id"),
        (601, ""),
        (602, None),
        rows[1],
        (2, "same id"),
        (603, "é" * 2000),
    ]
    docs_df = with_clashing_columns(create_documents_df(spark, rows), "size", "shard")
    assignments = shard_documents(docs_df, 8, slack=0.0).collect()
    shard_sizes = get_validated_shard_sizes(assignments)
    assert Counter(row[:2] for row in assignments) == Counter(
        (i, len((text or "").encode()) + 16) for i, text in rows
    )
    assert len(shard_sizes) == 8 and max(shard_sizes.values()) < 1.05 * min(
        shard_sizes.values()
    )
    duplicates_per_shard = Counter(
        row["shard"]
        for row in assignments
        if row["text_crc32"] == zlib.crc32(b"x" * 100)
    )
    assert max(duplicates_per_shard.values()) * 116 > 0.9 * max(shard_sizes.values())


def test_label_propagation_finds_planted_communities_within_capacity(spark, dice):
    edges = [
        (node, dice.randrange(node % 4, 400, 4))
        for node in range(400)
        for _ in range(6)
    ]
    edges_df = table(spark, [*edges, (1, None), (2, 9999)], "one long, other long")
    docs_df = create_documents_df(spark, [(node, f"{node:04}") for node in range(400)])
    assignments = shard_documents(docs_df, 4, edges_df, slack=0.1).collect()
    shard_by_doc = {row["doc_id"]: row["shard"] for row in assignments}
    assert max(get_validated_shard_sizes(assignments).values()) <= 1.1 * 100 * 20
    assert sum(
        shard_by_doc[src] != shard_by_doc[dst] for src, dst in edges
    ) < 0.05 * len(edges)


def test_tables_with_fewer_rows_than_shards(spark):
    assert shard_documents(create_documents_df(spark, []), 1).collect() == []
    assert to_sorted_tuples(
        shard_documents(create_documents_df(spark, [(1, "a")]), 3), "doc_id", "slot"
    ) == [(1, 0)]
