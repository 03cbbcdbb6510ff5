"""Test the q-gram filter against a brute-force alignment of every passage with every document."""

import re

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpus import (
    assert_clashing_columns_preserved,
    create_documents_df,
    random_words,
    table,
    with_clashing_columns,
)
from tests.support import to_sorted_tuples
from wordtide.llm import decontamination, plans
from wordtide.llm.decontamination import (
    QGramIndex,
    drop_contaminated,
    flag_contaminated,
)

ITEM_SCHEMA = "item_id long, text string"


def min_edit_distance(passages, text):
    text_chars = np.array(list(text))[:, None]
    positions = np.arange(len(text) + 1)[:, None]
    costs = np.zeros((len(text) + 1, len(passages)), int)
    for passage_chars in np.array(list(zip(*passages))):
        costs = np.vstack(
            (
                costs[0] + 1,
                np.minimum(costs[:-1] + (text_chars != passage_chars), costs[1:] + 1),
            )
        )
        costs = np.minimum.accumulate(costs - positions) + positions
    return int(costs.min())


def brute_force_matches(items, text, max_edit_rate, width):
    matches, text = [], re.sub(" +", " ", text)
    for item_id, item_text in items:
        max_start = max(len(item_text) - width, 0)
        edits = min_edit_distance(
            [item_text[start : start + width] for start in range(max_start + 1)], text
        )
        if edits <= max_edit_rate * min(len(item_text), width):
            matches.append({"item_id": item_id, "edits": edits})
    return matches


def add_typos(rng, text, n_typos):
    """Apply ``n_typos`` random character substitutions, insertions or deletions to synthetic text."""
    edit_templates = rng.choice([["x", "xy", ""], [""], ["xy"]])
    for _ in range(n_typos):
        pos = rng.randrange(len(text))
        text = (
            text[:pos]
            + rng.choice(edit_templates).replace("y", text[pos])
            + text[pos + 1 :]
        )
    return text


@pytest.mark.parametrize(
    ("rate", "width", "hits_at_once"),
    [(0.1, 100, 1 << 19), (0.1, 100, 50), (0.25, 60, 1 << 19)],
)
def test_qgram_search_matches_brute_force(dice, monkeypatch, rate, width, hits_at_once):
    monkeypatch.setattr(decontamination, "_HITS_AT_ONCE", hits_at_once)
    items = [
        *enumerate(
            " ".join(random_words(dice, length)) for length in (8, 10, 14, 20, 35)
        ),
        (5, "ab" * 30),
    ]
    texts = []
    for _ in range(120):
        passage = dice.choice(items)[1][dice.choice([0, 0, 7]) :][:130]
        noisy_passage = add_typos(dice, passage, dice.randint(0, round(150 * rate)))
        texts.append(
            " ".join(
                [
                    *random_words(dice, dice.randint(0, 9)),
                    noisy_passage,
                    *random_words(dice, dice.choice([0, 9])),
                ]
            )
        )
    texts += [items[2][1][:40], items[2][1][40:]]
    expected = [brute_force_matches(items, text, rate, width) for text in texts]
    assert 20 < sum(map(bool, expected)) < 110
    assert (
        QGramIndex(items, rate, width, 32).search(pa.array(texts)).to_pylist()
        == expected
    )


def test_finds_passage_with_typos_at_any_item_offset(dice):
    item_text = "".join(random_words(dice, 60))
    # Synthetic excerpts, each deliberately corrupted with the maximum number of typos allowed.
    texts = [
        "".join("0" if i % 10 == 5 else item_text[start + i] for i in range(100))
        for start in range(60)
    ]
    matches = (
        QGramIndex([(1, item_text)], 0.1, 100, 32).search(pa.array(texts)).to_pylist()
    )
    assert matches == [[{"item_id": 1, "edits": 10}]] * 60


def test_finds_short_excerpts_and_items_by_exact_word_match(spark, dice):
    words = random_words(dice, 60, syllables=(2, 2))
    benchmark_df = table(
        spark, [(2, "Who wrote Qué?"), (1, " ".join(words)), (3, "?!")], ITEM_SCHEMA
    )
    excerpts = [["so", *words[start : start + 13], "on"] for start in range(48)]
    other_texts = [
        words[:12],
        words[12:24],
        "Say: WHO wrote qué.",
        "who wrote quéx",
        "who wrote",
        "qué",
    ]
    flagged_df = flag_contaminated(
        create_documents_df(spark, enumerate(excerpts + other_texts)).coalesce(1),
        benchmark_df,
    )
    assert [ids for _, ids in to_sorted_tuples(flagged_df, "doc_id", "item_ids")] == [
        [1]
    ] * 48 + [[], [], [2], [], [], []]


@pytest.mark.parametrize("block_chars", [2_000_000, 250])
def test_handles_edge_case_rows(spark, dice, block_chars):
    first_item, second_item, null_id_item = (
        " ".join(random_words(dice, 30)) for _ in range(3)
    )
    benchmark_df = table(
        spark,
        [
            (1, first_item),
            (1, first_item),
            (2, second_item),
            (None, null_id_item),
            (3, None),
            (4, "ba"),
        ],
        ITEM_SCHEMA,
    )
    uppercase_text = first_item.upper().replace(" ", "!!\n")
    long_text = " ".join([*random_words(dice, 100_000), second_item, first_item[:130]])
    rows = [
        (1, uppercase_text),
        (1, uppercase_text),
        (1, "ba"),
        (1, "bace"),
        (2, long_text),
        (None, null_id_item),
        (3, None),
        (4, ""),
    ]
    docs = with_clashing_columns(create_documents_df(spark, rows), "edits")
    flagged_df = flag_contaminated(docs, benchmark_df, block_chars=block_chars)
    assert to_sorted_tuples(
        flagged_df, "doc_id", "contaminated", "item_ids", "edits"
    ) == [
        (None, True, [], 0),
        (1, False, [], None),
        (1, True, [1], 0),
        (1, True, [1], 0),
        (1, True, [4], 0),
        (2, True, [1, 2, 4], 0),
        (3, False, [], None),
        (4, False, [], None),
    ]
    clean_rows = drop_contaminated(docs, benchmark_df).collect()
    assert sorted((row["doc_id"], row["edits"]) for row in clean_rows) == [
        (1, "mine"),
        (3, "mine"),
        (4, "mine"),
    ]
    assert_clashing_columns_preserved(clean_rows)


def test_handles_empty_tables(spark):
    empty_benchmark_df = table(spark, [], ITEM_SCHEMA)
    assert to_sorted_tuples(
        flag_contaminated(
            create_documents_df(spark, [(1, "some text")]), empty_benchmark_df
        ),
        "contaminated",
    ) == [(False,)]
    assert (
        flag_contaminated(
            create_documents_df(spark, []), table(spark, [(1, "x" * 50)], ITEM_SCHEMA)
        ).collect()
        == []
    )


def test_plan_finds_benchmark_items_in_documents(spark, typical_dir):
    items = to_sorted_tuples(plans.read_corpus_table(spark, typical_dir, "benchmark"))
    docs = to_sorted_tuples(
        plans.read_corpus_table(spark, typical_dir), "doc_id", "text"
    )
    expected = [
        (
            doc_id,
            [
                item_id
                for item_id, item_text in items
                if item_text.lower() in text.lower()
            ],
        )
        for doc_id, text in docs
    ]
    assert (
        to_sorted_tuples(
            plans.benchmark_contamination(spark, typical_dir), "doc_id", "item_ids"
        )
        == expected
    )
