"""Test the BPE automaton against sequential merges, and end-to-end tokenization against the tokenizers library."""

import hashlib
import os
import struct
import tracemalloc

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.corpus import (
    assert_clashing_columns_preserved,
    create_documents_df,
    random_words,
    with_clashing_columns,
)
from tests.support import to_sorted_tuples
from wordtide.llm import bpe, plans

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "  Hello,  World!? \n\n it's  DON'T i'll... 'sx x.'s 1234 3.14 ",
    "a<|endoftext|>b <|startoftext|> <|ENDOFTEXT|> end.<|endoftext|>\n",
    "ΟΔΟΣ İstanbul ǅ ŉ ß ẞ é ́x Å µ 漢字 😀👩‍👩‍👧 ͸ \U0001e4d0 </w> x</w>",
    "a\x00b \x1c\x1f \x85 \xa0x ᠎ ​   　﻿\ttab\r\n",
    "a" * 30_001 + " " + "ab" * 9_000 + "." * 999,
]


def apply_merges_sequentially(symbols, merges):
    for left, right, merged in merges:
        result = []
        for symbol in symbols:
            if symbol == right and result[-1:] == [left]:
                result[-1] = merged
            else:
                result.append(symbol)
        symbols = result
    return symbols


def tokenizer_path(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@given(
    st.lists(st.tuples(st.integers(0, 40), st.integers(0, 40)), max_size=25),
    st.lists(st.integers(0, 1), max_size=40),
)
@settings(deadline=None, max_examples=1000)
def test_automaton_matches_sequential_merges(pairs, symbols):
    merges = [
        (left % merged, right % merged, merged)
        for merged, (left, right) in enumerate(pairs, start=2)
    ]
    assert bpe.MergeAutomaton([0, 1], merges).tokens_of(
        symbols
    ) == apply_merges_sequentially(symbols, merges)


def test_rejects_merge_of_token_not_yet_defined():
    with pytest.raises(ValueError, match="made before"):
        bpe.MergeAutomaton([0, 1], [(3, 0, 2), (0, 1, 3)])


def test_tokenizer_has_small_memory_footprint_on_driver():
    tracemalloc.start()
    try:
        tokenizer = plans.load_corpus_tokenizer()
        allocated_bytes, _ = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert allocated_bytes < 300 * len(tokenizer.labels)


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_encode_and_decode_match_tokenizers_library_on_edge_cases(spark, dice, name):
    alphabet = [*map(chr, range(0x250)), *"   ...,,'''sstt"]
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS[:4],
        " ".join(random_words(dice, 20_000)),
    ]
    texts += ["".join(dice.choices(alphabet + [" "] * 150, k=2000)) for _ in range(30)]
    tokenizer = bpe.BpeTokenizer(tokenizer_path(name))
    reference = Tokenizer.from_file(tokenizer_path(name))
    docs = with_clashing_columns(
        create_documents_df(spark, [(None, text) for text in texts]),
        "token_ids",
        "decoded",
    )
    rows = bpe.decode(bpe.encode(docs.coalesce(2), tokenizer), tokenizer).collect()
    assert len(rows) == len(texts)
    for row in rows:
        assert (
            row["token_ids"]
            == reference.encode(row["text"] or "", add_special_tokens=False).ids
        )
        assert row["decoded"] == reference.decode(
            row["token_ids"], skip_special_tokens=False
        )
    assert_clashing_columns_preserved(rows)

    token_ids_df = spark.sql(
        "SELECT explode(array(NULL, array(), array(127, NULL, 999999, -1, 64))) AS token_ids"
    )
    expected = ["", "", reference.decode([127, 64])]
    assert [
        row["decoded"] for row in bpe.decode(token_ids_df, tokenizer).collect()
    ] == expected
    assert (
        bpe.decode(
            bpe.encode(create_documents_df(spark, []), tokenizer), tokenizer
        ).collect()
        == []
    )


def test_plan_digests_match_tokenizers_library(spark, typical_dir):
    reference = Tokenizer.from_file(tokenizer_path(plans.TOKENIZER_FILE))
    expected = []
    for doc_id, text in to_sorted_tuples(
        plans.read_corpus_table(spark, typical_dir), "doc_id", "text"
    ):
        ids = reference.encode(text or "", add_special_tokens=False).ids
        payloads = (
            struct.pack(f"<{len(ids)}I", *ids),
            reference.decode(ids, skip_special_tokens=False).encode(),
        )
        expected.append(
            (
                doc_id,
                len(ids),
                *(hashlib.sha256(payload).hexdigest() for payload in payloads),
            )
        )
    assert to_sorted_tuples(plans.bpe_round_trip(spark, typical_dir)) == expected
