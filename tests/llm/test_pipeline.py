"""Test that every pipeline stage is applied and handles edge-case rows."""

import os

import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from tests.llm.corpus import (
    assert_clashing_columns_preserved,
    create_documents_df,
    replace_random_words,
    random_words,
    table,
    with_clashing_columns,
)
from tests.support import to_sorted_tuples
from wordtide.llm.plans import TOKENIZER_FILE


def write_pipeline_inputs(spark, tmp_path, rows, benchmark_words):
    with_clashing_columns(create_documents_df(spark, rows), "n_words").write.parquet(
        str(tmp_path / "documents.parquet")
    )
    table(
        spark, [(0, " ".join(benchmark_words))], "item_id long, text string"
    ).write.parquet(str(tmp_path / "benchmark.parquet"))
    return str(tmp_path)


def test_removes_injected_defects_and_encodes_clean_documents_intact(
    spark, dice, tmp_path
):
    clean_docs = {
        doc_id: random_words(dice, dice.randint(150, 250)) for doc_id in range(60)
    } | {60: random_words(dice, 30_000)}
    benchmark_words = random_words(dice, 30)
    original_words = random_words(dice, 200)
    dirty_docs = {
        100: [f"{word}###" for word in random_words(dice, 200)],
        101: clean_docs[0],
        102: replace_random_words(dice, clean_docs[1], 2),
        103: original_words[:100] + clean_docs[2][20:90] + original_words[100:],
        104: random_words(dice, 100) + benchmark_words,
        105: clean_docs[3][:100],
    }
    null_id_words = random_words(dice, 100)
    rows = [
        *clean_docs.items(),
        *dirty_docs.items(),
        (4, clean_docs[4]),
        (None, null_id_words),
        (106, None),
        (107, ""),
    ]
    result = corpus_pipeline.run(
        spark, write_pipeline_inputs(spark, tmp_path, rows, benchmark_words)
    ).collect()
    reference = Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    )
    expected_texts = {
        doc_id: " ".join(words)
        for doc_id, words in (
            clean_docs | {103: original_words, None: null_id_words}
        ).items()
    }
    assert len(result) == len(expected_texts)
    for row in result:
        assert (
            row["token_ids"]
            == reference.encode(
                expected_texts[row["doc_id"]], add_special_tokens=False
            ).ids
        )
        assert (row["n_chars"], row["n_words"]) == (
            len(expected_texts[row["doc_id"]]),
            "mine",
        )
    assert_clashing_columns_preserved(result)


@pytest.mark.parametrize(
    ("stage", "kept"),
    [
        (corpus_pipeline.filter_quality, [3, 3]),
        (corpus_pipeline.remove_near_duplicates, [None, 1, 2, 3]),
        (corpus_pipeline.remove_repeated_passages, [None, 1, 2, 3, 3]),
        (corpus_pipeline.remove_benchmark_text, [None, 1, 2, 3, 3]),
        (corpus_pipeline.encode_tokens, [None, 1, 2, 3, 3]),
    ],
)
def test_each_stage_handles_edge_case_rows_in_isolation(
    spark, dice, tmp_path, stage, kept
):
    rows = [
        (None, None, None, None),
        (1, ""),
        (2, " \n"),
        *[(3, random_words(dice, 60), None, None)] * 2,
    ]
    input_dir = write_pipeline_inputs(spark, tmp_path, rows, random_words(dice, 30))
    docs = spark.read.parquet(f"{input_dir}/documents.parquet")
    result_df = stage(spark, docs, input_dir)
    assert to_sorted_tuples(result_df, "doc_id") == [(doc_id,) for doc_id in kept]
    assert result_df.dtypes == docs.dtypes or stage is corpus_pipeline.encode_tokens


def test_empty_corpus_produces_empty_output(spark, dice, tmp_path):
    assert (
        corpus_pipeline.run(
            spark, write_pipeline_inputs(spark, tmp_path, [], random_words(dice, 30))
        ).collect()
        == []
    )
