"""Corpus preprocessing pipeline: quality filtering, deduplication, benchmark decontamination and tokenization.

Every stage takes ``(spark, docs, sf_dir)``, where ``docs`` is the previous stage's output and ``sf_dir`` is the input
table directory. All stages but the last preserve the columns of ``docs``, including extra ones. Every stage accepts
an empty DataFrame and documents how it handles nulls and duplicate rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wordtide.llm import bpe
from wordtide.llm.decontamination import drop_contaminated
from wordtide.llm.near_duplicates import drop_near_duplicates
from wordtide.llm.plans import load_corpus_tokenizer, read_corpus_table
from wordtide.llm.quality_rules import drop_low_quality
from wordtide.llm.repeated_passages import remove_repeated_spans
from wordtide.llm.rows import unpack_rows
from wordtide.storage import materialize, scratch_tables


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop null, short and repetitive texts, and outliers per language and source. Duplicates get the same result."""
    return drop_low_quality(docs)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row, with the smallest id, per group of exact or near duplicates. Rows without words are all kept."""
    return drop_near_duplicates(docs)


def remove_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove passages that occur in an earlier document, recompute ``n_chars`` and drop documents left with no words.

    Rows with nothing to remove, such as those with a null text or id, pass through unchanged.
    """
    deduped_df = remove_repeated_spans(
        docs.select("doc_id", "text", F.struct("*").alias("row"))
    )
    is_unchanged = F.col("n_cut_words") == 0
    n_chars = F.when(is_unchanged, F.col("row.n_chars")).otherwise(F.length("text"))
    retained_df = deduped_df.filter(
        is_unchanged | (F.col("n_cut_words") < F.col("n_words"))
    )
    return unpack_rows(retained_df, {"text": F.col("text"), "n_chars": n_chars})


def remove_benchmark_text(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop every row that contains a passage from the ``benchmark`` table. Null and empty texts are kept."""
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each row's text with its ``token_ids`` and their count, ``n_tokens``. A null text yields no tokens."""
    encoded_df = bpe.encode(docs, load_corpus_tokenizer()).drop("text")
    return encoded_df.withColumn("n_tokens", F.size("token_ids").cast("long"))


STAGES = [
    ("quality_rules", filter_quality),
    ("jaccard_join", remove_near_duplicates),
    ("substring_dedup", remove_repeated_passages),
    ("benchmark_decontamination", remove_benchmark_text),
    ("bpe_encoding", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each result to shared storage for the next stage to read."""
    *cleaning_stages, (_, final_stage) = STAGES
    docs = read_corpus_table(spark, sf_dir)
    with scratch_tables(spark, "corpus") as store:
        for _, stage in cleaning_stages:
            docs = store(stage(spark, docs, sf_dir))
        return materialize(final_stage(spark, docs, sf_dir))
