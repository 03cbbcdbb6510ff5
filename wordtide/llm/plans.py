"""Plans that run each corpus operator with its production settings on the full tables in a data directory.

A plan takes ``(spark, data_dir)``. The tables are ``documents`` (doc_id, text, lang, source, n_chars), ``labels``
(doc_id, quality, toxic), ``benchmark`` (item_id, text) and ``pages`` (page_id, url, html). Where DuckDB can reproduce
a result or its exact columns, the reference SQL is defined next to the plan.
"""

from __future__ import annotations

import hashlib
import os

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wordtide.llm import bpe, warc
from wordtide.llm.arrays import map_texts
from wordtide.llm.decontamination import flag_contaminated
from wordtide.llm.learning import is_held_out
from wordtide.llm.near_duplicates import near_duplicate_groups
from wordtide.llm.quality_classifier import fit_quality_model, score_quality
from wordtide.llm.quality_rules import flag_outliers, with_text_statistics
from wordtide.llm.repeated_passages import remove_repeated_spans
from wordtide.llm.sharding import shard_documents
from wordtide.llm.toxicity import fit_severity_model, score_severity
from wordtide.sources.tables import table_path
from wordtide.storage import new_folder, scratch_folder

TOKENIZER_FILE = "word_bpe_49k.json"
SHARD_COUNT = 40


def read_corpus_table(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def load_corpus_tokenizer(tokenizer_dir: str | None = None) -> bpe.BpeTokenizer:
    """Load the production tokenizer from ``tokenizer_dir``, or else from the ``TOKENIZER_DIR`` environment variable."""
    return bpe.BpeTokenizer(
        os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    )


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove passages of 50 or more words that occur in an earlier document, and report what was removed."""
    return remove_repeated_spans(
        read_corpus_table(spark, data_dir).select("doc_id", "text")
    )


def quality_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text statistics, distance from its language and source model, and ``kept`` flag."""
    docs = read_corpus_table(spark, data_dir).select("doc_id", "text", "lang", "source")
    count_cols = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    flagged = flag_outliers(with_text_statistics(docs).drop("text"))
    return flagged.select("doc_id", *count_cols, "base_failed", "kept", "distance")


TEXT_STATISTICS_SQL = r"""
WITH split AS (
    SELECT row_number() OVER () AS n, doc_id, coalesce(text, '') AS body,
           regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words,
           [line FOR line IN string_split(body, chr(10)) IF regexp_matches(line, '[^\x20\x09-\x0D]')] AS lines
    FROM documents),
placed AS (SELECT n, unnest(words) AS word, unnest(range(len(words))) AS start FROM split),
windows AS (
    SELECT n, start, list(word) OVER (PARTITION BY n ORDER BY start ROWS BETWEEN CURRENT ROW AND 7 FOLLOWING) AS eight
    FROM placed),
repeated AS (SELECT n, start FROM windows WHERE len(eight) = 8 QUALIFY count(*) OVER (PARTITION BY n, eight) > 1),
covered AS (SELECT n, count(DISTINCT start + step) AS repeats FROM repeated, range(8) AS steps(step) GROUP BY n)
SELECT doc_id, len(words) AS n_words, length(regexp_replace(body, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
       len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols, len(lines) - len(list_distinct(lines)) AS n_dup_lines,
       coalesce(repeats, 0) AS n_repeat_words, n_words < 20 OR 100 * n_repeat_words > 30 * n_words AS base_failed
FROM split LEFT JOIN covered USING (n)
"""


def jaccard_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate group, using a Jaccard threshold of 0.8 over five-word shingles."""
    return near_duplicate_groups(read_corpus_table(spark, data_dir))


def warc_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the pages to WARC archives, make the archives seekable, and read each record back through the index."""
    seekable_dir = new_folder(spark, "warc")
    with scratch_folder(spark, "monolithic") as monolithic_dir:
        warc.write_archives(read_corpus_table(spark, data_dir, "pages"), monolithic_dir)
        warc.normalise_archives(spark, monolithic_dir, seekable_dir)
    return warc.resolve_revisits(
        warc.read_records(warc.read_index(spark, seekable_dir), seekable_dir)
    )


WARC_ROUND_TRIP_SQL = """
WITH payloads AS (
    SELECT page_id, strlen(coalesce(html, '')) AS payload_bytes, sha256(coalesce(html, '')) AS payload_digest,
           CASE WHEN payload_bytes >= 100 THEN min(page_id) OVER (PARTITION BY html) END AS first_page
    FROM pages)
SELECT page_id, payload_bytes, payload_digest,
       if(nullif(first_page, page_id) IS NULL, 'response', 'revisit') AS record_type,
       nullif(first_page, page_id) AS refers_to
FROM payloads
"""


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and the SHA-256 digests of its token ids and decoded text."""

    def hash_token_ids(token_ids: pa.Array) -> pa.Array:
        return pa.array(
            [
                hashlib.sha256(ids.values.to_numpy().astype("<u4")).hexdigest()
                for ids in token_ids
            ]
        )

    tokenizer = load_corpus_tokenizer()
    encoded = bpe.encode(
        read_corpus_table(spark, data_dir).select("doc_id", "text"), tokenizer
    ).drop("text")
    return bpe.decode(encoded, tokenizer).select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        map_texts("token_ids", hash_token_ids, "string").alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality with a model trained without the ``held_out`` third of the labels."""
    docs = read_corpus_table(spark, data_dir).select("doc_id", "text")
    model = fit_quality_model(
        docs, read_corpus_table(spark, data_dir, "labels").filter(~is_held_out())
    )
    predicted = (F.col("score") >= 0.5).cast("int").alias("predicted")
    held_out = is_held_out().alias("held_out")
    return score_quality(docs, model).select(
        "doc_id", held_out, "score", predicted, "n_passages", "top_passage"
    )


def toxicity_severity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Grade each document's toxicity from 0 to 3. The labels are binary, so the three toxic grades are derived."""
    docs = read_corpus_table(spark, data_dir).select("doc_id", "text")
    train_labels = read_corpus_table(spark, data_dir, "labels").filter(~is_held_out())
    scored = score_severity(
        docs, fit_severity_model(docs, train_labels, "toxic", split_toxic=3)
    )
    toxic = (F.col("grade") > 0).alias("toxic")
    held_out = is_held_out().alias("held_out")
    return scored.select(
        "doc_id", toxic, "toxic_score", "expected_severity", "grade", held_out
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's contamination flag, matching benchmark item ids and minimum edit distance."""
    docs = read_corpus_table(spark, data_dir).select("doc_id", "text")
    return flag_contaminated(
        docs, read_corpus_table(spark, data_dir, "benchmark")
    ).drop("text")


def balanced_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents to 40 shards of nearly equal byte size, co-locating identical texts where they fit."""
    sharded = shard_documents(
        read_corpus_table(spark, data_dir), SHARD_COUNT, slack=0.0
    )
    strategy = F.lit("bytes").alias("law")
    grown_shard = F.lit(None).cast("int").alias("grown_shard")
    return sharded.select(
        "doc_id", "size", "text_crc32", strategy, "shard", "slot", grown_shard
    )
