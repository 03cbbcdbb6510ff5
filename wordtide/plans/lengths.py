"""Plans that compute word length and vocabulary statistics over stored tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wordtide.functions.text import concat_raw_text
from wordtide.operators import lengths, vocabulary
from wordtide.plans import sql
from wordtide.sources.tables import read_table
from wordtide.storage import materialize, new_folder

_DOCUMENT_WORDS = """(
    SELECT unnest(regexp_extract_all(concat(source, ' ', text), '[A-Za-z0-9_]+')) AS word FROM documents)"""


def _document_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one line per document, with its source as the key and its text as the value."""
    return read_table(spark, data_dir, "documents").select(
        concat_raw_text("source", "text").alias("line")
    )


def longest_word(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the longest word in the documents."""
    return lengths.longest_word(_document_lines(spark, data_dir))


LONGEST_WORD_SQL = f"""
SELECT ({sql.LONGEST_WORD}).word AS longest_word, length(longest_word) AS word_length FROM {_DOCUMENT_WORDS}
"""


def average_word_length(
    spark: SparkSession, data_dir: str, with_defaults: bool = True
) -> DataFrame:
    """Return the mean word length of the documents.

    If there are no words, the result is NaN, or an empty DataFrame when ``with_defaults`` is false.
    """
    return lengths.average_word_length(
        _document_lines(spark, data_dir), with_defaults=with_defaults
    )


AVERAGE_WORD_LENGTH_SQL = f"""
SELECT coalesce(sum(length(word)), 0)::BIGINT AS sum_length, count(*) AS word_count, {sql.mean()} AS avg_length
FROM {_DOCUMENT_WORDS}
"""


def merge_length_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the collectors' length counters into weighted means per site and overall."""
    return lengths.site_length_stats(read_table(spark, data_dir, "shard_reports"))


MERGE_LENGTH_STATS_SQL = f"""
SELECT *, {sql.mean()} AS avg_length
FROM (SELECT if(grouping(site) = 0, 'site', 'all') AS grain, site, count(*) AS report_count,
             coalesce(sum(sum_length), 0)::BIGINT AS sum_length, coalesce(sum(word_count), 0)::BIGINT AS word_count
      FROM (SELECT DISTINCT * FROM shard_reports) GROUP BY ROLLUP (site))
"""


def length_stats_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialize per-minute length counters and roll them up into hourly, daily and all-time means."""
    counters = lengths.minute_length_counters(read_table(spark, data_dir))
    return lengths.roll_up_length_counters(
        materialize(counters, new_folder(spark, "minute-counters"))
    )


LENGTH_STATS_ROLLUP_SQL = f"""
WITH split AS (SELECT arrival_ts, {sql.words("record_key")} || {sql.words("record_value")} AS list FROM topic_records),
counted AS (SELECT arrival_ts, length(array_to_string(list, '')) AS characters, len(list) AS words FROM split)
SELECT *, {sql.mean()} AS avg_length
FROM (SELECT grain, {sql.start("arrival_ts", "grain_ms")} AS period_start_ms,
             coalesce(sum(characters), 0)::BIGINT AS sum_length, sum(words)::BIGINT AS word_count
      FROM {sql.per_grain("counted")} GROUP BY ALL
      UNION ALL SELECT 'all', NULL, coalesce(sum(characters), 0)::BIGINT, coalesce(sum(words), 0)::BIGINT FROM counted)
"""


def running_aggregate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cumulative word statistics as of each stored record."""
    return lengths.running_aggregate(read_table(spark, data_dir))


_RECORD_STATS = f"""(
    SELECT arrival_ts, partition_id, record_offset, sum(length(word)) AS characters, count(*) AS words,
           {sql.LONGEST_WORD} AS best
    FROM {sql.WORDS} GROUP BY ALL)"""

RUNNING_AGGREGATE_SQL = f"""
SELECT partition_id, record_offset, (sum(characters) OVER so_far)::BIGINT AS sum_length,
       (sum(words) OVER so_far)::BIGINT AS word_count, {sql.mean()} AS avg_length,
       max(length(best.word)) OVER so_far AS longest_length
FROM {_RECORD_STATS} WINDOW so_far AS (ORDER BY arrival_ts, partition_id, record_offset)
"""


def longest_word_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each change to the running longest word, with the record that caused it."""
    return lengths.longest_word_changes(read_table(spark, data_dir))


LONGEST_WORD_CHANGES_SQL = f"""
SELECT partition_id, record_offset, {sql.millis("arrival_ts")} AS arrival_ms, best.word AS longest_word,
       length(best.word) AS word_length, (min(best) OVER earlier).word AS previous_word
FROM {_RECORD_STATS}
WINDOW earlier AS (ORDER BY arrival_ts, partition_id, record_offset ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
QUALIFY previous_word IS NULL OR best < min(best) OVER earlier
"""


def longest_words_ranked(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five longest distinct words per minute, so that an early outlier does not mask later long words."""
    return lengths.longest_words_per_minute(read_table(spark, data_dir))


LONGEST_WORDS_RANKED_SQL = f"""
SELECT minute_start_ms, word, length(word) AS word_length, cnt, rnk
FROM {sql.top(sql.MINUTE_COUNTS, "minute_start_ms", "length(word) DESC, word")}
"""


def word_length_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the full distribution of word lengths."""
    return lengths.word_length_histogram(read_table(spark, data_dir))


WORD_LENGTH_HISTOGRAM_SQL = f"""
SELECT *, sum(word_count) OVER (ORDER BY word_length) / sum(word_count) OVER () AS cumulative_share
FROM (SELECT length(word) AS word_length, count(*) AS word_count, count(DISTINCT word) AS distinct_words
      FROM {sql.WORDS} GROUP BY ALL)
"""


def window_word_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the volume, vocabulary size, mean word length and longest word per five-second window."""
    return lengths.window_word_stats(read_table(spark, data_dir))


WINDOW_WORD_STATS_SQL = f"""
WITH windows AS (
    SELECT {sql.start("arrival_ts", 5000)} AS window_start_ms, count(*) AS row_count FROM topic_records GROUP BY ALL)
SELECT window_start_ms, window_start_ms + 5000 AS window_end_ms, row_count,
       coalesce(sum(cnt), 0)::BIGINT AS word_count, count(word) AS distinct_words,
       {sql.mean("sum(cnt * length(word))")} AS avg_length, ({sql.LONGEST_WORD}).word AS longest_word
FROM windows LEFT JOIN {sql.window_counts()} USING (window_start_ms) GROUP BY window_start_ms, row_count
"""


def file_word_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each text file's line count, word count, mean word length, most frequent word and longest word."""
    return lengths.file_word_stats(read_table(spark, data_dir, "text_files"))


FILE_WORD_STATS_SQL = f"""
WITH lines AS (SELECT file_id, count(*) AS lines FROM {sql.FILE_LINES} GROUP BY ALL),
counts AS (
    SELECT file_id, word, count(*) AS cnt
    FROM (SELECT file_id, unnest({sql.words("file_bytes")}) AS word FROM text_files) GROUP BY ALL)
SELECT file_id, coalesce(max(lines), 0) AS line_count, coalesce(sum(cnt), 0)::BIGINT AS word_count,
       {sql.mean("sum(cnt * length(word))")} AS avg_length, first(word ORDER BY cnt DESC, word) AS top_word,
       ({sql.LONGEST_WORD}).word AS longest_word
FROM text_files LEFT JOIN lines USING (file_id) LEFT JOIN counts USING (file_id) GROUP BY file_id
"""


def vocabulary_ranked(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the vocabulary by frequency, with the cumulative share of the text covered at each rank."""
    return vocabulary.rank_vocabulary(read_table(spark, data_dir))


VOCABULARY_RANKED_SQL = f"""
SELECT word, cnt, row_number() OVER ranking AS rnk, (sum(cnt) OVER ranking)::BIGINT AS cumulative_cnt,
       cumulative_cnt / sum(cnt) OVER () AS coverage
FROM {sql.WORD_COUNTS} WINDOW ranking AS (ORDER BY cnt DESC, word)
"""


def vocabulary_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of new words and the cumulative vocabulary size per minute."""
    return vocabulary.vocabulary_growth(read_table(spark, data_dir))


VOCABULARY_GROWTH_SQL = f"""
WITH sightings AS (SELECT *, min(minute_start_ms) OVER (PARTITION BY word) AS debut_ms FROM {sql.MINUTE_COUNTS})
SELECT *, (sum(new_words) OVER (ORDER BY minute_start_ms))::BIGINT AS vocabulary_size
FROM (SELECT minute_start_ms, count(*) AS distinct_words, count(*) FILTER (debut_ms = minute_start_ms) AS new_words
      FROM sightings GROUP BY minute_start_ms)
"""
