"""Plans that stream a table through the jobs that update results incrementally."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wordtide.plans import sql
from wordtide.plans.one_off import (
    new_run,
    new_topic,
    stream_in_batches,
    stream_in_order,
    stream_in_place,
)
from wordtide.sinks.messages import (
    decode_average_length,
    decode_longest_word,
    message_key,
    value_hex,
)
from wordtide.storage import new_folder
from wordtide.streaming import running, sessions, sliding, totals
from wordtide.streaming.current_values import CurrentValues, keep_current_word_counts
from wordtide.streaming.site_history import SiteHistory, keep_site_history


def running_longest_word(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the running longest word, and return the last message."""
    output = new_topic(spark)
    running.publish_longest_word(
        stream_in_place(spark, data_dir), output, new_run(spark)
    ).awaitTermination()
    return decode_longest_word(output.read_last_batch(spark)).select(
        message_key(), "longest_word", value_hex()
    )


RUNNING_LONGEST_WORD_SQL = f"""
SELECT '' AS message_key, longest_word, hex(longest_word) AS value_hex FROM {sql.ALL_TIME_STATS}
"""


def running_average_length(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the running mean word length, and return the last message."""
    output = new_topic(spark)
    running.publish_average_length(
        stream_in_place(spark, data_dir), output, new_run(spark)
    ).awaitTermination()
    last_batch = decode_average_length(output.read_last_batch(spark))
    return last_batch.select(
        message_key(), "sum_length", "word_count", "avg_length", value_hex()
    )


RUNNING_AVERAGE_LENGTH_SQL = f"""
SELECT '' AS message_key, sum_length, word_count, avg_length, {sql.double_hex("avg_length")} AS value_hex
FROM {sql.ALL_TIME_STATS}
"""


def running_top_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain a leaderboard of the five most frequent words of all time, and return its final state."""
    path = new_folder(spark, "leaderboard")
    running.keep_leaderboard(
        stream_in_place(spark, data_dir), path, new_run(spark)
    ).awaitTermination()
    return running.leaderboard_table(path).read(spark)


RUNNING_TOP_WORDS_SQL = f"SELECT * FROM {sql.top(sql.WORD_COUNTS)}"


def running_stats_per_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain the running mean word length and longest word per sender."""
    path = new_folder(spark, "sender-stats")
    running.keep_sender_stats(
        stream_in_place(spark, data_dir), path, new_run(spark)
    ).awaitTermination()
    return running.sender_stats_table(path).read(spark)


RUNNING_STATS_PER_KEY_SQL = f"""
SELECT {sql.text("record_key")} AS key_text, sum(length(word))::BIGINT AS sum_length, count(*) AS word_count,
       {sql.mean()} AS avg_length, ({sql.LONGEST_WORD}).word AS longest_word
FROM {sql.VALUE_WORDS} GROUP BY key_text
"""


def running_results_by_minute(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the running mean word length and longest word as of each minute that contains words."""
    path = new_folder(spark, "minute-history")
    with stream_in_order(spark, data_dir) as records:
        running.keep_minute_history(records, path, new_run(spark)).awaitTermination()
    return running.minute_history(path).read(spark)


RUNNING_RESULTS_BY_MINUTE_SQL = f"""
WITH minutes AS (
    SELECT {sql.MINUTE} AS minute_start_ms, sum(length(word)) AS characters, count(*) AS words,
           {sql.LONGEST_WORD} AS best
    FROM {sql.WORDS} GROUP BY ALL)
SELECT minute_start_ms, (sum(characters) OVER so_far)::BIGINT AS sum_length,
       (sum(words) OVER so_far)::BIGINT AS word_count, {sql.mean()} AS avg_length,
       (min(best) OVER so_far).word AS longest_word
FROM minutes WINDOW so_far AS (ORDER BY minute_start_ms)
"""


def sliding_length_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean word length and longest word per one-minute window, sliding every five seconds."""
    path = new_folder(spark, "sliding-lengths")
    with stream_in_order(spark, data_dir) as records:
        sliding.store_sliding_length_stats(
            records, path, new_run(spark)
        ).awaitTermination()
    return sliding.sliding_lengths_log(path).read(spark)


SLIDING_LENGTH_STATS_SQL = f"""
SELECT pane_ms - back_ms AS window_start_ms, window_start_ms + 60000 AS window_end_ms,
       sum(length(word))::BIGINT AS sum_length, count(*) AS word_count, {sql.mean()} AS avg_length,
       ({sql.LONGEST_WORD}).word AS longest_word
FROM (SELECT {sql.start("arrival_ts", 5000)} AS pane_ms, unnest(range(0, 60000, 5000)) AS back_ms, word
      FROM {sql.WORDS})
GROUP BY window_start_ms
"""


def word_totals_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert each micro-batch into a table of word counts with first-seen and last-seen timestamps."""
    path = new_folder(spark, "word-totals")
    with stream_in_batches(spark, data_dir) as records:
        totals.keep_word_totals(records, path, new_run(spark)).awaitTermination()
    return totals.word_totals_table(path).read(spark)


WORD_TOTALS_UPSERT_SQL = f"""
SELECT word, count(*) AS cnt, {sql.millis("min(arrival_ts)")} AS first_seen_ms,
       {sql.millis("max(arrival_ts)")} AS last_seen_ms
FROM {sql.WORDS} GROUP BY word
"""


def current_word_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the numbered topic as upserts and deletes, and count the words in each key's current value."""
    path = new_folder(spark, "current-values")
    records = stream_in_place(spark, data_dir, "numbered_records")
    keep_current_word_counts(records, path, new_run(spark)).awaitTermination()
    return CurrentValues(path).counts.read(spark)


_CURRENT_RECORDS = """(
    FROM numbered_records WHERE octet_length(record_key) = 8
    QUALIFY row_number() OVER (
        PARTITION BY record_key ORDER BY arrival_ts DESC, partition_id DESC, record_offset DESC) = 1)"""

CURRENT_WORD_COUNTS_SQL = f"""
SELECT word, count(*) AS cnt, count(DISTINCT record_key) AS key_count
FROM {sql.record_words(_CURRENT_RECORDS, include_key=False)} GROUP BY word
"""


def running_site_length_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream collector reports, in any order, into a per-site history of the running mean word length."""
    path = new_folder(spark, "site-history")
    keep_site_history(
        stream_in_place(spark, data_dir, "shard_reports"), path, new_run(spark)
    ).awaitTermination()
    return SiteHistory(path).history.read(spark)


RUNNING_SITE_LENGTH_STATS_SQL = f"""
WITH minutes AS (
    SELECT site, {sql.start("period_ts", 60_000)} AS minute_start_ms, sum(sum_length) AS characters,
           sum(word_count) AS words
    FROM (SELECT DISTINCT * FROM shard_reports) GROUP BY ALL)
SELECT site, minute_start_ms, (sum(characters) OVER so_far)::BIGINT AS sum_length,
       (sum(words) OVER so_far)::BIGINT AS word_count, {sql.mean()} AS avg_length
FROM minutes WINDOW so_far AS (PARTITION BY site ORDER BY minute_start_ms)
"""


def key_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return word statistics per sender session, where a session ends after more than a minute of inactivity."""
    path = new_folder(spark, "sessions")
    with stream_in_order(spark, data_dir) as records:
        sessions.store_key_sessions(records, path, new_run(spark)).awaitTermination()
    return sessions.session_log(path).read(spark)


KEY_SESSIONS_SQL = f"""
WITH keyed AS (
    SELECT hex(record_key) AS key_hex, {sql.millis("arrival_ts")} AS ms, {sql.words("record_value")} AS list,
           ms - lag(ms) OVER (PARTITION BY record_key ORDER BY ms) AS gap_ms
    FROM topic_records WHERE record_key IS NOT NULL),
sessions AS (
    SELECT key_hex, min(ms) AS first_ms, max(ms) AS last_ms, count(*) AS row_count, flatten(list(list)) AS words
    FROM (SELECT *, count(*) FILTER (gap_ms > 60000) OVER (PARTITION BY key_hex ORDER BY ms) AS nth FROM keyed)
    GROUP BY key_hex, nth)
SELECT key_hex, first_ms, last_ms, row_count, len(words) AS word_count,
       {sql.mean("length(array_to_string(words, ''))")} AS avg_length,
       list_min([struct_pack(shortness := -length(word), word := word) FOR word IN words]).word AS longest_word
FROM sessions
"""
