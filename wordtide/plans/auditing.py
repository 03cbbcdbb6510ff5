"""Plans that audit the input topic, the manually maintained word lists and the published results."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wordtide.operators import audits, health
from wordtide.plans import sql
from wordtide.plans.one_off import new_run, new_topic, stream_in_order
from wordtide.sources.tables import RECORD_ORDER, read_table
from wordtide.streaming.top_words import publish_top_words


def audit_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report redeliveries, offset gaps, nulls, malformed text and out-of-order timestamps per text topic partition."""
    return health.audit_topic(read_table(spark, data_dir, "topic_records"))


TOPIC_AUDIT_SQL = f"""
WITH records AS (SELECT *, count(*) AS deliveries FROM topic_records GROUP BY ALL)
SELECT partition_id, sum(deliveries)::BIGINT AS row_count, count(*) AS record_count,
       min(record_offset) AS first_offset, max(record_offset) AS last_offset,
       last_offset - first_offset - record_count + 1 AS missing_offsets,
       count(*) FILTER (record_key IS NULL) AS null_keys, count(*) FILTER (record_value IS NULL) AS null_values,
       count(*) FILTER ({sql.MALFORMED_RECORD}) AS malformed_records,
       count(*) FILTER (event_ts IS NULL) AS unstamped_records,
       count(*) FILTER (event_ts < previous_ts) AS backward_steps
FROM (SELECT *, lag(event_ts IGNORE NULLS) OVER (PARTITION BY partition_id ORDER BY record_offset) AS previous_ts
      FROM records)
GROUP BY partition_id
"""


def idle_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find idle periods of at least ten seconds in each partition. These keep windows open and delay results."""
    return health.idle_periods(read_table(spark, data_dir, "topic_records"))


IDLE_PERIODS_SQL = f"""
WITH moments AS (
    SELECT DISTINCT partition_id, {sql.millis("arrival_ts")} AS ms, {sql.start("arrival_ts", 5000)} AS window_ms
    FROM topic_records)
SELECT partition_id, lag(ms) OVER in_time AS idle_from_ms, ms AS idle_until_ms,
       (window_ms - lag(window_ms) OVER in_time) // 5000 - 1 AS empty_windows
FROM moments WINDOW in_time AS (PARTITION BY partition_id ORDER BY ms)
QUALIFY idle_until_ms - idle_from_ms >= 10000
"""


def audit_listed_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count occurrences of each word list entry and report the reason when an entry has no effect."""
    return audits.audit_word_lists(
        read_table(spark, data_dir, "listed_words"), read_table(spark, data_dir)
    )


LISTED_WORDS_AUDIT_SQL = f"""
SELECT list_name, word, times_listed, coalesce(cnt, 0) AS cnt,
       CASE WHEN list_name IS NULL OR list_name NOT IN ('ignore', 'watch') THEN 'unknown_list'
            WHEN word IS NULL OR NOT regexp_full_match(word, '[A-Za-z0-9_]+') THEN 'not_one_word'
            WHEN word IN (SELECT word FROM listed_words WHERE list_name = 'ignore'
                          INTERSECT SELECT word FROM listed_words WHERE list_name = 'watch') THEN 'on_both_lists'
            WHEN counts.cnt IS NULL THEN 'never_seen' END AS problem
FROM (SELECT list_name, word, count(*) AS times_listed FROM listed_words GROUP BY ALL)
LEFT JOIN {sql.WORD_COUNTS} AS counts USING (word)
"""


def audit_published_top_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the top words and reconcile the messages against deduplicated records, as stored in an archive.

    Any differences show the effect of redeliveries on the rankings.
    """
    topic = new_topic(spark)
    with stream_in_order(spark, data_dir) as records:
        publish_top_words(records, topic, new_run(spark)).awaitTermination()
    deduped = (
        read_table(spark, data_dir, "topic_records")
        .select(*RECORD_ORDER, "record_key", "record_value")
        .distinct()
    )
    return audits.audit_published_top_words(topic.read(spark), deduped)


PUBLISHED_TOP_WORDS_AUDIT_SQL = f"""
WITH published AS {sql.window_top_k()},
due AS {sql.window_top_k(source=sql.record_words("(SELECT DISTINCT * FROM topic_records)"))}
SELECT window_start_ms, count(*) FILTER (published.cnt IS NULL) AS missing_words,
       count(*) FILTER (due.cnt IS NULL) AS extra_words, count(*) FILTER (published.cnt <> due.cnt) AS wrong_counts,
       0::BIGINT AS resent_messages
FROM published FULL JOIN due USING (window_start_ms, word) GROUP BY window_start_ms
"""
