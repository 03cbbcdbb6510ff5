"""Plans that write binary messages and read them back."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wordtide.functions.stats import longest_word_agg, mean_length, word_length
from wordtide.jobs.publish import publish_file_lines, publish_pairs
from wordtide.operators.lengths import average_word_length, longest_word
from wordtide.operators.ranking import top_k
from wordtide.operators.records import record_lines, value_lines
from wordtide.operators.top_words import top_words_per_window
from wordtide.plans import sql
from wordtide.plans.one_off import new_run, new_topic
from wordtide.settings import DEFAULT_K
from wordtide.sinks import messages
from wordtide.sources import pairs
from wordtide.sources.tables import read_table
from wordtide.storage import new_folder
from wordtide.streaming.totals import keep_word_counts, word_counts_table


def records_from_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the outbox as the bounded ``(key, value)`` table that the publisher expects."""
    return pairs.records_from_pairs(spark, read_table(spark, data_dir, "outbox_pairs"))


RECORDS_FROM_PAIRS_SQL = "SELECT pair_key AS key, pair_value AS value FROM outbox_pairs"


def publish_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish every pair in the outbox, then read the messages back and return them hex-encoded."""
    topic = new_topic(spark)
    publish_pairs(spark, read_table(spark, data_dir, "outbox_pairs"), topic)
    return topic.read(spark).select(
        F.hex("record_key").alias("key_hex"), messages.value_hex()
    )


PUBLISH_RECORDS_SQL = f"SELECT {sql.long_hex('pair_key')} AS key_hex, hex(pair_value) AS value_hex FROM outbox_pairs"


def publish_text_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the text files line by line, then read the messages back and return counts and sizes per key."""
    topic = new_topic(spark)
    publish_file_lines(read_table(spark, data_dir, "text_files"), topic)
    value_size = F.octet_length("record_value").cast("long")
    return (
        topic.read(spark)
        .groupBy(F.hex("record_key").alias("key_hex"))
        .agg(
            F.count("*").alias("message_count"),
            F.sum(value_size).alias("value_bytes"),
            F.max(value_size).alias("max_value_bytes"),
        )
    )


PUBLISH_TEXT_LINES_SQL = f"""
SELECT {sql.long_hex("file_id")} AS key_hex, count(*) AS message_count,
       sum(strlen(line))::BIGINT AS value_bytes, max(strlen(line)) AS max_value_bytes
FROM {sql.FILE_LINES} GROUP BY ALL
"""


def publish_and_analyze(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the outbox, consume it as a stream, and return the top words, mean length and longest word.

    The keys are numbers whose bytes may decode as letters, so only the values are read as text.
    """
    topic = new_topic(spark)
    path = new_folder(spark, "word-counts")
    publish_pairs(spark, read_table(spark, data_dir, "outbox_pairs"), topic)
    keep_word_counts(
        value_lines(topic.read_stream(spark)), path, new_run(spark)
    ).awaitTermination()
    counts = word_counts_table(path).read(spark)
    overall_stats = F.struct(
        F.sum("cnt").alias("word_count"),
        mean_length(F.sum(word_length("word") * F.col("cnt")), F.sum("cnt")),
        longest_word_agg("word"),
    )
    return (
        top_k(counts, DEFAULT_K)
        .withColumn("overall", counts.agg(overall_stats).scalar())
        .select("word", "cnt", "rnk", "overall.*")
    )


_OUTBOX_WORDS = "(SELECT unnest(regexp_extract_all(pair_value, '[A-Za-z0-9_]+')) AS word FROM outbox_pairs)"

PUBLISH_AND_ANALYZE_SQL = f"""
SELECT *, (SELECT count(*) FROM {_OUTBOX_WORDS}) AS word_count,
       (SELECT sum(length(word))::DOUBLE / count(*) FROM {_OUTBOX_WORDS}) AS avg_length,
       (SELECT ({sql.LONGEST_WORD}).word FROM {_OUTBOX_WORDS}) AS longest_word
FROM {sql.top(f"(SELECT word, count(*) AS cnt FROM {_OUTBOX_WORDS} GROUP BY ALL)")}
"""


def with_constant_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean word length of the stored topic with the empty key used to publish all-time results."""
    return messages.with_constant_key(_mean_length(spark, data_dir)).select(
        "key", "avg_length"
    )


WITH_CONSTANT_KEY_SQL = f"SELECT '' AS key, avg_length FROM {sql.ALL_TIME_STATS}"


def write_word_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the top words of the stored topic, and return the keys and values as a plain consumer receives them."""
    return _write_and_read_back(
        messages.word_count_messages(top_words_per_window(read_table(spark, data_dir)))
    )


WRITE_WORD_COUNTS_SQL = f"SELECT word AS message_key, {sql.long_hex('cnt')} AS value_hex FROM {sql.window_top_k()}"


def write_longest_word(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the longest word of the stored topic, and return the message."""
    longest_df = longest_word(record_lines(read_table(spark, data_dir))).filter(
        F.col("longest_word").isNotNull()
    )
    return _write_and_read_back(messages.longest_word_messages(longest_df))


WRITE_LONGEST_WORD_SQL = f"SELECT '' AS message_key, hex(longest_word) AS value_hex FROM {sql.ALL_TIME_STATS}"


def write_average_length(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the mean word length of the stored topic, and return the message."""
    return _write_and_read_back(
        messages.average_length_messages(_mean_length(spark, data_dir))
    )


WRITE_AVERAGE_LENGTH_SQL = f"""
SELECT '' AS message_key, {sql.double_hex("avg_length")} AS value_hex FROM {sql.ALL_TIME_STATS}
"""


def _mean_length(spark: SparkSession, data_dir: str) -> DataFrame:
    return average_word_length(
        record_lines(read_table(spark, data_dir)), with_defaults=False
    )


def _write_and_read_back(messages_df: DataFrame) -> DataFrame:
    topic = new_topic(messages_df.sparkSession)
    topic.write(messages_df)
    return topic.read(messages_df.sparkSession).select(
        messages.message_key(), messages.value_hex()
    )
