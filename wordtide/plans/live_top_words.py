"""Plans that replay the text topic through the windowed streaming jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wordtide.functions.wire import decode_number_header
from wordtide.operators.words import IGNORE_LIST, WATCH_LIST, get_list_entries
from wordtide.plans import sql
from wordtide.plans.one_off import (
    STAMPED_TEXT_COLUMNS,
    new_run,
    new_topic,
    stream_in_order,
    stream_in_place,
    streams_in_step,
)
from wordtide.settings import DEFAULT_WINDOW_SECONDS
from wordtide.sinks.messages import decode_word_counts, message_key, value_hex
from wordtide.sources.tables import RECORD_SCHEMA, read_table
from wordtide.sources.topics import FolderTopic
from wordtide.storage import new_folder
from wordtide.streaming import top_words, totals
from wordtide.streaming.combined import AnalyticsOutputs, publish_all_analytics
from wordtide.streaming.corrections import CorrectedTopWords, keep_corrected_top_words
from wordtide.streaming.repeats import publish_top_words_without_repeats
from wordtide.streaming.run import StreamRun, await_all
from wordtide.streaming.sliding import publish_sliding_top_words
from wordtide.streaming.two_topics import publish_top_words_of_two_topics
from wordtide.streaming.wall_clock import stop_when_quiet, with_processing_time
from wordtide.streaming.watched import publish_watched_word_counts

_LIST = ("window_start_ms", "word", "cnt", "rnk")
_BOUNDED_LIST = ("window_start_ms", "window_end_ms", "word", "cnt", "rnk")


def top_words_per_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the five most frequent words per five-second arrival-time window, and return the messages."""
    output = new_topic(spark)
    with stream_in_order(spark, data_dir) as records:
        top_words.publish_top_words(records, output, new_run(spark)).awaitTermination()
    return decode_word_counts(output.read(spark)).select(*_BOUNDED_LIST, value_hex())


TOP_WORDS_PER_WINDOW_SQL = f"""
SELECT window_start_ms, window_start_ms + 5000 AS window_end_ms, word, cnt, rnk, {sql.long_hex("cnt")} AS value_hex
FROM {sql.window_top_k()}
"""


def top_words_wall_clock(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the top words per five-second processing-time window until the topic is idle.

    There is no end-of-input marker: the last window closes as processing time advances.
    """
    output = new_topic(spark)
    records = with_processing_time(stream_in_place(spark, data_dir))
    query = top_words.publish_top_words(
        records, output, StreamRun(new_folder(spark, "checkpoint"), in_order=True)
    )
    stop_when_quiet(query, DEFAULT_WINDOW_SECONDS)
    return decode_word_counts(output.read(spark)).select(*_BOUNDED_LIST, value_hex())


def all_analytics_one_read(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish to three topics from one read, and return all top words and each running aggregate's last message."""
    folder = new_folder(spark, "topics")
    outputs = AnalyticsOutputs.named(lambda name: FolderTopic(f"{folder}/{name}"))
    with stream_in_order(spark, data_dir) as records:
        publish_all_analytics(records, outputs, new_run(spark)).awaitTermination()
    return (
        outputs.top_words.read(spark)
        .unionByName(outputs.longest_word.read_last_batch(spark))
        .unionByName(outputs.average_length.read_last_batch(spark))
        .select(
            F.col("topic").alias("output_topic"),
            decode_number_header("window_start_ms"),
            message_key(),
            value_hex(),
        )
    )


ALL_ANALYTICS_ONE_READ_SQL = f"""
SELECT 'topK' AS output_topic, window_start_ms, word AS message_key, {sql.long_hex("cnt")} AS value_hex
FROM {sql.window_top_k()}
UNION ALL SELECT 'maxWordLength', NULL, '', hex(longest_word) FROM {sql.ALL_TIME_STATS}
UNION ALL SELECT 'averageWordLength', NULL, '', {sql.double_hex("avg_length")} FROM {sql.ALL_TIME_STATS}
"""


def closed_window_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count words per event-time window, dropping records that arrive after their window has ended."""
    path = new_folder(spark, "closed-windows")
    with stream_in_order(spark, data_dir, STAMPED_TEXT_COLUMNS) as records:
        top_words.store_closed_window_counts(
            records, path, new_run(spark)
        ).awaitTermination()
    return top_words.closed_counts_log(path).read(spark)


CLOSED_WINDOW_COUNTS_SQL = (
    f"SELECT * FROM {sql.window_counts('event_ts', sql.ON_TIME_WORDS)}"
)


def top_words_event_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top words per event-time window, with 30 seconds of allowed lateness.

    Records whose event time is more than a minute ahead of their arrival time are rejected.
    """
    output = new_topic(spark)
    quarantine_path = new_folder(spark, "set-aside")
    with stream_in_order(spark, data_dir, RECORD_SCHEMA) as records:
        await_all(
            top_words.publish_top_words_by_sender_time(
                records, output, new_run(spark), set_aside_path=quarantine_path
            )
        )
    return decode_word_counts(output.read(spark)).select(*_LIST)


_ADMITTED = f"topic_records WHERE {sql.OVERDUE_MS} < 30000 AND epoch_us(event_ts) - epoch_us(arrival_ts) <= 60000000"

TOP_WORDS_EVENT_TIME_SQL = (
    f"SELECT * FROM {sql.window_top_k('event_ts', sql.record_words(_ADMITTED))}"
)


def top_words_late_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each window's initially published top words with the ranking corrected for late records."""
    path = new_folder(spark, "corrections")
    with stream_in_order(spark, data_dir, STAMPED_TEXT_COLUMNS) as records:
        keep_corrected_top_words(records, path, new_run(spark)).awaitTermination()
    return CorrectedTopWords(path).compare(spark)


TOP_WORDS_LATE_CORRECTIONS_SQL = f"""
WITH early AS {sql.window_top_k("event_ts", sql.ON_TIME_WORDS)},
whole AS {sql.window_top_k("event_ts", sql.TIMESTAMPED_WORDS)}
SELECT window_start_ms, word, early.cnt AS first_cnt, early.rnk AS first_rnk,
       whole.cnt AS final_cnt, whole.rnk AS final_rnk
FROM early FULL JOIN whole USING (window_start_ms, word)
"""


def top_words_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top words per window after deduplicating redeliveries and any retries sent within a minute."""
    output = new_topic(spark)
    with stream_in_order(spark, data_dir, STAMPED_TEXT_COLUMNS) as records:
        publish_top_words_without_repeats(
            records, output, new_run(spark)
        ).awaitTermination()
    return decode_word_counts(output.read(spark)).select(*_LIST)


_WITHOUT_REPEATS = """(
    FROM (SELECT DISTINCT record_key, record_value, event_ts, arrival_ts FROM topic_records)
    WINDOW copies AS (PARTITION BY record_key, record_value, event_ts ORDER BY arrival_ts)
    QUALIFY coalesce(epoch_us(arrival_ts) - lag(epoch_us(arrival_ts)) OVER copies > 60000000, true))"""

TOP_WORDS_WITHOUT_REPEATS_SQL = (
    f"SELECT * FROM {sql.window_top_k(source=sql.record_words(_WITHOUT_REPEATS))}"
)


def sliding_top_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five most frequent words per one-minute window, sliding every five seconds."""
    output = new_topic(spark)
    with stream_in_order(spark, data_dir) as records:
        publish_sliding_top_words(records, output, new_run(spark)).awaitTermination()
    return decode_word_counts(output.read(spark)).select(*_BOUNDED_LIST)


_SLIDING_COUNTS = f"""(
    SELECT pane_ms - back_ms AS window_start_ms, window_start_ms + 60000 AS window_end_ms, word, count(*) AS cnt
    FROM (SELECT {sql.start("arrival_ts", 5000)} AS pane_ms, unnest(range(0, 60000, 5000)) AS back_ms, word
          FROM {sql.WORDS})
    GROUP BY window_start_ms, word)"""

SLIDING_TOP_WORDS_SQL = f"SELECT * FROM {sql.top(_SLIDING_COUNTS, 'window_start_ms')}"


def top_words_ignoring_listed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top words per window, excluding the stop words on the ``ignore`` list.

    These words would otherwise dominate most windows.
    """
    output = new_topic(spark)
    stop_words = get_list_entries(
        read_table(spark, data_dir, "listed_words"), IGNORE_LIST
    )
    with stream_in_order(spark, data_dir) as records:
        top_words.publish_top_words(
            records, output, new_run(spark), ignored=stop_words
        ).awaitTermination()
    return decode_word_counts(output.read(spark)).select(*_LIST)


_NOT_IGNORED = (
    f"{sql.WORDS} ANTI JOIN (FROM listed_words WHERE list_name = 'ignore') USING (word)"
)

TOP_WORDS_IGNORING_LISTED_SQL = f"SELECT * FROM {sql.window_top_k(source=_NOT_IGNORED)}"


def watched_word_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish per-minute counts for each word on the ``watch`` list, and return the messages."""
    output = new_topic(spark)
    watched_words = get_list_entries(
        read_table(spark, data_dir, "listed_words"), WATCH_LIST
    )
    with stream_in_order(spark, data_dir) as records:
        publish_watched_word_counts(
            records, output, new_run(spark), watched=watched_words
        ).awaitTermination()
    return decode_word_counts(output.read(spark)).select(
        "window_start_ms", "window_end_ms", "word", "cnt"
    )


WATCHED_WORD_COUNTS_SQL = f"""
SELECT minute_start_ms AS window_start_ms, minute_start_ms + 60000 AS window_end_ms, word, cnt
FROM {sql.MINUTE_COUNTS} SEMI JOIN (FROM listed_words WHERE list_name = 'watch') USING (word)
"""


def top_words_two_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top words per window over the union of the text topic and the numbered topic."""
    output = new_topic(spark)
    with streams_in_step(spark, data_dir, "topic_records", "numbered_records") as (
        text,
        numbered,
    ):
        publish_top_words_of_two_topics(
            text, output, new_run(spark), numbered_records=numbered
        ).awaitTermination()
    published = decode_word_counts(output.read(spark))
    return published.select(
        "window_start_ms", "word", "cnt", decode_number_header("numbered_cnt"), "rnk"
    )


_TWO_TOPIC_COUNTS = f"""(
    SELECT {sql.start("arrival_ts", 5000)} AS window_start_ms, word, count(*) AS cnt,
           count(*) FILTER (numbered) AS numbered_cnt
    FROM (SELECT arrival_ts, word, false AS numbered FROM {sql.WORDS}
          UNION ALL SELECT arrival_ts, word, true FROM {sql.record_words("numbered_records", include_key=False)})
    GROUP BY ALL)"""

TOP_WORDS_TWO_TOPICS_SQL = (
    f"SELECT * FROM {sql.top(_TWO_TOPIC_COUNTS, 'window_start_ms')}"
)


def latest_top_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the top words, then consume the messages into a table of each word's latest published count."""
    topic = new_topic(spark)
    path = new_folder(spark, "latest-counts")
    with stream_in_order(spark, data_dir) as records:
        top_words.publish_top_words(records, topic, new_run(spark)).awaitTermination()
    totals.keep_latest_top_counts(
        topic.read_stream(spark), path, new_run(spark)
    ).awaitTermination()
    return totals.latest_counts_table(path).read(spark)


LATEST_TOP_COUNTS_SQL = f"""
SELECT word, arg_max(cnt, window_start_ms) AS cnt, max(window_start_ms) AS last_window_start_ms,
       count(*) AS times_published
FROM {sql.window_top_k()} GROUP BY word
"""
