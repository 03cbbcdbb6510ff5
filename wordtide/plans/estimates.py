"""Plans that compute estimates from compact sketches of the text topic, within documented error bounds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wordtide.operators import sketches
from wordtide.operators.words import WATCH_LIST, get_list_entries
from wordtide.plans.one_off import new_run, stream_in_order
from wordtide.sources.tables import read_table
from wordtide.storage import materialize, new_folder
from wordtide.streaming.approximate import hourly_top_log, store_hourly_top_words


def approx_distinct_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialize per-minute sketches and use them to estimate vocabulary size per minute, per hour and overall."""
    minute_sketches = sketches.vocabulary_sketches(read_table(spark, data_dir))
    return sketches.estimate_vocabulary_sizes(
        materialize(minute_sketches, new_folder(spark, "vocabulary-sketches"))
    )


def approx_frequent_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find all words that account for at least 0.1% of word occurrences, using bounded memory."""
    return sketches.frequent_words(read_table(spark, data_dir))


def approx_top_words_per_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the approximate top five words per hour, with state that does not grow with the vocabulary."""
    path = new_folder(spark, "hourly-top-words")
    with stream_in_order(spark, data_dir) as records:
        store_hourly_top_words(records, path, new_run(spark)).awaitTermination()
    return hourly_top_log(path).read(spark)


def approx_watched_word_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialize hourly count-min sketches and use them to estimate the count of each word on the ``watch`` list."""
    hourly_sketches = sketches.frequency_sketches(read_table(spark, data_dir))
    watched = get_list_entries(read_table(spark, data_dir, "listed_words"), WATCH_LIST)
    return sketches.estimate_word_counts(
        materialize(hourly_sketches, new_folder(spark, "frequency-sketches")), watched
    )


def approx_delay_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute hourly percentiles of the delay between event time and arrival time, for tuning allowed lateness."""
    return sketches.delay_quantiles(read_table(spark, data_dir, "topic_records"))
