"""Load bounded data into a topic."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wordtide.operators.records import file_lines
from wordtide.sinks.messages import pair_messages
from wordtide.sources.pairs import Pairs, records_from_pairs
from wordtide.sources.topics import Topic


def publish_pairs(spark: SparkSession, pairs: Pairs, output: Topic) -> None:
    """Publish each ``(64-bit key, text)`` pair in a list or DataFrame as a message. Blocks until all are written."""
    output.write(pair_messages(records_from_pairs(spark, pairs)))


def publish_file_lines(files: DataFrame, output: Topic) -> None:
    """Publish each line of each file as a message, keyed by ``file_id``."""
    publish_pairs(
        files.sparkSession, file_lines(files).select("file_id", "line"), output
    )
