"""Plans that build models from the text topic: word graphs, a volume forecast, sender clusters and themes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wordtide.operators import audiences, forecast, graph, themes
from wordtide.plans import sql
from wordtide.sources.tables import read_table


def keyword_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score words by centrality in the co-occurrence graph, as an alternative to raw counts."""
    return graph.keyword_rank(read_table(spark, data_dir))


def word_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find connected components of frequently adjacent words, so that a phrase can be reported as one item."""
    return graph.find_word_groups(read_table(spark, data_dir))


WORD_GROUPS_SQL = f"""
WITH RECURSIVE counts AS (SELECT word, count(*) AS cnt FROM {sql.VALUE_WORDS} GROUP BY ALL),
meetings AS (
    SELECT word, neighbour, count(*) AS meetings
    FROM (SELECT unnest([first_word, second_word]) AS word, unnest([second_word, first_word]) AS neighbour
          FROM {sql.WORD_PAIRS})
    WHERE word <> neighbour GROUP BY ALL),
links AS MATERIALIZED (
    SELECT meetings.word, neighbour
    FROM meetings JOIN counts AS own ON own.word = meetings.word JOIN counts AS other ON other.word = neighbour
    WHERE meetings >= 3 AND 10 * meetings >= greatest(own.cnt, other.cnt)),
reach AS (
    SELECT word, word AS reached FROM links
    UNION SELECT reach.word, links.neighbour FROM reach JOIN links ON links.word = reach.reached)
SELECT word, cnt, min(reached) AS group_word, count(*) AS group_size FROM reach JOIN counts USING (word) GROUP BY ALL
"""


def word_volume_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regress each minute's word count on the previous minute's, and predict the held-out last 20% of minutes."""
    return forecast.forecast_word_volume(read_table(spark, data_dir))


WORD_VOLUME_FORECAST_SQL = f"""
WITH volumes AS (SELECT {sql.MINUTE} AS minute_start_ms, count(*) AS word_count FROM {sql.WORDS} GROUP BY ALL),
examples AS (
    SELECT this.minute_start_ms, earlier.word_count AS previous_count, this.word_count,
           row_number() OVER (ORDER BY this.minute_start_ms) <= 4 * count(*) OVER () // 5 AS for_training
    FROM volumes AS this JOIN volumes AS earlier ON earlier.minute_start_ms = this.minute_start_ms - 60000),
model AS (
    SELECT avg(previous_count) AS mean_x, avg(word_count) AS mean_y,
           if(min(previous_count) < max(previous_count), regr_slope(word_count, previous_count), 0) AS slope
    FROM examples WHERE for_training)
SELECT minute_start_ms, previous_count, word_count,
       (SELECT mean_y + slope * (previous_count - mean_x) FROM model) AS predicted_count
FROM examples WHERE NOT for_training AND (SELECT mean_y FROM model) IS NOT NULL
"""


def key_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster senders into eight groups by word usage, so that top words can be reported per audience."""
    clustered = audiences.cluster_senders(
        audiences.build_sender_profiles(read_table(spark, data_dir))
    )
    return clustered.select(
        F.hex("record_key").alias("key_hex"), "feature_count", "cluster_id"
    )


def window_themes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract recurring themes, and return each theme's top words and share per minute."""
    return themes.extract_minute_themes(read_table(spark, data_dir))
