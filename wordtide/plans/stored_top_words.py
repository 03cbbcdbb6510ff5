"""Plans that count and rank the words of the stored text topic."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wordtide.jobs import backfill, configured_runs
from wordtide.operators import comparisons, ranking, top_words, words
from wordtide.plans import sql
from wordtide.settings import DEFAULT_K
from wordtide.sources.tables import read_table
from wordtide.storage import new_folder


def count_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each word per five-second event-time window."""
    return words.window_word_counts(read_table(spark, data_dir), "event_ts")


COUNT_WORDS_SQL = f"""
SELECT window_start_ms, window_start_ms + 5000 AS window_end_ms, word, cnt
FROM {sql.window_counts("event_ts", sql.TIMESTAMPED_WORDS)}
"""


def top_k(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five words per five-second arrival-time window, computed as one batch."""
    return ranking.top_k(
        words.window_word_counts(read_table(spark, data_dir)),
        DEFAULT_K,
        ["window_start_ms"],
    )


TOP_K_SQL = f"SELECT window_start_ms, window_start_ms + 5000 AS window_end_ms, word, cnt, rnk FROM {sql.window_top_k()}"


def top_words_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the date-partitioned top-words table by event time and read it back."""
    path = new_folder(spark, "backfill")
    backfill.backfill_top_words(read_table(spark, data_dir), path)
    return backfill.read_backfill(spark, path)


TOP_WORDS_BACKFILL_SQL = f"""
SELECT epoch_ms(window_start_ms)::DATE AS window_date, * FROM {sql.window_top_k("event_ts", sql.TIMESTAMPED_WORDS)}
"""


def top_words_configured_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the configured top-words runs, execute the valid ones, and return each run's published results."""
    path = new_folder(spark, "runs")
    configured_runs.carry_out_runs(
        read_table(spark, data_dir), read_table(spark, data_dir, "job_params"), path
    )
    return configured_runs.read_run_results(spark, path)


_RUN_COUNTS = f"""(
    SELECT run.run_id, run.top_k, {sql.start("arrival_ts", "1000 * run.window_seconds")} AS window_start_ms,
           word, count(*) AS cnt
    FROM (SELECT run, arrival_ts,
                 unnest(if(run.include_key IS false, [], {sql.words("record_key")}) || {sql.words("record_value")})
                     AS word
          FROM (SELECT *, unnest((SELECT list(valid) FROM valid)) AS run FROM topic_records))
    GROUP BY ALL)"""

TOP_WORDS_CONFIGURED_RUNS_SQL = f"""
WITH valid AS (FROM job_params WHERE window_seconds >= 1 AND top_k >= 1)
SELECT run_id, 'ok' AS status, window_start_ms, word, cnt, rnk
FROM {sql.top(_RUN_COUNTS, "run_id, window_start_ms", k="top_k")}
UNION ALL SELECT run_id, 'rejected', NULL, NULL, NULL, NULL FROM job_params ANTI JOIN valid USING (run_id)
"""


def top_word_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five words per minute, hour and day, as one ordered list per period."""
    return top_words.top_word_lists(read_table(spark, data_dir))


_PERIOD_COUNTS = f"""(
    SELECT grain, {sql.start("arrival_ts", "grain_ms")} AS period_start_ms, word, count(*) AS cnt
    FROM {sql.per_grain(sql.WORDS)} GROUP BY ALL)"""

TOP_WORD_LISTS_SQL = f"""
SELECT grain, period_start_ms, list(struct_pack(word, cnt) ORDER BY cnt DESC, word)[:5] AS top_words,
       sum(cnt)::BIGINT AS word_count
FROM {_PERIOD_COUNTS} GROUP BY ALL
"""


def top_words_per_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five words per sender (record key)."""
    return top_words.top_words_per_key(read_table(spark, data_dir))


_SENDER_COUNTS = f"""(
    SELECT {sql.text("record_key")} AS key_text, word, count(*) AS cnt FROM {sql.VALUE_WORDS} GROUP BY ALL)"""

TOP_WORDS_PER_KEY_SQL = f"SELECT * FROM {sql.top(_SENDER_COUNTS, 'key_text')}"


def top_word_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five most frequent bigrams per minute."""
    return top_words.top_word_pairs(read_table(spark, data_dir))


_PAIR_COUNTS = f"""(
    SELECT {sql.MINUTE} AS minute_start_ms, first_word, second_word, count(*) AS cnt
    FROM {sql.WORD_PAIRS} GROUP BY ALL)"""

TOP_WORD_PAIRS_SQL = f"SELECT * FROM {sql.top(_PAIR_COUNTS, 'minute_start_ms', 'cnt DESC, first_word, second_word')}"


def trending_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five words per minute with the largest count increase over the previous minute."""
    return top_words.trending_words(read_table(spark, data_dir))


_RISES = """(
    SELECT this.*, coalesce(earlier.cnt, 0) AS previous_cnt, this.cnt - previous_cnt AS rise
    FROM counts AS this
    LEFT JOIN counts AS earlier ON earlier.word = this.word AND earlier.minute_start_ms = this.minute_start_ms - 60000
    WHERE rise > 0)"""

TRENDING_WORDS_SQL = f"""
WITH counts AS {sql.MINUTE_COUNTS} SELECT * FROM {sql.top(_RISES, "minute_start_ms", "rise DESC, word")}
"""


def top_word_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each word's streaks of consecutive windows in the top five."""
    return top_words.top_word_streaks(read_table(spark, data_dir))


TOP_WORD_STREAKS_SQL = f"""
WITH steps AS (
    SELECT *, window_start_ms - lag(window_start_ms) OVER (PARTITION BY word ORDER BY window_start_ms) AS step_ms
    FROM {sql.window_top_k()})
SELECT word, min(window_start_ms) AS start_ms, max(window_start_ms) + 5000 AS end_ms, count(*) AS window_count,
       min(rnk) AS best_rnk, sum(cnt)::BIGINT AS cnt
FROM (SELECT *, count(*) FILTER (step_ms > 5000) OVER (PARTITION BY word ORDER BY window_start_ms) AS nth FROM steps)
GROUP BY word, nth
"""


def top_word_senders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sender count and top sender for each minute's top words, to detect flooding by one sender."""
    return top_words.top_word_senders(read_table(spark, data_dir))


_WORD_SENDERS = f"""(
    SELECT minute_start_ms, word, sum(uses)::BIGINT AS cnt, count(*) AS sender_count,
           first(hex(record_key) ORDER BY uses DESC, record_key NULLS FIRST) AS top_sender_hex,
           max(uses) AS top_sender_cnt
    FROM (SELECT {sql.MINUTE} AS minute_start_ms, word, record_key, count(*) AS uses FROM {sql.WORDS} GROUP BY ALL)
    GROUP BY ALL)"""

TOP_WORD_SENDERS_SQL = f"""
SELECT minute_start_ms, word, cnt, rnk, sender_count, top_sender_hex, top_sender_cnt
FROM {sql.top(_WORD_SENDERS, "minute_start_ms")}
"""


def key_effect_on_top_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each window's top words with and without record keys, to show where sender names dominate."""
    return comparisons.key_effect_on_top_words(read_table(spark, data_dir))


KEY_EFFECT_ON_TOP_WORDS_SQL = f"""
WITH keyed AS {sql.window_top_k()}, bare AS {sql.window_top_k(source=sql.VALUE_WORDS)}
SELECT window_start_ms, word, keyed.cnt AS cnt_with_keys, keyed.rnk AS rnk_with_keys,
       bare.cnt AS cnt_values_only, bare.rnk AS rnk_values_only
FROM keyed FULL JOIN bare USING (window_start_ms, word)
"""


def clock_effect_on_top_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the live top words (arrival time) with a backfill (event time) for each window."""
    return comparisons.clock_effect_on_top_words(read_table(spark, data_dir))


CLOCK_EFFECT_ON_TOP_WORDS_SQL = f"""
WITH arrived AS (SELECT window_start_ms, list(word ORDER BY rnk) AS words FROM {sql.window_top_k()} GROUP BY ALL),
sent AS (
    SELECT window_start_ms, list(word ORDER BY rnk) AS words
    FROM {sql.window_top_k("event_ts", sql.TIMESTAMPED_WORDS)} GROUP BY ALL)
SELECT window_start_ms, coalesce(arrived.words, []) AS arrival_words, coalesce(sent.words, []) AS event_words,
       len(list_intersect(arrival_words, event_words)) AS shared_words
FROM arrived FULL JOIN sent USING (window_start_ms)
"""


def lateness_tradeoff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count dropped rows, dropped words and incorrect top-k lists for several allowed-lateness thresholds."""
    return comparisons.lateness_tradeoff(read_table(spark, data_dir))


_KEPT_COUNTS = f"""(
    SELECT allowed_seconds, {sql.start("event_ts", 5000)} AS window_start_ms, word, count(*) AS cnt
    FROM {sql.record_words("judged WHERE NOT dropped")} GROUP BY ALL)"""

LATENESS_TRADEOFF_SQL = f"""
WITH choices AS (SELECT [0, 5, 30, 300, 3600]::BIGINT[] AS seconds),
judged AS (
    SELECT *, {sql.OVERDUE_MS} >= 1000 * allowed_seconds AS dropped
    FROM (SELECT *, unnest((FROM choices)) AS allowed_seconds FROM topic_records WHERE event_ts IS NOT NULL)),
whole AS (
    SELECT unnest((FROM choices)) AS allowed_seconds, window_start_ms, word
    FROM {sql.window_top_k("event_ts", sql.TIMESTAMPED_WORDS)}),
kept AS (
    SELECT allowed_seconds, window_start_ms, word FROM {sql.top(_KEPT_COUNTS, "allowed_seconds, window_start_ms")}),
changed AS (
    SELECT allowed_seconds, count(DISTINCT window_start_ms) AS windows
    FROM ((FROM whole EXCEPT FROM kept) UNION ALL (FROM kept EXCEPT FROM whole)) GROUP BY ALL),
lost AS (
    SELECT allowed_seconds, count(*) AS records,
           sum(len({sql.words("record_key")}) + len({sql.words("record_value")})) AS words
    FROM judged WHERE dropped GROUP BY ALL)
SELECT allowed_seconds, coalesce(records, 0) AS dropped_rows, coalesce(words, 0)::BIGINT AS dropped_words,
       coalesce(windows, 0) AS changed_windows
FROM (SELECT unnest(seconds) AS allowed_seconds FROM choices)
LEFT JOIN lost USING (allowed_seconds) LEFT JOIN changed USING (allowed_seconds)
"""
