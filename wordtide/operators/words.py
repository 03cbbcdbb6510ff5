"""Tokenization and word counting."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wordtide.functions import ColumnOrName
from wordtide.functions.clock import minute_start, window_start
from wordtide.functions.text import concat_raw_text, pair_with_next_word, extract_words
from wordtide.operators.records import raw_lines
from wordtide.settings import DEFAULT_WINDOW_SECONDS, positive_duration_ms

# Names of the manually maintained word lists.
IGNORE_LIST = "ignore"
WATCH_LIST = "watch"

# Per-executor memory limit for a broadcast word set, and the per-row overhead on top of the word's own bytes.
MAX_BROADCAST_BYTES = 128 << 20
_BYTES_PER_BROADCAST_ROW = 100


def tokenize(
    lines: DataFrame, with_position: bool = False, keep_wordless: bool = False
) -> DataFrame:
    """Explode ``line`` into one row per ``word``, preserving the other columns.

    ``with_position`` adds a 0-based ``pos`` column. ``keep_wordless`` emits a null word at position 0 for
    each line without words, so lines and words can be counted in the same pass.
    """
    passthrough_cols = [name for name in lines.columns if name != "line"]
    # Keep the split inside the generator. With a named array column, Spark would infer a filter on it and
    # push it below the watermark, so records without words would no longer advance the watermark.
    explode = F.posexplode_outer if keep_wordless else F.posexplode
    words = lines.select(
        *passthrough_cols, explode(extract_words("line")).alias("pos", "word")
    )
    if with_position:
        return words.withColumn("pos", F.coalesce("pos", F.lit(0)).cast("long"))
    return words.drop("pos")


def record_words(
    records: DataFrame, *keep: ColumnOrName, include_key: bool = True
) -> DataFrame:
    """Tokenize records into one row per ``word``, with the ``keep`` columns evaluated once per record."""
    return tokenize(raw_lines(records, *keep, include_key=include_key))


def record_bigrams(records: DataFrame, *keep: ColumnOrName) -> DataFrame:
    """Return one row per ``word`` in each record's value, paired with its ``next_word`` (null for the last word)."""
    tokenized = raw_lines(records, *keep, include_key=False).withColumn(
        "words", extract_words("line")
    )
    return tokenized.select("*", F.inline(pair_with_next_word("words"))).drop(
        "line", "words"
    )


def count_words(words: DataFrame) -> DataFrame:
    """Count occurrences of each word as ``cnt``, grouping by all input columns.

    Map-side partial aggregation keeps very frequent words from becoming hot keys in the shuffle.
    """
    return words.groupBy(*words.columns).agg(F.count("*").alias("cnt"))


def prefilter_words(words: DataFrame, wanted: DataFrame) -> DataFrame:
    """Filter ``words`` to those in ``wanted`` before counting, if ``wanted`` is small enough to broadcast.

    Otherwise return ``words`` unchanged, since a shuffle join would be skewed by frequent words. This is only an
    optimization: the caller must still join the counts with ``wanted``.
    """
    size_bytes = wanted.agg(
        F.sum(F.coalesce(F.octet_length("word"), F.lit(0)) + _BYTES_PER_BROADCAST_ROW)
    ).first()[0]
    if (size_bytes or 0) > MAX_BROADCAST_BYTES:
        return words
    return words.join(F.broadcast(wanted), wanted.columns, "left_semi")


def window_word_counts(
    records: DataFrame,
    clock: str = "arrival_ts",
    window_seconds: float = DEFAULT_WINDOW_SECONDS,
    include_key: bool = True,
) -> DataFrame:
    """Count words in stored records per tumbling window over ``clock``, skipping records with a null timestamp."""
    window_ms = positive_duration_ms(window_seconds)
    timestamped = records.filter(F.col(clock).isNotNull())
    counts = count_words(
        record_words(
            timestamped, window_start(clock, window_ms), include_key=include_key
        )
    )
    window_end = (F.col("window_start_ms") + window_ms).alias("window_end_ms")
    return counts.select("window_start_ms", window_end, "word", "cnt")


def minute_word_counts(records: DataFrame) -> DataFrame:
    """Count words per minute of arrival time."""
    return count_words(record_words(records, minute_start("arrival_ts")))


def key_and_value_counts(records: DataFrame, window_ms: int) -> DataFrame:
    """Compute each word's ``with_keys`` and ``values_only`` counts per arrival window in a single pass."""
    lines = records.select(
        window_start("arrival_ts", window_ms),
        F.posexplode(
            F.array(concat_raw_text("record_key"), concat_raw_text("record_value"))
        ).alias("in_value", "line"),
    )
    return (
        tokenize(lines)
        .groupBy("window_start_ms", "word")
        .agg(F.count("*").alias("with_keys"), F.sum("in_value").alias("values_only"))
    )


def get_list_entries(listed_words: DataFrame, list_name: str) -> DataFrame:
    """Return the distinct non-null entries of the named word list, without normalizing them."""
    is_list_entry = (F.col("list_name") == list_name) & F.col("word").isNotNull()
    return listed_words.filter(is_list_entry).select("word").distinct()
