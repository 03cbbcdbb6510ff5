"""Word statistics. Ties between words are broken by ascending byte order, so results are deterministic."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from wordtide.functions import ColumnOrName, as_column


def word_length(word: ColumnOrName) -> Column:
    """Return a word's character count. Words are ASCII, so the byte length is equivalent and avoids a scan."""
    return F.octet_length(word).cast("long")


def total_length(words: ColumnOrName) -> Column:
    """Return the total character count of an array of words."""
    return word_length(F.concat_ws("", words))


def mean_length(
    sum_length: ColumnOrName = "sum_length", word_count: ColumnOrName = "word_count"
) -> Column:
    """Return the average word length, or NaN if there are no words."""
    return F.coalesce(F.try_divide(sum_length, word_count), F.lit(float("nan"))).alias(
        "avg_length"
    )


def total(name: str) -> Column:
    """Sum a column, keeping its name. Returns 0 for empty input."""
    return F.coalesce(F.sum(name), F.lit(0)).alias(name)


def longest_word_sort_key(word: ColumnOrName) -> Column:
    """Build a sort key that orders the longest word first. Its ``word`` field holds the original word."""
    word = as_column(word)
    return F.when(
        word.isNotNull(),
        F.struct((-F.octet_length(word)).alias("shortness"), word.alias("word")),
    )


def longest_word_agg(word: ColumnOrName) -> Column:
    """Return the longest word in a group, or null if there are no words."""
    return F.min(longest_word_sort_key(word))["word"].alias("longest_word")


def array_longest_word(words: ColumnOrName) -> Column:
    """Return the longest word in an array, or null if the array is empty."""

    def pick_longer(longest: Column, word: Column) -> Column:
        length_diff = F.octet_length(longest) - F.octet_length(word)
        return F.when(
            (length_diff > 0) | ((length_diff == 0) & (longest <= word)), longest
        ).otherwise(word)

    return F.aggregate(words, F.lit(None).cast("string"), pick_longer)


def array_most_frequent_word(words: ColumnOrName) -> Column:
    """Return the most frequent word in an array (the longest run after sorting), or null if the array is empty."""

    def make_state(
        word: Column, run_length: Column, best_word: Column, best_run: Column
    ) -> Column:
        return F.struct(
            word.alias("word"),
            run_length.alias("run"),
            best_word.alias("best"),
            best_run.alias("best_run"),
        )

    def update_state(acc: Column, word: Column) -> Column:
        run_length = F.when(word == acc["word"], acc["run"] + 1).otherwise(1)
        return F.when(
            run_length > acc["best_run"], make_state(word, run_length, word, run_length)
        ).otherwise(make_state(word, run_length, acc["best"], acc["best_run"]))

    null_word = F.lit(None).cast("string")
    zero = F.lit(0)
    return F.aggregate(
        F.sort_array(words), make_state(null_word, zero, null_word, zero), update_state
    )["best"]
