"""Decode bytes to text and split text into lines and words."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from wordtide.functions import ColumnOrName, as_column

# A word is a sequence of ASCII letters, digits and underscores (\w in Spark). Case is preserved.
WORD_PATTERN = r"\w+"

# A line ends at LF, CR, CRLF or the end of the text. A trailing terminator does not add an empty line.
LINE_PATTERN = r"(?!\z)([^\r\n]*)(?:\r\n|\r|\n)?"


def decode_utf8(data: ColumnOrName) -> Column:
    """Decode bytes as UTF-8, replacing malformed sequences with U+FFFD. Nulls are preserved."""
    return F.make_valid_utf8(as_column(data).cast("string"))


def is_invalid_utf8(data: ColumnOrName) -> Column:
    """Check whether the bytes are invalid UTF-8. Null is treated as valid."""
    return ~F.coalesce(F.is_valid_utf8(as_column(data).cast("string")), F.lit(True))


def decode_value(value: ColumnOrName) -> Column:
    """Decode a value as UTF-8, returning an empty string for null."""
    return F.coalesce(decode_utf8(value), F.lit(""))


def concat_key_value(key: ColumnOrName, value: ColumnOrName) -> Column:
    """Concatenate the decoded key and value with a space, which is included even if both are null."""
    return F.concat(decode_value(key), F.lit(" "), decode_value(value))


def concat_raw_text(*columns: ColumnOrName) -> Column:
    """Concatenate columns without validating UTF-8. The result is only suitable for tokenization.

    Malformed bytes delimit words just as U+FFFD would, so the repair pass can be skipped.
    """
    return F.concat_ws(" ", *[as_column(column).cast("string") for column in columns])


def split_lines(text: ColumnOrName) -> Column:
    """Split text into lines, dropping line terminators and keeping blank lines."""
    return F.regexp_extract_all(text, F.lit(LINE_PATTERN), 1)


def extract_words(text: ColumnOrName) -> Column:
    """Tokenize text into words, preserving order and duplicates."""
    return F.regexp_extract_all(text, F.lit(WORD_PATTERN), 0)


def has_words(text: ColumnOrName) -> Column:
    """Check whether the text contains a word. Cheaper than tokenizing because it stops at the first match."""
    return as_column(text).rlike(WORD_PATTERN)


def is_word(text: ColumnOrName) -> Column:
    """Check whether the entire text is a single word. Never returns null."""
    return F.coalesce(as_column(text).rlike(rf"\A{WORD_PATTERN}\z"), F.lit(False))


def pair_with_next_word(words: ColumnOrName) -> Column:
    """Return a ``(word, next_word)`` bigram for each word in an array; the last ``next_word`` is null."""
    words = as_column(words)
    next_words = F.slice(words, 2, F.array_size(words))
    return F.arrays_zip(words.alias("word"), next_words.alias("next_word"))
