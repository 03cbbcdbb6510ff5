"""Helpers for joining annotations back to documents with arbitrary additional columns."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def row_key(*extra_key_cols: str) -> Column:
    """Build a non-null join key from the id, text and ``extra_key_cols``. Duplicate rows get the same key."""
    content_hash = F.xxhash64(
        *[expr for name in ("text", *extra_key_cols) for expr in (F.isnull(name), name)]
    )
    return (
        F.struct("doc_id", content_hash)
        .cast("struct<doc_id: long, content: long>")
        .alias("row_key")
    )


def pack_rows(docs: DataFrame, extra_key_cols: Sequence[str] = ()) -> DataFrame:
    """Return ``(row_key, row)``, nesting all columns in the ``row`` struct to avoid name collisions in joins."""
    return docs.select(row_key(*extra_key_cols), F.struct("*").alias("row"))


def join_annotations(
    packed: DataFrame, annotations: DataFrame, how: str = "left"
) -> DataFrame:
    """Join packed documents with annotations for a subset of them.

    Annotations grow with the corpus, so they are never broadcast. A shuffled hash join uses the narrow annotations as
    the build side, so the texts are shuffled once and not sorted.
    """
    return packed.join(annotations.hint("shuffle_hash"), "row_key", how)


def unpack_rows(
    packed: DataFrame, columns: Mapping[str, Column] | None = None
) -> DataFrame:
    """Expand the ``row`` struct back into top-level columns, adding or replacing ``columns``."""
    row = F.col("row")
    for name, value in (columns or {}).items():
        row = row.withField(name, value)
    return packed.select(row.alias("row")).select("row.*")


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once even if ``func`` uses it for every element of an array."""
    return F.transform(F.array(value), lambda x: func(x))[0]
