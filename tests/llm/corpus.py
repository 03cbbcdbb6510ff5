"""Helpers for building small test corpora. All text is synthetic."""

from __future__ import annotations

import random
import re
from collections.abc import Iterable
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.support import create_df

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"

_SYLLABLES = "ba ce di fo gu ha je ki lo mu na pé qui ro su ta ve wi xo zu".split()

# Names that collide with the operators' internal columns, plus one that needs quoting.
CLASHING_NAMES = [
    "row",
    "row_key",
    "content",
    "whole",
    "x",
    "group",
    "model",
    "node",
    "count",
    "spans",
    "a.b",
]


def random_words(
    rng: random.Random, n_words: int, syllables: tuple[int, int] = (1, 4)
) -> list[str]:
    return [
        "".join(rng.choices(_SYLLABLES, k=rng.randint(*syllables)))
        for _ in range(n_words)
    ]


def replace_random_words(
    rng: random.Random, words: list[str], n_replacements: int
) -> list[str]:
    positions = set(rng.sample(range(len(words)), n_replacements))
    return [
        f"new{rng.randrange(10**9)}" if i in positions else word
        for i, word in enumerate(words)
    ]


def split_on_whitespace(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def table(spark: SparkSession, rows: Iterable[tuple], schema: str) -> DataFrame:
    column_names = [field.split()[0] for field in schema.split(",")]
    return create_df(spark, [dict(zip(column_names, row)) for row in rows], schema)


def create_documents_df(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Create a DataFrame from ``(doc_id, text)`` or ``(doc_id, text, lang, source)``. ``text`` may be a word list."""

    def build_row(doc_id, text, lang="en", source="web") -> tuple:
        text = " ".join(text) if isinstance(text, list) else text
        return doc_id, text, lang, source, None if text is None else len(text)

    return table(spark, (build_row(*row) for row in rows), DOCUMENT_SCHEMA)


def with_clashing_columns(df: DataFrame, *extra_names: str) -> DataFrame:
    return df.select(
        "*", *[F.lit("mine").alias(name) for name in (*CLASHING_NAMES, *extra_names)]
    )


def assert_clashing_columns_preserved(rows: list) -> None:
    assert rows and all(row[name] == "mine" for row in rows for name in CLASHING_NAMES)


def assert_same_rows(
    result_df: DataFrame, sql: str, **tables: DataFrame | Path
) -> None:
    connection = duckdb.connect()
    for name, source in tables.items():
        connection.register(
            name,
            (
                connection.read_parquet(str(source))
                if isinstance(source, Path)
                else source.toArrow()
            ),
        )
    expected = connection.sql(sql)
    actual = connection.from_arrow(result_df.select(*expected.columns).toArrow())
    assert actual.types == expected.types
    assert sorted(actual.fetchall(), key=repr) == sorted(expected.fetchall(), key=repr)
