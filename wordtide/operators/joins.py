"""Join helpers that keep tasks balanced when join keys are skewed."""

from __future__ import annotations

import functools
import operator
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import AtomicType, DataType, StructType

# A key with more rows than this is a hot key. Its rows are salted into buckets of about this size.
ROWS_PER_PIECE = 256

# Maximum number of hot keys to broadcast, largest first. Any other key holds less than 1 / MAX_HUBS of the rows.
MAX_HUBS = 100_000

# The bitmap consists of 64-bit words, broadcast in pages of 2**5 words.
_BITMAP_WORDS = 1 << 20
_PAGE_BITS = 5


def join_spread(
    rows: DataFrame,
    table: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    sizes: DataFrame | None = None,
) -> DataFrame:
    """Compute ``rows.join(table, on, how)``, salting hot keys to spread their rows over many tasks.

    ``table`` should have few rows per key. They are replicated for every salt value, so ``how`` must be ``inner`` or
    a left join type. ``sizes`` has one row per key: the key columns, then the key's approximate count in ``rows``.
    If it is omitted, ``rows`` is counted and therefore read twice. Sizes only affect partitioning, never the result.

    A ``table`` within ``spark.sql.autoBroadcastJoinThreshold`` is broadcast instead, which avoids the shuffle.
    """
    if _fits_broadcast(table):
        return rows.join(F.broadcast(table), list(on), how)
    sizes = rows.groupBy(*on).count() if sizes is None else sizes.toDF(*on, "count")
    hot_keys = F.broadcast(
        sizes.filter(F.col("count") > ROWS_PER_PIECE)
        .orderBy(F.desc("count"), *on)
        .limit(MAX_HUBS)
        .groupBy(F.xxhash64(*on).alias("_hub"))
        .agg(F.ceil(F.max("count") / ROWS_PER_PIECE).cast("int").alias("_pieces"))
    )
    salt_count = F.coalesce("_pieces", F.lit(1))
    scalar_cols = [field.name for field in rows.schema if _is_scalar(field.dataType)]
    row_salt = F.when(
        salt_count > 1, F.pmod(F.hash(*scalar_cols), salt_count)
    ).otherwise(0)
    all_salts = F.explode(F.sequence(F.lit(0), salt_count - 1))
    salted, replicated = (
        side.join(hot_keys, F.xxhash64(*on) == F.col("_hub"), "left").select(
            *side.columns, salt.alias("_piece")
        )
        for side, salt in ((rows, row_salt), (table, all_salts))
    )
    return salted.join(replicated, [*on, "_piece"], how).drop("_piece")


def join_null_safe(
    rows: DataFrame, table: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Compute ``rows.join(table, on, how)`` with null-safe equality, so null keys match each other."""
    aliases = {name: f"_other_{name}" for name in on}
    condition = functools.reduce(
        operator.and_,
        (F.col(name).eqNullSafe(F.col(alias)) for name, alias in aliases.items()),
    )
    return rows.join(table.withColumnsRenamed(aliases), condition, how).drop(
        *aliases.values()
    )


def prefilter_by_keys(rows: DataFrame, keys: DataFrame) -> DataFrame:
    """Keep all ``rows`` that match ``keys`` on its columns, plus some false positives, without shuffling ``rows``.

    Use this to prune wide rows before a join. The keys are broadcast as a fixed-size bitmap of 2**26 bits (a
    single-hash Bloom filter), so the false positive rate rises as it fills. Each broadcast row has several words of
    memory overhead, so one row stores a whole page: its nonzero words and a mask of their positions.
    """
    bit_index = F.pmod(F.xxhash64(*keys.columns), F.lit(_BITMAP_WORDS * 64)).cast("int")
    page = F.shiftright(bit_index, 6 + _PAGE_BITS)
    slot = F.shiftright(bit_index, 6) % (1 << _PAGE_BITS)
    bit = bit_index % 64
    key_bits = keys.select(
        page.alias("_page"), slot.alias("slot"), _bit_mask(bit).alias("bit")
    )
    words_sql = ", ".join(
        f"bit_or(if(slot = {i}, bit, 0L))" for i in range(1 << _PAGE_BITS)
    )
    pages = key_bits.groupBy("_page").agg(F.expr(f"array({words_sql})").alias("words"))
    mask = F.aggregate(
        F.reverse("words"),
        F.lit(0).cast("long"),
        lambda acc, word: 2 * acc + (word != 0).cast("int"),
    )
    bitmap = F.broadcast(
        pages.select(
            "_page", mask.alias("_mask"), F.array_remove("words", 0).alias("_words")
        )
    )
    word = F.get("_words", F.bit_count(F.col("_mask").bitwiseAND(_bit_mask(slot) - 1)))
    is_set = (F.getbit("_mask", slot) == 1) & (F.getbit(word, bit) == 1)
    return rows.join(
        bitmap, (page == F.col("_page")) & is_set.eqNullSafe(True), "left_semi"
    )


def _bit_mask(position: Column) -> Column:
    return F.call_function("shiftleft", F.lit(1).cast("long"), position)


def _fits_broadcast(table: DataFrame) -> bool:
    estimated_bytes = table._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    return estimated_bytes <= table.sparkSession._jconf.autoBroadcastJoinThreshold()


def _is_scalar(kind: DataType) -> bool:
    if isinstance(kind, StructType):
        return all(_is_scalar(field.dataType) for field in kind)
    return isinstance(kind, AtomicType)
