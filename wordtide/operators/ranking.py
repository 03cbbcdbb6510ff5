"""Top-k ranking that never sends a group's entire vocabulary to a single task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wordtide.settings import check_k

# Up to this K, Spark applies a window group limit: each task keeps only K rows per group before the shuffle.
_BUILT_IN_LIMIT_K = 1000

# For a larger K, each group is salted into this many buckets, which are ranked independently first.
_SALT_BUCKETS_PER_GROUP = 256


def top_k(
    df: DataFrame,
    k: int,
    by: Sequence[str] = (),
    order_by: Sequence[Column | str] | None = None,
) -> DataFrame:
    """Return the top ``k`` rows of each ``by`` group, with a 1-based rank in ``rnk``.

    The default order is ``cnt`` descending, then ``word`` in byte order to break ties deterministically.
    """
    check_k(k)
    order_by = order_by or (F.desc("cnt"), "word")

    def rank_and_limit(
        candidates: DataFrame, *partition_cols: Column | str
    ) -> DataFrame:
        rank = F.row_number().over(
            Window.partitionBy(*partition_cols).orderBy(*order_by)
        )
        return candidates.withColumn("rnk", rank).filter(F.col("rnk") <= k)

    if not by:
        df = df.orderBy(*order_by).limit(k)
    elif k > _BUILT_IN_LIMIT_K:
        df = rank_and_limit(
            df, *by, F.pmod(F.xxhash64(*df.columns), F.lit(_SALT_BUCKETS_PER_GROUP))
        )
    return rank_and_limit(df, *by).withColumn("rnk", F.col("rnk").cast("long"))


def prune_top_k_candidates(
    counts: DataFrame, k: int, by: Sequence[str], count_cols: Sequence[str]
) -> DataFrame:
    """Prune word counts without changing any group's top ``k`` for any of ``count_cols``.

    Among words tied on every count column, only the first ``k`` can qualify. This removes the long tail of
    rare words in one sort, regardless of how many rankings are computed afterwards.
    """
    return top_k(counts, k, [*by, *count_cols], ["word"]).drop("rnk")


def top_k_per_metric(
    counts: DataFrame, k: int, by: Sequence[str], count_cols: Sequence[str]
) -> DataFrame:
    """Return the top ``k`` words per group for each of ``count_cols``, with the column's name in ``tally``."""
    stacked = prune_top_k_candidates(counts, k, by, count_cols).unpivot(
        [*by, "word"], list(count_cols), "tally", "cnt"
    )
    return top_k(stacked.filter(F.col("cnt") > 0), k, [*by, "tally"])


def refresh_top_k(
    previous_top: DataFrame, new_totals: DataFrame, k: int, by: Sequence[str] = ()
) -> DataFrame:
    """Incrementally update the exact top ``k`` from the previous result and the totals that have increased.

    An unchanged word outside the previous top ``k`` still ranks below ``k`` others, so it can be skipped.
    """
    columns = [*by, "word", "cnt"]
    candidates = (
        top_k(new_totals.select(*columns), k, by)
        .select(*columns)
        .unionByName(previous_top.select(*columns))
    )
    return top_k(candidates.groupBy(*by, "word").agg(F.max("cnt").alias("cnt")), k, by)


def collect_in_rank_order(item: Column, condition: Column) -> Column:
    """Aggregate items matching ``condition`` into an array sorted by rank. Expects rows already limited to top-k."""
    entries = F.collect_list(F.when(condition, F.struct("rnk", item.alias("item"))))
    return F.sort_array(entries)["item"]
