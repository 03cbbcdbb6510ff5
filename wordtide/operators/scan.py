"""Distributed running aggregates (prefix scan) over an entire table.

An unpartitioned ``Window.orderBy`` would send every row to one task. Instead, rows are range-partitioned into
blocks of similar size, and each block is scanned independently, starting from the aggregate of the preceding blocks.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wordtide.functions import ColumnOrName
from wordtide.operators.joins import join_null_safe
from wordtide.settings import shuffle_partitions
from wordtide.storage import materialize


@dataclass(frozen=True)
class CumulativeAggregate:
    """An aggregate and a function that merges two of its partial results, either of which may be null."""

    value: ColumnOrName
    aggregate: Callable[[ColumnOrName], Column]
    combine: Callable[[Column, Column], Column]


def running_sum(value: ColumnOrName) -> CumulativeAggregate:
    return CumulativeAggregate(
        value, F.sum, lambda left, right: F.coalesce(left + right, left, right)
    )


def running_min(value: ColumnOrName) -> CumulativeAggregate:
    return CumulativeAggregate(value, F.min, F.least)


def running_max(value: ColumnOrName) -> CumulativeAggregate:
    return CumulativeAggregate(value, F.max, F.greatest)


def with_running_aggregates(
    df: DataFrame,
    order_by: Sequence[ColumnOrName],
    aggregates: Mapping[str, CumulativeAggregate],
    include_current: bool = True,
    within: Sequence[str] = (),
) -> DataFrame:
    """Add or replace one column per running aggregate. The order of rows tied on ``order_by`` is undefined.

    Aggregates reset for each group defined by the ``within`` columns. Groups can be arbitrarily large.
    """
    block_count = shuffle_partitions(df.sparkSession)
    # Range boundaries are sampled, so materialize the blocks to give both passes the same partitioning.
    blocks = materialize(
        df.repartitionByRange(block_count, *within, *order_by).withColumn(
            "_block", F.spark_partition_id()
        )
    )

    block_keys = ["_block", *within]
    totals = blocks.groupBy(*block_keys).agg(
        *[agg.aggregate(agg.value).alias(name) for name, agg in aggregates.items()]
    )
    preceding_blocks = (
        Window.partitionBy(*within)
        .orderBy("_block")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    prefix_cols = [
        agg.aggregate(name).over(preceding_blocks).alias(name)
        for name, agg in aggregates.items()
    ]
    prefix = F.when(
        F.count("*").over(preceding_blocks) > 0, F.struct(*prefix_cols)
    ).alias("_start")
    # Only a block's first group can continue from an earlier block, so this has at most one row per block.
    prefixes = totals.select(*block_keys, prefix).filter(F.col("_start").isNotNull())

    running_window = (
        Window.partitionBy(*block_keys)
        .orderBy(*order_by)
        .rowsBetween(
            Window.unboundedPreceding, Window.currentRow if include_current else -1
        )
    )
    running_cols = {
        name: agg.combine(
            F.col("_start")[name], agg.aggregate(agg.value).over(running_window)
        )
        for name, agg in aggregates.items()
    }
    joined = join_null_safe(
        blocks.repartitionById(block_count, "_block"),
        F.broadcast(prefixes),
        block_keys,
        "left",
    )
    return joined.withColumns(running_cols).drop("_block", "_start")
