"""Balanced sharding that co-locates linked documents, using balanced label propagation (Ugander and Backstrom, 2013).

Linked documents are first distributed evenly. In each round, every linked document proposes a move to the shard that
holds most of its neighbours, and moves are accepted in descending order of gain, subject to shard capacity. Unlinked
documents do not affect the edge cut, so they are assigned last to balance the shard sizes.

Only aggregates per id bucket and per shard pair are collected to the driver. Groups of any size are supported: a group
larger than a shard fills that shard, and its remaining documents stay in other shards.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from wordtide.operators.joins import join_spread
from wordtide.operators.scan import running_sum, with_running_aggregates
from wordtide.storage import Store, scratch_tables

# Per-row storage overhead in a shard, excluding the text.
ROW_BYTES = 16

# Moves are accepted in batches, grouped by gain (capped at _MAX_GAIN) and a pseudorandom tie-breaker.
_MAX_GAIN = 8
_NUM_RANDOM_DRAWS = 32

# Documents are bucketed by id hash, and whole buckets are assigned to shards.
_BUCKETS_PER_SHARD = 1024

# Document categories, in assignment order.
_LINKED, _LARGE, _SMALL = range(3)


def shard_documents(
    docs: DataFrame,
    num_shards: int,
    links: DataFrame | None = None,
    slack: float = 0.03,
    max_rounds: int = 30,
) -> DataFrame:
    """Assign each row to a shard, returning ``doc_id``, ``size``, ``text_crc32``, ``shard`` and a zero-based ``slot``.

    ``links`` has two id columns; by default, documents with identical text are linked. Links to null or unknown ids
    are ignored, and duplicate links count once. A row's size is the UTF-8 byte length of its text plus 16, with null
    text treated as empty. No move takes a shard more than ``slack`` above the mean size, but bucket assignment may add
    one document or about 0.1%, whichever is larger. Moves need spare capacity, so allow some slack if nearly all
    documents are linked.

    Rows with the same id, or with a null id and the same text, share a shard and get separate slots. Other columns
    are ignored. Ties are broken by id hash, so the result does not depend on row order.
    """
    if num_shards < 1 or slack < 0:
        raise ValueError("shards must be at least 1 and slack must not be negative")
    text = F.coalesce("text", F.lit(""))
    doc_metadata = docs.select(
        "doc_id",
        (F.octet_length(text).cast("long") + ROW_BYTES).alias("size"),
        F.crc32(text).alias("text_crc32"),
        F.xxhash64(text).alias("text_hash"),
        F.coalesce("doc_id", F.xxhash64(text)).alias("node"),
    )
    with scratch_tables(docs.sparkSession, "shards") as store:
        rows = store(doc_metadata)
        links = (
            _link_duplicate_texts(rows, store)
            if links is None
            else links.toDF("node", "neighbour")
        )
        assignments = _assign_shards(rows, links, num_shards, slack, max_rounds, store)
        rows = join_spread(
            rows,
            assignments.select("node", "shard"),
            ["node"],
            sizes=assignments.select("node", "rows"),
        )
        numbered = with_running_aggregates(
            rows,
            [F.xxhash64("node"), "text_hash"],
            {"n": running_sum(F.lit(1))},
            within=["shard"],
        )
    return numbered.select(
        "doc_id", "size", "text_crc32", "shard", (F.col("n") - 1).alias("slot")
    )


def _link_duplicate_texts(rows: DataFrame, store: Store) -> DataFrame:
    """Link each duplicate text to the smallest node id in its group, using one link per row for any group size."""
    text_keys = ["text_hash", "text_crc32"]
    groups = rows.groupBy(*text_keys).agg(
        F.min("node").alias("neighbour"), F.count("*").alias("copies")
    )
    groups = store(groups.filter("copies > 1"))
    return join_spread(rows, groups, text_keys, sizes=groups.drop("neighbour")).select(
        "node", "neighbour"
    )


def _assign_shards(
    rows: DataFrame,
    links: DataFrame,
    num_shards: int,
    slack: float,
    max_rounds: int,
    store: Store,
) -> DataFrame:
    """Return each ``node`` with its assigned ``shard``, ``weight``, ``rows`` and ``degree``."""
    symmetric_links = links.select(
        F.stack(F.lit(2), "node", "neighbour", "neighbour", "node").alias(
            "node", "neighbour"
        )
    )
    edges = store(symmetric_links.filter("node != neighbour").distinct())
    aggregates = [
        F.sum("size").alias("weight"),
        F.count("size").alias("rows"),
        F.count("neighbour").alias("degree"),
    ]
    nodes = store(
        rows.unionByName(edges, allowMissingColumns=True)
        .groupBy("node")
        .agg(*aggregates)
        .filter("rows > 0")
    )

    # Assign small documents last to correct the imbalance left by large ones.
    is_large = F.col("weight") > nodes.agg(F.avg("weight")).first()[0]
    kind = (
        F.when(F.col("degree") > 0, _LINKED)
        .when(is_large, _LARGE)
        .otherwise(_SMALL)
        .alias("kind")
    )
    bucket = F.pmod(F.xxhash64("node"), F.lit(num_shards * _BUCKETS_PER_SHARD)).alias(
        "bucket"
    )
    histogram = nodes.groupBy(kind, bucket).agg(F.sum("weight")).toArrow()
    weights = np.zeros((3, num_shards * _BUCKETS_PER_SHARD))
    weights[histogram[0].to_numpy(), histogram[1].to_numpy()] = histogram[2].to_numpy()

    def assign_nodes(node_kind: int, loads: np.ndarray) -> tuple[DataFrame, np.ndarray]:
        bucket_shards = _assign_buckets_to_shards(loads, weights[node_kind])
        boundaries = F.lit(
            np.searchsorted(bucket_shards, np.arange(1, num_shards)).tolist()
        ).cast("array<long>")
        shard = F.size(F.filter(boundaries, lambda boundary: boundary <= bucket))
        assignments = nodes.filter(kind == node_kind).withColumn("shard", shard)
        return assignments, loads + np.bincount(
            bucket_shards, weights[node_kind], num_shards
        )

    capacity = weights.sum() / num_shards * (1 + slack)
    linked_nodes, loads = _propagate_labels(
        *assign_nodes(_LINKED, np.zeros(num_shards)), edges, capacity, max_rounds, store
    )
    large_nodes, loads = assign_nodes(_LARGE, loads)
    return linked_nodes.union(large_nodes).union(assign_nodes(_SMALL, loads)[0])


def _propagate_labels(
    assignments: DataFrame,
    loads: np.ndarray,
    edges: DataFrame,
    capacity: float,
    max_rounds: int,
    store: Store,
) -> tuple[DataFrame, np.ndarray]:
    """Move nodes to their neighbours' shards while feasible moves remain. Return the new assignments and shard loads.

    Neighbours that move simultaneously would just swap shards. To avoid this, the first round only considers
    neighbours with smaller ids, which co-locates each duplicate group in one step. In later rounds, a pseudorandom
    half of the nodes is eligible to move.
    """
    num_shards = len(loads)
    for round_index in range(max_rounds):
        proposals = store(
            _propose_moves(
                assignments,
                edges if round_index else edges.filter("neighbour < node"),
                round_index,
            )
        )
        batches = (
            proposals.filter("gain > 0")
            .groupBy("shard", "target", "ticket")
            .agg(F.sum("weight").alias("weight"))
        )
        batches = batches.collect()
        if round_index and not select_feasible_moves(batches, loads, capacity)[0]:
            break
        accepted, loads = select_feasible_moves(
            [batch for batch in batches if batch.ticket], loads, capacity
        )
        # A shard's cutoff is its lowest-priority accepted batch, ordered by ticket and then by source shard.
        cutoffs = {
            batch.target: batch.ticket * num_shards + batch.shard for batch in accepted
        }
        cutoff = F.lit([cutoffs.get(shard) for shard in range(num_shards)]).cast(
            "array<long>"
        )[F.col("target")]
        should_move = (F.col("gain") > 0) & (
            F.col("ticket") * num_shards + F.col("shard") >= cutoff
        )
        shard = F.when(should_move, F.col("target")).otherwise(F.col("shard"))
        assignments = proposals.withColumn("shard", shard).select(assignments.columns)
    return assignments, loads


def _propose_moves(
    assignments: DataFrame, edges: DataFrame, round_index: int
) -> DataFrame:
    """Add each node's best ``target`` shard, its ``gain`` in uncut edges and a priority ``ticket`` (0 if deferred)."""
    neighbour_shards = assignments.select(
        F.col("node").alias("neighbour"), F.col("shard").alias("target")
    )
    votes = join_spread(
        edges,
        neighbour_shards,
        ["neighbour"],
        sizes=assignments.select("node", "degree"),
    )
    votes = assignments.join(votes.groupBy("node", "target").count(), "node", "left")
    best = F.max(F.struct("count", F.xxhash64("target", F.lit(round_index)), "target"))
    gain = best["count"] - F.zeroifnull(
        F.max(F.when(F.col("target") == F.col("shard"), F.col("count")))
    )
    proposals = votes.groupBy(*assignments.columns).agg(
        best["target"].alias("target"), gain.alias("gain")
    )
    draw = F.pmod(
        F.xxhash64("node", F.lit(round_index)),
        F.lit(2 * _NUM_RANDOM_DRAWS if round_index else _NUM_RANDOM_DRAWS),
    )
    priority = F.when(
        draw < _NUM_RANDOM_DRAWS,
        F.least("gain", F.lit(_MAX_GAIN)) * _NUM_RANDOM_DRAWS + draw,
    ).otherwise(0)
    return proposals.withColumn("ticket", priority)


def select_feasible_moves(
    batches: Sequence[Row], loads: np.ndarray, capacity: float
) -> tuple[list[Row], np.ndarray]:
    """Return the move batches that fit within ``capacity``, preferring a higher ``ticket``, and the resulting loads.

    Each batch moves ``weight`` from ``shard`` to ``target``. All batches are accepted initially so that full shards
    can swap nodes. Each overloaded shard then rejects its lowest-priority incoming batch, which may in turn overload
    that batch's source shard. This repeats until no overloaded shard has an incoming batch.
    """
    loads, incoming = loads.copy(), defaultdict(list)
    for batch in sorted(
        batches, key=lambda batch: (batch.ticket, batch.shard), reverse=True
    ):
        incoming[batch.target].append(batch)
        loads[[batch.shard, batch.target]] += (-batch.weight, batch.weight)
    while overloaded := [
        shard for shard, queue in incoming.items() if queue and loads[shard] > capacity
    ]:
        for batch in (incoming[shard].pop() for shard in overloaded):
            loads[[batch.shard, batch.target]] += (batch.weight, -batch.weight)
    return [batch for queue in incoming.values() for batch in queue], loads


def _assign_buckets_to_shards(
    loads: np.ndarray, bucket_weights: np.ndarray
) -> np.ndarray:
    """Return each bucket's shard, filling the least-loaded shards to a common load with contiguous bucket ranges."""
    target_load = (
        (bucket_weights.sum() + np.cumsum(np.sort(loads)))
        / np.arange(1, len(loads) + 1)
    ).min()
    return np.searchsorted(
        np.cumsum(np.maximum(target_load - loads, 0))[:-1],
        np.cumsum(bucket_weights) - bucket_weights / 2,
        "right",
    )
