"""Connected components by randomised contraction (Boegeholz, Brand and Todor, ICDE 2020).

Each iteration merges every node into one of its neighbours, shrinking the graph by a constant factor.
The number of iterations is logarithmic in a component's size, even if it is one long chain.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wordtide.operators.joins import join_spread
from wordtide.storage import Store

# Reusing a node ordering for a few iterations lets a star graph of any size collapse in two of them.
_ITERATIONS_PER_SEED = 3


def connected_components(edges: DataFrame, store: Store) -> DataFrame:
    """Return ``(node, component)`` for every node in ``edges``, a two-column undirected edge list.

    A component is labelled with one of its nodes. The result reads from tables that ``store`` has written.
    """
    edges = store(edges.toDF("node", "neighbour"))
    levels = []
    while not levels or not edges.isEmpty():
        levels.append(
            store(
                _choose_representatives(edges, seed=len(levels) // _ITERATIONS_PER_SEED)
            )
        )
        edges = store(_contract_edges(edges, levels[-1]))

    components = levels.pop().select("node", F.col("leader").alias("component"))
    for representatives in reversed(levels):
        joined = join_spread(
            representatives.drop("degree"),
            components.toDF("leader", "component"),
            ["leader"],
            "left",
        )
        components = joined.select(
            "node", F.coalesce("component", "leader").alias("component")
        )
    return components


def _choose_representatives(edges: DataFrame, seed: int) -> DataFrame:
    """Choose each node's representative: the node with the lowest seeded hash among itself and its neighbours."""
    symmetric_edges = edges.select(
        F.stack(F.lit(2), "node", "neighbour", "neighbour", "node").alias(
            "node", "neighbour"
        )
    )
    node_key, neighbour_key = (
        F.struct(F.xxhash64(F.lit(seed), name).alias("draw"), F.col(name).alias("node"))
        for name in ("node", "neighbour")
    )
    return symmetric_edges.groupBy("node").agg(
        F.min(F.least(node_key, neighbour_key))["node"].alias("leader"),
        F.count("*").alias("degree"),
    )


def _contract_edges(edges: DataFrame, representatives: DataFrame) -> DataFrame:
    """Replace each endpoint with its representative, then drop self-loops and duplicate edges."""
    for endpoint in ("node", "neighbour"):
        lookup = representatives.select(
            F.col("node").alias(endpoint), F.col("leader").alias(f"{endpoint}_leader")
        )
        edges = join_spread(
            edges, lookup, [endpoint], sizes=representatives.select("node", "degree")
        )
    endpoint_cols = ("node_leader", "neighbour_leader")
    contracted = edges.select(
        F.least(*endpoint_cols).alias("node"),
        F.greatest(*endpoint_cols).alias("neighbour"),
    )
    return contracted.filter(F.col("node") != F.col("neighbour")).distinct()
