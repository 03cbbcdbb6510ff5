"""PageRank on an undirected, unweighted word graph.

Vertices are hash-partitioned into blocks (the ``stripe`` column), and the edges between two blocks form an edge
partition (the ``chunk`` column). Each edge partition stays in place as an array of vertex indices. In every iteration
it receives the scores of its two blocks and returns the summed contributions to their vertices, so Spark shuffles a few
arrays per partition rather than a row per edge. A high-degree vertex's edges are spread over many partitions.
"""

from __future__ import annotations

import itertools
import math
from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wordtide.settings import create_isolated_session, task_slots
from wordtide.storage import cached, materialize, scratch_folder

# Approximate limits on edges per partition and vertices per block. Together they bound task memory.
LINKS_PER_CHUNK = 4_000_000
_WORDS_PER_STRIPE = 1_000_000

# Maximum iterations in one query plan before the scores are materialized and checked for convergence.
_SWEEPS_PER_CHECK = 10

# Below this tolerance, floating-point summation error could prevent convergence.
_FINEST_TOLERANCE = 1e-10

# Iterations are identical and evenly partitioned, so they reuse generated code and do not need adaptive execution.
_SWEEP_SETTINGS = {
    "spark.sql.codegen.useIdInClassName": "false",
    "spark.sql.adaptive.enabled": "false",
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
}

# An iteration uses all cores, provided each task gets at least this many edges.
_MIN_LINKS_PER_TASK = 500_000

_STATE = ("neighbour_count", "score", "previous", "weight")
_STATE_SCHEMA = "stripe int, neighbour_count array<long>, score array<double>, previous array<double>, weight double"


def centrality(
    edges: DataFrame, damping: float = 0.85, tolerance: float = 1e-7
) -> DataFrame:
    """Compute PageRank as ``(word, neighbour_count, score)`` from one ``(word, neighbour)`` row per edge.

    Each word distributes its score evenly among its neighbours, and a word's score is ``1 - damping`` plus
    ``damping`` times its incoming contributions. Iteration continues until the relative error of every score
    is provably below ``tolerance``.
    """
    if not 0 < damping < 1:
        raise ValueError(f"damping must lie between 0 and 1, got {damping!r}")
    if tolerance < _FINEST_TOLERANCE:
        raise ValueError(
            f"tolerance must be at least {_FINEST_TOLERANCE}, got {tolerance!r}"
        )
    spark = edges.sparkSession
    with scratch_folder(spark, "centrality") as scratch_dir:
        edges = materialize(edges, f"{scratch_dir}/links")
        endpoints = edges.select(F.explode(F.array("word", "neighbour")).alias("word"))
        degrees = endpoints.groupBy("word").agg(F.count("*").alias("neighbour_count"))
        vertices = materialize(degrees, f"{scratch_dir}/nodes")
        word_count = vertices.count()
        link_count = edges.count()
        block_count = _choose_block_count(spark, word_count, link_count)
        reader = create_isolated_session(
            spark,
            {
                **_SWEEP_SETTINGS,
                "spark.sql.shuffle.partitions": str(_edge_partition_count(block_count)),
            },
        ).read
        blocks = materialize(
            _build_vertex_blocks(reader.parquet(f"{scratch_dir}/nodes"), block_count),
            f"{scratch_dir}/stripes",
        )
        edge_partitions = materialize(
            _build_edge_partitions(
                reader.parquet(f"{scratch_dir}/links"), blocks, block_count
            ),
            f"{scratch_dir}/chunks",
        )
        initial_scores = _initial_scores(
            blocks, 2 * link_count / word_count if word_count else 1.0, damping
        )
        converged = spark.read.parquet(
            _iterate_until_converged(
                initial_scores,
                edge_partitions,
                block_count,
                damping,
                tolerance,
                scratch_dir,
            )
        )
        words = spark.read.parquet(f"{scratch_dir}/stripes").hint("merge")
        scores = words.join(
            converged.select("stripe", F.col("previous").alias("score")), "stripe"
        )
        return materialize(
            scores.select(F.inline(F.arrays_zip("word", "neighbour_count", "score")))
        )


def _choose_block_count(spark: SparkSession, word_count: int, link_count: int) -> int:
    blocks_for_cores = math.floor(
        _blocks_for_partitions(
            min(task_slots(spark), link_count // _MIN_LINKS_PER_TASK)
        )
    )
    return max(
        blocks_for_cores,
        math.ceil(_blocks_for_partitions(link_count / LINKS_PER_CHUNK)),
        word_count // _WORDS_PER_STRIPE + 1,
    )


def _blocks_for_partitions(partition_count: float) -> float:
    return (math.sqrt(8 * partition_count + 1) - 1) / 2


def _edge_partition_count(block_count: int) -> int:
    return block_count * (block_count + 1) // 2


def _block_id(word: str, block_count: int) -> Column:
    return F.pmod(F.xxhash64(word), F.lit(block_count)).cast("int")


def _edge_partition_id(stripe: Column, other: Column) -> Column:
    """Return the edge partition ID for two block IDs, regardless of their order."""
    max_block_id = F.greatest(stripe, other)
    return F.shiftright(max_block_id * (max_block_id + 1), 1) + F.least(stripe, other)


def _replicate_to_edge_partitions(blocks: DataFrame, block_count: int) -> DataFrame:
    """Replicate each block to every edge partition it shares with an ``other`` block or with itself."""
    replicated = blocks.withColumn(
        "other", F.explode(F.sequence(F.lit(0), F.lit(block_count - 1)))
    )
    return replicated.withColumn(
        "chunk", _edge_partition_id(F.col("stripe"), F.col("other"))
    )


def _repartition_by_edge_partition(df: DataFrame, block_count: int) -> DataFrame:
    return df.repartitionById(_edge_partition_count(block_count), "chunk")


def _build_vertex_blocks(vertices: DataFrame, block_count: int) -> DataFrame:
    """Build one row per block with ``word`` and ``neighbour_count`` arrays. Array position is the vertex index."""
    partitioned = vertices.withColumn(
        "stripe", _block_id("word", block_count)
    ).repartitionById(block_count, "stripe")
    members = F.sort_array(F.collect_list(F.struct("neighbour_count", "word"))).alias(
        "members"
    )
    return (
        partitioned.groupBy("stripe")
        .agg(members)
        .select("stripe", "members.word", "members.neighbour_count")
    )


def _build_edge_partitions(
    edges: DataFrame, blocks: DataFrame, block_count: int
) -> DataFrame:
    """Pack each partition's edges into ``ends`` as pairs of 32-bit indices into its concatenated vertex blocks."""

    def encode_edges(edges: pa.Table, blocks: pa.Table) -> pa.Table:
        words = blocks.sort_by("stripe")["word"].combine_chunks().flatten()
        endpoints = pa.chunked_array(
            edges["word"].chunks + edges["neighbour"].chunks, words.type
        )
        src, dst = np.split(
            pc.index_in(endpoints, words).to_numpy().astype(np.int64), 2
        )
        return pa.table(
            {"chunk": blocks["chunk"][:1], "ends": [np.sort(src << 32 | dst).tobytes()]}
        )

    edges = edges.withColumn(
        "chunk",
        _edge_partition_id(
            _block_id("word", block_count), _block_id("neighbour", block_count)
        ),
    )
    words = _replicate_to_edge_partitions(blocks.select("stripe", "word"), block_count)
    grouped_edges, grouped_words = (
        _repartition_by_edge_partition(df, block_count).groupBy("chunk")
        for df in (edges, words)
    )
    return grouped_edges.cogroup(grouped_words).applyInArrow(
        encode_edges, "chunk int, ends binary"
    )


def _initial_scores(blocks: DataFrame, mean_degree: float, damping: float) -> DataFrame:
    """Initialize scores from vertex degrees, since undirected PageRank is roughly proportional to degree."""
    estimate = F.transform(
        "neighbour_count", lambda degree: 1 - damping + damping * degree / mean_degree
    )
    state = blocks.drop("word").withColumns(
        {"score": estimate, "previous": estimate, "weight": F.lit(1.0)}
    )
    return state.withColumn(
        "share",
        F.zip_with("score", "neighbour_count", lambda score, degree: score / degree),
    )


def _iterate_until_converged(
    scores: DataFrame,
    edge_partitions: DataFrame,
    block_count: int,
    damping: float,
    tolerance: float,
    scratch_dir: str,
) -> str:
    """Iterate until the ``previous`` scores are within ``tolerance``, and return the path they were written to."""
    # Cache the edges in join order so they are never shuffled or sorted again; only scores are shuffled.
    with cached(
        _repartition_by_edge_partition(
            edge_partitions, block_count
        ).sortWithinPartitions("chunk")
    ) as cached_edges:
        step, iterations = (
            _make_iteration_step(cached_edges, block_count, damping),
            _SWEEPS_PER_CHECK,
        )
        for checkpoint_id in itertools.count():
            for _ in range(iterations):
                scores = step(scores)
            scores = materialize(scores, f"{scratch_dir}/scores-{checkpoint_id}")
            error = _error_bound(scores, damping)
            if error <= tolerance:
                return f"{scratch_dir}/scores-{checkpoint_id}"
            iterations = min(
                _SWEEPS_PER_CHECK,
                1 + math.ceil(math.log(tolerance / error, _convergence_rate(damping))),
            )


def _convergence_rate(damping: float) -> float:
    """Return the expected error reduction factor per iteration."""
    return damping / (1 + math.sqrt(1 - damping**2))


def _make_iteration_step(
    edge_partitions: DataFrame, block_count: int, damping: float
) -> Callable[[DataFrame], DataFrame]:
    """Return a function that runs one PageRank iteration.

    In its output, ``residual`` is the residual of the PageRank equation for the ``previous`` score. New scores are
    extrapolated with a Chebyshev ``weight`` (Golub and Varga, 1961), which saves 70% of the iterations at damping
    0.85. The weight is a column so that every iteration runs the same generated code. A block's state is carried
    through its diagonal edge partition (the block paired with itself), which avoids a second join.
    """

    def flatten_to_numpy(lists: pa.ChunkedArray) -> np.ndarray:
        return pc.list_flatten(lists).to_numpy()

    def propagate_scores(edge_partition: pa.Table, blocks: pa.Table) -> pa.Table:
        blocks = blocks.sort_by("stripe")
        contribs = flatten_to_numpy(blocks["share"])
        endpoints = np.frombuffer(edge_partition["ends"][0].as_buffer(), np.int32)
        src = endpoints[::2].astype(np.intp)
        dst = endpoints[1::2].astype(np.intp)
        inflow = np.bincount(src, contribs[dst], len(contribs)) + np.bincount(
            dst, contribs[src], len(contribs)
        )
        block_inflows = pa.ListArray.from_arrays(
            blocks["share"].combine_chunks().offsets, inflow.astype(float)
        )
        return blocks.select(["stripe", *_STATE]).append_column("inflow", block_inflows)

    def update_scores(messages: pa.Table) -> pa.Table:
        state = messages.filter(messages["weight"].is_valid())
        (degree, score, previous), weight = (
            flatten_to_numpy(state[name]) for name in _STATE[:-1]
        ), state["weight"][0].as_py()
        jacobi_score = (
            1
            - damping
            + damping * sum(part.values.to_numpy() for part in messages["inflow"])
        )
        next_score = weight * jacobi_score + (1 - weight) * previous
        vectors = {"neighbour_count": degree, "score": next_score, "previous": score}
        vectors |= {"share": next_score / degree, "residual": jacobi_score - score}
        columns = {
            name: pa.ListArray.from_arrays([0, len(values)], values)
            for name, values in vectors.items()
        }
        next_weight = 1 / (1 - damping**2 / 4 * (2 if weight == 1 else weight))
        return pa.table(columns | {"stripe": state["stripe"], "weight": [next_weight]})

    state_cols = [
        F.when(F.col("stripe") == F.col("other"), F.col(name)).alias(name)
        for name in _STATE
    ]

    def run_iteration(scores: DataFrame) -> DataFrame:
        replicated = _repartition_by_edge_partition(
            _replicate_to_edge_partitions(scores, block_count).select(
                "chunk", "stripe", "share", *state_cols
            ),
            block_count,
        )
        # Alias the edge columns to disambiguate them from those of earlier iterations in the same plan.
        cogrouped = (
            edge_partitions.toDF("number", "ends")
            .groupBy("number")
            .cogroup(replicated.groupBy("chunk"))
        )
        messages = cogrouped.applyInArrow(
            propagate_scores, f"{_STATE_SCHEMA}, inflow array<double>"
        )
        by_block = messages.repartitionById(block_count, "stripe").groupBy("stripe")
        return by_block.applyInArrow(
            update_scores,
            f"{_STATE_SCHEMA}, share array<double>, residual array<double>",
        )

    return run_iteration


def _error_bound(scores: DataFrame, damping: float) -> float:
    """Return an upper bound on the relative error of any ``previous`` score.

    Propagation never increases the maximum degree-normalized value. A vertex's error is therefore at most its
    degree times the maximum degree-normalized residual, divided by ``1 - damping``.
    """
    residual_bound = F.max(F.abs("residual") / F.col("neighbour_count")) * F.max(
        F.col("neighbour_count") / F.greatest("previous", F.lit(1 - damping))
    )
    vertices = scores.select(
        F.inline(F.arrays_zip("neighbour_count", "previous", "residual"))
    )
    return (vertices.agg(residual_bound).first()[0] or 0.0) / (1 - damping)
