"""Near-duplicate clustering by an exact Jaccard similarity join on word shingles, using parity sketches.

1. Screen documents by their most populated blocks. Most share too few blocks to have a match and are pruned.
2. Deduplicate the remaining shingle sets and order their blocks rarest first, to keep boilerplate out of the buckets.
3. Verify each bucket member against the leader, its most typical member. This alone connects large duplicate clusters.
4. Compare members outside their bucket's largest component with the rest of the bucket: by size, then by sketch
   Hamming distance, then exactly. The only pairs skipped are those already in the same component.

Shingles are compared by 64-bit hashes. Every join on a potentially skewed key is spread across tasks.
"""

from __future__ import annotations

from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wordtide.llm.arrays import to_long_list_array, flat_map_batches, split_batches
from wordtide.llm.parity_sketch import (
    FOLDED_WORDS,
    ParitySketcher,
    compute_folded_sketch,
)
from wordtide.llm.rows import join_annotations, pack_rows, row_key, unpack_rows
from wordtide.operators.components import connected_components
from wordtide.operators.joins import join_null_safe, join_spread, prefilter_by_keys
from wordtide.storage import Store, materialize, scratch_tables


def near_duplicate_groups(
    docs: DataFrame, shingle_words: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``component_size`` for each input row.

    Each document's full text is converted to a set of shingles of ``shingle_words`` words, with A-Z lowercased; a
    shorter text is a single shingle. Two documents share an edge if their Jaccard similarity is at least ``threshold``.
    Each connected component is identified by its smallest ``doc_id``, and its size is its row count.

    Null texts and texts with no words have an empty set and never match. Duplicate rows count as ordinary duplicates,
    and rows that share only an id are compared by their own texts. Rows with a null id are included, but are skipped
    when choosing the component id. Other columns are ignored.
    """
    groups = _compute_duplicate_groups(docs, shingle_words, threshold)
    return groups.select(
        "row_key.doc_id",
        "n_shingles",
        F.col("first.doc_id").alias("component_id"),
        "component_size",
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Keep the row with the smallest ``doc_id`` in each component of :func:`near_duplicate_groups`, unchanged.

    Ties are broken by row content, and identical rows are deduplicated. Rows with no words are always kept.
    """
    duplicates = _compute_duplicate_groups(docs, shingle_words, threshold).filter(
        F.col("component_size") > 1
    )
    flags = materialize(
        duplicates.select(
            "row_key", (F.col("row_key") == F.col("first")).alias("is_first")
        ).distinct()
    )
    rows = join_annotations(pack_rows(docs), flags).filter(
        F.coalesce("is_first", F.lit(True))
    )
    row_num = F.row_number().over(
        Window.partitionBy("row_key").orderBy(
            F.to_json(F.col("row").dropFields("text"))
        )
    )
    return unpack_rows(
        rows.withColumn("repeat", row_num).filter(
            F.col("is_first").isNull() | (F.col("repeat") == 1)
        )
    )


def _compute_duplicate_groups(
    docs: DataFrame, shingle_words: int, threshold: float
) -> DataFrame:
    """Return each row's ``row_key``, ``n_shingles``, its component's ``first`` row key and ``component_size``."""
    if shingle_words < 1 or not 0 < threshold <= 1:
        raise ValueError("shingle_words must be at least 1 and threshold in (0, 1]")
    sketcher = ParitySketcher(
        shingle_words, Fraction(threshold).limit_denominator(1_000_000)
    )
    docs = docs.select(row_key(), F.col("doc_id").cast("long"), "text")
    with scratch_tables(docs.sparkSession, "near-duplicates") as store:
        rows = store(_compute_signatures(docs, sketcher))
        ids = store(_find_candidate_ids(docs, rows, sketcher))
        candidates = join_null_safe(
            prefilter_by_keys(docs, ids),
            ids.hint("shuffle_hash"),
            ["doc_id"],
            "left_semi",
        )
        sets = store(_deduplicate_shingle_sets(candidates, sketcher))
        labels = sets.select("node", "digest").join(
            _find_connected_components(sets, sketcher, store), "node", "left"
        )
        labels = labels.select(
            "digest",
            F.col("component").cast("string").cast("binary").alias("component"),
        )
        rows = join_spread(rows, labels, ["digest"], "left")
        rows = store(
            rows.select(
                "row_key",
                "n_shingles",
                F.coalesce("component", "digest").alias("component"),
            )
        )

        first_key = F.min(F.struct(F.isnull("row_key.doc_id"), "row_key"))["row_key"]
        stats = (
            rows.filter("n_shingles > 0")
            .groupBy("component")
            .agg(first_key.alias("first"), F.count("*").alias("n"))
        )
        stats = store(stats)
        joined = join_spread(
            rows, stats, ["component"], "left", stats.select("component", "n")
        )
        singleton_defaults = {
            "first": F.coalesce("first", "row_key"),
            "component_size": F.coalesce("n", F.lit(1)),
        }
        return materialize(
            joined.withColumns(singleton_defaults).drop("component", "n")
        )


def _compute_signatures(docs: DataFrame, sketcher: ParitySketcher) -> DataFrame:
    def emit_signatures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            sets = sketcher.sets(batch["text"])
            sizes = [len(shingles) for shingles in sets]
            limits = [sketcher.max_unshared(size) for size in sizes]
            yield pa.record_batch(
                {
                    "row_key": batch["row_key"],
                    "digest": _hash_shingle_sets(sets),
                    "n_shingles": sizes,
                    "max_unshared": limits,
                }
            )

    schema = "row_key struct<doc_id: long, content: long>, digest binary, n_shingles long, max_unshared long"
    return docs.select("row_key", "text").mapInArrow(emit_signatures, schema)


def _find_candidate_ids(
    docs: DataFrame, signatures: DataFrame, sketcher: ParitySketcher
) -> DataFrame:
    """Return the ids that may have a near duplicate. Screening keys are only aggregated, so key skew is harmless."""

    def emit_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            keys = [
                sketcher.screening_keys(shingles)
                for shingles in sketcher.sets(batch["text"])
            ]
            row_indices = np.repeat(
                np.arange(len(keys)), [len(doc_keys) for doc_keys in keys]
            )
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(row_indices),
                    "key": np.concatenate(keys),
                }
            )

    keys = docs.select("doc_id", "text").mapInArrow(emit_keys, "doc_id long, key long")
    key_counts = keys.groupBy("key").agg(
        F.min("doc_id").alias("doc_id"), F.count("*").alias("holders")
    )
    unshared = (
        key_counts.filter("holders = 1")
        .groupBy("doc_id")
        .agg(F.count("*").alias("unshared"))
    )
    # Rows with the same id have their counts combined, so duplicate ids are never pruned.
    limits = signatures.groupBy("row_key.doc_id").agg(
        F.when(F.count("*") == 1, F.max("max_unshared")).alias("max_unshared")
    )
    is_candidate = F.coalesce(F.col("unshared") <= F.col("max_unshared"), F.lit(True))
    return limits.join(unshared, "doc_id", "left").filter(is_candidate).select("doc_id")


def _deduplicate_shingle_sets(docs: DataFrame, sketcher: ParitySketcher) -> DataFrame:
    """Return a ``node`` id, ``digest``, ``size``, ``shingles`` and folded ``sketch`` per distinct non-empty set."""

    def emit_shingle_sets(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            if sets := [
                shingles for shingles in sketcher.sets(batch["text"]) if len(shingles)
            ]:
                sketches = to_long_list_array(
                    [compute_folded_sketch(shingles) for shingles in sets]
                )
                yield pa.record_batch(
                    {
                        "digest": _hash_shingle_sets(sets),
                        "shingles": to_long_list_array(sets),
                        "sketch": sketches,
                    }
                )

    sets = docs.select("text").mapInArrow(
        emit_shingle_sets, "digest binary, shingles array<long>, sketch array<long>"
    )
    node_columns = {
        "size": F.size("shingles").cast("long"),
        "node": F.monotonically_increasing_id(),
    }
    return (
        sets.dropDuplicates(["digest"])
        .sortWithinPartitions("digest")
        .withColumns(node_columns)
    )


def _hash_shingle_sets(sets: list[np.ndarray]) -> pa.Array:
    return pa.array(
        [xxhash.xxh3_128_digest(shingles.tobytes()) for shingles in sets], pa.binary()
    )


def _find_connected_components(
    sets: DataFrame, sketcher: ParitySketcher, store: Store
) -> DataFrame:
    """Return ``(node, component)`` for each shingle set with at least one edge."""
    members = store(_assign_buckets(sets, sketcher, store))
    buckets = store(_deduplicate_buckets(members))
    non_leaders = join_spread(
        members.select("key", "node"),
        buckets,
        ["key"],
        sizes=buckets.select("key", "members"),
    )
    non_leaders = store(non_leaders.filter("node != leader"))
    edges = store(
        _verify_pairs(
            store(non_leaders.select("node", "leader").distinct()), sets, sketcher
        )
    )
    components = store(connected_components(edges, store))

    candidates = _find_candidate_pairs(
        non_leaders.filter("members > 2").select("key", "node"),
        components,
        sets,
        sketcher,
        store,
    )
    new_edges = store(_verify_pairs(store(candidates), sets, sketcher))
    if new_edges.isEmpty():
        return components
    return connected_components(
        components.filter("node != component").union(new_edges), store
    )


def _assign_buckets(
    sets: DataFrame, sketcher: ParitySketcher, store: Store
) -> DataFrame:
    """Return ``(key, node, unshared)`` for the shared blocks in each set's prefix: its ``d + 1`` rarest per band.

    Empty blocks sort last, so they are only emitted for sets with too few non-empty blocks.
    """

    def emit_blocks(batch: pa.RecordBatch) -> Iterator[tuple]:
        for node, shingles in zip(batch["node"].to_pylist(), batch["shingles"]):
            prefix_len = sketcher.max_difference(len(shingles)) + 1
            for keys, counts in sketcher.blocks(
                shingles.values.to_numpy().view(np.uint64)
            ):
                nonempty = keys[counts > 0]
                block_keys = (
                    nonempty
                    if len(nonempty) >= prefix_len
                    else np.concatenate((nonempty, keys[counts == 0]))
                )
                yield node, len(keys), prefix_len, len(nonempty), block_keys

    schema = "node long, band int, wanted int, filled int, keys array<long>"
    bands = store(
        flat_map_batches(
            sets.select("node", "shingles"), emit_blocks, schema, sized_by="shingles"
        )
    )
    suffix_len = (F.size("keys") - F.col("wanted")).alias("spare")
    blocks = bands.select(
        "node",
        "band",
        "wanted",
        "filled",
        suffix_len,
        F.posexplode("keys").alias("at", "key"),
    )
    blocks = blocks.withColumn("is_empty", F.col("at") >= F.col("filled")).drop(
        "at", "filled"
    )
    shared_keys = store(blocks.groupBy("key").count().filter("count > 1"))
    # Unshared blocks are the rarest, so dropping the most frequent blocks leaves the shared part of the prefix.
    band_window = Window.partitionBy("node", "band")
    reverse_rank = F.row_number().over(
        band_window.orderBy(F.desc("is_empty"), F.desc("count"), "key")
    )
    unshared = F.col("wanted") + F.col("spare") - F.count("*").over(band_window)
    shared_blocks = join_spread(blocks, shared_keys, ["key"], sizes=shared_keys)
    ranked = shared_blocks.withColumns(
        {"from_last": reverse_rank, "unshared": unshared}
    )
    return ranked.filter("from_last > spare").select("key", "node", "unshared")


def _deduplicate_buckets(members: DataFrame) -> DataFrame:
    """Return one ``(key, leader, members)`` row per distinct member set. The leader has the fewest unshared blocks."""
    buckets = members.groupBy("key").agg(
        F.min(F.struct("unshared", "node"))["node"].alias("leader"),
        F.count("*").alias("members"),
        F.bit_xor(F.xxhash64("node")).alias("roster"),
    )
    by_membership = buckets.filter("members > 1").groupBy("leader", "members", "roster")
    return by_membership.agg(F.min("key").alias("key")).drop("roster")


def _find_candidate_pairs(
    non_leaders: DataFrame,
    components: DataFrame,
    sets: DataFrame,
    sketcher: ParitySketcher,
    store: Store,
) -> DataFrame:
    """Return pairs in the same bucket but different components that pass the size and sketch filters."""
    labelled = non_leaders.join(components, "node", "left").withColumn(
        "component", F.coalesce("component", "node")
    )
    labelled = store(labelled)
    mixed_buckets = store(
        labelled.groupBy("key", "component")
        .count()
        .groupBy("key")
        .agg(
            F.max(F.struct("count", "component")).alias("main"),
            F.sum("count").alias("members"),
        )
        .filter("main.count < members")
    )
    bucket_sizes = mixed_buckets.select("key", "members")
    members = store(join_spread(labelled, mixed_buckets, ["key"], sizes=bucket_sizes))
    members = members.join(sets.select("node", "size", "sketch"), "node")
    # The largest component ranks last, so its members are never paired with each other.
    rank = F.struct(
        (F.col("component") == F.col("main.component")).alias("is_main"), "component"
    ).alias("rank")
    members = members.select("key", "node", rank, "size", "sketch")
    other_members = members.filter("NOT rank.is_main").toDF(
        "key", "other", "other_rank", "other_size", "other_sketch"
    )
    hamming = F.expr(
        " + ".join(
            f"bit_count(sketch[{i}] ^ other_sketch[{i}])" for i in range(FOLDED_WORDS)
        )
    )
    min_differences = F.greatest(hamming, F.abs(F.col("size") - F.col("other_size")))
    return (
        join_spread(members, other_members, ["key"], sizes=bucket_sizes)
        .filter(
            (F.col("other_rank") < F.col("rank"))
            & _is_similar(min_differences, sketcher)
        )
        .select(F.least("node", "other"), F.greatest("node", "other"))
        .toDF("node", "other")
        .distinct()
    )


def _verify_pairs(
    pairs: DataFrame, sets: DataFrame, sketcher: ParitySketcher
) -> DataFrame:
    """Return the node pairs whose exact Jaccard similarity meets the threshold."""
    pairs = pairs.toDF("node", "other")
    sets = sets.select("node", "size", "shingles")
    joined = join_spread(pairs, sets, ["node"])
    other_sets = sets.toDF("other", "other_size", "other_shingles")
    joined = join_spread(
        joined, other_sets, ["other"], sizes=pairs.groupBy("other").count()
    )
    differences = (
        F.col("size")
        + F.col("other_size")
        - 2 * F.size(F.array_intersect("shingles", "other_shingles"))
    )
    return joined.filter(_is_similar(differences, sketcher)).select("node", "other")


def _is_similar(differences: Column, sketcher: ParitySketcher) -> Column:
    """Test the Jaccard threshold, using ``similarity = (total_size - differences) / (total_size + differences)``."""
    total_size = F.col("size") + F.col("other_size")
    numerator, denominator = sketcher.threshold.as_integer_ratio()
    return differences.cast("long") * (denominator + numerator) <= total_size * (
        denominator - numerator
    )
