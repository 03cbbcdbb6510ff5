"""Remove passages that are exact or near duplicates of text in an earlier document.

1. Reduce each text's word shingles to compact windows using several hash functions.
2. Pair each window whose signature occurs in multiple documents with the earliest of them, found by aggregation.
   A passage shared by a million documents therefore produces only a million pairs.
3. Merge the window intervals within each document. A range becomes a candidate when enough hash functions agree on
   the same source at roughly the same offset.
4. Verify each candidate against the words of its source.
5. Run an exact-match check on the remaining ranges where every hash function found a shared signature. This is needed
   because the earliest document may contain only part of a passage and mask the true source.
6. Pair the windows around the remaining words with every occurrence of their signatures in earlier documents, and
   verify them the same way. A document is skipped only if it lacks too many shingles to be a source.
   Texts with the same candidate sources form blocks, so a source's words are shuffled once per block, not per text.
   The sources containing a shingle are looked up once per band of blocks. When a text has many candidate sources,
   prefix sums first prune those that cannot reach the similarity threshold.

Words are compared by 64-bit hashes. Every join on a potentially skewed key is spread across tasks.
"""

from __future__ import annotations

import bisect
from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import DataType

from wordtide.llm import arrays
from wordtide.llm.compact_windows import (
    TokenIndex,
    compact_windows,
    find_candidate_spans,
    voted_ranges,
    voted_ranges_by_group,
)
from wordtide.llm.rows import join_annotations, pack_rows, row_key, unpack_rows
from wordtide.operators.joins import join_spread, prefilter_by_keys
from wordtide.settings import session_defaults
from wordtide.storage import Store, materialize, scratch_tables

_KEY = ["doc_id", "content"]
_RANGE = "start: int, end: int"
_MATCH = f"struct<{_RANGE}, source_id: long, source_start: int, source_end: int>"
_SPAN_SCHEMA = (
    "doc_id long, content long, start int, end int, source_id long, similarity double"
)
_PART = [*_KEY, "offset"]
_PART_SCHEMA = "doc_id long, content long, offset int, words array<long>, places array<long>, open array<int>"

# Use a shuffled hash join, which avoids sorting, when every partition on one side fits within this size.
_JOIN_DEFAULTS = {"spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m"}

# Each pass multiplies the number of candidate sources tried per shingle by this factor, until all have been tried.
_HOLDER_GROWTH = 32

# A block has up to 2**9 parts, and up to 2**18 words unless it has a single part.
_BLOCK_PART_BITS = 9
_BLOCK_WORD_BITS = 18

# A band has 2**6 blocks, so any subset of them fits in a 64-bit mask.
_BAND_BITS = 6

# A block's sources are salted into buckets of about this many words, which are processed by different tasks.
_WORDS_PER_PIECE = 1 << 17

# Each task joins windows in batches of sources sized to produce about this many pairs.
_WINDOW_PAIRS_PER_SLICE = 1 << 17


@dataclass(frozen=True)
class PassageRule:
    """Duplicate criteria: at least ``min_words`` words whose shingles reach the Jaccard similarity ``threshold``.

    A position is a candidate if ``min_votes`` of ``hash_count`` MinHash values agree. With the defaults, the
    probability is 97% for a minimum-length passage exactly at the threshold, and 100% for an exact duplicate.
    """

    min_words: int = 50
    shingle_words: int = 5
    threshold: float = 0.8
    hash_count: int = 4
    min_votes: int = 2

    def __post_init__(self) -> None:
        if not 1 <= self.shingle_words <= self.min_words <= 4096:
            raise ValueError("1 <= shingle_words <= min_words <= 4096 must hold")
        if not 1 <= self.min_votes <= self.hash_count <= 256:
            raise ValueError("1 <= min_votes <= hash_count <= 256 must hold")
        if not 0 < self.threshold <= 1:
            raise ValueError("threshold must be in (0, 1]")

    @property
    def width(self) -> int:
        """The number of shingles in a minimum-length passage."""
        return self.min_words - self.shingle_words + 1


def remove_repeated_spans(
    docs: DataFrame, rule: PassageRule = PassageRule()
) -> DataFrame:
    """Remove from each ``text`` the passages duplicated from a document with a smaller ``doc_id``.

    Adds ``n_words`` (before removal), ``n_cut_words`` and ``cut_spans``. Each span has the word positions ``start``
    and ``end`` (exclusive), a ``source_id`` and a ``similarity``. Spans may overlap. Whitespace following a span is
    removed with it; all other bytes are preserved. Afterwards, no run of ``min_words`` original words remains in two
    documents.

    Texts are searched in full regardless of length. Null, empty and short texts are unchanged, as are repeats within a
    single text. Rows with the same id are never sources for each other, and duplicate rows get identical results. Rows
    with a null id cannot be ordered, so they are neither modified nor used as sources.
    """
    texts = (
        docs.where(F.col("doc_id").isNotNull())
        .select(row_key(), "text")
        .select("row_key.*", "text")
    )
    spark = docs.sparkSession
    with session_defaults(spark, _JOIN_DEFAULTS), scratch_tables(
        spark, "passages"
    ) as store:
        with scratch_tables(spark, "windows") as temp_store:
            windows = store(_find_shared_windows(texts, rule, temp_store))
        segments = store(
            _find_shared_segments(
                texts.join(windows.hint("shuffle_hash"), "doc_id"), rule
            )
        )
        matches = segments.select(*_PART, "words", F.inline("matches"))
        spans = store(_verify_spans(matches, segments, rule))
        with scratch_tables(spark, "runs") as temp_store:
            spans = spans.unionByName(
                store(_find_residual_repeats(segments, spans, rule, temp_store))
            )
        spans = _add_alternate_source_spans(segments, spans, rule, store)
        span = F.struct("start", "end", "source_id", "similarity")
        doc_spans = materialize(
            spans.groupBy(F.struct(*_KEY).alias("row_key")).agg(
                F.collect_set(span).alias("spans")
            )
        )
    empty_spans = F.array().cast(doc_spans.schema["spans"].dataType)
    rows = join_annotations(pack_rows(docs), doc_spans).withColumn(
        "spans", F.sort_array(F.coalesce("spans", empty_spans))
    )
    rows = rows.withColumn("cut", _remove_spans(F.col("row.text"), F.col("spans")))
    output_columns = {
        name: F.col("cut")[name] for name in ("text", "n_words", "n_cut_words")
    }
    return unpack_rows(rows, output_columns | {"cut_spans": F.col("spans")})


def _find_shared_windows(
    texts: DataFrame, rule: PassageRule, store: Store
) -> DataFrame:
    """Collect per ``doc_id`` the ``windows`` whose signature occurs in another document, with their earliest source."""

    def emit_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in arrays.split_batches(batches):
            words = arrays.split_words(batch["text"])
            tokens = arrays.shingle_hashes(
                arrays.word_hashes(words), rule.shingle_words
            )
            starts = words.offsets[:-1]
            ends = words.offsets[1:] - rule.shingle_words + 1
            for seed in range(rule.hash_count):
                row, signature, centre, first, last = compact_windows(
                    tokens, starts, ends, rule.width, seed
                )
                # Include the seed to distinguish windows at the same position from different hash functions.
                place = (
                    centre << 32 | seed << 24 | (centre - first) << 12 | (centre - last)
                )
                yield pa.record_batch(
                    {
                        "signature": signature,
                        "doc_id": batch["doc_id"].take(row),
                        "place": place,
                    }
                )

    windows = store(
        texts.select("doc_id", "text").mapInArrow(
            emit_windows, "signature long, doc_id long, place long"
        )
    )
    # Most signatures occur only once. A purely numeric aggregation is the cheapest way to filter them out.
    aggs = (
        F.count("*").alias("count"),
        F.min("doc_id").alias("source_id"),
        F.max("doc_id").alias("last_id"),
    )
    counts = windows.groupBy("signature").agg(*aggs)
    repeated = store(counts.where("source_id < last_id").drop("last_id"))
    key_counts = repeated.select("signature", "count")
    windows = prefilter_by_keys(windows, repeated.select("signature"))
    windows = store(
        join_spread(windows, repeated.drop("count"), ["signature"], sizes=key_counts)
    )
    anchor = F.min(F.shiftright("place", 32)).alias("anchor")
    sources = windows.where("doc_id = source_id").groupBy("signature").agg(anchor)
    shared = join_spread(windows, sources, ["signature"], sizes=key_counts)
    return shared.groupBy("doc_id").agg(
        F.collect_set(F.struct("place", "source_id", "anchor")).alias("windows")
    )


def _find_shared_segments(texts: DataFrame, rule: PassageRule) -> DataFrame:
    """Find the text segments covered by enough shared windows, padded because a passage may extend beyond them.

    Each segment has its ``words`` starting at ``offset``, its candidate ``matches``, and the ``unanimous`` ranges where
    the windows of all hash functions are shared. Window positions are stored in ``places`` if the signature occurs in
    an earlier document, and in ``first_places`` otherwise.
    """

    def extract_segments(batch: pa.RecordBatch) -> dict[str, pa.Array]:
        place, source, anchor = (
            field.to_numpy() for field in batch["windows"].flatten().flatten()
        )
        row, (first, last) = _list_parent_indices(
            batch["windows"]
        ), _unpack_start_ranges(place)
        segment_row, start, end = voted_ranges_by_group(
            row, first, last, rule.min_votes, 3 * rule.min_words
        )
        if not len(segment_row):
            return {}
        start = np.maximum(start - rule.min_words, 0)
        end = end - rule.min_words
        window_idx, segment = _find_overlaps(
            row, first, first, segment_row, start, end - 1
        )
        place, source, anchor, first, last = (
            values[window_idx] for values in (place, source, anchor, first, last)
        )
        rows, text_idx = np.unique(segment_row, return_inverse=True)
        words = arrays.split_words(batch["text"].take(rows))
        sizes = np.minimum(end, np.diff(words.offsets)[text_idx]) - start
        hashes = arrays.word_hashes(words).view(np.int64)[
            arrays.concat_ranges(words.offsets[text_idx] + start, sizes)
        ]
        is_repeat = source != batch["doc_id"].to_numpy()[segment_row[segment]]
        matches = _find_candidate_matches(
            *(values[is_repeat] for values in (segment, source, place, anchor)), rule
        )
        unanimous_segment, *unanimous = voted_ranges_by_group(
            segment, first, last, rule.hash_count, rule.min_words
        )

        def group_by_segment(
            segment_idx: np.ndarray, values: np.ndarray | pa.Array
        ) -> pa.Array:
            return arrays.to_list_array(
                values, np.searchsorted(segment_idx, np.arange(len(segment_row) + 1))
            )

        return {name: batch[name].take(segment_row) for name in _KEY} | {
            "offset": start,
            "words": arrays.to_list_array(hashes, arrays.counts_to_offsets(sizes)),
            "matches": group_by_segment(
                matches.part,
                pa.StructArray.from_arrays(matches[1:], matches._fields[1:]),
            ),
            "unanimous": group_by_segment(
                unanimous_segment,
                pa.StructArray.from_arrays(unanimous, ["start", "end"]),
            ),
            "places": group_by_segment(segment[is_repeat], place[is_repeat]),
            "first_places": group_by_segment(segment[~is_repeat], place[~is_repeat]),
        }

    def emit_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        results = map(extract_segments, arrays.split_batches(batches))
        return (
            pa.record_batch(columns).cast(arrow_schema)
            for columns in results
            if columns
        )

    schema = (
        f"doc_id long, content long, offset int, words array<long>, matches array<{_MATCH}>, "
        f"unanimous array<struct<{_RANGE}>>, places array<long>, first_places array<long>"
    )
    arrow_schema = to_arrow_schema(DataType.fromDDL(schema))
    return texts.mapInArrow(emit_segments, schema).dropDuplicates(_PART)


def _unpack_start_ranges(place: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Decode the first and last start position of each bit-packed window."""
    centre = place >> 32
    return centre - (place >> 12 & 0xFFF), centre - (place & 0xFFF)


def _list_parent_indices(lists: pa.Array) -> np.ndarray:
    """Return the parent row index of each element in a list column."""
    return np.repeat(np.arange(len(lists)), lists.value_lengths().to_numpy())


def _find_overlaps(
    group: np.ndarray,
    first: np.ndarray,
    last: np.ndarray,
    range_group: np.ndarray,
    low: np.ndarray,
    high: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Find the intervals that overlap one of their group's sorted ranges ``[low, high]``.

    Returns the interval indices and the matching range indices, ordered by range.
    """
    range_idx = (
        np.searchsorted(range_group << 32 | low, group << 32 | last, "right") - 1
    )
    interval_idx = np.flatnonzero(
        group << 32 | first <= np.append(range_group << 32 | high, -1)[range_idx]
    )
    interval_idx = interval_idx[np.argsort(range_idx[interval_idx], kind="stable")]
    return interval_idx, range_idx[interval_idx]


class _CandidateMatches(NamedTuple):
    part: np.ndarray
    start: np.ndarray
    end: np.ndarray
    source_id: np.ndarray
    source_start: np.ndarray
    source_end: np.ndarray


def _find_candidate_matches(
    part: np.ndarray,
    source: np.ndarray,
    place: np.ndarray,
    anchor: np.ndarray,
    rule: PassageRule,
) -> _CandidateMatches:
    """Return the part and source ranges where enough windows match the same source at roughly the same offset."""
    shift = anchor - (place >> 32)
    order = np.lexsort((shift, source, part))
    part, source, shift, (first, last) = (
        part[order],
        source[order],
        shift[order],
        _unpack_start_ranges(place[order]),
    )
    is_group_start = np.ones(len(order), bool)
    is_group_start[1:] = (
        (part[1:] != part[:-1])
        | (source[1:] != source[:-1])
        | (np.diff(shift) > rule.min_words)
    )
    group = np.cumsum(is_group_start)
    margin = 3 * rule.min_words
    range_group, start, end = voted_ranges_by_group(
        group, first, last, rule.min_votes, margin
    )
    window_idx, range_idx = _find_overlaps(
        group, first, last, range_group, start, end - margin
    )
    bounds = np.searchsorted(range_idx, np.arange(len(range_group) + 1))
    min_idx = window_idx[bounds[:-1]]
    max_idx = window_idx[bounds[1:] - 1]
    start = start - rule.min_words
    end = end - rule.min_words
    return _CandidateMatches(
        part[min_idx],
        start,
        end,
        source[min_idx],
        start + shift[min_idx],
        end + shift[max_idx],
    )


def _build_shingle_index(
    words: pa.Array, rule: PassageRule
) -> tuple[np.ndarray, np.ndarray, TokenIndex]:
    """Flatten word lists and return the shingle hash starting at each word, the list offsets and a token index."""
    hashes = np.append(
        words.flatten().to_numpy().view(np.uint64),
        np.zeros(rule.shingle_words - 1, np.uint64),
    )
    tokens = arrays.shingle_hashes(hashes, rule.shingle_words)
    bounds = arrays.counts_to_offsets(words.value_lengths().to_numpy())
    return tokens.view(np.int64), bounds, TokenIndex(tokens, bounds)


def _build_span_batch(
    parts: pa.RecordBatch,
    start: np.ndarray,
    end: np.ndarray,
    source_id: np.ndarray,
    similarity: np.ndarray,
) -> pa.RecordBatch:
    columns = {
        "start": start.astype(np.int32),
        "end": end.astype(np.int32),
        "source_id": source_id,
    }
    return pa.record_batch(
        {name: parts[name] for name in _KEY} | columns | {"similarity": similarity}
    )


def _verify_spans(
    matches: DataFrame, segments: DataFrame, rule: PassageRule
) -> DataFrame:
    """Return the candidate spans that meet the similarity threshold, comparing only the matched word ranges."""

    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in arrays.split_batches(batches, "words"):
            _, bounds, index = _build_shingle_index(
                pa.concat_arrays([batch["words"], batch["source_words"]]), rule
            )
            (low, source_low), (high, source_high) = np.split(bounds[:-1], 2), np.split(
                bounds[1:] - shingle_tail, 2
            )
            offset, source_id, shift = (
                batch[name].to_numpy() for name in ("start", "source_id", "shift")
            )
            ranges = np.stack(
                (low, high, source_low, source_high, source_low - low + shift)
            )
            for row, start, end, similarity in index.similar_spans(
                ranges, rule.width, rule.threshold
            ):
                keys = batch.select(_KEY).take(row)
                base = (low - offset)[row]
                yield _build_span_batch(
                    keys,
                    start - base,
                    end - base + shingle_tail,
                    source_id[row],
                    similarity,
                )

    shingle_tail = rule.shingle_words - 1
    candidates = matches.withColumn(
        "words", _slice_words("words", "offset", "start", "end")
    )
    sources = segments.select("doc_id", "offset", "words").toDF(
        "source_id", "source_offset", "source_words"
    )
    sources = prefilter_by_keys(sources, matches.select("source_id"))
    target_start = F.greatest("start", "offset")
    source_start = F.greatest("source_start", "source_offset")
    overlap = (
        F.least("source_end", F.col("source_offset") + F.size("source_words"))
        - source_start
    )
    pairs = (
        join_spread(
            candidates,
            sources,
            ["source_id"],
            sizes=matches.groupBy("source_id").count(),
        )
        .where(overlap >= rule.shingle_words)
        .select(
            *_KEY,
            "source_id",
            "words",
            target_start.alias("start"),
            (
                target_start - F.col("start") - source_start + F.col("source_start")
            ).alias("shift"),
            _slice_words(
                "source_words", "source_offset", "source_start", "source_end"
            ).alias("source_words"),
        )
    )
    return pairs.mapInArrow(verify, _SPAN_SCHEMA)


def _slice_words(words: str, offset: str, start: str, end: str) -> Column:
    first = F.greatest(start, offset)
    return F.slice(
        words, first - F.col(offset) + 1, F.greatest(F.col(end) - first, F.lit(0))
    )


def _shingle_word_lists(word_lists: pa.Array, width: int) -> list[np.ndarray]:
    shingles = arrays.shingle_hashes(
        word_lists.flatten().to_numpy().view(np.uint64), width
    )
    bounds = arrays.counts_to_offsets(word_lists.value_lengths().to_numpy()).tolist()
    return [
        shingles[start : max(end - width + 1, start)]
        for start, end in zip(bounds, bounds[1:])
    ]


def _find_residual_repeats(
    segments: DataFrame, spans: DataFrame, rule: PassageRule, store: Store
) -> DataFrame:
    """Return spans for runs of ``min_words`` words that ``spans`` leaves, fully or partly, in multiple documents."""

    def emit_residual_runs(batch: pa.RecordBatch) -> Iterator[tuple]:
        rows = zip(
            *(
                batch[name].to_pylist()
                for name in (*_KEY, "offset", "unanimous", "cuts")
            )
        )
        runs = _shingle_word_lists(batch["words"], rule.min_words)
        for (doc_id, content, offset, unanimous, cut_spans), hashes in zip(rows, runs):
            is_residual = np.zeros(len(hashes), bool)
            for ranges, value in ((unanimous, True), (cut_spans or [], False)):
                for span in ranges:
                    is_residual[
                        max(span["start"] - offset, 0) : max(
                            span["end"] - offset - rule.min_words + 1, 0
                        )
                    ] = value
            for start, end in zip(*arrays.find_true_runs(is_residual)):
                yield doc_id, content, offset + start, hashes[start:end].view(np.int64)

    residuals = _with_cut_spans(
        segments.select(*_PART, "words", "unanimous").where(F.size("unanimous") > 0),
        spans,
    )
    schema = "doc_id long, content long, offset int, runs array<long>"
    residuals = store(
        arrays.flat_map_batches(residuals, emit_residual_runs, schema, sized_by="words")
    )
    runs = residuals.select(*_KEY, "offset", F.posexplode("runs").alias("at", "run"))
    counts = runs.groupBy("run").agg(
        F.count("*").alias("count"), F.min("doc_id").alias("source_id")
    )
    repeated = store(counts.where("count > 1"))
    runs = prefilter_by_keys(runs, repeated.select("run"))
    duplicates = join_spread(
        runs, repeated, ["run"], sizes=repeated.select("run", "count")
    ).where("doc_id > source_id")
    starts_agg = F.sort_array(F.collect_set(F.col("offset") + F.col("at"))).alias(
        "starts"
    )
    starts = F.col("starts")
    firsts = F.filter(
        starts, lambda start, i: ~F.get(starts, i - 1).eqNullSafe(start - 1)
    )
    lasts = F.filter(
        starts, lambda start, i: ~F.get(starts, i + 1).eqNullSafe(start + 1)
    )
    merged = F.zip_with(
        firsts,
        lasts,
        lambda a, b: F.struct(a.alias("start"), (b + rule.min_words).alias("end")),
    )
    by_source = duplicates.groupBy(*_KEY, "source_id").agg(starts_agg)
    return by_source.select(
        *_KEY, F.inline(merged), "source_id", F.lit(1.0).alias("similarity")
    )


def _with_cut_spans(parts: DataFrame, spans: DataFrame) -> DataFrame:
    """Add a ``cuts`` column with the spans overlapping each row's ``words``, or null if its document has no spans."""
    doc_spans = spans.groupBy(*_KEY).agg(
        F.collect_set(F.struct("start", "end")).alias("cuts")
    )
    overlapping = F.filter(
        "cuts",
        lambda s: (s.end > F.col("offset"))
        & (s.start < F.col("offset") + F.size("words")),
    )
    return parts.join(doc_spans.hint("shuffle_hash"), _KEY, "left").withColumn(
        "cuts", overlapping
    )


def _add_alternate_source_spans(
    segments: DataFrame, spans: DataFrame, rule: PassageRule, store: Store
) -> DataFrame:
    """Extend ``spans`` with matches whose source is not the earliest document or position of their signatures.

    A part is searched until its unresolved words are removed or all candidate sources have been tried. In a cluster of
    near duplicates, one of the first few candidates matches, which avoids an all-pairs comparison.
    """
    parts = store(_find_unresolved_parts(segments, spans, rule))
    if parts.isEmpty():
        return spans
    sources = store(_deduplicate_segments(segments))
    sources = sources.withColumnRenamed("doc_id", "source_id")
    postings = _with_shingles(sources.select("source_id", "last_id", "words"), rule)
    postings = postings.select(
        "source_id", "last_id", F.size("words").alias("size"), "shingles"
    )
    postings = postings.select(
        "source_id", "last_id", "size", F.explode("shingles").alias("shingle")
    )
    with scratch_tables(parts.sparkSession, "shingles") as temp_store:
        parts = store(
            _with_probes(_with_shared_shingles(parts, postings, rule, temp_store), rule)
        )
    if parts.isEmpty():
        return spans
    counts = store(parts.select(F.inline("probes")).distinct())
    rank = F.floor(_relative_source_rank() * F.col("count"))
    ranked = join_spread(
        prefilter_by_keys(postings, counts.select("shingle")),
        counts,
        ["shingle"],
        sizes=counts,
    )
    ranked = store(ranked.select("shingle", "source_id", "size", rank.alias("turn")))
    min_rank, limit = 0, _HOLDER_GROWTH
    while not parts.isEmpty():
        with scratch_tables(parts.sparkSession, "order") as temp_store:
            blocks = store(_assign_blocks(parts, temp_store))
        candidates = store(
            _find_candidate_sources(
                blocks,
                ranked.where((F.col("turn") >= min_rank) & (F.col("turn") < limit)),
            )
        )
        new_spans = store(
            _find_new_spans(blocks, candidates, sources, range(min_rank, limit), rule)
        )
        spans = spans.unionByName(new_spans)
        pending = parts.where(F.array_max("probes.count") > limit)
        parts = store(_with_probes(_filter_unresolved_parts(pending, new_spans), rule))
        parts = parts.where(F.array_max("probes.count") > limit)
        min_rank, limit = limit, limit * _HOLDER_GROWTH
    return spans


def _relative_source_rank() -> Column:
    """Hash each source to a rank in [0, 1) shared by all shingles, so probes tend to select the same sources."""
    return F.pmod(F.xxhash64("source_id"), F.lit(1 << 32)) / (1 << 32)


def _deduplicate_segments(segments: DataFrame) -> DataFrame:
    """Keep the earliest copy of each segment, with all its window ``places`` and the highest id as ``last_id``."""
    segment = F.struct(
        *_PART, "words", F.concat("places", "first_places").alias("places")
    )
    earliest = F.min_by(segment, "doc_id").alias("earliest")
    last_id = F.max("doc_id").alias("last_id")
    return (
        segments.groupBy(F.xxhash64("words"))
        .agg(earliest, last_id)
        .select("earliest.*", "last_id")
    )


def _find_covering_windows(
    places: np.ndarray, positions: np.ndarray, rule: PassageRule
) -> np.ndarray:
    """Return the windows with a minimum-length passage that covers any of the sorted word ``positions``."""
    first, last = _unpack_start_ranges(places)
    return places[
        np.searchsorted(positions, first)
        < np.searchsorted(positions, last + rule.min_words)
    ]


def _find_unresolved_parts(
    segments: DataFrame, spans: DataFrame, rule: PassageRule
) -> DataFrame:
    """Find the parts of segments where enough windows shared with an earlier document cover words not yet removed.

    The positions of these unresolved words are stored in ``open``.
    """

    def emit_parts(batch: pa.RecordBatch) -> Iterator[tuple]:
        rows = zip(
            *(batch[name].to_pylist() for name in (*_PART, "cuts")),
            batch["words"],
            batch["places"],
        )
        for doc_id, content, offset, cut_spans, words, places in rows:
            is_unresolved = np.ones(len(words), bool)
            for span in cut_spans or []:
                is_unresolved[max(span["start"] - offset, 0) : span["end"] - offset] = (
                    False
                )
            unresolved = offset + np.flatnonzero(is_unresolved).astype(np.int32)
            places = _find_covering_windows(places.values.to_numpy(), unresolved, rule)
            first, last = _unpack_start_ranges(places)
            starts, ends = voted_ranges(first, last, rule.min_votes, 3 * rule.min_words)
            for start, end in zip(
                np.maximum(starts - rule.min_words, offset), ends - rule.min_words
            ):
                hashes = words.values.to_numpy()[start - offset : end - offset]
                mask = (start <= first) & (first < end)
                yield doc_id, content, start, hashes, places[mask], unresolved[
                    (start <= unresolved) & (unresolved < end)
                ]

    rows = _with_cut_spans(
        segments.select(*_PART, "words", "places").where(
            F.size("places") >= rule.min_votes
        ),
        spans,
    )
    start = F.col("offset")
    end = F.col("offset") + F.size("words")
    is_fully_removed = F.exists(
        "cuts", lambda span: (span.start <= start) & (span.end >= end)
    ).eqNullSafe(True)
    return arrays.flat_map_batches(
        rows.where(~is_fully_removed), emit_parts, _PART_SCHEMA, sized_by="words"
    )


def _with_shared_shingles(
    parts: DataFrame, postings: DataFrame, rule: PassageRule, store: Store
) -> DataFrame:
    """Add a ``held`` column listing the shingles shared with earlier documents and their counts.

    Parts whose shared shingles span less than a minimum-length passage are dropped.
    """
    part_shingles = _with_shingles(parts.select(*_PART, "words"), rule)
    part_shingles = part_shingles.select(
        *_PART, F.posexplode("shingles").alias("at", "shingle")
    )
    aggs = (
        F.min("source_id").alias("source_id"),
        F.max("last_id").alias("last_id"),
        F.count("*").alias("count"),
    )
    counts = (
        prefilter_by_keys(postings, part_shingles.select("shingle"))
        .groupBy("shingle")
        .agg(*aggs)
    )
    repeated = store(counts.where("source_id < last_id").drop("last_id"))
    part_shingles = prefilter_by_keys(part_shingles, repeated.select("shingle"))
    joined = join_spread(
        part_shingles, repeated, ["shingle"], sizes=repeated.select("shingle", "count")
    )
    shared_agg = F.collect_list(F.struct("at", "count", "source_id")).alias("held")
    shared = joined.where("doc_id > source_id").groupBy(*_PART).agg(shared_agg)
    shared = shared.where(
        F.array_max("held.at") - F.array_min("held.at") + 1 >= rule.width
    )
    return parts.join(shared.hint("shuffle_hash"), _PART)


def _find_removable_positions(
    tokens: np.ndarray, shared_idx: np.ndarray, positions: np.ndarray, rule: PassageRule
) -> np.ndarray:
    """Return the word ``positions`` that could be removed given a source containing only ``tokens[shared_idx]``."""
    is_removable = np.zeros(len(tokens) + rule.shingle_words, bool)
    for start, end in find_candidate_spans(
        tokens, np.sort(shared_idx), rule.width, rule.threshold
    ):
        is_removable[start : end + rule.shingle_words - 1] = True
    return positions[is_removable[positions]]


def _select_probes(
    tokens: np.ndarray,
    shared_idx: np.ndarray,
    counts: np.ndarray,
    unresolved: np.ndarray,
    rule: PassageRule,
) -> np.ndarray:
    """Select the rarest shared shingles as probes (prefix filtering) and return their indices into ``shared_idx``.

    Enough are selected that a source containing none of them cannot match a span covering an ``unresolved`` word.
    """
    order = np.lexsort((tokens[shared_idx], counts))
    shared_idx = shared_idx[order]
    shingles = tokens[shared_idx]
    first_idx = np.flatnonzero(np.append(True, shingles[1:] != shingles[:-1]))
    n_probes = bisect.bisect_left(
        first_idx,
        True,
        key=lambda i: not len(
            _find_removable_positions(tokens, shared_idx[i:], unresolved, rule)
        ),
    )
    return order[first_idx[:n_probes]]


def _with_probes(parts: DataFrame, rule: PassageRule) -> DataFrame:
    """Restrict ``open`` to words with enough shared shingles nearby, and add ``probes``.

    Any matching source must contain at least one probe. This resolves a frequent line, or the edge of a widely shared
    passage, without comparing against every document that contains it. The ``crowd`` column is a clustering key: the
    earliest document containing the part's most frequent probe.
    """

    def prune_parts(batch: pa.RecordBatch) -> Iterator[tuple]:
        position_lists = zip(
            *(
                [row.values.to_numpy() for row in batch[name]]
                for name in ("places", "open")
            )
        )
        shingles = _shingle_word_lists(batch["words"], rule.shingle_words)
        rows = zip(batch["offset"].to_pylist(), position_lists, batch["held"], shingles)
        for row, (offset, (places, unresolved), shared, tokens) in enumerate(rows):
            shared_idx, counts, sources = (
                field.to_numpy() for field in shared.values.flatten()
            )
            if len(
                unresolved := _find_removable_positions(
                    tokens, shared_idx, unresolved - offset, rule
                )
            ):
                probes = _select_probes(tokens, shared_idx, counts, unresolved, rule)
                places = _find_covering_windows(places, offset + unresolved, rule)
                yield row, places, offset + unresolved, tokens[
                    shared_idx[probes]
                ], counts[probes], sources[probes[-1]]

    def emit_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in arrays.split_batches(batches, "words"):
            if results := list(zip(*prune_parts(batch))):
                rows, places, unresolved, shingles, counts, cluster_keys = results
                columns = {
                    name: batch[name].take(list(rows)) for name in (*_PART, "words")
                }
                columns["places"] = arrays.to_long_list_array(places)
                columns["open"] = pa.array(unresolved, pa.list_(pa.int32()))
                columns["held"] = batch["held"].take(list(rows))
                columns |= {
                    "shingle": arrays.to_long_list_array(shingles),
                    "count": arrays.to_long_list_array(counts),
                }
                yield pa.record_batch(columns | {"crowd": np.array(cluster_keys)})

    shared_type = "array<struct<at: int, count: long, source_id: long>>"
    schema = f"{_PART_SCHEMA}, held {shared_type}, shingle array<long>, count array<long>, crowd long"
    pruned = parts.withColumn("held", F.col("held").cast(shared_type)).mapInArrow(
        emit_parts, schema
    )
    return pruned.withColumn("probes", F.arrays_zip("shingle", "count")).drop(
        "shingle", "count"
    )


def _assign_blocks(parts: DataFrame, store: Store) -> DataFrame:
    """Assign each part to a ``block``, co-locating parts with the same ``crowd`` key where possible.

    The assignment does not affect results. Parts get consecutive row numbers, so blocks and bands are full regardless
    of the partition count.
    """
    capacity_bits = _BLOCK_WORD_BITS - F.ceil(F.log2(F.size("words")))
    bits = F.greatest(F.least(capacity_bits, F.lit(_BLOCK_PART_BITS)), F.lit(0)).cast(
        "int"
    )
    ordered = (
        parts.drop("held").withColumn("bits", bits).orderBy("bits", "crowd", *_PART)
    )
    ordered = store(
        ordered.withColumns(
            {"partition": F.spark_partition_id(), "id": F.monotonically_increasing_id()}
        )
    )
    partitions = ordered.groupBy("partition").agg(
        F.count("*").alias("count"), F.max("id").alias("last")
    )
    shift = F.sum("count").over(Window.orderBy("partition")) - 1 - F.col("last")
    numbered = ordered.join(
        F.broadcast(partitions.select("partition", shift.alias("shift"))), "partition"
    )
    block_number = F.call_function(
        "shiftright", F.col("id") + F.col("shift"), F.col("bits")
    )
    block = F.shiftleft(F.col("bits").cast("long"), 48) + block_number
    return numbered.select(
        *_PART, "words", "places", "open", "probes", block.alias("block")
    )


def _find_candidate_sources(blocks: DataFrame, postings: DataFrame) -> DataFrame:
    """Return one row per block and source that contains any of the block's probes.

    Each source joins to one row per shingle and band, with a bitmask of the band's blocks that use that probe.
    """
    band = F.shiftright("block", _BAND_BITS).alias("band")
    slot = (F.col("block") % (1 << _BAND_BITS)).cast("int")
    slot_mask = F.bit_or(
        F.call_function("shiftleft", F.lit(1).cast("long"), slot)
    ).alias("slots")
    probes = blocks.select(
        "block", "doc_id", F.explode("probes.shingle").alias("shingle")
    )
    probes = probes.groupBy(band, "shingle").agg(
        slot_mask, F.max("doc_id").alias("last_id")
    )
    hits = join_spread(postings, probes, ["shingle"]).where("source_id < last_id")
    hits = hits.groupBy("band", "source_id").agg(
        F.bit_or("slots").alias("slots"), F.max("size").alias("size")
    )
    set_bits = F.filter(
        F.sequence(F.lit(0), F.lit((1 << _BAND_BITS) - 1)),
        lambda i: F.getbit("slots", i) == 1,
    )
    block = F.shiftleft("band", _BAND_BITS) + F.col("slot")
    return hits.withColumn("slot", F.explode(set_bits)).select(
        block.alias("block"), "source_id", "size"
    )


def _find_new_spans(
    blocks: DataFrame,
    candidates: DataFrame,
    sources: DataFrame,
    ranks: range,
    rule: PassageRule,
) -> DataFrame:
    """Find the spans that cover an unresolved word, each with its earliest matching source among ``candidates``."""

    def compare(parts: pa.Table, segments: pa.Table) -> pa.Table:
        if not len(parts) or not len(segments):
            return arrow_schema.empty_table()
        batches = (
            table.combine_chunks().to_batches()[0]
            for table in (parts, segments.sort_by("source_id"))
        )
        return pa.Table.from_batches(
            _compare_block(*batches, ranks, rule), arrow_schema
        ).combine_chunks()

    arrow_schema = to_arrow_schema(DataType.fromDDL(_SPAN_SCHEMA))
    salt_counts = candidates.groupBy("block").agg(
        F.ceil(F.sum("size") / _WORDS_PER_PIECE).alias("pieces")
    )
    salt = F.pmod(F.hash("source_id"), "pieces")
    all_salts = F.explode(F.sequence(F.lit(0), F.col("pieces") - 1))
    salted = join_spread(candidates, salt_counts, ["block"]).select(
        "block", salt.alias("piece"), "source_id"
    )
    segments = prefilter_by_keys(
        sources.select("source_id", "offset", "words", "places"),
        candidates.select("source_id"),
    )
    right = join_spread(
        salted, segments, ["source_id"], sizes=candidates.groupBy("source_id").count()
    )
    right = right.withColumn("relative_turn", _relative_source_rank())
    left = blocks.join(salt_counts.hint("shuffle_hash"), "block").withColumn(
        "piece", all_salts
    )
    spans = (
        left.groupBy("block", "piece")
        .cogroup(right.groupBy("block", "piece"))
        .applyInArrow(compare, _SPAN_SCHEMA)
    )
    earliest = F.min(F.struct("source_id", "similarity")).alias("source")
    return (
        spans.groupBy(*_KEY, "start", "end")
        .agg(earliest)
        .select(*_KEY, "start", "end", "source.*")
    )


def _compare_block(
    parts: pa.RecordBatch, segments: pa.RecordBatch, ranks: range, rule: PassageRule
) -> Iterator[pa.RecordBatch]:
    """Yield the spans covering unresolved words that ``parts`` share with the source ``segments``.

    ``segments`` must be sorted by source. Texts are numbered with parts first, then segments, and ``base`` holds the
    offset that maps each text's word positions to index positions.
    """
    words, places, offset = (
        pa.concat_arrays([parts[name], segments[name]])
        for name in ("words", "places", "offset")
    )
    tokens, bounds, index = _build_shingle_index(words, rule)
    base = bounds[:-1] - offset.to_numpy()
    shingle_tail = rule.shingle_words - 1
    low, high = bounds[:-1], bounds[1:] - shingle_tail
    unresolved = (
        parts["open"].flatten().to_numpy() + base[_list_parent_indices(parts["open"])]
    )
    is_unresolved = np.zeros(len(tokens), bool)
    for step in range(rule.shingle_words):
        is_unresolved[np.maximum(unresolved - step, 0)] = True
    # A window's signature combines its hash seed with the shingle at its centre.
    text = _list_parent_indices(places)
    place = places.flatten().to_numpy()
    centre = base[text] + (place >> 32)
    windows = np.stack(
        (tokens.take(centre, mode="clip") ^ (place >> 24 & 0xFF), text, place)
    )[:, centre < high[text]]
    source_ids = segments["source_id"].to_numpy()
    sides = np.hsplit(np.stack((low, high)), [len(parts)])
    is_candidate = _candidate_pair_mask(parts, segments, ranks, rule)
    passes_filter = index.promising_pairs(
        *sides, is_candidate, rule.width, rule.threshold, is_unresolved
    )
    # Window votes are counted across all segments of the same source.
    _, first_idx, counts = np.unique(source_ids, return_index=True, return_counts=True)
    is_paired = np.repeat(
        np.logical_or.reduceat(passes_filter, first_idx, axis=1), counts, axis=1
    )
    for window_pairs in _iter_window_pairs(windows, is_paired, source_ids):
        matches = _find_candidate_matches(*window_pairs, rule)
        first, stop = (
            np.searchsorted(source_ids, matches.source_id, side)
            for side in ("left", "right")
        )
        part, start, end, source_id, source_start, source_end = np.repeat(
            matches, stop - first, axis=1
        )
        source = len(parts) + arrays.concat_ranges(first, stop - first)
        part_range = np.maximum(base[part] + start, low[part]), np.minimum(
            base[part] + end - shingle_tail, high[part]
        )
        source_start = base[source] + source_start
        source_end = base[source] + source_end
        source_range = np.maximum(source_start, low[source]), np.minimum(
            source_end - shingle_tail, high[source]
        )
        valid_idx = np.flatnonzero(source_range[0] < source_range[1])
        ranges = np.stack(
            (*part_range, *source_range, source_start - start - base[part])
        )[:, valid_idx]
        for pair, *span, similarity in index.similar_spans(
            ranges, rule.width, rule.threshold, is_unresolved
        ):
            row = part[valid_idx[pair]]
            span = span[0] - base[row], span[1] - base[row] + shingle_tail
            yield _build_span_batch(
                parts.select(_KEY).take(row),
                *span,
                source_id[valid_idx[pair]],
                similarity,
            )


def _candidate_pair_mask(
    parts: pa.RecordBatch, segments: pa.RecordBatch, ranks: range, rule: PassageRule
) -> np.ndarray:
    """Return a part-by-segment mask, true where the source is earlier and its rank for a probe is within ``ranks``."""
    shingle, count = (field.to_numpy() for field in parts["probes"].flatten().flatten())
    probes, first_idx, probe_idx = np.unique(
        shingle, return_index=True, return_inverse=True
    )
    # Build a bitset per probe, then per source, with one bit set for each part that references it.
    part = _list_parent_indices(parts["probes"])
    probe_bits = np.zeros((len(probes), (len(parts) + 63) // 64), "<i8")
    np.bitwise_or.at(probe_bits, (probe_idx, part // 64), 1 << part % 64)
    shingles = arrays.to_long_list_array(
        _shingle_word_lists(segments["words"], rule.shingle_words)
    )
    tokens = shingles.flatten().to_numpy()
    segment = _list_parent_indices(shingles)
    match_idx = np.minimum(np.searchsorted(probes, tokens), len(probes) - 1)
    rank = segments["relative_turn"].to_numpy()[segment] * count[first_idx[match_idx]]
    is_eligible = (
        (probes[match_idx] == tokens) & (ranks.start <= rank) & (rank < ranks.stop)
    )
    source_ids = segments["source_id"].to_numpy()
    source = np.searchsorted(source_ids, source_ids)
    source_bits = np.zeros((len(segments), probe_bits.shape[1]), "<i8")
    eligible_sources, starts = np.unique(
        source[segment[is_eligible]], return_index=True
    )
    source_bits[eligible_sources] = np.bitwise_or.reduceat(
        probe_bits[match_idx[is_eligible]], starts
    )
    mask = np.unpackbits(
        source_bits[source].view(np.uint8), axis=1, count=len(parts), bitorder="little"
    ).view(bool)
    return mask.T & (source_ids < parts["doc_id"].to_numpy()[:, None])


def _iter_window_pairs(
    windows: np.ndarray, is_paired: np.ndarray, source_ids: np.ndarray
) -> Iterator[tuple]:
    """Join part and source windows on signature, yielding (part, source, place, anchor) in batches of whole sources.

    ``windows`` has one column per window: signature, text and place. ``is_paired`` marks the segments to compare with
    each part.
    """
    windows = windows[
        :, np.append(is_paired.any(axis=1), is_paired.any(axis=0))[windows[1]]
    ]
    is_part = windows[1] < len(is_paired)
    part_windows = windows[:, is_part]
    source_windows = windows[:, ~is_part]
    signatures, part, place = part_windows[:, np.argsort(part_windows[0])]
    source = np.searchsorted(source_ids, source_ids)[source_windows[1] - len(is_paired)]
    first, stop = (
        np.searchsorted(signatures, source_windows[0], side)
        for side in ("left", "right")
    )
    matches = np.stack((source_windows[2] >> 32, first, source, stop - first))[
        :, first < stop
    ]
    matches = matches[:, np.lexsort(matches[:3])]
    # Different texts with the same id may have a window at the same position. Deduplicate so it votes only once.
    is_first = np.ones(matches.shape[1], bool)
    is_first[1:] = (matches[:, 1:] != matches[:, :-1]).any(axis=0)
    anchor, first, source, counts = matches[:, is_first]
    bounds = np.append(np.unique(source, return_index=True)[1], len(source))
    for chunk in arrays.slice_by_size(
        np.diff(arrays.counts_to_offsets(counts)[bounds]), _WINDOW_PAIRS_PER_SLICE
    ):
        indices = np.arange(bounds[chunk.start], bounds[chunk.stop])
        left_idx = arrays.concat_ranges(first[indices], counts[indices])
        right_idx = np.repeat(indices, counts[indices])
        is_candidate = is_paired[part[left_idx], source[right_idx]]
        left_idx = left_idx[is_candidate]
        right_idx = right_idx[is_candidate]
        yield part[left_idx], source_ids[source[right_idx]], place[left_idx], anchor[
            right_idx
        ]


def _filter_unresolved_parts(parts: DataFrame, spans: DataFrame) -> DataFrame:
    """Remove the positions covered by ``spans`` from ``open``, and keep the parts that still have unresolved words."""

    def is_unresolved(position: Column) -> Column:
        return ~F.exists(
            "cuts", lambda span: (span.start <= position) & (position < span.end)
        ).eqNullSafe(True)

    remaining = _with_cut_spans(parts, spans).withColumn(
        "open", F.filter("open", is_unresolved)
    )
    return remaining.where(F.size("open") > 0).drop("cuts")


def _with_shingles(parts: DataFrame, rule: PassageRule) -> DataFrame:
    def compute_shingles(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        slices = (
            words[chunk] for words in batches for chunk in arrays.slice_by_bytes(words)
        )
        return (
            arrays.to_long_list_array(_shingle_word_lists(words, rule.shingle_words))
            for words in slices
        )

    return parts.withColumn(
        "shingles", arrays.make_arrow_udf(compute_shingles, "array<long>")("words")
    )


def _remove_spans(text: Column, spans: Column) -> Column:
    def remove(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        return (
            _remove_spans_batch(texts[chunk], spans[chunk])
            for texts, spans in batches
            for chunk in arrays.slice_by_bytes(texts)
        )

    return arrays.make_arrow_udf(
        remove, "struct<text: string, n_words: long, n_cut_words: long>"
    )(text, spans)


def _remove_spans_batch(texts: pa.Array, spans: pa.Array) -> pa.Array:
    words = arrays.split_words(texts)
    span_row = np.repeat(np.arange(len(texts)), spans.value_lengths().to_numpy())
    is_removed = np.zeros(len(words.starts), bool)
    bounds = [
        spans.flatten().field(name).to_numpy() + words.offsets[span_row]
        for name in ("start", "end")
    ]
    for start, end in zip(*bounds):
        is_removed[start:end] = True
    output = texts.cast(pa.binary()).to_pylist()
    for row in arrays.distinct(span_row).tolist():
        word_slice = slice(words.offsets[row], words.offsets[row + 1])
        offsets = np.append(
            words.starts[word_slice] - words.bounds[row], len(output[row])
        )
        starts, ends = arrays.find_true_runs(is_removed[word_slice])
        output[row] = b"".join(
            output[row][start:end]
            for start, end in zip([0, *offsets[ends]], [*offsets[starts], None])
        )
    counts = [
        np.diff(words.offsets),
        np.diff(arrays.counts_to_offsets(is_removed)[words.offsets]),
    ]
    return pa.StructArray.from_arrays(
        [pa.array(output, pa.binary()).view(pa.string()), *counts],
        ["text", "n_words", "n_cut_words"],
    )
