"""Compact windows (Peng, Wang and Deng, SIGMOD 2023): MinHash search and verification of near-duplicate passages.

In the Cartesian tree of a text's token hashes, a node's subtree spans the surrounding tokens with larger hashes.
All subsequences within that span that contain the node have its hash as their min-hash, so one window represents
all of them. Only subtrees of at least ``width`` tokens matter, and a text of ``n`` tokens has about ``2n / width``.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from wordtide.llm.arrays import (
    GOLDEN_RATIO_64,
    distinct,
    mix64,
    counts_to_offsets,
    concat_ranges,
    find_true_runs,
    slice_by_size,
)

# An odd multiplier and its inverse modulo 2**32. They permute positions to break ties, which keeps the tree of
# a repetitive text as shallow as any other.
_HASH_MULTIPLIER = 0x9E3779B1
_HASH_MULTIPLIER_INVERSE = pow(_HASH_MULTIPLIER, -1, 1 << 32)
_LOW_32_MASK = (1 << 32) - 1

# Pairs are verified in batches whose query ranges total about this many tokens.
_TOKENS_PER_SLICE = 1 << 17

# Minimum number of sources per text for pair pruning to be worthwhile, and the approximate size of its lookup tables.
_MANY_SOURCES_THRESHOLD = 32
_CELLS_PER_TABLE = 1 << 20


class CompactWindows(NamedTuple):
    """Subsequences of ``width`` tokens starting from ``first`` through ``last`` share the min-hash at ``centre``."""

    text: np.ndarray
    signature: np.ndarray
    centre: np.ndarray
    first: np.ndarray
    last: np.ndarray


def compact_windows(
    tokens: np.ndarray, starts: np.ndarray, ends: np.ndarray, width: int, seed: int
) -> CompactWindows:
    """Compute the compact windows of each text ``tokens[starts[t]:ends[t]]`` for one hash function.

    Positions are relative to each text. All trees are built together top-down, one level at a time, by splitting
    each span at its minimum.
    """
    hashes = mix64(tokens ^ mix64(np.array([seed + 1], np.uint64) * GOLDEN_RATIO_64))
    position = np.arange(len(tokens)) - np.repeat(
        starts, np.diff(np.minimum(starts, len(tokens)), append=len(tokens))
    )
    sort_keys = np.append(
        hashes >> 32 << 32 | position.view(np.uint64) * _HASH_MULTIPLIER & _LOW_32_MASK,
        np.uint64(0),
    )
    # List spans from right to left so that reduceat does no work between them.
    text_ids = np.flatnonzero(ends - starts >= width)[::-1]
    low, high = starts[text_ids], ends[text_ids]
    levels = [np.zeros((4, 0), np.int64)]
    while len(text_ids):
        min_keys = np.minimum.reduceat(
            sort_keys[: high[0] + 1], np.append(np.column_stack((low, high)), high[0])
        )[:-1:2]
        centre = starts[text_ids] + (
            min_keys * _HASH_MULTIPLIER_INVERSE & _LOW_32_MASK
        ).view(np.int64)
        levels.append(
            np.stack(
                (
                    text_ids,
                    centre,
                    np.maximum(low, centre - width + 1),
                    np.minimum(centre, high - width),
                )
            )
        )
        low = np.column_stack((centre + 1, low)).ravel()
        high = np.column_stack((high, centre)).ravel()
        is_wide = high - low >= width
        text_ids, low, high = (
            np.repeat(text_ids, 2)[is_wide],
            low[is_wide],
            high[is_wide],
        )
    text_ids, centre, first, last = np.concatenate(levels, axis=1)
    return CompactWindows(
        text_ids,
        hashes[centre].view(np.int64),
        *(pos - starts[text_ids] for pos in (centre, first, last)),
    )


def voted_ranges(
    first: np.ndarray, last: np.ndarray, min_votes: int, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the merged token ranges of subsequences whose start lies in at least ``min_votes`` intervals.

    Windows from one hash function are disjoint, so the overlap count at a position is the number of functions that agree.
    """
    opens = np.sort(first)[min_votes - 1 :]
    closes = np.sort(last)[: max(len(last) - min_votes + 1, 0)]
    starts = opens[opens <= closes]
    ends = closes[opens <= closes] + width
    is_boundary = np.ones(len(starts) + 1, bool)
    is_boundary[1:-1] = starts[1:] > ends[:-1]
    return starts[is_boundary[:-1]], ends[is_boundary[1:]]


def voted_ranges_by_group(
    group: np.ndarray, first: np.ndarray, last: np.ndarray, min_votes: int, width: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Apply :func:`voted_ranges` per ``group`` ID and return the group, start and end of every range, in that order."""
    starts, ends = voted_ranges(
        group << 32 | first, group << 32 | last, min_votes, width
    )
    return starts >> 32, starts & _LOW_32_MASK, ends & _LOW_32_MASK


class TokenIndex:
    """Index over concatenated texts for comparing range pairs in bulk. Text ``t`` starts at ``bounds[t]``."""

    def __init__(self, tokens: np.ndarray, bounds: np.ndarray):
        self._bounds = bounds
        self._ids = np.unique(tokens, return_inverse=True)[1]
        keys = np.sort(self._ids << 32 | np.arange(len(tokens)))
        self._keys = np.concatenate(([-1], keys, [1 << 62]))
        # Position of each token's previous occurrence; negative if there is none.
        self._previous = np.empty(len(tokens), np.int64)
        self._previous[keys & _LOW_32_MASK] = self._keys[:-2] - (keys >> 32 << 32)
        self._new_before = counts_to_offsets(
            self._previous < np.repeat(bounds[:-1], np.diff(bounds))
        )

    def similar_spans(
        self,
        pairs: np.ndarray,
        width: int,
        threshold: float,
        is_target: np.ndarray | None = None,
    ) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield arrays of pair index, start, end and similarity for the :func:`similar_spans` matches in ``pairs``.

        Each column is one pair: the start and end of the query range, those of a range within one source text, and the
        shift from query to source. If ``is_target`` is given, only spans containing a target token are searched.
        """
        target_prefix_sum = (
            np.arange(len(self._ids) + 1)
            if is_target is None
            else counts_to_offsets(is_target)
        )
        pair_ids = np.flatnonzero(pairs[1] - pairs[0] >= width)
        pair_ids = pair_ids[np.argsort(pairs[2, pair_ids])]
        for batch in slice_by_size((pairs[1] - pairs[0])[pair_ids], _TOKENS_PER_SLICE):
            for pair, *span in self._spans(
                pairs[:, pair_ids[batch]], width, threshold, target_prefix_sum
            ):
                yield pair_ids[batch][pair], *span

    def promising_pairs(
        self,
        queries: np.ndarray,
        sources: np.ndarray,
        is_paired: np.ndarray,
        width: int,
        threshold: float,
        is_target: np.ndarray,
    ) -> np.ndarray:
        """Return the query-by-source mask ``is_paired`` without pairs that cannot match a span with a target token.

        Each range is a column holding its start and end within one text. A pair is never pruned if
        :meth:`similar_spans` could match any parts of its ranges. Pruning is only worthwhile for texts that appear
        in many pairs, so all other pairs are kept.
        """
        is_paired = is_paired.copy()
        sizes = queries[1] - queries[0]
        source_sizes = np.maximum(sources[1] - sources[0], 0)
        is_eligible = (is_paired.sum(axis=1) >= _MANY_SOURCES_THRESHOLD) & (
            sizes * len(source_sizes) <= _CELLS_PER_TABLE
        )
        eligible = np.flatnonzero(is_eligible & (sizes >= width))
        positions = concat_ranges(sources[0], source_sizes)
        source = np.repeat(np.arange(len(source_sizes)), source_sizes)
        ids = self._ids[positions]
        distinct_prefix_sum = self._new_before
        is_in_sources = np.zeros(len(self._ids), bool)
        is_in_sources[ids] = True
        last_target = np.maximum.accumulate(
            np.where(is_target, np.arange(len(is_target)), -1)
        )
        pending = [eligible] if len(eligible) else []
        while pending:
            texts = pending.pop()
            query_tokens = self._ids[concat_ranges(queries[0, texts], sizes[texts])]
            query_tokens = distinct(query_tokens[is_in_sources[query_tokens]])
            if len(query_tokens) * len(source_sizes) > _CELLS_PER_TABLE:
                pending += np.array_split(texts, 2)
                continue
            # Row 0 is reserved for tokens that appear in no source.
            row = np.zeros(len(self._ids), np.int64)
            row[query_tokens] = np.arange(len(query_tokens)) + 1
            matches = np.flatnonzero(row[ids])
            cells = row[ids[matches]] * len(source_sizes) + source[matches]
            shape = (len(query_tokens) + 1, len(source_sizes))
            starts = np.full(shape, -np.inf)
            ends = np.full(shape, np.inf)
            np.maximum.at(
                starts.ravel(),
                cells,
                threshold * distinct_prefix_sum[positions[matches]],
            )
            np.minimum.at(
                ends.ravel(),
                cells,
                threshold * distinct_prefix_sum[positions[matches] + 1],
            )
            for text, start, end in zip(texts, *queries[:, texts]):
                shared_positions = start + np.flatnonzero(row[self._ids[start:end]])
                columns = np.flatnonzero(is_paired[text])
                cells = (
                    row[self._ids[shared_positions], None] * len(source_sizes) + columns
                )
                start_costs = (
                    starts.take(cells)
                    + threshold * distinct_prefix_sum[shared_positions, None]
                )
                end_costs = (
                    ends.take(cells)
                    + threshold * distinct_prefix_sum[shared_positions + 1, None]
                )
                latest_start = (
                    np.searchsorted(
                        shared_positions,
                        np.minimum(
                            shared_positions - width + 1, last_target[shared_positions]
                        ),
                        "right",
                    )
                    - 1
                )
                is_paired[text, columns] = _may_reach_threshold(
                    start_costs, end_costs, latest_start, threshold
                )
        return is_paired

    def _spans(
        self,
        pairs: np.ndarray,
        width: int,
        threshold: float,
        target_prefix_sum: np.ndarray,
    ) -> Iterator[tuple]:
        """Score spans covering shared-token runs ``low`` through ``high``, yielding matches and splitting the rest."""
        # An unshared sentinel token after each range separates the runs of different pairs.
        sizes = pairs[1] - pairs[0] + 1
        offsets = counts_to_offsets(sizes)
        positions = concat_ranges(pairs[0], sizes)
        ids = self._ids.take(positions, mode="clip")
        source_positions = self._places_in_sources(ids, offsets, pairs[2])
        source_positions[offsets[1:] - 1] = -1
        starts, ends = find_true_runs(
            self._occur(
                ids,
                source_positions,
                np.repeat(pairs[2], sizes),
                np.repeat(pairs[3], sizes),
            )
        )
        gaps = starts[1:] - ends[:-1]
        shared_prefix_sum = counts_to_offsets(ends - starts)
        run_offsets = np.searchsorted(starts, offsets)
        pending = np.stack(
            (np.arange(len(sizes)), run_offsets[:-1], run_offsets[1:] - 1)
        )[:, np.diff(run_offsets) > 0]
        while pending.size:
            start = positions[starts[pending[1]]]
            end = positions[ends[pending[2]]]
            is_eligible = (end - start >= width) & (
                target_prefix_sum[end] > target_prefix_sum[start]
            )
            (pair, low, high), start, end = (
                pending[:, is_eligible],
                start[is_eligible],
                end[is_eligible],
            )
            longest_gap, split_index = _find_longest_gaps(gaps, low, high)
            *source, shift = pairs[2:, pair]
            source_start = self._nearest(start, start + shift, *source)
            source_end = np.maximum(
                self._nearest(end - 1, source_start + end - start - 1, *source) + 1,
                source_start,
            )
            # Prefix sums give an upper bound on similarity, so only candidate spans need an exact token-level count.
            max_shared = shared_prefix_sum[high + 1] - shared_prefix_sum[low]
            distinct_prefix_sum = self._new_before
            min_union = (
                distinct_prefix_sum[end]
                - distinct_prefix_sum[start]
                + distinct_prefix_sum[source_end]
                - distinct_prefix_sum[source_start]
                - max_shared
            )
            is_candidate = (longest_gap <= width // 2) & (
                max_shared + 1e-6 >= threshold * min_union
            )
            token_indices = concat_ranges(
                starts[low[is_candidate]], (end - start)[is_candidate]
            )
            similarity = np.zeros(len(pair))
            similarity[is_candidate] = self._jaccard(
                source_positions[token_indices],
                *np.stack((start, end, source_start, source_end))[:, is_candidate],
            )
            is_similar = similarity >= threshold
            if is_similar.any():
                yield pair[is_similar], start[is_similar], end[is_similar], similarity[
                    is_similar
                ]
            should_split = ~is_similar & (low < high)
            pending = np.hstack(
                [
                    np.stack(half)[:, should_split]
                    for half in (
                        (pair, low, split_index),
                        (pair, split_index + 1, high),
                    )
                ]
            )

    def _places_in_sources(
        self, ids: np.ndarray, offsets: np.ndarray, source_starts: np.ndarray
    ) -> np.ndarray:
        """Return one position of each token in its pair's full source text, or -1 if it is absent."""
        text_ids = np.searchsorted(self._bounds, source_starts, "right") - 1
        group_starts = np.flatnonzero(np.diff(text_ids, prepend=-1))
        boundaries = [*offsets[group_starts].tolist(), len(ids)]
        positions = np.empty(len(ids), np.int64)
        lookup = np.full(len(self._ids), -1)
        for text_id, start, end in zip(
            text_ids[group_starts].tolist(), boundaries, boundaries[1:]
        ):
            low, high = self._bounds[text_id : text_id + 2].tolist()
            lookup[self._ids[low:high]] = np.arange(low, high)
            positions[start:end] = lookup[ids[start:end]]
            lookup[self._ids[low:high]] = -1
        return positions

    def _occur(
        self,
        ids: np.ndarray,
        source_positions: np.ndarray,
        low: np.ndarray,
        high: np.ndarray,
    ) -> np.ndarray:
        """Check whether each token occurs in ``[low, high)``, searching only if its known position is out of range."""
        is_in_range = (source_positions >= low) & (source_positions < high)
        unresolved = np.flatnonzero(~is_in_range & (source_positions >= 0))
        base = ids[unresolved] << 32
        is_in_range[unresolved] = (
            self._keys[np.searchsorted(self._keys, base + low[unresolved])]
            < base + high[unresolved]
        )
        return is_in_range

    def _nearest(
        self,
        positions: np.ndarray,
        expected: np.ndarray,
        low: np.ndarray,
        high: np.ndarray,
    ) -> np.ndarray:
        """For each token at ``positions``, return its occurrence in ``[low, high)`` closest to ``expected``."""
        base = self._ids[positions] << 32
        expected = np.clip(expected, low, high - 1)
        next_index = np.searchsorted(self._keys, base + expected)
        left = self._keys[next_index - 1] - base
        right = self._keys[next_index] - base
        return np.where(
            (left >= low) & ((right >= high) | (expected - left <= right - expected)),
            left,
            right,
        )

    def _jaccard(
        self,
        source_positions: np.ndarray,
        start: np.ndarray,
        end: np.ndarray,
        low: np.ndarray,
        high: np.ndarray,
    ) -> np.ndarray:
        """Compute the Jaccard similarity of the token sets in ``[start, end)`` and ``[low, high)``."""
        sizes, source_sizes = end - start, high - low
        query_positions = concat_ranges(start, sizes)
        is_first_in_query = self._previous[query_positions] < np.repeat(start, sizes)
        is_first_in_source = self._previous[
            concat_ranges(low, source_sizes)
        ] < np.repeat(low, source_sizes)
        is_shared = self._occur(
            self._ids[query_positions],
            source_positions,
            np.repeat(low, sizes),
            np.repeat(high, sizes),
        )
        shared_count = _count_true_by_group(is_first_in_query & is_shared, sizes)
        return shared_count / (
            _count_true_by_group(is_first_in_query, sizes)
            + _count_true_by_group(is_first_in_source, source_sizes)
            - shared_count
        )


def similar_spans(
    query: np.ndarray, source: np.ndarray, shift: int, width: int, threshold: float
) -> Iterator[tuple[int, int, float]]:
    """Yield ``query`` spans of at least ``width`` tokens with their exact Jaccard similarity to a ``source`` span.

    ``query[i]`` is expected near ``source[i + shift]``. Each span starts and ends with a shared token. A span that is
    below ``threshold``, or has more than ``width // 2`` consecutive unshared tokens, is split at its longest gap.
    """
    _, source_start, end = bounds = counts_to_offsets([len(query), len(source)])
    pair = np.array([[0, source_start, source_start, end, source_start + shift]]).T
    matches = TokenIndex(np.concatenate((query, source)), bounds).similar_spans(
        pair, width, threshold
    )
    yield from sorted(
        span
        for _, *spans in matches
        for span in zip(*(column.tolist() for column in spans))
    )


def find_candidate_spans(
    query: np.ndarray, shared_positions: np.ndarray, width: int, threshold: float
) -> Iterator[tuple[int, int]]:
    """Yield ranges covering every possible :func:`similar_spans` match if sources share only ``query[shared_positions]``.

    ``shared_positions`` must be ascending. A span's similarity is at most the shared fraction of its distinct tokens.
    Shared tokens count once per run and others only at their first occurrence, so that fraction is never underestimated.
    """
    gains = np.zeros(len(query))
    gains[np.unique(query, return_index=True)[1]] = -threshold
    gains[shared_positions] = (1 - threshold) * (
        query[shared_positions] != query[shared_positions - 1]
    )
    prefix_sum = np.append(0, np.cumsum(gains))
    for positions in np.split(
        shared_positions, np.flatnonzero(np.diff(shared_positions) - 1 > width // 2) + 1
    ):
        if not len(positions) or positions[-1] + 1 - positions[0] < width:
            continue
        suffix_max = np.maximum.accumulate(prefix_sum[positions[::-1] + 1])
        last = (
            len(positions)
            - 1
            - np.searchsorted(
                suffix_max, prefix_sum[positions + 1] - (1 - threshold) - 1e-6
            )
        )
        is_wide = (last >= 0) & (positions[last] + 1 - positions >= width)
        yield from zip(
            *voted_ranges(positions[is_wide], positions[last[is_wide]], 1, 1)
        )


def _may_reach_threshold(
    start_costs: np.ndarray,
    end_costs: np.ndarray,
    latest_start: np.ndarray,
    threshold: float,
) -> np.ndarray:
    """Check per source whether a span ending at any row and starting by its ``latest_start`` could reach ``threshold``.

    Both cost arrays have a row per query token and a column per source, and hold ``threshold`` times the cumulative
    distinct token count of both texts. ``start_costs`` is an upper bound excluding the token and ``end_costs`` a lower
    bound including it. Both are infinite where the source lacks the token. Spans are similar if
    ``(1 + threshold) * shared >= threshold * (query + source)``. This is a difference of prefix sums, so one
    cumulative minimum covers all start positions.
    """
    gains = np.cumsum(np.isfinite(end_costs), axis=0, dtype=np.int32) * (1 + threshold)
    best_start = np.minimum.accumulate(gains - start_costs, axis=0)
    end_rows = np.flatnonzero(latest_start >= 0)
    scores = (gains - end_costs)[end_rows] - best_start[latest_start[end_rows]]
    # Scores exclude the gain of a span's first token. The tolerance allows for rounding error.
    return (scores >= -(1 + threshold) - 1e-3).any(axis=0)


def _find_longest_gaps(
    gaps: np.ndarray, low: np.ndarray, high: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the maximum of each ``gaps[low:high]`` (0 if empty) and its index, breaking ties toward the middle."""
    counts, middle = high - low, (low + high) // 2
    index = concat_ranges(low, counts)
    delta = index - np.repeat(middle, counts)
    ranks = gaps[index] << 32 | _LOW_32_MASK - (2 * np.abs(delta) + (delta > 0))
    best = np.full(len(low), _LOW_32_MASK)
    best[counts > 0] = np.maximum.reduceat(
        ranks, counts_to_offsets(counts[counts > 0])[:-1]
    )
    distance, is_after = np.divmod(_LOW_32_MASK - (best & _LOW_32_MASK), 2)
    return best >> 32, middle + np.where(is_after, distance, -distance)


def _count_true_by_group(mask: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Count the true values of ``mask`` in consecutive groups of the given sizes."""
    return np.diff(counts_to_offsets(mask)[counts_to_offsets(sizes)])
