"""Benchmark decontamination using a q-gram filter (Rasmussen, Stoye and Myers, 2006).

A passage of ``m`` characters that matches with at most ``e`` edits shares at least ``m + 1 - q * (e + 1)`` q-grams
with the matched text, all on ``e + 1`` adjacent diagonals. Q-gram hits are therefore counted in overlapping diagonal
bands, and only bands that reach this threshold are aligned. The filter has no false negatives.
Shorter excerpts and short items are matched exactly, using 64-bit hashes of word n-grams.

The benchmark is indexed in blocks of bounded size. Each block is broadcast and requires one scan of the documents.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator, Sequence
from typing import NamedTuple
from unicodedata import category

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wordtide.llm import arrays
from wordtide.llm.arrays import (
    BYTE_MASKS,
    GOLDEN_RATIO_64,
    distinct,
    to_list_array,
    map_texts,
    sliding_uint64,
    counts_to_offsets,
    concat_ranges,
    broadcast_by_value,
)
from wordtide.llm.rows import pack_rows, row_key, unpack_rows
from wordtide.storage import materialize, scratch_tables

# A q-gram is packed into one 64-bit integer, one byte per character.
_MAX_Q = 8

# Maximum batch sizes for counting q-gram hits and aligning bands.
_HITS_AT_ONCE = 1 << 19
_BANDS_AT_ONCE = 1 << 11

# Document separator. Never occurs in normalised text.
_GAP = 0

_MATCHES_TYPE = "array<struct<item_id: long, edits: int>>"


class _QGramHits(NamedTuple):
    """Q-gram hits: the benchmark ``item``, the diagonal ``strip`` and the q-gram's ``offset`` within the item."""

    item: np.ndarray
    strip: np.ndarray
    offset: np.ndarray


def flag_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    max_edit_rate: float = 0.1,
    passage_chars: int = 100,
    min_chars: int = 32,
    block_chars: int = 2_000_000,
    excerpt_words: int = 13,
) -> DataFrame:
    """Add ``contaminated``, the sorted matching benchmark ``item_ids`` and the minimum edit distance, ``edits``.

    Texts are lowercased, and each run of punctuation, symbols and whitespace is collapsed to one space. An item
    matches if any of its passages of ``passage_chars`` characters occurs anywhere in a document with at most
    ``max_edit_rate`` edits per character; a shorter item is a single passage. It also matches, with zero edits, if a
    document contains ``excerpt_words`` consecutive words from it. Items shorter than ``min_chars`` require an exact
    whole-word match, so an item that is a common word flags every document containing it. Items with no words never
    match.

    Null and empty documents are not flagged and get no ids and null ``edits``, as do all documents if the benchmark is
    empty. An item with a null ``item_id`` still flags documents but is not listed. Duplicate documents are preserved;
    duplicate items count once. ``block_chars`` is the approximate number of benchmark characters per broadcast and
    does not affect the result.
    """
    if not 0 <= max_edit_rate < 0.5 or not 2 <= min_chars <= passage_chars:
        raise ValueError(
            "max_edit_rate must be in [0, 0.5) and min_chars between 2 and passage_chars"
        )
    if excerpt_words < 1:
        raise ValueError("excerpt_words must be at least 1")
    spark = docs.sparkSession
    with scratch_tables(spark, "contamination") as store:
        match_dfs = []
        for block in _partition_benchmark(benchmark, block_chars):
            index_bc = broadcast_by_value(
                spark,
                QGramIndex(
                    block, max_edit_rate, passage_chars, min_chars, excerpt_words
                ),
            )
            matches = map_texts(
                "text",
                lambda texts, index=index_bc: index.value.search(texts),
                _MATCHES_TYPE,
            )
            match_dfs.append(
                store(
                    docs.select(row_key(), matches.alias("found")).select(
                        "row_key", F.inline("found")
                    )
                )
            )
            index_bc.destroy()
        agg_exprs = [
            F.sort_array(F.collect_set("item_id")).alias("item_ids"),
            F.min("edits").alias("edits"),
        ]
        matches_by_row = materialize(
            functools.reduce(DataFrame.union, match_dfs)
            .groupBy("row_key")
            .agg(*agg_exprs)
        )
    columns = {
        "contaminated": F.col("edits").isNotNull(),
        "item_ids": F.coalesce("item_ids", F.array().cast("array<long>")),
        "edits": F.col("edits"),
    }
    return unpack_rows(pack_rows(docs).join(matches_by_row, "row_key", "left"), columns)


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, **kwargs) -> DataFrame:
    """Return the rows of ``docs`` not flagged by :func:`flag_contaminated`, unchanged."""
    flagged = flag_contaminated(
        docs.select("doc_id", "text", F.struct("*").alias("whole")), benchmark, **kwargs
    )
    return flagged.filter(~F.col("contaminated")).select("whole.*")


def _partition_benchmark(benchmark: DataFrame, block_chars: int) -> Iterator[list]:
    """Hash-partition the distinct ``(item_id, text)`` rows into blocks of roughly ``block_chars`` characters."""
    items = (
        benchmark.select(F.col("item_id").cast("long"), "text")
        .filter(F.col("text").isNotNull())
        .distinct()
    )
    n_blocks = (items.agg(F.sum(F.length("text"))).first()[0] or 0) // block_chars + 1
    return (
        items.filter(
            F.pmod(F.xxhash64("item_id", "text"), F.lit(n_blocks)) == i
        ).collect()
        for i in range(n_blocks)
    )


def _folding() -> np.ndarray:
    """Build a case-folding table for the Basic Multilingual Plane, mapping non-word characters to a space."""
    characters = map(chr, range(1 << 16))
    return np.array(
        [
            ord(c.upper().lower()[0]) if category(c)[0] in "LMN" else 32
            for c in characters
        ],
        np.uint32,
    )


def _hash_words(codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash and start position of each word in normalised text."""
    data = np.frombuffer(
        codes.astype("<u4", copy=False).tobytes().decode("utf-32-le").encode(), np.uint8
    )
    starts, ends = arrays.find_true_runs(data > 32)
    words = arrays.TokenizedTexts(
        data, starts, ends, np.array([0, len(starts)]), np.array([0, len(data)])
    )
    return arrays.word_hashes(words), arrays.find_true_runs(codes > 32)[0]


class _WordNGramIndex:
    """Exact-match index of the word n-grams in normalised ``items``. ``widths`` gives each item's n-gram size."""

    def __init__(self, items: Sequence[np.ndarray], widths: Sequence[int]):
        by_width: dict[int, dict[int, np.ndarray]] = {}
        for item, (codes, width) in enumerate(zip(items, widths)):
            if width:
                by_width.setdefault(width, {})[item] = distinct(
                    arrays.shingle_hashes(_hash_words(codes)[0], width)
                )
        self._tables = []
        for width, ngrams in by_width.items():
            hashes = np.concatenate(list(ngrams.values()))
            item = np.repeat(list(ngrams), list(map(len, ngrams.values())))
            occupied = np.zeros(1 << min((32 * len(hashes)).bit_length(), 23), bool)
            occupied[hashes.view(np.int64) & (len(occupied) - 1)] = True
            order = np.argsort(hashes)
            self._tables.append((width, occupied, hashes[order], item[order]))

    def search(
        self, codes: np.ndarray, starts: np.ndarray
    ) -> Iterator[tuple[int, int]]:
        """Yield ``(text, item)`` index pairs that share an n-gram. Text ``t`` begins at ``codes[starts[t]]``."""
        words, positions = _hash_words(codes)
        for width, occupied, hashes, item in self._tables:
            ngrams = arrays.shingle_hashes(words, width)
            idx = np.flatnonzero(occupied[ngrams.view(np.int64) & (len(occupied) - 1)])
            text, last_text = (
                np.searchsorted(starts, positions[idx + step], "right") - 1
                for step in (0, width - 1)
            )
            first = np.searchsorted(hashes, ngrams[idx])
            end = np.searchsorted(hashes, ngrams[idx], "right")
            matches = np.stack((text, first, end - first))[
                :, (text == last_text) & (first < end)
            ]
            text, first, counts = np.unique(matches, axis=1)
            yield from zip(
                np.repeat(text, counts).tolist(),
                item[concat_ranges(first, counts)].tolist(),
            )


class QGramIndex:
    """Inverted q-gram index over a block of benchmark items, for approximate passage matching in documents.

    Items shorter than ``min_chars`` are matched exactly, as are all n-grams of ``excerpt_words`` words if it is set.
    """

    def __init__(
        self,
        items: Sequence[tuple[int | None, str]],
        max_edit_rate: float,
        passage_chars: int,
        min_chars: int,
        excerpt_words: int = 0,
    ):
        self._folding = _folding()
        normalised = (
            (item_id, self._normalise([text], 0)[0]) for item_id, text in items
        )
        trimmed = (
            (item_id, np.trim_zeros(codes ^ 32) ^ 32) for item_id, codes in normalised
        )
        # Sort short items last so the others have the same indices in the exact and approximate searches.
        items = sorted(
            (item for item in trimmed if len(item[1])),
            key=lambda item: len(item[1]) < min_chars,
        )
        self._item_ids = pa.array([item_id for item_id, _ in items], pa.int64())
        short_sizes = [
            int((codes == 32).sum()) + 1 for _, codes in items if len(codes) < min_chars
        ]
        widths = [excerpt_words] * (len(items) - len(short_sizes)) + [
            min(n, excerpt_words or n) for n in short_sizes
        ]
        self._word_runs = _WordNGramIndex([codes for _, codes in items], widths)

        items = items[: len(items) - len(short_sizes)]
        self._lengths = np.array([len(codes) for _, codes in items], np.int64)
        self._starts = counts_to_offsets(self._lengths)
        self._codes = np.concatenate(
            [*(codes for _, codes in items), np.zeros(passage_chars, np.uint32)]
        )

        self._widths = np.minimum(self._lengths, passage_chars)
        self._budgets = np.floor(self._widths * max_edit_rate + 1e-9).astype(np.int64)
        self._q = int((self._widths // (self._budgets + 1)).min(initial=_MAX_Q))
        self._needed = self._widths + 1 - self._q * (self._budgets + 1)
        # A band spans two adjacent strips, so any budget + 1 consecutive diagonals fit within one band.
        self._strip_bits = int(self._budgets.max(initial=1)).bit_length()
        self._longest = int(self._lengths.max(initial=0))

        counts = self._lengths - self._q + 1
        self._slot_bits = min(int(counts.sum() * 32).bit_length() + 1, 23)
        item = np.repeat(np.arange(len(items)), counts)
        offset = concat_ranges(0, counts)
        slots = self._slots(self._codes)[self._starts[item] + offset]
        order = np.argsort(slots, kind="stable")
        self._posted_item = item[order].astype(np.int32)
        self._posted_offset = offset[order].astype(np.int32)
        sizes = np.bincount(slots, minlength=1 << self._slot_bits)
        self._postings = counts_to_offsets(sizes).astype(np.int32)
        self._occupied = sizes > 0

    def search(self, texts: pa.Array) -> pa.Array:
        """Return each text's matches: the ``item_id`` and the minimum ``edits`` over that item's passages."""
        # The gap is longer than any edit budget, so no alignment can span two documents.
        codes, starts = self._normalise(
            texts.to_pylist(), gap=(1 << self._strip_bits) + 1
        )
        best = dict.fromkeys(self._word_runs.search(codes, starts), 0)
        exact_matches = np.array(
            [text * len(self._item_ids) + item for text, item in best], np.int64
        )
        for hits in self._shared_grams(codes, 0):
            bands = self._full_bands(hits, starts, exact_matches)
            for batch_start in range(0, len(bands), _BANDS_AT_ONCE):
                item, position, edits = self._align(
                    codes, *bands[batch_start : batch_start + _BANDS_AT_ONCE].T
                )
                text = np.searchsorted(starts, position, "right") - 1
                for key, cost in zip(zip(text.tolist(), item.tolist()), edits.tolist()):
                    best[key] = min(cost, best.get(key, cost))
        text, item, edits = (
            np.array([(*key, cost) for key, cost in sorted(best.items())], np.int32)
            .reshape(-1, 3)
            .T
        )
        matches = pa.StructArray.from_arrays(
            [self._item_ids.take(item), pa.array(edits)], ["item_id", "edits"]
        )
        return to_list_array(
            matches, counts_to_offsets(np.bincount(text, minlength=len(texts)))
        )

    def _normalise(
        self, texts: list[str | None], gap: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the normalised code points, with ``gap`` separators after each text, and the texts' start offsets."""
        texts = [(text or "").replace("ß", "ss") + " " * gap for text in texts]
        bounds = counts_to_offsets([len(text) for text in texts])
        raw_codes = np.frombuffer("".join(texts).encode("utf-32-le"), "<u4")
        codes = np.where(
            raw_codes < 1 << 16, self._folding.take(raw_codes, mode="clip"), raw_codes
        )
        codes[concat_ranges(bounds[1:] - gap, np.full(len(texts), gap))] = _GAP
        is_space = codes == 32
        extra_spaces = np.flatnonzero(is_space[1:] & is_space[:-1]) + 1
        return np.delete(codes, extra_spaces), bounds - np.searchsorted(
            extra_spaces, bounds
        )

    def _slots(self, codes: np.ndarray) -> np.ndarray:
        """Return the hash slot of each q-gram. Collisions only inflate hit counts, so they cause no false negatives."""
        qgrams = (
            sliding_uint64((codes ^ (codes >> 8)).astype(np.uint8))
            & BYTE_MASKS[self._q]
        )
        qgrams *= GOLDEN_RATIO_64
        qgrams >>= 64 - self._slot_bits
        return qgrams.view(np.int64)

    def _shared_grams(
        self, codes: np.ndarray, base_offset: int
    ) -> Iterator[_QGramHits]:
        """Yield the q-gram hits in bands that reach their item's hit threshold.

        Input with too many hits for one batch is split in half recursively, with enough overlap to contain any match.
        """
        slots = self._slots(codes)
        positions = np.flatnonzero(self._occupied.take(slots))
        slots = slots[positions]
        posting_starts = self._postings[slots]
        counts = self._postings[slots + 1] - posting_starts
        overlap = 2 * int(self._widths.max(initial=0))
        if counts.sum() > _HITS_AT_ONCE and len(codes) > 4 * overlap:
            middle = len(codes) // 2
            yield from self._shared_grams(codes[: middle + overlap], base_offset)
            yield from self._shared_grams(codes[middle:], base_offset + middle)
        elif len(positions):
            posting = concat_ranges(posting_starts, counts)
            item = self._posted_item[posting].astype(np.int64)
            offset = self._posted_offset[posting]
            strip = (
                np.repeat(positions + base_offset + self._longest, counts) - offset
            ) >> self._strip_bits
            yield self._in_dense_bands(_QGramHits(item, strip, offset))

    def _in_dense_bands(self, hits: _QGramHits) -> _QGramHits:
        """Keep hits in dense bands: those containing hits ``i`` and ``i + needed - 1``, sorted by item and strip."""
        offset_bits = self._longest.bit_length()
        strip_bits = int(hits.strip.max() + 1).bit_length()
        packed = np.sort(
            (hits.item << strip_bits | hits.strip) << offset_bits | hits.offset
        )
        cells = packed >> offset_bits
        lookahead = int(self._needed.min()) - 1
        bands = distinct(
            cells[
                np.flatnonzero(
                    cells[lookahead:] - cells[: max(len(cells) - lookahead, 0)] <= 1
                )
            ]
        )
        first = np.searchsorted(cells, bands)
        end = np.searchsorted(cells, bands + 2)
        is_dense = end - first >= self._needed[bands >> strip_bits]
        packed = packed[
            distinct(concat_ranges(first[is_dense], (end - first)[is_dense]))
        ]
        cells, offset = np.divmod(packed, 1 << offset_bits)
        return _QGramHits(*np.divmod(cells, 1 << strip_bits), offset)

    def _full_bands(
        self, hits: _QGramHits, starts: np.ndarray, exact_matches: np.ndarray
    ) -> np.ndarray:
        """Return (item, passage offset, first strip) rows for bands where a passage reaches the q-gram threshold.

        Bands within a text already paired with the item in ``exact_matches`` are skipped: alignment cannot do better.
        """
        item = np.tile(hits.item, 2)
        offset = np.tile(hits.offset, 2)
        strip = np.concatenate((hits.strip, hits.strip - 1))
        sorted_hits = np.stack((item, strip, offset))[
            :, np.lexsort((offset, strip, item))
        ]
        # The threshold counts passage q-grams, so deduplicate those that hit several diagonals in repetitive text.
        item, strip, offset = sorted_hits[
            :, np.diff(sorted_hits, prepend=-1).any(axis=0)
        ]
        # A passage reaches the threshold if it contains hits ``i`` and ``i + needed - 1`` of the same band.
        right = np.arange(len(item)) + self._needed[item] - 1
        left = np.flatnonzero(right < len(item))
        left = left[
            (item[left] == item[right[left]]) & (strip[left] == strip[right[left]])
        ]
        item, strip, width = item[left], strip[left], self._widths[item[left]]
        first = np.maximum(offset[right[left]] + self._q - width, 0)
        last = np.minimum(offset[left], self._lengths[item] - width)
        same_band_idx = (
            np.flatnonzero((item[1:] == item[:-1]) & (strip[1:] == strip[:-1])) + 1
        )
        first[same_band_idx] = np.maximum(
            first[same_band_idx], last[same_band_idx - 1] + 1
        )

        middle = (strip << self._strip_bits) - self._longest + width // 2
        span = middle + first, middle + last + (2 << self._strip_bits)
        text, last_text = np.searchsorted(starts, span, "right") - 1
        has_exact_match = (text == last_text) & np.isin(
            text * len(self._item_ids) + item, exact_matches
        )
        counts = np.where(has_exact_match, 0, np.maximum(last - first + 1, 0))
        return np.column_stack(
            (
                np.repeat(item, counts),
                concat_ranges(first, counts),
                np.repeat(strip, counts),
            )
        )

    def _align(
        self, codes: np.ndarray, item: np.ndarray, offset: np.ndarray, strip: np.ndarray
    ) -> tuple:
        """Run a vectorised banded alignment and return the item, text position and edit distance of each match."""
        band_width = 2 << self._strip_bits
        widths = self._widths[item]
        band_start = (strip << self._strip_bits) - self._longest + offset
        # Out-of-bounds positions read the trailing separator.
        positions = band_start + np.arange(widths.max() + band_width)[:, None]
        text = codes[
            np.where((positions < 0) | (positions >= len(codes)), -1, positions)
        ]
        passage = self._codes[
            self._starts[item] + offset + np.arange(widths.max())[:, None]
        ]
        costs, final_costs = np.zeros(
            (2, band_width, len(item)), np.min_scalar_type(widths.max() + band_width)
        )
        for row, character in enumerate(passage):
            prev_costs = costs
            costs = costs + (text[row : row + band_width] != character)
            np.minimum(costs[:-1], prev_costs[1:] + 1, out=costs[:-1])
            for shift in (1 << bit for bit in range(self._strip_bits)):
                np.minimum(costs[shift:], costs[:-shift] + shift, out=costs[shift:])
            np.copyto(final_costs, costs, where=widths == row + 1)
        edits = final_costs.min(axis=0)
        middle = band_start + final_costs.argmin(axis=0) + widths // 2
        is_match = edits <= self._budgets[item]
        return item[is_match], middle[is_match], edits[is_match]
