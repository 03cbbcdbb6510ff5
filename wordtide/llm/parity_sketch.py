"""Parity sketches and join keys for shingle sets.

Each shingle flips one bit of its set's sketch, so the Hamming distance between two sketches is a lower bound on the
size of the sets' symmetric difference. Similar sets differ in at most ``d`` shingles. When their sketches are split
into blocks, the pigeonhole principle guarantees that they agree on one of their first ``d + 1`` blocks, under any
global block ordering. A pair is compared in the size band of its larger set, which determines the number of blocks.
Blocks are very wide and sparse, so unrelated blocks never collide. Each is stored as the XOR of its shingle hashes.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa

from wordtide.llm.arrays import (
    GOLDEN_RATIO_64,
    distinct,
    mix64,
    shingle_hashes,
    split_words,
    word_hashes,
)

# Width, in 64-bit words, of the folded sketch that is shuffled with each candidate.
FOLDED_WORDS = 32

# Minimum blocks per band. Large enough that a set rarely ends up with only a few non-empty blocks.
_MIN_BLOCKS = 64


def compute_folded_sketch(shingles: np.ndarray) -> np.ndarray:
    """Return the sketch XOR-folded to a fixed width. Hamming distance remains a lower bound on the set difference."""
    flips = np.bincount(
        (shingles % (64 * FOLDED_WORDS)).view(np.int64), minlength=64 * FOLDED_WORDS
    )
    return np.packbits(flips & 1).view(np.uint64)


@dataclass(frozen=True)
class ParitySketcher:
    shingle_words: int
    threshold: Fraction

    def sets(self, texts: pa.Array) -> list[np.ndarray]:
        """Return each text's sorted, distinct shingle hashes.

        A text with fewer than ``shingle_words`` words produces one shingle, or none if it has no words.
        """
        words = split_words(texts, lower=True)
        hashes = word_hashes(words)
        width = self.shingle_words
        shingles = shingle_hashes(hashes, width)
        return [
            (
                distinct(shingles[start : end - width + 1])
                if end - start >= width
                else shingle_hashes(hashes[start:end], max(end - start, 1))
            )
            for start, end in zip(words.offsets.tolist(), words.offsets[1:].tolist())
        ]

    def max_difference(self, size: int) -> int:
        """Return the maximum symmetric difference, in shingles, between a set of this size and a similar set."""
        return (
            size
            * (self.threshold.denominator - self.threshold.numerator)
            // self.threshold.numerator
        )

    def blocks(self, shingles: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the block keys and per-block shingle counts for each of the set's size bands."""
        prefix_xor = np.concatenate(
            (np.zeros(1, np.uint64), np.bitwise_xor.accumulate(mix64(shingles)))
        )
        for bits in self._bands(len(shingles)):
            counts = np.bincount(
                (shingles >> (64 - bits)).view(np.int64), minlength=1 << bits
            )
            ends = np.cumsum(counts)
            position_hashes = (
                np.arange(1 << bits, 2 << bits, dtype=np.uint64) * GOLDEN_RATIO_64
            )
            yield (prefix_xor[ends] ^ prefix_xor[ends - counts] ^ position_hashes).view(
                np.int64
            ), counts

    def screening_keys(self, shingles: np.ndarray) -> np.ndarray:
        """Return the keys of the ``d + margin`` most populated blocks in each band.

        Similar sets share at least as many keys as the smaller set's margin.
        """
        n_keys = self._screening_count(len(shingles))
        top_keys = [
            keys[np.argsort(-counts, kind="stable")[:n_keys]]
            for keys, counts in self.blocks(shingles)
        ]
        return np.concatenate(top_keys)

    def max_unshared(self, size: int) -> int:
        """Return the maximum number of unshared screening keys a set of this size can have and still match another."""
        min_match_size = size * self.threshold.numerator // self.threshold.denominator
        return len(self._bands(size)) * self._screening_count(size) - self._margin(
            min_match_size
        )

    def _screening_count(self, size: int) -> int:
        return self.max_difference(size) + self._margin(size) if size else 0

    def _margin(self, size: int) -> int:
        return 1 + self.max_difference(size) // 8

    def _bands(self, size: int) -> range:
        """Return log2 of the block count for the set's own band and the bands of any larger sets it could match."""
        min_bits, max_bits = (
            max(2 * self.max_difference(set_size) + 1, _MIN_BLOCKS - 1).bit_length()
            for set_size in (size, size + self.max_difference(size))
        )
        return range(min_bits, max_bits + 1)
