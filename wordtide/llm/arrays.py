"""NumPy and Arrow helpers for processing batches of text on executors."""

from __future__ import annotations

import itertools
import pickle
from collections.abc import Callable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import DataType

from wordtide.functions import ColumnOrName

# Bytes of text a task processes at a time. Keeps arrays in the CPU cache and bounds memory usage.
SLICE_BYTES = 1 << 19

# The two multipliers of the SplitMix64 finalizer, and 2**64 divided by the golden ratio.
_MIX_FIRST = np.uint64(0xBF58476D1CE4E5B9)
_MIX_SECOND = np.uint64(0x94D049BB133111EB)
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)

# BYTE_MASKS[n] selects the first n bytes of a little-endian 64-bit integer.
BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective bit mixer, to unsigned 64-bit integers."""
    values = (values ^ (values >> 30)) * _MIX_FIRST
    values ^= values >> 27
    values *= _MIX_SECOND
    values ^= values >> 31
    return values


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Convert group sizes to start offsets, followed by the end offset of the last group."""
    return np.concatenate(([0], np.cumsum(counts, dtype=np.int64)))


def concat_ranges(starts: np.ndarray | int, counts: np.ndarray) -> np.ndarray:
    """Concatenate ``range(starts[i], starts[i] + counts[i])`` for each ``i``."""
    offsets = counts_to_offsets(counts)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], counts)


def find_true_runs(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and exclusive end indices of each run of true values in ``mask``."""
    padded = np.zeros(len(mask) + 2, bool)
    padded[1:-1] = mask
    edges = np.flatnonzero(padded[1:] != padded[:-1])
    return edges[::2], edges[1::2]


def distinct(values: np.ndarray) -> np.ndarray:
    """Return the distinct values in ascending order."""
    values = np.sort(values)
    is_first = np.ones(len(values), bool)
    is_first[1:] = values[1:] != values[:-1]
    return values[is_first]


def sliding_uint64(data: np.ndarray) -> np.ndarray:
    """Read a little-endian uint64 at every offset of a byte array, zero-padding past the end."""
    padded = np.concatenate((data, np.zeros(8, np.uint8)))
    return np.ndarray(len(data), "<u8", padded, strides=(1,))


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def to_long_list_array(arrays: Sequence[np.ndarray]) -> pa.ListArray:
    """Convert one or more arrays of 64-bit integers to an ``array<long>`` column."""
    return to_list_array(
        np.concatenate(arrays).view(np.int64),
        counts_to_offsets([len(values) for values in arrays]),
    )


def slice_by_size(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Split rows into contiguous slices whose total size exceeds ``limit`` by at most one row."""
    chunk_ids = counts_to_offsets(sizes)[:-1] // limit
    boundaries = [0, *(np.flatnonzero(np.diff(chunk_ids)) + 1).tolist(), len(sizes)]
    return (
        slice(start, end)
        for start, end in itertools.pairwise(boundaries)
        if start < end
    )


def slice_by_bytes(column: pa.Array, limit: int = SLICE_BYTES) -> Iterator[slice]:
    """Split a column of strings or numeric lists into slices of about ``limit`` bytes."""
    is_list = pa.types.is_list(column.type)
    sizes = (
        (column.value_lengths() if is_list else pc.binary_length(column))
        .fill_null(0)
        .to_numpy()
    )
    return slice_by_size(sizes, limit // 8 if is_list else limit)


def split_batches(
    batches: Iterator[pa.RecordBatch], sized_by: str = "text"
) -> Iterator[pa.RecordBatch]:
    """Split record batches so that each holds about ``SLICE_BYTES`` in the ``sized_by`` column."""
    return (
        batch[chunk] for batch in batches for chunk in slice_by_bytes(batch[sized_by])
    )


class _PickleByValue(NamedTuple):
    """Wrapper that serializes a value along with its class definition and unpickles as the unwrapped value."""

    value: object

    def __reduce__(self) -> tuple:
        return pickle.loads, (cloudpickle.dumps(self.value),)


def broadcast_by_value(spark: SparkSession, value: object) -> Broadcast:
    """Broadcast an object from this package without requiring the package to be installed on executors."""
    return spark.sparkContext.broadcast(_PickleByValue(value))


def make_arrow_udf(func: Callable, result_type: str) -> Callable[..., Column]:
    """Create an Arrow UDF, marked nondeterministic so Spark does not re-evaluate it for each use of its result."""
    return F.arrow_udf(func, result_type).asNondeterministic()


def map_texts(
    text: ColumnOrName, func: Callable[[pa.Array], pa.Array], result_type: str
) -> Column:
    """Apply ``func`` to a text column as an Arrow UDF, one slice at a time."""

    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return (
            func(texts[chunk]) for texts in batches for chunk in slice_by_bytes(texts)
        )

    return make_arrow_udf(apply, result_type)(text)


def flat_map_batches(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], Iterator[tuple]],
    schema: str,
    sized_by: str,
) -> DataFrame:
    """Apply ``func`` to small record batches of ``df`` and return the tuples it yields as a DataFrame."""
    arrow_schema = to_arrow_schema(DataType.fromDDL(schema))

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, sized_by):
            if columns := list(zip(*func(batch))):
                yield pa.record_batch(
                    list(map(pa.array, columns, arrow_schema.types)),
                    schema=arrow_schema,
                )

    return df.mapInArrow(apply, schema)


class TokenizedTexts(NamedTuple):
    """A batch of tokenized texts stored in one contiguous byte buffer.

    Word ``w`` is ``data[starts[w]:ends[w]]``. Text ``t`` begins at word ``offsets[t]`` and at byte ``bounds[t]``.
    """

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray
    bounds: np.ndarray


def concat_utf8_bytes(
    texts: pa.Array, suffix: str = ""
) -> tuple[np.ndarray, np.ndarray]:
    """Append ``suffix`` to each text and return the concatenated UTF-8 bytes and offsets. Nulls count as empty."""
    texts = pc.binary_join_element_wise(
        texts.cast(pa.string()).fill_null(""), "", suffix
    )
    byte_offsets = counts_to_offsets(pc.binary_length(texts).to_numpy())
    return np.frombuffer(texts.buffers()[2], np.uint8, byte_offsets[-1]), byte_offsets


def split_words(texts: pa.Array, lower: bool = False) -> TokenizedTexts:
    """Tokenize the UTF-8 bytes of ``texts`` on ASCII whitespace. ``lower`` lowercases A-Z only."""
    data, byte_offsets = concat_utf8_bytes(texts, " ")
    if lower:
        data = data | ((data - ord("A") < 26).view(np.uint8) << 5)
    starts, ends = find_true_runs((data != ord(" ")) & (data - ord("\t") > 4))
    return TokenizedTexts(
        data, starts, ends, np.searchsorted(starts, byte_offsets), byte_offsets
    )


def word_hashes(words: TokenizedTexts) -> np.ndarray:
    """Compute a 64-bit hash of each word from all of its bytes."""
    blocks = sliding_uint64(words.data)
    lengths = words.ends - words.starts
    hashes = (
        mix64(blocks[words.starts] & BYTE_MASKS[np.minimum(lengths, 8)])
        + lengths.astype(np.uint64) * GOLDEN_RATIO_64
    )
    long_word_idx = np.flatnonzero(lengths > 8)
    if len(long_word_idx):
        tail_block_counts = (lengths[long_word_idx] - 1) // 8
        word_idx = np.repeat(long_word_idx, tail_block_counts)
        offsets = 8 * concat_ranges(1, tail_block_counts)
        tail_blocks = (
            blocks[words.starts[word_idx] + offsets]
            & BYTE_MASKS[np.minimum(lengths[word_idx] - offsets, 8)]
        )
        tail_blocks = mix64(
            mix64(tail_blocks) + offsets.astype(np.uint64) * GOLDEN_RATIO_64
        )
        hashes[long_word_idx] += np.add.reduceat(
            tail_blocks, counts_to_offsets(tail_block_counts)[:-1]
        )
    return hashes


def shingle_hashes(hashes: np.ndarray, shingle_size: int) -> np.ndarray:
    """Hash each window of ``shingle_size`` consecutive values. Returns an empty array if the input is shorter."""
    num_shingles = max(len(hashes) - shingle_size + 1, 0)
    combined = hashes[:num_shingles].copy()
    for offset in range(1, shingle_size):
        combined *= GOLDEN_RATIO_64
        combined += hashes[offset : offset + num_shingles]
    return mix64(combined)
