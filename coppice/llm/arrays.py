"""Flat byte buffers for batches of text, with shared vectorized helpers for tokenization, ranges and hashing."""

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# The odd multipliers of SplitMix64.
GOLDEN, _MIX_A, _MIX_B = np.array(
    [0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB], np.uint64
)

# Estimated per-row overhead, so that batches of empty texts are also bounded in size.
ROW_BYTES = 64


def build_word_byte_mask(separators: Iterable[int]) -> np.ndarray:
    """Build a lookup table that is true for every byte value that is not a word separator."""
    return ~np.isin(np.arange(256), list(separators))


NOT_SPACE = build_word_byte_mask(b" \t\n\v\f\r")

# For lowercased text: matches digits, a-z and all non-ASCII characters.
LETTERS_AND_DIGITS = build_word_byte_mask(
    [*range(0x30), *range(0x3A, 0x61), *range(0x7B, 0x80)]
)


class Texts(NamedTuple):
    """Byte strings in a contiguous buffer. String i is ``data[offsets[i]:offsets[i + 1]]``."""

    data: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, column: pa.Array | pa.ChunkedArray) -> "Texts":
        """Build from an Arrow string or binary column. Nulls are treated as empty strings."""
        array = combine_chunks(column.cast(pa.large_binary()).fill_null(b""))
        if not len(array):
            return cls(np.zeros(0, np.uint8), np.zeros(1, np.int64))
        _, offsets, data = array.buffers()
        offsets = np.frombuffer(offsets, np.int64, len(array) + 1, 8 * array.offset)
        return cls(
            np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
            offsets - offsets[0],
        )

    def to_arrow(self) -> pa.BinaryArray:
        buffers = [
            None,
            pa.py_buffer(self.offsets.astype(np.int32)),
            pa.py_buffer(np.ascontiguousarray(self.data)),
        ]
        return pa.Array.from_buffers(pa.binary(), len(self.offsets) - 1, buffers)

    def lower(self) -> "Texts":
        """Lowercase ASCII letters only."""
        return Texts(np.frombuffer(self.data.tobytes().lower(), np.uint8), self.offsets)

    def excerpts(self, starts: np.ndarray, stops: np.ndarray) -> "Texts":
        return Texts(
            self.data[expand_ranges(starts, stops)], lengths_to_offsets(stops - starts)
        )


class Words(NamedTuple):
    """Byte ranges of the words in :class:`Texts`. Text i contains words ``offsets[i]:offsets[i + 1]``."""

    starts: np.ndarray
    stops: np.ndarray
    offsets: np.ndarray


def split_words(texts: Texts, word_byte_mask: np.ndarray = NOT_SPACE) -> Words:
    """Tokenize texts into maximal runs of word bytes. Words never cross text boundaries."""
    is_word_byte = word_byte_mask[texts.data]
    continues_word = np.zeros(len(is_word_byte) + 1, bool)
    continues_word[1:-1] = is_word_byte[1:] & is_word_byte[:-1]
    continues_word[texts.offsets] = False
    starts = np.flatnonzero(is_word_byte & ~continues_word[:-1])
    return Words(
        starts,
        np.flatnonzero(is_word_byte & ~continues_word[1:]) + 1,
        np.searchsorted(starts, texts.offsets),
    )


def translate(data: np.ndarray, table: bytes) -> np.ndarray:
    """Map bytes through a lookup table, avoiding the wide temporary index array that NumPy indexing allocates."""
    return np.frombuffer(data.tobytes().translate(table), np.uint8)


def combine_chunks(column: pa.Array | pa.ChunkedArray) -> pa.Array:
    return column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def flatten(column: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the values and offsets of a list column. Null lists are treated as empty."""
    lengths = pc.list_value_length(column).fill_null(0).to_numpy()
    return combine_chunks(pc.list_flatten(column)).to_numpy(
        zero_copy_only=False
    ), lengths_to_offsets(lengths)


def slice_by_bytes(column: pa.Array, max_bytes: int) -> Iterator[slice]:
    """Split a text column into row slices. A slice may exceed ``max_bytes`` by less than the size of its last row."""
    sizes = (
        pc.binary_length(column).fill_null(0).to_numpy().astype(np.int64) + ROW_BYTES
    )
    bounds = run_bounds(lengths_to_offsets(sizes)[:-1] // max_bytes).tolist()
    return map(slice, bounds, bounds[1:])


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, dtype=np.int64, out=offsets[1:])
    return offsets


def parent_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the row index of every element in a ragged array."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def row_indices_at(offsets: np.ndarray, positions: np.ndarray) -> np.ndarray:
    """Return the row indices of the ragged array elements at ``positions``."""
    return np.searchsorted(offsets, positions, "right") - 1


def expand_ranges(starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
    """Expand the ranges into one flat index array. A range with ``stop < start`` is empty."""
    lengths = np.maximum(stops - starts, 0)
    offsets = lengths_to_offsets(lengths)
    indices = np.repeat(starts - offsets[:-1], lengths)
    indices += np.arange(offsets[-1])
    return indices


def window_starts(offsets: np.ndarray, width: int) -> np.ndarray:
    """Return the start of every sliding window of ``width`` elements that fits within a single row."""
    return expand_ranges(offsets[:-1], offsets[1:] - width + 1)


def run_bounds(*columns: np.ndarray) -> np.ndarray:
    """Return the offsets of the maximal runs over which all columns are constant."""
    is_boundary = np.ones(len(columns[0]) + 1, bool)
    is_boundary[1:-1] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return np.flatnonzero(is_boundary)


def distinct(values: np.ndarray) -> np.ndarray:
    """Return the sorted distinct values. For 64-bit hashes, sorting is several times faster than ``np.unique``."""
    sorted_values = np.sort(values)
    is_first = np.ones(len(sorted_values), bool)
    is_first[1:] = sorted_values[1:] != sorted_values[:-1]
    return sorted_values[is_first]


def split_ranges(
    starts: np.ndarray, stops: np.ndarray, max_length: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Split ranges into chunks of at most ``max_length``. Returns each chunk's range index, start and stop."""
    offsets = lengths_to_offsets(-((starts - stops) // max_length))
    range_ids = parent_indices(offsets)
    chunk_starts = (
        starts[range_ids]
        + (np.arange(len(range_ids)) - offsets[range_ids]) * max_length
    )
    return (
        range_ids,
        chunk_starts,
        np.minimum(chunk_starts + max_length, stops[range_ids]),
    )


def merge_ranges(
    starts: np.ndarray, stops: np.ndarray, *keys: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Merge adjacent or overlapping ranges with equal keys.

    For each merged range, returns the index of its first input range and its stop.
    """
    order = np.lexsort((starts, *keys))
    group_ids = parent_indices(run_bounds(*(key[order] for key in keys)))
    shift = group_ids * (stops.max(initial=0) + 1)
    running_max_stop = np.maximum.accumulate(stops[order] + shift)
    is_boundary = np.ones(len(order) + 1, bool)
    is_boundary[1:-1] = (starts[order] + shift)[1:] > running_max_stop[:-1]
    return order[is_boundary[:-1]], (running_max_stop - shift)[is_boundary[1:]]


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective mix of 64-bit integers."""
    mixed = values.astype(np.uint64)
    for shift, multiplier in ((30, _MIX_A), (27, _MIX_B)):
        mixed ^= mixed >> shift
        mixed *= multiplier
    mixed ^= mixed >> 31
    return mixed


def sliding_uint64(data: np.ndarray) -> np.ndarray:
    """Read a little-endian uint64 at every byte offset, zero-padding past the end."""
    return np.ndarray(
        len(data), "<u8", np.concatenate([data, np.zeros(8, np.uint8)]), strides=(1,)
    )


def hash_ranges(data: np.ndarray, starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash of each byte range. Ranges must be non-empty."""
    chunks = sliding_uint64(data)
    lengths = stops - starts
    masks = np.array([2 ** (8 * n) - 1 for n in range(9)], np.uint64)
    hashes = mix64(chunks[starts] & masks[np.minimum(lengths, 8)]) + lengths.astype(
        np.uint64
    )
    long_ids = np.flatnonzero(lengths > 8)
    parents, begins, ends = split_ranges(starts[long_ids] + 8, stops[long_ids], 8)
    chunk_offsets = (begins - starts[long_ids][parents]).astype(np.uint64)
    np.add.at(
        hashes,
        long_ids[parents],
        mix64(mix64(chunks[begins] & masks[ends - begins]) + chunk_offsets * GOLDEN),
    )
    return mix64(hashes)


def hash_windows(hashes: np.ndarray, width: int) -> np.ndarray:
    """Compute a combined hash for each sliding window of ``width`` hashes."""
    n_windows = max(len(hashes) - width + 1, 0)
    combined = hashes[:n_windows].copy()
    for step in range(1, width):
        combined *= GOLDEN
        combined += hashes[step : step + n_windows]
    return mix64(combined)
