"""Ragged arrays (variable-length rows in one flat NumPy array) and vectorized hashing helpers."""

from collections.abc import Sequence
from hashlib import blake2b
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


class Ragged(NamedTuple):
    """A ragged array in which row `i` is `values[bounds[i]:bounds[i + 1]]`."""

    values: np.ndarray
    bounds: np.ndarray

    @property
    def sizes(self) -> np.ndarray:
        return np.diff(self.bounds)

    @property
    def owners(self) -> np.ndarray:
        """The row index of each value."""
        return np.repeat(np.arange(len(self.bounds) - 1, dtype=np.int32), self.sizes)

    def rows(self) -> list[np.ndarray]:
        return [self.values[start:end] for start, end in pairwise(self.bounds.tolist())]

    def take(self, row_indices: np.ndarray) -> "Ragged":
        return gather(self.values, self.bounds[row_indices], self.sizes[row_indices])

    def where(self, mask: np.ndarray) -> "Ragged":
        indices = np.flatnonzero(mask)
        return Ragged(self.values[indices], np.searchsorted(indices, self.bounds))

    def as_sets(self) -> "Ragged":
        """Return a copy with each row sorted in ascending order and deduplicated."""
        sorted_rows = Ragged(self.values.copy(), self.bounds)
        for row in sorted_rows.rows():
            row.sort()
        return sorted_rows.where(run_start_mask(sorted_rows.values) | self.firsts())

    def firsts(self) -> np.ndarray:
        """Return a mask marking the first value of each row."""
        is_row_start = np.zeros(len(self.values) + 1, bool)
        is_row_start[self.bounds] = True
        return is_row_start[:-1]

    def reduce(self, ufunc: np.ufunc) -> np.ndarray:
        """Reduce each row with `ufunc`. Empty rows reduce to 0."""
        non_empty = self.sizes > 0
        result = np.zeros((len(non_empty), *self.values.shape[1:]), self.values.dtype)
        result[non_empty] = ufunc.reduceat(self.values, self.bounds[:-1][non_empty])
        return result

    def digests(self) -> pa.BinaryArray:
        """Return a 128-bit digest of each row, for use in equality comparisons."""
        return pa.array(
            [blake2b(row, digest_size=16).digest() for row in self.rows()], pa.binary()
        )

    def to_lists(self) -> pa.ListArray:
        return pa.ListArray.from_arrays(self.bounds.astype(np.int32), self.values)

    def to_binary(self) -> pa.BinaryArray:
        """Serialize each row to raw bytes, so Spark can move it without per-element work."""
        offsets = (self.bounds * self.values.itemsize).astype(np.int32)
        buffers = [None, pa.py_buffer(offsets), pa.py_buffer(self.values.tobytes())]
        return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def from_sizes(values: np.ndarray, sizes: Sequence[int] | np.ndarray) -> Ragged:
    return Ragged(values, np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)]))


def from_binary(column: pa.Array | pa.ChunkedArray, dtype: type = np.uint8) -> Ragged:
    """Read the bytes of a string or binary column as `dtype`. Nulls become empty rows."""
    array = _combine_chunks(column).cast(pa.large_binary()).fill_null(b"")
    if not len(array):
        return from_sizes(np.empty(0, dtype), [])
    _, offsets, data = array.buffers()
    bounds = np.frombuffer(offsets, np.int64, len(array) + 1, 8 * array.offset)
    values = np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]].view(dtype)
    return Ragged(values, (bounds - bounds[0]) // values.itemsize)


def from_lists(column: pa.Array | pa.ChunkedArray) -> Ragged:
    """Build a ragged array from a numeric list column. Nulls become empty rows."""
    array = _combine_chunks(column)
    return from_sizes(
        array.flatten().to_numpy(), array.value_lengths().fill_null(0).to_numpy()
    )


def gather(values: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> Ragged:
    """Gather the slices of `values` given by `starts` and `sizes`, one row per slice."""
    bounds = from_sizes(values, sizes).bounds
    return Ragged(
        values[np.repeat(starts - bounds[:-1], sizes) + np.arange(bounds[-1])], bounds
    )


def stack(arrays: Sequence[Ragged]) -> Ragged:
    """Stack ragged arrays vertically, preserving row order."""
    values, sizes = zip(*((array.values, array.sizes) for array in arrays))
    return from_sizes(np.concatenate(values), np.concatenate(sizes))


def to_struct_lists(bounds: np.ndarray, **fields: np.ndarray) -> pa.ListArray:
    """Build an Arrow list-of-structs array from one flat array per field."""
    structs = pa.StructArray.from_arrays(list(fields.values()), list(fields))
    return pa.ListArray.from_arrays(bounds.astype(np.int32), structs)


def from_start_mask(values: np.ndarray, is_row_start: np.ndarray) -> Ragged:
    """Split `values` into rows, starting a new row wherever `is_row_start` is true."""
    return Ragged(values, np.append(np.flatnonzero(is_row_start), len(values)))


def concat_ranges(sizes: np.ndarray) -> np.ndarray:
    """Concatenate `arange(size)` for each size: sizes 2 and 3 give 0, 1, 0, 1, 2."""
    return np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes)


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Return a mask marking the first element of each run of equal values."""
    is_run_start = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=is_run_start[1:])
    return is_run_start


def runs(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the starts and exclusive ends of the runs of true values in `mask`."""
    edges = np.flatnonzero(np.diff(mask, prepend=False, append=False))
    return edges[::2], edges[1::2]


def lookup_indices(keys: np.ndarray, unique_values: np.ndarray) -> np.ndarray:
    """Return the index of each key in `unique_values`, or -1 if it is missing."""
    return pd.Index(unique_values).get_indexer(keys)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective mix of unsigned 64-bit integers."""
    for shift, multiplier in zip((30, 27), _MIX_MULTIPLIERS):
        values = (values ^ (values >> shift)) * multiplier
    return values ^ (values >> 31)


def sliding_uint64_windows(values: np.ndarray) -> np.ndarray:
    """Return the little-endian uint64 at each byte offset of `values`, zero-padding the end."""
    padded = np.concatenate([values.view(np.uint8), np.zeros(7, np.uint8)])
    return np.ndarray(len(padded) - 7, "<u8", padded, strides=(1,))


def hash_spans(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash of each non-empty `values[start:end]`, eight bytes at a time."""
    starts = starts * values.itemsize
    ends = ends * values.itemsize
    chunk_counts = (ends - starts + 7) >> 3
    offsets = np.repeat(starts, chunk_counts) + 8 * concat_ranges(chunk_counts)
    remaining_bytes = (np.repeat(ends, chunk_counts) - offsets).astype(np.uint64)
    chunks = sliding_uint64_windows(values)[offsets] << (
        64 - 8 * np.minimum(remaining_bytes, 8)
    )
    return from_sizes(
        mix64(chunks + remaining_bytes * GOLDEN_RATIO_64), chunk_counts
    ).reduce(np.add)


def _combine_chunks(column: pa.Array | pa.ChunkedArray) -> pa.Array:
    return column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
