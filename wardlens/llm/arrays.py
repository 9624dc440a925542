"""NumPy helpers for ragged arrays: a batch of variable-length lists stored in one flat array."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash 64-bit integers with the SplitMix64 finalizer, which is bijective."""
    mixed = values.astype(np.uint64)
    mixed ^= mixed >> np.uint64(30)
    mixed *= np.uint64(0xBF58476D1CE4E5B9)
    mixed ^= mixed >> np.uint64(27)
    mixed *= np.uint64(0x94D049BB133111EB)
    mixed ^= mixed >> np.uint64(31)
    return mixed


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Return each list's start offset in the flat array, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def parent_indices(sizes: np.ndarray) -> np.ndarray:
    """Return the index of the parent list for each element."""
    return np.repeat(np.arange(len(sizes)), sizes)


def concat_ranges(starts: np.ndarray | int, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the ranges ``[start, start + size)`` into one array."""
    offsets = sizes_to_offsets(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])


def segment_sums(values: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Sum each list, returning zero for empty lists."""
    totals = np.zeros(len(sizes), values.dtype)
    non_empty = sizes > 0
    totals[non_empty] = np.add.reduceat(values, sizes_to_offsets(sizes)[:-1][non_empty])
    return totals


def is_run_start(values: np.ndarray) -> np.ndarray:
    """Return a boolean mask marking the first element in each run of equal values."""
    mask = np.ones(len(values), bool)
    mask[1:] = values[1:] != values[:-1]
    return mask


def find_in_sorted(sorted_array: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Return the index of each value in a sorted array, or -1 if it is not found."""
    if not len(sorted_array):
        return np.full(len(values), -1)
    indices = np.minimum(np.searchsorted(sorted_array, values), len(sorted_array) - 1)
    return np.where(sorted_array[indices] == values, indices, -1)


def from_binary(
    column: pa.Array | pa.ChunkedArray, dtype=np.uint8
) -> tuple[np.ndarray, np.ndarray]:
    """Unpack a binary or string column into a flat array and per-row sizes; nulls become empty."""
    column = column.cast(pa.large_binary()).fill_null(b"")
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    _, offsets_buffer, data_buffer = column.buffers()
    offsets = np.frombuffer(
        offsets_buffer, np.int64, len(column) + 1, 8 * column.offset
    )
    values = np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]].view(
        dtype
    )
    return values, np.diff(offsets) // values.itemsize


def to_binary(values: np.ndarray, sizes: np.ndarray) -> pa.Array:
    """Pack each list into one binary value, which avoids per-element serialization in Spark."""
    offsets_buffer = pa.array(
        sizes_to_offsets(sizes) * values.itemsize, pa.int32()
    ).buffers()[1]
    data_buffer = pa.py_buffer(np.ascontiguousarray(values).view(np.uint8))
    return pa.Array.from_buffers(
        pa.binary(), len(sizes), [None, offsets_buffer, data_buffer]
    )


def iter_chunk_slices(texts: pa.Array, max_bytes: int) -> Iterator[slice]:
    """Split a column into row slices of about ``max_bytes``, excluding each slice's first row."""
    end_offsets = np.cumsum(
        pc.binary_length(texts).fill_null(0).to_numpy(), dtype=np.int64
    )
    boundaries = [
        *np.flatnonzero(is_run_start(end_offsets // max_bytes)).tolist(),
        len(texts),
    ]
    return (slice(start, stop) for start, stop in pairwise(boundaries))
