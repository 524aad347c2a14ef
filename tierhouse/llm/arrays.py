"""Ragged NumPy array and hashing utilities for processing row batches within a task.

A ragged array is a flat array of values plus ``offsets``: segment i runs from ``offsets[i]`` to
``offsets[i + 1]``.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_FIRST_MULTIPLIER = np.uint64(0xBF58476D1CE4E5B9)
_SECOND_MULTIPLIER = np.uint64(0x94D049BB133111EB)


def hash64(values: np.ndarray) -> np.ndarray:
    """Hash integers to 64 bits with the bijective SplitMix64 mixing function."""
    mixed = values.astype(np.uint64, copy=False) + GOLDEN_GAMMA
    mixed ^= mixed >> np.uint64(30)
    mixed *= _FIRST_MULTIPLIER
    mixed ^= mixed >> np.uint64(27)
    mixed *= _SECOND_MULTIPLIER
    mixed ^= mixed >> np.uint64(31)
    return mixed


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Convert the lengths of consecutive segments to offsets."""
    offsets = np.zeros(len(counts) + 1, np.int64)
    np.cumsum(counts, dtype=np.int64, out=offsets[1:])
    return offsets


def offsets_to_segment_ids(offsets: np.ndarray) -> np.ndarray:
    """Return the segment index of each value."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def run_offsets(values: np.ndarray) -> np.ndarray:
    """Return the offsets of runs of consecutive equal values."""
    is_boundary = np.ones(len(values) + 1, bool)
    is_boundary[1:-1] = values[1:] != values[:-1]
    return np.flatnonzero(is_boundary)


def iter_chunks(
    offsets: np.ndarray, chunk_size: int
) -> Iterator[tuple[int, int, np.ndarray]]:
    """Yield the start, stop and chunk-relative offsets for each chunk of values."""
    for start in range(0, offsets[-1], chunk_size):
        stop = min(start + chunk_size, offsets[-1])
        yield start, stop, offsets.clip(start, stop) - start


def concat_ranges(starts: np.ndarray | int, counts: np.ndarray) -> np.ndarray:
    """Concatenate ``arange(start, start + count)`` for each (start, count) pair."""
    offsets = counts_to_offsets(counts)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], counts)


def segment_sums(
    values: np.ndarray, offsets: np.ndarray, dtype: type = np.int64
) -> np.ndarray:
    """Return the sum of each segment, or 0 for an empty segment."""
    non_empty = np.flatnonzero(np.diff(offsets))
    sums = np.zeros(len(offsets) - 1, dtype)
    sums[non_empty] = np.add.reduceat(values, offsets[non_empty], dtype=dtype)
    return sums


def sequence_hashes(
    hashes: np.ndarray, starts: np.ndarray, counts: np.ndarray
) -> np.ndarray:
    """Return an order-sensitive hash for each (start, count) range of ``hashes``."""
    positions = concat_ranges(0, counts)
    salted = (
        hashes[np.repeat(starts, counts) + positions]
        + positions.view(np.uint64) * GOLDEN_GAMMA
    )
    return segment_sums(hash64(salted), counts_to_offsets(counts), np.uint64)


def to_binary(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Serialize each segment to a binary value, which Spark transfers much faster than an array."""
    buffers = [None, pa.py_buffer(offsets * values.itemsize), pa.py_buffer(values)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def rows_to_binary(matrix: np.ndarray) -> pa.Array:
    """Serialize each matrix row to a binary value."""
    return to_binary(matrix.ravel(), np.arange(len(matrix) + 1) * matrix.shape[1])


def from_binary(column: pa.Array, dtype: type) -> tuple[np.ndarray, np.ndarray]:
    """Deserialize a binary column into values and offsets. The column must not contain nulls."""
    _, offsets, data = (column := column.cast(pa.large_binary())).buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        column.offset : column.offset + len(column) + 1
    ]
    values = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]].view(dtype)
    return values, (offsets - offsets[0]) // values.itemsize


def rows_to_lists(matrix: np.ndarray) -> pa.Array:
    """Convert a matrix to an Arrow list array with one list per row."""
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(offsets, matrix.ravel())


def lists_to_rows(column: pa.Array, width: int) -> np.ndarray:
    """Convert a column of numeric lists, all of length ``width``, to a matrix."""
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), width)
