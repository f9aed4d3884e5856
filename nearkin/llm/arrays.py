"""NumPy and Arrow helpers for processing batches in Spark tasks.

A *ragged* array is flat values plus ``bounds``: row ``i`` is ``values[bounds[i]:bounds[i + 1]]``.
"""

from __future__ import annotations

from collections.abc import Iterable
from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash

# The odd multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
MIX_MULTIPLIERS = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))
# The seed of Spark's ``xxhash64``.
SPARK_SEED = 42


def sizes_to_bounds(sizes: np.ndarray) -> np.ndarray:
    """Convert row sizes to bounds: their cumulative sum with a leading zero."""
    bounds = np.zeros(len(sizes) + 1, np.int64)
    np.cumsum(sizes, out=bounds[1:])
    return bounds


def sizes_to_row_indices(sizes: np.ndarray) -> np.ndarray:
    """Return the row index of each value in a ragged array with the given row sizes."""
    return np.repeat(np.arange(len(sizes)), sizes)


def ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``[start, start + size)``."""
    bounds = sizes_to_bounds(sizes)
    return np.repeat(starts - bounds[:-1], sizes) + np.arange(bounds[-1])


def row_sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sum each row of a ragged integer array."""
    return np.diff(sizes_to_bounds(values)[bounds])


def flag_run_starts(*columns: np.ndarray) -> np.ndarray:
    """Flag the first row and every row that differs from the previous one in any column."""
    is_run_start = np.ones(len(columns[0]), bool)
    is_run_start[1:] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return is_run_start


def merge_ranges(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent half-open ranges into sorted, disjoint ranges."""
    starts, ends = np.sort(starts), np.sort(ends)
    gaps = np.flatnonzero(starts[1:] > ends[:-1])
    return np.concatenate([starts[:1], starts[gaps + 1]]), np.concatenate(
        [ends[gaps], ends[-1:]]
    )


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash 64-bit integers with the bijective SplitMix64 mixing function."""
    mixed = values.astype(np.uint64) + GOLDEN_GAMMA
    for shift, multiplier in zip((30, 27), MIX_MULTIPLIERS, strict=True):
        mixed ^= mixed >> np.uint64(shift)
        mixed *= multiplier
    return mixed ^ (mixed >> np.uint64(31))


def xxhash64(strings: Iterable[bytes]) -> np.ndarray:
    """Return the signed XXH64 hash of each byte string, matching Spark's ``xxhash64``."""
    return np.fromiter(
        map(xxhash.xxh64_intdigest, strings, repeat(SPARK_SEED)), np.uint64
    ).view(np.int64)


def find_sorted_indices(keys: np.ndarray, targets: np.ndarray) -> np.ndarray:
    """Return the index of each target in the ascending ``keys``, or -1 if it is not found."""
    if not len(keys):
        return np.full(len(targets), -1)
    indices = keys.searchsorted(targets)
    return np.where(keys.take(indices, mode="clip") == targets, indices, -1)


def list_array(values: np.ndarray | pa.Array, bounds: np.ndarray) -> pa.ListArray:
    """Build an Arrow list array from ragged values."""
    return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), values)


def lists_by_row(
    values: np.ndarray | pa.Array, rows: np.ndarray, n_rows: int
) -> pa.ListArray:
    """Group values into ``n_rows`` lists by row index. The input must be sorted by row."""
    return list_array(values, np.searchsorted(rows, np.arange(n_rows + 1)))


def struct_array(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    """Build an Arrow struct array from arrays of equal length."""
    return pa.StructArray.from_arrays(list(fields.values()), names=list(fields))


def binary_array(data: np.ndarray | bytes, bounds: np.ndarray) -> pa.Array:
    """Wrap ragged bytes in an Arrow binary array without copying them."""
    offsets = pa.py_buffer(np.ascontiguousarray(bounds, np.int64))
    return pa.Array.from_buffers(
        pa.large_binary(), len(bounds) - 1, [None, offsets, pa.py_buffer(data)]
    )


def to_ragged_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the bytes and bounds of an Arrow string or binary array. The bytes are copied only if it has nulls."""
    column = column.cast(pa.large_binary())
    if column.null_count or not len(column):
        column = column.fill_null(b"")
    _, offsets, data = column.buffers()
    bounds = np.frombuffer(offsets, np.int64, len(column) + 1, 8 * column.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]],
        bounds - bounds[0],
    )
