"""Ragged arrays: variable-length runs stored in one flat array.

Run ``i`` is ``values[offsets[i]:offsets[i + 1]]``, as in an Arrow list. Runs may be empty.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each run, followed by the end offset of the last."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def lengths_to_run_ids(lengths: np.ndarray) -> np.ndarray:
    """Return the run index of each element."""
    return np.repeat(np.arange(len(lengths)), lengths)


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``arange(start, start + length)`` for all runs."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def run_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum each run using a 64-bit accumulator."""
    sums = np.zeros(
        len(offsets) - 1, np.float64 if values.dtype.kind == "f" else np.int64
    )
    non_empty = np.flatnonzero(np.diff(offsets))
    sums[non_empty] = np.add.reduceat(values, offsets[non_empty], dtype=sums.dtype)
    return sums


def run_start_mask(*columns: np.ndarray) -> np.ndarray:
    """Return a mask of the first row and every row that differs from the previous one."""
    changed = np.ones(len(columns[0]), bool)
    changed[1:] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return changed


def run_length_encode(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct values of sorted keys and the offsets of their runs."""
    starts = np.flatnonzero(run_start_mask(keys))
    return keys[starts], np.append(starts, len(keys))


def factorize_keys(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return one index per distinct key, sorted by key, and the group id of every input key."""
    unique_keys, group_ids = np.unique(keys, return_inverse=True)
    unique_indices = np.empty(len(unique_keys), np.int64)
    unique_indices[group_ids] = np.arange(len(keys))
    return unique_indices, group_ids


def even_slices(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Split items into size-balanced slices. None exceeds ``limit`` by more than one item."""
    offsets = lengths_to_offsets(sizes)
    target_offsets = np.linspace(
        0, offsets[-1], offsets[-1] // limit + 1, endpoint=False
    )
    boundaries = np.unique(
        np.append(np.searchsorted(offsets, target_offsets), len(sizes))
    )
    return (slice(start, stop) for start, stop in pairwise(boundaries.tolist()))


def list_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Convert runs to an Arrow list array."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def bytes_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Wrap runs of bytes in an Arrow binary array without copying them."""
    buffers = [
        None,
        pa.py_buffer(np.ascontiguousarray(offsets, np.int64)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def flat_bytes(values: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the bytes and offsets of an Arrow string or binary array, which must have no nulls."""
    values = values.cast(pa.large_binary())
    if isinstance(values, pa.ChunkedArray):
        values = values.combine_chunks()
    if not len(values):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets_buffer, data = values.buffers()
    offsets = np.frombuffer(
        offsets_buffer, np.int64, len(values) + 1, 8 * values.offset
    )
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )
