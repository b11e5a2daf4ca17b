"""Variable-length unsigned integers (LEB128): seven bits per byte, least significant first."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from tabpodium.llm.kernels.ragged import bytes_array, flat_bytes, lengths_to_offsets


def pack(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Encode each run as one binary value. Negative values are reinterpreted as uint64."""
    remaining = values.astype(np.uint64)
    sizes = np.ones(len(remaining), np.uint8)
    for bits in range(7, int(remaining.max(initial=0)).bit_length(), 7):
        sizes += remaining >= 1 << bits
    byte_offsets = lengths_to_offsets(sizes)
    data = np.empty(byte_offsets[-1], np.uint8)
    positions = byte_offsets[:-1]
    while len(remaining):
        has_more = remaining > 127
        data[positions] = remaining.astype(np.uint8) | has_more.view(
            np.uint8
        ) * np.uint8(128)
        pending = np.flatnonzero(has_more)
        remaining = remaining[pending] >> 7
        positions = positions[pending] + 1
    return bytes_array(data, byte_offsets[offsets])


def unpack(packed: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Decode the output of ``pack`` back into values and offsets, as 64-bit integers."""
    data, byte_offsets = flat_bytes(packed)
    ends = np.flatnonzero(data < 128)
    sizes = np.diff(ends, prepend=-1).astype(np.uint8)
    values = data[ends].astype(np.int64)
    pending = np.flatnonzero(sizes > 1)
    bytes_read = 1
    while len(pending):
        values[pending] = values[pending] << 7 | data[ends[pending] - bytes_read] & 127
        bytes_read += 1
        pending = pending.compress(sizes[pending] > bytes_read)
    return values, np.searchsorted(ends, byte_offsets)
