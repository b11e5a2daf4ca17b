"""64-bit hashing of byte spans and token windows, deterministic across processes."""

from __future__ import annotations

import numpy as np
import xxhash

from tabpodium.llm.kernels.ragged import concat_ranges

# The increment and the two multipliers of SplitMix64.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_FIRST = np.uint64(0xBF58476D1CE4E5B9)
_SECOND = np.uint64(0x94D049BB133111EB)

_LEADING_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)
_SHORT_SPAN = 48


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer to unsigned 64-bit values."""
    mixed = (values ^ values >> 30) * _FIRST
    mixed ^= mixed >> 27
    mixed *= _SECOND
    mixed ^= mixed >> 31
    return mixed


def sliding_uint64_view(data: np.ndarray) -> np.ndarray:
    """Return a view whose element ``i`` is ``data[i:i + 8]`` read as a little-endian uint64."""
    return np.ndarray(len(data) - 7, "<u8", data, strides=(1,))


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash each ``data[start:end]``. Short spans are vectorized; long ones fall back to xxHash."""
    blocks = sliding_uint64_view(np.pad(data, (0, 8)))
    lengths = ends - starts
    hashes = blocks[starts] & _LEADING_BYTE_MASKS[np.minimum(lengths, 8)]
    hashes = mix64(hashes ^ lengths.astype(np.uint64) * GOLDEN_RATIO_64)
    pending = np.flatnonzero(lengths > 8)
    for offset in range(8, _SHORT_SPAN, 8):
        remaining = lengths[pending] - offset
        block = (
            blocks[starts[pending] + offset]
            & _LEADING_BYTE_MASKS[np.minimum(remaining, 8)]
        )
        hashes[pending] = mix64(hashes[pending] ^ block)
        pending = pending[remaining > 8]
    for span in pending:
        hashes[span] = xxhash.xxh3_64_intdigest(data[starts[span] : ends[span]])
    return hashes


def window_starts(offsets: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the start indices of the windows that fit within a run, and the count per run."""
    counts = np.maximum(np.diff(offsets) - width + 1, 0)
    return concat_ranges(offsets[:-1], counts), counts


def hash_windows(hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash sliding windows of token hashes. Element ``i`` covers ``hashes[i:i + width]``."""
    count = max(len(hashes) - width + 1, 0)
    combined = np.zeros(count, np.uint64)
    for offset in range(width):
        combined *= GOLDEN_RATIO_64
        combined += hashes[offset : offset + count]
    return mix64(combined)


def assign_buckets(hashes: np.ndarray, num_buckets: int) -> np.ndarray:
    """Range-partition hashes into equal-width buckets, preserving sort order."""
    return ((hashes >> 32) * np.uint64(num_buckets) >> 32).astype(np.int64)
