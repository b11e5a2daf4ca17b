"""Bit vectors with rank and select, and Elias-Fano sequences built on them.

Both are named tuples of flat arrays, so they work in place on memory-mapped files. All queries
are vectorized over an array of arguments.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from tabpodium.llm.kernels.hashing import sliding_uint64_view
from tabpodium.llm.kernels.ragged import lengths_to_offsets

LOW_BIT_MASKS = np.array([(1 << count) - 1 for count in range(65)], np.uint64)

_BITS_OF_BYTE = np.unpackbits(
    np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little"
)
_NTH_ONE_IN_BYTE = np.argsort(1 - _BITS_OF_BYTE, axis=1, kind="stable").astype(np.uint8)


class BitVector(NamedTuple):
    """A vector of up to 2**31 bits that stores the number of ones before each 64-bit word."""

    words: np.ndarray
    ones_before: np.ndarray

    @classmethod
    def of(cls, bits: np.ndarray) -> BitVector:
        """Pack an array of booleans."""
        packed = np.packbits(bits, bitorder="little")
        words = np.pad(packed, (0, 8 - len(packed) % 8)).view("<u8")
        return cls(
            words, lengths_to_offsets(np.bitwise_count(words))[:-1].astype(np.int32)
        )

    def rank(self, positions: np.ndarray) -> np.ndarray:
        """Return the number of set bits before each position."""
        word = positions >> 6
        rank_in_word = np.bitwise_count(
            self.words[word] & LOW_BIT_MASKS[positions & 63]
        )
        return np.add(self.ones_before[word], rank_in_word, dtype=np.int64)

    def select_one(self, ranks: np.ndarray) -> np.ndarray:
        """Return the position of the set bit with each zero-based rank."""
        word = np.searchsorted(self.ones_before, ranks.astype(np.int32), "right") - 1
        return 64 * word + _nth_one(self.words[word], ranks - self.ones_before[word])

    def select_zero(self, ranks: np.ndarray) -> np.ndarray:
        """Return the position of the unset bit with each zero-based rank."""
        zeros_before = 64 * np.arange(len(self.words)) - self.ones_before
        word = np.searchsorted(zeros_before, ranks, "right") - 1
        return 64 * word + _nth_one(~self.words[word], ranks - zeros_before[word])


def _nth_one(words: np.ndarray, ranks: np.ndarray) -> np.ndarray:
    ranks = ranks.astype(np.uint8)
    bit_offset = np.zeros(len(words), np.uint8)
    for half_width in (32, 16, 8):
        popcount = np.bitwise_count(words & LOW_BIT_MASKS[half_width])
        in_upper = ranks >= popcount
        shift = in_upper * np.uint8(half_width)
        words = words >> shift
        ranks = ranks - popcount * in_upper
        bit_offset = bit_offset + shift
    return bit_offset + _NTH_ONE_IN_BYTE[words.astype(np.uint8), ranks]


class EliasFano(NamedTuple):
    """A non-decreasing sequence of ``n`` values up to ``u`` in about ``2 + log2(u / n)`` bits each.

    The low bits of the values are bit-packed. The high bits are unary-coded: a zero starts the
    bucket of each possible high part, followed by a one for each value in that bucket.
    ``shape`` holds the length, the width of the low parts and the number of buckets.
    """

    shape: np.ndarray
    low_bits: np.ndarray
    high_words: np.ndarray
    high_ones_before: np.ndarray

    @classmethod
    def of(cls, values: np.ndarray) -> EliasFano:
        """Encode a non-empty sequence of values between 0 and 2**56."""
        count = len(values)
        width = max((int(values[-1]) // count).bit_length() - 1, 0)
        as_bytes = values.astype("<u8").view(np.uint8).reshape(count, 8)
        low = np.unpackbits(as_bytes, axis=1, count=width, bitorder="little")
        num_buckets = (int(values[-1]) >> width) + 1
        high = np.zeros(count + num_buckets + 2, bool)
        high[(values >> width) + np.arange(1, count + 1)] = True
        low_bits = np.pad(np.packbits(low, bitorder="little"), (0, 16))
        return cls(np.array([count, width, num_buckets]), low_bits, *BitVector.of(high))

    @property
    def size(self) -> int:
        """The number of values."""
        return int(self.shape[0])

    def at(self, indices: np.ndarray) -> np.ndarray:
        """Return the values at the given indices."""
        high = self._high.select_one(indices) - indices - 1
        return high << self.shape[1] | self._low(indices)

    def successor(self, targets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the index of the first value >= each target, and whether it is an exact match."""
        _, width, num_buckets = self.shape
        bucket = np.minimum(targets >> width, num_buckets)
        target_low = targets & (1 << width) - 1
        index = self._high.select_zero(bucket) - bucket
        end = self._high.select_zero(bucket + 1) - bucket - 1
        upper = end.copy()
        active = np.flatnonzero(index < end)
        while len(active):
            low, high = index[active], upper[active]
            middle = low + high >> 1
            too_small = self._low(middle) < target_low[active]
            low = np.where(too_small, middle + 1, low)
            high = np.where(too_small, high, middle)
            index[active], upper[active] = low, high
            active = active.compress(low < high)
        return index, (index < end) & (self._low(index) == target_low)

    @property
    def _high(self) -> BitVector:
        return BitVector(self.high_words, self.high_ones_before)

    def _low(self, indices: np.ndarray) -> np.ndarray:
        width = self.shape[1]
        bit_offset = indices * width
        blocks = sliding_uint64_view(self.low_bits)[bit_offset >> 3].view(np.int64)
        return (blocks >> (bit_offset & 7)) & ((1 << width) - 1)
