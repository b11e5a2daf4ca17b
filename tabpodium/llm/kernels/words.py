"""Split a batch of texts into words on ASCII whitespace."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from tabpodium.llm.kernels.hashing import hash_spans
from tabpodium.llm.kernels.ragged import bytes_array, flat_bytes, lengths_to_offsets

SPACE = 0x20
WHITE_SPACE = " \t\n\v\f\r"


def is_whitespace(data: np.ndarray) -> np.ndarray:
    """Return a mask of the ASCII whitespace bytes."""
    return (data == SPACE) | ((data >= 0x09) & (data <= 0x0D))


@dataclass(frozen=True)
class Words:
    """Word spans. Word ``i`` is ``data[starts[i]:ends[i]]``; ``offsets`` groups words by text."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array | pa.ChunkedArray) -> Words:
        """Split texts into words. The input must have no nulls."""
        data, bounds = flat_bytes(texts)
        data = np.insert(data, bounds[1:], SPACE)
        word_bounds = np.flatnonzero(np.diff(is_whitespace(data), prepend=True))
        starts = word_bounds[0::2].copy()
        ends = word_bounds[1::2].copy()
        return cls(
            data, starts, ends, np.searchsorted(starts, bounds + np.arange(len(bounds)))
        )

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.offsets)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word."""
        return hash_spans(self.data, self.starts, self.ends)

    def strings(self) -> pa.Array:
        """Return the words as an Arrow string array."""
        word_bytes = self.data.compress(~is_whitespace(self.data))
        return bytes_array(
            word_bytes, lengths_to_offsets(self.ends - self.starts)
        ).view(pa.large_string())

    def single_spaced(self) -> Words:
        """Return a copy with one space after each word, so a phrase is one slice of ``data``."""
        data = self.data.copy()
        keep_mask = ~is_whitespace(self.data)
        data[self.ends], keep_mask[self.ends] = SPACE, True
        bounds = lengths_to_offsets(self.ends - self.starts + 1)
        return Words(data[keep_mask], bounds[:-1], bounds[1:] - 1, self.offsets)
