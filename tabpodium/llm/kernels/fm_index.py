"""A compressed word-level FM-index over passages, with matching statistics queries.

The index stores the Burrows-Wheeler transform in a wavelet tree instead of the text. Matching
statistics follow Ohlebusch, Gog and Kuegel (2010): extend a match to the left by backward search,
and on failure shorten it on the right by moving to the parent longest common prefix (LCP) interval.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from tabpodium.llm.kernels.ragged import (
    run_start_mask,
    lengths_to_offsets,
    lengths_to_run_ids,
)
from tabpodium.llm.kernels.succinct import BitVector


class _Level(NamedTuple):
    """One level of a wavelet tree.

    Symbols below ``first_symbol`` have already reached a leaf and occupy ``skipped`` positions.
    ``shifts`` maps a rank in ``bits`` to a position in each child, starting at ``first_child``.
    """

    first_symbol: int
    skipped: int
    first_child: int
    bits: BitVector
    shifts: np.ndarray


class WaveletTree:
    """A wavelet tree shaped by a Shannon code, so its size is close to the entropy of the symbols.

    Symbols must be numbered by descending frequency. Their codes are then in the same order, every
    node covers a range of symbols, and each level is one bit vector. Positions on every level are
    relative to the start of the whole sequence, so traversing to a leaf gives the symbol's position
    after a stable sort: this is the LF mapping of the index.
    """

    def __init__(self, symbols: np.ndarray) -> None:
        counts = np.bincount(symbols)
        offsets = lengths_to_offsets(counts)
        code_lengths = np.maximum(np.ceil(np.log2(len(symbols) / counts)), 1).astype(
            np.int64
        )
        self.height = int(code_lengths[-1])
        self.codes = lengths_to_offsets(1 << self.height - code_lengths)[:-1]
        self.levels: list[_Level] = []
        sequence = symbols.copy()
        for depth in range(self.height):
            first_symbol = int(np.searchsorted(code_lengths, depth, "right"))
            skipped = offsets[first_symbol]
            prefixes = self._prefixes(self.codes[first_symbol:], depth)
            active_symbols = sequence[skipped:].copy()
            child = prefixes[active_symbols - first_symbol]
            bits = BitVector.of(child & 1 == 1)
            children = prefixes[run_start_mask(prefixes)]
            starts = offsets[first_symbol + np.searchsorted(prefixes, children)]
            parent_starts = (
                offsets[first_symbol + np.searchsorted(prefixes, children & ~1)]
                - skipped
            )
            shifts = starts - self._alike(bits, parent_starts, children)
            self.levels.append(
                _Level(
                    first_symbol, skipped, children[0], bits, shifts.astype(np.int32)
                )
            )
            ranks = self._alike(bits, np.arange(len(active_symbols)), child)
            sequence[shifts[child - children[0]] + ranks] = active_symbols

    def step_back(self, symbols: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """Run one backward search step on ``bounds``, which has one column per symbol.

        Each bound maps to the total count of smaller symbols plus the count of equal symbols
        before that bound.
        """
        order = np.argsort(symbols)
        symbols = symbols[order]
        positions = bounds[:, order]
        codes = self.codes[symbols]
        for depth, (first_symbol, skipped, first_child, bits, shifts) in enumerate(
            self.levels
        ):
            num_finished = np.searchsorted(symbols, first_symbol)
            if num_finished == len(symbols):
                break
            child = self._prefixes(codes[num_finished:], depth)
            ranks = self._alike(bits, positions[:, num_finished:] - skipped, child)
            positions[:, num_finished:] = shifts[child - first_child] + ranks
        result = np.empty_like(bounds)
        result[:, order] = positions
        return result

    def _prefixes(self, codes: np.ndarray, depth: int) -> np.ndarray:
        return codes >> self.height - depth - 1

    @staticmethod
    def _alike(bits: BitVector, positions: np.ndarray, child: np.ndarray) -> np.ndarray:
        ones = bits.rank(positions)
        return np.where(child & 1, ones, positions - ones)


class FMIndex:
    """Indexes passages, given as a flat array of 64-bit word hashes and passage ``offsets``.

    Each passage has an integer source id. For every indexed n-gram of ``window`` words, the index
    stores the smallest id of a source that contains it.
    """

    def __init__(
        self,
        words: np.ndarray,
        offsets: np.ndarray,
        source_ids: np.ndarray,
        window: int,
    ) -> None:
        lengths = np.diff(offsets)
        self.window = window
        self.alphabet, word_ids = np.unique(words, return_inverse=True)
        text = np.insert(word_ids, offsets[1:], len(self.alphabet))
        self.symbols = np.argsort(np.argsort(-np.bincount(text), kind="stable"))
        text = self.symbols[text]
        suffix_array, lcp = _build_suffix_array(
            text, offsets[1:] + np.arange(len(lengths))
        )
        self.transform = WaveletTree(text[suffix_array - 1])
        self.common = np.pad(lcp, 1, constant_values=-1).astype(np.int16)
        self.enclosing_start = _nearest_smaller(self.common, -1)
        self.enclosing_end = _nearest_smaller(self.common, 1)
        is_new_window = self.common[:-1] < window
        self.windows = BitVector.of(is_new_window)
        row_source_ids = source_ids[lengths_to_run_ids(lengths + 1)[suffix_array]]
        self.first_sources = np.minimum.reduceat(
            row_source_ids, np.flatnonzero(is_new_window)
        )

    def matching_statistics(
        self, words: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the length of the longest indexed match starting at each word of the passages.

        Also returns the smallest source id for the match's first ``window`` words, which is
        undefined for shorter matches. All passages are scanned in lockstep, from right to left.
        """
        word_ids = np.minimum(
            np.searchsorted(self.alphabet, words), len(self.alphabet) - 1
        )
        symbols = self.symbols[word_ids]
        known = self.alphabet[word_ids] == words
        lengths = np.zeros(len(words), np.int64)
        rows = np.zeros(len(words), np.int64)
        root_bounds = np.array([[0], [len(self.common) - 1]])
        starts, cursor = offsets[:-1], offsets[1:] - 1
        match_len = np.zeros(len(starts), np.int64)
        bounds = np.repeat(root_bounds, len(starts), axis=1)
        while (active := cursor >= starts).any():
            starts, cursor = starts[active], cursor[active]
            match_len = match_len[active]
            bounds = bounds[:, active]
            next_bounds = self.transform.step_back(symbols[cursor], bounds)
            unknown = ~known[cursor]
            extended = (next_bounds[0] < next_bounds[1]) & ~unknown
            lcp_idx = np.where(
                self.common[bounds[0]] >= self.common[bounds[1]], *bounds
            )
            parent_bounds = [self.enclosing_start[lcp_idx], self.enclosing_end[lcp_idx]]
            bounds = np.where(
                extended, next_bounds, np.where(unknown, root_bounds, parent_bounds)
            )
            match_len = np.where(
                extended, match_len + 1, np.where(unknown, 0, self.common[lcp_idx])
            )
            lengths[cursor], rows[cursor] = match_len, bounds[0]
            cursor -= extended | unknown
        return lengths, self.first_sources[self.windows.rank(rows + 1) - 1]


def _build_suffix_array(
    text: np.ndarray, separators: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Build the suffix array by prefix doubling and return it with its LCP array.

    Each separator is treated as unique, so no common prefix crosses a passage boundary.
    """
    keys, rank_history = text << 32, []
    keys[separators] += separators
    while True:
        unique_keys, ranks = np.unique(keys, return_inverse=True)
        if len(unique_keys) == len(text):
            break
        keys = ranks << 32 | np.roll(ranks, -(1 << len(rank_history)))
        rank_history.append(ranks.astype(np.int32))
    suffix_array = np.empty_like(ranks)
    suffix_array[ranks] = np.arange(len(text))
    lcp = np.zeros(len(text) - 1, np.int64)
    while rank_history:
        ranks = rank_history.pop()
        same_rank = ranks[suffix_array[:-1] + lcp] == ranks[suffix_array[1:] + lcp]
        lcp += same_rank * (1 << len(rank_history))
    return suffix_array, lcp


def _nearest_smaller(values: np.ndarray, direction: int) -> np.ndarray:
    """Return the index of each element's nearest smaller value in the given direction.

    The first and last values act as sentinels and must be smaller than all the others.
    """
    nearest = np.clip(
        np.arange(len(values), dtype=np.int32) + direction, 0, len(values) - 1
    )
    pending = np.arange(1, len(values) - 1)
    while len(pending := pending.compress(values[nearest[pending]] >= values[pending])):
        nearest[pending] = nearest[nearest[pending]]
    return nearest
