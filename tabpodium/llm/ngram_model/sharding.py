"""Encoding of texts as n-grams of word codes, and assignment of n-grams to shards.

A text of ``n`` words has ``n + 1`` n-grams: one at its start boundary and one at each word, with
the trailing n-grams padded with boundary tokens. Their first tokens therefore cover the text's
words plus one boundary, and their prefixes cover all of its lower-order n-grams.

N-grams are sharded by their first word. If that word is a heavy hitter, the shard key extends to
the second word, and so on. This prevents skew from frequent words or phrases, and only contexts
made up entirely of heavy hitters have successors in multiple shards. Such a context is looked up
via its anchor: the context padded to an n-gram with a non-word filler and stored with a zero count.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from tabpodium.llm.kernels.hashing import GOLDEN_RATIO_64, assign_buckets, mix64
from tabpodium.llm.kernels.ngram_trie import SHORT_CODES
from tabpodium.llm.kernels.ragged import factorize_keys, run_length_encode
from tabpodium.llm.kernels.words import Words

_BOUNDARY = 0
_LONG_CODE = 1 << 62
FILLER_CODE = SHORT_CODES


def token_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return lowercased word hashes, with a boundary before each text, and tokens per text."""
    words = Words.of(pc.ascii_lower(texts))
    return (
        np.insert(words.hashes().view(np.int64), words.offsets[:-1], _BOUNDARY),
        words.counts + 1,
    )


def prefix_hashes(columns: np.ndarray) -> list[np.ndarray]:
    """Hash the n-gram prefixes of every length, given one array of codes per n-gram position."""
    hashes = [np.zeros(columns.shape[1], np.uint64)]
    for codes in columns:
        hashes.append(mix64(hashes[-1] + (codes.view(np.uint64) + 1) * GOLDEN_RATIO_64))
    return hashes[1:]


class Layout(NamedTuple):
    """Mapping from a batch's token positions to its distinct n-grams.

    ``lengths`` holds the token count of each text, ``grams`` the n-gram index of each token, and
    ``anchors`` the n-gram index of each anchor. ``detours`` has one row per context length, holding
    the 1-based index of the anchor to look up instead, or 0 if there is none.
    """

    lengths: np.ndarray
    grams: np.ndarray
    detours: np.ndarray
    anchors: np.ndarray

    def flat(self) -> np.ndarray:
        """Flatten all fields into a single array."""
        return np.concatenate([field.ravel() for field in self])

    @classmethod
    def from_flat(cls, values: np.ndarray, num_texts: int, order: int) -> Layout:
        """Rebuild a layout from the output of ``flat``."""
        split_points = num_texts + values[:num_texts].sum() * np.array([0, 1, order])
        lengths, ngram_ids, anchor_refs, anchors = np.split(values, split_points)
        return cls(lengths, ngram_ids, anchor_refs.reshape(order - 1, -1), anchors)

    def sources(self) -> list[np.ndarray]:
        """Return, for each prefix length, the index of the n-gram to look up at each token."""
        anchors = np.append(0, self.anchors)
        return [
            *(np.where(row, anchors[row], self.grams) for row in self.detours),
            self.grams,
        ]


class ShardedGrams(NamedTuple):
    """A batch's distinct n-grams sorted by shard, with ``offsets`` delimiting each shard."""

    grams: np.ndarray
    shards: np.ndarray
    offsets: np.ndarray
    layout: Layout


@dataclass(frozen=True)
class Sharding:
    """Encodes n-grams and assigns them to shards.

    ``common`` is a bounded vocabulary of word hashes in descending frequency order, whose first
    ``heavy`` entries are the heavy hitters. A common word is encoded as its index, which keeps
    shuffles small. Any other word's code is derived from its hash.
    """

    order: int
    shards: int
    heavy: int
    common: pd.Index

    def split(self, texts: pa.Array) -> ShardedGrams:
        """Extract the distinct n-grams and anchors from ``texts`` and group them by shard."""
        columns, lengths = self._code_columns(texts)
        anchors, anchor_refs = self._anchors(columns)
        columns = np.hstack([columns, anchors])
        prefixes = prefix_hashes(columns)
        shard_keys = prefixes[-1]
        for codes, prefix in zip(columns[-2::-1], prefixes[-2::-1]):
            shard_keys = np.where(codes < self.heavy, shard_keys, prefix)
        shard_ids = assign_buckets(shard_keys, self.shards)
        shard_bits = self.shards.bit_length()
        sort_keys = (
            shard_ids.view(np.uint64) << 64 - shard_bits | prefixes[-1] >> shard_bits
        )
        unique_idx, ngram_ids = factorize_keys(sort_keys)
        token_ngram_ids, anchor_ngram_ids = np.split(ngram_ids, [lengths.sum()])
        layout = Layout(lengths, token_ngram_ids, anchor_refs, anchor_ngram_ids)
        return ShardedGrams(
            columns.take(unique_idx, axis=1).T,
            *run_length_encode(shard_ids[unique_idx]),
            layout,
        )

    def _code_columns(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each token's n-gram as one code array per position, and the text lengths."""
        hashes, lengths = token_hashes(texts)
        codes = self.common.get_indexer(hashes)
        columns = [np.where(codes >= 0, codes, hashes & _LONG_CODE - 1 | _LONG_CODE)]
        boundary_code = columns[0][0]
        last_positions = np.cumsum(lengths) - 1
        while len(columns) < self.order:
            columns.append(np.roll(columns[-1], -1))
            columns[-1][last_positions] = boundary_code
        return np.array(columns), lengths

    def _anchors(self, columns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the code columns of the required anchors and each token's references to them."""
        anchors = np.zeros((self.order, 0), np.int64)
        anchor_refs = np.zeros((self.order - 1, columns.shape[1]), np.int64)
        positions = np.arange(columns.shape[1])
        context_ids = np.zeros(columns.shape[1], np.int64)
        for depth in range(self.order - 1):
            heavy_idx = np.flatnonzero(columns[depth, positions] < self.heavy)
            positions = positions[heavy_idx]
            context_ids = context_ids[heavy_idx]
            unique_idx, context_ids = factorize_keys(
                context_ids << 32 | columns[depth, positions]
            )
            anchor_refs[depth, positions] = 1 + anchors.shape[1] + context_ids
            new_anchors = columns[:, positions[unique_idx]]
            new_anchors[depth + 1 :] = FILLER_CODE
            anchors = np.hstack([anchors, new_anchors])
        return anchors, anchor_refs
