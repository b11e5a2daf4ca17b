"""One shard of an n-gram model, stored as an Elias-Fano trie (Pibiri and Venturini, 2017).

Level ``k`` has a node for every stored sequence of ``k + 1`` words, grouped by parent. Its
``pointers`` hold the start offset of each parent's children. Its ``words`` hold the children's word
ids, each offset by the last value of the previous parent so that the whole level is one increasing
sequence. A child is therefore found by a successor search relative to its context.

A trie is stored as one Arrow file and read in place, without decoding.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from tabpodium.llm.kernels.ragged import (
    factorize_keys,
    run_length_encode,
    list_array,
    lengths_to_offsets,
)
from tabpodium.llm.kernels.succinct import EliasFano

# Codes below this limit are used directly as word ids. The rest are mapped to shard-local ids.
SHORT_CODES = 1 << 19
MISSING = -1

_SEARCHES_PER_BATCH = 1 << 16


@dataclass(frozen=True)
class Level:
    """The trie nodes at one depth, with named arrays of per-node values."""

    pointers: EliasFano
    words: EliasFano
    values: dict[str, np.ndarray]

    @classmethod
    def of(
        cls, child_counts: np.ndarray, words: np.ndarray, values: dict[str, np.ndarray]
    ) -> Level:
        """Encode nodes sorted by parent and word id. Every parent must have at least one child."""
        pointers = lengths_to_offsets(child_counts)
        bases = lengths_to_offsets(words[pointers[1:] - 1] + 1)[:-1]
        monotonic_ids = np.append(0, np.repeat(bases, child_counts) + words + 1)
        return cls(EliasFano.of(pointers), EliasFano.of(monotonic_ids), values)

    def find(self, parents: np.ndarray, words: np.ndarray) -> np.ndarray:
        """Return the child for each (parent, word) pair, or ``MISSING``. Fastest on sorted input."""
        contexts, run_offsets = run_length_encode(parents)
        base = np.repeat(
            self.words.at(self.pointers.at(contexts)), np.diff(run_offsets)
        )
        end = np.repeat(self.pointers.at(contexts + 1), np.diff(run_offsets))
        index, is_match = self.words.successor(base + words + 1)
        return np.where(is_match & (index <= end), index - 1, MISSING)


@dataclass(frozen=True)
class Trie:
    """One shard's n-gram trie. ``long_codes`` holds its sorted word codes >= ``SHORT_CODES``."""

    long_codes: np.ndarray
    levels: list[Level]

    @classmethod
    def count(
        cls, ngrams: np.ndarray, counts: np.ndarray
    ) -> tuple[Trie, list[np.ndarray]]:
        """Build a trie from at least one row of word codes, summing ``counts`` per node as ``uses``.

        Also returns, for each level, the index of one row of ``ngrams`` that reaches each node.
        """
        words = ngrams.copy()
        is_long = ngrams >= SHORT_CODES
        long_codes, local_ids = np.unique(ngrams[is_long], return_inverse=True)
        words[is_long] = SHORT_CODES + local_ids
        levels = []
        representative_rows = []
        node = np.zeros(len(ngrams), np.int64)
        for word in words.T:
            keys = node << 32 | word
            unique_indices, node = factorize_keys(keys)
            edges = keys[unique_indices]
            totals = np.bincount(node, counts).astype(np.int64)
            totals = totals.astype(np.min_scalar_type(totals.max()))
            levels.append(
                Level.of(np.bincount(edges >> 32), edges & 0xFFFFFFFF, {"uses": totals})
            )
            representative_rows.append(unique_indices)
        return cls(long_codes, levels), representative_rows

    def walk(self, ngrams: np.ndarray) -> Iterator[np.ndarray]:
        """Yield, for each level, the node reached by each row of word codes, or ``MISSING``."""
        node = np.zeros(len(ngrams), np.int64)
        for level, codes in zip(self.levels, ngrams.T):
            word = self._numbers(codes)
            active = np.flatnonzero((node != MISSING) & (word != MISSING))
            edges, inverse = np.unique(
                node[active] << 32 | word[active], return_inverse=True
            )
            chunks = np.array_split(edges, len(edges) // _SEARCHES_PER_BATCH + 1)
            children = np.concatenate(
                [level.find(chunk >> 32, chunk & 0xFFFFFFFF) for chunk in chunks]
            )
            node = np.full(len(ngrams), MISSING)
            node[active] = children[inverse]
            yield node

    def to_image(self) -> pa.Buffer:
        """Serialize the trie to a buffer in the Arrow IPC file format."""
        arrays = {"long_codes": self.long_codes}
        for depth, level in enumerate(self.levels):
            parts = {
                "pointers": level.pointers._asdict(),
                "words": level.words._asdict(),
            }
            for part, fields in {**parts, "values": level.values}.items():
                arrays |= {
                    f"{depth}.{part}.{field}": array for field, array in fields.items()
                }
        batch = pa.record_batch(
            {name: list_array(v, [0, len(v)]) for name, v in arrays.items()}
        )
        sink = pa.BufferOutputStream()
        with pa.ipc.new_file(sink, batch.schema) as writer:
            writer.write(batch)
        return sink.getvalue()

    @classmethod
    def from_image(cls, source: pa.Buffer | pa.MemoryMappedFile) -> Trie:
        """Load a trie from an Arrow IPC file. Its arrays are zero-copy views of ``source``."""
        batch = pa.ipc.open_file(source).get_batch(0)
        arrays = {name: batch[name].values.to_numpy() for name in batch.schema.names}
        long_codes = arrays.pop("long_codes")
        parts_by_depth = defaultdict(lambda: defaultdict(dict))
        for name, array in arrays.items():
            depth, part, field = name.split(".")
            parts_by_depth[depth][part][field] = array
        levels = [
            Level(
                EliasFano(**parts["pointers"]),
                EliasFano(**parts["words"]),
                parts["values"],
            )
            for parts in parts_by_depth.values()
        ]
        return cls(long_codes, levels)

    def _numbers(self, codes: np.ndarray) -> np.ndarray:
        word_ids = codes.copy()
        long_indices = np.flatnonzero(codes >= SHORT_CODES)
        local_ids = np.searchsorted(self.long_codes, codes[long_indices])
        is_known = np.append(self.long_codes, MISSING)[local_ids] == codes[long_indices]
        word_ids[long_indices] = np.where(is_known, SHORT_CODES + local_ids, MISSING)
        return word_ids


@dataclass(frozen=True)
class Quantiser:
    """8-bit quantizer for probabilities down to ``10 ** -decades``, most precise near one.

    Level 0 is exactly one and level 255 is exactly zero.
    """

    decades: float

    ONE, ZERO = 0, 255

    @classmethod
    def for_corpus(cls, num_tokens: int) -> Quantiser:
        """Create a quantizer whose range covers a discounted count of one in ``num_tokens``."""
        return cls(np.log10(num_tokens + 1) + 2)

    def encode(self, probabilities: np.ndarray) -> np.ndarray:
        """Quantize each probability to the nearest level that decodes to a nonzero value."""
        scaled = (
            np.abs(np.log10(np.clip(probabilities, 10**-self.decades, 1)))
            / self.decades
        )
        return np.rint(254 * np.sqrt(scaled)).astype(np.uint8)

    def decode(self, levels: np.ndarray) -> np.ndarray:
        """Convert quantization levels back to probabilities."""
        return np.append(10 ** (-self.decades * np.linspace(0, 1, 255) ** 2), 0)[levels]
