"""Pretrained tokenizers, applied once per distinct pre-token rather than once per occurrence.

A text is split only where no token can span the boundary, so the concatenated ids of its pre-tokens
equal the ids of the whole text. Skipping a split is always safe. Loading a tokenizer validates the
splits on edge-case texts and rejects the file if they would change its ids.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from array import array
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
import tokenizers

from tabpodium.llm.kernels.ragged import bytes_array, flat_bytes, lengths_to_offsets
from tabpodium.llm.kernels.words import SPACE, is_whitespace

_PRE_TOKEN_CACHE_SIZE = 750_000
_MAX_CACHED_LENGTH = 48
_ENCODE_BATCH_SIZE = 4096
_EMPTY_CACHE = pa.record_batch(
    {
        "pre_token": pa.array([], pa.large_string()),
        "ids": pa.array([], pa.large_binary()),
    }
)
# Non-ASCII whitespace, plus the SentencePiece space marker (U+2581).
_MULTIBYTE_WHITESPACE = [
    chr(code).encode() for code in range(0x80, 0x3001) if chr(code).isspace()
]
_MULTIBYTE_WHITESPACE.append("▁".encode())
_EDGE_CASE_TEXTS = [
    "",
    " ",
    "  It's a Test,  isn't it?\n\nYes:\t12.5% (x) \r\n é   ▁ <s> ΟΔΟΣ 中文 end. ",
]


class Tokenizer(ABC):
    """Base tokenizer. It is pickled as its file content, so executors do not need the file."""

    def __init__(self, content: bytes, suffix: str) -> None:
        self._file = content, suffix
        self._remembered = _EMPTY_CACHE

    def __reduce__(self) -> tuple:
        return _tokenizer_from_content, self._file

    @staticmethod
    def load(path: str) -> Tokenizer:
        """Load a SentencePiece ``.model`` file or a Hugging Face tokenizers ``.json`` file."""
        tokenizer = _tokenizer_from_content(Path(path).read_bytes(), Path(path).suffix)
        expected_ids = [
            token for ids in tokenizer.encode_texts(_EDGE_CASE_TEXTS) for token in ids
        ]
        if tokenizer.token_ids(pa.array(_EDGE_CASE_TEXTS))[0].tolist() != expected_ids:
            raise ValueError(f"{path} cannot be applied to one pre-token at a time")
        return tokenizer

    def split(self, texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
        """Return the dictionary-encoded pre-tokens of all texts and the per-text offsets."""
        data, offsets, split_mask = self._cuts(*flat_bytes(texts))
        split_mask = np.append(split_mask, True)
        split_mask[offsets] = True
        starts = np.flatnonzero(split_mask)
        pre_tokens = bytes_array(data, starts).view(pa.large_string())
        return pre_tokens.dictionary_encode(), np.searchsorted(starts, offsets)

    def piece_counts(self, pre_tokens: list[str]) -> list[int]:
        """Return the number of tokens in each pre-token."""
        return [len(ids) for ids in self._encode_pre_tokens(pre_tokens)]

    def token_ids(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the token ids of all texts and the per-text offsets.

        Each worker caches the ids of a bounded number of short pre-tokens across batches.
        """
        pre_tokens, offsets = self.split(texts)
        packed = self._packed_ids(pre_tokens.dictionary)
        data, byte_offsets = flat_bytes(packed.take(pre_tokens.indices))
        return data.view(np.uint32), byte_offsets[offsets] // 4

    def _packed_ids(self, pre_tokens: pa.Array) -> pa.Array:
        """Pack each distinct pre-token's ids into a binary value, encoding only cache misses."""
        cache = (
            self._remembered
            if len(self._remembered) < _PRE_TOKEN_CACHE_SIZE
            else _EMPTY_CACHE
        )
        hits = pc.index_in(cache["pre_token"], pre_tokens)
        cached_ids = cache["ids"].filter(hits.is_valid())
        hits = hits.drop_null().to_numpy()
        misses = np.delete(np.arange(len(pre_tokens)), hits)
        uncached = pre_tokens.take(misses)
        ids = array("I")
        offsets = [0]
        for start in range(0, len(misses), _ENCODE_BATCH_SIZE):
            for piece_ids in self._encode_pre_tokens(
                uncached.slice(start, _ENCODE_BATCH_SIZE).tolist()
            ):
                ids.extend(piece_ids)
                offsets.append(4 * len(ids))
        encoded = bytes_array(np.array(ids, np.uint32).view(np.uint8), offsets)
        is_cacheable = pc.less_equal(pc.binary_length(uncached), _MAX_CACHED_LENGTH)
        new_entries = pa.record_batch([uncached, encoded], _EMPTY_CACHE.schema).filter(
            is_cacheable
        )
        self._remembered = pa.concat_batches([cache, new_entries])
        return pa.concat_arrays([cached_ids, encoded]).take(
            np.argsort(np.append(hits, misses))
        )

    @abstractmethod
    def encode_texts(self, texts: list[str]) -> list[list[int]]:
        """Encode with the underlying library, without special tokens, truncation or padding."""

    def _encode_pre_tokens(self, pre_tokens: list[str]) -> list[list[int]]:
        return self.encode_texts(pre_tokens)

    def _cuts(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, ...]:
        """Return equivalent bytes to tokenize, their offsets, and a mask of pre-token starts."""
        return data, offsets, _spaces_after_words(data)


class _SentencePieceTokenizer(Tokenizer):
    """SentencePiece wrapper. Drops each pre-token's leading space, as the library adds its own."""

    def __init__(self, content: bytes) -> None:
        super().__init__(content, ".model")
        self._library = sentencepiece.SentencePieceProcessor(model_proto=content)

    def encode_texts(self, texts: list[str]) -> list[list[int]]:
        return self._library.encode(texts, num_threads=1) if texts else []

    def _encode_pre_tokens(self, pre_tokens: list[str]) -> list[list[int]]:
        return self.encode_texts([pre_token[1:] for pre_token in pre_tokens])

    def _cuts(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, ...]:
        non_empty = np.diff(offsets) > 0
        data = np.insert(data, offsets[:-1][non_empty], SPACE)
        offsets = offsets + lengths_to_offsets(non_empty)
        split_mask = _spaces_after_words(data)
        split_mask[offsets[1:][non_empty] - 1] = False
        return data, offsets, split_mask


class _BytePairTokenizer(Tokenizer):
    """BPE wrapper. Tokens may start with a space; punctuation never merges with preceding letters.

    If the tokenizer's normalizer collapses whitespace and lowercases, pre-tokens are normalized
    accordingly, which greatly reduces the number of distinct ones.
    """

    def __init__(self, content: bytes) -> None:
        super().__init__(content, ".json")
        self._library = tokenizers.Tokenizer.from_buffer(content)
        self._library.no_truncation()
        self._library.no_padding()
        normalizer = self._library.normalizer
        self._folds = (
            normalizer is not None and normalizer.normalize_str("A\n\tb") == "a b"
        )

    def encode_texts(self, texts: list[str]) -> list[list[int]]:
        return [
            self._library.encode(text, add_special_tokens=False).ids for text in texts
        ]

    def _cuts(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, ...]:
        if self._folds:
            data = np.maximum(data, is_whitespace(data) * np.uint8(SPACE))
            is_upper = (data[1:-1] >= ord("A")) & (data[1:-1] <= ord("Z"))
            data[1:-1][is_upper & (data[:-2] == SPACE) & (data[2:] < 0x80)] += ord(
                "a"
            ) - ord("A")
        split_mask = _spaces_after_words(data)
        is_punctuation = np.logical_or.reduce([data[1:] == mark for mark in b".,;:!?)"])
        split_mask[1:] |= (
            is_punctuation & (data[:-1] >= ord("a")) & (data[:-1] <= ord("z"))
        )
        return data, offsets, split_mask


def _spaces_after_words(data: np.ndarray) -> np.ndarray:
    """Return a mask of the spaces not preceded by whitespace or a control character."""
    split_mask = data == SPACE
    split_mask[1:] &= data[:-1] > SPACE
    after_non_ascii = 1 + np.flatnonzero(split_mask[1:] & (data[:-1] >= 0x80))
    prev_bytes = [
        data[np.maximum(after_non_ascii - distance, 0)] for distance in (1, 2, 3)
    ]
    for whitespace in _MULTIBYTE_WHITESPACE:
        matches = np.logical_and.reduce(
            [prev == byte for prev, byte in zip(prev_bytes, whitespace[::-1])]
        )
        split_mask[after_non_ascii[matches]] = False
    return split_mask


@lru_cache(maxsize=2)
def _tokenizer_from_content(content: bytes, suffix: str) -> Tokenizer:
    class_by_suffix = {".model": _SentencePieceTokenizer, ".json": _BytePairTokenizer}
    if suffix not in class_by_suffix:
        raise ValueError(f"a tokenizer file ends in .model or .json, not in {suffix!r}")
    return class_by_suffix[suffix](content)
