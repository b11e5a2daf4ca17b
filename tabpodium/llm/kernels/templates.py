"""Encode texts as literal token sequences and as templates with placeholders for parameters."""

from __future__ import annotations

from dataclasses import dataclass
from enum import IntEnum

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex

from tabpodium.llm.kernels.hashing import hash_spans, hash_windows, mix64, window_starts
from tabpodium.llm.kernels.ragged import (
    run_start_mask,
    flat_bytes,
    lengths_to_offsets,
    lengths_to_run_ids,
    concat_ranges,
)
from tabpodium.llm.kernels.words import Words

# A token is a number, one character of a script without spaces, a run of letters, or a unit symbol.
_UNSPACED_SCRIPTS = r"\p{Han}\p{Hiragana}\p{Katakana}\p{Thai}"
_TOKEN = regex.compile(
    rf"\p{{N}}+(?:[.,:/]\p{{N}}+)*|[{_UNSPACED_SCRIPTS}]|[[\p{{L}}\p{{M}}]--[{_UNSPACED_SCRIPTS}]]+|[\p{{Sc}}%°]",
    regex.VERSION1,
)

# English words for numbers.
NUMBER_WORDS = """
    zero one two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen
    sixteen seventeen eighteen nineteen twenty thirty forty fifty sixty seventy eighty ninety
    hundred thousand million billion dozen half twice thrice
""".split()

# Units of length, area, volume, mass, time, speed, money, ratio and physics. An "s" may follow.
UNITS = """
    mm cm m km millimeter millimetre centimeter centimetre meter metre kilometer kilometre
    inch inches foot feet ft yard yd mile acre hectare
    ml milliliter millilitre liter litre pint quart gallon cup
    mg g kg milligram gram kilogram ounce oz pound lb ton tonne
    second sec minute min hour hr day week month year mph kph
    $ € £ ¥ ₹ cent dollar euro yen rupee
    % percent ° degree celsius fahrenheit kelvin joule watt volt newton calorie
""".split()

# English words that are not treated as names, even when capitalized.
FUNCTION_WORDS = """
    a an the this that these those each every all some any no
    i you he she it we they my your his her its our their there
    and but or so if then when while because after before since
    at by for from in of on to with
    how what which who whom whose why where
    is are was were do does did has have had can could will would should
    find calculate compute solve suppose given let
""".split()

# Pronouns that change along with a name. All are normalized to the first entry.
GENDERED_PRONOUNS = "he she him her his hers himself herself".split()


class SlotType(IntEnum):
    """Placeholder types."""

    NONE = 0
    NUMBER = 1
    UNIT = 2
    NAME = 3


@dataclass(frozen=True)
class SymbolBatch:
    """A batch of texts encoded as symbols, with ``offsets`` marking the text boundaries.

    Symbol ``i`` covers the tokens from ``tokens[i]`` up to ``tokens[i + 1]``. ``fillers[i]`` is a
    hash of the replaced tokens if the symbol is a placeholder, and zero otherwise.
    """

    symbols: np.ndarray
    fillers: np.ndarray
    tokens: np.ndarray
    offsets: np.ndarray
    is_template: bool

    def windows(self, width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the text index, start index and hash of each window that can identify a passage.

        Template windows without a placeholder are skipped, as the literal encoding covers them.
        """
        starts, counts = window_starts(self.offsets, width)
        text_indices = lengths_to_run_ids(counts)
        if self.is_template:
            slots_before = lengths_to_offsets(self.fillers != 0)
            slot_counts = slots_before[starts + width] - slots_before[starts]
            windows_with_slots = np.flatnonzero(slot_counts)
            starts = starts[windows_with_slots]
            text_indices = text_indices[windows_with_slots]
        return text_indices, starts, hash_windows(self.symbols, width)[starts]


def encode_literal_and_template(texts: pa.Array) -> tuple[SymbolBatch, SymbolBatch]:
    """Return the literal and template encodings of the texts. Both ignore case and punctuation.

    In the template, adjacent tokens of the same type, such as a first and a last name, share one
    placeholder.
    """
    vocab, token_ids, offsets = _tokenise(texts)
    lowercased = pc.utf8_lower(vocab)
    hashes = _hash_words(lowercased)[token_ids]
    slots = _infer_slot_types(vocab, lowercased)[token_ids]
    literal = SymbolBatch(
        hashes, np.zeros_like(hashes), np.arange(len(token_ids) + 1), offsets, False
    )

    is_boundary = np.append(run_start_mask(slots) | (slots == SlotType.NONE), True)
    is_boundary[offsets] = True
    bounds = np.flatnonzero(is_boundary)
    starts = bounds[:-1]
    normalized = pc.if_else(
        _is_in(lowercased, GENDERED_PRONOUNS), GENDERED_PRONOUNS[0], lowercased
    )
    symbols = _hash_words(normalized)[token_ids[starts]]
    fillers = np.zeros(len(starts), np.uint64)
    placeholders = np.flatnonzero(slots[starts])
    prefix_sums = np.cumsum(np.append(np.uint64(0), hashes))
    symbols[placeholders] = mix64(slots[starts[placeholders]].astype(np.uint64))
    fillers[placeholders] = (
        prefix_sums[bounds[placeholders + 1]] - prefix_sums[bounds[placeholders]] | 1
    )
    return literal, SymbolBatch(
        symbols, fillers, bounds, np.searchsorted(bounds, offsets), True
    )


def _tokenise(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Return the token vocabulary, each token's index into it, and the per-text offsets.

    The token regex only runs on distinct words that are not a plain run of letters after trimming.
    """
    words = Words.of(texts)
    encoded = words.strings().dictionary_encode()
    trimmed = pc.ascii_trim(
        pc.utf8_normalize(encoded.dictionary, "NFKC"), ".,;:!?\"'()"
    )
    has_unspaced = pc.match_substring_regex(trimmed, f"[{_UNSPACED_SCRIPTS}]")
    regex_indices = np.flatnonzero(
        pc.or_(pc.invert(pc.utf8_is_alpha(trimmed)), has_unspaced)
    )
    matches = list(
        map(_TOKEN.findall, trimmed.take(regex_indices).to_numpy(zero_copy_only=False))
    )
    matches = pa.array(matches, pa.list_(pa.large_string()))
    starts = np.arange(len(trimmed))
    counts = np.ones(len(trimmed), np.int64)
    counts[regex_indices] = matches.value_lengths()
    starts[regex_indices] = (
        len(trimmed) + lengths_to_offsets(counts[regex_indices])[:-1]
    )
    word_ids = encoded.indices.to_numpy()
    vocab = pa.concat_arrays([trimmed, matches.flatten()])
    counts = counts[word_ids]
    return (
        vocab,
        concat_ranges(starts[word_ids], counts),
        lengths_to_offsets(counts)[words.offsets],
    )


def _infer_slot_types(vocab: pa.Array, lowercased: pa.Array) -> np.ndarray:
    first_char = pc.utf8_slice_codeunits(vocab, 0, 1)
    rules = {
        SlotType.NUMBER: pc.or_(
            pc.utf8_is_numeric(first_char), _is_in(lowercased, NUMBER_WORDS)
        ),
        SlotType.UNIT: _is_in(lowercased, UNITS + [f"{unit}s" for unit in UNITS]),
        SlotType.NAME: pc.and_not(
            pc.utf8_is_upper(first_char), _is_in(lowercased, FUNCTION_WORDS)
        ),
    }
    return np.select([np.asarray(mask) for mask in rules.values()], list(rules)).astype(
        np.uint8
    )


def _is_in(words: pa.Array, choices: list[str]) -> pa.Array:
    return pc.is_in(words, pa.array(choices, words.type))


def _hash_words(words: pa.Array) -> np.ndarray:
    data, offsets = flat_bytes(words)
    return hash_spans(data, offsets[:-1], offsets[1:])
