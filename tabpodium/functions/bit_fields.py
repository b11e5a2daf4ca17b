"""Bit packing for bounded integers, used to reduce row size in shuffles."""

from __future__ import annotations

from collections.abc import Mapping

from tabpodium.functions.quoting import literal

WORD_BITS = 63


def pack_bit_fields(
    field_specs: Mapping[str, tuple[str, int, int]], prefix: str
) -> tuple[dict[str, str], dict[str, str]]:
    """Return expressions for the packed columns and for unpacking each field as a double.

    Each field spec is an ``(expression, min, max)`` tuple. The expression must never be null.
    """
    word_terms, unpack_exprs, offset = {}, {}, 0
    for name, (expr, low, high) in field_specs.items():
        bit_width = (high - low).bit_length()
        if not word_terms or offset + bit_width > WORD_BITS:
            word, offset = f"{prefix}{len(word_terms)}", 0
        word_terms.setdefault(word, []).append(
            f"shiftleft(bigint({expr}) - {literal(low)}, {offset})"
        )
        unpack_exprs[name] = (
            f"double((shiftright({word}, {offset}) & {2**bit_width - 1}L) + {literal(low)})"
        )
        offset += bit_width
    return {word: " | ".join(terms) for word, terms in word_terms.items()}, unpack_exprs
