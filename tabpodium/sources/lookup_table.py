"""Parquet tables that support point lookups through predicate pushdown, avoiding a full scan."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from tabpodium.functions.quoting import literal

# Parquet stores min/max statistics per page, so looking up one key costs one page read.
ROWS_PER_PAGE = 128
# Maximum number of keys worth inlining in a pushdown filter.
MAX_PUSHDOWN_KEYS = 1_000
# Longer IN lists are only pushed down to Parquet as a min/max range filter.
_MAX_IN_LIST_SIZE = 10


def write_lookup_table(df: DataFrame, key: str, path: str) -> None:
    """Write a Parquet table sorted by an integer key, using small pages."""
    options = {
        "parquet.page.row.count.limit": ROWS_PER_PAGE,
        "parquet.enable.dictionary": False,
    }
    df.orderBy(key).write.options(**options).parquet(path)


def filter_by_keys(df: DataFrame, key: str, values: Sequence[int]) -> DataFrame:
    """Filter a lookup table to the given key values. Pass at most ``MAX_PUSHDOWN_KEYS`` values."""
    return df.filter(_build_in_predicate(key, sorted(values)) if values else "false")


def _build_in_predicate(key: str, values: Sequence[int]) -> str:
    if len(values) <= _MAX_IN_LIST_SIZE:
        return f"{key} IN ({', '.join(map(literal, values))})"
    middle = len(values) // 2
    return f"({_build_in_predicate(key, values[:middle])} OR {_build_in_predicate(key, values[middle:])})"
