"""Null-filling and cast expressions that never fail on any value, regardless of ANSI mode."""

from __future__ import annotations

from pyspark.sql.types import (
    BooleanType,
    DecimalType,
    DoubleType,
    IntegerType,
    IntegralType,
    StructField,
)

from tabpodium.functions.kinds import is_floating, is_numeric, is_text
from tabpodium.functions.quoting import literal, quoted

# Missing strings are filled with "0" and missing numbers with 0; integers are 32-bit.
TEXT_FILL = "0"
INT_MIN = -2147483648
INT_MAX = 2147483647
_INTEGER_BITS = {"tinyint": 8, "smallint": 16, "int": 32, "bigint": 64}


def is_missing(field: StructField) -> str:
    """Build a predicate that matches missing values (null or NaN)."""
    column = quoted(field.name)
    return (
        f"({column} IS NULL OR isnan({column}))"
        if is_floating(field)
        else f"({column} IS NULL)"
    )


def finite_or_null(field: StructField) -> str:
    """The value as a double, or null where it is null, NaN or infinite."""
    value = f"double({quoted(field.name)})"
    # Spark orders NaN above infinity, so one comparison rules out both.
    return (
        f"if(abs({value}) < double('inf'), {value}, NULL)"
        if is_floating(field)
        else value
    )


def filled_text(field: StructField) -> str:
    """Cast to string, filling nulls with ``"0"``."""
    return f"coalesce(string({quoted(field.name)}), {literal(TEXT_FILL)})"


def filled_integer(field: StructField) -> str:
    """Truncate toward zero and clamp to a 32-bit integer, filling null and NaN with 0."""
    column = quoted(field.name)
    if isinstance(field.dataType, IntegerType):
        return f"coalesce({column}, 0)"
    if not isinstance(field.dataType, (IntegralType, DecimalType)):
        column = f"nanvl(try_cast({column} AS double), 0D)"
    return f"int(least(greatest(coalesce({column}, 0), {INT_MIN}), {INT_MAX}))"


def saturating_cast(field: StructField, data_type: str) -> str:
    """Cast to ``data_type`` without integer overflow, returning null for invalid values.

    For integer types, numbers and numeric strings are truncated toward zero and clamped to range.
    """
    column = quoted(field.name)
    direct_cast = f"try_cast({column} AS {data_type})"
    if data_type not in _INTEGER_BITS or data_type == field.dataType.simpleString():
        return direct_cast
    as_double = f"nanvl(try_cast({column} AS double), NULL)"
    limit = 2 ** (_INTEGER_BITS[data_type] - 1)
    bound = f"CASE WHEN {as_double} > 0 THEN {limit - 1} WHEN {as_double} < 0 THEN {-limit} END"
    return f"coalesce({direct_cast}, try_cast({as_double} AS {data_type}), CAST({bound} AS {data_type}))"


def filled_float(field: StructField) -> str:
    """Cast to a single-precision float, filling null and NaN with 0."""
    return f"coalesce(nanvl(try_cast({quoted(field.name)} AS float), 0F), 0F)"


def fill_missing(field: StructField) -> str:
    """Fill null and NaN in string and numeric columns with zero, preserving the data type."""
    column = quoted(field.name)
    if is_text(field):
        return filled_text(field)
    if is_numeric(field):
        return f"if({is_missing(field)}, CAST(0 AS {field.dataType.simpleString()}), {column})"
    return column


_CONVERTERS_BY_TAG = {
    "string": filled_text,
    "int": filled_integer,
    "long": filled_integer,
    "float": filled_float,
    "double": filled_float,
}


def convert_by_tag(field: StructField, tag: str | None) -> str:
    """Cast and fill a column according to its type tag; an unknown tag is a no-op."""
    converter = _CONVERTERS_BY_TAG.get(tag)
    return converter(field) if converter else quoted(field.name)


def clean_value(field: StructField, keep_fractions: bool = False) -> str:
    """Clean a column for training so that it has no null, NaN or infinite values.

    Doubles are truncated to integers unless ``keep_fractions`` is set. Floats and decimals keep
    their fractional part, booleans become 0 and 1, and non-numeric types are cast to string.
    """
    column = quoted(field.name)
    if isinstance(field.dataType, DoubleType) and not keep_fractions:
        return filled_integer(field)
    if is_floating(field):
        return f"coalesce({finite_or_null(field)}, 0D)"
    if isinstance(field.dataType, BooleanType):
        return f"coalesce(int({column}), 0)"
    return f"coalesce({column}, 0)" if is_numeric(field) else filled_text(field)


def to_category(field: StructField) -> str:
    """Cast the cleaned value to the string that identifies its class or category."""
    return f"string({clean_value(field)})"
