"""Column type checks for conversion and training."""

from __future__ import annotations

from pyspark.sql.types import (
    BooleanType,
    DoubleType,
    FloatType,
    IntegerType,
    IntegralType,
    NumericType,
    StringType,
    StructField,
)

# Conversion tag for each type. Doubles are tagged "long", so they are truncated to integers;
# unlisted types have no tag and are left unchanged.
TYPE_TAGS = {IntegerType: "int", StringType: "string", DoubleType: "long"}


def type_tag(field: StructField) -> str | None:
    """Return the conversion tag for the column's data type, if any."""
    return TYPE_TAGS.get(type(field.dataType))


def is_text(field: StructField) -> bool:
    """Return whether this is a string column, which must be indexed before a model can use it."""
    return isinstance(field.dataType, StringType)


def is_numeric(field: StructField) -> bool:
    """Return whether the column is usable as a numeric feature; booleans count as 0 and 1."""
    return isinstance(field.dataType, (NumericType, BooleanType))


def is_floating(field: StructField) -> bool:
    """Return whether the column is floating-point, and so can contain NaN and infinities."""
    return isinstance(field.dataType, (FloatType, DoubleType))


def is_integral_after_cleaning(field: StructField) -> bool:
    """Return whether the column is integral after truncating doubles and casting booleans."""
    return isinstance(field.dataType, (IntegralType, DoubleType, BooleanType))


def input_kind(field: StructField) -> str:
    """Return ``text``, ``numeric``, or ``unusable`` (date, timestamp, binary and nested types)."""
    if is_text(field):
        return "text"
    return "numeric" if is_numeric(field) else "unusable"
