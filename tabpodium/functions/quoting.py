"""Quoting and escaping of identifiers and literals in SQL expressions.

Spark substitutes ``${variable}`` anywhere in SQL text before parsing, even inside quotes. To
prevent this, ``${`` is split by a backslash in literals and by an empty variable in identifiers.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql.functions import expr


def quoted(name: str) -> str:
    """Quote a column name so that dots, spaces and backticks are treated literally."""
    return "`" + name.replace("`", "``").replace("${", "$${tabpodium.nothing}{") + "`"


def column(name: str) -> Column:
    """Return the quoted name as a ``Column``, for DataFrame methods that do not accept SQL."""
    return expr(quoted(name))


def literal(value: str | int | float | Iterable | None) -> str:
    """Format a value as a SQL literal. Floats keep full precision and iterables become arrays."""
    if value is None:
        return "NULL"
    if isinstance(value, str):
        return (
            "'"
            + value.replace("\\", "\\\\").replace("'", "\\'").replace("${", "$\\{")
            + "'"
        )
    if isinstance(value, int):
        return f"({value})"
    if isinstance(value, float):
        return f"({float(value)!r}D)" if math.isfinite(value) else f"double('{value}')"
    return array(literal(item) for item in value)


def array(expressions: Iterable[str]) -> str:
    """Build a SQL array from expressions."""
    return f"array({', '.join(expressions)})"


def text_array(strings: Iterable[str]) -> str:
    """Build an array literal that is typed as ``array<string>`` even when empty."""
    return f"CAST({literal(strings)} AS array<string>)"


def struct(expressions: Mapping[str, str]) -> str:
    """Build a SQL struct from expressions, using the keys as field names."""
    return f"struct({', '.join(alias_expressions(expressions))})"


def alias_expressions(expressions: Mapping[str, str]) -> list[str]:
    """Alias each expression with its key, for use in ``selectExpr``."""
    return [
        f"{expression} AS {quoted(name)}" for name, expression in expressions.items()
    ]
