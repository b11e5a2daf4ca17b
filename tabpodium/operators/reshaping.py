"""Unpivot and aggregation helpers for processing all columns in a single scan."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, inline

from tabpodium.functions.quoting import array, literal, struct

# Column name -> measure name -> aggregate SQL expression.
Measures = Mapping[str, Mapping[str, str]]


def melt(df: DataFrame, exprs: Mapping[str, str]) -> DataFrame:
    """Unpivot to one (``column_no``, ``value``) row per input row and expression.

    Integer keys are cheaper than strings, so aggregate first and add column names afterwards.
    """
    _require_columns(exprs)
    return df.selectExpr(f"posexplode({array(exprs.values())}) AS (column_no, value)")


def with_column_names(df: DataFrame, names: Iterable[str]) -> DataFrame:
    """Replace the ``column_no`` index from ``melt`` with a leading ``column_name`` column."""
    return df.selectExpr(
        f"{literal(names)}[column_no] AS column_name", "* EXCEPT (column_no)"
    )


def compute_column_stats(
    df: DataFrame, agg_exprs: Measures, by: Sequence[str] = ()
) -> DataFrame:
    """Aggregate to one row per group and column, with ``by``, ``column_name`` and the measures."""
    return compute_packed_column_stats(df, agg_exprs, by).select(*by, inline("stats"))


def compute_packed_column_stats(
    df: DataFrame, agg_exprs: Measures, by: Sequence[str] = ()
) -> DataFrame:
    """Aggregate to one row per group, with every column's measures in the ``stats`` array."""
    _require_columns(agg_exprs)
    stats_expr = array(
        struct({"column_name": literal(name), **aggs})
        for name, aggs in agg_exprs.items()
    )
    return df.groupBy(*by).agg(expr(f"{stats_expr} AS stats"))


def _require_columns(columns: Mapping) -> None:
    if not columns:
        raise ValueError("the table has no column that this step applies to")
