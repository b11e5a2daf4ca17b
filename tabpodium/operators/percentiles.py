"""Exact and approximate percentiles over multiple columns at once."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast

from tabpodium.functions.quoting import literal
from tabpodium.operators.reshaping import melt
from tabpodium.sources.tables import small_table

# Log-scale buckets that grow by 1/64 each, symmetric around zero. They preserve value order and
# cover every finite double, whose logarithm exceeds -745, with fewer than 200,000 buckets.
_LOG_BUCKET_EXPR = (
    "if(value = 0, 0L, bigint(signum(value)) * floor(64 * (ln(abs(value)) + 746)))"
)
_EQUAL_WIDTH_BUCKET_EXPR = "floor((value - start) / (stop - start) * 16384)"
_SEARCH_SCHEMA = "column_no int, pct int, position bigint, start double, stop double"


def approx_percentiles_expr(
    expr: str, percents: Sequence[int], relative_error: float
) -> str:
    """Build a ``percentile_approx`` expression accurate to within ``relative_error * n`` ranks."""
    if not 0 < relative_error <= 1:
        raise ValueError(
            f"the relative error must be above 0 and at most 1: {relative_error}"
        )
    probabilities = literal([percent / 100 for percent in percents])
    return (
        f"percentile_approx({expr}, {probabilities}, {math.ceil(1 / relative_error)})"
    )


def compute_exact_percentiles(
    df: DataFrame, exprs: Mapping[str, str], percents: Sequence[int]
) -> dict[str, list[float | None]]:
    """Compute nearest-rank percentiles, at rank ``ceil(percent * n / 100)``, per named expression.

    The expressions must evaluate to finite doubles or nulls; nulls are ignored. The data is never
    sorted and no task holds an entire column. The first scan builds a histogram and finds the
    bucket containing each target rank; later scans subdivide those buckets until each holds one
    distinct value. This typically takes two scans, and at most five for any double.
    """
    results: dict[tuple[int, int], float] = {}
    buckets = _find_initial_buckets(df, exprs, percents) if exprs else []
    while buckets:
        results.update(
            {(b.column_no, b.pct): b.low for b in buckets if b.low == b.high}
        )
        unresolved = [bucket for bucket in buckets if bucket.low != bucket.high]
        buckets = _refine_buckets(df, exprs, unresolved) if unresolved else []
    return {
        name: [results.get((i, pct)) for pct in percents]
        for i, name in enumerate(exprs)
    }


def _find_initial_buckets(
    df: DataFrame, exprs: Mapping[str, str], percents: Sequence[int]
) -> list[Row]:
    histogram_df = _build_histogram(
        melt(df, exprs).dropna(), ["column_no"], _LOG_BUCKET_EXPR
    )
    return _find_buckets_at_position(
        histogram_df.selectExpr("*", "sum(size) OVER (PARTITION BY column_no) AS total")
        .selectExpr("*", f"explode({literal(set(percents))}) AS pct")
        .selectExpr("*", "greatest((pct * total + 99) DIV 100, 1) AS position")
    )


def _refine_buckets(
    df: DataFrame, exprs: Mapping[str, str], buckets: list[Row]
) -> list[Row]:
    ranges_df = small_table(df.sparkSession, buckets, _SEARCH_SCHEMA)
    unresolved = {bucket.column_no for bucket in buckets}
    # Replace resolved columns with NULL to preserve column indices without reading them again.
    scan_exprs = {
        name: exprs[name] if i in unresolved else "NULL" for i, name in enumerate(exprs)
    }
    in_range_df = (
        melt(df, scan_exprs)
        .join(broadcast(ranges_df), "column_no")
        .filter("value BETWEEN start AND stop")
    )
    keys = ["column_no", "pct", "position"]
    return _find_buckets_at_position(
        _build_histogram(in_range_df, keys, _EQUAL_WIDTH_BUCKET_EXPR)
    )


def _build_histogram(df: DataFrame, keys: list[str], bucket_expr: str) -> DataFrame:
    return df.groupBy(*keys, F.expr(f"{bucket_expr} AS bucket")).agg(
        F.expr("count(1) AS size"),
        F.expr("min(value) AS low"),
        F.expr("max(value) AS high"),
    )


def _find_buckets_at_position(histogram_df: DataFrame) -> list[Row]:
    """Return the bucket containing each column's percentile, and the rank within that bucket."""
    preceding_count = (
        "sum(size) OVER (PARTITION BY column_no, pct ORDER BY bucket) - size"
    )
    return (
        histogram_df.withColumn("position", F.expr(f"position - ({preceding_count})"))
        .filter("position BETWEEN 1 AND size")
        .select("column_no", "pct", "position", "low", "high")
        .collect()
    )
