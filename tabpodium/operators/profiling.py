"""Column profiling reports. Select or drop columns beforehand to limit a report's scope."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col
from pyspark.sql.types import StructField

from tabpodium.concurrency import run_concurrently
from tabpodium.functions.cleaning import (
    to_category,
    clean_value,
    filled_text,
    finite_or_null,
)
from tabpodium.functions.kinds import (
    is_floating,
    is_numeric,
    is_text,
    is_integral_after_cleaning,
)
from tabpodium.functions.quoting import array, literal, quoted, struct
from tabpodium.operators.percentiles import (
    approx_percentiles_expr,
    compute_exact_percentiles,
)
from tabpodium.operators.reshaping import (
    compute_column_stats,
    melt,
    compute_packed_column_stats,
    with_column_names,
)
from tabpodium.sources.tables import small_table

# Lower and upper percentiles used to clip outliers.
BOUND_PERCENTS = (1, 99)


def count_nulls(df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Count nulls and NaNs per column in one scan. NaN and empty strings do not count as null."""
    agg_exprs = {f.name: _null_count_exprs(f) for f in df.schema if f.name not in by}
    return compute_column_stats(df, agg_exprs, by).selectExpr(
        *by,
        "column_name",
        "total_rows",
        "null_values_count",
        "try_divide(null_values_count, total_rows) * 100 AS null_value_percent",
        "nan_count",
    )


def find_columns_with_nulls(df: DataFrame) -> DataFrame:
    """Return the null count and percentage for each column that contains nulls."""
    return (
        count_nulls(df).filter("null_values_count > 0").drop("total_rows", "nan_count")
    )


def _null_count_exprs(field: StructField) -> dict[str, str]:
    quoted_name = quoted(field.name)
    return {
        "total_rows": "count(1)",
        "null_values_count": f"count(1) - count({quoted_name})",
        "nan_count": f"count_if(isnan({quoted_name}))" if is_floating(field) else "0L",
    }


def finite_numeric_exprs(df: DataFrame) -> dict[str, str]:
    """Build an expression per numeric column that replaces non-finite values with null."""
    return {
        field.name: finite_or_null(field) for field in df.schema if is_numeric(field)
    }


def cleaned_numeric_exprs(
    df: DataFrame, keep_fractions: bool = False
) -> dict[str, str]:
    """Build an expression per numeric column that applies the cleaning used for training."""
    return {
        f.name: f"double({clean_value(f, keep_fractions)})"
        for f in df.schema
        if is_numeric(f)
    }


def compute_value_ranges(
    df: DataFrame, exprs: Mapping[str, str]
) -> dict[str, list[float | None]]:
    """Compute the minimum and maximum of each named expression in one scan."""
    if not exprs:
        return {}
    min_max_expr = array(f"array(min({expr}), max({expr}))" for expr in exprs.values())
    return dict(zip(exprs, df.selectExpr(min_max_expr).first()[0]))


def summarise_distributions(df: DataFrame, exprs: Mapping[str, str]) -> DataFrame:
    """Compute the count, range and population skewness of each named expression.

    Empty input gives an empty result. Skewness is null for constant columns, even if
    floating-point error produces a small nonzero variance.
    """
    stats_df = (
        melt(df, exprs)
        .groupBy("column_no")
        .agg(
            F.expr("count(value) AS value_count"),
            F.expr("min(value) AS min_value"),
            F.expr("max(value) AS max_value"),
            F.expr("if(min(value) < max(value), skewness(value), NULL) AS skew"),
        )
    )
    return with_column_names(stats_df, exprs)


def profile_numeric_columns(df: DataFrame) -> DataFrame:
    """Compute the range, skewness and exact p01 and p99 of each numeric column's finite values."""
    spark = df.sparkSession
    exprs = finite_numeric_exprs(df)
    stats, bounds = run_concurrently(
        spark,
        lambda: {
            name: rest for name, *rest in summarise_distributions(df, exprs).collect()
        },
        lambda: compute_exact_percentiles(df, exprs, BOUND_PERCENTS),
    )
    return small_table(
        spark,
        [
            (name, *stats.get(name, (0, None, None, None)), *bounds[name])
            for name in exprs
        ],
        "column_name string, value_count bigint, min_value double, max_value double, "
        "skew double, p01 double, p99 double",
    )


def estimate_bounds(df: DataFrame, error_levels: Mapping[str, float]) -> DataFrame:
    """Estimate each numeric column's 1st and 99th percentiles at each named rank error."""

    def build_sketches_expr(expr: str) -> str:
        return array(
            struct(
                {
                    "error_level": literal(level),
                    "bounds": approx_percentiles_expr(expr, BOUND_PERCENTS, error),
                }
            )
            for level, error in error_levels.items()
        )

    agg_exprs = {
        name: {"value_count": f"count({expr})", "sketches": build_sketches_expr(expr)}
        for name, expr in finite_numeric_exprs(df).items()
    }
    return (
        compute_column_stats(df, agg_exprs)
        .selectExpr("column_name", "value_count", "inline(sketches)")
        .selectExpr("*", f"posexplode({literal(BOUND_PERCENTS)}) AS (bound, pct)")
        .selectExpr(
            "column_name",
            "pct",
            "error_level",
            "value_count",
            "bounds[bound] AS estimate",
        )
    )


def estimate_string_cardinality(df: DataFrame, max_bins: int) -> DataFrame:
    """Estimate each string column's cardinality and flag those above a tree's ``max_bins``.

    The HyperLogLog sketch uses 2**14 registers, for a standard error below 1%. Values are hashed
    first because the sketch ignores empty strings, which must count as a distinct value.
    """
    agg_exprs = {
        field.name: {
            "total_rows": "count(1)",
            "estimate": f"hll_sketch_estimate(hll_sketch_agg(xxhash64({filled_text(field)}), 14))",
        }
        for field in df.schema
        if is_text(field)
    }
    return compute_column_stats(df, agg_exprs).withColumn(
        "too_wide", col("estimate") > max_bins
    )


def check_negative_values(df: DataFrame) -> DataFrame:
    """Return per-column and overall numeric minimums after cleaning, flagged if any is negative."""
    min_exprs = {
        name: {"column_min": f"min({expr})"}
        for name, expr in cleaned_numeric_exprs(df).items()
    }
    return (
        compute_packed_column_stats(df, min_exprs)
        .selectExpr("inline(stats)", "array_min(stats.column_min) AS overall_min")
        .selectExpr("*", "coalesce(overall_min < 0, false) AS warning")
    )


def count_classes(df: DataFrame) -> DataFrame:
    """Count the exact number of ``classes`` each column would have if used as the target.

    Integral values are deduplicated as numbers, which is much cheaper than casting to strings.
    """
    integral_exprs = {
        f.name: f"bigint({clean_value(f)})"
        for f in df.schema
        if is_integral_after_cleaning(f)
    }
    string_exprs = {
        field.name: to_category(field)
        for field in df.schema
        if field.name not in integral_exprs
    }
    zero_counts = [(name, 0) for name in df.columns]
    counts_df = small_table(
        df.sparkSession, zero_counts, "column_name string, classes bigint"
    )
    for exprs in filter(None, (integral_exprs, string_exprs)):
        distinct_df = with_column_names(melt(df, exprs).distinct(), exprs)
        counts_df = counts_df.union(
            distinct_df.selectExpr("column_name", "1L AS classes")
        )
    return counts_df.groupBy("column_name").agg(F.sum("classes").alias("classes"))
