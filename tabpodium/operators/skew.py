"""Outlier treatment: clip skewed numeric columns, then apply a log or exp transform."""

from __future__ import annotations

import logging
from collections.abc import Mapping, Sequence
from dataclasses import astuple, dataclass

from pyspark.sql import DataFrame, SparkSession

from tabpodium.concurrency import run_concurrently
from tabpodium.functions.quoting import array, literal, quoted, struct
from tabpodium.operators.percentiles import (
    approx_percentiles_expr,
    compute_exact_percentiles,
)
from tabpodium.operators.profiling import (
    BOUND_PERCENTS,
    cleaned_numeric_exprs,
    summarise_distributions,
    finite_numeric_exprs,
)
from tabpodium.sources.tables import small_table

log = logging.getLogger(__name__)

# A column is skewed when its absolute skewness exceeds this threshold.
SKEW_THRESHOLD = 1
# exp() overflows a double just above 709.
MAX_EXPONENT = 700


@dataclass(frozen=True)
class Treatment:
    """A column's skewness and clipping bounds."""

    skew: float | None = None
    lower_bound: float | None = None
    upper_bound: float | None = None

    @property
    def kind(self) -> str:
        """The transform: ``log``, ``exp``, ``none``, or ``skipped`` to avoid non-finite results."""
        if not _is_skewed(self.skew):
            return "none"
        if self.skew > 0:
            return "log" if self.lower_bound > -1 else "skipped"
        return "exp" if self.upper_bound <= MAX_EXPONENT else "skipped"

    @property
    def changes_values(self) -> bool:
        """Whether the column is clipped and transformed."""
        return self.kind in ("log", "exp")

    def apply(self, expr: str) -> str:
        """Apply the treatment to a numeric expression. The mapping is non-decreasing."""
        if not self.changes_values:
            return expr
        lower = literal(self.lower_bound)
        upper = literal(self.upper_bound)
        clipped = f"least(greatest({expr}, {lower}), {upper})"
        return f"log1p({clipped})" if self.kind == "log" else f"exp({clipped})"


def fit_treatments(
    df: DataFrame, exprs: Mapping[str, str], relative_error: float | None = None
) -> dict[str, Treatment]:
    """Fit and log a treatment for each named expression that is skewed.

    Bounds are exact by default. If ``relative_error`` is set, they are approximated in one scan.
    """
    skews = {
        name: skew
        for name, skew in _compute_skewness(df, exprs).items()
        if _is_skewed(skew)
    }
    skewed_exprs = {name: expr for name, expr in exprs.items() if name in skews}
    if not skewed_exprs:
        return {}
    if relative_error is None:
        bounds = compute_exact_percentiles(df, skewed_exprs, BOUND_PERCENTS)
    else:
        sketches_expr = array(
            approx_percentiles_expr(expr, BOUND_PERCENTS, relative_error)
            for expr in skewed_exprs.values()
        )
        bounds = dict(zip(skewed_exprs, df.selectExpr(sketches_expr).first()[0]))
    treatments = {name: Treatment(skews[name], *bounds[name]) for name in skewed_exprs}
    for name, treatment in treatments.items():
        if treatment.changes_values:
            log.info(
                "%s (skewness %.3f) is treated by %s",
                name,
                treatment.skew,
                treatment.kind,
            )
        else:
            log.warning(
                "%s (skewness %.3f) is skipped for its range", name, treatment.skew
            )
    return treatments


def build_treatment_plan(df: DataFrame) -> DataFrame:
    """Report skewness, exact bounds and treatment per cleaned numeric column, skewed or not."""
    spark = df.sparkSession
    exprs = cleaned_numeric_exprs(df)
    skews, bounds = run_concurrently(
        spark,
        lambda: _compute_skewness(df, exprs),
        lambda: compute_exact_percentiles(df, exprs, BOUND_PERCENTS),
    )
    return build_treatment_table(
        spark, {n: Treatment(skews.get(n), *bounds[n]) for n in exprs}
    )


def build_treatment_table(
    spark: SparkSession, treatments: Mapping[str, Treatment]
) -> DataFrame:
    """Return one row per column with its skewness, clipping bounds and treatment type."""
    return small_table(
        spark,
        [
            (name, *astuple(treatment), treatment.kind)
            for name, treatment in treatments.items()
        ],
        "column_name string, skew double, lower_bound double, upper_bound double, treatment string",
    )


def compare_treated_values(
    df: DataFrame, passthrough: Sequence[str], relative_error: float
) -> DataFrame:
    """Return the finite values of skewed columns before and after treatment, in long format.

    The ``passthrough`` columns are excluded from treatment and returned unchanged.
    """
    exprs = finite_numeric_exprs(df.drop(*passthrough))
    treatments = fit_treatments(df, exprs, relative_error)
    structs = [
        _build_comparison_struct(name, exprs[name], t) for name, t in treatments.items()
    ]
    # If no column is skewed, a null placeholder gives the empty result its schema.
    structs = structs or [_build_comparison_struct("", "double(NULL)", Treatment())]
    return df.selectExpr(*map(quoted, passthrough), f"inline({array(structs)})").filter(
        "raw_value IS NOT NULL"
    )


def _build_comparison_struct(name: str, expr: str, treatment: Treatment) -> str:
    return struct(
        {
            "column_name": literal(name),
            "raw_value": expr,
            "skew": f"double({literal(treatment.skew)})",
            "lower_bound": f"double({literal(treatment.lower_bound)})",
            "upper_bound": f"double({literal(treatment.upper_bound)})",
            "treated_value": treatment.apply(expr),
        }
    )


def _compute_skewness(
    df: DataFrame, exprs: Mapping[str, str]
) -> dict[str, float | None]:
    if not exprs:
        return {}
    return dict(
        summarise_distributions(df, exprs).select("column_name", "skew").collect()
    )


def _is_skewed(skew: float | None) -> bool:
    return skew is not None and abs(skew) > SKEW_THRESHOLD
