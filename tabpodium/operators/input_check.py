"""Data drift checks that compare new records with a model's training data."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, coalesce
from pyspark.sql.types import StructField

from tabpodium.functions.cleaning import clean_value, is_missing
from tabpodium.functions.kinds import is_text
from tabpodium.functions.quoting import literal, quoted
from tabpodium.operators.profiling import cleaned_numeric_exprs, compute_value_ranges
from tabpodium.operators.reshaping import compute_column_stats
from tabpodium.operators.vocabulary import count_categories


def check_inputs(df: DataFrame, training_df: DataFrame) -> DataFrame:
    """Count the missing, unseen and out-of-range values in each column of ``df``.

    ``missing_rows`` counts nulls and NaNs. After cleaning, ``unseen_rows`` counts rows with a
    category absent from the training data, and ``below_rows`` and ``above_rows`` count numeric
    values outside the training range.
    """
    training_df = training_df.selectExpr(*map(quoted, df.columns))
    ranges = compute_value_ranges(training_df, cleaned_numeric_exprs(training_df))
    report_df = compute_column_stats(
        df, {f.name: _build_anomaly_exprs(f, ranges.get(f.name)) for f in df.schema}
    )
    text_columns = [quoted(field.name) for field in df.schema if is_text(field)]
    if not text_columns:
        return report_df
    # Aggregate both sides to distinct values first, so frequent values cannot skew the join.
    known_categories_df = count_categories(training_df.selectExpr(*text_columns))
    unseen_counts_df = (
        count_categories(df.selectExpr(*text_columns))
        .join(known_categories_df, ["column_name", "category"], "left_anti")
        .groupBy("column_name")
        .agg(F.sum("row_count").alias("unseen"))
    )
    return (
        report_df.join(broadcast(unseen_counts_df), "column_name", "left")
        .withColumn("unseen_rows", coalesce("unseen", "unseen_rows"))
        .drop("unseen")
    )


def _build_anomaly_exprs(
    field: StructField, training_range: Sequence[float | None] | None
) -> dict[str, str]:
    agg_exprs = {
        "total_rows": "count(1)",
        "missing_rows": f"count_if({is_missing(field)})",
        "unseen_rows": "0L",
        "below_rows": "0L",
        "above_rows": "0L",
    }
    if training_range:
        low, high = map(literal, training_range)
        agg_exprs["below_rows"] = f"count_if({clean_value(field)} < {low})"
        agg_exprs["above_rows"] = f"count_if({clean_value(field)} > {high})"
    return agg_exprs
