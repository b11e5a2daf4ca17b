"""Accuracy and F1 for DataFrames with ``label`` and ``prediction`` columns of the same type.

To evaluate multiple models in one pass, give each a distinct key in the ``by`` columns.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr

# The leaderboard shows the first five characters of the accuracy, or "N/A" if it is null.
RESULT_LENGTH = 5
NO_RESULT = "N/A"


def format_accuracy(accuracy: str) -> Column:
    """Format the accuracy column for the leaderboard: truncated, without scientific notation."""
    return expr(f"""CASE
            WHEN {accuracy} IS NULL THEN '{NO_RESULT}'
            WHEN {accuracy} > 0 AND {accuracy} < 0.001D THEN '0.000'
            ELSE left(string({accuracy}), {RESULT_LENGTH}) END""")


def compute_overall_metrics(
    predictions_df: DataFrame, by: Sequence[str] = (), weight: str | None = None
) -> DataFrame:
    """Compute total and correct rows, accuracy (percent and formatted) and weighted F1 per group.

    For pre-aggregated predictions, ``weight`` names the column that holds the row counts.
    """
    return _aggregate_across_classes(
        _aggregate_per_class(predictions_df, by, weight), by
    ).select(
        *by,
        "total_rows",
        "correct_rows",
        "accuracy",
        format_accuracy("accuracy").alias("result"),
        "weighted_f1",
    )


def compute_class_metrics(predictions_df: DataFrame) -> DataFrame:
    """Compute per-class counts, precision, recall and F1, along with the overall weighted F1."""
    per_class_df = _aggregate_per_class(predictions_df, ())
    weighted_f1 = (
        _aggregate_across_classes(per_class_df, ()).select("weighted_f1").scalar()
    )
    return per_class_df.selectExpr(
        "class_value",
        "actual_rows",
        "predicted_rows",
        "correct_rows",
        "correct_rows / greatest(predicted_rows, 1) AS class_precision",
        "correct_rows / greatest(actual_rows, 1) AS class_recall",
        "f1",
    ).withColumn("weighted_f1", weighted_f1)


def _aggregate_per_class(
    predictions_df: DataFrame, by: Sequence[str], weight: str | None = None
) -> DataFrame:
    pair_count = F.sum(weight) if weight else count("*")
    confusion_df = predictions_df.groupBy(*by, "label", "prediction").agg(
        pair_count.alias("pairs")
    )
    class_value_expr = (
        "explode(array_distinct(array(label, prediction))) AS class_value"
    )
    return (
        confusion_df.selectExpr("*", class_value_expr)
        .groupBy(*by, "class_value")
        .agg(
            expr("sum(if(label <=> class_value, pairs, 0)) AS actual_rows"),
            expr("sum(if(prediction <=> class_value, pairs, 0)) AS predicted_rows"),
            expr("sum(if(label <=> prediction, pairs, 0)) AS correct_rows"),
        )
        .selectExpr("*", "2 * correct_rows / (actual_rows + predicted_rows) AS f1")
    )


def _aggregate_across_classes(per_class_df: DataFrame, by: Sequence[str]) -> DataFrame:
    # Decimal sums are order-independent, so models with identical predictions tie exactly.
    weighted_f1_sum = "double(sum(CAST(f1 * actual_rows AS decimal(38, 20))))"
    return per_class_df.groupBy(*by).agg(
        expr("coalesce(sum(actual_rows), 0) AS total_rows"),
        expr("coalesce(sum(correct_rows), 0) AS correct_rows"),
        expr("sum(correct_rows) / sum(actual_rows) * 100 AS accuracy"),
        expr(f"{weighted_f1_sum} / sum(actual_rows) AS weighted_f1"),
    )
