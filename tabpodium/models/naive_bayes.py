"""Multinomial naive Bayes.

Per-class row counts and feature sums are sufficient statistics for the model. One aggregation
therefore covers every smoothing value and combination of folds, and a stream can update it
incrementally. The sums stay in a DataFrame because a target may have any number of classes. They
are collected only when known to be small, which saves a small search one Spark job per model.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import dataclass, field

import numpy as np
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, posexplode

from tabpodium.functions.quoting import array, literal, text_array
from tabpodium.functions.vectors import feature_array
from tabpodium.models import linear
from tabpodium.models.base import Model, Params, Trainer
from tabpodium.sources.tables import checkpoint_rows

log = logging.getLogger(__name__)


def sum_by_class(rows: DataFrame, width: int, by: Sequence[str] = ()) -> DataFrame:
    """Aggregate the row count (``size``) and feature ``sums`` per ``label`` in each ``by`` group."""
    row_stats_df = rows.withColumns({"size": lit(1), "sums": feature_array(rows)})
    return _merge_sums(row_stats_df, width, by)


def with_parameters(sums_df: DataFrame, smoothing: float) -> DataFrame:
    """Add the log prior as ``intercept`` and the log ``weights``, given one row of sums per class.

    ``smoothing`` is added to every class count and feature sum. Without it, a feature never seen
    in a class gets a weight of negative infinity. ``sums_df`` is scanned twice.
    """
    smoothed_count = col("size") + smoothing
    smoothed_sums = expr(f"transform(sums, s -> s + {literal(smoothing)})")
    log_weights = expr(
        "transform(weights, s -> if(s > 0, ln(s / _total), double('-inf')))"
    )
    return (
        sums_df.withColumn(
            "intercept",
            F.log(smoothed_count / sums_df.agg(F.sum(smoothed_count)).scalar()),
        )
        .withColumn("weights", smoothed_sums)
        .withColumn("_total", expr("aggregate(weights, 0D, (total, s) -> total + s)"))
        .withColumn("weights", log_weights)
        .drop("_total")
    )


def build_parameter_table(
    sums_df: DataFrame, smoothing: float, features: Sequence[str]
) -> DataFrame:
    """Return the log prior and log weight per ``class_value`` and feature, with null for log 0."""
    exploded_weights = posexplode("weights").alias("slot", "weight")
    return (
        with_parameters(sums_df, smoothing)
        .select("*", exploded_weights)
        .selectExpr(
            "class_value",
            f"{text_array(features)}[slot] AS feature",
            "size AS class_rows",
            "intercept AS log_prior",
            "nullif(weight, double('-inf')) AS log_weight",
        )
    )


class FoldSums:
    """Holds the class sums for each ``fold`` of the prepared data and fits models from them."""

    def __init__(self, rows: DataFrame, folds: int, classes: int, width: int) -> None:
        self.classes, self.width = classes, width
        sums_df = sum_by_class(rows, width, by=["fold"])
        can_collect = folds * classes * width <= linear.WEIGHTS_AT_ONCE
        self.sums: list[Row] | DataFrame = (
            sorted(sums_df.collect()) if can_collect else checkpoint_rows(sums_df)
        )

    def fit(self, smoothing: float, without: int | None = None) -> Model:
        """Fit a model of the classes in the training folds, excluding fold ``without`` if given."""
        if isinstance(self.sums, list):
            return _fit_on_driver(
                [row for row in self.sums if row.fold != without], smoothing
            )
        sums_df = _merge_sums(
            self.sums.filter(~col("fold").eqNullSafe(without)), self.width
        )
        parameters_df = checkpoint_rows(
            with_parameters(sums_df, smoothing).drop("size", "sums")
        )
        return linear.TabledLinearModel(
            parameters_df, self.classes, self.width, softmax=True
        )


@dataclass
class NaiveBayesTrainer(Trainer):
    """Aggregates the folds once and derives every model of the search from those sums."""

    sums: FoldSums = field(init=False)

    non_negative_only = True
    needs_layout = False
    one_fit_per_grid = True

    def __post_init__(self) -> None:
        folds = self.folds
        self.sums = FoldSums(
            folds.training(), len(folds.sizes), folds.classes, folds.width
        )

    def fit_grid(
        self, grid: Sequence[Params], without: int | None = None
    ) -> list[Model]:
        """Fit each grid point from the precomputed sums, without rescanning the training data."""
        if any(set(params) != {"smoothing"} for params in grid):
            raise ValueError("a naive Bayes grid sets the smoothing and nothing else")
        return [self.sums.fit(params["smoothing"], without) for params in grid]


def _merge_sums(sums_df: DataFrame, width: int, by: Sequence[str] = ()) -> DataFrame:
    sums_expr = array(f"sum(sums[{slot}])" for slot in range(width))
    return sums_df.groupBy(*by, "label").agg(
        expr("sum(size) AS size"), expr(f"{sums_expr} AS sums")
    )


def _fit_on_driver(class_sums: Sequence[Row], smoothing: float) -> linear.LinearModel:
    """Fit the same parameters as ``with_parameters`` from collected rows, possibly several per class."""
    if not class_sums:
        log.warning("there are no training rows, so naive Bayes will predict nothing")
        return linear.LinearModel([], [], [], softmax=True)
    labels, label_indices = np.unique(
        [row.label for row in class_sums], return_inverse=True
    )
    class_counts = (
        np.bincount(label_indices, [row.size for row in class_sums]) + smoothing
    )
    sums = np.zeros((len(labels), len(class_sums[0].sums)))
    np.add.at(sums, label_indices, [row.sums for row in class_sums])
    sums += smoothing
    with np.errstate(divide="ignore", invalid="ignore"):
        log_weights = np.where(
            sums > 0, np.log(sums / sums.sum(axis=1, keepdims=True)), -np.inf
        )
    log_priors = np.log(class_counts / class_counts.sum())
    return linear.LinearModel(
        labels.tolist(), log_priors.tolist(), log_weights.tolist(), softmax=True
    )
