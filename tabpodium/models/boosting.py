"""Gradient-boosted trees.

Boosting only ever appends trees, so the first rounds of a long fit are exactly the shorter fit.
One fit therefore serves every number of rounds up to its own.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from tabpodium.concurrency import map_concurrently
from tabpodium.functions.vectors import feature_array, max_category_count
from tabpodium.models.base import Model, Params
from tabpodium.models.binning import build_fit_specs
from tabpodium.models.blocks import to_feature_matrix
from tabpodium.models.ensembles import GBTClassificationModel, GBTClassifier
from tabpodium.models.histogram_boosting import (
    fit_boosted_trees,
    rules_of,
    predict_tree,
)
from tabpodium.models.mllib import DEFAULT_TREE_BINS, MLlibModel, TreeGrower
from tabpodium.models.predictors import make_margin_predictor
from tabpodium.models.stored_trees import Tree, build_java_ensemble, read_trees
from tabpodium.operators.metrics import compute_overall_metrics

DEFAULT_ROUNDS = 20


class BoostingTrainer(TreeGrower):
    """Fits grid points that differ only in their rounds once, at the longest."""

    estimator = GBTClassifier
    binary_only = True
    one_fit_per_grid = True
    jobs_per_fit = 500
    values_per_task = 700_000

    def fit_grid(
        self, grid: Sequence[Params], without: int | None = None
    ) -> list[Model]:
        """One fit per combination of the other parameters, cut to each point's rounds."""
        rows = self.training_rows(without)
        points = [_split_rounds_param(params) for params in grid]
        longest = {
            shape: max(n for s, n in points if s == shape) for shape, _ in points
        }

        def fit_longest(shape: frozenset) -> GBTClassificationModel:
            return self.run_estimator(rows, {**dict(shape), "maxIter": longest[shape]})

        spark = rows.sparkSession
        fits = dict(zip(longest, map_concurrently(spark, fit_longest, longest)))
        return [
            MLlibModel(truncate_ensemble(spark, fits[shape], rounds))
            for shape, rounds in points
        ]

    def fit_together(
        self, grid: Sequence[Params], left_out: Sequence[int | None]
    ) -> list[list[Model]] | None:
        """A grid of rounds on ordered inputs takes one pass per tree level for all folds."""
        if any(set(params) != {"maxIter"} for params in grid) or max_category_count(
            self.folds.rows
        ):
            return None
        spark = self.folds.rows.sparkSession
        limits = [params["maxIter"] for params in grid]
        defaults = self.estimator()
        weights = [1.0] + [defaults.getStepSize()] * (max(limits) - 1)
        settings = {
            **self.fixed_params(),
            "impurity": "variance",
            "maxIter": max(limits),
        }

        def grid_models(trees: Sequence[Tree]) -> list[Model]:
            kind = GBTClassificationModel.__name__
            width = self.folds.width
            longest = build_java_ensemble(
                spark, kind, trees, weights, settings, numFeatures=width
            )
            longest = GBTClassificationModel(longest)
            return [
                MLlibModel(
                    truncate_ensemble(spark, longest, rounds),
                    make_margin_predictor(trees[:rounds], weights),
                )
                for rounds in limits
            ]

        with self.permits:
            fits = build_fit_specs(self.folds, left_out, [DEFAULT_TREE_BINS], self.seed)
            ensembles = fit_boosted_trees(
                self.folds, fits, weights, defaults.getMaxDepth()
            )
        return map_concurrently(spark, grid_models, ensembles)


def truncate_ensemble(
    spark: SparkSession, model: GBTClassificationModel, rounds: int
) -> GBTClassificationModel:
    """The model made of the first trees. Only MLlib's Java API has the constructor for it."""
    if rounds >= model.getNumTrees:
        return model
    build = getattr(
        spark._jvm, "org.apache.spark.ml.classification.GBTClassificationModel"
    )
    trees = model._java_obj.trees()
    weights = model._java_obj.treeWeights()
    return GBTClassificationModel(build(model.uid, trees[:rounds], weights[:rounds]))


def evaluate_by_round(model: GBTClassificationModel, rows: DataFrame) -> DataFrame:
    """Training and test quality after each round, from one pass over rows with their ``fold``."""
    rules = list(map(rules_of, read_trees(rows.sparkSession, model), model.treeWeights))

    def count_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            columns = to_feature_matrix(batch)
            margins = np.zeros(batch.num_rows)
            kinds, positions = np.unique(batch["kind"].to_numpy(), return_inverse=True)
            pairs = np.zeros((len(rules), len(kinds), 2), np.int64)
            for own, tree in zip(pairs, rules):
                margins += predict_tree(columns, tree)
                own.flat = np.bincount(
                    2 * positions + (margins > 0), minlength=own.size
                )
            last, kind, prediction = found = pairs.nonzero()
            counted = [last + 1, kinds[kind], prediction, pairs[found]]
            yield pa.record_batch(counted, ["rounds", "kind", "prediction", "pairs"])

    # A row's label and side travel as one number.
    kind = expr("2 * bigint(label) + bigint(fold IS NULL) AS kind")
    staged = (
        rows.select(kind, feature_array(rows).alias("features"))
        .mapInArrow(
            count_pairs, "rounds bigint, kind bigint, prediction bigint, pairs bigint"
        )
        .selectExpr(
            "int(rounds)",
            "kind % 2 = 1 AS is_test",
            "kind DIV 2 AS label",
            "prediction",
            "pairs",
        )
    )
    return (
        compute_overall_metrics(staged, by=["rounds", "is_test"], weight="pairs")
        .groupBy("rounds")
        .agg(
            expr("max(accuracy) FILTER (WHERE NOT is_test) AS train_accuracy"),
            expr("max(accuracy) FILTER (WHERE is_test) AS test_accuracy"),
            expr("max(weighted_f1) FILTER (WHERE is_test) AS test_f1"),
            expr("sum(total_rows) AS total_rows"),
            expr("sum(if(is_test, total_rows, 0)) AS test_rows"),
        )
    )


def _split_rounds_param(params: Params) -> tuple[frozenset, int]:
    others = frozenset(item for item in params.items() if item[0] != "maxIter")
    return others, params.get("maxIter", DEFAULT_ROUNDS)
