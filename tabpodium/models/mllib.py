"""Model and trainer wrappers for MLlib's built-in classifiers."""

from __future__ import annotations

from collections.abc import Sequence
from contextlib import AbstractContextManager
from dataclasses import dataclass
from itertools import zip_longest
from typing import ClassVar

import numpy as np
from pyspark.ml import Estimator, classification
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_max

from tabpodium.concurrency import map_concurrently
from tabpodium.functions.vectors import for_mllib, max_category_count, vector_values
from tabpodium.models.base import Explanation, Folds, Model, Params, Predictor, Trainer
from tabpodium.models.linear import explain_linear_model
from tabpodium.sources import files

# Bins per feature for tree models when the grid does not set maxBins.
DEFAULT_TREE_BINS = 32


@dataclass(frozen=True)
class MLlibModel:
    """A fitted MLlib classifier."""

    fitted: classification.ClassificationModel
    predictor: Predictor | None = None

    def transform(self, df: DataFrame) -> DataFrame:
        """Add the ``prediction`` and its ``probability``, or else the ``margin`` of label 1."""
        scored_df = self.fitted.transform(for_mllib(df))
        if isinstance(self.fitted, classification.ProbabilisticClassificationModel):
            col_name = "probability"
            confidence = array_max(vector_values("probability"))
        else:
            col_name = "margin"
            confidence = vector_values("rawPrediction")[1]
        return scored_df.withColumn(col_name, confidence).drop("rawPrediction")

    def explain(self, features: Sequence[str]) -> list[Explanation]:
        """Return linear coefficients, a neural network's weight count, or tree feature importances."""
        model = self.fitted
        if isinstance(model, classification.LogisticRegressionModel):
            # The intercept is infinite if the training data contained only one class.
            intercepts = np.nan_to_num(model.interceptVector.toArray())
            labels = [1] if len(intercepts) == 1 else range(len(intercepts))
            return explain_linear_model(
                labels, intercepts, model.coefficientMatrix.toArray(), features
            )
        if isinstance(model, classification.LinearSVCModel):
            weights = [model.coefficients.toArray()]
            return explain_linear_model([1], [model.intercept], weights, features)
        if isinstance(model, classification.MultilayerPerceptronClassificationModel):
            return [Explanation("weight_count", None, None, float(len(model.weights)))]
        # A truncated ensemble only reports importances up to the last feature it uses.
        importances = zip_longest(
            features, model.featureImportances.toArray(), fillvalue=0
        )
        return [
            Explanation("importance", None, feature, float(importance))
            for feature, importance in importances
        ]

    def save(self, spark: SparkSession, folder: str) -> None:
        """Save the model in MLlib's native format, with its class name in a metadata document."""
        self.fitted.write().session(spark).save(f"{folder}/mllib")
        files.publish_document(
            spark, f"{folder}/model.json", {"kind": type(self.fitted).__name__}
        )


class MLlibTrainer(Trainer):
    """Fits grid points concurrently with an MLlib ``estimator``."""

    estimator: ClassVar[type[Estimator]]

    def fixed_params(self) -> Params:
        """Return the default parameters, which a grid point can override."""
        return {}

    def fit_grid(
        self, grid: Sequence[Params], without: int | None = None
    ) -> list[Model]:
        """Fit one model per grid point."""
        train_df = self.training_rows(without)
        return map_concurrently(
            train_df.sparkSession, lambda params: self.fit(train_df, params), grid
        )

    def training_rows(self, without: int | None = None) -> DataFrame:
        """Return the estimator's training data, excluding fold ``without`` if given."""
        train_df = self.folds.training(without).select("label", "features")
        num_rows = self.folds.training_size(without)
        return self.folds.in_worthwhile_tasks(train_df, num_rows, self.values_per_task)

    def fit(self, df: DataFrame, params: Params) -> Model:
        """Fit one grid point."""
        return MLlibModel(self.run_estimator(df, params))

    def run_estimator(
        self, df: DataFrame, params: Params
    ) -> classification.ClassificationModel:
        """Run the estimator under the concurrency limit, since each fit caches a copy of its data."""
        with self.permits:
            return self.estimator(**{**self.fixed_params(), **params}).fit(df)


class TreeGrower(MLlibTrainer):
    """Base trainer for tree models, handling seeded per-partition sampling and feature binning."""

    @classmethod
    def arranged(cls, folds: Folds) -> AbstractContextManager[Folds]:
        """Merge partitions once, identically on any cluster, since sampling depends on partitioning."""
        return folds.merged_reproducibly(cls.values_per_task)

    def fixed_params(self) -> Params:
        """Return the seed for the binning sample and for an ensemble's row and feature sampling."""
        return {"seed": self.seed}

    def training_rows(self, without: int | None = None) -> DataFrame:
        """Return the training data, treating category ranks as numeric if necessary.

        MLlib cannot bin a feature that has more categories than there are rows.
        """
        train_df = self.folds.training(without).select("label", "features")
        if max_category_count(train_df) > self.folds.training_size(without):
            return train_df.withMetadata(
                "features", {"ml_attr": {"num_attrs": self.folds.width}}
            )
        return train_df

    def run_estimator(
        self, df: DataFrame, params: Params
    ) -> classification.ClassificationModel:
        """Run the estimator, raising ``maxBins`` if needed so that each category has its own bin."""
        max_bins = max(params.get("maxBins", DEFAULT_TREE_BINS), max_category_count(df))
        return super().run_estimator(df, {**params, "maxBins": max_bins})
