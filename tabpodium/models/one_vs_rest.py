"""One-vs-rest classification with one binary logistic regression per class.

MLlib's ``OneVsRest`` scores with row-at-a-time Python UDFs. Scoring only needs the fitted
coefficients, so this module combines them into a single linear model that runs in the JVM.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.sql import DataFrame

from tabpodium.concurrency import map_concurrently
from tabpodium.models import joint_logistic
from tabpodium.models.base import Model, Params
from tabpodium.models.linear import LinearModel
from tabpodium.models.mllib import MLlibTrainer


class OneVsRestTrainer(MLlibTrainer):
    """Trainer that fits the per-class binary classifiers concurrently."""

    estimator = LogisticRegression
    jobs_per_fit = 25

    def fixed_params(self) -> Params:
        """Force the binomial family, even when the training data has no positive examples."""
        return {"family": "binomial"}

    def fit(self, df: DataFrame, params: Params) -> LinearModel:
        """Fit one classifier per class and combine them into a linear model.

        A class with no training rows gets log odds of negative infinity and is never predicted.
        """

        def fit_binary_classifier(label: float) -> LogisticRegressionModel:
            binary_df = df.selectExpr(f"double(label = {label}) AS label", "features")
            return self.run_estimator(binary_df, params)

        labels = [float(label) for label in range(self.folds.classes)]
        models = map_concurrently(df.sparkSession, fit_binary_classifier, labels)
        return LinearModel(
            labels,
            intercepts=[model.intercept for model in models],
            weights=[model.coefficients.toArray().tolist() for model in models],
            softmax=False,
        )

    def fit_together(
        self, grid: Sequence[Params], left_out: Sequence[int | None]
    ) -> list[list[Model]] | None:
        """Fit all classes, penalties and folds jointly, sharing one data pass per step."""
        if not joint_logistic.is_supported(self.folds, grid):
            return None
        targets = range(self.folds.classes)

        def build_model(weights: np.ndarray) -> LinearModel:
            intercepts = weights[:, -1].tolist()
            coefficients = weights[:, :-1].tolist()
            return LinearModel(
                list(map(float, targets)), intercepts, coefficients, softmax=False
            )

        with self.permits:
            weights_by_fold = joint_logistic.fit_regressions(
                self.folds, grid, left_out, targets
            )
        return [
            list(map(build_model, fold_weights)) for fold_weights in weights_by_fold
        ]
