"""Logistic regression."""

from __future__ import annotations

import math
from collections.abc import Collection, Sequence

import numpy as np
from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.linalg import DenseMatrix, DenseVector
from pyspark.sql import DataFrame

from tabpodium.concurrency import run_concurrently
from tabpodium.models import joint_logistic
from tabpodium.models.base import Folds, Model, Params
from tabpodium.models.mllib import MLlibModel, MLlibTrainer
from tabpodium.sources.files import make_unique_name
from tabpodium.sources.tables import small_table

LOSS_SCHEMA = "iteration int, loss double, baseline_loss double"


class LogisticTrainer(MLlibTrainer):
    """Trains binary or multinomial logistic regression, depending on the number of classes."""

    estimator = LogisticRegression
    needs_layout = False
    jobs_per_fit = 25

    def fit_grid(
        self, grid: Sequence[Params], without: int | None = None
    ) -> list[Model]:
        """Fit the grid, starting with the lowest and highest ``maxIter`` if nothing else varies.

        If the latter converges early, its model is reused for every limit that it did not exceed.
        """
        max_iters = [params.get("maxIter") for params in grid]
        if list(grid) != [{**grid[0], "maxIter": max_iter} for max_iter in max_iters]:
            return super().fit_grid(grid, without)

        def fit_max_iters(iteration_limits: Collection[int]) -> dict[int, Model]:
            subgrid = [
                {**grid[0], "maxIter": max_iter} for max_iter in iteration_limits
            ]
            return dict(
                zip(iteration_limits, MLlibTrainer.fit_grid(self, subgrid, without))
            )

        models = fit_max_iters({min(max_iters), max(max_iters)})
        max_iter_model = models[max(max_iters)]
        total_iterations = max_iter_model.fitted.summary.totalIterations
        models |= fit_max_iters(
            {max_iter for max_iter in max_iters if max_iter < total_iterations}
            - models.keys()
        )
        return [models.get(max_iter, max_iter_model) for max_iter in max_iters]

    def fit_together(
        self, grid: Sequence[Params], left_out: Sequence[int | None]
    ) -> list[list[Model]] | None:
        """Fit all folds in shared passes, using intermediate weights for lower iteration limits."""
        if not joint_logistic.is_supported(self.folds, grid):
            return None
        targets = [1] if self.folds.classes <= 2 else None
        with self.permits:
            weights_by_fold = joint_logistic.fit_regressions(
                self.folds, grid, left_out, targets
            )
        return [
            [MLlibModel(_build_model(weights)) for weights in fold_weights]
            for fold_weights in weights_by_fold
        ]

    def run_estimator(self, df: DataFrame, params: Params) -> LogisticRegressionModel:
        """Run the estimator, clearing the label metadata for binary fits.

        If the metadata declared two classes but only the first occurred in the data, the model
        would predict the second.
        """
        if self.folds.classes <= 2 and params.get("family") != "multinomial":
            df = df.withMetadata("label", {})
        return super().run_estimator(df, params)


def compute_loss_history(folds: Folds, max_iter: int) -> DataFrame:
    """Fit an unregularised model on all folds and return the mean log loss after each iteration.

    Optimisation starts from the class priors, whose loss is their entropy. After convergence, the
    final loss is repeated up to the iteration limit.
    """
    spark = folds.rows.sparkSession
    trainer = LogisticTrainer(folds)
    train_df = trainer.training_rows()
    num_rows = folds.training_size()
    model, class_counts = run_concurrently(
        spark,
        lambda: trainer.run_estimator(train_df, {"maxIter": max_iter}),
        lambda: [count for _, count in train_df.groupBy("label").count().collect()],
    )
    baseline_loss = math.fsum(
        count / num_rows * math.log(num_rows / count) for count in class_counts
    )
    losses = [baseline_loss, *model.summary.objectiveHistory[1:]]
    losses += losses[-1:] * (max_iter + 1 - len(losses))
    history = [
        (iteration, loss, baseline_loss) for iteration, loss in enumerate(losses)
    ]
    return small_table(spark, history, LOSS_SCHEMA)


def _build_model(weights: np.ndarray) -> LogisticRegressionModel:
    """Build an MLlib model from a weight matrix, centring multinomial intercepts as MLlib does.

    The constructor is only available through the Java API.
    """
    coefficients = weights[:, :-1]
    intercepts = weights[:, -1]
    is_multinomial = len(weights) > 1
    if is_multinomial and np.isfinite(intercepts).all():
        intercepts = intercepts - intercepts.mean()
    java_model = LogisticRegressionModel._new_java_obj(
        "org.apache.spark.ml.classification.LogisticRegressionModel",
        make_unique_name("logistic"),
        DenseMatrix(*coefficients.shape, coefficients.ravel(), isTransposed=True),
        DenseVector(intercepts),
        max(len(weights), 2),
        is_multinomial,
    )
    return LogisticRegressionModel(java_model)
