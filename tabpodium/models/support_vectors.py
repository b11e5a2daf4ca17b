"""Linear support vector machines."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.ml.classification import LinearSVC, LinearSVCModel
from pyspark.ml.linalg import DenseVector

from tabpodium.models import joint_logistic
from tabpodium.models.base import Model, Params
from tabpodium.models.mllib import MLlibModel, MLlibTrainer
from tabpodium.sources.files import make_unique_name


class SupportVectorTrainer(MLlibTrainer):
    """Trainer for a linear support vector machine."""

    estimator = LinearSVC
    binary_only = True
    needs_layout = False
    jobs_per_fit = 35

    def fit_together(
        self, grid: Sequence[Params], left_out: Sequence[int | None]
    ) -> list[list[Model]] | None:
        """Fit all folds and penalties jointly, sharing passes over the data.

        Grid points with a lower iteration limit reuse intermediate weights from the longer run.
        """
        if not joint_logistic.is_supported(self.folds, grid):
            return None
        with self.permits:
            fits = joint_logistic.fit_regressions(
                self.folds, grid, left_out, [1], hinge=True
            )
        return [
            [MLlibModel(_build_model(weights[0])) for weights in fold_fits]
            for fold_fits in fits
        ]


def _build_model(weights: np.ndarray) -> LinearSVCModel:
    """Build a ``LinearSVCModel`` from ``weights``, whose last element is the intercept.

    The constructor is only available through MLlib's Java API.
    """
    java_model = LinearSVCModel._new_java_obj(
        "org.apache.spark.ml.classification.LinearSVCModel",
        make_unique_name("support_vectors"),
        DenseVector(weights[:-1]),
        float(weights[-1]),
    )
    return LinearSVCModel(java_model)
