"""Random forests.

Trees grow level by level, so pruning a deep forest gives the equivalent shallower forest.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from tabpodium.concurrency import map_concurrently
from tabpodium.models import histogram_trees
from tabpodium.models.base import Model, Params
from tabpodium.models.binning import build_fit_specs
from tabpodium.models.ensembles import (
    RandomForestClassificationModel,
    RandomForestClassifier,
)
from tabpodium.models.mllib import DEFAULT_TREE_BINS, MLlibModel, TreeGrower
from tabpodium.models.predictors import make_voting_predictor
from tabpodium.models.stored_trees import (
    Tree,
    build_java_ensemble,
    read_trees,
    prune_to_depth,
)

# Minimum training rows for histogram training. With fewer, deep-level histograms are mostly zeros.
HISTOGRAM_ROWS = 100_000


class ForestTrainer(TreeGrower):
    """Random forest trainer."""

    estimator = RandomForestClassifier
    jobs_per_fit = 40
    values_per_task = 600_000

    def fit_together(
        self, grid: Sequence[Params], held_out_folds: Sequence[int | None]
    ) -> list[list[Model]] | None:
        """Fit a ``maxDepth`` grid once per fold at the largest depth, then prune to each depth."""
        if len(grid) == 1 or any(set(params) != {"maxDepth"} for params in grid):
            return None
        spark = self.folds.rows.sparkSession
        depths = [params["maxDepth"] for params in grid]

        def build_grid_models(trees: Sequence[Tree]) -> list[Model]:
            return map_concurrently(
                spark, lambda depth: self._cut(trees, depth), depths
            )

        return map_concurrently(
            spark, build_grid_models, self._forests(max(depths), held_out_folds)
        )

    def _forests(
        self, depth: int, held_out_folds: Sequence[int | None]
    ) -> list[list[Tree]]:
        """Fit one forest per held-out fold.

        On large datasets all folds share one pass per level, and random draws differ from MLlib's.
        """
        folds = self.folds
        spark = self.folds.rows.sparkSession
        features_per_node = math.ceil(math.sqrt(folds.width))
        num_bins = DEFAULT_TREE_BINS
        has_enough_rows = folds.training_size() >= HISTOGRAM_ROWS
        if has_enough_rows and histogram_trees.is_supported(
            folds, depth, num_bins, features_per_node
        ):
            bagging = histogram_trees.Bagging(
                self.estimator().getNumTrees(), features_per_node, self.seed
            )
            with self.permits:
                fit_specs = build_fit_specs(
                    folds, held_out_folds, [num_bins], self.seed
                )
                return histogram_trees.grow_trees(folds, fit_specs, depth, bagging)

        def fit_with_mllib(held_out_fold: int | None) -> list[Tree]:
            forest = self.run_estimator(
                self.training_rows(held_out_fold), {"maxDepth": depth}
            )
            return read_trees(spark, forest)

        return map_concurrently(spark, fit_with_mllib, held_out_folds)

    def _cut(self, trees: Sequence[Tree], depth: int) -> Model:
        trees = [prune_to_depth(tree, depth) for tree in trees]
        java_model = build_java_ensemble(
            self.folds.rows.sparkSession,
            RandomForestClassificationModel.__name__,
            trees,
            [1.0] * len(trees),
            {
                **self.fixed_params(),
                "impurity": "gini",
                "numTrees": len(trees),
                "maxDepth": depth,
            },
            numFeatures=self.folds.width,
            numClasses=max(self.folds.classes, 2),
        )
        return MLlibModel(
            RandomForestClassificationModel(java_model), make_voting_predictor(trees)
        )
