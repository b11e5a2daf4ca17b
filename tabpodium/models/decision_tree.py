"""Single decision trees."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.classification import (
    DecisionTreeClassificationModel,
    DecisionTreeClassifier,
)

from tabpodium.models import histogram_trees
from tabpodium.models.base import Model, Params
from tabpodium.models.binning import build_fit_specs
from tabpodium.models.mllib import MLlibModel, TreeGrower
from tabpodium.models.predictors import make_voting_predictor
from tabpodium.models.stored_trees import Tree, build_java_ensemble, prune_to_depth


class TreeTrainer(TreeGrower):
    """Trainer for a decision tree that also outputs each row's ``leaf`` index."""

    estimator = DecisionTreeClassifier
    jobs_per_fit = 8
    values_per_task = 2_000_000

    def fixed_params(self) -> Params:
        """Return the seed and the leaf index column name."""
        return {**super().fixed_params(), "leafCol": "leaf"}

    def fit_together(
        self, grid: Sequence[Params], held_out_folds: Sequence[int | None]
    ) -> list[list[Model]] | None:
        """Fit all points and folds of a ``maxBins`` grid in one pass per tree level."""
        if any(set(params) != {"maxBins"} for params in grid):
            return None
        folds = self.folds
        depth = self.estimator().getMaxDepth()
        bin_counts = [params["maxBins"] for params in grid]
        if not all(
            histogram_trees.is_supported(folds, depth, bins, folds.width)
            for bins in bin_counts
        ):
            return None
        with self.permits:
            fit_specs = build_fit_specs(folds, held_out_folds, bin_counts, self.seed)
            trees_by_fit = histogram_trees.grow_trees(folds, fit_specs, depth)
        trees = [prune_to_depth(tree, depth) for (tree,) in trees_by_fit]
        # Wrap the trees in one forest to transfer them all to the JVM in a single step.
        forest = build_java_ensemble(
            folds.rows.sparkSession,
            "RandomForestClassificationModel",
            trees,
            [1.0] * len(fit_specs),
            {"impurity": "gini"},
            numFeatures=folds.width,
            numClasses=max(folds.classes, 2),
        )
        model_tree_pairs = zip(
            map(DecisionTreeClassificationModel, forest.trees()), trees
        )
        return [
            [self._with_params(*next(model_tree_pairs), params) for params in grid]
            for _ in held_out_folds
        ]

    def _with_params(
        self, model: DecisionTreeClassificationModel, tree: Tree, params: Params
    ) -> Model:
        for name, value in {**self.fixed_params(), **params}.items():
            model.set(model.getParam(name), value)
        return MLlibModel(model, make_voting_predictor([tree]))
