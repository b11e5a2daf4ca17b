"""Grid search by cross-validated weighted F1.

This follows the same procedure as MLlib's ``CrossValidator``, which fits each grid point
independently and processes folds sequentially. Here a trainer may share one fit across grid
points, folds run concurrently, one pass over a fold scores the whole grid, and per-fold scores are
retained. On large datasets a trainer may also fit all its models jointly with shared data passes.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field
from statistics import fmean
from typing import NamedTuple

from pyspark.sql import DataFrame

from tabpodium.concurrency import map_concurrently, run_concurrently
from tabpodium.functions.quoting import array
from tabpodium.models.base import Model, Params, Trainer
from tabpodium.models.predictors import count_confusion_pairs
from tabpodium.operators.metrics import compute_overall_metrics

# Mean scores within this tolerance are tied; ties go to the earlier grid point.
TIE_TOLERANCE = 1e-12

FOLD_SCORE_SCHEMA = "grid_point int, fold int, fold_rows bigint, f1 double, mean_f1 double, best boolean"


class FoldScore(NamedTuple):
    """The validation score of one grid point on one held-out fold."""

    grid_point: int
    fold: int
    fold_rows: int
    f1: float | None
    mean_f1: float | None
    best: bool


@dataclass(frozen=True)
class TuningResult:
    """The best model fitted on all folds, with its parameters and the cross-validation scores."""

    model: Model
    params: Params
    scores: Sequence[FoldScore]


@dataclass
class _FittedGrid(Trainer):
    """Trainer that returns the already fitted models of one grid, keyed by held-out fold."""

    models: dict[int | None, list[Model]] = field(default_factory=dict)

    one_fit_per_grid = True

    def fit_grid(
        self, grid: Sequence[Params], without: int | None = None
    ) -> list[Model]:
        return self.models[without]


def tune(trainer: Trainer, grid: Sequence[Params]) -> TuningResult:
    """Select the grid point with the best mean F1 and refit it on all folds.

    A single-point grid is fitted without cross-validation.
    """
    folds = trainer.folds
    usable = [
        fold
        for fold, size in enumerate(folds.sizes)
        if size and folds.training_size(fold)
    ]
    left_out = [None, *usable] if len(grid) > 1 else [None]
    if folds.are_large and (models := trainer.fit_together(grid, left_out)):
        trainer = _FittedGrid(folds, models=dict(zip(left_out, models, strict=True)))
    if len(grid) == 1:
        return TuningResult(trainer.fit_grid(grid)[0], grid[0], [])
    # If one fit covers the whole grid, the refit can run concurrently with cross-validation.
    scores, refits = run_concurrently(
        trainer.folds.rows.sparkSession,
        lambda: cross_validate(trainer, grid),
        lambda: trainer.fit_grid(grid) if trainer.one_fit_per_grid else None,
    )
    best_index = next(score.grid_point for score in scores if score.best)
    model = refits[best_index] if refits else trainer.fit_grid([grid[best_index]])[0]
    return TuningResult(model, grid[best_index], scores)


def cross_validate(trainer: Trainer, grid: Sequence[Params]) -> list[FoldScore]:
    """Score every grid point on every fold.

    F1 is None for folds whose training or validation set is empty.
    """
    sizes = trainer.folds.sizes
    f1_by_fold = map_concurrently(
        trainer.folds.rows.sparkSession,
        lambda fold: _score_fold(trainer, grid, fold),
        range(len(sizes)),
    )
    scores = [f1 for f1 in f1_by_fold if f1]
    means = [
        fmean(f1[point] for f1 in scores) if scores else None
        for point in range(len(grid))
    ]
    best_index = next(
        p
        for p, mean in enumerate(means)
        if not scores or mean >= max(means) - TIE_TOLERANCE
    )
    return [
        FoldScore(point, fold, sizes[fold], f1.get(point), mean, point == best_index)
        for point, mean in enumerate(means)
        for fold, f1 in enumerate(f1_by_fold)
    ]


def _score_fold(
    trainer: Trainer, grid: Sequence[Params], fold: int
) -> dict[int, float]:
    folds = trainer.folds
    if not (folds.sizes[fold] and folds.training_size(without=fold)):
        return {}
    validation_df = folds.held_out(fold)
    models = trainer.fit_grid(grid, without=fold)
    if folds.are_large and all(predictors := [model.predictor for model in models]):
        metrics_df = compute_overall_metrics(
            count_confusion_pairs(validation_df, predictors),
            by=["point"],
            weight="pairs",
        )
    else:
        metrics_df = compute_overall_metrics(
            _predict_grid(validation_df, models), by=["point"]
        )
    return dict(metrics_df.select("point", "weighted_f1").collect())


def _predict_grid(df: DataFrame, models: Sequence[Model]) -> DataFrame:
    columns: list[str] = []
    for point, model in enumerate(models):
        predictions_df = model.transform(df)
        df = predictions_df.selectExpr(
            "label", "features", *columns, f"prediction AS point{point}"
        )
        columns.append(f"point{point}")
    return df.selectExpr(
        "label", f"posexplode({array(columns)}) AS (point, prediction)"
    )
