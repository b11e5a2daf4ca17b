"""Tests for caching and scoring folds during grid search on large datasets."""

import numpy as np
import pytest

from tabpodium.functions.vectors import for_mllib
from tabpodium.models import base, catalog, forest, tuning
from tabpodium.models.blocks import kept
from tabpodium.models.linear import LinearModel


@pytest.mark.parametrize(
    "classifier, classes",
    [
        (catalog.NAIVE_BAYES, 3),
        (catalog.DECISION_TREE, 3),
        (catalog.RANDOM_FOREST.trying(maxDepth=[2, 5]), 3),
        (catalog.BOOSTED_TREES.trying(maxIter=[1, 3]), 2),
    ],
)
def test_large_fold_batch_scoring_matches_row_scoring(
    spark, monkeypatch, classifier, classes
):
    df = spark.range(0, 2000, 1, 1).selectExpr(
        f"double(int(2 + sin(id) + (id % 7) / 7 + cos(id * id) / 2) % {classes}) AS label",
        "array(1 + sin(id), id % 7, if(label = 0, id % 3, 0), 1) AS features",
        "int(id DIV 1000) AS fold",
    )
    folds = base.Folds(for_mllib(df), [1000, 1000], classes, 4)
    grid = classifier.grid
    monkeypatch.setattr(forest, "HISTOGRAM_ROWS", 0)
    trainer = classifier.trainer(folds)
    (models,) = trainer.fit_together(grid, [0]) or [trainer.fit_grid(grid, without=0)]
    fitted_grid = tuning._FittedGrid(folds, models={0: models})
    expected = tuning._score_fold(fitted_grid, grid, 0)
    monkeypatch.setattr(base, "LARGE_VALUES", 0)
    monkeypatch.setattr(
        type(models[0]), "transform", lambda *_: pytest.fail("scored row by row")
    )
    assert tuning._score_fold(fitted_grid, grid, 0) == expected
    assert len(expected) == len(grid)


def test_ties_resolve_to_lowest_label_even_when_all_scores_are_negative_infinity():
    model = LinearModel(
        [1.0, 4.0], [0.0, 0.0], [[-np.inf, -np.inf], [-np.inf, -1.0]], True
    )
    assert model.predictor(np.array([[0.0, 1.0, 0.0], [0.0, 0.0, 1.0]])).tolist() == [
        1,
        1,
        4,
    ]


def test_cached_blocks_avoid_double_serialization_and_can_spill_to_disk(spark):
    with kept(spark.sparkContext.parallelize([np.zeros(10)], 1)) as blocks:
        storage_level = blocks.getStorageLevel()
    assert (
        storage_level.deserialized and storage_level.useMemory and storage_level.useDisk
    )
