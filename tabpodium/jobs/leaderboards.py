"""End-to-end training jobs: preprocess, split 70/30, tune by 4-fold CV on F1, and evaluate.

Each run persists its models, grid scores and diagnostics; load them with ``TrainingRun.load``.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tabpodium.concurrency import map_concurrently
from tabpodium.jobs.passenger_tables import (
    PASSENGER_SPLIT,
    ROW_SPLIT,
    CABIN_TYPE_RECIPE,
    SURVIVAL_RECIPE,
    VERDICT_RECIPE,
)
from tabpodium.models.catalog import (
    DECISION_TREE,
    LINEAR_SVC,
    LOGISTIC_REGRESSION,
    NAIVE_BAYES,
    PERCEPTRON,
    RANDOM_FOREST,
    STANDARD_CLASSIFIERS,
    Classifier,
)
from tabpodium.operators.preparation import Recipe
from tabpodium.plans.training_run import TrainingRun, run_leaderboard
from tabpodium.sources.files import resolve_output_folder
from tabpodium.sources.tables import read_table

SCORE_COLUMNS = ("classifier", "result", "accuracy", "total_rows", "test_rows")
# Classifiers that are sensitive to feature distributions; trees depend only on value order.
LINEAR_CLASSIFIERS = (LOGISTIC_REGRESSION, LINEAR_SVC, NAIVE_BAYES)


def train_on_passengers(
    spark: SparkSession,
    data_dir: str,
    recipe: Recipe,
    classifiers: Sequence[Classifier],
    output: str | None = None,
) -> TrainingRun:
    """Train classifiers on the passengers table, split by ID, and return the completed run."""
    passengers = read_table(spark, data_dir, "passengers")
    return run_leaderboard(passengers, recipe, classifiers, PASSENGER_SPLIT, output)


def leaderboard_multiclass(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Build the cabin type leaderboard, skipping the two binary-only classifiers."""
    run = train_on_passengers(
        spark, data_dir, CABIN_TYPE_RECIPE, STANDARD_CLASSIFIERS, output
    )
    return run.leaderboard().select(*SCORE_COLUMNS, "classes", "trained")


def leaderboard_unscaled(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Build the survival leaderboard without scaling; negative features rule out naive Bayes."""
    classifiers = [LOGISTIC_REGRESSION, NAIVE_BAYES, DECISION_TREE]
    run = train_on_passengers(
        spark, data_dir, replace(SURVIVAL_RECIPE, scale=False), classifiers, output
    )
    return run.leaderboard().select(*SCORE_COLUMNS, "trained")


def leaderboard_skew_treated(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Compare linear classifiers with and without outlier treatment on the same split."""
    return _compare_recipe_option(
        spark, data_dir, output, option="treat_skew", column="treated"
    )


def leaderboard_fractions_kept(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Compare linear classifiers with and without truncating doubles on the same split."""
    return _compare_recipe_option(
        spark, data_dir, output, option="keep_fractions", column="fractions_kept"
    )


def leaderboard_wide_table(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Build the verdict leaderboard on questionnaires, which have mixed types and duplicates."""
    questionnaires = read_table(spark, data_dir, "questionnaires")
    classifiers = [LOGISTIC_REGRESSION, RANDOM_FOREST, PERCEPTRON]
    run = run_leaderboard(
        questionnaires, VERDICT_RECIPE, classifiers, ROW_SPLIT, output
    )
    return run.leaderboard().select(*SCORE_COLUMNS, "width", "classes")


def leaderboard_leak_free(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Evaluate all classifiers on labelled passengers with no leakage from the test set."""
    labelled = read_table(spark, data_dir, "passengers").filter("survived IS NOT NULL")
    run = run_leaderboard(
        labelled,
        SURVIVAL_RECIPE,
        split=PASSENGER_SPLIT,
        folder=output,
        fit_on_train=True,
    )
    return run.leaderboard().select(*SCORE_COLUMNS, "weighted_f1")


def leaderboard_resume(
    spark: SparkSession, data_dir: str, output: str | None = None, per_attempt: int = 2
) -> DataFrame:
    """Build a leaderboard over several attempts, each resuming from persisted state only.

    Each attempt trains at most ``per_attempt`` classifiers; the final one finds none remaining.
    """
    passengers = read_table(spark, data_dir, "passengers")
    folder = resolve_output_folder(spark, output)
    classifiers = [NAIVE_BAYES, DECISION_TREE, LOGISTIC_REGRESSION, RANDOM_FOREST]
    while True:
        run = TrainingRun.start(passengers, SURVIVAL_RECIPE, PASSENGER_SPLIT, folder)
        if not run.train(classifiers, at_most=per_attempt):
            return run.leaderboard().select(*SCORE_COLUMNS, "attempt")


def cv_grid_scores(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return survival F1 scores for each grid point and fold, flagging the best grid points."""
    tunable = [
        classifier for classifier in STANDARD_CLASSIFIERS if len(classifier.grid) > 1
    ]
    run = train_on_passengers(spark, data_dir, SURVIVAL_RECIPE, tunable, output)
    return run.grid_scores().drop("params")


def _compare_recipe_option(
    spark: SparkSession, data_dir: str, output: str | None, option: str, column: str
) -> DataFrame:
    """Union the leaderboards with a recipe option off and on; ``column`` holds the setting."""
    folder = resolve_output_folder(spark, output)

    def build_leaderboard(enabled: bool) -> DataFrame:
        recipe = replace(SURVIVAL_RECIPE, **{option: enabled})
        run_folder = f"{folder}/{option}-{'on' if enabled else 'off'}"
        run = train_on_passengers(
            spark, data_dir, recipe, LINEAR_CLASSIFIERS, run_folder
        )
        return run.leaderboard().select(lit(enabled).alias(column), *SCORE_COLUMNS)

    disabled_df, enabled_df = map_concurrently(spark, build_leaderboard, [False, True])
    return disabled_df.union(enabled_df)
