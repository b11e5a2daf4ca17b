"""Naive Bayes jobs that expose all parameters and scores for independent verification."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tabpodium.jobs.passenger_tables import (
    PASSENGER_SPLIT,
    CABIN_TYPE_RECIPE,
    SURVIVAL_RECIPE,
)
from tabpodium.models.base import Folds
from tabpodium.models.catalog import NAIVE_BAYES
from tabpodium.models.naive_bayes import (
    NaiveBayesTrainer,
    sum_by_class,
    build_parameter_table,
)
from tabpodium.models.tuning import cross_validate
from tabpodium.operators.preparation import Preparation
from tabpodium.plans.feature_table import write_features
from tabpodium.sources.files import resolve_output_folder
from tabpodium.sources.tables import checkpoint_rows, read_table, small_table

SMOOTHINGS = NAIVE_BAYES.choices["smoothing"]


def naive_bayes_parameters(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return survival log priors and log weights per smoothing value, fitted on all passengers."""
    passengers = read_table(spark, data_dir, "passengers")
    preparation = Preparation.fit(
        passengers, SURVIVAL_RECIPE, resolve_output_folder(spark, output)
    )
    class_sums = sum_by_class(
        preparation.transform(passengers, as_fitted=True), len(preparation.slots)
    )
    class_sums = checkpoint_rows(
        preparation.with_class_text(class_sums, "label", "class_value")
    )

    def compute_parameters(smoothing: float) -> DataFrame:
        parameters = build_parameter_table(
            class_sums, smoothing, preparation.features
        ).drop("class_rows")
        return parameters.select(lit(smoothing).alias("smoothing"), "*")

    return reduce(DataFrame.union, map(compute_parameters, SMOOTHINGS))


def naive_bayes_cv_scores(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Cross-validate smoothing values for predicting cabin type, with folds assigned by ID."""
    passengers = read_table(spark, data_dir, "passengers")
    preparation, features = write_features(passengers, CABIN_TYPE_RECIPE, output)
    features = features.selectExpr(
        "*", f"int(pmod(passenger_id, {PASSENGER_SPLIT.folds})) AS fold"
    )
    num_classes = preparation.classes
    num_features = len(preparation.slots)
    trainer = NaiveBayesTrainer(
        Folds.count(features, PASSENGER_SPLIT.folds, num_classes, num_features)
    )
    return small_table(
        spark,
        [
            (
                SMOOTHINGS[score.grid_point],
                score.fold,
                score.f1,
                score.mean_f1,
                score.best,
            )
            for score in cross_validate(trainer, NAIVE_BAYES.grid)
        ],
        "smoothing double, fold int, f1 double, mean_f1 double, best boolean",
    )
