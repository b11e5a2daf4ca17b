"""Jobs that score new bookings with saved models and retrain on their reported outcomes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from tabpodium.jobs.leaderboards import train_on_passengers
from tabpodium.jobs.passenger_tables import (
    BOOKINGS_AND_OUTCOMES,
    PASSENGER_SPLIT,
    DEPLOYED_SMOOTHING,
    DESCRIPTIVE_COLUMNS,
    SURVIVAL_RECIPE,
)
from tabpodium.models.catalog import DECISION_TREE, LOGISTIC_REGRESSION, RANDOM_FOREST
from tabpodium.operators.feeds import tally_predictions, with_accuracy
from tabpodium.operators.input_check import check_inputs
from tabpodium.operators.preparation import Preparation
from tabpodium.plans.retraining import compare_training_tables, upsert_training_table
from tabpodium.plans.scoring import Scorer, fit_naive_bayes
from tabpodium.sources.files import resolve_output_folder
from tabpodium.sources.tables import read_table, write_table


def booking_input_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing values, unseen categories and out-of-range numbers per booking input column."""
    bookings = read_table(spark, data_dir, "bookings").select(*DESCRIPTIVE_COLUMNS)
    return check_inputs(bookings, read_table(spark, data_dir, "passengers"))


def prepare_bookings(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Apply the training table's saved preprocessing to each passenger's latest booking."""
    output_dir = resolve_output_folder(spark, output)
    Preparation.fit(
        read_table(spark, data_dir, "passengers"), SURVIVAL_RECIPE, output_dir
    )
    preparation = Preparation.load(spark, output_dir)
    features_df = preparation.feature_values(
        preparation.transform(_read_latest_bookings(spark, data_dir))
    )
    return features_df.select("passenger_id", "slot", "feature", "feature_value")


def naive_bayes_score_bookings(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write survival predictions for the bookings, using naive Bayes fitted on all passengers."""
    output_dir = resolve_output_folder(spark, output)
    scorer = deployed_naive_bayes(spark, data_dir, f"{output_dir}/scorer")
    scored_df = scorer.score(
        _read_latest_bookings(spark, data_dir), ["passenger_id", "message_id"]
    )
    scored_df = scored_df.withColumn("predicted", col("predicted").cast("int"))
    return write_table(scored_df, f"{output_dir}/predictions")


def best_model_score_bookings(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Save and reload the leaderboard's best model, then write its predictions for the bookings."""
    output_dir = resolve_output_folder(spark, output)
    classifiers = [LOGISTIC_REGRESSION, DECISION_TREE, RANDOM_FOREST]
    run = train_on_passengers(
        spark, data_dir, SURVIVAL_RECIPE, classifiers, f"{output_dir}/run"
    )
    run.scorer().save(f"{output_dir}/scorer")
    best_scorer = Scorer.load(spark, f"{output_dir}/scorer")
    id_columns = ["passenger_id", "message_id"]
    scored_df = best_scorer.score(
        _read_latest_bookings(spark, data_dir), id_columns
    ).select(
        *id_columns,
        lit(best_scorer.classifier).alias("classifier"),
        "predicted",
        "probability",
    )
    return write_table(scored_df, f"{output_dir}/predictions")


def accuracy_by_route(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Compute the deployed naive Bayes model's accuracy per route against reported outcomes."""
    scorer = deployed_naive_bayes(spark, data_dir, resolve_output_folder(spark, output))
    scored_df = scorer.score(
        _read_latest_bookings(spark, data_dir), ["passenger_id", "route_id"]
    )
    outcomes = read_table(spark, data_dir, "outcomes")
    labelled_df = BOOKINGS_AND_OUTCOMES.with_labels(scored_df, outcomes, "left")
    return with_accuracy(tally_predictions(labelled_df, ["route_id"], "survived"))


def training_table_upsert(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Upsert corrected and newly labelled bookings into a stored copy of the training table."""
    return upsert_training_table(
        read_table(spark, data_dir, "passengers"),
        read_table(spark, data_dir, "bookings"),
        read_table(spark, data_dir, "outcomes"),
        BOOKINGS_AND_OUTCOMES,
        resolve_output_folder(spark, output),
    )


def retrain_with_outcomes(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Compare accuracy before and after adding newly labelled bookings, on their holdout split.

    Both the ``before`` and ``after`` models are saved in the output directory.
    """
    output_dir = resolve_output_folder(spark, output)
    passengers = read_table(spark, data_dir, "passengers")
    new_rows_df = BOOKINGS_AND_OUTCOMES.new_training_rows(
        passengers,
        read_table(spark, data_dir, "bookings"),
        read_table(spark, data_dir, "outcomes"),
    )
    new_rows_df = write_table(
        PASSENGER_SPLIT.assign(new_rows_df), f"{output_dir}/new_rows"
    )
    combined_df = passengers.union(
        new_rows_df.filter("side = 'train'").select(*passengers.columns)
    )
    metrics_df = compare_training_tables(
        {"before": passengers, "after": combined_df},
        new_rows_df.filter("side = 'test'"),
        SURVIVAL_RECIPE,
        LOGISTIC_REGRESSION,
        PASSENGER_SPLIT,
        output_dir,
    )
    return metrics_df.selectExpr(
        "model_name",
        f"{passengers.count()}L AS old_rows",
        f"{new_rows_df.count()}L AS new_rows",
        "total_rows AS test_rows",
        "accuracy",
    )


def deployed_naive_bayes(spark: SparkSession, data_dir: str, model_dir: str) -> Scorer:
    """Load the naive Bayes survival model, or fit it on all passengers if none is saved."""
    if Scorer.is_saved(spark, model_dir):
        return Scorer.load(spark, model_dir)
    passengers = read_table(spark, data_dir, "passengers")
    return fit_naive_bayes(passengers, SURVIVAL_RECIPE, DEPLOYED_SMOOTHING, model_dir)


def _read_latest_bookings(spark: SparkSession, data_dir: str) -> DataFrame:
    return BOOKINGS_AND_OUTCOMES.newest_records(read_table(spark, data_dir, "bookings"))
