"""Jobs for category indexing, feature preparation and train/test splits.

The ``prepare_*`` jobs write one label and one feature vector per row, and return the written data
in long format, one row per vector slot.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from tabpodium.jobs.passenger_tables import (
    PASSENGER_SPLIT,
    SURVIVAL_RECIPE,
    VERDICT_RECIPE,
    select_text_columns,
)
from tabpodium.operators.preparation import INDEX_SUFFIX, Preparation, Recipe
from tabpodium.operators.splitting import Split, compute_class_balance, write_sides
from tabpodium.operators.vocabulary import Vocabulary
from tabpodium.plans.feature_table import write_features, write_split_features
from tabpodium.sources.files import resolve_output_folder
from tabpodium.sources.tables import read_table, write_table

# Passenger columns used as prediction targets, from binary to high-cardinality.
TARGETS = ("survived", "travel_class", "cabin_type", "route_id")
# Passenger columns available before a cabin is assigned.
BOOKING_INPUTS = (
    "ticket",
    "fare",
    "residence",
    "balance",
    "age",
    "insured",
    "route_id",
    "port",
)
SLOT_COLUMNS = ("slot", "feature", "feature_value", "label")


def label_mapping(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return each target's class-to-label mapping. Labels are assigned by frequency, not value."""
    targets_df = read_table(spark, data_dir, "passengers").select(*TARGETS)
    return Vocabulary.fit(
        targets_df, resolve_output_folder(spark, output)
    ).entries.selectExpr(
        "column_name AS target_column",
        "category AS class_value",
        "double(category_index) AS label",
        "row_count",
    )


def category_mapping(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the frequency index of every passenger text column, including names and tickets."""
    output_dir = resolve_output_folder(spark, output)
    passengers = read_table(spark, data_dir, "passengers")
    vocabulary = Vocabulary.fit(
        select_text_columns(passengers), f"{output_dir}/vocabulary"
    )
    return write_table(vocabulary.entries, f"{output_dir}/mapping")


def index_text_inputs(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Encode the passenger text columns as frequency-ordered indexes."""
    passengers = read_table(spark, data_dir, "passengers")
    text_columns = sorted(select_text_columns(passengers).columns)
    vocabulary = Vocabulary.fit(
        passengers.select(*text_columns), resolve_output_folder(spark, output)
    )
    indexed_df = vocabulary.encode(
        passengers.select("passenger_id", *text_columns), as_fitted=True
    )
    return indexed_df.withColumnsRenamed(
        {name: name + INDEX_SUFFIX for name in text_columns}
    )


def feature_layout(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return the questionnaire feature vector layout, with each slot's scaling range."""
    questionnaires = read_table(spark, data_dir, "questionnaires")
    return Preparation.fit(
        questionnaires, VERDICT_RECIPE, resolve_output_folder(spark, output)
    ).layout()


def prepare_features(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Apply standard preprocessing to passengers: fill nulls, index text and scale to [0, 1]."""
    return _prepare(read_table(spark, data_dir, "passengers"), SURVIVAL_RECIPE, output)


def prepare_features_unscaled(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    target: str = "cabin_type",
    inputs: Sequence[str] = BOOKING_INPUTS,
) -> DataFrame:
    """Fill and index the selected passenger inputs without scaling, preserving negative values."""
    recipe = Recipe(target, ["passenger_id"], inputs, scale=False)
    return _prepare(read_table(spark, data_dir, "passengers"), recipe, output)


def prepare_features_skew_treated(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Apply standard preprocessing, clipping and transforming skewed columns before scaling."""
    recipe = replace(SURVIVAL_RECIPE, treat_skew=True)
    return _prepare(read_table(spark, data_dir, "passengers"), recipe, output)


def prepare_wide_table(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Apply standard preprocessing to questionnaires; date columns are reported and excluded."""
    return _prepare(
        read_table(spark, data_dir, "questionnaires"), VERDICT_RECIPE, output
    )


def prepare_fit_on_train(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Transform the labelled passengers with preprocessing fitted on the training split only."""
    labelled_df = read_table(spark, data_dir, "passengers").filter(
        "survived IS NOT NULL"
    )
    features_df = write_split_features(
        labelled_df, SURVIVAL_RECIPE, PASSENGER_SPLIT, output
    ).feature_values()
    return features_df.select(
        "passenger_id", "feature", "feature_value", "label", "side"
    )


def prepare_preview(
    spark: SparkSession, data_dir: str, output: str | None = None, num_rows: int = 5
) -> DataFrame:
    """Preview features for the lowest passenger ids, with preprocessing fitted on all passengers.

    Only the fitted preprocessing is saved, which avoids a pass to write the feature table.
    """
    passengers = read_table(spark, data_dir, "passengers")
    preparation = Preparation.fit(
        passengers, SURVIVAL_RECIPE, resolve_output_folder(spark, output)
    )
    preview_df = preparation.transform(
        passengers.orderBy("passenger_id").limit(num_rows)
    )
    return preparation.feature_values(preview_df).select("passenger_id", *SLOT_COLUMNS)


def split_random(
    spark: SparkSession, data_dir: str, output: str | None = None, seed: int = 42
) -> DataFrame:
    """Write a random train/test split of the questionnaires, which have no unique key."""
    split_df = Split(seed=seed).assign(read_table(spark, data_dir, "questionnaires"))
    stored_df = write_sides(split_df, resolve_output_folder(spark, output))
    return stored_df.select("response_id", "verdict", "side", "fold")


def split_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each passenger a train/test split and fold, determined only by the id."""
    return PASSENGER_SPLIT.assign(
        read_table(spark, data_dir, "passengers").select("passenger_id")
    )


def cv_fold_class_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count cabin types in each fold and in the test split to reveal missing classes."""
    return compute_class_balance(
        read_table(spark, data_dir, "passengers"), "cabin_type", PASSENGER_SPLIT
    )


def _prepare(df: DataFrame, recipe: Recipe, output: str | None) -> DataFrame:
    features_df = write_features(df, recipe, output).feature_values()
    return features_df.select(*recipe.ids, *SLOT_COLUMNS)
