"""Jobs for the training export, a folder of passenger manifest CSV files with headers."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (
    BooleanType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
)

from tabpodium.functions.quoting import literal
from tabpodium.jobs.leaderboards import SCORE_COLUMNS
from tabpodium.operators.normalization import describe_schema
from tabpodium.operators.preparation import Recipe
from tabpodium.operators.profiling import find_columns_with_nulls
from tabpodium.plans.csv_run import import_csv, score_csv, train_from_csv
from tabpodium.plans.feature_table import write_features
from tabpodium.plans.training_run import TrainingRun
from tabpodium.sources import csv_files
from tabpodium.sources.files import resolve_output_folder
from tabpodium.sources.tables import write_table
from tabpodium.streaming.ingest import Ingest

# Manifest columns as (CSV header, declared type, table column name).
_COLUMNS = (
    ("PassengerNo", LongType(), "passenger_no"),
    ("Survived", IntegerType(), "survived"),
    ("TravelClass", IntegerType(), "travel_class"),
    ("FullName", StringType(), "full_name"),
    ("Sex", StringType(), "sex"),
    ("Age", DoubleType(), "age"),
    ("Siblings", IntegerType(), "siblings"),
    ("Ticket", StringType(), "ticket"),
    ("Fare", DoubleType(), "fare"),
    ("Cabin", StringType(), "cabin"),
    ("Home.Port", StringType(), "home_port"),
    ("DrillScore", DoubleType(), "drill_score"),
    ("Bags", IntegerType(), "bags"),
    ("Insured", BooleanType(), "insured"),
)
MANIFEST_SCHEMA = StructType(
    [StructField(header, dtype) for header, dtype, _ in _COLUMNS]
)
COLUMN_NAMES_BY_HEADER = {header: name for header, _, name in _COLUMNS}
# Feature columns, excluding those that identify an individual passenger.
PREDICTIVE_INPUTS = (
    "TravelClass Sex Age Siblings Fare Home.Port DrillScore Insured".split()
)


def manifest_types(spark: SparkSession, csv_folder: str) -> DataFrame:
    """Return each column's type, inferred from all of its values, and its conversion tag."""
    schema = csv_files.infer_schema(spark, csv_folder)
    return describe_schema(spark, schema).withColumnRenamed(
        "data_type", "inferred_type"
    )


def manifest_nulls(spark: SparkSession, csv_folder: str) -> DataFrame:
    """Report columns with empty or missing fields in one scan, skipping schema inference."""
    return find_columns_with_nulls(csv_files.read_fields(spark, csv_folder))


def load_manifests(
    spark: SparkSession, csv_folder: str, output: str | None = None
) -> DataFrame:
    """Write all records to a table, inferring the schema so no value is lost in a cast."""
    records = csv_files.read_csv(spark, csv_folder).withColumnsRenamed(
        COLUMN_NAMES_BY_HEADER
    )
    return write_table(records, resolve_output_folder(spark, output))


def check_manifests(
    spark: SparkSession, csv_folder: str, output: str | None = None
) -> DataFrame:
    """Load lines matching the declared schema, quarantine the rest, and return each status."""
    result = csv_files.load_checked(
        spark, csv_folder, MANIFEST_SCHEMA, resolve_output_folder(spark, output)
    )
    valid_df = result.records.selectExpr("source_file", "source_line", "'ok' AS status")
    return valid_df.unionByName(result.quarantine, allowMissingColumns=True)


def manifest_features(
    spark: SparkSession, csv_folder: str, output: str | None = None
) -> DataFrame:
    """Write a label and scaled feature vector per record, and return them in long format.

    All columns except the target are used as features, including the passenger number.
    """
    folder = resolve_output_folder(spark, output)
    records = import_csv(spark, csv_folder, f"{folder}/input")
    recipe = Recipe(
        "Survived", ids=["PassengerNo"], inputs=records.drop("Survived").columns
    )
    features = write_features(records, recipe, folder).feature_values()
    passenger_no_expr = "coalesce(try_cast(PassengerNo AS bigint), 0) AS passenger_no"
    return features.selectExpr(
        passenger_no_expr, "label", "slot", "feature", "feature_value"
    )


def manifest_leaderboard(
    spark: SparkSession, settings_path: str, csv_folder: str, output: str | None = None
) -> DataFrame:
    """Train each classifier listed in a settings file and return its test accuracy."""
    run = train_from_csv(spark, settings_path, csv_folder, output)
    return run.leaderboard().select(*SCORE_COLUMNS)


def run_reports(spark: SparkSession, run_folder: str) -> DataFrame:
    """Union a saved run's reports into one table, without rereading its input or refitting."""
    run = TrainingRun.load(spark, run_folder)
    stack_args = (
        "'null_count', double(null_values_count), 'null_percent', null_value_percent"
    )
    treated = run.treatments().filter("treatment IN ('log', 'exp')")
    reports = [
        run.nulls().selectExpr(
            f"stack(2, {stack_args}) AS (report, figure)", "column_name AS name"
        ),
        treated.selectExpr(
            "treatment AS report", "column_name AS name", "skew AS figure"
        ),
        run.minimum().selectExpr(
            "'minimum' AS report", "'all' AS name", "min_value AS figure"
        ),
        run.preview().selectExpr("'preview' AS report", "*"),
        run.leaderboard().selectExpr(
            "'leaderboard' AS report", "classifier AS name", "accuracy"
        ),
    ]
    combined = reduce(partial(DataFrame.unionByName, allowMissingColumns=True), reports)
    columns = ("report", "name", "preview_row", "figure", "prepared_value", "accuracy")
    return combined.fillna({"preview_row": 0}).select(*columns)


def manifest_run_reports(
    spark: SparkSession,
    settings_path: str,
    csv_folder: str,
    inputs: Sequence[str] = PREDICTIVE_INPUTS,
    treat_skew: bool = True,
    output: str | None = None,
) -> DataFrame:
    """Train a settings file's classifiers on ``inputs`` and return the saved run's reports."""
    run = train_from_csv(
        spark, settings_path, csv_folder, output, inputs=inputs, treat_skew=treat_skew
    )
    return run_reports(spark, run.folder)


def score_manifests(
    spark: SparkSession, run_folder: str, csv_folder: str, output: str | None = None
) -> DataFrame:
    """Score unlabelled manifests with a saved run's best model and write the predictions."""
    scorer = TrainingRun.load(spark, run_folder).scorer()
    scored = score_csv(scorer, csv_folder).withColumnsRenamed(COLUMN_NAMES_BY_HEADER)
    scored = scored.selectExpr(
        "* EXCEPT (predicted, probability)",
        f"{literal(scorer.classifier)} AS classifier",
        "predicted",
        "probability",
    )
    return write_table(scored, resolve_output_folder(spark, output))


def ingest_manifests(spark: SparkSession, csv_folder: str, output: str) -> Ingest:
    """Incrementally append new manifests, applying the declared schema and filling nulls."""
    job = Ingest(spark, output)
    records = csv_files.stream_csv(spark, csv_folder, MANIFEST_SCHEMA)
    job.catch_up(records.withColumnsRenamed(COLUMN_NAMES_BY_HEADER))
    return job
