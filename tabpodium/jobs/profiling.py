"""Data profiling jobs to run before training."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tabpodium.jobs.passenger_tables import SURVIVAL_RECIPE
from tabpodium.models.mllib import DEFAULT_TREE_BINS
from tabpodium.models.perceptron import weight_count
from tabpodium.operators import profiling, skew
from tabpodium.sources.tables import read_table

# Relative rank errors for approximate percentiles. At the coarse level, the 1st and 99th
# percentiles may equal the minimum and maximum, so clipping to them may have no effect.
ERROR_LEVELS = {"coarse": 0.25, "fine": 0.001}


def null_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the null count and percentage for each passenger column that contains nulls."""
    return profiling.find_columns_with_nulls(read_table(spark, data_dir, "passengers"))


def null_report_wide(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count nulls and NaNs in every questionnaire column, including columns with none."""
    return profiling.count_nulls(read_table(spark, data_dir, "questionnaires"))


def numeric_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the range, skewness and exact p01 and p99 of each numeric questionnaire input."""
    questionnaires = read_table(spark, data_dir, "questionnaires")
    return profiling.profile_numeric_columns(questionnaires.drop("response_id"))


def percentile_bounds_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate coarse and fine clipping bounds for each numeric passenger input in one scan."""
    inputs = SURVIVAL_RECIPE.select_inputs(read_table(spark, data_dir, "passengers"))
    return profiling.estimate_bounds(inputs, ERROR_LEVELS)


def distinct_counts_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each string column's cardinality and flag those above the default tree bin count."""
    passengers = read_table(spark, data_dir, "passengers")
    return profiling.estimate_string_cardinality(passengers, DEFAULT_TREE_BINS)


def negative_value_guard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each questionnaire input's minimum; negative values rule out unscaled naive Bayes."""
    questionnaires = read_table(spark, data_dir, "questionnaires")
    return profiling.check_negative_values(questionnaires.drop("response_id"))


def class_count_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each candidate target's class count, binary flag and perceptron weight count."""
    candidates = read_table(spark, data_dir, "passengers").drop("passenger_id")
    num_classes = col("classes")
    return profiling.count_classes(candidates).select(
        col("column_name").alias("target_column"),
        num_classes,
        (num_classes == 2).alias("binary_ok"),
        weight_count(len(candidates.columns) - 1, num_classes).alias("network_weights"),
    )


def skew_treatment_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the planned skew transform (log or exp), if any, for each numeric passenger input."""
    return skew.build_treatment_plan(
        SURVIVAL_RECIPE.select_inputs(read_table(spark, data_dir, "passengers"))
    )


def skew_treated_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clip non-missing values of skewed inputs to estimated bounds and apply the skew transform."""
    passengers = read_table(spark, data_dir, "passengers").drop("survived")
    return skew.compare_treated_values(
        passengers, ["passenger_id"], ERROR_LEVELS["fine"]
    )
