"""Jobs that convert types, fill nulls and report the resulting information loss."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from tabpodium.operators import normalization
from tabpodium.sources.tables import read_table

# Manually assigned type tags for the questionnaires. "flag" has no converter, so it is a no-op.
QUESTIONNAIRE_TAGS = {
    "verdict": "string",
    "nights": "string",
    "q40": "int",
    "loyalty_points": "long",
    "tip": "long",
    "spend04": "double",
    "spare_score": "double",
    "wait_minutes": "float",
    "first_trip": "flag",
}


def column_type_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each questionnaire column's type tag, role and null count after filling by tag."""
    roles = {"response_id": "id", "verdict": "target"}
    return normalization.build_tag_report(
        read_table(spark, data_dir, "questionnaires"), roles
    )


def normalize_truncating(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill null strings and integers in the bookings, and truncate doubles to 32-bit integers."""
    return normalization.convert_by_type(read_table(spark, data_dir, "bookings"))


def normalize_lossless(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill missing passenger inputs without truncation, leaving null targets unchanged."""
    passengers = read_table(spark, data_dir, "passengers")
    return normalization.fill_missing_values(
        passengers, untouched=["passenger_id", "survived"]
    )


def normalize_by_tag_list(
    spark: SparkSession, data_dir: str, tags: Mapping[str, str] = QUESTIONNAIRE_TAGS
) -> DataFrame:
    """Cast and fill the listed questionnaire columns according to their type tags."""
    questionnaires = read_table(spark, data_dir, "questionnaires")
    return normalization.convert_by_tags(
        questionnaires.select("response_id", *tags), tags
    )


def normalization_loss_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count values per questionnaire column that would lose information to fills or truncation."""
    return normalization.count_lossy_conversions(
        read_table(spark, data_dir, "questionnaires")
    )
