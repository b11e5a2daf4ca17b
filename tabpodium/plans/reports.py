"""Summary reports on a run's input data, stored as Spark-readable JSON files."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.types import StructType

from tabpodium.plans.training_set import TrainingSet
from tabpodium.sources import files
from tabpodium.sources.tables import small_table

PREVIEW_ROWS = 5

REPORT_SCHEMAS = {
    "nulls": "column_name string, null_values_count bigint, null_value_percent double",
    "treatments": """column_name string, skew double, lower_bound double, upper_bound double,
        treatment string""",
    "minimum": "column_name string, min_value double",
    "preview": "preview_row int, name string, prepared_value double",
}


def has_reports(spark: SparkSession, folder: str) -> bool:
    """Return whether all reports exist in the run folder."""
    return all(
        files.exists(spark, _report_path(folder, name)) for name in REPORT_SCHEMAS
    )


def store_reports(
    training_set: TrainingSet, null_stats: Sequence[Row], folder: str
) -> None:
    """Write any missing reports. Their size depends only on the columns, not the row count."""
    preparation = training_set.preparation
    numeric_slots = [
        s for s in preparation.slots if not s.is_text and s.min_value is not None
    ]
    min_slots = sorted(numeric_slots, key=lambda slot: slot.min_value)[:1]
    reports: dict[str, Iterable[Sequence]] = {
        "nulls": null_stats,
        "treatments": preparation.treatments().collect(),
        "minimum": [(slot.column, slot.min_value) for slot in min_slots],
        "preview": [
            (row_number, name, value)
            for row_number, row in enumerate(
                training_set.preview(PREVIEW_ROWS).collect(), start=1
            )
            for name, value in zip(
                ["label", *preparation.features], [row.label, *row.features]
            )
        ],
    }
    for name, rows in reports.items():
        columns, path = StructType.fromDDL(REPORT_SCHEMAS[name]).names, _report_path(
            folder, name
        )
        if not files.exists(preparation.spark, path):
            files.publish_document(
                preparation.spark, path, [dict(zip(columns, r)) for r in rows]
            )


def read_report(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the named report from the run folder."""
    rows = files.read_document(spark, _report_path(folder, name))
    return small_table(spark, [row.values() for row in rows], REPORT_SCHEMAS[name])


def _report_path(folder: str, name: str) -> str:
    return f"{folder}/reports/{name}.json"
