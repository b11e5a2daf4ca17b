"""Streaming data profiling jobs."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from tabpodium.concurrency import run_concurrently
from tabpodium.functions.quoting import quoted
from tabpodium.operators.profiling import (
    cleaned_numeric_exprs,
    summarise_distributions,
    count_nulls,
)
from tabpodium.operators.vocabulary import count_categories, rank_categories
from tabpodium.sources.files import resolve_output_folder
from tabpodium.sources.versioned_table import VersionedTable
from tabpodium.streaming.job import StreamJob, build_snapshot_writer


@dataclass
class NullReport(StreamJob):
    """Count nulls per column, grouped by the ``period`` column, such as a date."""

    period: str

    def __post_init__(self) -> None:
        self._report = VersionedTable(self.spark, f"{self.folder}/report")

    def writer(self, records: DataFrame) -> DataStreamWriter:
        """Build a snapshot writer that keeps one state row of counters per period."""
        report = count_nulls(records, by=[self.period]).filter("null_values_count > 0")
        return build_snapshot_writer(report.drop("nan_count"), self._report)

    def result(self) -> DataFrame:
        """Return the null count and percentage for each period and column containing nulls."""
        return self._report.read()


@dataclass
class NumericProfile(StreamJob):
    """Track the range and skewness of cleaned numeric columns, deduplicating on ``message_key``."""

    message_key: str

    has_large_state = True

    def __post_init__(self) -> None:
        self._profile = VersionedTable(self.spark, f"{self.folder}/profile")

    def writer(self, records: DataFrame) -> DataStreamWriter:
        """Build a snapshot writer whose state holds deduplication keys and per-column moments."""
        numeric_exprs = cleaned_numeric_exprs(records.drop(self.message_key))
        projected_df = records.selectExpr(
            *map(quoted, [self.message_key, *numeric_exprs])
        )
        profile = summarise_distributions(
            projected_df.dropDuplicates([self.message_key]), numeric_exprs
        )
        return build_snapshot_writer(
            profile.selectExpr("*", "min_value < 0 AS has_negatives"), self._profile
        )

    def result(self) -> DataFrame:
        """Return one row of statistics per numeric column."""
        return self._profile.read()


@dataclass
class CategoryCounts(StreamJob):
    """Track the category counts used for string indexing across ``training`` and the stream."""

    training: DataFrame

    def __post_init__(self) -> None:
        self._counts = VersionedTable(
            self.spark, f"{self.folder}/counts", _merge_category_counts
        )

    def writer(self, records: DataFrame) -> DataStreamWriter:
        """Store the training counts as version 0 and build a writer that upserts batch deltas."""
        self._counts.upsert(count_categories(self.training), 0)

        def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
            self._counts.upsert(count_categories(batch_df), batch_id + 1)

        return records.selectExpr(
            *map(quoted, self.training.columns)
        ).writeStream.foreachBatch(upsert_batch)

    def result(self) -> DataFrame:
        """Return each category's count, ``old_index`` from training (if any) and ``new_index``."""
        folder = resolve_output_folder(self.spark)
        old_indexes, new_indexes = run_concurrently(
            self.spark,
            lambda: rank_categories(
                self._counts.read_unmerged(0), f"{folder}/old", "old_index"
            ),
            lambda: rank_categories(self._counts.read(), f"{folder}/new", "new_index"),
        )
        join_keys = ["column_name", "category"]
        return new_indexes.join(
            old_indexes.drop("row_count"), join_keys, "left"
        ).select(*join_keys, "row_count", "old_index", "new_index")


def _merge_category_counts(counts: DataFrame) -> DataFrame:
    return counts.groupBy("column_name", "category").agg(
        F.sum("row_count").alias("row_count")
    )
