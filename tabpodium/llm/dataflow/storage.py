"""Materialize intermediate results so they survive executor loss, with minimal disk usage."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from tabpodium.sources.tables import checkpoint_rows, write_table

_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def materialize(df: DataFrame, path: str | None = None) -> DataFrame:
    """Eagerly write ``df`` to a reliable checkpoint, or a new Parquet table if ``path`` is given.

    The upstream shuffle files are no longer needed afterwards, so Spark is configured to delete
    them immediately instead of waiting for the driver's next garbage collection.
    """
    with _shuffle_cleanup_enabled(df.sparkSession):
        return write_table(df, path) if path else checkpoint_rows(df.select("*"))


@contextmanager
def _shuffle_cleanup_enabled(spark: SparkSession) -> Iterator[None]:
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP)
    spark.conf.set(_SHUFFLE_CLEANUP, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP, previous_value)
