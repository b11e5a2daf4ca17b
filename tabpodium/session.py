"""SparkSession builder with the recommended configuration for this library."""

from __future__ import annotations

from pyspark.sql import SparkSession

RECOMMENDED_SETTINGS = {
    # The JIT skips larger methods, and whole-stage codegen exceeds this on a few dozen columns.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    # A search runs thousands of short jobs, each with its own generated code and small broadcasts.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.broadcast.blockSize": "256k",
}


def session_builder() -> SparkSession.Builder:
    """Return a builder with the recommended settings, which callers can extend or override."""
    return SparkSession.builder.appName("tabpodium").config(map=RECOMMENDED_SETTINGS)
