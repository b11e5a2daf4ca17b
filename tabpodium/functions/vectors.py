"""Helpers for the ``features`` column, which is a plain array until MLlib needs a vector.

MLlib's conversions box every value and cost as much per row as all other preprocessing combined,
so they are avoided wherever the values can be read or written directly.
"""

from __future__ import annotations

from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, isnull, unwrap_udt, when
from pyspark.sql.types import StructField, StructType


def vector_values(column_name: str) -> Column:
    """Convert a vector column to an array, reading a dense vector's backing array directly."""
    vector_struct = unwrap_udt(column_name)
    return when(isnull(vector_struct["indices"]), vector_struct["values"]).otherwise(
        vector_to_array(col(column_name))
    )


def feature_array(df: DataFrame) -> Column:
    """Return ``features`` as an array column, converting from vectors if needed."""
    return vector_values("features") if _has_vectors(df) else col("features")


def for_mllib(df: DataFrame) -> DataFrame:
    """Convert the ``features`` column to MLlib vectors if needed."""
    if _has_vectors(df):
        return df
    vector_df = df.withColumn("features", array_to_vector(col("features")))
    return vector_df.withMetadata("features", df.schema["features"].metadata)


def max_category_count(df: DataFrame) -> int:
    """Return the highest cardinality among the nominal features, or 0 if there are none."""
    attrs = df.schema["features"].metadata.get("ml_attr", {}).get("attrs", {})
    return max((attr["num_vals"] for attr in attrs.get("nominal", [])), default=0)


def to_vector_layout(df: DataFrame) -> tuple[DataFrame, StructType]:
    """Wrap array ``features`` in structs for writing, with a schema to read them as vectors."""
    dense_expr = "struct(1Y AS type, int(NULL) AS size, NULL::array<int> AS indices, features AS values)"
    fields = [
        (
            StructField(f.name, VectorUDT(), metadata=f.metadata)
            if f.name == "features"
            else f
        )
        for f in df.schema
    ]
    return df.withColumn("features", expr(dense_expr)), StructType(fields)


def _has_vectors(df: DataFrame) -> bool:
    return isinstance(df.schema["features"].dataType, VectorUDT)
