"""Type conversion and null filling, each implemented as a single projection."""

from __future__ import annotations

from collections.abc import Collection, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructField, StructType

from tabpodium.functions import cleaning
from tabpodium.functions.kinds import input_kind, is_floating, is_text, type_tag
from tabpodium.functions.quoting import alias_expressions, literal, quoted
from tabpodium.operators.reshaping import compute_column_stats
from tabpodium.sources.tables import small_table


def convert_by_tags(df: DataFrame, tags: Mapping[str, str | None]) -> DataFrame:
    """Cast and null-fill columns according to their type tags, passing other columns through.

    ``string`` casts to string, ``int`` and ``long`` to 32-bit integers, and ``float`` and
    ``double`` to single-precision floats. Other tags leave the column unchanged, including nulls.
    """
    if unknown_columns := sorted(set(tags) - set(df.columns)):
        raise ValueError(
            f"tags were given for columns that the table lacks: {unknown_columns}"
        )
    columns = {f.name: cleaning.convert_by_tag(f, tags.get(f.name)) for f in df.schema}
    return df.selectExpr(*alias_expressions(columns))


def convert_by_type(df: DataFrame) -> DataFrame:
    """Null-fill strings and 32-bit integers, truncate doubles to integers, and skip other types."""
    return convert_by_tags(df, {field.name: type_tag(field) for field in df.schema})


def fill_missing_values(df: DataFrame, untouched: Collection[str] = ()) -> DataFrame:
    """Fill nulls and NaNs in all columns except ``untouched``, leaving other values unchanged."""
    columns = {
        f.name: quoted(f.name) if f.name in untouched else cleaning.fill_missing(f)
        for f in df.schema
    }
    return df.selectExpr(*alias_expressions(columns))


def describe_schema(spark: SparkSession, schema: StructType) -> DataFrame:
    """Return each column's index, name, data type and type tag."""
    return small_table(
        spark,
        [
            (i, f.name, f.dataType.simpleString(), type_tag(f))
            for i, f in enumerate(schema)
        ],
        "column_index int, column_name string, data_type string, type_tag string",
    )


def build_tag_report(df: DataFrame, roles: Mapping[str, str]) -> DataFrame:
    """Report each column's type tag, role and null count remaining after ``convert_by_type``.

    ``roles`` maps non-feature columns to their roles; a feature's role is inferred from its type.
    """
    exprs_by_column = {
        field.name: {
            "column_index": literal(index),
            "type_tag": f"string({literal(type_tag(field))})",
            "column_role": literal(roles.get(field.name, input_kind(field))),
            "nulls_left": (
                "0L" if type_tag(field) else f"count(1) - count({quoted(field.name)})"
            ),
        }
        for index, field in enumerate(df.schema)
    }
    return compute_column_stats(df, exprs_by_column)


def count_lossy_conversions(df: DataFrame) -> DataFrame:
    """Count the rows in each converted column where ``convert_by_type`` would lose information.

    ``filled_rows`` are missing, ``zero_rows`` already equal the fill value and become
    indistinguishable from filled rows, ``clamped_rows`` are outside the 32-bit integer range, and
    ``truncated_rows`` lose their fractional part.
    """
    return compute_column_stats(
        df, {f.name: _lossy_conversion_exprs(f) for f in df.schema if type_tag(f)}
    )


def _lossy_conversion_exprs(field: StructField) -> dict[str, str]:
    column = quoted(field.name)
    fill_value = literal(cleaning.TEXT_FILL) if is_text(field) else "0"
    agg_exprs = {
        "filled_rows": f"count_if({cleaning.is_missing(field)})",
        "zero_rows": f"count_if({column} = {fill_value})",
        "clamped_rows": "0L",
        "truncated_rows": "0L",
    }
    if is_floating(field):
        in_range = (
            f"({column} > {cleaning.INT_MIN - 1} AND {column} < {cleaning.INT_MAX + 1})"
        )
        agg_exprs["clamped_rows"] = f"count_if(NOT {in_range} AND NOT isnan({column}))"
        agg_exprs["truncated_rows"] = (
            f"count_if({in_range} AND {column} != rint({column}))"
        )
    return agg_exprs
