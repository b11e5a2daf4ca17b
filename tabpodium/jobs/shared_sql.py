"""Shared SQL builders for the DuckDB reference queries that the jobs are tested against.

Each rule is implemented as simply as possible, using sorts and window functions, and shares no
logic with the Spark implementation.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping

from tabpodium.jobs.passenger_tables import DESCRIPTIVE_COLUMNS

# Maps column names to Spark type names.
Columns = Mapping[str, str]

PASSENGER_COLUMNS = {"survived": "int", **DESCRIPTIVE_COLUMNS}
QUESTIONNAIRE_INPUTS = {
    **{f"q{number:02}": "int" for number in range(1, 41)},
    **{f"spend{number:02}": "double" for number in range(1, 13)},
    "nights": "int",
    "loyalty_points": "bigint",
    "tip": "decimal",
    "wait_minutes": "float",
    "first_trip": "boolean",
    "deck": "string",
    "deck_area": "string",
    "features": "string",
    "comment_text": "string",
    "spare_text": "string",
    "spare_score": "double",
}
QUESTIONNAIRE_COLUMNS = {
    "response_id": "bigint",
    "verdict": "string",
    "answered_on": "date",
    "submitted_at": "timestamp",
    **QUESTIONNAIRE_INPUTS,
}

PASSENGER_HASH = "('0x' || md5('42|' || passenger_id)[:8])::BIGINT"
LATEST_BOOKINGS = """(
    SELECT * FROM bookings WHERE passenger_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY passenger_id ORDER BY message_id DESC) = 1)"""
LATEST_OUTCOMES = """(
    SELECT passenger_id, arg_max(survived, report_id) AS survived FROM outcomes
    WHERE passenger_id IS NOT NULL AND survived IS NOT NULL GROUP BY ALL)"""


def text_columns(columns: Columns) -> Columns:
    """Return the string columns."""
    return {name: kind for name, kind in columns.items() if kind == "string"}


def numeric_columns(columns: Columns) -> Columns:
    """Return the non-string columns."""
    return {name: kind for name, kind in columns.items() if kind != "string"}


def union(queries: Iterable[str]) -> str:
    """Combine queries into a single UNION ALL subquery."""
    return "(" + "\nUNION ALL ".join(queries) + ")"


def truncate_to_integer(name: str) -> str:
    """Return SQL that truncates toward zero, clamps to int32, and maps null and NaN to 0."""
    clamped = f'greatest(-2147483648, least(2147483647, trunc("{name}")))'
    return f'CASE WHEN "{name}" IS NULL OR isnan("{name}") THEN 0 ELSE {clamped}::INTEGER END'


def cleaned(name: str, kind: str) -> str:
    """Return SQL that applies the null filling and type conversion used for training."""
    if kind == "string":
        return f"""coalesce("{name}", '0')"""
    if kind == "double":
        return truncate_to_integer(name)
    if kind == "float":
        return f"coalesce({finite(name, kind)}, 0)"
    return (
        f'coalesce("{name}"::INTEGER, 0)'
        if kind == "boolean"
        else f'coalesce("{name}", 0)'
    )


def cleaned_number(name: str, kind: str) -> str:
    """Return SQL that cleans a column and casts it to DOUBLE."""
    return f"({cleaned(name, kind)})::DOUBLE"


def cleaned_text(name: str, kind: str) -> str:
    """Return SQL that cleans a column and casts it to VARCHAR."""
    return f"({cleaned(name, kind)})::VARCHAR"


def finite(name: str, kind: str) -> str:
    """Return SQL that casts a numeric column to DOUBLE, mapping non-finite values to null."""
    return f'CASE WHEN isfinite("{name}"::DOUBLE) THEN "{name}"::DOUBLE END'


def convert_by_type(name: str, kind: str) -> str:
    """Return SQL that converts a column according to its type's conversion tag."""
    return cleaned(name, kind) if kind in ("string", "int", "double") else f'"{name}"'


def unpivot(
    table: str,
    columns: Columns,
    value_fn: Callable[[str, str], str],
    passthrough: str = "",
) -> str:
    """Build a subquery that unpivots ``columns`` into (``column_name``, ``value``) rows."""
    return union(
        f"SELECT '{name}' AS column_name, {value_fn(name, kind)} AS value, {passthrough} FROM {table}"
        for name, kind in columns.items()
    )


def null_counts(table: str, columns: Iterable[str], group_by: str = "") -> str:
    """Build a subquery with each column's row count, null count and null percentage."""
    return union(f"""SELECT {group_by} '{name}' AS column_name, count(*) AS total_rows,
            count(*) - count("{name}") AS null_values_count,
            null_values_count / nullif(total_rows, 0) * 100 AS null_value_percent
            FROM {table} {"GROUP BY 1" if group_by else ""}""" for name in columns)


def frequency_index(table: str, columns: Columns) -> str:
    """Build a subquery with each column's categories, their counts and their frequency ranks."""
    return f"""(
        SELECT column_name, value AS category, row_number() OVER (
                PARTITION BY column_name ORDER BY count(*) DESC, value) - 1 AS category_index,
            count(*) AS row_count
        FROM {unpivot(table, columns, cleaned_text)} GROUP BY column_name, value)"""


def distribution_stats(unpivoted: str) -> str:
    """Build a subquery with the count, range, skewness, p01 and p99 of each unpivoted column."""
    return f"""(
        SELECT column_name, count(value) AS value_count,
            min(value) AS min_value, max(value) AS max_value,
            CASE WHEN min(value) < max(value)
                THEN avg((value - mean) ^ 3) / avg((value - mean) ^ 2) ^ 1.5 END AS skew,
            list(value ORDER BY value NULLS LAST)[(count(value) + 99) // 100] AS p01,
            list(value ORDER BY value NULLS LAST)[(99 * count(value) + 99) // 100] AS p99
        FROM (SELECT *, avg(value) OVER (PARTITION BY column_name) AS mean FROM {unpivoted})
        GROUP BY column_name)"""


def treatments(table: str, columns: Columns) -> str:
    """Build a subquery with the skew treatment for each cleaned numeric column."""
    return f"""(
        SELECT column_name, skew, p01 AS lower_bound, p99 AS upper_bound, CASE
            WHEN skew > 1 THEN if(p01 > -1, 'log', 'skipped')
            WHEN skew < -1 THEN if(p99 <= 700, 'exp', 'skipped')
            ELSE 'none' END AS treatment
        FROM {distribution_stats(unpivot(table, numeric_columns(columns), cleaned_number))})"""


def slot_names(inputs: Columns) -> list[str]:
    """Return the feature names in vector order."""
    return sorted(numeric_columns(inputs)) + sorted(
        f"{name}_num" for name in text_columns(inputs)
    )


def unscaled_features(
    fit_table: str,
    table: str,
    inputs: Columns,
    passthrough: str,
    treat_skew: bool = False,
) -> str:
    """Build a subquery with ``table``'s features and ``passthrough``, fitted on ``fit_table``."""
    values = unpivot(table, numeric_columns(inputs), cleaned_number, passthrough)
    if treat_skew:
        values = f"""(
            SELECT * REPLACE (CASE treatment
                WHEN 'log' THEN ln(least(greatest(value, lower_bound), upper_bound) + 1)
                WHEN 'exp' THEN exp(least(greatest(value, lower_bound), upper_bound))
                ELSE value END AS value)
            FROM {values} JOIN {treatments(fit_table, inputs)} USING (column_name))"""
    return f"""(
        WITH known AS {frequency_index(fit_table, text_columns(inputs))}
        SELECT *, (list_position({slot_names(inputs)}, feature) - 1)::INTEGER AS slot FROM (
            SELECT column_name AS feature, value AS feature_value, {passthrough} FROM {values}
            UNION ALL
            SELECT v.column_name || '_num', coalesce(category_index, size), {passthrough}
            FROM {unpivot(table, text_columns(inputs), cleaned, passthrough)} v
            JOIN (SELECT column_name, count(*) AS size FROM known GROUP BY ALL) USING (column_name)
            LEFT JOIN known ON known.column_name = v.column_name AND category = value))"""


def features(
    fit_table: str,
    table: str,
    inputs: Columns,
    passthrough: str,
    treat_skew: bool = False,
) -> str:
    """Min-max scale ``unscaled_features`` to [0, 1] using the ranges in ``fit_table``."""
    return f"""(
        SELECT {passthrough}, slot, feature, if(low = high, 0.5,
            least(greatest((feature_value - low) / (high - low), 0), 1)) AS feature_value
        FROM {unscaled_features(fit_table, table, inputs, passthrough, treat_skew)}
        JOIN (SELECT feature, min(feature_value) AS low, max(feature_value) AS high
            FROM {unscaled_features(fit_table, fit_table, inputs, "", treat_skew)} GROUP BY ALL
        ) USING (feature))"""


def with_labels(fit_table: str, table: str, target: str, kind: str) -> str:
    """Build a subquery that adds ``class_value`` and ``label`` columns to ``table``."""
    return f"""(
        WITH classes AS {frequency_index(fit_table, {target: kind})}
        SELECT t.*, coalesce(category_index, (SELECT count(*) FROM classes))::DOUBLE AS label
        FROM (SELECT *, {cleaned_text(target, kind)} AS class_value FROM {table}) t
        LEFT JOIN classes ON category = class_value)"""


def naive_bayes(feature_table: str, group_by: str) -> str:
    """Build a subquery fitting one model per group of long-format features with ``smoothing``."""
    return f"""(
        SELECT {group_by}, class_value, label, feature, class_rows,
            ln(prior / sum(prior) OVER (PARTITION BY {group_by}, feature)) AS log_prior,
            ln(nullif(mass, 0) / sum(mass) OVER (PARTITION BY {group_by}, class_value)) AS log_weight
        FROM (SELECT {group_by}, class_value, label, feature, count(*) AS class_rows,
                count(*) + any_value(smoothing) AS prior,
                sum(feature_value) + any_value(smoothing) AS mass
            FROM {feature_table} GROUP BY ALL))"""


def class_counts(predictions: str, group_by: str) -> str:
    """Build a subquery with counts and F1 per group and class from ``actual`` and ``predicted``."""
    return f"""(
        SELECT {group_by} class_value, sum(is_actual)::BIGINT AS actual_rows,
            sum(1 - is_actual)::BIGINT AS predicted_rows,
            count(*) FILTER (is_actual = 1 AND actual = predicted) AS correct_rows,
            2 * count(*) FILTER (is_actual = 1 AND actual = predicted) / count(*) AS f1
        FROM (SELECT *, unnest([actual, predicted]) AS class_value, unnest([1, 0]) AS is_actual
            FROM {predictions})
        GROUP BY ALL)"""
