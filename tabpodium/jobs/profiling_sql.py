"""DuckDB reference queries for the profiling jobs."""

from tabpodium.jobs import shared_sql as sql
from tabpodium.jobs.passenger_tables import DESCRIPTIVE_COLUMNS

_NUMERIC_QUESTIONNAIRE_INPUTS = sql.numeric_columns(sql.QUESTIONNAIRE_INPUTS)

NULL_REPORT = f"""
    SELECT * EXCLUDE (total_rows) FROM {sql.null_counts("passengers", sql.PASSENGER_COLUMNS)}
    WHERE null_values_count > 0"""

_NAN_COUNTS = sql.union(
    f"SELECT '{name}' AS column_name, count(*) FILTER (isnan({name})) AS nans FROM questionnaires"
    for name, kind in sql.QUESTIONNAIRE_COLUMNS.items()
    if kind in ("float", "double")
)
NULL_REPORT_WIDE = f"""
    SELECT * EXCLUDE (nans), coalesce(nans, 0) AS nan_count
    FROM {sql.null_counts("questionnaires", sql.QUESTIONNAIRE_COLUMNS)}
    LEFT JOIN {_NAN_COUNTS} USING (column_name)"""

NUMERIC_PROFILE = f"""
    SELECT * REPLACE (coalesce(value_count, 0) AS value_count)
    FROM (SELECT unnest({list(_NUMERIC_QUESTIONNAIRE_INPUTS)}) AS column_name)
    LEFT JOIN {sql.distribution_stats(sql.unpivot("questionnaires", _NUMERIC_QUESTIONNAIRE_INPUTS, sql.finite))}
    USING (column_name)"""

_MINIMA = sql.union(
    f"""SELECT '{name}' AS column_name, min({sql.cleaned_number(name, kind)}) AS column_min
        FROM questionnaires"""
    for name, kind in _NUMERIC_QUESTIONNAIRE_INPUTS.items()
)
NEGATIVE_VALUE_GUARD = f"""
    SELECT *, min(column_min) OVER () AS overall_min, coalesce(overall_min < 0, false) AS warning
    FROM {_MINIMA}"""

_CLASS_COUNTS = sql.union(
    f"""SELECT '{name}' AS target_column, count(DISTINCT {sql.cleaned(name, kind)}) AS classes
        FROM passengers"""
    for name, kind in sql.PASSENGER_COLUMNS.items()
)
CLASS_COUNT_GATE = f"""
    SELECT *, classes = 2 AS binary_ok, 64 * (19 + 1) + 65 * classes AS network_weights
    FROM {_CLASS_COUNTS}"""

SKEW_TREATMENT_PLAN = f"""
    SELECT * REPLACE (coalesce(treatment, 'none') AS treatment)
    FROM (SELECT unnest({list(sql.numeric_columns(DESCRIPTIVE_COLUMNS))}) AS column_name)
    LEFT JOIN {sql.treatments("passengers", DESCRIPTIVE_COLUMNS)} USING (column_name)"""
