"""DuckDB reference queries for the conversion jobs."""

from tabpodium.jobs import shared_sql as sql
from tabpodium.jobs.passenger_tables import DESCRIPTIVE_COLUMNS

_TAGS = {"int": "'int'", "double": "'long'", "string": "'string'"}

COLUMN_TYPE_TAGS = "SELECT * FROM " + sql.union(
    f"""SELECT '{name}' AS column_name, {index} AS column_index,
        {_TAGS.get(dtype, "NULL")}::VARCHAR AS type_tag,
        CASE WHEN '{name}' = 'response_id' THEN 'id' WHEN '{name}' = 'verdict' THEN 'target'
            WHEN '{dtype}' = 'string' THEN 'text'
            WHEN '{dtype}' IN ('date', 'timestamp') THEN 'unusable'
            ELSE 'numeric' END AS column_role,
        count(*) FILTER ({dtype not in _TAGS} AND {name} IS NULL) AS nulls_left
        FROM questionnaires"""
    for index, (name, dtype) in enumerate(sql.QUESTIONNAIRE_COLUMNS.items())
)

_CONVERTED_COLUMNS = ", ".join(
    f"{sql.convert_by_type(name, dtype)} AS {name}"
    for name, dtype in DESCRIPTIVE_COLUMNS.items()
)
NORMALIZE_TRUNCATING = f"""
    SELECT message_id, passenger_id, booked_at, received_at, {_CONVERTED_COLUMNS} FROM bookings"""

_FILLED_COLUMNS = ", ".join(
    (
        f"if(NOT isnan({name}), {name}, 0) AS {name}"
        if dtype == "double"
        else f"coalesce({name}, '0') AS {name}"
    )
    for name, dtype in DESCRIPTIVE_COLUMNS.items()
)
NORMALIZE_LOSSLESS = f"SELECT passenger_id, survived, {_FILLED_COLUMNS} FROM passengers"

NORMALIZE_BY_TAG_LIST = f"""
    SELECT response_id, coalesce(verdict, '0') AS verdict, coalesce(nights::VARCHAR, '0') AS nights,
        coalesce(q40, 0) AS q40,
        {sql.truncate_to_integer("loyalty_points")} AS loyalty_points,
        {sql.truncate_to_integer("tip")} AS tip,
        if(NOT isnan(spend04), spend04, 0)::FLOAT AS spend04,
        if(NOT isnan(spare_score), spare_score, 0)::FLOAT AS spare_score,
        if(NOT isnan(wait_minutes), wait_minutes, 0)::FLOAT AS wait_minutes, first_trip
    FROM questionnaires"""

_DOUBLE_LOSSES = """
    count(*) FILTER ({0} IS NULL OR isnan({0})) AS filled_rows,
    count(*) FILTER ({0} = 0) AS zero_rows,
    count(*) FILTER (NOT isnan({0}) AND trunc({0}) NOT BETWEEN -2147483648 AND 2147483647)
        AS clamped_rows,
    count(*) FILTER (trunc({0}) BETWEEN -2147483648 AND 2147483647 AND trunc({0}) != {0})
        AS truncated_rows"""
_OTHER_LOSSES = """
    count(*) FILTER ({0} IS NULL) AS filled_rows, count(*) FILTER ({0} = '0') AS zero_rows,
    0::BIGINT AS clamped_rows, 0::BIGINT AS truncated_rows"""
NORMALIZATION_LOSS_REPORT = "SELECT * FROM " + sql.union(
    f"""SELECT '{name}' AS column_name,
        {(_DOUBLE_LOSSES if dtype == "double" else _OTHER_LOSSES).format(name)}
        FROM questionnaires"""
    for name, dtype in sql.QUESTIONNAIRE_COLUMNS.items()
    if dtype in _TAGS
)
