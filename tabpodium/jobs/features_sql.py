"""DuckDB reference queries for the indexing, feature preparation and split jobs."""

from tabpodium.jobs import shared_sql as sql
from tabpodium.jobs.features import BOOKING_INPUTS, TARGETS
from tabpodium.jobs.passenger_tables import DESCRIPTIVE_COLUMNS

_TEXT_COLUMNS = sql.text_columns(DESCRIPTIVE_COLUMNS)
_SLOT_COLUMNS = "slot, feature, feature_value, label"
_PASSTHROUGH_COLUMNS = "passenger_id, label"

LABEL_MAPPING = f"""
    SELECT column_name AS target_column, category AS class_value,
        category_index::DOUBLE AS label, row_count
    FROM {sql.frequency_index("passengers", {t: sql.PASSENGER_COLUMNS[t] for t in TARGETS})}"""

CATEGORY_MAPPING = (
    f"""SELECT * FROM {sql.frequency_index("passengers", _TEXT_COLUMNS)}"""
)

_INDEX_COLUMNS = ", ".join(
    f"max(category_index::DOUBLE) FILTER (column_name = '{name}') AS {name}_num"
    for name in sorted(_TEXT_COLUMNS)
)
INDEX_TEXT_INPUTS = f"""
    SELECT passenger_id, {_INDEX_COLUMNS}
    FROM (SELECT *, value AS category
        FROM {sql.unpivot("passengers", _TEXT_COLUMNS, sql.cleaned, "passenger_id")})
    JOIN ({CATEGORY_MAPPING}) USING (column_name, category)
    GROUP BY passenger_id"""

_QUESTIONNAIRE_FEATURES = sql.unscaled_features(
    "questionnaires", "questionnaires", sql.QUESTIONNAIRE_INPUTS, ""
)
_SLOT_NAMES = sql.slot_names(sql.QUESTIONNAIRE_INPUTS)
FEATURE_LAYOUT = f"""
    SELECT (list_position({_SLOT_NAMES}, feature) - 1)::INTEGER AS slot, feature,
        regexp_replace(feature, '_num$', '') AS column_name, {len(_SLOT_NAMES)} AS width,
        min(feature_value) AS min_value, max(feature_value) AS max_value
    FROM (SELECT unnest({_SLOT_NAMES}) AS feature) LEFT JOIN {_QUESTIONNAIRE_FEATURES} USING (feature)
    GROUP BY feature"""

PREPARE_FEATURES = f"""
    WITH source AS {sql.with_labels("passengers", "passengers", "survived", "int")}
    SELECT passenger_id, {_SLOT_COLUMNS}
    FROM {sql.features("source", "source", DESCRIPTIVE_COLUMNS, _PASSTHROUGH_COLUMNS)}"""

PREPARE_PREVIEW = f"""
    SELECT * FROM ({PREPARE_FEATURES}) QUALIFY dense_rank() OVER (ORDER BY passenger_id) <= 5"""

_SELECTED_INPUTS = {name: DESCRIPTIVE_COLUMNS[name] for name in BOOKING_INPUTS}
PREPARE_FEATURES_UNSCALED = f"""
    WITH source AS {sql.with_labels("passengers", "passengers", "cabin_type", "string")}
    SELECT passenger_id, {_SLOT_COLUMNS}
    FROM {sql.unscaled_features("source", "source", _SELECTED_INPUTS, _PASSTHROUGH_COLUMNS)}"""

PREPARE_FEATURES_SKEW_TREATED = f"""
    WITH source AS {sql.with_labels("passengers", "passengers", "survived", "int")}
    SELECT passenger_id, {_SLOT_COLUMNS}
    FROM {sql.features("source", "source", DESCRIPTIVE_COLUMNS, _PASSTHROUGH_COLUMNS, treat_skew=True)}"""

PREPARE_WIDE_TABLE = f"""
    WITH source AS {sql.with_labels("questionnaires", "questionnaires", "verdict", "string")}
    SELECT response_id, {_SLOT_COLUMNS}
    FROM {sql.features("source", "source", sql.QUESTIONNAIRE_INPUTS, "response_id, label")}"""

PREPARE_FIT_ON_TRAIN = f"""
    WITH kept AS (
        SELECT *, if({sql.PASSENGER_HASH} % 100 < 70, 'train', 'test') AS side
        FROM passengers WHERE survived IS NOT NULL),
    training AS (SELECT * FROM kept WHERE side = 'train'),
    source AS {sql.with_labels("training", "kept", "survived", "int")}
    SELECT passenger_id, feature, feature_value, label, side
    FROM {sql.features("training", "source", DESCRIPTIVE_COLUMNS, _PASSTHROUGH_COLUMNS + ", side")}"""

SPLIT_BY_KEY = f"""
    SELECT passenger_id, if(h % 100 < 70, 'train', 'test') AS side,
        if(h % 100 < 70, h // 100 % 4, NULL)::INTEGER AS fold
    FROM (SELECT passenger_id, {sql.PASSENGER_HASH} AS h FROM passengers)"""

CV_FOLD_CLASS_COUNTS = f"""
    WITH dealt AS (
        SELECT passenger_id, coalesce('fold' || fold, 'test') AS portion,
            coalesce(cabin_type, '0') AS class_value
        FROM passengers JOIN ({SPLIT_BY_KEY}) USING (passenger_id)),
    cells AS (
        SELECT DISTINCT unnest(['fold0', 'fold1', 'fold2', 'fold3', 'test']) AS portion, class_value
        FROM dealt)
    SELECT portion, class_value, count(passenger_id) AS row_count,
        row_count / nullif(sum(count(passenger_id)) OVER (PARTITION BY portion), 0) AS class_share
    FROM cells LEFT JOIN dealt USING (portion, class_value)
    GROUP BY portion, class_value"""
