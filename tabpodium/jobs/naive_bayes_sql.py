"""DuckDB reference queries for the naive Bayes jobs."""

from tabpodium.jobs import shared_sql as sql
from tabpodium.jobs.passenger_tables import DESCRIPTIVE_COLUMNS

_SMOOTHINGS = "unnest([0, 0.2, 0.4, 0.6]::DOUBLE[]) AS smoothing"
_PASSTHROUGH_COLUMNS = "passenger_id, class_value, label"

SURVIVAL_FEATURES = f"""(
    WITH source AS {sql.with_labels("passengers", "passengers", "survived", "int")}
    SELECT * FROM {sql.features("source", "source", DESCRIPTIVE_COLUMNS, _PASSTHROUGH_COLUMNS)})"""

NAIVE_BAYES_PARAMETERS = f"""
    WITH cells AS (SELECT *, {_SMOOTHINGS} FROM {SURVIVAL_FEATURES})
    SELECT smoothing, class_value, feature, log_prior, log_weight
    FROM {sql.naive_bayes("cells", "smoothing")}"""

_CABIN_INPUTS = {
    name: kind for name, kind in sql.PASSENGER_COLUMNS.items() if name != "cabin_type"
}
NAIVE_BAYES_CV_SCORES = f"""
    WITH source AS {sql.with_labels("passengers", "passengers", "cabin_type", "string")},
    cells AS (
        SELECT *, (passenger_id % 4 + 4) % 4 AS own_fold
        FROM {sql.features("source", "source", _CABIN_INPUTS, _PASSTHROUGH_COLUMNS)}),
    trials AS (SELECT {_SMOOTHINGS}, range::INTEGER AS fold FROM range(4)),
    training AS (SELECT * FROM cells JOIN trials ON own_fold != fold),
    models AS {sql.naive_bayes("training", "smoothing, fold")},
    scores AS (
        SELECT smoothing, fold, passenger_id, cells.label AS actual, models.label AS candidate,
            any_value(log_prior) + sum(if(feature_value = 0, 0,
                feature_value * coalesce(log_weight, '-inf'::DOUBLE))) AS score
        FROM cells JOIN models ON own_fold = fold AND cells.feature = models.feature GROUP BY ALL),
    predictions AS (
        SELECT smoothing, fold, actual, first(candidate ORDER BY score DESC, candidate) AS predicted
        FROM scores GROUP BY smoothing, fold, passenger_id, actual),
    folds AS (
        SELECT smoothing, fold, sum(f1 * actual_rows) / sum(actual_rows) AS f1
        FROM {sql.class_counts("predictions", "smoothing, fold,")} GROUP BY ALL),
    means AS (
        SELECT *, avg(f1) OVER (PARTITION BY smoothing) AS mean_f1
        FROM trials LEFT JOIN folds USING (smoothing, fold))
    SELECT *, smoothing = (
        SELECT coalesce(min(smoothing), 0) FROM means
        WHERE mean_f1 >= (SELECT max(mean_f1) FROM means) - 1e-12) AS best
    FROM means"""
