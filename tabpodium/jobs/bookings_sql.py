"""DuckDB reference queries for the booking jobs."""

from tabpodium.jobs import shared_sql as sql
from tabpodium.jobs.naive_bayes_sql import SURVIVAL_FEATURES
from tabpodium.jobs.passenger_tables import DESCRIPTIVE_COLUMNS

_TEXT_CHECK_COUNTS = """
    count(*) FILTER ({name} IS NULL) AS missing_rows,
    count(*) FILTER ({value} NOT IN (SELECT {value} FROM passengers)) AS unseen_rows,
    0::BIGINT AS below_rows, 0::BIGINT AS above_rows"""
_NUMERIC_CHECK_COUNTS = """
    count(*) FILTER ({name} IS NULL OR isnan({name}::DOUBLE)) AS missing_rows,
    0::BIGINT AS unseen_rows,
    count(*) FILTER ({value} < (SELECT min({value}) FROM passengers)) AS below_rows,
    count(*) FILTER ({value} > (SELECT max({value}) FROM passengers)) AS above_rows"""
BOOKING_INPUT_CHECK = "SELECT * FROM " + sql.union(
    f"SELECT '{name}' AS column_name, count(*) AS total_rows, "
    + (_TEXT_CHECK_COUNTS if dtype == "string" else _NUMERIC_CHECK_COUNTS).format(
        name=name, value=sql.cleaned(name, dtype)
    )
    + " FROM bookings"
    for name, dtype in DESCRIPTIVE_COLUMNS.items()
)

PREPARE_BOOKINGS = f"""
    WITH newest AS {sql.LATEST_BOOKINGS}
    SELECT * FROM {sql.features("passengers", "newest", DESCRIPTIVE_COLUMNS, "passenger_id")}"""

NAIVE_BAYES_SCORE_BOOKINGS = f"""
    WITH cells AS (SELECT *, 0.6::DOUBLE AS smoothing FROM {SURVIVAL_FEATURES}),
    scores AS (
        SELECT passenger_id, class_value, label,
            any_value(log_prior) + sum(feature_value * log_weight) AS score
        FROM ({PREPARE_BOOKINGS}) JOIN {sql.naive_bayes("cells", "smoothing")} USING (feature)
        GROUP BY ALL)
    SELECT passenger_id, message_id,
        first(class_value ORDER BY score DESC, label)::INTEGER AS predicted,
        exp(max(score)) / sum(exp(score)) AS probability
    FROM scores JOIN {sql.LATEST_BOOKINGS} USING (passenger_id) GROUP BY ALL"""


def accuracy_by(group_expr: str) -> str:
    """Build a query for the deployed model's accuracy on the latest bookings by ``group_expr``."""
    return f"""
        SELECT {group_expr}, count(*) AS scored_rows, count(survived) AS labelled_rows,
            count(*) FILTER (predicted = survived) AS correct_rows,
            100 * correct_rows / nullif(labelled_rows, 0) AS accuracy
        FROM ({NAIVE_BAYES_SCORE_BOOKINGS})
        JOIN {sql.LATEST_BOOKINGS} USING (passenger_id)
        LEFT JOIN {sql.LATEST_OUTCOMES} USING (passenger_id)
        GROUP BY 1"""


ACCURACY_BY_ROUTE = accuracy_by("route_id")

_UPSERT_COLUMNS = ", ".join(
    f"if(b.passenger_id IS NULL, p.{name}, b.{name}) AS {name}"
    for name in DESCRIPTIVE_COLUMNS
)
TRAINING_TABLE_UPSERT = f"""
    SELECT coalesce(p.passenger_id, b.passenger_id) AS passenger_id,
        coalesce(o.survived, p.survived) AS survived, {_UPSERT_COLUMNS},
        CASE WHEN p.passenger_id IS NULL THEN 'inserted'
            WHEN b.passenger_id IS NULL AND o.passenger_id IS NULL THEN 'kept'
            ELSE 'updated' END AS merge_status
    FROM passengers p
    FULL JOIN {sql.LATEST_BOOKINGS} b ON b.passenger_id = p.passenger_id
    LEFT JOIN {sql.LATEST_OUTCOMES} o ON o.passenger_id = coalesce(p.passenger_id, b.passenger_id)
    WHERE p.passenger_id IS NOT NULL OR o.passenger_id IS NOT NULL"""
