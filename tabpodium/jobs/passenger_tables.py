"""Keys, targets and change feed definitions for the passenger tables."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tabpodium.functions.kinds import is_text
from tabpodium.operators.feeds import Feeds
from tabpodium.operators.preparation import Recipe
from tabpodium.operators.splitting import Split

# Passenger attributes shared by the training table and the bookings feed.
DESCRIPTIVE_COLUMNS = {
    "travel_class": "int",
    "full_name": "string",
    "sex": "string",
    "age": "double",
    "siblings": "int",
    "dependants": "int",
    "ticket": "string",
    "fare": "double",
    "cabin": "string",
    "cabin_type": "string",
    "port": "string",
    "residence": "string",
    "route_id": "bigint",
    "ship_year": "int",
    "balance": "double",
    "drill_score": "double",
    "insured": "boolean",
    "form_version": "int",
    "remarks": "string",
}

SURVIVAL_RECIPE = Recipe(target="survived", ids=["passenger_id"])
CABIN_TYPE_RECIPE = Recipe(target="cabin_type", ids=["passenger_id"])
VERDICT_RECIPE = Recipe(target="verdict", ids=["response_id"])

PASSENGER_SPLIT = Split(key="passenger_id")
# Questionnaires and CSV records have no unique key.
ROW_SPLIT = Split()

BOOKINGS_AND_OUTCOMES = Feeds(
    key="passenger_id",
    target="survived",
    record_version="message_id",
    label_version="report_id",
)

# Smoothing for the naive Bayes model that is deployed without hyperparameter tuning.
DEPLOYED_SMOOTHING = 0.6


def select_text_columns(df: DataFrame) -> DataFrame:
    """Select the text columns of a DataFrame."""
    return df.select(*(field.name for field in df.schema if is_text(field)))
