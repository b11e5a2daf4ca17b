"""Tests for rules extracted from decision trees."""

import pytest

from tabpodium import Recipe, Split, run_leaderboard
from tabpodium.models import catalog
from tabpodium.plans.tree_rules import extract_tree_rules
from tabpodium.sources.tables import read_table
from tests.support import index_by_first_column

TREE = catalog.DECISION_TREE.trying(maxBins=[2])
CATEGORICAL_RECIPE = Recipe("late", ids=["id"], scale=False, text_as_categories=True)


def goes_left(rule, value):
    if rule.categories is not None:
        return ("0" if value is None else value) in rule.categories
    return (int(value) if value and value == value else 0) <= rule.threshold


def test_categories_are_grouped_regardless_of_frequency(table, folder):
    ports = "a" * 50 + "b" * 40 + "c" * 30 + "d" * 20
    rows = [(n, port in "ac", port, "same") for n, port in enumerate(ports)]
    rows = table(rows, "id int, late boolean, port string, flag string")
    rules = index_by_first_column(
        extract_tree_rules(
            run_leaderboard(rows, CATEGORICAL_RECIPE, [TREE], Split("id"), folder)
        )
    )
    assert sorted(rules) == [1, 2, 3]
    assert rules[1].categories in (["a", "c"], ["b", "d"])


def test_extracts_rules_with_more_categories_than_training_rows(table, folder):
    df = table(
        [(n, n > 9, f"{n:02}") for n in range(20)], "id int, late boolean, port string"
    )
    rules = index_by_first_column(
        extract_tree_rules(
            run_leaderboard(df, CATEGORICAL_RECIPE, [TREE], Split("id"), folder)
        )
    )
    assert rules[1].threshold is None and "00" in rules[1].categories


def test_categories_cannot_be_scaled():
    with pytest.raises(ValueError, match="not scaled"):
        Recipe("late", text_as_categories=True)
