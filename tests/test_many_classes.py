"""Tests for targets with thousands of classes and models too large for a single process."""

import json

import pytest

from tabpodium import Recipe, Split, TrainingRun, run_leaderboard
from tabpodium.jobs import naive_bayes
from tabpodium.models import catalog, linear
from tabpodium.sources.tables import read_table
from tests.sample_tables import VOYAGE_SCHEMA, generate_voyages, write_altered_tables
from tests.support import collect_sorted_rows

TICKET_SETTINGS = json.dumps(
    {"target_column": "ticket", "algorithm_list": [{"name": "NaiveBayes"}]}
)


@pytest.fixture(scope="module")
def many_classes(tables, tmp_path_factory):
    return write_altered_tables(
        tables,
        tmp_path_factory.mktemp("classes"),
        "UPDATE passengers SET cabin_type = ticket",
        "DELETE FROM run_settings",
        f"INSERT INTO run_settings VALUES (1, 'tickets', '{TICKET_SETTINGS}')",
    )


def test_naive_bayes_cross_validation_handles_thousands_of_classes(spark, many_classes):
    scores = naive_bayes.naive_bayes_cv_scores(spark, many_classes).collect()
    assert len(scores) == 16 and all(0 < row.f1 < 1 for row in scores)


def test_table_backed_model_matches_in_memory_model(spark, table, folder, monkeypatch):
    def train_and_collect_reports(name):
        df = table(generate_voyages(), VOYAGE_SCHEMA)
        classifier = catalog.NAIVE_BAYES.trying(smoothing=[0.0])
        run_leaderboard(
            df,
            Recipe("wind", ids=["id"]),
            [classifier],
            Split("id"),
            f"{folder}/{name}",
        )
        run = TrainingRun.load(spark, f"{folder}/{name}")
        return run.model(), [
            *collect_sorted_rows(run.predictions()),
            *collect_sorted_rows(run.diagnostics()),
        ]

    _, expected = train_and_collect_reports("fetched")
    monkeypatch.setattr(linear, "WEIGHTS_AT_ONCE", 25)
    model, actual = train_and_collect_reports("tabled")
    assert isinstance(model, linear.TabledLinearModel)
    assert actual == [pytest.approx(row) for row in expected]
