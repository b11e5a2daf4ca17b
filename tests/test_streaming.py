"""Tests for streaming jobs with restarts, replayed batches, duplicates and late-arriving rows."""

from pathlib import Path

import numpy as np
import pytest
from pyspark.sql.types import StructType

from tabpodium import Recipe
from tabpodium.operators import vocabulary
from tabpodium.plans.scoring import fit_naive_bayes
from tabpodium.streaming.job import stream_parquet
from tabpodium.streaming.naive_bayes import RunningNaiveBayes
from tabpodium.streaming.profiles import CategoryCounts, NullReport, NumericProfile
from tests.support import get_class_names, collect_sorted_rows

LATENESS_RECIPE = Recipe("late", ids=["id"])
TRAINING_SCHEMA = "id bigint, late int, calm int, storm int"
RECORD_SCHEMA = "message bigint, id bigint, day string, calm int, storm int"
LABEL_SCHEMA = "report bigint, id bigint, late int"
CALM, STORM = (1, 0), (0, 1)


@pytest.fixture
def arrive(spark, table, tmp_path):
    """Provide a helper that appends rows to a per-schema directory and returns a stream over it."""
    source_dirs = {}

    def append_rows(rows, schema):
        source_dir = source_dirs.setdefault(
            schema, f"{tmp_path}/inbox{len(source_dirs)}"
        )
        table(rows, schema).coalesce(1).write.mode("append").parquet(source_dir)
        return stream_parquet(spark, source_dir, schema)

    return append_rows


@pytest.fixture(scope="module")
def late_in_a_storm(table, tmp_path_factory):
    train_df = table([(1, 0, *CALM), (2, 1, *STORM)], TRAINING_SCHEMA)
    return fit_naive_bayes(
        train_df, LATENESS_RECIPE, 0.1, str(tmp_path_factory.mktemp("scorer"))
    )


def simulate_crash_before_commit(job):
    """Delete the last checkpoint commit so the job replays a batch it has already written."""
    commits_dir = Path(job.folder) / "progress" / "commits"
    last_batch_id = max(int(path.name) for path in commits_dir.glob("[0-9]*"))
    for path in [
        *commits_dir.glob(f"{last_batch_id}*"),
        *commits_dir.glob(f".{last_batch_id}.*"),
    ]:
        path.unlink()


def test_null_report_counts_late_rows_in_their_event_day(spark, arrive, folder):
    job = NullReport(spark, folder, period="day")
    schema = "day string, fare double"
    job.catch_up(arrive([("mon", None), ("tue", 1.0)], schema))
    simulate_crash_before_commit(job)
    job.catch_up(arrive([("mon", np.nan), (None, None)], schema))
    assert collect_sorted_rows(job.result()) == [
        ("mon", "fare", 2, 1, 50.0),
        (None, "fare", 1, 1, 100.0),
    ]


def test_numeric_profile_deduplicates_redelivered_messages(spark, arrive, folder):
    job = NumericProfile(spark, folder, "message")
    schema = "message bigint, fare double"
    job.catch_up(arrive([(1, -1.9), (1, -1.9), (2, -1.0)], schema))
    simulate_crash_before_commit(job)
    job.catch_up(arrive([(1, -1.9), (3, 2.5)], schema))
    assert collect_sorted_rows(job.result()) == [
        ("fare", 3, -1, 2, pytest.approx(0.5**0.5), True)
    ]


def test_category_indices_update_with_streamed_counts(spark, table, arrive, folder):
    job = CategoryCounts(spark, folder, table([("a",), ("a",), ("b",)], "port string"))
    job.catch_up(arrive([("b",), (None,)], "port string"))
    simulate_crash_before_commit(job)
    job.catch_up(arrive([("b",)], "port string"))
    expected = [("0", 1, None, 2), ("a", 2, 0, 1), ("b", 3, 1, 0)]
    assert collect_sorted_rows(job.result().drop("column_name")) == expected


def test_streaming_model_matches_batch_model(spark, table, arrive, folder):
    schema = "late string, wind int, hull int"
    batch1 = [("no", 1, 7), ("no", None, 7), ("yes", 4, 7)]
    batch2 = [(None, -9, 7), ("no", 12, 7)]
    job = RunningNaiveBayes(spark, folder, "late", ["hull", "wind"], smoothing=0.6)
    job.catch_up(arrive(batch1, schema))
    simulate_crash_before_commit(job)
    job.catch_up(arrive(batch2, schema))
    batch_scorer = fit_naive_bayes(
        table(batch1 + batch2, schema), Recipe("late"), 0.6, f"{folder}/whole"
    )
    streamed_params = job.result().collect()
    assert len(streamed_params) == 3 * 2
    for row in streamed_params:
        class_idx = get_class_names(batch_scorer.preparation).index(row.class_value)
        feature_idx = batch_scorer.preparation.features.index(row.feature)
        assert row.log_prior == pytest.approx(batch_scorer.model.intercepts[class_idx])
        assert row.log_weight == pytest.approx(
            batch_scorer.model.weights[class_idx][feature_idx]
        )
