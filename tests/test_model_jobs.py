"""Test model training jobs by checking held-out accuracy and recomputing reported results.

Jobs with the same target share a run folder so that each classifier is tuned only once.
"""

from dataclasses import dataclass

import numpy as np
import pandas as pd
import pytest

from tabpodium import TrainingRun
from tabpodium.jobs import bookings, leaderboards
from tabpodium.jobs.passenger_tables import (
    PASSENGER_SPLIT,
    ROW_SPLIT,
    CABIN_TYPE_RECIPE,
    SURVIVAL_RECIPE,
    VERDICT_RECIPE,
)
from tabpodium.jobs.shared_sql import LATEST_BOOKINGS, LATEST_OUTCOMES, PASSENGER_HASH
from tabpodium.models.catalog import CLASSIFIERS_BY_NAME
from tabpodium.sources.tables import read_table
from tests.support import (
    assert_beats_baseline,
    get_class_names,
    compute_majority_class_accuracy,
    run_sql,
    to_pandas,
)


@dataclass
class JobRunner:
    """Callable that runs jobs in a training run's folder and exposes its prepared data."""

    run: TrainingRun
    data_dir: str

    def __post_init__(self):
        preparation = self.run.data.preparation
        rows = self.run.data.rows.orderBy(*preparation.recipe.ids).collect()
        self.features, self.classes = preparation.features, np.array(
            get_class_names(preparation)
        )
        self.inputs = np.array([row.features.toArray() for row in rows])
        self.labels = np.array([int(row.label) for row in rows])
        self.guessing = 100 * np.mean(self.labels == 0)

    def __call__(self, job):
        result = to_pandas(job(self.run.spark, self.data_dir, self.run.folder))
        return result.sort_values(result.columns[0], kind="stable", ignore_index=True)

    def scores(self, coefficients):
        weights = coefficients.set_index("feature").coefficient
        assert sorted(weights.index) == sorted([*self.features, "intercept"])
        return self.inputs @ weights[self.features] + weights["intercept"]

    def class_scores(self, coefficients):
        by_class = coefficients.groupby("class_value")
        return np.column_stack(
            [self.scores(by_class.get_group(name)) for name in self.classes]
        )

    def gain_of(self, class_scores):
        return 100 * np.mean(class_scores.argmax(axis=1) == self.labels) - self.guessing


@pytest.fixture(scope="module")
def task(spark, tables, tmp_path_factory):
    def create_runner(table_name, recipe, split):
        df = read_table(spark, tables, table_name)
        folder = str(tmp_path_factory.mktemp("run"))
        return JobRunner(TrainingRun.start(df, recipe, split, folder), tables)

    return create_runner


@pytest.fixture(scope="module")
def survival(task):
    return task("passengers", SURVIVAL_RECIPE, PASSENGER_SPLIT)


@pytest.fixture(scope="module")
def cabins(task):
    return task("passengers", CABIN_TYPE_RECIPE, PASSENGER_SPLIT)


@pytest.fixture(scope="module")
def verdicts(task):
    return task("questionnaires", VERDICT_RECIPE, ROW_SPLIT)


def sigmoid(logits):
    return np.exp(-np.logaddexp(0, -logits))


def log_loss(logits, labels):
    return np.mean(np.logaddexp(0, logits) - labels * logits)


def compute_min_log_loss(task):
    """Return the minimum log loss, using 25 Newton iterations to reach convergence."""
    inputs = np.column_stack([task.inputs, np.ones(len(task.labels))])
    weights = np.zeros(inputs.shape[1])
    for _ in range(25):
        probs = sigmoid(inputs @ weights)
        hessian = inputs.T * (probs * (1 - probs)) @ inputs
        weights -= np.linalg.pinv(hessian) @ inputs.T @ (probs - task.labels)
    return log_loss(inputs @ weights, task.labels)


def test_grid_search_selects_first_best_grid_point(survival):
    scores = survival(leaderboards.cv_grid_scores)
    assert len(scores) == 92
    assert scores.fold_rows.between(1598, 1902).all()
    for name, group in scores.groupby("classifier"):
        mean_f1 = group.groupby("grid_point").f1.mean()
        np.testing.assert_allclose(group.mean_f1, mean_f1[group.grid_point])
        assert set(group.grid_point[group.best]) == {mean_f1.round(12).idxmax()}
        assert mean_f1.max() >= (0.58 if name == "NaiveBayes" else 0.72)


def test_multiclass_leaderboard_skips_binary_classifiers(cabins):
    leaderboard = cabins(leaderboards.leaderboard_multiclass)
    assert set(leaderboard.classifier) == set(CLASSIFIERS_BY_NAME)
    assert set(leaderboard.classes) == {len(cabins.classes)}
    assert set(leaderboard.classifier[leaderboard.result == "N/A"]) == {
        "LinearSVC",
        "GBTClassifier",
    }
    assert_beats_baseline(leaderboard[leaderboard.trained], cabins.guessing, 20)


def test_wide_table_models_beat_baseline(verdicts):
    leaderboard = verdicts(leaderboards.leaderboard_wide_table)
    assert list(leaderboard.width) == [63] * 3
    assert set(leaderboard.total_rows) == {len(verdicts.labels)}
    assert_beats_baseline(leaderboard, verdicts.guessing, 25)


def test_negative_features_skip_only_naive_bayes(spark, tables, survival):
    leaderboard = to_pandas(leaderboards.leaderboard_unscaled(spark, tables))
    assert list(leaderboard.trained) == [True, False, True]
    assert_beats_baseline(leaderboard[leaderboard.trained], survival.guessing, 12)


@pytest.mark.parametrize(
    "job",
    [leaderboards.leaderboard_skew_treated, leaderboards.leaderboard_fractions_kept],
)
def test_preprocessing_variants_are_compared_on_same_split(
    spark, tables, survival, job
):
    leaderboard = to_pandas(job(spark, tables))
    accuracy_off, accuracy_on = (
        group.accuracy for _, group in leaderboard.groupby(leaderboard.columns[0])
    )
    assert len(accuracy_off) == len(accuracy_on) == 3
    assert list(accuracy_off) != list(accuracy_on)
    assert leaderboard.test_rows.nunique() == 1
    assert_beats_baseline(leaderboard, survival.guessing, 12)


def test_leak_free_run_evaluates_on_portable_hash_split(spark, tables):
    leaderboard = to_pandas(leaderboards.leaderboard_leak_free(spark, tables))
    labelled_sql = "(FROM passengers WHERE survived IS NOT NULL)"
    counts_sql = f"SELECT count(*), count(*) FILTER ({PASSENGER_HASH} % 100 >= 70) FROM {labelled_sql}"
    assert list(leaderboard.classifier) == list(CLASSIFIERS_BY_NAME)
    assert (
        leaderboard[["total_rows", "test_rows"]].values
        == np.array(run_sql(counts_sql, tables))
    ).all()
    assert leaderboard.weighted_f1.between(0.58, 1).all()
    assert_beats_baseline(
        leaderboard,
        compute_majority_class_accuracy(tables, labelled_sql, "survived"),
        12,
    )


def test_resumed_run_matches_uninterrupted_run(spark, tables, survival):
    leaderboard = to_pandas(leaderboards.leaderboard_resume(spark, tables))
    survival.run.train([CLASSIFIERS_BY_NAME[name] for name in leaderboard.classifier])
    expected = to_pandas(survival.run.leaderboard()).set_index("classifier")
    assert list(leaderboard.attempt) == [1, 1, 2, 2]
    assert list(leaderboard.accuracy) == list(expected.accuracy[leaderboard.classifier])


def test_best_model_predicts_outcomes_of_new_bookings(spark, tables):
    scored = to_pandas(bookings.best_model_score_bookings(spark, tables))
    ground_truth = f"""SELECT passenger_id, message_id, survived::VARCHAR AS survived
        FROM {LATEST_BOOKINGS} LEFT JOIN {LATEST_OUTCOMES} USING (passenger_id)"""
    ground_truth = run_sql(ground_truth, tables).to_pandas()
    joined = scored.merge(ground_truth)
    assert len(joined) == len(scored.dropna()) == len(ground_truth)
    assert (joined.predicted == joined.survived).sum() >= 0.7 * joined.survived.count()


def test_retraining_persists_old_and_new_models(spark, tables, folder):
    scores = to_pandas(bookings.retrain_with_outcomes(spark, tables, folder))
    new_rows_sql = f"""SELECT passenger_id FROM {LATEST_BOOKINGS} JOIN {LATEST_OUTCOMES} USING (passenger_id)
        ANTI JOIN passengers USING (passenger_id)"""
    assert set(scores.new_rows) == {run_sql(new_rows_sql, tables).num_rows}
    assert scores.accuracy.min() >= 68
    training_sizes = [
        TrainingRun.load(spark, f"{folder}/{name}").data.folds.training_size()
        for name in ("before", "after")
    ]
    row = scores.iloc[0]
    assert training_sizes == [row.old_rows, row.old_rows + row.new_rows - row.test_rows]
