"""End-to-end training tests on small tables: failures, restarts and unsupported inputs."""

from dataclasses import replace
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tabpodium import Recipe, Scorer, Split, TrainingRun, run_leaderboard
from tabpodium.models import catalog
from tabpodium.models.linear import LinearModel
from tabpodium.plans import training_set
from tabpodium.plans.scoring import fit_naive_bayes
from tests.sample_tables import VOYAGE_SCHEMA, generate_voyages
from tests.support import (
    index_by_first_column,
    get_physical_plan,
    collect_sorted_rows,
    session_settings,
)

LATENESS = Recipe("late", ids=["id"])
BY_ID = Split("id")
FOREST = catalog.RANDOM_FOREST.trying(maxDepth=[3])
# All classifiers, with small parameter grids to limit the number of Spark jobs.
FAST_CLASSIFIERS = [
    catalog.LOGISTIC_REGRESSION.trying(maxIter=[1, 2]),
    catalog.LINEAR_SVC.trying(maxIter=[2], regParam=[0.1]),
    catalog.NAIVE_BAYES,
    FOREST,
    catalog.BOOSTED_TREES.trying(maxIter=[2]),
    catalog.DECISION_TREE.trying(maxBins=[10]),
    catalog.PERCEPTRON.trying(maxIter=[2]),
    catalog.ONE_VS_REST.trying(regParam=[0.1], maxIter=[2]),
]


def get_skipped_classifiers(run):
    return {
        row.classifier for row in run.leaderboard().collect() if row.result == "N/A"
    }


def lose_the_disk(model, spark, path):
    Path(path).mkdir(parents=True)
    raise OSError("no space left")


def test_scorer_can_be_refitted_after_partial_save(spark, table, folder, monkeypatch):
    df = table(generate_voyages(40), VOYAGE_SCHEMA)
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(LinearModel, "save", lose_the_disk)
        fit_naive_bayes(df, LATENESS, 0.6, folder)
    assert not Scorer.is_saved(spark, folder)
    assert (
        fit_naive_bayes(df, LATENESS, 0.6, folder).model
        == Scorer.load(spark, folder).model
    )


def test_resumed_run_matches_uninterrupted_run(spark, table, folder, monkeypatch):
    df = table(generate_voyages(), VOYAGE_SCHEMA)
    classifiers = [FOREST, catalog.NAIVE_BAYES]
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(LinearModel, "save", lose_the_disk)
        run_leaderboard(df, LATENESS, classifiers, BY_ID, folder)
    resumed = TrainingRun.load(spark, folder)
    assert resumed.train(classifiers) == ["NaiveBayes"]
    assert resumed.train(classifiers) == []

    baseline = run_leaderboard(
        df.repartition(3), LATENESS, classifiers, BY_ID, f"{folder}-whole"
    )
    assert [row.attempt for row in resumed.leaderboard().collect()] == [1, 2]
    assert collect_sorted_rows(
        resumed.leaderboard().drop("attempt")
    ) == collect_sorted_rows(baseline.leaderboard().drop("attempt"))
    assert collect_sorted_rows(resumed.predictions()) == collect_sorted_rows(
        baseline.predictions()
    )


def test_resume_rejects_changed_configuration(table, folder):
    df = table(generate_voyages(40), VOYAGE_SCHEMA)
    run = run_leaderboard(df, LATENESS, [FOREST], BY_ID, folder)
    with pytest.raises(ValueError, match="another grid"):
        run.train([catalog.RANDOM_FOREST])
    with pytest.raises(ValueError, match="another way"):
        TrainingRun.start(df, LATENESS, replace(BY_ID, seed=1), folder)


def test_fit_on_train_prevents_test_set_leakage(table, folder):
    def run_training(rows, run_name):
        rows = table(rows, VOYAGE_SCHEMA)
        path = f"{folder}/{run_name}"
        return run_leaderboard(rows, LATENESS, [FOREST], BY_ID, path, fit_on_train=True)

    baseline = run_training(generate_voyages(), "first")
    test_ids = {row.id for row in baseline.data.test_rows.collect()}
    modified_rows = [
        (r[0], "yes", "z", 99, 1e9, "far", 2) if r[0] in test_ids else r
        for r in generate_voyages()
    ]
    assert collect_sorted_rows(
        run_training(modified_rows, "second").diagnostics()
    ) == collect_sorted_rows(baseline.diagnostics())


def test_skips_incompatible_classifiers(table, folder):
    recipe = Recipe("berth", ids=["id"], scale=False)
    run = run_leaderboard(
        table(generate_voyages(), VOYAGE_SCHEMA),
        recipe,
        FAST_CLASSIFIERS[1:5],
        BY_ID,
        folder,
    )
    leaderboard = index_by_first_column(run.leaderboard())
    assert list(leaderboard) == [
        classifier.name for classifier in FAST_CLASSIFIERS[1:5]
    ]
    assert get_skipped_classifiers(run) == {"LinearSVC", "GBTClassifier", "NaiveBayes"}
    assert "exactly two classes" in leaderboard["LinearSVC"].skip_reason
    assert "negative" in leaderboard["NaiveBayes"].skip_reason
    with pytest.raises(LookupError, match="negative inputs"):
        run.model("NaiveBayes")


def test_single_class_is_always_predicted(table, folder):
    run = run_leaderboard(
        table(generate_voyages(40), VOYAGE_SCHEMA),
        Recipe("hull"),
        FAST_CLASSIFIERS,
        folder=folder,
    )
    assert get_skipped_classifiers(run) == {"LinearSVC", "GBTClassifier"}
    assert {row.accuracy for row in run.leaderboard().filter("trained").collect()} == {
        100
    }


@pytest.mark.parametrize("side", ["train", "test"])
def test_handles_class_with_single_row(table, folder, side):
    df = BY_ID.assign(table(generate_voyages(40), VOYAGE_SCHEMA))
    minority_id = df.filter(df.side == side).first().id
    df = df.selectExpr("* EXCEPT (late, side, fold)", f"id = {minority_id} AS late")
    run = run_leaderboard(df, LATENESS, FAST_CLASSIFIERS, BY_ID, folder)
    assert get_skipped_classifiers(run) == set()
    assert min(row.accuracy for row in run.leaderboard().collect()) > 50
    assert run.diagnostics().filter("value IS NULL OR isnan(value)").isEmpty()


def test_supports_arbitrary_column_names(table, folder):
    column_names = [
        "row",
        "${target}",
        "label",
        "features",
        "side.fold",
        "it's `${odd}`",
        "first",
    ]
    df = table(generate_voyages(), VOYAGE_SCHEMA).toDF(*column_names)
    run = run_leaderboard(df, Recipe("${target}", ids=["row"]), [FOREST], folder=folder)
    scored_df = run.scorer().score(df, column_names)
    assert scored_df.columns == [*column_names, "predicted", "probability"]
    assert collect_sorted_rows(
        scored_df.select("row", "predicted")
    ) == collect_sorted_rows(run.predictions().select("row", "predicted"))


def test_empty_table_skips_all_classifiers(table, folder):
    run = run_leaderboard(
        table([], VOYAGE_SCHEMA), LATENESS, FAST_CLASSIFIERS, BY_ID, folder
    )
    assert get_skipped_classifiers(run) == {
        classifier.name for classifier in FAST_CLASSIFIERS
    }


def test_saved_best_scorer_reproduces_run_predictions_from_raw_rows(
    spark, table, folder
):
    df = table(generate_voyages(), VOYAGE_SCHEMA)
    run = run_leaderboard(
        df, LATENESS, [catalog.NAIVE_BAYES, FOREST], BY_ID, f"{folder}/run"
    )
    run.scorer().save(f"{folder}/winner")
    best_scorer = Scorer.load(spark, f"{folder}/winner")
    expected_df = run.predictions().select("id", "predicted", "probability")
    assert best_scorer.classifier == FOREST.name
    assert collect_sorted_rows(
        best_scorer.score(df.drop("late"))
    ) == collect_sorted_rows(expected_df)


def test_prediction_filter_does_not_inline_scoring_expression(spark, folder, capsys):
    df = spark.range(50).selectExpr(
        "id",
        "id % 2 AS late",
        *(f"nullif(id % {n}, 1) AS input{n}" for n in range(2, 8)),
    )
    scored_df = (
        fit_naive_bayes(df, LATENESS, 1.0, folder).score(df).filter("predicted = '1'")
    )
    (filter_node,) = [
        line
        for line in get_physical_plan(scored_df, capsys).splitlines()
        if "Filter" in line
    ]
    assert "_scores" in filter_node


@pytest.mark.parametrize("written_again", ["first.parquet", "second.parquet"])
def test_resume_rejects_changed_input_files(
    spark, table, tmp_path, folder, written_again
):
    input_dir = tmp_path / "50% of the input"
    arrow_table = table(generate_voyages(40), VOYAGE_SCHEMA).toArrow()
    input_dir.mkdir()
    pq.write_table(arrow_table, input_dir / "first.parquet")
    for _ in range(2):
        TrainingRun.start(spark.read.parquet(str(input_dir)), LATENESS, BY_ID, folder)
    pq.write_table(arrow_table[:10], input_dir / written_again)
    with pytest.raises(ValueError, match="input files have changed"):
        TrainingRun.start(spark.read.parquet(str(input_dir)), LATENESS, BY_ID, folder)


@pytest.mark.parametrize("values_per_task", [100, 400])
def test_seeded_forest_is_independent_of_parallelism(
    spark, table, folder, monkeypatch, values_per_task
):
    monkeypatch.setattr(training_set, "FEWEST_VALUES", 50)
    monkeypatch.setattr(FOREST.trainer, "values_per_task", values_per_task)

    def train_and_predict(parallelism):
        with session_settings(
            spark, {"spark.sql.leafNodeDefaultParallelism": parallelism}
        ):
            df = table(generate_voyages(), VOYAGE_SCHEMA).repartition(parallelism)
            run = run_leaderboard(
                df, LATENESS, [FOREST], BY_ID, f"{folder}/{parallelism}"
            )
            with FOREST.trainer.arranged(run.data.folds) as folds:
                assert folds.rows.rdd.getNumPartitions() >= 3
            return collect_sorted_rows(run.predictions())

    assert train_and_predict(2) == train_and_predict(7)


def test_run_without_split_key_does_not_shuffle_raw_rows(
    table, folder, monkeypatch, capsys
):
    plans = []
    original_write_sides = training_set.write_sides

    def write_sides_spy(split_df, path, **options):
        plans.append(get_physical_plan(split_df, capsys))
        return original_write_sides(split_df, path, **options)

    monkeypatch.setattr(training_set, "write_sides", write_sides_spy)
    df = table(generate_voyages(100) * 3, VOYAGE_SCHEMA)
    stored_df = TrainingRun.start(df, LATENESS, Split(), folder).data.rows
    exchanges = [line for line in plans[0].splitlines() if "Exchange" in line]
    assert exchanges and not [line for line in exchanges if "port" in line]
    columns = ["id", "side", "fold"]
    assert collect_sorted_rows(stored_df.select(columns)) == collect_sorted_rows(
        Split().assign(df).select(columns)
    )
