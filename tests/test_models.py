"""Compare optimized fitting and tuning with the standard MLlib implementations."""

from math import inf

import numpy as np
import pytest
from pyspark.ml import classification as mllib
from pyspark.ml.evaluation import MulticlassClassificationEvaluator
from pyspark.ml.tuning import CrossValidator

from tabpodium import Recipe, Split
from tabpodium.models import catalog, linear
from tabpodium.models.boosting import BoostingTrainer, evaluate_by_round
from tabpodium.models.linear import LinearModel
from tabpodium.models.naive_bayes import NaiveBayesTrainer
from tabpodium.models.one_vs_rest import OneVsRestTrainer
from tabpodium.models.tuning import tune
from tabpodium.operators.metrics import compute_overall_metrics
from tabpodium.plans.training_set import TrainingSet
from tests.sample_tables import VOYAGE_SCHEMA, generate_voyages
from tests.support import collect_sorted_rows


def build_training_set(table, tmp_path_factory, target):
    df = table(generate_voyages(), VOYAGE_SCHEMA)
    folder = str(tmp_path_factory.mktemp(target))
    return TrainingSet.build(df, Recipe(target, ["id"]), Split("id"), folder)


@pytest.fixture(scope="module")
def two_classes(table, tmp_path_factory):
    return build_training_set(table, tmp_path_factory, "late")


@pytest.fixture(scope="module")
def three_classes(table, tmp_path_factory):
    return build_training_set(table, tmp_path_factory, "berth")


def collect_predictions(model, data):
    return collect_sorted_rows(model.transform(data.rows).select("id", "prediction"))


@pytest.mark.parametrize(
    ("classifier", "estimator"),
    [
        (
            catalog.LOGISTIC_REGRESSION.trying(maxIter=[1, 3, 40, 50]),
            mllib.LogisticRegression,
        ),
        (catalog.NAIVE_BAYES.trying(smoothing=[200.0, 0.2]), mllib.NaiveBayes),
    ],
)
def test_tuning_matches_mllib_cross_validation(two_classes, classifier, estimator):
    estimator = estimator()
    grid = [
        {estimator.getParam(k): v for k, v in params.items()}
        for params in classifier.grid
    ]
    expected = CrossValidator(
        estimator=estimator,
        estimatorParamMaps=grid,
        evaluator=MulticlassClassificationEvaluator(),
        numFolds=4,
        foldCol="fold",
        parallelism=4,
    ).fit(two_classes.folds.rows)
    tuned = tune(classifier.trainer(two_classes.folds), classifier.grid)
    mean_f1 = [score.mean_f1 for score in tuned.scores if score.fold == 0]
    assert mean_f1 == pytest.approx(expected.avgMetrics)
    assert collect_predictions(tuned.model, two_classes) == collect_predictions(
        expected, two_classes
    )


def test_naive_bayes_from_aggregates_matches_mllib(three_classes):
    (model,) = NaiveBayesTrainer(three_classes.folds).fit_grid(
        [{"smoothing": 0.4}], without=2
    )
    expected = mllib.NaiveBayes(smoothing=0.4).fit(
        three_classes.folds.training(without=2)
    )
    np.testing.assert_allclose(model.intercepts, expected.pi.toArray())
    np.testing.assert_allclose(model.weights, expected.theta.toArray())


def test_one_vs_rest_matches_mllib(three_classes):
    (model,) = OneVsRestTrainer(three_classes.folds).fit_grid([{"regParam": 0.1}])
    estimator = mllib.OneVsRest(classifier=mllib.LogisticRegression(regParam=0.1))
    expected = estimator.fit(three_classes.folds.rows)
    expected_weights = [
        binary_model.coefficients.toArray() for binary_model in expected.models
    ]
    np.testing.assert_allclose(model.weights, expected_weights, atol=1e-6)
    assert collect_predictions(model, three_classes) == collect_predictions(
        expected, three_classes
    )


def test_truncated_boosting_model_matches_fit_with_fewer_rounds(two_classes):
    trainer = BoostingTrainer(two_classes.folds, seed=5)
    truncated_model, full_model = trainer.fit_grid([{"maxIter": 2}, {"maxIter": 5}])
    expected = mllib.GBTClassifier(maxIter=2, seed=5).fit(trainer.training_rows())
    assert len(truncated_model.fitted.trees) == 2
    assert (
        truncated_model.fitted.toDebugString.splitlines()[1:]
        == expected.toDebugString.splitlines()[1:]
    )

    curve = {
        row.rounds: row
        for row in evaluate_by_round(full_model.fitted, two_classes.rows).collect()
    }
    assert sorted(curve) == [1, 2, 3, 4, 5]
    for rounds, model in ((2, truncated_model), (5, full_model)):
        test_metrics = compute_overall_metrics(
            model.transform(two_classes.test_rows)
        ).first()
        train_metrics = compute_overall_metrics(
            model.transform(two_classes.folds.rows)
        ).first()
        assert curve[rounds].train_accuracy == train_metrics.accuracy
        assert curve[rounds].test_accuracy == test_metrics.accuracy
        assert curve[rounds].test_f1 == test_metrics.weighted_f1


@pytest.mark.parametrize("weights_in_sql", [0, 500])
def test_linear_model_handles_ties_and_negative_infinite_weights(
    table, monkeypatch, weights_in_sql
):
    monkeypatch.setattr(linear, "MAX_WEIGHTS_IN_SQL", weights_in_sql)
    monkeypatch.setattr(linear, "SCORES_PER_BLOCK", 6)
    weights = [[-inf, 0.0, -inf], [0.0, float(np.log(3)), -inf]]
    model = LinearModel([0.0, 2.0], [0.0, 0.0], weights, softmax=True)
    features = [[0.0, 0.0, 0.0], [0.5, 0.0, 0.0], [0.0, 1.0, 0.0], [0.0, 0.0, 1.0]]
    df = table(enumerate(features), "id int, features array<double>")
    scored_df = model.transform(df.coalesce(1))
    _, predictions, probs = zip(
        *collect_sorted_rows(scored_df.select("id", "prediction", "probability"))
    )
    assert predictions == (0, 2, 2, 0)
    assert probs == pytest.approx([0.5, 1, 0.75, 0.5])


@pytest.mark.parametrize(
    ("classifier", "params"),
    [
        (catalog.LOGISTIC_REGRESSION, {"maxIter": 3}),
        (catalog.LINEAR_SVC, {"maxIter": 3}),
        (catalog.NAIVE_BAYES, {"smoothing": 0.0}),
        (catalog.RANDOM_FOREST, {"maxDepth": 2}),
        (catalog.BOOSTED_TREES, {"maxIter": 1}),
        (catalog.DECISION_TREE, {"maxBins": 10}),
        (catalog.PERCEPTRON, {"maxIter": 3}),
        (catalog.ONE_VS_REST, {"maxIter": 3}),
    ],
    ids=lambda value: getattr(value, "name", ""),
)
def test_model_save_load_round_trip(spark, two_classes, folder, classifier, params):
    extra_grid_points = [{"maxIter": 2}] if classifier is catalog.BOOSTED_TREES else []
    model = classifier.trainer(two_classes.folds).fit_grid(
        [params, *extra_grid_points]
    )[0]
    model.save(spark, folder)
    loaded = catalog.load_model(spark, folder)
    feature_names = two_classes.preparation.features
    assert collect_sorted_rows(
        loaded.transform(two_classes.rows)
    ) == collect_sorted_rows(model.transform(two_classes.rows))
    assert loaded.explain(feature_names) == model.explain(feature_names)


def test_unknown_classifier_error_includes_name():
    with pytest.raises(ValueError, match="naivebayes"):
        catalog.classifiers_named(["LinearSVC", "naivebayes"])
