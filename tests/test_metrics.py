"""Accuracy and F1, against MLlib's evaluator."""

import random

import pytest
from pyspark.ml.evaluation import MulticlassClassificationEvaluator

from tabpodium.operators.metrics import class_scores, overall_scores, result_text
from tests.support import by_first_column

SCHEMA = "label double, prediction double"


@pytest.fixture
def predictions(table):
    """Class 3 is never predicted and class 4 is never actual."""
    chance = random.Random(3)
    pairs = [
        (chance.choice([0, 0, 1, 2, 3]), chance.choice([0, 1, 2, 4]))
        for _ in range(200)
    ]
    return table(pairs, SCHEMA)


def evaluated(predictions, metric, **params):
    evaluator = MulticlassClassificationEvaluator(metricName=metric, **params)
    return pytest.approx(evaluator.evaluate(predictions))


def test_overall_scores_equal_mllibs(predictions):
    scores = overall_scores(predictions).first()
    assert scores.accuracy / 100 == evaluated(predictions, "accuracy")
    assert scores.weighted_f1 == evaluated(predictions, "f1")


def test_class_scores_equal_mllibs(predictions):
    scores = by_first_column(class_scores(predictions))
    assert scores[1].class_precision == evaluated(
        predictions, "precisionByLabel", metricLabel=1
    )
    assert scores[1].class_recall == evaluated(
        predictions, "recallByLabel", metricLabel=1
    )
    assert scores[1].f1 == evaluated(predictions, "fMeasureByLabel", metricLabel=1)
    assert (scores[3].class_precision, scores[4].class_recall) == (0, 0)


def test_no_rows_give_no_accuracy(table):
    assert tuple(overall_scores(table([], SCHEMA)).first()) == (0, 0, None, "N/A", None)


def test_the_result_is_cut_and_not_rounded(table):
    texts = {81.259: "81.25", 100.0: "100.0", 7.6929: "7.692", 0.0: "0.0"}
    texts |= {1e-5: "0.000", None: "N/A"}
    rows = table([(accuracy,) for accuracy in texts], "accuracy double")
    assert dict(rows.select("accuracy", result_text("accuracy")).collect()) == texts
