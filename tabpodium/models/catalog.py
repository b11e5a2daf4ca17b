"""Available classifiers and their hyperparameter grids."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import dataclass, replace
from itertools import product
from typing import Any

from pyspark.ml import classification
from pyspark.sql import SparkSession

from tabpodium.models.base import Model, Params, Trainer
from tabpodium.models.boosting import BoostingTrainer
from tabpodium.models.decision_tree import TreeTrainer
from tabpodium.models.forest import ForestTrainer
from tabpodium.models.linear import LinearModel, TabledLinearModel
from tabpodium.models.logistic import LogisticTrainer
from tabpodium.models.mllib import MLlibModel
from tabpodium.models.naive_bayes import NaiveBayesTrainer
from tabpodium.models.one_vs_rest import OneVsRestTrainer
from tabpodium.models.perceptron import PerceptronTrainer
from tabpodium.models.support_vectors import SupportVectorTrainer
from tabpodium.sources import files


@dataclass(frozen=True)
class Classifier:
    """A named trainer whose ``choices`` map MLlib parameter names to candidate values."""

    name: str
    trainer: type[Trainer]
    choices: dict[str, Sequence[Any]]

    @property
    def grid(self) -> list[Params]:
        """All parameter combinations; the last parameter varies fastest."""
        return [
            dict(zip(self.choices, values))
            for values in product(*self.choices.values())
        ]

    def trying(self, **choices: Sequence[Any]) -> Classifier:
        """Return a copy with the given parameter choices added or overridden."""
        return replace(self, choices={**self.choices, **choices})

    def obstacle(
        self, num_classes: int, has_negative_features: bool = False
    ) -> str | None:
        """Return the reason the classifier cannot be trained on such data, or None if it can."""
        if self.trainer.binary_only and num_classes != 2:
            return f"it needs exactly two classes and the target has {num_classes}"
        if self.trainer.non_negative_only and has_negative_features:
            return "it cannot use negative inputs"
        return None


# The search grid of each classifier. The perceptron has a single grid point, so it is not tuned.
LOGISTIC_REGRESSION = Classifier(
    "LogisticRegression", LogisticTrainer, {"maxIter": [10, 15, 20]}
)
LINEAR_SVC = Classifier(
    "LinearSVC", SupportVectorTrainer, {"maxIter": [10, 15], "regParam": [0.1, 0.01]}
)
NAIVE_BAYES = Classifier(
    "NaiveBayes", NaiveBayesTrainer, {"smoothing": [0.0, 0.2, 0.4, 0.6]}
)
RANDOM_FOREST = Classifier(
    "RandomForestClassifier", ForestTrainer, {"maxDepth": [2, 5, 10]}
)
BOOSTED_TREES = Classifier(
    "GBTClassifier", BoostingTrainer, {"maxIter": [10, 15, 50, 100]}
)
DECISION_TREE = Classifier(
    "DecisionTreeClassifier", TreeTrainer, {"maxBins": [10, 20, 40, 80, 100]}
)
PERCEPTRON = Classifier(
    "MultilayerPerceptronClassifier", PerceptronTrainer, {"maxIter": [100]}
)
ONE_VS_REST = Classifier("OneVsRest", OneVsRestTrainer, {"regParam": [0.1, 0.01]})

# Classifiers that can be selected by name in a settings file.
STANDARD_CLASSIFIERS = (
    LOGISTIC_REGRESSION,
    LINEAR_SVC,
    NAIVE_BAYES,
    RANDOM_FOREST,
    BOOSTED_TREES,
    DECISION_TREE,
    PERCEPTRON,
)
CLASSIFIERS_BY_NAME = {
    classifier.name: classifier for classifier in STANDARD_CLASSIFIERS
}


def classifiers_named(names: Iterable[str]) -> list[Classifier]:
    """Look up standard classifiers by their exact names."""
    try:
        return [CLASSIFIERS_BY_NAME[name] for name in names]
    except KeyError as exc:
        raise ValueError(
            f"unknown classifier {exc}; use {list(CLASSIFIERS_BY_NAME)}"
        ) from None


def load_model(spark: SparkSession, model_dir: str) -> Model:
    """Load a saved model of any type from ``model_dir``."""
    metadata = files.read_document(spark, f"{model_dir}/model.json")
    if metadata["kind"] == LinearModel.__name__:
        return LinearModel(**metadata["fields"])
    if metadata["kind"] == TabledLinearModel.__name__:
        return TabledLinearModel.load(spark, model_dir, **metadata["fields"])
    reader = getattr(classification, metadata["kind"]).read().session(spark)
    return MLlibModel(reader.load(f"{model_dir}/mllib"))
