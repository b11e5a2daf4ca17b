"""Classifier leaderboards for tables of any size, on Spark."""

from tabpodium.functions.vectors import for_mllib
from tabpodium.models.catalog import STANDARD_CLASSIFIERS, Classifier, classifiers_named
from tabpodium.operators.preparation import Preparation, Recipe
from tabpodium.operators.splitting import Split
from tabpodium.plans.scoring import Scorer
from tabpodium.plans.training_run import TrainingRun, run_leaderboard
from tabpodium.session import session_builder

__all__ = [
    "STANDARD_CLASSIFIERS",
    "Classifier",
    "Preparation",
    "Recipe",
    "Scorer",
    "Split",
    "TrainingRun",
    "classifiers_named",
    "for_mllib",
    "run_leaderboard",
    "session_builder",
]
