"""Tune multiple classifiers on one train/test split and rank them by test accuracy."""

from __future__ import annotations

import json
import logging
from collections.abc import Collection, Sequence
from copy import copy
from functools import partial
from threading import Semaphore

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import inline, lit

from tabpodium.concurrency import map_concurrently, run_concurrently
from tabpodium.models.base import EXPLANATION_SCHEMA, Folds, Model, Params
from tabpodium.models.catalog import STANDARD_CLASSIFIERS, Classifier, load_model
from tabpodium.models.tuning import FOLD_SCORE_SCHEMA, tune
from tabpodium.operators.metrics import compute_overall_metrics, format_accuracy
from tabpodium.operators.preparation import Recipe
from tabpodium.operators.profiling import find_columns_with_nulls
from tabpodium.operators.splitting import Split
from tabpodium.plans import reports
from tabpodium.plans.scoring import Scorer
from tabpodium.plans.training_set import MAX_VALUES_PER_PARTITION, TrainingSet
from tabpodium.sources import files
from tabpodium.sources.tables import cached

log = logging.getLogger(__name__)

# Bounds on the number of concurrent MLlib fits, unless the caller sets the parallelism.
MIN_CONCURRENT_FITS = 2
MAX_CONCURRENT_FITS = 16

_RESULT_SCHEMA = f"""
    classifier string, position int, attempt int, trained boolean, skip_reason string,
    accuracy double, weighted_f1 double, total_rows bigint, test_rows bigint,
    classes bigint, width int, params string, grid array<string>,
    fold_scores array<struct<{FOLD_SCORE_SCHEMA}>>,
    findings array<struct<{EXPLANATION_SCHEMA}>>"""


class TrainingRun:
    """A run folder holding a training set, its reports, and each classifier's result and model.

    A classifier is complete once its row is written to the ``<folder>/results`` table, which
    happens after its model is saved. Call ``train`` again to resume an interrupted run.
    Methods that take a classifier name default to the most accurate classifier.
    """

    def __init__(self, data: TrainingSet, folder: str) -> None:
        self.data = data
        self.folder = folder
        self.spark = data.preparation.spark
        self._shown: Collection[str] | None = None
        self._models: dict[str, Model] = {}

    @classmethod
    def start(
        cls,
        df: DataFrame,
        recipe: Recipe,
        split: Split = Split(),
        folder: str | None = None,
        fit_on_train: bool = False,
        unfiltered_df: DataFrame | None = None,
    ) -> TrainingRun:
        """Preprocess ``df`` for a new run, or resume the existing run in ``folder``.

        If ``df`` is a subset of the input, pass ``unfiltered_df`` to report nulls on the full input.
        """
        spark = df.sparkSession
        folder = files.resolve_output_folder(spark, folder)
        log.info("the run is kept in %s", folder)
        build = partial(TrainingSet.build, df, recipe, split, folder, fit_on_train)
        if reports.has_reports(spark, folder):
            return cls(build(), folder)
        source_df = df if unfiltered_df is None else unfiltered_df
        data, null_stats = run_concurrently(
            spark, build, lambda: find_columns_with_nulls(source_df).collect()
        )
        reports.store_reports(data, null_stats, folder)
        return cls(data, folder)

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> TrainingRun:
        """Load an existing run."""
        return cls(TrainingSet.load(spark, folder), folder)

    def train(
        self,
        classifiers: Sequence[Classifier] = STANDARD_CLASSIFIERS,
        *,
        at_most: int | None = None,
        parallelism: int | None = None,
    ) -> list[str]:
        """Run one training attempt on the pending classifiers and return the completed names.

        ``at_most`` limits the number of classifiers, and ``parallelism`` limits concurrent fits.
        A classifier that is incompatible with the data is marked complete with a skip reason.
        """
        completed_results = self._stored_results()
        pending = _get_pending_classifiers(classifiers, completed_results)[:at_most]
        if not pending:
            return []
        attempt = 1 + max(
            (result["attempt"] for result in completed_results.values()), default=0
        )
        positions = {
            c.name: position
            for position, c in enumerate(pending, start=len(completed_results))
        }
        fit_semaphore = Semaphore(
            parallelism or choose_fit_parallelism(self.data.folds)
        )

        def train_and_publish(classifier: Classifier) -> None:
            result = self._result_of(classifier, fit_semaphore)
            result.update(attempt=attempt, position=positions[classifier.name])
            files.publish_document(
                self.spark, self._result_path(classifier.name), result
            )

        # Boosting checkpoints to truncate its lineage, so the session needs a checkpoint directory.
        files.get_shared_folder(self.spark)
        slowest_first = sorted(
            pending, key=lambda classifier: -classifier.trainer.jobs_per_fit
        )
        with cached(self.data.folds.rows):
            map_concurrently(self.spark, train_and_publish, slowest_first)
        return list(positions)

    def only(self, classifiers: Sequence[Classifier]) -> TrainingRun:
        """Return a view of this run that reports only on the given classifiers."""
        view = copy(self)
        view._shown = {classifier.name for classifier in classifiers}
        return view

    def nulls(self) -> DataFrame:
        """Return the null count and percentage for each input column that contains nulls."""
        return reports.read_report(self.spark, self.folder, "nulls")

    def treatments(self) -> DataFrame:
        """Return the skewness, bounds and treatment of skewed features, if treatment was enabled."""
        return reports.read_report(self.spark, self.folder, "treatments")

    def minimum(self) -> DataFrame:
        """Return the minimum cleaned value across numeric features, with its column name."""
        return reports.read_report(self.spark, self.folder, "minimum")

    def preview(self) -> DataFrame:
        """Return the label and preprocessed features of five rows, in long format."""
        return reports.read_report(self.spark, self.folder, "preview")

    def leaderboard(self) -> DataFrame:
        """Return one row per completed classifier, in the order requested."""
        return (
            self._result_table()
            .withColumn("result", format_accuracy("accuracy"))
            .coalesce(1)
            .sortWithinPartitions("position")
            .select(
                "classifier",
                "result",
                "accuracy",
                "weighted_f1",
                "total_rows",
                "test_rows",
                "classes",
                "width",
                "trained",
                "skip_reason",
                "params",
                "attempt",
            )
        )

    def grid_scores(self) -> DataFrame:
        """Return the F1 score per tuned classifier, grid point and fold, marking the best points."""
        scores_df = self._result_table().select(
            "classifier", "grid", inline("fold_scores")
        )
        return scores_df.selectExpr("* EXCEPT (grid)", "grid[grid_point] AS params")

    def diagnostics(self) -> DataFrame:
        """Return the saved models' feature importances, coefficients, intercepts and weight counts."""
        diagnostics_df = self._result_table().select("classifier", inline("findings"))
        preparation = self.data.preparation
        for name, result in self._results().items():
            if result["trained"] and result["findings"] is None:
                explanation_df = self.model(name).explain(preparation.features)
                diagnostics_df = diagnostics_df.union(
                    explanation_df.select(lit(name), "*")
                )
        # MLlib reports a second class even when the target has only one.
        diagnostics_df = diagnostics_df.filter(
            f"label IS NULL OR label < {preparation.classes}"
        )
        decoded_df = preparation.with_class_text(diagnostics_df, "label", "class_value")
        return decoded_df.select(
            "classifier", "measure", "class_value", "feature", "value"
        )

    def predictions(self, classifier: str | None = None) -> DataFrame:
        """Return each row's IDs, ``side``, ``actual`` and ``predicted`` class, and model outputs."""
        scored_df = self.scorer(classifier).score_prepared(self.data.rows)
        scored_df = self.data.preparation.with_class_text(scored_df, "label", "actual")
        return scored_df.drop("label", "features", "fold", "prediction")

    def trained(self) -> list[str]:
        """Return trained classifier names by descending accuracy, breaking ties by request order."""
        return [result["classifier"] for result in self._ranking()]

    def params(self, classifier: str | None = None) -> Params:
        """Return the hyperparameters selected for a classifier."""
        return json.loads(self._trained_result(classifier)["params"])

    def model_folder(self, classifier: str | None = None) -> str:
        """Return the path to a classifier's saved model."""
        return f"{self.folder}/{self._trained_result(classifier)['model']}"

    def model(self, classifier: str | None = None) -> Model:
        """Return a classifier's saved model, loading it if it is not cached."""
        folder = self.model_folder(classifier)
        if folder not in self._models:
            self._models[folder] = load_model(self.spark, folder)
        return self._models[folder]

    def scorer(self, classifier: str | None = None) -> Scorer:
        """Build a scorer from a classifier's model and the fitted preprocessing."""
        name = self._trained_result(classifier)["classifier"]
        return Scorer(name, self.data.preparation, self.model(name))

    def _result_of(self, classifier: Classifier, fit_semaphore: Semaphore) -> dict:
        folds = self.data.folds
        skip_reason = classifier.obstacle(
            folds.classes, self.data.preparation.has_negative_features
        )
        if not folds.training_size():
            skip_reason = "there are no training rows"
        result = {
            "classifier": classifier.name,
            "grid": _serialise_grid(classifier),
            "trained": skip_reason is None,
            "skip_reason": skip_reason,
            "total_rows": folds.training_size() + self.data.test_size,
            "test_rows": self.data.test_size,
            "classes": folds.classes,
            "width": folds.width,
        }
        if skip_reason:
            log.warning("%s is skipped: %s", classifier.name, skip_reason)
            return result
        return result | self._tune_and_test(classifier, fit_semaphore)

    def _tune_and_test(self, classifier: Classifier, fit_semaphore: Semaphore) -> dict:
        folds = self.data.folds
        preparation = self.data.preparation
        with classifier.trainer.arranged(folds) as trainer_folds:
            trainer = classifier.trainer(
                trainer_folds, self.data.split.seed, fit_semaphore
            )
            tuning_result = tune(trainer, classifier.grid)
        test_df = folds.in_worthwhile_tasks(self.data.test_rows, self.data.test_size)
        model_path = f"models/{files.make_unique_name(classifier.name)}"
        metrics, explanations, _ = run_concurrently(
            self.spark,
            lambda: compute_overall_metrics(
                tuning_result.model.transform(test_df)
            ).first(),
            lambda: tuning_result.model.explain(preparation.features),
            lambda: tuning_result.model.save(self.spark, f"{self.folder}/{model_path}"),
        )
        self._models[f"{self.folder}/{model_path}"] = tuning_result.model
        log.info(
            "%s with %s: test accuracy %s",
            classifier.name,
            tuning_result.params,
            metrics.result,
        )
        # Table-backed models compute explanations on demand, so none are stored in the result.
        explanations = (
            [item._asdict() for item in explanations]
            if isinstance(explanations, list)
            else None
        )
        return {
            "accuracy": metrics.accuracy,
            "weighted_f1": metrics.weighted_f1,
            "params": json.dumps(tuning_result.params),
            "fold_scores": [score._asdict() for score in tuning_result.scores],
            "findings": explanations,
            "model": model_path,
        }

    def _stored_results(self) -> dict[str, dict]:
        results = files.read_published_documents(self.spark, f"{self.folder}/results")
        return {result["classifier"]: result for result in results}

    def _results(self) -> dict[str, dict]:
        results = self._stored_results()
        return {
            name: results[name]
            for name in results
            if self._shown is None or name in self._shown
        }

    def _ranking(self) -> list[dict]:
        results = [result for result in self._results().values() if result["trained"]]
        return sorted(
            results, key=lambda result: (-(result["accuracy"] or 0), result["position"])
        )

    def _trained_result(self, classifier: str | None) -> dict:
        for result in self._ranking():
            if classifier in (None, result["classifier"]):
                return result
        skip_reasons = {
            n: r["skip_reason"] for n, r in self._results().items() if not r["trained"]
        }
        requested = classifier or "any classifier"
        raise LookupError(
            f"{self.folder} has no model of {requested}; skipped: {skip_reasons or 'none'}"
        )

    def _result_table(self) -> DataFrame:
        paths = [self._result_path(classifier) for classifier in self._results()]
        return self.spark.read.schema(_RESULT_SCHEMA).json(paths)

    def _result_path(self, classifier: str) -> str:
        return f"{self.folder}/results/{classifier}.json"


def run_leaderboard(
    df: DataFrame,
    recipe: Recipe,
    classifiers: Sequence[Classifier] = STANDARD_CLASSIFIERS,
    split: Split = Split(),
    folder: str | None = None,
    *,
    fit_on_train: bool = False,
    parallelism: int | None = None,
) -> TrainingRun:
    """Preprocess and split ``df``, tune the classifiers and return the completed run.

    If ``folder`` already contains a run, it is resumed using the stored rows. Resuming fails if
    the input files have changed since the run started; use a new folder in that case.
    """
    run = TrainingRun.start(df, recipe, split, folder, fit_on_train)
    run.train(classifiers, parallelism=parallelism)
    return run.only(classifiers)


def choose_fit_parallelism(folds: Folds) -> int:
    """Choose the number of concurrent fits, each of which caches a copy of the training data.

    Small fits are dominated by job scheduling latency and benefit from concurrency. One large fit
    can saturate the cluster, so total cached data is limited to one full partition per core.
    """
    capacity = (
        folds.rows.sparkSession.sparkContext.defaultParallelism
        * MAX_VALUES_PER_PARTITION
    )
    max_copies = capacity // max(folds.training_size() * folds.width, 1)
    return max(MIN_CONCURRENT_FITS, min(max_copies, MAX_CONCURRENT_FITS))


def _get_pending_classifiers(
    classifiers: Sequence[Classifier], completed_results: dict[str, dict]
) -> list[Classifier]:
    """Return classifiers without a result, deduplicated by name. Reject conflicting grids."""
    grids = {name: result["grid"] for name, result in completed_results.items()}
    pending = []
    for classifier in classifiers:
        if classifier.name not in grids:
            grids[classifier.name] = _serialise_grid(classifier)
            pending.append(classifier)
        elif grids[classifier.name] != _serialise_grid(classifier):
            raise ValueError(f"the run already has {classifier.name} with another grid")
    return pending


def _serialise_grid(classifier: Classifier) -> list[str]:
    return [json.dumps(params) for params in classifier.grid]
