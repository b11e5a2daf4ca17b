"""Batch and streaming inference with a model and its fitted preprocessing."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, lit

from tabpodium.concurrency import run_concurrently
from tabpodium.functions.quoting import quoted, struct
from tabpodium.models.base import Model
from tabpodium.models.catalog import NAIVE_BAYES, load_model
from tabpodium.models.naive_bayes import FoldSums
from tabpodium.operators.preparation import Preparation, Recipe
from tabpodium.sources import files
from tabpodium.sources.tables import cached


@dataclass(frozen=True)
class Scorer:
    """An inference pipeline that preprocesses raw records and predicts their class."""

    classifier: str
    preparation: Preparation
    model: Model

    @staticmethod
    def is_saved(spark: SparkSession, folder: str) -> bool:
        """Return whether ``folder`` contains a fully saved scorer."""
        return files.exists(spark, f"{folder}/scorer.json")

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> Scorer:
        """Load a saved scorer."""
        manifest = files.read_document(spark, f"{folder}/scorer.json")
        preparation = Preparation.load(spark, f"{folder}/{manifest['preparation']}")
        model = load_model(spark, f"{folder}/{manifest['model']}")
        return cls(manifest["classifier"], preparation, model)

    def save(self, folder: str) -> None:
        """Save the model, category indexes, feature ranges and classes to a dedicated folder.

        Artifacts get unique names, so an interrupted save is safe to retry. A ``Preparation``
        that was fitted inside the folder is reused in place.
        """
        spark = self.preparation.spark
        model_dir = files.make_unique_name("model")
        parent, _, preparation_dir = self.preparation.folder.rpartition("/")
        if parent != folder:
            preparation_dir = files.make_unique_name("preparation")
        run_concurrently(
            spark,
            lambda: self.preparation.save(f"{folder}/{preparation_dir}"),
            lambda: self.model.save(spark, f"{folder}/{model_dir}"),
        )
        manifest = {
            "classifier": self.classifier,
            "preparation": preparation_dir,
            "model": model_dir,
        }
        files.publish_document(spark, f"{folder}/scorer.json", manifest)

    def score(
        self, df: DataFrame, passthrough_columns: Sequence[str] | None = None
    ) -> DataFrame:
        """Return ``passthrough_columns`` (default: IDs), the predicted class and its ``probability``.

        Every record gets a prediction, regardless of its values. The probability is null for
        models that output only margins.
        """
        passthrough_columns = (
            self.preparation.recipe.ids
            if passthrough_columns is None
            else passthrough_columns
        )
        df = df.withColumn(
            "_record", expr(struct({n: quoted(n) for n in passthrough_columns}))
        )
        unlabelled_df = df.drop(self.preparation.recipe.target)
        scored_df = self.score_prepared(
            self.preparation.transform(unlabelled_df, ["_record"])
        )
        probability_expr = (
            "probability" if "probability" in scored_df.columns else "double(NULL)"
        )
        return scored_df.selectExpr(
            "_record.*", "predicted", f"{probability_expr} AS probability"
        )

    @contextmanager
    def scoring_batch(
        self, batch_df: DataFrame, passthrough_columns: Sequence[str]
    ) -> Iterator[DataFrame]:
        """Like ``score``, for a streaming micro-batch. Consume the result inside the ``with`` block.

        Only categories present in the batch are looked up, and cached data is unpersisted on exit.
        """
        with cached(batch_df), self.preparation.narrowed_to(batch_df) as preparation:
            yield replace(self, preparation=preparation).score(
                batch_df, passthrough_columns
            )

    def score_prepared(self, prepared_df: DataFrame) -> DataFrame:
        """Return the model output for preprocessed rows, with the ``predicted`` class as a string."""
        scored_df = self.model.transform(prepared_df)
        return self.preparation.with_class_text(scored_df, "prediction", "predicted")


def fit_naive_bayes(
    df: DataFrame, recipe: Recipe, smoothing: float, folder: str
) -> Scorer:
    """Fit naive Bayes on all rows, without a train/test split or grid search, and save it."""
    preparation = Preparation.fit(
        df, recipe, f"{folder}/{files.make_unique_name('preparation')}"
    )
    if reason := NAIVE_BAYES.obstacle(
        preparation.classes, preparation.has_negative_features
    ):
        raise ValueError(f"naive Bayes cannot be fitted: {reason}")
    prepared_df = preparation.transform(df, [], as_fitted=True).withColumn(
        "fold", lit(0)
    )
    fold_sums = FoldSums(prepared_df, 1, preparation.classes, len(preparation.slots))
    scorer = Scorer(NAIVE_BAYES.name, preparation, fold_sums.fit(smoothing))
    scorer.save(folder)
    return scorer
