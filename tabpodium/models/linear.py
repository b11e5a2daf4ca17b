"""Linear classifiers that score each class and predict the one with the highest score."""

from __future__ import annotations

import math
from collections.abc import Iterable, Sequence
from dataclasses import asdict, dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, pandas_udf, struct

from tabpodium.functions.codegen import add_codegen_barrier
from tabpodium.functions.quoting import array, literal, text_array
from tabpodium.functions.vectors import feature_array
from tabpodium.models.base import Explanation, Predictor
from tabpodium.models.predictors import make_linear_predictor
from tabpodium.sources import files
from tabpodium.sources.tables import checkpoint_rows

# Models with at most this many weights are scored with SQL expressions. Larger ones would
# generate more code than Spark compiles efficiently, so they use a matrix product instead.
MAX_WEIGHTS_IN_SQL = 500
# The matrix product runs on blocks of rows with about this many scores each, to bound memory use.
SCORES_PER_BLOCK = 1_000_000
# Maximum weights held in one process. Larger models stay in a table and are applied in chunks.
WEIGHTS_AT_ONCE = 2_000_000

PARAMETER_SCHEMA = "label double, intercept double, weights array<double>"
_PREDICTION_STATE_COLUMNS = ("_winner", "_best", "_odds")


@dataclass(frozen=True)
class LinearModel:
    """A linear model with an intercept and a weight vector per label, in ascending label order.

    Ties go to the lowest label, which is the most frequent class. A weight of negative infinity
    excludes its class when the feature is positive and has no effect when it is zero. Scores are
    unnormalised log probabilities if ``softmax`` is set, and margins otherwise.
    """

    labels: Sequence[float]
    intercepts: Sequence[float]
    weights: Sequence[Sequence[float]]
    softmax: bool

    @classmethod
    def from_table(cls, parameters_df: DataFrame, softmax: bool) -> LinearModel:
        """Collect ``label``, ``intercept`` and ``weights`` rows into a model. The table must be small."""
        arrow_table = (
            parameters_df.select("label", "intercept", "weights")
            .toArrow()
            .sort_by("label")
        )
        return cls(*arrow_table.to_pydict().values(), softmax)

    @property
    def predictor(self) -> Predictor | None:
        """The predictor, or None if the model is empty or so large that a matrix product is faster."""
        fits_in_sql = 0 < sum(map(len, self.weights)) <= MAX_WEIGHTS_IN_SQL
        return (
            make_linear_predictor(self.labels, self.intercepts, self.weights)
            if fits_in_sql
            else None
        )

    def transform(self, rows: DataFrame) -> DataFrame:
        """Add the ``prediction`` and its ``probability`` or ``margin``; null if there are no classes."""
        return _finalise_prediction(self.judge(rows), self.softmax)

    def judge(self, rows: DataFrame) -> DataFrame:
        """Score the rows and add the prediction state columns.

        ``_winner`` is the predicted label, ``_best`` is its score, and ``_odds`` is the softmax
        denominator: the sum of ``exp(score - _best)`` over all classes.
        """
        if not self.labels:
            return rows.withColumns(
                dict.fromkeys(_PREDICTION_STATE_COLUMNS, expr("double(NULL)"))
            )
        fits_in_sql = len(self.labels) * len(self.weights[0]) <= MAX_WEIGHTS_IN_SQL
        score_fn = self._judge_in_sql if fits_in_sql else self._judge_in_numpy
        return score_fn(rows.withColumn("_inputs", feature_array(rows))).drop("_inputs")

    def explain(self, features: Sequence[str]) -> list[Explanation]:
        """Return the intercept and coefficients of each class."""
        return explain_linear_model(
            self.labels, self.intercepts, self.weights, features
        )

    def save(self, spark: SparkSession, folder: str) -> None:
        """Save the model as a single JSON document."""
        document = {"kind": type(self).__name__, "fields": asdict(self)}
        files.publish_document(spark, f"{folder}/model.json", document)

    def _judge_in_sql(self, rows: DataFrame) -> DataFrame:
        """Compute the prediction state columns with SQL expressions.

        If every class is excluded, the score differences are NaN and all count as equally likely.
        """
        input_cols = [f"_input{slot}" for slot in range(len(self.weights[0]))]
        scores_expr = array(
            " + ".join([literal(intercept), *map(_term, weights, input_cols)])
            for intercept, weights in zip(self.intercepts, self.weights)
        )
        odds_terms = (
            f"exp(nanvl(_scores[{k}] - _best, 0D))" for k in range(len(self.labels))
        )
        input_exprs = (
            f"coalesce(_inputs[{slot}], 0D) AS {name}"
            for slot, name in enumerate(input_cols)
        )
        scored_df = (
            add_codegen_barrier(rows)
            .selectExpr("*", *input_exprs)
            .selectExpr("*", f"{scores_expr} AS _scores")
        )
        return (
            add_codegen_barrier(scored_df.drop(*input_cols))
            .selectExpr("*", "array_max(_scores) AS _best")
            .selectExpr(
                "* EXCEPT (_scores)",
                f"{literal(self.labels)}[int(array_position(_scores, _best) - 1)] AS _winner",
                f"{' + '.join(odds_terms)} AS _odds",
            )
        )

    def _judge_in_numpy(self, rows: DataFrame) -> DataFrame:
        """Compute the same columns as ``_judge_in_sql`` in batches, using a pandas UDF."""
        intercepts = np.array(self.intercepts)
        weights = np.array(self.weights).T
        labels = np.array(self.labels)
        neg_inf_mask = np.isneginf(weights)
        weights[neg_inf_mask] = 0
        rows_per_block = math.ceil(SCORES_PER_BLOCK / len(self.labels))

        def score_block(inputs: np.ndarray) -> pd.DataFrame:
            scores = inputs @ weights + intercepts
            if neg_inf_mask.any():
                scores[(inputs > 0).astype(float) @ neg_inf_mask > 0] = -np.inf
            max_scores = scores.max(axis=1, keepdims=True)
            shifted_scores = np.subtract(
                scores,
                max_scores,
                out=np.zeros_like(scores),
                where=scores != max_scores,
            )
            predictions = labels[scores.argmax(axis=1)]
            odds = np.exp(shifted_scores).sum(axis=1)
            return pd.DataFrame(
                {"_winner": predictions, "_best": max_scores[:, 0], "_odds": odds}
            )

        def score_batch(batch: pd.Series) -> pd.DataFrame:
            blocks = np.split(
                np.stack(batch), range(rows_per_block, len(batch), rows_per_block)
            )
            return pd.concat(map(score_block, blocks), ignore_index=True)

        state_col = pandas_udf(
            score_batch, "_winner double, _best double, _odds double"
        )("_inputs")
        return rows.withColumn("_verdict", state_col).selectExpr(
            "* EXCEPT (_verdict)", "_verdict.*"
        )


@dataclass(frozen=True)
class TabledLinearModel:
    """A linear model too large to collect, with ``parameters`` stored as one table row per class.

    Rows are scored against one bounded range of labels at a time, keeping the best prediction so far.
    """

    parameters: DataFrame
    classes: int
    width: int
    softmax: bool

    predictor = None

    @classmethod
    def load(cls, spark: SparkSession, folder: str, **fields: int) -> TabledLinearModel:
        """Load a model written by ``save``, given the fields of its metadata document."""
        return cls(
            spark.read.schema(PARAMETER_SCHEMA).parquet(f"{folder}/parameters"),
            **fields,
        )

    def transform(self, rows: DataFrame) -> DataFrame:
        """Add the ``prediction`` and its ``probability`` or ``margin``; null if there are no classes."""
        rows = LinearModel([], [], [], self.softmax).judge(rows)
        chunk_size = max(WEIGHTS_AT_ONCE // self.width, 1)
        for first_label in range(0, self.classes, chunk_size):
            chunk_df = self.parameters.where(
                col("label").between(first_label, first_label + chunk_size - 1)
            )
            rows = rows.withColumn("_before", struct(*_PREDICTION_STATE_COLUMNS)).drop(
                *_PREDICTION_STATE_COLUMNS
            )
            rows = checkpoint_rows(
                _merge_prediction_state(
                    LinearModel.from_table(chunk_df, self.softmax).judge(rows)
                )
            )
        return _finalise_prediction(rows, self.softmax)

    def explain(self, features: Sequence[str]) -> DataFrame:
        """Return the intercept and coefficients of each class."""
        explode_expr = "posexplode(array(intercept) || weights) AS (place, value)"
        return self.parameters.selectExpr("label", explode_expr).selectExpr(
            "if(place = 0, 'intercept', 'coefficient') AS measure",
            "label",
            f"get({text_array(features)}, place - 1) AS feature",
            "value",
        )

    def save(self, spark: SparkSession, folder: str) -> None:
        """Save the parameters as Parquet, along with a JSON metadata document."""
        self.parameters.select("label", "intercept", "weights").write.parquet(
            f"{folder}/parameters"
        )
        fields = {"classes": self.classes, "width": self.width, "softmax": self.softmax}
        document = {"kind": type(self).__name__, "fields": fields}
        files.publish_document(spark, f"{folder}/model.json", document)


def explain_linear_model(
    labels: Iterable[float],
    intercepts: Iterable[float],
    weights: Iterable[Iterable[float]],
    features: Sequence[str],
) -> list[Explanation]:
    """Return each class's ``intercept`` and one ``coefficient`` per feature."""
    explanations = []
    for label, intercept, class_weights in zip(map(float, labels), intercepts, weights):
        explanations.append(Explanation("intercept", label, None, float(intercept)))
        explanations += [
            Explanation("coefficient", label, f, float(w))
            for f, w in zip(features, class_weights)
        ]
    return explanations


def _finalise_prediction(scored_df: DataFrame, softmax: bool) -> DataFrame:
    confidence_expr = "1 / _odds AS probability" if softmax else "_best AS margin"
    return scored_df.selectExpr(
        f"* EXCEPT ({', '.join(_PREDICTION_STATE_COLUMNS)})",
        "_winner AS prediction",
        confidence_expr,
    )


def _merge_prediction_state(rows: DataFrame) -> DataFrame:
    """Merge the current prediction state with ``_before``, which wins ties. Either may be null."""
    max_score_expr = "greatest(_best, _before._best)"
    odds_terms = (
        f"nvl({prefix}_odds * exp(nanvl({prefix}_best - {max_score_expr}, 0D)), 0D)"
        for prefix in ("", "_before.")
    )
    prediction_expr = (
        "if(_before._best >= _best OR _best IS NULL, _before._winner, _winner)"
    )
    merged_cols = map(
        expr, [prediction_expr, max_score_expr, f"nullif({' + '.join(odds_terms)}, 0D)"]
    )
    return rows.withColumns(dict(zip(_PREDICTION_STATE_COLUMNS, merged_cols))).drop(
        "_before"
    )


def _term(weight: float, value: str) -> str:
    if weight == -math.inf:
        return f"if({value} > 0, {literal(weight)}, 0D)"
    return f"{literal(weight)} * {value}"
