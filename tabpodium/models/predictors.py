"""Vectorized NumPy predictors for fitted models, used to score large folds in batches."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tabpodium.functions.vectors import feature_array
from tabpodium.models.base import Predictor
from tabpodium.models.blocks import to_feature_matrix, picked, register_pickle_by_value
from tabpodium.models.histogram_boosting import TreeRules, rules_of, predict_tree
from tabpodium.models.stored_trees import Tree


def count_confusion_pairs(df: DataFrame, predictors: Sequence[Predictor]) -> DataFrame:
    """Count the (``label``, ``prediction``) pairs in each batch for every grid ``point``."""

    def count_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            columns = to_feature_matrix(batch)
            labels = batch["label"].to_numpy().astype(np.int64)
            n_classes = labels.max() + 1
            for point, predict in enumerate(predictors):
                cells, counts = np.unique(
                    predict(columns) * n_classes + labels, return_counts=True
                )
                arrays = [
                    np.full(len(cells), point, np.int32),
                    *np.divmod(cells, n_classes),
                    counts,
                ]
                yield pa.record_batch(arrays, ["point", "prediction", "label", "pairs"])

    df = df.select("label", feature_array(df).alias("features"))
    return df.mapInArrow(
        count_pairs, "point int, prediction bigint, label bigint, pairs bigint"
    )


def make_voting_predictor(trees: Sequence[Tree]) -> Predictor:
    """Build a soft-voting predictor that sums leaf probabilities. Ties go to the first class."""
    return partial(_predict_by_vote, list(map(_tree_to_arrays, trees)))


def make_margin_predictor(trees: Sequence[Tree], weights: Sequence[float]) -> Predictor:
    """Build a predictor that returns 1 if the weighted sum of boosted tree outputs is positive."""
    return partial(_predict_by_margin, list(map(rules_of, trees, weights)))


def make_linear_predictor(
    labels: Sequence[float],
    intercepts: Sequence[float],
    weights: Sequence[Sequence[float]],
) -> Predictor:
    """Build a predictor that returns the label with the highest linear score.

    Ties go to the first label. Terms are summed in order to match floating-point rounding in SQL.
    """
    return partial(_predict_by_score, np.array(labels, np.int64), intercepts, weights)


def _tree_to_arrays(tree: Tree) -> tuple:
    """Return the depth and each node's feature, threshold, left child and class probabilities.

    A leaf is its own left child.
    """
    node_ids = {position: node_id for node_id, position in enumerate(sorted(tree))}
    nodes = [tree[position] for position in node_ids]
    counts = np.array([node.stats for node in nodes])
    return (
        max(tree).bit_length() - 1,
        np.array([max(node.slot, 0) for node in nodes]),
        np.array([node.left[0] if node.slot >= 0 else np.inf for node in nodes]),
        np.array(
            [
                node_ids.get(2 * position, node_id)
                for position, node_id in node_ids.items()
            ]
        ),
        counts / np.maximum(counts.sum(axis=1, keepdims=True), 1),
    )


def _predict_by_vote(trees: Sequence[tuple], columns: np.ndarray) -> np.ndarray:
    rows, votes = np.arange(columns.shape[1]), 0
    for depth, feature_indices, thresholds, left_children, probabilities in trees:
        nodes = np.zeros_like(rows)
        offsets = feature_indices * len(rows)
        for _ in range(depth):
            goes_right = picked(columns, picked(offsets, nodes) + rows) > picked(
                thresholds, nodes
            )
            nodes = picked(left_children, nodes) + goes_right
        votes += probabilities.take(nodes, axis=0)
    return votes.argmax(axis=1)


def _predict_by_margin(rounds: Sequence[TreeRules], columns: np.ndarray) -> np.ndarray:
    return (sum(predict_tree(columns, rules) for rules in rounds) > 0).astype(np.int64)


def _predict_by_score(
    labels: np.ndarray,
    intercepts: Sequence[float],
    weights: Sequence[Sequence[float]],
    columns: np.ndarray,
) -> np.ndarray:
    scores = np.outer(intercepts, np.ones(columns.shape[1]))
    for score, coefficients in zip(scores, weights):
        for weight, values in zip(coefficients, columns):
            score += (
                np.where(values > 0, weight, 0)
                if weight == -np.inf
                else weight * values
            )
    return labels[scores.argmax(axis=0)]


register_pickle_by_value(__name__)
