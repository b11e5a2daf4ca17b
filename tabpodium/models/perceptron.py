"""Multilayer perceptron with one sigmoid hidden layer and a softmax output layer."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial
from itertools import pairwise

import numpy as np
from pyspark import Broadcast
from pyspark.ml.classification import (
    MultilayerPerceptronClassificationModel,
    MultilayerPerceptronClassifier,
)
from pyspark.sql import Column, DataFrame, SparkSession

from tabpodium.functions.vectors import for_mllib
from tabpodium.models.base import Model, Params
from tabpodium.models.blocks import (
    input_blocks,
    register_pickle_by_value,
    iter_slices,
    softmax_loss_and_gradient,
    summed,
    choose_partition_count,
)
from tabpodium.models.descent import MAX_WEIGHTS, LossAndGradient, minimise_jointly
from tabpodium.models.mllib import MLlibTrainer
from tabpodium.sources.tables import small_table

# Hidden layer size, rows per matrix block, and the seed for weight initialization.
HIDDEN_UNITS = 64
BLOCK_SIZE = 128
SEED = 1234
# Minimum feature values per task in a shared pass to justify the task launch overhead.
FEWEST_VALUES = 500_000
# Fixed-point precision: sums stay exact in a double while rows contribute less than 64 on average.
FRACTION_BITS = 47
# Entries per unit interval of the tanh lookup table, and the limit beyond which tanh rounds to 1.
TANH_STEPS = 2**13
TANH_LIMIT = 20
# Doubles near this offset are one table step apart, so adding it rounds a value to the nearest
# entry and leaves that entry's index recoverable from the bit pattern.
_ROUNDING_OFFSET = 1.5 * 2**52 / TANH_STEPS

# Sentinel ``from_unit`` value for bias terms.
BIAS = -1
WEIGHT_SCHEMA = "layer int, from_unit int, to_unit int, weight double"


class PerceptronTrainer(MLlibTrainer):
    """Trainer that sizes the network from the feature and class counts of the full dataset."""

    estimator = MultilayerPerceptronClassifier
    jobs_per_fit = 110
    values_per_task = 40_000

    def fixed_params(self) -> Params:
        """Return the layer sizes, block size and seed."""
        layers = [self.folds.width, HIDDEN_UNITS, self.folds.classes]
        return {"layers": layers, "blockSize": BLOCK_SIZE, "seed": SEED}

    def fit_together(
        self, grid: Sequence[Params], left_out: Sequence[int | None]
    ) -> list[list[Model]] | None:
        """Fit all folds jointly, computing gradients with NumPy matrix products.

        MLlib supplies the initial weights and wraps the fitted weights in a model.
        """
        if any(set(params) != {"maxIter"} for params in grid):
            return None
        max_iters = [params["maxIter"] for params in grid]
        placeholder_df = self._placeholder_row()
        initial_weights = self.run_estimator(
            placeholder_df, {"maxIter": 0}
        ).weights.toArray()
        if len(initial_weights) * len(left_out) > MAX_WEIGHTS:
            return None
        sizes = np.array([self.folds.training_size(fold) for fold in left_out])
        unit = 2.0 ** (self.folds.training_size().bit_length() - FRACTION_BITS)

        def evaluate_objective(
            fit_ids: list[int], points: np.ndarray
        ) -> list[LossAndGradient]:
            held_out = [left_out[fit_id] for fit_id in fit_ids]
            sums = summed(
                blocks, partial(_sum_loss_and_gradient, held_out, points, unit, tanh_bc)
            )
            return [(mean[0], mean[1:]) for mean in sums / sizes[fit_ids, None]]

        num_partitions = choose_partition_count(self.folds, FEWEST_VALUES)
        tanh_bc = self.folds.rows.sparkSession.sparkContext.broadcast(
            _build_tanh_table()
        )
        try:
            with self.permits, input_blocks(self.folds, num_partitions) as blocks:
                histories = minimise_jointly(
                    [initial_weights] * len(sizes),
                    [max(max_iters)] * len(sizes),
                    evaluate_objective,
                )
        finally:
            tanh_bc.destroy()

        def build_model(weights: np.ndarray) -> Model:
            return self.fit(placeholder_df, {"maxIter": 0, "initialWeights": weights})

        return [
            [build_model(history[: n + 1][-1]) for n in max_iters]
            for history in histories
        ]

    def _placeholder_row(self) -> DataFrame:
        """Build the dummy row that a zero-iteration fit needs to return its initial weights."""
        row = (0.0, [0.0] * self.folds.width)
        spark = self.folds.rows.sparkSession
        return for_mllib(
            small_table(spark, [row], "label double, features array<double>")
        )


def weight_count(inputs: int, classes: Column) -> Column:
    """Return the number of weights and biases for the given input and class counts."""
    return HIDDEN_UNITS * (inputs + 1) + (HIDDEN_UNITS + 1) * classes


def build_weight_table(
    spark: SparkSession, model: MultilayerPerceptronClassificationModel
) -> DataFrame:
    """Return one row per weight with its layer, source unit and destination unit."""
    # MLlib stores weights layer by layer: each unit's outgoing weights, followed by the biases.
    edges = [
        (layer, source, destination)
        for layer, (inputs, outputs) in enumerate(pairwise(model.getLayers()), start=1)
        for source in [*range(inputs), BIAS]
        for destination in range(outputs)
    ]
    weights = model.weights.toArray().tolist()
    rows = [(*edge, weight) for edge, weight in zip(edges, weights, strict=True)]
    return small_table(spark, rows, WEIGHT_SCHEMA)


def _sum_loss_and_gradient(
    left_out: Sequence[int | None],
    points: np.ndarray,
    unit: float,
    table: Broadcast,
    block: tuple,
) -> np.ndarray:
    """Return each network's log loss followed by its gradient, summed over one block.

    Results are rounded to multiples of ``unit`` so totals do not depend on the partition count.
    """
    fold, labels, columns = block
    sums = np.zeros((len(points), 1 + points.shape[1]))
    for network_sums, weights, held_out_fold in zip(sums, points, left_out):
        if fold != held_out_fold:
            network_sums[:] = _network_loss_and_gradient(
                weights, table.value, labels, columns
            )
    return np.rint(sums / unit) * unit


def _network_loss_and_gradient(
    weights: np.ndarray, table: np.ndarray, all_labels: np.ndarray, columns: np.ndarray
) -> np.ndarray:
    """Compute the summed log loss and gradient of one network.

    Hidden activations are stored as t = tanh(x / 2), since sigmoid(x) = (1 + t) / 2.

    Logits are relative to the first class. With two classes this leaves one error term per row,
    which scales the row's inputs directly and avoids backpropagating to each hidden unit.
    """
    w1, w2 = np.split(weights, [(len(columns) + 1) * HIDDEN_UNITS])
    w1 = w1.reshape(-1, HIDDEN_UNITS) / 2
    w2 = w2.reshape(HIDDEN_UNITS + 1, -1).T
    relative_w2 = w2[1:] - w2[0]
    scaled_w2 = relative_w2[:, :-1] / 2
    biases = relative_w2[:, -1:] + scaled_w2.sum(axis=1, keepdims=True)
    abs_bound = np.abs(w1).sum(axis=0).max() * max(columns.max(), -columns.min(), 1)
    loss = 0.0
    grad_w1 = np.zeros(w1.shape)
    grad_w2 = np.zeros(w2.shape)
    scratch = np.empty((3, 0, HIDDEN_UNITS))
    for labels, inputs in iter_slices(
        all_labels, columns, HIDDEN_UNITS + len(w1) + len(w2)
    ):
        if scratch.shape[1] < len(labels):
            scratch = np.empty((3, len(labels), HIDDEN_UNITS))
        hidden, *buffers = scratch[:, : len(labels)]
        _tanh_in_place(np.matmul(inputs.T, w1, out=hidden), abs_bound, table, *buffers)
        logits = np.vstack([np.zeros(len(labels)), scaled_w2 @ hidden.T + biases])
        slice_loss, errors = softmax_loss_and_gradient(logits, labels)
        loss, errors = loss + slice_loss, errors[1:]
        grad_w2[1:, :-1] += errors @ hidden
        grad_w2[1:, -1] += errors.sum(axis=1)
        np.subtract(1, np.square(hidden, out=hidden), out=hidden)
        if len(errors) == 1:
            grad_w1 += (inputs * errors) @ hidden * scaled_w2
        else:
            hidden *= np.matmul(errors.T, scaled_w2, out=buffers[0])
            grad_w1 += inputs @ hidden
    grad_w2[:, :-1] = (grad_w2[:, :-1] + grad_w2[:, -1:]) / 2
    grad_w2[0] = -grad_w2.sum(axis=0)
    return np.concatenate([[loss], grad_w1.ravel() / 2, grad_w2.T.ravel()])


def _build_tanh_table() -> np.ndarray:
    return np.tanh(
        np.linspace(-TANH_LIMIT, TANH_LIMIT, 2 * TANH_LIMIT * TANH_STEPS + 1)
    )


def _tanh_in_place(
    values: np.ndarray,
    abs_bound: float,
    table: np.ndarray,
    nearest: np.ndarray,
    scratch: np.ndarray,
) -> None:
    """Apply tanh in place using a lookup table, accurate to 1e-13.

    This avoids exponentials, which would dominate the cost of a pass. Given the ``nearest`` table
    entry t and the small residual r, the result is (t + r) / (1 + t r).
    ``abs_bound`` must be an upper bound on ``abs(values)``.
    """
    if abs_bound > _ROUNDING_OFFSET / 4:
        values.clip(-TANH_LIMIT, TANH_LIMIT, out=values)
    np.add(values, _ROUNDING_OFFSET, out=scratch)
    values -= np.subtract(scratch, _ROUNDING_OFFSET, out=nearest)
    indices = scratch.view(np.int64)
    indices -= np.float64(_ROUNDING_OFFSET - TANH_LIMIT).view(np.int64)
    table.take(indices, mode="clip", out=nearest)
    np.multiply(nearest, values, out=scratch)
    scratch += 1
    values += nearest
    values /= scratch


register_pickle_by_value(__name__)
