"""Cache training rows as NumPy blocks so that many fits can share one pass over the data."""

from __future__ import annotations

import gc
import math
import operator
import sys
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel, cloudpickle
from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import monotonically_increasing_id

from tabpodium.functions.vectors import feature_array
from tabpodium.models.base import Folds

# Above this many partitions, use a two-level tree reduction to limit the load on the driver.
MAX_SUMS_PER_PASS = 256
# Rows are scored in slices of about this many values, enough to amortize NumPy call overhead.
VALUES_PER_SLICE = 128_000
# Maximum number of feature values per task.
MAX_VALUES_PER_TASK = 32_000_000
# A task creates far fewer Python objects than this, while imported libraries create more.
MAX_GC_OBJECTS = 20_000


def register_pickle_by_value(module: str) -> None:
    """Pickle a module's functions by value so that executors do not need it installed."""
    cloudpickle.register_pickle_by_value(sys.modules[module])


def to_feature_matrix(batch: pa.RecordBatch) -> np.ndarray:
    """Convert a batch's ``features`` array column to a matrix of shape (features, rows)."""
    values = batch["features"].flatten().to_numpy()
    return np.ascontiguousarray(values.reshape(batch.num_rows, -1).T)


def pack_blocks(
    folds: Folds, encode: Callable[[np.ndarray], np.ndarray] = np.asarray
) -> DataFrame:
    """Pack each Arrow batch into one row per ``fold``, with binary ``labels`` and ``columns``.

    If the input is sorted by fold, the rows in a block have consecutive ids from ``start``.
    """

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            fold_ids = batch["fold"].to_numpy()
            labels = batch["label"].to_numpy().astype(np.int32)
            columns = to_feature_matrix(batch)
            if not np.isfinite(columns).all():
                raise ValueError(
                    "a model cannot be fitted to inputs that are NaN or infinite"
                )
            columns = encode(columns)
            for fold in np.unique(fold_ids):
                fold_mask = fold_ids == fold
                yield pa.record_batch(
                    {
                        "fold": pa.array([fold], pa.int32()),
                        "start": batch["number"].slice(fold_mask.argmax(), 1),
                        "labels": [labels[fold_mask].tobytes()],
                        "columns": [columns.compress(fold_mask, axis=1).tobytes()],
                    }
                )

    rows = folds.rows.select(
        "fold", "label", feature_array(folds.rows).alias("features")
    )
    rows = rows.withColumn("number", monotonically_increasing_id())
    return rows.mapInArrow(
        pack, "fold int, start bigint, labels binary, columns binary"
    )


def choose_partition_count(folds: Folds, min_values_per_task: int) -> int:
    """Return a partition count that fills whole task waves, unless tasks would be too small."""
    num_values = folds.training_size() * folds.width
    cores = folds.rows.sparkSession.sparkContext.defaultParallelism
    return min(
        math.ceil(num_values / min_values_per_task),
        cores * math.ceil(num_values / MAX_VALUES_PER_TASK / cores),
    )


@contextmanager
def kept(blocks: RDD) -> Iterator[RDD]:
    """Persist blocks on the executors until the context exits, spilling to disk if needed.

    Blocks are already bytes. A serialized storage level would decompress and copy them every pass.
    """
    try:
        yield blocks.persist(StorageLevel.MEMORY_AND_DISK_DESER)
    finally:
        blocks.unpersist()


@contextmanager
def input_blocks(folds: Folds, tasks: int | None = None) -> Iterator[RDD]:
    """Cache the rows as (fold, labels, matrix) blocks, with matrices of shape (features, rows).

    Partitioning is preserved unless ``tasks`` gives a number of partitions to repartition into.
    Every pass copies the cached bytes from the JVM to Python, so the matrices are compressed with
    ``dictionary_encode``.
    """
    rows = pack_blocks(folds)
    num_features = folds.width

    def unpack(row: Row) -> tuple:
        labels = np.frombuffer(row.labels, np.int32)
        return (
            row.fold,
            labels,
            *dictionary_encode(np.frombuffer(row.columns).reshape(num_features, -1)),
        )

    def decode(block: tuple) -> tuple[int, np.ndarray, np.ndarray]:
        fold, labels, values, codes = block
        return fold, labels, values if codes is None else picked(values, codes)

    with kept((rows.repartition(tasks) if tasks else rows).rdd.map(unpack)) as blocks:
        yield blocks.map(decode)


def dictionary_encode(columns: np.ndarray) -> tuple[np.ndarray, np.ndarray | None]:
    """Encode doubles as (distinct values, codes), or return (columns, None) if no space is saved."""
    encoded = pa.array(columns.ravel().view(np.int64)).dictionary_encode()
    values = encoded.dictionary.to_numpy().view(float)
    codes = (
        encoded.indices.to_numpy()
        .astype(np.min_scalar_type(len(values)))
        .reshape(columns.shape)
    )
    return (
        (values, codes)
        if values.nbytes + codes.nbytes < columns.nbytes
        else (columns, None)
    )


def iter_slices(
    labels: np.ndarray, columns: np.ndarray, values_per_row: int
) -> Iterator[tuple]:
    """Yield slices of a block's labels and features, appending a constant 1 as the bias feature."""
    step = max(VALUES_PER_SLICE // values_per_row, 16)
    for start in range(0, len(labels), step):
        slice_labels = labels[start : start + step]
        yield slice_labels, np.vstack(
            [columns[:, start : start + step], np.ones(len(slice_labels))]
        )


def picked(values: np.ndarray, positions: np.ndarray) -> np.ndarray:
    """Gather values at positions known to be valid. Bounds checking would double the runtime."""
    return values.take(positions, mode="wrap")


def softmax_loss_and_gradient(
    logits: np.ndarray, labels: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the total log loss and its gradient for logits of shape (..., classes, rows)."""
    label_idx = ..., labels, np.arange(len(labels))
    logits = logits - logits.max(axis=-2, keepdims=True)
    gradient = np.exp(logits)
    exp_sums = gradient.sum(axis=-2, keepdims=True)
    gradient /= exp_sums
    gradient[label_idx] -= 1
    return (
        np.log(exp_sums).sum(axis=(-2, -1)) - logits[label_idx].sum(axis=-1),
        gradient,
    )


def settled(blocks: Iterable) -> Iterable:
    """Exclude the worker's imported libraries from garbage collection and return ``blocks`` as is.

    A worker runs a full collection after every task, which takes as long as a short pass itself.
    """
    if len(gc.get_objects()) > MAX_GC_OBJECTS:
        gc.collect()
        gc.freeze()
    return blocks


def summed(blocks: RDD, measure: Callable[[Any], np.ndarray]) -> np.ndarray:
    """Apply ``measure`` to each block and sum the resulting arrays in a single pass."""
    depth = 1 if blocks.getNumPartitions() <= MAX_SUMS_PER_PASS else 2
    return blocks.mapPartitions(settled).map(measure).treeReduce(operator.add, depth)


register_pickle_by_value(__name__)
