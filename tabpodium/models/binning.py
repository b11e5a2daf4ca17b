"""Compute candidate split thresholds for trees and discretize features into bins."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from itertools import groupby, islice
from typing import NamedTuple

import numpy as np
from pyspark import RDD
from pyspark.sql import DataFrame, Row

from tabpodium.concurrency import map_concurrently
from tabpodium.functions.vectors import feature_array
from tabpodium.models.base import Folds
from tabpodium.models.blocks import pack_blocks

# As in MLlib, thresholds are computed from a sample of this many rows, enough for up to 100 bins.
SAMPLE_SIZE = 10_000
MAX_BINS = 100


class FitSpec(NamedTuple):
    """A fit's held-out fold, if any, and its candidate split thresholds for each feature."""

    without: int | None
    thresholds: Sequence[Sequence[float]]


def build_fit_specs(
    folds: Folds,
    held_out_folds: Sequence[int | None],
    bin_counts: Sequence[int],
    seed: int,
) -> list[FitSpec]:
    """Build one spec per held-out fold and bin count, with the thresholds that MLlib would use."""

    def build_fold_specs(fold: int | None) -> list[FitSpec]:
        num_rows = folds.training_size(fold)
        fraction = min(SAMPLE_SIZE / num_rows, 1.0)
        columns = (
            _sample_features(folds.training(fold), fraction, seed)
            .reshape(-1, folds.width)
            .T
        )
        return [
            FitSpec(
                fold,
                [
                    _compute_thresholds(
                        values, fraction * num_rows, min(num_bins, num_rows)
                    )
                    for values in columns
                ],
            )
            for num_bins in bin_counts
        ]

    return sum(
        map_concurrently(folds.rows.sparkSession, build_fold_specs, held_out_folds), []
    )


def merge_bin_edges(specs: Sequence[FitSpec]) -> list[np.ndarray]:
    """Merge each feature's thresholds across fits so they can share one binned copy of the data."""
    return [
        np.unique(np.concatenate(thresholds))
        for thresholds in zip(*(spec.thresholds for spec in specs))
    ]


def build_binned_blocks(
    folds: Folds,
    edges: Sequence[np.ndarray],
    num_partitions: int,
    batches_per_block: int,
) -> RDD:
    """Return (fold, labels, bins, row ids) blocks, where bins has shape (features, rows)."""
    dtype = np.min_scalar_type(max(map(len, edges)))

    def to_bins(columns: np.ndarray) -> np.ndarray:
        return np.array(
            [
                thresholds.searchsorted(values)
                for thresholds, values in zip(edges, columns)
            ],
            dtype,
        )

    def to_blocks(rows: Iterable[Row]) -> Iterator[tuple]:
        for fold, fold_rows in groupby(rows, lambda row: row.fold):
            while batches := list(islice(fold_rows, batches_per_block)):
                labels = [np.frombuffer(batch.labels, np.int32) for batch in batches]
                bins = [
                    np.frombuffer(batch.columns, dtype).reshape(len(edges), -1)
                    for batch in batches
                ]
                row_ids = [
                    batch.start + np.arange(len(batch_labels))
                    for batch, batch_labels in zip(batches, labels)
                ]
                yield fold, np.concatenate(labels), np.hstack(bins), np.concatenate(
                    row_ids
                )

    rows = (
        pack_blocks(folds, to_bins)
        .repartition(num_partitions)
        .sortWithinPartitions("fold")
    )
    return rows.rdd.mapPartitions(to_blocks)


def _sample_features(rows: DataFrame, fraction: float, seed: int) -> np.ndarray:
    """Collect the features of the rows MLlib would sample. Only the Java API picks the same rows."""
    spark = rows.sparkSession
    rows = rows.select("features")
    if fraction < 1:
        seed = spark._jvm.org.apache.spark.util.random.XORShiftRandom(seed).nextInt()
        sampled_rdd = rows._jdf.javaRDD().sample(False, fraction, seed)
        rows = DataFrame(
            spark._jsparkSession.createDataFrame(sampled_rdd, rows._jdf.schema()), spark
        )
    return (
        rows.select(feature_array(rows))
        .toArrow()[0]
        .combine_chunks()
        .flatten()
        .to_numpy()
    )


def _compute_thresholds(
    sample: np.ndarray, expected_size: float, num_bins: int
) -> list[float]:
    """Return midpoint thresholds for equal-frequency bins, zero-padding to ``expected_size``."""
    values, counts = np.unique(sample[sample != 0], return_counts=True)
    if (num_zeros := expected_size - counts.sum()) > 1e-9:
        zero_idx = values.searchsorted(0)
        values = np.insert(values, zero_idx, 0)
        counts = np.insert(counts.astype(float), zero_idx, num_zeros)
    midpoints = ((values[:-1] + values[1:]) / 2).tolist()
    if len(midpoints) < num_bins:
        return midpoints
    thresholds = []
    target = expected_size / num_bins
    cum_counts = counts.cumsum().tolist()
    for midpoint, cum_count, next_cum_count in zip(
        midpoints, cum_counts, cum_counts[1:]
    ):
        if abs(cum_count - target) < abs(next_cum_count - target):
            thresholds.append(midpoint)
            target += expected_size / num_bins
    return thresholds
