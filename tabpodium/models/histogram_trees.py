"""Train all classification trees of a search jointly on one cached, binned copy of the data.

Each Spark job builds class histograms by node, feature and bin for one level of every tree. The
histograms are partitioned by tree, and the task that merges them selects splits by Gini impurity.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator, Sequence
from functools import partial
from itertools import groupby, product
from typing import NamedTuple

import numpy as np

from tabpodium.functions.vectors import max_category_count
from tabpodium.models.base import Folds
from tabpodium.models.binning import (
    MAX_BINS,
    FitSpec,
    build_binned_blocks,
    merge_bin_edges,
)
from tabpodium.models.blocks import (
    kept,
    picked,
    register_pickle_by_value,
    choose_partition_count,
)
from tabpodium.models.stored_trees import ROOT, Node, Tree

# Minimum number of binned values per task to justify the scheduling overhead.
FEWEST_VALUES = 1_000_000
# Arrow batches concatenated into one block, enough to amortise the NumPy call overhead.
BATCHES_PER_BLOCK = 8
# Trees without bagging build histograms on the finer shared bins, which favours larger blocks.
BATCHES_PER_SHARED_BLOCK = 10
# Maximum number of histogram cells for one level of one tree.
MAX_HISTOGRAM_SIZE = 2_000_000
# Up to this depth there are so few splits that comparing whole columns beats per-row lookups.
MAX_COMPARISON_LEVELS = 3

# Poisson(1) CDF: the fraction of rows drawn at most 0, 1, 2, ... times in a bootstrap sample.
_POISSON_CDF = np.cumsum([math.exp(-1) / math.factorial(k) for k in range(12)])
_DRAW_BITS = 16


class Bagging(NamedTuple):
    """Bagging settings: the number of bootstrapped ``trees`` per fit and random ``inputs`` per node."""

    trees: int
    inputs: int
    seed: int


class _Level(NamedTuple):
    """The next level of a tree: splittable nodes (``places``) and candidate features (``tried``).

    ``slots`` and ``cuts`` hold the feature and bin of each earlier split, indexed by node ID.
    ``multiplier`` determines the tree's bootstrap sample.
    """

    fit: int
    multiplier: int | None
    slots: np.ndarray
    cuts: np.ndarray
    places: Sequence[int]
    tried: np.ndarray


def is_supported(folds: Folds, max_depth: int, bins: int, inputs: int) -> bool:
    """Return whether all features are ordered and the deepest level's histogram fits in a task."""
    histogram_size = 2 ** (max_depth - 1) * inputs * bins * folds.classes
    within_limits = (
        max_depth > 0 and 1 < bins <= MAX_BINS and histogram_size <= MAX_HISTOGRAM_SIZE
    )
    return within_limits and not max_category_count(folds.rows)


def grow_trees(
    folds: Folds,
    fits: Sequence[FitSpec],
    max_depth: int,
    bagging: Bagging | None = None,
) -> list[list[Tree]]:
    """Grow each fit's unpruned trees. Without ``bagging``, grow one on all rows and features."""
    edges = merge_bin_edges(fits)
    num_trees = bagging.trees if bagging else 1
    shape = 1 + max(
        len(thresholds) for fit in fits for thresholds in fit.thresholds
    ), max(folds.classes, 2)
    lookups = [(fit.without, _compute_cell_offsets(edges, fit, shape)) for fit in fits]
    trees: dict[tuple[int, int], Tree] = {
        k: {} for k in product(range(len(fits)), range(num_trees))
    }
    num_partitions = choose_partition_count(folds, FEWEST_VALUES)
    histogram_fn = _build_histograms if bagging else _build_shared_histograms
    batches_per_block = BATCHES_PER_BLOCK if bagging else BATCHES_PER_SHARED_BLOCK
    with kept(
        build_binned_blocks(folds, edges, num_partitions, batches_per_block).map(
            _with_sampling_keys
        )
    ) as blocks:
        for depth in range(max_depth):
            draws = [
                _draw_bagging_params(bagging, tree_idx, depth, folds.width)
                for tree_idx in range(num_trees)
            ]
            levels = [
                _build_level(fit_idx, *draws[tree_idx], tree)
                for (fit_idx, tree_idx), tree in trees.items()
            ]
            histograms = blocks.mapPartitions(
                partial(histogram_fn, levels, lookups, shape)
            )
            merged_histograms = histograms.partitionBy(
                num_partitions, int
            ).mapPartitions(_merge_histograms)
            new_nodes = dict(
                merged_histograms.map(partial(_split_level, levels)).collect()
            )
            for key, tree in enumerate(trees.values()):
                tree.update(
                    (node_id, Node(*fields))
                    for node_id, fields in new_nodes.get(key, ())
                )
    return [
        [
            _with_thresholds(trees[fit_idx, tree_idx], fit)
            for tree_idx in range(num_trees)
        ]
        for fit_idx, fit in enumerate(fits)
    ]


def _compute_cell_offsets(
    edges: Sequence[np.ndarray], fit: FitSpec, shape: tuple[int, int]
) -> list[np.ndarray]:
    """Map each feature's shared bins to the histogram offsets of the fit's own bins."""
    dtype = np.min_scalar_type(math.prod(shape))
    fit_bins = map(
        np.searchsorted,
        fit.thresholds,
        ([*feature_edges, np.inf] for feature_edges in edges),
    )
    return [(feature_bins * shape[1]).astype(dtype) for feature_bins in fit_bins]


def _draw_bagging_params(
    bagging: Bagging | None, tree_idx: int, depth: int, width: int
) -> tuple:
    """Draw a tree's odd sampling multiplier and a column of candidate features per node of a level."""
    slots = np.tile(np.arange(width, dtype=np.int32)[:, None], 2**depth)
    if bagging is None:
        return None, slots
    seed = [bagging.seed % 2**64, tree_idx]
    multiplier = int(np.random.default_rng(seed).integers(2**32)) | 1
    shuffled = np.random.default_rng([*seed, 1 + depth]).permuted(slots, axis=0)
    return multiplier, shuffled[: bagging.inputs]


def _build_level(
    fit_idx: int, multiplier: int | None, candidate_features: np.ndarray, tree: Tree
) -> _Level:
    first_node_id = candidate_features.shape[1]
    slots, cuts = np.zeros((2, first_node_id), np.int32)
    for node_id, node in tree.items():
        if node.slot >= 0:
            slots[node_id], cuts[node_id] = node.slot, node.left[0]
    node_ids = [
        node_id
        for node_id, node in tree.items()
        if node_id >= first_node_id and node.impurity > 0
    ]
    return _Level(
        fit_idx,
        multiplier,
        slots,
        cuts,
        node_ids if tree else [ROOT],
        candidate_features,
    )


def _with_thresholds(tree: Tree, fit: FitSpec) -> Tree:
    return {
        node_id: (
            node._replace(left=[fit.thresholds[node.slot][node.left[0]]])
            if node.left
            else node
        )
        for node_id, node in tree.items()
    }


def _with_sampling_keys(block: tuple) -> tuple:
    """Hash the row IDs with SplitMix64 so that every pass derives the same bootstrap samples."""
    *rest, row_ids = block
    keys = (row_ids.astype(np.uint64) + np.uint64(1)) * np.uint64(0x9E3779B97F4A7C15)
    for shift, factor in (30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB):
        keys = (keys ^ keys >> np.uint64(shift)) * np.uint64(factor)
    return *rest, (keys >> np.uint64(32)).astype(np.uint32)


def _build_histograms(
    levels: Sequence[_Level],
    lookups: Sequence[tuple],
    shape: tuple[int, int],
    blocks: Iterable,
) -> Iterator[tuple[int, np.ndarray]]:
    """Count a partition's rows by candidate feature, node, bin and class for each growing tree."""
    blocks, active_keys = list(blocks), [
        key for key, level in enumerate(levels) if level.places
    ]
    poisson_table = _POISSON_CDF.searchsorted(
        (np.arange(2**_DRAW_BITS) + 0.5) / 2**_DRAW_BITS
    ).astype(np.int8)
    for fit_idx, keys in groupby(active_keys, lambda key: levels[key].fit):
        held_out, cell_offsets = lookups[fit_idx]
        training_blocks = [
            (
                np.array(list(map(picked, cell_offsets, bins)))
                + labels.astype(cell_offsets[0].dtype),
                row_keys,
            )
            for fold, labels, bins, row_keys in blocks
            if fold != held_out
        ]
        for key in keys:
            counts = np.zeros((*levels[key].tried.shape, *shape), np.int32)
            for cells, row_keys in training_blocks:
                _update_histogram(
                    counts,
                    levels[key],
                    cells,
                    *_bootstrap_sample(row_keys, levels[key].multiplier, poisson_table),
                )
            yield key, counts.astype(np.min_scalar_type(counts.max()))


def _build_shared_histograms(
    levels: Sequence[_Level],
    lookups: Sequence[tuple],
    shape: tuple[int, int],
    blocks: Iterable,
) -> Iterator[tuple[int, np.ndarray]]:
    """Like ``_build_histograms``, without bagging. Trees with identical splits share one pass."""
    blocks, (num_bins, num_classes) = list(blocks), shape
    sizes = list(map(len, lookups[0][1]))
    end_offsets = np.arange(1, num_bins + 1) * num_classes
    # The last shared bin covered by each of a fit's bins, indexed by fit, feature and bin.
    last_bins = [
        np.array([offsets.searchsorted(end_offsets) - 1 for offsets in cell_offsets])
        for _, cell_offsets in lookups
    ]
    trees_by_splits: dict[tuple, dict[int, int]] = {}
    for key, level in enumerate(levels):
        if level.places:
            thresholds = last_bins[level.fit][level.slots, level.cuts]
            thresholds[:ROOT] = 0
            trees_by_splits.setdefault((tuple(level.slots), tuple(thresholds)), {})[
                key
            ] = level.fit
    for splits, fit_by_tree in trees_by_splits.items():
        slots, thresholds = np.array(splits)
        num_groups = len(slots) * num_classes
        totals = {
            key: np.zeros((len(sizes), 1 + num_bins, num_groups), np.int32)
            for key in fit_by_tree
        }
        for fold, labels, bins, _ in blocks:
            if active_keys := [
                key
                for key, fit_idx in fit_by_tree.items()
                if lookups[fit_idx][0] != fold
            ]:
                group_ids = (
                    _route_rows(bins, np.arange(len(labels)), slots, thresholds)
                    * num_classes
                    + labels
                )
                for slot, cumulative_counts in enumerate(
                    _counts_up_to(bins, sizes, group_ids, num_groups)
                ):
                    for key in active_keys:
                        totals[key][slot, 1:] += cumulative_counts[
                            last_bins[fit_by_tree[key]][slot]
                        ]
        for key, tree_totals in totals.items():
            counts = (
                np.diff(tree_totals, axis=1)
                .reshape(len(sizes), num_bins, -1, num_classes)
                .swapaxes(1, 2)
            )
            yield key, counts.astype(np.min_scalar_type(counts.max()), order="C")


def _counts_up_to(
    bins: np.ndarray, sizes: Sequence[int], homes: np.ndarray, kinds: int
) -> Iterator[np.ndarray]:
    """Yield each feature's row counts by bin and group, cumulative over the bins.

    ``homes`` holds each row's group ID, and ``kinds`` is the number of groups.
    """
    homes = homes.astype(
        np.promote_types(np.min_scalar_type(max(sizes) * kinds), bins.dtype)
    )
    for feature_bins, num_bins in zip(bins, sizes):
        cells = np.multiply(feature_bins, kinds, dtype=homes.dtype)
        cells += homes
        yield np.bincount(cells, minlength=num_bins * kinds).reshape(
            num_bins, kinds
        ).cumsum(axis=0)


def _bootstrap_sample(
    keys: np.ndarray, multiplier: int, poisson_table: np.ndarray
) -> tuple:
    """Return the row indices and sample weights of a tree's bootstrap sample of a block."""
    sample_counts = picked(
        poisson_table, keys * np.uint32(multiplier) >> np.uint32(32 - _DRAW_BITS)
    )
    rows = np.flatnonzero(sample_counts > 0)
    return rows, picked(sample_counts, rows).astype(np.int32)


def _update_histogram(
    counts: np.ndarray,
    level: _Level,
    cells: np.ndarray,
    rows: np.ndarray,
    weights: np.ndarray,
) -> None:
    """Route rows to their nodes and update ``counts`` in place. A cell encodes a bin and a class."""
    num_bins, num_classes = counts.shape[2:]
    thresholds = (level.cuts + 1) * num_classes - 1
    node_indices = _route_rows(cells, rows, level.slots, thresholds)
    node_offsets = node_indices * (num_bins * num_classes)
    for feature_counts, feature_offsets in zip(
        counts, level.tried.astype(np.intp) * cells.shape[1]
    ):
        positions = picked(feature_offsets, node_indices)
        positions += rows
        np.add.at(
            feature_counts.ravel(),
            np.add(node_offsets, picked(cells, positions), out=positions),
            weights,
        )


def _route_rows(
    columns: np.ndarray, rows: np.ndarray, slots: np.ndarray, thresholds: np.ndarray
) -> np.ndarray:
    """Return each row's node index within the next level. Values above a threshold go right."""
    depth = len(slots).bit_length() - 1
    thresholds = thresholds.astype(columns.dtype)
    node_ids = np.full(columns.shape[1], ROOT, np.uint8)
    for level in range(min(depth, MAX_COMPARISON_LEVELS)):
        goes_right = np.zeros(len(node_ids), bool)
        for node_id in range(2**level, 2 ** (level + 1)):
            goes_right |= (node_ids == node_id) & (
                columns[slots[node_id]] > thresholds[node_id]
            )
        node_ids += node_ids
        node_ids += goes_right.view(np.uint8)
    node_ids = picked(node_ids, rows).astype(np.intp)
    feature_offsets = slots.astype(np.intp) * columns.shape[1]
    for _ in range(MAX_COMPARISON_LEVELS, depth):
        positions = picked(feature_offsets, node_ids)
        positions += rows
        goes_right = picked(columns, positions) > picked(thresholds, node_ids)
        node_ids += node_ids
        node_ids += goes_right
    node_ids -= len(slots)
    return node_ids


def _merge_histograms(
    counts: Iterable[tuple[int, np.ndarray]],
) -> Iterable[tuple[int, np.ndarray]]:
    totals: dict[int, np.ndarray] = {}
    for key, histogram in counts:
        totals[key] = np.add(totals.get(key, 0), histogram, dtype=np.int64)
    return totals.items()


def _split_level(
    levels: Sequence[_Level], total: tuple[int, np.ndarray]
) -> tuple[int, list]:
    """Select a level's best splits and return the fields of its nodes and their children.

    Ties are broken in favour of the first split.
    """
    key, counts = total
    node_ids = np.array(levels[key].places)
    candidate_features = levels[key].tried
    columns = node_ids - candidate_features.shape[1]
    left_counts = counts[:, columns].transpose(3, 1, 0, 2).cumsum(axis=3)
    total_counts = left_counts[:, :, :1, -1:]
    gains = _gini(total_counts)
    for child_counts in left_counts, total_counts - left_counts:
        fraction = child_counts.sum(axis=0) / np.maximum(total_counts.sum(axis=0), 1)
        gains = np.where(fraction > 0, gains - fraction * _gini(child_counts), -np.inf)
    positions = np.arange(len(node_ids))
    best_candidates, cuts = np.divmod(
        gains.reshape(len(positions), -1).argmax(axis=1), gains.shape[2]
    )
    parent_counts = total_counts[:, :, 0, 0]
    best_left_counts = left_counts[:, positions, best_candidates, cuts]
    splits = (
        gains[positions, best_candidates, cuts],
        candidate_features[best_candidates, columns],
        cuts[:, None],
    )
    splits, nodes = zip(*(field.tolist() for field in splits)), []
    leaf_stats = map(
        _compute_leaf_stats,
        [parent_counts, best_left_counts, parent_counts - best_left_counts],
    )
    for node_id, split, node, *children in zip(node_ids.tolist(), splits, *leaf_stats):
        if split[0] > 0:
            nodes += [(node_id, node + split), *enumerate(children, start=2 * node_id)]
        else:
            nodes.append((node_id, node))
    return key, nodes


def _compute_leaf_stats(counts: np.ndarray) -> Iterator[tuple]:
    """Return the prediction, impurity, class counts and row count for each column of ``counts``."""
    fields = (
        counts.argmax(axis=0) * 1.0,
        _gini(counts),
        counts.T * 1.0,
        counts.sum(axis=0),
    )
    return zip(*(field.tolist() for field in fields))


def _gini(counts: np.ndarray) -> np.ndarray:
    """Compute Gini impurity over the first axis, one class at a time so ties round as in MLlib."""
    impurity = 1.0
    row_counts = np.maximum(counts.sum(axis=0), 1)
    for class_counts in counts:
        impurity = impurity - (class_counts / row_counts) ** 2
    return impurity


register_pickle_by_value(__name__)
