"""Histogram-based boosting of all folds at once, on one cached dataset with a byte per feature.

Each Spark job aggregates the histograms of one tree level for every fit, and counts only the
smaller child of each split. Residuals are summed in fixed point, so the sums are exact and the
trees do not depend on partitioning. Features with few bins are bundled, so that a single addition
updates the histograms of several features.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator, Sequence
from contextlib import ExitStack
from functools import partial

import numpy as np
from pyspark import RDD

from tabpodium.models.base import Folds
from tabpodium.models.binning import FitSpec, build_binned_blocks, merge_bin_edges
from tabpodium.models.blocks import (
    kept,
    picked,
    register_pickle_by_value,
    summed,
    choose_partition_count,
)
from tabpodium.models.stored_trees import ROOT, Node, Tree

# Minimum number of binned values per task to justify its launch overhead.
FEWEST_VALUES = 2_000_000
# Number of Arrow batches concatenated into one block. Larger blocks transfer to Python more slowly.
BATCHES_PER_BLOCK = 4
# Maximum number of bin combinations per bundle, so that its sums fit in the CPU cache.
CELLS_PER_BUNDLE = 1024
# Maximum number of rows whose residuals can be summed exactly in a double.
EXACT_ROWS = 2**19
# Number of rounds between recomputing margins from the binned rows, to keep RDD lineages short.
ROUNDS_PER_LINEAGE = 25
# A smaller gain is rounding noise.
MIN_GAIN = 1e-14

# Splits as (feature index, threshold), parents first, and leaf outputs, both keyed by node ID.
TreeRules = tuple[dict[int, tuple], dict[int, float]]
# Labels as -1 and 1, bin indices per feature, and the margins of each fit that trains on the block.
Block = tuple[np.ndarray, np.ndarray, dict[int, np.ndarray | None]]
# Bin count by feature index, for features aggregated together. A cell is one combination of bins.
FeatureBundle = dict[int, int]


def fit_boosted_trees(
    folds: Folds, fit_specs: Sequence[FitSpec], weights: Sequence[float], max_depth: int
) -> list[list[Tree]]:
    """Train a log-loss ensemble for each fit spec, with one tree per entry in ``weights``."""
    edges = merge_bin_edges(fit_specs)
    cuts = [_cuts(edges, spec.thresholds) for spec in fit_specs]
    bundles = _bundle_features([len(feature_edges) + 1 for feature_edges in edges])
    # Residuals are at most 4, so sums over the whole dataset fit in 63 bits.
    scale = 2.0 ** min(32, 60 - folds.training_size().bit_length())
    trees_by_round, rules = [], []
    with ExitStack() as stack:
        blocks = binned = stack.enter_context(
            kept(_build_blocks(folds, fit_specs, edges))
        )
        for round_idx, weight in enumerate(weights):
            previous_blocks = blocks
            if round_idx % ROUNDS_PER_LINEAGE:
                blocks = stack.enter_context(
                    kept(blocks.map(partial(_update_margins, rules[-1:])))
                )
            elif round_idx:
                blocks = stack.enter_context(
                    kept(binned.map(partial(_update_margins, rules[:])))
                )
            trees_by_round.append(
                _grow_next_trees(blocks, cuts, bundles, scale, max_depth)
            )
            rules.append([rules_of(tree, weight) for tree in trees_by_round[-1]])
            if previous_blocks is not binned:
                previous_blocks.unpersist()
        sum_squares = summed(
            binned, partial(_sum_squared_residuals, rules, 2 ** (max_depth + 1))
        )
    return [
        [
            _finalise_tree(trees[fit], edges, round_sums[fit])
            for trees, round_sums in zip(trees_by_round, sum_squares)
        ]
        for fit in range(len(fit_specs))
    ]


def rules_of(tree: Tree, weight: float = 1.0) -> TreeRules:
    """Extract the splits and weighted leaf outputs that tasks need to evaluate a tree.

    As in MLlib, unseen categories go to the child with the majority of the categories.
    """
    splits, outputs = {}, {}
    for node_id, node in sorted(tree.items()):
        if node.slot < 0:
            outputs[node_id] = weight * node.prediction
        elif node.categories < 0:
            splits[node_id] = node.slot, node.left[0]
        else:
            unseen = [node.categories] if len(node.left) > node.categories // 2 else []
            splits[node_id] = node.slot, [*node.left, *unseen]
    return splits, outputs


def predict_tree(columns: np.ndarray, rules: TreeRules) -> np.ndarray:
    """Return the tree's contribution to each row's margin."""
    return picked(np.array(list(rules[1].values())), _assign_leaves(columns, rules))


def _cuts(
    edges: Sequence[np.ndarray], thresholds: Sequence[Sequence[float]]
) -> np.ndarray:
    """Map each of a fit's thresholds to the last shared bin below it, per feature.

    Every row is padded with the highest bin index across all features, at least once.
    """
    cuts = np.full((len(edges), 1 + max(map(len, thresholds))), max(map(len, edges)))
    for feature, feature_thresholds in enumerate(thresholds):
        cuts[feature, : len(feature_thresholds)] = edges[feature].searchsorted(
            feature_thresholds
        )
    return cuts


def _bundle_features(sizes: Sequence[int]) -> list[FeatureBundle]:
    """Pack features into bundles using first-fit decreasing on their bin counts."""
    bundles: list[FeatureBundle] = []
    for feature, num_bins in sorted(enumerate(sizes), key=lambda item: -item[1]):
        candidates = (
            b for b in bundles if math.prod(b.values()) * num_bins <= CELLS_PER_BUNDLE
        )
        if bundle := next(candidates, None):
            bundle[feature] = num_bins
        else:
            bundles.append({feature: num_bins})
    return bundles


def _build_blocks(
    folds: Folds, fit_specs: Sequence[FitSpec], edges: Sequence[np.ndarray]
) -> RDD:
    """Build an RDD of single-fold blocks, in balanced partitions that fill whole task waves."""
    held_out_folds = [spec.without for spec in fit_specs]

    def init_block(block: tuple) -> Block:
        fold, labels, bins, _ = block
        training_fits = [
            fit for fit, held_out in enumerate(held_out_folds) if held_out != fold
        ]
        return (2 * labels - 1).astype(np.int8), bins, dict.fromkeys(training_fits)

    num_partitions = choose_partition_count(folds, FEWEST_VALUES)
    return build_binned_blocks(folds, edges, num_partitions, BATCHES_PER_BLOCK).map(
        init_block
    )


def _grow_next_trees(
    blocks: RDD,
    cuts: Sequence[np.ndarray],
    bundles: Sequence[FeatureBundle],
    scale: float,
    max_depth: int,
) -> list[Tree]:
    """Grow the next tree for every fit, with bin indices as thresholds and impurities unset."""
    trees: list[Tree] = [{} for _ in cuts]
    pending_nodes = [(fit, ROOT) for fit in range(len(cuts))]
    parent_histograms = {}

    def make_leaf(sums: np.ndarray) -> Node:
        row_count, residual_sum = sums.tolist()
        return Node(
            residual_sum / scale / row_count,
            0.0,
            (float(row_count), residual_sum / scale),
            row_count,
        )

    for _ in range(max_depth):
        if not pending_nodes:
            break
        splits = [rules_of(tree)[0] for tree in trees]
        by_cell = blocks.mapPartitions(
            partial(_sum_by_cell, pending_nodes, splits, bundles, scale)
        )
        histograms = dict(
            zip(
                pending_nodes,
                summed(
                    by_cell,
                    partial(_build_cumulative_histograms, pending_nodes, cuts, bundles),
                ),
            )
        )
        for fit, node_id in pending_nodes:
            if node_id != ROOT:
                histograms[fit, node_id ^ 1] = (
                    parent_histograms[fit, node_id // 2] - histograms[fit, node_id]
                )
        pending_nodes, parent_histograms = [], histograms
        for (fit, node_id), sums in sorted(histograms.items()):
            tree, totals = trees[fit], sums[:, 0, -1]
            tree[node_id] = make_leaf(totals)
            gain, feature, cut = _find_best_split(sums, scale)
            if gain > MIN_GAIN:
                left = make_leaf(sums[:, feature, cut])
                right = make_leaf(totals - sums[:, feature, cut])
                split_bin = int(cuts[fit][feature, cut])
                tree[node_id] = tree[node_id]._replace(
                    gain=gain, slot=feature, left=[split_bin]
                )
                tree[2 * node_id], tree[2 * node_id + 1] = left, right
                pending_nodes.append((fit, 2 * node_id + (right.rows < left.rows)))
    return trees


def _find_best_split(sums: np.ndarray, scale: float) -> tuple[float, int, int]:
    """Return the largest variance reduction and the first feature and cut that achieve it.

    Squared residuals cancel out of the gain, so each is treated as 1. In the first tree, where
    ties are common, they really are 1, so rounding and tie-breaking match MLlib exactly.
    """
    row_count, totals = sums[0, 0, -1], sums[..., -1:]

    def weighted_variance(stats: np.ndarray) -> np.ndarray:
        count = np.maximum(stats[0], 1)
        return (
            stats[0] / row_count * ((count - (stats[1] / scale) ** 2 / count) / count)
        )

    gains = (
        weighted_variance(totals)
        - weighted_variance(sums)
        - weighted_variance(totals - sums)
    )
    return float(gains.max()), *divmod(int(gains.argmax()), gains.shape[1])


def _finalise_tree(
    tree: Tree, edges: Sequence[np.ndarray], sum_squares: np.ndarray
) -> Tree:
    """Fill in a tree's thresholds and impurities, given each leaf's sum of squared residuals."""
    finalised, sum_squares = {}, sum_squares.tolist()
    for node_id, node in sorted(tree.items(), reverse=True):
        sum_squares[node_id // 2] += sum_squares[node_id]
        finalised[node_id] = node._replace(
            impurity=max(sum_squares[node_id] / node.rows - node.prediction**2, 0.0),
            stats=(*node.stats, sum_squares[node_id]),
            left=[float(edges[node.slot][split_bin]) for split_bin in node.left],
        )
    return finalised


def _sum_by_cell(
    wanted: Sequence[tuple[int, int]],
    splits: Sequence[dict],
    bundles: Sequence[FeatureBundle],
    scale: float,
    blocks: Iterable[Block],
) -> Iterator[np.ndarray]:
    """Aggregate a partition's row counts and residuals by bundle, ``wanted`` node and cell.

    Yields partial sums over few enough rows to remain exact.
    """
    max_cells = max(math.prod(bundle.values()) for bundle in bundles)
    sums = np.zeros((len(bundles), len(wanted), max_cells), complex)
    row_count = 0
    for labels, bins, margins in blocks:
        if row_count + len(labels) > EXACT_ROWS:
            yield sums
            sums, row_count = np.zeros(sums.shape, complex), 0
        row_count += len(labels)
        cells = [_encode_cells(bins, bundle) for bundle in bundles]
        for fit in margins.keys() & {fit for fit, _ in wanted}:
            node_offsets = {
                node_id: i * max_cells
                for i, (node_fit, node_id) in enumerate(wanted)
                if node_fit == fit
            }
            columns, offsets = [labels, margins[fit], *cells], node_offsets.get(ROOT)
            if offsets is None:
                masks = _compute_node_masks(bins, splits[fit])
                rows_by_node = [
                    np.flatnonzero(masks[node_id]) for node_id in node_offsets
                ]
                offsets = np.repeat(
                    list(node_offsets.values()), list(map(len, rows_by_node))
                )
                row_indices = np.concatenate(rows_by_node)
                columns = [
                    None if col is None else picked(col, row_indices) for col in columns
                ]
            # One complex addition updates both the row count (real) and residual sum (imaginary).
            terms = np.ones(len(columns[0]), complex)
            terms.imag = np.rint(_compute_residuals(*columns[:2]) * scale)
            for histogram, cell_ids in zip(sums, columns[2:]):
                np.add.at(
                    histogram.ravel(), np.add(cell_ids, offsets, dtype=np.intp), terms
                )
    yield sums


def _encode_cells(bins: np.ndarray, bundle: FeatureBundle) -> np.ndarray:
    """Encode each row's bins as a mixed-radix cell ID, with the first feature least significant."""
    cells = np.zeros(bins.shape[1], np.min_scalar_type(math.prod(bundle.values())))
    for feature, num_bins in reversed(bundle.items()):
        cells *= num_bins
        cells += bins[feature]
    return cells


def _build_cumulative_histograms(
    wanted: Sequence[tuple[int, int]],
    cuts: Sequence[np.ndarray],
    bundles: Sequence[FeatureBundle],
    by_cell: np.ndarray,
) -> np.ndarray:
    """Return cumulative row counts and residual sums by ``wanted`` node, feature and cut."""
    num_features = len(cuts[0])
    by_bin = np.zeros((len(wanted), num_features, cuts[0][0, -1] + 1), complex)
    for bundle, histogram in zip(bundles, by_cell):
        histogram = histogram[:, : math.prod(bundle.values())]
        for feature, num_bins in bundle.items():
            histogram = histogram.reshape(len(wanted), -1, num_bins)
            by_bin[:, feature, :num_bins], histogram = histogram.sum(
                axis=1
            ), histogram.sum(axis=2)
    by_cut = np.zeros(
        (len(wanted), 2, num_features, max(fit_cuts.shape[1] for fit_cuts in cuts)),
        np.int64,
    )
    for sums, (fit, _), cumulative in zip(by_cut, wanted, by_bin.cumsum(axis=2)):
        left_sums = np.take_along_axis(cumulative, cuts[fit], axis=1)
        sums[:] = [left_sums.real[:, -1:], left_sums.imag[:, -1:]]
        sums[..., : left_sums.shape[1]] = [left_sums.real, left_sums.imag]
    return by_cut


def _update_margins(rounds: Sequence[Sequence[TreeRules]], block: Block) -> Block:
    """Return the block with the given rounds' tree predictions added to its margins."""
    labels, bins, margins = block
    updated_margins = {
        fit: sum(
            (predict_tree(bins, rules[fit]) for rules in rounds),
            0 if fit_margins is None else fit_margins,
        )
        for fit, fit_margins in margins.items()
    }
    return labels, bins, updated_margins


def _sum_squared_residuals(
    rounds: Sequence[Sequence[TreeRules]], places: int, block: Block
) -> np.ndarray:
    """Sum squared residuals by round, fit and leaf.

    Split selection does not need these sums, so they are all computed in one final pass.
    """
    labels, bins, training_fits = block
    sum_squares = np.zeros((len(rounds), len(rounds[0]), places))
    for fit in training_fits:
        margins = None
        for round_sums, rules in zip(sum_squares, rounds):
            outputs = rules[fit][1]
            leaf_indices = _assign_leaves(bins, rules[fit])
            residuals = _compute_residuals(labels, margins)
            round_sums[fit, list(outputs)] = np.bincount(
                leaf_indices, residuals**2, len(outputs)
            )
            predictions = picked(np.array(list(outputs.values())), leaf_indices)
            margins = predictions if margins is None else margins + predictions
    return sum_squares


def _compute_residuals(labels: np.ndarray, margins: np.ndarray | None) -> np.ndarray:
    """Return the -1/1 labels for the first tree, and the negative loss gradient for later trees."""
    labels = labels.astype(float)
    if margins is None:
        return labels
    with np.errstate(over="ignore"):
        return 4 * labels / (1 + np.exp(2 * labels * margins))


def _compute_node_masks(
    columns: np.ndarray, splits: dict[int, tuple]
) -> dict[int, np.ndarray]:
    """Return a boolean mask of the rows that reach each node, keyed by node ID."""
    masks = {ROOT: np.ones(columns.shape[1], bool)}
    for node_id, (feature, split_value) in splits.items():
        values = columns[feature]
        goes_left = (
            np.isin(values, split_value)
            if isinstance(split_value, list)
            else values <= split_value
        )
        masks[2 * node_id] = masks[node_id] & goes_left
        masks[2 * node_id + 1] = masks[node_id] ^ masks[2 * node_id]
    return masks


def _assign_leaves(columns: np.ndarray, rules: TreeRules) -> np.ndarray:
    splits, outputs = rules
    masks = _compute_node_masks(columns, splits)
    dtype = np.min_scalar_type(len(outputs))
    leaf_indices = np.zeros(columns.shape[1], dtype)
    for leaf_idx, node_id in enumerate(outputs):
        leaf_indices += masks[node_id].view(np.uint8) * dtype.type(leaf_idx)
    return leaf_indices.astype(np.intp)


register_pickle_by_value(__name__)
