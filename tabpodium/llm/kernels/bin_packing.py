"""Bin packing on a histogram of item sizes.

``histogram[size]`` is the number of items of that size. Bins with identical contents are processed
together, so time and memory depend on the capacity rather than the number of items.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections import Counter
from typing import NamedTuple

import numpy as np


class Bins(NamedTuple):
    """``count`` bins, each with the same ``(size, copies)`` items and ``room`` free capacity."""

    room: int
    items: tuple[tuple[int, int], ...]
    count: int


def pack_items(histogram: np.ndarray, capacity: int) -> list[Bins]:
    """Fix bins known to be in an optimal packing, then pack the rest by best-fit decreasing."""
    fixed_bins, remaining = fix_dominant_bins(histogram, capacity)
    return fixed_bins + best_fit_decreasing(remaining, capacity)


def fix_dominant_bins(
    histogram: np.ndarray, capacity: int
) -> tuple[list[Bins], np.ndarray]:
    """Apply the Martello-Toth (1990) reduction and return the fixed bins and remaining items.

    One set dominates another if the other's items can be grouped so that each group is no larger
    than a different item of the first. A set that dominates all sets with a given item is part of
    an optimal packing. Removing items preserves dominance, so the set is fixed as many times as
    the item counts allow.
    """
    histogram, fixed_bins, changed = histogram.copy(), [], True
    while changed:
        changed = False
        for size in np.flatnonzero(histogram)[::-1].tolist():
            while histogram[size] and (
                dominant_set := _find_dominant_set(histogram, size, capacity)
            ):
                items = tuple(Counter(dominant_set).items())
                count = min(int(histogram[item]) // copies for item, copies in items)
                np.subtract.at(histogram, dominant_set, count)
                fixed_bins.append(Bins(capacity - sum(dominant_set), items, count))
                changed = True
    return fixed_bins, histogram


def _find_dominant_set(
    histogram: np.ndarray, size: int, capacity: int
) -> list[int] | None:
    """Find up to three items that dominate every other bin with an item of this size, or None."""
    residual = capacity - size
    sizes = np.arange(residual + 1)
    candidates = np.repeat(
        sizes, np.minimum(histogram[: residual + 1] - (sizes == size), 3)
    )
    if not len(candidates):
        return [size]
    largest = int(candidates[-1])
    if largest == residual:
        return [size, largest]
    if len(candidates) > 2 and candidates[:3].sum() <= residual:
        return None
    # At most two more items fit. Pair each candidate with the largest earlier one that still fits.
    pair_idx = np.minimum(
        np.searchsorted(candidates, residual - candidates, "right"),
        np.arange(len(candidates)),
    )
    paired_sizes = np.append(0, candidates)[pair_idx]
    exceeds_largest = candidates + paired_sizes > largest
    if not exceeds_largest.any():
        return [size, largest]
    if paired_sizes[exceeds_largest].max() == paired_sizes[-1]:
        return [size, largest, int(paired_sizes[-1])]
    return None


def best_fit_decreasing(histogram: np.ndarray, capacity: int) -> list[Bins]:
    """Place each item, in decreasing order of size, into the fullest bin that can hold it."""
    bins: list[Bins] = []
    for size in np.flatnonzero(histogram)[::-1].tolist():
        remaining = int(histogram[size])
        while remaining:
            best_idx = bisect_left(bins, (size,))
            fits_open_bin = best_idx < len(bins)
            best_fit = (
                bins.pop(best_idx) if fits_open_bin else Bins(capacity, (), remaining)
            )
            copies = min(best_fit.room // size, remaining)
            num_bins = min(best_fit.count, remaining // copies)
            insort(
                bins,
                Bins(
                    best_fit.room - copies * size,
                    (*best_fit.items, (size, copies)),
                    num_bins,
                ),
            )
            if fits_open_bin and num_bins < best_fit.count:
                insort(bins, best_fit._replace(count=best_fit.count - num_bins))
            remaining -= num_bins * copies
    return bins
