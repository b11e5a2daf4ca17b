"""Vectorised construction and search of many Burkhard-Keller trees over 64-bit fingerprints."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np

from tabpodium.llm.kernels.ragged import lengths_to_offsets, concat_ranges
from tabpodium.llm.kernels.succinct import LOW_BIT_MASKS

_VISITS_PER_BATCH = 1 << 15


class BKForest:
    """One BK-tree per distinct value in ``tree_ids``, containing the fingerprints with that id.

    A node's children are keyed by their Hamming distance to it. Nodes are numbered breadth first,
    so siblings are contiguous and sorted by key. Bit ``d - 1`` of ``edges`` is set if a node has a
    child at distance ``d``, and ``members`` maps each node to the index of its fingerprint.
    """

    def __init__(self, tree_ids: np.ndarray, fingerprints: np.ndarray) -> None:
        self.trees, roots, node = np.unique(
            tree_ids, return_index=True, return_inverse=True
        )
        members = np.zeros(len(tree_ids), np.int64)
        edges = np.zeros(len(tree_ids), np.uint64)
        num_nodes = len(roots)
        pending = np.arange(len(tree_ids))
        members[:num_nodes] = roots
        while len(pending):
            distance = np.bitwise_count(
                fingerprints[pending] ^ fingerprints[members[node]]
            )
            is_distinct = distance > 0
            pending = pending[is_distinct]
            keys = 64 * node[is_distinct] + distance[is_distinct] - 1
            keys, first_idx, child = np.unique(
                keys, return_index=True, return_inverse=True
            )
            np.bitwise_or.at(edges, keys >> 6, LOW_BIT_MASKS[keys & 63] + 1)
            members[num_nodes : num_nodes + len(keys)] = pending[first_idx]
            node = num_nodes + child
            num_nodes = num_nodes + len(keys)
        self.members = members[:num_nodes]
        self.edges = edges[:num_nodes]
        self.fingerprints = fingerprints[self.members]
        self.first_child = len(roots) + lengths_to_offsets(np.bitwise_count(self.edges))

    def search(
        self, tree_ids: np.ndarray, fingerprints: np.ndarray, radius: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield bounded batches of (query, member) indices within ``radius`` in the same tree.

        By the triangle inequality, a query at distance ``d`` from a node only has to follow the
        edges from ``d - radius`` to ``d + radius``.
        """
        queries = np.flatnonzero(np.isin(tree_ids, self.trees))
        stack = [(queries, np.searchsorted(self.trees, tree_ids[queries]))]
        while stack:
            query, node = stack.pop()
            if len(query) > _VISITS_PER_BATCH:
                stack.append((query[_VISITS_PER_BATCH:], node[_VISITS_PER_BATCH:]))
                query = query[:_VISITS_PER_BATCH]
                node = node[:_VISITS_PER_BATCH]
            distance = np.bitwise_count(
                fingerprints[query] ^ self.fingerprints[node]
            ).astype(int)
            is_match = distance <= radius
            yield query[is_match], self.members[node[is_match]]
            edges = self.edges[node]
            child_start = np.bitwise_count(
                edges & LOW_BIT_MASKS[np.maximum(distance - radius - 1, 0)]
            )
            child_end = np.bitwise_count(
                edges & LOW_BIT_MASKS[np.minimum(distance + radius, 64)]
            )
            child_counts = child_end - child_start
            if child_counts.any():
                children = concat_ranges(
                    self.first_child[node] + child_start, child_counts
                )
                stack.append((np.repeat(query, child_counts), children))


def label_components(
    num_nodes: int, edges: Iterable[tuple[np.ndarray, np.ndarray]]
) -> np.ndarray:
    """Label each node with the smallest node in its connected component, using union-find."""
    parent = np.arange(num_nodes)

    def find_roots(nodes: np.ndarray) -> np.ndarray:
        roots = parent[nodes]
        while ((ancestors := parent[roots]) != roots).any():
            parent[nodes] = roots = ancestors
        return roots

    for left, right in edges:
        while len(left):
            left, right = find_roots(left), find_roots(right)
            left, right = left[left != right], right[left != right]
            np.minimum.at(parent, np.maximum(left, right), np.minimum(left, right))
    return find_roots(np.arange(num_nodes))
