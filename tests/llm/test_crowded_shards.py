"""Tests for SimHash grouping when fingerprints are skewed into a single shard."""

import random

import pytest

from tabpodium.llm import simhash_dedup
from tests.llm import brute_force

TREE_SIZE = 4

pytestmark = pytest.mark.usefixtures("as_if_large")


def make_clustered_fingerprints(num_flips, bit_positions):
    """Generate fingerprints by flipping ``num_flips`` of ``bit_positions`` in one base value."""
    rng = random.Random(5)
    base = rng.getrandbits(64)
    return {
        n: base ^ sum(1 << bit for bit in rng.sample(bit_positions, num_flips))
        for n in range(900)
    }


@pytest.fixture
def stored(table):
    def make_fingerprint_df(fingerprints):
        signed_rows = [
            (doc_id, value - (value >> 63 << 64))
            for doc_id, value in fingerprints.items()
        ]
        return table(signed_rows, "doc_id long, fingerprint long")

    return make_fingerprint_df


@pytest.mark.parametrize(
    ("radius", "flips", "places"),
    [(4, 6, range(13, 64)), (2, 4, range(13, 64)), (0, 3, range(50, 64))],
)
def test_splitting_skewed_shard_preserves_connected_components(
    stored, radius, flips, places
):
    fingerprints = make_clustered_fingerprints(flips, places)
    expected = brute_force.find_connected_components(fingerprints, radius)
    groups = simhash_dedup.group_fingerprints(
        stored(fingerprints), radius, TREE_SIZE
    ).collect()
    assert 100 < len(set(expected.values())) < 800
    assert {row.doc_id: row.component_id for row in groups} == expected


@pytest.mark.parametrize(
    ("flips", "places", "tree_size"),
    [(20, range(13, 64), TREE_SIZE), (4, range(50, 64), 16)],
    ids=["strangers", "near copies"],
)
def test_skewed_shard_search_is_bounded(stored, monkeypatch, flips, places, tree_size):
    original_search = simhash_dedup._search
    row_counts = []

    def search_spy(cells, radius):
        row_counts.append(cells.count())
        return original_search(cells, radius)

    monkeypatch.setattr(simhash_dedup, "_search", search_spy)
    fingerprints = make_clustered_fingerprints(flips, places)
    simhash_dedup.group_fingerprints(stored(fingerprints), 4, tree_size)
    assert sum(row_counts) < 30 * len(set(fingerprints.values()))
