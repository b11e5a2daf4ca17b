"""Compare the four deduplication operators with brute force on edge-case and skewed corpora."""

import random

import numpy as np
import pytest
from pyspark.sql.functions import rand

from tabpodium.llm import substring_dedup
from tabpodium.llm.dataflow.components import connected_components
from tabpodium.llm.exact_dedup import group_equal_texts
from tabpodium.llm.line_dedup import apply_keep_bitmaps, line_keep_bitmaps
from tabpodium.llm.simhash_dedup import (
    group_fingerprints,
    find_near_duplicate_groups,
    build_shard_masks,
)
from tabpodium.llm.substring_dedup import remove_spans, find_duplicate_spans
from tests.llm import brute_force
from tests.llm.samples import make_edge_case_texts, make_skewed_texts, make_prose
from tests.support import collect_sorted_rows

TEXTS = make_skewed_texts(600) | make_edge_case_texts()

pytestmark = pytest.mark.usefixtures("as_if_large")


def test_groups_exact_duplicates_at_radix_digit_boundaries(documents):
    boundary_texts = [
        ("é" * 600)[:length] for length in (31, 32, 33, 543, 544, 545)
    ] * 2
    texts = TEXTS | dict(
        enumerate([*boundary_texts, "\0", "\0\0", "ß", "ss"], start=10**6)
    )
    assert collect_sorted_rows(
        group_equal_texts(documents(texts))
    ) == brute_force.equal_texts(texts)


def test_keeps_duplicate_lines_only_in_first_document(documents):
    texts = TEXTS | {
        -3: "ten chars!\nten chars!\nnine char\néééééééééé\nééééé",
        -2: "\t TEN CHARS!\r\nnine char\nÉÉÉÉÉÉÉÉÉÉ\nééééé\n\nten chars!",
        -1: "ten chars!",
    }
    docs_df = documents(texts)
    deduplicated_df = apply_keep_bitmaps(docs_df, line_keep_bitmaps(docs_df))
    assert collect_sorted_rows(deduplicated_df) == brute_force.remove_duplicate_lines(
        texts
    )


def test_keep_bitmaps_are_run_length_encoded(documents):
    bitmaps_df = line_keep_bitmaps(
        documents({1: "a shared line", 2: "x\n" + "a shared line\n" * 100})
    )
    assert collect_sorted_rows(bitmaps_df) == [
        (1, 1, 0, bytes([1])),
        (2, 102, 100, bytes([1, 100, 1])),
    ]


def test_removes_windows_seen_in_earlier_documents(documents):
    source = make_prose("source", 400).split()
    excerpts = [
        " ".join(source[start : start + size])
        for start in (0, 55, 127, 387)
        for size in (12, 13)
    ]
    texts = TEXTS | dict(enumerate([" ".join(source), *excerpts], start=10**6))
    docs_df = documents(texts)
    deduplicated_df = remove_spans(
        docs_df, find_duplicate_spans(docs_df, shard_words=3000)
    )
    assert collect_sorted_rows(deduplicated_df) == brute_force.remove_duplicate_windows(
        texts
    )


def test_removes_duplicate_windows_with_small_vocabulary(documents):
    rng = random.Random(1)
    texts = {n: " ".join(rng.choices("ab", k=rng.randrange(200))) for n in range(40)}
    docs_df = documents(texts)
    deduplicated_df = remove_spans(docs_df, find_duplicate_spans(docs_df, window=14))
    assert collect_sorted_rows(deduplicated_df) == brute_force.remove_duplicate_windows(
        texts, 14
    )


def test_duplicate_window_routes_have_bounded_fan_in():
    occurrences = np.column_stack(
        [np.random.default_rng(0).permutation(5000), np.zeros(5000, int)]
    )
    first, routes = substring_dedup._link_duplicate_windows(
        np.zeros(5000, np.uint64), occurrences
    )
    assert occurrences[first, 0].tolist() == [0]
    assert (
        sorted(routes[:, 0]) == list(range(1, 5000))
        and (routes[:, 2] < routes[:, 0]).all()
    )
    assert np.bincount(routes[:, 2]).max() <= 256


def test_task_retry_builds_same_routes_regardless_of_row_order(documents):
    docs_df = documents(make_skewed_texts(600)).checkpoint()
    reordered_dfs = (
        docs_df.sortWithinPartitions(rand(seed)).checkpoint() for seed in (1, 2)
    )
    first, second = (
        collect_sorted_rows(substring_dedup._build_routes(df, 13))
        for df in reordered_dfs
    )
    assert first == second


def test_groups_near_duplicates(documents):
    base = make_prose("base", 400)
    texts = TEXTS | {10**6 + n: f"{base} {make_prose(n, n % 6)}" for n in range(80)}
    fingerprints = {doc_id: brute_force.simhash(text) for doc_id, text in texts.items()}
    groups = find_near_duplicate_groups(documents(texts), tree_size=8).collect()
    assert {row.doc_id: row.fingerprint % 2**64 for row in groups} == fingerprints
    assert {
        row.doc_id: row.component_id for row in groups
    } == brute_force.find_connected_components(fingerprints)


def test_links_fingerprints_only_within_hamming_radius(table):
    rng = random.Random(2)
    fingerprints = {}
    fingerprint = 0
    for doc_id in rng.sample(range(1000), 300):
        fingerprint ^= sum(
            1 << bit for bit in rng.sample(range(64), rng.choice([4, 4, 5]))
        )
        fingerprints[doc_id] = fingerprint
    signed_rows = [
        (doc_id, value - (value >> 63 << 64)) for doc_id, value in fingerprints.items()
    ]
    groups = group_fingerprints(
        table(signed_rows, "doc_id long, fingerprint long")
    ).collect()
    assert {
        row.doc_id: row.component_id for row in groups
    } == brute_force.find_connected_components(fingerprints)


@pytest.mark.parametrize("fingerprints", [0, 10**7, 10**9, 10**12])
def test_at_least_one_shard_mask_excludes_all_four_flipped_bits(fingerprints):
    rng = random.Random(3)
    masks = build_shard_masks(4, fingerprints)
    for _ in range(2000):
        flipped_bits = sum(1 << bit for bit in rng.sample(range(64), 4))
        assert any(not mask & flipped_bits for mask in masks)


def test_chain_and_star_graphs_each_form_one_component(table):
    chain = random.Random(4).sample(range(40), 40)
    edges = [(max(pair), min(pair)) for pair in zip(chain, chain[1:])]
    edges += [(999, node) for node in range(100, 400)]
    expected = [(node, 0) for node in range(1, 40)] + [
        (n, 100) for n in [*range(101, 400), 999]
    ]
    assert (
        collect_sorted_rows(
            connected_components(table(edges, "larger long, smaller long"))
        )
        == expected
    )
