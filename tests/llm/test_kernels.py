"""Compare the NumPy kernels with pure Python references on generated inputs."""

from bisect import bisect_left
from collections import Counter
from functools import cache
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tabpodium.llm.kernels import varints
from tabpodium.llm.kernels.bin_packing import (
    best_fit_decreasing,
    pack_items,
    fix_dominant_bins,
)
from tabpodium.llm.kernels.bk_tree import BKForest
from tabpodium.llm.kernels.byte_network import ByteNetwork
from tabpodium.llm.kernels.fm_index import FMIndex, WaveletTree
from tabpodium.llm.kernels.ngram_trie import MISSING, SHORT_CODES, Quantiser, Trie
from tabpodium.llm.kernels.ragged import even_slices, lengths_to_offsets
from tabpodium.llm.kernels.subwords import Features
from tabpodium.llm.kernels.succinct import EliasFano
from tabpodium.llm.kernels.tokenization import Tokenizer
from tabpodium.llm.kernels.words import Words
from tests.llm import brute_force

hypothesis_settings = settings(
    deadline=None, derandomize=True, database=None, max_examples=150
)

FRAGMENTS = [*" \t\n\r\v\f\x00\x1c.,!'▁ \u0085 ́̌JIaésß中🙂1", "  ", " The"]
FRAGMENTS += ["'ll", "<s>", "<|endoftext|>", "<|ENDOFTEXT|>", "long" * 15]
texts = st.lists(
    st.lists(st.sampled_from(FRAGMENTS), max_size=25).map("".join), max_size=6
)
passages = st.lists(
    st.lists(st.integers(0, 3), min_size=1, max_size=30), min_size=1, max_size=6
)


def split_by_offsets(values, offsets):
    return [list(values[start:end]) for start, end in pairwise(offsets)]


def flat(lists, dtype=np.int64):
    values = np.array([value for sublist in lists for value in sublist], dtype)
    return values, lengths_to_offsets(
        np.array([len(sublist) for sublist in lists], int)
    )


@hypothesis_settings
@given(st.lists(st.lists(st.integers(-(2**63), 2**63 - 1))))
def test_varints_round_trip(lists):
    assert split_by_offsets(*varints.unpack(varints.pack(*flat(lists)))) == lists


@hypothesis_settings
@given(st.lists(st.integers(0, 50)))
def test_even_slices_cover_all_items_within_the_limit(sizes):
    parts = [sizes[part] for part in even_slices(np.array(sizes, int), 20)]
    assert sum(parts, []) == sizes
    assert all(part and sum(part[:-1]) <= 20 for part in parts)


@hypothesis_settings
@given(texts)
def test_word_splitting_and_hashing(batch):
    words = Words.of(pa.array(["skipped", *batch], pa.string())[1:])
    strings = words.strings().to_pylist()
    assert split_by_offsets(strings, words.offsets) == [
        brute_force.words(text) for text in batch
    ]
    assert (
        len(set(zip(strings, words.hashes())))
        == len(set(strings))
        == len(set(words.hashes()))
    )


@hypothesis_settings
@given(st.lists(st.integers(0, 40) | st.integers(0, 2**45), min_size=1, max_size=300))
def test_elias_fano_access_and_successor(values):
    values.sort()
    sequence = EliasFano.of(np.array(values))
    assert sequence.at(np.arange(sequence.size)).tolist() == values
    targets = [0, 2**50, *values, *(value + 1 for value in values)]
    indices, is_match = sequence.successor(np.array(targets))
    assert indices.tolist() == [bisect_left(values, target) for target in targets]
    assert is_match.tolist() == [target in values for target in targets]


def test_elias_fano_is_compact():
    values = np.cumsum(np.random.default_rng(0).integers(0, 512, 100_000))
    assert 8 * sum(part.nbytes for part in EliasFano.of(values)) < 11.5 * len(values)


grams = st.lists(
    st.tuples(*[st.sampled_from([0, 1, 7, SHORT_CODES, 2**62 + 5])] * 3), min_size=1
)


@hypothesis_settings
@given(grams, grams)
def test_deserialized_trie_returns_exact_prefix_counts(stored_ngrams, query_ngrams):
    trie = Trie.from_image(
        Trie.count(np.array(stored_ngrams), np.ones(len(stored_ngrams)))[0].to_image()
    )
    for depth, nodes in enumerate(trie.walk(np.array(query_ngrams))):
        counts = Counter(ngram[: depth + 1] for ngram in stored_ngrams)
        actual = np.where(nodes == MISSING, 0, trie.levels[depth].values["uses"][nodes])
        assert actual.tolist() == [counts[ngram[: depth + 1]] for ngram in query_ngrams]


def test_quantised_probabilities_are_within_tolerance():
    quantiser = Quantiser(10)
    probabilities = np.logspace(-8, 0, 1000)
    np.testing.assert_allclose(
        quantiser.decode(quantiser.encode(probabilities)), probabilities, 0.09
    )
    assert quantiser.decode(np.array([Quantiser.ONE, Quantiser.ZERO])).tolist() == [
        1,
        0,
    ]


def test_wavelet_tree_rank_queries_and_entropy_size_bound():
    counts = 3000 // np.arange(1, 400) ** 2 + 1
    symbols = np.random.default_rng(0).permutation(
        np.repeat(np.arange(len(counts)), counts)
    )
    tree = WaveletTree(symbols)
    bounds = np.arange(0, len(symbols), 7)
    query_symbols = bounds % len(counts)
    expected = [
        (symbols < s).sum() + (symbols[:b] == s).sum()
        for s, b in zip(query_symbols, bounds)
    ]
    assert tree.step_back(query_symbols, bounds[None]).tolist() == [expected]
    entropy = -(counts * np.log2(counts / len(symbols))).sum()
    assert sum(
        64 * (len(level.bits.words) - 1) for level in tree.levels
    ) < entropy + len(symbols)


@hypothesis_settings
@given(passages, passages, st.integers(1, 4))
def test_matching_statistics(indexed_passages, query_passages, window):
    source_by_substring = {}
    for source, passage in enumerate(indexed_passages):
        for start in range(len(passage)):
            for end in range(start, len(passage) + 1):
                source_by_substring.setdefault(tuple(passage[start:end]), source)
    index = FMIndex(
        *flat(indexed_passages, np.uint64), np.arange(len(indexed_passages)), window
    )
    matches = zip(*index.matching_statistics(*flat(query_passages, np.uint64)))
    for suffix in (
        tuple(passage[start:])
        for passage in query_passages
        for start in range(len(passage))
    ):
        length, source = next(matches)
        assert length == max(
            end for end in range(len(suffix) + 1) if suffix[:end] in source_by_substring
        )
        assert length < window or source == source_by_substring[suffix[:window]]


@hypothesis_settings
@given(
    st.sets(
        st.tuples(st.integers(0, 2), st.integers(0, 4095) | st.just(2**64 - 1)),
        max_size=80,
    ),
    st.integers(0, 5),
)
def test_bk_forest_finds_all_neighbours_within_each_tree(members, radius):
    tree_ids = np.array([tree_id for tree_id, _ in members], np.int64)
    fingerprints = np.array([fingerprint for _, fingerprint in members], np.uint64)
    matches = BKForest(tree_ids, fingerprints).search(tree_ids, fingerprints, radius)
    is_neighbour = (tree_ids == tree_ids[:, None]) & (
        np.bitwise_count(fingerprints ^ fingerprints[:, None]) <= radius
    )
    assert sorted(pair for batch in matches for pair in zip(*batch)) == list(
        zip(*np.nonzero(is_neighbour))
    )


@cache
def fewest_bins(items, rooms, capacity):
    if not items:
        return len(rooms)
    first, rest = items[0], items[1:]
    options = [(*rooms, capacity - first)]
    options += [
        (*rooms[:i], r - first, *rooms[i + 1 :])
        for i, r in enumerate(rooms)
        if r >= first
    ]
    return min(fewest_bins(rest, tuple(sorted(option)), capacity) for option in options)


@hypothesis_settings
@given(st.lists(st.integers(4, 18) | st.integers(1, 30), max_size=9))
def test_reduction_preserves_optimal_bin_count(items):
    fixed_bins, remaining_counts = fix_dominant_bins(
        np.bincount(items + [30]) - (np.arange(31) == 30), 30
    )
    remaining_items = tuple(np.repeat(np.arange(31), remaining_counts).tolist())
    total_bins = sum(bins.count for bins in fixed_bins) + fewest_bins(
        remaining_items, (), 30
    )
    assert total_bins == fewest_bins(tuple(items), (), 30)


def test_reduction_fixes_singles_pairs_and_triples():
    fixed_bins, remaining_counts = fix_dominant_bins(
        np.bincount([100, 95, 70, 30, 50, 26, 22, 21]), 100
    )
    bin_contents = [[size for size, _ in bins.items] for bins in fixed_bins]
    assert bin_contents == [[100], [95], [70, 30], [50, 26, 22], [21]]
    assert not remaining_counts.any()


@hypothesis_settings
@given(st.lists(st.integers(1, 20), min_size=1, max_size=200))
def test_histogram_packing_matches_per_item_packing(items):
    free_space = []
    size_counts = np.bincount(items, minlength=21)
    for size in sorted(items, reverse=True):
        best_fit = min((space for space in free_space if space >= size), default=None)
        free_space.append(
            (free_space.pop(free_space.index(best_fit)) if best_fit else 20) - size
        )
    plan = best_fit_decreasing(size_counts, 20)
    assert [bins.room for bins in plan for _ in range(bins.count)] == sorted(free_space)
    packed_sizes = [
        size
        for b in pack_items(size_counts, 20)
        for size, n in b.items
        for _ in range(n * b.count)
    ]
    assert sorted(packed_sizes) == sorted(items)


def test_packing_plan_stays_small_for_trillions_of_items():
    size_counts = np.append(0, np.random.default_rng(0).integers(10**8, 10**10, 512))
    assert len(pack_items(size_counts, 512)) < 4 * 512


@pytest.mark.parametrize(
    "name", ["word_bpe_49k.json", "byte_bpe_50k.json", "piece_bpe_32k.model"]
)
@hypothesis_settings
@given(batch=texts)
def test_pre_token_encoding_matches_full_text_encoding(tokenizer_file, name, batch):
    tokenizer = Tokenizer.load(tokenizer_file(name))
    assert split_by_offsets(
        *tokenizer.token_ids(pa.array(batch, pa.string()))
    ) == tokenizer.encode_texts(batch)


def test_byte_network_gradients_match_finite_differences():
    network = ByteNetwork(3, (1, 3), 4, 16, seed=0)
    rng = np.random.default_rng(0)
    for name in ("embedding", "filters", "filter_bias", "output", "output_bias"):
        setattr(network, name, getattr(network, name).astype(np.float64))
    windows = rng.integers(0, 256, (5, 16), np.uint8)
    labels = rng.integers(0, 3, 5)

    def compute_loss():
        return -network.log_probabilities(windows)[np.arange(5), labels].mean()

    for weights, gradient in zip(network.weights, network.gradients(windows, labels)):
        perturbation = 1e-7 * rng.normal(size=weights.shape)
        perturbation *= network.used_taps if weights is network.filters else 1
        initial_loss = compute_loss()
        weights += perturbation
        assert compute_loss() - initial_loss == pytest.approx(
            (gradient * perturbation).sum(), rel=1e-3
        )


@hypothesis_settings
@given(texts)
def test_subword_averages_match_between_scoring_and_training(batch):
    values = np.random.default_rng(0).normal(size=1001)
    batch_averages = Features.of(pa.array(batch, pa.string()), 1000).averages(values)
    per_text_bags = [Features.of(pa.array([text]), 1000).bag(0) for text in batch]
    np.testing.assert_allclose(
        batch_averages,
        [weights @ values[rows] for rows, weights in per_text_bags],
        atol=1e-6,
    )
