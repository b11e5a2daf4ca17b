"""Brute-force reference implementations of the operators. ``texts`` maps document IDs to text."""

import hashlib
import math
import re
import string
from collections import Counter, defaultdict

import xxhash

WORD = re.compile(r"[^\x20\x09-\x0D]+")
LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
BOUNDARY = " "


def words(text):
    return WORD.findall(text or "")


def lower(text):
    return (text or "").translate(LOWER)


def find_exact_duplicates(text):
    return hashlib.sha256((text or "").encode()).hexdigest()


def equal_texts(texts):
    groups = defaultdict(list)
    for doc_id, text in texts.items():
        groups[text or ""].append(doc_id)
    return sorted(
        (i, max(ids), len(ids), i == max(ids)) for ids in groups.values() for i in ids
    )


def remove_duplicate_lines(texts, min_length=10):
    first_doc_ids, result = {}, []
    for doc_id, text in sorted(texts.items()):
        lines = (text or "").split("\n")
        retained_lines = []
        for line in lines:
            key = lower(line.strip(" \t\n\v\f\r"))
            if len(key) < min_length or first_doc_ids.setdefault(key, doc_id) == doc_id:
                retained_lines.append(line)
        result.append(
            (
                doc_id,
                len(lines),
                len(lines) - len(retained_lines),
                "\n".join(retained_lines),
            )
        )
    return result


def remove_duplicate_windows(texts, window_size=13):
    first_doc_ids, result = {}, []
    for doc_id, text in sorted(texts.items()):
        tokens, removed_indexes = words(text), set()
        for start in range(len(tokens) - window_size + 1):
            if (
                first_doc_ids.setdefault(
                    tuple(tokens[start : start + window_size]), doc_id
                )
                != doc_id
            ):
                removed_indexes.update(range(start, start + window_size))
        deduped_text = " ".join(
            word for i, word in enumerate(tokens) if i not in removed_indexes
        )
        result.append((doc_id, len(tokens), len(removed_indexes), deduped_text))
    return result


def simhash(text, shingle_size=4):
    tokens = words(lower(text))
    starts = range(max(len(tokens) - shingle_size, 0) + 1 if tokens else 0)
    shingles = [
        " ".join(tokens[start : start + shingle_size]).encode() for start in starts
    ]
    bits = [f"{xxhash.xxh64_intdigest(shingle, 42):064b}" for shingle in shingles]
    return int(
        "0" + "".join("01"[2 * column.count("1") > len(bits)] for column in zip(*bits)),
        2,
    )


def find_connected_components(fingerprints, radius=4):
    """Map each ID to the smallest ID in its connected component, by pairwise Hamming distance."""
    components = {}
    for root in sorted(fingerprints):
        frontier = [] if root in components else [root]
        components.setdefault(root, root)
        while frontier:
            current_hash = fingerprints[frontier.pop()]
            for other_id, other_hash in fingerprints.items():
                if (
                    other_id not in components
                    and (current_hash ^ other_hash).bit_count() <= radius
                ):
                    components[other_id] = root
                    frontier.append(other_id)
    return components


class NgramModel:
    """In-memory n-gram language model with interpolated absolute discounting."""

    def __init__(self, texts, order=3, discount=0.85, strength=1.0, rounded=float):
        self.order = order
        self.discount = discount
        self.strength = strength
        self.rounded = rounded
        self.following = defaultdict(Counter)
        for text in texts:
            for contexts, token in self._events(text):
                for context in contexts:
                    self.following[context][token] += 1
        self.unigrams = self.following[()]
        self.totals = {
            context: counts.total() for context, counts in self.following.items()
        }

    def _events(self, text):
        tokens = [BOUNDARY, *words(lower(text)), BOUNDARY]
        for i in range(1, len(tokens)):
            lengths = range(min(self.order - 1, i) + 1)
            yield [tuple(tokens[i - length : i]) for length in lengths], tokens[i]

    def score(self, text):
        """Return total and in-vocabulary token counts, and unigram and n-gram log10 likelihoods."""
        num_tokens = num_in_vocab = unigram_log_prob = log_prob = 0
        for contexts, token in self._events(text):
            total = self.totals[()] + 0.1 * (len(self.unigrams) + 1)
            prob = (self.unigrams[token] + 0.1) / total
            num_tokens = num_tokens + 1
            num_in_vocab = num_in_vocab + (token in self.unigrams)
            unigram_log_prob += math.log10(prob)
            for context in filter(self.totals.__contains__, contexts[1:]):
                counts = self.following[context]
                total = self.totals[context] + self.strength
                prob *= self.rounded(
                    (self.strength + self.discount * len(counts)) / total
                )
                if token in counts:
                    prob += self.rounded((counts[token] - self.discount) / total)
            log_prob += math.log10(prob)
        return num_tokens, num_in_vocab, unigram_log_prob, log_prob
