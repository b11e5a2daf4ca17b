"""Tests for the language and quality classifiers on held-out texts."""

import pytest

from tabpodium.llm.dataflow.sampling import sample_labelled_texts
from tabpodium.llm.language_id import LanguageIdentifier
from tabpodium.llm.quality import QualityClassifier
from tests.llm.samples import SYLLABLES, make_edge_case_texts, make_prose

LANGUAGES = [*SYLLABLES, "aa", "aa", "aa"] * 15


def make_spam(seed, num_words):
    """Generate synthetic low-quality text."""
    tokens = make_prose(seed, num_words).split()
    return " ".join(f"{w.upper()}!!" if seed % 2 else f"{w} {w} {w}" for w in tokens)


@pytest.fixture(scope="module")
def labelled(table):
    rows = [
        (n, make_prose(n, 60, language), language)
        for n, language in enumerate(LANGUAGES)
    ]
    rows += [
        (-1, None, "xx"),
        (-2, "123", "xx"),
        (-3, "abc", None),
        (None, "abc", "xx"),
        rows[0],
    ]
    return table(rows, "doc_id long, text string, lang string")


def test_identifies_language_of_short_long_and_non_alphabetic_texts(
    labelled, documents
):
    texts = {
        n: make_prose(f"new {n}", 4 + n, language)
        for n, language in enumerate(LANGUAGES)
    }
    texts |= {
        -1: None,
        -2: "",
        -3: "12 + 3 = 15 🙂",
        -4: f"{make_prose(0, 999)} {make_prose(0, 40_000, 'bb')}",
    }
    docs = documents(texts)
    identifier = LanguageIdentifier.fit(labelled, steps=200)
    predictions = dict(docs.select("doc_id", identifier.predict()).collect())
    assert identifier.languages == tuple(SYLLABLES)
    assert [predictions[n].lang_pred for n in range(len(LANGUAGES))] == LANGUAGES
    assert predictions[-1] == predictions[-2] == predictions[-3] == ("und", 0)
    assert predictions[-4].lang_pred == "bb"
    recognised_ids = {
        row.doc_id for row in identifier.keep_recognised(docs, 0).collect()
    }
    assert recognised_ids == texts.keys() - {-1, -2, -3}


def test_training_rows_with_duplicate_ids_keep_their_labels(table):
    rows = [
        (7, make_prose(n, 60, language), language)
        for n, language in enumerate(LANGUAGES)
    ]
    docs = table(rows, "doc_id long, text string, lang string")
    predictions = docs.select(
        "lang", LanguageIdentifier.fit(docs, steps=200).predict()["lang_pred"]
    )
    assert all(expected == predicted for expected, predicted in predictions.collect())


def test_sampling_respects_size_limits_and_balances_labels(labelled):
    docs = labelled.filter("doc_id >= 0")
    labels = labelled.selectExpr("doc_id", "lang AS label")
    texts, sampled_labels = sample_labelled_texts(
        docs, labels, 30, 10**6, seed=0, balanced=True
    )
    assert (
        len(texts) == 30
        and min(sampled_labels.count(language) for language in SYLLABLES) >= 6
    )
    capped_texts, _ = sample_labelled_texts(
        docs.repartition(5), labels, 30, 3000, seed=0, balanced=True
    )
    assert 2000 < sum(len(text.encode()) for text in capped_texts.to_pylist()) <= 3000
    assert capped_texts[:3] == texts[:3]


def test_quality_classifier_tolerates_noisy_labels(table, documents):
    def make_text(seed):
        return make_prose(seed, 50) if seed % 3 else make_spam(seed, 30)

    labels = [(n, int(n % 3 > 0)) for n in range(90)] + [
        (1, 1),
        (2, None),
        (4, 7),
        (None, 0),
        (999, 0),
    ]
    classifier = QualityClassifier.fit(
        documents({n: make_text(n) for n in range(90)}),
        table(labels, "doc_id long, quality int"),
        steps=900,
    )
    texts = make_edge_case_texts() | {n: make_text(n) for n in range(100, 160)}
    texts[-9] = f"{make_prose(0, 500)} {make_spam(1, 20_000)}"
    scores = dict(documents(texts).select("doc_id", classifier.score()).collect())
    assert all((scores[n] > 0.5) == (n % 3 > 0) for n in range(100, 160))
    assert all(0 <= score <= 1 for score in scores.values())
    assert scores[-9] < 0.5 and scores[-5] == scores[0]
