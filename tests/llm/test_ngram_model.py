"""Compare the sharded n-gram model with a dictionary-based reference implementation."""

from functools import cache
from pathlib import Path

import pytest

from tabpodium.llm.ngram_model import (
    NgramModel,
    score_documents,
    train_ngram_model,
    training,
)
from tests.llm import brute_force
from tests.llm.samples import make_edge_case_texts, make_skewed_texts, make_prose
from tests.support import collect_sorted_rows

TRAINING_TEXTS = make_skewed_texts(150) | make_edge_case_texts()
UNSEEN_TEXTS = {
    -100 - n: make_prose(f"new {n}", 30 * n, "aa" if n % 3 else "cc") for n in range(9)
}


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize(("order", "mounted", "passes"), [(2, True, 2), (4, False, 1)])
def test_reloaded_model_scores_match_brute_force(
    spark, documents, folder, monkeypatch, order, mounted, passes
):
    if not mounted:
        monkeypatch.setattr(training, "mounted_path", lambda *_: None)
    train_ngram_model(documents(TRAINING_TEXTS), folder, order, shard_tokens=8000)
    model = NgramModel.load(spark, folder)
    texts = TRAINING_TEXTS | UNSEEN_TEXTS
    assert model.heavy_words and Path(folder, "tries").exists() == mounted
    quantise = cache(lambda prob: model.quantiser.decode(model.quantiser.encode(prob)))
    reference_model = brute_force.NgramModel(
        TRAINING_TEXTS.values(), order, rounded=quantise
    )
    assert collect_sorted_rows(score_documents(model, documents(texts), passes)) == [
        pytest.approx((doc_id, *reference_model.score(text)), rel=1e-9)
        for doc_id, text in sorted(texts.items())
    ]


def test_smoothing_yields_a_probability_distribution():
    model = brute_force.NgramModel(["a b a", "b b", ""], order=2)
    total_probability, sequences = 0, [[]]
    for _ in range(9):
        total_probability += sum(
            10 ** model.score(" ".join(words))[-1] for words in sequences
        )
        sequences = [
            [*words, word] for words in sequences for word in ("a", "b", "unknown")
        ]
    assert 0.95 < total_probability < 1
