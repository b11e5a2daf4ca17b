"""A distributed n-gram language model stored as sharded Elias-Fano tries.

``train_ngram_model`` counts all n-grams in a corpus and stores their smoothed, quantised
probabilities. ``score_documents`` computes the log probability of each document under the model.
The model can be of any size because it is never broadcast or collected: n-gram lookups are shuffled
to their shards, and the results are shuffled back.
"""

from tabpodium.llm.ngram_model.model import NgramModel
from tabpodium.llm.ngram_model.scoring import score_documents
from tabpodium.llm.ngram_model.training import train_ngram_model

__all__ = ["NgramModel", "score_documents", "train_ngram_model"]
