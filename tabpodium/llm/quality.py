"""A quality classifier using learned embeddings of words, word bigrams and character n-grams.

The classifier is trained on a bounded sample of the labelled documents. Model size is fixed by the
number of hash buckets, and inference is a map over full texts that requires no shuffle.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from tabpodium.llm.dataflow.documents import sanitize_text
from tabpodium.llm.dataflow.sampling import sample_labelled_texts
from tabpodium.llm.dataflow.tasks import make_text_udf
from tabpodium.llm.kernels.subwords import FoldedNetwork, SubwordNetwork


@dataclass(frozen=True)
class QualityClassifier:
    """Binary classifier that estimates the probability that a text has label 1."""

    network: FoldedNetwork

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        target: str = "quality",
        *,
        max_documents: int = 4000,
        max_bytes: int = 16 << 20,
        buckets: int = 1 << 19,
        dimensions: int = 8,
        steps: int = 6500,
        seed: int = 0,
    ) -> QualityClassifier:
        """Train on at most ``max_documents`` labelled texts totalling at most ``max_bytes``.

        ``labels`` must contain ``doc_id`` and the ``target`` column. Labels that are null, are not
        0 or 1, or have no matching document are ignored. A document with both labels is used as an
        example of each. If there are no labels, every text scores 0.5.
        """
        valid_labels = labels.select("doc_id", labels[target].alias("label")).filter(
            col("label").cast("double").isin(0, 1)
        )
        texts, classes = sample_labelled_texts(
            docs, valid_labels, max_documents, max_bytes, seed
        )
        network = SubwordNetwork(2, buckets, dimensions, seed)
        network.fit(texts, np.array(classes, int), steps)
        return cls(network.folded())

    def score(self, text: Column | str = "text") -> Column:
        """Return the probability of label 1 for each row independently, treating null as empty."""
        return make_text_udf(self._score, "double")(sanitize_text(text))

    def _score(self, texts: pa.Array) -> pa.Array:
        return pa.array(self.network.classify(texts)[:, 1])
