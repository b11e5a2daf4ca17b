"""Language identification with a convolutional network over raw bytes.

The network is trained on a bounded sample that is roughly balanced across languages. Its weights
take a few kilobytes, and inference is a map over whole texts with no shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from tabpodium.llm.dataflow.documents import sanitize_text
from tabpodium.llm.dataflow.sampling import sample_labelled_texts
from tabpodium.llm.dataflow.tasks import make_text_udf
from tabpodium.llm.kernels.byte_network import ByteNetwork

UNDETERMINED = "und"

_LETTER = r"\p{L}"


@dataclass(frozen=True)
class LanguageIdentifier:
    """A trained network and the language label of each output class."""

    languages: tuple[str, ...]
    network: ByteNetwork

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        *,
        max_documents: int = 8000,
        max_bytes: int = 24 << 20,
        widths: Sequence[int] = (2, 3, 5),
        filters: int = 16,
        window: int = 128,
        steps: int = 600,
        seed: int = 0,
    ) -> LanguageIdentifier:
        """Train on ``text`` and ``lang``, sampling up to ``max_documents`` rows and ``max_bytes``.

        Rows with no id, no language or no letters are ignored. Rows with duplicate ids each keep
        their own label. ``filters`` is the number of filters per kernel width; increase it and
        ``steps`` for more than a handful of languages.
        """
        valid_df = docs.filter(sanitize_text().rlike(_LETTER))
        label = col("lang").cast("string")
        texts, labels = sample_labelled_texts(
            valid_df, label, max_documents, max_bytes, seed, balanced=True
        )
        languages, class_ids = np.unique(np.array(labels, object), return_inverse=True)
        network = ByteNetwork(len(languages), widths, filters, window, seed)
        if labels:
            network.fit(texts, class_ids, steps)
        return cls(tuple(languages), network)

    def predict(self, text: Column | str = "text") -> Column:
        """Return a struct of the predicted language (``lang_pred``) and its probability (``score``).

        Texts that are null or have no letters get ``und`` with score 0, as do all texts if the
        training set was empty. Ties are broken alphabetically. Each row is scored independently,
        regardless of its id.
        """
        return make_text_udf(self._predict, "lang_pred string, score double")(
            sanitize_text(text)
        )

    def keep_recognised(self, docs: DataFrame, min_score: float) -> DataFrame:
        """Filter to rows whose language is identified with a score of at least ``min_score``.

        If the training set was empty, only texts with no letters are dropped.
        """
        if not self.languages:
            return docs.filter(sanitize_text().rlike(_LETTER))
        return docs.filter(
            self.predict()["score"] >= max(min_score, np.finfo(float).tiny)
        )

    def _predict(self, texts: pa.Array) -> pa.Array:
        labels = np.full(len(texts), UNDETERMINED, object)
        scores = np.zeros(len(texts))
        if self.languages:
            valid_indices = np.flatnonzero(pc.match_substring_regex(texts, _LETTER))
            probabilities = self.network.classify(texts.take(valid_indices))
            labels[valid_indices] = np.array(self.languages, object)[
                probabilities.argmax(axis=1)
            ]
            scores[valid_indices] = probabilities.max(axis=1)
        columns = [pa.array(labels, pa.string()), pa.array(scores)]
        return pa.StructArray.from_arrays(columns, ["lang_pred", "score"])
