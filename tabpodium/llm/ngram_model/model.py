"""A persisted n-gram model: metadata, a vocabulary of common words and one trie per shard.

If the model folder is on a mounted file system, each trie is a file that tasks memory-map.
Otherwise the tries are stored inline in the ``shards`` table and Spark ships them to the tasks.
"""

from __future__ import annotations

from dataclasses import asdict, dataclass
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from tabpodium.llm.kernels.ngram_trie import Quantiser, Trie
from tabpodium.llm.ngram_model.sharding import Sharding
from tabpodium.sources.files import make_unique_name, publish_document, read_document

SHARD_COLUMNS = "shard long, file string, image binary"


@dataclass(frozen=True)
class NgramModel:
    """Metadata and accessors for a persisted n-gram model.

    ``tokens`` and ``distinct_tokens`` are training corpus counts and include end-of-text tokens.
    """

    folder: str
    order: int
    shards: int
    heavy_words: int
    tokens: int
    distinct_tokens: int
    pseudo_count: float

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> NgramModel:
        """Load a trained model from ``folder``."""
        return cls(**read_document(spark, f"{folder}/model.json") | {"folder": folder})

    def publish(self, spark: SparkSession) -> None:
        """Write ``model.json`` to mark the model as complete."""
        publish_document(spark, f"{self.folder}/model.json", asdict(self))

    @property
    def quantiser(self) -> Quantiser:
        """The quantiser that encodes and decodes the model's probabilities."""
        return Quantiser.for_corpus(self.tokens)

    def unigram_probabilities(self, counts: np.ndarray) -> np.ndarray:
        """Return additively smoothed probabilities, with one pseudo-count for unknown words."""
        total = self.tokens + self.pseudo_count * (self.distinct_tokens + 1)
        return (counts + self.pseudo_count) / total

    def sharding(self, spark: SparkSession) -> Sharding:
        """Load the sharding scheme that tasks use to encode n-grams and assign them to shards."""
        words = (
            spark.read.schema("word long, uses long")
            .parquet(f"{self.folder}/common")
            .toArrow()
        )
        words = words.sort_by([("uses", "descending"), ("word", "ascending")])["word"]
        return Sharding(
            self.order, self.shards, self.heavy_words, pd.Index(words.to_numpy())
        )

    def tries(self, spark: SparkSession) -> DataFrame:
        """Return one row per non-empty shard. Use ``open_trie`` to load a row's trie."""
        return spark.read.schema(SHARD_COLUMNS).parquet(f"{self.folder}/shards")


def store_trie(
    trie: Trie, mounted_folder: str | None
) -> tuple[str | None, bytes | None]:
    """Serialise a trie and return the ``file`` and ``image`` values for its shard row.

    On a mounted file system, each task attempt writes its own file.
    """
    if mounted_folder is None:
        return None, trie.to_image().to_pybytes()
    relative_path = f"tries/{make_unique_name('trie')}.arrow"
    Path(mounted_folder, relative_path).parent.mkdir(parents=True, exist_ok=True)
    Path(mounted_folder, relative_path).write_bytes(trie.to_image())
    return relative_path, None


def open_trie(row: pa.Table, mounted_folder: str | None) -> Trie:
    """Open a shard row's trie in place, from its inline bytes or a memory-mapped file."""
    relative_path = row["file"][0].as_py()
    if relative_path is None:
        return Trie.from_image(pa.py_buffer(row["image"][0].as_py()))
    if mounted_folder is None:
        raise ValueError(
            "a model that was trained on a mounted file system must stay on one"
        )
    return Trie.from_image(pa.memory_map(f"{mounted_folder}/{relative_path}"))
