"""Count tokens per document without materializing them.

Each distinct pre-token in the corpus is tokenized once. A document's token count is then the sum
of frequency times subword piece count over its distinct pre-tokens.

The vocabulary join has two parts. The most frequent pre-tokens, up to a byte budget, are broadcast
for a map-side join. Only the remainder is shuffled, and it contains no hot keys.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, octet_length

from tabpodium.llm.dataflow.documents import deduplicate_by_id, select_texts
from tabpodium.llm.dataflow.grouping import select_frequent_within_budget
from tabpodium.llm.dataflow.storage import materialize
from tabpodium.llm.dataflow.tasks import Columns, map_partitions, map_texts
from tabpodium.llm.kernels.ragged import lengths_to_run_ids
from tabpodium.llm.kernels.tokenization import Tokenizer

_PRE_TOKEN_OVERHEAD_BYTES = 12


def count_tokens(
    docs: DataFrame, tokenizer_path: str, broadcast_bytes: int = 16 << 20
) -> DataFrame:
    """Return the ``doc_id``, ``n_bytes`` (UTF-8) and ``n_tokens`` of each document.

    Counts match the tokenizer library's, excluding special tokens. A null or empty text has zero
    tokens. ``broadcast_bytes`` never changes the result. Rows with a null id are dropped, and rows
    that share an id are deduplicated, keeping the greatest text.
    """
    texts = select_texts(deduplicate_by_id(docs))
    tokenizer = Tokenizer.load(tokenizer_path)
    vocabulary = materialize(_build_vocabulary(texts, tokenizer))
    entry_bytes = octet_length("pre_token") + _PRE_TOKEN_OVERHEAD_BYTES
    common = (
        select_frequent_within_budget(vocabulary, entry_bytes, broadcast_bytes)
        .drop("uses")
        .toArrow()
    )
    frequencies = map_texts(
        texts,
        partial(
            _count_pre_tokens,
            tokenizer,
            docs.sparkSession.sparkContext.broadcast(common),
        ),
        "doc_id long, pre_token string, frequency long, n_bytes long",
    )
    # Subtotal rows need no vocabulary match. Key them by doc_id to avoid null-key skew in the join.
    join_key = coalesce("pre_token", col("doc_id").cast("string"))
    return (
        frequencies.withColumn("key", join_key)
        .join(vocabulary.selectExpr("pre_token AS key", "pieces"), "key", "left")
        .groupBy("doc_id")
        .agg(
            F.sum("n_bytes").alias("n_bytes"),
            F.sum(expr("frequency * if(pre_token IS NULL, 1, pieces)")).alias(
                "n_tokens"
            ),
        )
    )


def _build_vocabulary(texts: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Return each distinct ``pre_token`` with its frequency (``uses``) and number of ``pieces``."""

    def count_occurrences(batch: pa.RecordBatch) -> Iterator[Columns]:
        pre_tokens, _ = tokenizer.split(batch["text"])
        yield pre_tokens.dictionary, np.bincount(pre_tokens.indices.to_numpy())

    def count_pieces(batch: pa.RecordBatch) -> Columns:
        return *batch.columns, tokenizer.piece_counts(batch["pre_token"].to_pylist())

    partial_counts = map_texts(texts, count_occurrences, "pre_token string, uses long")
    return map_partitions(
        partial_counts.groupBy("pre_token").agg(F.sum("uses").alias("uses")),
        partial(map, count_pieces),
        "pre_token string, uses long, pieces int",
    )


def _count_pre_tokens(
    tokenizer: Tokenizer, common: Broadcast, batch: pa.RecordBatch
) -> Iterator[Columns]:
    """Emit each document's token subtotal for common pre-tokens and one row per rare pre-token."""
    pre_tokens, offsets = tokenizer.split(batch["text"])
    pairs = lengths_to_run_ids(np.diff(offsets)) << 32 | pre_tokens.indices.to_numpy()
    pairs, frequency = np.unique(pairs, return_counts=True)
    doc_idx = pairs >> 32
    dict_idx = pairs & 0xFFFFFFFF

    common_idx = pc.index_in(common.value["pre_token"], pre_tokens.dictionary)
    piece_counts = np.full(len(pre_tokens.dictionary), -1)
    piece_counts[common_idx.drop_null().to_numpy()] = common.value["pieces"].filter(
        common_idx.is_valid()
    )
    piece_counts = piece_counts[dict_idx]

    subtotals = np.bincount(
        doc_idx, frequency * np.maximum(piece_counts, 0), len(batch)
    ).astype(np.int64)
    yield batch["doc_id"], pa.nulls(len(batch)), subtotals, pc.binary_length(
        batch["text"]
    )
    rare_idx = np.flatnonzero(piece_counts < 0)
    doc_ids = batch["doc_id"].take(doc_idx[rare_idx])
    rare_pre_tokens = pre_tokens.dictionary.take(dict_idx[rare_idx])
    yield doc_ids, rare_pre_tokens, frequency[rare_idx], np.zeros(
        len(rare_idx), np.int64
    )
