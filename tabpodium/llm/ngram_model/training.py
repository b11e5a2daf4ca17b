"""N-gram model training: count all n-grams of a corpus into sharded tries, then smooth them.

Probabilities are interpolated with absolute discounting. Given a discount ``D``, a strength ``S``
and a context ``h`` with ``c(h)`` occurrences and ``t(h)`` distinct successors:

    P(w | h) = (c(h, w) - D) / (c(h) + S)  +  (S + D t(h)) / (c(h) + S) * P(w | shorter h)

Each node stores the first term as ``probability``. Context nodes also store the weight of the
lower-order probability as ``backoff``.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import replace
from functools import partial
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, collect_list, flatten, inline, lit

from tabpodium.llm.dataflow.documents import select_texts
from tabpodium.llm.dataflow.grouping import select_frequent_within_budget
from tabpodium.llm.dataflow.storage import materialize
from tabpodium.llm.dataflow.tasks import (
    Columns,
    map_groups,
    map_partitions,
    map_texts,
    task_count,
)
from tabpodium.llm.kernels import varints
from tabpodium.llm.kernels.ngram_trie import SHORT_CODES, Quantiser, Trie
from tabpodium.llm.kernels.ragged import (
    list_array,
    lengths_to_offsets,
    concat_ranges,
    run_sums,
)
from tabpodium.llm.ngram_model.model import SHARD_COLUMNS, NgramModel, store_trie
from tabpodium.llm.ngram_model.sharding import FILLER_CODE, prefix_hashes, token_hashes
from tabpodium.sources.files import mounted_path, resolve_output_folder, scratch_folder

# Per-shard partial statistics for a context whose successors span multiple shards.
_CONTEXT_STATS_FIELDS = ["context", "depth", "node", "uses", "successors"]
_CONTEXT_STATS_COLUMNS = ", ".join(f"{field} long" for field in _CONTEXT_STATS_FIELDS)
_HEAVY_HITTER_SHARD_FRACTION = 1 / 8


def train_ngram_model(
    docs: DataFrame,
    folder: str | None = None,
    order: int = 3,
    discount: float = 0.85,
    strength: float = 1.0,
    pseudo_count: float = 0.1,
    shard_tokens: int = 1_250_000,
) -> NgramModel:
    """Train an n-gram model on all tokens in ``docs`` and save it to a new ``folder``.

    Tokens are ASCII-lowercased words, identified by a 64-bit hash, followed by an end-of-text
    token, so a null or empty text has one token. Duplicate rows are counted each time, and ids are
    ignored. Empty input produces a model that assigns probability one to every text. N-grams are
    never pruned, and ``shard_tokens`` does not affect the probabilities.
    """
    if order < 2 or not 0 < discount < 1 or strength <= 0 or pseudo_count <= 0:
        raise ValueError(
            "need order >= 2, 0 < discount < 1, strength > 0 and pseudo_count > 0"
        )
    spark = docs.sparkSession
    texts = select_texts(docs).select("text")
    folder = resolve_output_folder(spark, folder)
    with scratch_folder(spark) as scratch:
        word_counts = map_texts(texts, _count_words, "word long, uses long")
        word_counts = materialize(
            word_counts.groupBy("word").agg(F.sum("uses").alias("uses")),
            f"{scratch}/words",
        )
        vocab_size, num_tokens = word_counts.selectExpr(
            "count(*)", "coalesce(sum(uses), 0)"
        ).first()
        common_words = materialize(
            select_frequent_within_budget(word_counts, lit(1), SHORT_CODES),
            f"{folder}/common",
        )
        num_shards = task_count(spark, num_tokens, shard_tokens)
        num_heavy_hitters = common_words.filter(
            col("uses") > _HEAVY_HITTER_SHARD_FRACTION * num_tokens / num_shards
        ).count()
        model = NgramModel(
            folder,
            order,
            num_shards,
            num_heavy_hitters,
            num_tokens,
            vocab_size,
            pseudo_count,
        )

        partition_ngrams = partial(
            _partition_ngrams, spark.sparkContext.broadcast(model.sharding(spark))
        )
        counted = map_groups(
            map_texts(texts, partition_ngrams, "shard long, grams binary, uses binary"),
            "shard",
            num_shards,
            partial(_count_shard, model),
            f"shard long, image binary, shares array<struct<{_CONTEXT_STATS_COLUMNS}>>",
        )
        counted = materialize(counted, f"{scratch}/counted")
        smooth = partial(_smooth_trie, model.quantiser, discount, strength)
        finalize = partial(_finalize_shards, smooth, mounted_path(spark, folder))
        with_totals = counted.drop("shares").join(
            _aggregate_context_stats(counted), "shard", "left"
        )
        materialize(
            map_partitions(with_totals, finalize, SHARD_COLUMNS), f"{folder}/shards"
        )
    model.publish(spark)
    return model


def _count_words(batch: pa.RecordBatch) -> Iterator[Columns]:
    yield np.unique(token_hashes(batch["text"])[0], return_counts=True)


def _partition_ngrams(sharding: Broadcast, batch: pa.RecordBatch) -> Iterator[Columns]:
    """Emit one row per shard with the batch's distinct n-grams and their counts."""
    ngrams, shards, offsets, layout = sharding.value.split(batch["text"])
    payloads = varints.pack(ngrams.ravel(), ngrams.shape[1] * offsets)
    yield shards, payloads, varints.pack(
        np.bincount(layout.grams, minlength=len(ngrams)), offsets
    )


def _count_shard(model: NgramModel, parcels: pa.Table) -> Columns:
    """Build a shard's count trie and its partial statistics for cross-shard contexts."""
    ngrams = varints.unpack(parcels["grams"])[0].reshape(-1, model.order)
    trie, node_ngram_idx = Trie.count(ngrams, varints.unpack(parcels["uses"])[0])
    partial_stats = np.hstack(
        list(_shared_context_stats(trie, ngrams, node_ngram_idx, model.heavy_words))
    )
    partial_stats = pa.StructArray.from_arrays(
        list(partial_stats), _CONTEXT_STATS_FIELDS
    )
    trie_bytes = trie.to_image().to_pybytes()
    return (
        parcels["shard"][:1],
        [trie_bytes],
        list_array(partial_stats, [0, len(partial_stats)]),
    )


def _shared_context_stats(
    trie: Trie,
    ngrams: np.ndarray,
    node_ngram_idx: list[np.ndarray],
    num_heavy_hitters: int,
) -> Iterator[list[np.ndarray]]:
    """Yield statistics for the cross-shard contexts at each trie level, deepest first.

    A successor that itself spans multiple shards is counted only in the shard with its anchor.
    """
    all_heavy = list(
        accumulate((codes < num_heavy_hitters for codes in ngrams.T), np.logical_and)
    )
    is_owned = trie.levels[-1].values["uses"] > 0
    for depth in reversed(range(len(trie.levels) - 1)):
        counts = trie.levels[depth].values["uses"]
        pointers = trie.levels[depth + 1].pointers
        nodes = np.flatnonzero(all_heavy[depth][node_ngram_idx[depth]])
        sizes = pointers.at(nodes + 1) - pointers.at(nodes)
        children = concat_ranges(pointers.at(nodes), sizes)
        offsets = lengths_to_offsets(sizes)
        yield [
            prefix_hashes(ngrams[node_ngram_idx[depth][nodes]].T)[depth].view(np.int64),
            np.full(len(nodes), depth),
            nodes,
            counts[nodes].astype(np.int64),
            run_sums(is_owned[children], offsets),
        ]
        is_anchor = (
            ngrams[node_ngram_idx[depth + 1][children], depth + 1] == FILLER_CODE
        )
        is_owned = counts > 0
        is_owned[nodes] = run_sums(is_anchor, offsets) > 0


def _aggregate_context_stats(counted: DataFrame) -> DataFrame:
    """Sum the statistics of each cross-shard context and collect the totals per shard."""
    context_window = Window.partitionBy("context")
    partial_stats = counted.select("shard", inline("shares"))
    totals = partial_stats.withColumns(
        {name: F.sum(name).over(context_window) for name in ("uses", "successors")}
    )
    stats_list = collect_list(array("depth", "node", "uses", "successors"))
    return totals.groupBy("shard").agg(flatten(stats_list).alias("totals"))


def _finalize_shards(
    smooth: partial, mounted_folder: str | None, batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    for batch in batches:
        for shard, trie_bytes, totals in zip(*batch.columns):
            totals = (
                totals.values.to_numpy() if totals.is_valid else np.zeros(0, np.int64)
            )
            trie = smooth(
                Trie.from_image(pa.py_buffer(trie_bytes.as_py())), totals.reshape(-1, 4)
            )
            yield [
                [value] for value in (shard.as_py(), *store_trie(trie, mounted_folder))
            ]


def _smooth_trie(
    quantiser: Quantiser,
    discount: float,
    strength: float,
    counted: Trie,
    totals: np.ndarray,
) -> Trie:
    """Replace counts with quantised probabilities. Unigrams keep their exact counts."""
    depths, nodes, total_counts, total_successors = totals.T
    counts = [level.values["uses"].astype(np.int64) for level in counted.levels]
    for depth, level_counts in enumerate(counts):
        level_counts[nodes[depths == depth]] = total_counts[depths == depth]
    values = [{"uses": counts[0]}]
    for depth, next_level in enumerate(counted.levels[1:]):
        num_children = np.diff(
            next_level.pointers.at(np.arange(next_level.pointers.size))
        )
        num_successors = num_children.copy()
        denominator = counts[depth] + strength
        num_successors[nodes[depths == depth]] = total_successors[depths == depth]
        values[depth]["backoff"] = quantiser.encode(
            (strength + discount * num_successors) / denominator
        )
        discounted_probs = (counts[depth + 1] - discount) / np.repeat(
            denominator, num_children
        )
        values.append({"probability": quantiser.encode(discounted_probs)})
    levels = [
        replace(level, values=level_values)
        for level, level_values in zip(counted.levels, values)
    ]
    return replace(counted, levels=levels)
