"""Document scoring with a sharded n-gram model.

Each batch of texts sends its distinct n-grams as one lookup request per shard. A single trie
traversal resolves all orders of an n-gram. The responses are then grouped by batch id, together
with a layout that maps each token position to its n-gram, and the probabilities are interpolated.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, monotonically_increasing_id, pmod, xxhash64

from tabpodium.llm.dataflow.documents import total_text_bytes, select_texts
from tabpodium.llm.dataflow.storage import materialize
from tabpodium.llm.dataflow.tasks import (
    Columns,
    map_cogroups,
    map_groups,
    map_texts,
    task_count,
)
from tabpodium.llm.kernels import varints
from tabpodium.llm.kernels.ngram_trie import MISSING, Quantiser
from tabpodium.llm.kernels.ragged import (
    bytes_array,
    flat_bytes,
    list_array,
    lengths_to_offsets,
    concat_ranges,
    run_sums,
)
from tabpodium.llm.ngram_model.model import NgramModel, open_trie
from tabpodium.llm.ngram_model.sharding import Layout
from tabpodium.sources.files import mounted_path

_TEXT_BYTES_PER_TASK = 8 << 20
# ``desk`` is the routing key: a shard replica id for a request, a unique negative id for a layout.
_MESSAGE_COLUMNS = (
    "desk long, batch long, numbers binary, levels binary, doc_ids array<long>"
)
_SCORE_COLUMNS = (
    "doc_id long, n_tokens long, n_known long, base_score double, score double"
)


def score_documents(model: NgramModel, docs: DataFrame, passes: int = 3) -> DataFrame:
    """Return ``doc_id``, ``n_tokens``, ``n_known``, ``base_score`` and ``score`` for each row.

    ``score`` is the log10 probability of the full text, including its end-of-text token, and
    ``base_score`` is the unigram-only equivalent. ``n_known`` counts the tokens seen in training.
    A null or empty text has only the end-of-text token. Every row is scored independently,
    including duplicate rows and rows with a null id.

    The rows are split across ``passes`` sequential passes. This divides peak shuffle disk usage by
    the number of passes and does not affect the result.
    """
    spark = docs.sparkSession
    texts = select_texts(docs)
    num_tasks = task_count(
        spark, total_text_bytes(texts) / passes, _TEXT_BYTES_PER_TASK
    )
    num_replicas = -(-num_tasks // model.shards)
    replicas = model.tries(spark).selectExpr(
        f"explode(sequence(shard * {num_replicas}, shard * {num_replicas} + {num_replicas - 1})) AS desk",
        "file",
        "image",
    )
    build_requests = partial(
        _build_lookup_requests,
        spark.sparkContext.broadcast(model.sharding(spark)),
        num_replicas,
    )
    lookup = partial(_lookup_ngrams, model.order, mounted_path(spark, model.folder))

    def score_pass(pass_index: int) -> DataFrame:
        # Sort so that a retried task produces exactly the same batches as its first attempt.
        rows = texts.filter(pmod(xxhash64("doc_id"), lit(passes)) == pass_index)
        rows = rows.sortWithinPartitions("doc_id", "text")
        rows = rows.withColumn("row", monotonically_increasing_id())
        requests = map_texts(rows, build_requests, _MESSAGE_COLUMNS)
        responses = map_cogroups(
            requests, replicas, "desk", num_tasks, lookup, _MESSAGE_COLUMNS
        )
        return materialize(
            map_groups(
                responses,
                "batch",
                num_tasks,
                partial(_aggregate_scores, model),
                _SCORE_COLUMNS,
            )
        )

    return reduce(DataFrame.union, map(score_pass, range(passes)))


def _build_lookup_requests(
    sharding: Broadcast, copies: int, batch: pa.RecordBatch
) -> Iterator[Columns]:
    ngrams, shards, offsets, layout = sharding.value.split(batch["text"])
    batch_id = batch["row"][0].as_py()
    nulls = pa.nulls(len(shards))
    replica_ids = (
        shards * copies + xxhash.xxh3_64_intdigest(str(batch_id).encode()) % copies
    )
    payloads = varints.pack(ngrams.ravel(), ngrams.shape[1] * offsets)
    yield replica_ids, np.full(len(shards), batch_id), payloads, nulls, nulls
    flat_layout = layout.flat()
    doc_ids = batch["doc_id"]
    layout = varints.pack(flat_layout, [0, len(flat_layout)])
    yield [-1 - batch_id], [batch_id], layout, [None], list_array(
        doc_ids, [0, len(doc_ids)]
    )


def _lookup_ngrams(
    order: int, mounted_folder: str | None, parcels: pa.Table, shard: pa.Table
) -> Columns:
    """Look up each n-gram's first-word count, plus a backoff and probability per higher order."""
    if not len(parcels) or parcels["desk"][0].as_py() < 0:
        return parcels.columns
    ngrams, offsets = varints.unpack(parcels["numbers"])
    ngrams = ngrams.reshape(-1, order)
    offsets = offsets // order
    counts = np.zeros(len(ngrams), np.int64)
    weights = np.tile(
        np.uint8([Quantiser.ONE, Quantiser.ZERO]), (len(ngrams), order - 1, 1)
    )
    if len(shard):
        trie = open_trie(shard, mounted_folder)
        for depth, nodes in enumerate(trie.walk(ngrams)):
            found = np.flatnonzero(nodes != MISSING)
            values = trie.levels[depth].values
            nodes = nodes[found]
            if depth == 0:
                counts[found] = values["uses"][nodes]
            else:
                weights[found, depth - 1, 1] = values["probability"][nodes]
            if depth < order - 1:
                weights[found, depth, 0] = values["backoff"][nodes]
    packed_weights = bytes_array(weights.ravel(), 2 * (order - 1) * offsets)
    packed_counts = varints.pack(counts, offsets)
    return (
        parcels["desk"],
        parcels["batch"],
        packed_counts,
        packed_weights,
        parcels["doc_ids"],
    )


def _aggregate_scores(model: NgramModel, parcels: pa.Table) -> Columns:
    """Interpolate the next-token probability at each position and sum the logs per document."""
    parcels = parcels.sort_by("desk")
    responses = parcels[1:]
    doc_ids = parcels["doc_ids"][0].values
    layout = Layout.from_flat(
        varints.unpack(parcels["numbers"][:1])[0], len(doc_ids), model.order
    )
    sources = layout.sources()
    offsets = lengths_to_offsets(layout.lengths)
    # Start and end boundaries share a count, so the next text's start stands in for this one's end.
    counts = np.roll(varints.unpack(responses["numbers"])[0][sources[0]], -1)
    weights = flat_bytes(responses["levels"])[0].reshape(-1, model.order - 1, 2)
    token_probs = unigram_probs = model.unigram_probabilities(counts)
    for depth in range(model.order - 1):
        backoff = model.quantiser.decode(weights[:, depth, 0][sources[depth]])
        probability = model.quantiser.decode(weights[:, depth, 1][sources[depth + 1]])
        # Higher-order contexts start earlier, but must not cross the start of the document.
        interpolated = (
            np.roll(probability, depth) + np.roll(backoff, depth) * token_probs
        )
        token_probs = np.where(
            concat_ranges(0, layout.lengths) >= depth, interpolated, token_probs
        )
    scores = (
        run_sums(np.log10(probs), offsets) for probs in (unigram_probs, token_probs)
    )
    return doc_ids, layout.lengths, run_sums(counts > 0, offsets), *scores
