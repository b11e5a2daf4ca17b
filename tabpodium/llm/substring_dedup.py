"""Remove passages that also occur in an earlier document, using one FM-index per shard.

Documents are split into overlapping segments, so that every window fits within one segment and a
long document can be distributed across many shards. Each shard builds a compressed FM-index of its
segments. Query segments are streamed through it: their matching statistics locate matches of at
least one window, and the index reports whether a document with a smaller id contains the match.

Querying every shard with every segment would be quadratic, so segments are routed first: a segment
is sent to a shard if a 64-bit window hash indicates that it may share text with an earlier segment
there. Routing only selects candidate shards. The index determines the duplicate spans and their
boundaries, and segments that share nothing with any other are never shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import groupby

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    approx_count_distinct,
    collect_list,
    collect_set,
    struct,
    xxhash64,
)

from tabpodium.llm.dataflow.documents import (
    deduplicate_by_id,
    total_text_bytes,
    select_texts,
)
from tabpodium.llm.dataflow.grouping import merge_spans
from tabpodium.llm.dataflow.storage import materialize
from tabpodium.llm.dataflow.tasks import (
    Columns,
    repartition_groups,
    map_groups,
    map_partitions,
    map_texts,
    task_count,
)
from tabpodium.llm.kernels import varints
from tabpodium.llm.kernels.fm_index import FMIndex
from tabpodium.llm.kernels.hashing import assign_buckets, hash_windows, window_starts
from tabpodium.llm.kernels.ragged import (
    run_start_mask,
    run_length_encode,
    list_array,
    lengths_to_offsets,
    lengths_to_run_ids,
    concat_ranges,
)
from tabpodium.llm.kernels.words import Words

_WINDOWS_PER_SEGMENT = 64
_SEGMENTS_PER_CHUNK = 64
_MAX_FANOUT_PER_SOURCE = 256
_TEXT_BYTES_PER_BUCKET = 8 << 20
_ROUTE_SCHEMA = "doc_id long, segment long, source_id long, source_segment long"


def find_duplicate_spans(
    docs: DataFrame, window: int = 13, shard_words: int = 500_000
) -> DataFrame:
    """Return the maximal duplicate spans as ``doc_id`` with ``start`` and ``end`` word offsets.

    A word is in a span if it is part of a run of ``window`` words that also occurs in a document
    with a smaller id. Repeats within one document and texts shorter than a window are kept. Words
    are compared without normalization. ``shard_words`` sizes the indexes and never changes the
    result. Rows with a null id are dropped, and rows that share an id are deduplicated, keeping
    the greatest text.
    """
    if not 1 <= window <= 30_000:
        raise ValueError("a window has between 1 and 30,000 words")
    texts = select_texts(deduplicate_by_id(docs))
    routes = materialize(_build_routes(texts, window))
    source_count_df = routes.agg(
        approx_count_distinct(xxhash64("source_id", "source_segment"))
    )
    indexed_words = source_count_df.first()[0] * (_WINDOWS_PER_SEGMENT + window)
    num_shards = task_count(docs.sparkSession, indexed_words, shard_words)
    segments = map_texts(
        texts.join(_assign_segments_to_shards(routes, num_shards), "doc_id"),
        partial(_extract_segments, window),
        "shard long, streamed boolean, doc_id long, start long, text string",
    )
    spans = map_partitions(
        repartition_groups(segments, "shard", num_shards).sortWithinPartitions(
            "shard", "streamed"
        ),
        partial(_search_shards, window),
        "doc_id long, start long, end long",
    )
    return materialize(merge_spans(spans))


def remove_spans(docs: DataFrame, spans: DataFrame) -> DataFrame:
    """Return each document's ``doc_id``, ``n_words``, ``n_removed`` and ``text`` without the spans.

    The remaining words are joined by single spaces, even if nothing was removed.
    """
    spans_by_doc = spans.groupBy("doc_id").agg(
        collect_list(struct("start", "end")).alias("spans")
    )
    return map_texts(
        select_texts(deduplicate_by_id(docs)).join(spans_by_doc, "doc_id", "left"),
        _remove_words,
        "doc_id long, n_words long, n_removed long, text string",
    )


def _build_routes(texts: DataFrame, window: int) -> DataFrame:
    """Route each segment to one source segment per window that may occur in an earlier document.

    The contents of a parcel (one batch's packed row for a hash bucket) depend on which texts share
    the batch. Rows are sorted so that a task retried after executor loss emits identical parcels.
    """
    buckets = task_count(
        texts.sparkSession, total_text_bytes(texts), _TEXT_BYTES_PER_BUCKET
    )
    parcels = map_texts(
        texts.sortWithinPartitions("doc_id"),
        partial(_bucket_windows, window, buckets),
        "bucket long, base_id long, hashes array<long>, holders binary, routes binary",
    )
    return map_groups(
        parcels, "bucket", buckets, _route_bucket, _ROUTE_SCHEMA
    ).distinct()


def _bucket_windows(
    window: int, buckets: int, batch: pa.RecordBatch
) -> Iterator[Columns]:
    """Emit one packed row per hash bucket, distributing the intra-batch routes across those rows.

    Only the first occurrence of each window in the batch is emitted, to avoid bucket skew.
    """
    words = Words.of(batch["text"])
    doc_ids = batch["doc_id"].to_numpy()
    starts, counts = window_starts(words.offsets, window)
    segments = concat_ranges(0, counts) // _WINDOWS_PER_SEGMENT
    locations = np.column_stack([np.repeat(doc_ids, counts), segments])
    hashes = hash_windows(words.hashes(), window)[starts]
    first_idx, routes = _link_duplicate_windows(hashes, locations)
    if len(first_idx):
        hashes, base_id = hashes[first_idx], doc_ids.min()
        bucket_ids, offsets = run_length_encode(assign_buckets(hashes, buckets))
        yield (
            bucket_ids,
            np.full(len(bucket_ids), base_id),
            list_array(hashes.view(np.int64), offsets),
            varints.pack(
                (locations.take(first_idx, axis=0) - [base_id, 0]).ravel(), 2 * offsets
            ),
            varints.pack(routes.ravel(), 4 * (offsets * len(routes) // len(hashes))),
        )


def _route_bucket(parcels: pa.Table) -> Columns:
    locations, offsets = varints.unpack(parcels["holders"])
    locations = locations.reshape(-1, 2)
    locations[:, 0] += np.repeat(parcels["base_id"].to_numpy(), np.diff(offsets) // 2)
    _, routes = _link_duplicate_windows(
        pc.list_flatten(parcels["hashes"]).to_numpy(), locations
    )
    return list(
        np.vstack([routes, varints.unpack(parcels["routes"])[0].reshape(-1, 4)]).T
    )


def _link_duplicate_windows(
    hashes: np.ndarray, locations: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Link duplicate windows to earlier ones, given ``locations`` as (document id, segment) rows.

    Returns the indices of the first occurrences (by smallest id) in hash order, and distinct routes
    for the others. Any earlier occurrence is a valid source, so a window's documents are arranged
    as a heap, which caps the number of documents routed to each source per window.
    """
    order = np.argsort(hashes)
    is_new_hash = run_start_mask(hashes[order])
    dup_idx = np.flatnonzero(~(is_new_hash & np.append(is_new_hash[1:], True)))
    group_ids = np.cumsum(is_new_hash[dup_idx])
    rows = order[dup_idx]
    order[dup_idx] = rows = rows[np.lexsort((*locations[rows].T[::-1], group_ids))]
    duplicates = locations[rows]
    is_new_doc = run_start_mask(group_ids, duplicates[:, 0])
    is_new_segment = run_start_mask(group_ids, *duplicates.T)
    doc_idx = np.cumsum(is_new_doc) - 1
    first_doc = doc_idx[is_new_hash[dup_idx]][group_ids - 1]
    needs_route = (doc_idx > first_doc) & is_new_segment
    source_doc = (
        first_doc[needs_route]
        + (doc_idx - first_doc - 1)[needs_route] // _MAX_FANOUT_PER_SOURCE
    )
    routes = np.hstack([duplicates[needs_route], duplicates[is_new_doc][source_doc]])
    routes = routes[np.lexsort(routes.T)]
    resolved_idx = dup_idx[(doc_idx > first_doc) | ~is_new_segment]
    return np.delete(order, resolved_idx), routes[run_start_mask(*routes.T)]


def _assign_segments_to_shards(routes: DataFrame, num_shards: int) -> DataFrame:
    """Collect each document's segment-to-shard assignments, flagged as indexed or streamed."""
    chunk_expr = f"source_segment DIV {_SEGMENTS_PER_CHUNK}"
    assignments = routes.selectExpr(
        f"pmod(xxhash64(source_id, {chunk_expr}), {num_shards}) AS shard",
        "stack(2, doc_id, segment, true, source_id, source_segment, false)"
        " AS (doc_id, segment, streamed)",
    )
    assignment = struct("shard", "segment", "streamed")
    return assignments.groupBy("doc_id").agg(collect_set(assignment).alias("visits"))


def _extract_segments(window: int, batch: pa.RecordBatch) -> Iterator[Columns]:
    words = Words.of(batch["text"])
    doc_idx = lengths_to_run_ids(batch["visits"].value_lengths().to_numpy())
    shard, segment, streamed = batch["visits"].flatten().flatten()
    start = segment.to_numpy() * _WINDOWS_PER_SEGMENT
    first_word = words.offsets[doc_idx] + start
    last_word = (
        np.minimum(
            first_word + _WINDOWS_PER_SEGMENT + window - 1, words.offsets[doc_idx + 1]
        )
        - 1
    )
    data = words.data.tobytes()
    spans = zip(words.starts[first_word].tolist(), words.ends[last_word].tolist())
    yield shard, streamed, batch["doc_id"].take(doc_idx), start, [
        data[a:b] for a, b in spans
    ]


def _search_shards(window: int, batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    """Index each shard's source segments, which sort first, then query with its streamed ones."""
    for (_, streamed), group in groupby(
        _group_by_shard_and_role(batches), lambda item: item[0]
    ):
        if not streamed:
            sources = pa.Table.from_batches([batch for _, batch in group])
            words = Words.of(sources["text"])
            index = FMIndex(
                words.hashes(), words.offsets, sources["doc_id"].to_numpy(), window
            )
        else:
            yield from (_find_matching_spans(index, batch) for _, batch in group)


def _group_by_shard_and_role(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[tuple, pa.RecordBatch]]:
    for batch in batches:
        keys, offsets = run_length_encode(
            2 * batch["shard"].to_numpy() + np.asarray(batch["streamed"])
        )
        for key, start, end in zip(keys.tolist(), offsets, offsets[1:]):
            yield divmod(key, 2), batch[start:end]


def _find_matching_spans(index: FMIndex, segments: pa.RecordBatch) -> Columns:
    words = Words.of(segments["text"])
    doc_ids = segments["doc_id"].to_numpy()
    lengths, source_ids = index.matching_statistics(words.hashes(), words.offsets)
    segment_idx = lengths_to_run_ids(words.counts)
    hits = np.flatnonzero(
        (lengths >= index.window) & (source_ids < doc_ids[segment_idx])
    )
    run_starts = np.flatnonzero(
        run_start_mask(hits - np.arange(len(hits)), segment_idx[hits])
    )
    run_segments = segment_idx[hits[run_starts]]
    start = (
        segments["start"].to_numpy()[run_segments]
        + hits[run_starts]
        - words.offsets[run_segments]
    )
    return (
        doc_ids[run_segments],
        start,
        start + np.diff(run_starts, append=len(hits)) + index.window - 1,
    )


def _remove_words(batch: pa.RecordBatch) -> Iterator[Columns]:
    words = Words.of(batch["text"])
    spans = batch["spans"]
    start, end = (column.to_numpy() for column in spans.flatten().flatten())
    doc_offsets = np.repeat(
        words.offsets[:-1], spans.value_lengths().fill_null(0).to_numpy()
    )
    keep_mask = np.ones(len(words.starts), bool)
    keep_mask[concat_ranges(doc_offsets + start, end - start)] = False
    offsets = lengths_to_offsets(keep_mask)[words.offsets]
    kept_words = words.strings().filter(keep_mask)
    text = pc.binary_join(
        list_array(kept_words, offsets), pa.scalar(" ", kept_words.type)
    )
    yield batch["doc_id"], words.counts, words.counts - np.diff(offsets), text
