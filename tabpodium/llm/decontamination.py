"""Detect benchmark items in documents, even when their numbers, names and units were changed.

Items and documents are encoded twice: literally, and as templates with typed placeholders. Sliding
windows of both encodings are hashed and joined on the hash. Matches with the same offset between
item and document form an alignment. An alignment is accepted only if its slots are consistent:
names and numbers must map one-to-one between the item and the document, except for values that are
equal by chance. Neighbouring alignments are merged into passages, and a sufficiently long passage
is a leak. Because any two numeric tables share a template, a passage must also contain fixed
words: tokens matched literally rather than through a placeholder.

A fixed-size Bloom filter drops nearly all clean windows on the map side, so the join shuffles
little data regardless of benchmark size. Windows shared by several items are deduplicated to the
first item, so a common phrase does not join every document to every item. A passage is realigned
against the other items only if its slots are inconsistent with that item, and this is done once
for all documents that contain it.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_position,
    arrays_zip,
    bool_or,
    col,
    collect_list,
    collect_set,
    exists,
    expr,
    flatten,
    inline,
    isnotnull,
    least,
    lit,
    min_by,
    shiftrightunsigned,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from tabpodium.llm.dataflow.documents import (
    deduplicate_by_id,
    select_texts,
    sanitize_text,
    exclude_ids,
)
from tabpodium.llm.dataflow.grouping import merge_spans
from tabpodium.llm.dataflow.storage import materialize
from tabpodium.llm.dataflow.tasks import Columns, map_texts
from tabpodium.llm.kernels.ragged import list_array, lengths_to_offsets, run_sums
from tabpodium.llm.kernels.templates import SymbolBatch, encode_literal_and_template

# ``place`` and ``size`` are measured in encoded symbols; ``start`` and ``end`` in tokens.
# ``fixed`` lists the token positions of the window's fixed words.
# ``n_fixed`` is the number of fixed words in the whole text.
_WINDOW_COLUMNS = (
    "hash long, place long, start long, end long, size long, slots array<long>, "
    "fixed array<long>, n_fixed long"
)
_FILTER_ADDRESS_BITS = 20
_FILTER_PROBES = (0, 6, 12)
_LONGEST_INSERTION = 3


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = 8,
    min_tokens: int = 13,
    min_item_tokens: int = 6,
    min_consistency: float = 0.8,
    coincidences: int = 1,
    min_fixed_words: int = 3,
) -> DataFrame:
    """Return ``doc_id``, ``start``, ``end``, ``item_id`` and ``reparameterised`` for each leak.

    ``benchmark`` has an integer ``item_id`` and a ``text`` column. A passage is a leak if it spans
    ``min_tokens`` tokens or a whole item; ``start`` and ``end`` are token offsets. ``item_id`` is
    the item with the longest alignment in the passage, with ties broken by the smallest id. An
    alignment's consistency is the smaller of its two sides' distinct slot value counts, divided by
    the number of distinct value pairs. ``coincidences`` is added to the numerator to tolerate
    values that are equal by chance, as in "3 km in 3 hours".

    A passage needs ``min_fixed_words`` fixed words, not necessarily contiguous, unless it is a
    whole item that has fewer. An item made up of numbers, units and names only matches literally.

    Null items and items with fewer than ``min_item_tokens`` tokens match nothing, as their matches
    would be indistinguishable from chance. Duplicate items count once. Documents with a null id
    are dropped, and duplicate ids are deduplicated by keeping the maximum text.
    """
    min_item_id = F.min(col("item_id").cast("long")).alias("item_id")
    items = (
        benchmark.groupBy(sanitize_text().alias("text"))
        .agg(min_item_id)
        .select("item_id", "text")
    )
    widths = range(min(min_item_tokens, window), window + 1)
    item_windows = map_texts(
        items,
        partial(_windows, widths, partial(_is_full_item_window, window)),
        f"item_id long, {_WINDOW_COLUMNS}",
    ).selectExpr(
        "hash",
        "item_id",
        "place AS item_place",
        "slots AS item_slots",
        "size AS item_size",
        "n_fixed AS item_fixed",
    )
    unique_windows = materialize(_deduplicate_windows(item_windows))
    distinct_widths = unique_windows.select(least("item_size", lit(window))).distinct()
    widths = [row[0] for row in distinct_widths.collect()]
    bloom_filter = docs.sparkSession.sparkContext.broadcast(
        _build_bloom_filter(unique_windows)
    )
    candidates = map_texts(
        select_texts(deduplicate_by_id(docs)),
        partial(_windows, widths, partial(_probe_bloom_filter, bloom_filter)),
        f"doc_id long, {_WINDOW_COLUMNS}",
    )
    align = partial(_align_matches, min_consistency, coincidences)
    alignments = materialize(align(candidates.join(unique_windows, "hash")))
    accepted = alignments.filter("consistent")
    inconsistent = alignments.filter("NOT consistent")
    accepted = accepted.drop("consistent", "windows")
    if not inconsistent.isEmpty():
        accepted = accepted.unionByName(
            materialize(_realign_inconsistent(inconsistent, item_windows, align))
        )
    return _filter_leaked_passages(accepted, min_tokens, min_fixed_words)


def summarise_leaks(docs: DataFrame, leaks: DataFrame) -> DataFrame:
    """Return ``contaminated``, ``n_leaked_tokens`` and ``reparameterised`` for each ``doc_id``."""
    totals = leaks.groupBy("doc_id").agg(
        F.sum(expr("end - start")).alias("tokens"),
        bool_or("reparameterised").alias("changed"),
    )
    doc_ids = select_texts(docs).select("doc_id").dropna().distinct()
    return doc_ids.join(totals, "doc_id", "left").selectExpr(
        "doc_id",
        "tokens IS NOT NULL AS contaminated",
        "coalesce(tokens, 0) AS n_leaked_tokens",
        "coalesce(changed, false) AS reparameterised",
    )


def drop_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Deduplicate documents by id and drop those flagged by ``find_leaks``, keeping all columns."""
    return exclude_ids(
        deduplicate_by_id(docs), materialize(find_leaks(docs, benchmark))
    )


def _windows(
    widths: list[int], choose: Callable, batch: pa.RecordBatch
) -> Iterator[Columns]:
    """Yield windows of both encodings, filtered by the mask ``choose(width, text_sizes, hashes)``."""
    for encoding in encode_literal_and_template(batch["text"]):
        sizes = np.diff(encoding.offsets)
        n_fixed = run_sums(encoding.fillers == 0, encoding.offsets)
        for width in widths:
            text_idx, starts, hashes = encoding.windows(width)
            selected = np.flatnonzero(choose(width, sizes[text_idx], hashes))
            text_idx = text_idx[selected]
            starts = starts[selected]
            hashes = hashes[selected]
            text_starts = encoding.offsets[text_idx]
            yield (
                batch.column(0).take(text_idx),
                hashes.view(np.int64),
                starts - text_starts,
                encoding.tokens[starts] - encoding.tokens[text_starts],
                encoding.tokens[starts + width] - encoding.tokens[text_starts],
                sizes[text_idx],
                _extract_slot_values(encoding, starts, width),
                _extract_fixed_tokens(encoding, starts, width, text_starts),
                n_fixed[text_idx],
            )


def _extract_slot_values(
    encoding: SymbolBatch, starts: np.ndarray, width: int
) -> pa.Array:
    values = encoding.fillers[starts[:, None] + np.arange(width)].view(np.int64)
    return list_array(
        values[values != 0], lengths_to_offsets(np.count_nonzero(values, axis=1))
    )


def _extract_fixed_tokens(
    encoding: SymbolBatch, starts: np.ndarray, width: int, text_starts: np.ndarray
) -> pa.Array:
    symbol_idx = starts[:, None] + np.arange(width)
    token_offsets = encoding.tokens[symbol_idx] - encoding.tokens[text_starts, None]
    is_fixed = encoding.fillers[symbol_idx] == 0
    return list_array(
        token_offsets[is_fixed], lengths_to_offsets(np.count_nonzero(is_fixed, axis=1))
    )


def _is_full_item_window(
    window: int, width: int, sizes: np.ndarray, hashes: np.ndarray
) -> np.ndarray:
    """Select full-width windows, or the whole item if it is shorter than ``window``."""
    return np.minimum(sizes, window) == width


def _deduplicate_windows(windows: DataFrame) -> DataFrame:
    """Keep one row per window hash and pattern of repeated slot values."""
    slot_pattern = transform(
        "item_slots", lambda value: array_position("item_slots", value)
    )
    first_item = F.min(struct("item_id", "item_place", "item_slots")).alias("first")
    grouped = windows.groupBy("hash", slot_pattern).agg(
        first_item,
        F.min("item_size").alias("item_size"),
        F.min("item_fixed").alias("item_fixed"),
    )
    return grouped.select("hash", "first.*", "item_size", "item_fixed")


def _build_bloom_filter(windows: DataFrame) -> np.ndarray:
    """Build a blocked Bloom filter over the window hashes.

    Each hash sets a few bits in the 64-bit word indexed by its highest bits.
    """
    address = shiftrightunsigned("hash", 64 - _FILTER_ADDRESS_BITS).alias("address")
    mask_sql = " | ".join(
        f"shiftleft(1L, int(shiftright(hash, {shift}) & 63))"
        for shift in _FILTER_PROBES
    )
    nonzero_words = windows.groupBy(address).agg(expr(f"bit_or({mask_sql}) AS word"))
    nonzero_words = nonzero_words.toArrow()
    words = np.zeros(1 << _FILTER_ADDRESS_BITS, np.int64)
    words[nonzero_words["address"].to_numpy()] = nonzero_words["word"].to_numpy()
    return words.view(np.uint64)


def _probe_bloom_filter(
    sieve: Broadcast, width: int, sizes: np.ndarray, hashes: np.ndarray
) -> np.ndarray:
    words = sieve.value[(hashes >> 64 - _FILTER_ADDRESS_BITS).view(np.int64)]
    return (
        reduce(
            np.bitwise_and,
            (words >> (hashes >> shift & 63) for shift in _FILTER_PROBES),
        )
        & 1
        == 1
    )


def _align_matches(
    min_consistency: float, coincidences: int, matches: DataFrame
) -> DataFrame:
    """Group matches into alignments by document, item and offset, and check slot consistency.

    An alignment that is not ``consistent`` retains the document's ``windows``, sorted by position.
    One without ``fixed`` words matches any numeric table, so its item columns are set to null.
    """
    slot_pairs = array_distinct(flatten(collect_set(arrays_zip("item_slots", "slots"))))
    offset = col("place") - col("item_place")
    is_literal = size("slots") == 0
    window = struct("place", "start", "end", "hash", "slots", "fixed")
    grouped = matches.groupBy(
        "doc_id", "item_id", offset, is_literal.alias("literal")
    ).agg(
        F.min("start").alias("start"),
        F.max("end").alias("end"),
        F.min("item_size").alias("item_size"),
        F.min("item_fixed").alias("item_fixed"),
        array_distinct(flatten(collect_list("fixed"))).alias("fixed"),
        slot_pairs.alias("pairs"),
        collect_list(when(~is_literal, window)).alias("windows"),
    )
    min_distinct_sql = "least(size(array_distinct(pairs.item_slots)), size(array_distinct(pairs.slots)))"
    consistency = expr(
        f"coalesce(try_divide({min_distinct_sql} + {coincidences}, size(pairs)), 1)"
    )
    is_consistent = consistency >= min_consistency
    has_fixed_words = size("fixed") > 0
    return grouped.select(
        "doc_id",
        "start",
        "end",
        "fixed",
        "literal",
        *(
            when(has_fixed_words, col(c)).alias(c)
            for c in ("item_id", "item_size", "item_fixed")
        ),
        exists("pairs", lambda pair: pair.item_slots != pair.slots).alias(
            "reparameterised"
        ),
        is_consistent.alias("consistent"),
        when(~is_consistent, sort_array("windows")).alias("windows"),
    )


def _realign_inconsistent(
    inconsistent: DataFrame,
    item_windows: DataFrame,
    align: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Realign inconsistent alignments against all items and return the consistent spans.

    A passage's shape is its normalised windows: positions are relative to the passage start, and
    each slot value is replaced by its rank in order of first occurrence. Consistency depends only
    on the shape, so each distinct shape is aligned once as a pseudo-document and the results are
    joined back to every document with that shape.
    """
    shape = transform(
        "windows",
        lambda window: struct(
            window.hash.alias("hash"),
            (window.place - col("windows")[0].place).alias("place"),
            (window.start - col("start")).alias("start"),
            (window.end - col("start")).alias("end"),
            transform(window.slots, lambda value: array_position("seen", value)).alias(
                "slots"
            ),
            transform(window.fixed, lambda token: token - col("start")).alias("fixed"),
        ),
    )
    doc_shapes = (
        inconsistent.withColumn("seen", array_distinct(flatten("windows.slots")))
        .select("doc_id", col("start").alias("origin"), shape.alias("shape"))
        .withColumn("shape_id", xxhash64("shape"))
    )
    shapes = doc_shapes.select("shape_id", "shape").distinct()
    matches = shapes.selectExpr("shape_id AS doc_id", "inline(shape)").join(
        item_windows, "hash"
    )
    spans = _merge_into_passages(align(matches).filter("consistent"), gap=0)
    return doc_shapes.join(
        spans.withColumnRenamed("doc_id", "shape_id"), "shape_id"
    ).selectExpr(
        "doc_id",
        "item_id",
        "origin + start AS start",
        "origin + end AS end",
        "transform(fixed, token -> origin + token) AS fixed",
        "item_size",
        "item_fixed",
        "false AS literal",
        "true AS reparameterised",
    )


def _merge_into_passages(alignments: DataFrame, gap: int) -> DataFrame:
    """Merge nearby alignments into passages, attributing each to its longest alignment's item."""
    longest_first = struct(col("start") - col("end"), "item_id")
    return merge_spans(
        alignments,
        gap,
        item_id=min_by("item_id", when(isnotnull("item_id"), longest_first)),
        reparameterised=bool_or("reparameterised"),
        item_size=F.min("item_size"),
        item_fixed=F.min("item_fixed"),
        fixed=array_distinct(flatten(collect_list("fixed"))),
    )


def _drop_placeholder_only_alignments(alignments: DataFrame) -> DataFrame:
    """Drop placeholder-only alignments unless they extend a template match with fixed words."""
    merged_spans = merge_spans(
        alignments.filter("NOT literal"),
        gap=-1,
        worded=bool_or(size("fixed") > 0),
        members=collect_list(struct(*alignments.columns)),
    )
    template_alignments = merged_spans.filter("worded").select(inline("members"))
    return alignments.filter("literal").unionByName(template_alignments)


def _filter_leaked_passages(
    alignments: DataFrame, min_tokens: int, min_fixed_words: int
) -> DataFrame:
    """Return the passages that meet the length and fixed-word thresholds.

    An item quoted verbatim also aligns with other items that share its template. It is not flagged
    as reparameterised, because exact alignments cover the whole passage.
    """
    covers_item_sql = "end - start >= item_size AND size(fixed) >= item_fixed"
    passages = _merge_into_passages(
        _drop_placeholder_only_alignments(alignments), _LONGEST_INSERTION
    )
    passages = passages.filter(f"end - start >= least(item_size, {min_tokens})")
    passages = passages.filter(
        f"size(fixed) >= {min_fixed_words} OR ({covers_item_sql})"
    )
    verbatim_spans = merge_spans(alignments.filter("NOT reparameterised")).withColumn(
        "quoted", lit(True)
    )
    return passages.join(verbatim_spans, ["doc_id", "start", "end"], "left").selectExpr(
        "doc_id",
        "start",
        "end",
        "item_id",
        "reparameterised AND quoted IS NULL AS reparameterised",
    )
