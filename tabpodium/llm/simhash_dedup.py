"""Near-duplicate detection with SimHash fingerprints and BK-trees.

Fingerprints are deduplicated first, so exact duplicates add no search cost. Distinct fingerprints
are sharded by the pigeonhole principle: when split into bit blocks, two fingerprints within the
Hamming radius differ in at most that many blocks, so they share a shard for some combination of
blocks. Each shard is a BK-tree queried with its own fingerprints. Trees are therefore co-located
with only the queries that can match them, and are never collected to the driver.

An oversized shard is split into trees of bounded size, each initially queried only with its own
members. This already links most of a near-duplicate group, and members of the same connected
component need no further edges between them. Only the outsiders (members outside the shard's
largest component) then query all of its trees. If there are too many outsiders, the shard is
resharded on the bits that vary within it.

Each task reduces its matches to at most one edge per fingerprint before emitting them.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial, reduce
from itertools import combinations, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    bit_and,
    bit_count,
    bit_or,
    ceil,
    coalesce,
    col,
    count,
    count_if,
    explode,
    expr,
    lit,
    sequence,
    struct,
    transform,
    when,
    xxhash64,
)

from tabpodium.llm.dataflow.components import connected_components
from tabpodium.llm.dataflow.documents import (
    deduplicate_by_id,
    select_texts,
    exclude_ids,
)
from tabpodium.llm.dataflow.grouping import with_group_totals
from tabpodium.llm.dataflow.storage import materialize
from tabpodium.llm.dataflow.tasks import Columns, map_partitions, map_texts
from tabpodium.llm.kernels.bk_tree import BKForest, label_components
from tabpodium.llm.kernels.ragged import lengths_to_run_ids, concat_ranges
from tabpodium.llm.kernels.words import Words

_SEED = 42
_SHINGLES_PER_BATCH = 1 << 15
_TARGET_SHARD_SIZE = 128
_MAX_TREE_REPLICAS = 8


def compute_simhash_fingerprints(docs: DataFrame, shingle_words: int = 4) -> DataFrame:
    """Return the ``doc_id`` and 64-bit SimHash ``fingerprint`` of every row.

    A bit is set if it is set in the XXH64 hash of more than half of the text's word shingles, after
    ASCII lowercasing. A text shorter than ``shingle_words`` is a single shingle, and a text without
    words has a fingerprint of zero.
    """
    fingerprint_fn = partial(_fingerprint_batch, shingle_words)
    return map_texts(
        select_texts(docs), fingerprint_fn, "doc_id long, fingerprint long"
    )


def find_near_duplicate_groups(
    docs: DataFrame, shingle_words: int = 4, radius: int = 4, tree_size: int = 2048
) -> DataFrame:
    """Return the ``doc_id``, ``fingerprint`` and ``component_id`` of each document.

    Documents are linked if their fingerprints differ in at most ``radius`` bits, and a component
    is identified by its smallest id. Texts without words are linked like any others. ``tree_size``
    only bounds the work per tree and never changes the result. Rows with a null id are dropped, and
    rows that share an id are deduplicated, keeping the greatest text.
    """
    fingerprints = materialize(
        compute_simhash_fingerprints(deduplicate_by_id(docs), shingle_words)
    )
    return group_fingerprints(fingerprints, radius, tree_size)


def group_fingerprints(
    fingerprints: DataFrame, radius: int = 4, tree_size: int = 2048
) -> DataFrame:
    """Add ``component_id`` to a materialized DataFrame with one ``fingerprint`` per ``doc_id``."""
    if not 0 <= radius < 32:
        raise ValueError("the radius must lie between 0 and 31 bits")
    distinct = fingerprints.groupBy("fingerprint").agg(F.min("doc_id").alias("doc_id"))
    members = _assign_shards(distinct, build_shard_masks(radius, fingerprints.count()))
    tree_counts = members.groupBy("shard").agg(
        ceil(count("*") / tree_size).alias("trees")
    )
    oversized_shards = materialize(tree_counts.filter("trees > 1"))
    roots = connected_components(
        _search(_build_intra_tree_cells(members, oversized_shards), radius)
    )
    if not oversized_shards.isEmpty():
        flagged_members = _flag_outsiders(
            members.join(oversized_shards, "shard", "semi"), roots
        )
        cells = _build_outsider_cells(
            _split_oversized_shards(flagged_members, radius, tree_size)
        )
        roots = connected_components(roots.union(_search(cells, radius)))
    return with_group_totals(
        fingerprints.join(roots.toDF("doc_id", "root"), "doc_id", "left"),
        keys=["fingerprint"],
        spread_by="doc_id",
        component_id=(F.min, coalesce("root", "doc_id")),
    ).select("doc_id", "fingerprint", "component_id")


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 4, radius: int = 4
) -> DataFrame:
    """Keep one row per near-duplicate group, the one with the smallest id, with all its columns."""
    groups = find_near_duplicate_groups(docs, shingle_words, radius)
    return exclude_ids(deduplicate_by_id(docs), groups.filter("doc_id != component_id"))


def build_shard_masks(radius: int, num_fingerprints: int) -> list[int]:
    """Return bit masks such that fingerprints within the radius are equal under at least one.

    More blocks give more masks but smaller shards, so the block count grows with the corpus.
    """
    num_blocks = radius + 1
    while (
        num_blocks < radius + 4
        and num_fingerprints >> 64 * (num_blocks - radius) // num_blocks
        > _TARGET_SHARD_SIZE
    ):
        num_blocks += 1
    boundaries = [64 * block // num_blocks for block in range(num_blocks + 1)]
    masks = [(1 << high) - (1 << low) for low, high in pairwise(boundaries)]
    return [sum(subset) for subset in combinations(masks, num_blocks - radius)]


def _fingerprint_batch(shingle_words: int, batch: pa.RecordBatch) -> Iterator[Columns]:
    words = Words.of(pc.ascii_lower(batch["text"])).single_spaced()
    widths = np.minimum(words.counts, shingle_words)
    shingle_counts = np.where(widths > 0, words.counts - widths + 1, 0)
    first_word = concat_ranges(words.offsets[:-1], shingle_counts)
    doc_idx = lengths_to_run_ids(shingle_counts)
    starts = words.starts[first_word]
    ends = words.ends[first_word + widths[doc_idx] - 1]
    data = words.data.tobytes()
    bit_counts = np.zeros((len(batch), 64), np.int64)
    for offset in range(0, len(first_word), _SHINGLES_PER_BATCH):
        chunk = slice(offset, offset + _SHINGLES_PER_BATCH)
        spans = zip(starts[chunk].tolist(), ends[chunk].tolist())
        hashes = np.array(
            [xxhash.xxh64_intdigest(data[a:b], _SEED) for a, b in spans], "<u8"
        )
        bits = np.unpackbits(hashes.view(np.uint8), bitorder="little").astype(np.uint16)
        chunk_docs, doc_starts = np.unique(doc_idx[chunk], return_index=True)
        # Add four packed 16-bit counters at a time. A chunk is too small to overflow them.
        counters = bits.view(np.uint64).reshape(-1, 16)
        bit_counts[chunk_docs] += np.add.reduceat(counters, doc_starts).view(np.uint16)
    majority = np.packbits(
        2 * bit_counts > shingle_counts[:, None], axis=1, bitorder="little"
    )
    yield batch["doc_id"], majority.view("<i8").ravel()


def _assign_shards(fingerprints: DataFrame, masks: list[int]) -> DataFrame:
    """Explode each fingerprint into one row per mask, with its ``shard`` key for that mask."""

    def shard_key(mask: int) -> Column:
        signed_mask = lit(mask - (mask >> 63 << 64))
        return xxhash64(signed_mask, col("fingerprint").bitwiseAND(signed_mask))

    return fingerprints.withColumn("shard", explode(array(*map(shard_key, masks))))


def _build_intra_tree_cells(
    members: DataFrame, oversized_shards: DataFrame
) -> DataFrame:
    """Build one cell per tree, using the tree's own members as the queries."""
    return members.join(oversized_shards, "shard", "left").selectExpr(
        "xxhash64(shard, pmod(xxhash64(shard, fingerprint), coalesce(trees, 1))) AS cell",
        "true AS in_tree",
        "true AS is_query",
        "fingerprint",
        "doc_id",
    )


def _flag_outsiders(members: DataFrame, roots: DataFrame) -> DataFrame:
    """Flag each member that is not in its shard's largest component as an ``outsider``."""
    with_roots = members.join(roots.toDF("doc_id", "root"), "doc_id", "left")
    with_roots = materialize(with_roots.withColumn("root", coalesce("root", "doc_id")))
    with_sizes = with_group_totals(
        with_roots, ["shard", "root"], "doc_id", size=(F.sum, lit(1))
    )
    with_sizes = with_group_totals(
        with_sizes, ["shard"], "doc_id", largest=(F.max, struct("size", "root"))
    )
    outsider_expr = "root != largest.root AS outsider"
    return materialize(
        with_sizes.selectExpr("shard", "fingerprint", "doc_id", outsider_expr)
    )


def _split_oversized_shards(
    members: DataFrame, radius: int, tree_size: int
) -> DataFrame:
    """Return members of shards with outsiders, with counts of ``trees`` and outsider ``slices``.

    A shard with too many slices is split. Its varying bits are assigned round-robin to
    ``radius + 1`` blocks, so two members within the radius still match on some block and share a
    new shard. Each split leaves fewer varying bits, which guarantees termination.
    """
    num_trees = ceil(count("*") / tree_size).alias("trees")
    num_slices = ceil(count_if("outsider") / tree_size).alias("slices")
    varying_bits = (
        bit_or("fingerprint").bitwiseXOR(bit_and("fingerprint")).alias("varying")
    )
    needs_split = (col("slices") > _MAX_TREE_REPLICAS) & (bit_count("varying") > radius)
    block_masks = when(
        needs_split, _split_bits_round_robin(col("varying"), radius + 1)
    ).alias("blocks")
    bounded_dfs = []
    while True:
        shards = (
            members.groupBy("shard")
            .agg(num_trees, num_slices, varying_bits)
            .filter("slices > 0")
        )
        shards = materialize(shards.select("shard", "trees", "slices", block_masks))
        members = members.join(shards, "shard")
        bounded_dfs.append(members.filter("blocks IS NULL").drop("blocks"))
        if shards.filter("blocks IS NOT NULL").isEmpty():
            return reduce(DataFrame.unionByName, bounded_dfs)
        resharded = members.withColumn("block", explode("blocks"))
        shard_key = expr("xxhash64(shard, block, fingerprint & block) AS shard")
        resharded = resharded.select(shard_key, "fingerprint", "doc_id", "outsider")
        members = materialize(resharded.hint("rebalance", "fingerprint"))


def _build_outsider_cells(members: DataFrame) -> DataFrame:
    """Build one cell per (tree, outsider slice) pair in each shard."""
    indexed = members.selectExpr(
        "*",
        "pmod(xxhash64(fingerprint), trees) AS tree",
        "explode(sequence(0, slices - 1)) AS slice",
        "true AS in_tree",
    )
    queries = members.filter("outsider").selectExpr(
        "*",
        "explode(sequence(0, trees - 1)) AS tree",
        "pmod(xxhash64(fingerprint), slices) AS slice",
        "false AS in_tree",
    )
    return indexed.union(queries).selectExpr(
        "xxhash64(shard, tree, slice) AS cell",
        "in_tree",
        "NOT in_tree AS is_query",
        "fingerprint",
        "doc_id",
    )


def _split_bits_round_robin(bits: Column, num_masks: int) -> Column:
    """Distribute the set bits round-robin across an array of ``num_masks`` masks."""
    single_bits = expr("transform(sequence(0, 63), place -> shiftleft(1L, place))")
    set_bits = F.filter(single_bits, lambda bit: bits.bitwiseAND(bit) != 0)

    def build_mask(mask_idx: Column) -> Column:
        mask_bits = F.filter(set_bits, lambda bit, i: i % num_masks == mask_idx)
        return aggregate(
            mask_bits, lit(0).cast("long"), lambda acc, bit: acc.bitwiseOR(bit)
        )

    return transform(sequence(lit(0), lit(num_masks - 1)), build_mask)


def _search(cells: DataFrame, radius: int) -> DataFrame:
    """Return edges that connect each cell's queries to their matches in the cell's tree."""
    return map_partitions(
        cells.repartition("cell").sortWithinPartitions("cell"),
        lambda batches: map(
            partial(_find_spanning_edges, radius), _align_batches_to_cells(batches)
        ),
        "larger long, smaller long",
    )


def _align_batches_to_cells(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Rebatch input that is sorted by cell so that no cell spans multiple batches."""
    pending = None
    for batch in batches:
        pending = batch if pending is None else pa.concat_batches([pending, batch])
        cells = pending["cell"].to_numpy()
        if last_cell_start := int(np.searchsorted(cells, cells[-1])):
            yield pending[:last_cell_start]
            pending = pending[last_cell_start:]
    if pending is not None:
        yield pending


def _find_spanning_edges(radius: int, batch: pa.RecordBatch) -> Columns:
    cells = batch["cell"].to_numpy()
    fingerprints = batch["fingerprint"].to_numpy().view(np.uint64)
    doc_ids, node_ids = np.unique(batch["doc_id"].to_numpy(), return_inverse=True)
    indexed = np.flatnonzero(batch["in_tree"])
    queries = np.flatnonzero(batch["is_query"])
    matches = BKForest(cells[indexed], fingerprints[indexed]).search(
        cells[queries], fingerprints[queries], radius
    )
    edges = (
        (node_ids[queries[query]], node_ids[indexed[member]])
        for query, member in matches
    )
    roots = doc_ids[label_components(len(doc_ids), edges)]
    return doc_ids[roots != doc_ids], roots[roots != doc_ids]
