"""Line-level deduplication that shuffles hashes instead of text and returns keep bitmaps.

All line occurrences are range-partitioned and sorted by hash, document id and position, so a single
scan sees the smallest document id of each line first. Including the id and position in the
partition key avoids skew: a line that makes up a third of the corpus is spread over a third of the
tasks. Each task is given the smallest document id of any line that spans a partition boundary.

A keep bitmap is run-length encoded: it stores the lengths of alternating runs of kept and dropped
lines as varints, starting with a kept run. A document with no dropped lines takes a byte or two.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    bitwise_not,
    collect_list,
    inline,
    spark_partition_id,
    struct,
)

from tabpodium.llm.dataflow.documents import deduplicate_by_id, select_texts
from tabpodium.llm.dataflow.storage import materialize
from tabpodium.llm.dataflow.tasks import Columns, map_partitions, map_texts
from tabpodium.llm.kernels import varints
from tabpodium.llm.kernels.ragged import (
    run_start_mask,
    flat_bytes,
    list_array,
    lengths_to_offsets,
    concat_ranges,
)
from tabpodium.llm.kernels.words import WHITE_SPACE

_SORT_COLUMNS = ("hash", "doc_id", "position")


def line_keep_bitmaps(docs: DataFrame, min_length: int = 10) -> DataFrame:
    """Return ``doc_id``, ``n_lines``, ``n_dropped`` and ``keep_bitmap`` for each document.

    Texts are split on line feeds; a null or empty text counts as one empty line. Lines are compared
    by 128-bit hash after ASCII whitespace trimming and ASCII lowercasing. A line of at least
    ``min_length`` code points is kept only in the document with the smallest id that contains it,
    including any repeats within that document. Rows with a null id are dropped, and duplicate ids
    are resolved by keeping the lexicographically greatest text.
    """
    hashed = map_texts(
        select_texts(deduplicate_by_id(docs)),
        partial(_hash_lines, min_length),
        "doc_id long, n_lines long, hash array<binary>, position array<int>",
    )
    hashed = materialize(hashed)
    occurrences = hashed.select("doc_id", inline(arrays_zip("hash", "position")))
    sorted_lines = materialize(
        occurrences.repartitionByRange(*_SORT_COLUMNS).sortWithinPartitions(
            *_SORT_COLUMNS
        )
    )
    find_duplicates = partial(
        _find_duplicate_lines, _get_boundary_min_ids(sorted_lines)
    )
    duplicates = map_partitions(
        sorted_lines, find_duplicates, "doc_id long, position int"
    )
    duplicates = duplicates.groupBy("doc_id").agg(
        collect_list("position").alias("dropped")
    )
    return map_partitions(
        hashed.select("doc_id", "n_lines").join(duplicates, "doc_id", "left"),
        partial(map, _encode_bitmaps),
        "doc_id long, n_lines long, n_dropped long, keep_bitmap binary",
    )


def apply_keep_bitmaps(docs: DataFrame, bitmaps: DataFrame) -> DataFrame:
    """Remove the dropped lines from each document that has a bitmap.

    Returns ``doc_id``, ``n_lines``, ``n_dropped`` and the filtered ``text``.
    """
    return map_texts(
        select_texts(deduplicate_by_id(docs)).join(bitmaps, "doc_id"),
        _keep_lines,
        "doc_id long, n_lines long, n_dropped long, text string",
    )


def _hash_lines(min_length: int, batch: pa.RecordBatch) -> Iterator[Columns]:
    lines = pc.split_pattern(batch["text"], "\n")
    line_counts = lines.value_lengths().to_numpy()
    keys = pc.ascii_lower(pc.ascii_trim(lines.flatten(), WHITE_SPACE))
    eligible = np.flatnonzero(pc.utf8_length(keys).to_numpy() >= min_length)
    hashes = map(
        xxhash.xxh3_128_digest, keys.take(eligible).cast(pa.large_binary()).to_pylist()
    )
    offsets = np.searchsorted(eligible, lengths_to_offsets(line_counts))
    hashes = pa.array(list(hashes), pa.binary())
    positions = concat_ranges(0, line_counts)[eligible]
    yield batch["doc_id"], line_counts, list_array(hashes, offsets), list_array(
        positions, offsets
    )


def _get_boundary_min_ids(sorted_lines: DataFrame) -> dict[bytes, int]:
    """Map each partition's last line hash to its smallest document id (one entry per partition)."""
    last_line = F.max(struct("hash", bitwise_not("doc_id").alias("inverted_id")))
    boundaries = sorted_lines.groupBy(spark_partition_id()).agg(last_line.alias("last"))
    min_ids = boundaries.groupBy("last.hash").agg(
        F.min(bitwise_not("last.inverted_id"))
    )
    return {bytes(line_hash): doc_id for line_hash, doc_id in min_ids.collect()}


def _find_duplicate_lines(
    holders: dict[bytes, int], batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    """Scan sorted line occurrences and yield those that also appear in an earlier document.

    ``holders`` maps the line hashes at partition boundaries to their smallest document id.
    """
    carryover: dict[bytes, int] = {}
    for batch in batches:
        hashes = flat_bytes(batch["hash"])[0].view(np.uint64).reshape(-1, 2)
        doc_ids = batch["doc_id"].to_numpy()
        is_run_start = run_start_mask(*hashes.T)
        min_ids = doc_ids[is_run_start]
        first_hash = hashes[0].tobytes()
        min_ids[0] = carryover.get(first_hash, holders.get(first_hash, min_ids[0]))
        carryover = {hashes[-1].tobytes(): min_ids[-1]}
        is_duplicate = doc_ids != min_ids[np.cumsum(is_run_start) - 1]
        yield doc_ids[is_duplicate], batch["position"].filter(is_duplicate)


def _encode_bitmaps(batch: pa.RecordBatch) -> Columns:
    """Run-length encode the keep bitmaps, merging consecutive dropped lines into one run."""
    line_counts = batch["n_lines"].to_numpy()
    dropped = batch["dropped"]
    drop_counts = dropped.value_lengths().fill_null(0).to_numpy()
    doc_offsets = lengths_to_offsets(line_counts + 1)
    drop_positions = (
        np.repeat(doc_offsets[:-1], drop_counts) + dropped.flatten().to_numpy()
    )
    run_ends = np.union1d(
        np.setxor1d(drop_positions, drop_positions + 1), doc_offsets[1:] - 1
    )
    offsets = np.searchsorted(run_ends, doc_offsets)
    run_lengths = np.diff(run_ends, prepend=-1)
    run_lengths[offsets[:-1]] -= 1
    return batch["doc_id"], line_counts, drop_counts, varints.pack(run_lengths, offsets)


def _keep_lines(batch: pa.RecordBatch) -> Iterator[Columns]:
    run_lengths, offsets = varints.unpack(batch["keep_bitmap"])
    keep_mask = np.repeat(concat_ranges(0, np.diff(offsets)) % 2 == 0, run_lengths)
    lines = pc.split_pattern(batch["text"], "\n").flatten().filter(keep_mask)
    line_counts = batch["n_lines"].to_numpy() - batch["n_dropped"].to_numpy()
    lines_by_doc = list_array(lines, lengths_to_offsets(line_counts))
    text = pc.binary_join(lines_by_doc, pa.scalar("\n", lines.type))
    yield batch["doc_id"], batch["n_lines"], batch["n_dropped"], text
