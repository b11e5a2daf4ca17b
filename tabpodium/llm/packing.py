"""Sequence packing: fit tokenised documents into as few training sequences as possible.

Pieces of equal length are interchangeable, so a length histogram of at most ``capacity`` entries
describes the whole bin packing problem, regardless of corpus size. Spark tokenises and splits the
documents and builds the histogram, which is packed by dominance reduction followed by best fit.
The plan is computed once for the whole corpus, so no space is wasted at partition boundaries. Spark
then numbers the pieces within each length and assigns them to the plan's slots for that length.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    array_sort,
    arrow_udf,
    col,
    collect_list,
    concat,
    lit,
    struct,
    when,
)

from tabpodium.functions.quoting import quoted
from tabpodium.llm.dataflow.documents import deduplicate_by_id, select_texts
from tabpodium.llm.dataflow.grouping import with_group_row_numbers
from tabpodium.llm.dataflow.storage import materialize
from tabpodium.llm.dataflow.tasks import Columns, map_texts, ship_library
from tabpodium.llm.kernels.bin_packing import Bins, pack_items
from tabpodium.llm.kernels.ragged import (
    bytes_array,
    lengths_to_offsets,
    lengths_to_run_ids,
    concat_ranges,
)
from tabpodium.llm.kernels.tokenization import Tokenizer


def tokenise_into_pieces(
    docs: DataFrame, tokenizer_path: str, capacity: int, end_id: int
) -> DataFrame:
    """Tokenise documents and split them into pieces of at most ``capacity`` tokens.

    Returns ``doc_id``, ``piece``, ``start``, ``length`` and ``ids`` (little-endian uint32) for each
    piece. ``end_id`` is appended to every document, so a null or empty text yields only that id.
    Only documents longer than ``capacity`` are split, into full pieces and a remainder. Rows with a
    null id are dropped, and duplicate ids are resolved by keeping the lexicographically greatest
    text.
    """
    return map_texts(
        select_texts(deduplicate_by_id(docs)),
        partial(_cut, Tokenizer.load(tokenizer_path), capacity, end_id),
        "doc_id long, piece int, start long, length long, ids binary",
    )


def pack_pieces(pieces: DataFrame, capacity: int) -> DataFrame:
    """Assign each piece a ``sequence_id`` and an ``offset`` within it, with no gaps or overlaps.

    Pieces are keyed by ``doc_id`` and ``piece`` and must have a ``length`` from 1 to ``capacity``.
    Other columns are passed through. Ties between equal lengths are broken by a hash of the key.
    """
    pieces = materialize(pieces.drop("sequence_id", "offset"))
    histogram = np.zeros(capacity + 1, np.int64)
    valid_length = when(col("length").between(1, capacity), col("length"))
    for length, count in pieces.groupBy(valid_length).count().collect():
        if length is None:
            raise ValueError(f"every piece needs a length from 1 to {capacity}")
        histogram[length] = count
    plan = _PlacementPlan(pack_items(histogram, capacity))

    def assign_slots(lengths: pa.Array, row_numbers: pa.Array) -> pa.Array:
        slots = plan.find(lengths.to_numpy(), row_numbers.to_numpy())
        return pa.StructArray.from_arrays(slots, ["sequence_id", "offset"])

    ship_library(pieces.sparkSession)
    row_struct = struct(*map(quoted, pieces.columns)).alias("row")
    rows = pieces.select("doc_id", "piece", "length", row_struct)
    numbered = with_group_row_numbers(rows, "length", ["doc_id", "piece"], "number")
    placement = arrow_udf(assign_slots, "sequence_id long, offset long")(
        "length", "number"
    )
    return numbered.select("row", placement.alias("place")).select("row.*", "place.*")


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Concatenate packed pieces into sequences.

    Returns ``sequence_id``, ``ids``, and the ``doc_ids`` and ``offsets`` of each sequence's pieces.
    """
    parts = array_sort(collect_list(struct("offset", "doc_id", "ids"))).alias("parts")
    return (
        packed.groupBy("sequence_id")
        .agg(parts)
        .select(
            "sequence_id",
            aggregate("parts.ids", lit(b""), lambda acc, ids: concat(acc, ids)).alias(
                "ids"
            ),
            col("parts.doc_id").alias("doc_ids"),
            col("parts.offset").alias("offsets"),
        )
    )


def _cut(
    tokenizer: Tokenizer, capacity: int, end_id: int, batch: pa.RecordBatch
) -> Iterator[Columns]:
    ids, offsets = tokenizer.token_ids(batch["text"])
    ids = np.insert(ids, offsets[1:], end_id).astype("<u4")
    doc_lengths = np.diff(offsets) + 1
    piece_counts = -(-doc_lengths // capacity)
    doc_idx = lengths_to_run_ids(piece_counts)
    piece_idx = concat_ranges(0, piece_counts)
    lengths = np.minimum(doc_lengths[doc_idx] - piece_idx * capacity, capacity)
    token_bytes = bytes_array(ids.view(np.uint8), 4 * lengths_to_offsets(lengths))
    yield batch["doc_id"].take(
        doc_idx
    ), piece_idx, piece_idx * capacity, lengths, token_bytes


class _PlacementPlan:
    """A packing plan stored as runs of slots sorted by length. Size depends only on capacity."""

    def __init__(self, plan: list[Bins]) -> None:
        runs, sequence_id = [], 0
        for bins in plan:
            offset = 0
            for length, items_per_bin in bins.items:
                runs.append(
                    (
                        length,
                        sequence_id,
                        offset,
                        items_per_bin,
                        items_per_bin * bins.count,
                    )
                )
                offset += length * items_per_bin
            sequence_id += bins.count
        columns = np.array(sorted(runs), np.int64).reshape(-1, 5).T.copy()
        self.lengths, self.sequences, self.offsets, self.copies, run_sizes = columns
        self.starts = lengths_to_offsets(run_sizes)

    def find(
        self, lengths: np.ndarray, row_numbers: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each piece's sequence id and offset, given its row number within its length."""
        slot = self.starts[np.searchsorted(self.lengths, lengths)] + row_numbers
        run = np.searchsorted(self.starts, slot, "right") - 1
        bin_idx, item_idx = np.divmod(slot - self.starts[run], self.copies[run])
        return self.sequences[run] + bin_idx, self.offsets[run] + item_idx * lengths
