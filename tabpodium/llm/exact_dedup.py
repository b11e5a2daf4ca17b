"""Exact deduplication by most-significant-digit radix partitioning.

All documents start in one group. Each round splits every group by the next bytes of its texts,
until the group has one member or its texts are exhausted. Members of such a group have been
compared byte for byte, so there is no risk of hash collisions.

Most documents are in singleton groups after the first short digit. Only the others proceed to the
next round, with their remaining bytes. The digit width grows exponentially, so a text of any
length is consumed within eight rounds. Every step is a DataFrame operation, and a group is never
collected into a single task.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    length,
    lit,
    substr,
    substring,
    when,
)

from tabpodium.llm.dataflow.documents import deduplicate_by_id, exclude_ids
from tabpodium.llm.dataflow.grouping import with_group_totals
from tabpodium.llm.dataflow.storage import materialize

_DIGIT_GROWTH = 16
_WIDEST_DIGIT = 1 << 30


def group_equal_texts(docs: DataFrame, first_digit_bytes: int = 64) -> DataFrame:
    """Group identical texts and return ``keep_id``, ``group_size`` and ``kept`` per ``doc_id``.

    ``keep_id`` is the largest id in each group and identifies the document to keep. Null text is
    treated as empty; no other normalisation is applied. Rows with a null id are dropped, and
    duplicate ids are deduplicated by keeping the maximum text.
    """
    if first_digit_bytes < 1:
        raise ValueError("a digit needs at least one byte")
    pending = deduplicate_by_id(docs).select(
        col("doc_id").cast("long").alias("doc_id"),
        lit(0).cast("long").alias("group"),
        coalesce(col("text").cast("binary"), lit(b"")).alias("rest"),
    )
    resolved, width = [], first_digit_bytes
    while not resolved or not pending.isEmpty():
        split = materialize(_split_groups(pending, width))
        resolved.append(split.filter("rest IS NULL").drop("rest"))
        pending = split.filter("rest IS NOT NULL").selectExpr(
            "doc_id", "keep_id AS group", "rest"
        )
        width = min(width * _DIGIT_GROWTH, _WIDEST_DIGIT)
    return reduce(DataFrame.union, resolved).withColumn(
        "kept", expr("doc_id = keep_id")
    )


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """Return the documents kept by ``group_equal_texts``, with one row per id and all columns."""
    return exclude_ids(
        deduplicate_by_id(docs), group_equal_texts(docs).filter("NOT kept")
    )


def _split_groups(pending: DataFrame, width: int) -> DataFrame:
    """Split each group by the next ``width`` bytes, keying each subgroup by its largest id.

    ``rest`` is set to null for members of groups that need no further splitting.
    """
    grouped = with_group_totals(
        pending.withColumn("digit", substring("rest", 1, width)).withColumn(
            "rest", substr("rest", lit(width + 1))
        ),
        keys=["group", "digit"],
        spread_by="doc_id",
        keep_id=(F.max, "doc_id"),
        group_size=(F.sum, lit(1)),
    )
    needs_split = (col("group_size") > 1) & (length("digit") == width)
    remaining_bytes = when(needs_split, col("rest")).alias("rest")
    return grouped.select("doc_id", "keep_id", "group_size", remaining_bytes)
