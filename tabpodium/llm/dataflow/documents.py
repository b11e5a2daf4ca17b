"""Helpers for document tables, which have an integer ``doc_id`` and a ``text`` column."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    crc32,
    lit,
    make_valid_utf8,
    max_by,
    octet_length,
    struct,
    to_json,
)

from tabpodium.functions.quoting import quoted
from tabpodium.sources.tables import read_table


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the ``documents`` table from ``data_dir``."""
    return read_table(spark, data_dir, "documents")


def sanitize_text(text: Column | str = "text") -> Column:
    """Replace null with an empty string and invalid UTF-8 bytes with U+FFFD."""
    text = col(text) if isinstance(text, str) else text
    return make_valid_utf8(coalesce(text.cast("string"), lit("")))


def select_texts(docs: DataFrame) -> DataFrame:
    """Select only ``doc_id`` and the sanitized ``text`` to avoid conflicts with other columns."""
    return docs.select(
        col("doc_id").cast("long").alias("doc_id"), sanitize_text().alias("text")
    )


def deduplicate_by_id(docs: DataFrame) -> DataFrame:
    """Return one row per non-null ``doc_id``.

    Among duplicates, the row with the lexicographically greatest text is kept. IDs are checked for
    uniqueness first, so full rows are shuffled only when there are duplicates.
    """
    docs_with_id = docs.filter(col("doc_id").isNotNull())
    if docs_with_id.groupBy("doc_id").count().filter("count > 1").isEmpty():
        return docs_with_id
    row = struct(*map(quoted, docs.columns))
    max_row = max_by(row, struct("text", to_json(row)))
    return docs_with_id.groupBy("doc_id").agg(max_row.alias("row")).select("row.*")


def filter_by_ids(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """Keep rows whose ``doc_id`` is in ``ids``, preserving the schema."""
    return docs.join(ids.select("doc_id"), "doc_id", "semi").select(
        *map(quoted, docs.columns)
    )


def exclude_ids(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """Drop rows whose ``doc_id`` is in ``ids``, preserving the schema."""
    return docs.join(ids.select("doc_id"), "doc_id", "anti").select(
        *map(quoted, docs.columns)
    )


def total_text_bytes(texts: DataFrame) -> int:
    """Return the total text size in bytes, including one terminator byte per text."""
    return texts.agg(F.sum(octet_length("text") + 1)).first()[0] or 0


def held_out(one_in: int) -> Column:
    """Flag about 1/``one_in`` of the documents, by ID hash, as a holdout set for evaluation."""
    return coalesce(crc32(col("doc_id").cast("string")) % one_in == 0, lit(False))
