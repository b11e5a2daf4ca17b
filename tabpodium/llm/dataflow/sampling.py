"""Size-bounded sampling of labelled texts for classifier training."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    lit,
    octet_length,
    shiftrightunsigned,
    xxhash64,
)

from tabpodium.llm.dataflow.documents import sanitize_text
from tabpodium.llm.dataflow.grouping import with_group_totals
from tabpodium.sources.tables import small_table


def sample_labelled_texts(
    docs: DataFrame,
    labels: DataFrame | Column,
    max_documents: int,
    max_bytes: int,
    seed: int,
    balanced: bool = False,
) -> tuple[pa.Array, list]:
    """Sample up to ``max_documents`` full texts, totalling at most ``max_bytes``, with labels.

    ``labels`` is a column of ``docs`` or a DataFrame of ``doc_id`` and ``label``. Documents are
    sampled in seeded hash order, so the result is independent of partitioning; any that would
    exceed the byte budget are skipped. ``balanced`` samples roughly the same number per label.
    Candidate selection shuffles only IDs and sizes. Rows with a null ID or label are excluded, and
    duplicate rows count once.
    """
    doc_id = col("doc_id").cast("long").alias("doc_id")
    text = sanitize_text().alias("text")
    key = xxhash64(doc_id, text, lit(seed)).alias("key")
    metadata_cols = doc_id, key, octet_length(text).alias("size")
    if isinstance(labels, Column):
        candidates = docs.select(*metadata_cols, labels.alias("label"))
    else:
        candidates = docs.select(*metadata_cols).join(labels.distinct(), "doc_id")
    candidates = candidates.dropna(subset=["doc_id", "label"]).distinct()
    sort_key = shiftrightunsigned("key", 1).cast("double")
    if balanced:
        candidates = with_group_totals(
            candidates, ["label"], "key", peers=(F.sum, lit(1))
        )
        sort_key *= col("peers")
    sampled = []
    for row in (
        candidates.orderBy(sort_key, "label").limit(max_documents).toArrow().to_pylist()
    ):
        if row["size"] <= max_bytes:
            max_bytes -= row["size"]
            sampled.append((row["key"], row["label"]))
    sampled_keys = small_table(
        docs.sparkSession, {(doc_key,) for doc_key, _ in sampled}, "key long"
    )
    text_by_key = dict(
        docs.select(key, text).join(broadcast(sampled_keys), "key").distinct().collect()
    )
    texts = pa.array([text_by_key[doc_key] for doc_key, _ in sampled], pa.string())
    return texts, [label for _, label in sampled]
