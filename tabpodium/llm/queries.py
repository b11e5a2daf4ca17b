"""Queries that run each corpus operator on a directory of tables with production parameters.

The directory contains ``documents`` (``doc_id``, ``text``, ``lang``), ``labels`` (``doc_id``,
``quality``) and ``benchmark`` (``item_id``, ``text``). Texts and token ids in an operator's output
are replaced with a digest, which is enough to compare two runs.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, crc32, lit, lower, lpad, sha2

from tabpodium.llm.dataflow.documents import (
    held_out,
    deduplicate_by_id,
    read_documents,
    select_texts,
)
from tabpodium.llm.decontamination import find_leaks, summarise_leaks
from tabpodium.llm.exact_dedup import group_equal_texts
from tabpodium.llm.language_id import LanguageIdentifier
from tabpodium.llm.line_dedup import apply_keep_bitmaps, line_keep_bitmaps
from tabpodium.llm.ngram_model import score_documents, train_ngram_model
from tabpodium.llm.packing import pack_pieces, tokenise_into_pieces
from tabpodium.llm.quality import QualityClassifier
from tabpodium.llm.simhash_dedup import find_near_duplicate_groups
from tabpodium.llm.substring_dedup import remove_spans, find_duplicate_spans
from tabpodium.llm.token_counts import count_tokens
from tabpodium.sources.tables import read_table

SEQUENCE_TOKENS = 4096
END_OF_DOCUMENT = 1
PACKING_TOKENIZER = "word_bpe_49k.json"
COUNTING_TOKENIZER = "piece_bpe_32k.model"
QUALITY_THRESHOLD = 0.3
SHINGLE_WORDS = 4
NEAR_DUPLICATE_BITS = 4


def packing_plan(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Return each piece's sequence and offset, with a checksum in place of its token ids."""
    tokenizer_path = _tokenizer_path(tokenizer_dir, PACKING_TOKENIZER)
    pieces = tokenise_into_pieces(
        docs, tokenizer_path, SEQUENCE_TOKENS, END_OF_DOCUMENT
    )
    return pack_pieces(
        pieces.withColumn("ids_crc32", crc32("ids")).drop("ids"), SEQUENCE_TOKENS
    )


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack all documents into as few training sequences as possible."""
    return packing_plan(read_documents(spark, data_dir), tokenizer_dir)


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a model trained on 80% of the documents."""
    docs = read_documents(spark, data_dir)
    is_held_out = held_out(one_in=5)
    prediction = (
        LanguageIdentifier.fit(docs.filter(~is_held_out)).predict().alias("prediction")
    )
    predicted = docs.select("doc_id", is_held_out.alias("held_out"), prediction)
    return predicted.select("doc_id", "held_out", "prediction.*")


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality with a classifier trained on 80% of the labels."""
    docs = read_documents(spark, data_dir)
    is_held_out = held_out(one_in=5)
    classifier = QualityClassifier.fit(
        docs, read_table(spark, data_dir, "labels").filter(~is_held_out)
    )
    scored = docs.select(
        "doc_id", is_held_out.alias("held_out"), classifier.score().alias("score")
    )
    return scored.withColumn(
        "predicted", (col("score") >= QUALITY_THRESHOLD).cast("int")
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep each line of ten or more characters only in the first document that contains it."""
    docs = read_documents(spark, data_dir)
    return _with_digest(
        apply_keep_bitmaps(docs, line_keep_bitmaps(docs, 10)), "kept_sha256"
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document with a trigram model trained on 90% of the documents."""
    docs = read_documents(spark, data_dir)
    is_held_out = held_out(one_in=10)
    model = train_ngram_model(docs.filter(~is_held_out), order=3, pseudo_count=0.1)
    return score_documents(model, docs).select(
        "doc_id",
        is_held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        lit(model.tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
    )


def deduplicated_substrings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove every 13-word span that also appears in an earlier document."""
    docs = read_documents(spark, data_dir)
    return _with_digest(
        remove_spans(docs, find_duplicate_spans(docs, window=13)), "kept_sha256"
    )


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the one retained from its group of exact duplicates."""
    docs = read_documents(spark, data_dir)
    digests = _with_digest(select_texts(deduplicate_by_id(docs)), "text_sha256")
    return group_equal_texts(docs).join(digests, "doc_id")


def token_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count tokens per document and flag documents that exceed the sequence length."""
    tokenizer_path = _tokenizer_path(tokenizer_dir, COUNTING_TOKENIZER)
    counts = count_tokens(read_documents(spark, data_dir), tokenizer_path)
    return counts.withColumn("over_limit", col("n_tokens") > SEQUENCE_TOKENS)


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tell for every document whether it holds a benchmark item, as it is or with other values."""
    docs = read_documents(spark, data_dir)
    return summarise_leaks(
        docs, find_leaks(docs, read_table(spark, data_dir, "benchmark"))
    )


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash and the smallest id in its near-duplicate group."""
    groups = find_near_duplicate_groups(
        read_documents(spark, data_dir), SHINGLE_WORDS, NEAR_DUPLICATE_BITS
    )
    return groups.withColumn("fingerprint", lpad(lower(F.hex("fingerprint")), 16, "0"))


def _with_digest(df: DataFrame, digest_col: str) -> DataFrame:
    return df.withColumn(digest_col, sha2("text", 256)).drop("text")


def _tokenizer_path(tokenizer_dir: str | None, filename: str) -> str:
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], filename)
