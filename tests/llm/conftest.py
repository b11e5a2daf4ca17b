"""Tokenizer and document fixtures for the corpus tests."""

import os

import pyarrow.parquet as pq
import pytest

from tests.support import session_settings


@pytest.fixture
def as_if_large(spark):
    """Simulate large inputs with multiple partitions, small Arrow batches and shuffle joins."""
    settings = {
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.execution.arrow.maxRecordsPerBatch": "50",
    }
    with session_settings(spark, settings):
        yield


@pytest.fixture(scope="session")
def tokenizer_file():
    """Return a function that resolves a tokenizer file name to its path."""
    return lambda name: os.path.join(os.environ["TOKENIZER_DIR"], name)


@pytest.fixture(scope="session")
def documents(table):
    """Return a factory that creates a multi-partition DataFrame from an ID-to-text mapping."""
    return lambda texts: table(texts.items(), "doc_id long, text string").repartition(3)


@pytest.fixture(scope="session")
def stored_documents(tables):
    """Return the rows of the ``documents`` Parquet table, keyed by ``doc_id``."""
    rows = pq.read_table(f"{tables}/documents.parquet").to_pylist()
    return {row["doc_id"]: row for row in rows}


@pytest.fixture(scope="session")
def stored_texts(stored_documents):
    return {doc_id: row["text"] for doc_id, row in stored_documents.items()}
