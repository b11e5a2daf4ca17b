"""Pipeline that turns raw documents into a sequence packing plan for training.

Every stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the input table directory, and
processes the full output of the previous stage. Filtering stages preserve their input schema,
and every stage accepts an empty DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tabpodium.llm.dataflow.documents import held_out, read_documents
from tabpodium.llm.dataflow.storage import materialize
from tabpodium.llm.decontamination import drop_contaminated
from tabpodium.llm.exact_dedup import drop_exact_duplicates
from tabpodium.llm.language_id import LanguageIdentifier
from tabpodium.llm.queries import NEAR_DUPLICATE_BITS, SHINGLE_WORDS, packing_plan
from tabpodium.llm.simhash_dedup import drop_near_duplicates
from tabpodium.sources.files import resolve_output_folder
from tabpodium.sources.tables import read_table

# Below 0.5 so that documents mixing two known languages are retained.
MIN_LANGUAGE_SCORE = 0.4


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Fit a language identifier on ``lang`` and keep documents in a recognized language.

    Text that is null or has no letters is dropped. A null ``lang`` does not affect the filter.
    """
    identifier = LanguageIdentifier.fit(docs.filter(~held_out(one_in=5)))
    return identifier.keep_recognised(docs, MIN_LANGUAGE_SCORE)


def remove_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by text, keeping the largest id. Drop null ids and keep one row per id."""
    return drop_exact_duplicates(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove near-duplicates, keeping the smallest id in each SimHash cluster."""
    return drop_near_duplicates(docs, SHINGLE_WORDS, NEAR_DUPLICATE_BITS)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a passage from the ``benchmark`` table in ``sf_dir``."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def pack_into_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each document chunk to a position in a training sequence."""
    return packing_plan(docs)


STAGES = [
    ("language_id", keep_known_languages),
    ("exact_dedup", remove_exact_copies),
    ("simhash_near_dedup", remove_near_copies),
    ("benchmark_decontamination", remove_benchmark_leaks),
    ("best_fit_packing", pack_into_sequences),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on ``documents``, writing each result as Parquet to a new ``output_dir``."""
    docs = read_documents(spark, sf_dir)
    output_dir = resolve_output_folder(spark, output_dir)
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), f"{output_dir}/{name}")
    return docs
