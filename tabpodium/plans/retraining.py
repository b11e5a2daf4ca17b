"""Upsert newly labelled records into the training table and retrain the model."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import replace
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, expr, lit
from pyspark.sql.types import NumericType

from tabpodium.concurrency import map_concurrently
from tabpodium.functions.cleaning import to_category
from tabpodium.functions.quoting import column, literal
from tabpodium.models.catalog import Classifier
from tabpodium.operators.feeds import BROADCAST_KEYS, Feeds, newest_per_key
from tabpodium.operators.metrics import compute_overall_metrics
from tabpodium.operators.preparation import Recipe
from tabpodium.operators.splitting import Split
from tabpodium.plans.training_run import run_leaderboard
from tabpodium.sources.versioned_table import VersionedTable


def upsert_training_table(
    initial_df: DataFrame,
    records_df: DataFrame,
    labels_df: DataFrame,
    feeds: Feeds,
    folder: str,
) -> DataFrame:
    """Upsert the feeds into the table in ``folder``, which is initialised from ``initial_df``.

    Each merge writes only inserted and updated rows, as a new version. Readers see the previous
    version until the new one is committed, so an interrupted merge is safe to retry.
    Return the full table, with this merge's action on each row in ``merge_status``.
    """
    table = VersionedTable(
        initial_df.sparkSession, folder, partial(_get_latest_rows, feeds.key)
    )
    table.replace(
        initial_df.withColumns({"merge_status": lit("kept"), "_merge": lit(0)}), 0
    )
    version = table.next_version()
    changes_df = feeds.changed_rows(
        table.read().drop("merge_status", "_merge"), records_df, labels_df
    )
    table.upsert(changes_df.withColumn("_merge", lit(version)), version)
    status = expr(f"if(_merge = {version}, merge_status, 'kept')")
    return table.read(version).withColumn("merge_status", status).drop("_merge")


def _get_latest_rows(key: str, rows: DataFrame) -> DataFrame:
    """Return the latest row per key. Small numeric key sets are broadcast to avoid a shuffle."""
    upserts_df = rows.filter("_merge > 0")
    upsert_keys_df = upserts_df.select(column(key).alias("_replaced"))
    if (
        isinstance(rows.schema[key].dataType, NumericType)
        and upsert_keys_df.count() <= BROADCAST_KEYS
    ):
        upsert_keys_df = broadcast(upsert_keys_df)
    unchanged_df = rows.filter("_merge = 0").join(
        upsert_keys_df, column(key) == col("_replaced"), "anti"
    )
    return unchanged_df.unionByName(newest_per_key(upserts_df, key, "_merge"))


def compare_training_tables(
    tables: Mapping[str, DataFrame],
    holdout_df: DataFrame,
    recipe: Recipe,
    classifier: Classifier,
    split: Split,
    folder: str,
) -> DataFrame:
    """Tune a classifier on all rows of each named table and evaluate it on a shared holdout set.

    Each model has its own fitted preprocessing and is saved as a run in ``<folder>/<name>``.
    Return one row of metrics per ``model_name``.
    """
    train_only_split = replace(split, train_percent=100)
    label_expr = to_category(holdout_df.schema[recipe.target])

    def train_and_evaluate(name: str) -> DataFrame:
        run = run_leaderboard(
            tables[name], recipe, [classifier], train_only_split, f"{folder}/{name}"
        )
        scored_df = run.scorer().score(holdout_df, [recipe.target])
        metrics_df = compute_overall_metrics(
            scored_df.selectExpr(f"{label_expr} AS label", "predicted AS prediction")
        )
        return metrics_df.selectExpr(f"{literal(name)} AS model_name", "*")

    return reduce(
        DataFrame.union,
        map_concurrently(holdout_df.sparkSession, train_and_evaluate, tables),
    )
