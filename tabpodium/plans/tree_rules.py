"""Export a training run's decision tree as a portable, human-readable rule table."""

from __future__ import annotations

from collections.abc import Iterator, Mapping

from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import array_sort, collect_list, expr, isnull, when

from tabpodium.functions.quoting import literal
from tabpodium.models.catalog import DECISION_TREE
from tabpodium.plans.training_run import TrainingRun
from tabpodium.sources.tables import small_table

RULE_SCHEMA = """node int, column_name string, threshold double, categories array<string>,
    train_rows bigint, test_rows bigint, predicted string, correct_rows bigint"""


def extract_tree_rules(
    run: TrainingRun, classifier: str = DECISION_TREE.name
) -> DataFrame:
    """Return one row per node with its split condition on unscaled features and its row counts.

    The root is node 1. Node ``n`` routes a row to ``2n`` if its ``column_name`` value is at most
    ``threshold`` or is in ``categories``, and to ``2n + 1`` otherwise. ``predicted`` is the
    majority class of the node's training rows, and ``correct_rows`` counts its test rows in that
    class. The result is empty if the tree could not be trained.
    """
    preparation = run.data.preparation
    if preparation.recipe.scale or preparation.recipe.treat_skew:
        raise ValueError(
            "rules on the inputs' own values need a run without scaling or treatment"
        )
    if classifier not in run.trained():
        return small_table(run.spark, [], RULE_SCHEMA)
    # MLlib only exposes tree nodes to Python through the saved model's Parquet data.
    node_rows = run.spark.read.parquet(
        f"{run.model_folder(classifier)}/mllib/data"
    ).collect()
    nodes = dict(_walk_nodes({row.id: row for row in node_rows}))
    leaves = [number for number, row in nodes.items() if row.leftChild < 0]
    counts = _counts(run.model(classifier).transform(run.data.rows), leaves)
    splits = {number: row.split for number, row in nodes.items() if row.leftChild >= 0}
    rules = _decode_split_categories(run, splits).join(counts, "node", "right")
    rules = preparation.with_class_text(rules, "label", "predicted")
    return rules.select(*small_table(run.spark, [], RULE_SCHEMA).columns)


def _walk_nodes(
    nodes: Mapping[int, Row], node_id: int = 0, number: int = 1
) -> Iterator[tuple]:
    row = nodes[node_id]
    yield number, row
    if row.leftChild >= 0:
        yield from _walk_nodes(nodes, row.leftChild, 2 * number)
        yield from _walk_nodes(nodes, row.rightChild, 2 * number + 1)


def _decode_split_categories(run: TrainingRun, splits: Mapping[int, Row]) -> DataFrame:
    """Return one row per split, with category indexes decoded to their string values."""
    preparation, conditions = run.data.preparation, []
    for number, split in splits.items():
        slot, values = (
            preparation.slots[split.featureIndex],
            split.leftCategoriesOrThreshold,
        )
        if not slot.is_text:
            conditions.append((number, slot.column, values[0], None))
        else:
            indexes = values if split.numCategories > 0 else range(int(values[0]) + 1)
            conditions += [(number, slot.column, None, int(index)) for index in indexes]
    schema = "node int, column_name string, threshold double, category_index bigint"
    categories = when(isnull("threshold"), array_sort(collect_list("category")))
    return (
        small_table(run.spark, conditions, schema)
        .join(preparation.vocabulary.entries, ["column_name", "category_index"], "left")
        .groupBy("node", "column_name", "threshold")
        .agg(categories.alias("categories"))
    )


def _counts(scored_df: DataFrame, leaves: list[int]) -> DataFrame:
    """Count rows once per leaf and class, then roll the counts up to all ancestor nodes."""
    paths = [[leaf >> shift for shift in range(leaf.bit_length())] for leaf in leaves]
    majority_sort_key = "struct(train, -label)"
    return (
        scored_df.groupBy("leaf", "label")
        .agg(
            expr("count_if(side = 'train') AS train"),
            expr("count_if(side = 'test') AS test"),
        )
        .selectExpr("*", f"explode({literal(paths)}[int(leaf)]) AS node")
        .groupBy("node", "label")
        .agg(expr("sum(train) AS train"), expr("sum(test) AS test"))
        .groupBy("node")
        .agg(
            expr("sum(train) AS train_rows"),
            expr("sum(test) AS test_rows"),
            expr(f"max_by(label, {majority_sort_key}) AS label"),
            expr(f"max_by(test, {majority_sort_key}) AS correct_rows"),
        )
    )
