"""Convert MLlib tree ensembles to and from plain Python values via MLlib's persistence format.

Reading or building a model node by node would require several JVM calls per node.
"""

from __future__ import annotations

import json
from collections import defaultdict
from collections.abc import Iterator, Sequence
from typing import Any, NamedTuple

from pyspark.ml.util import JavaMLWritable
from pyspark.sql import SparkSession

from tabpodium.concurrency import run_concurrently
from tabpodium.models.base import Params
from tabpodium.sources import files
from tabpodium.sources.tables import small_table

ROOT = 1

_TREE_KINDS = {
    "GBTClassificationModel": "regression.DecisionTreeRegressionModel",
    "RandomForestClassificationModel": "classification.DecisionTreeClassificationModel",
}
_NODE_SCHEMA = """treeID int, id int, prediction double, impurity double,
    impurityStats array<double>, rawCount bigint, gain double, leftChild int, rightChild int,
    featureIndex int, leftCategoriesOrThreshold array<double>, numCategories int"""
_NODE_DATA = """struct(id, prediction, impurity, impurityStats, rawCount, gain, leftChild,
    rightChild, struct(featureIndex, leftCategoriesOrThreshold, numCategories) AS split)"""


class Node(NamedTuple):
    """A decision tree node: either a leaf or a split on the feature at index ``slot``.

    ``left`` holds the threshold of a continuous split or the left-branch categories of a
    categorical split. ``categories`` is the feature's category count.
    """

    prediction: float
    impurity: float
    stats: Sequence[float]
    rows: int
    gain: float = -1.0
    slot: int = -1
    left: Sequence[float] = ()
    categories: int = -1


# Nodes keyed by binary heap position: the children of p are at 2p and 2p + 1.
Tree = dict[int, Node]


def read_trees(spark: SparkSession, ensemble: JavaMLWritable) -> list[Tree]:
    """Return the trees of a fitted ensemble, ordered by tree ID."""
    with files.scratch_folder(spark) as temp_dir:
        ensemble.write().session(spark).save(f"{temp_dir}/model")
        table = spark.read.parquet(f"{temp_dir}/model/data").toArrow()
    nodes_by_tree = defaultdict(dict)
    for row in table.to_pylist():
        nodes_by_tree[row["treeID"]][row["nodeData"]["id"]] = row["nodeData"]
    return [
        dict(_walk_nodes(nodes_by_tree[tree_id], 0, ROOT))
        for tree_id in sorted(nodes_by_tree)
    ]


def build_java_ensemble(
    spark: SparkSession,
    class_name: str,
    trees: Sequence[Tree],
    weights: Sequence[float],
    params: Params,
    **sizes: int,
) -> Any:
    """Build the MLlib Java classification model ``class_name`` from the given trees."""
    tree_metadata = _build_metadata(
        spark, f"org.apache.spark.ml.{_TREE_KINDS[class_name]}", {}
    )
    class_name = f"org.apache.spark.ml.classification.{class_name}"
    members = [
        (i, json.dumps(tree_metadata), weight) for i, weight in enumerate(weights)
    ]
    members = small_table(spark, members, "_1 int, _2 string, _3 double")
    nodes = [(i, *row) for i, tree in enumerate(trees) for row in _to_node_rows(tree)]
    nodes = small_table(spark, nodes, _NODE_SCHEMA).selectExpr(
        "treeID", f"{_NODE_DATA} nodeData"
    )
    metadata = {
        **_build_metadata(spark, class_name, params),
        **sizes,
        "numTrees": len(trees),
    }
    with files.scratch_folder(spark) as temp_dir:
        run_concurrently(
            spark,
            lambda: files.publish_document(
                spark, f"{temp_dir}/metadata/part-00000", metadata
            ),
            lambda: members.coalesce(1).write.parquet(f"{temp_dir}/treesMetadata"),
            lambda: nodes.coalesce(1).write.parquet(f"{temp_dir}/data"),
        )
        return (
            getattr(spark._jvm, class_name)
            .read()
            .session(spark._jsparkSession)
            .load(temp_dir)
        )


def prune_to_depth(tree: Tree, depth: int, position: int = ROOT) -> Tree:
    """Prune a tree to ``depth``, merging sibling leaves with equal predictions as MLlib does."""
    node = tree[position]
    leaf = Node(node.prediction, node.impurity, node.stats, node.rows)
    if node.slot < 0 or not depth:
        return {position: leaf}
    descendants = prune_to_depth(tree, depth - 1, 2 * position) | prune_to_depth(
        tree, depth - 1, 2 * position + 1
    )
    left = descendants[2 * position]
    right = descendants[2 * position + 1]
    if len(descendants) == 2 and left.prediction == right.prediction:
        return {position: leaf._replace(prediction=left.prediction)}
    return {position: node, **descendants}


def _walk_nodes(
    nodes: dict[int, dict], node_id: int, position: int
) -> Iterator[tuple[int, Node]]:
    node = nodes[node_id]
    stats = (
        node[name]
        for name in ("prediction", "impurity", "impurityStats", "rawCount", "gain")
    )
    yield position, Node(*stats, *node["split"].values())
    if node["leftChild"] >= 0:
        yield from _walk_nodes(nodes, node["leftChild"], 2 * position)
        yield from _walk_nodes(nodes, node["rightChild"], 2 * position + 1)


def _to_node_rows(tree: Tree) -> Iterator[tuple]:
    """Yield one row per node, with IDs assigned in pre-order as in MLlib.

    Sorting heap positions by their binary strings gives a pre-order traversal.
    """
    node_ids = {
        position: node_id for node_id, position in enumerate(sorted(tree, key=bin))
    }
    for position, node_id in node_ids.items():
        *stats, feature_index, left, n_categories = tree[position]
        children = node_ids.get(2 * position, -1), node_ids.get(2 * position + 1, -1)
        yield node_id, *stats, *children, feature_index, left, n_categories


def _build_metadata(spark: SparkSession, class_name: str, params: Params) -> dict:
    return {
        "class": class_name,
        "timestamp": 0,
        "sparkVersion": spark.version,
        "uid": files.make_unique_name("trees"),
        "paramMap": dict(params),
        "defaultParamMap": {},
    }
