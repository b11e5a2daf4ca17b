"""Connected components using alternating large-star and small-star steps (Kiveris et al., 2014)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, count

from tabpodium.llm.dataflow.grouping import with_group_totals
from tabpodium.llm.dataflow.storage import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Reduce (``larger``, ``smaller``) edges to one from each node to its component's minimum.

    The minimum nodes have no row of their own. The edge count never grows, long paths halve in
    each iteration, and high-degree nodes are distributed across tasks.
    """
    edges = materialize(edges.distinct())
    while not _is_star_forest(edges):
        edges = materialize(_small_star_step(_large_star_step(edges)))
    return edges


def _large_star_step(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of that node and its neighbours."""
    adjacency = edges.selectExpr(
        "stack(2, larger, smaller, smaller, larger) AS (node, neighbour)"
    )
    adjacency = with_group_totals(
        adjacency, ["node"], "neighbour", lowest=(F.min, "neighbour")
    )
    larger_neighbours = adjacency.filter("neighbour > node")
    return larger_neighbours.selectExpr(
        "neighbour AS larger", "least(node, lowest) AS smaller"
    ).distinct()


def _small_star_step(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum among them."""
    edges = with_group_totals(edges, ["larger"], "smaller", lowest=(F.min, "smaller"))
    larger_expr = "if(smaller = lowest, larger, smaller) AS larger"
    return edges.selectExpr(larger_expr, "lowest AS smaller").distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has exactly one edge."""
    endpoints = edges.selectExpr(
        "stack(2, larger, true, smaller, false) AS (node, downwards)"
    )
    violates_star = bool_or("downwards") & (count("*") > 1)
    return (
        endpoints.groupBy("node")
        .agg(violates_star.alias("tangled"))
        .filter("tangled")
        .isEmpty()
    )
