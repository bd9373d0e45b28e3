"""Connected components of a graph stored as an edge DataFrame.

Implements the alternating large-star and small-star algorithm of Kiveris et al., "Connected
Components in MapReduce and Beyond" (2014). The number of iterations is logarithmic in path length,
and a node's neighbours are only ever aggregated, never collected into a list.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from booktally.scaling.execution import materialize
from booktally.scaling.joins import lookup_join


def find_connected_components(edges: DataFrame) -> DataFrame:
    """Map each node to the smallest node in its connected component.

    Both ``edges`` and the result have the columns ``node`` and ``parent``, where ``parent`` is the
    smaller of the two. The root (smallest node) of a component has no row of its own.
    """
    edges = materialize(edges.distinct())
    while not _is_star_forest(edges):
        edges = materialize(_small_star(materialize(_large_star(edges))))
    return edges


def _find_min_parents(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("parent").alias("lowest"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's parent with that parent's smallest parent, if it has one."""
    min_grandparents = _find_min_parents(edges).withColumnRenamed("node", "parent")
    return (
        lookup_join(edges, min_grandparents, ["parent"], "left", spread_by=["node"])
        .select("node", F.coalesce("lowest", "parent").alias("parent"))
        .distinct()
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Link each node and its other parents to the node's smallest parent."""
    child = F.when(F.col("parent") == F.col("lowest"), F.col("node")).otherwise(
        F.col("parent")
    )
    return (
        lookup_join(edges, _find_min_parents(edges), ["node"], spread_by=["parent"])
        .select(child.alias("node"), F.col("lowest").alias("parent"))
        .distinct()
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a parent has exactly one edge."""
    endpoints = edges.selectExpr(
        "stack(2, node, true, parent, false) AS (node, has_parent)"
    )
    is_unconverged = F.bool_or("has_parent") & (F.count("*") > 1)
    return (
        endpoints.groupBy("node")
        .agg(is_unconverged.alias("unsettled"))
        .where("unsettled")
        .isEmpty()
    )
