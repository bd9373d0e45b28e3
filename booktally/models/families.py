"""Cluster correlated simulations and build a shortlist in which no two are strongly correlated.

Simulations are nodes in a graph, with an edge wherever their correlation exceeds the threshold. A
single missed edge would change the results, so every pair of *distinct* direction vectors is
compared exactly once, tile by tile. The pairs are never emitted as rows. Instead, each tile stores
an adjacency bitmap for every simulation with an edge in it, and later queries use those bitmaps to
avoid shuffling the vectors again.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from booktally.functions.numbers import round_for_comparison
from booktally.models.links import (
    BLOCK_SIZE,
    STRONG_CORRELATION,
    compute_unit_vectors,
    find_tile_edges,
    unpack_bit_matrix,
)
from booktally.operators.risk import risk_metrics
from booktally.scaling.components import find_connected_components
from booktally.scaling.execution import materialize, register_module_by_value
from booktally.scaling.joins import lookup_join
from booktally.scaling.ranking import take_top_n_per_group
from booktally.scaling.tiles import group_by_tile

register_module_by_value(__name__)

# The largest top-N limit that Spark applies before the shuffle.
_HEAD_SIZE = 1000


def clusters(
    daily_totals: DataFrame,
    threshold: float = STRONG_CORRELATION,
    block_size: int = BLOCK_SIZE,
) -> DataFrame:
    """Assign each simulation to a cluster: its connected component in the correlation graph.

    ``cluster_name`` is the minimum simulation name in the cluster and ``link_count`` is the
    simulation's number of direct neighbours.
    """
    totals = materialize(daily_totals)
    leaders, leader_mapping = _deduplicate_directions(
        compute_unit_vectors(totals).withColumn("priority", F.lit(0.0))
    )
    leader_clusters = _CorrelationGraph(leaders, threshold, block_size).clusters(
        leaders
    )
    copy_count = F.coalesce("copies", F.lit(1))
    return (
        totals.select("simulation")
        .distinct()
        .join(
            _propagate_leader_results(leader_mapping, leader_clusters),
            "simulation",
            "left",
        )
        .select(
            "simulation",
            F.coalesce("cluster_name", "leader", "simulation").alias("cluster_name"),
            F.coalesce("cluster_size", copy_count).alias("cluster_size"),
            (F.coalesce("link_count", F.lit(0)) + copy_count - 1).alias("link_count"),
        )
    )


def diversified_shortlist(
    daily_totals: DataFrame,
    threshold: float = STRONG_CORRELATION,
    block_size: int = BLOCK_SIZE,
) -> DataFrame:
    """Greedily select simulations by descending Sharpe ratio, skipping neighbours of earlier picks.

    For a dropped simulation, ``displaced_by`` is its highest-ranked shortlisted neighbour.
    """
    totals = materialize(daily_totals)
    sharpe_ratios = materialize(
        risk_metrics(totals)
        .select(
            "simulation", round_for_comparison("sharpe_ratio").alias("sharpe_ratio")
        )
        .withColumn("priority", F.coalesce(-F.col("sharpe_ratio"), F.lit(float("inf"))))
    )
    leaders, leader_mapping = _deduplicate_directions(
        compute_unit_vectors(totals).join(sharpe_ratios, "simulation")
    )
    leaders = leaders.withColumn("copies", F.lit(1))
    graph = _CorrelationGraph(leaders, threshold, block_size)
    clustered = graph.with_clusters(leaders)
    dropped = graph.dropped(clustered).withColumn("eligible", F.lit(False))
    eligibility = clustered.join(dropped, "simulation", "left").fillna(
        {"eligible": True}
    )
    # A duplicate is displaced by the simulation that displaced its leader, or else by the leader.
    displaced_by = F.coalesce("best.simulation", F.nullif("leader", "simulation"))
    best_neighbours = _propagate_leader_results(
        leader_mapping, materialize(graph.best_neighbours(eligibility))
    )
    return sharpe_ratios.join(best_neighbours, "simulation", "left").select(
        "simulation",
        "sharpe_ratio",
        displaced_by.isNull().alias("shortlisted"),
        displaced_by.alias("displaced_by"),
    )


def _deduplicate_directions(rows: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Deduplicate simulations by direction vector, keeping the highest-ranked one as the leader.

    Return the leaders and a mapping from every simulation to its ``leader``. Both include
    ``copies``, the number of simulations that share the vector.
    """
    fingerprint = F.struct(*(F.xxhash64(F.lit(seed), "direction") for seed in (1, 2)))
    rows = rows.withColumn("kind", fingerprint)
    deduplicated = materialize(
        rows.groupBy("kind")
        .agg(
            F.min(F.struct("priority", "simulation", "direction")).alias("best"),
            F.count("*").alias("copies"),
        )
        .select("kind", "best.*", "copies")
    )
    leaders = deduplicated.select("kind", F.col("simulation").alias("leader"), "copies")
    simulations = rows.select("simulation", "kind")
    return deduplicated.drop("kind"), lookup_join(
        simulations, leaders, ["kind"], spread_by=["simulation"]
    )


def _propagate_leader_results(
    leader_mapping: DataFrame, results: DataFrame
) -> DataFrame:
    leader_results = results.withColumnRenamed("simulation", "leader")
    return lookup_join(
        leader_mapping, leader_results, ["leader"], "left", spread_by=["simulation"]
    )


class _CorrelationGraph:
    """Correlation graph over rows with ``simulation`` and ``direction`` columns.

    Queries accept any subset of those rows. Each row represents ``copies`` simulations. Rows are
    ranked by ascending ``priority``, with ties broken by name.
    """

    def __init__(self, rows: DataFrame, threshold: float, block_size: int):
        self.threshold = threshold
        self.block_size = block_size
        nodes = rows.select("simulation", "direction", F.lit("").alias("all"))
        self._adjacency = materialize(
            group_by_tile(nodes, ["all"], "simulation", block_size).applyInPandas(
                lambda key, tile: _build_adjacency_rows(key, tile, threshold),
                "simulation string, tile bigint, seat int, neighbours binary",
            )
        )

    def clusters(self, rows: DataFrame) -> DataFrame:
        """Return ``cluster_name``, ``cluster_size`` and ``link_count`` for each node with an edge."""
        schema = "node string, parent string, links bigint, copies bigint"
        local_components = materialize(
            self._by_tile(rows, _find_local_components, schema)
        )
        edges = local_components.where(F.col("node") != F.col("parent")).select(
            "node", "parent"
        )
        members = materialize(
            local_components.groupBy("node", "copies")
            .agg(F.sum("links").alias("link_count"))
            .join(find_connected_components(edges), "node", "left")
            .select(
                F.col("node").alias("simulation"),
                F.coalesce("parent", "node").alias("cluster_name"),
                "link_count",
                "copies",
            )
        )
        cluster_sizes = members.groupBy("cluster_name").agg(
            F.sum("copies").alias("cluster_size")
        )
        return lookup_join(
            members, cluster_sizes, ["cluster_name"], spread_by=["simulation"]
        ).select("simulation", "cluster_name", "cluster_size", "link_count")

    def with_clusters(self, rows: DataFrame) -> DataFrame:
        """Add the cluster columns to the rows, filtering out isolated nodes."""
        rows = materialize(rows.select("simulation", "direction", "priority", "copies"))
        return materialize(rows.join(self.clusters(rows), "simulation"))

    def dropped(self, clustered: DataFrame) -> DataFrame:
        """Return the simulations dropped by greedy selection in rank order.

        Clusters are independent, so each one that fits in a task is solved locally. Larger clusters
        are split by repeatedly dropping the neighbours of nodes that are guaranteed to be selected,
        until the remaining components fit.
        """
        fits_in_task = F.col("cluster_size") <= 2 * self.block_size
        dropped = self._dropped_in_task(clustered.where(fits_in_task))
        while not clustered.where(~fits_in_task).isEmpty():
            large_clusters = clustered.where(~fits_in_task)
            displaced = materialize(self._neighbours_of_the_certain(large_clusters))
            clustered = self.with_clusters(
                large_clusters.join(displaced, "simulation", "left_anti")
            )
            dropped_locally = self._dropped_in_task(clustered.where(fits_in_task))
            dropped = materialize(dropped.union(displaced).union(dropped_locally))
        return dropped

    def best_neighbours(self, rows: DataFrame) -> DataFrame:
        """Return each row's highest-ranked ``eligible`` neighbour as ``best``, if it has one."""
        schema = "node string, priority double, simulation string"
        return (
            self._by_tile(rows, _find_best_neighbours, schema)
            .groupBy("node")
            .agg(F.min(F.struct("priority", "simulation")).alias("best"))
            .withColumnRenamed("node", "simulation")
        )

    def _neighbours_of_the_certain(self, rows: DataFrame) -> DataFrame:
        """Return the neighbours of nodes that are guaranteed to be selected.

        A node is guaranteed if it outranks all its neighbours or survives greedy selection among
        its cluster's top N rows. The first rule resolves most of a typical cluster in one pass. The
        second ensures progress on a chain whose Sharpe ratio decreases from node to node.
        """
        order_by = ["priority", "simulation"]
        top_rows = take_top_n_per_group(
            rows, ["cluster_name"], order_by, min(_HEAD_SIZE, self.block_size), "place"
        )
        selected_top_rows = top_rows.join(
            self._dropped_in_task(top_rows), "simulation", "left_anti"
        )
        is_guaranteed = (F.struct(*order_by) < F.col("best")) | F.col(
            "place"
        ).isNotNull()
        eligibility = materialize(
            rows.join(
                self.best_neighbours(rows.withColumn("eligible", F.lit(True))),
                "simulation",
            )
            .join(selected_top_rows.select("simulation", "place"), "simulation", "left")
            .select(*rows.columns, is_guaranteed.alias("eligible"))
        )
        return self.best_neighbours(eligibility).select("simulation")

    def _dropped_in_task(self, rows: DataFrame) -> DataFrame:
        threshold = self.threshold
        return rows.groupBy("cluster_name").applyInPandas(
            lambda cluster: _prune_cluster_greedily(cluster, threshold),
            "simulation string",
        )

    def _by_tile(
        self, rows: DataFrame, func: Callable[[pd.DataFrame], pd.DataFrame], schema: str
    ) -> DataFrame:
        adjacency_rows = rows.drop("direction").join(self._adjacency, "simulation")
        return adjacency_rows.groupBy("tile").applyInPandas(func, schema)


def _build_adjacency_matrix(tile: pd.DataFrame, threshold: float) -> np.ndarray:
    """Build a tile's symmetric boolean adjacency matrix from its direction vectors."""
    src, dst = find_tile_edges(tile, np.stack(tile["direction"]), threshold)
    adjacency = np.zeros((len(tile), len(tile)), bool)
    adjacency[src, dst] = adjacency[dst, src] = True
    return adjacency


def _build_adjacency_rows(
    key: tuple, tile: pd.DataFrame, threshold: float
) -> pd.DataFrame:
    """Return the row index (``seat``) and ``neighbours`` bitmap of each node with an edge in the tile."""
    _, low_block, high_block = key
    adjacency = _build_adjacency_matrix(tile, threshold)
    row_indices = np.flatnonzero(adjacency.any(1))
    return pd.DataFrame(
        {
            "simulation": tile["simulation"].to_numpy()[row_indices],
            "tile": int(low_block) << 32 | int(high_block),
            "seat": row_indices,
            "neighbours": pd.Series(
                map(bytes, np.packbits(adjacency[row_indices], axis=1)), dtype=object
            ),
        }
    )


def _adjacency(tile: pd.DataFrame) -> np.ndarray:
    """Unpack the neighbour bitmaps into an adjacency matrix restricted to the given rows."""
    return unpack_bit_matrix(tile["neighbours"])[:, tile["seat"]].astype(bool)


def _find_local_components(tile: pd.DataFrame) -> pd.DataFrame:
    """Return each non-isolated node's degree and the minimum name reachable within the tile."""
    tile = tile.sort_values("simulation", ignore_index=True)
    adjacency = _adjacency(tile)
    copy_counts = tile["copies"].to_numpy()
    degrees = np.broadcast_to(copy_counts, adjacency.shape).sum(1, where=adjacency)
    root = np.full(len(tile), -1)
    for start in np.flatnonzero(degrees):
        frontier = [start] if root[start] < 0 else []
        while len(frontier):
            root[frontier] = start
            frontier = np.flatnonzero(adjacency[frontier].any(0) & (root < 0))
    names = tile["simulation"].to_numpy()
    components = {
        "node": names,
        "parent": names[root],
        "links": degrees,
        "copies": copy_counts,
    }
    return pd.DataFrame(components)[degrees > 0]


def _find_best_neighbours(tile: pd.DataFrame) -> pd.DataFrame:
    tile = tile.sort_values(["priority", "simulation"], ignore_index=True)
    eligible_edges = _adjacency(tile) & tile["eligible"].to_numpy()
    best_neighbours = tile.loc[eligible_edges.argmax(1), ["priority", "simulation"]]
    return best_neighbours.assign(node=tile["simulation"].to_numpy())[
        eligible_edges.any(1)
    ]


def _prune_cluster_greedily(cluster: pd.DataFrame, threshold: float) -> pd.DataFrame:
    ranked = cluster.sort_values(["priority", "simulation"], ignore_index=True)
    adjacency = _build_adjacency_matrix(
        ranked.assign(block=0, other_block=0), threshold
    )
    is_dropped = np.zeros(len(adjacency), bool)
    for rank, neighbours in enumerate(adjacency):
        if not is_dropped[rank]:
            is_dropped |= neighbours
    return ranked.loc[is_dropped, ["simulation"]]
