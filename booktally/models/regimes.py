"""Cluster dates into calm, normal and turbulent regimes by absolute P&L per unit of exposure."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from booktally.frames import create_local_dataframe
from booktally.functions.numbers import exposure, finite_or_null, total
from booktally.operators.attribution import DAY_KEY
from booktally.scaling.execution import materialize


def compute_pnl_by_regime(positions: DataFrame, regimes: int = 3) -> DataFrame:
    """Aggregate trading days and P&L by simulation and regime, where regime 0 is the calmest.

    A date's turbulence is the log of total absolute P&L divided by gross exposure, across all
    positions. There is only one value per date, so the regimes are fitted exactly on the driver and
    then broadcast.
    """
    daily_stats = materialize(
        positions.groupBy(DAY_KEY).agg(
            total("pl").alias("total_pnl"),
            total(F.abs("pl")).alias("moved"),
            total(F.abs(exposure())).alias("gross_exposure"),
        )
    )
    turbulence = finite_or_null(
        F.log(F.try_divide(F.sum("moved"), F.sum("gross_exposure")))
    )
    turbulence_rows = (
        daily_stats.groupBy("trade_date")
        .agg(turbulence.alias("turbulence"))
        .dropna()
        .collect()
    )
    ranges = fit_kmeans_1d([row.turbulence for row in turbulence_rows], regimes)
    regime_lookup = create_local_dataframe(
        positions.sparkSession,
        (
            (row.trade_date, regime, low, high)
            for regime, (low, high) in enumerate(ranges)
            for row in turbulence_rows
            if low <= row.turbulence <= high
        ),
        "trade_date date, regime int, turbulence_low double, turbulence_high double",
    )
    return (
        daily_stats.join(F.broadcast(regime_lookup), "trade_date")
        .groupBy("simulation", "regime", "turbulence_low", "turbulence_high")
        .agg(F.count("*").alias("trading_days"), F.sum("total_pnl").alias("total_pnl"))
    )


def fit_kmeans_1d(values: list[float], num_clusters: int) -> list[tuple[float, float]]:
    """Split values into the ranges that minimise the within-cluster sum of squares.

    One-dimensional k-means can be solved exactly by dynamic programming. Fewer than
    ``num_clusters`` ranges are returned only if there are fewer distinct values than that.
    """
    points, weights = np.unique(values, return_counts=True)
    if not len(points):
        return []
    centred = points - points.mean()
    cum_counts, cum_sums, cum_squares = (
        np.r_[0, np.cumsum(weights * centred**power)] for power in range(3)
    )
    # cost[end] is the minimum cost of the first ``end`` points with the current number of clusters.
    cost = np.r_[0, np.full(len(points), np.inf)]
    backpointers = np.zeros((min(num_clusters, len(points)), len(cost)), int)
    for cluster_starts in backpointers:
        prev_cost, cost = cost, np.full(len(cost), np.inf)
        for end in range(1, len(cost)):
            squared_error = cum_squares[end] - cum_squares[:end]
            squared_error -= (cum_sums[end] - cum_sums[:end]) ** 2 / (
                cum_counts[end] - cum_counts[:end]
            )
            candidate_costs = prev_cost[:end] + squared_error
            cluster_starts[end], cost[end] = (
                candidate_costs.argmin(),
                candidate_costs.min(),
            )
    ranges, end = [], len(points)
    for cluster_starts in backpointers[::-1]:
        ranges.append((float(points[cluster_starts[end]]), float(points[end - 1])))
        end = cluster_starts[end]
    return ranges[::-1]
