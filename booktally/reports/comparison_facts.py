"""Compute comparison results and the insights derived from them."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from booktally.operators import comparison, correlation, leaders, matrices
from booktally.operators.alignment import Alignment, pnl_by_date
from booktally.operators.comparison import SCOPE_KEY
from booktally.operators.risk import risk_metrics
from booktally.scaling.execution import run_concurrently, materialize
from booktally.scaling.joins import lookup_join
from booktally.scope import Periods


class ComparisonResults(NamedTuple):
    """Comparison output tables at member, member-pair and matrix-cell grain."""

    standings: DataFrame
    correlations: DataFrame
    cells: DataFrame


class ComparisonInsights(NamedTuple):
    """The report tables, each keyed by comparison and period."""

    strategy_selection: DataFrame
    composite_scores: DataFrame
    pairwise_differences: DataFrame
    risk_leaders: DataFrame
    correlation_summary: DataFrame
    group_spreads: DataFrame
    sharpe_extremes: DataFrame

    @property
    def top_divergences(self) -> DataFrame:
        """The groups with the largest spread between members, for each metric."""
        return self.group_spreads.where("is_top").drop("is_top")


def compute_comparison_results(
    entries: DataFrame,
    totals: DataFrame,
    performance: DataFrame,
    periods: Periods,
    scope_filter: DataFrame | None = None,
) -> ComparisonResults:
    """Compute standings, correlations and matrix cells for each comparison and period.

    ``entries`` is the output of ``validate_entries``. ``totals`` holds daily totals for the whole
    history, and ``performance`` holds group performance per period; both are read only once.
    ``scope_filter``, if given, restricts the computation to the comparisons and periods it lists.
    """
    members = entries.where(F.col("reason").isNull()).drop("reason")

    def materialize_member_metrics(metrics: DataFrame) -> DataFrame:
        member_metrics = comparison.join_metrics(members, metrics)
        if scope_filter is not None:
            member_metrics = lookup_join(
                member_metrics,
                scope_filter,
                SCOPE_KEY,
                "left_semi",
                spread_by=["simulation"],
            )
        return materialize(member_metrics)

    def compute_standings_and_correlations() -> tuple[DataFrame, DataFrame]:
        metrics = materialize(
            risk_metrics(periods.split(totals), ["period"], [pnl_by_date()])
        )
        standings = materialize_member_metrics(metrics.drop("pnl_by_date"))
        return standings, correlation.compute_member_correlations(
            Alignment(standings, metrics)
        )

    def compute_cells() -> DataFrame:
        return matrices.filled_cells(
            materialize_member_metrics(matrices.groups_by_label(performance))
        )

    (standings, correlations), cells = run_concurrently(
        totals.sparkSession, compute_standings_and_correlations, compute_cells
    )
    return ComparisonResults(standings, correlations, cells)


def compute_comparison_insights(results: ComparisonResults) -> ComparisonInsights:
    """Derive leaders and spreads. An empty input table only empties the insights derived from it."""
    standings, correlations, cells = results
    pnl_spreads = matrices.pnl_spreads(cells).withColumn("metric", F.lit("total_pnl"))
    sharpe_spreads = matrices.sharpe_spreads(cells).withColumn(
        "metric", F.lit("sharpe_ratio")
    )
    return ComparisonInsights(
        strategy_selection=leaders.strategy_selection(standings),
        composite_scores=leaders.composite_scores(standings),
        pairwise_differences=comparison.pairwise_differences(
            standings.dropna(subset="total_pnl")
        ),
        risk_leaders=leaders.risk_leaders(standings),
        correlation_summary=correlation.correlation_summary(correlations),
        group_spreads=pnl_spreads.unionByName(sharpe_spreads),
        sharpe_extremes=matrices.sharpe_extremes(cells),
    )
