"""Queries that compare the member simulations of each comparison directly from position data."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from booktally.operators import (
    attribution,
    baseline,
    comparison,
    correlation,
    leaders,
    matrices,
)
from booktally.operators.alignment import Alignment
from booktally.operators.effects import compute_gap_effects, build_sector_books
from booktally.operators.overfitting import estimate_overfit_risk
from booktally.operators.symbols import compute_yearly_sector_pnl
from booktally.plans import compare
from booktally.scaling.execution import materialize, work_folder
from booktally.scope import EACH_YEAR, WHOLE_HISTORY, Periods
from booktally.sources.inputs import Inputs
from booktally.storage.comparisons import ComparisonStore

_PAIR_KEY = ["simulation_a", "simulation_b"]


def skipped_comparison_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return skipped comparison entries, such as mistyped names, with the reason for each."""
    inputs = Inputs(spark, data_dir)
    simulations_with_data = materialize(
        _load_period_totals(inputs).select("simulation").distinct()
    )
    return comparison.validate_entries(
        inputs.comparisons, simulations_with_data
    ).dropna(subset="reason")


def comparison_years(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the members that traded in each year for which a comparison has data."""
    active_members = _load_alignment(spark, data_dir, EACH_YEAR).present
    return active_members.groupBy("comparison_id", period_to_year()).agg(
        F.count("*").alias("members_present")
    )


def baseline_metrics_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each member's baseline differences to CSV as named metrics and read them back."""
    differences = comparison.baseline_differences(_load_standings(spark, data_dir))
    table = ComparisonStore(spark, work_folder(spark, "metrics")).table(
        "baseline_differences"
    )
    table.replace(comparison.build_baseline_metrics(differences), WHOLE_HISTORY)
    return table.read().drop("period")


def pairwise_pnl_difference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the difference in total P&L for each pair of members."""
    return comparison.pairwise_differences(_load_standings(spark, data_dir)).select(
        "comparison_id", *_PAIR_KEY, "pair_label", "difference", "percentage"
    )


def risk_leaders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the best and worst member for each of the five risk metrics."""
    best_worst_columns = [
        "best_simulation",
        "best_value",
        "worst_simulation",
        "worst_value",
    ]
    metric_leaders = leaders.risk_leaders(_load_standings(spark, data_dir))
    return metric_leaders.select("comparison_id", "metric", *best_worst_columns)


def composite_strategy_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each member on return and risk, and flag the best overall as recommended."""
    return leaders.composite_scores(_load_standings(spark, data_dir)).drop(
        "period", "list_order"
    )


def yearly_strategy_selection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the members with the highest P&L, best Sharpe ratio and lowest volatility per year."""
    selection = leaders.strategy_selection(_load_standings(spark, data_dir, EACH_YEAR))
    return leaders.with_leader_changes(selection).select(
        "comparison_id",
        period_to_year(),
        "members_present",
        "best_simulation",
        "worst_simulation",
        "pnl_range",
        "sharpe_leader",
        "steadiest",
        "leader_changed",
    )


def common_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the dates common to all members of each comparison."""
    return _load_alignment(spark, data_dir).common_dates().drop("period")


def date_alignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the data retained and dropped when aligning each member to the common dates."""
    return _load_alignment(spark, data_dir).losses().drop("period")


def aligned_cumulative_pnl(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each member's cumulative P&L on the common dates, for overlay charts."""
    cumulative_pnl = _load_alignment(spark, data_dir).cumulative_pnl()
    return cumulative_pnl.select(
        "comparison_id", *attribution.DAY_KEY, "total_pnl", "cumulative_pnl"
    )


def simulation_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the daily P&L correlation for each pair of members, with a strength label."""
    return correlation.compute_member_correlations(
        _load_alignment(spark, data_dir)
    ).select(
        "comparison_id",
        *_PAIR_KEY,
        "pair_label",
        "common_days",
        "correlation",
        "strength",
    )


def yearly_simulation_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise member correlations per year, aligning dates within each year."""
    return correlation.compute_member_correlations(
        _load_alignment(spark, data_dir, EACH_YEAR)
    ).select(
        "comparison_id",
        period_to_year(),
        *_PAIR_KEY,
        "common_days",
        "correlation",
        "strength",
    )


def correlation_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most and least correlated pairs, and whether members are similar or divergent."""
    correlations = correlation.compute_member_correlations(
        _load_alignment(spark, data_dir)
    )
    return correlation.correlation_summary(correlations).drop("period")


def group_universe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct sectors and bizsectors across each comparison's members."""
    universe = matrices.group_universe(_load_member_groups(spark, data_dir))
    labels = F.explode("group_labels").alias("group_label")
    return universe.select("comparison_id", "group_level", labels)


def group_matrix_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the group-by-member P&L and Sharpe matrices to JSON and read them back."""
    output_dir = work_folder(spark, "matrices")
    compare.export_matrices(_load_matrix_cells(spark, data_dir), output_dir)
    return compare.read_exported_matrices(spark, output_dir).select(
        "comparison_id",
        "group_level",
        "group_label",
        "simulation",
        *matrices.MATRIX_METRICS,
    )


def group_pnl_spread(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank groups by P&L spread across members and flag the top five."""
    return matrices.pnl_spreads(_load_matrix_cells(spark, data_dir)).drop("period")


def group_sharpe_spread(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank groups by Sharpe ratio spread across members and flag the top three."""
    return matrices.sharpe_spreads(_load_matrix_cells(spark, data_dir)).drop("period")


def sharpe_extremes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five highest and five lowest Sharpe ratios across all members and groups."""
    rank_key = ["comparison_id", "group_level", "list_name", "list_rank"]
    extremes = matrices.sharpe_extremes(_load_matrix_cells(spark, data_dir))
    return extremes.select(*rank_key, "group_label", "simulation", "sharpe_ratio")


def groups_led(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sectors and bizsectors in which each member ranks first in its comparison."""
    return matrices.groups_led(_load_member_groups(spark, data_dir)).drop("period")


def sector_blend_walk_forward(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a walk-forward backtest that allocates each sector to the previous year's leader."""
    inputs = Inputs(spark, data_dir)
    yearly_pnl = compute_yearly_sector_pnl(inputs.positions, inputs.mapping)
    return leaders.backtest_walk_forward_blend(inputs.comparisons, yearly_pnl)


def baseline_gap_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten symbols that contribute most to each member's P&L gap to the baseline."""
    inputs = Inputs(spark, data_dir)
    return baseline.gap_symbols(inputs.positions, inputs.industry, inputs.comparisons)


def holdings_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each member's holdings overlap with the baseline, matching on symbol and date."""
    inputs = Inputs(spark, data_dir)
    return baseline.holdings_overlap(inputs.positions, inputs.comparisons)


def allocation_selection_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose each member's gap to the baseline into sector allocation and selection effects."""
    inputs = Inputs(spark, data_dir)
    return compute_gap_effects(
        build_sector_books(inputs.positions, inputs.mapping), inputs.comparisons
    )


def leader_overfit_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate how often the in-sample Sharpe leader ranks in the bottom half out of sample.

    Each split uses half of the history as the in-sample set.
    """
    return estimate_overfit_risk(_load_alignment(spark, data_dir)).drop("period")


def period_to_year() -> Column:
    """Cast the ``period`` of a yearly result to an integer ``trade_year`` column."""
    return F.col("period").cast("int").alias("trade_year")


def _load_period_totals(inputs: Inputs, periods: Periods = WHOLE_HISTORY) -> DataFrame:
    return periods.split(attribution.daily_totals(inputs.positions, inputs.industry))


def _load_standings(
    spark: SparkSession, data_dir: str, periods: Periods = WHOLE_HISTORY
) -> DataFrame:
    inputs = Inputs(spark, data_dir)
    return comparison.standings(
        inputs.comparisons, _load_period_totals(inputs, periods)
    )


def _load_alignment(
    spark: SparkSession, data_dir: str, periods: Periods = WHOLE_HISTORY
) -> Alignment:
    inputs = Inputs(spark, data_dir)
    return Alignment.of(inputs.comparisons, _load_period_totals(inputs, periods))


def _load_member_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    inputs = Inputs(spark, data_dir)
    daily_pnl = WHOLE_HISTORY.split(
        attribution.group_pnl(inputs.positions, inputs.mapping)
    )
    performance = attribution.compute_group_performance(daily_pnl, ["period"])
    return comparison.join_member_metrics(
        inputs.comparisons, matrices.groups_by_label(performance)
    )


def _load_matrix_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    return matrices.filled_cells(_load_member_groups(spark, data_dir))
