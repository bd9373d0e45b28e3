"""P&L and exposure attribution queries for each simulation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from booktally.functions.dates import trade_month, trade_year
from booktally.operators import attribution, correlation, exposure, symbols, timeseries
from booktally.operators.attribution import GROUP_KEY
from booktally.operators.mapping import match_symbols
from booktally.sources.inputs import Inputs

_SUMMARY_COLUMNS = [
    "group_level",
    "group_label",
    "trading_days",
    "total_pnl",
    "avg_symbol_count",
    "avg_exposure",
    "pnl_std",
    "sharpe_ratio",
]


def dataset_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each simulation: total and unmatched rows, date range, distinct symbols and groups."""
    inputs = Inputs(spark, data_dir)
    labelled_totals = symbols.compute_labelled_totals(inputs.positions, inputs.mapping)
    return symbols.profile_dataset(labelled_totals).drop("total_pnl")


def group_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each simulation's position rows per sector and bizsector, largest first."""
    inputs = Inputs(spark, data_dir)
    return symbols.compute_group_distribution(
        symbols.compute_labelled_totals(inputs.positions, inputs.mapping)
    )


def daily_total_pnl(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each simulation's total daily P&L, split into gain and loss days."""
    inputs = Inputs(spark, data_dir)
    return timeseries.split_gains_and_losses(
        attribution.daily_totals(inputs.positions, inputs.industry)
    )


def group_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each simulation's P&L and risk by sector and bizsector."""
    inputs = Inputs(spark, data_dir)
    group_days = attribution.group_days(inputs.positions, inputs.mapping)
    return attribution.group_summary(group_days).select("simulation", *_SUMMARY_COLUMNS)


def yearly_group_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the group summary for each calendar year."""
    inputs = Inputs(spark, data_dir)
    group_days = attribution.group_days(inputs.positions, inputs.mapping)
    summary = attribution.group_summary(group_days, [trade_year()])
    return summary.select("simulation", "trade_year", *_SUMMARY_COLUMNS)


def group_rankings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each simulation's groups by P&L, Sharpe ratio and volatility."""
    performance = attribution.compute_group_performance(
        _load_group_pnl(spark, data_dir)
    )
    ranked = attribution.with_rankings(performance)
    return ranked.select(*GROUP_KEY, "pnl_rank", "sharpe_rank", "volatility_rank")


def group_highlights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each simulation's best, worst, highest-Sharpe, least and most volatile groups."""
    inputs = Inputs(spark, data_dir)
    daily_pnl = attribution.group_pnl_with_unmatched(inputs.positions, inputs.mapping)
    return attribution.compute_group_highlights(
        attribution.compute_group_performance(daily_pnl)
    )


def group_win_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each group's win rate: the share of trading days that were profitable."""
    return attribution.compute_group_performance(
        _load_group_pnl(spark, data_dir)
    ).select(
        *GROUP_KEY, "win_days", F.col("trading_days").alias("total_days"), "win_rate"
    )


def group_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise daily P&L correlations between each simulation's groups."""
    return correlation.group_correlation(_load_group_pnl(spark, data_dir))


def group_pnl_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot each simulation's daily P&L into date-by-sector and date-by-bizsector matrices."""
    return timeseries.pivot_pnl_to_arrays(_load_group_pnl(spark, data_dir))


def weekly_pnl_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a dense week-by-group P&L grid for heatmaps."""
    inputs = Inputs(spark, data_dir)
    return timeseries.build_weekly_grid(inputs.positions, inputs.mapping)


def monthly_pnl(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each simulation's P&L per calendar month, unmapped symbols included."""
    inputs = Inputs(spark, data_dir)
    monthly_totals = symbols.compute_symbol_totals(inputs.positions, trade_month())
    return symbols.monthly_pnl(
        match_symbols(monthly_totals, inputs.industry, keep_unmatched=True)
    )


def symbol_pnl(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return P&L, mean position size, mean price and sector per simulation and symbol."""
    inputs = Inputs(spark, data_dir)
    return symbols.compute_symbol_pnl(
        symbols.compute_labelled_totals(inputs.positions, inputs.mapping)
    )


def top_bottom_symbols(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each simulation's top ten and bottom ten symbols by P&L."""
    return symbols.top_bottom_symbols(symbol_pnl(spark, data_dir))


def long_short_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute yearly sector P&L to long, short and closed positions."""
    inputs = Inputs(spark, data_dir)
    return symbols.compute_long_short_attribution(inputs.positions, inputs.mapping)


def reclassification_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the P&L moved between groups by remapping symbols from original to new codes."""
    inputs = Inputs(spark, data_dir)
    return symbols.compute_reclassification_impact(inputs.positions, inputs.mapping)


def latest_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each simulation's positions on its last trading day."""
    inputs = Inputs(spark, data_dir)
    return inputs.mapping.enrich(exposure.latest_positions(inputs.positions)).select(
        *attribution.DAY_KEY,
        "rsymbol",
        "quantity",
        "mark",
        "pl",
        "sector",
        "bizsector",
        "exposure",
    )


def exposure_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down each simulation's latest gross exposure by group."""
    inputs = Inputs(spark, data_dir)
    latest_positions = inputs.mapping.tag(
        exposure.latest_positions(inputs.positions), keep_unmatched=True
    )
    return exposure.concentration(latest_positions)


def exposure_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return net, absolute net and gross exposure per group and day."""
    inputs = Inputs(spark, data_dir)
    return exposure.exposure_series(inputs.positions, inputs.mapping)


def _load_group_pnl(spark: SparkSession, data_dir: str) -> DataFrame:
    inputs = Inputs(spark, data_dir)
    return attribution.group_pnl(inputs.positions, inputs.mapping)
