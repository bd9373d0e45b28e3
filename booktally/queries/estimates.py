"""Approximate aggregations and statistical model queries across simulations."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from booktally.models import (
    blend,
    bootstrap,
    factors,
    families,
    forecast,
    links,
    regimes,
    sector_inference,
    similar_books,
    styles,
)
from booktally.operators import attribution, sketches
from booktally.operators.alignment import Alignment
from booktally.scope import WHOLE_HISTORY
from booktally.sources.inputs import Inputs


def approx_distinct_symbols(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each sector's distinct symbol and holding counts per month, per year and overall."""
    inputs = Inputs(spark, data_dir)
    return sketches.estimate_distinct_symbols(inputs.positions, inputs.mapping)


def approx_pnl_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and tail quantiles of position-level P&L per group and year."""
    inputs = Inputs(spark, data_dir)
    return sketches.estimate_pnl_quantiles(inputs.positions, inputs.mapping)


def approx_most_held_symbols(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the symbols that appear in at least 0.1% of each year's rows, with estimated counts."""
    return sketches.estimate_most_held_symbols(Inputs(spark, data_dir).positions)


def approx_similar_books(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find simulation pairs that share at least half of their symbols; a few may be missed."""
    return similar_books.find_similar_books(Inputs(spark, data_dir).positions)


def approx_correlated_simulations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find simulation pairs with strongly correlated daily P&L; a few may be missed."""
    return links.find_correlated_pairs(_load_daily_totals(Inputs(spark, data_dir)))


def correlated_simulation_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster simulations into connected components of the graph of strong correlations."""
    return families.clusters(_load_daily_totals(Inputs(spark, data_dir)))


def diversified_shortlist(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the top simulations by Sharpe ratio such that no two are strongly correlated."""
    return families.diversified_shortlist(_load_daily_totals(Inputs(spark, data_dir)))


def sharpe_confidence_interval(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a 90% bootstrap confidence interval for each simulation's Sharpe ratio."""
    return bootstrap.bootstrap_sharpe_intervals(
        _load_daily_totals(Inputs(spark, data_dir))
    )


def minimum_variance_blend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the long-only blend of each comparison's members that minimizes daily P&L variance."""
    inputs = Inputs(spark, data_dir)
    alignment = Alignment.of(
        inputs.comparisons, WHOLE_HISTORY.split(_load_daily_totals(inputs))
    )
    return blend.compute_minimum_variance_blend(alignment).drop("period")


def sector_principal_factor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the first principal component of each simulation's sector P&L."""
    inputs = Inputs(spark, data_dir)
    return factors.compute_principal_factor(
        attribution.compute_sector_pnl(inputs.positions, inputs.mapping)
    )


def sector_factor_betas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the beta of each simulation's daily P&L to each sector's market return."""
    inputs = Inputs(spark, data_dir)
    return factors.fit_sector_betas(inputs.positions, inputs.mapping)


def simulation_style_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster simulations into six investment styles by their sector exposure weights."""
    inputs = Inputs(spark, data_dir)
    return styles.cluster_styles(inputs.positions, inputs.mapping)


def market_regimes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each simulation's P&L by market regime: calm, normal or turbulent."""
    return regimes.compute_pnl_by_regime(Inputs(spark, data_dir).positions)


def volatility_forecast(
    spark: SparkSession, data_dir: str, test_from: dt.date = dt.date(2024, 1, 1)
) -> DataFrame:
    """Return next-day forecasts of P&L magnitude, with the naive forecast and actual values."""
    return forecast.forecast_sizes(
        _load_daily_totals(Inputs(spark, data_dir)), test_from
    )


def infer_symbol_sector(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each symbol's sector from its price moves, and include the mapped sector if known."""
    inputs = Inputs(spark, data_dir)
    return sector_inference.infer_sectors(inputs.positions, inputs.mapping)


def _load_daily_totals(inputs: Inputs) -> DataFrame:
    return attribution.daily_totals(inputs.positions, inputs.industry)
