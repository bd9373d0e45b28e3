"""Queries on simulation holdings and position data quality."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from booktally.functions.dates import trade_month
from booktally.operators import holdings, quality, scenarios, symbols
from booktally.operators.mapping import match_symbols
from booktally.sources.inputs import Inputs


def position_turnover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily counts of opened, closed, flipped and resized positions, and quantity traded."""
    return holdings.turnover(Inputs(spark, data_dir).positions)


def holding_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the long and short holding periods per simulation and symbol, with duration and P&L."""
    value_columns = ["side", "days_held", "total_pnl", "still_open"]
    periods = holdings.holding_periods(Inputs(spark, data_dir).positions)
    return periods.select(
        "simulation", "rsymbol", "start_date", "end_date", *value_columns
    )


def symbol_crowding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each day's top twenty symbols by exposure across all simulations."""
    metric_columns = [
        "gross_exposure",
        "net_exposure",
        "long_simulations",
        "short_simulations",
    ]
    crowded_symbols = holdings.symbol_crowding(Inputs(spark, data_dir).positions)
    return crowded_symbols.select(
        "trade_date", "crowding_rank", "rsymbol", *metric_columns
    )


def unmatched_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return unmapped symbols, with the row counts and P&L excluded from group results."""
    inputs = Inputs(spark, data_dir)
    return symbols.find_unmatched_symbols(inputs.positions, inputs.industry)


def pnl_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile monthly P&L across source files, combined positions and group results."""
    inputs = Inputs(spark, data_dir)
    monthly_totals = symbols.compute_symbol_totals(inputs.positions, trade_month())
    return symbols.reconcile_pnl(
        match_symbols(monthly_totals, inputs.industry, keep_unmatched=True)
    )


def position_quality_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit each simulation for missing values, duplicate rows and days loaded twice."""
    return quality.audit(Inputs(spark, data_dir).positions)


def missing_day_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find ranges of consecutive trading days for which a simulation has no position file."""
    return quality.missing_day_gaps(Inputs(spark, data_dir).positions)


def mark_disagreements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find symbols with conflicting mark prices on the same day."""
    return quality.mark_disagreements(Inputs(spark, data_dir).positions)


def latest_book_stress_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stress test each simulation's latest positions against historical daily price moves."""
    return scenarios.run_stress_test(Inputs(spark, data_dir).positions)


def execution_delay_decay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each simulation's P&L from price moves when execution is lagged by days."""
    return scenarios.compute_delay_decay(Inputs(spark, data_dir).positions)
