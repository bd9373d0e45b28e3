"""Risk metrics computed from a simulation's daily totals.

Metrics use monetary P&L rather than returns, and cover only the simulation's own trading dates.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from booktally.functions.dates import date_window, rolling_window, cumulative_window
from booktally.functions.numbers import (
    percent,
    percent_or_zero,
    total,
    zero_if_negligible,
)
from booktally.functions.statistics import deviation, argmax, lowest, sharpe_ratio
from booktally.operators.attribution import DAY_KEY

RISK_METRICS = [
    "avg_daily_return",
    "volatility",
    "sharpe_ratio",
    "max_drawdown",
    "win_rate",
]


def compute_drawdown_series(
    daily_totals: DataFrame, extra_keys: Sequence[str] = ()
) -> DataFrame:
    """Add ``cumulative_pnl``, its peak ``running_max``, ``drawdown`` and ``drawdown_pct``.

    The peak starts at the first day's value, so a first-day loss is not a drawdown. The percentage
    is relative to the signed peak, and is 0 when the peak is zero. The series is partitioned by
    simulation and any ``extra_keys``.
    """
    window = cumulative_window("simulation", *extra_keys)
    cumulative_abs_pnl = F.sum(F.abs("total_pnl")).over(window)
    drawdown = zero_if_negligible(
        F.col("cumulative_pnl") - F.col("running_max"), "_moved"
    )
    return (
        daily_totals.withColumns(
            {"cumulative_pnl": total("total_pnl", window), "_moved": cumulative_abs_pnl}
        )
        .withColumn("running_max", F.max("cumulative_pnl").over(window))
        .withColumn("drawdown", drawdown)
        .withColumn("drawdown_pct", percent_or_zero("drawdown", "running_max"))
        .drop("_moved")
    )


def risk_metrics(
    daily_totals: DataFrame,
    extra_keys: Sequence[str] = (),
    extra_aggs: Sequence[Column] = (),
) -> DataFrame:
    """Compute ``trading_days``, ``total_pnl``, ``RISK_METRICS`` and any ``extra_aggs``.

    Results are grouped by simulation and any ``extra_keys``.
    """
    pnl = F.col("total_pnl")
    volatility = deviation(pnl)
    return (
        compute_drawdown_series(daily_totals, extra_keys)
        .groupBy("simulation", *extra_keys)
        .agg(
            F.count("*").alias("trading_days"),
            total(pnl).alias("total_pnl"),
            F.avg(pnl).alias("avg_daily_return"),
            volatility.alias("volatility"),
            sharpe_ratio(F.avg(pnl), volatility).alias("sharpe_ratio"),
            F.min("drawdown").alias("max_drawdown"),
            percent(F.count_if(pnl > 0), F.count("*")).alias("win_rate"),
            *extra_aggs,
        )
    )


def find_extreme_days(daily_totals: DataFrame) -> DataFrame:
    """Return each simulation's mean daily P&L, best and worst days, and maximum drawdown.

    Ties go to the earliest date. The maximum percentage drawdown is computed independently and may
    occur on a different date.
    """
    trade_date = F.col("trade_date")
    return (
        compute_drawdown_series(daily_totals)
        .groupBy("simulation")
        .agg(
            F.avg("total_pnl").alias("avg_daily_pnl"),
            argmax(trade_date, "total_pnl", trade_date).alias("best_day"),
            F.max("total_pnl").alias("best_day_pnl"),
            lowest(trade_date, "total_pnl", trade_date).alias("worst_day"),
            F.min("total_pnl").alias("worst_day_pnl"),
            F.min("drawdown").alias("max_drawdown"),
            lowest(trade_date, "drawdown", trade_date).alias("max_drawdown_date"),
            F.min("drawdown_pct").alias("max_drawdown_pct"),
        )
    )


def compute_drawdown_status(daily_totals: DataFrame) -> DataFrame:
    """Return each simulation's drawdown as of its last date, along with its maximum drawdown."""
    return (
        compute_drawdown_series(daily_totals)
        .groupBy("simulation")
        .agg(
            F.count("*").alias("trading_days"),
            F.max("trade_date").alias("last_date"),
            F.max_by("cumulative_pnl", "trade_date").alias("cumulative_pnl"),
            F.max("running_max").alias("running_max"),
            F.max_by("drawdown", "trade_date").alias("drawdown"),
            F.min("drawdown").alias("max_drawdown"),
            lowest("trade_date", "drawdown", "trade_date").alias("max_drawdown_date"),
        )
    )


def find_drawdown_episodes(daily_totals: DataFrame) -> DataFrame:
    """Return one row per run of consecutive days in drawdown, with trough and recovery dates."""
    below_peak = F.col("drawdown") < 0
    last_peak_date = F.max(F.when(~below_peak, F.col("trade_date"))).over(
        cumulative_window("simulation")
    )
    next_date = F.lead("trade_date").over(date_window("simulation"))
    return (
        compute_drawdown_series(daily_totals)
        .withColumns({"peak_date": last_peak_date, "next_date": next_date})
        .where(below_peak)
        .groupBy("simulation", "peak_date")
        .agg(
            F.min("trade_date").alias("start_date"),
            lowest("trade_date", "drawdown", "trade_date").alias("trough_date"),
            F.max_by("next_date", "trade_date").alias("recovery_date"),
            F.min("drawdown").alias("depth"),
            F.count("*").alias("days_under"),
        )
    )


def compute_rolling_risk(daily_totals: DataFrame, window_days: int = 30) -> DataFrame:
    """Compute rolling P&L, volatility, Sharpe ratio and win rate for each simulation.

    The window covers the trailing ``window_days`` daily totals.
    """
    window = rolling_window(window_days, "simulation")
    pnl = F.col("total_pnl")
    return (
        daily_totals.select(
            *DAY_KEY,
            F.count(pnl).over(window).cast("int").alias("window_days"),
            F.sum(pnl).over(window).alias("rolling_pnl"),
            deviation(pnl, window).alias("volatility"),
            F.count(F.when(pnl > 0, 1)).over(window).alias("win_days"),
        )
        .withColumns(
            {
                "sharpe_ratio": sharpe_ratio(
                    F.col("rolling_pnl") / F.col("window_days"), "volatility"
                ),
                "win_rate": percent("win_days", "window_days"),
            }
        )
        .drop("win_days")
    )


def compute_tail_risk(
    daily_totals: DataFrame, confidence_levels: Sequence[int] = (95, 99)
) -> DataFrame:
    """Compute historical value at risk and expected shortfall at each confidence level (percent).

    The tail is the worst ``100 - confidence`` percent of days, with a minimum of one day. Value at
    risk is the highest P&L in the tail and expected shortfall is its mean. Losses are negative.
    """
    tail_days = F.ceil(F.col("trading_days") * (100 - F.col("confidence")) / 100)
    tail_mean = F.aggregate("tail", F.lit(0.0), lambda acc, pnl: acc + pnl) / F.col(
        "tail_days"
    )
    return (
        daily_totals.groupBy("simulation")
        .agg(
            F.count("*").alias("trading_days"),
            F.sort_array(F.collect_list("total_pnl")).alias("worst_first"),
        )
        .withColumn("confidence", F.explode(F.lit(list(confidence_levels))))
        .withColumn("tail_days", tail_days)
        .withColumn("tail", F.slice("worst_first", 1, F.col("tail_days").cast("int")))
        .select(
            "simulation",
            "confidence",
            "trading_days",
            "tail_days",
            F.array_max("tail").alias("value_at_risk"),
            F.least(tail_mean, F.array_max("tail")).alias("expected_shortfall"),
        )
    )


def compute_sector_risk_contribution(sector_pnl: DataFrame) -> DataFrame:
    """Decompose each simulation's volatility by each sector's covariance with total P&L.

    The total's deviations from its mean sum to 0, so the covariance does not need the sector mean,
    and days on which a sector has no positions contribute nothing.
    """
    simulation_window = Window.partitionBy("simulation")
    daily_stats = (
        sector_pnl.repartition("simulation")
        .groupBy(DAY_KEY)
        .agg(
            total("total_pnl").alias("day_pnl"),
            F.collect_list(F.struct("sector", "total_pnl")).alias("sectors"),
        )
        .withColumns(
            {
                "surprise": F.col("day_pnl") - F.avg("day_pnl").over(simulation_window),
                "volatility": deviation("day_pnl", simulation_window),
                "freedom": F.count("*").over(simulation_window) - 1,
            }
        )
    )
    covariance = F.try_divide(
        F.sum(F.col("total_pnl") * F.col("surprise")), F.max("freedom")
    )
    contribution = F.try_divide(covariance, F.max("volatility"))
    return (
        daily_stats.select(
            "simulation", "surprise", "volatility", "freedom", F.inline("sectors")
        )
        .groupBy("simulation", "sector")
        .agg(
            contribution.alias("risk_contribution"),
            percent(contribution, F.max("volatility")).alias("risk_pct"),
        )
    )
