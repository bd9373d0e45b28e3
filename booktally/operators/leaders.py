"""Rank and select simulations. Within a comparison, the lowest ``list_order`` breaks ties."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from booktally.functions.numbers import round_for_comparison
from booktally.functions.statistics import argmax, lowest
from booktally.operators import comparison
from booktally.operators.comparison import MEMBER_KEY, SCOPE_KEY
from booktally.operators.risk import RISK_METRICS
from booktally.scaling.execution import materialize
from booktally.scaling.joins import fan_out_join, lookup_join
from booktally.scaling.ranking import with_distributed_row_number

# Maps each ranking criterion's short name to its metric column.
RANKING_CRITERIA = {
    "pnl": "total_pnl",
    "sharpe": "sharpe_ratio",
    "volatility": "volatility",
    "win_rate": "win_rate",
    "drawdown": "max_drawdown",
}


def merit(metric: str) -> Column:
    """Orient a metric so higher is better. Drawdowns are negative, so only volatility is negated."""
    return round_for_comparison(-F.col(metric) if metric == "volatility" else metric)


def strategy_selection(standings: DataFrame) -> DataFrame:
    """Find each comparison's members with best and worst P&L, top Sharpe and lowest volatility."""
    return (
        standings.groupBy(SCOPE_KEY)
        .agg(
            F.count("*").alias("members_present"),
            argmax("simulation", "total_pnl", "list_order").alias("best_simulation"),
            F.max("total_pnl").alias("best_pnl"),
            lowest("simulation", "total_pnl", "list_order").alias("worst_simulation"),
            F.min("total_pnl").alias("worst_pnl"),
            (F.max("total_pnl") - F.min("total_pnl")).alias("pnl_range"),
            F.avg("total_pnl").alias("avg_pnl"),
            argmax("simulation", "sharpe_ratio", "list_order").alias("sharpe_leader"),
            lowest("simulation", "volatility", "list_order").alias("steadiest"),
        )
        .withColumn(
            "leaders_differ",
            F.coalesce(
                F.col("sharpe_leader") != F.col("best_simulation"), F.lit(False)
            ),
        )
    )


def with_leader_changes(yearly_selection: DataFrame) -> DataFrame:
    """Flag whether the P&L leader changed from the previous year; null for the first year."""
    previous_leader = F.lag("best_simulation").over(
        Window.partitionBy("comparison_id").orderBy(F.col("period").cast("int"))
    )
    return yearly_selection.withColumn(
        "leader_changed", F.col("best_simulation") != previous_leader
    )


def risk_leaders(standings: DataFrame) -> DataFrame:
    """Find the members with the max and min of each risk metric, and label them best or worst.

    Best is the lowest volatility, the shallowest drawdown, and otherwise the highest value.
    """
    extremes = (
        standings.select(
            *MEMBER_KEY,
            *(round_for_comparison(name).alias(name) for name in RISK_METRICS),
        )
        .unpivot(MEMBER_KEY, RISK_METRICS, "metric", "value")
        .where(F.col("value").isNotNull())
        .groupBy(*SCOPE_KEY, "metric")
        .agg(
            argmax("simulation", "value", "list_order").alias("max_simulation"),
            F.max("value").alias("max_value"),
            lowest("simulation", "value", "list_order").alias("min_simulation"),
            F.min("value").alias("min_value"),
        )
    )

    def select_by_metric(default_col: str, volatility_col: str) -> Column:
        is_volatility = F.col("metric") == "volatility"
        return F.when(is_volatility, F.col(volatility_col)).otherwise(
            F.col(default_col)
        )

    return extremes.withColumns(
        {
            "best_simulation": select_by_metric("max_simulation", "min_simulation"),
            "best_value": select_by_metric("max_value", "min_value"),
            "worst_simulation": select_by_metric("min_simulation", "max_simulation"),
            "worst_value": select_by_metric("min_value", "max_value"),
        }
    )


def composite_scores(
    standings: DataFrame, weights: Mapping[str, float] | None = None
) -> DataFrame:
    """Score each member from 0 to 100 on ``RANKING_CRITERIA`` and recommend the top scorer.

    Each criterion is min-max scaled within the comparison: the worst member gets 0 and the best 100.
    If all members tie, they all get 100. A member with a single day has no meaningful Sharpe ratio,
    volatility or drawdown and scores 0 on those. ``weights`` by criterion default to equal.
    """
    weights = dict(weights or dict.fromkeys(RANKING_CRITERIA, 1.0))
    if (
        set(weights) - set(RANKING_CRITERIA)
        or min(weights.values()) < 0
        or not any(weights.values())
    ):
        raise ValueError(
            f"Weights must be for {list(RANKING_CRITERIA)}, not negative, and not all 0."
        )
    masked_standings = standings.withColumn(
        "max_drawdown", F.when(F.col("volatility").isNotNull(), F.col("max_drawdown"))
    )
    criterion_values = masked_standings.select(
        *MEMBER_KEY,
        *(merit(RANKING_CRITERIA[name]).alias(name) for name in RANKING_CRITERIA),
    )
    bounds = criterion_values.groupBy(SCOPE_KEY).agg(
        *(F.min(name).alias(f"{name}_low") for name in RANKING_CRITERIA),
        *(F.max(name).alias(f"{name}_high") for name in RANKING_CRITERIA),
    )

    def min_max_scale(name: str) -> Column:
        value = F.col(name)
        low = F.col(f"{name}_low")
        high = F.col(f"{name}_high")
        scaled = F.when(value == high, 1.0).otherwise(
            F.try_divide(value - low, high - low)
        )
        return F.coalesce(scaled * 100, F.lit(0.0)).alias(f"{name}_score")

    weighted_sum = sum(
        F.col(f"{name}_score") * weight for name, weight in weights.items()
    )
    scores = (
        lookup_join(criterion_values, bounds, SCOPE_KEY, spread_by=["simulation"])
        .select(*MEMBER_KEY, *map(min_max_scale, RANKING_CRITERIA))
        .withColumn("composite_score", weighted_sum / sum(weights.values()))
    )
    winners = scores.groupBy(SCOPE_KEY).agg(
        argmax("simulation", "composite_score", "list_order").alias("winner")
    )
    return (
        lookup_join(scores, winners, SCOPE_KEY, spread_by=["simulation"])
        .withColumn("recommended", F.col("simulation") == F.col("winner"))
        .drop("winner")
    )


def build_leaderboard(metrics: DataFrame) -> DataFrame:
    """Rank all simulations on each of ``RANKING_CRITERIA``, nulls last, breaking ties by name."""
    criterion_values = materialize(
        metrics.select(
            "simulation",
            "total_pnl",
            *(merit(RANKING_CRITERIA[name]).alias(name) for name in RANKING_CRITERIA),
        )
    ).unpivot(["simulation", "total_pnl"], list(RANKING_CRITERIA), "criterion", "merit")
    rank_aggs = [
        F.max(F.when(F.col("criterion") == name, F.col("place"))).alias(f"{name}_rank")
        for name in RANKING_CRITERIA
    ]
    return (
        with_distributed_row_number(
            criterion_values,
            ["criterion"],
            [F.desc_nulls_last("merit"), "simulation"],
            "place",
        )
        .groupBy("simulation", "total_pnl")
        .agg(*rank_aggs)
    )


def backtest_walk_forward_blend(
    comparisons: DataFrame, yearly_sector_pnl: DataFrame
) -> DataFrame:
    """Backtest allocating each sector to the member with its highest P&L in the prior year.

    ``baseline_pnl`` is the first member's P&L in the sector. A year's own P&L is never used in that
    year's selection, which avoids look-ahead bias.
    """
    yearly_pnl = materialize(yearly_sector_pnl)
    members = materialize(comparison.members(comparisons, yearly_pnl))
    baselines = members.groupBy("comparison_id").agg(
        F.min("list_order").alias("baseline_order")
    )
    entries = lookup_join(
        members, baselines, ["comparison_id"], spread_by=["simulation"]
    )
    lagged_pnl = yearly_pnl.withColumnRenamed("total_pnl", "prior_pnl").withColumn(
        "trade_year", F.col("trade_year") + 1
    )
    current_and_prior_pnl = (
        yearly_pnl.unionByName(lagged_pnl, allowMissingColumns=True)
        .groupBy("simulation", "trade_year", "sector")
        .agg(
            F.max("prior_pnl").alias("prior_pnl"), F.max("total_pnl").alias("total_pnl")
        )
    )
    current_pnl = F.coalesce("total_pnl", F.lit(0.0))
    candidate = F.struct(
        F.col("simulation").alias("chosen_simulation"),
        "prior_pnl",
        current_pnl.alias("blend_pnl"),
    )
    is_baseline = F.col("list_order") == F.col("baseline_order")
    year_key = ["comparison_id", "trade_year"]
    return (
        fan_out_join(
            entries, current_and_prior_pnl, ["simulation"], spread_by=["comparison_id"]
        )
        .groupBy(*year_key, "sector")
        .agg(
            argmax(candidate, "prior_pnl", "list_order").alias("choice"),
            F.sum(F.when(is_baseline, current_pnl).otherwise(0.0)).alias(
                "baseline_pnl"
            ),
            F.count("total_pnl").alias("traders"),
        )
        .withColumn(
            "year_traded", F.max("traders").over(Window.partitionBy(year_key)) > 0
        )
        .where(F.col("year_traded") & F.col("choice").isNotNull())
        .select(*year_key, "sector", "choice.*", "baseline_pnl")
    )
