"""Resolve comparison membership and compute P&L differences between members.

Metrics are computed once per simulation, however many comparisons include it, and then joined to
the comparisons. Every result is keyed by ``SCOPE_KEY``: the comparison and the period.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from booktally.functions.numbers import difference, percent
from booktally.operators.risk import risk_metrics
from booktally.scaling.execution import materialize
from booktally.scaling.joins import lookup_join
from booktally.scaling.tiles import generate_ordered_pairs

SCOPE_KEY = ["comparison_id", "period"]
MEMBER_KEY = [*SCOPE_KEY, "simulation", "list_order"]


def deduplicate_entries(comparisons: DataFrame) -> DataFrame:
    """Deduplicate simulations within each comparison, keeping the lowest ``list_order``."""
    return comparisons.groupBy("comparison_id", "simulation").agg(
        F.min("list_order").alias("list_order")
    )


def members(comparisons: DataFrame, available_simulations: DataFrame) -> DataFrame:
    """Return the entries that have data, for comparisons with at least two such entries.

    ``available_simulations`` has one or a few rows per simulation with any data in its history.
    """
    valid_entries = join_metrics(
        deduplicate_entries(comparisons),
        available_simulations.select("simulation"),
        "left_semi",
    )
    valid_comparisons = (
        valid_entries.groupBy("comparison_id").count().where(F.col("count") >= 2)
    )
    return lookup_join(
        valid_entries,
        valid_comparisons,
        ["comparison_id"],
        "left_semi",
        spread_by=["simulation"],
    )


def join_metrics(
    entries: DataFrame, metrics: DataFrame, how: str = "inner"
) -> DataFrame:
    """Join comparison entries to a table with a few rows per simulation."""
    return lookup_join(
        entries, metrics, ["simulation"], how, spread_by=["comparison_id"]
    )


def join_member_metrics(comparisons: DataFrame, metrics: DataFrame) -> DataFrame:
    """Join comparison members to ``metrics``, whose periods must cover the full history."""
    metrics = materialize(metrics)
    return materialize(join_metrics(members(comparisons, metrics), metrics))


def validate_entries(
    comparisons: DataFrame, available_simulations: DataFrame
) -> DataFrame:
    """Return each comparison entry with its exclusion ``reason``, which is null for members.

    The possible reasons are ``no_results`` and ``too_few_members``.
    """
    result_flags = available_simulations.select(
        "simulation", F.lit(True).alias("has_results")
    ).distinct()
    entries = join_metrics(deduplicate_entries(comparisons), result_flags, "left")
    valid_counts = entries.groupBy("comparison_id").agg(
        F.count("has_results").alias("usable")
    )
    reason = F.when(F.col("has_results").isNull(), "no_results").when(
        F.col("usable") < 2, "too_few_members"
    )
    entries_with_counts = lookup_join(
        entries, valid_counts, ["comparison_id"], spread_by=["simulation"]
    )
    return entries_with_counts.select(
        "comparison_id", "simulation", "list_order", reason.alias("reason")
    )


def standings(comparisons: DataFrame, period_totals: DataFrame) -> DataFrame:
    """Return P&L and risk metrics per comparison, period and member that traded in that period."""
    return join_member_metrics(comparisons, risk_metrics(period_totals, ["period"]))


def baseline_differences(standings: DataFrame) -> DataFrame:
    """Add the period's first member as ``baseline``, and each other member's P&L difference."""
    baselines = standings.groupBy(SCOPE_KEY).agg(
        F.min_by("simulation", "list_order").alias("baseline"),
        F.min_by("total_pnl", "list_order").alias("baseline_pnl"),
    )
    is_not_baseline = F.col("simulation") != F.col("baseline")
    return (
        lookup_join(standings, baselines, SCOPE_KEY, spread_by=["simulation"])
        .withColumn(
            "pnl_diff", F.when(is_not_baseline, difference("total_pnl", "baseline_pnl"))
        )
        .withColumn("pnl_pct_diff", percent("pnl_diff", F.abs("baseline_pnl")))
        .drop("baseline_pnl")
    )


def build_baseline_metrics(differences: DataFrame) -> DataFrame:
    """Unpivot differences into ``pnl_diff_<member>_vs_<baseline>`` and ``pnl_pct_diff_...`` rows."""
    metric_name = F.concat_ws("_", "measure", "simulation", F.lit("vs"), "baseline")
    return (
        differences.where(F.col("simulation") != F.col("baseline"))
        .unpivot(
            [*SCOPE_KEY, "simulation", "baseline"],
            ["pnl_diff", "pnl_pct_diff"],
            "measure",
            "metric_value",
        )
        .select(*SCOPE_KEY, metric_name.alias("metric"), "metric_value")
    )


def pairwise_differences(standings: DataFrame) -> DataFrame:
    """Compute the P&L difference for each member pair: later minus earlier in ``list_order``."""
    pnl_diff = difference("total_pnl_b", "total_pnl_a")
    return generate_ordered_pairs(
        standings.select(*MEMBER_KEY, "total_pnl"), SCOPE_KEY, "list_order"
    ).withColumns(
        {
            "pair_label": F.concat_ws(" vs ", "simulation_b", "simulation_a"),
            "difference": pnl_diff,
            "percentage": percent(pnl_diff, F.abs("total_pnl_a")),
        }
    )


def pair_with_baseline(entries: DataFrame) -> DataFrame:
    """Use each comparison's first entry as the ``baseline`` and pair every other entry with it."""
    baselines = entries.groupBy("comparison_id").agg(
        F.min_by("simulation", "list_order").alias("baseline")
    )
    return (
        lookup_join(entries, baselines, ["comparison_id"], spread_by=["simulation"])
        .where(F.col("simulation") != F.col("baseline"))
        .select("comparison_id", "simulation", "baseline")
    )
