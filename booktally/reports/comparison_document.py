"""Render comparison reports for the whole history or for a single year."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from booktally.functions.text import decimal, money, percentage, plain, sentence
from booktally.operators.comparison import SCOPE_KEY
from booktally.operators.taxonomy import LEVELS
from booktally.reports.comparison_facts import ComparisonInsights, ComparisonResults
from booktally.reports.layout import (
    Section,
    as_files,
    bullets,
    grid,
    render,
    statements,
    table,
)
from booktally.scaling.ranking import with_distributed_row_number
from booktally.scope import ALL_TIME

REPORT_STEM = "comparison_report"
# Titles of the group matrices, keyed by (level, metric).
MATRIX_TITLES = {
    (level, metric): f"{label} by {level} and simulation"
    for level in LEVELS
    for metric, label in {"total_pnl": "P&L", "sharpe_ratio": "Sharpe ratio"}.items()
}
# Objective labels, keyed by the metric used to pick the best member.
OBJECTIVES = {
    "sharpe_ratio": "Highest Sharpe ratio",
    "total_pnl": "Highest P&L",
    "win_rate": "Highest win rate",
    "volatility": "Lowest volatility",
    "max_drawdown": "Shallowest drawdown",
    "composite_score": "Best composite score",
}


def render_comparison_documents(
    results: ComparisonResults,
    insights: ComparisonInsights,
    pairs_per_file: int | None = None,
) -> DataFrame:
    """Render the Markdown and HTML report fragments for every comparison and period.

    By default, a report is a single file listing every pair. With ``pairs_per_file``, longer pair
    tables are paginated into files numbered by ``part``, so no single task writes a whole table.
    """
    differences = _rank_and_paginate_pairs(
        insights.pairwise_differences, "difference", pairs_per_file
    )
    correlations = _rank_and_paginate_pairs(
        results.correlations, "correlation", pairs_per_file
    )
    keys = [*SCOPE_KEY, "part"]
    extra_parts = (
        differences.select(keys)
        .union(correlations.select(keys))
        .where("part > 1")
        .distinct()
    )
    sections = [
        _build_insights_section(insights),
        _build_recommendations_section(insights),
        _build_objectives_section(insights),
        _build_standings_section(results.standings),
        _build_risk_leaders_section(insights.risk_leaders),
        _build_differences_section(differences),
        _build_correlations_section(correlations),
        _build_continuation_section(extra_parts),
    ]
    for level in LEVELS:
        level_filter = F.col("group_level") == level
        sections += [
            _build_divergences_section(
                insights.top_divergences.where(level_filter), level
            ),
            _build_top_sharpe_section(
                insights.sharpe_extremes.where(level_filter), level
            ),
            _build_matrix_section(
                results.cells, level, "total_pnl", money("total_pnl")
            ),
            _build_matrix_section(
                results.cells, level, "sharpe_ratio", decimal("sharpe_ratio", 3)
            ),
        ]
    period = F.when(F.col("period") == ALL_TIME, "whole history").otherwise(
        F.col("period")
    )
    title = sentence("Comparison %s, %s", "comparison_id", period)
    title = F.concat_ws(", part ", title, F.when(F.col("part") > 1, plain("part")))
    files = (
        _with_default_part(insights.strategy_selection).select(keys).union(extra_parts)
    )
    sections = [
        replace(section, parts=list(map(_with_default_part, section.parts)))
        for section in sections
    ]
    return as_files(
        render(files.withColumn("title", title), keys, sections),
        _build_file_stem(F.col("part")),
    )


def extract_part_number() -> Column:
    """Extract the 1-based report ``part`` number from a document's ``file_name``."""
    part_number = F.regexp_extract("file_name", r"_(\d+)\.", 1).try_cast("int")
    return F.coalesce(part_number, F.lit(1)).alias("part")


def _build_file_stem(part: Column) -> Column:
    return F.concat_ws("_", F.lit(REPORT_STEM), F.when(part > 1, plain(part)))


def _with_default_part(rows: DataFrame) -> DataFrame:
    """Add a ``part`` column set to 1 if the column is missing."""
    return rows if "part" in rows.columns else rows.withColumn("part", F.lit(1))


def _build_insights_section(insights: ComparisonInsights) -> Section:
    selection = insights.strategy_selection
    is_single_member = F.col("members_present") == 1
    return bullets(
        "Insights",
        statements(
            selection.where(is_single_member),
            sentence(
                "Only %s traded in this period; its P&L is %s.",
                "best_simulation",
                money("best_pnl"),
            ),
        ),
        statements(
            selection.where(~is_single_member),
            sentence("Highest P&L: %s with %s", "best_simulation", money("best_pnl")),
            sentence(
                "Lowest P&L: %s with %s, which is %s less",
                "worst_simulation",
                money("worst_pnl"),
                money("pnl_range"),
            ),
            sentence("Highest Sharpe ratio: %s", "sharpe_leader"),
            sentence("Lowest volatility: %s", "steadiest"),
        ),
        statements(
            insights.correlation_summary,
            sentence(
                "The strategies are %s: their mean correlation is %s.",
                "verdict",
                decimal("avg_correlation", 3),
            ),
        ),
    )


def _build_recommendations_section(insights: ComparisonInsights) -> Section:
    multi_member = insights.strategy_selection.where(F.col("members_present") > 1)
    recommended = insights.composite_scores.where("recommended").join(
        multi_member, SCOPE_KEY, "left_semi"
    )
    widest_spreads = insights.group_spreads.where(
        (F.col("metric") == "total_pnl") & (F.col("spread_rank") == 1)
    )
    leaders = insights.risk_leaders.where(F.col("best_value") != F.col("worst_value"))
    return bullets(
        "Recommendations",
        statements(
            multi_member,
            sentence("For the most P&L, choose %s.", "best_simulation"),
            F.when(
                F.col("leaders_differ"),
                sentence(
                    "For the most P&L per unit of risk, choose %s instead.",
                    "sharpe_leader",
                ),
            ),
            F.when(
                F.col("pnl_range") > 0,
                sentence("Review why %s fell behind.", "worst_simulation"),
            ),
        ),
        statements(
            leaders.where(F.col("metric") == "win_rate"),
            sentence(
                "For the most winning days, choose %s (%s).",
                "best_simulation",
                percentage("best_value"),
            ),
        ),
        statements(
            leaders.where(F.col("metric") == "max_drawdown"),
            sentence(
                "For the shallowest drawdown, choose %s (%s).",
                "best_simulation",
                money("best_value"),
            ),
        ),
        statements(
            recommended,
            sentence(
                "The best balance of return and risk is %s, scoring %s of 100.",
                "simulation",
                decimal("composite_score"),
            ),
        ),
        statements(
            widest_spreads,
            sentence(
                "In a blend, give the %s %s to %s: the choice matters most there.",
                "group_level",
                "group_label",
                "best_simulation",
            ),
            order=["group_level"],
        ),
        statements(
            insights.correlation_summary.where(F.col("verdict") == "divergent"),
            sentence(
                "The pair that diversifies best is %s, with a correlation of %s.",
                "lowest_pair",
                decimal("lowest_correlation", 3),
            ),
        ),
    )


def _build_standings_section(standings: DataFrame) -> Section:
    return table(
        "P&L and risk",
        standings,
        {
            "Simulation": plain("simulation"),
            "Total P&L": money("total_pnl"),
            "Average day": money("avg_daily_return"),
            "Volatility": money("volatility"),
            "Daily Sharpe": decimal("sharpe_ratio", 3),
            "Deepest drawdown": money("max_drawdown"),
            "Win rate": percentage("win_rate"),
        },
        ["list_order"],
    )


def _build_objectives_section(insights: ComparisonInsights) -> Section:
    best_by_risk = insights.risk_leaders.select(
        *SCOPE_KEY, "metric", "best_simulation", "best_value"
    )
    best_by_pnl = insights.strategy_selection.select(
        *SCOPE_KEY, F.lit("total_pnl"), "best_simulation", "best_pnl"
    )
    best_by_score = insights.composite_scores.where("recommended").select(
        *SCOPE_KEY, F.lit("composite_score"), "simulation", "composite_score"
    )
    position = F.array_position(F.lit(list(OBJECTIVES)), F.col("metric")).cast("int")
    return table(
        "Best member for each objective",
        best_by_risk.union(best_by_pnl)
        .union(best_by_score)
        .withColumn("number", position)
        .where("number > 0"),
        {
            "Objective": F.get(F.lit(list(OBJECTIVES.values())), F.col("number") - 1),
            "Member": plain("best_simulation"),
            "Value": _format_metric("best_value"),
        },
        ["number"],
    )


def _format_metric(value_col: str) -> Column:
    """Format ``value_col`` according to the row's ``metric``."""
    metric = F.col("metric")
    return (
        F.when(metric == "sharpe_ratio", decimal(value_col, 3))
        .when(metric == "win_rate", percentage(value_col))
        .when(metric == "composite_score", decimal(value_col))
        .otherwise(money(value_col))
    )


def _build_risk_leaders_section(leaders: DataFrame) -> Section:
    return table(
        "Best and worst on each measure of risk",
        leaders,
        {
            "Measure": F.replace(F.col("metric"), F.lit("_"), F.lit(" ")),
            "Best": plain("best_simulation"),
            "Best value": _format_metric("best_value"),
            "Worst": plain("worst_simulation"),
            "Worst value": _format_metric("worst_value"),
        },
        ["metric"],
    )


def _rank_and_paginate_pairs(
    pairs: DataFrame, metric_col: str, pairs_per_file: int | None
) -> DataFrame:
    order_by = [F.abs(metric_col).desc_nulls_last(), "list_order_a", "list_order_b"]
    ranked = with_distributed_row_number(pairs, SCOPE_KEY, order_by, "pair_rank")
    part = F.ceil(F.col("pair_rank") / pairs_per_file) if pairs_per_file else F.lit(1)
    return ranked.withColumn("part", part)


def _build_continuation_section(extra_parts: DataFrame) -> Section:
    return bullets(
        "More pairs",
        statements(
            extra_parts.withColumn("part", F.col("part") - 1),
            sentence(
                "The tables of pairs go on in %s.", _build_file_stem(F.col("part") + 1)
            ),
        ),
    )


def _build_differences_section(differences: DataFrame) -> Section:
    return table(
        "Largest differences in total P&L",
        differences,
        {
            "Pair": plain("pair_label"),
            "Difference": money("difference"),
            "Relative": percentage("percentage"),
        },
        ["pair_rank"],
    )


def _build_correlations_section(correlations: DataFrame) -> Section:
    return table(
        "Strongest correlations of daily P&L",
        correlations,
        {
            "Pair": plain("pair_label"),
            "Correlation": decimal("correlation", 3),
            "Strength": plain("strength"),
            "Common days": decimal("common_days"),
        },
        ["pair_rank"],
    )


def _build_divergences_section(divergences: DataFrame, level: str) -> Section:
    is_pnl = F.col("metric") == "total_pnl"
    gap_text = F.when(
        is_pnl, sentence("%s of P&L", money("largest_difference"))
    ).otherwise(sentence("%s in Sharpe ratio", decimal("largest_difference", 3)))
    return bullets(
        f"Widest gaps by {level}",
        statements(
            divergences.where(F.col("largest_difference") > 0).withColumn(
                "is_ratio", ~is_pnl
            ),
            sentence(
                "%s: %s leads %s by %s",
                "group_label",
                "best_simulation",
                "worst_simulation",
                gap_text,
            ),
            order=["is_ratio", "spread_rank"],
        ),
    )


def _build_top_sharpe_section(extremes: DataFrame, level: str) -> Section:
    return table(
        f"Highest Sharpe ratios by {level}",
        extremes.where(F.col("list_name") == "top"),
        {
            level.capitalize(): plain("group_label"),
            "Simulation": plain("simulation"),
            "Annualised Sharpe": decimal("sharpe_ratio", 3),
        },
        ["list_rank"],
    )


def _build_matrix_section(
    cells: DataFrame, level: str, metric: str, cell_text: Column
) -> Section:
    """Build a pivot table with one row per group and one column per member."""
    grid_cells = cells.where(F.col("group_level") == level).select(
        *SCOPE_KEY,
        F.col("group_label").alias("row_name"),
        F.col("simulation").alias("column_name"),
        F.col("list_order").alias("column_order"),
        cell_text.alias("text"),
    )
    return grid(MATRIX_TITLES[level, metric], grid_cells, SCOPE_KEY, level.capitalize())
