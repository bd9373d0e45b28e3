"""Decompose a member's P&L difference from its baseline into allocation and selection effects.

Follows Brinson, Hood and Beebower (1986), applied daily and in currency amounts instead of weights.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from booktally.functions.numbers import round_for_comparison, exposure, total
from booktally.operators import comparison
from booktally.operators.attribution import DAY_KEY, total_pnl
from booktally.operators.mapping import IndustryMapping, apply_row_weight
from booktally.scaling.execution import materialize
from booktally.scaling.joins import fan_out_join, lookup_join
from booktally.scaling.sizes import prevent_broadcast

_PAIR_KEY = ["simulation", "baseline"]


def build_sector_books(positions: DataFrame, mapping: IndustryMapping) -> DataFrame:
    """Build a ``sectors`` map of matched P&L and gross exposure per simulation and date."""
    gross_exposure = total(apply_row_weight(F.abs(exposure()))).alias("gross")
    sector_totals = (
        mapping.tag(positions, ["sector"])
        .groupBy(*DAY_KEY, "sector")
        .agg(total_pnl(), gross_exposure)
    )
    entries = F.collect_list(F.struct("sector", F.struct("total_pnl", "gross")))
    return sector_totals.groupBy(DAY_KEY).agg(
        F.map_from_entries(entries).alias("sectors")
    )


def compute_gap_effects(sector_books: DataFrame, comparisons: DataFrame) -> DataFrame:
    """Compute each member's ``pnl_gap`` to the baseline by sector, on dates where both have data.

    ``allocation_effect`` is the member's excess exposure times the baseline's return, which is 0
    where the baseline has no exposure. ``selection_effect`` is the remainder.

    Each distinct pair is computed once, however many comparisons include it. Baseline rows are never
    replicated: member rows are joined to them on baseline and date, which avoids skew when many
    members share a baseline.
    """
    sector_books = materialize(sector_books)
    members = comparison.members(
        comparisons, sector_books.select("simulation").distinct()
    )
    entries = materialize(comparison.pair_with_baseline(members))
    distinct_pairs = entries.select(_PAIR_KEY).distinct()
    member_books = fan_out_join(
        distinct_pairs, sector_books, ["simulation"], spread_by=["baseline"]
    )
    baseline_books = prevent_broadcast(sector_books).toDF(
        "baseline", "trade_date", "of_baseline"
    )
    effects = (
        member_books.join(baseline_books, ["baseline", "trade_date"])
        .select(
            *_PAIR_KEY,
            F.explode(F.map_zip_with("sectors", "of_baseline", _compute_daily_effects)),
        )
        .groupBy(*_PAIR_KEY, F.col("key").alias("sector"))
        .agg(
            F.sum("value.gap").alias("gap"),
            F.sum("value.allocation").alias("allocation"),
        )
    )
    return lookup_join(
        entries, materialize(effects), _PAIR_KEY, spread_by=["comparison_id"]
    ).select(
        *("comparison_id", "simulation", "sector", "baseline"),
        round_for_comparison("gap").alias("pnl_gap"),
        round_for_comparison("allocation").alias("allocation_effect"),
        round_for_comparison(F.col("gap") - F.col("allocation")).alias(
            "selection_effect"
        ),
    )


def _compute_daily_effects(_sector: Column, own: Column, baseline: Column) -> Column:
    """Compute one sector's daily P&L gap and allocation effect. A side without the sector is null."""

    def diff_from_baseline(field: str) -> Column:
        return F.coalesce(own[field], F.lit(0.0)) - F.coalesce(
            baseline[field], F.lit(0.0)
        )

    baseline_return = F.coalesce(
        F.try_divide(baseline["total_pnl"], baseline["gross"]), F.lit(0.0)
    )
    return F.struct(
        diff_from_baseline("total_pnl").alias("gap"),
        (diff_from_baseline("gross") * baseline_return).alias("allocation"),
    )
