"""Daily P&L attribution by simulation and group, and the summaries derived from it."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from booktally.functions.dates import rolling_window, cumulative_window, trade_month
from booktally.functions.numbers import (
    round_for_comparison,
    exposure,
    percent,
    percent_or_zero,
    total,
)
from booktally.functions.statistics import (
    annualised_sharpe_ratio,
    deviation,
    argmax,
    lowest,
)
from booktally.operators.mapping import (
    IndustryMapping,
    explode_levels,
    match_symbols,
    apply_row_weight,
)
from booktally.scaling.sizes import estimate_in_memory_partition_count

DAY_KEY = ["simulation", "trade_date"]
LEVEL_KEY = ["simulation", "group_level"]
GROUP_KEY = [*LEVEL_KEY, "group_label"]

# Rolling P&L window sizes, counted in days on which the group has positions.
ROLLING_DAYS = (7, 30)

# Including the month in the grouping key lets Spark reuse the month partitioning without a shuffle.
_DATE_COLUMNS = ["trade_date", "trade_month"]


def total_pnl() -> Column:
    """Return an aggregate expression for the weighted sum of P&L."""
    return total(apply_row_weight("pl")).alias("total_pnl")


def daily_totals(positions: DataFrame, industry: DataFrame) -> DataFrame:
    """Compute ``total_pnl`` per simulation and date for positions that match the mapping."""
    return match_symbols(positions, industry).groupBy(DAY_KEY).agg(total_pnl())


def compute_daily_totals_from_groups(daily_group_pnl: DataFrame) -> DataFrame:
    """Roll up daily group P&L into the same result as ``daily_totals``."""
    sector_pnl = daily_group_pnl.where(F.col("group_level") == "sector")
    return sector_pnl.groupBy(DAY_KEY).agg(total("total_pnl").alias("total_pnl"))


def group_pnl(positions: DataFrame, mapping: IndustryMapping) -> DataFrame:
    """Compute ``total_pnl`` per group and date."""
    daily_pnl = mapping.aggregate_by_group(
        _repartition_by_month(positions), _DATE_COLUMNS, [total_pnl()]
    )
    return daily_pnl.drop("trade_month")


def group_pnl_with_unmatched(
    positions: DataFrame, mapping: IndustryMapping
) -> DataFrame:
    """Compute ``group_pnl``, including unmatched positions under a null label at each level."""
    labelled_positions = explode_levels(
        mapping.tag(_repartition_by_month(positions), keep_unmatched=True)
    )
    return (
        labelled_positions.groupBy(*GROUP_KEY, *_DATE_COLUMNS)
        .agg(total_pnl())
        .drop("trade_month")
    )


def compute_sector_pnl(positions: DataFrame, mapping: IndustryMapping) -> DataFrame:
    """Compute ``total_pnl`` per simulation, date and ``sector``."""
    return (
        mapping.tag(positions, ["sector"]).groupBy(*DAY_KEY, "sector").agg(total_pnl())
    )


def group_days(
    positions: DataFrame, mapping: IndustryMapping, partitions: int | None = None
) -> DataFrame:
    """Compute P&L, quantity, symbol count, mean prices and net exposure per group and date.

    Few rows share a symbol and date, so pre-aggregating before the shuffle gains nothing. A single
    shuffle by simulation and month serves both the symbol-level and group-level aggregations. If
    ``partitions`` is set, rows are partitioned by simulation only, so each one must be small.
    """
    symbol_days = _aggregate_symbol_days(_repartition_by_month(positions, partitions))
    daily_metrics = mapping.aggregate_by_group(
        symbol_days, _DATE_COLUMNS, _build_daily_aggregates()
    )
    return daily_metrics.drop("trade_month").withColumn("pnl_pct", pnl_pct())


def compute_group_days_from_enriched(
    enriched_positions: DataFrame, partitions: int | None = None
) -> DataFrame:
    """Compute ``group_days`` from positions that are already joined to the mapping."""
    exploded = explode_levels(
        _repartition_by_month(
            enriched_positions.where(F.col("sector").isNotNull()), partitions
        )
    )
    symbol_days = _aggregate_symbol_days(
        exploded, "group_level", "group_label"
    ).withColumn("weight", F.lit(1))
    daily_metrics = symbol_days.groupBy(*GROUP_KEY, *_DATE_COLUMNS).agg(
        *_build_daily_aggregates()
    )
    return daily_metrics.drop("trade_month").withColumn("pnl_pct", pnl_pct())


def pnl_pct() -> Column:
    """Return P&L as a percentage of absolute net exposure, or 0 if there is no exposure."""
    return percent_or_zero("total_pnl", F.abs("total_exposure"))


def with_running_pnl(
    daily_pnl: DataFrame, window_sizes: Sequence[int] = ROLLING_DAYS
) -> DataFrame:
    """Add each group's ``cumulative_pnl`` and its ``rolling_<n>d_pnl`` over its last n rows."""
    pnl_sum = F.sum("total_pnl")
    rolling_cols = {
        f"rolling_{n}d_pnl": pnl_sum.over(rolling_window(n, *GROUP_KEY))
        for n in window_sizes
    }
    return daily_pnl.withColumns(
        {"cumulative_pnl": pnl_sum.over(cumulative_window(*GROUP_KEY)), **rolling_cols}
    )


def compute_group_performance(
    daily_pnl: DataFrame,
    extra_keys: Sequence[Column | str] = (),
    extra_aggs: Sequence[Column] = (),
) -> DataFrame:
    """Compute each group's total P&L, standard deviation, annualised Sharpe ratio and win rate.

    Only days on which the group has positions are included, and a day with zero P&L is not a win.
    ``extra_keys`` adds grouping columns, such as the period, and ``extra_aggs`` adds aggregates.
    """
    return (
        daily_pnl.groupBy(*GROUP_KEY, *extra_keys)
        .agg(
            F.count("*").alias("trading_days"),
            total("total_pnl").alias("total_pnl"),
            *extra_aggs,
            deviation("total_pnl").alias("pnl_std"),
            F.count_if(F.col("total_pnl") > 0).alias("win_days"),
        )
        .withColumns(
            {
                "sharpe_ratio": annualised_sharpe_ratio(
                    F.col("total_pnl") / F.col("trading_days"), "pnl_std"
                ),
                "win_rate": percent("win_days", "trading_days"),
            }
        )
    )


def group_summary(
    daily_metrics: DataFrame, extra_keys: Sequence[Column | str] = ()
) -> DataFrame:
    """Extend ``compute_group_performance`` with mean symbol count and mean net exposure."""
    avg_aggs = [
        F.avg("symbol_count").alias("avg_symbol_count"),
        F.avg("total_exposure").alias("avg_exposure"),
    ]
    return compute_group_performance(daily_metrics, extra_keys, avg_aggs)


def with_rankings(performance: DataFrame) -> DataFrame:
    """Rank a simulation's groups by P&L, Sharpe ratio and lowest volatility; break ties by label."""

    def rank_by(sort_col: Column) -> Column:
        return F.row_number().over(
            Window.partitionBy(LEVEL_KEY).orderBy(sort_col, "group_label")
        )

    return performance.withColumns(
        {
            "pnl_rank": rank_by(round_for_comparison("total_pnl").desc()),
            "sharpe_rank": rank_by(round_for_comparison("sharpe_ratio").desc()),
            "volatility_rank": rank_by(
                round_for_comparison("pnl_std").asc_nulls_last()
            ),
        }
    )


def compute_group_highlights(performance: DataFrame) -> DataFrame:
    """Find the best, worst, top-Sharpe, least and most volatile groups per simulation and level.

    A row with a null label holds the P&L of unmatched positions. It is never selected as a group,
    but it is included in the denominator of ``best_share_pct``.
    """
    has_label = F.col("group_label").isNotNull()
    pnl, sharpe, volatility = (
        F.when(has_label, F.col(name))
        for name in ("total_pnl", "sharpe_ratio", "pnl_std")
    )
    label = F.col("group_label")
    return (
        performance.groupBy(LEVEL_KEY)
        .agg(
            argmax(label, pnl, label).alias("best_group"),
            F.max(pnl).alias("best_pnl"),
            percent(F.max(pnl), total("total_pnl")).alias("best_share_pct"),
            lowest(label, pnl, label).alias("worst_group"),
            F.min(pnl).alias("worst_pnl"),
            argmax(label, sharpe, label).alias("top_sharpe_group"),
            lowest(label, volatility, label).alias("steadiest_group"),
            argmax(label, volatility, label).alias("most_volatile_group"),
        )
        .where(F.col("best_group").isNotNull())
    )


def _repartition_by_month(
    positions: DataFrame, partitions: int | None = None
) -> DataFrame:
    """Repartition by simulation and ``trade_month``, or by simulation if ``partitions`` is set.

    A month is fine-grained enough to distribute the largest simulation across tasks, and coarse
    enough for partial aggregation over its days to reduce the data before the next shuffle.
    """
    if partitions:
        repartitioned = positions.repartition(partitions, "simulation")
        return repartitioned.withColumn("trade_month", trade_month())
    with_month = positions.withColumn("trade_month", trade_month())
    return with_month.repartition(
        estimate_in_memory_partition_count(positions), "simulation", "trade_month"
    )


def _aggregate_symbol_days(positions: DataFrame, *extra_keys: str) -> DataFrame:
    """Aggregate lots to one row per symbol and date, so counting symbols needs no distinct."""
    return positions.groupBy("simulation", *_DATE_COLUMNS, "rsymbol", *extra_keys).agg(
        total("pl").alias("pl"),
        total("quantity").alias("quantity"),
        total(exposure()).alias("exposure"),
        F.sum("mark").alias("mark_sum"),
        F.count("mark").alias("marks"),
        F.sum("cmark").alias("cmark_sum"),
        F.count("cmark").alias("cmarks"),
    )


def _build_daily_aggregates() -> list[Column]:
    """Build the daily group aggregates over weighted rows from ``_aggregate_symbol_days``."""

    def weighted_mean(price_col: str) -> Column:
        return F.try_divide(
            F.sum(apply_row_weight(f"{price_col}_sum")),
            F.sum(apply_row_weight(f"{price_col}s")),
        )

    return [
        total_pnl(),
        total(apply_row_weight("quantity")).alias("quantity"),
        F.count("*").alias("symbol_count"),
        weighted_mean("mark").alias("avg_mark"),
        weighted_mean("cmark").alias("avg_cmark"),
        total(apply_row_weight("exposure")).alias("total_exposure"),
    ]
