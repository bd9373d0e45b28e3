"""Reshape daily P&L into time series and matrices for charts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from booktally.functions.dates import week_end
from booktally.functions.numbers import total
from booktally.operators.attribution import DAY_KEY, GROUP_KEY, LEVEL_KEY, total_pnl
from booktally.operators.mapping import IndustryMapping


def build_trading_calendar(df: DataFrame) -> DataFrame:
    """Return each distinct ``trade_date``, its zero-based ``day_no`` and total ``calendar_days``.

    The result has at most one row per day regardless of input size, so it has a broadcast hint.
    """
    dates = df.agg(F.sort_array(F.collect_set("trade_date")).alias("dates"))
    return F.broadcast(
        dates.select(
            F.posexplode("dates").alias("day_no", "trade_date"),
            F.array_size("dates").alias("calendar_days"),
        )
    )


def split_gains_and_losses(daily_totals: DataFrame) -> DataFrame:
    """Split each daily total into ``gain_pnl`` and ``loss_pnl``. Zero P&L counts as a gain."""
    pnl = F.col("total_pnl")
    return daily_totals.withColumns(
        {
            "day_type": F.when(pnl >= 0, "gain").otherwise("loss"),
            "gain_pnl": F.greatest(pnl, F.lit(0.0)),
            "loss_pnl": F.least(pnl, F.lit(0.0)),
        }
    )


def build_weekly_grid(positions: DataFrame, mapping: IndustryMapping) -> DataFrame:
    """Compute each group's weekly ``total_pnl``, zero-filled over its simulation's date range."""
    week = week_end().alias("traded")
    return _fill_missing_weeks(
        mapping.aggregate_by_group(positions, [week], [total_pnl()])
    )


def build_weekly_grid_from_groups(group_pnl: DataFrame) -> DataFrame:
    """Build the zero-filled weekly grid from daily group P&L."""
    grouped_by_week = group_pnl.groupBy(*GROUP_KEY, week_end().alias("traded"))
    return _fill_missing_weeks(
        grouped_by_week.agg(total("total_pnl").alias("total_pnl"))
    )


def _fill_missing_weeks(weekly_pnl: DataFrame) -> DataFrame:
    """Zero-fill missing weeks without a join.

    Each row is exploded to cover the missing weeks after it. A group's first row also covers the
    missing weeks before it.
    """
    simulation_window = Window.partitionBy("simulation")
    group_window = Window.partitionBy(GROUP_KEY).orderBy("traded")
    traded_week = F.col("traded")
    fill_ranges = weekly_pnl.withColumns(
        {
            "first": F.min(traded_week).over(simulation_window),
            "last": F.max(traded_week).over(simulation_window),
        }
    ).withColumns(
        {
            "first": F.when(
                F.lag(traded_week).over(group_window).isNull(), F.col("first")
            ).otherwise(traded_week),
            "last": F.coalesce(
                F.date_sub(F.lead(traded_week).over(group_window), 7), "last"
            ),
        }
    )
    week_offsets = F.sequence(F.lit(0), (F.datediff("last", "first") / 7).cast("int"))
    return (
        fill_ranges.withColumn("week_no", F.explode(week_offsets))
        .withColumn("week_end", F.date_add("first", F.col("week_no") * 7))
        .select(
            *GROUP_KEY,
            "week_end",
            F.when(F.col("week_end") == traded_week, F.col("total_pnl"))
            .otherwise(0.0)
            .alias("total_pnl"),
        )
    )


def pivot_pnl_to_arrays(group_pnl: DataFrame) -> DataFrame:
    """Build a date-by-group P&L matrix per simulation and level, with one row per date.

    ``group_labels`` lists every group that appears in the simulation, and ``pnl_cells`` holds their
    P&L on that date. A group with no positions on the date gets null rather than 0.
    """
    pnl_by_label = F.map_from_entries(
        F.collect_list(F.struct("group_label", "total_pnl"))
    )
    labels = F.flatten(F.transform("days", lambda day: F.map_keys(day["cells"])))
    return (
        group_pnl.repartition(*LEVEL_KEY)
        .groupBy(*LEVEL_KEY, "trade_date")
        .agg(pnl_by_label.alias("cells"))
        .groupBy(LEVEL_KEY)
        .agg(F.collect_list(F.struct("trade_date", "cells")).alias("days"))
        .withColumn("group_labels", F.sort_array(F.array_distinct(labels)))
        .select(*LEVEL_KEY, "group_labels", F.inline("days"))
        .select(
            *LEVEL_KEY,
            "trade_date",
            "group_labels",
            F.transform("group_labels", lambda label: F.col("cells")[label]).alias(
                "pnl_cells"
            ),
        )
    )


def pivot_pnl_to_columns(
    group_pnl: DataFrame, level: str, labels: Sequence[str]
) -> DataFrame:
    """Pivot one level's daily P&L to wide format, with one column per label, for spreadsheets."""
    return (
        group_pnl.where(F.col("group_level") == level)
        .groupBy(DAY_KEY)
        .pivot("group_label", list(labels))
        .sum("total_pnl")
    )
