"""Build and store the datasets behind charts. This module does no plotting."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from booktally.operators import correlation, risk, timeseries
from booktally.operators.alignment import Alignment, pnl_by_date
from booktally.operators.attribution import GROUP_KEY
from booktally.scaling.execution import (
    run_concurrently,
    materialize,
    repartition_across_cores,
)
from booktally.scope import EVERY_PERIOD, Periods, SimulationSelection
from booktally.storage.comparisons import ComparisonStore
from booktally.storage.folders import ComparisonTable, PeriodTable
from booktally.storage.results import ResultStore
from booktally.storage.simulations import store_report


def store_simulation_charts(
    spark: SparkSession,
    results: str,
    simulations: SimulationSelection = None,
    layout: str = "parquet",
) -> dict[str, DataFrame]:
    """Write three tables per simulation under ``<results>/charts``, and return them by name.

    ``group_correlation`` and ``weekly_pnl`` feed heatmaps. ``drawdown`` has the daily gains and
    losses, cumulative P&L, running peak and drawdown. Other charts use the result tables directly.
    """
    store = ResultStore(spark, results)
    tables = _build_derived_series(
        store.group_days(simulations), store.daily_totals(simulations)
    )
    writes = _build_write_actions(tables, f"{results}/charts", simulations, layout)
    return dict(zip(writes, run_concurrently(spark, *writes.values())))


def store_comparison_charts(
    spark: SparkSession, results: str, comparison_results: str, periods: Periods
) -> DataFrame:
    """Write and return the members' cumulative P&L on their common dates, for overlay charts."""
    members = materialize(
        ComparisonStore(spark, comparison_results).table("totals").read(periods)
    )
    totals = ResultStore(spark, results).daily_totals(
        members.select("simulation").distinct()
    )
    series = periods.split(totals).groupBy("simulation", "period").agg(pnl_by_date())
    curves = Alignment(members, materialize(series)).cumulative_pnl()
    location = f"{comparison_results}/charts/cumulative_pnl"
    table = PeriodTable(spark, location, curves.drop("period").schema.toDDL())
    table.replace(curves, periods)
    return table.read(periods)


def export_chart_data(
    spark: SparkSession,
    results: str,
    output: str,
    simulations: SimulationSelection = None,
    comparisons: DataFrame | None = None,
    file_format: str = "parquet",
) -> dict[str, DataFrame]:
    """Export chart data for external plotting tools to ``output``, and return the stored tables.

    Writes the same tables as ``store_simulation_charts``, plus ``group_totals`` and
    ``group_series`` (each group's cumulative P&L and absolute net exposure). If ``comparisons`` is
    given, ``overlay`` has the members' cumulative P&L on their common dates, both over the whole
    history and reset each year. Only the selected simulations and comparisons are overwritten.
    """
    if file_format not in ("parquet", "csv"):
        raise ValueError(
            f"Other tools can't read {file_format!r}; use 'parquet' or 'csv'."
        )
    store = ResultStore(spark, results)
    columns = [*GROUP_KEY, "trade_date", "total_pnl", "cumulative_pnl"]
    exposure = F.abs("total_exposure").alias("abs_net_exposure")
    group_days = store.group_days(simulations).select(*columns, exposure)
    # These rows feed three tables, and the folder-per-simulation layout is slow to rescan.
    group_days = group_days if store.is_packed() else materialize(group_days)
    tables = {
        **_build_derived_series(group_days, store.daily_totals(simulations)),
        "group_series": group_days,
        "group_totals": store.group_summary(simulations).select(
            *GROUP_KEY, "total_pnl"
        ),
    }

    def write_overlay() -> DataFrame:
        totals = store.daily_totals(comparisons.select("simulation").distinct())
        curves = Alignment.of(comparisons, EVERY_PERIOD.split(totals)).cumulative_pnl()
        schema = curves.drop("period").schema.toDDL()
        table = ComparisonTable(spark, f"{output}/overlay", schema, file_format)
        comparison_ids = comparisons.select("comparison_id").distinct()
        table.replace(curves, comparison_ids)
        return table.read(comparison_ids)

    writes = _build_write_actions(tables, output, simulations, file_format)
    if comparisons is not None:
        writes["overlay"] = write_overlay
    return dict(zip(writes, run_concurrently(spark, *writes.values())))


def describe_series(exported_tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return the number of ``points`` and the axis range for each group and ``chart``."""
    off_diagonal = F.when(F.col("group_a") != F.col("group_b"), F.col("correlation"))
    correlations = exported_tables["group_correlation"].withColumn(
        "group_label", F.col("group_a")
    )

    def unpivot_charts(df: DataFrame, **charts: Column) -> DataFrame:
        points = (
            F.struct(F.lit(chart).alias("chart"), value.alias("value"))
            for chart, value in charts.items()
        )
        return df.select(*GROUP_KEY, F.inline(F.array(*points)))

    daily_charts = {
        "cumulative_pnl": F.col("cumulative_pnl"),
        "exposure": F.col("abs_net_exposure"),
    }
    series = [
        unpivot_charts(exported_tables["group_series"], **daily_charts),
        unpivot_charts(exported_tables["weekly_pnl"], weekly_pnl=F.col("total_pnl")),
        unpivot_charts(correlations, correlation=off_diagonal),
    ]
    by_chart = reduce(DataFrame.union, series).groupBy(*GROUP_KEY, "chart")
    return by_chart.agg(
        F.count("value").alias("points"),
        F.min("value").alias("min_value"),
        F.max("value").alias("max_value"),
    )


def _build_derived_series(
    group_days: DataFrame, daily_totals: DataFrame
) -> dict[str, DataFrame]:
    return {
        "group_correlation": correlation.group_correlation(group_days),
        "weekly_pnl": timeseries.build_weekly_grid_from_groups(
            _repartition_by_simulation(group_days)
        ),
        "drawdown": risk.compute_drawdown_series(
            timeseries.split_gains_and_losses(_repartition_by_simulation(daily_totals))
        ),
    }


def _repartition_by_simulation(daily_df: DataFrame) -> DataFrame:
    """Repartition by simulation so that aggregations, windows and writes share one shuffle."""
    return repartition_across_cores(daily_df, "simulation")


def _build_write_actions(
    tables: Mapping[str, DataFrame],
    output: str,
    simulations: SimulationSelection,
    layout: str,
) -> dict[str, Callable[[], DataFrame]]:
    return {
        name: partial(store_report, f"{output}/{name}", df, simulations, layout)
        for name, df in tables.items()
    }
