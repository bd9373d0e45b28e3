"""Run the end-to-end pipeline, from raw files to reports."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from booktally.operators import leaders, risk
from booktally.plans.analyze import analyze_combined
from booktally.plans.charts import store_comparison_charts, store_simulation_charts
from booktally.plans.combine import combine_position_files
from booktally.plans.compare import compare_periods
from booktally.plans.insights import report_comparisons
from booktally.plans.report import report_simulations
from booktally.scaling.execution import run_concurrently, materialize
from booktally.scope import WHOLE_HISTORY, Periods
from booktally.sources.inputs import Inputs
from booktally.storage.simulations import store_overview

_LOAD_COUNT_COLUMNS = [
    "files_loaded",
    "files_rejected",
    "position_rows",
    "trading_days",
]
_METRIC_COLUMNS = ["total_pnl", "sharpe_ratio", "max_drawdown"]
_COMPARISON_COUNT_COLUMNS = ["comparisons_run", "comparisons_won"]


def run_analysis(
    inputs: Inputs,
    simulations: DataFrame,
    output: str,
    compare: DataFrame | None = None,
    comparison_output: str | None = None,
    year: int | None = None,
    all_years: bool = False,
    documents: bool = True,
    layout: str = "parquet",
) -> DataFrame:
    """Load, analyze and report on the simulations, and return the run status of each.

    If ``compare`` is given, its lists are compared over the whole history, and also over one
    ``year`` or ``all_years``, by default into ``<output>/comparison``. A simulation with nothing to
    analyze gets the status ``no_data`` and doesn't fail the run. Every step overwrites its own
    output, so the run is idempotent and safe to retry after an interruption.
    """
    spark = inputs.spark
    comparison_path = comparison_output or f"{output}/comparison"
    load_result = combine_position_files(
        inputs, simulations, output, layout, [comparison_path], wide_tables=False
    )
    store = analyze_combined(spark, output, simulations, layout=layout)

    def compare_and_count() -> DataFrame:
        if compare is None:
            zeros = (
                F.lit(0).cast("long").alias(name) for name in _COMPARISON_COUNT_COLUMNS
            )
            return simulations.select("simulation", *zeros)
        periods = Periods(whole_history=True, year=year, all_years=all_years)
        comparison_run = compare_periods(compare, output, comparison_path, periods)
        run_concurrently(
            spark,
            partial(
                report_comparisons,
                spark,
                comparison_path,
                f"{comparison_path}/report",
                periods,
                documents,
            ),
            partial(store_comparison_charts, spark, output, comparison_path, periods),
        )
        return _count_comparisons_and_wins(
            comparison_run.store.standings(WHOLE_HISTORY)
        )

    comparison_counts, metrics, *_ = run_concurrently(
        spark,
        compare_and_count,
        lambda: materialize(risk.risk_metrics(store.daily_totals(simulations))),
        partial(report_simulations, spark, output, simulations, documents, layout),
        partial(store_simulation_charts, spark, output, simulations, layout),
    )
    status = (
        simulations.join(load_result.file_counts, "simulation", "left")
        .join(metrics, "simulation", "left")
        .join(comparison_counts, "simulation", "left")
        .fillna(0, [*_LOAD_COUNT_COLUMNS, *_COMPARISON_COUNT_COLUMNS])
        .withColumn(
            "status", F.when(F.col("trading_days") > 0, "ok").otherwise("no_data")
        )
        .select(
            "simulation",
            "status",
            *_LOAD_COUNT_COLUMNS,
            *_METRIC_COLUMNS,
            *_COMPARISON_COUNT_COLUMNS,
        )
    )
    return store_overview(f"{output}/run_status", status, simulations, layout)


def _count_comparisons_and_wins(standings: DataFrame) -> DataFrame:
    """Count each simulation's comparisons, and those in which it had the highest P&L."""
    winners = leaders.strategy_selection(standings).select(
        F.col("best_simulation").alias("simulation"), F.lit(True).alias("won")
    )
    return (
        standings.select("simulation", F.lit(False).alias("won"))
        .unionByName(winners)
        .groupBy("simulation")
        .agg(
            F.count_if(~F.col("won")).alias("comparisons_run"),
            F.count_if("won").alias("comparisons_won"),
        )
    )
