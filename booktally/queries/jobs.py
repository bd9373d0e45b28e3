"""Queries that run the batch jobs end to end."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from booktally.operators import attribution, comparison
from booktally.operators.mapping import explode_levels
from booktally.operators.matrices import MATRIX_METRICS
from booktally.operators.risk import RISK_METRICS
from booktally.plans import (
    analyze,
    charts,
    combine,
    compare,
    full_run,
    insights,
    ledger,
    publish,
    refresh,
    repair,
    report,
    restate,
)
from booktally.plans.stale_comparisons import update_comparisons
from booktally.queries.comparison import period_to_year
from booktally.reports.comparison_document import extract_part_number
from booktally.reports.comparison_facts import (
    ComparisonInsights,
    ComparisonResults,
    compute_comparison_insights,
    compute_comparison_results,
)
from booktally.reports.layout import format_of_file
from booktally.reports.simulation_facts import SimulationFacts, simulation_facts
from booktally.scaling.execution import (
    run_concurrently,
    materialize,
    materialize_all,
    work_folder,
)
from booktally.scope import Periods
from booktally.sources.inputs import Inputs
from booktally.storage.comparisons import ComparisonStore
from booktally.storage.results import ResultStore

_STANDING = [
    "simulation",
    "total_pnl",
    *RISK_METRICS,
    "baseline",
    "pnl_diff",
    "pnl_pct_diff",
]


def analyze_pnl(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each simulation's result tables and return the stored daily group rows."""
    output_dir = work_folder(spark, "analysis")
    return analyze.analyze_positions(Inputs(spark, data_dir), output_dir).group_days()


def simulation_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the report tables from stored results and return the executive summaries."""
    inputs = Inputs(spark, data_dir)
    results_dir = work_folder(spark, "report")
    run_concurrently(
        spark,
        partial(
            combine.combine_position_history, inputs, results_dir, layout="parquet"
        ),
        partial(analyze.analyze_positions, inputs, results_dir),
    )
    return report.report_simulations(
        spark, results_dir, documents=False
    ).executive_summary


def compare_simulations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run each comparison over the full history and return the stored member standings."""
    standings = _prepare_comparison_store(spark, data_dir).standings()
    return comparison.baseline_differences(standings).select(
        "comparison_id", *_STANDING
    )


def compare_all_years(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run each comparison for every year with data and return the stored standings."""
    standings = _prepare_comparison_store(spark, data_dir, all_years=True).standings()
    differences = comparison.baseline_differences(standings)
    return differences.select("comparison_id", period_to_year(), *_STANDING)


def compare_one_year(spark: SparkSession, data_dir: str, year: int = 2024) -> DataFrame:
    """Run each comparison for one year and return that year's stored matrices."""
    cell_key = ["comparison_id", "group_level", "group_label", "simulation"]
    return (
        _prepare_comparison_store(spark, data_dir, year=year)
        .cells()
        .select(*cell_key, *MATRIX_METRICS)
    )


def comparison_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write insights from the stored comparisons and return each comparison's leaders."""
    store_root = _prepare_comparison_store(spark, data_dir).root
    report_run = insights.report_comparisons(
        spark, store_root, f"{store_root}/report", documents=False
    )
    return report_run.insights.strategy_selection.drop("period", "members_present")


def full_analysis_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Process raw files into overall and yearly comparisons and return each simulation's outcome."""
    inputs = Inputs(spark, data_dir)
    return full_run.run_analysis(
        inputs,
        inputs.simulations,
        work_folder(spark, "run"),
        compare=inputs.comparisons,
        all_years=True,
        layout="packed",
    )


def refresh_after_new_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Analyze the history, refresh the results from incoming files and return the changes."""
    inputs, results_dir = _prepare_analysis_results(spark, data_dir)
    return refresh.refresh_results(inputs, inputs.simulations, results_dir)


def simulation_report_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write Markdown and HTML reports for each simulation and read them back."""
    inputs = Inputs(spark, data_dir)
    output_dir = work_folder(spark, "documents")
    group_days = materialize(attribution.group_days(inputs.positions, inputs.mapping))
    facts = simulation_facts(
        inputs.mapping.enrich(inputs.positions),
        attribution.compute_daily_totals_from_groups(group_days),
        attribution.group_summary(group_days),
    )
    facts = SimulationFacts(*materialize_all(*facts))
    report.write_simulation_documents(facts, output_dir)
    return report.read_simulation_documents(facts.executive_summary, output_dir)


def comparison_report_documents(
    spark: SparkSession, data_dir: str, pairs_per_file: int | None = None
) -> DataFrame:
    """Write overall and yearly Markdown and HTML reports per comparison and read them back."""
    inputs = Inputs(spark, data_dir)
    output_dir = work_folder(spark, "documents")
    periods = Periods(whole_history=True, all_years=True)
    daily_pnl = materialize(attribution.group_pnl(inputs.positions, inputs.mapping))
    results = compute_comparison_results(
        materialize(comparison.validate_entries(inputs.comparisons, daily_pnl)),
        attribution.compute_daily_totals_from_groups(daily_pnl),
        attribution.compute_group_performance(periods.split(daily_pnl), ["period"]),
        periods,
    )
    results = ComparisonResults(*materialize_all(*results))
    comparison_insights = ComparisonInsights(
        *materialize_all(*compute_comparison_insights(results))
    )
    documents = insights.write_comparison_documents(
        results, comparison_insights, output_dir, None, pairs_per_file
    )
    return documents.read().select(
        "comparison_id", "period", format_of_file(), extract_part_number(), "document"
    )


def publish_simulation_folders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish each simulation's folder and return the row counts and P&L of its files."""
    return publish.publish_positions(
        Inputs(spark, data_dir), work_folder(spark, "published")
    )


def publish_comparison_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish each comparison's overall and yearly reports and return the rendered group tables."""
    inputs, results_dir = _prepare_analysis_results(spark, data_dir)
    return publish.publish_comparisons(
        inputs.comparisons, results_dir, f"{results_dir}/published"
    )


def export_chart_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the data for all charts and return a summary of each group's stored series."""
    inputs, results_dir = _prepare_analysis_results(spark, data_dir)
    output_dir = f"{results_dir}/chart_data"
    tables = charts.export_chart_data(
        spark, results_dir, output_dir, comparisons=inputs.comparisons
    )
    return charts.describe_series(tables)


def restate_after_mapping_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Analyze the history, apply mapping revisions and return each group's old and new results."""
    return restate.restate_results(*_prepare_analysis_results(spark, data_dir)).groups


def restate_loaded_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load and analyze the files, apply mapping revisions and return each group's stored totals.

    Row counts come from the combined positions, and P&L comes from the result tables.
    """
    inputs = Inputs(spark, data_dir)
    results_dir = work_folder(spark, "results")
    simulations = inputs.simulations
    combine.combine_position_files(
        inputs, simulations, results_dir, "packed", wide_tables=False
    )
    analyze.analyze_combined(spark, results_dir, layout="packed")
    restate.restate_load(inputs, simulations, results_dir, "packed")
    store = ResultStore(spark, results_dir)
    matched = explode_levels(store.combined().where("symbol IS NOT NULL"))
    row_counts = (
        matched.groupBy(attribution.GROUP_KEY)
        .count()
        .withColumnRenamed("count", "stored_rows")
    )
    return row_counts.join(store.group_summary(), attribution.GROUP_KEY, "full").select(
        *attribution.GROUP_KEY, "stored_rows", "total_pnl"
    )


def refresh_stale_comparisons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run comparisons on the history, apply incoming files and return old and new P&L leaders."""
    inputs, results_dir = _prepare_analysis_results(spark, data_dir)
    output_dir = f"{results_dir}/comparison"
    run_update = partial(
        update_comparisons, inputs.comparisons, results_dir, output_dir, packed=True
    )
    run_update()
    refresh.refresh_results(inputs, inputs.simulations, results_dir)
    return run_update().withColumnRenamed("period", "report_period").drop("redone")


def repair_position_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the repaired history and return every row with its status and cleaned symbol and mark."""
    return repair.repair_history(
        Inputs(spark, data_dir), work_folder(spark, "repaired")
    ).select(
        *(
            "simulation",
            "trade_date",
            "received_at",
            "rsymbol",
            "quantity",
            "mark",
            "pl",
        ),
        *("status", "clean_symbol", "clean_mark"),
    )


def trade_lot_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each simulation's trades and lots and return the stored lots."""
    return ledger.store_ledger(
        Inputs(spark, data_dir), work_folder(spark, "ledger")
    ).lots


def _prepare_analysis_results(spark: SparkSession, data_dir: str) -> tuple[Inputs, str]:
    """Analyze all positions into a new directory and return the inputs and the directory path.

    Only downstream steps read these results, so they use the packed layout, which keeps the file
    count from growing with the number of simulations.
    """
    inputs = Inputs(spark, data_dir)
    results_dir = work_folder(spark, "results")
    analyze.analyze_positions(inputs, results_dir, layout="packed")
    return inputs, results_dir


def _prepare_comparison_store(
    spark: SparkSession, data_dir: str, year: int | None = None, all_years: bool = False
) -> ComparisonStore:
    """Analyze all positions, run the comparisons on the stored results and return their store."""
    inputs, results_dir = _prepare_analysis_results(spark, data_dir)
    output_dir = f"{results_dir}/comparison"
    return compare.compare_simulations(
        inputs.comparisons, results_dir, output_dir, year, all_years
    ).store
