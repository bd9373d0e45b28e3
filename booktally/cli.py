"""Command-line interface with one command per job."""

from __future__ import annotations

import argparse
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from booktally.plans import (
    charts,
    compare,
    folder_tree,
    full_run,
    history,
    insights,
    mapping_updates,
    refresh,
    repair,
    restate,
    stale_comparisons,
)
from booktally.scope import Periods, only
from booktally.session import build_session
from booktally.sources.inputs import (
    TABLES,
    Inputs,
    create_comparisons_table,
    create_simulations_table,
)
from booktally.storage.results import ResultStore
from booktally.storage.simulations import LAYOUTS


class Commands:
    """CLI commands. Each public method runs a job and returns a DataFrame to display."""

    def __init__(self, spark: SparkSession, options: argparse.Namespace):
        locations = {
            table: getattr(options, table)
            for table in TABLES
            if getattr(options, table)
        }
        self._spark = spark
        self._options = options
        self._inputs = Inputs(spark, options.tables, **locations)
        self._output = options.output
        self._comparison = options.comparison_output or f"{options.output}/comparison"
        parsed_names = (
            name.strip() for arg in options.names for name in arg.split(",")
        )
        self._names = [name for name in parsed_names if name] or None

    def run(self) -> DataFrame:
        """all steps, from raw files to reports"""
        return full_run.run_analysis(
            self._inputs,
            self._simulations(),
            self._output,
            compare=self._lists() if self._options.compare else None,
            comparison_output=self._comparison,
            year=self._options.year,
            all_years=self._options.all_years,
            layout=self._options.layout,
        )

    def combine(self) -> DataFrame:
        """tag the position files, or --positions if given, with their industry"""
        inputs = self._inputs
        layout = self._options.layout
        if self._options.positions:
            store = combine.combine_position_history(
                inputs, self._output, self._names, layout
            )
            return store.combined(self._names)
        load_result = combine.combine_position_files(
            inputs, self._simulations(), self._output, layout, [self._comparison]
        )
        return load_result.profile

    def analyze(self) -> DataFrame:
        """attribute the P&L of the combined positions, or of --positions if given"""
        kwargs = {"overwrite": not self._options.resume, "layout": self._options.layout}
        if self._options.positions:
            store = analyze.analyze_positions(
                self._inputs, self._output, self._names, **kwargs
            )
        else:
            store = analyze.analyze_combined(
                self._spark, self._output, self._names, **kwargs
            )
        return store.read("sector_summary", self._names)

    def report(self) -> DataFrame:
        """write each simulation's report tables and documents"""
        report_tables = report.report_simulations(
            self._spark, self._output, self._names, layout=self._options.layout
        )
        return report_tables.executive_summary

    def charts(self) -> DataFrame:
        """store the series behind the charts; with --compare, those of the comparisons too"""
        spark, output = self._spark, self._output
        if self._options.compare:
            charts.store_comparison_charts(
                spark, output, self._comparison, self._periods()
            )
        tables = charts.store_simulation_charts(
            spark, output, self._names, self._options.layout
        )
        return tables["group_correlation"]

    def export(self) -> DataFrame:
        """write the combined positions as CSV, with a column for each extra one in the files"""
        location = self._target("exported_positions")
        return combine.export_combined(self._spark, self._output, location, self._names)

    def compare(self) -> DataFrame:
        """compare the named simulations, or each list in --comparisons"""
        periods = self._periods()
        result = compare.compare_periods(
            self._lists(), self._output, self._comparison, periods
        )
        return result.store.standings(periods)

    def insights(self) -> DataFrame:
        """write the insights and documents of stored comparisons"""
        result = insights.report_comparisons(
            self._spark,
            self._comparison,
            f"{self._comparison}/report",
            self._periods(),
            pairs_per_file=self._options.pairs_per_file,
        )
        return result.insights.strategy_selection

    def publish(self) -> DataFrame:
        """publish a folder of plain files per simulation, from the results or from --positions"""
        location = self._target("published")
        if self._options.positions:
            return publish.publish_positions(self._inputs, location, self._names)
        return publish.publish_results(self._spark, self._output, location, self._names)

    def publish_comparisons(self) -> DataFrame:
        """publish a folder of reports per comparison, overall and for each year"""
        location = self._target("published_comparisons")
        pairs_per_file = self._options.pairs_per_file
        return publish.publish_comparisons(
            self._lists(), self._output, location, pairs_per_file
        )

    def export_charts(self) -> DataFrame:
        """write all chart data for plotting tools; with --compare, that of the comparisons too"""
        comparisons = self._lists() if self._options.compare else None
        location = self._target("chart_data")
        tables = charts.export_chart_data(
            self._spark,
            self._output,
            location,
            self._names,
            comparisons,
            self._options.layout,
        )
        return charts.describe_series(tables)

    def combine_tree(self) -> DataFrame:
        """combine the real files below --position-files into a wide CSV table per simulation"""
        load_result = folder_tree.combine_folder_tree(
            self._inputs, self._simulations(), self._output
        )
        return load_result.report

    def scan(self) -> DataFrame:
        """record every file below --position-files in the manifest at --output"""
        root = self._inputs.location("position_files")
        changes = folder_tree.track_folder_changes(self._spark, root, self._output)
        return changes.groupBy("change_type").count()

    def repair(self) -> DataFrame:
        """store the positions with superseded loads set aside, and symbols and marks mended"""
        return (
            repair.repair_history(self._inputs, self._output).groupBy("status").count()
        )

    def ledger(self) -> DataFrame:
        """store the trades and lots behind the positions, with realised and unrealised P&L"""
        tables = ledger.store_ledger(
            self._inputs, self._output, self._names, self._options.layout
        )
        return tables.realised_pnl

    def restate(self) -> DataFrame:
        """apply mapping revisions to what is stored for the simulations that they touch"""
        if (
            self._options.positions
            or not ResultStore(self._spark, self._output).has_combined()
        ):
            return restate.restate_results(self._inputs, self._output).simulations
        layout = self._options.layout
        simulations = self._simulations()
        return restate.restate_load(
            self._inputs, simulations, self._output, layout, [self._comparison]
        )

    def update_comparisons(self) -> DataFrame:
        """store the comparisons, overall and by year, and from then on redo only the stale ones"""
        locations = self._output, self._comparison
        return stale_comparisons.update_comparisons(self._lists(), *locations).where(
            "redone"
        )

    def refresh(self) -> DataFrame:
        """apply new, late and corrected files to the stored results"""
        changes = refresh.refresh_results(
            self._inputs, self._simulations(), self._output
        )
        return changes.groupBy("change_type").count()

    def merge_history(self) -> DataFrame:
        """merge position files into the stored history at --output"""
        daily_changes = history.merge_files(
            self._inputs, self._simulations(), self._output
        )
        return daily_changes.groupBy("change_type").count()

    def merge_mapping(self) -> DataFrame:
        """merge mapping revisions into the stored mapping at --output"""
        merged = mapping_updates.merge_revisions(self._inputs, self._output)
        return merged.rows.groupBy("change_type").count()

    def _simulations(self) -> DataFrame:
        if self._names and "simulations" not in self._inputs.locations:
            folder = self._options.folder
            fallback_prefix = self._options.fallback_prefix
            return create_simulations_table(
                self._spark, self._names, folder, fallback_prefix
            )
        return only(self._inputs.simulations, self._names)

    def _lists(self) -> DataFrame:
        if self._names:
            return create_comparisons_table(self._spark, self._names)
        return self._inputs.comparisons

    def _target(self, default_subdir: str) -> str:
        return self._options.export_to or f"{self._output}/{default_subdir}"

    def _periods(self) -> Periods:
        return Periods.chosen(self._options.year, self._options.all_years)


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser shared by all commands. Each uses only the options it needs."""
    commands = {
        name.replace("_", "-"): method.__doc__
        for name, method in vars(Commands).items()
        if not name.startswith("_")
    }
    parser = argparse.ArgumentParser(
        prog="booktally",
        epilog="commands:\n"
        + "\n".join(f"  {name:21}{text}" for name, text in commands.items()),
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    add = parser.add_argument
    add("command", choices=commands, metavar="command")
    add("names", nargs="*", help="simulations, split by spaces or commas; default: all")
    add("--output", required=True, help="where the results are stored")
    add("--comparison-output", help="default: <output>/comparison")
    add("--export-to", help="where to export or publish; default: a folder in <output>")
    add(
        "--pairs-per-file",
        type=int,
        help="continue a report's longer tables in numbered files",
    )
    add(
        "--layout",
        choices=LAYOUTS,
        default="parquet",
        help="of new per-simulation tables",
    )
    add("--tables", help="a folder that holds the input tables as <table>.parquet")
    for table in TABLES:
        add(
            f"--{table.replace('_', '-')}",
            metavar="LOCATION",
            help=f"the {table} input",
        )
    add(
        "--folder",
        default=".",
        help="below --position-files, such as '{simulation}/pos'",
    )
    add("--fallback-prefix", help="for simulations without files under their own name")
    add("--compare", action="store_true", help="run: also compare the simulations")
    add("--year", type=int, help="compare this year; wins over --all-years")
    add("--all-years", action="store_true", help="compare each year that has data")
    add("--resume", action="store_true", help="analyze: keep finished simulations")
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run the requested command and print the first rows of its result."""
    options = build_parser().parse_intermixed_args(argv)
    commands = Commands(build_session(), options)
    getattr(commands, options.command.replace("-", "_"))().show(truncate=False)
