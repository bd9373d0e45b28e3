"""Step 4: compare lists of simulations using their stored results."""

from __future__ import annotations

from functools import partial, reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from booktally.operators import attribution, comparison, matrices
from booktally.reports.comparison_facts import compute_comparison_results
from booktally.scaling.execution import run_concurrently, materialize
from booktally.scope import ALL_TIME, Periods
from booktally.storage.comparisons import ComparisonStore
from booktally.storage.documents import Documents
from booktally.storage.results import ResultStore
from booktally.storage.simulations import store_overview

_MATRIX_PARTITION_SCHEMA = "period string, comparison_id bigint"


class ComparisonRun(NamedTuple):
    """The store with a run's output tables, and the skipped entries with their reasons."""

    store: ComparisonStore
    skipped: DataFrame


def compare_simulations(
    comparisons: DataFrame,
    results: str,
    output: str,
    year: int | None = None,
    all_years: bool = False,
) -> ComparisonRun:
    """Compare simulations over the whole history, one ``year``, or each year that has data.

    ``comparisons`` holds the ordered lists: ``inputs.comparisons``, or a table built by
    ``create_comparisons_table``. ``year`` takes precedence over ``all_years``. Stored output for
    other periods is left unchanged.
    """
    return compare_periods(
        comparisons, results, output, Periods.chosen(year, all_years)
    )


def compare_periods(
    comparisons: DataFrame, results: str, output: str, periods: Periods
) -> ComparisonRun:
    """Compare simulations over any set of periods in one pass.

    Simulations without results, and lists left with fewer than two members, are skipped and
    reported in ``<output>/skipped_entries``. Bizsector results are optional.
    """
    spark = comparisons.sparkSession
    store = ComparisonStore(comparisons.sparkSession, output)
    entries, comparison_results = compare_stored_results(comparisons, results, periods)
    invalid_entries = entries.dropna(subset="reason")
    _, skipped = run_concurrently(
        spark,
        partial(store.replace, comparison_results, periods),
        partial(
            store_overview, f"{output}/skipped_entries", invalid_entries, None, "csv"
        ),
    )
    return ComparisonRun(store, skipped)


def compare_stored_results(
    comparisons: DataFrame,
    results: str,
    periods: Periods,
    selected_keys: DataFrame | None = None,
) -> tuple[DataFrame, ComparisonResults]:
    """Return the output of ``validate_entries`` and the comparison results, without storing them.

    ``selected_keys`` restricts the computation to the given (``comparison_id``, ``period``) pairs.
    """
    spark = comparisons.sparkSession
    source = ResultStore(spark, results)
    simulations = materialize(comparisons.select("simulation").distinct())
    totals, performance = run_concurrently(
        spark,
        partial(_load_daily_totals, source, simulations),
        partial(_load_group_performance, source, simulations, periods),
    )
    entries = materialize(comparison.validate_entries(comparisons, totals))
    return entries, compute_comparison_results(
        entries, totals, performance, periods, selected_keys
    )


def export_matrices(cells: DataFrame, output: str) -> None:
    """Write ``{group: {simulation: value}}`` to ``<level>_<metric>.json``, one line per group.

    The output is partitioned by period and comparison.
    """
    file_window = Window.partitionBy(*matrices.MATRIX, "metric").orderBy("group_label")
    line = F.concat(
        F.when(F.lag("group_label").over(file_window).isNull(), "{\n  ").otherwise(
            "  "
        ),
        F.regexp_extract(F.to_json("matrix"), r"(?s)\A\{(.*)\}\z", 1),
        F.when(F.lead("group_label").over(file_window).isNull(), "\n}").otherwise(","),
    )
    file_name = F.format_string("%s_%s.json", "group_level", "metric")
    fragments = matrices.nested(cells).withColumns(
        {"file_name": file_name, "text": line}
    )
    Documents(cells.sparkSession, output, _MATRIX_PARTITION_SCHEMA).replace(
        fragments, ["group_label"]
    )


def read_exported_matrices(spark: SparkSession, location: str) -> DataFrame:
    """Read the exported JSON files back as matrix cells, parsing one group at a time."""
    json_entry = F.regexp_extract("line", r'(?s)".*\}', 0)
    group_json = F.concat(F.lit("{"), json_entry, F.lit("}"))
    columns = {
        "group_level": F.substring_index("file_name", "_", 1),
        "metric": F.regexp_extract("file_name", r"_(.+)\.json", 1),
        "matrix": F.from_json(
            group_json, "map<string,map<string,double>>", {"mode": "FAILFAST"}
        ),
    }
    lines = Documents(spark, location, _MATRIX_PARTITION_SCHEMA).read_lines()
    return matrices.flattened(lines.withColumns(columns))


def _load_daily_totals(source: ResultStore, listed: DataFrame) -> DataFrame:
    """Load daily totals. They are read twice, so materialize a folder-per-simulation layout."""
    totals = source.daily_totals(listed)
    return totals if source.is_packed() else materialize(totals)


def _load_group_performance(
    source: ResultStore, listed: DataFrame, periods: Periods
) -> DataFrame:
    """Return group summaries by period: read for the whole history, recomputed for each year."""
    summaries = []
    if periods.whole_history:
        summaries.append(
            source.group_summary(listed).withColumn("period", F.lit(ALL_TIME))
        )
    if periods.year is not None or periods.all_years:
        years = Periods.chosen(periods.year, periods.all_years)
        summaries.append(
            attribution.group_summary(
                years.split(source.group_days(listed)), ["period"]
            )
        )
    return reduce(DataFrame.unionByName, summaries)
