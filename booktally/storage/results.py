"""Storage for each simulation's positions and P&L results."""

from __future__ import annotations

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from booktally.operators import attribution
from booktally.operators.taxonomy import LEVELS
from booktally.scaling.execution import (
    run_concurrently,
    materialize,
    disable_dictionary_for_doubles,
    repartition_across_cores,
)
from booktally.scope import SimulationSelection
from booktally.sources.position_files import extract_note_from_extras
from booktally.storage.keyed import KeyedTable
from booktally.storage.simulations import (
    PackedTable,
    SimulationFolders,
    open_simulation_table,
)

# ``extras`` holds the unexpected columns of a position file as a JSON object.
COMBINED_SCHEMA = (
    "simulation string, trade_date date, filename string, rsymbol string, quantity double, "
    "mark double, cmark double, pl double, note string, extras string, symbol string, "
    "orig_industry string, new_industry string, sector_code string, bizsector_code string, "
    "sector string, bizsector string, exposure double"
)
_DAILY_SCHEMA = (
    "simulation string, {level} string, trade_date date, total_pnl double, quantity double, "
    "symbol_count bigint, avg_mark double, avg_cmark double, total_exposure double, "
    "pnl_pct double, cumulative_pnl double, rolling_7d_pnl double, rolling_30d_pnl double"
)
_SUMMARY_SCHEMA = (
    "simulation string, {level} string, trading_days bigint, total_pnl double, "
    "avg_symbol_count double, avg_exposure double, pnl_std double, sharpe_ratio double, "
    "win_days bigint, win_rate double"
)
# ``files_applied`` identifies the files of a simulation's last refresh; an analysis resets it.
_PROGRESS_SCHEMA = "simulation string, finished boolean, files_applied bigint"
RESULT_SCHEMAS = {
    **{f"{level}_daily_pnl": _DAILY_SCHEMA.format(level=level) for level in LEVELS},
    **{f"{level}_summary": _SUMMARY_SCHEMA.format(level=level) for level in LEVELS},
    "daily_total_pnl": "simulation string, trade_date date, total_pnl double",
}
# Concurrent Parquet writers share their encoding settings, so all tables use the same ones.
_SUM_COLUMNS_SCHEMA = ", ".join(RESULT_SCHEMAS.values())


def build_result_tables(daily_df: DataFrame) -> dict[str, DataFrame]:
    """Build the five result tables, keyed by name, from daily group rows with running totals."""
    tables = {"daily_total_pnl": attribution.compute_daily_totals_from_groups(daily_df)}
    for level in LEVELS:
        level_df = daily_df.where(F.col("group_level") == level)
        summary_df = attribution.group_summary(level_df)
        tables[f"{level}_daily_pnl"] = level_df.withColumnRenamed("group_label", level)
        tables[f"{level}_summary"] = summary_df.withColumnRenamed("group_label", level)
    return {
        name: df.select(StructType.fromDDL(RESULT_SCHEMAS[name]).names)
        for name, df in tables.items()
    }


class ResultStore:
    """Stores the combined positions and the five result tables under one ``root``.

    The five tables cannot be replaced atomically, so the ``progress`` table marks a simulation as
    unfinished before the writes and as finished afterwards. Readers see only finished simulations,
    and a restarted analysis knows which ones to recompute. ``layout`` applies only to new tables.
    """

    def __init__(self, spark: SparkSession, root: str, layout: str = "parquet"):
        self.spark = spark
        self.root = root
        self.layout = layout
        self.progress = KeyedTable(
            spark, f"{root}/progress", _PROGRESS_SCHEMA, ["simulation"]
        )
        self._all_finished: dict[int, bool] = {}

    def table(self, name: str) -> SimulationFolders | PackedTable:
        """Open a result table without filtering out unfinished simulations."""
        location = f"{self.root}/{name}"
        schema = RESULT_SCHEMAS[name]
        return open_simulation_table(
            self.spark,
            location,
            schema,
            self.layout,
            bounded=True,
            sums=_SUM_COLUMNS_SCHEMA,
        )

    def is_packed(self) -> bool:
        """Return whether the results use the ``packed`` layout."""
        return isinstance(self.table("daily_total_pnl"), PackedTable)

    def replace_combined(
        self,
        enriched_df: DataFrame,
        simulations: DataFrame,
        grouped: bool = False,
        gzip: bool = False,
    ) -> None:
        """Write positions enriched with mapping columns, sourced from files or from the history.

        Set ``grouped`` to skip a shuffle if the rows are already clustered by simulation.
        Set ``gzip`` to compress CSV files.
        """
        columns = enriched_df.columns
        optional_columns = {
            "note": F.col("note") if "note" in columns else extract_note_from_extras(),
            "extras": F.to_json("extras") if "extras" in columns else F.lit("{}"),
        }
        self._combined(gzip).replace(
            enriched_df.withColumns(optional_columns), simulations, grouped
        )

    def has_combined(self) -> bool:
        """Return whether the combined positions table exists."""
        return self._combined().exists()

    def combined(self, simulations: SimulationSelection = None) -> DataFrame:
        """Read the combined positions, parsing ``extras`` into a map."""
        if not self.has_combined():
            raise FileNotFoundError(
                f"No combined positions are stored under {self.root}."
            )
        extras = F.from_json("extras", "map<string,string>")
        return self._combined().read(simulations).withColumn("extras", extras)

    def replace_results(
        self, group_daily_df: DataFrame, simulations: DataFrame
    ) -> None:
        """Derive all five tables from daily group rows and write them for the given simulations.

        The daily rows are materialized first, so they may be read from the tables being replaced.
        """
        # One shuffle by simulation serves both the running totals and the daily table writes.
        histories = attribution.with_running_pnl(
            repartition_across_cores(group_daily_df, "simulation")
        )
        self.replace_histories(histories, simulations)

    def replace_histories(self, histories: DataFrame, simulations: DataFrame) -> None:
        """Write all five tables from ``group_histories`` output.

        The rows must already have running totals and be clustered by simulation.
        """
        # A new store has no other progress rows to preserve, and a snapshot is read without a join.
        write_progress = (
            self.progress.upsert if self.progress.exists() else self.progress.replace
        )
        daily_tables = {
            f"{level}_daily_pnl": self.table(f"{level}_daily_pnl") for level in LEVELS
        }
        if all(
            isinstance(table, PackedTable) and not table.exists()
            for table in daily_tables.values()
        ):
            self.mark(simulations, finished=False)
            derived_tables = build_result_tables(
                _write_daily_tables(list(daily_tables.values()), histories)
            )
            tables = {
                name: df
                for name, df in derived_tables.items()
                if name not in daily_tables
            }
        else:
            # ``pnl_pct`` compresses worst of all columns and can be recomputed from two others.
            materialized_df = materialize(
                histories.drop("pnl_pct"),
                disable_dictionary_for_doubles(histories.schema),
            )
            tables = build_result_tables(
                materialized_df.withColumn("pnl_pct", attribution.pnl_pct())
            )
            self.mark(simulations, finished=False)
        write_tasks = [
            partial(self.table(name).replace, df, simulations, name in daily_tables)
            for name, df in tables.items()
        ]
        run_concurrently(self.spark, *write_tasks)
        write_progress(_build_progress_rows(simulations, finished=True))

    def mark(self, simulations: DataFrame, finished: bool) -> None:
        """Mark these simulations as finished or about to change. No other status is written."""
        self.progress.upsert(_build_progress_rows(simulations, finished))

    def finished(self) -> DataFrame:
        """Return the simulations with complete results, along with their ``files_applied``."""
        return self.progress.read().where("finished").drop("finished")

    def half_refreshed(self) -> DataFrame:
        """Return the simulations whose last refresh stopped before all results were written."""
        return self.progress.read().where("NOT finished AND files_applied IS NOT NULL")

    def read(self, name: str, simulations: SimulationSelection = None) -> DataFrame:
        """Read a result table, excluding partially written simulations."""
        if not self.progress.exists():
            raise FileNotFoundError(f"No analysis is stored under {self.root}.")
        df = self.table(name).read(simulations)
        unfinished_df = self.progress.read().where(~F.col("finished"))
        version = self.progress.next_version()
        if version not in self._all_finished:
            self._all_finished[version] = unfinished_df.isEmpty()
        if self._all_finished[version]:
            return df
        return df.join(unfinished_df, "simulation", "left_anti")

    def daily_totals(self, simulations: SimulationSelection = None) -> DataFrame:
        """Read the daily P&L totals."""
        return self.read("daily_total_pnl", simulations)

    def group_days(self, simulations: SimulationSelection = None) -> DataFrame:
        """Read the daily group rows for all stored levels."""
        return self._both_levels("daily_pnl", simulations)

    def group_summary(self, simulations: SimulationSelection = None) -> DataFrame:
        """Read the group summaries for all stored levels."""
        return self._both_levels("summary", simulations)

    def inventory(self) -> DataFrame:
        """Return the row count and total P&L per simulation and table.

        A simulation's total should be the same in every table.
        """

        def read_table_pnl(name: str) -> DataFrame:
            return self.read(name).select(
                "simulation", F.lit(name).alias("result_table"), "total_pnl"
            )

        tables = run_concurrently(
            self.spark, *(partial(read_table_pnl, name) for name in RESULT_SCHEMAS)
        )
        return (
            reduce(DataFrame.unionByName, tables)
            .groupBy("simulation", "result_table")
            .agg(
                F.count("*").alias("stored_rows"), F.sum("total_pnl").alias("total_pnl")
            )
        )

    def _combined(self, gzip: bool = False) -> SimulationFolders | PackedTable:
        location = f"{self.root}/combined_positions"
        return open_simulation_table(
            self.spark, location, COMBINED_SCHEMA, self.layout, gzip=gzip
        )

    def _both_levels(
        self, table_suffix: str, simulations: SimulationSelection
    ) -> DataFrame:
        def read_level(level: str) -> DataFrame:
            return _to_group_rows(
                self.read(f"{level}_{table_suffix}", simulations), level
            )

        level_dfs = run_concurrently(
            self.spark, *(partial(read_level, level) for level in LEVELS)
        )
        return reduce(DataFrame.unionByName, level_dfs)


def _write_daily_tables(tables: list[PackedTable], histories: DataFrame) -> DataFrame:
    """Write the daily rows directly to each level's new table and read them back.

    They are the bulk of the results, and with no existing data to overwrite they don't need to be
    materialized first.
    """
    level = F.col("group_level")
    label_columns = {
        name: F.when(level == name, F.col("group_label")) for name in LEVELS
    }
    daily_df = histories.withColumns(
        {**label_columns, "pnl_pct": attribution.pnl_pct()}
    )
    table_index = F.array_position(F.lit(list(LEVELS)), level) - 1
    KeyedTable.replace_together(
        [table.keyed for table in tables], daily_df, table_index
    )
    stored_dfs = (
        _to_group_rows(table.read(), name) for table, name in zip(tables, LEVELS)
    )
    return reduce(DataFrame.unionByName, stored_dfs)


def _to_group_rows(df: DataFrame, level: str) -> DataFrame:
    return df.select(
        "simulation",
        F.lit(level).alias("group_level"),
        F.col(level).alias("group_label"),
        *df.drop("simulation", level).columns,
    )


def _build_progress_rows(simulations: DataFrame, finished: bool) -> DataFrame:
    files_applied = (
        F.col("files_applied")
        if "files_applied" in simulations.columns
        else F.lit(None)
    )
    return simulations.withColumns(
        {"finished": F.lit(finished), "files_applied": files_applied.cast("long")}
    )
