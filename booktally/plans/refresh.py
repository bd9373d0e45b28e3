"""Incrementally refresh stored P&L results from new, late and corrected files."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from booktally.functions.dates import cumulative_window
from booktally.operators import attribution
from booktally.operators.attribution import DAY_KEY
from booktally.plans.intake import Intake
from booktally.scaling.execution import run_concurrently, materialize, materialize_all
from booktally.scaling.joins import dimension_join
from booktally.scope import only
from booktally.sources.inputs import Inputs
from booktally.storage.keyed import KeyedTable
from booktally.storage.results import ResultStore

# A daily total counts as restated when it changes by more than half a cent.
RESTATEMENT_THRESHOLD = 0.005


def refresh_results(inputs: Inputs, simulations: DataFrame, results: str) -> DataFrame:
    """Apply each valid file to the results under ``results``, and return the diff of daily totals.

    A file replaces its simulation's whole day, and a header-only file deletes the day. Stored
    combined positions, if any, are updated along with the results. A simulation is refreshed only
    if it has valid files and they differ from those applied by its last refresh.

    The affected daily rows are first backed up under ``<results>/before_refresh``. If a refresh is
    interrupted, the next one resumes from that backup, so it loses no earlier delivery and still
    reports the full diff.
    """
    spark = inputs.spark
    store = ResultStore(inputs.spark, results)
    intake, stored_days = run_concurrently(
        spark,
        partial(Intake, inputs.deliveries(results), simulations),
        store.group_days,
    )
    backup = KeyedTable(
        spark, f"{results}/before_refresh", stored_days.schema.toDDL(), ["simulation"]
    )
    interrupted = store.half_refreshed().select("simulation")
    recovered_days = only(backup.read(), interrupted)
    old_totals, to_refresh = materialize_all(
        store.daily_totals().unionByName(
            attribution.compute_daily_totals_from_groups(recovered_days)
        ),
        intake.fingerprints()
        .join(store.finished(), ["simulation", "files_applied"], "left_anti")
        .join(interrupted, "simulation", "full")
        .fillna({"files_applied": 0}),
    )
    if to_refresh.isEmpty():
        return diff_daily_totals(old_totals, old_totals)

    delivered_days = materialize(intake.days())

    def upsert_days(
        existing: DataFrame, updates: DataFrame, partition_column: str
    ) -> DataFrame:
        unchanged = dimension_join(
            existing, delivered_days, DAY_KEY, "left_anti", spread_by=[partition_column]
        )
        return unchanged.unionByName(updates, allowMissingColumns=True)

    old_days = only(stored_days, to_refresh).unionByName(recovered_days)
    unfinished = to_refresh.join(store.finished(), "simulation", "left_anti")
    unanalyzed = unfinished.join(interrupted, "simulation", "left_anti")
    if (
        "positions" in inputs.locations
        and not store.has_combined()
        and not unanalyzed.isEmpty()
    ):
        recomputed = attribution.group_days(
            only(inputs.positions, unanalyzed), inputs.mapping
        )
        old_days = old_days.unionByName(recomputed, allowMissingColumns=True)
    backup.replace(old_days)
    store.mark(to_refresh, finished=False)

    new_positions = intake.positions(to_refresh)
    new_days = attribution.group_days(new_positions, inputs.mapping)
    old_days = backup.read().select(new_days.columns)
    if store.has_combined():
        enriched = inputs.mapping.enrich(new_positions)
        combined = materialize(
            upsert_days(store.combined(to_refresh), enriched, "rsymbol")
        )
        store.replace_combined(combined, to_refresh)
        # After an interrupted run, the combined positions may be newer than the backup.
        old_days = old_days.join(unfinished, "simulation", "left_anti").unionByName(
            attribution.compute_group_days_from_enriched(only(combined, unfinished))
        )
    store.replace_results(upsert_days(old_days, new_days, "group_label"), to_refresh)
    return diff_daily_totals(old_totals, store.daily_totals())


def diff_daily_totals(old_totals: DataFrame, new_totals: DataFrame) -> DataFrame:
    """Return each day's old and new total, its change type, and the new cumulative P&L."""
    old_pnl = F.col("old_pnl")
    new_pnl = F.col("new_pnl")
    change_type = (
        F.when(old_pnl.isNull(), "added")
        .when(new_pnl.isNull(), "removed")
        .when(F.abs(new_pnl - old_pnl) > RESTATEMENT_THRESHOLD, "restated")
        .otherwise("same")
    )
    cumulative_pnl = F.coalesce(
        F.sum(new_pnl).over(cumulative_window("simulation")), F.lit(0.0)
    )
    return (
        old_totals.withColumnRenamed("total_pnl", "old_pnl")
        .join(new_totals.withColumnRenamed("total_pnl", "new_pnl"), DAY_KEY, "full")
        .withColumns({"change_type": change_type, "cumulative_pnl": cumulative_pnl})
    )
