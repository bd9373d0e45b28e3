"""Restate stored positions and P&L results after a revision of the industry mapping."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from booktally import filesystem
from booktally.operators import attribution, symbols
from booktally.operators.attribution import DAY_KEY, GROUP_KEY
from booktally.operators.histories import group_histories
from booktally.operators.mapping import IndustryMapping, apply_row_weight
from booktally.operators.taxonomy import LEVELS
from booktally.plans.analyze import analyze_combined
from booktally.plans.combine import combine_position_files
from booktally.plans.intake import Intake
from booktally.scaling.execution import materialize, materialize_all
from booktally.scaling.joins import dimension_join
from booktally.scope import only
from booktally.sources import industry_files
from booktally.sources.inputs import Inputs
from booktally.storage.results import ResultStore

_CODE_COLUMNS = ("orig_industry", "new_industry")


class Restatement(NamedTuple):
    """The restated simulations, and each group's row count and P&L before and after."""

    simulations: DataFrame
    groups: DataFrame


def restate_results(inputs: Inputs, results: str) -> Restatement:
    """Apply the delivered revisions to the whole history of the results stored under ``results``.

    ``inputs`` must hold the positions and mapping that produced those results. A
    symbol-to-simulation index identifies the simulations that ever held a reclassified symbol. Only
    those are recomputed and fully overwritten, which drops groups and days left without rows.

    The simulations to recompute depend only on the inputs, so the job is idempotent and safe to
    retry after an interruption. Stored combined positions are not updated; see ``restate_load``.
    """
    store = ResultStore(inputs.spark, results)
    if not store.progress.exists():
        raise FileNotFoundError(f"No analysis is stored under {results}.")
    symbol_totals = symbols.compute_symbol_totals(inputs.positions).select(
        "rsymbol", "simulation", "rows", "pl"
    )
    holdings, revisions = materialize_all(
        only(symbol_totals, store.progress.read()),
        industry_files.parse_mapping_lines(inputs.industry_files),
    )
    old_mapping = inputs.mapping
    new_mapping = replace(
        old_mapping,
        industry=materialize(
            industry_files.upsert_revisions(old_mapping.industry, revisions)
        ),
    )
    remapped_symbols = materialize(
        find_remapped_symbols(old_mapping, new_mapping, revisions)
    )
    affected_holdings = dimension_join(
        holdings, remapped_symbols, ["rsymbol"], "left_semi", spread_by=["simulation"]
    )
    to_restate = materialize(affected_holdings.select("simulation").distinct())
    if not to_restate.isEmpty():
        to_group_days = partial(attribution.group_days, mapping=new_mapping)
        histories = group_histories(only(inputs.positions, to_restate), to_group_days)
        store.replace_histories(histories, to_restate)

    row_count = F.sum(apply_row_weight("rows"))
    before = old_mapping.aggregate_by_group(
        holdings, [], [row_count.alias("old_rows"), attribution.total_pnl()]
    )
    after = new_mapping.aggregate_by_group(holdings, [], [row_count.alias("new_rows")])
    stored_pnl = store.group_summary().select(
        *GROUP_KEY, F.col("total_pnl").alias("new_pnl")
    )
    groups = (
        before.join(after, GROUP_KEY, "full")
        .join(stored_pnl, GROUP_KEY, "full")
        .fillna(0)
    )
    old_pnl = F.col("total_pnl").alias("old_pnl")
    return Restatement(
        to_restate,
        groups.select(*GROUP_KEY, "old_rows", "new_rows", old_pnl, "new_pnl"),
    )


def restate_load(
    inputs: Inputs,
    simulations: DataFrame,
    results: str,
    layout: str = "csv",
    other_outputs: Sequence[str] = (),
) -> DataFrame:
    """Apply the delivered revisions to the data loaded from position files into ``results``.

    Pass the same arguments as for the original load. A simulation is restated if it holds a symbol
    whose codes change, even within the same groups. Its combined positions, wide tables and load
    report rows are rebuilt, as are its results if it was analyzed. Returns those simulations.

    Stored rows can't be re-enriched in place, because a position whose symbol was mapped twice is
    indistinguishable from two positions. The source files are therefore reread, and if a stored day
    no longer has a valid file, the job fails before writing anything. The job is idempotent and
    safe to retry after an interruption.
    """
    spark = inputs.spark
    store = ResultStore(inputs.spark, results, layout)
    stored_positions = store.combined(simulations)
    revisions = materialize(industry_files.parse_mapping_lines(inputs.industry_files))
    revised_inputs = inputs.with_industry(
        materialize(industry_files.upsert_revisions(inputs.industry, revisions))
    )
    remapped_symbols = materialize(
        find_remapped_symbols(
            inputs.mapping, revised_inputs.mapping, revisions, _CODE_COLUMNS
        )
    )
    affected_positions = dimension_join(
        stored_positions, remapped_symbols, ["rsymbol"], "left_semi", spread_by=DAY_KEY
    )
    # An interrupted run may have deleted a simulation's positions without rewriting them.
    unfinished = store.progress.read().where("NOT finished").select("simulation")
    affected_simulations = materialize(
        affected_positions.select("simulation").union(unfinished).distinct()
    )
    to_restate = materialize(only(simulations, affected_simulations))
    if to_restate.isEmpty():
        return to_restate.select("simulation")

    delivered_days = Intake(
        inputs.deliveries(results, *other_outputs), to_restate
    ).days()
    missing_day = (
        store.combined(to_restate)
        .select(DAY_KEY)
        .distinct()
        .join(delivered_days, DAY_KEY, "left_anti")
        .first()
    )
    if missing_day:
        raise FileNotFoundError(
            f"{missing_day.simulation} has no sound file for {missing_day.trade_date} now."
        )
    analyzed = materialize(only(store.progress.read(), to_restate).select("simulation"))
    has_results = not analyzed.isEmpty()
    if has_results:
        store.mark(analyzed, finished=False)
    has_wide_tables = filesystem.exists(spark, f"{results}/simulations")
    combine_position_files(
        revised_inputs, to_restate, results, layout, other_outputs, has_wide_tables
    )
    if has_results:
        analyze_combined(spark, results, analyzed, layout=layout)
    return to_restate.select("simulation")


def find_remapped_symbols(
    old_mapping: IndustryMapping,
    new_mapping: IndustryMapping,
    revisions: DataFrame,
    columns: Sequence[str] = LEVELS,
) -> DataFrame:
    """Return each ``rsymbol`` whose ``columns`` values or row counts differ between the mappings.

    Symbols with conflicting ``revisions`` are also included, because an earlier restatement may
    have applied a revision that the latest one reverts.
    """
    key_columns = ["symbol", *columns]
    before, after = (
        mapping.classified().select(key_columns)
        for mapping in (old_mapping, new_mapping)
    )
    changed = (
        before.withColumn("sign", F.lit(-1))
        .union(after.withColumn("sign", F.lit(1)))
        .groupBy(key_columns)
        .agg(F.sum("sign").alias("change"))
        .where(F.col("change") != 0)
    )
    distinct_revisions = (
        new_mapping.taxonomy.classify(revisions).select(key_columns).distinct()
    )
    conflicting = distinct_revisions.groupBy("symbol").count().where(F.col("count") > 1)
    return (
        changed.select("symbol")
        .union(conflicting.select("symbol"))
        .distinct()
        .toDF("rsymbol")
    )
