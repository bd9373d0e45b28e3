"""Aggregates that do not require daily granularity.

They build on ``compute_symbol_totals``, which pre-aggregates positions across days *before* the
join to the mapping. Functions that take ``labelled_totals`` expect those totals with ``weight``
and label columns.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from booktally.functions.dates import trade_year, year_month
from booktally.functions.numbers import (
    round_for_comparison,
    exposure,
    percent_or_zero,
    total,
)
from booktally.operators.attribution import GROUP_KEY, LEVEL_KEY
from booktally.operators.mapping import (
    IndustryMapping,
    explode_levels,
    match_symbols,
    apply_row_weight,
)
from booktally.operators.taxonomy import LEVELS
from booktally.scaling.ranking import take_top_and_bottom_n


def compute_symbol_totals(positions: DataFrame, *extra_keys: Column | str) -> DataFrame:
    """Compute sums and counts per simulation and symbol. Spark prunes any unused aggregates."""
    return positions.groupBy("simulation", "rsymbol", *extra_keys).agg(
        F.count("*").alias("rows"),
        F.min("trade_date").alias("first_date"),
        F.max("trade_date").alias("last_date"),
        total("pl").alias("pl"),
        total(F.abs(exposure())).alias("gross_exposure"),
        F.sum("quantity").alias("quantity_sum"),
        F.count("quantity").alias("quantities"),
        F.sum("mark").alias("mark_sum"),
        F.count("mark").alias("marks"),
    )


def compute_labelled_totals(
    positions: DataFrame, mapping: IndustryMapping
) -> DataFrame:
    """Return symbol totals with their weight and labels, including unmatched symbols."""
    return mapping.tag(compute_symbol_totals(positions), keep_unmatched=True)


def compute_labelled_totals_from_enriched(
    enriched: DataFrame, *extra_keys: Column | str
) -> DataFrame:
    """Return labelled symbol totals from positions already joined to the mapping."""
    return compute_symbol_totals(enriched, *LEVELS, *extra_keys).withColumn(
        "weight", F.lit(1)
    )


def profile_dataset(labelled_totals: DataFrame) -> DataFrame:
    """Summarize each simulation's row counts, date range, distinct counts and P&L over all rows."""
    return labelled_totals.groupBy("simulation").agg(
        F.sum(apply_row_weight("rows")).alias("position_rows"),
        F.sum(F.when(F.col("sector").isNull(), F.col("rows")).otherwise(0)).alias(
            "unmatched_rows"
        ),
        F.min("first_date").alias("first_date"),
        F.max("last_date").alias("last_date"),
        F.count_distinct("rsymbol").alias("symbols"),
        *(
            F.array_size(F.collect_set(level)).cast("long").alias(f"{level}s")
            for level in LEVELS
        ),
        F.sum(apply_row_weight("pl")).alias("total_pnl"),
    )


def compute_group_distribution(labelled_totals: DataFrame) -> DataFrame:
    """Count position rows per group. ``size_rank`` is 1 for a simulation's largest at each level."""
    rank_window = Window.partitionBy(LEVEL_KEY).orderBy(
        F.desc("position_rows"), "group_label"
    )
    return (
        explode_levels(labelled_totals.where(F.col("sector").isNotNull()))
        .groupBy(GROUP_KEY)
        .agg(F.sum(apply_row_weight("rows")).alias("position_rows"))
        .withColumn("size_rank", F.row_number().over(rank_window))
    )


def compute_symbol_pnl(labelled_totals: DataFrame) -> DataFrame:
    """Compute each symbol's total P&L, average quantity, average mark and sector.

    A symbol mapped to several sectors gets the label that sorts first.
    """
    return (
        labelled_totals.where(F.col("rsymbol").isNotNull())
        .groupBy("simulation", "rsymbol")
        .agg(
            F.sum(apply_row_weight("pl")).alias("total_pnl"),
            F.try_divide(F.sum("quantity_sum"), F.sum("quantities")).alias(
                "avg_quantity"
            ),
            F.try_divide(F.sum("mark_sum"), F.sum("marks")).alias("avg_mark"),
            F.min("sector").alias("sector"),
        )
    )


def top_bottom_symbols(symbol_pnl: DataFrame, n: int = 10) -> DataFrame:
    """Return each simulation's top and bottom ``n`` rows from ``compute_symbol_pnl``.

    Both lists are ranked by descending P&L.
    """
    sort_cols = [-round_for_comparison("total_pnl"), F.col("rsymbol")]
    return take_top_and_bottom_n(symbol_pnl, ["simulation"], sort_cols, n).select(
        "simulation", "list_name", "list_rank", *symbol_pnl.drop("simulation").columns
    )


def monthly_pnl(monthly_totals: DataFrame) -> DataFrame:
    """Compute each simulation's monthly P&L from weighted symbol totals per ``trade_month``."""
    return monthly_totals.groupBy("simulation", year_month("trade_month")).agg(
        F.sum(apply_row_weight("pl")).alias("total_pnl")
    )


def reconcile_pnl(monthly_totals: DataFrame) -> DataFrame:
    """Reconcile monthly P&L with the source files, isolating unmapped and multiply mapped symbols.

    ``file_pnl`` counts each row once. ``attributed_pnl`` is the sum over all groups, and
    ``combined_pnl`` adds the unmatched rows to that.
    """
    pl, matched = F.col("pl"), F.col("matched")
    return monthly_totals.groupBy("simulation", year_month("trade_month")).agg(
        total(pl).alias("file_pnl"),
        total(F.when(~matched, pl)).alias("unmatched_pnl"),
        total(pl * (F.col("weight") - 1)).alias("multiplied_pnl"),
        total(F.when(matched, apply_row_weight(pl))).alias("attributed_pnl"),
        total(apply_row_weight(pl)).alias("combined_pnl"),
    )


def find_unmatched_symbols(positions: DataFrame, industry: DataFrame) -> DataFrame:
    """Return symbols missing from the mapping, including null, with their row counts and P&L."""
    return (
        match_symbols(compute_symbol_totals(positions), industry, keep_unmatched=True)
        .where(~F.col("matched"))
        .groupBy("rsymbol")
        .agg(
            F.sum("rows").alias("position_rows"),
            F.count("*").alias("simulation_count"),
            F.sum("pl").alias("total_pnl"),
            F.min("first_date").alias("first_date"),
            F.max("last_date").alias("last_date"),
        )
    )


def compute_reclassification_impact(
    positions: DataFrame, mapping: IndustryMapping
) -> DataFrame:
    """Total the symbols, rows and P&L that change group between the original and new codes."""
    transition_cols = ["group_level", "from_group", "to_group"]
    level_transitions = [
        F.struct(
            F.lit(level).alias("group_level"),
            mapping.taxonomy.label(level, "orig_industry").alias("from_group"),
            mapping.taxonomy.label(level, "new_industry").alias("to_group"),
        )
        for level in LEVELS
    ]
    reclassified = mapping.industry.select(
        "symbol", F.inline(F.array(*level_transitions))
    ).where(F.col("from_group") != F.col("to_group"))
    return (
        match_symbols(compute_symbol_totals(positions), reclassified, transition_cols)
        .groupBy("simulation", *transition_cols)
        .agg(
            F.count("*").alias("symbols"),
            F.sum(apply_row_weight("rows")).alias("position_rows"),
            F.sum(apply_row_weight("pl")).alias("moved_pnl"),
        )
    )


def compute_long_short_attribution(
    positions: DataFrame, mapping: IndustryMapping
) -> DataFrame:
    """Compute yearly sector P&L by position side, with the return on gross exposure."""
    quantity = F.col("quantity")
    side = (
        F.when(quantity > 0, "long")
        .when(quantity < 0, "short")
        .when(quantity == 0, "flat")
        .otherwise("unknown")
    )
    return (
        mapping.tag(
            compute_symbol_totals(positions, trade_year(), side.alias("side")),
            ["sector"],
        )
        .groupBy("simulation", "trade_year", "sector", "side")
        .agg(
            F.sum(apply_row_weight("rows")).alias("position_rows"),
            F.sum(apply_row_weight("pl")).alias("total_pnl"),
            F.sum(apply_row_weight("gross_exposure")).alias("gross_exposure"),
        )
        .withColumn("pnl_pct", percent_or_zero("total_pnl", "gross_exposure"))
    )


def compute_yearly_sector_pnl(
    positions: DataFrame, mapping: IndustryMapping
) -> DataFrame:
    """Compute each simulation's ``total_pnl`` per calendar year and sector."""
    return (
        mapping.tag(compute_symbol_totals(positions, trade_year()), ["sector"])
        .groupBy("simulation", "trade_year", "sector")
        .agg(F.sum(apply_row_weight("pl")).alias("total_pnl"))
    )
