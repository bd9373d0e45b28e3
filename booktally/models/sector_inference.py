"""Infer a symbol's sector from its daily price moves.

Each symbol is assigned the sector whose mean daily move, net of the market's, is most similar to
its own. A symbol is excluded from its own sector's mean (leave-one-out), so predictions for mapped
symbols are a fair test of the method. Moves are rounded to integers to make that subtraction exact.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from booktally.functions.statistics import argmax
from booktally.operators.mapping import IndustryMapping
from booktally.operators.taxonomy import OTHER_LABEL
from booktally.scaling.execution import materialize

# Scale of the Cauchy weights, as a fraction of price. Small moves keep almost full weight and larger
# ones are increasingly damped, so mistyped marks have little effect and no rows need to be dropped.
MOVE_SCALE = 0.2

_PARTS_PER_MILLION = 1_000_000


def get_known_sectors(mapping: IndustryMapping) -> DataFrame:
    """Return ``known_sector`` for symbols mapped to exactly one sector, excluding ``OTHER_LABEL``."""
    return (
        mapping.classified()
        .groupBy(F.col("symbol").alias("rsymbol"))
        .agg(
            F.min("sector").alias("known_sector"), F.max("sector").alias("last_sector")
        )
        .where(
            (F.col("known_sector") == F.col("last_sector"))
            & (F.col("known_sector") != OTHER_LABEL)
        )
        .drop("last_sector")
    )


def infer_sectors(positions: DataFrame, mapping: IndustryMapping) -> DataFrame:
    """Return ``priced_days``, ``known_sector`` and ``predicted_sector`` for each traded symbol.

    A priced symbol with no dates in common with any mapped symbol falls back to the most common
    sector among the other symbols.
    """
    moves = materialize(
        _compute_daily_moves(positions).join(
            get_known_sectors(mapping), "rsymbol", "left"
        )
    )
    symbols = materialize(
        moves.groupBy("rsymbol", "known_sector").agg(
            F.count_if("priced").alias("priced_days")
        )
    )
    prediction = F.coalesce("best_match", _leave_one_out_sector_mode(symbols))
    return symbols.join(
        _find_best_sector_matches(moves.dropna(subset="move")), "rsymbol", "left"
    ).select(
        "rsymbol",
        "priced_days",
        "known_sector",
        F.when(F.col("priced_days") > 0, prediction).alias("predicted_sector"),
    )


def _compute_daily_moves(positions: DataFrame) -> DataFrame:
    is_priced = (F.col("mark") > 0) & (F.col("cmark") > 0)
    raw_return = F.try_divide("mark", "cmark") - 1
    damped_return = F.nanvl(
        raw_return / (1 + (raw_return / MOVE_SCALE) ** 2), F.lit(0.0)
    )
    move_ppm = F.when(is_priced, F.rint(damped_return * _PARTS_PER_MILLION))
    return (
        positions.where(F.col("rsymbol").isNotNull())
        .groupBy("rsymbol", "trade_date")
        .agg(
            F.bool_or(is_priced).alias("priced"), F.rint(F.avg(move_ppm)).alias("move")
        )
    )


def _find_best_sector_matches(moves: DataFrame) -> DataFrame:
    # One row per date with one entry per sector, so this is small enough to broadcast.
    market_stats = (
        moves.groupBy("trade_date", F.col("known_sector").alias("sector"))
        .agg(F.sum("move").alias("sector_sum"), F.count("*").alias("sector_size"))
        .groupBy("trade_date")
        .agg(
            (F.sum("sector_sum") / F.sum("sector_size")).alias("market_move"),
            F.collect_list(F.struct("sector", "sector_sum", "sector_size")).alias(
                "sectors"
            ),
        )
    )
    is_own_sector = F.col("sector").eqNullSafe(F.col("known_sector")).cast("int")
    peer_count = F.col("sector_size") - is_own_sector
    peer_move = (
        F.col("sector_sum") - is_own_sector * F.col("move")
    ) / peer_count - F.col("market_move")
    symbol_move = F.col("move") - F.col("market_move")
    similarity = F.try_divide(
        F.sum(symbol_move * peer_move), F.sqrt(F.sum(peer_move * peer_move))
    )
    return (
        moves.join(F.broadcast(market_stats), "trade_date")
        .select("rsymbol", "known_sector", "move", "market_move", F.inline("sectors"))
        .where(F.col("sector").isNotNull() & (peer_count > 0))
        .groupBy("rsymbol", "sector")
        .agg(similarity.alias("likeness"))
        .groupBy("rsymbol")
        .agg(argmax("sector", "likeness", "sector").alias("best_match"))
    )


def _leave_one_out_sector_mode(symbols: DataFrame) -> Column:
    """Return the most common sector among the other symbols (lowest label on ties, null if none)."""
    sector_counts = (
        symbols.dropna(subset="known_sector").groupBy("known_sector").count()
    )
    # After leaving one symbol out, the mode is always one of the two most common sectors.
    top_sectors = sector_counts.orderBy(F.desc("count"), "known_sector").take(2)
    candidates = []
    for sector, symbol_count in top_sectors:
        peer_count = symbol_count - F.col("known_sector").eqNullSafe(sector).cast("int")
        candidate = F.struct(
            (-peer_count).alias("rarity"), F.lit(sector).alias("sector")
        )
        candidates.append(F.when(peer_count > 0, candidate))
    return (
        F.array_min(F.array(*candidates))["sector"]
        if candidates
        else F.lit(None).cast("string")
    )
