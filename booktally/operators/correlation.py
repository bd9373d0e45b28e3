"""Pearson correlation of daily P&L between comparison members and between groups."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from booktally.functions.numbers import RELATIVE_TOLERANCE, nan_to_null
from booktally.functions.statistics import (
    CORRELATION_DECIMALS,
    correlation_strength,
    dot_product,
)
from booktally.operators.alignment import Alignment
from booktally.operators.attribution import GROUP_KEY, LEVEL_KEY
from booktally.operators.comparison import SCOPE_KEY
from booktally.scaling.execution import (
    materialize,
    register_module_by_value,
    repartition_across_cores,
)
from booktally.scaling.tiles import generate_ordered_pairs

register_module_by_value(__name__)

# Mean correlation above which a comparison's members are classified as similar.
SIMILARITY_THRESHOLD = 0.5


def compute_member_correlations(alignment: Alignment) -> DataFrame:
    """Correlate each member pair on the dates *all* members share; null if either is constant."""
    unit_vectors = materialize(alignment.standardised().drop("volatility"))
    raw_correlation = F.col("product")
    return (
        generate_ordered_pairs(unit_vectors, [*SCOPE_KEY, "common_days"], "list_order")
        .withColumn("product", nan_to_null(dot_product("direction_a", "direction_b")))
        .withColumns(
            {
                "pair_label": F.concat_ws("_vs_", "simulation_a", "simulation_b"),
                "correlation": raw_correlation
                / F.greatest(F.abs(raw_correlation), F.lit(1.0)),
                "strength": correlation_strength(raw_correlation),
            }
        )
        .drop("direction_a", "direction_b", "product")
    )


def correlation_summary(correlations: DataFrame) -> DataFrame:
    """Return each comparison's most and least correlated pairs, mean and similarity verdict."""
    rounded_corr = F.round("correlation", CORRELATION_DECIMALS)
    tiebreak_cols = ["list_order_a", "list_order_b"]
    return (
        correlations.where(F.col("correlation").isNotNull())
        .groupBy(SCOPE_KEY)
        .agg(
            F.count("*").alias("pair_count"),
            F.min_by("pair_label", F.struct(-rounded_corr, *tiebreak_cols)).alias(
                "highest_pair"
            ),
            F.max(rounded_corr).alias("highest_correlation"),
            F.min_by("pair_label", F.struct(rounded_corr, *tiebreak_cols)).alias(
                "lowest_pair"
            ),
            F.min(rounded_corr).alias("lowest_correlation"),
            F.avg(rounded_corr).alias("avg_correlation"),
            F.when(F.avg(rounded_corr) > SIMILARITY_THRESHOLD, "similar")
            .otherwise("divergent")
            .alias("verdict"),
        )
    )


def group_correlation(group_pnl: DataFrame) -> DataFrame:
    """Compute the full correlation matrix of each simulation's groups, with one row per cell.

    Uses pairwise-complete observations: each *pair* uses the dates both groups have, with no zero
    filling. Each task processes one date-by-group matrix at a time, avoiding a self-join on date.
    """
    days = group_pnl.select(
        *GROUP_KEY, F.unix_date("trade_date").alias("day"), "total_pnl"
    )
    grouped = repartition_across_cores(days, *LEVEL_KEY).groupBy(LEVEL_KEY)
    return grouped.applyInPandas(
        _correlate_groups,
        "simulation string, group_level string, group_a string, group_b string, "
        "shared_days bigint, correlation double",
    )


def _correlate_groups(key: tuple, days: pd.DataFrame) -> pd.DataFrame:
    matrix = days.pivot(index="day", columns="group_label", values="total_pnl")
    pnl = matrix.to_numpy()
    labels = matrix.columns.to_numpy()
    shared_days, correlation = np.zeros((2, len(labels), len(labels)))
    for i in range(len(labels)):
        row_slice, col_slice = np.s_[i, i:], np.s_[i:, i]
        shared_days[row_slice], correlation[row_slice] = _correlate_with_columns(
            pnl[:, i], pnl[:, i:]
        )
        shared_days[col_slice], correlation[col_slice] = (
            shared_days[row_slice],
            correlation[row_slice],
        )
    return pd.DataFrame(
        {
            "simulation": key[0],
            "group_level": key[1],
            "group_a": np.repeat(labels, len(labels)),
            "group_b": np.tile(labels, len(labels)),
            "shared_days": shared_days.ravel().astype(int),
            "correlation": correlation.ravel(),
        }
    )


def _correlate_with_columns(
    series: np.ndarray, matrix: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return overlap counts and correlations per column. NaN marks missing or undefined values."""
    is_observed = ~np.isnan(series)
    series = series[is_observed, None]
    matrix = matrix[is_observed]
    mask = ~np.isnan(matrix)
    with np.errstate(invalid="ignore", divide="ignore"):
        x = _centre_columns(np.broadcast_to(series, matrix.shape), mask)
        y = _centre_columns(matrix, mask)
        correlation = (x * y).sum(0) / np.sqrt((x * x).sum(0) * (y * y).sum(0))
    return mask.sum(0), np.clip(correlation, -1, 1)


def _centre_columns(values: np.ndarray, mask: np.ndarray) -> np.ndarray:
    """Mean-centre each column where ``mask`` is true; other rows and constant columns are exactly 0."""
    shifted = np.where(mask, values - values.min(0, where=mask, initial=np.inf), 0)
    has_variance = shifted.max(0, initial=0) >= RELATIVE_TOLERANCE * np.abs(values).max(
        0, where=mask, initial=0
    )
    return np.where(mask & has_variance, shifted - shifted.sum(0) / mask.sum(0), 0)
