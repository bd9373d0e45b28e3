"""Factor models of daily P&L: PCA of a simulation's sector P&L and betas to market sectors."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from booktally.functions.numbers import RELATIVE_TOLERANCE, nan_to_null, total
from booktally.operators.attribution import daily_totals
from booktally.operators.mapping import IndustryMapping, apply_row_weight
from booktally.scaling.execution import (
    register_module_by_value,
    repartition_across_cores,
)

register_module_by_value(__name__)

# Clip each position's daily percent return to this magnitude to limit the impact of mistyped marks.
MAX_RETURN = 20.0


def compute_principal_factor(sector_pnl: DataFrame) -> DataFrame:
    """Compute the first principal component of each simulation's daily sector P&L.

    A sector's P&L is filled with 0 on the simulation's dates where it has no positions. The sign is
    chosen so that the largest ``loading`` by magnitude is positive. Simulations with a single date
    or zero variance produce no rows.
    """
    return (
        repartition_across_cores(sector_pnl, "simulation")
        .groupBy("simulation")
        .applyInPandas(
            _fit_principal_factor,
            "simulation string, sector string, factor_variance double, explained_share double, "
            "loading double",
        )
    )


def compute_sector_returns(positions: DataFrame, mapping: IndustryMapping) -> DataFrame:
    """Compute ``market_return`` per date and sector: the mean percent return, or 0 if none is valid."""
    pct_return = nan_to_null((F.try_divide("mark", "cmark") - 1) * 100)
    clipped_return = F.when(
        (F.col("cmark") > 0) & pct_return.isNotNull(),
        F.least(F.greatest(pct_return, F.lit(-MAX_RETURN)), F.lit(MAX_RETURN)),
    )
    total_weight = F.sum(F.when(clipped_return.isNotNull(), F.col("weight")))
    return (
        mapping.tag(positions, ["sector"])
        .groupBy("trade_date", "sector")
        .agg(
            (
                total(apply_row_weight(clipped_return))
                / F.coalesce(total_weight, F.lit(1))
            ).alias("market_return")
        )
    )


def fit_sector_betas(
    positions: DataFrame,
    mapping: IndustryMapping,
    penalty: float = 1.0,
    min_days: int = 30,
) -> DataFrame:
    """Fit a ridge regression of each simulation's daily totals on the sector market returns.

    ``beta`` is the P&L per percentage point of sector return. The intercept ``alpha`` is not
    penalised. The returns table has only one value per date and sector, so it is collected to the
    driver and shipped to every task.
    """
    returns = compute_sector_returns(positions, mapping)
    market_returns = (
        pd.DataFrame(returns.collect(), columns=returns.columns)
        .pivot(index="trade_date", columns="sector", values="market_return")
        .fillna(0.0)
    )

    def fit_ridge(days: pd.DataFrame) -> pd.DataFrame:
        if len(days) < min_days:
            return pd.DataFrame()
        factors = market_returns.loc[days["trade_date"]].to_numpy()
        pnl = days["total_pnl"].to_numpy()
        centred = factors - factors.mean(0)
        normal_matrix = centred.T @ centred + penalty * np.eye(centred.shape[1])
        beta = np.linalg.solve(normal_matrix, centred.T @ (pnl - pnl.mean()))
        return pd.DataFrame(
            {
                "simulation": days["simulation"].iloc[0],
                "sector": market_returns.columns,
                "beta": beta,
                "alpha": pnl.mean() - factors.mean(0) @ beta,
            }
        )

    return (
        repartition_across_cores(
            daily_totals(positions, mapping.industry), "simulation"
        )
        .groupBy("simulation")
        .applyInPandas(
            fit_ridge, "simulation string, sector string, beta double, alpha double"
        )
    )


def _fit_principal_factor(days: pd.DataFrame) -> pd.DataFrame:
    pnl_matrix = days.pivot(
        index="trade_date", columns="sector", values="total_pnl"
    ).fillna(0.0)
    # Subtracting the first day preserves the covariance and makes a constant series exactly 0.
    shifted_pnl = (pnl_matrix - pnl_matrix.iloc[0]).to_numpy()
    exceeds_tolerance = np.abs(shifted_pnl) > RELATIVE_TOLERANCE * np.abs(
        pnl_matrix.to_numpy()
    )
    if not exceeds_tolerance.any() or not np.isfinite(shifted_pnl).all():
        return pd.DataFrame()
    covariance = np.atleast_2d(np.cov(shifted_pnl, rowvar=False))
    eigenvalues, eigenvectors = np.linalg.eigh(covariance)
    loading = eigenvectors[:, -1]
    return pd.DataFrame(
        {
            "simulation": days["simulation"].iloc[0],
            "sector": pnl_matrix.columns,
            "factor_variance": eigenvalues[-1],
            "explained_share": eigenvalues[-1] / covariance.trace(),
            "loading": loading * np.sign(loading[np.abs(loading).argmax()]) + 0.0,
        }
    )
