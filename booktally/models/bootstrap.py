"""Bootstrap confidence intervals for Sharpe ratios."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from booktally.functions.numbers import RELATIVE_TOLERANCE
from booktally.functions.statistics import deviation, sharpe_ratio
from booktally.scaling.execution import (
    register_module_by_value,
    repartition_across_cores,
)

register_module_by_value(__name__)


def bootstrap_sharpe_intervals(
    daily_totals: DataFrame, confidence: float = 0.9, resamples: int = 1000
) -> DataFrame:
    """Compute a percentile bootstrap interval for each simulation with at least two trading days.

    The totals are sorted and the sampling is seeded by the simulation name, so the bounds don't
    depend on row order or partitioning.
    """
    quantiles = [(1 - confidence) / 2, (1 + confidence) / 2]

    @F.pandas_udf("sharpe_low double, sharpe_high double")
    def compute_interval(totals: pd.Series, seeds: pd.Series) -> pd.DataFrame:
        bounds = [
            np.quantile(
                _resample_sharpe_ratios(pnl, seed, resamples),
                quantiles,
                method="inverted_cdf",
            )
            for pnl, seed in zip(totals, seeds)
        ]
        return pd.DataFrame(bounds, columns=["sharpe_low", "sharpe_high"])

    return (
        repartition_across_cores(daily_totals, "simulation")
        .groupBy("simulation")
        .agg(
            F.count("*").alias("trading_days"),
            sharpe_ratio(F.avg("total_pnl"), deviation("total_pnl")).alias(
                "sharpe_ratio"
            ),
            F.sort_array(F.collect_list("total_pnl")).alias("totals"),
        )
        .where(F.col("trading_days") >= 2)
        .withColumn("bounds", compute_interval("totals", F.xxhash64("simulation")))
        .select("simulation", "trading_days", "sharpe_ratio", "bounds.*")
    )


def _resample_sharpe_ratios(pnl: np.ndarray, seed: int, resamples: int) -> np.ndarray:
    samples = np.random.default_rng(seed % 2**64).choice(pnl, (resamples, len(pnl)))
    has_variance = np.ptp(samples, axis=1) > RELATIVE_TOLERANCE * np.abs(pnl).max()
    return np.divide(
        samples.mean(1),
        samples.std(1, ddof=1),
        out=np.zeros(resamples),
        where=has_variance,
    )
