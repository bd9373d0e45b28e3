"""Forecast the size (absolute value) of a simulation's next daily P&L.

The forecast is a weighted sum of the mean absolute P&L over the trailing week, month, quarter and
full history, as in Corsi's HAR model (2009). All simulations share one set of weights.
"""

from __future__ import annotations

import datetime as dt

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from booktally.functions.dates import date_window
from booktally.functions.numbers import finite_or_null
from booktally.operators.attribution import DAY_KEY
from booktally.scaling.execution import materialize

HORIZONS = {"week_size": 5, "month_size": 21, "quarter_size": 63}
FEATURES = ["naive_size", *HORIZONS]
MIN_HISTORY_DAYS = 10

_IRLS_ITERATIONS = 8


def build_size_features(daily_totals: DataFrame) -> DataFrame:
    """Return each day's ``actual_size`` with its ``FEATURES``, computed from prior days only."""
    abs_pnl = F.abs("total_pnl")
    history_window = date_window("simulation").rowsBetween(
        Window.unboundedPreceding, -1
    )
    rolling_means = [
        F.avg(abs_pnl)
        .over(date_window("simulation").rowsBetween(-days, -1))
        .alias(name)
        for name, days in HORIZONS.items()
    ]
    return daily_totals.select(
        *DAY_KEY,
        abs_pnl.alias("actual_size"),
        F.avg(abs_pnl).over(history_window).alias("naive_size"),
        *rolling_means,
        F.count(abs_pnl).over(history_window).alias("earlier_days"),
    ).where(F.col("earlier_days") >= MIN_HISTORY_DAYS)


def fit_weights(training: DataFrame) -> np.ndarray:
    """Fit the ``FEATURES`` weights to minimise absolute error, by iteratively reweighted least squares.

    Each iteration is a single aggregation that returns a few sums. If there are no valid training
    rows, the weights of the naive forecast are returned.
    """
    weights = np.eye(len(FEATURES))[0]
    valid_rows = training.where(
        (finite_or_null("naive_size") > 0) & finite_or_null("actual_size").isNotNull()
    )
    sum_exprs = [
        f"sum(trust * {x} * {y})" for x in FEATURES for y in [*FEATURES, "error"]
    ]
    for _ in range(_IRLS_ITERATIONS):
        residual_sql = f"actual_size - ({_build_weighted_sum_sql(weights)})"
        # Floor the denominator so that a day with a near-zero residual doesn't dominate the fit.
        sample_weight_sql = f"1 / greatest(abs({residual_sql}), naive_size / 20)"
        weighted_rows = valid_rows.selectExpr(
            *FEATURES, f"{residual_sql} AS error", f"{sample_weight_sql} AS trust"
        )
        sums = weighted_rows.selectExpr(*sum_exprs).first()
        if sums[0] is None:
            break
        normal_equations = np.reshape(list(sums), (len(FEATURES), -1))
        weights = (
            weights
            + np.linalg.lstsq(
                normal_equations[:, :-1], normal_equations[:, -1], rcond=1e-8
            )[0]
        )
    # Round so that the model doesn't depend on floating-point summation order.
    return weights.round(6)


def forecast_sizes(daily_totals: DataFrame, test_from: dt.date) -> DataFrame:
    """Train on dates before ``test_from`` and return one-day-ahead forecasts from that date on."""
    features = materialize(build_size_features(daily_totals))
    is_training = F.col("trade_date") < test_from
    forecast = F.expr(_build_weighted_sum_sql(fit_weights(features.where(is_training))))
    return features.where(~is_training).select(
        *DAY_KEY,
        "actual_size",
        "naive_size",
        F.greatest(finite_or_null(forecast), F.lit(0.0)).alias("forecast_size"),
    )


def _build_weighted_sum_sql(weights: np.ndarray) -> str:
    return " + ".join(
        f"{name} * {weight:.17e}" for name, weight in zip(FEATURES, weights)
    )
