"""Daily P&L statistics, and argmin/argmax aggregates with deterministic tie-breaking."""

from __future__ import annotations

import math

from pyspark.sql import Column, WindowSpec
from pyspark.sql import functions as F

from booktally.functions.numbers import as_column, round_for_comparison, difference

TRADING_DAYS_PER_YEAR = 252
CORRELATION_DECIMALS = 9


def deviation(values: Column | str, window: WindowSpec | None = None) -> Column:
    """Aggregate: return the sample standard deviation; null for one value, exactly 0 if constant.

    Rounding error can yield 1e-17 for a constant series, which would inflate any ratio that
    divides by it. Values are therefore treated as constant if min and max are within tolerance.
    """
    aggs = [F.count(values), F.min(values), F.max(values), F.stddev_samp(values)]
    count, low, high, stddev = (
        agg if window is None else agg.over(window) for agg in aggs
    )
    return F.when((low < high) & (difference(high, low) > 0), stddev).when(
        count > 1, 0.0
    )


def sharpe_ratio(mean: Column | str, volatility: Column | str) -> Column:
    """Return the non-annualised Sharpe ratio of daily P&L: 0 if constant, null for a single day."""
    return F.when(as_column(volatility) == 0, 0.0).otherwise(
        F.try_divide(mean, volatility)
    )


def annualised_sharpe_ratio(mean: Column | str, volatility: Column | str) -> Column:
    """Return the annualised Sharpe ratio used for groups: 0 if constant or for a single day."""
    ratio = F.try_divide(mean, volatility) * math.sqrt(TRADING_DAYS_PER_YEAR)
    return F.coalesce(ratio, F.lit(0.0))


def lowest(value: Column | str, by: Column | str, *tiebreakers: Column | str) -> Column:
    """Aggregate: return ``value`` at the minimum non-null ``by``, then lowest ``tiebreakers``."""
    return F.min_by(
        value,
        F.when(
            as_column(by).isNotNull(), F.struct(round_for_comparison(by), *tiebreakers)
        ),
    )


def argmax(value: Column | str, by: Column | str, *tiebreakers: Column | str) -> Column:
    """Aggregate: return ``value`` at the maximum non-null ``by``, then lowest ``tiebreakers``."""
    return lowest(value, -as_column(by), *tiebreakers)


def correlation_strength(correlation: Column | str) -> Column:
    """Map a correlation coefficient to a strength label; null if the input is null."""
    value = F.round(correlation, CORRELATION_DECIMALS)
    return (
        F.when(value > 0.7, "Strong positive")
        .when(value > 0.3, "Moderate positive")
        .when(value > -0.3, "Weak")
        .when(value > -0.7, "Moderate negative")
        .when(value.isNotNull(), "Strong negative")
    )


def dot_product(left: Column | str, right: Column | str) -> Column:
    """Return the dot product of two arrays of equal length."""
    products = F.zip_with(left, right, lambda x, y: x * y)
    return F.aggregate(products, F.lit(0.0), lambda acc, product: acc + product)
