"""Arithmetic on monetary amounts. Missing values are null, never NaN, and division never raises.

Decimal amounts are inexact as doubles, so 0.1 + 0.2 - 0.3 leaves 5e-17, which could count as a gain
or be used as a divisor. Sums and differences here return exactly 0 when the result is negligible
*relative to the magnitude of its terms*. Amounts that are merely small are preserved.
"""

from __future__ import annotations

from pyspark.sql import Column, WindowSpec
from pyspark.sql import functions as F

# Results below this fraction of their terms' magnitude are treated as floating-point error.
RELATIVE_TOLERANCE = 1e-12


def as_column(value: Column | str) -> Column:
    """Convert a column name to a Column; return a Column unchanged."""
    return F.col(value) if isinstance(value, str) else value


def nan_to_null(value: Column | str) -> Column:
    """Replace NaN with null, since NaN propagates through sums and sorts above every number."""
    return F.nanvl(value, F.lit(None))


def finite_or_null(value: Column | str) -> Column:
    """Replace NaN and infinite values with null."""
    return F.when(F.abs(value) < float("inf"), as_column(value))


def zero_if_negligible(amount: Column, magnitude: Column | str) -> Column:
    """Return the amount, or 0 if it is rounding error relative to its terms' total ``magnitude``."""
    return F.when(
        F.abs(amount) < RELATIVE_TOLERANCE * as_column(magnitude), 0.0
    ).otherwise(amount)


def total(value: Column | str, window: WindowSpec | None = None) -> Column:
    """Aggregate: sum the values; exactly 0 if they cancel out or there are none."""
    aggs = [F.sum(value), F.sum(F.abs(value))]
    net, magnitude = (agg if window is None else agg.over(window) for agg in aggs)
    return F.coalesce(zero_if_negligible(net, magnitude), F.lit(0.0))


def array_sum(values: Column | str) -> Column:
    """Sum an array with the same tolerance as ``total``. The array must not contain nulls."""

    def add(acc: Column, value: Column) -> Column:
        return F.array(acc[0] + value, acc[1] + F.abs(value))

    return F.aggregate(
        values, F.lit([0.0, 0.0]), add, lambda acc: zero_if_negligible(acc[0], acc[1])
    )


def difference(amount: Column | str, other: Column | str) -> Column:
    """Return ``amount - other``; exactly 0 if they differ only by rounding error."""
    return zero_if_negligible(
        as_column(amount) - as_column(other), F.abs(amount) + F.abs(other)
    )


def percent(numerator: Column | str, denominator: Column | str) -> Column:
    """Return the ratio as a percentage, or null if the denominator is 0."""
    # Adding 0.0 normalises -0.0 (zero over a negative denominator) to 0.0.
    return F.try_divide(numerator, denominator) * 100 + 0.0


def percent_or_zero(numerator: Column | str, denominator: Column | str) -> Column:
    """Return the ratio as a percentage, or 0 if the denominator is 0."""
    return F.coalesce(percent(numerator, denominator), F.lit(0.0))


def round_for_comparison(value: Column | str) -> Column:
    """Round to 6 decimal places so that summation order cannot affect tie-breaking."""
    return F.round(value, 6)


def round_significant(value: Column | str) -> Column:
    """Round to about 12 significant digits, for stable comparison of amounts of any magnitude."""
    unit = F.pow(2.0, F.floor(F.log2(F.abs(finite_or_null(value)))) - 40)
    return F.coalesce(F.rint(F.try_divide(value, unit)) * unit, as_column(value))


def exposure() -> Column:
    """Return the signed market value of a position row."""
    return F.col("mark") * F.col("quantity")
