"""Calendar buckets and window specs for time series with at most one row per day.

Each window partition is bounded by the number of dates, not positions, so it fits in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, Window, WindowSpec
from pyspark.sql import functions as F

from booktally.functions.numbers import as_column


def trade_year() -> Column:
    """Return the calendar year of the trade date."""
    return F.year("trade_date").alias("trade_year")


def trade_month() -> Column:
    """Truncate the trade date to its month, which is cheaper to group by than a string."""
    return F.trunc("trade_date", "month").alias("trade_month")


def year_month(day: Column | str) -> Column:
    """Format a date as ``yyyy-MM``."""
    return F.date_format(day, "yyyy-MM").alias("year_month")


def week_end() -> Column:
    """Return the Sunday that ends the trade date's Monday-to-Sunday week."""
    return F.date_add("trade_date", 6 - F.weekday("trade_date"))


def date_window(*partition_cols: str) -> WindowSpec:
    """Return a window partitioned by the given columns and ordered by trade date."""
    return Window.partitionBy(*partition_cols).orderBy("trade_date")


def cumulative_window(*partition_cols: str) -> WindowSpec:
    """Return a date-ordered window from the start of the partition through the current row."""
    return date_window(*partition_cols).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )


def rolling_window(days: int, *partition_cols: str) -> WindowSpec:
    """Return a window of ``days`` rows ending at the current row. Missing dates don't count."""
    return date_window(*partition_cols).rowsBetween(1 - days, Window.currentRow)


def collect_by_date(value: Column | str) -> Column:
    """Aggregate: collect the values into an array in ascending trade date order."""
    dated_value = F.struct("trade_date", as_column(value).alias("value"))
    return F.sort_array(F.collect_list(dated_value))["value"]
