"""Select the simulations and periods that a job processes."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from booktally.frames import create_local_dataframe
from booktally.scaling.joins import dimension_join

# A list of names, a DataFrame with a ``simulation`` column, or None for all simulations.
SimulationSelection = Sequence[str] | DataFrame | None

# Period value for the whole history. Every other period is a calendar year.
ALL_TIME = "all"


def only(df: DataFrame, simulations: SimulationSelection) -> DataFrame:
    """Filter to the selected simulations. A list of names is pushed down to the scan."""
    if simulations is None:
        return df
    if isinstance(simulations, DataFrame):
        selected = simulations.select("simulation")
        salt_cols = [
            name
            for name in ("simulation", "trade_date", "rsymbol")
            if name in df.columns
        ]
        return dimension_join(
            df, selected, ["simulation"], "left_semi", spread_by=salt_cols
        )
    return df.where(F.col("simulation").isin(names(simulations)))


def selection_to_dataframe(
    spark: SparkSession, simulations: Sequence[str] | DataFrame
) -> DataFrame:
    """Return a DataFrame with one row per selected simulation."""
    if isinstance(simulations, DataFrame):
        return simulations.select("simulation").distinct()
    return create_local_dataframe(spark, zip(names(simulations)), "simulation string")


def names(simulations: Sequence[str]) -> list[str]:
    """Deduplicate simulation names, preserving order. A bare string is treated as a single name."""
    return (
        [simulations]
        if isinstance(simulations, str)
        else list(dict.fromkeys(simulations))
    )


@dataclass(frozen=True)
class Periods:
    """The whole history, calendar years, or both. ``year`` takes precedence over ``all_years``.

    The period is a grouping column, so all periods are computed in a single pass.
    """

    whole_history: bool = True
    year: int | None = None
    all_years: bool = False

    @classmethod
    def chosen(cls, year: int | None = None, all_years: bool = False) -> Periods:
        """Select ``year`` if given, else every year if ``all_years``, else the whole history."""
        return cls(year is None and not all_years, year, all_years)

    def split(self, df: DataFrame) -> DataFrame:
        """Add a ``period`` column, emitting each row once per selected period containing its trade date."""
        if self.year is None and not self.all_years:
            return df.withColumn("period", F.lit(ALL_TIME)).where(
                F.lit(self.whole_history)
            )
        year = F.year("trade_date").cast("string")
        if self.whole_history:
            exploded = df.withColumn(
                "period", F.explode(F.array(F.lit(ALL_TIME), year))
            )
            return exploded.where(self.covers(F.col("period")))
        if self.year is not None:
            # A date range predicate is pushed down to the scan, unlike a filter on year(trade_date).
            start_date = dt.date(self.year, 1, 1)
            end_date = dt.date(self.year, 12, 31)
            df = df.where(F.col("trade_date").between(start_date, end_date))
        return df.withColumn("period", year)

    def covers(self, period: Column) -> Column:
        """Return a predicate that is true when ``period`` is one of the selected periods."""
        is_selected_year = (
            F.lit(self.all_years) if self.year is None else period == str(self.year)
        )
        return F.when(period == ALL_TIME, self.whole_history).otherwise(
            is_selected_year
        )


WHOLE_HISTORY = Periods.chosen()
EACH_YEAR = Periods.chosen(all_years=True)
EVERY_PERIOD = Periods(whole_history=True, all_years=True)
