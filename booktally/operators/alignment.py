"""Align the members of a comparison on their common trade dates.

A simulation's daily totals are stored in one map column, whose size is bounded by the calendar, so
each member stays a single row. Only its dates are exploded, and those are partially aggregated into
counts before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from booktally.functions.dates import cumulative_window
from booktally.functions.numbers import array_sum, difference
from booktally.functions.statistics import dot_product
from booktally.operators import comparison
from booktally.operators.comparison import MEMBER_KEY, SCOPE_KEY
from booktally.scaling.execution import materialize
from booktally.scaling.joins import fan_out_join

_SERIES_KEY = ["simulation", "period"]


def pnl_by_date() -> Column:
    """Return an aggregate expression that collects daily totals into a ``pnl_by_date`` map."""
    entries = F.collect_list(F.struct("trade_date", "total_pnl"))
    return F.map_from_entries(entries).alias("pnl_by_date")


class Alignment:
    """Aligns the daily totals of each comparison's members within each period.

    ``active_members`` has one row per comparison, period and member that traded in that period
    (for example, the standings). ``pnl_series`` holds ``pnl_by_date`` per simulation and period.
    Both DataFrames are read more than once, so they should be materialized.
    """

    def __init__(self, active_members: DataFrame, pnl_series: DataFrame):
        self.present = active_members.select(MEMBER_KEY)
        self._series = pnl_series.select(*_SERIES_KEY, "pnl_by_date")

    @classmethod
    def of(cls, comparisons: DataFrame, period_totals: DataFrame) -> Alignment:
        """Build an alignment for ``comparisons`` from daily totals covering the full history."""
        pnl_series = materialize(period_totals.groupBy(_SERIES_KEY).agg(pnl_by_date()))
        series_keys = pnl_series.select(_SERIES_KEY)
        active_members = comparison.join_metrics(
            comparison.members(comparisons, series_keys), series_keys
        )
        return cls(materialize(active_members), pnl_series)

    def common_dates(self) -> DataFrame:
        """Return the dates on which every member active in the period has a daily total."""
        return self._common().select(
            *SCOPE_KEY, F.explode("common").alias("trade_date")
        )

    def cumulative_pnl(self) -> DataFrame:
        """Return each member's daily and cumulative P&L on the common dates."""
        running_total = F.sum("total_pnl").over(
            cumulative_window(*SCOPE_KEY, "simulation")
        )
        aligned_pnl = (
            self._split().select(*MEMBER_KEY, F.inline("kept")).drop("is_common")
        )
        return aligned_pnl.withColumn("cumulative_pnl", running_total)

    def losses(self) -> DataFrame:
        """Summarize the days and P&L that alignment retains and drops for each member."""
        return self._split().select(
            *SCOPE_KEY,
            "simulation",
            (F.size("kept") + F.size("dropped")).cast("long").alias("own_days"),
            F.size("kept").cast("long").alias("common_days"),
            F.array_min("kept.trade_date").alias("first_common_date"),
            F.array_max("kept.trade_date").alias("last_common_date"),
            array_sum("kept.total_pnl").alias("aligned_pnl"),
            array_sum("dropped.total_pnl").alias("dropped_pnl"),
        )

    def series(self) -> DataFrame:
        """Return each member's ``common_days`` count and aligned ``pnl`` array, in date order."""
        return (
            self._split()
            .select(*MEMBER_KEY, F.explode(F.array("kept.total_pnl")).alias("pnl"))
            .withColumn("common_days", F.size("pnl").cast("long"))
        )

    def standardised(self) -> DataFrame:
        """Return ``volatility`` and ``direction`` per member with at least two ``common_days``.

        ``direction`` is the aligned series, mean-centred and scaled to unit L2 norm, so the dot
        product of two directions is their Pearson correlation. It is null for a constant series.
        """
        num_days = F.col("common_days")
        norm = F.col("length")
        has_variance = difference(F.array_max("pnl"), F.array_min("pnl")) > 0
        # Explode a single-element array so Catalyst does not recompute the mean for every element.
        mean = F.explode(F.array(array_sum("pnl") / num_days))
        norm_expr = F.when(
            has_variance, F.sqrt(dot_product("centred", "centred"))
        ).otherwise(0.0)
        return (
            self.series()
            .where(num_days >= 2)
            .withColumn("mean", mean)
            .withColumn("centred", F.transform("pnl", lambda pnl: pnl - F.col("mean")))
            .withColumn("length", norm_expr)
            .select(
                *MEMBER_KEY,
                num_days,
                (norm / F.sqrt(num_days - 1)).alias("volatility"),
                F.when(norm > 0, F.transform("centred", lambda x: x / norm)).alias(
                    "direction"
                ),
            )
        )

    def _with_series(self, members: DataFrame) -> DataFrame:
        return fan_out_join(
            members, self._series, _SERIES_KEY, spread_by=["comparison_id"]
        )

    def _common(self) -> DataFrame:
        """Return the array of ``common`` dates for each comparison and period."""
        # Append a null sentinel date to every member, so that its count equals the member count.
        dates = F.array_append(F.map_keys("pnl_by_date"), F.lit(None).cast("date"))
        common_entries = F.filter(
            "counts", lambda entry: entry["count"] == F.col("members")
        )
        return (
            self._with_series(self.present)
            .select(*SCOPE_KEY, F.explode(dates).alias("trade_date"))
            .groupBy(*SCOPE_KEY, "trade_date")
            .count()
            .groupBy(SCOPE_KEY)
            .agg(
                F.max("count").alias("members"),
                F.collect_list(F.struct("trade_date", "count")).alias("counts"),
            )
            .select(
                *SCOPE_KEY,
                F.array_compact(common_entries["trade_date"]).alias("common"),
            )
        )

    def _split(self) -> DataFrame:
        """Split each member's sorted days into ``kept`` (common dates) and ``dropped`` arrays."""

        def build_day_struct(date: Column, pnl: Column, common_date: Column) -> Column:
            is_common = common_date.isNotNull().alias("is_common")
            return F.struct(date.alias("trade_date"), pnl.alias("total_pnl"), is_common)

        flagged_days = F.map_zip_with(
            "pnl_by_date", F.map_from_arrays("common", "common"), build_day_struct
        )
        common_dates = materialize(self._common())
        members = fan_out_join(
            self.present, common_dates, SCOPE_KEY, spread_by=["simulation"]
        )
        return (
            self._with_series(members)
            .withColumn("days", F.sort_array(F.map_values(flagged_days)))
            .select(
                *MEMBER_KEY,
                F.filter("days", lambda day: day["is_common"]).alias("kept"),
                F.filter("days", lambda day: ~day["is_common"]).alias("dropped"),
            )
        )
