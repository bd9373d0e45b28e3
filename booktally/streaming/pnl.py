"""P&L metrics updated incrementally from a stream of position rows."""

from __future__ import annotations

from abc import abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from booktally.functions.numbers import difference, exposure, total
from booktally.operators import attribution, comparison, risk
from booktally.operators.attribution import DAY_KEY, GROUP_KEY
from booktally.operators.mapping import IndustryMapping, apply_row_weight
from booktally.scaling.execution import cached
from booktally.scaling.joins import fan_out_join
from booktally.scope import only
from booktally.storage.dated import DatedTable, spans_in
from booktally.storage.keyed import KeyedTable
from booktally.streaming.job import StreamJob, accumulate


class DailyGroupPnl(StreamJob):
    """Maintains daily P&L, net exposure and row count per group, with no cutoff for late data."""

    def __init__(self, spark: SparkSession, folder: str, mapping: IndustryMapping):
        super().__init__(spark, folder)
        self.mapping = mapping
        self.days = DatedTable(
            spark,
            f"{folder}/daily_group_pnl",
            "simulation string, group_level string, group_label string, trade_date date, "
            "total_pnl double, total_exposure double, position_rows bigint",
            self.partitions,
        )

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        measures = [
            attribution.total_pnl(),
            total(apply_row_weight(exposure())).alias("total_exposure"),
            F.sum("weight").alias("position_rows"),
        ]
        batch_totals = self.mapping.aggregate_by_group(batch, ["trade_date"], measures)
        accumulate(self.days, [*GROUP_KEY, "trade_date"], batch_totals, batch, batch_id)

    def result(self) -> DataFrame:
        return self.days.read().withColumn("pnl_pct", attribution.pnl_pct())


class _DailyTotalsJob(StreamJob):
    """Base class for jobs that maintain daily totals and recompute the results they affect."""

    def __init__(self, spark: SparkSession, folder: str, industry: DataFrame):
        super().__init__(spark, folder)
        self.industry = industry
        self.totals = DatedTable(
            spark,
            f"{folder}/daily_total_pnl",
            "simulation string, trade_date date, total_pnl double",
            self.partitions,
        )

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        with cached(attribution.daily_totals(batch, self.industry)) as batch_totals:
            accumulate(self.totals, DAY_KEY, batch_totals, batch_totals, batch_id)
            self.revise(batch_totals.select(DAY_KEY), batch_id)

    @abstractmethod
    def revise(self, changed_days: DataFrame, batch_id: int) -> None:
        """Update the job's output table after the batch has been merged into the daily totals."""


class DrawdownMonitor(_DailyTotalsJob):
    """Tracks each simulation's cumulative P&L, peak and drawdown.

    A late row causes the values for all subsequent dates to be recomputed.
    """

    def __init__(self, spark: SparkSession, folder: str, industry: DataFrame):
        super().__init__(spark, folder, industry)
        self.status = KeyedTable(
            spark,
            f"{folder}/drawdown",
            "simulation string, trading_days bigint, last_date date, cumulative_pnl double, "
            "running_max double, drawdown double, max_drawdown double, max_drawdown_date date",
            key=["simulation"],
        )

    def revise(self, changed_days: DataFrame, batch_id: int) -> None:
        history_df = only(
            self.totals.read(), changed_days.select("simulation").distinct()
        )
        self.status.upsert(risk.compute_drawdown_status(history_df), batch_id)

    def result(self) -> DataFrame:
        return self.status.read()


class BaselineGap(_DailyTotalsJob):
    """Compares each listed simulation's daily total with its baseline's, once both have arrived.

    The baseline is the first entry of a comparison list. There is no fallback when it has no data,
    because that data may still arrive.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        industry: DataFrame,
        comparisons: DataFrame,
    ):
        super().__init__(spark, folder, industry)
        self.pairs = comparison.pair_with_baseline(
            comparison.deduplicate_entries(comparisons)
        )
        self.gaps = DatedTable(
            spark,
            f"{folder}/baseline_gap",
            "comparison_id bigint, simulation string, trade_date date, baseline string, "
            "total_pnl double, baseline_pnl double, pnl_gap double",
            self.partitions,
        )

    def revise(self, changed_days: DataFrame, batch_id: int) -> None:
        def find_affected_pairs(join_key: str) -> DataFrame:
            days_df = changed_days.withColumnRenamed("simulation", join_key)
            return fan_out_join(
                self.pairs,
                days_df,
                [join_key],
                spread_by=["comparison_id", "simulation"],
            )

        def upsert_gaps(existing_df: DataFrame, updates_df: DataFrame) -> DataFrame:
            return existing_df.join(
                updates_df, ["comparison_id", *DAY_KEY], "left_anti"
            ).unionByName(updates_df)

        totals_df = self.totals.read(spans_in(changed_days, self.partitions))
        baselines_df = totals_df.toDF("baseline", "trade_date", "baseline_pnl")
        gaps_df = (
            find_affected_pairs("simulation")
            .unionByName(find_affected_pairs("baseline"))
            .distinct()
            .join(totals_df, DAY_KEY)
            .join(baselines_df, ["baseline", "trade_date"])
            .withColumn("pnl_gap", difference("total_pnl", "baseline_pnl"))
        )
        self.gaps.merge(changed_days, batch_id, gaps_df, upsert_gaps)

    def result(self) -> DataFrame:
        return self.gaps.read()
