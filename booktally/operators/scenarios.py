"""Scenario analysis: historical stress tests and P&L decay under execution delay.

Market returns are derived from the marks of all simulations. Exposures are joined to returns on
symbol and date, or fanned out across tasks, so a widely held symbol does not become a hot key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from booktally.functions.numbers import (
    array_sum,
    round_for_comparison,
    exposure,
    percent,
    total,
)
from booktally.operators.attribution import DAY_KEY
from booktally.operators.exposure import latest_positions
from booktally.operators.timeseries import build_trading_calendar
from booktally.scaling.execution import materialize, materialize_all
from booktally.scaling.joins import fan_out_join

# A daily return beyond this magnitude is more likely a bad mark than a real price move.
MAX_MOVE = 0.2
DELAYS = (0, 1, 2, 5, 10)

_SYMBOL_DAY_KEY = ["rsymbol", "trade_date"]


def compute_symbol_returns(positions: DataFrame) -> DataFrame:
    """Compute each symbol's daily return (``move``) as the lower median of ``mark / cmark - 1``.

    Returns are clipped to +/- ``MAX_MOVE``. Duplicate values are pre-aggregated into counts before
    the shuffle, so the window processes each distinct value only once.
    """
    clipped_return = F.greatest(
        F.lit(-MAX_MOVE), F.least(F.lit(MAX_MOVE), F.expr("mark / cmark - 1"))
    )
    window = Window.partitionBy(_SYMBOL_DAY_KEY)
    in_upper_half = 2 * F.sum("count").over(window.orderBy("move")) >= F.sum(
        "count"
    ).over(window)
    return (
        positions.where("rsymbol IS NOT NULL AND mark > 0 AND cmark > 0")
        .groupBy(*_SYMBOL_DAY_KEY, clipped_return.alias("move"))
        .count()
        .withColumn("in_upper_half", in_upper_half)
        .where("in_upper_half")
        .groupBy(_SYMBOL_DAY_KEY)
        .agg(F.min("move").alias("move"))
    )


def run_stress_test(positions: DataFrame, tail_one_in: int = 20) -> DataFrame:
    """Apply every date's returns to each simulation's latest book and report worst and tail P&L.

    A symbol's missing return is imputed with that date's mean return. The tail is the worst
    ``1 / tail_one_in`` of the scenarios, rounded up. ``covered_pct`` is the mean share of gross
    exposure with an observed rather than imputed return.
    """
    exposures, returns = materialize_all(
        _compute_net_exposures(latest_positions(positions)),
        compute_symbol_returns(positions),
    )
    padded_returns = (
        positions.select("trade_date").distinct().unionByName(returns, True)
    )
    mean_returns = materialize(
        padded_returns.groupBy("trade_date")
        .agg(F.avg("move").alias("mean"))
        .fillna(0.0)
    )
    # Only observed returns need a join; the mean is applied to the book's net exposure below.
    returns_with_mean = returns.join(F.broadcast(mean_returns), "trade_date")
    excess_pnl = (
        fan_out_join(
            exposures.drop("trade_date"),
            returns_with_mean,
            ["rsymbol"],
            spread_by=["simulation"],
        )
        .groupBy(DAY_KEY)
        .agg(
            F.expr("sum(exposure * (move - mean)) AS excess"),
            _sum_gross_exposure().alias("covered"),
        )
        .groupBy("simulation")
        .agg(
            F.map_from_entries(F.collect_list(F.struct("trade_date", "excess"))).alias(
                "excess"
            ),
            F.sum("covered").alias("covered"),
        )
    )
    mean_by_date = mean_returns.agg(
        F.map_from_entries(F.collect_list(F.struct("trade_date", "mean")))
    )

    def build_scenario(date: Column, mean_return: Column, excess: Column) -> Column:
        pnl = round_for_comparison(
            F.col("net") * mean_return + F.coalesce(excess, F.lit(0.0))
        )
        return F.struct(pnl.alias("pnl"), date.alias("trade_date"))

    scenarios = F.map_zip_with(
        "calendar", F.coalesce("excess", F.create_map()), build_scenario
    )
    tail_size = F.ceil(F.size("calendar") / tail_one_in).cast("int")
    avg_covered_exposure = F.coalesce("covered", F.lit(0.0)) / F.size("calendar")
    return (
        exposures.groupBy("simulation", F.col("trade_date").alias("book_date"))
        .agg(
            _sum_gross_exposure().alias("gross_exposure"),
            total("exposure").alias("net"),
        )
        .join(excess_pnl, "simulation", "left")
        .withColumn("calendar", mean_by_date.scalar())
        .withColumn(
            "tail", F.slice(F.sort_array(F.map_values(scenarios)), 1, tail_size)
        )
        .select(
            *("simulation", "book_date", "gross_exposure"),
            F.col("tail.trade_date")[0].alias("worst_date"),
            F.array_min("tail.pnl").alias("worst_pnl"),
            F.array_max("tail.pnl").alias("value_at_risk"),
            (array_sum("tail.pnl") / F.size("tail")).alias("expected_shortfall"),
            percent(avg_covered_exposure, "gross_exposure").alias("covered_pct"),
        )
    )


def compute_delay_decay(
    positions: DataFrame, delays: Sequence[int] = DELAYS
) -> DataFrame:
    """Compute each simulation's P&L using the returns ``delay_days`` + 1 trading days later.

    Returns are shifted back instead of shifting exposures forward, so a single join covers all
    delays. ``pnl_change`` is relative to the zero-delay baseline, which is always included.
    """
    delays = sorted({0, *delays})
    calendar = F.broadcast(materialize(build_trading_calendar(positions)))
    forward_returns = (
        compute_symbol_returns(positions)
        .join(calendar, "trade_date")
        .withColumn("delay", F.explode(F.lit(delays)))
        .groupBy("rsymbol", F.expr("day_no - delay - 1 AS day_no"))
        .agg(
            *(
                F.expr(f"max(if(delay = {delay}, move, NULL)) AS after_{delay}")
                for delay in delays
            )
        )
    )

    def build_delay_metrics(delay: int) -> Column:
        forward_return = F.col(f"after_{delay}")
        covered_exposure = total(F.when(forward_return.isNotNull(), F.abs("exposure")))
        return F.struct(
            F.lit(delay).alias("delay_days"),
            round_for_comparison(total(F.col("exposure") * forward_return)).alias(
                "delayed_pnl"
            ),
            percent(covered_exposure, _sum_gross_exposure()).alias("covered_pct"),
        )

    pnl_change = (F.col("delayed_pnl") - F.col("outcomes")[0]["delayed_pnl"]).alias(
        "pnl_change"
    )
    return (
        _compute_net_exposures(positions)
        .join(calendar, "trade_date")
        .join(forward_returns, ["rsymbol", "day_no"], "left")
        .groupBy("simulation")
        .agg(F.array(*map(build_delay_metrics, delays)).alias("outcomes"))
        .select("*", F.inline("outcomes"))
        .select("simulation", "delay_days", "delayed_pnl", pnl_change, "covered_pct")
    )


def _compute_net_exposures(positions: DataFrame) -> DataFrame:
    """Sum net ``exposure`` per simulation, date and symbol. Null symbols contribute no exposure."""
    symbol_exposure = F.when(F.col("rsymbol").isNotNull(), exposure())
    return positions.groupBy(*DAY_KEY, "rsymbol").agg(
        total(symbol_exposure).alias("exposure")
    )


def _sum_gross_exposure() -> Column:
    return total(F.abs("exposure"))
