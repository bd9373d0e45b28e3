"""Test invariants on random positions, using cent amounts whose float sums are order-dependent."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from booktally import schemas
from booktally.frames import create_local_dataframe
from booktally.functions.dates import trade_month, trade_year
from booktally.operators import (
    attribution,
    comparison,
    correlation,
    leaders,
    risk,
    symbols,
    timeseries,
)
from booktally.operators.mapping import match_symbols
from booktally.scope import WHOLE_HISTORY
from booktally.sources.inputs import create_comparisons_table
from tests.comparing import assert_same_rows, rows
from tests.datasets import day, make_position

COPIES = ["c", "a", "d", "b"]


@pytest.fixture(scope="module")
def positions(spark) -> DataFrame:
    """Return four simulations with identical synthetic rows, each in a different order."""
    rng = random.Random(11)
    base_rows = [
        (
            str(day("2023-12-01") + dt.timedelta(rng.randrange(60))),
            rng.choice(["AAA.N", "BBB.O", "CCC.O", "DDD.N", "ZZZ.N", None]),
            *(rng.randint(-99_999, 99_999) / 100 for _ in range(4)),
        )
        for _ in range(1500)
    ]
    all_rows = [make_position(name, *row) for name in COPIES for row in base_rows]
    return create_local_dataframe(
        spark, rng.sample(all_rows, len(all_rows)), schemas.POSITIONS
    )


@pytest.fixture(scope="module")
def mapping(example_inputs):
    return example_inputs.mapping


def sum_by_simulation(df: DataFrame, column: str = "total_pnl") -> list[tuple]:
    return rows(df.groupBy("simulation").sum(column))


def test_all_pnl_breakdowns_sum_to_same_total(positions, mapping):
    expected = sum_by_simulation(attribution.daily_totals(positions, mapping.industry))
    yearly_df = attribution.group_summary(
        attribution.group_days(positions, mapping), [trade_year()]
    )
    weekly_df = timeseries.build_weekly_grid(positions, mapping)
    for breakdown_df in (
        yearly_df.where("group_level = 'sector'"),
        weekly_df.where("group_level = 'bizsector'"),
        symbols.compute_long_short_attribution(positions, mapping),
    ):
        assert_same_rows(sum_by_simulation(breakdown_df), expected)


def test_matched_and_unmatched_pnl_sum_to_position_pnl(positions, mapping):
    monthly_df = symbols.compute_symbol_totals(positions, trade_month())
    reconciled_df = symbols.reconcile_pnl(
        match_symbols(monthly_df, mapping.industry, keep_unmatched=True)
    )
    combined_df = reconciled_df.withColumn(
        "both", F.col("attributed_pnl") + F.col("unmatched_pnl")
    )
    assert_same_rows(
        sum_by_simulation(combined_df, "both"), sum_by_simulation(positions, "pl")
    )


def test_sector_risk_contributions_sum_to_volatility(positions, mapping):
    contributions_df = risk.compute_sector_risk_contribution(
        attribution.compute_sector_pnl(positions, mapping)
    )
    metrics_df = risk.risk_metrics(
        attribution.daily_totals(positions, mapping.industry)
    )
    expected = sum_by_simulation(metrics_df, "volatility")
    assert_same_rows(sum_by_simulation(contributions_df, "risk_contribution"), expected)


def test_group_correlation_is_symmetric_and_bounded(positions, mapping):
    cells = rows(
        correlation.group_correlation(attribution.group_pnl(positions, mapping))
    )
    assert set(cells) == {(*cell[:2], cell[3], cell[2], *cell[4:]) for cell in cells}
    assert all(-1 <= cell[-1] <= 1 for cell in cells)


def test_ties_between_identical_simulations_are_broken_by_list_order(
    spark, positions, mapping
):
    totals_df = WHOLE_HISTORY.split(
        attribution.daily_totals(positions, mapping.industry)
    )
    standings_df = comparison.standings(
        create_comparisons_table(spark, COPIES), totals_df
    )
    columns = ["best_simulation", "worst_simulation", "sharpe_leader", "steadiest"]
    assert rows(leaders.strategy_selection(standings_df), *columns) == [
        (COPIES[0],) * 4
    ]
