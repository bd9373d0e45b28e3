"""Test backtest overfitting risk and allocation/selection attribution."""

from __future__ import annotations

import datetime as dt
from itertools import combinations
from random import Random
from statistics import mean, stdev

import pytest

from booktally.operators.overfitting import compute_block_moments
from booktally.queries.comparison import (
    allocation_selection_effects,
    leader_overfit_risk,
)
from tests.comparing import assert_same_rows, rows
from tests.datasets import EXAMPLE_TABLES, day, make_position, write_tables


def make_list_entries(*comparisons: list[str]) -> list[tuple]:
    return [
        (n, ordinal, name)
        for n, names in enumerate(comparisons)
        for ordinal, name in enumerate(names)
    ]


def reference_overfit_risk(members: list[dict[int, float]]) -> tuple:
    common_dates = sorted(set.intersection(*map(set, members)))

    def compute_sharpe_ratios(blocks: set[int]) -> list[float]:
        dates = [
            date
            for n, date in enumerate(common_dates)
            if 10 * n // len(common_dates) in blocks
        ]
        pnl_series = ([member[date] for date in dates] for member in members)
        return [
            round(mean(pnl) / stdev(pnl), 6) if len(set(pnl)) > 1 else 0.0
            for pnl in pnl_series
        ]

    outcomes = []
    for blocks in map(set, combinations(range(10), 5)):
        in_sample, out_of_sample = compute_sharpe_ratios(blocks), compute_sharpe_ratios(
            set(range(10)) - blocks
        )
        leader_oos = out_of_sample[in_sample.index(max(in_sample))]
        is_overfit = sum(ratio > leader_oos for ratio in out_of_sample) > sum(
            ratio < leader_oos for ratio in out_of_sample
        )
        outcomes.append((100.0 * is_overfit, max(in_sample), leader_oos))
    return len(common_dates), *map(mean, zip(*outcomes))


def test_overfit_risk_matches_brute_force_over_all_splits(spark, tmp_path):
    rng = Random(4)
    pnl_series = {name: {n: rng.gauss(0.2, 3) for n in range(37)} for name in "abc"}
    pnl_series |= {
        "copy": pnl_series["a"],
        "gaps": {n: rng.gauss(0, 1) for n in range(0, 60, 3)},
        "constant": dict.fromkeys(range(37), 0.1),
        "steps": {n: 1e7 if n < 25 else 1e7 + n % 2 * 1e4 for n in range(37)},
        "steady": {n: 5.0 + n % 2 for n in range(20)},
        "early": {n: 1.0 if n < 5 else -1.0 for n in range(10)},
        "late": {n: -1.0 if n < 5 else 1.0 for n in range(10)},
        "short": dict.fromkeys(range(9), 1.0),
    }
    comparisons = [
        ["a", "steady"],
        ["early", "late"],
        ["a", "b", "c", "gaps"],
        ["copy", "a", "b", "constant"],
        ["constant", "steps", "c"],
        ["a", "short"],
    ]
    positions = [
        make_position(name, str(day("2023-12-20") + dt.timedelta(n)), "AAA.N", pl=pnl)
        for name, daily_pnl in pnl_series.items()
        for n, pnl in daily_pnl.items()
    ]
    tables = {
        **EXAMPLE_TABLES,
        "positions": positions,
        "comparisons": make_list_entries(*comparisons),
    }
    actual = sorted(rows(leader_overfit_risk(spark, write_tables(tmp_path, **tables))))
    expected = [
        (n, *reference_overfit_risk([pnl_series[name] for name in names]))
        for n, names in enumerate(comparisons[:-1])
    ]
    assert_same_rows(actual, expected, 1e-8)
    # With two opposite series, the in-sample leader always underperforms out of sample,
    # except in the two splits where both halves are constant.
    assert [row[2] for row in actual[:2]] == pytest.approx([0, 100 * 250 / 252])


@pytest.mark.parametrize("blocks", [0, 7, 22])
def test_invalid_block_count_is_rejected(blocks):
    with pytest.raises(ValueError):
        compute_block_moments(None, blocks)


@pytest.mark.parametrize("limit", ["10m", "-1"])
def test_allocation_and_selection_effects_sum_to_pnl_gap(
    spark, tmp_path, configure, limit
):
    configure({"spark.sql.autoBroadcastJoinThreshold": limit})
    extra_positions = [
        make_position("sold", "2024-01-02", "AAA.N", quantity=0.0, pl=6.0),
        make_position("apart", "2022-01-03", "AAA.N", pl=1.0),
    ]
    comparisons = make_list_entries(
        ["base", "alt", "apart"], ["typo", "alt", "base"], ["sold", "alt"]
    )
    tables = {
        **EXAMPLE_TABLES,
        "positions": EXAMPLE_TABLES["positions"] + extra_positions,
        "comparisons": comparisons,
    }
    assert_same_rows(
        rows(allocation_selection_effects(spark, write_tables(tmp_path, **tables))),
        [
            # "alt" had half the baseline's exposure on the day the baseline lost 10%.
            (0, "alt", "Energy", "base", 30, 10, 20),
            # A sector held only by the baseline counts entirely as allocation effect;
            # a sector the baseline does not hold counts as selection effect.
            (0, "alt", "Information Technology", "base", -20, -20, 0),
            (0, "alt", "Other", "base", 0, 0, 0),
            (1, "base", "Energy", "alt", -30, 10, -40),
            (1, "base", "Information Technology", "alt", 20, 0, 20),
            (1, "base", "Other", "alt", 0, 0, 0),
            (2, "alt", "Energy", "sold", 34, 0, 34),
        ],
    )
