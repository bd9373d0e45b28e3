"""Tests for lots, history repair and price scenarios against hand-computed values."""

from __future__ import annotations

import datetime as dt
from random import Random

import pytest

from booktally import schemas
from booktally.frames import create_local_dataframe
from booktally.operators import scenarios
from booktally.plans.repair import repair_history
from booktally.sources.inputs import Inputs
from tests.comparing import assert_same_rows, rows
from tests.datasets import NAN, day, make_position, write_tables

DATES = [f"2024-01-{number:02d}" for number in range(1, 31)]


def book(simulation: str, symbol: str | None, *holdings) -> list[tuple]:
    """Build one position per day from (quantity, mark, cost mark) tuples; None skips a day."""
    dated_holdings = zip(DATES, holdings)
    return [
        make_position(simulation, date, symbol, *holding)
        for date, holding in dated_holdings
        if holding is not None
    ]


def test_repair_logs_every_change_and_is_idempotent(spark, tmp_path):
    stale_position = make_position("a", DATES[0], "X.N", mark=500.0)
    positions = [
        (*stale_position[:-1], stale_position[-1] - dt.timedelta(hours=1)),
        *book("a", "X.N", (1, 10), (1, NAN)),
        *book("b", " x.n ", (1, 1000)),
        *book("c", "X.N", (1, 100)),
        *book("c", "Both", (1, 0)),
        *book("c", None, (1, 5)),
    ]
    industry = [(symbol, None, None) for symbol in ("X.N", "X.N", "BOTH", "both", None)]
    input_dir = write_tables(tmp_path / "in", positions=positions, industry=industry)
    repaired_df = repair_history(Inputs(spark, input_dir), str(tmp_path / "1"))
    assert_same_rows(
        rows(repaired_df, "rsymbol", "mark", "status", "clean_symbol", "clean_mark"),
        [
            ("X.N", 500, "superseded", None, None),
            ("X.N", 10, "kept", "X.N", 10),
            ("X.N", None, "kept", "X.N", 10),
            (" x.n ", 1000, "kept", "X.N", 10),
            ("X.N", 100, "kept", "X.N", 100),
            ("Both", 0, "kept", "Both", None),
            (None, 5, "no_symbol", None, None),
        ],
    )

    def read_rows(path: str, *columns: str) -> list[tuple]:
        return rows(spark.read.parquet(f"{tmp_path}/{path}.parquet"), *columns)

    assert_same_rows(
        read_rows("1/change_log", "old_symbol", "new_symbol", "old_mark", "new_mark"),
        [(None, None, None, 10), (" x.n ", "X.N", 1000, 10), (None, None, 0, None)],
    )
    assert sorted(read_rows("1/quarantine", "status")) == [
        ("no_symbol",),
        ("superseded",),
    ]
    repaired_inputs = Inputs(
        spark, input_dir, positions=f"{tmp_path}/1/positions.parquet"
    )
    with pytest.raises(ValueError):
        repair_history(repaired_inputs, str(tmp_path / "1"))
    repair_history(repaired_inputs, str(tmp_path / "2"))
    assert read_rows("2/change_log") == read_rows("2/quarantine") == []
    assert_same_rows(read_rows("2/positions"), read_rows("1/positions"))


@pytest.fixture(scope="module")
def market(spark):
    """Positions where X returns 10%, -20% (clipped) and 0, and Y only 10% on the last day."""
    positions = [
        *book("a", "X", (10, 11, 10), (20, 5, 11), (20, 5, 5)),
        *book("a", "Y", None, None, (-5, 11, 10)),
        *book("b", "X", (0, 12, 10)),
        *book("blank", None, (1, 1, 1)),
    ]
    return create_local_dataframe(spark, positions, schemas.POSITIONS)


def test_stress_test_applies_historical_returns_to_latest_positions(market):
    day1, day2, day3 = map(day, DATES[:3])
    # Exposures of 100 and -55 give scenario P&Ls of 4.5, -9 and -5.5.
    assert_same_rows(
        rows(scenarios.run_stress_test(market, tail_one_in=2)),
        [
            ("a", day3, 155, day2, -9, -5.5, -7.25, 100 * 355 / 465),
            ("b", day1, 0, day1, 0, 0, 0, None),
            ("blank", day1, 0, day1, 0, 0, 0, None),
        ],
    )


def test_delay_decay_applies_later_returns_to_delayed_positions(market):
    result_df = scenarios.compute_delay_decay(market, delays=[1, 2])
    assert_same_rows(
        rows(result_df.where("simulation != 'b'")),
        [
            ("a", 0, -22, 0, 100 * 210 / 365),
            ("a", 1, 0, 22, 100 * 110 / 365),
            ("a", 2, 0, 22, 0),
            *(("blank", delay, 0, 0, None) for delay in range(3)),
        ],
    )
