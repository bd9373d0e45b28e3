"""Tests for floating-point rounding error in sums of decimal amounts, in two row orders."""

from __future__ import annotations

import pytest
from booktally.queries import attribution as attribution_queries
from booktally.queries import comparison
from tests.comparing import rows
from tests.datasets import EXAMPLE_TABLES, day, make_position, write_tables


def book(simulation: str, *daily_pnls: list[float]) -> list[tuple]:
    """Build one lot per P&L amount, assigning each list of amounts to the next day."""
    return [
        make_position(simulation, f"2024-01-{day_of_month:02d}", "AAA.N", pl=pl)
        for day_of_month, amounts in enumerate(daily_pnls, start=1)
        for pl in amounts
    ]


POSITIONS = [
    *(
        make_position("hedged", "2024-01-01", "AAA.N", quantity, 10.1, pl=1.0)
        for quantity in (1, 5, -6)
    ),
    *book("recovers", [0.9], [-0.2], [0.2], [0.0]),
    *book("flat down", [-0.1, -0.2, 0.3]),
    *book("flat up", [0.1, 0.2, -0.3]),
    *book("constant", [0.1, 0.2], [0.3]),
    *book("same", [0.6]),
    *book("tiny", [1e-9]),
]
COMPARISON_LISTS = [
    (1, 1, "constant"),
    (1, 2, "same"),
    (2, 1, "flat up"),
    (2, 2, "tiny"),
]


@pytest.fixture(scope="module", params=[1, -1])
def folder(request, tmp_path_factory) -> str:
    tables = {
        **EXAMPLE_TABLES,
        "positions": POSITIONS[:: request.param],
        "comparisons": COMPARISON_LISTS,
    }
    return write_tables(tmp_path_factory.mktemp("decimals"), **tables)


@pytest.mark.parametrize("query", [attribution_queries.group_summary])
def test_constant_daily_pnl_has_zero_sharpe_ratio(spark, folder, query):
    assert (
        dict(rows(query(spark, folder), "simulation", "sharpe_ratio"))["constant"] == 0
    )


def test_reports_tiny_pnl_gap_but_ignores_rounding_error(spark, folder):
    spreads_df = comparison.group_pnl_spread(spark, folder)
    assert (
        rows(spreads_df, "best_simulation", "largest_difference")
        == [("tiny", 1e-9)] * 2
    )
    gaps_df = comparison.baseline_gap_drivers(spark, folder)
    assert rows(gaps_df, "simulation", "pnl_gap") == [("tiny", 1e-9)]
