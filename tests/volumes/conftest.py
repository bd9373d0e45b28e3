"""Fixtures that simulate large inputs by making every table exceed the broadcast threshold."""

from __future__ import annotations

import datetime as dt

import pytest

from booktally.sources.inputs import Inputs
from tests.datasets import HEADER, deliveries, file_name, make_position, write_tables


@pytest.fixture
def history(spark, tmp_path, configure) -> Inputs:
    """Return 60 days of synthetic books: ``house`` holds 40 symbols, 40 others hold two each."""
    configure(
        {"spark.sql.autoBroadcastJoinThreshold": 1, "spark.sql.adaptive.enabled": False}
    )
    dates = [str(dt.date(2024, 1, 1) + dt.timedelta(day)) for day in range(60)]
    symbols_by_book = {
        "house": range(40),
        **{f"book{n}": (n, (n + 1) % 40) for n in range(40)},
    }
    tables = {
        "positions": [
            make_position(name, date, f"S{symbol}", pl=float(day % 7 - symbol))
            for day, date in enumerate(dates)
            for name, symbols in symbols_by_book.items()
            for symbol in symbols
        ],
        "industry": [(f"S{n}", None, f"{50 + n % 2}10") for n in range(40)],
        "industry_labels": [("50", "sector", "Energy"), ("5010", "bizsector", "Oil")],
        "comparisons": [(1, 1, "house"), (1, 2, "book0")],
        "simulations": [("book0", "pos", None)],
        "position_files": deliveries(
            ("pos", file_name("book0", dates[0]), f"{HEADER}\nS0,1,10,10,5")
        ),
    }
    return Inputs(spark, write_tables(tmp_path, **tables))
