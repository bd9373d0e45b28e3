"""Test the names, contents and rerun behaviour of published folders and exported chart data."""

from __future__ import annotations

from pathlib import Path

import pytest
from booktally.frames import create_local_dataframe
from booktally.functions.filenames import encode_bare_folder_name, encode_file_stem
from tests.comparing import rows
from tests.datasets import EDGE_CASE_NAMES, EXAMPLE_TABLES, write_tables

POSITIONS_FILE = "combined_positions_with_industry.csv"
RESULT_TABLES = [
    "sector_daily_pnl",
    "bizsector_daily_pnl",
    "sector_summary",
    "bizsector_summary",
]
REPORT_TABLES = ["top_bottom_symbols", "monthly_pnl", "win_rates", "latest_exposure"]
SPECIAL_CHARS_LABEL = "Énergie | Öl & Gas &amp; <b>_x_"


def expected_unmapped_files(stem: str) -> set[str]:
    """Return the files published for a simulation even if none of its symbols is mapped."""
    return {
        f"{POSITIONS_FILE}/part-00001.csv",
        *(f"{stem}_analysis_report.{suffix}" for suffix in ("md", "html")),
        *(f"report_tables/{name}.csv" for name in REPORT_TABLES[:2]),
    }


def test_encoded_names_are_filesystem_safe_and_unique(spark):
    names = [
        *EDGE_CASE_NAMES,
        "",
        ".",
        "..",
        "_superseded",
        ".x",
        "x+hedge",
        "a%20b",
        "a b",
        "a.",
    ]
    df = create_local_dataframe(spark, zip(names), "name string")
    encoded_rows = rows(
        df.select("name", encode_bare_folder_name(df.name), encode_file_stem(df.name))
    )
    assert len({folder.lower() for _, folder, _ in encoded_rows}) == len(names)
    for encoded in (
        encoded for _, *encoded_names in encoded_rows for encoded in encoded_names
    ):
        assert encoded.isascii() and encoded[0] not in "._" and len(encoded) <= 200
        assert not set(encoded) & set('/\\:*?"<>| \n')
    stems = {name: stem for name, _, stem in encoded_rows}
    assert (
        stems.items()
        > {"A": "A", "x+hedge": "x+hedge", "a b": "a%20b", ".x": "%2Ex"}.items()
    )
