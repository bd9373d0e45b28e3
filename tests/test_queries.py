"""Test queries that have exact results against their reference SQL."""

from __future__ import annotations

import importlib
import pkgutil
from importlib.resources import files

import pytest

import booktally.queries
from booktally.queries import get_expected_sql
from tests.comparing import assert_matches_sql
from tests.datasets import write_tables

MODULES = [
    importlib.import_module(f"booktally.queries.{module.name}")
    for module in pkgutil.iter_modules(booktally.queries.__path__)
]
QUERIES = {
    name: function
    for module in MODULES
    for name, function in vars(module).items()
    if getattr(function, "__module__", None) == module.__name__
}
QUERIES_WITH_SQL = sorted(
    path.name.removesuffix(".sql")
    for path in (files(booktally.queries) / "sql").iterdir()
    if not path.name.startswith("_")
)


def assert_query_matches_sql(spark, data_dir: str, name: str) -> None:
    assert_matches_sql(QUERIES[name](spark, data_dir), data_dir, get_expected_sql(name))


@pytest.mark.usefixtures("nothing_fits_broadcast")
@pytest.mark.parametrize(
    "name",
    [
        "group_summary",
        "latest_snapshot",
        "resolve_simulation_files",
        "simulation_correlation",
        "baseline_gap_drivers",
        "latest_book_stress_test",
        "repair_position_history",
    ],
)
def test_salted_joins_match_reference_sql(spark, awkward, name):
    assert_query_matches_sql(spark, awkward, name)


@pytest.mark.parametrize(
    "name",
    [
        "comparison_report",
        "group_matrix_json",
        "publish_simulation_folders",
        "refresh_stale_comparisons",
        "latest_book_stress_test",
        "diversified_shortlist",
        "sector_factor_betas",
        "simulation_style_clusters",
        "market_regimes",
        "volatility_forecast",
        "infer_symbol_sector",
    ],
)
def test_empty_input_returns_no_rows(spark, tmp_path, name):
    assert QUERIES[name](spark, write_tables(tmp_path)).collect() == []
