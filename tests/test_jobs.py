"""Test batch job outputs, partition overwrites and failure recovery."""

from __future__ import annotations

import csv
import json
import shutil
from pathlib import Path
from unittest.mock import Mock

import pytest

from booktally.operators import attribution
from booktally.plans import compare, history, insights, mapping_updates
from booktally.plans.refresh import refresh_results
from booktally.sources.inputs import Inputs
from booktally.storage.results import ResultStore
from tests.comparing import assert_same_rows, read_data_files, rows
from tests.datasets import (
    EXAMPLE_TABLES,
    HEADER,
    deliveries,
    evening_timestamp,
    file_name,
    make_position,
    write_tables,
)

FILES = deliveries(
    (
        "pos",
        file_name("base", "2023-12-29"),
        f"{HEADER},Note\nAAA.N,10,8,10,-25,fixed\n",
    ),
    ("pos", file_name("base", "2024-01-02"), HEADER),
    (
        "pos",
        file_name("base", "2024-01-17"),
        f"{HEADER}\nCCC.O,2,60,55,7\nZZZ.N,1,1,1,1\n",
    ),
    # Synthetic malformed file, truncated inside a quoted field.
    ("pos", file_name("alt", "2024-01-16"), f'{HEADER}\n"AAA'),
)


@pytest.fixture(scope="module")
def delivered(spark, tmp_path_factory) -> Inputs:
    """Return the example inputs with new, corrected, emptied and malformed files to ingest."""
    revisions = [
        (
            1,
            evening_timestamp("2024-02-01"),
            "symbol,newIndustry\nAAA.N,5110101010\nZZZ.N,5910101010\n",
        ),
        (2, evening_timestamp("2024-02-02"), ""),
    ]
    data_dir = tmp_path_factory.mktemp("delivered")
    return Inputs(
        spark,
        write_tables(
            data_dir, **EXAMPLE_TABLES, position_files=FILES, industry_files=revisions
        ),
    )


def copy(source: Path, target: Path, *exclude_patterns: str) -> str:
    shutil.copytree(
        source,
        target,
        ignore=shutil.ignore_patterns(*exclude_patterns),
        dirs_exist_ok=True,
    )
    return str(target)


def read_output_files(root: Path, folder: str) -> dict[str, bytes]:
    matching_files = {
        path: content
        for path, content in read_data_files(root).items()
        if folder in path
    }
    assert matching_files
    return matching_files


def inject_write_failure(monkeypatch, table_name: str) -> None:
    """Make the write to one result table fail, after other tables have been overwritten."""
    original_open_table = ResultStore.table

    def patched_open_table(store, name):
        table = original_open_table(store, name)
        if name == table_name:
            table.replace = Mock(side_effect=InterruptedError)
        return table

    monkeypatch.setattr(ResultStore, "table", patched_open_table)


def test_writes_one_partition_per_simulation_for_over_1000_simulations(spark, tmp_path):
    positions = [
        make_position(f"s{n}", "2024-01-02", "AAA.N", pl=1.0) for n in range(1001)
    ]
    inputs = Inputs(
        spark,
        write_tables(tmp_path / "in", **{**EXAMPLE_TABLES, "positions": positions}),
    )
    totals_df = attribution.daily_totals(inputs.positions, inputs.industry)
    table = ResultStore(spark, str(tmp_path)).table("daily_total_pnl")
    table.replace(totals_df, totals_df.select("simulation"))
    other_partition_files = read_output_files(tmp_path, "book=s1000")
    table.replace(totals_df.where("simulation = 's1'"), ["s1"])
    stored_rows = rows(spark.read.parquet(table.path), "simulation", "book")
    assert sorted(stored_rows) == sorted((row[0], row[0]) for row in positions)
    assert read_output_files(tmp_path, "book=s1000") == other_partition_files


def test_merge_files_is_idempotent(spark, delivered, tmp_path):
    def run_merge() -> list[tuple]:
        history.merge_files(delivered, delivered.simulations, str(tmp_path))
        return rows(Inputs(spark, positions=str(tmp_path)).positions)

    first_run_rows = run_merge()
    assert len(first_run_rows) == 13 - 4 + 3
    assert_same_rows(run_merge(), first_run_rows)


def test_merge_revisions_is_idempotent(spark, delivered, tmp_path):
    def run_merge() -> list[tuple]:
        merge_result = mapping_updates.merge_revisions(delivered, str(tmp_path))
        assert rows(merge_result.skipped_files, "file_id", "reason") == [(2, "empty")]
        return rows(Inputs(spark, industry=str(tmp_path)).industry)

    first_run_rows = run_merge()
    assert len(first_run_rows) == 5 and ("AAA.N", None, "5110101010") in first_run_rows
    assert_same_rows(run_merge(), first_run_rows)
