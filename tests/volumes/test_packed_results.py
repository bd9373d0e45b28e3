"""Tests that intermediate results are not partitioned by simulation."""

from __future__ import annotations

from booktally.queries import jobs
from tests.volumes.stored import get_parquet_codecs


def test_compare_simulations_writes_all_result_tables_in_packed_layout(
    spark, example, tmp_path, monkeypatch
):
    monkeypatch.setattr(jobs, "work_folder", lambda _, purpose: str(tmp_path / purpose))
    assert jobs.compare_simulations(spark, example).count() > 0
    table_dirs = list(tmp_path.glob("results/*.packed"))
    assert len(table_dirs) == 5 and not list(tmp_path.rglob("book=*"))
    assert all(get_parquet_codecs(table_dir) == {"ZSTD"} for table_dir in table_dirs)
