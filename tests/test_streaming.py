"""Tests that streaming results match batch results regardless of batching, order and restarts."""

from __future__ import annotations

import datetime as dt
import os
import random
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from booktally import schemas
from booktally.frames import create_local_dataframe
from booktally.sources.inputs import Inputs
from booktally.streaming.files import FileIngest
from booktally.streaming.pnl import DailyGroupPnl
from tests.comparing import read_data_files, rows
from tests.datasets import HEADER, day, deliveries, file_name, make_position


def write_shuffled_files(table_path: Path, landing_dir: Path, num_files: int) -> None:
    table = pq.read_table(table_path)
    shuffled_indices = random.Random(3).sample(range(len(table)), len(table))
    landing_dir.mkdir()
    for i in range(num_files):
        pq.write_table(
            table.take(shuffled_indices[i::num_files]), landing_dir / f"{i}.parquet"
        )


def test_raw_file_modified_in_place_replaces_previous_rows(spark, tmp_path):
    file_path = tmp_path / "pos" / file_name("a", "2024-01-02")
    file_path.parent.mkdir()
    job = FileIngest(spark, str(tmp_path / "job"))
    inputs = Inputs(spark, position_files=str(tmp_path))

    def write_and_ingest(text: str, mtime: int) -> list[tuple]:
        file_path.write_text(text)
        os.utime(file_path, (mtime, mtime))
        return rows(job.catch_up_with_folders(inputs), "folder", "status", "total_pnl")

    assert write_and_ingest(f"{HEADER}\nX,1,1,1,3", 1) == [("pos", "loaded", 3)]
    assert write_and_ingest("", 2) == [("pos", "rejected", None)]
    for _ in range(2):
        assert write_and_ingest(f"{HEADER}\nX,1,1,1,99", 3) == [("pos", "loaded", 99)]
    assert spark.read.parquet(f"{job.folder}/deliveries").count() == 3


def test_micro_batch_reads_only_affected_months_and_cleans_up_old_versions(
    spark, example_inputs, tmp_path
):
    job = DailyGroupPnl(spark, str(tmp_path), example_inputs.mapping)

    def apply_batch(batch_id: int, date: dt.date) -> None:
        batch_df = create_local_dataframe(
            spark, [make_position("a", str(date), "AAA.N", pl=1.0)], schemas.POSITIONS
        )
        job.apply(batch_df, batch_id)

    apply_batch(0, day("2023-06-01"))
    [(old_month_file, content)] = read_data_files(tmp_path).items()
    # Corrupt the old month's file so that any batch that reads it fails.
    (tmp_path / old_month_file).write_text("not Parquet")
    for batch_id in range(1, 35):
        apply_batch(batch_id, day("2024-01-01") + dt.timedelta(batch_id % 3))
    (tmp_path / old_month_file).write_bytes(content)

    assert len(read_data_files(tmp_path)) == 3
    sectors_df = job.result().where("group_level = 'sector'").orderBy("trade_date")
    assert rows(sectors_df, "total_pnl") == [(1,), (11,), (12,), (11,)]


def test_file_ingest_reads_only_affected_months(spark, tmp_path):
    job = FileIngest(spark, str(tmp_path))
    table_dir = tmp_path / "file_rows"
    file_versions = deliveries(
        ("pos", file_name("a", "2023-06-01"), f"{HEADER}\nX,1,1,1,1"),
        ("pos", file_name("a", "2024-01-02"), f"{HEADER}\nX,1,1,1,2\nY,1,1,1,3"),
        ("pos", file_name("b", "2024-01-02"), f"{HEADER}\nX,1,1,1,4"),
        ("pos", file_name("a", "2024-01-02"), f"{HEADER}\nX,1,1,1,5"),
        ("pos", "notes.txt", "misnamed"),
    )
    job.apply(
        create_local_dataframe(spark, file_versions[:1], schemas.POSITION_FILES), 0
    )
    [(old_month_file, content)] = read_data_files(table_dir).items()
    # Corrupt the old month's file so that any batch that reads it fails.
    (table_dir / old_month_file).write_text("not Parquet")
    job.apply(
        create_local_dataframe(spark, file_versions[1:3], schemas.POSITION_FILES), 1
    )
    job.apply(
        create_local_dataframe(spark, file_versions[3:], schemas.POSITION_FILES), 2
    )
    (table_dir / old_month_file).write_bytes(content)
    assert sorted(rows(job.rows(), "pl")) == [(1,), (4,), (5,)]
