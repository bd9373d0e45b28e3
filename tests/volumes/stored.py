"""Helpers for inspecting a job's output files."""

from __future__ import annotations

from pathlib import Path

import pyarrow.parquet as pq


def get_parquet_codecs(directory: Path) -> set[str]:
    """Return the compression codecs of the non-empty Parquet files under the directory."""
    file_metadata = (
        pq.read_metadata(path) for path in directory.rglob("part-*.parquet")
    )
    return {
        metadata.row_group(0).column(0).compression
        for metadata in file_metadata
        if metadata.num_rows
    }
