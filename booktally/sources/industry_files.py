"""Parse and apply the raw files that map symbols to industry codes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from booktally.functions import csv_text
from booktally.scaling.joins import lookup_join
from booktally.sources.csv_records import parse_records

# The default mapping filename, and its CSV headers keyed by output column name.
MAPPING_FILENAME = "Industry.csv"
HEADERS = {
    "symbol": "symbol",
    "orig_industry": "origIndustry",
    "new_industry": "newIndustry",
}


def skipped_files(files: DataFrame) -> DataFrame:
    """Return the malformed files, each with its rejection ``reason``."""
    validated_files = files.withColumn("reason", csv_text.defect(F.col("csv_text")))
    return validated_files.where(F.col("reason").isNotNull())


def parse_mapping_lines(files: DataFrame) -> DataFrame:
    """Parse valid files into one row per data line. Codes stay strings to keep leading zeros."""
    valid_files = files.where(csv_text.defect(F.col("csv_text")).isNull())
    return parse_records(valid_files, HEADERS).select(
        "file_id", "modified_at", "line_no", *HEADERS
    )


def get_latest_revisions(lines: DataFrame) -> DataFrame:
    """Return each symbol's latest revision, by modification time, file ID, then line number."""
    latest_codes = F.max_by(
        F.struct("orig_industry", "new_industry"),
        F.struct("modified_at", "file_id", "line_no"),
    )
    return (
        lines.where(F.col("symbol").isNotNull())
        .groupBy("symbol")
        .agg(latest_codes.alias("last"))
        .select("symbol", "last.*")
    )


def upsert_revisions(industry: DataFrame, lines: DataFrame) -> DataFrame:
    """Upsert each symbol's latest revision into the mapping, replacing all of its existing rows."""
    revisions = get_latest_revisions(lines)
    code_columns = ["orig_industry", "new_industry"]
    unchanged_rows = lookup_join(
        industry,
        revisions.select("symbol"),
        ["symbol"],
        "left_anti",
        spread_by=code_columns,
    )
    return unchanged_rows.unionByName(revisions)
