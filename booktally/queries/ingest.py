"""Ingestion queries that load, quarantine and merge incoming files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from booktally.plans import combine, history, mapping_updates
from booktally.plans.intake import quarantine_files
from booktally.scaling.execution import materialize, work_folder
from booktally.sources import position_files
from booktally.sources.inputs import Inputs


def resolve_simulation_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match files to each simulation by its own prefix, or otherwise by its fallback."""
    inputs = Inputs(spark, data_dir)
    files = position_files.get_current_versions(inputs.position_files)
    return position_files.assign_owners(files, inputs.simulations).select(
        "simulation", "filename", "file_id", "versions", "trade_date", "used_fallback"
    )


def rejected_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine position files that cannot be loaded and return them with the rejection reason."""
    files = position_files.current_files(Inputs(spark, data_dir).position_files)
    quarantined = quarantine_files(files, work_folder(spark, "quarantine"))
    return quarantined.select("file_id", "folder", "filename", "reason")


def file_column_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report schema drift across each folder's files and the resulting number of empty cells."""
    files = position_files.current_files(Inputs(spark, data_dir).position_files)
    return position_files.compute_column_drift(
        materialize(position_files.filter_valid_files(files))
    )


def combine_position_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load each simulation's files into a separate CSV table and return the stored rows."""
    inputs = Inputs(spark, data_dir)
    output_dir = work_folder(spark, "combine")
    combined = combine.combine_position_files(
        inputs, inputs.simulations, output_dir, "packed"
    ).combined
    extras = F.transform(
        F.map_entries("extras"),
        lambda entry: F.concat_ws("=", entry["key"], entry["value"]),
    )
    return combined.select(
        "simulation",
        "trade_date",
        "filename",
        "rsymbol",
        *position_files.NUMBER_HEADERS,
        F.sort_array(extras).alias("extras"),
        "new_industry",
        "sector",
        "bizsector",
    )


def enrich_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich the position history with codes, labels and exposure, round-tripping via gzipped CSV.

    Each simulation is written to separate files. Empty strings are returned as null, consistent
    with most other CSV readers.
    """
    inputs = Inputs(spark, data_dir)
    output_dir = work_folder(spark, "enrich")
    enriched = (
        combine.combine_position_history(inputs, output_dir, gzip=True)
        .combined()
        .drop("extras")
    )
    string_columns = [name for name, dtype in enriched.dtypes if dtype == "string"]
    return enriched.withColumns(
        {name: F.nullif(name, F.lit("")) for name in string_columns}
    )


def upsert_position_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert incoming files into a stored copy of the history and return a per-day summary."""
    inputs = Inputs(spark, data_dir)
    return history.merge_files(
        inputs, inputs.simulations, work_folder(spark, "history")
    )


def industry_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current mapping with each symbol's sector and bizsector codes and labels."""
    return Inputs(spark, data_dir).mapping.classified()


def load_industry_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all rows from the valid mapping files, with their codes and labels."""
    revisions = mapping_updates.load_revisions(
        Inputs(spark, data_dir), work_folder(spark, "revisions")
    )
    return revisions.rows.drop("modified_at")


def merge_industry_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert incoming revisions into a stored copy of the mapping, keeping the latest per symbol."""
    merged = mapping_updates.merge_revisions(
        Inputs(spark, data_dir), work_folder(spark, "mapping")
    )
    return merged.rows.drop("sector_code", "bizsector_code")
