"""Jobs that combine a directory tree of position files into wide tables and track file changes."""

from __future__ import annotations

from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from booktally.functions.filenames import extract_file_date
from booktally.scaling.execution import run_concurrently, materialize
from booktally.scaling.joins import fan_out_join
from booktally.sources import position_files
from booktally.sources.file_tree import MANIFEST, FileTree, is_hidden
from booktally.sources.industry_files import MAPPING_FILENAME
from booktally.sources.inputs import Inputs
from booktally.sources.position_files import FILE_KEY
from booktally.storage import wide
from booktally.storage.folders import MAX_ROWS_PER_FILE
from booktally.storage.keyed import KeyedTable
from booktally.storage.simulations import replace_in_overview, store_overview


class TreeLoadResult(NamedTuple):
    """The load report, with one row per simulation, and the rejected files from their folders."""

    report: DataFrame
    rejected_files: DataFrame


def combine_folder_tree(
    inputs: Inputs,
    simulations: DataFrame,
    output: str,
    rows_per_part: int = MAX_ROWS_PER_FILE,
) -> TreeLoadResult:
    """Combine each simulation's files into one CSV table with the union of their columns.

    ``inputs`` provides the root folder (the location of ``position_files``) and the mapping. Only
    the folders named in ``simulations`` are loaded. If the tree is mounted on the executors, other
    folders are not listed and files with invalid names are not opened.

    Tables are written to ``<output>/simulations/<simulation>``. ``<output>/load_report.csv`` has
    statistics read back from them, and ``<output>/rejected_files.csv`` lists each file that can't
    be loaded, with the reason. Other simulations' tables and report rows are left unchanged.
    """
    spark = inputs.spark
    simulations = materialize(simulations)
    simulation_names = simulations.select("simulation")
    files = materialize(_validate_folder_files(inputs, simulations))
    file_owners = materialize(position_files.assign_owners(files, simulations))
    valid_files = position_files.filter_valid_files(file_owners)
    folders = wide.simulation_folders(spark, f"{output}/simulations")

    def write_tables() -> DataFrame:
        contents = position_files.filter_valid_files(files).select(
            *FILE_KEY, "trade_date", "csv_text"
        )
        assignments = valid_files.select("simulation", *FILE_KEY)
        assigned_files = fan_out_join(
            assignments, contents, FILE_KEY, spread_by=["simulation"]
        )
        enriched = inputs.mapping.enrich(
            position_files.parse_position_lines(assigned_files)
        )
        layout = wide.WideLayout(valid_files, rows_per_part)
        with folders.edition(simulation_names) as staged_write:
            layout.add(staged_write, enriched, "line_no")
        table_stats = wide.stored_figures(
            folders, simulation_names, layout.most_extra_columns()
        )
        report = materialize(
            _build_load_report(simulation_names, file_owners, table_stats)
        )
        json_columns = {
            name: F.to_json(name) for name in ("extra_columns", "extra_filled")
        }
        store_overview(
            f"{output}/load_report",
            report.withColumns(json_columns),
            simulation_names,
            "csv",
        )
        return report

    rejected = position_files.rejected(files).select(
        *FILE_KEY, "bytes", "modified_at", "reason"
    )
    scanned_folders = simulations.select("folder").distinct()
    report, _ = run_concurrently(
        spark,
        write_tables,
        partial(
            replace_in_overview,
            f"{output}/rejected_files",
            rejected,
            scanned_folders,
            "csv",
        ),
    )
    return TreeLoadResult(report, rejected)


def track_folder_changes(spark: SparkSession, root: str, manifest: str) -> DataFrame:
    """Scan ``root`` recursively and return each file's change since the previous scan.

    Each scan adds a version to the keyed table ``<manifest>/scans``. Changes are written to
    ``<manifest>/changes/scan=<version>`` first, so an interrupted scan loses nothing: the next one
    detects the same changes again. The manifest may be located inside the tree.
    """
    tree = FileTree.at(spark, root)
    scans = KeyedTable(spark, f"{manifest}/scans", MANIFEST, FILE_KEY, sort_by=FILE_KEY)
    files = tree.without(tree.manifest(), manifest)
    changes = materialize(diff_manifests(scans.read(), files))
    changes.where(F.col("change_type") != "same").write.parquet(
        f"{manifest}/changes/scan={scans.next_version()}", mode="overwrite"
    )
    scans.replace(files)
    return changes


def diff_manifests(old: DataFrame, new: DataFrame) -> DataFrame:
    """Classify each file in two manifests as ``added``, ``removed``, ``changed`` or ``same``.

    Changes are detected by size and modification time. File contents are not compared.
    """

    def prefix_columns(files: DataFrame, prefix: str) -> DataFrame:
        return files.toDF(*FILE_KEY, f"{prefix}_bytes", f"{prefix}_modified")

    change_type = (
        F.when(F.col("old_bytes").isNull(), "added")
        .when(F.col("new_bytes").isNull(), "removed")
        .when(F.expr("old_bytes = new_bytes AND old_modified = new_modified"), "same")
        .otherwise("changed")
    )
    joined = prefix_columns(old, "old").join(
        prefix_columns(new, "new"), FILE_KEY, "full"
    )
    metadata_columns = ["old_bytes", "new_bytes", "old_modified", "new_modified"]
    return joined.select(*FILE_KEY, change_type.alias("change_type"), *metadata_columns)


def _validate_folder_files(inputs: Inputs, simulations: DataFrame) -> DataFrame:
    """Validate the files in the simulations' folders, skipping hidden files and other inputs."""
    tree = FileTree.at(inputs.spark, inputs.location("position_files"))
    listing = tree.without(tree.manifest(simulations), *inputs.locations.values())
    files = listing.where(
        ~is_hidden(F.col("filename")) & (F.col("filename") != MAPPING_FILENAME)
    )
    is_dated = extract_file_date(F.col("filename")).isNotNull()
    files_with_text = tree.with_text(files.where(is_dated))
    validated = position_files.validate_files(
        files_with_text.unionByName(files.where(~is_dated), True)
    )
    return position_files.with_file_stats(validated)


def _build_load_report(
    simulations: DataFrame, file_owners: DataFrame, table_stats: DataFrame
) -> DataFrame:
    counts = file_owners.groupBy("simulation").agg(
        F.count_if(F.col("reason").isNull()).alias("files_loaded"),
        F.count("reason").alias("files_rejected"),
    )
    report = simulations.join(counts, "simulation", "left").join(
        table_stats, "simulation", "left"
    )
    array_columns = {
        name: F.coalesce(name, F.array()) for name in ("extra_columns", "extra_filled")
    }
    return report.fillna(0).withColumns(array_columns)
