"""Validate delivered position files and assign them to simulations, once per job."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from booktally import schemas
from booktally.functions.filenames import extract_file_prefix
from booktally.operators.attribution import DAY_KEY
from booktally.scaling.execution import materialize
from booktally.scaling.joins import fan_out_join, lookup_join
from booktally.scope import SimulationSelection, only
from booktally.sources import position_files
from booktally.sources.position_files import FILE_KEY
from booktally.storage.keyed import KeyedTable


class Intake:
    """The current versions of the simulations' files and of all misnamed files, with their owners.

    Versions and owners are resolved from file names and timestamps alone, so superseded versions
    and other simulations' files are never parsed or stored.
    """

    def __init__(self, deliveries: DataFrame, simulations: DataFrame):
        current_versions = position_files.get_current_versions(deliveries)
        assignments = materialize(
            position_files.assign_owners(current_versions, simulations)
        )
        owned_file_ids = assignments.select(
            "file_id", F.lit(True).alias("is_owned")
        ).distinct()
        relevant_files = lookup_join(
            deliveries, owned_file_ids, ["file_id"], "left", spread_by=FILE_KEY
        ).where(F.col("is_owned") | extract_file_prefix(F.col("filename")).isNull())
        self.files = materialize(
            position_files.with_file_stats(position_files.current_files(relevant_files))
        )
        validation_results = self.files.select(
            *FILE_KEY, "reason", "line_count", "extra_columns"
        )
        self.owners = lookup_join(
            assignments, validation_results, FILE_KEY, spread_by=["simulation"]
        )
        self._claims = assignments.select("simulation", *FILE_KEY)

    def days(self) -> DataFrame:
        """Return the simulation days that have a valid file, including header-only files."""
        return position_files.filter_valid_files(self.owners).select(DAY_KEY)

    def fingerprints(self) -> DataFrame:
        """Return ``files_applied``, a hash of valid file versions, per simulation that has any."""
        version_hash = F.xxhash64(*FILE_KEY, "file_id", "modified_at")
        by_simulation = position_files.filter_valid_files(self.owners).groupBy(
            "simulation"
        )
        return by_simulation.agg(F.bit_xor(version_hash).alias("files_applied"))

    def positions(self, simulations: SimulationSelection = None) -> DataFrame:
        """Parse the valid files into position rows, repeated for each owning simulation."""
        assignments = only(self._claims, simulations)
        valid_files = position_files.filter_valid_files(self.files)
        contents = valid_files.select(
            *FILE_KEY, "trade_date", "modified_at", "csv_text"
        )
        return position_files.parse_position_lines(
            fan_out_join(assignments, contents, FILE_KEY, spread_by=["simulation"])
        )

    def file_counts(self) -> DataFrame:
        """Count loaded files, rejected files and loaded rows per simulation that owns any files."""
        is_valid = F.col("reason").isNull()
        return self.owners.groupBy("simulation").agg(
            F.count_if(is_valid).alias("files_loaded"),
            F.count("reason").alias("files_rejected"),
            F.sum(F.when(is_valid, F.col("line_count")).otherwise(0)).alias(
                "position_rows"
            ),
        )


def quarantine_files(
    files: DataFrame, location: str, version: int | None = None
) -> DataFrame:
    """Upsert the files that failed validation into the quarantine table, and return the table.

    A file is removed from quarantine once its current version is valid.
    """
    schema = f"{schemas.POSITION_FILES}, reason string"
    quarantine = KeyedTable(files.sparkSession, location, schema, key=FILE_KEY)
    rejected = position_files.rejected(files).withColumn(
        "csv_text", F.col("rejected_text")
    )
    revalidated = quarantine.read(before=version).join(files, FILE_KEY, "left_semi")
    quarantine.upsert(rejected, version, keys=revalidated)
    return quarantine.read()
