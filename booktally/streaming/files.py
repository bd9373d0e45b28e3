"""Streaming ingestion of position files."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from booktally.functions.numbers import total
from booktally.plans.intake import quarantine_files
from booktally.scaling.execution import cached, run_concurrently
from booktally.scaling.joins import lookup_join
from booktally.sources import position_files
from booktally.sources.folders import log_new_versions
from booktally.sources.inputs import Inputs
from booktally.sources.position_files import FILE_KEY, build_version_sort_key
from booktally.storage.dated import DatedTable
from booktally.storage.keyed import KeyedTable
from booktally.streaming.job import StreamJob, delivery_stream


class FileIngest(StreamJob):
    """Maintains the parsed rows of each file's latest version, regardless of arrival order.

    A rejected version is quarantined in ``<folder>/rejected_files``, and the rows of any older
    version are deleted. A file's name determines its date, so a batch rewrites only the date
    partitions of its own files.
    """

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.versions = KeyedTable(
            spark,
            f"{folder}/current_files",
            "folder string, filename string, file_id bigint, modified_at timestamp_ntz, "
            "trade_date date, reason string",
            key=FILE_KEY,
        )
        self._lines = DatedTable(
            spark,
            f"{folder}/file_rows",
            "folder string, filename string, trade_date date, line_no int, rsymbol string, "
            "quantity double, mark double, cmark double, pl double, extras map<string,string>",
            self.partitions,
        )

    def rows(self) -> DataFrame:
        """Return the data rows of all files whose current version is valid."""
        return self._lines.read().dropna(subset="line_no")

    def catch_up_with_folders(self, inputs: Inputs) -> DataFrame:
        """Ingest raw files added or modified since the last call, including in-place changes.

        Their versions are logged to ``<folder>/deliveries``, which is the streaming source.
        """
        log_path = f"{self.folder}/deliveries"
        log_new_versions(inputs.deliveries(self.folder), log_path)
        return self.catch_up(delivery_stream(self.spark, log_path))

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        stored_versions = self.versions.read(before=batch_id).select(
            *FILE_KEY, build_version_sort_key().alias("stored_version")
        )
        is_newer = F.coalesce(
            build_version_sort_key() > F.col("stored_version"), F.lit(True)
        )
        newer_files = (
            position_files.current_files(batch)
            .join(stored_versions, FILE_KEY, "left")
            .where(is_newer)
        )
        with cached(newer_files) as files:
            run_concurrently(
                self.spark,
                partial(self.versions.upsert, files, batch_id),
                partial(self._replace_lines, files, batch_id),
                partial(
                    quarantine_files, files, f"{self.folder}/rejected_files", batch_id
                ),
            )

    def result(self) -> DataFrame:
        """Return each file's current version and status, plus its row count and P&L if loaded."""
        rows_by_file = self.rows().groupBy(FILE_KEY)
        file_stats = rows_by_file.agg(
            F.count("*").alias("position_rows"), total("pl").alias("total_pnl")
        )
        is_loaded = F.col("reason").isNull()
        return (
            self.versions.read()
            .join(file_stats, FILE_KEY, "left")
            .fillna(0)
            .select(
                *FILE_KEY,
                "file_id",
                F.when(is_loaded, "loaded").otherwise("rejected").alias("status"),
                *(
                    F.when(is_loaded, F.col(name)).alias(name)
                    for name in ("trade_date", "position_rows", "total_pnl")
                ),
            )
        )

    def _replace_lines(self, files: DataFrame, batch_id: int) -> None:
        file_dates = files.select(*FILE_KEY, "trade_date").dropna()

        def replace_file_rows(
            existing_df: DataFrame, updates_df: DataFrame
        ) -> DataFrame:
            unchanged_df = lookup_join(
                existing_df, file_dates, FILE_KEY, "left_anti", spread_by=["line_no"]
            )
            return unchanged_df.unionByName(updates_df)

        # Each file also gets a placeholder row, so deleting its lines never empties a partition.
        lines_df = position_files.parse_position_lines(
            position_files.filter_valid_files(files)
        )
        changes_df = lines_df.unionByName(file_dates, allowMissingColumns=True)
        self._lines.merge(file_dates, batch_id, changes_df, replace_file_rows)
