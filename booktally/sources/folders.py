"""Scan folders of CSV files into a table of file deliveries."""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from booktally import filesystem, schemas
from booktally.frames import create_local_dataframe
from booktally.functions.filenames import path_below
from booktally.scaling.execution import materialize
from booktally.sources.file_tree import (
    FileTree,
    millis_to_modified_at,
    split_folder_and_filename,
    is_hidden,
    build_relative_path,
)
from booktally.sources.position_files import FILE_KEY


def scan_files(
    spark: SparkSession, root: str, pattern: str = "*", except_for: Sequence[str] = ()
) -> DataFrame:
    """Read every file at or under ``root`` whose name matches ``pattern`` (``*`` is a wildcard).

    The result has the ``position_files`` schema. ``folder`` is relative to the root, with ``.`` for
    the root itself. ``csv_text`` is null unless the file is valid UTF-8. Hidden files are excluded,
    as are files at or under an ``except_for`` location, unless that location contains the root.
    """
    tree = FileTree.at(spark, root)
    binary_files = spark.read.load(
        root,
        "binaryFile",
        schemas.BINARY_FILE,
        recursiveFileLookup=True,
        pathGlobFilter=pattern,
    )
    path = path_below(
        filesystem.get_absolute_path(spark, root), F.col("_metadata.file_path")
    )
    files = binary_files.select(
        *split_folder_and_filename(path),
        millis_to_modified_at(F.unix_millis("_metadata.file_modification_time")),
        F.try_validate_utf8(F.col("content").cast("string")).alias("csv_text"),
    )
    if filesystem.is_directory(spark, root):
        # Spark's scans skip empty files, so add them from the manifest.
        filename_regex = ".*".join(map(re.escape, pattern.split("*")))
        is_included = F.col("filename").rlike(
            rf"(?s)\A{filename_regex}\z"
        ) & ~is_hidden(build_relative_path())
        empty_files = (
            tree.manifest().where(is_included & (F.col("bytes") == 0)).drop("bytes")
        )
        files = files.unionByName(empty_files.withColumn("csv_text", F.lit("")))
    file_id = F.xxhash64(*FILE_KEY, "modified_at").alias("file_id")
    return tree.without(files, *except_for).select(file_id, "*")


def log_new_versions(files: DataFrame, log_path: str) -> None:
    """Append new or modified files to the change log at ``log_path``.

    A file stream reads each path only once, so it would miss a file that is corrected in place.
    Streaming this log captures every version. Files older than the oldest new one are not opened.
    """
    spark = files.sparkSession
    if not filesystem.exists(spark, log_path):
        create_local_dataframe(spark, [], schemas.POSITION_FILES).write.parquet(
            log_path
        )
    logged_versions = spark.read.schema(schemas.POSITION_FILES).parquet(log_path)
    latest_versions = logged_versions.groupBy(FILE_KEY).agg(
        F.max("modified_at").alias("latest")
    )
    new_versions = materialize(
        files.join(latest_versions, FILE_KEY, "left")
        .where(F.col("latest").isNull() | (F.col("modified_at") > F.col("latest")))
        .select("file_id", "modified_at")
    )
    min_modified_at = new_versions.agg(F.min("modified_at").cast("string")).first()[0]
    if min_modified_at is not None:
        recent_files = files.where(
            F.col("modified_at") >= F.lit(min_modified_at).cast("timestamp_ntz")
        )
        recent_files.join(new_versions, "file_id", "left_semi").write.parquet(
            log_path, mode="append"
        )
