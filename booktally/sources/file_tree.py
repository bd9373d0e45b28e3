"""List and read the files in a directory tree: a manifest of paths, sizes and modification times.

Spark's built-in file listing is held on the driver and excludes names that begin with ``.`` or
``_``, and its scans skip empty files. This module lists every file and returns a DataFrame.

A tree mounted on the executors is traversed there, breadth first. One task streams each folder's
entries, which are then repartitioned across all tasks to fetch sizes and modification times, so a
very large folder doesn't cause skew. Python can reach other Hadoop file systems only from the
driver, which paginates the listing and writes out each page before fetching the next.
"""

from __future__ import annotations

import os
import stat
from abc import ABC, abstractmethod
from collections.abc import Iterator
from contextlib import suppress
from functools import partial, reduce
from itertools import islice

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from booktally import filesystem
from booktally.frames import create_local_dataframe
from booktally.functions.filenames import path_below
from booktally.scaling.execution import (
    materialize,
    register_module_by_value,
    repartition_across_cores,
    work_folder,
)

register_module_by_value(__name__)

MANIFEST = "folder string, filename string, bytes bigint, modified_at timestamp_ntz"

_ENTRIES = "path string, bytes bigint, millis bigint"
_NAMES_PER_PAGE = 50_000
_BYTES_PER_BATCH = 2**22
_BYTES_PER_TASK = 2**27


class FileTree(ABC):
    """A directory tree. ``folder`` values are relative to ``root``, with ``.`` for the root."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root
        self._base = filesystem.get_absolute_path(spark, root).rstrip("/")

    @staticmethod
    def at(spark: SparkSession, root: str) -> FileTree:
        """Open the tree at ``root`` on any file system.

        The root must exist; otherwise every file would appear to have been deleted.
        """
        if not filesystem.exists(spark, root):
            raise FileNotFoundError(f"There is no folder {root}.")
        return (_MountedTree if filesystem.is_local_path(spark, root) else _HadoopTree)(
            spark, root
        )

    def manifest(self, folders: DataFrame | None = None) -> DataFrame:
        """List the current files with their ``bytes`` and UTC modification time, to the millisecond.

        If ``folders`` is given, list only the files directly in those folders.
        """
        folder_paths = (
            None
            if folders is None
            else folders.select("folder").distinct().toDF("path")
        )
        columns = [
            *split_folder_and_filename(F.col("path")),
            "bytes",
            millis_to_modified_at(F.col("millis")),
        ]
        return self._entries(folder_paths).select(columns)

    def without(self, files: DataFrame, *locations: str) -> DataFrame:
        """Exclude files at or under ``locations``, ignoring any location that contains the root."""
        path = F.concat(F.lit(f"{self._base}/"), build_relative_path(), F.lit("/"))
        for location in (
            filesystem.get_absolute_path(self.spark, location) for location in locations
        ):
            if location.startswith(f"{self._base}/"):
                files = files.where(~path.startswith(f"{location}/"))
        return files

    def with_text(self, files: DataFrame) -> DataFrame:
        """Add ``csv_text`` to manifest rows; it is null for unreadable files or invalid UTF-8."""
        files_with_content = self._with_content(
            files.withColumn("path", build_relative_path())
        )
        text = F.try_validate_utf8(F.col("content").cast("string"))
        return files_with_content.select(*files.columns, text.alias("csv_text"))

    @abstractmethod
    def _entries(self, folders: DataFrame | None) -> DataFrame:
        """List the files in ``folders``, or in the whole tree, with the ``_ENTRIES`` schema."""

    @abstractmethod
    def _with_content(self, files: DataFrame) -> DataFrame:
        """Add the binary ``content`` of the file at each ``path``."""


class _MountedTree(FileTree):
    def _entries(self, folders: DataFrame | None) -> DataFrame:
        if folders is not None:
            return self._children(folders).dropna(subset="bytes")
        levels = []
        folders = create_local_dataframe(self.spark, [(".",)], "path string")
        while not folders.isEmpty():
            levels.append(self._children(folders))
            folders = levels[-1].where(F.col("bytes").isNull()).select("path")
        return reduce(DataFrame.union, levels).dropna(subset="bytes")

    def _children(self, folders: DataFrame) -> DataFrame:
        """List the direct children of the folders. Subfolders have null ``bytes``."""
        base = os.fsencode(self._base)
        paths = repartition_across_cores(
            folders.select(F.col("path").cast("binary")), "path"
        )
        child_paths = repartition_across_cores(
            paths.mapInArrow(partial(_list_directory_entries, base=base), paths.schema),
            "path",
        )
        schema = "path binary, bytes bigint, millis bigint"
        entries = child_paths.mapInArrow(partial(_stat_paths, base=base), schema)
        return materialize(entries.withColumn("path", F.col("path").cast("string")))

    def _with_content(self, files: DataFrame) -> DataFrame:
        files = materialize(files.withColumn("path", F.col("path").cast("binary")))
        total_bytes = files.agg(F.sum("bytes")).first()[0] or 0
        num_partitions = max(
            self.spark.sparkContext.defaultParallelism, total_bytes // _BYTES_PER_TASK
        )
        read_batches = partial(_read_files, base=os.fsencode(self._base))
        schema = f"{files.schema.toDDL()}, content binary"
        return files.repartition(num_partitions, "path").mapInArrow(
            read_batches, schema
        )


class _HadoopTree(FileTree):
    def _entries(self, folders: DataFrame | None) -> DataFrame:
        client = filesystem.DirectoryClient(self.spark, self.root)
        staging_path = work_folder(self.spark, "listing")
        start_paths = (
            ["."]
            if folders is None
            else (row.path for row in folders.toLocalIterator())
        )
        entries = (
            file
            for start_path in start_paths
            for file in client.walk(start_path, deep=folders is None)
        )
        create_local_dataframe(self.spark, [], _ENTRIES).write.parquet(staging_path)
        filesystem.delete_on_exit(self.spark, staging_path)
        while page := list(islice(entries, _NAMES_PER_PAGE)):
            create_local_dataframe(self.spark, page, _ENTRIES).write.parquet(
                staging_path, mode="append"
            )
        return self.spark.read.schema(_ENTRIES).parquet(staging_path)

    def _with_content(self, files: DataFrame) -> DataFrame:
        binary_files = self.spark.read.load(
            self.root, "binaryFile", recursiveFileLookup=True
        )
        path = path_below(self._base, F.col("_metadata.file_path"))
        content = F.when(F.col("bytes") == 0, F.lit(b"")).otherwise(F.col("content"))
        joined = files.join(
            binary_files.select(path.alias("path"), "content"), "path", "left"
        )
        return joined.withColumn("content", content)


def is_hidden(path: Column) -> Column:
    """Return whether any component of a relative path starts with ``.`` or ``_``."""
    return path.rlike(r"(\A|/)[._]")


def build_relative_path() -> Column:
    """Build a manifest row's file path, relative to the root."""
    return F.concat_ws("/", F.nullif("folder", F.lit(".")), "filename")


def split_folder_and_filename(path: Column) -> list[Column]:
    """Split a root-relative path into ``folder`` and ``filename`` columns."""
    folder = F.regexp_replace(path, r"\A\./|/?[^/]*\z", "")
    return [
        F.when(folder == "", ".").otherwise(folder).alias("folder"),
        F.substring_index(path, "/", -1).alias("filename"),
    ]


def millis_to_modified_at(millis: Column) -> Column:
    """Convert epoch milliseconds to ``modified_at``, in UTC regardless of the session time zone."""
    timestamp = F.expr("TIMESTAMP_NTZ '1970-01-01'") + millis * F.expr(
        "INTERVAL 1 MILLISECOND"
    )
    return timestamp.alias("modified_at")


def _list_directory_entries(
    batches: Iterator[pa.RecordBatch], base: bytes
) -> Iterator[pa.RecordBatch]:
    for folder in (folder for batch in batches for folder in batch["path"].to_pylist()):
        with suppress(FileNotFoundError, NotADirectoryError):
            with os.scandir(b"/".join([base, folder])) as entries:
                paths = (b"/".join([folder, entry.name]) for entry in entries)
                while page := list(islice(paths, _NAMES_PER_PAGE)):
                    yield pa.record_batch({"path": page})


def _stat_paths(
    batches: Iterator[pa.RecordBatch], base: bytes
) -> Iterator[pa.RecordBatch]:
    schema = pa.schema({"path": pa.binary(), "bytes": pa.int64(), "millis": pa.int64()})
    for batch in batches:
        entries = []
        for path in batch["path"].to_pylist():
            with suppress(FileNotFoundError):
                file_stat = os.stat(b"/".join([base, path]))
                size = file_stat.st_size if stat.S_ISREG(file_stat.st_mode) else None
                entries.append(
                    {
                        "path": path,
                        "bytes": size,
                        "millis": file_stat.st_mtime_ns // 10**6,
                    }
                )
        yield pa.RecordBatch.from_pylist(entries, schema)


def _read_files(
    batches: Iterator[pa.RecordBatch], base: bytes
) -> Iterator[pa.RecordBatch]:
    def read_file(path: bytes) -> bytes | None:
        try:
            with open(b"/".join([base, path]), "rb") as file:
                return file.read()
        except (FileNotFoundError, PermissionError):
            return None

    for batch in batches:
        while len(batch):
            num_rows = (
                batch["bytes"].to_numpy().cumsum().searchsorted(_BYTES_PER_BATCH) + 1
            )
            chunk, batch = batch[:num_rows], batch[num_rows:]
            contents = [read_file(path) for path in chunk["path"].to_pylist()]
            yield chunk.append_column("content", pa.array(contents, pa.binary()))
