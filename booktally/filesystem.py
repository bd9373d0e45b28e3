"""Looking at paths through Hadoop, so that they mean what they mean to Spark's readers."""

from __future__ import annotations

import datetime as dt
import os
import posixpath
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import closing
from itertools import islice
from typing import TypeVar

from pyspark.sql import SparkSession

# Holds stale output until a retention job deletes it. Readers skip names with a leading underscore.
SUPERSEDED_DIR = "_superseded"

_MAX_WORKERS = 16
_BATCH_SIZE = 1024
_LISTING_PARALLELISM_KEY = "spark.sql.sources.parallelPartitionDiscovery.parallelism"

Item = TypeVar("Item")


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at the path."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def children(spark: SparkSession, path: str) -> list[str]:
    """List the names of a directory's direct children; empty if it doesn't exist."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    if not fs.exists(hadoop_path):
        return []
    return [status.getPath().getName() for status in fs.listStatus(hadoop_path)]


def has_partitions(spark: SparkSession, path: str) -> bool:
    """Return whether a table has at least one ``column=value`` partition directory."""
    return any("=" in name for name in children(spark, path))


def get_absolute_path(spark: SparkSession, path: str) -> str:
    """Return the absolute path, without scheme or host."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.makeQualified(hadoop_path).toUri().getPath()


def is_directory(spark: SparkSession, path: str) -> bool:
    """Return whether the path is an existing directory."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path) and fs.getFileStatus(hadoop_path).isDirectory()


def is_local_path(spark: SparkSession, path: str) -> bool:
    """Return whether the path is on the local file system, where Python can open it directly."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.makeQualified(hadoop_path).toUri().getScheme() == "file"


def limit_listing_parallelism(spark: SparkSession) -> None:
    """Cap partition discovery at two tasks per core (minimum 32), unless already configured.

    By default Spark launches one task per directory, up to 10,000, whenever a table is opened.
    """
    if spark.conf.get(_LISTING_PARALLELISM_KEY, None) is None:
        spark.conf.set(
            _LISTING_PARALLELISM_KEY, max(32, 2 * spark.sparkContext.defaultParallelism)
        )


def get_no_checksum_options(spark: SparkSession, path: str) -> dict[str, str]:
    """Return writer options that disable checksum sidecar files for a local path."""
    raw_fs_options = {
        "fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
        "fs.file.impl.disable.cache": "true",
    }
    return raw_fs_options if is_local_path(spark, path) else {}


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small file into a string."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    with closing(fs.open(hadoop_path)) as stream:
        return stream.readAllBytes().decode()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write text to a small file, overwriting any existing content."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    with closing(fs.create(hadoop_path)) as stream:
        stream.write(text.encode())


def move(spark: SparkSession, source: str, target: str) -> None:
    """Move a file or directory. The target's parent must exist and the target must not."""
    fs, hadoop_path = _resolve_hadoop_path(spark, source)
    if not fs.rename(hadoop_path, _resolve_hadoop_path(spark, target)[1]):
        raise OSError(f"Could not move {source} to {target}.")


def remove(spark: SparkSession, owned_dir: str) -> None:
    """Recursively delete a directory. Only use on directories this application created."""
    fs, hadoop_path = _resolve_hadoop_path(spark, owned_dir)
    fs.delete(hadoop_path, True)


def delete_on_exit(spark: SparkSession, owned_dir: str) -> None:
    """Mark a temporary directory this application just created for deletion on exit."""
    fs, hadoop_path = _resolve_hadoop_path(spark, owned_dir)
    fs.deleteOnExit(hadoop_path)


class DirectoryClient:
    """Thread-safe client for bulk file operations under one root directory.

    For a local directory, ``mounted_at`` holds the OS path and changes bypass Hadoop, which
    would spawn a subprocess for every directory it creates.
    """

    def __init__(self, spark: SparkSession, path: str):
        hadoop = spark._jvm.org.apache.hadoop.fs
        self._system, _ = _resolve_hadoop_path(spark, path)
        self.mounted_at = (
            get_absolute_path(spark, path) if is_local_path(spark, path) else None
        )
        if self.mounted_at:
            # Use the raw file system so that listings include checksum files.
            self._system = hadoop.FileSystem.getLocal(
                spark._jsc.hadoopConfiguration()
            ).getRaw()
        self._path, self._new_path = path, hadoop.Path
        self._run = f"{dt.datetime.now(dt.timezone.utc):%Y%m%dT%H%M%S.%fZ}"

    def exists(self, relative_path: str) -> bool:
        """Return whether a file or directory exists at the path."""
        if self.mounted_at:
            return os.path.exists(f"{self.mounted_at}/{relative_path}")
        return self._system.exists(self._at(relative_path))

    def make(self, relative_path: str) -> None:
        """Create a directory and its parents if they don't exist."""
        if self.mounted_at:
            os.makedirs(f"{self.mounted_at}/{relative_path}", exist_ok=True)
        elif not self._system.mkdirs(self._at(relative_path)):
            raise OSError(f"Could not make the folder {relative_path} in {self._path}.")

    def move(self, source: str, target: str) -> None:
        """Move a file or directory. The target's parent must exist and the target must not."""
        if self.mounted_at:
            os.rename(f"{self.mounted_at}/{source}", f"{self.mounted_at}/{target}")
        elif not self._system.rename(self._at(source), self._at(target)):
            raise OSError(f"Could not move {source} to {target} in {self._path}.")

    def set_aside(self, relative_path: str) -> None:
        """Archive the file or directory under ``_superseded/<timestamp>``, if it exists."""
        if self.exists(relative_path):
            archive_path = f"{SUPERSEDED_DIR}/{self._run}/{relative_path}"
            self.make(posixpath.dirname(archive_path))
            self.move(relative_path, archive_path)

    def walk(self, relative_path: str, deep: bool) -> Iterator[tuple[str, int, int]]:
        """Yield (path, size in bytes, mtime in milliseconds) per file, recursively if ``deep``."""
        if not self.exists(relative_path):
            return
        entries = self._system.listStatusIterator(self._at(relative_path))
        while entries.hasNext():
            entry = entries.next()
            path = f"{relative_path}/{entry.getPath().getName()}"
            if not entry.isDirectory():
                yield path, entry.getLen(), entry.getModificationTime()
            elif deep:
                yield from self.walk(path, deep)

    def _at(self, relative_path: str):
        return self._new_path(f"{self._path}/{relative_path}")


def for_each_concurrently(
    items: Iterable[Item], operation: Callable[[Item], object]
) -> None:
    """Apply an I/O-bound operation to each item on a thread pool, consuming items in batches."""
    items = iter(items)
    with ThreadPoolExecutor(_MAX_WORKERS) as pool:
        while batch := list(islice(items, _BATCH_SIZE)):
            list(pool.map(operation, batch))


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
