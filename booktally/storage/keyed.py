"""A Parquet table with atomic upserts by key.

Late and corrected data affects a few keys spread across a long history. Rewriting partitions would
cost far more than the change itself, and could lose rows on a partial failure. Instead, each write
appends a versioned directory that is committed once Spark writes its success marker. Reads resolve
each key to the latest commit that contains it (merge-on-read). Files are never overwritten.
"""

from __future__ import annotations

import json
import re
import uuid
from collections.abc import Iterable, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from booktally import filesystem
from booktally.frames import create_local_dataframe
from booktally.scaling.execution import PARQUET_CODEC

_FOLDER_NAME = re.compile(r"(\d+)-(changes|snapshot)-[0-9a-f]+")


class _Commit(NamedTuple):
    version: int
    is_snapshot: bool
    folder: str

    @property
    def rows(self) -> str:
        return f"{self.folder}/rows"

    @property
    def keys(self) -> str:
        """Path of the changed keys, stored separately so Spark can estimate their small size."""
        return f"{self.folder}/keys"

    @property
    def columns(self) -> str:
        """Path of this table's column list, used when the data includes other tables' columns."""
        return f"{self.folder}/columns.json"

    @property
    def marker(self) -> str:
        """Path of the success marker, created when the last step of the commit completes."""
        return f"{self.rows if self.is_snapshot else self.keys}/_SUCCESS"


class KeyedTable:
    """A versioned table with any number of rows per ``key``. Concurrent writers are not supported.

    Writes are idempotent per ``version``, so a stream can pass its batch ID and safely replay a
    batch. Files are sorted by ``sort_by`` to enable data skipping on those columns. After
    ``compact_after`` change commits, the table is compacted into a new snapshot. ``write_options``
    are passed to the Parquet writer for the data files.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        key: Sequence[str],
        sort_by: Sequence[str] = (),
        compact_after: int = 32,
        write_options: Mapping[str, str] | None = None,
    ):
        self.spark = spark
        self.path = path
        self.schema = schema
        self.columns = StructType.fromDDL(schema).names
        self.key = list(key)
        self.sort_by = list(sort_by)
        self.compact_after = compact_after
        self.write_options = dict(write_options or {})
        self._own_folders: set[str] = set()

    @classmethod
    def open(cls, spark: SparkSession, path: str) -> KeyedTable:
        """Open an existing table, reading its schema and key from the stored files."""
        commits = _list_active_commits(spark, path)
        if not commits:
            raise FileNotFoundError(f"There is no keyed table at {path}.")
        fields = spark.read.parquet(commits[-1].rows).schema
        if filesystem.exists(spark, commits[-1].columns):
            table_columns = json.loads(filesystem.read_text(spark, commits[-1].columns))
            fields = StructType([fields[name] for name in table_columns])
        key = [field.name for field in fields if field.metadata.get("key")]
        return cls(spark, path, fields.toDDL(), key)

    def exists(self, before: int | None = None) -> bool:
        """Return whether a completed commit exists, optionally with a version below ``before``."""
        return bool(self._current(before))

    def read(self, before: int | None = None) -> DataFrame:
        """Read the latest state, or the state before a version. Later writes don't affect it."""
        commits = self._current(before)
        if not commits:
            return create_local_dataframe(self.spark, [], self.schema)
        *change_commits, base_commit = commits
        snapshot_df = self.spark.read.schema(self.schema).parquet(base_commit.rows)
        if not change_commits:
            return snapshot_df
        reader = self.spark.read.schema(f"{self.schema}, _version bigint")
        keys = reader.parquet(*(commit.keys for commit in change_commits))
        latest_versions = keys.groupBy(self.key).agg(
            F.max("_version").alias("_version")
        )
        changes_df = reader.parquet(*(commit.rows for commit in change_commits))
        updated_df = changes_df.join(
            latest_versions, [*self.key, "_version"], "left_semi"
        )
        # Give each side of the join its own shuffle so that AQE can split skewed keys.
        unchanged_df = snapshot_df.join(
            latest_versions.hint("rebalance"), self.key, "left_anti"
        )
        return unchanged_df.select(self.columns).unionByName(
            updated_df.select(self.columns)
        )

    def replace(self, rows: DataFrame, version: int | None = None) -> None:
        """Replace the table contents with ``rows`` by committing a new snapshot."""
        version = self.next_version() if version is None else version
        commit = self._begin(version, is_snapshot=True)
        annotated_df = rows.select(self._with_key_marks(self.columns))
        _write_parquet(annotated_df, commit.rows, self.sort_by, **self.write_options)

    @staticmethod
    def replace_together(
        tables: Sequence[KeyedTable], rows: DataFrame, table_index: Column
    ) -> None:
        """Replace several tables in a single pass, routing each row to ``tables[table_index]``.

        The tables must share a file system, key and write options. ``rows`` holds the union of
        their columns and is written unsorted. Each table is committed separately.
        """
        first_table, spark = tables[0], rows.sparkSession
        all_columns = dict.fromkeys(name for table in tables for name in table.columns)
        commits = [
            table._begin(table.next_version(), is_snapshot=True) for table in tables
        ]
        staging_path = f"{commits[0].folder}/draft"
        indexed_df = rows.select(
            *first_table._with_key_marks(all_columns), table_index.alias("table_no")
        )
        writer = indexed_df.write.partitionBy("table_no").options(
            **first_table.write_options
        )
        writer.parquet(staging_path, compression=PARQUET_CODEC)
        for index, (table, commit) in enumerate(zip(tables, commits)):
            partition_path = f"{staging_path}/table_no={index}"
            if filesystem.exists(spark, partition_path):
                filesystem.write_text(spark, commit.columns, json.dumps(table.columns))
                filesystem.move(spark, partition_path, commit.rows)
                filesystem.write_text(spark, commit.marker, "")
            else:
                table.replace(create_local_dataframe(spark, [], table.schema))
        filesystem.remove(spark, staging_path)

    def upsert(
        self, rows: DataFrame, version: int | None = None, keys: DataFrame | None = None
    ) -> None:
        """Replace all stored rows for each key in ``rows`` or ``keys`` with those in ``rows``.

        Keys that appear only in ``keys`` are deleted. Changed keys must not contain nulls.
        """
        version = self.next_version() if version is None else version
        prior_commits = self._current(before=version)
        if not prior_commits:
            self.replace(rows, version)
            return
        commit = self._begin(version, is_snapshot=False)
        version_col = F.lit(version).cast("long").alias("_version")
        _write_parquet(
            rows.select(*self.columns, version_col),
            commit.rows,
            self.sort_by,
            **self.write_options,
        )
        changed_keys = (
            self.spark.read.schema(self.schema).parquet(commit.rows).select(self.key)
        )
        if keys is not None:
            changed_keys = changed_keys.union(keys.select(self.key))
        _write_parquet(changed_keys.distinct().select("*", version_col), commit.keys)
        if len(prior_commits) >= self.compact_after:
            self.compact()

    def compact(self) -> None:
        """Merge all changes into a new snapshot so that reads are a plain scan again."""
        commits = self._current()
        if len(commits) > 1:
            self.replace(self.read(), commits[0].version)

    def superseded(self) -> list[str]:
        """List directories a retention job may delete, as no read or batch replay needs them."""
        required = self._current(before=self.next_version() - 1)
        attempts = _list_attempted_commits(self.spark, self.path)
        return [
            commit.folder for commit in attempts if required and commit < required[-1]
        ]

    def retire(self) -> None:
        """Delete superseded directories written by this instance, invalidating earlier reads."""
        for folder in self._own_folders.intersection(self.superseded()):
            filesystem.remove(self.spark, folder)
            self._own_folders.remove(folder)

    def next_version(self) -> int:
        """Return the version that follows the latest completed commit."""
        commits = self._current()
        return commits[0].version + 1 if commits else 0

    def _with_key_marks(self, names: Iterable[str]) -> list[Column]:
        return [
            F.col(name).alias(name, metadata={"key": name in self.key})
            for name in names
        ]

    def _begin(self, version: int, is_snapshot: bool) -> _Commit:
        name = f"{version:010d}-{'snapshot' if is_snapshot else 'changes'}-{uuid.uuid4().hex}"
        self._own_folders.add(f"{self.path}/{name}")
        return _Commit(version, is_snapshot, f"{self.path}/{name}")

    def _current(self, before: int | None = None) -> list[_Commit]:
        return _list_active_commits(self.spark, self.path, before)


def _write_parquet(
    rows: DataFrame, path: str, sort_by: Sequence[str] = (), **options: str
) -> None:
    sorted_df = rows.sortWithinPartitions(*sort_by) if sort_by else rows
    writer = sorted_df.write.option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", True
    )
    writer.options(**options).parquet(path, compression=PARQUET_CODEC)


def _list_attempted_commits(spark: SparkSession, path: str) -> list[_Commit]:
    """List all commits, including incomplete ones, newest first."""
    matches = filter(
        None, map(_FOLDER_NAME.fullmatch, filesystem.children(spark, path))
    )
    commits = (
        _Commit(int(m[1]), m[2] == "snapshot", f"{path}/{m[0]}") for m in matches
    )
    return sorted(commits, reverse=True)


def _list_active_commits(
    spark: SparkSession, path: str, before: int | None = None
) -> list[_Commit]:
    """List one completed commit per version, from the newest back to the latest snapshot."""
    active_commits = []
    for commit in _list_attempted_commits(spark, path):
        is_older = before is None or commit.version < before
        if is_older and filesystem.exists(spark, commit.marker):
            active_commits.append(commit)
            before = commit.version
            if commit.is_snapshot:
                break
    return active_commits
