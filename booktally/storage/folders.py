"""Plain Parquet or CSV tables partitioned by simulation, period or comparison.

Writes use Spark's dynamic partition overwrite: a run replaces the partitions it has rows for and
leaves all others untouched. That alone would leave stale rows for a simulation or period that is
now empty, so those partitions are then moved out of the table, each in a single operation.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from typing import Generic, TypeVar

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from booktally import filesystem
from booktally.frames import create_local_dataframe
from booktally.scaling.execution import (
    PARQUET_CODEC,
    materialize,
    repartition_across_cores,
)
from booktally.scope import Periods

# Multiline CSV is not splittable, so each file must stay small enough for a single read task.
MAX_ROWS_PER_FILE = 2_000_000

# These options round-trip any string unchanged and keep empty strings distinct from null.
_CSV = {
    "header": True,
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "lineSep": "\n",
}
WRITE_OPTIONS = {
    "csv": {
        **_CSV,
        "ignoreLeadingWhiteSpace": False,
        "ignoreTrailingWhiteSpace": False,
    },
    "parquet": {"compression": PARQUET_CODEC},
}
# Higher compression levels are several times slower and save little extra space.
GZIP_OPTIONS = {"compression": "gzip", "zlib.compress.level": "THREE"}
READ_OPTIONS = {
    "csv": {
        **_CSV,
        "multiLine": True,
        "enforceSchema": False,
        "nullValue": "\0no value\0",
    }
}

# Up to this many folders are looked up by name. Beyond that, listing the whole table is faster.
_MAX_EXPLICIT_FOLDERS = 32

Scope = TypeVar("Scope")


def resolve_folder_paths(root: str, folders: DataFrame) -> list[str]:
    """Return existing paths that cover ``folders``, a single column of names under ``root``."""
    spark = folders.sparkSession
    names = folders.take(_MAX_EXPLICIT_FOLDERS + 1)
    paths = (
        [root]
        if len(names) > _MAX_EXPLICIT_FOLDERS
        else {f"{root}/{name}" for (name,) in names}
    )
    return [path for path in paths if filesystem.exists(spark, path)]


class FolderTable(ABC, Generic[Scope]):
    """A partitioned table whose partitions are overwritten independently."""

    def __init__(self, spark: SparkSession, path: str, schema: str, file_format: str):
        self.spark = spark
        self.path = path
        self.schema = schema
        self.file_format = file_format
        self.write_options = WRITE_OPTIONS.get(file_format, {})
        self.fields = StructType.fromDDL(schema)
        filesystem.limit_listing_parallelism(spark)

    def exists(self) -> bool:
        """Return whether the table has been written."""
        return filesystem.exists(self.spark, self.path)

    def replace(self, df: DataFrame, scope: Scope, grouped: bool = False) -> None:
        """Replace all rows in ``scope`` with ``df``, leaving other partitions untouched.

        Set ``grouped`` to skip the shuffle if each partition's rows are already co-located.
        """
        partition_columns = self._partitions()
        df = df.withColumns(partition_columns).select(
            *self.fields.names, *partition_columns
        )
        paths = self._paths(scope)
        old_files = (
            materialize(self._folders_in(self._files(paths), scope)) if paths else None
        )
        (df if grouped else self._distribute(df)).write.save(
            self.path,
            self.file_format,
            mode="overwrite",
            partitionBy=list(partition_columns),
            partitionOverwriteMode="dynamic",
            maxRecordsPerFile=MAX_ROWS_PER_FILE,
            **self.write_options,
        )
        if old_files is not None:
            stale_files = old_files.join(self._files(paths), "path", "left_semi")
            stale_folders = materialize(
                stale_files.select("folder").distinct()
            ).toLocalIterator()
            client = filesystem.DirectoryClient(self.spark, self.path)
            filesystem.for_each_concurrently(
                (folder for (folder,) in stale_folders), client.set_aside
            )

    def _files(self, paths: list[str]) -> DataFrame:
        """List each file's ``path``, ``folder`` and partition values without opening it."""
        partition_names = list(self._partitions())
        pattern = (
            rf"/({'/'.join(f'{name}=([^/]+)' for name in partition_names)})/[^/]+\z"
        )
        path_parts = (
            F.regexp_extract("path", pattern, group + 1)
            for group in range(len(partition_names) + 1)
        )
        files = self.spark.read.load(paths, "binaryFile", recursiveFileLookup=True)
        return (
            files.select("path", *path_parts)
            .toDF("path", "folder", *partition_names)
            .where("folder != ''")
        )

    def _stored(self, scope: Scope) -> DataFrame:
        """Read the rows in ``scope`` with their partition columns; empty if none were written."""
        schema = ", ".join(
            [self.schema, *(f"{name} string" for name in self._partitions())]
        )
        paths = self._paths(scope)
        df = (
            self._scan(paths, schema)
            if paths
            else create_local_dataframe(self.spark, [], schema)
        )
        return self._folders_in(df, scope)

    def _scan(self, paths: list[str], schema: str | StructType) -> DataFrame:
        options = READ_OPTIONS.get(self.file_format, {})
        return self.spark.read.load(
            paths, self.file_format, schema, basePath=self.path, **options
        )

    def _paths(self, scope: Scope) -> list[str]:
        """Return the paths that must be listed to find all partitions in ``scope``."""
        return [self.path] if self.exists() else []

    def _distribute(self, df: DataFrame) -> DataFrame:
        """Rebalance by the partition columns; adaptive execution splits skewed partitions."""
        return df.hint("rebalance", *self._partitions())

    @abstractmethod
    def _partitions(self) -> dict[str, Column]:
        """Return the partition column expressions by name, outermost first."""

    @abstractmethod
    def _folders_in(self, df: DataFrame, scope: Scope) -> DataFrame:
        """Filter to the rows whose partition is in ``scope``."""


class PeriodTable(FolderTable[Periods | None]):
    """A table partitioned as ``period=all`` or ``period=<year>``, shared by all comparisons."""

    def __init__(
        self, spark: SparkSession, location: str, schema: str, file_format: str = "csv"
    ):
        super().__init__(spark, f"{location}.{file_format}", schema, file_format)

    def read(self, scope: Periods | None = None) -> DataFrame:
        """Read the stored rows with their ``period``. Values that can't be cast become null."""
        column_names = self.fields.names
        return (
            self._stored(scope)
            .select(*column_names, "period")
            .dropna(subset=column_names[0])
        )

    def _partitions(self) -> dict[str, Column]:
        return {"period": F.col("period")}

    def _folders_in(self, df: DataFrame, scope: Periods | None) -> DataFrame:
        return df if scope is None else df.where(scope.covers(F.col("period")))

    def _scan(self, paths: list[str], schema: str | StructType) -> DataFrame:
        """Match CSV columns by header rather than position, as users edit these small files."""
        if self.file_format != "csv" or not filesystem.has_partitions(
            self.spark, self.path
        ):
            return super()._scan(paths, schema)
        header = self.spark.read.csv(self.path, header=True).columns
        string_schema = StructType([StructField(name, StringType()) for name in header])
        raw_df = super()._scan(paths, string_schema)
        return raw_df.select(
            [
                (F.col(field.name) if field.name in header else F.lit(None))
                .try_cast(field.dataType)
                .alias(field.name)
                for field in StructType.fromDDL(schema)
            ]
        )


class ComparisonTable(PeriodTable):
    """A table partitioned as ``period=<period>/list=<comparison id>`` for per-comparison overwrites.

    A scope may also be a DataFrame of comparison IDs, with or without a ``period`` column.
    """

    def _partitions(self) -> dict[str, Column]:
        return {**super()._partitions(), "list": F.col("comparison_id").cast("string")}

    def _folders_in(
        self, df: DataFrame, scope: DataFrame | Periods | None
    ) -> DataFrame:
        if not isinstance(scope, DataFrame):
            return super()._folders_in(df, scope)
        scope_partitions = scope.withColumn("list", self._partitions()["list"])
        join_keys = [
            name for name in self._partitions() if name in scope_partitions.columns
        ]
        return df.join(scope_partitions.select(join_keys), join_keys, "left_semi")

    def _distribute(self, df: DataFrame) -> DataFrame:
        """Repartition across all cores, since most files cost more to open than to write."""
        return repartition_across_cores(df, *self._partitions())
