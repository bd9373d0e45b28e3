"""Tables that are overwritten per simulation, in one of three storage layouts.

``parquet`` and ``csv`` use one partition directory per simulation, regardless of the number of
simulations, and any tool can read them. ``packed`` is opt-in: it stores all simulations in a few
large files, which are cheaper to write and list but can only be read correctly by ``KeyedTable``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from booktally import filesystem
from booktally.functions.filenames import folder_name
from booktally.scaling.execution import (
    materialize,
    disable_dictionary_for_doubles,
    repartition_across_cores,
)
from booktally.scope import SimulationSelection, selection_to_dataframe, names, only
from booktally.storage.folders import (
    GZIP_OPTIONS,
    READ_OPTIONS,
    WRITE_OPTIONS,
    FolderTable,
    resolve_folder_paths,
)
from booktally.storage.keyed import KeyedTable

LAYOUTS = ("parquet", "csv", "packed")


def open_simulation_table(
    spark: SparkSession,
    location: str,
    schema: str,
    layout: str = "parquet",
    bounded: bool = False,
    gzip: bool = False,
    sums: str | None = None,
) -> SimulationFolders | PackedTable:
    """Open the table at ``<location>.<layout>``. An existing table always keeps its layout.

    Set ``bounded`` if the calendar and the taxonomy limit the row count per simulation, and
    ``gzip`` to compress new CSV files. ``sums`` is a DDL schema of the columns to write without
    dictionary encoding (see ``disable_dictionary_for_doubles``).
    """
    if layout not in LAYOUTS:
        raise ValueError(f"Unknown layout {layout!r}; use one of {LAYOUTS}.")
    existing_layouts = (
        name for name in LAYOUTS if filesystem.exists(spark, f"{location}.{name}")
    )
    layout = next(existing_layouts, layout)
    encoding_options = (
        disable_dictionary_for_doubles(StructType.fromDDL(sums)) if sums else {}
    )
    if layout == "packed":
        return PackedTable(spark, f"{location}.packed", schema, encoding_options)
    table = SimulationFolders(spark, f"{location}.{layout}", schema, layout, bounded)
    if gzip and layout == "csv":
        table.write_options = table.write_options | GZIP_OPTIONS
    if layout == "parquet":
        table.write_options = table.write_options | encoding_options
    return table


class SimulationFolders(FolderTable[SimulationSelection]):
    """A table with one ``book=<simulation>`` partition directory per simulation."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        file_format: str,
        bounded: bool,
    ):
        super().__init__(spark, path, schema, file_format)
        self.bounded = bounded

    def read(self, simulations: SimulationSelection = None) -> DataFrame:
        """Read rows with the declared schema, pruning partitions for small selections."""
        return self._stored(simulations).select(self.fields.names)

    def _partitions(self) -> dict[str, Column]:
        return {"book": folder_name(F.col("simulation"))}

    def _paths(self, scope: SimulationSelection) -> list[str]:
        if scope is None or not self.exists():
            return super()._paths(scope)
        selected_df = (
            scope
            if isinstance(scope, DataFrame)
            else selection_to_dataframe(self.spark, scope)
        )
        partition_dir = F.concat(F.lit("book="), self._partitions()["book"])
        return resolve_folder_paths(self.path, selected_df.select(partition_dir))

    def _distribute(self, rows: DataFrame) -> DataFrame:
        return (
            repartition_across_cores(rows, "simulation")
            if self.bounded
            else super()._distribute(rows)
        )

    def _folders_in(self, rows: DataFrame, scope: SimulationSelection) -> DataFrame:
        if scope is None:
            return rows
        if not isinstance(scope, DataFrame):
            partition_values = F.transform(
                F.lit(names(scope)).cast("array<string>"), folder_name
            )
            return rows.where(F.array_contains(partition_values, F.col("book")))
        if "simulation" in rows.columns:
            return only(rows, scope)
        return rows.join(scope.withColumns(self._partitions()), "book", "left_semi")


class PackedTable:
    """Stores all simulations in one keyed table, sorted by simulation to enable data skipping."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        options: dict[str, str] | None = None,
    ):
        self.path = path
        key = ["simulation"]
        self.keyed = KeyedTable(
            spark, path, schema, key, sort_by=key, write_options=options
        )
        self._as_they_lie = KeyedTable(spark, path, schema, key, write_options=options)

    def exists(self) -> bool:
        """Return whether the table has been written."""
        return self.keyed.exists()

    def read(self, simulations: SimulationSelection = None) -> DataFrame:
        """Read the selected simulations' rows with the declared schema."""
        return only(self.keyed.read(), simulations)

    def replace(
        self, rows: DataFrame, scope: SimulationSelection, grouped: bool = False
    ) -> None:
        """Overwrite the data for ``scope`` with ``rows``, skipping the sort if ``grouped``."""
        table = self._as_they_lie if grouped else self.keyed
        if scope is not None and self.exists():
            keys = selection_to_dataframe(self.keyed.spark, scope)
            existing_keys = self.keyed.read().select("simulation").distinct()
            if not existing_keys.join(keys, "simulation", "left_anti").isEmpty():
                table.upsert(rows, keys=keys)
                return
        table.replace(rows)


def store_report(
    location: str, rows: DataFrame, simulations: SimulationSelection, layout: str
) -> DataFrame:
    """Replace the given simulations' rows in a report table and read them back."""
    table = open_simulation_table(
        rows.sparkSession, location, rows.schema.toDDL(), layout, bounded=True
    )
    table.replace(rows, simulations)
    return table.read(simulations)


def store_overview(
    location: str, rows: DataFrame, simulations: SimulationSelection, layout: str
) -> DataFrame:
    """Replace the given simulations' rows in an overview table and read them back.

    An overview has a few rows per simulation and is unpartitioned so it can be viewed as one table.
    It is plain CSV in the ``csv`` layout and plain Parquet otherwise, and is rewritten in full.
    """
    keys = (
        None
        if simulations is None
        else selection_to_dataframe(rows.sparkSession, simulations)
    )
    file_format = "csv" if layout == "csv" else "parquet"
    return only(replace_in_overview(location, rows, keys, file_format), simulations)


def replace_in_overview(
    location: str, rows: DataFrame, keys: DataFrame | None, file_format: str
) -> DataFrame:
    """Replace the rows matching ``keys`` (all if None) with ``rows`` and return the full table."""
    spark = rows.sparkSession
    path = f"{location}.{file_format}"

    def read_overview() -> DataFrame:
        return spark.read.load(
            path, file_format, rows.schema, **READ_OPTIONS.get(file_format, {})
        )

    if keys is not None and filesystem.exists(spark, path):
        rows = materialize(
            rows.unionByName(read_overview().join(keys, keys.columns, "left_anti"))
        )
    rows.hint("rebalance").write.save(
        path, file_format, "overwrite", **WRITE_OPTIONS.get(file_format, {})
    )
    return read_overview()
