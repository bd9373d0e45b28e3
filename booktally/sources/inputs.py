"""Locate and load the input tables of a run."""

from __future__ import annotations

from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from booktally import filesystem, schemas
from booktally.frames import create_local_dataframe
from booktally.functions.numbers import nan_to_null
from booktally.operators.mapping import IndustryMapping
from booktally.operators.taxonomy import DEFAULT_TAXONOMY, Taxonomy
from booktally.scope import names
from booktally.sources import industry_files
from booktally.sources.folders import scan_files
from booktally.sources.position_files import NUMBER_HEADERS
from booktally.storage.keyed import KeyedTable

TABLES = (
    "positions",
    "position_files",
    "industry",
    "industry_files",
    "industry_labels",
    "simulations",
    "comparisons",
)


class Inputs:
    """Loads each table from ``<folder>/<table>.parquet``, or from a location passed by table name.

    A location that doesn't end in ``.parquet`` may be

    * for ``position_files`` and ``industry_files``: a directory tree of raw CSV files;
    * for ``industry``: a CSV file, a folder with an ``Industry.csv``, or a stored mapping;
    * for ``positions``: a stored position history.

    Without a folder or a location for ``industry_labels``, the built-in labels apply.
    """

    def __init__(
        self, spark: SparkSession, folder: str | None = None, **locations: str
    ):
        unknown_tables = sorted(set(locations) - set(TABLES))
        if unknown_tables:
            raise ValueError(
                f"Unknown input tables {unknown_tables}; the tables are {TABLES}."
            )
        default_locations = (
            {table: f"{folder}/{table}.parquet" for table in TABLES} if folder else {}
        )
        self.spark = spark
        self.locations = {**default_locations, **locations}

    def location(self, table: str) -> str:
        """Return the path of an input table."""
        if table not in self.locations:
            raise ValueError(
                f"This job needs the input table {table!r}, which has no location."
            )
        return self.locations[table].rstrip("/")

    @cached_property
    def positions(self) -> DataFrame:
        """The position rows loaded so far."""
        if self._is_parquet("positions"):
            return clean_positions(self._parquet("positions", schemas.POSITIONS))
        return clean_positions(
            KeyedTable.open(self.spark, self.location("positions")).read()
        )

    @cached_property
    def position_files(self) -> DataFrame:
        """Every delivery of a daily position file, with its text."""
        return self.deliveries()

    def deliveries(self, *output_paths: str) -> DataFrame:
        """Return the position file deliveries from a fresh, uncached listing.

        Every file in a directory tree is included so that misnamed files get reported, except for
        mapping files, the other inputs, and any ``output_paths`` that a job writes in that tree.
        """
        if self._is_parquet("position_files"):
            return self._parquet("position_files", schemas.POSITION_FILES)
        excluded_paths = [*self.locations.values(), *output_paths]
        files = scan_files(
            self.spark, self.location("position_files"), except_for=excluded_paths
        )
        return files.where(files["filename"] != industry_files.MAPPING_FILENAME)

    @cached_property
    def industry(self) -> DataFrame:
        """The mapping from symbols to industry codes."""
        if self._is_parquet("industry"):
            return self._parquet("industry", schemas.INDUSTRY)
        location = self.location("industry")
        mapping_path = f"{location}/{industry_files.MAPPING_FILENAME}"
        if location.lower().endswith(".csv"):
            return read_mapping_file(self.spark, location)
        if filesystem.exists(self.spark, mapping_path):
            return read_mapping_file(self.spark, mapping_path)
        return KeyedTable.open(self.spark, location).read()

    @cached_property
    def industry_files(self) -> DataFrame:
        """Every delivery of mapping revisions, with its text."""
        if self._is_parquet("industry_files"):
            return self._parquet("industry_files", schemas.INDUSTRY_FILES)
        return scan_files(self.spark, self.location("industry_files"), "*.csv")

    @cached_property
    def simulations(self) -> DataFrame:
        """The simulations to load, and the locations of their files."""
        return self._parquet("simulations", schemas.SIMULATIONS)

    @cached_property
    def comparisons(self) -> DataFrame:
        """The ordered lists of simulations to compare."""
        return self._parquet("comparisons", schemas.COMPARISONS)

    @cached_property
    def taxonomy(self) -> Taxonomy:
        """The names of the sectors and bizsectors."""
        if "industry_labels" not in self.locations:
            return DEFAULT_TAXONOMY
        return Taxonomy.from_table(
            self._parquet("industry_labels", schemas.INDUSTRY_LABELS)
        )

    @cached_property
    def mapping(self) -> IndustryMapping:
        """The mapping from symbols to labelled groups."""
        return IndustryMapping(self.industry, self.taxonomy)

    def with_industry(self, industry: DataFrame) -> Inputs:
        """Return a copy of these inputs with a different symbol-to-industry mapping."""
        new_inputs = Inputs(self.spark, **self.locations)
        new_inputs.industry, new_inputs.taxonomy = industry, self.taxonomy
        return new_inputs

    def _is_parquet(self, table: str) -> bool:
        return self.location(table).endswith(".parquet")

    def _parquet(self, table: str, schema: str) -> DataFrame:
        return self.spark.read.schema(schema).parquet(self.location(table))


def clean_positions(positions: DataFrame) -> DataFrame:
    """Replace NaN with null in the numeric position columns, as every operator expects."""
    return positions.withColumns({name: nan_to_null(name) for name in NUMBER_HEADERS})


def read_mapping_file(spark: SparkSession, path: str) -> DataFrame:
    """Read the industry mapping from a single CSV file.

    An invalid file raises an error, because skipping it would leave every symbol unmapped.
    """
    files = scan_files(spark, path)
    lines = industry_files.parse_mapping_lines(files).select(*industry_files.HEADERS)
    if lines.dropna(subset="symbol").isEmpty():
        raise ValueError(f"The mapping file {path} is malformed or lists no symbols.")
    return lines


def create_simulations_table(
    spark: SparkSession,
    simulations: Sequence[str],
    folder: str = ".",
    fallback_prefix: str | None = None,
) -> DataFrame:
    """Create a ``simulations`` table from the given names.

    ``folder`` is relative to the root of the position files. If each simulation has its own folder,
    use the ``{simulation}`` placeholder, as in ``{simulation}/pos``. Files with the
    ``fallback_prefix`` are loaded for a simulation that has none under its own name. There is no
    default, because in a shared folder a mistyped name would load another strategy's files.
    """
    rows = [
        (name, folder.replace("{simulation}", name), fallback_prefix)
        for name in names(simulations)
    ]
    return create_local_dataframe(spark, rows, schemas.SIMULATIONS)


def create_comparisons_table(
    spark: SparkSession, *simulation_lists: Sequence[str]
) -> DataFrame:
    """Create a ``comparisons`` table from lists of simulation names, numbered from 1."""
    rows = [
        (comparison_id, list_order, simulation)
        for comparison_id, simulations in enumerate(simulation_lists, start=1)
        for list_order, simulation in enumerate(names(simulations), start=1)
    ]
    return create_local_dataframe(spark, rows, schemas.COMPARISONS)
