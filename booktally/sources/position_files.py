"""Deduplicate, validate and parse daily position files, and assign them to simulations."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from booktally.functions import csv_text
from booktally.functions.filenames import extract_file_date, extract_file_prefix
from booktally.functions.numbers import finite_or_null
from booktally.scaling.joins import fan_out_join
from booktally.sources.csv_records import parse_records, split_csv_text

FILE_KEY = ["folder", "filename"]

# The CSV headers of a position file; the numeric ones are keyed by output column name.
SYMBOL_HEADER = "RSymbol"
NUMBER_HEADERS = {"quantity": "Quantity", "mark": "Mark", "cmark": "CMark", "pl": "pl"}
EXPECTED_HEADERS = [SYMBOL_HEADER, *NUMBER_HEADERS.values()]

# The filename is the source of truth for these values, so CSV columns with these names are ignored.
_IGNORED_HEADERS = ["date", "filename"]


def build_version_sort_key() -> Column:
    """Build the sort key for a file's deliveries; the highest key is the current version."""
    return F.struct("modified_at", "file_id")


def get_current_versions(deliveries: DataFrame) -> DataFrame:
    """Return only the metadata columns of ``current_files``, without reading file contents."""
    return current_files(deliveries).drop("csv_text", "reason", "rejected_text")


def current_files(deliveries: DataFrame) -> DataFrame:
    """Validate each file and return its latest version, even if only an older one was valid.

    Adds ``versions`` (the delivery count), the ``prefix`` and ``trade_date`` from the filename, and
    the rejection ``reason``, which is null for valid files. ``rejected_text`` copies the text of
    invalid files, so callers that need only that column avoid shuffling the text of valid files.
    """
    latest_columns = [
        F.max_by(name, build_version_sort_key()).alias(name)
        for name in ("file_id", "modified_at", "csv_text", "reason", "rejected_text")
    ]
    return (
        validate_files(deliveries)
        .withColumn(
            "rejected_text", F.when(F.col("reason").isNotNull(), F.col("csv_text"))
        )
        .groupBy(*FILE_KEY, "prefix", "trade_date")
        .agg(*latest_columns, F.count("*").alias("versions"))
    )


def validate_files(files: DataFrame) -> DataFrame:
    """Add the ``prefix`` and ``trade_date`` from each filename, and any rejection ``reason``."""
    filename = F.col("filename")
    reason = (
        F.when(F.col("prefix").isNull(), "bad_name")
        .when(F.col("trade_date").isNull(), "bad_date")
        .otherwise(csv_text.defect(F.col("csv_text")))
    )
    files_with_name_parts = files.withColumns(
        {
            "prefix": extract_file_prefix(filename),
            "trade_date": extract_file_date(filename),
        }
    )
    return files_with_name_parts.withColumn("reason", reason)


def with_file_stats(files: DataFrame) -> DataFrame:
    """Add each valid file's data ``line_count`` and the names of its ``extra_columns``."""
    lines = csv_text.lines(F.col("csv_text"))
    column_names = csv_text.column_names(csv_text.fields(F.get(lines, 0)))
    extra_columns = F.array_except(
        column_names, F.lit([*EXPECTED_HEADERS, *_IGNORED_HEADERS])
    )
    return files.withColumns(
        {"line_count": F.array_size(lines) - 1, "extra_columns": extra_columns}
    )


def filter_valid_files(files: DataFrame) -> DataFrame:
    """Return the files that passed validation."""
    return files.where(F.col("reason").isNull())


def rejected(files: DataFrame) -> DataFrame:
    """Return the files that failed validation."""
    return files.where(F.col("reason").isNotNull())


def assign_owners(files: DataFrame, simulations: DataFrame) -> DataFrame:
    """Return one row per simulation and current file it owns, valid or not, without the file text.

    A simulation owns the files in its ``folder`` whose prefix is its name. If there are none, it
    owns the files with its ``fallback_prefix`` instead, and ``used_fallback`` is true.
    """
    prefixed_files = files.where(F.col("prefix").isNotNull()).drop(
        "csv_text", "rejected_text"
    )
    available_prefixes = prefixed_files.select(
        "folder", F.col("prefix").alias("simulation"), "prefix"
    ).distinct()
    resolved_prefixes = simulations.join(
        available_prefixes, ["folder", "simulation"], "left"
    ).select(
        "simulation",
        "folder",
        F.coalesce("prefix", "fallback_prefix").alias("prefix"),
        F.col("prefix").isNull().alias("used_fallback"),
    )
    return fan_out_join(
        resolved_prefixes,
        prefixed_files,
        ["folder", "prefix"],
        spread_by=["simulation"],
    )


def parse_position_lines(valid_files: DataFrame) -> DataFrame:
    """Parse each data line into a typed row, alongside the file-level columns.

    Columns are matched by header name. Missing or empty values, and numeric values that are invalid
    or non-finite, become null. Additional columns go into the ``extras`` map.
    """
    headers = {"rsymbol": SYMBOL_HEADER, **NUMBER_HEADERS}
    return (
        parse_records(valid_files, headers, ignored=_IGNORED_HEADERS)
        .withColumns({name: csv_text.number(F.col(name)) for name in NUMBER_HEADERS})
        .withColumns({name: finite_or_null(name) for name in NUMBER_HEADERS})
    )


def extract_note_from_extras() -> Column:
    """Extract a parsed line's free-text note, whose header may be ``note`` or ``Note``."""
    return F.coalesce(F.col("extras")["note"], F.col("extras")["Note"])


def compute_column_drift(valid_files: DataFrame) -> DataFrame:
    """Per folder and column, count files with and without the column, and filled and null cells."""
    files = split_csv_text(valid_files.select("folder", "csv_text"))
    folder_stats = files.groupBy("folder").agg(
        F.count("*").alias("files"),
        F.sum(F.array_size("lines") - 1).alias("data_lines"),
    )
    column_names = F.array_union(
        csv_text.column_names("header"), F.lit(EXPECTED_HEADERS)
    )
    non_null_rows = F.filter(
        "table", lambda fields: csv_text.get_field(fields, "index").isNotNull()
    )
    column_stats = (
        files.withColumn(
            "table", F.transform(csv_text.data_lines("lines"), csv_text.fields)
        )
        .withColumn("column_name", F.explode(column_names))
        .withColumn("index", csv_text.column_index("header", F.col("column_name")))
        .groupBy("folder", "column_name")
        .agg(
            F.count_if(F.col("index") >= 0).alias("files_with"),
            F.sum(F.array_size(non_null_rows)).alias("filled_cells"),
        )
    )
    return column_stats.join(folder_stats, "folder").select(
        "folder",
        "column_name",
        F.col("column_name").isin(EXPECTED_HEADERS).alias("is_expected"),
        "files_with",
        (F.col("files") - F.col("files_with")).alias("files_without"),
        "filled_cells",
        (F.col("data_lines") - F.col("filled_cells")).alias("null_cells"),
    )
