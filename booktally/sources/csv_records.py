"""Parse whole-file CSV text into rows."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from booktally.functions import csv_text


def split_csv_text(files: DataFrame) -> DataFrame:
    """Replace each well-formed ``csv_text`` with its ``lines`` and parsed ``header`` fields."""
    return (
        files.withColumn("lines", csv_text.lines(F.col("csv_text")))
        .withColumn("header", csv_text.fields(F.get("lines", 0)))
        .drop("csv_text")
    )


def parse_records(
    files: DataFrame, column_to_header: Mapping[str, str], ignored: Sequence[str] = ()
) -> DataFrame:
    """Return one row per data line, with the file-level columns and a 1-based ``line_no``.

    ``column_to_header`` maps each output string column to its CSV header. Non-empty fields under
    any other header not in ``ignored`` go into the ``extras`` map. Header indexes are resolved once
    per file, not once per line.
    """
    file_cols = [name for name in files.columns if name != "csv_text"]
    indexes = {
        name: csv_text.column_index("header", header)
        for name, header in column_to_header.items()
    }
    extra_headers = F.array_except(
        csv_text.column_names("header"), F.lit([*column_to_header.values(), *ignored])
    )
    extra_indexes = F.transform(
        extra_headers, lambda name: csv_text.column_index("header", name)
    )
    extras = F.transform_values(
        "extras", lambda _, index: csv_text.get_field("fields", index)
    )
    return (
        split_csv_text(files)
        .withColumns(
            {**indexes, "extras": F.map_from_arrays(extra_headers, extra_indexes)}
        )
        .select(
            "*", F.posexplode(csv_text.data_lines("lines")).alias("line_index", "line")
        )
        .withColumn("fields", csv_text.fields(F.col("line")))
        .select(
            *file_cols,
            (F.col("line_index") + 1).alias("line_no"),
            *(
                csv_text.get_field("fields", name).alias(name)
                for name in column_to_header
            ),
            F.map_filter(extras, lambda _, value: value.isNotNull()).alias("extras"),
        )
    )
