"""Parse the tables in Markdown reports, for any number of documents at once.

Documents are read line by line, so none has to fit in a single row. A window over each document's
lines forward-fills the section heading and the table header onto every table row.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from booktally.functions.text import unescape_markdown


def parse_table_cells(
    lines: DataFrame, document_key: Sequence[str], titles: Sequence[str]
) -> DataFrame:
    """Parse the tables under the given ``titles`` into one row per cell, with text unescaped.

    ``lines`` must have ``line``, ``line_order`` and the ``document_key`` columns. Each output row
    has the key columns, the table's ``title``, the ``row_name`` from the first column, a 1-based
    ``column_no`` among the remaining columns, the ``column_name``, and the cell's ``text``.
    """
    document_window = Window.partitionBy(*document_key).orderBy("line_order")
    running_window = document_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    line = F.col("line")
    is_row, is_heading = line.startswith("| "), line.startswith("#")
    # Detect the header and delimiter rows by position, since a body row may look like either.
    lag1_is_row, lag2_is_row = (
        F.lag(is_row, offset, False).over(document_window) for offset in (1, 2)
    )
    heading = F.last(F.when(is_heading, line), ignorenulls=True).over(running_window)
    body_rows = (
        lines.withColumns(
            {"is_header": is_row & ~lag1_is_row, "is_body": lag1_is_row & lag2_is_row}
        )
        .withColumn("title", unescape_markdown(F.regexp_replace(heading, r"\A#+ ", "")))
        .withColumn(
            "header",
            F.last(F.when(F.col("is_header"), line), True).over(running_window),
        )
        .where(is_row & F.col("is_body") & F.col("title").isin(*titles))
        .select(
            *document_key,
            "title",
            _split_row_cells("header").alias("names"),
            _split_row_cells("line").alias("texts"),
        )
    )
    return (
        body_rows.select(
            "*", F.posexplode(F.arrays_zip("names", "texts")).alias("column_no", "cell")
        )
        .where(F.col("column_no") > 0)
        .select(
            *document_key,
            "title",
            F.col("texts")[0].alias("row_name"),
            "column_no",
            F.col("cell.names").alias("column_name"),
            F.col("cell.texts").alias("text"),
        )
    )


def _split_row_cells(row_column: str) -> Column:
    """Split a table row into unescaped cells.

    Pipes inside a cell are backslash-escaped, so only delimiter pipes follow a space.
    """
    row_content = F.regexp_extract(row_column, r"(?s)\A\| (.*) \|\z", 1)
    return F.transform(F.split(row_content, r" \| "), unescape_markdown)
