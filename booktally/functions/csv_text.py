"""Expressions to validate, parse and format CSV text (with a header) in a string column.

Spark's CSV reader binds columns by position and validates each line separately. Input files vary
in column order and must be accepted or rejected as a whole, so they are parsed here instead.

Dialect: lines end in LF or CRLF; a leading byte-order mark and empty lines are ignored; a field
may be wrapped in double quotes, with ``""`` as an escaped quote; fields never span lines and are
not trimmed.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from booktally.functions.numbers import as_column

# Possessive quantifiers keep matching linear and avoid JVM stack overflows on very long fields.
_PREAMBLE = r"\A\x{FEFF}?(?:\r?\n)*+"
_QUOTED_CONTENT = r'(?:[^"\n]++|"")*+'
_QUOTED_FIELD = rf'"(?<![^,\n]"){_QUOTED_CONTENT}"(?=,|\r?\n|\z)'
_FIELD_AND_COMMA = rf'(?:"({_QUOTED_CONTENT})"|([^",]*+)),'
_QUOTE_OR_EXTRA_COMMAS = r'"|\A(,*+)\n[,\n]*?\1,'
_DECIMAL = r"\A *+[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)? *+\z"


def defect(text: Column) -> Column:
    """Return the rejection reason (``unreadable``, ``empty`` or ``malformed``), or null if valid.

    The text is malformed if a line has an unclosed or stray quote, or more fields than the header.
    """
    unquoted = F.regexp_replace(
        F.regexp_replace(text, _PREAMBLE, ""), _QUOTED_FIELD, ""
    )
    punctuation = F.regexp_replace(unquoted, r'[^",\n]++', "")
    return (
        F.when(text.isNull(), "unreadable")
        .when(text.rlike(rf"{_PREAMBLE}\z"), "empty")
        .when(punctuation.rlike(_QUOTE_OR_EXTRA_COMMAS), "malformed")
    )


def lines(text: Column) -> Column:
    """Split the text into an array of non-empty lines, starting with the header."""
    body = F.replace(F.regexp_replace(text, _PREAMBLE, ""), F.lit("\r\n"), F.lit("\n"))
    return F.array_remove(F.split(body, "\n"), "")


def data_lines(all_lines: Column | str) -> Column:
    """Return the lines after the header."""
    return F.slice(all_lines, 2, F.array_size(all_lines))


def fields(line: Column) -> Column:
    """Split a well-formed line into unquoted fields. May include an extra trailing empty field."""
    # Fields never contain a newline, so it is a safe delimiter once the quotes are removed.
    newline_delimited = F.regexp_replace(
        F.concat(line, F.lit(",")), _FIELD_AND_COMMA, "$1$2\n"
    )
    unquoted = F.split(F.replace(newline_delimited, F.lit('""'), F.lit('"')), "\n")
    return F.when(line.contains('"'), unquoted).otherwise(F.split(line, ","))


def column_names(header: Column | str) -> Column:
    """Return the distinct, non-empty column names in a header."""
    return F.array_remove(F.array_distinct(header), "")


def column_index(header: Column | str, name: Column | str) -> Column:
    """Return the zero-based index of the first occurrence of ``name`` in a header, or -1."""
    return F.array_position(header, name).cast("int") - 1


def get_field(line_fields: Column | str, index: Column | str) -> Column:
    """Return the field at a ``column_index``, or null if it is missing or empty."""
    return F.nullif(F.get(line_fields, index), F.lit(""))


def number(text: Column) -> Column:
    """Parse a decimal literal as a double. Anything else, including ``NaN`` or ``1d``, is null."""
    return F.when(text.rlike(_DECIMAL), text.try_cast("double"))


def line(values: Sequence[Column | str], extra_values: Column) -> Column:
    """Format ``values`` and the ``extra_values`` array as a CSV line. Nulls become empty fields."""
    return F.concat_ws(
        ",",
        *map(_format_csv_field, map(as_column, values)),
        F.transform(extra_values, _format_csv_field),
    )


def _format_csv_field(value: Column) -> Column:
    text = value.cast("string")
    quoted = F.concat(F.lit('"'), F.replace(text, F.lit('"'), F.lit('""')), F.lit('"'))
    return F.when(text.rlike(r'\A[^",\r\n]++\z'), text).otherwise(
        F.coalesce(quoted, F.lit(""))
    )
