"""Expressions to parse file names and paths, and to encode names safely for any file system."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# Daily position file name: ePos_<prefix>_<yyyyMMdd>_EOD.csv
_POSITION_FILENAME_PATTERN = (
    r"(?s)\AePos_(.+)_([0-9]{4})([0-9]{2})([0-9]{2})_EOD\.csv\z"
)
# Replacements that convert URL query-string encoding to file name encoding.
_STEM_ESCAPES = {r"\+": "%20", "%2B": "+", r"\*": "%2A", r"\A\.": "%2E", r"\A_": "%5F"}


def extract_file_prefix(filename: Column) -> Column:
    """Extract the prefix from a position file name; null if the name doesn't match the pattern."""
    return F.nullif(
        F.regexp_extract(filename, _POSITION_FILENAME_PATTERN, 1), F.lit("")
    )


def extract_file_date(filename: Column) -> Column:
    """Extract the trade date from a position file name; null if the name or date is invalid."""
    parts = [
        F.regexp_extract(filename, _POSITION_FILENAME_PATTERN, group)
        for group in (2, 3, 4)
    ]
    trade_date = F.concat_ws("-", *parts).try_cast("date")
    return F.when(F.year(trade_date) > 0, trade_date)


def folder_name(name: Column) -> Column:
    """Encode ``name`` as a unique, file-system-safe folder name.

    Short lower-case ASCII names are unchanged. Others get a readable stem and a hash suffix, so
    that ``x_v2`` and ``x_V2`` don't collide on case-insensitive file systems, and no name is too
    long or contains unsafe characters.
    """
    return F.when(name.rlike(r"\A[a-z0-9_.-]{0,63}[a-z0-9]\z"), name).otherwise(
        _with_hash_suffix(name)
    )


def encode_bare_folder_name(name: Column) -> Column:
    """Like ``folder_name``, but for an unprefixed folder, which must not be treated as hidden."""
    visible_name = F.regexp_replace(_with_hash_suffix(name), r"\A(?![A-Za-z0-9])", "x")
    return F.when(
        name.rlike(r"\A[a-z0-9][a-z0-9_.+-]{0,127}(?<!\.)\z"), name
    ).otherwise(visible_name)


def encode_file_stem(name: Column) -> Column:
    """Percent-encode ``name`` for use as a file name stem.

    Falls back to ``encode_bare_folder_name`` if the stem would be empty or too long.
    """
    stem = F.url_encode(name)
    for pattern, replacement in _STEM_ESCAPES.items():
        stem = F.regexp_replace(stem, pattern, replacement)
    # The stem is escaped again in the staging path, so check the double-encoded length.
    is_valid_length = F.length(F.url_encode(stem)).between(1, 200)
    return F.when(is_valid_length, stem).otherwise(encode_bare_folder_name(name))


def path_below(base: str, uri: Column) -> Column:
    """Return a URI's decoded path relative to the absolute directory ``base``."""
    path = unescape_path(F.regexp_replace(uri, r"\A[^:/]+:(?://[^/]*)?", ""))
    return F.regexp_replace(path, rf"\A{re.escape(base.rstrip('/'))}/", "")


def unescape_path(path: Column) -> Column:
    """Decode a percent-encoded path. Unlike in a query string, ``+`` is not decoded to a space."""
    return F.url_decode(F.replace(path, F.lit("+"), F.lit("%2B")))


def _with_hash_suffix(name: Column) -> Column:
    stem = F.left(F.regexp_replace(name, r"[^A-Za-z0-9_.-]", "_"), F.lit(64))
    return F.concat(stem, F.lit("~"), F.left(F.sha2(name, 256), F.lit(24)))
