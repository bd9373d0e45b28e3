"""Load delivered mapping revisions, and merge them into a stored mapping."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from booktally import schemas
from booktally.scaling.execution import materialize
from booktally.scaling.joins import lookup_join
from booktally.sources import industry_files
from booktally.sources.inputs import Inputs
from booktally.storage.keyed import KeyedTable


class MappingLoadResult(NamedTuple):
    """Mapping rows with their codes and labels, and the files that were skipped, with reasons."""

    rows: DataFrame
    skipped_files: DataFrame


def load_revisions(inputs: Inputs, output: str) -> MappingLoadResult:
    """Parse the delivered mapping files, and record the skipped files under ``output``."""
    schema = f"{schemas.INDUSTRY_FILES}, reason string"
    skipped_table = KeyedTable(
        inputs.spark, f"{output}/skipped_files", schema, ["file_id"]
    )
    skipped_table.replace(industry_files.skipped_files(inputs.industry_files))
    revisions = industry_files.parse_mapping_lines(inputs.industry_files)
    return MappingLoadResult(inputs.taxonomy.classify(revisions), skipped_table.read())


def merge_revisions(inputs: Inputs, mapping: str) -> MappingLoadResult:
    """Upsert each symbol's latest revision, replacing all stored rows for that symbol.

    If the stored mapping doesn't exist yet, it is seeded from the industry table, if there is one.
    The merged mapping overwrites it and is returned with each row's ``change_type``. Merging the
    same files again leaves the stored mapping unchanged.
    """
    table = KeyedTable(inputs.spark, mapping, schemas.INDUSTRY, key=["symbol"])
    if not table.exists() and "industry" in inputs.locations:
        table.replace(inputs.industry)
    before = table.read()
    load_result = load_revisions(inputs, mapping)
    existing_symbols = before.select(
        "symbol", F.lit("updated").alias("change_type")
    ).distinct()
    revisions = materialize(
        industry_files.get_latest_revisions(load_result.rows)
        .join(existing_symbols, "symbol", "left")
        .fillna({"change_type": "inserted"})
    )
    changes = revisions.select("symbol", "change_type")
    code_columns = ["orig_industry", "new_industry"]
    unchanged = lookup_join(
        before, changes, ["symbol"], "left_anti", spread_by=code_columns
    )
    table.replace(unchanged.unionByName(revisions.drop("change_type")))
    merged = inputs.taxonomy.classify(table.read())
    with_change_type = lookup_join(
        merged, changes, ["symbol"], "left", spread_by=code_columns
    )
    return load_result._replace(rows=with_change_type.fillna({"change_type": "kept"}))
