"""Clean a position history for analysis, and store it with an audit trail of every change."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from booktally import filesystem
from booktally.operators import repairs
from booktally.scaling.execution import run_concurrently, materialize
from booktally.sources.inputs import Inputs


def repair_history(inputs: Inputs, output: str) -> DataFrame:
    """Clean the positions and write three Parquet tables under ``output``, overwriting old ones.

    ``positions`` has the retained rows with corrected symbols and marks, and is valid input for any
    job. ``quarantine`` has the rejected rows with their ``status``, and ``change_log`` each old and
    new value. Returns every input row with its ``status``, ``clean_symbol`` and ``clean_mark``.
    """
    spark, positions = inputs.spark, inputs.positions
    source_path = filesystem.get_absolute_path(spark, inputs.location("positions"))
    if source_path.startswith(
        f"{filesystem.get_absolute_path(spark, output).rstrip('/')}/"
    ):
        raise ValueError(
            f"The positions must stay untouched, so they can't lie in {output}."
        )
    validated = repairs.with_status(positions)
    is_kept = F.col("status") == "kept"
    with_clean_symbols = repairs.with_clean_symbol(
        validated.where(is_kept), inputs.industry
    )
    repaired = materialize(repairs.with_clean_mark(with_clean_symbols))
    quarantined = validated.where(~is_kept)
    cleaned = repaired.withColumns(
        {"rsymbol": F.col("clean_symbol"), "mark": F.col("clean_mark")}
    )
    tables = {
        "positions": cleaned.select(positions.columns),
        "quarantine": quarantined,
        "change_log": repairs.change_log(repaired),
    }
    writes = (
        partial(df.write.parquet, f"{output}/{name}.parquet", mode="overwrite")
        for name, df in tables.items()
    )
    run_concurrently(spark, *writes)
    return repaired.unionByName(quarantined, allowMissingColumns=True)
