"""Incrementally update a stored position history as daily files arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from booktally import schemas
from booktally.functions.numbers import total
from booktally.operators.attribution import DAY_KEY
from booktally.plans.intake import Intake
from booktally.sources.inputs import Inputs
from booktally.sources.position_files import extract_note_from_extras
from booktally.storage.keyed import KeyedTable


def merge_files(inputs: Inputs, simulations: DataFrame, history: str) -> DataFrame:
    """Upsert a whole simulation day for each valid file, and return a change summary for every day.

    If the history doesn't exist yet, it is seeded from the position table, if there is one. After
    that, only the delivered days are written, in one atomic commit. The merge is idempotent and
    safe to retry after an interruption.
    """
    table = KeyedTable(inputs.spark, history, schemas.POSITIONS, key=DAY_KEY)
    if not table.exists() and "positions" in inputs.locations:
        table.replace(inputs.positions)
    intake = Intake(inputs.deliveries(history), simulations)
    before = table.read()
    new_positions = intake.positions().withColumns(
        {"note": extract_note_from_extras(), "received_at": F.col("modified_at")}
    )
    table.upsert(new_positions, keys=intake.days())
    return _summarize_day_changes(before, table.read(), intake.days())


def _summarize_day_changes(
    before: DataFrame, after: DataFrame, delivered_days: DataFrame
) -> DataFrame:
    old_stats = before.groupBy(DAY_KEY).agg(F.count("*").alias("old_rows"))
    new_stats = after.groupBy(DAY_KEY).agg(
        F.count("*").alias("new_rows"),
        F.count_distinct("rsymbol").alias("symbols"),
        total("pl").alias("total_pnl"),
    )
    change_type = (
        F.when(F.col("has_file").isNull(), "kept")
        .when(F.col("old_rows").isNull(), "inserted")
        .otherwise("replaced")
    )
    return (
        old_stats.join(
            delivered_days.withColumn("has_file", F.lit(True)), DAY_KEY, "full"
        )
        .select(*DAY_KEY, change_type.alias("change_type"), "old_rows")
        .join(new_stats, DAY_KEY, "left")
        .fillna(0)
    )
