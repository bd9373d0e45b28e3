"""Pairwise row computations, partitioned into tiles of bounded size.

Each group is hashed into blocks of about ``block_size`` rows, and a tile is a pair of blocks. Each
pair of rows is handled by exactly one tile, so tasks work on tiles rather than whole groups.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from booktally.scaling.execution import repartition_across_cores
from booktally.scaling.joins import lookup_join

PAIR_BLOCK_SIZE = 256


def group_by_tile(
    df: DataFrame, group_cols: Sequence[str], id_col: str, block_size: int
) -> GroupedData:
    """Group rows by tile, for a function that processes two blocks at a time.

    ``id_col`` identifies a row within its group. Each row carries its own ``block`` and the tile's
    ``other_block``; when they are equal, the block is paired with itself.
    """
    replicated = _replicate_across_blocks(
        df, group_cols, id_col, block_size
    ).withColumns(
        {
            "_low": F.least("block", "other_block"),
            "_high": F.greatest("block", "other_block"),
        }
    )
    return replicated.groupBy(*group_cols, "_low", "_high")


def generate_ordered_pairs(
    df: DataFrame,
    group_cols: Sequence[str],
    order_col: str,
    block_size: int = PAIR_BLOCK_SIZE,
) -> DataFrame:
    """Self-join each group into one row per pair, for outputs that must list every pair.

    Columns not in ``group_cols`` get the suffix ``_a`` for the row with the lower ``order_col`` and
    ``_b`` for the other. ``order_col`` must be unique within a group.
    """
    replicated = _replicate_across_blocks(df, group_cols, order_col, block_size)

    def build_join_side(suffix: str, block_a: str, block_b: str) -> DataFrame:
        suffixed_cols = [
            F.col(name).alias(name + suffix)
            for name in df.columns
            if name not in group_cols
        ]
        return replicated.select(
            *group_cols,
            F.col(block_a).alias("_a"),
            F.col(block_b).alias("_b"),
            *suffixed_cols,
        )

    tile_keys = [*group_cols, "_a", "_b"]
    return (
        repartition_across_cores(
            build_join_side("_a", "block", "other_block"), *tile_keys
        )
        .join(build_join_side("_b", "other_block", "block"), tile_keys)
        .where(F.col(f"{order_col}_a") < F.col(f"{order_col}_b"))
        .drop("_a", "_b")
    )


def _replicate_across_blocks(
    df: DataFrame, group_cols: Sequence[str], id_col: str, block_size: int
) -> DataFrame:
    """Replicate each row once per block in its group. Single-row groups have no pairs and are dropped."""
    block_counts = (
        df.groupBy(*group_cols)
        .agg(F.count("*").alias("_rows"))
        .where(F.col("_rows") > 1)
        .select(*group_cols, F.ceil(F.col("_rows") / block_size).alias("_blocks"))
    )
    return lookup_join(df, block_counts, group_cols, spread_by=[id_col]).select(
        *df.columns,
        F.pmod(F.xxhash64(id_col), "_blocks").alias("block"),
        F.explode(F.sequence(F.lit(0), F.col("_blocks") - 1)).alias("other_block"),
    )
