"""Ranking within groups that may be too large for one task. Sort orders must have no ties."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from booktally.scaling.execution import materialize


def with_distributed_row_number(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: Sequence[Column | str],
    name: str,
) -> DataFrame:
    """Add a 1-based ``row_number`` per group without shuffling each group into one partition.

    Rows are range-partitioned and sorted, so a large group spans several partitions. A row's number
    is its position among its group's rows in the partition plus the group's row count in all
    preceding partitions.
    """
    partitioned = materialize(
        df.repartitionByRange(*group_cols, *order_by)
        .sortWithinPartitions(*group_cols, *order_by)
        .withColumns(
            {
                "_slice": F.spark_partition_id(),
                "_place": F.monotonically_increasing_id(),
            }
        )
    )
    preceding_count = F.sum("_rows").over(
        Window.partitionBy(*group_cols).orderBy("_slice")
    ) - F.col("_rows")
    offsets = (
        partitioned.groupBy(*group_cols, "_slice")
        .agg(F.count("*").alias("_rows"), F.min("_place").alias("_first"))
        .select(
            *group_cols,
            "_slice",
            (preceding_count - F.col("_first") + 1).alias("_offset"),
        )
    )
    return partitioned.join(offsets, [*group_cols, "_slice"]).select(
        *df.columns, (F.col("_place") + F.col("_offset")).alias(name)
    )


def take_top_n_per_group(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: Sequence[Column | str],
    n: int,
    name: str,
) -> DataFrame:
    """Return the first ``n`` rows of each group, with a 1-based rank in column ``name``.

    Spark also applies the limit before the shuffle, so each task emits at most ``n`` rows per group.
    """
    row_number = F.row_number().over(Window.partitionBy(*group_cols).orderBy(*order_by))
    return df.withColumn(name, row_number).where(F.col(name) <= n)


def take_top_and_bottom_n(
    df: DataFrame, group_cols: Sequence[str], sort_keys: Sequence[Column], n: int
) -> DataFrame:
    """Return the first and last ``n`` rows of each group as the ``top`` and ``bottom`` lists.

    ``list_rank`` numbers both lists by ascending ``sort_keys``, so a group's last row ranks last in
    the bottom list. The lists overlap when a group has fewer than ``2 * n`` rows.
    """
    list_keys = [*group_cols, "list_name"]
    is_top = F.col("list_name") == "top"
    extremes_first = [F.when(is_top, key).asc() for key in sort_keys] + [
        key.desc() for key in sort_keys
    ]
    candidates = df.withColumn("list_name", F.explode(F.lit(["top", "bottom"])))
    extremes = take_top_n_per_group(
        candidates, list_keys, extremes_first, n, "_depth"
    ).drop("_depth")
    return extremes.withColumn(
        "list_rank",
        F.row_number().over(Window.partitionBy(*list_keys).orderBy(*sort_keys)),
    )
