"""Joins, prefix sums and sampling for skewed tables, where one key may hold a third of the rows.

Rows are salted by a hash of ``spread_by``, with as many salts as shuffle partitions. A value is
replicated only to the salts its key uses: one for a rare key, all of them for a hot key.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from booktally.frames import create_local_dataframe
from booktally.scaling.execution import materialize

_HASH_RANGE = 2**62


def salted_join(
    df: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    *,
    spread_by: Sequence[str],
) -> DataFrame:
    """Join ``df`` to a lookup table that has one row per key and may be as large as ``df``."""
    salted = _with_salt(df, spread_by)
    salted_lookup = salted.select(*on, "_salt").distinct().join(lookup, list(on))
    return salted.join(salted_lookup, [*on, "_salt"], how).drop("_salt")


def with_group_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    aggs: Mapping[str, tuple[Callable[..., Column], Column | str]],
    *,
    spread_by: Sequence[str],
    having: Column | None = None,
) -> DataFrame:
    """Add group aggregates to each row, like a window, without shuffling a group to one partition.

    ``aggs`` maps each output column name to ``F.sum``, ``F.min`` or ``F.max`` and its argument.
    Groups that fail ``having`` and rows with a null key are dropped.
    """
    salted = _with_salt(df, spread_by)
    window = Window.partitionBy(*keys)
    aggregated = (
        salted.groupBy(*keys, "_salt")
        .agg(*(agg_fn(column).alias(name) for name, (agg_fn, column) in aggs.items()))
        .withColumns(
            {name: agg_fn(name).over(window) for name, (agg_fn, _) in aggs.items()}
        )
    )
    filtered = aggregated if having is None else aggregated.where(having)
    return salted.join(filtered, [*keys, "_salt"]).drop("_salt")


def with_exclusive_prefix_sum(
    df: DataFrame, order_by: Sequence[str], value_col: str, name: str
) -> DataFrame:
    """Add the sum of ``value_col`` over all preceding rows. Collects one total per partition."""
    partitioned = materialize(
        df.repartitionByRange(*order_by).withColumn("_slice", F.spark_partition_id())
    )
    totals = dict(sorted(partitioned.groupBy("_slice").agg(F.sum(value_col)).collect()))
    offsets = create_local_dataframe(
        df.sparkSession,
        zip(totals, accumulate(totals.values(), initial=0)),
        "_slice int, _offset long",
    )
    window = (
        Window.partitionBy("_slice")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    prefix_sum = F.col("_offset") + F.sum(value_col).over(window) - F.col(value_col)
    return partitioned.join(F.broadcast(offsets), "_slice").select(
        *df.columns, prefix_sum.alias(name)
    )


def bounded_sample(df: DataFrame, key: str, size: int) -> DataFrame:
    """Return the ``size`` rows with the lowest key hashes, or all rows if there are fewer.

    Rows are pre-filtered by hash, so only about twice ``size`` are sorted, however large the table.
    """
    key_hash = F.pmod(F.xxhash64(key, F.lit("sample")), F.lit(_HASH_RANGE))
    fraction = min((2 * size + 100) / max(df.count(), 1), 1)
    return (
        df.where(key_hash < int(fraction * _HASH_RANGE))
        .orderBy(key_hash, key)
        .limit(size)
    )


def _with_salt(df: DataFrame, spread_by: Sequence[str]) -> DataFrame:
    num_salts = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return df.withColumn(
        "_salt", F.pmod(F.xxhash64(*spread_by), F.lit(num_salts)).cast("int")
    )
