"""Joins that broadcast one side if it passes a size check and fall back to key salting otherwise.

Salts are deterministic hashes of the data, never random numbers, so a task retried after executor
loss sends every row to the same partition.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from booktally.scaling.execution import repartition_across_cores
from booktally.scaling.sizes import fits_as_dimension, fits_broadcast, prevent_broadcast

LOOKUP_SALT_BUCKETS = 16
FAN_OUT_SALT_BUCKETS = 1024


def lookup_join(
    rows: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    *,
    spread_by: Sequence[str],
) -> DataFrame:
    """Join ``rows`` to a much smaller lookup table with few rows per key but no size limit.

    A lookup too large to broadcast is replicated once per salt bucket, and ``rows`` is salted by
    hashing ``spread_by``. Each side of the join then reads directly from its own shuffle, which
    adaptive query execution (AQE) requires to split any partition that is still skewed.

    ``how`` is ``inner``, ``left``, ``left_semi`` or ``left_anti``.
    """
    if fits_broadcast(lookup):
        return rows.join(F.broadcast(lookup), list(on), how)
    salted = rows.withColumn("_salt", _salt(spread_by, LOOKUP_SALT_BUCKETS))
    replicated = lookup.withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), F.lit(LOOKUP_SALT_BUCKETS - 1)))
    )
    return salted.join(prevent_broadcast(replicated), [*on, "_salt"], how).drop("_salt")


def dimension_join(
    rows: DataFrame,
    dimension: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    *,
    spread_by: Sequence[str],
) -> DataFrame:
    """Join a full-history fact table to a symbol or simulation dimension table.

    The fact table is larger by a factor of its day count, so the dimension is broadcast to avoid a
    shuffle whenever it fits on an executor. Otherwise this falls back to ``lookup_join``.
    """
    if fits_as_dimension(dimension):
        return rows.join(F.broadcast(dimension), list(on), how)
    return lookup_join(rows, dimension, on, how, spread_by=spread_by)


def fan_out_join(
    entries: DataFrame,
    details: DataFrame,
    on: Sequence[str],
    *,
    spread_by: Sequence[str],
) -> DataFrame:
    """Join each entry to all detail rows for its key, e.g. a list entry to its simulation's days.

    A hot key produces a huge output from a small input, which AQE cannot anticipate. A key's
    entries are therefore always distributed across tasks by ``spread_by``, however few they are.
    Details too large to broadcast are replicated only to the salt buckets in use: once for a
    typical key, up to ``FAN_OUT_SALT_BUCKETS`` times for a hot key.
    """
    if fits_broadcast(details):
        return F.broadcast(details).join(
            repartition_across_cores(entries, *on, *spread_by), list(on)
        )
    salted = entries.withColumn("_salt", _salt(spread_by, FAN_OUT_SALT_BUCKETS))
    replicated = prevent_broadcast(details).join(
        salted.select(*on, "_salt").distinct(), list(on)
    )
    return (
        repartition_across_cores(replicated, *on, "_salt")
        .join(salted, [*on, "_salt"])
        .drop("_salt")
    )


def _salt(columns: Sequence[str], num_buckets: int) -> Column:
    return F.pmod(F.xxhash64(*columns), F.lit(num_buckets)).cast("int")
