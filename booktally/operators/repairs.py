"""Clean position history: flag superseded rows, normalize symbols and replace invalid marks."""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from booktally.functions.dates import cumulative_window
from booktally.operators.attribution import DAY_KEY
from booktally.scaling.execution import materialize
from booktally.scaling.joins import dimension_join
from booktally.scaling.sizes import (
    prevent_broadcast,
    estimate_in_memory_partition_count,
)

# A mark that differs from the day's consensus price by more than this factor is an outlier.
OUTLIER_FACTOR = 10

_SYMBOL_DAY_KEY = ["clean_symbol", "trade_date"]


def with_status(positions: DataFrame) -> DataFrame:
    """Add ``status``: ``superseded`` (its day was reloaded later), ``no_symbol`` or ``kept``."""
    reloaded_days = materialize(
        positions.groupBy(DAY_KEY)
        .agg(
            F.min("received_at").alias("first_load"),
            F.max("received_at").alias("last_load"),
        )
        .where(F.col("first_load") < F.col("last_load"))
        .drop("first_load")
    )
    status = (
        F.when(F.col("received_at") < F.col("last_load"), "superseded")
        .when(F.col("rsymbol").isNull(), "no_symbol")
        .otherwise("kept")
    )
    joined = dimension_join(
        positions, reloaded_days, DAY_KEY, "left", spread_by=["rsymbol"]
    )
    return joined.select(*positions.columns, status.alias("status"))


def with_clean_symbol(positions: DataFrame, industry: DataFrame) -> DataFrame:
    """Add ``clean_symbol``, the mapped symbol that matches when case and padding are ignored.

    Falls back to ``rsymbol`` if there is no match or the match is ambiguous.
    """
    symbol_lookup = materialize(
        industry.groupBy(_normalize_symbol("symbol"))
        .agg(F.min("symbol").alias("mapped"), F.max("symbol").alias("other"))
        .where(F.col("mapped") == F.col("other"))
        .drop("other")
    )
    normalized = positions.select("*", _normalize_symbol("rsymbol"))
    joined = dimension_join(
        normalized, symbol_lookup, ["spelling"], "left", spread_by=DAY_KEY
    )
    return joined.select(
        *positions.columns, F.coalesce("mapped", "rsymbol").alias("clean_symbol")
    )


def with_clean_mark(positions: DataFrame) -> DataFrame:
    """Add ``clean_mark``, replacing null, non-positive and outlier marks with the consensus price.

    A mark that is within bounds on every day its symbol has an invalid mark is valid regardless of
    its date. Only the remaining rows are shuffled to join with the price for their own date.
    """
    mark, price = F.col("mark"), F.col("price")
    lower_bound = price / OUTLIER_FACTOR
    upper_bound = price * OUTLIER_FACTOR
    all_valid = (
        F.col("all_positive")
        & (F.col("low") >= lower_bound)
        & (F.col("high") <= upper_bound)
    )
    prices = materialize(
        compute_consensus_prices(positions)
        .where(~all_valid)
        .select(*_SYMBOL_DAY_KEY, "price")
    )
    symbol_bounds = materialize(
        prices.groupBy("clean_symbol").agg(
            F.max(lower_bound).alias("low"), F.min(upper_bound).alias("high")
        )
    )

    def is_within(low: Column, high: Column) -> Column:
        return F.coalesce((mark > 0) & mark.between(low, high), mark > 0, F.lit(False))

    with_bounds = dimension_join(
        positions, symbol_bounds, ["clean_symbol"], "left", spread_by=DAY_KEY
    )
    in_bounds = is_within(F.col("low"), F.col("high"))
    valid, suspect = (
        with_bounds.where(condition).select(positions.columns)
        for condition in (in_bounds, ~in_bounds)
    )
    repaired = suspect.join(prevent_broadcast(prices), _SYMBOL_DAY_KEY, "left").select(
        *positions.columns,
        F.when(is_within(lower_bound, upper_bound), mark)
        .otherwise(price)
        .alias("clean_mark"),
    )
    return valid.withColumn("clean_mark", mark).unionByName(repaired)


def compute_consensus_prices(positions: DataFrame) -> DataFrame:
    """Compute the consensus ``price`` for each symbol and date in the input.

    The price is the most frequent positive mark across all simulations, with ties going to the
    lowest. It is forward-filled on dates with no positive mark. ``low`` and ``high`` are the day's
    minimum and maximum positive marks, and ``all_positive`` is true if every mark is positive.
    """
    positive_mark = F.when(F.col("mark") > 0, F.col("mark")).alias("mark")
    sort_key = F.when(F.col("mark").isNotNull(), F.struct(-F.col("count"), "mark"))
    return (
        positions.groupBy(*_SYMBOL_DAY_KEY, positive_mark)
        .count()
        .repartition(estimate_in_memory_partition_count(positions), "clean_symbol")
        .groupBy(_SYMBOL_DAY_KEY)
        .agg(
            F.min_by("mark", sort_key).alias("price"),
            F.min("mark").alias("low"),
            F.max("mark").alias("high"),
            F.every(F.col("mark").isNotNull()).alias("all_positive"),
        )
        .withColumn(
            "price",
            F.last("price", ignorenulls=True).over(cumulative_window("clean_symbol")),
        )
    )


def change_log(repaired: DataFrame) -> DataFrame:
    """Return one row per position whose symbol or mark changed.

    The old and new values of an unchanged field are both null.
    """
    fields = {"symbol": ("rsymbol", "clean_symbol"), "mark": ("mark", "clean_mark")}
    changed = {
        name: ~F.col(old).eqNullSafe(F.col(new)) for name, (old, new) in fields.items()
    }
    change_cols = [
        F.when(changed[name], F.col(column)).alias(f"{prefix}_{name}")
        for name, columns in fields.items()
        for prefix, column in zip(("old", "new"), columns)
    ]
    id_cols = [
        *DAY_KEY,
        "filename",
        "received_at",
        F.col("clean_symbol").alias("rsymbol"),
    ]
    return repaired.where(changed["symbol"] | changed["mark"]).select(
        *id_cols, *change_cols
    )


def _normalize_symbol(col_name: str) -> Column:
    trimmed = F.trim(col_name)
    # ``lower`` is much faster than ``translate``, but would also lowercase non-ASCII characters.
    ascii_fast_path = F.when(
        F.length(trimmed) == F.octet_length(trimmed), F.lower(trimmed)
    )
    return ascii_fast_path.otherwise(
        F.translate(trimmed, ascii_uppercase, ascii_lowercase)
    ).alias("spelling")
