"""Approximate aggregates across all simulations, using fixed-size sketches to avoid row shuffles."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from booktally.functions.dates import trade_month, trade_year, year_month
from booktally.operators.mapping import IndustryMapping, explode_levels
from booktally.scope import ALL_TIME

# 2**14 HyperLogLog buckets give a standard error of 0.8%.
HLL_LOG_BUCKETS = 14
# KLL quantile sketches of this size have a normalized rank error below 1/4,000.
QUANTILE_SKETCH_SIZE = 16_000
QUANTILES = {"p01": 0.01, "p05": 0.05, "p50": 0.5, "p95": 0.95, "p99": 0.99}
# Per-task sketches are merged in two stages: first into this many shards, then into one sketch.
MERGE_SHARDS = 256


def estimate_distinct_symbols(
    positions: DataFrame, mapping: IndustryMapping
) -> DataFrame:
    """Estimate distinct symbols and (simulation, symbol) pairs per sector and period.

    Periods are months, years and all time. Sketches are built once per month and unioned for the
    longer periods.
    """
    month = F.col("trade_month")
    periods = F.array(year_month(month), F.date_format(month, "yyyy"), F.lit(ALL_TIME))
    hash_cols = {
        "symbols": F.xxhash64("rsymbol"),
        "holdings": F.xxhash64("simulation", "rsymbol"),
    }
    return (
        mapping.tag(positions, ["sector"])
        .withColumn("shard", _get_shard_id())
        .groupBy("sector", trade_month(), "shard")
        .agg(
            F.sum("weight").alias("position_rows"),
            *(
                F.hll_sketch_agg(column, HLL_LOG_BUCKETS).alias(name)
                for name, column in hash_cols.items()
            ),
        )
        .withColumn("period_label", F.explode(periods))
        .groupBy("sector", "period_label")
        .agg(
            F.sum("position_rows").alias("position_rows"),
            *(
                F.hll_sketch_estimate(F.hll_union_agg(name)).alias(f"approx_{name}")
                for name in hash_cols
            ),
        )
    )


def estimate_pnl_quantiles(positions: DataFrame, mapping: IndustryMapping) -> DataFrame:
    """Estimate the median and tail quantiles of position-level daily P&L per group and year."""
    group_cols = ["group_level", "group_label", "trade_year"]
    merged_sketch = F.kll_merge_agg_double("sketch", QUANTILE_SKETCH_SIZE)
    estimates = F.kll_sketch_get_quantile_double(
        merged_sketch, F.lit(list(QUANTILES.values()))
    )
    return (
        explode_levels(mapping.enrich(positions).dropna(subset=["sector", "pl"]))
        .select(
            "group_level",
            "group_label",
            trade_year(),
            _get_shard_id().alias("shard"),
            "pl",
        )
        .groupBy(*group_cols, "shard")
        .agg(
            F.count("*").alias("values"),
            F.kll_sketch_agg_double("pl", QUANTILE_SKETCH_SIZE).alias("sketch"),
        )
        .groupBy(group_cols)
        .agg(
            F.sum("values").alias("value_count"),
            *(estimates[index].alias(name) for index, name in enumerate(QUANTILES)),
        )
    )


def estimate_most_held_symbols(
    positions: DataFrame, min_share: float = 0.001
) -> DataFrame:
    """Find symbols in at least ``min_share`` of a year's rows using a frequent-items sketch.

    The sketch can only overcount, by less than a quarter of ``min_share``. There are therefore no
    false negatives, but symbols slightly below the threshold may be included.
    """
    max_items_tracked = int(16 / min_share)

    def call_top_k(phase: str, col_name: str, size: int) -> Column:
        return F.call_function(f"approx_top_k_{phase}", F.col(col_name), F.lit(size))

    return (
        positions.where(F.col("rsymbol").isNotNull())
        .select(trade_year(), "rsymbol", _get_shard_id().alias("shard"))
        .groupBy("trade_year", "shard")
        .agg(
            F.count("*").alias("rows"),
            call_top_k("accumulate", "rsymbol", max_items_tracked).alias("sketch"),
        )
        .groupBy("trade_year")
        .agg(
            F.sum("rows").alias("year_rows"),
            call_top_k("combine", "sketch", max_items_tracked).alias("sketch"),
        )
        .select(
            "trade_year",
            "year_rows",
            F.inline(call_top_k("estimate", "sketch", int(2 / min_share))),
        )
        .where(F.col("count") / F.col("year_rows") >= min_share)
        .select(
            "trade_year",
            F.col("item").alias("rsymbol"),
            "year_rows",
            F.col("count").alias("approx_rows"),
        )
    )


def _get_shard_id() -> Column:
    return F.spark_partition_id() % MERGE_SHARDS
