"""Estimate the probability that selecting a comparison's best Sharpe ratio is overfitting.

Uses combinatorially symmetric cross-validation (Bailey et al., 2017): the common dates are divided
into blocks and, for every choice of half the blocks, the best in-sample member is ranked on the
other half. Daily P&L is aggregated once into per-block moments. These merge exactly (Chan et al.,
1979), so each split needs only a few merges per member, regardless of history length.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from booktally.functions.numbers import round_for_comparison, difference, percent
from booktally.operators.alignment import Alignment
from booktally.operators.comparison import MEMBER_KEY, SCOPE_KEY
from booktally.scaling.execution import repartition_across_cores

DEFAULT_BLOCKS = 10
MAX_BLOCKS = 20


def estimate_overfit_risk(
    alignment: Alignment, num_blocks: int = DEFAULT_BLOCKS
) -> DataFrame:
    """Estimate the overfitting rate of each comparison with at least one common date per block.

    Each split selects the member with the highest in-sample Sharpe ratio, breaking ties by list
    order. The split is overfit if more members rank above that member than below it out of sample.
    ``chosen_sharpe`` and ``held_out_sharpe`` are the selected members' mean in-sample and
    out-of-sample ratios.
    """
    split_key = [*SCOPE_KEY, "split"]
    rank_window = Window.partitionBy(split_key).orderBy(F.desc("chosen"), "list_order")
    ranked = compute_split_sharpe_ratios(
        compute_block_moments(alignment, num_blocks), num_blocks
    ).withColumn("of_leader", F.first("held_out").over(rank_window))
    split_results = ranked.groupBy(*split_key, "common_days").agg(
        F.max("chosen").alias("chosen"),
        F.max("of_leader").alias("held_out"),
        (F.sum(F.signum(F.col("held_out") - F.col("of_leader"))) > 0).alias("fails"),
    )
    return split_results.groupBy(*SCOPE_KEY, "common_days").agg(
        percent(F.count_if("fails"), F.count("*")).alias("overfit_pct"),
        F.avg("chosen").alias("chosen_sharpe"),
        F.avg("held_out").alias("held_out_sharpe"),
    )


def compute_block_moments(
    alignment: Alignment, num_blocks: int = DEFAULT_BLOCKS
) -> DataFrame:
    """Return one row per member with the ``moments`` of each block of consecutive common dates."""
    if num_blocks % 2 or not 2 <= num_blocks <= MAX_BLOCKS:
        raise ValueError(
            f"The number of blocks must be even, and from 2 to {MAX_BLOCKS}."
        )
    member_cols = [*MEMBER_KEY, "common_days"]
    series = alignment.series().where(F.col("common_days") >= num_blocks)
    moments = F.struct(
        F.count("*").alias("days"),
        F.avg("pnl").alias("mean"),
        (F.var_pop("pnl") * F.count("*")).alias("squares"),
        F.min("pnl").alias("low"),
        F.max("pnl").alias("high"),
    )
    return (
        repartition_across_cores(series, *MEMBER_KEY)
        .select(*member_cols, F.posexplode("pnl").alias("day_no", "pnl"))
        .groupBy(
            *member_cols,
            F.expr(f"{num_blocks} * day_no DIV common_days").alias("block"),
        )
        .agg(moments.alias("moments"))
        .groupBy(member_cols)
        .agg(
            F.sort_array(F.collect_list(F.struct("block", "moments")))["moments"].alias(
                "moments"
            )
        )
    )


def compute_split_sharpe_ratios(
    block_moments: DataFrame, num_blocks: int = DEFAULT_BLOCKS
) -> DataFrame:
    """Compute each member's in-sample (``chosen``) and out-of-sample (``held_out``) Sharpe ratios.

    Returns one row per member and ``split``, a bitmask of the in-sample blocks.
    """
    masks = F.sequence(F.lit(0), F.lit(2**num_blocks - 1))
    split_masks = F.filter(masks, lambda mask: F.bit_count(mask) == num_blocks // 2)

    def sharpe_for(mask_bit: int) -> Column:
        selected = F.filter(
            "moments", lambda _, block: F.getbit("split", block) == mask_bit
        )
        return F.aggregate(
            F.slice(selected, 2, num_blocks),
            selected[0],
            _merge_moments,
            _compute_sharpe_ratio,
        )

    return block_moments.withColumn("split", F.explode(split_masks)).select(
        *MEMBER_KEY,
        "common_days",
        "split",
        sharpe_for(1).alias("chosen"),
        sharpe_for(0).alias("held_out"),
    )


def _merge_moments(one: Column, other: Column) -> Column:
    days = one["days"] + other["days"]
    delta = other["mean"] - one["mean"]
    between_sum_squares = delta * delta * one["days"] * other["days"] / days
    return F.struct(
        days.alias("days"),
        (one["mean"] + delta * other["days"] / days).alias("mean"),
        (one["squares"] + other["squares"] + between_sum_squares).alias("squares"),
        F.least(one["low"], other["low"]).alias("low"),
        F.greatest(one["high"], other["high"]).alias("high"),
    )


def _compute_sharpe_ratio(moments: Column) -> Column:
    ratio = F.try_divide(
        moments["mean"], F.sqrt(moments["squares"] / (moments["days"] - 1))
    )
    return F.when(
        difference(moments["high"], moments["low"]) > 0, round_for_comparison(ratio)
    ).otherwise(0.0)
