"""Incrementally update stored comparisons, recomputing only those whose inputs changed.

A comparison depends on its members' daily results for the same period. Those results are hashed
per simulation and period, and the member hashes are combined into a fingerprint per comparison and
period. Staleness is detected by comparing current and stored fingerprints, so it is independent of
the cause (new files, a new mapping or an edited member list) and of how many runs were missed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from booktally.functions.statistics import argmax
from booktally.operators import comparison
from booktally.operators.comparison import SCOPE_KEY
from booktally.plans.compare import compare_stored_results
from booktally.scaling.execution import materialize
from booktally.scaling.joins import lookup_join
from booktally.scope import EVERY_PERIOD, Periods
from booktally.storage.comparisons import TrackedComparisonStore
from booktally.storage.results import ResultStore


def update_comparisons(
    comparisons: DataFrame,
    results: str,
    output: str,
    periods: Periods = EVERY_PERIOD,
    packed: bool = False,
) -> DataFrame:
    """Update the comparison tables under ``output`` to match a full recompute from stored results.

    The first run writes everything. Later runs add, overwrite or delete only stale partitions;
    other partitions and comparisons absent from ``comparisons`` are untouched. An interrupted run
    is completed by the next one, which still reports the full change. With ``packed``, new tables
    store all comparisons and periods in a few large files instead of one directory each.

    Returns the old and new P&L leader per comparison and period, with a ``redone`` flag that marks
    the recomputed ones.
    """
    spark = comparisons.sparkSession
    store = TrackedComparisonStore(spark, output, packed)
    group_days = ResultStore(spark, results).group_days(
        comparisons.select("simulation").distinct()
    )
    previous = store.ledger.read().where(periods.covers(F.col("period")))
    state = materialize(
        previous.join(
            comparisons.select("comparison_id").distinct(), "comparison_id", "left_semi"
        )
        .toDF(*SCOPE_KEY, "recorded", "old_leader", "old_best_pnl")
        .join(
            _fingerprints(build_dependencies(comparisons, group_days, periods)),
            SCOPE_KEY,
            "full",
        )
        .withColumn(
            "redone", F.coalesce(F.col("recorded") != F.col("fingerprint"), F.lit(True))
        )
    )
    stale = state.where("redone")
    if not stale.isEmpty():
        scope = stale.select(SCOPE_KEY)
        pending = stale.select(
            *SCOPE_KEY, F.lit(None).cast("long"), "old_leader", "old_best_pnl"
        )
        store.ledger.upsert(pending.toDF(*store.ledger.columns))
        stale_comparisons = lookup_join(
            comparisons, scope, SCOPE_KEY[:1], "left_semi", spread_by=["simulation"]
        )
        store.replace(
            compare_stored_results(stale_comparisons, results, periods, scope)[1], scope
        )
        completed = stale.join(
            _find_leaders(store.table("totals").read(scope)), SCOPE_KEY
        )
        store.ledger.upsert(completed, keys=scope)

    current = (
        store.ledger.read()
        .drop("fingerprint")
        .toDF(*SCOPE_KEY, "new_leader", "new_best_pnl")
    )
    return (
        state.join(current, SCOPE_KEY, "left")
        .dropna(how="all", subset=["old_leader", "new_leader"])
        .select(
            *SCOPE_KEY,
            *("old_leader", "old_best_pnl", "new_leader", "new_best_pnl"),
            (~F.col("old_leader").eqNullSafe(F.col("new_leader"))).alias(
                "leader_changed"
            ),
            "redone",
        )
    )


def build_dependencies(
    comparisons: DataFrame, group_days: DataFrame, periods: Periods
) -> DataFrame:
    """Return one row per comparison, period and member, with a ``version`` hash of its results.

    A comparison's eligibility is based on the full history, regardless of the requested periods.
    """
    row_hash = F.xxhash64("group_level", "group_label", "trade_date", "total_pnl")
    by_period = EVERY_PERIOD.split(group_days).groupBy("simulation", "period")
    members = comparison.join_member_metrics(
        comparisons, by_period.agg(F.bit_xor(row_hash).alias("version"))
    )
    return members.where(periods.covers(F.col("period")))


def _fingerprints(members: DataFrame) -> DataFrame:
    member_hash = F.xxhash64("simulation", "list_order", "version")
    return members.groupBy(SCOPE_KEY).agg(F.bit_xor(member_hash).alias("fingerprint"))


def _find_leaders(totals: DataFrame) -> DataFrame:
    return totals.groupBy(SCOPE_KEY).agg(
        argmax("simulation", "total_pnl", "list_order").alias("leader"),
        F.max("total_pnl").alias("best_pnl"),
    )
