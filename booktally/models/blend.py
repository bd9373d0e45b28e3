"""Compute the long-only blend of a comparison's members with the minimum daily P&L variance.

The weights minimise ``w'Cw``, where ``C`` is the members' covariance matrix with its diagonal
inflated by ``RIDGE_PENALTY`` to make the solution unique. ``C`` is quadratic in the member count,
so it is never built. The dual problem has one unknown per *day*: find the ``r`` that minimises

    |r|^2 / 2  +  sum over members of  max(0, 1 / volatility - direction . r)^2 / (2 * RIDGE_PENALTY)

A member's weight is then proportional to its ``max(...)`` term divided by its volatility. Newton's
method converges in a few iterations (Keerthi and DeCoste, 2005), each of which only needs a sum
over the members. Small comparisons are solved in a single task and larger ones are distributed.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from booktally.functions.numbers import finite_or_null
from booktally.functions.statistics import dot_product
from booktally.operators.alignment import Alignment
from booktally.operators.comparison import SCOPE_KEY
from booktally.scaling.execution import (
    materialize,
    register_module_by_value,
    repartition_across_cores,
)
from booktally.scaling.joins import lookup_join

register_module_by_value(__name__)

RIDGE_PENALTY = 0.1
MEMBERS_PER_TASK = 4096

_TOLERANCE = 1e-9
_MAX_ITERATIONS = 200
_SCOPE_SCHEMA = "comparison_id bigint, period string"


class _NewtonState(NamedTuple):
    """Solver state: the next iterate to evaluate and the best one so far, used for backtracking."""

    trial: np.ndarray
    best: np.ndarray
    best_loss: float
    done: bool


def compute_minimum_variance_blend(
    alignment: Alignment, members_per_task: int = MEMBERS_PER_TASK
) -> DataFrame:
    """Return ``blend_weight`` and the overall ``blend_risk`` for each member with non-constant P&L."""
    members = materialize(
        alignment.standardised().where(finite_or_null("volatility") > 0)
    )
    block_counts = members.groupBy(SCOPE_KEY).agg(
        F.ceil(F.count("*") / members_per_task).alias("blocks")
    )
    sized_members = lookup_join(
        members, block_counts, SCOPE_KEY, spread_by=["simulation"]
    )
    small_groups = repartition_across_cores(
        sized_members.where(F.col("blocks") == 1), *SCOPE_KEY
    ).groupBy(SCOPE_KEY)
    local_blends = small_groups.applyInPandas(
        _solve_blend_locally,
        f"{_SCOPE_SCHEMA}, simulation string, blend_risk double, blend_weight double",
    )
    if block_counts.where(F.col("blocks") > 1).isEmpty():
        return local_blends
    return local_blends.unionByName(
        _solve_blend_distributed(sized_members.where(F.col("blocks") > 1))
    )


def _solve_blend_locally(members: pd.DataFrame) -> pd.DataFrame:
    # Only inner products matter, so use QR to reduce the dimension to at most the member count.
    vectors = np.linalg.qr(np.stack(members["direction"]).T, mode="r").T
    targets = 1 / members["volatility"].to_numpy()
    initial_guess = np.zeros(vectors.shape[1])
    state = _NewtonState(initial_guess, initial_guess, np.inf, False)
    for _ in range(_MAX_ITERATIONS):
        state = _take_newton_step(
            state, _compute_newton_terms(vectors, targets, state.trial)
        )
        if state.done:
            raw_weights = (
                np.maximum(targets - vectors @ state.trial, 0) * targets / RIDGE_PENALTY
            )
            return members[[*SCOPE_KEY, "simulation"]].assign(
                blend_risk=raw_weights.sum() ** -0.5,
                blend_weight=raw_weights / raw_weights.sum(),
            )
    raise ArithmeticError(f"The blend did not converge in {_MAX_ITERATIONS} steps.")


def _solve_blend_distributed(members: DataFrame) -> DataFrame:
    members = materialize(
        members.withColumn("block", F.pmod(F.xxhash64("simulation"), "blocks"))
    )
    solved = lookup_join(
        members, _run_distributed_newton(members), SCOPE_KEY, spread_by=["simulation"]
    )
    target = 1 / F.col("volatility")
    raw_weight = (
        F.greatest(target - dot_product("direction", "trial"), F.lit(0.0))
        * target
        / RIDGE_PENALTY
    )
    raw_weights = materialize(
        solved.select(*SCOPE_KEY, "simulation", raw_weight.alias("amount"))
    )
    weight_totals = raw_weights.groupBy(SCOPE_KEY).agg(
        F.sum("amount").alias("all_amounts")
    )
    return lookup_join(
        raw_weights, weight_totals, SCOPE_KEY, spread_by=["simulation"]
    ).select(
        *SCOPE_KEY,
        "simulation",
        F.pow("all_amounts", -0.5).alias("blend_risk"),
        (F.col("amount") / F.col("all_amounts")).alias("blend_weight"),
    )


def _run_distributed_newton(members: DataFrame) -> DataFrame:
    """Run Newton's method on all large comparisons at once, scanning the members once per step."""
    initial_guess = F.array_repeat(F.lit(0.0), F.max("common_days").cast("int"))
    states = materialize(
        members.groupBy(SCOPE_KEY).agg(
            initial_guess.alias("trial"),
            initial_guess.alias("best"),
            F.lit(float("inf")).alias("best_loss"),
            F.lit(False).alias("done"),
        )
    )
    for _ in range(_MAX_ITERATIONS):
        active_states = states.where(~F.col("done"))
        if active_states.isEmpty():
            return states.select(*SCOPE_KEY, "trial")
        sums = materialize(
            lookup_join(
                members,
                active_states.select(*SCOPE_KEY, "trial"),
                SCOPE_KEY,
                spread_by=["block"],
            )
            .groupBy(*SCOPE_KEY, "block")
            .applyInPandas(
                _compute_block_sums, f"{_SCOPE_SCHEMA}, place bigint, value double"
            )
            .groupBy(*SCOPE_KEY, "place")
            .agg(F.sum("value").alias("value"))
        )
        cogrouped = active_states.groupBy(SCOPE_KEY).cogroup(sums.groupBy(SCOPE_KEY))
        updated_states = cogrouped.applyInPandas(_update_stored_state, states.schema)
        states = materialize(states.where("done").unionByName(updated_states))
    raise ArithmeticError(f"The blend did not converge in {_MAX_ITERATIONS} steps.")


def _compute_block_sums(block: pd.DataFrame) -> pd.DataFrame:
    first_row = block.iloc[0]
    targets = 1 / block["volatility"].to_numpy()
    sums = _compute_newton_terms(
        np.stack(block["direction"]), targets, first_row["trial"]
    )
    return pd.DataFrame(
        {**first_row[SCOPE_KEY], "place": np.arange(len(sums)), "value": sums}
    )


def _update_stored_state(stored: pd.DataFrame, sums: pd.DataFrame) -> pd.DataFrame:
    state = _NewtonState(*stored.iloc[0][list(_NewtonState._fields)])
    next_state = _take_newton_step(state, sums.sort_values("place")["value"].to_numpy())
    return pd.DataFrame([{**stored.iloc[0][SCOPE_KEY], **next_state._asdict()}])


def _compute_newton_terms(
    vectors: np.ndarray, targets: np.ndarray, trial: np.ndarray
) -> np.ndarray:
    """Return the members' loss and Newton system terms, flattened for summing across blocks."""
    slack = targets - vectors @ trial
    is_active = slack > 0
    vectors = vectors[is_active]
    targets = targets[is_active]
    slack = slack[is_active]
    terms = [[slack @ slack / 2], vectors.T @ targets, (vectors.T @ vectors).ravel()]
    return np.concatenate(terms) / RIDGE_PENALTY


def _take_newton_step(state: _NewtonState, sums: np.ndarray) -> _NewtonState:
    """Take a Newton step if the trial improved on the best loss; otherwise halve the last step."""
    num_dims = len(state.trial)
    loss = state.trial @ state.trial / 2 + sums[0]
    hessian = np.eye(num_dims) + sums[1 + num_dims :].reshape(num_dims, num_dims)
    next_trial = np.linalg.solve(hessian, sums[1 : 1 + num_dims])
    converged = bool(
        np.linalg.norm(next_trial - state.trial) <= _TOLERANCE * np.sqrt(loss)
    )
    if converged or loss < state.best_loss:
        return _NewtonState(next_trial, state.trial, loss, converged)
    return state._replace(trial=(state.best + state.trial) / 2)
