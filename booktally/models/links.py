"""Search all simulations for pairs with strongly correlated daily P&L.

Each simulation is represented as a unit vector over the shared trading calendar, so correlations
are dot products and a tile of thousands of simulations takes a single matrix multiplication.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from booktally.functions.dates import collect_by_date
from booktally.functions.numbers import RELATIVE_TOLERANCE
from booktally.functions.statistics import dot_product
from booktally.operators.timeseries import build_trading_calendar
from booktally.scaling.execution import materialize, register_module_by_value
from booktally.scaling.joins import fan_out_join
from booktally.scaling.tiles import group_by_tile

register_module_by_value(__name__)

# Two simulations share an edge if their correlation exceeds this threshold.
STRONG_CORRELATION = 0.7
# Simulations per block. A two-block tile uses tens of megabytes of memory.
BLOCK_SIZE = 2048

_SIGNATURE_BITS = 1024
_BUCKET_SIZE = 512
_MIN_BITS = 4


def compute_unit_vectors(daily_totals: DataFrame) -> DataFrame:
    """Compute each simulation's ``direction``: its mean-centred P&L series scaled to unit length.

    Each series covers every date on which any simulation has a total, with missing dates filled
    with 0. Constant series are excluded.
    """
    unit_vector_udf = F.pandas_udf(_compute_unit_vector_batch, "array<double>")
    vectors = (
        daily_totals.join(build_trading_calendar(daily_totals), "trade_date")
        .groupBy("simulation", "calendar_days")
        .agg(
            collect_by_date("day_no").alias("days"),
            collect_by_date("total_pnl").alias("pnl"),
        )
        .select(
            "simulation",
            unit_vector_udf("calendar_days", "days", "pnl").alias("direction"),
        )
    )
    return materialize(vectors).where(F.col("direction").isNotNull())


def find_tile_edges(
    tile: pd.DataFrame, vectors: np.ndarray, threshold: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return the row indices of the tile's pairs whose dot product exceeds the threshold."""
    left = np.flatnonzero(tile["block"] <= tile["other_block"])
    right = np.flatnonzero(tile["block"] >= tile["other_block"])
    is_edge = vectors[left] @ vectors[right].T > threshold + RELATIVE_TOLERANCE
    is_diagonal_tile = (tile["block"] == tile["other_block"]).all()
    rows, columns = np.nonzero(np.triu(is_edge, 1) if is_diagonal_tile else is_edge)
    return left[rows], right[columns]


def find_correlated_pairs(
    daily_totals: DataFrame,
    threshold: float = STRONG_CORRELATION,
    miss_rate: float = 0.02,
    block_size: int = BLOCK_SIZE,
    seed: int = 0,
) -> DataFrame:
    """Find nearly all pairs above the threshold, with exact correlations, without a full cross join.

    Random-hyperplane locality-sensitive hashing (Charikar, 2002) assigns each vector to one bucket
    per band, and only simulations in the same bucket are compared. The bucket count grows with the
    number of simulations, and the band count is chosen so that a pair exactly at the threshold is
    missed with a probability of about ``miss_rate``.

    Only a 128-byte signature is shuffled to each bucket. The full vectors are joined in only for
    candidate pairs whose signatures are at most four standard errors short of the threshold.
    """
    vectors = compute_unit_vectors(materialize(daily_totals))
    bits_per_band = max(
        _MIN_BITS, math.ceil(math.log2(max(vectors.count(), 1) / _BUCKET_SIZE))
    )
    mismatch_rate = math.acos(threshold) / math.pi
    num_bands = math.ceil(
        math.log(miss_rate) / math.log1p(-((1 - mismatch_rate) ** bits_per_band))
    )
    max_mismatch_rate = mismatch_rate + 4 * math.sqrt(
        mismatch_rate * (1 - mismatch_rate) / _SIGNATURE_BITS
    )

    @F.pandas_udf("signature binary, buckets array<bigint>")
    def hash_directions(direction: pd.Series) -> pd.DataFrame:
        matrix = np.stack(direction)
        projection_shape = (
            matrix.shape[1],
            _SIGNATURE_BITS + num_bands * bits_per_band,
        )
        hash_bits = (
            matrix @ np.random.default_rng(seed).standard_normal(projection_shape) > 0
        )
        signatures = np.packbits(hash_bits[:, :_SIGNATURE_BITS], axis=1)
        buckets = hash_bits[:, _SIGNATURE_BITS:].reshape(
            -1, num_bands, bits_per_band
        ) @ (1 << np.arange(bits_per_band))
        return pd.DataFrame(
            {"signature": map(bytes, signatures), "buckets": list(buckets)}
        )

    def find_bucket_candidates(tile: pd.DataFrame) -> pd.DataFrame:
        signs = unpack_bit_matrix(tile["signature"]).astype(np.float32) * 2 - 1
        src, dst = find_tile_edges(
            tile, signs, (1 - 2 * max_mismatch_rate) * _SIGNATURE_BITS
        )
        names = tile["simulation"].to_numpy()
        endpoints = names[src], names[dst]
        return pd.DataFrame(
            {
                "simulation_a": np.minimum(*endpoints),
                "simulation_b": np.maximum(*endpoints),
            }
        )

    hashed = materialize(
        vectors.select("simulation", hash_directions("direction").alias("hashes"))
    )
    banded = hashed.select(
        "simulation",
        "hashes.signature",
        F.posexplode("hashes.buckets").alias("band", "bucket"),
    )
    candidates = materialize(
        group_by_tile(banded, ["band", "bucket"], "simulation", block_size)
        .applyInPandas(
            find_bucket_candidates, "simulation_a string, simulation_b string"
        )
        .distinct()
    )
    for side, other_side in ("ab", "ba"):
        side_vectors = vectors.toDF(f"simulation_{side}", f"direction_{side}")
        candidates = fan_out_join(
            candidates,
            side_vectors,
            [f"simulation_{side}"],
            spread_by=[f"simulation_{other_side}"],
        )
    correlation = F.least(dot_product("direction_a", "direction_b"), F.lit(1.0))
    scored_pairs = candidates.select(
        "simulation_a", "simulation_b", correlation.alias("correlation")
    )
    return scored_pairs.where(F.col("correlation") > threshold + RELATIVE_TOLERANCE)


def unpack_bit_matrix(packed: pd.Series) -> np.ndarray:
    """Unpack equal-length byte strings into the rows of a bit matrix."""
    return np.unpackbits(np.frombuffer(b"".join(packed), np.uint8)).reshape(
        len(packed), -1
    )


def _compute_unit_vector_batch(
    calendar_days: pd.Series, days: pd.Series, pnl: pd.Series
) -> pd.Series:
    return pd.Series(
        list(map(_compute_unit_vector, calendar_days, days, pnl)), dtype=object
    )


def _compute_unit_vector(
    calendar_days: int, days: np.ndarray, pnl: np.ndarray
) -> np.ndarray | None:
    series = np.zeros(calendar_days)
    series[days] = pnl
    if (
        not np.isfinite(series).all()
        or np.ptp(series) <= RELATIVE_TOLERANCE * np.abs(series).max()
    ):
        return None
    series -= series.mean()
    return series / np.linalg.norm(series)
