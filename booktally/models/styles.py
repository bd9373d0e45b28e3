"""Cluster simulations into investment styles based on their sector exposure."""

from __future__ import annotations

from functools import partial

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from booktally.functions.numbers import finite_or_null, total
from booktally.functions.statistics import dot_product, argmax
from booktally.operators.mapping import IndustryMapping, apply_row_weight
from booktally.operators.symbols import compute_symbol_totals
from booktally.scaling.execution import run_concurrently, materialize


def build_sector_profiles(positions: DataFrame, mapping: IndustryMapping) -> DataFrame:
    """Return each simulation's ``top_sector`` and ``profile`` (gross exposure share per sector)."""
    gross_exposure = F.col("gross_exposure")
    sector = F.col("sector")
    exposure_shares = [
        F.try_divide(
            total(F.when(sector == label, gross_exposure)), F.sum(gross_exposure)
        )
        for label in mapping.taxonomy.groups("sector")
    ]
    return (
        mapping.tag(compute_symbol_totals(positions), ["sector"])
        .groupBy("simulation", "sector")
        .agg(F.sum(apply_row_weight(gross_exposure)).alias("gross_exposure"))
        .where(finite_or_null(gross_exposure) > 0)
        .groupBy("simulation")
        .agg(
            argmax(sector, gross_exposure, sector).alias("top_sector"),
            F.array(*exposure_shares).alias("profile"),
        )
    )


def cluster_styles(
    positions: DataFrame,
    mapping: IndustryMapping,
    num_styles: int = 6,
    num_restarts: int = 3,
) -> DataFrame:
    """Return each simulation's k-means ``style_id`` and its ``sq_distance`` to the centroid."""
    profiles = materialize(
        build_sector_profiles(positions, mapping).sortWithinPartitions("simulation")
    )
    assignments = _assign_styles(profiles, num_styles, num_restarts)
    sector_indices = range(len(mapping.taxonomy.groups("sector")))
    centroids = assignments.groupBy("style_id").agg(
        F.array(*(F.avg(F.col("profile")[i]) for i in sector_indices)).alias("mean")
    )
    residual = F.zip_with("profile", "mean", lambda share, mean: share - mean)
    return assignments.join(F.broadcast(centroids), "style_id").select(
        "simulation",
        "top_sector",
        "style_id",
        dot_product(residual, residual).alias("sq_distance"),
    )


def _assign_styles(
    profiles: DataFrame, num_styles: int, num_restarts: int
) -> DataFrame:
    """Add ``style_id`` from the best of several k-means fits, to avoid poor local optima."""
    if profiles.isEmpty():
        return profiles.withColumn("style_id", F.lit(0))
    features = profiles.withColumn("features", array_to_vector("profile"))

    def fit_and_score(seed: int) -> tuple[tuple[int, float], KMeansModel]:
        # Each initialization step finds at least one new profile, even if most are duplicates.
        model = KMeans(
            k=num_styles,
            predictionCol="style_id",
            initSteps=num_styles,
            tol=1e-4,
            maxIter=300,
            seed=seed,
        ).fit(features)
        num_nonempty_clusters = sum(size > 0 for size in model.summary.clusterSizes)
        return (num_nonempty_clusters, -round(model.summary.trainingCost, 9)), model

    scored_models = run_concurrently(
        profiles.sparkSession,
        *(partial(fit_and_score, seed) for seed in range(num_restarts)),
    )
    _, best_model = max(scored_models, key=lambda scored_model: scored_model[0])
    return best_model.transform(features)
