"""Build a Spark session tuned for booktally jobs."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import SparkSession

DEFAULT_SPARK_CONF = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    # One simulation or symbol can hold a third of the rows; that skew justifies an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Tasks aggregate sketches and short lists for thousands of keys; avoid the sort-based fallback.
    "spark.sql.objectHashAggregate.sortBased.fallbackThreshold": "4096",
    # A job runs a few hundred small plans; the default cache size would force repeated compilation.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # By default, partition discovery launches one task per directory.
    "spark.sql.sources.parallelPartitionDiscovery.parallelism": "32",
    # Recording the Python call site of every column expression slows plan building severalfold.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, extra_conf: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. Omit ``master`` when running under ``spark-submit``.

    The configuration only affects performance: every job gives the same results in any session.
    """
    builder = SparkSession.builder.appName("booktally").config(
        map={**DEFAULT_SPARK_CONF, **(extra_conf or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()
