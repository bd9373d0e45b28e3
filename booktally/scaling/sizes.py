"""Table size estimation for broadcast and partitioning decisions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import AtomicType, BinaryType, StringType, StructField

_INPUT_BYTES_PER_PARTITION = 8 * 2**20
_MAX_INPUT_BYTES_PER_PARTITION = 256 * 2**20
# Positions expand to about 100x their on-disk size when grouped and sorted.
_INPUT_BYTES_PER_IN_MEMORY_PARTITION = 3 * 2**20
# Skip measuring tables whose on-disk size is below the broadcast threshold by at least this factor.
_NEGLIGIBLE_SIZE_THRESHOLD = 1024
# Size limits for a symbol or simulation dimension table: decoded on each executor, and on disk.
_MAX_DIMENSION_BYTES = 128 * 2**20
_MAX_DIMENSION_FILE_BYTES = 32 * 2**20

# Ratio of decoded to on-disk size for each measured table, keyed by (path, size).
_expansion_ratio_cache: dict[tuple[str, int], float] = {}


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether the DataFrame's decoded size is within the session's broadcast threshold.

    Spark estimates from compressed file sizes, which can be 1000x smaller than the decoded data.
    When that estimate is within the threshold, the decoded size is measured, once per table.
    """
    return _fits_within_limit(df, _get_broadcast_threshold(df))


def fits_as_dimension(df: DataFrame) -> bool:
    """Return whether a symbol or simulation dimension table is small enough to broadcast.

    Broadcasting it avoids shuffling all positions, so it may exceed the session's broadcast
    threshold, up to a fixed cap. The higher cap does not apply if the session disables broadcasts.
    """
    limit = _get_broadcast_threshold(df)
    if limit > 0 and _estimate_scanned_bytes(df) <= _MAX_DIMENSION_FILE_BYTES:
        limit = max(limit, _MAX_DIMENSION_BYTES)
    return _fits_within_limit(df, limit)


def prevent_broadcast(df: DataFrame) -> DataFrame:
    """Add a sort-merge join hint if Spark would auto-broadcast based on on-disk size."""
    would_broadcast = _get_optimized_plan(
        df
    ).stats().sizeInBytes() <= _get_broadcast_threshold(df)
    return df.hint("merge") if would_broadcast else df


def estimate_partition_count(df: DataFrame) -> int:
    """Return a partition count of one per core, scaled up for larger inputs.

    The count exceeds ``spark.sql.shuffle.partitions`` only if partitions would otherwise be too large.
    """
    spark = df.sparkSession
    sizes = [scan.stats().sizeInBytes() for scan in _get_leaf_scans(df)]
    target_partitions = max(
        spark.sparkContext.defaultParallelism, sum(sizes) // _INPUT_BYTES_PER_PARTITION
    )
    min_partitions = _estimate_scanned_bytes(df) // _MAX_INPUT_BYTES_PER_PARTITION
    return max(
        min(target_partitions, int(spark.conf.get("spark.sql.shuffle.partitions"))),
        min_partitions,
    )


def estimate_in_memory_partition_count(df: DataFrame) -> int:
    """Return a partition count that lets each task group or sort with little or no spill."""
    return max(
        estimate_partition_count(df),
        _estimate_scanned_bytes(df) // _INPUT_BYTES_PER_IN_MEMORY_PARTITION,
    )


def _fits_within_limit(df: DataFrame, limit: int) -> bool:
    estimate = _get_optimized_plan(df).stats().sizeInBytes()
    if estimate > limit or estimate * _NEGLIGIBLE_SIZE_THRESHOLD <= limit:
        return estimate <= limit
    return (
        estimate
        * max(
            _estimate_expansion_ratio(df.sparkSession, scan)
            for scan in _get_leaf_scans(df)
        )
        <= limit
    )


def _estimate_scanned_bytes(df: DataFrame) -> int:
    """Return the total size of the DataFrame's source tables, excluding those of unknown size."""
    default_size = (
        df.sparkSession._jsparkSession.sessionState().conf().defaultSizeInBytes()
    )
    sizes = (scan.stats().sizeInBytes() for scan in _get_leaf_scans(df))
    return sum(size for size in sizes if size < default_size)


def _get_optimized_plan(df: DataFrame):
    return df._jdf.queryExecution().optimizedPlan()


def _get_leaf_scans(df: DataFrame) -> list:
    leaves = _get_optimized_plan(df).collectLeaves()
    return [leaves.apply(i) for i in range(leaves.size())]


def _get_broadcast_threshold(df: DataFrame) -> int:
    return (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )


def _estimate_expansion_ratio(spark: SparkSession, scan) -> float:
    """Return a table's ratio of decoded to on-disk size, or 1 if it isn't file-based."""
    if scan.nodeName() != "LogicalRelation":
        return 1.0
    table = DataFrame(
        spark._jsparkSession.baseRelationToDataFrame(scan.relation()), spark
    )
    files = scan.relation().inputFiles()
    disk_bytes = scan.stats().sizeInBytes()
    cache_key = (files[0] if len(files) else "", disk_bytes)
    if cache_key not in _expansion_ratio_cache:
        row_sizes = table.select(
            sum(map(_estimate_decoded_bytes, table.schema)).alias("bytes")
        )
        decoded_bytes = row_sizes.coalesce(1).agg(F.sum("bytes")).first()[0] or 0
        _expansion_ratio_cache[cache_key] = max(decoded_bytes / max(disk_bytes, 1), 1.0)
    return _expansion_ratio_cache[cache_key]


def _estimate_decoded_bytes(field: StructField) -> Column:
    value = F.struct("*")[field.name]
    if isinstance(field.dataType, (StringType, BinaryType)):
        return 8 + F.coalesce(F.octet_length(value), F.lit(0)).cast("long")
    if isinstance(field.dataType, AtomicType):
        return F.lit(8)
    return 8 + F.coalesce(F.octet_length(value.cast("string")), F.lit(0)).cast("long")
