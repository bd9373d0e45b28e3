"""Materialize and cache intermediate results, and run independent actions concurrently."""

from __future__ import annotations

import re
import sys
import tempfile
import uuid
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from functools import cache, partial
from typing import TypeVar

from pyspark import SparkContext, cloudpickle, inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import DoubleType, StructType

from booktally import filesystem
from booktally.scaling.sizes import estimate_partition_count

Result = TypeVar("Result")

# Amounts compress poorly with Spark's default codec (Snappy), which only matches repeated bytes.
PARQUET_CODEC = "zstd"


def disable_dictionary_for_doubles(schema: StructType) -> dict[str, str]:
    """Return Parquet options that disable dictionary encoding for double columns.

    Intended for high-cardinality values such as sums and means, where a dictionary is slow to build
    and larger than the compressed values.
    """
    double_cols = (field.name for field in schema if field.dataType == DoubleType())
    return {f"parquet.enable.dictionary#{name}": "false" for name in double_cols}


def work_folder(spark: SparkSession, prefix: str) -> str:
    """A new path in the shared folder that ``spark.checkpoint.dir`` names.

    Only a local session may leave that setting out. It then gets a temporary folder, which is
    removed with everything in it when the application ends.
    """
    context = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    )
    if not checkpoint_dir and not re.fullmatch(r"local(\[.*\])?", context.master):
        raise ValueError(
            "Set spark.checkpoint.dir to a folder that all executors share."
        )
    return f"{(checkpoint_dir or _get_local_dir(context)).rstrip('/')}/{prefix}-{uuid.uuid4().hex}"


@cache
def _get_local_dir(context: SparkContext) -> str:
    temp_dir = f"file:{tempfile.mkdtemp(prefix='booktally-')}"
    filesystem.delete_on_exit(SparkSession(context), temp_dir)
    return temp_dir


def materialize(rows: DataFrame, options: Mapping[str, str] | None = None) -> DataFrame:
    """Write the DataFrame to Parquet in the shared directory and read it back.

    This truncates the lineage and survives executor loss. Unlike a checkpoint, the table has a
    known size for broadcast checks and supports column pruning. The output directory is deleted
    when the application exits. ``options`` are passed to the writer.
    """
    spark = rows.sparkSession
    path = work_folder(spark, "intermediate")
    rows.write.options(**(options or {})).parquet(path, compression=PARQUET_CODEC)
    filesystem.delete_on_exit(spark, path)
    return spark.read.schema(rows.schema).parquet(path)


def materialize_all(*dfs: DataFrame) -> list[DataFrame]:
    """Materialize independent DataFrames concurrently."""
    return run_concurrently(
        dfs[0].sparkSession, *(partial(materialize, df) for df in dfs)
    )


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist the DataFrame for the duration of the context; lost partitions are recomputed."""
    rows = rows.coalesce(estimate_partition_count(rows)).persist()
    try:
        rows.count()
        yield rows
    finally:
        rows.unpersist()


def repartition_across_cores(rows: DataFrame, *keys: str) -> DataFrame:
    """Hash-partition by ``keys`` across all cores, for work that is expensive for its input size.

    Adaptive query execution (AQE) would otherwise coalesce small partitions, so models would be
    fitted or files opened serially. Each key's rows must fit in a single task.
    """
    return rows.repartition(estimate_partition_count(rows), *keys)


def run_concurrently(
    spark: SparkSession, *actions: Callable[[], Result]
) -> list[Result]:
    """Run Spark actions concurrently so that small jobs don't leave the cluster idle.

    Waits for all actions to finish before raising the first failure, if any.
    """
    with ThreadPoolExecutor(max_workers=len(actions) or 1) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]


def register_module_by_value(module_name: str) -> None:
    """Pickle a module's functions by value so that executors don't need the module installed."""
    cloudpickle.register_pickle_by_value(sys.modules[module_name])
