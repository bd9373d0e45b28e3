"""Helpers for applying vectorized functions to a text column in batches of bounded byte size."""

from __future__ import annotations

import pickle
from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

SLICE_BYTES = 2**18


def sanitize_text(column: str = "text") -> Column:
    """Return the column as valid UTF-8, with nulls replaced by empty strings."""
    return F.make_valid_utf8(F.coalesce(F.col(column).cast("string"), F.lit("")))


def byte_slices(values: pa.Array, max_bytes: int) -> Iterator[slice]:
    """Return consecutive slices, each holding at most ``max_bytes`` bytes plus its last value."""
    sizes = pc.binary_length(values).to_numpy().astype(np.int64)
    slice_ids = (np.cumsum(sizes) - sizes) // max_bytes
    starts = np.flatnonzero(np.diff(slice_ids, prepend=-1)).tolist()
    return (slice(start, end) for start, end in pairwise([*starts, len(values)]))


def split_batches(
    batches: Iterable[pa.RecordBatch], column: str, max_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Split record batches so that each holds about ``max_bytes`` bytes of ``column``."""
    for batch in batches:
        yield from (
            batch[row_slice] for row_slice in byte_slices(batch[column], max_bytes)
        )


def with_text_udf_columns(
    df: DataFrame,
    func: Callable[[pa.Array], dict],
    schema: str,
    *,
    source: Column | None = None,
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Add the columns in ``schema`` by applying ``func`` as an Arrow UDF.

    ``func`` takes an array of texts and returns a dict keyed by column name. The input is the
    ``text`` column, or ``source`` if given, which must not be null. Only that column is sent to
    Python, and each row is evaluated once regardless of how the results are used.
    """
    output_schema = StructType.fromDDL(schema)
    arrow_fields = list(to_arrow_type(output_schema))

    def process_batch(texts: pa.Array) -> pa.Array:
        results = [
            func(texts[row_slice]) for row_slice in byte_slices(texts, slice_bytes)
        ]
        columns = [
            pa.chunked_array(
                [pa.array(result[field.name], field.type) for result in results],
                field.type,
            )
            for field in arrow_fields
        ]
        return pa.StructArray.from_arrays(
            [values.combine_chunks() for values in columns], fields=arrow_fields
        )

    # Mark the UDF nondeterministic so Catalyst doesn't duplicate it in each filter on its output.
    text_udf = F.arrow_udf(process_batch, output_schema).asNondeterministic()
    temp_col = unique_column_name(df, *output_schema.names)
    return (
        df.withColumn(temp_col, text_udf(sanitize_text() if source is None else source))
        .withColumns({name: F.col(temp_col)[name] for name in output_schema.names})
        .drop(temp_col)
    )


def unique_column_name(df: DataFrame, *reserved: str) -> str:
    """Return a column name that doesn't collide with ``df.columns`` or ``reserved``."""
    return "_" * (1 + max(map(len, [*df.columns, *reserved])))


def share(spark: SparkSession, model: object) -> Broadcast:
    """Broadcast a model of bounded size together with its code."""
    return spark.sparkContext.broadcast(_PickleWithCode(model))


class _PickleWithCode:
    """A wrapper that unpickles to the wrapped object, even where this package is not installed."""

    def __init__(self, model: object) -> None:
        self._pickled = cloudpickle.dumps(model)

    def __reduce__(self):
        return pickle.loads, (self._pickled,)
