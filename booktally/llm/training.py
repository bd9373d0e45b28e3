"""Gradient descent on Spark: train on each partition independently, then average the parameters."""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Callable, Iterator, Mapping
from itertools import accumulate
from math import prod

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

Shapes = Mapping[str, tuple[int, ...]]

_PARAMETERS_PER_BLOCK = 2**13


def count_parameters(shapes: Shapes) -> int:
    """Return the total number of elements in arrays of the given shapes."""
    return sum(map(prod, shapes.values()))


def get_parameter_views(
    flat_vector: np.ndarray, shapes: Shapes
) -> dict[str, np.ndarray]:
    """Return named, reshaped views into a flat vector of parameters or gradients."""
    ends = accumulate(map(prod, shapes.values()))
    return {
        name: flat_vector[end - prod(shape) : end].reshape(shape)
        for (name, shape), end in zip(shapes.items(), ends)
    }


class Adam:
    """The Adam optimiser (Kingma and Ba, 2015). Updates ``parameters`` in place."""

    def __init__(self, parameters: np.ndarray) -> None:
        self._parameters = parameters
        self._mean = np.zeros_like(parameters)
        self._square = np.zeros_like(parameters)
        self._steps = 0

    def step(self, gradient: np.ndarray, learning_rate: float) -> None:
        """Update each parameter by about ``learning_rate``. Overwrites ``gradient``."""
        self._steps += 1
        # The offset keeps the moments of unused parameters out of the slow subnormal range.
        gradient += 1e-15
        self._mean *= 0.9
        self._mean += gradient
        self._square *= 0.99
        self._square += np.square(gradient, out=gradient)
        update = np.sqrt(self._square, out=gradient)
        update += 1e-6
        np.divide(self._mean, update, out=update)
        update *= (
            learning_rate * (1 - 0.99**self._steps) ** 0.5 / (1 - 0.9**self._steps)
        )
        self._parameters -= update


class RowRmsProp:
    """Row-wise RMSProp, with one scale per row, for sparse updates to a large ``table``."""

    def __init__(self, table: np.ndarray) -> None:
        self._table = table
        self._squares, self._visits = np.zeros((2, len(table)), table.dtype)
        self._mean = np.full(table.shape[1], 1 / table.shape[1], table.dtype)
        self._whole_rows = table.view(f"V{table[0].nbytes}")

    def step(
        self, row_indices: np.ndarray, gradient: np.ndarray, learning_rate: float
    ) -> None:
        """Update the given rows by about ``learning_rate`` per parameter.

        ``row_indices`` must be distinct. Overwrites ``gradient``.
        """
        mean_square = np.square(gradient) @ self._mean
        self._squares[row_indices] = square_sums = (
            0.99 * self._squares.take(row_indices) + mean_square
        )
        self._visits[row_indices] = update_counts = (
            0.99 * self._visits.take(row_indices) + 1
        )
        gradient *= (-learning_rate / (np.sqrt(square_sums / update_counts) + 1e-6))[
            :, None
        ]
        gradient += self._table.take(row_indices, axis=0)
        self._whole_rows.put(row_indices, gradient.view(self._whole_rows.dtype))


def train_and_average_parameters(
    df: DataFrame,
    train_fn: Callable[[Iterator[pa.RecordBatch]], tuple[np.ndarray, int]],
) -> np.ndarray | None:
    """Run ``train_fn`` on each partition and return the weighted mean of the trained parameters.

    ``train_fn`` returns the parameters and the number of examples it saw, which is their weight.
    Executors average the parameters block by block, so the driver collects only one vector.
    Returns None if there were no examples.
    """

    def train_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parameters, num_examples = train_fn(batches)
        for start in range(
            0, len(parameters) if num_examples else 0, _PARAMETERS_PER_BLOCK
        ):
            values = (
                parameters[start : start + _PARAMETERS_PER_BLOCK]
                .astype(np.float32)
                .tobytes()
            )
            yield pa.record_batch(
                {"first": [start], "values": [values], "examples": [num_examples]}
            )

    def average_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums, weights = defaultdict(float), Counter()
        for block in (block for batch in batches for block in batch.to_pylist()):
            values = np.frombuffer(block["values"], np.float32).astype(np.float64)
            sums[block["first"]] += values * block["examples"]
            weights[block["first"]] += block["examples"]
        for start, total in sums.items():
            values = (total / weights[start]).astype(np.float32).tobytes()
            yield pa.record_batch({"first": [start], "values": [values]})

    blocks_df = df.mapInArrow(
        train_partition, "first long, values binary, examples long"
    )
    means = (
        blocks_df.repartition("first")
        .mapInArrow(average_blocks, "first long, values binary")
        .toArrow()
    )
    packed = bytearray().join(means.sort_by("first")["values"].to_pylist())
    return np.frombuffer(packed, np.float32) if packed else None
