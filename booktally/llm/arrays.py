"""NumPy utilities for ragged arrays: many short segments stored in one flat array."""

from __future__ import annotations

import math
from collections.abc import Callable

import numpy as np

CACHE_LINE = 64
_BLOCK_ROWS, _BLOCKS_AT_ONCE = 16, 48


def lengths_to_offsets(lengths) -> np.ndarray:
    """Return the start offset of each segment, followed by the end offset of the last."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def lengths_to_segment_ids(lengths) -> np.ndarray:
    """Return the segment ID of every element."""
    return np.repeat(np.arange(len(lengths)), lengths)


def concat_ranges(starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``[start, end)`` into one array."""
    offsets = lengths_to_offsets(ends - starts)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], ends - starts)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijective bit mixer for 64-bit values."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def hash_byte_ranges(
    content: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    """Compute a 64-bit hash of each byte range ``[start, end)``, reading eight bytes at a time."""
    padded = np.concatenate([content, np.zeros(8, np.uint8)])
    word_view = np.ndarray(len(content) + 1, "<u8", padded, strides=(1,))
    word_counts = (ends - starts + 7) >> 3
    offsets = lengths_to_offsets(word_counts)
    segment_ids = lengths_to_segment_ids(word_counts)
    positions = (starts - 8 * offsets[:-1]).take(segment_ids) + np.arange(
        0, 8 * len(segment_ids), 8
    )
    remaining_bytes = (ends.take(segment_ids) - positions).view(np.uint64)
    words = word_view[positions] << (64 - 8 * np.minimum(remaining_bytes, 8))
    prefix_sums = lengths_to_offsets(
        mix64(words ^ mix64(remaining_bytes)).view(np.int64)
    )
    return np.diff(prefix_sums.take(offsets))


def aligned_zeros(shape: tuple[int, ...], dtype: np.dtype) -> np.ndarray:
    """Allocate a zero-filled array aligned to a cache line, for fast SIMD loads."""
    buffer = np.zeros(math.prod(shape) * dtype.itemsize + CACHE_LINE, np.uint8)
    return np.ndarray(shape, dtype, buffer, -buffer.ctypes.data % CACHE_LINE)


class SegmentSummer:
    """Computes weighted segment sums over a table's rows. Not thread-safe.

    ``add.reduceat`` incurs call overhead for every segment and column. Instead, a triangular weight
    matrix computes the prefix sums of a whole block of rows at once, and each segment sum is the
    difference of two prefix sums. Blocks are processed in buffers that fit in a core's cache,
    regardless of the row count.
    """

    def __init__(self, width: int, dtype: np.dtype) -> None:
        self._width, self._dtype = width, dtype
        self._triangle = np.tri(_BLOCK_ROWS, dtype=dtype)
        triangles = np.eye(_BLOCK_ROWS, dtype=dtype)[:, None] * self._triangle
        self._to_triangle = triangles.reshape(_BLOCK_ROWS, -1)
        self._triangles = aligned_zeros((_BLOCKS_AT_ONCE, _BLOCK_ROWS**2), dtype)
        self._running = aligned_zeros((_BLOCKS_AT_ONCE, _BLOCK_ROWS, width), dtype)
        self._values = aligned_zeros(self._running.shape, dtype)

    def of(
        self,
        table: np.ndarray,
        indices: np.ndarray,
        weights: np.ndarray | None,
        offsets: np.ndarray,
    ) -> np.ndarray:
        """Sum ``table[indices]`` per segment given by ``offsets``; unweighted if ``weights`` is None."""
        indices = _pad_to_blocks(indices)

        def load_blocks(blocks: slice) -> np.ndarray:
            gathered = self._values[: len(indices[blocks])]
            table.take(indices[blocks], axis=0, out=gathered, mode="clip")
            if not blocks.start:
                gathered[0, 0] = 0
            return gathered

        return self._sums(load_blocks, len(indices), weights, offsets)

    def gather(self, table: np.ndarray, indices: np.ndarray) -> np.ndarray:
        """Gather ``table[indices]`` into the buffer used by ``of_gathered`` and return a view of it."""
        blocks = _pad_to_blocks(indices)
        if len(blocks) > len(self._values):
            buffer_shape = (len(blocks) + len(blocks) // 4, _BLOCK_ROWS, self._width)
            self._values = aligned_zeros(buffer_shape, self._dtype)
        values = table.take(
            blocks, axis=0, out=self._values[: len(blocks)], mode="clip"
        )
        return values.reshape(-1, self._width)[1 : len(indices) + 1]

    def of_gathered(self, weights: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Compute weighted segment sums over the rows from the preceding ``gather`` call."""
        num_blocks = len(weights) // _BLOCK_ROWS + 1
        return self._sums(
            self._values[:num_blocks].__getitem__, num_blocks, weights, offsets
        )

    def _sums(
        self,
        load_blocks: Callable,
        num_blocks: int,
        weights: np.ndarray | None,
        offsets: np.ndarray,
    ) -> np.ndarray:
        weights = None if weights is None else _pad_to_blocks(weights)
        sums = np.empty((len(offsets), self._width), self._dtype)
        carry = np.zeros((num_blocks + 1, self._width), self._dtype)
        batch_starts = range(0, num_blocks + _BLOCKS_AT_ONCE, _BLOCKS_AT_ONCE)
        splits = offsets.searchsorted(np.multiply(batch_starts, _BLOCK_ROWS)).tolist()
        for batch_start, low, high in zip(batch_starts, splits, splits[1:]):
            blocks = slice(batch_start, batch_start + _BLOCKS_AT_ONCE)
            values = load_blocks(blocks)
            triangles = self._triangle
            if weights is not None:
                flat = np.matmul(
                    weights[blocks], self._to_triangle, self._triangles[: len(values)]
                )
                triangles = flat.reshape(len(values), _BLOCK_ROWS, -1)
            prefix_sums = np.matmul(triangles, values, out=self._running[: len(values)])
            carry[1:][blocks] = prefix_sums[:, -1]
            positions = offsets[low:high] - batch_start * _BLOCK_ROWS
            prefix_sums.reshape(-1, self._width).take(
                positions, axis=0, out=sums[low:high], mode="clip"
            )
        np.add.accumulate(carry, out=carry)
        sums += carry.take(offsets // _BLOCK_ROWS, axis=0)
        return sums[1:] - sums[:-1]


def _pad_to_blocks(values: np.ndarray) -> np.ndarray:
    """Prepend a zero (the initial prefix sum), then zero-pad and reshape into whole blocks."""
    blocks = np.zeros((len(values) // _BLOCK_ROWS + 1, _BLOCK_ROWS), values.dtype)
    blocks.ravel()[1 : len(values) + 1] = values
    return blocks


class HashLookup:
    """Looks up 64-bit hashes in sorted, distinct ``keys``; optimised for when most lookups miss."""

    def __init__(self, keys: np.ndarray) -> None:
        self.keys = keys
        bits = min(len(keys).bit_length() + 6, 24)
        self._shift = 64 - bits
        self._occupied = np.zeros(2**bits, bool)
        self._occupied[keys >> self._shift] = True

    def __reduce__(self):
        """Pickle only the keys. The prefilter is up to 16 times their size and cheap to rebuild."""
        return type(self), (self.keys,)

    def find(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices of the matching hashes and their corresponding indices in ``keys``."""
        candidates = np.flatnonzero(
            self._occupied[(hashes >> self._shift).view(np.int64)]
        )
        key_indices = np.searchsorted(self.keys, hashes[candidates]).clip(
            max=len(self.keys) - 1
        )
        is_match = self.keys[key_indices] == hashes[candidates]
        return candidates[is_match], key_indices[is_match]
