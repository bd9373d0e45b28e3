"""Exact top-k search over sparse vectors, using a block-max inverted index.

Each term's posting list is split into segments at entry ids that are multiples of the block size,
and each segment stores its maximum weight (Ding and Suel, 2011). Summed over a query's terms, these
maxima give an upper bound on the score of any entry in the block. The block with the highest bound
is scored first, followed by only those whose bound reaches its k-th best score (Mallia, Suel and
Tonellotto, 2024).

Queries are as long as documents, and nearly all of their cost comes from the posting lists of the
most common terms. Those lists are stored densely, without entry ids, so that one matrix
multiplication scores a block for many queries.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from booktally.llm.arrays import lengths_to_offsets, lengths_to_segment_ids

# Compare scores at this precision so that floating-point summation order doesn't affect ties.
_DECIMALS = 12
_TOLERANCE = 2 * 10.0**-_DECIMALS
# A term is common if it occurs in more than this fraction of the entries.
_COMMON_TERM_FRACTION = 1 / 16
_SCORE_BATCH_SIZE = 2**19
# Process posting segments in batches that fit in the CPU cache, regardless of query length.
_PIECE_BATCH_SIZE = 2**12


class SparseVectors(NamedTuple):
    """Sparse vectors in CSR format.

    The distinct terms and positive weights of vector ``i`` are at ``bounds[i]:bounds[i + 1]``.
    """

    bounds: np.ndarray
    terms: np.ndarray
    weights: np.ndarray

    @property
    def size(self) -> int:
        """The number of vectors."""
        return len(self.bounds) - 1

    def owners(self) -> np.ndarray:
        """Return the vector index for each stored term and weight."""
        return lengths_to_segment_ids(np.diff(self.bounds))

    def part(self, start: int, count: int) -> SparseVectors:
        """Return up to ``count`` consecutive vectors, beginning at ``start``."""
        offsets = self.bounds[start : start + count + 1]
        span = slice(offsets[0], offsets[-1])
        return SparseVectors(offsets - offsets[0], self.terms[span], self.weights[span])


class BlockMaxIndex:
    """An inverted index over vectors with term ids below ``vocab_size``.

    Place similar vectors next to each other for more effective pruning.
    """

    def __init__(
        self, vectors: SparseVectors, vocab_size: int, block_size: int = 256
    ) -> None:
        entries = vectors.owners()
        terms = vectors.terms
        weights = vectors.weights
        self._shape = max(-(-vectors.size // block_size), 1), block_size
        is_common = np.bincount(
            terms, minlength=vocab_size
        ) > _COMMON_TERM_FRACTION * np.prod(self._shape)
        self._common_rows = np.where(is_common, np.cumsum(is_common) - 1, -1).astype(
            np.int32
        )
        common_mask = is_common[terms]
        blocks, positions = np.divmod(entries[common_mask], block_size)
        self._common = np.zeros((self._shape[0], is_common.sum(), block_size))
        self._common[blocks, self._common_rows[terms[common_mask]], positions] = (
            weights[common_mask]
        )
        self._common_maxima = self._common.max(axis=2).T

        order = np.flatnonzero(~common_mask)[
            np.argsort(terms[~common_mask], kind="stable")
        ]
        self._entries = entries[order].astype(np.int32)
        self._weights = weights[order]
        terms = terms[order]
        blocks = self._entries // block_size
        segment_starts = np.flatnonzero(
            np.diff(terms, prepend=-1) | np.diff(blocks, prepend=-1)
        )
        self._piece_bounds = np.append(segment_starts, len(terms))
        self._piece_blocks = blocks[segment_starts]
        self._piece_maxima = np.maximum.reduceat(self._weights, segment_starts)
        self._term_pieces = lengths_to_offsets(
            np.bincount(terms[segment_starts], minlength=vocab_size)
        )

    def search(self, queries: SparseVectors, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the top ``k`` entries by inner product and their scores, with one row per query.

        Results are sorted by descending score, with ties broken by the lower entry id. If fewer
        than ``k`` entries share a term with the query, its row is padded with entry -1 and score 0.
        """
        top_entries = np.full((queries.size, k), -1)
        top_scores = np.zeros((queries.size, k))
        batch_size = max(
            _SCORE_BATCH_SIZE // max(np.prod(self._shape), len(self._common_maxima)), 1
        )
        for start in range(0, queries.size, batch_size):
            scores = self._contending_scores(queries.part(start, batch_size), k)
            query_ids, candidates = np.nonzero(scores > _top_k_thresholds(scores, k))
            rounded = scores[query_ids, candidates].round(_DECIMALS)
            order = np.lexsort((-rounded, query_ids))
            ranks = np.arange(len(order)) - np.searchsorted(query_ids, query_ids)
            in_top_k = ranks < k
            indices = start + query_ids[in_top_k], ranks[in_top_k]
            top_entries[indices], top_scores[indices] = (
                candidates[order[in_top_k]],
                rounded[order[in_top_k]],
            )
        return top_entries, top_scores

    def _contending_scores(self, queries: SparseVectors, k: int) -> np.ndarray:
        """Return query-entry inner products, leaving 0 in blocks pruned by their upper bounds."""
        query_ids = queries.owners()
        rows = self._common_rows.take(queries.terms)
        dense_queries = np.zeros((queries.size, len(self._common_maxima)))
        dense_queries[query_ids[rows >= 0], rows[rows >= 0]] = queries.weights[
            rows >= 0
        ]
        segments, term_indices = _expand_segments(self._term_pieces, queries.terms)
        segment_queries = query_ids.take(term_indices)
        query_weights = queries.weights.take(term_indices)
        query_block_ids = segment_queries * self._shape[0] + self._piece_blocks.take(
            segments
        )
        upper_bounds = dense_queries @ self._common_maxima
        np.add.at(
            upper_bounds.reshape(-1),
            query_block_ids,
            query_weights * self._piece_maxima.take(segments),
        )
        scores = np.zeros((queries.size, *self._shape))

        def score_blocks(block_mask: np.ndarray) -> None:
            for block in np.flatnonzero(block_mask.any(axis=0)):
                active_queries = np.flatnonzero(block_mask[:, block])
                scores[active_queries, block] = (
                    dense_queries[active_queries] @ self._common[block]
                )
            pending = np.flatnonzero(block_mask.take(query_block_ids))
            for start in range(0, len(pending), _PIECE_BATCH_SIZE):
                batch = pending[start : start + _PIECE_BATCH_SIZE]
                postings, batch_indices = _expand_segments(
                    self._piece_bounds, segments.take(batch)
                )
                flat_indices = (segment_queries.take(batch) * scores[0].size).take(
                    batch_indices
                )
                flat_indices += self._entries.take(postings)
                products = query_weights.take(batch).take(batch_indices)
                products *= self._weights.take(postings)
                np.add.at(scores.reshape(-1), flat_indices, products)

        best_blocks = upper_bounds.argmax(axis=1)
        is_best = best_blocks[:, None] == np.arange(self._shape[0])
        score_blocks(is_best)
        score_blocks(~is_best & (upper_bounds > _top_k_thresholds(scores[is_best], k)))
        return scores.reshape(queries.size, -1)


def _expand_segments(
    offsets: np.ndarray, segments: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return all positions covered by ``segments``, and each position's index into ``segments``."""
    starts = offsets.take(segments)
    lengths = offsets[1:].take(segments) - starts
    segment_indices = lengths_to_segment_ids(lengths)
    positions = (starts - lengths_to_offsets(lengths)[:-1]).take(segment_indices)
    positions += np.arange(len(positions))
    return positions, segment_indices


def _top_k_thresholds(scores: np.ndarray, k: int) -> np.ndarray:
    """Return the per-row threshold a score must exceed to be positive and in the top ``k``."""
    if scores.shape[1] < k:
        return np.zeros((len(scores), 1))
    return (np.partition(scores, -k)[:, -k, None] - _TOLERANCE).clip(min=0)
