"""A hierarchical softmax (Morin and Bengio, 2005) over the subwords of each frequency class.

Each class is recursively bisected by frequency mass down to single subwords. The logit at each
internal node is the prior log odds from corpus counts plus the dot product of the hidden state and
the node's weights. Frequent subwords therefore need few dot products, and the probabilities within
a class sum to 1.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from booktally.llm.arrays import (
    lengths_to_offsets,
    lengths_to_segment_ids,
    concat_ranges,
)


class TreePaths(NamedTuple):
    """Root-to-leaf paths for a batch of targets. The path of target ``i`` starts at ``bounds[i]``.

    Each branch on a path has a target index (``owners``), its node's weight row and prior log odds,
    and a sign of -1 for left or 1 for right.
    """

    bounds: np.ndarray
    owners: np.ndarray
    rows: np.ndarray
    priors: np.ndarray
    signs: np.ndarray

    def part(self, index: int, size: int) -> TreePaths:
        """Return the paths for mini-batch ``index``, where each mini-batch has ``size`` targets."""
        start = index * size
        bounds = self.bounds[start : start + size + 1]
        span = slice(int(bounds[0]), int(bounds[-1]))
        branches = self.rows[span], self.priors[span], self.signs[span]
        return TreePaths(bounds - span.start, self.owners[span] - start, *branches)

    def logits(self, weights: np.ndarray, hidden: np.ndarray) -> np.ndarray:
        """Return the log odds of branching right at each path node, given that node's weights."""
        return (
            np.vecdot(hidden.take(self.owners, axis=0, mode="clip"), weights)
            + self.priors
        )

    def log_chances(self, logits: np.ndarray) -> np.ndarray:
        """Return the natural log probability of each target within its class."""
        margins = self.signs * logits
        log_probs = np.minimum(margins, 0) - np.log1p(np.exp(-np.abs(margins)))
        return np.bincount(self.owners, log_probs, len(self.bounds) - 1)

    def gradient(self, logits: np.ndarray, sample_weights: np.ndarray) -> np.ndarray:
        """Return the gradient of each target's weighted log loss with respect to the logits."""
        return (np.tanh(logits / 2) - self.signs) * sample_weights.take(self.owners) / 2


class SubwordTree:
    """The root-to-leaf path of each subword id.

    ``ids``, ``frequencies`` and ``classes`` must be in descending frequency order. Internal nodes
    that lead to none of the first ``num_seen`` ids have no training data, so they share the last of
    the ``weight_rows``.
    """

    def __init__(
        self,
        ids: np.ndarray,
        frequencies: np.ndarray,
        classes: np.ndarray,
        num_seen: int,
    ) -> None:
        tail_mass = np.append(np.cumsum(frequencies[::-1])[::-1], 0)
        starts = np.flatnonzero(np.diff(classes, prepend=-1))
        ends = np.append(starts[1:], len(ids))
        # A node's id is the rank it splits at. A branch's id is twice that, plus 1 if right.
        priors = np.zeros(len(ids), np.float32)
        is_trainable = np.zeros(len(ids), bool)
        ids_by_level, branches = [], []
        while len(starts):
            starts, ends = starts[ends - starts > 1], ends[ends - starts > 1]
            midpoints = (tail_mass[starts] + tail_mass[ends]) / 2
            splits = np.searchsorted(-tail_mass, -midpoints).clip(starts + 1, ends - 1)
            left = tail_mass[starts] - tail_mass[splits]
            right = tail_mass[splits] - tail_mass[ends]
            priors[splits], is_trainable[splits] = (
                np.log(right / left),
                starts < num_seen,
            )
            ranks = concat_ranges(starts, ends)
            nodes = np.repeat(splits, ends - starts)
            ids_by_level.append(ids[ranks])
            branches.append(2 * nodes + (ranks >= nodes))
            starts = np.append(starts, splits)
            ends = np.append(splits, ends)
        leaf_ids = np.concatenate(ids_by_level)
        branches = np.concatenate(branches)[np.argsort(leaf_ids, kind="stable")]
        self._lengths = np.bincount(leaf_ids, minlength=len(ids))
        self._starts = lengths_to_offsets(self._lengths)
        self.weight_rows = int(is_trainable.sum()) + 1
        rows = np.where(is_trainable, np.cumsum(is_trainable), self.weight_rows) - 1
        # Store each branch's fields contiguously, so reading a path touches only a cache line or two.
        self._turns = np.zeros((len(branches), 4), np.float32)
        self._turns.T[:3] = (
            rows[branches >> 1],
            priors[branches >> 1],
            2 * (branches & 1) - 1,
        )

    def paths(self, targets: np.ndarray) -> TreePaths:
        """Return the root-to-leaf path of each target."""
        lengths = self._lengths.take(targets)
        bounds = lengths_to_offsets(lengths)
        segment_ids = lengths_to_segment_ids(lengths)
        indices = (self._starts.take(targets) - bounds[:-1]).take(
            segment_ids
        ) + np.arange(len(segment_ids))
        rows, priors, signs, _ = self._turns.take(indices, axis=0).T
        return TreePaths(bounds, segment_ids, rows.astype(np.intp), priors, signs)
