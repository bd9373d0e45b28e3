"""A pairwise conditional random field on an arbitrary graph, with loopy belief propagation."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from booktally.llm.training import count_parameters, get_parameter_views

_CONVERGENCE_TOLERANCE = 1e-3
# Shrink a message's step size whenever its update changes sign, to prevent endless oscillation.
_DAMPING = 0.9
_MESSAGE_BATCH_SIZE = 2**15


class Graph(NamedTuple):
    """A graph with a row of feature indices per node and typed edges from ``tails`` to ``heads``.

    On a ``one_way`` edge, messages pass only from the tail to the head.
    """

    features: np.ndarray
    tails: np.ndarray
    heads: np.ndarray
    edge_types: np.ndarray
    one_way: np.ndarray | bool = False


class SkipChainCRF:
    """A CRF with a unary weight per feature and label, and a pairwise weight matrix per edge type.

    All edges of a type share one matrix, regardless of the distance between their endpoints.
    """

    def __init__(self, num_features: int, num_edge_types: int, labels: int) -> None:
        self._shapes = {
            "nodes": (num_features, labels),
            "edges": (num_edge_types, labels, labels),
        }
        self.parameters = np.zeros(count_parameters(self._shapes))

    def marginals(self, graph: Graph) -> np.ndarray:
        """Return each node's label probabilities; exact if there are no cycles or one-way edges."""
        return _softmax(
            _BeliefPropagation(
                graph, get_parameter_views(self.parameters, self._shapes)
            ).beliefs
        )

    def gradient(self, graph: Graph, labels: np.ndarray) -> np.ndarray:
        """Return the negative log-likelihood gradient: expected minus observed counts."""
        inference = _BeliefPropagation(
            graph, get_parameter_views(self.parameters, self._shapes)
        )
        gradient = np.zeros_like(self.parameters)
        node_grads = _softmax(inference.beliefs)
        grad_views = get_parameter_views(gradient, self._shapes)
        node_grads[np.arange(len(labels)), labels] -= 1
        for feature_ids in graph.features.T:
            np.add.at(grad_views["nodes"], feature_ids, node_grads)
        for edge_ids in _iter_chunks(np.arange(len(graph.tails))):
            np.add.at(
                grad_views["edges"],
                graph.edge_types[edge_ids],
                inference.pair_marginals(edge_ids),
            )
        np.add.at(
            grad_views["edges"],
            (graph.edge_types, labels[graph.tails], labels[graph.heads]),
            -1,
        )
        return gradient


class _BeliefPropagation:
    """The converged messages of a graph and its nodes' ``beliefs``, in log space.

    A message is recomputed only when it or its inputs have changed, so disconnected components do
    not affect each other. Each message needs only a few values per label in memory, and pairwise
    label matrices are built in batches of bounded size.
    """

    def __init__(self, graph: Graph, weights: dict[str, np.ndarray]) -> None:
        self.beliefs = sum(
            weights["nodes"][feature_ids] for feature_ids in graph.features.T
        )
        self._tables = np.exp(np.concatenate([weights["edges"], weights["edges"].mT]))
        # Layout: forward messages, reverse messages, then a zero sentinel for one-way edges.
        num_edges = len(graph.tails)
        two_way_edges = np.flatnonzero(~np.broadcast_to(graph.one_way, num_edges))
        reverse_types = graph.edge_types[two_way_edges] + len(weights["edges"])
        self._senders = np.concatenate(
            [graph.tails, graph.heads[two_way_edges]], dtype=np.int32
        )
        self._receivers = np.concatenate(
            [graph.heads, graph.tails[two_way_edges]], dtype=np.int32
        )
        self._types = np.concatenate([graph.edge_types, reverse_types], dtype=np.int16)
        self._replies = np.concatenate(
            [np.full(num_edges, -1), two_way_edges], dtype=np.int32
        )
        self._replies[two_way_edges] = num_edges + np.arange(len(two_way_edges))
        self._values = np.zeros(
            (len(self._senders) + 1, self.beliefs.shape[1]), np.float32
        )
        self._settle()

    def pair_marginals(self, edge_ids: np.ndarray) -> np.ndarray:
        """Return the joint label probabilities for the endpoints of each given edge."""
        head_probs = _softmax(
            self.beliefs[self._receivers[edge_ids]] - self._values[edge_ids]
        )
        potentials = self._tables[self._types[edge_ids]]
        joint = self._known(edge_ids)[:, :, None] * potentials * head_probs[:, None]
        return joint / joint.sum(axis=(1, 2), keepdims=True)

    def _settle(self) -> None:
        step_sizes = np.ones_like(self._values)
        prev_deltas = np.zeros_like(self._values)
        pending = np.arange(len(self._senders))
        while len(pending):
            batch_deltas = [self._change(batch) for batch in _iter_chunks(pending)]
            node_changed = np.zeros(len(self.beliefs), bool)
            is_pending = np.zeros(len(self._senders), bool)
            for batch, deltas in zip(_iter_chunks(pending), batch_deltas):
                step_sizes[batch] *= np.where(
                    deltas * prev_deltas[batch] < -(_CONVERGENCE_TOLERANCE**2),
                    _DAMPING,
                    1,
                )
                deltas *= step_sizes[batch]
                self._values[batch] += deltas
                np.add.at(self.beliefs, self._receivers[batch], deltas.astype(float))
                is_unconverged = np.abs(deltas).max(axis=1) > _CONVERGENCE_TOLERANCE
                unconverged_ids = batch[is_unconverged]
                prev_deltas[unconverged_ids] = deltas[is_unconverged]
                node_changed[self._receivers[unconverged_ids]] = True
                is_pending[unconverged_ids] = (
                    step_sizes[unconverged_ids].min(axis=1) < 1
                )
            pending = np.flatnonzero(is_pending | node_changed[self._senders])

    def _change(self, message_ids: np.ndarray) -> np.ndarray:
        potentials = self._tables[self._types[message_ids]]
        new_values = np.log(
            np.einsum("ei,eij->ej", self._known(message_ids), potentials)
        )
        return (new_values - new_values[:, :1] - self._values[message_ids]).astype(
            np.float32
        )

    def _known(self, message_ids: np.ndarray) -> np.ndarray:
        """Return each sender's cavity distribution: its belief excluding the receiver's message."""
        reverse_messages = self._values[self._replies[message_ids]]
        return _softmax(self.beliefs[self._senders[message_ids]] - reverse_messages)


def _iter_chunks(message_ids: np.ndarray) -> Iterator[np.ndarray]:
    starts = range(0, len(message_ids), _MESSAGE_BATCH_SIZE)
    return (message_ids[start : start + _MESSAGE_BATCH_SIZE] for start in starts)


def _softmax(scores: np.ndarray) -> np.ndarray:
    exp_scores = np.exp(scores - scores.max(axis=1, keepdims=True))
    return exp_scores / exp_scores.sum(axis=1, keepdims=True)
