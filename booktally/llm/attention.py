"""A causal self-attention network over subword ids, with backpropagation, in NumPy.

Token and position embeddings pass through one masked attention layer with a residual connection and
one ReLU layer. The output is factorized by frequency class (Mikolov et al., 2011): the network
predicts the next subword's class and, from the same hidden state, the subword within that class.
Probabilities sum to 1 over the whole vocabulary at a small fraction of the cost of a full softmax.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from booktally.llm.arrays import (
    SegmentSummer,
    lengths_to_offsets,
    lengths_to_segment_ids,
)
from booktally.llm.attention_layers import ClassPredictor, MaskedAttention
from booktally.llm.subword_tree import SubwordTree
from booktally.llm.training import count_parameters, get_parameter_views

# Batches are processed in micro-batches of about this many tokens, which fit in the CPU cache.
_BATCH_TOKENS = 1024


@dataclass(frozen=True)
class NetworkConfig:
    """Hyperparameters for the network architecture.

    Each window has ``context`` tokens. When scoring, windows advance by ``stride`` tokens, so each
    token sees at least ``context - stride`` preceding tokens. By default, every subword in the
    corpus has its own embedding. If ``own_embeddings`` is set, only that many of the most frequent
    subwords do, and the rest share their class embedding.
    """

    width: int = 16
    hidden: int = 32
    context: int = 16
    stride: int = 12
    classes: int = 96
    own_embeddings: int | None = None


class ContextWindows(NamedTuple):
    """Sliding windows over concatenated documents, with their start offsets and scored ranges."""

    documents: np.ndarray
    starts: np.ndarray
    first_scored: np.ndarray
    ends: np.ndarray

    @classmethod
    def over(cls, doc_offsets: np.ndarray, context: int, stride: int) -> ContextWindows:
        """Build windows that score every token exactly once and never span two documents."""
        counts = 1 - (-(np.diff(doc_offsets) - context).clip(min=0) // stride)
        doc_ids = lengths_to_segment_ids(counts)
        index_in_doc = np.arange(len(doc_ids)) - lengths_to_offsets(counts)[doc_ids]
        starts = doc_offsets[doc_ids] + index_in_doc * stride
        first_scored = starts + np.where(index_in_doc == 0, 0, context - stride)
        return cls(doc_ids, starts, first_scored, doc_offsets[doc_ids + 1])

    def batch(self, ids: np.ndarray, indices, context: int) -> tuple[np.ndarray, ...]:
        """Return the inputs, targets and loss mask, with one row per selected window.

        Every document ends with the same id, which doubles as the next document's first input.
        """
        positions = self.starts[indices, None] + np.arange(context)
        mask = (positions >= self.first_scored[indices, None]) & (
            positions < self.ends[indices, None]
        )
        inputs = ids.take(positions - 1, mode="wrap")
        targets = ids.take(positions, mode="clip")
        return inputs.astype(np.intp), targets.astype(np.intp), mask


class AttentionNetwork:
    """An attention network, initialized untrained from the corpus token frequencies ``counts``."""

    def __init__(self, counts: np.ndarray, config: NetworkConfig) -> None:
        if not 0 < config.stride <= config.context:
            raise ValueError("The stride must be from 1 to the context length.")
        self.architecture = config
        smoothed = counts + 0.01
        probs = smoothed / smoothed.sum()
        by_frequency = np.argsort(-probs, kind="stable")
        ranks = np.argsort(by_frequency)
        mass_before = (np.cumsum(probs[by_frequency]) - probs[by_frequency])[ranks]
        buckets = (mass_before * config.classes).astype(int)
        class_ids = np.unique(buckets, return_inverse=True)[1]
        class_probs = np.bincount(class_ids, probs)
        num_seen = int(np.count_nonzero(counts))
        self._tree = SubwordTree(
            by_frequency, probs[by_frequency], class_ids[by_frequency], num_seen
        )
        num_unshared = (
            num_seen if config.own_embeddings is None else config.own_embeddings
        )
        index_dtype = np.min_scalar_type(num_unshared + config.classes)
        self._classes = class_ids.astype(index_dtype)
        self._embedding_rows = np.where(
            ranks < num_unshared, ranks, num_unshared + class_ids
        ).astype(index_dtype)

        width = config.width
        hidden = config.hidden
        num_classes = len(class_probs)
        self._layer_shapes = {
            "positions": (config.context, width),
            # With one head of full width, only the product of the query and key matrices matters.
            "query_key": (width, width),
            "value": (width, width),
            "hidden": (width, hidden),
            "hidden_bias": (hidden,),
            "output": (hidden, num_classes),
            "output_bias": (num_classes,),
        }
        table_shapes = {
            "tokens": (num_unshared + num_classes, width),
            "forks": (self._tree.weight_rows, hidden),
        }
        self._shapes = self._layer_shapes | table_shapes
        self._windows_at_once = max(_BATCH_TOKENS // config.context, 1)
        self._layers: dict[tuple, tuple[MaskedAttention, ClassPredictor]] = {}
        self._sums: dict[tuple, SegmentSummer] = {}
        rng = np.random.default_rng(0)
        self.parameters = rng.normal(0, 0.2, count_parameters(self._shapes)).astype(
            np.float32
        )
        weights = get_parameter_views(self.parameters, self._shapes)
        weights["output"][:], weights["forks"][:] = 0, 0
        weights["output_bias"][:] = np.log2(class_probs * num_classes)

    def __getstate__(self) -> dict:
        """Exclude cached layers, whose buffers share memory in ways that pickling would break."""
        return vars(self) | {"_layers": {}, "_sums": {}}

    def layers_and_tables(self) -> tuple[np.ndarray, dict[str, np.ndarray]]:
        """Return views of the dense layer parameters and the sparsely accessed lookup tables."""
        weights = get_parameter_views(self.parameters, self._shapes)
        tables = {
            name: view
            for name, view in weights.items()
            if name not in self._layer_shapes
        }
        return self.parameters[: count_parameters(self._layer_shapes)], tables

    def log_probabilities(
        self, inputs: np.ndarray, targets: np.ndarray, prefix_len: int = 0
    ) -> np.ndarray:
        """Return each target's natural log probability, given the inputs up to its position.

        The first ``prefix_len`` positions of each window are context only and are not scored.
        """
        (attention, predictor), targets = (
            self._loaded_layers(prefix_len),
            targets[:, prefix_len:],
        )
        node_weights = get_parameter_views(self.parameters, self._shapes)["forks"]
        class_probs = []
        logits = []
        rows, classes, paths = self._rows_classes_and_paths(inputs, targets)
        for i, batch_classes in enumerate(classes):
            class_probs.append(
                predictor.chances(attention.forward(rows[i]), batch_classes.ravel())
            )
            batch_paths = paths.part(i, batch_classes.size)
            logits.append(
                batch_paths.logits(
                    node_weights.take(batch_paths.rows, axis=0, mode="clip"),
                    predictor.hidden,
                )
            )
        log_probs = np.log(np.concatenate(class_probs)) + paths.log_chances(
            np.concatenate(logits)
        )
        return log_probs[: targets.size].reshape(targets.shape)

    def gradient(
        self, inputs: np.ndarray, targets: np.ndarray, mask: np.ndarray
    ) -> np.ndarray:
        """Return the gradient of the mean negative log-likelihood where ``mask`` is true."""
        layer_grad, table_grads = self.sparse_gradient(inputs, targets, mask)
        gradient = np.pad(layer_grad, (0, len(self.parameters) - len(layer_grad)))
        for name, (rows, values) in table_grads.items():
            get_parameter_views(gradient, self._shapes)[name][rows] = values
        return gradient

    def sparse_gradient(
        self, inputs: np.ndarray, targets: np.ndarray, mask: np.ndarray
    ) -> tuple[np.ndarray, dict[str, tuple[np.ndarray, np.ndarray]]]:
        """Return the dense layer gradient and a sparse ``(rows, values)`` gradient per table."""
        attention, predictor = self._loaded_layers(0)
        layer_params, tables = self.layers_and_tables()
        summers = {name: self._run_sums(table) for name, table in tables.items()}
        gradient = np.zeros_like(layer_params)
        d_logits = []
        grads = get_parameter_views(gradient, self._layer_shapes)
        rows, classes, paths = self._rows_classes_and_paths(inputs, targets)
        loss_weights = self._in_parts(mask, gradient.dtype) / int(
            np.count_nonzero(mask)
        )
        d_x = np.empty((*rows.shape, self.architecture.width), gradient.dtype)
        hidden = np.empty(
            (len(rows), rows[0].size, self.architecture.hidden), gradient.dtype
        )
        for i in range(len(rows)):
            vectors = attention.forward(rows[i])
            batch_weights = loss_weights[i].ravel()
            normalizers = predictor.forward(vectors)
            hidden[i], batch_paths = predictor.hidden, paths.part(i, len(vectors))
            logits = batch_paths.logits(
                summers["forks"].gather(tables["forks"], batch_paths.rows),
                predictor.hidden,
            )
            d_logits.append(batch_paths.gradient(logits, batch_weights))
            d_within_class = summers["forks"].of_gathered(
                d_logits[-1], batch_paths.bounds
            )
            predictor.backward(
                vectors,
                normalizers,
                classes[i].ravel(),
                batch_weights,
                d_within_class,
                grads,
            )
            d_x[i] = attention.backward(grads)
        predictor.finish(grads)
        grads["positions"][:] = d_x.sum(axis=(0, 1))
        node_grad_args = paths.rows, hidden, paths.owners, np.concatenate(d_logits)
        return gradient, {
            "tokens": _sum_by_row(summers["tokens"], rows.ravel(), d_x),
            "forks": _sum_by_row(summers["forks"], *node_grad_args),
        }

    def _run_sums(self, table: np.ndarray) -> SegmentSummer:
        key = table.shape[1], table.dtype
        if key not in self._sums:
            self._sums[key] = SegmentSummer(*key)
        return self._sums[key]

    def _loaded_layers(self, prefix_len: int) -> tuple[MaskedAttention, ClassPredictor]:
        weights = get_parameter_views(self.parameters, self._shapes)
        key = (prefix_len, self.parameters.dtype)
        if key not in self._layers:
            num_windows = self._windows_at_once
            output_len = self.architecture.context - prefix_len
            attention = MaskedAttention(weights, num_windows, prefix_len)
            self._layers[key] = attention, ClassPredictor(
                weights, num_windows * output_len
            )
        for layer in self._layers[key]:
            layer.load(weights)
        return self._layers[key]

    def _rows_classes_and_paths(self, inputs: np.ndarray, targets: np.ndarray) -> tuple:
        """Return micro-batched input embedding rows and target classes, plus target tree paths."""
        arrays = self._embedding_rows.take(inputs), self._classes.take(targets), targets
        rows, classes, ids = (self._in_parts(windows, np.intp) for windows in arrays)
        return rows, classes, self._tree.paths(ids.ravel())

    def _in_parts(self, windows: np.ndarray, dtype) -> np.ndarray:
        """Split the windows into fixed-size micro-batches, zero-padding the last one."""
        num_windows, seq_len = windows.shape
        padded = np.zeros(
            (num_windows + -num_windows % self._windows_at_once, seq_len), dtype
        )
        padded[:num_windows] = windows
        return padded.reshape(-1, self._windows_at_once, seq_len)


def _sum_by_row(
    summer: SegmentSummer,
    rows: np.ndarray,
    vectors: np.ndarray,
    token_indices: np.ndarray | None = None,
    weights: np.ndarray | None = None,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct row indices and the weighted sum of token vectors for each.

    If ``token_indices`` and ``weights`` are omitted, ``rows`` has one entry per vector.
    """
    order = np.argsort(
        rows.astype(np.min_scalar_type(rows.max(initial=0))), kind="stable"
    )
    padded_rows = np.concatenate([[-1], rows.take(order), [-2]])
    offsets = np.flatnonzero(padded_rows[1:] != padded_rows[:-1])
    token_vectors = vectors.reshape(-1, vectors.shape[-1])
    terms = (
        (order, None)
        if token_indices is None
        else (token_indices.take(order), weights.take(order))
    )
    totals = summer.of(token_vectors, *terms, offsets)
    return padded_rows.take(offsets[1:]), totals
