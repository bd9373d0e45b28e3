"""Forward and backward passes for the attention network's two layers, with a fixed batch size.

At this model width, memory access costs more than arithmetic. Each layer therefore preallocates
buffers small enough to stay in the CPU cache, and every operation writes into one of them. Returned
arrays are valid only until the layer's next call, and layers are not thread-safe.

Scores are in base 2 because ``exp2`` is the fastest exponential to compute.
"""

from __future__ import annotations

import math
from functools import partial

import numpy as np

from booktally.llm.arrays import CACHE_LINE, aligned_zeros

Weights = dict[str, np.ndarray]

_NATS_PER_BIT = math.log(2)
# Clip scores to this magnitude so their exponentials stay well within float32 range.
_SCORE_LIMIT = 30.0
# BLAS multiplies blocks of up to this many tokens without first copying them.
_BLOCK_TOKENS = 256


class MaskedAttention:
    """Embedding lookup followed by single-head causal self-attention.

    The first ``prefix_len`` positions of each window are context only and produce no output.
    """

    def __init__(self, weights: Weights, num_windows: int, prefix_len: int) -> None:
        zeros = partial(aligned_zeros, dtype=weights["positions"].dtype)
        context, width = weights["positions"].shape
        output_len = context - prefix_len
        self._skipped = prefix_len
        self._x = zeros((num_windows, context, width))
        self._keys = zeros((num_windows, width, context))
        self._asking = (
            zeros((num_windows, output_len, width)) if prefix_len else self._x
        )
        self._queries, self._attended, self._output = zeros(
            (3, num_windows, output_len, width)
        )
        self._attention, self._d_affinity, self._sums = zeros(
            (3, num_windows, output_len, context)
        )
        self._visible = zeros((num_windows, output_len, context))
        self._ones = zeros((context, context))
        self._visible[:], self._ones[:] = np.tri(context)[prefix_len:], 1
        self._positions = zeros(self._x.shape)
        self._matrices = zeros((4, width, width))
        self._query_key, self._value, self._from_queries, self._from_value = (
            self._matrices
        )

    def load(self, weights: Weights) -> None:
        """Load the weights to use in subsequent passes."""
        query_key = weights["query_key"]
        value = weights["value"]
        self._embeddings, self._positions[:] = weights["tokens"], weights["positions"]
        self._matrices[:] = query_key, value, query_key.T, value.T

    def forward(self, rows: np.ndarray) -> np.ndarray:
        """Return one output vector per position, given windows of embedding row indices."""
        x = self._x
        query_inputs = self._asking
        attention = self._attention
        self._embeddings.take(rows, axis=0, out=x, mode="clip")
        x += self._positions
        self._keys[:] = x.mT
        if self._skipped:
            query_inputs[:] = x[:, self._skipped :]
        np.matmul(
            _flatten_tokens(query_inputs),
            self._query_key,
            out=_flatten_tokens(self._queries),
        )
        _exp2_inplace(np.matmul(self._queries, self._keys, out=attention))
        attention *= self._visible
        attention /= self._row_sums(attention)
        np.matmul(attention, x, out=self._attended)
        output = np.matmul(
            _flatten_tokens(self._attended),
            self._value,
            out=_flatten_tokens(self._output),
        )
        self._output += query_inputs
        return output

    def backward(self, grads: Weights) -> np.ndarray:
        """Accumulate weight gradients in ``grads`` and return the gradient of the embedded tokens.

        The output of ``forward`` must have been overwritten with its gradient, and ``prefix_len``
        must be 0.
        """
        x = self._x
        d_x = self._output
        attention = self._attention
        d_scores = self._d_affinity
        grads["value"] += _flatten_tokens(self._attended).T @ _flatten_tokens(d_x)
        d_attended = self._attended
        scratch = self._keys.reshape(x.shape)
        np.matmul(
            _flatten_tokens(d_x), self._from_value, out=_flatten_tokens(d_attended)
        )
        np.matmul(d_attended, self._keys, out=d_scores)
        d_x += np.matmul(attention.mT, d_attended, out=scratch)
        d_scores *= attention
        attention *= self._row_sums(d_scores)
        d_scores -= attention
        d_scores *= _NATS_PER_BIT
        d_x += np.matmul(d_scores.mT, self._queries, out=scratch)
        d_queries = _flatten_tokens(np.matmul(d_scores, x, out=self._queries))
        grads["query_key"] += _flatten_tokens(x).T @ d_queries
        np.matmul(d_queries, self._from_queries, out=_flatten_tokens(scratch))
        d_x += scratch
        return d_x

    def _row_sums(self, values: np.ndarray) -> np.ndarray:
        """Repeat each row's sum across the row. Faster than sum and broadcasting on short rows."""
        np.matmul(_flatten_tokens(values), self._ones, out=_flatten_tokens(self._sums))
        return self._sums


class ClassPredictor:
    """A ReLU layer followed by a softmax over the class of the next subword.

    Each class bias is applied as a multiplicative prior instead of being added per token, so a
    probability is ``odds * prior / normalizer``. Rows are padded to whole cache lines with classes
    whose prior is 0.
    """

    def __init__(self, weights: Weights, tokens: int) -> None:
        dtype = weights["hidden"].dtype
        width = len(weights["hidden"])
        zeros, (units, self._classes) = (
            partial(aligned_zeros, dtype=dtype),
            weights["output"].shape,
        )
        padded_classes = self._classes + -self._classes % (CACHE_LINE // dtype.itemsize)
        self._to_hidden = zeros((width, units))
        self._from_hidden = zeros((units, width))
        self._to_scores = zeros((units, padded_classes))
        self._from_scores = zeros((padded_classes, units))
        self._hidden, self._biases, self._zeros, self._gates = zeros((4, tokens, units))
        self._odds = zeros((tokens, padded_classes))
        self._priors = zeros((padded_classes,))
        self._ones = np.ones(tokens, dtype)
        self._row_starts = np.arange(tokens) * padded_classes
        block_size = math.gcd(tokens, _BLOCK_TOKENS)
        self._hidden_blocks = self._hidden.reshape(-1, block_size, units)
        self._odds_blocks = self._odds.reshape(-1, block_size, padded_classes)
        self._d_scores = zeros((tokens // block_size, units, padded_classes))
        self._d_priors = zeros((padded_classes,))

    def load(self, weights: Weights) -> None:
        """Load the weights to use in subsequent passes."""
        output = weights["output"]
        unpadded = slice(self._classes)
        self._biases[:] = weights["hidden_bias"]
        self._priors[unpadded] = np.exp2(weights["output_bias"])
        self._to_hidden[:], self._from_hidden[:] = (
            weights["hidden"],
            weights["hidden"].T,
        )
        self._to_scores[:, unpadded], self._from_scores[unpadded] = (
            output,
            (output * self._priors[unpadded]).T,
        )

    @property
    def hidden(self) -> np.ndarray:
        """The ReLU activations from the most recent forward pass."""
        return self._hidden

    def chances(self, vectors: np.ndarray, classes: np.ndarray) -> np.ndarray:
        """Return the predicted probability of each vector's target class."""
        normalizers = self.forward(vectors)
        return (
            self._odds.take(self._row_starts + classes)
            * self._priors.take(classes)
            / normalizers
        )

    def backward(
        self,
        vectors: np.ndarray,
        normalizers: np.ndarray,
        classes: np.ndarray,
        loss_weights: np.ndarray,
        d_within_class: np.ndarray,
        grads: Weights,
    ) -> None:
        """Overwrite ``vectors`` with their gradient, for a per-token loss of ``-weight * ln(p)``.

        Call this after ``forward``. ``d_within_class`` is the within-class prediction's
        contribution to the gradient of ``hidden``. ``grads`` is complete only after ``finish``.
        """
        hidden = self._hidden
        scale_matrix = self._gates
        relu_mask = self._hidden > 0
        # The score gradient is odds * priors * scales; apply the factors to the smaller operands.
        self._odds.ravel()[
            self._row_starts + classes
        ] -= normalizers / self._priors.take(classes)
        scales = loss_weights * _NATS_PER_BIT / normalizers
        scale_matrix[:] = scales[:, None]
        hidden *= scale_matrix
        self._d_priors += scales @ self._odds
        self._d_scores += self._hidden_blocks.mT @ self._odds_blocks

        d_hidden = hidden
        np.matmul(self._odds_blocks, self._from_scores, out=self._hidden_blocks)
        d_hidden *= scale_matrix
        d_hidden += d_within_class
        d_hidden *= relu_mask
        grads["hidden"] += vectors.T @ d_hidden
        grads["hidden_bias"] += self._ones @ d_hidden
        np.matmul(d_hidden, self._from_hidden, out=vectors)

    def finish(self, grads: Weights) -> None:
        """Flush the softmax gradients into ``grads``, applying the priors ``backward`` deferred."""
        grads["output"] += (self._d_scores.sum(axis=0) * self._priors)[
            :, : self._classes
        ]
        grads["output_bias"] += (self._d_priors * self._priors)[: self._classes]
        self._d_scores[:], self._d_priors[:] = 0, 0

    def forward(self, vectors: np.ndarray) -> np.ndarray:
        """Compute the hidden activations and class odds, and return the softmax normalizers."""
        np.matmul(vectors, self._to_hidden, out=self._hidden)
        self._hidden += self._biases
        np.maximum(self._hidden, self._zeros, out=self._hidden)
        np.matmul(self._hidden_blocks, self._to_scores, out=self._odds_blocks)
        return _exp2_inplace(self._odds) @ self._priors


def _exp2_inplace(scores: np.ndarray) -> np.ndarray:
    # Scores rarely exceed the limit, and checking the min and max is much faster than clipping.
    if scores.min() < -_SCORE_LIMIT or scores.max() > _SCORE_LIMIT:
        scores.clip(-_SCORE_LIMIT, _SCORE_LIMIT, out=scores)
    return np.exp2(scores, out=scores)


def _flatten_tokens(values: np.ndarray) -> np.ndarray:
    return values.reshape(-1, values.shape[-1])
