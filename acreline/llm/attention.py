"""Forward and backward passes for a single-layer causal self-attention model that predicts the next token's class.

Inputs are windows of token indices, one per row. The first ``overlap`` positions of a window only provide context.
Each later position predicts the next token by attending to itself and the preceding positions.
"""

import math
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

# Softmax denominators between this value and its reciprocal leave enough float32 range for the gradients.
MAX_SOFTMAX_SUM = 1e15

# Sized so that a chunk of windows and its activations fit in one CPU core's cache.
WINDOWS_PER_CHUNK = 128


@dataclass(frozen=True)
class ModelConfig:
    """Model dimensions. The ``n_inputs`` most frequent tokens have their own embeddings; others share one per class."""

    context: int = 24
    overlap: int = 8
    width: int = 16
    n_classes: int = 64
    n_inputs: int = 4096

    def __post_init__(self):
        if not 0 <= self.overlap < self.context:
            raise ValueError("windows must overlap by less than their length")
        if self.width % 2:
            raise ValueError("the width must be even")

    @property
    def stride(self) -> int:
        return self.context - self.overlap

    @property
    def score_scale(self) -> float:
        """Scale factor for attention scores, which keeps the softmax from saturating early in training."""
        return 1 / math.sqrt(self.width)

    def layout(self) -> dict[str, tuple[int, ...]]:
        projection_shape = self.width, self.width
        return {
            "embedding": (self.n_inputs + self.n_classes, self.width),
            "query": projection_shape,
            "key": projection_shape,
            "value": projection_shape,
            "position_bias": (self.stride, self.context),
            "output": (self.n_classes, self.width),
            "output_bias": (self.n_classes,),
        }


class _PrecomputedWeights(NamedTuple):
    """Arrays derived from the weights once and reused for every chunk of windows."""

    query_key: np.ndarray
    causal_bias: np.ndarray
    output: np.ndarray
    prior: np.ndarray
    weighted_output: np.ndarray


class Attention:
    """Causal self-attention model. All weights are views into ``vector``, so they can be updated and averaged together."""

    def __init__(self, config: ModelConfig, vector: np.ndarray):
        self.shape, self.vector = config, vector
        self.weights = self._views(vector)
        self._distance = np.arange(config.overlap, config.context)[:, None] - np.arange(
            config.context
        )
        self._embedding_pairs = np.arange(self.weights["embedding"].size // 2).reshape(
            -1, config.width // 2
        )

    @classmethod
    def untrained(
        cls, config: ModelConfig, class_priors: np.ndarray, seed: int = 0
    ) -> "Attention":
        """Initialize a model that roughly predicts the class priors, with attention halving per token of distance."""
        n_params = sum(map(math.prod, config.layout().values()))
        model = cls(
            config,
            np.random.default_rng(seed).normal(0, 0.1, n_params).astype(np.float32),
        )
        model.weights["position_bias"][:] = -np.abs(model._distance) * math.log(2)
        model.weights["output_bias"][:] = np.log(class_priors * config.n_classes + 1e-6)
        return model

    def _views(self, vector: np.ndarray) -> dict[str, np.ndarray]:
        views, offset = {}, 0
        for name, dims in self.shape.layout().items():
            views[name] = vector[offset : offset + math.prod(dims)].reshape(dims)
            offset += math.prod(dims)
        return views

    def _derived(self) -> _PrecomputedWeights:
        weights = self.weights
        prior = np.exp(self.weights["output_bias"])
        return _PrecomputedWeights(
            weights["query"] @ weights["key"].T * self.shape.score_scale,
            np.where(self._distance >= 0, weights["position_bias"], -np.inf),
            np.ascontiguousarray(weights["output"].T),
            prior,
            prior[:, None] * weights["output"],
        )

    def _forward(
        self, windows: np.ndarray, derived: _PrecomputedWeights
    ) -> tuple[np.ndarray, np.ndarray, tuple]:
        """Return the exponentiated logits (without output bias), softmax denominators (with it) and activations.

        The key and value projections are linear, so they are applied to each query and each weighted mean rather than
        to every token in the window. Likewise, the weighted sum is normalized instead of each attention weight.
        """
        embeddings = self.weights["embedding"].take(windows, axis=0)
        query_inputs = np.ascontiguousarray(embeddings[:, self.shape.overlap :])
        queries = _project(query_inputs, derived.query_key)
        scores = queries @ embeddings.swapaxes(1, 2)
        scores += derived.causal_bias
        attention, attention_sums = _softmax_terms(
            scores, np.ones(self.shape.context, scores.dtype)
        )
        attended = attention @ embeddings
        normalizer = _expand_like(1 / attention_sums, query_inputs)
        attended *= normalizer
        hidden = _project(attended, self.weights["value"])
        hidden += query_inputs
        exp_logits, exp_sums = _softmax_terms(
            _flatten(hidden) @ derived.output, derived.prior
        )
        return (
            exp_logits,
            exp_sums,
            (
                embeddings,
                query_inputs,
                queries,
                attention,
                normalizer,
                attended,
                hidden,
            ),
        )

    def log_probabilities(self, windows: np.ndarray, labels: np.ndarray) -> np.ndarray:
        """Return the natural log probability of the target class in ``labels`` at each prediction position."""
        derived, ratios = self._derived(), []
        for chunk in _chunk_slices(windows):
            exp_logits, exp_sums, _ = self._forward(windows[chunk], derived)
            ratios.append(
                exp_logits.take(_flat_class_indices(exp_logits, labels[chunk]))
                / exp_sums
            )
        # Avoid log(0) on underflow, which would give the whole document zero probability.
        log_ratios = np.log(np.concatenate(ratios) + np.finfo(self.vector.dtype).tiny)
        return log_ratios.reshape(labels.shape) + self.weights["output_bias"].take(
            labels
        )

    def gradient(
        self, windows: np.ndarray, labels: np.ndarray, loss_mask: np.ndarray
    ) -> np.ndarray:
        """Return the gradient of the mean cross-entropy where ``loss_mask`` is true, laid out like ``vector``."""
        gradient = np.zeros_like(self.vector)
        derived = self._derived()
        grads = self._views(gradient)
        loss_weights = loss_mask * np.float32(1 / np.count_nonzero(loss_mask))
        d_query_key = self.shape.score_scale * sum(
            self._add_gradient(
                windows[chunk],
                labels[chunk].ravel(),
                loss_weights[chunk].ravel(),
                derived,
                grads,
            )
            for chunk in _chunk_slices(windows)
        )
        grads["query"] += d_query_key @ self.weights["key"]
        grads["key"] += d_query_key.T @ self.weights["query"]
        grads["output"] *= derived.prior[:, None]
        grads["output_bias"] *= derived.prior
        return gradient

    def _add_gradient(
        self,
        windows: np.ndarray,
        labels: np.ndarray,
        loss_weights: np.ndarray,
        derived: _PrecomputedWeights,
        grads: dict,
    ) -> np.ndarray:
        """Accumulate one chunk's gradients into ``grads`` and return the gradient of ``query_key``.

        The caller must still multiply the output layer's gradients by the prior.
        """
        exp_logits, exp_sums, activations = self._forward(windows, derived)
        embeddings, query_inputs, queries, attention, normalizer, attended, hidden = (
            activations
        )
        # The logit gradient becomes scale * exp_logits * prior. Both factors are applied to smaller arrays instead.
        exp_logits.ravel()[
            _flat_class_indices(exp_logits, labels)
        ] -= exp_sums / derived.prior.take(labels)
        scale = loss_weights / exp_sums
        grads["output_bias"] += scale @ exp_logits
        scale = _expand_like(scale, hidden)
        hidden *= scale
        grads["output"] += exp_logits.T @ _flatten(hidden)
        d_hidden = (exp_logits @ derived.weighted_output).reshape(hidden.shape)
        d_hidden *= scale
        grads["value"] += _flatten(attended).T @ _flatten(d_hidden)

        d_weighted_sum = _project(d_hidden, self.weights["value"].T)
        d_weighted_sum *= normalizer
        attended *= d_weighted_sum
        d_scores = d_weighted_sum @ embeddings.swapaxes(1, 2)
        d_scores -= _expand_like(_row_sums(attended), d_scores)
        d_scores *= attention
        grads["position_bias"] += d_scores.sum(axis=0)
        d_queries = d_scores @ embeddings

        d_embeddings = attention.swapaxes(1, 2) @ d_weighted_sum
        d_embeddings += d_scores.swapaxes(1, 2) @ queries
        d_hidden += _project(d_queries, derived.query_key.T)
        d_embeddings[:, self.shape.overlap :] += d_hidden
        # Scatter-add has per-element overhead, so view each pair of floats as one complex number.
        target, updates = (
            grad.ravel().view(f"c{2 * grad.itemsize}")
            for grad in (grads["embedding"], d_embeddings)
        )
        np.add.at(target, self._embedding_pairs.take(windows, axis=0).ravel(), updates)
        return _flatten(query_inputs).T @ _flatten(d_queries)


def _chunk_slices(windows: np.ndarray) -> list[slice]:
    return [
        slice(start, start + WINDOWS_PER_CHUNK)
        for start in range(0, len(windows), WINDOWS_PER_CHUNK)
    ]


def _flatten(tensor: np.ndarray) -> np.ndarray:
    return tensor.reshape(-1, tensor.shape[-1])


def _project(tensor: np.ndarray, matrix: np.ndarray) -> np.ndarray:
    return (_flatten(tensor) @ np.ascontiguousarray(matrix)).reshape(
        *tensor.shape[:-1], -1
    )


def _row_sums(tensor: np.ndarray) -> np.ndarray:
    """Sum each row via a dot product with ones, which is several times faster than ``sum`` for many short rows."""
    return _flatten(tensor) @ np.ones(tensor.shape[-1], tensor.dtype)


def _expand_like(row_values: np.ndarray, tensor: np.ndarray) -> np.ndarray:
    """Repeat one value per row to match the shape of ``tensor``, which is faster than broadcasting along short rows."""
    return row_values.repeat(tensor.shape[-1]).reshape(tensor.shape)


def _softmax_terms(
    logits: np.ndarray, prior: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the exponentiated logits, up to a per-row factor, and their row sums weighted by ``prior``.

    Subtracting the row maximum leaves the softmax unchanged but costs more than the exponentials, so it is done only
    for rows at risk of overflow or underflow.
    """
    with np.errstate(over="ignore", invalid="ignore"):
        exp_logits = np.exp(logits)
        exp_sums = _flatten(exp_logits) @ prior
    unstable_rows = np.flatnonzero(
        ~((exp_sums > 1 / MAX_SOFTMAX_SUM) & (exp_sums < MAX_SOFTMAX_SUM))
    )
    if len(unstable_rows):
        unstable_logits = _flatten(logits)[unstable_rows]
        exp_shifted = np.exp(
            unstable_logits - unstable_logits.max(axis=1, keepdims=True)
        )
        _flatten(exp_logits)[unstable_rows], exp_sums[unstable_rows] = (
            exp_shifted,
            exp_shifted @ prior,
        )
    return exp_logits, exp_sums


def _flat_class_indices(exp_logits: np.ndarray, labels: np.ndarray) -> np.ndarray:
    return np.arange(0, exp_logits.size, exp_logits.shape[1]) + labels.ravel()
