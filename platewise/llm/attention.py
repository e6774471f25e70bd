"""Multiple-instance learning with gated attention (Ilse, Tomczak and Welling, 2018).

Labels are per document, but may be determined by only a few passages. Each passage is encoded, a gated network
assigns attention weights to the encodings, and their weighted mean is scored.
"""

from typing import NamedTuple

import numpy as np

from platewise.llm.arrays import offsets_to_segment_ids
from platewise.llm.passages import Bags

_ENCODING_WIDTH = 32
_ATTENTION_WIDTH = 16
_TRAINING_STEPS = 600
_BATCH_SIZE = 128
_LEARNING_RATE = 0.02
_WEIGHT_DECAY = 3e-4


class _ForwardPass(NamedTuple):
    inputs: np.ndarray
    encodings: np.ndarray
    values: np.ndarray
    gates: np.ndarray
    attention: np.ndarray
    pooled: np.ndarray
    scores: np.ndarray


class AttentionNetwork(NamedTuple):
    """The weights of the network. The last row of ``encoder`` and the last entry of ``output`` are biases."""

    encoder: np.ndarray
    value: np.ndarray
    gate: np.ndarray
    relevance: np.ndarray
    output: np.ndarray

    @classmethod
    def untrained(cls, n_features: int, seed: int = 0) -> "AttentionNetwork":
        """Initialize the weights randomly, except for a zeroed output layer, so that every bag scores 0.5."""
        rng = np.random.default_rng(seed)
        attention_shape = _ENCODING_WIDTH, _ATTENTION_WIDTH
        shapes = (
            (n_features + 1, _ENCODING_WIDTH),
            attention_shape,
            attention_shape,
            (_ATTENTION_WIDTH,),
        )
        return cls(
            *(rng.normal(0, shape[0] ** -0.5, shape) for shape in shapes),
            np.zeros(_ENCODING_WIDTH + 1)
        )

    @classmethod
    def fit(cls, bags: Bags, labels: np.ndarray, seed: int = 0) -> "AttentionNetwork":
        """Train on one or more bags by minimizing cross-entropy with Adam. Deterministic for the same bags and seed."""
        network = cls.untrained(bags.features.shape[1], seed)
        rng = np.random.default_rng(seed)
        first_moments, second_moments = (
            [np.zeros_like(weights) for weights in network] for _ in range(2)
        )
        for step in range(1, _TRAINING_STEPS + 1):
            batch_indices = rng.permutation(len(labels))[:_BATCH_SIZE]
            gradients = network.gradients(
                bags.take(batch_indices), labels[batch_indices]
            )
            step_size = (
                _LEARNING_RATE
                * (1 - step / _TRAINING_STEPS)
                * np.sqrt(1 - 0.999**step)
                / (1 - 0.9**step)
            )
            for weights, gradient, first_moment, second_moment in zip(
                network, gradients, first_moments, second_moments
            ):
                gradient += _WEIGHT_DECAY * weights
                first_moment += 0.1 * (gradient - first_moment)
                second_moment += 0.001 * (gradient**2 - second_moment)
                weights -= step_size * first_moment / (np.sqrt(second_moment) + 1e-8)
        return network

    def forward(self, bags: Bags) -> _ForwardPass:
        """Return the activations of every layer, including per-passage ``attention`` and per-bag ``scores``."""
        bag_starts = bags.offsets[:-1]
        bag_ids = offsets_to_segment_ids(bags.offsets)
        inputs = _add_bias_column(bags.features)
        encodings = np.tanh(inputs @ self.encoder)
        values = np.tanh(encodings @ self.value)
        gates = _sigmoid(encodings @ self.gate)
        logits = (values * gates) @ self.relevance
        attention = np.exp(logits - np.maximum.reduceat(logits, bag_starts)[bag_ids])
        attention /= np.add.reduceat(attention, bag_starts)[bag_ids]
        pooled = _add_bias_column(
            np.add.reduceat(attention[:, None] * encodings, bag_starts)
        )
        return _ForwardPass(
            inputs,
            encodings,
            values,
            gates,
            attention,
            pooled,
            _sigmoid(pooled @ self.output),
        )

    def gradients(self, bags: Bags, labels: np.ndarray) -> "AttentionNetwork":
        """Compute the gradient of the mean cross-entropy with respect to each weight array."""
        inputs, encodings, values, gates, attention, pooled, scores = self.forward(bags)
        bag_ids = offsets_to_segment_ids(bags.offsets)
        errors = (scores - labels) / len(labels)
        weighted_errors = errors[bag_ids] * attention
        grad_logits = weighted_errors * (
            (encodings - pooled[bag_ids, :-1]) @ self.output[:-1]
        )
        grad_gated = np.outer(grad_logits, self.relevance)
        grad_value = grad_gated * gates * (1 - values**2)
        grad_gate = grad_gated * values * gates * (1 - gates)
        grad_encodings = (
            np.outer(weighted_errors, self.output[:-1])
            + grad_value @ self.value.T
            + grad_gate @ self.gate.T
        )
        return AttentionNetwork(
            encoder=inputs.T @ (grad_encodings * (1 - encodings**2)),
            value=encodings.T @ grad_value,
            gate=encodings.T @ grad_gate,
            relevance=grad_logits @ (values * gates),
            output=errors @ pooled,
        )


def _add_bias_column(matrix: np.ndarray) -> np.ndarray:
    return np.column_stack([matrix, np.ones(len(matrix))])


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * values)
