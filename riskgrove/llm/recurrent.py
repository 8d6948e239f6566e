"""Forward and backward passes of a bidirectional GRU with attention pooling.

See Cho et al., EMNLP 2014, and Yang et al., "Hierarchical attention networks", NAACL 2016. Inputs are
windows of word ids with shape (position, window). Both directions are computed together along a leading
axis of length two, and the three gates (update, reset, candidate) along the next axis.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

PADDING = 0


class NetworkWeights(NamedTuple):
    """The network's weights, or their gradients with the same shapes.

    Attributes:
        reading: Input-to-hidden weights of the gates: (2, 3, features, hidden).
        gate_bias: Gate biases: (2, 3, 1, hidden).
        recurrence: Hidden-to-hidden weights of the gates: (2, 3, hidden, hidden).
        readout: Projection from a hidden state to its attention score and token logit: (2, hidden, 2).
        bias: Output bias added to the pooled logit: (1,).
    """

    reading: np.ndarray
    gate_bias: np.ndarray
    recurrence: np.ndarray
    readout: np.ndarray
    bias: np.ndarray


class _StepActivations(NamedTuple):
    before: np.ndarray
    update: np.ndarray
    reset: np.ndarray
    recalled: np.ndarray
    candidate: np.ndarray
    state: np.ndarray


def init_network(
    n_features: int, n_hidden: int, rng: np.random.Generator
) -> NetworkWeights:
    """Initialize a network with random weights and zero biases."""

    def init_weights(*shape: int) -> np.ndarray:
        return rng.normal(scale=shape[-2] ** -0.5, size=shape).astype(np.float32)

    gate_bias = np.zeros((2, 3, 1, n_hidden), np.float32)
    bias = np.zeros(1, np.float32)
    # Initialize attention to favour the words with the highest logits, since a few words determine a window's label.
    readout = init_weights(2, n_hidden, 1).repeat(2, axis=2)
    return NetworkWeights(
        init_weights(2, 3, n_features, n_hidden),
        gate_bias,
        init_weights(2, 3, n_hidden, n_hidden) / 2,
        readout,
        bias,
    )


def sigmoid(values: np.ndarray) -> np.ndarray:
    """Apply the logistic function element-wise."""
    with np.errstate(over="ignore"):
        return 1 / (1 + np.exp(-values))


def _stack_directions(values: np.ndarray) -> np.ndarray:
    """Stack a sequence and its reverse into shape (step, direction, ...)."""
    return np.stack([values, values[::-1]], axis=1)


def _forward_steps(
    network: NetworkWeights, features: np.ndarray, windows: np.ndarray
) -> Iterator[_StepActivations]:
    state = np.zeros(
        (2, windows.shape[1], network.recurrence.shape[-1]), features.dtype
    )
    for word_ids in _stack_directions(windows):
        input_proj = (
            features.take(word_ids, axis=0)[:, None] @ network.reading
            + network.gate_bias
        )
        hidden_proj = state[:, None] @ network.recurrence
        update, reset = sigmoid(input_proj[:, :2] + hidden_proj[:, :2]).swapaxes(0, 1)
        candidate = np.tanh(input_proj[:, 2] + reset * hidden_proj[:, 2])
        prev_state = state
        state = state + update * (candidate - state)
        yield _StepActivations(
            prev_state, update, reset, hidden_proj[:, 2], candidate, state
        )


def _compute_attention(
    outputs: np.ndarray, windows: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Compute each position's attention weight and token logit from the readouts of both directions."""
    scores, token_logits = np.moveaxis(outputs[:, 0] + outputs[::-1, 1], -1, 0)
    scores = np.where(windows == PADDING, -np.inf, scores)
    attention = np.exp(scores - scores.max(axis=0))
    return attention / attention.sum(axis=0), token_logits


def window_logits(
    network: NetworkWeights, features: np.ndarray, windows: np.ndarray
) -> np.ndarray:
    """Compute the logit of each window. ``features`` must have a row per word id, and no window may be all padding."""
    outputs = np.stack(
        [
            step.state @ network.readout
            for step in _forward_steps(network, features, windows)
        ]
    )
    attention, token_logits = _compute_attention(outputs, windows)
    return (attention * token_logits).sum(axis=0) + network.bias


def compute_gradients(
    network: NetworkWeights,
    features: np.ndarray,
    windows: np.ndarray,
    labels: np.ndarray,
) -> tuple[NetworkWeights, np.ndarray]:
    """Compute the gradients of the windows' mean cross-entropy with respect to the weights and the features."""
    steps = list(_forward_steps(network, features, windows))
    states = np.stack([step.state for step in steps])
    attention, token_logits = _compute_attention(states @ network.readout, windows)
    pooled = (attention * token_logits).sum(axis=0)
    d_logit = ((sigmoid(pooled + network.bias) - labels) / len(labels)).astype(
        features.dtype
    )
    d_outputs = _stack_directions(
        np.stack([attention * (token_logits - pooled), attention], axis=-1)
        * d_logit[:, None]
    )

    d_input_proj = np.empty((len(steps), 2, 3, *states.shape[2:]), features.dtype)
    d_hidden_proj = np.empty_like(d_input_proj)
    d_state = 0
    for t, step in reversed(list(enumerate(steps))):
        d_state = d_state + d_outputs[t] @ network.readout.mT
        d_candidate = d_state * step.update * (1 - step.candidate**2)
        d_input_proj[t, :, 0] = (
            d_state * (step.candidate - step.before) * step.update * (1 - step.update)
        )
        d_input_proj[t, :, 1] = (
            d_candidate * step.recalled * step.reset * (1 - step.reset)
        )
        d_input_proj[t, :, 2] = d_candidate
        d_hidden_proj[t, :, :2] = d_input_proj[t, :, :2]
        d_hidden_proj[t, :, 2] = d_candidate * step.reset
        d_state = d_state * (1 - step.update) + (
            d_hidden_proj[t] @ network.recurrence.mT
        ).sum(axis=1)

    word_ids = _stack_directions(windows)
    d_features = np.zeros_like(features)
    np.add.at(d_features, word_ids, (d_input_proj @ network.reading.mT).sum(axis=2))
    d_network = NetworkWeights(
        reading=(features[word_ids][:, :, None].mT @ d_input_proj).sum(axis=0),
        gate_bias=d_input_proj.sum(axis=0).sum(axis=2, keepdims=True),
        recurrence=(
            np.stack([step.before for step in steps])[:, :, None].mT @ d_hidden_proj
        ).sum(axis=0),
        readout=(states.mT @ d_outputs).sum(axis=0),
        bias=d_logit.sum(keepdims=True),
    )
    return d_network, d_features


class Adam:
    """Adam optimizer (Kingma and Ba, ICLR 2015). Updates the network's weights in place."""

    def __init__(self, network: NetworkWeights):
        self._slots = [
            (weights, np.zeros_like(weights), np.zeros_like(weights))
            for weights in network
        ]
        self._n_steps = 0

    def step(self, gradients: NetworkWeights, learning_rate: float) -> None:
        """Apply one optimization step."""
        self._n_steps += 1
        learning_rate *= (1 - 0.99**self._n_steps) ** 0.5 / (1 - 0.9**self._n_steps)
        for (weights, first_moment, second_moment), grad in zip(
            self._slots, gradients, strict=True
        ):
            first_moment += 0.1 * (grad - first_moment)
            second_moment += 0.01 * (grad**2 - second_moment)
            weights -= learning_rate * first_moment / (np.sqrt(second_moment) + 1e-6)
