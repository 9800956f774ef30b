"""A bidirectional gated recurrent unit (GRU) network that classifies every byte of a window (Cho et al., 2014).

Both directions are computed together. Arrays have shape (step, gate, direction, window, unit), omitting axes
that do not apply. Step 0 of the backward direction is the window's last byte.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

PADDING = 0xFF
"""Padding byte for short windows. It never occurs in UTF-8, and padded positions are masked out."""

_VOCAB_SIZE = 256
_BATCH_WINDOWS = 64
_NOISE_WINDOWS = 4
_TRUNCATED_FRACTION = 0.25
_LEARNING_RATE = 0.03
_MAX_GRADIENT_NORM = 1.0
# Adam's decay rates for the first and second moments of the gradient (beta1 and beta2).
_MEAN_DECAY, _SQUARE_DECAY = 0.9, 0.99


class _StepCache(NamedTuple):
    reset: np.ndarray
    keep: np.ndarray
    recalled: np.ndarray
    proposal: np.ndarray
    state: np.ndarray


class GruNetwork(NamedTuple):
    """GRU weights or their gradients. The gate order is reset, update (``keep``) and candidate (``proposal``)."""

    inputs: np.ndarray
    recurrent: np.ndarray
    readout: np.ndarray
    bias: np.ndarray

    @classmethod
    def initial(
        cls, hidden_size: int, num_labels: int, rng: np.random.Generator
    ) -> GruNetwork:
        """Create a network with small random weights and update gates biased towards the previous state."""
        inputs = rng.normal(0, 0.1, (3, 2, _VOCAB_SIZE, hidden_size))
        inputs[1] += 0.5
        recurrent = rng.normal(
            0, 0.5 / np.sqrt(hidden_size), (3, 2, hidden_size, hidden_size)
        )
        readout = rng.normal(0, 1 / np.sqrt(hidden_size), (2, num_labels, hidden_size))
        return cls(
            *[
                weights.astype(np.float32)
                for weights in (inputs, recurrent, readout, np.zeros((num_labels, 1)))
            ]
        )

    def label(self, windows: np.ndarray) -> np.ndarray:
        """Predict probabilities (position, label, window) from bytes (window, position). Padded positions get 0."""
        direction_logits = np.stack(
            [self.readout @ step.state.swapaxes(1, 2) for step in self._steps(windows)]
        )
        return self._probabilities(direction_logits, windows)

    def gradient(self, windows: np.ndarray, targets: np.ndarray) -> GruNetwork:
        """Backpropagate the mean per-byte cross-entropy against ``targets`` (label, window) through time."""
        reset, update, hidden_proj, candidate, states = map(
            np.stack, zip(*self._steps(windows))
        )
        prev_states = np.concatenate([np.zeros_like(states[:1]), states[:-1]])
        mask = _non_padding_mask(windows)
        probabilities = self._probabilities(
            self.readout @ states.swapaxes(2, 3), windows
        )
        d_logits = (probabilities - targets * mask) / int(mask.sum())
        d_direction_logits = np.stack([d_logits, d_logits[::-1]], axis=1)
        d_states = d_direction_logits.swapaxes(2, 3) @ self.readout

        # Partial derivatives of the hidden state with respect to each gate's input and recurrent projections.
        dh_dcandidate = (1 - update) * (1 - candidate**2)
        dh_dreset = dh_dcandidate * hidden_proj * 2 * reset * (1 - reset)
        dh_dupdate = (prev_states - candidate) * 2 * update * (1 - update)
        dh_dinputs = np.stack([dh_dreset, dh_dupdate, dh_dcandidate], axis=1)
        dh_drecurrent = np.stack([dh_dreset, dh_dupdate, dh_dcandidate * reset], axis=1)
        recurrent_transposed = np.ascontiguousarray(self.recurrent.swapaxes(2, 3))
        for step in range(len(states) - 1, 0, -1):
            d_prev_via_gates = (
                (dh_drecurrent[step] * d_states[step]) @ recurrent_transposed
            ).sum(axis=0)
            d_states[step - 1] += d_states[step] * update[step] + d_prev_via_gates

        one_hot = np.eye(_VOCAB_SIZE, dtype=states.dtype)[
            _stack_bidirectional(windows).swapaxes(0, 1).reshape(2, -1)
        ]
        d_inputs = np.moveaxis(dh_dinputs * d_states[:, None], 0, 2).reshape(
            3, 2, -1, states.shape[-1]
        )
        return GruNetwork(
            one_hot.swapaxes(1, 2) @ d_inputs,
            (
                prev_states.swapaxes(2, 3)[:, None]
                @ (dh_drecurrent * d_states[:, None])
            ).sum(axis=0),
            (d_direction_logits @ states).sum(axis=0),
            d_logits.sum(axis=(0, 2))[:, None],
        )

    def _steps(self, windows: np.ndarray) -> Iterator[_StepCache]:
        hidden_size = self.recurrent.shape[-1]
        embeddings = self.inputs.reshape(3, 2 * _VOCAB_SIZE, hidden_size)
        state = np.zeros((2, len(windows), hidden_size), embeddings.dtype)
        for indices in _stack_bidirectional(windows) + np.array([[0], [_VOCAB_SIZE]]):
            input_proj = embeddings.take(indices, axis=1)
            hidden_proj = state @ self.recurrent
            # Compute sigmoid(2x) as (tanh(x) + 1) / 2, since NumPy's tanh is much faster.
            gates, candidate = input_proj[:2], input_proj[2]
            gates += hidden_proj[:2]
            np.tanh(gates, out=gates)
            gates *= 0.5
            gates += 0.5
            candidate += gates[0] * hidden_proj[2]
            np.tanh(candidate, out=candidate)
            state = candidate + gates[1] * (state - candidate)
            yield _StepCache(*gates, hidden_proj[2], candidate, state)

    def _probabilities(
        self, direction_logits: np.ndarray, windows: np.ndarray
    ) -> np.ndarray:
        logits = direction_logits[:, 0] + direction_logits[::-1, 1] + self.bias
        exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
        return exp_logits * (
            _non_padding_mask(windows) / exp_logits.sum(axis=1, keepdims=True)
        )


def train(
    windows: np.ndarray, labels: np.ndarray, hidden_size: int, steps: int, seed: int
) -> GruNetwork:
    """Train a network on ``windows`` with Adam and class-balanced sampling. ``labels`` are zero-based class indices.

    Some windows are truncated to mimic the last window of a text. A few are replaced with random noise and given
    uniform targets, so the network predicts with low confidence on unseen bytes.
    """
    rng = np.random.default_rng(seed)
    class_counts = np.bincount(labels)
    batch_indices = rng.choice(
        len(windows),
        (steps, _BATCH_WINDOWS),
        p=1 / (class_counts[labels] * len(class_counts)),
    )
    network = GruNetwork.initial(hidden_size, len(class_counts), rng)
    moments = [(np.zeros_like(weights), np.zeros_like(weights)) for weights in network]
    width = windows.shape[1]
    for step, indices in enumerate(batch_indices, start=1):
        batch = windows[indices]
        targets = np.eye(len(class_counts), dtype=np.float32)[:, labels[indices]]
        batch[:_NOISE_WINDOWS] = rng.integers(0, PADDING, (_NOISE_WINDOWS, width))
        targets[:, :_NOISE_WINDOWS] = 1 / len(class_counts)
        lengths = np.where(
            rng.random(len(indices)) < _TRUNCATED_FRACTION,
            rng.integers(1, width, len(indices)),
            width,
        )
        batch[np.arange(width) >= lengths[:, None]] = PADDING

        grads = network.gradient(batch, targets)
        clip_factor = max(
            1, np.sqrt(sum(np.vdot(grad, grad) for grad in grads)) / _MAX_GRADIENT_NORM
        )
        step_size = (
            _LEARNING_RATE
            * min(1, 2 * (1 - (step - 1) / steps))
            / (1 - _MEAN_DECAY**step)
        )
        for weights, grad, (first_moment, second_moment) in zip(
            network, grads, moments
        ):
            first_moment += (1 - _MEAN_DECAY) * (grad / clip_factor - first_moment)
            second_moment += (1 - _SQUARE_DECAY) * (
                (grad / clip_factor) ** 2 - second_moment
            )
            weights -= (
                step_size
                * first_moment
                / (np.sqrt(second_moment / (1 - _SQUARE_DECAY**step)) + 1e-8)
            )
    return network


def _stack_bidirectional(windows: np.ndarray) -> np.ndarray:
    return np.ascontiguousarray(np.stack([windows.T, windows.T[::-1]], axis=1))


def _non_padding_mask(windows: np.ndarray) -> np.ndarray:
    return np.ascontiguousarray(windows.T != PADDING)[:, None]
