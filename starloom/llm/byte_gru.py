"""A bidirectional gated recurrent unit (GRU) network that classifies every byte of fixed-width windows.

Windows are arrays of shape (position, window) that hold byte values, or ``PAD`` past a text's end.
Both directions are computed together along a leading axis of length two. The cell follows Cho et
al., "Learning phrase representations using RNN encoder-decoder", 2014.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

PAD = 256

_UPDATE, _RESET, _CANDIDATE = range(3)
# This input saturates the update gate, so padding leaves the hidden state unchanged.
_GATE_SATURATION = 1e4


def _stack_bidirectional(windows: np.ndarray) -> np.ndarray:
    return np.stack([windows, windows[::-1]], axis=1)


@dataclass
class ByteGru:
    """Weights of the bidirectional GRU. Gates are ordered update, reset, candidate."""

    inputs: np.ndarray  # shape: (direction, gate, byte, unit)
    recurrent: np.ndarray  # shape: (direction, gate, unit, unit)
    outputs: np.ndarray  # shape: (direction, label, unit)
    bias: np.ndarray  # shape: (label,)

    @classmethod
    def random(
        cls, n_labels: int, units: int, rng: np.random.Generator, dtype=np.float32
    ) -> ByteGru:
        def sample_normal(scale: float, *shape: int) -> np.ndarray:
            return rng.normal(0, scale, shape).astype(dtype)

        inputs = sample_normal(0.3, 2, 3, PAD + 1, units)
        # Bias the update gates so that initial memory timescales range from one byte to a few words.
        inputs[:, _UPDATE] += np.linspace(-2, 3, units, dtype=dtype)
        inputs[:, _UPDATE, PAD] = _GATE_SATURATION
        scale = units**-0.5
        return cls(
            inputs,
            sample_normal(scale, 2, 3, units, units),
            sample_normal(scale, 2, n_labels, units),
            np.zeros(n_labels, dtype),
        )

    @property
    def weights(self) -> list[np.ndarray]:
        return [self.inputs, self.recurrent, self.outputs, self.bias]

    def _steps(
        self, windows: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield the new hidden states, gate activations and recurrent projections for each time step."""
        units = self.inputs.shape[-1]
        embeddings = self.inputs.reshape(-1, units)
        row_offsets = np.arange(6).reshape(2, 3, 1) * (PAD + 1)
        state = np.zeros((2, windows.shape[1], units), embeddings.dtype)
        for byte_ids in _stack_bidirectional(windows):
            gates = embeddings.take(row_offsets + byte_ids[:, None], axis=0)
            recurrent_proj = state[:, None] @ self.recurrent
            sigmoid_gates = gates[:, :_CANDIDATE]
            candidate = gates[:, _CANDIDATE]
            # Compute the sigmoid in place using tanh, which cannot overflow.
            sigmoid_gates += recurrent_proj[:, :_CANDIDATE]
            sigmoid_gates *= 0.5
            np.tanh(sigmoid_gates, out=sigmoid_gates)
            sigmoid_gates *= 0.5
            sigmoid_gates += 0.5
            candidate += gates[:, _RESET] * recurrent_proj[:, _CANDIDATE]
            np.tanh(candidate, out=candidate)
            state = state - candidate
            state *= gates[:, _UPDATE]
            state += candidate
            yield state, gates, recurrent_proj

    def _softmax(self, states: Iterator[np.ndarray]) -> np.ndarray:
        direction_logits = np.stack(
            [self.outputs @ state.transpose(0, 2, 1) for state in states]
        )
        scores = direction_logits[:, 0] + direction_logits[::-1, 1] + self.bias[:, None]
        scores = np.exp(scores - scores.max(axis=1, keepdims=True))
        return scores / scores.sum(axis=1, keepdims=True)

    def probabilities(self, windows: np.ndarray) -> np.ndarray:
        """Return label probabilities of shape (position, label, window), with zeros at padded positions."""
        return (
            self._softmax(state for state, _, _ in self._steps(windows))
            * (windows != PAD)[:, None]
        )

    def loss_and_gradients(
        self, windows: np.ndarray, labels: np.ndarray
    ) -> tuple[float, list[np.ndarray]]:
        """Compute the mean cross-entropy, excluding padding, and its gradients by backpropagation through time."""
        states, gates, recurrent_proj = map(np.stack, zip(*self._steps(windows)))
        loss_weights = ((windows != PAD) / (windows != PAD).sum()).astype(states.dtype)
        errors = self._softmax(iter(states))
        target_idx = (slice(None), labels, np.arange(len(labels)))
        loss = -float((np.log(errors[target_idx] + 1e-30) * loss_weights).sum())
        errors[target_idx] -= 1
        errors *= loss_weights[:, None]
        d_logits = _stack_bidirectional(errors)
        d_state_from_outputs = d_logits.transpose(0, 1, 3, 2) @ self.outputs

        prev_states = np.concatenate([np.zeros_like(states[:1]), states[:-1]])
        update, reset, candidate = gates.transpose(2, 0, 1, 3, 4)
        candidate_deriv = (1 - update) * (1 - candidate**2)
        update_deriv = (prev_states - candidate) * update * (1 - update)
        reset_deriv = (
            candidate_deriv * recurrent_proj[:, :, _CANDIDATE] * reset * (1 - reset)
        )
        d_gates = np.stack([update_deriv, reset_deriv, candidate_deriv], axis=2)
        d_recurrent_proj = np.stack(
            [update_deriv, reset_deriv, candidate_deriv * reset], axis=2
        )
        recurrent_transposed = np.ascontiguousarray(
            self.recurrent.transpose(0, 1, 3, 2)
        )
        d_state = np.zeros_like(states[0])
        for step in reversed(range(len(windows))):
            d_state = d_state + d_state_from_outputs[step]
            d_gates[step] *= d_state[:, None]
            d_recurrent_proj[step] *= d_state[:, None]
            d_state = d_state * update[step] + (
                d_recurrent_proj[step] @ recurrent_transposed
            ).sum(axis=1)

        units = states.shape[-1]
        embedding_rows = (
            np.arange(6).reshape(2, 3, 1) * (PAD + 1)
            + _stack_bidirectional(windows)[:, :, None]
        )
        flat_indices = embedding_rows[..., None] * units + np.arange(units)
        d_inputs = np.bincount(
            flat_indices.ravel(), d_gates.ravel(), self.inputs.size
        ).reshape(self.inputs.shape)
        d_recurrent = (
            prev_states.transpose(0, 1, 3, 2)[:, :, None] @ d_recurrent_proj
        ).sum(axis=0)
        return loss, [
            d_inputs,
            d_recurrent,
            (d_logits @ states).sum(axis=0),
            errors.sum(axis=(0, 2)),
        ]


def train_byte_gru(
    windows: np.ndarray,
    labels: np.ndarray,
    units: int,
    steps: int,
    batch_size: int = 48,
    learning_rate: float = 0.04,
) -> ByteGru:
    """Train a network with Adam on class-balanced batches. Labels are zero-based. Training is deterministic."""
    rng = np.random.default_rng(0)
    label_counts = np.bincount(labels)
    indices_by_label = np.argsort(labels, kind="stable")
    label_offsets = np.cumsum(label_counts) - label_counts
    network = ByteGru.random(len(label_counts), units, rng)
    moments = [
        (np.zeros_like(weights), np.zeros_like(weights)) for weights in network.weights
    ]
    for step in range(1, steps + 1):
        batch_labels = rng.integers(len(label_counts), size=batch_size)
        batch_indices = indices_by_label[
            label_offsets[batch_labels] + rng.integers(label_counts[batch_labels])
        ]
        _, gradients = network.loss_and_gradients(
            windows[:, batch_indices], batch_labels
        )
        clip_divisor = max(
            1.0, np.sqrt(sum(np.square(gradient).sum() for gradient in gradients))
        )
        step_size = (
            learning_rate
            * (1 - (step - 1) / steps)
            * np.sqrt(1 - 0.99**step)
            / (1 - 0.9**step)
        )
        for weights, gradient, (first_moment, second_moment) in zip(
            network.weights, gradients, moments
        ):
            first_moment += 0.1 * (gradient / clip_divisor - first_moment)
            second_moment += 0.01 * (np.square(gradient / clip_divisor) - second_moment)
            weights -= step_size * first_moment / (np.sqrt(second_moment) + 1e-8)
    return network
