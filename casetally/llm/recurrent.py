"""A bidirectional GRU (Cho et al., 2014) for byte-level sequence labelling."""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

# Token id used to pad a segment past the end of its text.
PADDING_ID = 256
_VOCAB_SIZE = 257


class _StepState(NamedTuple):
    """Activations for one time step, each with shape (direction, segment, hidden unit)."""

    previous: np.ndarray
    update: np.ndarray
    reset: np.ndarray
    recalled: np.ndarray
    proposal: np.ndarray
    state: np.ndarray


class ByteGRU:
    """A bidirectional GRU over `segments`, a matrix of token ids with shape (position, segment).

    Weights are indexed by gate (update, reset, candidate) and then by direction. Both directions
    are computed in the same step, with the backward direction reading the reversed segments.
    """

    def __init__(
        self, classes: int, hidden: int, seed: int = 0, dtype: type = np.float32
    ):
        rng = np.random.default_rng(seed)
        self.inputs = rng.normal(0, 0.1, (3, 2 * _VOCAB_SIZE, hidden)).astype(dtype)
        self.recurrent = rng.normal(
            0, 0.5 / hidden**0.5, (3, 2, hidden, hidden)
        ).astype(dtype)
        self.outputs = rng.normal(0, hidden**-0.5, (2, classes, hidden)).astype(dtype)
        self.bias = np.zeros((classes, 1), dtype)
        # Bias the update gate so that units start with a range of time scales. Padding saturates
        # the gate, leaving the hidden state unchanged.
        self.inputs[0] += np.linspace(-0.5, 1.5, hidden, dtype=dtype)
        self.inputs[0, PADDING_ID::_VOCAB_SIZE] = 100

    @property
    def parameters(self) -> list[np.ndarray]:
        """The trainable parameters."""
        return [self.inputs, self.recurrent, self.outputs, self.bias]

    def probabilities(self, segments: np.ndarray) -> np.ndarray:
        """Return class probabilities with shape (position, class, segment), zeroed on padding."""
        return self._labelled(segments, self._steps(segments))

    def gradients(self, segments: np.ndarray, labels: np.ndarray) -> list[np.ndarray]:
        """Compute gradients of the mean per-position cross-entropy by backpropagation through time."""
        steps = list(self._steps(segments))
        is_text = segments != PADDING_ID
        d_logits = self._labelled(segments, steps)
        d_logits[:, labels, np.arange(len(labels))] -= is_text
        d_logits /= is_text.sum()
        d_logits_by_direction = np.stack([d_logits, d_logits[::-1]], axis=1)

        d_inputs = np.empty((len(steps), 3, *steps[0].state.shape), self.inputs.dtype)
        d_recurrent = np.zeros_like(self.recurrent)
        d_state_from_outputs = d_logits_by_direction.mT @ self.outputs
        d_state = np.zeros_like(steps[0].state)
        for t in reversed(range(len(steps))):
            step, d_gates = steps[t], d_inputs[t]
            d_state += d_state_from_outputs[t]
            d_candidate = d_state * (1 - step.update)
            d_gates[2] = d_candidate * (1 - step.proposal**2)
            d_gates[1] = d_gates[2] * step.recalled * 2 * step.reset * (1 - step.reset)
            d_gates[0] = d_candidate * (step.previous - step.proposal) * 2 * step.update
            d_hidden_proj = d_gates.copy()
            d_hidden_proj[2] *= step.reset
            d_recurrent += step.previous.mT @ d_hidden_proj
            d_state = d_state * step.update + (d_hidden_proj @ self.recurrent.mT).sum(
                axis=0
            )

        flat_idx = np.arange(self.inputs.size).reshape(self.inputs.shape)[
            :, _to_input_indices(segments)
        ]
        d_embeddings = np.bincount(
            flat_idx.swapaxes(0, 1).ravel(), d_inputs.ravel(), self.inputs.size
        )
        return [
            d_embeddings.reshape(self.inputs.shape),
            d_recurrent,
            (d_logits_by_direction @ np.array([step.state for step in steps])).sum(
                axis=0
            ),
            d_logits.sum(axis=(0, 2))[:, None],
        ]

    def _steps(self, segments: np.ndarray) -> Iterator[_StepState]:
        state = np.zeros(
            (2, segments.shape[1], self.inputs.shape[-1]), self.inputs.dtype
        )
        for input_idx in _to_input_indices(segments):
            gates = self.inputs.take(input_idx, axis=1)
            hidden_proj = state @ self.recurrent
            # (1 + tanh(x)) / 2 equals sigmoid(2x) and is much faster in NumPy.
            sigmoid_gates, candidate = gates[:2], gates[2]
            sigmoid_gates += hidden_proj[:2]
            np.tanh(sigmoid_gates, out=sigmoid_gates)
            sigmoid_gates += 1
            sigmoid_gates *= 0.5
            candidate += sigmoid_gates[1] * hidden_proj[2]
            np.tanh(candidate, out=candidate)
            previous, state = state, state - candidate
            state *= sigmoid_gates[0]
            state += candidate
            yield _StepState(
                previous,
                sigmoid_gates[0],
                sigmoid_gates[1],
                hidden_proj[2],
                candidate,
                state,
            )

    def _labelled(self, segments: np.ndarray, steps) -> np.ndarray:
        logits_by_direction = np.array([self.outputs @ step.state.mT for step in steps])
        logits = logits_by_direction[:, 0] + logits_by_direction[::-1, 1] + self.bias
        exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
        return exp_logits * ((segments != PADDING_ID) / exp_logits.sum(axis=1))[:, None]


def _to_input_indices(segments: np.ndarray) -> np.ndarray:
    """Return row indices into the input weights, with shape (step, direction, segment)."""
    return np.stack([segments, segments[::-1] + _VOCAB_SIZE], axis=1)
