"""A bidirectional GRU that predicts a class distribution for every byte.

The cell follows Cho et al. (2014) but uses piecewise-linear gates, which are much cheaper than the
sigmoid when applied to every byte of a corpus. Both directions are computed in the same vectorized
operations: arrays are laid out as (gate, direction, sequence, unit).
"""

from __future__ import annotations

from collections.abc import Iterable
from typing import NamedTuple

import numpy as np

PADDING = 256
VOCAB_SIZE = 257
UPDATE, RESET, CANDIDATE = range(3)


class _StepCache(NamedTuple):
    """Activations from one forward step, cached for backpropagation."""

    state: np.ndarray
    gates: np.ndarray
    candidate: np.ndarray
    recalled: np.ndarray


class ByteGru(NamedTuple):
    """GRU weights. Inputs are arrays of byte values and ``PADDING``, one sequence per column."""

    inputs: np.ndarray
    recurrent: np.ndarray
    readout: np.ndarray
    bias: np.ndarray

    @classmethod
    def untrained(cls, units: int, n_classes: int, rng: np.random.Generator) -> ByteGru:
        inputs = rng.normal(0, 0.05, (3, 2 * VOCAB_SIZE, units))
        inputs[UPDATE] += np.linspace(0.15, 0.8, units)
        inputs[RESET] += 0.7
        # Force the update gate to zero on padding so that it never changes the hidden state.
        inputs[UPDATE, PADDING::VOCAB_SIZE] = -1e4
        recurrent = rng.normal(0, 0.1 / np.sqrt(units), (3, 2, units, units))
        readout = rng.normal(0, 1, (2, n_classes, units))
        weights = (inputs, recurrent, readout, np.zeros((n_classes, 1)))
        return cls(*(array.astype(np.float32) for array in weights))

    def probabilities(self, sequences: np.ndarray) -> np.ndarray:
        """Return class probabilities with shape (position, class, sequence)."""
        input_ids = _bidirectional_indices(sequences)
        states = self._blank_states(input_ids)
        for t, step_ids in enumerate(input_ids):
            states[t + 1] = self._advance(states[t], step_ids).state
        return self._classify(states[1:])

    def gradient(self, sequences: np.ndarray, labels: np.ndarray) -> ByteGru:
        """Backpropagate through time to get the mean log-loss gradient over unpadded positions."""
        input_ids = _bidirectional_indices(sequences)
        states, steps = self._blank_states(input_ids), []
        for t, step_ids in enumerate(input_ids):
            steps.append(self._advance(states[t], step_ids))
            states[t + 1] = steps[-1].state

        loss_mask = sequences != PADDING
        grad_logits = self._classify(states[1:])
        grad_logits -= labels[:, None] == np.arange(len(self.bias))[:, None]
        grad_logits *= loss_mask[:, None] / max(loss_mask.sum(), 1)
        grad_direction_logits = np.stack([grad_logits, grad_logits[::-1]], axis=1)
        grad_outputs = grad_direction_logits.mT @ self.readout

        grad_inputs = np.empty((len(steps), 3, *states.shape[1:]), states.dtype)
        grad_recurrent = np.empty_like(grad_inputs)
        grad_state = np.zeros_like(states[0])
        for t, step in reversed(list(enumerate(steps))):
            grad_state += grad_outputs[t]
            grad_gates = grad_inputs[t]
            grad_gates[CANDIDATE] = (
                grad_state * step.gates[UPDATE] * (1 - step.candidate**2)
            )
            grad_gates[UPDATE] = grad_state * (step.candidate - states[t])
            grad_gates[RESET] = grad_gates[CANDIDATE] * step.recalled
            grad_gates[:CANDIDATE] *= (step.gates > 0) & (step.gates < 1)
            grad_recurrent[t] = grad_gates
            grad_recurrent[t, CANDIDATE] *= step.gates[RESET]
            grad_state *= 1 - step.gates[UPDATE]
            grad_state += (grad_recurrent[t] @ self.recurrent.mT).sum(axis=0)

        unit_grads = grad_inputs.transpose(1, 4, 0, 2, 3).reshape(-1, input_ids.size)
        vocab_grads = [
            np.bincount(input_ids.ravel(), grad, 2 * VOCAB_SIZE) for grad in unit_grads
        ]
        return ByteGru(
            inputs=np.reshape(vocab_grads, (3, -1, 2 * VOCAB_SIZE)).mT,
            recurrent=(states[:-1, None].mT @ grad_recurrent).sum(axis=0),
            readout=(grad_direction_logits @ states[1:]).sum(axis=0),
            bias=grad_logits.sum(axis=(0, 2))[:, None],
        )

    def _blank_states(self, input_ids: np.ndarray) -> np.ndarray:
        shape = (len(input_ids) + 1, *input_ids.shape[1:], self.inputs.shape[-1])
        return np.zeros(shape, self.inputs.dtype)

    def _advance(self, state: np.ndarray, input_ids: np.ndarray) -> _StepCache:
        input_proj = self.inputs.take(input_ids, axis=1)
        recurrent_proj = state @ self.recurrent
        gates = input_proj[:CANDIDATE]
        candidate = input_proj[CANDIDATE]
        gates += recurrent_proj[:CANDIDATE]
        np.minimum(np.maximum(gates, 0, out=gates), 1, out=gates)
        candidate += gates[RESET] * recurrent_proj[CANDIDATE]
        np.tanh(candidate, out=candidate)
        state = state + gates[UPDATE] * (candidate - state)
        return _StepCache(state, gates, candidate, recurrent_proj[CANDIDATE])

    def _classify(self, states: np.ndarray) -> np.ndarray:
        direction_logits = self.readout @ states.mT
        scores = direction_logits[:, 0] + direction_logits[::-1, 1] + self.bias
        scores -= scores.max(axis=1, keepdims=True)
        np.exp(scores, out=scores)
        scores /= scores.sum(axis=1, keepdims=True)
        return scores


def _bidirectional_indices(sequences: np.ndarray) -> np.ndarray:
    """Return row indices into the input weights, with shape (time, direction, sequence)."""
    return np.stack([sequences, sequences[::-1] + VOCAB_SIZE], axis=1)


def train(
    network: ByteGru,
    batches: Iterable[tuple[np.ndarray, np.ndarray]],
    rates: Iterable[float],
) -> None:
    """Update the weights in place with one Adam step per (sequences, labels) batch."""
    first_moments = [np.zeros_like(weights) for weights in network]
    second_moments = [np.zeros_like(weights) for weights in network]
    for step, (learning_rate, batch) in enumerate(zip(rates, batches), start=1):
        grads = network.gradient(*batch)
        clip_divisor = max(1.0, np.sqrt(sum(np.sum(grad**2) for grad in grads)))
        bias_corrected_rate = learning_rate * np.sqrt(1 - 0.99**step) / (1 - 0.9**step)
        for weights, grad, m, v in zip(network, grads, first_moments, second_moments):
            m += 0.1 * (grad / clip_divisor - m)
            v += 0.01 * ((grad / clip_divisor) ** 2 - v)
            weights -= bias_corrected_rate * m / (np.sqrt(v) + 1e-5)
