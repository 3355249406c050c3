"""A bidirectional GRU (Cho et al., 2014) for per-byte classification.

Input is a matrix with one byte window per row, padded with ``PAD``. Both directions are computed in the
same vectorised operations. Arrays are laid out as (gate, direction, window, unit).
"""

from collections.abc import Iterable
from typing import NamedTuple, Self

import numpy as np

PAD = 256
VOCAB_SIZE = 257
UPDATE, RESET, CANDIDATE = range(3)
# A pre-activation large enough to saturate the gate at exactly 1, where its gradient is zero.
GATE_SATURATION = 60.0


class ByteGru(NamedTuple):
    """GRU weights. ``inputs`` holds the byte embeddings for each gate: forward rows, then backward rows."""

    inputs: np.ndarray
    recurrent: np.ndarray
    output: np.ndarray
    bias: np.ndarray

    @classmethod
    def random(cls, units: int, num_classes: int, rng: np.random.Generator) -> Self:
        inputs = rng.normal(0, 0.1, (3, 2 * VOCAB_SIZE, units))
        inputs[UPDATE] += 1
        inputs[UPDATE, PAD::VOCAB_SIZE] = GATE_SATURATION
        recurrent = rng.normal(0, 0.5 / np.sqrt(units), (3, 2, units, units))
        output = rng.normal(0, 1 / np.sqrt(units), (2, num_classes, units))
        return cls(
            *(
                param.astype(np.float32)
                for param in (inputs, recurrent, output, np.zeros(num_classes))
            )
        )

    def probabilities(self, windows: np.ndarray) -> np.ndarray:
        """Return probabilities with shape (class, position, window), set to zero at padded positions."""
        return self._classify(self._states(_bidirectional_indices(windows))) * (
            windows.T != PAD
        )

    def gradient(self, windows: np.ndarray, labels: np.ndarray) -> Self:
        """Backpropagate the mean cross-entropy loss through time, given one label per window."""
        indices = _bidirectional_indices(windows)
        cache = []
        states = self._states(indices, cache)
        valid_mask = windows.T != PAD
        grad_logits = self._classify(states)
        grad_logits[labels, :, np.arange(len(labels))] -= 1
        grad_logits *= valid_mask / valid_mask.sum()

        grad_by_direction = np.stack([grad_logits, grad_logits[:, ::-1]])
        grad_from_output = np.einsum(
            "dctw,dcu->tdwu", grad_by_direction, self.output, optimize=True
        )
        grad_inputs = np.empty((3, *grad_from_output.shape), states.dtype)
        grad_recurrent = np.zeros_like(self.recurrent)
        grad_state = np.zeros_like(states[0])
        for step in reversed(range(len(indices))):
            (update, reset, candidate), hidden_proj = cache[step]
            grad_state += grad_from_output[step]
            grad_gates = np.empty_like(cache[step][0])
            grad_gates[CANDIDATE] = (
                grad_state * (1 - update) * (1 - candidate * candidate)
            )
            grad_gates[UPDATE] = (
                grad_state * (states[step] - candidate) * update * (1 - update)
            )
            grad_gates[RESET] = (
                grad_gates[CANDIDATE] * hidden_proj * reset * (1 - reset)
            )
            grad_inputs[:, step] = grad_gates
            grad_gates[CANDIDATE] *= reset
            grad_recurrent += states[step].mT @ grad_gates
            grad_state = grad_state * update + (grad_gates @ self.recurrent.mT).sum(
                axis=0
            )

        sort_order = np.argsort(indices, axis=None)
        unique_indices, starts = np.unique(
            indices.ravel()[sort_order], return_index=True
        )
        grad_embeddings = np.zeros_like(self.inputs)
        grad_embeddings[:, unique_indices] = np.add.reduceat(
            grad_inputs.reshape(3, indices.size, -1)[:, sort_order], starts, 1
        )
        grad_output = np.einsum(
            "dctw,tdwu->dcu", grad_by_direction, states[1:], optimize=True
        )
        return self._make(
            [grad_embeddings, grad_recurrent, grad_output, grad_logits.sum(axis=(1, 2))]
        )

    def _states(self, indices: np.ndarray, cache: list | None = None) -> np.ndarray:
        """Return the initial and per-step hidden states. ``cache`` collects activations for the backward pass."""
        states = np.zeros(
            (len(indices) + 1, *indices.shape[1:], self.inputs.shape[-1]),
            self.inputs.dtype,
        )
        for step, (prev_state, next_state) in enumerate(zip(states, states[1:])):
            gates = self.inputs.take(indices[step], axis=1)
            hidden_proj = prev_state @ self.recurrent
            sigmoid_gates, (update, reset, candidate) = gates[:CANDIDATE], gates
            sigmoid_gates += hidden_proj[:CANDIDATE]
            # Compute the sigmoid via tanh, which is faster and cannot overflow.
            sigmoid_gates *= 0.5
            np.tanh(sigmoid_gates, out=sigmoid_gates)
            sigmoid_gates *= 0.5
            sigmoid_gates += 0.5
            candidate += reset * hidden_proj[CANDIDATE]
            np.tanh(candidate, out=candidate)
            np.subtract(prev_state, candidate, out=next_state)
            next_state *= update
            next_state += candidate
            if cache is not None:
                cache.append((gates, hidden_proj[CANDIDATE]))
        return states

    def _classify(self, states: np.ndarray) -> np.ndarray:
        logits_by_direction = self.output @ states[1:].mT
        logits = (
            logits_by_direction[:, 0]
            + logits_by_direction[::-1, 1]
            + self.bias[:, None]
        )
        exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
        return (exp_logits / exp_logits.sum(axis=1, keepdims=True)).swapaxes(0, 1)


def _bidirectional_indices(windows: np.ndarray) -> np.ndarray:
    """Return row indices into the ``inputs`` embeddings, with shape (step, direction, window)."""
    forward = windows.T.astype(np.intp, order="C")
    return np.stack([forward, forward[::-1] + VOCAB_SIZE], axis=1)


def fit(
    network: ByteGru,
    batches: Iterable[tuple[np.ndarray, np.ndarray]],
    learning_rates: np.ndarray,
) -> None:
    """Train in place with Adam (Kingma and Ba, 2015), using one (windows, labels) batch per learning rate."""
    moments = [(np.zeros_like(weights), np.zeros_like(weights)) for weights in network]
    for step, (lr, (windows, labels)) in enumerate(
        zip(learning_rates, batches), start=1
    ):
        for weights, grad, (exp_avg, exp_avg_sq) in zip(
            network, network.gradient(windows, labels), moments
        ):
            exp_avg += 0.1 * (grad - exp_avg)
            exp_avg_sq += 0.01 * (grad * grad - exp_avg_sq)
            weights -= (
                lr
                * exp_avg
                / (1 - 0.9**step)
                / (np.sqrt(exp_avg_sq / (1 - 0.99**step)) + 1e-7)
            )
