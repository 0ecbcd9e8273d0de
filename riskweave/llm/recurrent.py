"""A bidirectional gated recurrent unit (GRU) network that labels every byte of a window."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

from riskweave.llm.training import softmax

BYTE_VALUES = 256

# Pads a window past the end of its text. UTF-8 never uses this byte.
PADDING = 0xFF

# Slices that order a window's positions for the forward and backward directions.
DIRECTIONS = (slice(None), slice(None, None, -1))


@dataclass(frozen=True)
class ByteTagger:
    """Byte-level bidirectional GRU tagger. Gate weights are ordered reset, update, candidate.

    Windows are byte arrays of shape (position, window).
    """

    inputs: np.ndarray  # direction, gate, byte, unit
    recurrent: np.ndarray  # direction, gate, unit, unit
    outputs: np.ndarray  # direction, label, unit
    bias: np.ndarray  # label

    @classmethod
    def random(
        cls, n_units: int, n_labels: int, rng: np.random.Generator
    ) -> "ByteTagger":
        """Create a network with randomly initialised weights."""
        shapes = [
            (2, 3, BYTE_VALUES, n_units),
            (2, 3, n_units, n_units),
            (2, n_labels, n_units),
            (n_labels,),
        ]
        return cls(
            *[
                rng.normal(0, n_units**-0.5, shape).astype(np.float32)
                for shape in shapes
            ]
        )

    @property
    def parameters(self) -> list[np.ndarray]:
        """All weight arrays, in the same order as the result of ``gradients``."""
        return [self.inputs, self.recurrent, self.outputs, self.bias]

    def probabilities(self, windows: np.ndarray) -> np.ndarray:
        """Return per-byte label probabilities of shape (position, label, window)."""
        logits = np.empty(
            (len(windows), len(self.bias), windows.shape[1]), self.bias.dtype
        )
        logits[:] = self.bias[:, None]
        for direction, order in enumerate(DIRECTIONS):
            for logit, (state, _, _) in zip(
                logits[order], self._read(direction, windows[order]), strict=True
            ):
                logit += self.outputs[direction] @ state.T
        return softmax(logits, axis=1)

    def gradients(self, windows: np.ndarray, targets: np.ndarray) -> list[np.ndarray]:
        """Return the gradients of the mean per-byte cross-entropy, given one label per window."""
        activations = [
            [
                np.stack(part)
                for part in zip(*self._read(direction, windows[order]), strict=True)
            ]
            for direction, order in enumerate(DIRECTIONS)
        ]
        states = [
            activation[0][order]
            for activation, order in zip(activations, DIRECTIONS, strict=True)
        ]
        logit_grads = softmax(
            states[0] @ self.outputs[0].T + states[1] @ self.outputs[1].T + self.bias
        )
        logit_grads[:, np.arange(len(targets)), targets] -= 1
        logit_grads[windows == PADDING] = 0
        logit_grads /= max(np.count_nonzero(windows != PADDING), 1)
        direction_grads = [
            self._unroll(
                direction,
                windows[order],
                logit_grads[order] @ self.outputs[direction],
                *activations[direction]
            )
            for direction, order in enumerate(DIRECTIONS)
        ]
        output_grads = np.stack(
            [np.tensordot(logit_grads, state, ((0, 1), (0, 1))) for state in states]
        )
        return [
            *map(np.stack, zip(*direction_grads, strict=True)),
            output_grads,
            logit_grads.sum((0, 1)),
        ]

    def _read(
        self, direction: int, windows: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield the hidden state, the three gates and the candidate's recurrent projection after each byte."""
        inputs = self.inputs[direction]
        recurrent = self.recurrent[direction]
        state = np.zeros((windows.shape[1], recurrent.shape[-1]), recurrent.dtype)
        for byte_values in windows:
            gates = inputs.take(byte_values, axis=1)
            projections = state @ recurrent
            sigmoid_gates, (reset, update, candidate) = gates[:2], gates
            sigmoid_gates += projections[:2]
            # (1 + tanh x) / 2 equals sigmoid(2x) and is cheaper than an exponential.
            np.tanh(sigmoid_gates, out=sigmoid_gates)
            sigmoid_gates += 1
            sigmoid_gates *= 0.5
            candidate += reset * projections[2]
            np.tanh(candidate, out=candidate)
            state = state - candidate
            state *= update
            state += candidate
            yield state, gates, projections[2]

    def _unroll(
        self,
        direction: int,
        windows: np.ndarray,
        state_grads: np.ndarray,
        states: np.ndarray,
        gates: np.ndarray,
        projections: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Backpropagate through time to get one direction's input and recurrent weight gradients."""
        prev_states = np.concatenate([np.zeros_like(states[:1]), states[:-1]])
        recurrent_transposed = self.recurrent[direction].transpose(0, 2, 1).copy()
        input_grads, projection_grads = np.empty((2, 3, *states.shape), states.dtype)
        grad = np.zeros_like(states[0])
        for position in reversed(range(len(windows))):
            reset, update, candidate = gates[position]
            grad = grad + state_grads[position]
            candidate_grad = grad * (1 - update) * (1 - candidate**2)
            input_grads[0, position] = (
                candidate_grad * projections[position] * 2 * reset * (1 - reset)
            )
            input_grads[1, position] = (
                grad * (prev_states[position] - candidate) * 2 * update * (1 - update)
            )
            input_grads[2, position] = candidate_grad
            projection_grads[:, position] = input_grads[:, position]
            projection_grads[2, position] *= reset
            grad = grad * update + (
                projection_grads[:, position] @ recurrent_transposed
            ).sum(0)
        one_hot = (
            np.arange(BYTE_VALUES, dtype=np.uint8)[:, None] == windows.ravel()
        ).astype(states.dtype)
        gate_shape = (3, windows.size, -1)
        return (
            one_hot @ input_grads.reshape(gate_shape),
            prev_states.reshape(windows.size, -1).T
            @ projection_grads.reshape(gate_shape),
        )
