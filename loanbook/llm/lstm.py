"""A small bidirectional LSTM in NumPy that outputs one logit per sequence element.

Sequences are concatenated along the rows of a matrix. Time step t processes element t of every
sequence that is long enough, so no padding is needed.
"""

from collections.abc import Callable

import numpy as np

Weights = dict[str, np.ndarray]
_DIRECTIONS = ("forward", "backward")


def initial_weights(
    input_size: int, hidden_size: int, rng: np.random.Generator
) -> Weights:
    def sample_normal(*shape: int) -> np.ndarray:
        return rng.normal(0, shape[0] ** -0.5, shape).astype(np.float32)

    weights = {
        "output": sample_normal(input_size + 2 * hidden_size),
        "output_bias": np.zeros(1, np.float32),
    }
    for direction in _DIRECTIONS:
        # Column order: input gate, forget gate, output gate, candidate cell state.
        weights[f"{direction}_input"] = sample_normal(input_size, 4 * hidden_size)
        weights[f"{direction}_state"] = sample_normal(hidden_size, 4 * hidden_size)
        weights[f"{direction}_bias"] = np.repeat(np.float32([0, 1, 0, 0]), hidden_size)
    return weights


def sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * values)


def logits(
    weights: Weights, inputs: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, Callable[[np.ndarray], tuple[Weights, np.ndarray]]]:
    """Return the logits and a function that maps their gradient to the weight and input gradients."""
    longest_first = np.argsort(-np.diff(offsets), kind="stable")
    starts = offsets[longest_first]
    ends = offsets[longest_first + 1]
    batch_sizes = np.searchsorted(
        starts - ends, -np.arange((ends - starts).max(initial=0))
    )
    steps = {
        "forward": [starts[:count] + step for step, count in enumerate(batch_sizes)],
        "backward": [ends[:count] - 1 - step for step, count in enumerate(batch_sizes)],
    }
    passes = [
        _DirectionalPass(weights, direction, inputs, steps[direction])
        for direction in _DIRECTIONS
    ]
    features = np.hstack([inputs, *(lstm_pass.states for lstm_pass in passes)])

    def compute_gradients(grad_logits: np.ndarray) -> tuple[Weights, np.ndarray]:
        grads = {
            "output": grad_logits @ features,
            "output_bias": grad_logits.sum(keepdims=True),
        }
        grad_inputs, grad_states = np.hsplit(
            np.outer(grad_logits, weights["output"]), [inputs.shape[1]]
        )
        for lstm_pass, grad_pass_states in zip(passes, np.hsplit(grad_states, 2)):
            grad_inputs = grad_inputs + lstm_pass.backpropagate(grad_pass_states, grads)
        return grads, grad_inputs

    return features @ weights["output"] + weights["output_bias"], compute_gradients


class _DirectionalPass:
    """One LSTM direction over all sequences, with activations cached for backpropagation through time."""

    def __init__(
        self, weights: Weights, name: str, inputs: np.ndarray, steps: list[np.ndarray]
    ):
        self.weights = weights
        self.name = name
        self.inputs = inputs
        self.steps = steps
        recurrent_weights = weights[f"{name}_state"]
        hidden_size = len(recurrent_weights)
        gates = inputs @ weights[f"{name}_input"] + weights[f"{name}_bias"]
        self.gates = gates.reshape(len(inputs), 4, hidden_size)
        self.states, self.cells, self.states_before, self.cells_before = np.zeros(
            (4, len(inputs), hidden_size), inputs.dtype
        )
        state = cell = np.zeros(
            (len(steps[0]) if steps else 0, hidden_size), inputs.dtype
        )
        for rows in steps:
            state = state[: len(rows)]
            cell = cell[: len(rows)]
            self.states_before[rows], self.cells_before[rows] = state, cell
            gates = self.gates[rows] + (state @ recurrent_weights).reshape(
                -1, 4, hidden_size
            )
            gates[:, :3], gates[:, 3] = sigmoid(gates[:, :3]), np.tanh(gates[:, 3])
            input_gate, forget_gate, output_gate, candidate = gates.swapaxes(0, 1)
            cell = forget_gate * cell + input_gate * candidate
            state = output_gate * np.tanh(cell)
            self.gates[rows], self.states[rows], self.cells[rows] = gates, state, cell

    def backpropagate(self, grad_states: np.ndarray, grads: Weights) -> np.ndarray:
        """Store this direction's weight gradients in ``grads`` and return the input gradient."""
        recurrent_weights = self.weights[f"{self.name}_state"]
        input_gate, forget_gate, output_gate, candidate = self.gates.swapaxes(0, 1)
        cell_tanh = np.tanh(self.cells)
        dstate_dcell = output_gate * (1 - cell_tanh**2)
        # Derivative of the cell state (hidden state for the output gate) w.r.t. each pre-activation.
        grad_gates = np.stack(
            [candidate, self.cells_before, cell_tanh, input_gate * (1 - candidate**2)],
            axis=1,
        )
        grad_gates[:, :3] *= self.gates[:, :3] * (1 - self.gates[:, :3])
        grad_state_next, grad_cell_next = np.zeros(
            (2, *self.states.shape), self.states.dtype
        )
        for rows in reversed(self.steps):
            grad_state = grad_states[rows] + grad_state_next[: len(rows)]
            grad_cell = grad_state * dstate_dcell[rows] + grad_cell_next[: len(rows)]
            grad_gates[rows] *= np.stack(
                [grad_cell, grad_cell, grad_state, grad_cell], axis=1
            )
            grad_state_next[: len(rows)] = (
                grad_gates[rows].reshape(len(rows), -1) @ recurrent_weights.T
            )
            grad_cell_next[: len(rows)] = grad_cell * forget_gate[rows]
        grad_gates = grad_gates.reshape(len(self.inputs), recurrent_weights.shape[1])
        grads[f"{self.name}_input"] = self.inputs.T @ grad_gates
        grads[f"{self.name}_state"] = self.states_before.T @ grad_gates
        grads[f"{self.name}_bias"] = grad_gates.sum(axis=0)
        return grad_gates @ self.weights[f"{self.name}_input"].T
