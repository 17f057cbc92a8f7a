"""A bidirectional LSTM layer for batches of variable-length sequences, with backpropagation."""

from collections.abc import Callable
from dataclasses import dataclass
from itertools import pairwise

import numpy as np

from caregrid.llm.arrays import enumerate_runs, time_major_order


@dataclass(frozen=True)
class BidirectionalLstm:
    """LSTM parameters, with direction on the first axis and the input, forget, output and cell gates on the last."""

    input_weights: np.ndarray
    state_weights: np.ndarray
    bias: np.ndarray

    @classmethod
    def initial(
        cls, input_size: int, hidden_size: int, rng: np.random.Generator
    ) -> "BidirectionalLstm":
        """Create a layer with random weights and a positive forget gate bias, so that gate starts mostly open."""
        weights = (
            rng.normal(0, 0.5 * fan_in**-0.5, (2, fan_in, 4 * hidden_size)).astype(
                np.float32
            )
            for fan_in in (input_size, hidden_size)
        )
        return cls(
            *weights,
            np.tile(np.repeat(np.float32([0, 0.5, 0, 0]), hidden_size), (2, 1, 1))
        )

    def run(
        self, inputs: np.ndarray, lengths: np.ndarray
    ) -> tuple[np.ndarray, Callable]:
        """Run the forward pass, returning both directions' concatenated hidden states and a backward function.

        That function maps the hidden state gradients to the gradients of the inputs and the three parameter arrays.
        """
        order, step_offsets = time_major_order(lengths)
        sequence_ids, positions = enumerate_runs(lengths)
        orders = np.array(
            [
                order,
                (np.arange(len(inputs)) + lengths[sequence_ids] - 1 - 2 * positions)[
                    order
                ],
            ]
        )
        steps = [slice(*step) for step in pairwise(step_offsets.tolist())]
        hidden_size = self.state_weights.shape[1]

        packed_inputs = inputs[orders]
        gates = packed_inputs @ self.input_weights + self.bias
        input_gate, forget_gate, output_gate, cell_gate = np.split(gates, 4, axis=2)
        hidden_states, cell_tanh, prev_hidden, prev_cells = np.zeros(
            (4, 2, len(inputs), hidden_size), gates.dtype
        )
        hidden = cell = np.zeros((2, len(lengths), hidden_size), gates.dtype)
        for step in steps:
            batch_size = step.stop - step.start
            prev_hidden[:, step], prev_cells[:, step] = (
                hidden[:, :batch_size],
                cell[:, :batch_size],
            )
            gates[:, step] = np.tanh(
                gates[:, step] + hidden[:, :batch_size] @ self.state_weights
            )
            # Rescale tanh to [0, 1] to get the sigmoid gates.
            gates[:, step, : 3 * hidden_size] = (
                0.5 + 0.5 * gates[:, step, : 3 * hidden_size]
            )
            cell = (
                forget_gate[:, step] * cell[:, :batch_size]
                + input_gate[:, step] * cell_gate[:, step]
            )
            cell_tanh[:, step] = np.tanh(cell)
            hidden_states[:, step] = hidden = output_gate[:, step] * cell_tanh[:, step]
        inverse_orders = np.argsort(orders, axis=1)

        def backward(grad_outputs: np.ndarray) -> list[np.ndarray]:
            grad_hidden_states = np.array(
                [
                    grad[order]
                    for grad, order in zip(
                        np.hsplit(grad_outputs, 2), orders, strict=True
                    )
                ]
            )
            grad_gates = np.concatenate(
                [
                    2
                    * gates[..., : 3 * hidden_size]
                    * (1 - gates[..., : 3 * hidden_size]),
                    1 - cell_gate**2,
                ],
                axis=2,
            )
            dhidden_dcell = output_gate * (1 - cell_tanh**2)
            state_weights_t = self.state_weights.transpose(0, 2, 1).copy()
            grad_hidden_next = grad_cell_next = np.zeros(
                (2, 0, hidden_size), gates.dtype
            )
            for step in reversed(steps):
                grad_hidden = grad_hidden_states[:, step]
                grad_hidden[:, : grad_hidden_next.shape[1]] += grad_hidden_next
                grad_cell = grad_hidden * dhidden_dcell[:, step]
                grad_cell[:, : grad_cell_next.shape[1]] += grad_cell_next
                grad_activations = (
                    grad_cell * cell_gate[:, step],
                    grad_cell * prev_cells[:, step],
                    grad_hidden * cell_tanh[:, step],
                    grad_cell * input_gate[:, step],
                )
                grad_gates[:, step] *= np.concatenate(grad_activations, axis=2)
                grad_hidden_next = grad_gates[:, step] @ state_weights_t
                grad_cell_next = grad_cell * forget_gate[:, step]
            grad_packed_inputs = grad_gates @ self.input_weights.transpose(0, 2, 1)
            grad_weights = [
                activations.transpose(0, 2, 1) @ grad_gates
                for activations in (packed_inputs, prev_hidden)
            ]
            return [
                grad_packed_inputs[0, inverse_orders[0]]
                + grad_packed_inputs[1, inverse_orders[1]],
                *grad_weights,
                grad_gates.sum(axis=1, keepdims=True),
            ]

        return (
            np.hstack(
                [
                    hidden_states[0, inverse_orders[0]],
                    hidden_states[1, inverse_orders[1]],
                ]
            ),
            backward,
        )
