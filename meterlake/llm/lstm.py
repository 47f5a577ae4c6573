"""A NumPy implementation of a bidirectional LSTM for sequence labelling."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from meterlake.llm.adam import sigmoid
from meterlake.llm.sequences import PackedSequenceOrder


@dataclass(frozen=True)
class _ForwardCache:
    """Forward-pass activations cached for the backward pass. Bidirectional arrays are in packed order."""

    order: PackedSequenceOrder
    embedded: np.ndarray
    gates: np.ndarray
    earlier_cells: np.ndarray
    earlier_states: np.ndarray
    context: np.ndarray
    probabilities: np.ndarray


class BidirectionalLstm:
    """Binary sequence labeller with a dense embedding layer, a bidirectional LSTM and a sigmoid output layer.

    The output layer takes each embedding concatenated with its forward and backward hidden states. Sequences are
    passed as the rows of a single feature matrix, along with their `lengths`.
    """

    def __init__(
        self,
        input_size: int,
        rng: np.random.Generator,
        embedding: int = 48,
        hidden: int = 24,
    ) -> None:
        def init_weights(*shape: int) -> np.ndarray:
            return rng.normal(0, shape[-2] ** -0.5, shape).astype(np.float32)

        self.hidden = hidden
        self.weights = {
            "embedding": init_weights(input_size, embedding),
            "embedding_bias": np.zeros(embedding, np.float32),
            "input": init_weights(2, embedding, 4 * hidden),
            "recurrent": init_weights(2, hidden, 4 * hidden),
            # Gate order: input, forget, output, cell candidate. The forget bias starts at 1 to preserve cell state.
            "gate_bias": np.tile(
                np.repeat(np.float32([0, 1, 0, 0]), hidden), (2, 1, 1)
            ),
            "output": init_weights(embedding + 2 * hidden, 1),
            "output_bias": np.zeros(1, np.float32),
        }

    def probabilities(self, features: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        return self._forward(features, lengths).probabilities

    def gradients(
        self, features: np.ndarray, lengths: np.ndarray, labels: np.ndarray
    ) -> dict[str, np.ndarray]:
        """Compute gradients of the mean cross-entropy loss using backpropagation through time."""
        weights = self.weights
        cache = self._forward(features, lengths)
        d_logits = ((cache.probabilities - labels) / len(labels))[:, None]
        d_context = d_logits @ weights["output"].T
        d_embedded, d_forward, d_backward = np.split(
            d_context, [-2 * self.hidden, -self.hidden], axis=1
        )
        d_gates = self._back_through_time(
            cache, cache.order.arrange(d_forward, d_backward)
        )
        d_lstm_inputs = cache.order.restore(d_gates @ weights["input"].swapaxes(1, 2))
        d_embedded = (d_embedded + sum(d_lstm_inputs)) * (cache.embedded > 0)
        return {
            "embedding": features.T @ d_embedded,
            "embedding_bias": d_embedded.sum(axis=0),
            "input": cache.order.arrange(cache.embedded, cache.embedded).swapaxes(1, 2)
            @ d_gates,
            "recurrent": cache.earlier_states.swapaxes(1, 2) @ d_gates,
            "gate_bias": d_gates.sum(axis=1, keepdims=True),
            "output": cache.context.T @ d_logits,
            "output_bias": d_logits.sum(axis=0),
        }

    def _forward(self, features: np.ndarray, lengths: np.ndarray) -> _ForwardCache:
        weights = self.weights
        order = PackedSequenceOrder(lengths)
        sigmoid_end = 3 * self.hidden
        embedded = np.maximum(
            features @ weights["embedding"] + weights["embedding_bias"], 0
        )
        gates = (
            order.arrange(embedded, embedded) @ weights["input"] + weights["gate_bias"]
        )
        prev_cells, prev_states, states = np.empty(
            (3, 2, len(features), self.hidden), gates.dtype
        )
        cell = state = np.zeros((2, len(lengths), self.hidden), gates.dtype)
        for step_slice, batch_size in order.steps():
            prev_cells[:, step_slice], prev_states[:, step_slice] = (
                cell[:, :batch_size],
                state[:, :batch_size],
            )
            step_gates = gates[:, step_slice]
            step_gates += state[:, :batch_size] @ weights["recurrent"]
            step_gates[..., :sigmoid_end], step_gates[..., sigmoid_end:] = sigmoid(
                step_gates[..., :sigmoid_end]
            ), np.tanh(step_gates[..., sigmoid_end:])
            input_gate, forget_gate, output_gate, candidate = self._parts(step_gates)
            cell = forget_gate * cell[:, :batch_size] + input_gate * candidate
            states[:, step_slice] = state = output_gate * np.tanh(cell)
        context = np.hstack([embedded, *order.restore(states)])
        probabilities = sigmoid(context @ weights["output"] + weights["output_bias"])[
            :, 0
        ]
        return _ForwardCache(
            order, embedded, gates, prev_cells, prev_states, context, probabilities
        )

    def _back_through_time(
        self, cache: _ForwardCache, d_states: np.ndarray
    ) -> np.ndarray:
        """Backpropagate the hidden state gradients to the gate pre-activations."""
        input_gate, forget_gate, output_gate, candidate = self._parts(cache.gates)
        tanh_cell = np.tanh(forget_gate * cache.earlier_cells + input_gate * candidate)
        d_state_d_cell = output_gate * (1 - tanh_cell**2)
        d_gates = np.concatenate(
            [
                candidate * input_gate * (1 - input_gate),
                cache.earlier_cells * forget_gate * (1 - forget_gate),
                tanh_cell * output_gate * (1 - output_gate),
                input_gate * (1 - candidate**2),
            ],
            axis=2,
        )
        recurrent_weights = self.weights["recurrent"].swapaxes(1, 2)
        d_cell_next = d_state_next = d_states[:, :0]
        for step_slice, _ in reversed(list(cache.order.steps())):
            d_state = d_states[:, step_slice]
            d_state[:, : d_state_next.shape[1]] += d_state_next
            d_cell = d_state * d_state_d_cell[:, step_slice]
            d_cell[:, : d_cell_next.shape[1]] += d_cell_next
            d_gates[:, step_slice] *= np.concatenate(
                [d_cell, d_cell, d_state, d_cell], axis=2
            )
            d_cell_next = d_cell * forget_gate[:, step_slice]
            d_state_next = d_gates[:, step_slice] @ recurrent_weights
        return d_gates

    def _parts(self, gates: np.ndarray) -> list[np.ndarray]:
        return [
            gates[..., start : start + self.hidden]
            for start in range(0, 4 * self.hidden, self.hidden)
        ]
