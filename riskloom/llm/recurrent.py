"""Forward and backward passes for a bidirectional gated recurrent unit (GRU) network with attention pooling.

Inputs have shape (time, window, feature). Hidden states have shape (time, unit, window), so that each gate is one
contiguous block of memory across all windows.
"""

from collections.abc import Mapping

import numpy as np

from riskloom.llm.learning import sigmoid

Weights = Mapping[str, np.ndarray]

_DIRECTIONS = (slice(None), slice(None, None, -1))


def init_weights(
    input_size: int, hidden_size: int, rng: np.random.Generator
) -> dict[str, np.ndarray]:
    """Initialize the weights. Each direction's matrix rows are ordered: update gate, reset gate, candidate state.

    Initially, larger inputs increase the hidden states, and larger states increase the attention score and the logit.
    """

    def sample_normal(*shape: int) -> np.ndarray:
        return (rng.standard_normal(shape) / np.sqrt(shape[-1])).astype(np.float32)

    output = np.abs(sample_normal(2 * hidden_size))
    return {
        "input": np.concatenate(
            [
                sample_normal(2, 2 * hidden_size, input_size),
                np.abs(sample_normal(2, hidden_size, input_size)),
            ],
            axis=1,
        ),
        "recurrent": 0.1 * sample_normal(2, 3 * hidden_size, hidden_size),
        "bias": np.zeros((2, 3 * hidden_size, 1), np.float32),
        "attention": 2 * output,
        "output": output,
        "intercept": np.full(1, -1, np.float32),
    }


class ForwardPass:
    """A forward pass that computes ``logits`` for a batch of windows. ``valid_mask`` is False at padded steps."""

    def __init__(self, weights: Weights, inputs: np.ndarray, valid_mask: np.ndarray):
        self._weights, self._inputs = weights, inputs
        self._steps = [
            self._run(direction, inputs[order])
            for direction, order in enumerate(_DIRECTIONS)
        ]
        direction_states = [
            np.stack([step[-1] for step in steps])[order]
            for steps, order in zip(self._steps, _DIRECTIONS)
        ]
        self._states = np.concatenate(direction_states, axis=1)

        attention_scores = np.where(
            valid_mask, weights["attention"] @ self._states, -np.inf
        )
        attention = np.exp(attention_scores - attention_scores.max(axis=0))
        self._attention, self._votes = (
            attention / attention.sum(axis=0),
            weights["output"] @ self._states,
        )
        self._pooled = (self._attention * self._votes).sum(axis=0)
        self.logits = self._pooled + weights["intercept"]

    def _run(self, direction: int, inputs: np.ndarray) -> list[tuple[np.ndarray, ...]]:
        input_weights, recurrent_weights, bias = (
            self._weights[name][direction] for name in ("input", "recurrent", "bias")
        )
        hidden_size = recurrent_weights.shape[1]
        state = np.zeros((hidden_size, inputs.shape[1]), inputs.dtype)
        steps = []
        for features in inputs:
            input_proj = input_weights @ features.T + bias
            recurrent_proj = recurrent_weights @ state
            prev_state = state
            gates = sigmoid(input_proj[:-hidden_size] + recurrent_proj[:-hidden_size])
            update = gates[:hidden_size]
            reset = gates[hidden_size:]
            recurrent_candidate = recurrent_proj[-hidden_size:]
            candidate = np.tanh(input_proj[-hidden_size:] + reset * recurrent_candidate)
            state = candidate + update * (prev_state - candidate)
            steps.append(
                (prev_state, update, reset, recurrent_candidate, candidate, state)
            )
        return steps

    def gradients(
        self, grad_logits: np.ndarray
    ) -> tuple[dict[str, np.ndarray], np.ndarray]:
        """Backpropagate ``grad_logits`` and return the loss gradients with respect to the weights and the inputs."""
        weights = self._weights
        grad_step_logits = grad_logits * self._attention
        grad_attention_scores = grad_step_logits * (self._votes - self._pooled)
        grad_weights = {name: np.zeros_like(values) for name, values in weights.items()}
        grad_weights["intercept"] += grad_logits.sum()
        grad_weights["output"] += np.einsum("tw,tuw->u", grad_step_logits, self._states)
        grad_weights["attention"] += np.einsum(
            "tw,tuw->u", grad_attention_scores, self._states
        )
        grad_states = grad_step_logits[:, None] * weights["output"][:, None]
        grad_states += grad_attention_scores[:, None] * weights["attention"][:, None]

        grad_inputs = np.zeros_like(self._inputs)
        for direction, (order, grad_direction_states) in enumerate(
            zip(_DIRECTIONS, np.split(grad_states, 2, axis=1))
        ):
            grad_state, grad_input_proj = 0, []
            for grad_from_pooling, step in zip(
                grad_direction_states[order][::-1], reversed(self._steps[direction])
            ):
                prev_state, update, reset, recurrent_candidate, candidate, _ = step
                grad_state = grad_state + grad_from_pooling
                grad_candidate = grad_state * (1 - update) * (1 - candidate**2)
                grad_update = (
                    grad_state * (prev_state - candidate) * update * (1 - update)
                )
                grad_reset = grad_candidate * recurrent_candidate * reset * (1 - reset)
                grad_input_proj.append(
                    np.concatenate([grad_update, grad_reset, grad_candidate])
                )
                grad_recurrent_proj = np.concatenate(
                    [grad_update, grad_reset, grad_candidate * reset]
                )
                grad_weights["recurrent"][direction] += (
                    grad_recurrent_proj @ prev_state.T
                )
                grad_state = (
                    grad_state * update
                    + weights["recurrent"][direction].T @ grad_recurrent_proj
                )
            grad_input_proj = np.stack(grad_input_proj[::-1])[order]
            grad_weights["input"][direction] = (grad_input_proj @ self._inputs).sum(
                axis=0
            )
            grad_weights["bias"][direction, :, 0] = grad_input_proj.sum(axis=(0, 2))
            grad_inputs += (
                grad_input_proj.transpose(0, 2, 1) @ weights["input"][direction]
            )
        return grad_weights, grad_inputs
