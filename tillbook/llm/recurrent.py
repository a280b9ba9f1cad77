"""A bidirectional GRU with attention pooling that outputs one logit per sequence."""

from __future__ import annotations

import numpy as np

Parameters = dict[str, np.ndarray]


def sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 * np.tanh(0.5 * values) + 0.5


def init_parameters(inputs: int, hidden: int, rng: np.random.Generator) -> Parameters:
    """Initialise the update, reset and candidate weights for both directions, plus the attention and output layers."""
    shapes = {
        "input": (2, 3 * hidden, inputs),
        "recurrent": (2, 3 * hidden, hidden),
        "key": (hidden, 2 * hidden),
        "query": (hidden,),
        "output": (2 * hidden,),
    }
    weights = {
        name: rng.normal(0, shape[-1] ** -0.5, shape).astype(np.float32)
        for name, shape in shapes.items()
    }
    return {**weights, "bias": np.zeros(1, np.float32)}


class ForwardPass:
    """A forward pass over `inputs` of shape (time, batch, channel). Steps where `mask` is false are skipped as padding.

    The gates have no bias term, so one input channel should be constant. Internally, the batch axis comes last
    to keep each gate contiguous in memory, and both directions are computed in the same vectorised operations.
    """

    def __init__(
        self,
        parameters: Parameters,
        inputs: np.ndarray,
        mask: np.ndarray,
        keep_gates: bool = False,
    ):
        self.parameters, self.gates = parameters, []
        self.hidden = hidden = parameters["recurrent"].shape[2]
        self.inputs = np.stack([inputs, inputs[::-1]], axis=1)
        step_mask = np.stack([mask, mask[::-1]], axis=1)[:, :, None].astype(
            inputs.dtype
        )

        self.states = np.empty((len(inputs), 2 * hidden, inputs.shape[1]), inputs.dtype)
        state = np.zeros((2, hidden, inputs.shape[1]), inputs.dtype)
        for step in range(len(inputs)):
            x_proj = parameters["input"] @ self.inputs[step].mT
            h_proj = parameters["recurrent"] @ state
            gates = sigmoid(x_proj[:, : 2 * hidden] + h_proj[:, : 2 * hidden])
            update = gates[:, :hidden] * step_mask[step]
            reset = gates[:, hidden:]
            cand_proj = h_proj[:, 2 * hidden :]
            candidate = np.tanh(x_proj[:, 2 * hidden :] + reset * cand_proj)
            if keep_gates:
                self.gates.append((state, update, reset, cand_proj, candidate))
            state = state + update * (candidate - state)
            self.states[step, :hidden], self.states[-1 - step, hidden:] = state

        self.keys = np.tanh(parameters["key"] @ self.states)
        scores = np.where(mask, parameters["query"] @ self.keys, -1e9)
        weights = np.exp(scores - scores.max(axis=0))
        self.attention = weights / weights.sum(axis=0)
        self.votes = parameters["output"] @ self.states
        self.logits = (self.attention * self.votes).sum(axis=0) + parameters["bias"]

    def gradients(self, grad_logits: np.ndarray) -> tuple[Parameters, np.ndarray]:
        """Backpropagate `grad_logits` and return the parameter and input gradients. Requires `keep_gates=True`."""
        parameters, hidden = self.parameters, self.hidden
        grad_step_logits = self.attention * grad_logits
        grad_scores = grad_step_logits * (self.votes - self.logits + parameters["bias"])
        grad_keys = (
            grad_scores[:, None] * parameters["query"][:, None] * (1 - self.keys**2)
        )
        grad_states = (
            grad_step_logits[:, None] * parameters["output"][:, None]
            + parameters["key"].T @ grad_keys
        )
        gradients = {
            "input": np.zeros_like(parameters["input"]),
            "recurrent": np.zeros_like(parameters["recurrent"]),
            "key": (grad_keys @ self.states.mT).sum(axis=0),
            "query": np.einsum("tkb,tb->k", self.keys, grad_scores),
            "output": np.einsum("thb,tb->h", self.states, grad_step_logits),
            "bias": grad_logits.sum(keepdims=True),
        }

        grad_inputs = np.empty_like(self.inputs)
        grad_state = 0
        for step, (state, update, reset, cand_proj, candidate) in reversed(
            list(enumerate(self.gates))
        ):
            grad_state = grad_state + np.stack(
                [grad_states[step, :hidden], grad_states[-1 - step, hidden:]]
            )
            grad_candidate = grad_state * update * (1 - candidate**2)
            grad_update = grad_state * (candidate - state) * update * (1 - update)
            grad_reset = grad_candidate * cand_proj * reset * (1 - reset)
            grad_x_proj = np.concatenate(
                [grad_update, grad_reset, grad_candidate], axis=1
            )
            grad_h_proj = np.concatenate(
                [grad_update, grad_reset, grad_candidate * reset], axis=1
            )
            gradients["input"] += grad_x_proj @ self.inputs[step]
            gradients["recurrent"] += grad_h_proj @ state.mT
            grad_inputs[step] = grad_x_proj.mT @ parameters["input"]
            grad_state = (
                grad_state * (1 - update) + parameters["recurrent"].mT @ grad_h_proj
            )
        return gradients, grad_inputs[:, 0] + grad_inputs[::-1, 1]


class Adam:
    """The Adam optimiser with the standard decay rates (0.9 and 0.999). Updates the parameters in place."""

    def __init__(self, parameters: Parameters):
        self.parameters, self.steps = parameters, 0
        self.moments = {
            name: np.zeros((2, *values.shape), values.dtype)
            for name, values in parameters.items()
        }

    def descend(self, gradients: Parameters, learning_rate: float) -> None:
        self.steps += 1
        for name, gradient in gradients.items():
            first_moment, second_moment = self.moments[name]
            first_moment += 0.1 * (gradient - first_moment)
            second_moment += 0.001 * (gradient**2 - second_moment)
            denominator = np.sqrt(second_moment / (1 - 0.999**self.steps)) + 1e-8
            self.parameters[name] -= (
                learning_rate * first_moment / (1 - 0.9**self.steps) / denominator
            )
