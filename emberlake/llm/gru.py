"""A bidirectional GRU with attention pooling (Cho et al., 2014; Yang et al., 2016).

Takes a batch of equal-length sequences with shape ``(steps, features, sequences)`` and outputs one logit per
sequence. Both directions are computed together, along a leading axis of size 2.
"""

from collections.abc import Mapping

import numpy as np

Weights = dict[str, np.ndarray]


def init_weights(
    rng: np.random.Generator, input_size: int, hidden_size: int
) -> Weights:
    shapes = {
        "input": (2, 3 * hidden_size, input_size),
        "recurrent": (2, 3 * hidden_size, hidden_size),
        "attention_key": (hidden_size // 2, 2 * hidden_size),
        "attention_query": (hidden_size // 2,),
        "output": (2 * hidden_size,),
    }
    weights = {
        name: rng.normal(0, shape[-1] ** -0.5, shape).astype(np.float32)
        for name, shape in shapes.items()
    }
    return weights | {"bias": np.zeros(1, np.float32)}


def sigmoid(values: np.ndarray) -> np.ndarray:
    with np.errstate(over="ignore"):
        return 1 / (1 + np.exp(-values))


class ForwardPass:
    """A forward pass over one batch. Attention ignores padding steps, where ``mask`` is false."""

    def __init__(
        self,
        weights: Weights,
        inputs: np.ndarray,
        mask: np.ndarray,
        for_training: bool = False,
    ):
        self._weights = weights
        self._inputs = np.stack([inputs, inputs[::-1]], axis=1)
        self._steps = []
        (seq_len, _, batch_size), hidden_size = (
            inputs.shape,
            weights["recurrent"].shape[-1],
        )
        state = np.zeros((2, hidden_size, batch_size), inputs.dtype)
        self._states = np.empty((seq_len, 2 * hidden_size, batch_size), inputs.dtype)
        for step, step_inputs in enumerate(self._inputs):
            input_proj = weights["input"] @ step_inputs
            hidden_proj = weights["recurrent"] @ state
            gates = sigmoid(input_proj[:, hidden_size:] + hidden_proj[:, hidden_size:])
            update = gates[:, :hidden_size]
            reset = gates[:, hidden_size:]
            candidate = np.tanh(
                input_proj[:, :hidden_size] + reset * hidden_proj[:, :hidden_size]
            )
            if for_training:
                self._steps.append(
                    (state, update, reset, candidate, hidden_proj[:, :hidden_size])
                )
            state = state + update * (candidate - state)
            self._states[step, :hidden_size], self._states[-1 - step, hidden_size:] = (
                state
            )

        self._keys = np.tanh(weights["attention_key"] @ self._states)
        scores = np.where(mask, weights["attention_query"] @ self._keys, -1e9)
        scores = np.exp(scores - scores.max(axis=0))
        self.attention, self._votes = (
            scores / scores.sum(axis=0),
            weights["output"] @ self._states,
        )
        self.logits = (self.attention * self._votes).sum(axis=0) + weights["bias"]

    def gradients(self, grad_logits: np.ndarray) -> tuple[Weights, np.ndarray]:
        """Compute the loss gradients with respect to the weights and inputs using backpropagation through time."""
        weights = self._weights
        hidden_size = self._weights["recurrent"].shape[-1]
        grad_step_logits = self.attention * grad_logits
        grad_scores = grad_step_logits * (self._votes - (self.logits - weights["bias"]))
        grad_keys = (
            weights["attention_query"][:, None]
            * grad_scores[:, None]
            * (1 - self._keys**2)
        )
        grad_states = (
            weights["output"][:, None] * grad_step_logits[:, None]
            + weights["attention_key"].T @ grad_keys
        )

        grad_state = 0
        grad_input_proj = []
        grad_hidden_proj = []
        for step, (prev_state, update, reset, candidate, hidden_proj) in reversed(
            list(enumerate(self._steps))
        ):
            grad_state = grad_state + np.stack(
                [grad_states[step, :hidden_size], grad_states[-1 - step, hidden_size:]]
            )
            grad_candidate = grad_state * update * (1 - candidate**2)
            grad_update = grad_state * (candidate - prev_state) * update * (1 - update)
            grad_reset = grad_candidate * hidden_proj * reset * (1 - reset)
            grad_input_proj.append(
                np.concatenate([grad_candidate, grad_update, grad_reset], axis=1)
            )
            grad_hidden_proj.append(
                np.concatenate(
                    [grad_candidate * reset, grad_update, grad_reset], axis=1
                )
            )
            grad_state = (
                grad_state * (1 - update)
                + _transpose(weights["recurrent"]) @ grad_hidden_proj[-1]
            )

        grad_input_proj = np.array(grad_input_proj[::-1])
        grad_hidden_proj = np.array(grad_hidden_proj[::-1])
        grad_inputs = _transpose(weights["input"]) @ grad_input_proj
        grad_weights = {
            "input": (grad_input_proj @ _transpose(self._inputs)).sum(axis=0),
            "recurrent": (
                grad_hidden_proj
                @ _transpose(np.array([step[0] for step in self._steps]))
            ).sum(axis=0),
            "attention_key": (grad_keys @ _transpose(self._states)).sum(axis=0),
            "attention_query": np.einsum("tkn,tn->k", self._keys, grad_scores),
            "output": np.einsum("tkn,tn->k", self._states, grad_step_logits),
            "bias": grad_logits.sum(keepdims=True),
        }
        return grad_weights, grad_inputs[:, 0] + grad_inputs[::-1, 1]


class Adam:
    """Adam optimizer (Kingma and Ba, 2015). Clips gradients to a global norm of 1, then updates weights in place."""

    def __init__(self, weights: Weights):
        self._weights, self._count = weights, 0
        self._moments = {
            name: np.zeros((2, *value.shape), value.dtype)
            for name, value in weights.items()
        }

    def step(self, gradients: Weights, learning_rates: Mapping[str, float]) -> None:
        self._count += 1
        norm = max(
            1.0,
            float(
                np.sqrt(
                    sum(np.square(gradient).sum() for gradient in gradients.values())
                )
            ),
        )
        for name, gradient in gradients.items():
            first_moment, second_moment = self._moments[name]
            first_moment += 0.1 * (gradient / norm - first_moment)
            second_moment += 0.01 * (np.square(gradient / norm) - second_moment)
            denominator = np.sqrt(second_moment / (1 - 0.99**self._count)) + 1e-6
            self._weights[name] -= (
                learning_rates[name]
                * first_moment
                / (1 - 0.9**self._count)
                / denominator
            )


def _transpose(matrices: np.ndarray) -> np.ndarray:
    return matrices.swapaxes(-1, -2)
