"""Forward and backward passes of a bidirectional GRU with attention pooling (one logit per window).

Follows Cho et al. (2014) for the cell and Yang et al., "Hierarchical attention networks for
document classification" (2016) for the pooling. Each window is a column of indices into an
embedding table, so gate input projections are computed once per distinct word. Index 0 is padding.
"""

import numpy as np

Weights = dict[str, np.ndarray]

_DIRECTIONS = (slice(None), slice(None, None, -1))
_NUM_GATES = 3


def init_weights(
    input_size: int, hidden_size: int, rng: np.random.Generator
) -> Weights:
    """Initialize weights. Cell weights are indexed by direction and gate (update, reset, candidate)."""

    def scaled_normal(*shape: int, fan_in: int) -> np.ndarray:
        return (rng.standard_normal(shape) / np.sqrt(fan_in)).astype(np.float32)

    return {
        "input": scaled_normal(
            2, _NUM_GATES, input_size, hidden_size, fan_in=input_size
        ),
        "recurrent": scaled_normal(
            2, _NUM_GATES, hidden_size, hidden_size, fan_in=hidden_size
        ),
        "gate_bias": np.zeros((2, _NUM_GATES, 1, hidden_size), np.float32),
        "attention": scaled_normal(
            2 * hidden_size, hidden_size, fan_in=2 * hidden_size
        ),
        "focus": scaled_normal(hidden_size, fan_in=hidden_size),
        "output": np.zeros(2 * hidden_size, np.float32),
        "output_bias": np.zeros(1, np.float32),
    }


def sigmoid(values: np.ndarray) -> np.ndarray:
    """Compute the logistic function, using tanh to avoid overflow."""
    return 0.5 + 0.5 * np.tanh(0.5 * values)


def project_gate_inputs(weights: Weights, embeddings: np.ndarray) -> np.ndarray:
    """Compute each embedding's input projection for every gate and direction."""
    return embeddings @ weights["input"] + weights["gate_bias"]


class ForwardPass:
    """A forward pass that computes `logits` for windows of shape (steps, batch)."""

    def __init__(
        self,
        weights: Weights,
        gate_inputs: np.ndarray,
        windows: np.ndarray,
        learn: bool = False,
    ):
        self._weights, self._windows = weights, windows
        self._steps = ([], [])
        hidden_size = gate_inputs.shape[-1]
        states = np.empty((*windows.shape, 2, hidden_size), gate_inputs.dtype)
        for direction, step_order in enumerate(_DIRECTIONS):
            state = np.zeros((windows.shape[1], hidden_size), gate_inputs.dtype)
            for step in range(len(windows))[step_order]:
                input_proj = gate_inputs[direction].take(windows[step], axis=1)
                hidden_proj = state @ weights["recurrent"][direction]
                update, reset = sigmoid(input_proj[:2] + hidden_proj[:2])
                candidate = np.tanh(input_proj[2] + reset * hidden_proj[2])
                if learn:
                    self._steps[direction].append(
                        (step, state, update, reset, candidate, hidden_proj[2])
                    )
                states[step, :, direction] = state = candidate + update * (
                    state - candidate
                )

        self._states = states.reshape(*windows.shape, 2 * hidden_size)
        self._keys = np.tanh(self._states @ weights["attention"])
        scores = np.where(windows > 0, self._keys @ weights["focus"], -1e4)
        exp_scores = np.exp(scores - scores.max(axis=0))
        self._shares = exp_scores / exp_scores.sum(axis=0)
        self._votes = self._states @ weights["output"]
        self._pooled = (self._shares * self._votes).sum(axis=0)
        self.logits = self._pooled + weights["output_bias"]

    def gradients(
        self, embeddings: np.ndarray, d_logits: np.ndarray
    ) -> tuple[Weights, np.ndarray]:
        """Backpropagate `d_logits` to get weight and embedding gradients. Requires `learn=True`."""
        weights, states = self._weights, self._states
        d_step_logits = self._shares * d_logits
        d_scores = d_step_logits * (self._votes - self._pooled)
        d_keys = d_scores[..., None] * weights["focus"] * (1 - self._keys**2)
        d_states = (
            d_step_logits[..., None] * weights["output"]
            + d_keys @ weights["attention"].T
        )
        grads = {
            key: np.zeros_like(weights[key])
            for key in ("input", "recurrent", "gate_bias")
        }
        grads["output_bias"] = d_logits.sum(keepdims=True)
        grads["output"] = np.tensordot(d_step_logits, states, 2)
        grads["focus"] = np.tensordot(d_scores, self._keys, 2)
        grads["attention"] = np.tensordot(states, d_keys, ((0, 1), (0, 1)))

        inputs = embeddings[self._windows]
        d_inputs = np.zeros_like(inputs)
        for direction, d_outputs in enumerate(np.split(d_states, 2, axis=-1)):
            d_state = 0
            for step, prev_state, update, reset, candidate, hidden_proj in reversed(
                self._steps[direction]
            ):
                d_state = d_state + d_outputs[step]
                d_candidate = d_state * (1 - update) * (1 - candidate**2)
                d_update = d_state * (prev_state - candidate) * update * (1 - update)
                d_reset = d_candidate * hidden_proj * reset * (1 - reset)
                d_input_proj = np.array([d_update, d_reset, d_candidate])
                d_hidden_proj = np.array([d_update, d_reset, d_candidate * reset])
                grads["input"][direction] += inputs[step].T @ d_input_proj
                grads["recurrent"][direction] += prev_state.T @ d_hidden_proj
                grads["gate_bias"][direction] += d_input_proj.sum(axis=1, keepdims=True)
                d_inputs[step] += (d_input_proj @ weights["input"][direction].mT).sum(
                    axis=0
                )
                d_state_via_gates = (
                    d_hidden_proj @ weights["recurrent"][direction].mT
                ).sum(axis=0)
                d_state = d_state * update + d_state_via_gates
        d_embeddings = np.zeros_like(embeddings)
        np.add.at(d_embeddings, self._windows, d_inputs)
        return grads, d_embeddings


class Adam:
    """Adam optimizer (Kingma and Ba, 2015)."""

    def __init__(self):
        self._steps, self._moments = 0, {}

    def step(self, weights: Weights, grads: Weights, learning_rate: float) -> None:
        """Update the weights in place."""
        self._steps += 1
        bias_correction = (1 - 0.999**self._steps) ** 0.5 / (1 - 0.9**self._steps)
        for name, grad in grads.items():
            mean, mean_square = self._moments.get(name, (0, 0))
            mean = 0.9 * mean + 0.1 * grad
            mean_square = 0.999 * mean_square + 0.001 * grad**2
            self._moments[name] = mean, mean_square
            weights[name] -= (
                learning_rate * bias_correction * mean / (np.sqrt(mean_square) + 1e-7)
            )
