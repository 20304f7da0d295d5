"""A small neural network that predicts a masked token from its context window.

The window's embeddings are concatenated and passed through one ReLU hidden layer. The output is a
two-level hierarchical softmax (Goodman, ICASSP 2001): first the symbol's group, then the symbol within
that group, so a prediction costs two small softmaxes instead of one over the whole vocabulary.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np

from kindred.llm.arrays import lengths_to_offsets

# Logits are clipped to this magnitude so that exp() neither overflows nor underflows in float32.
_LOGIT_LIMIT = 40.0


@dataclass(frozen=True)
class NetworkConfig:
    """Network dimensions. `reach` is the number of context tokens on each side."""

    reach: int = 2
    inputs: int = 4096
    embedding: int = 12
    hidden: int = 24
    groups: int = 32
    group_size: int = 32

    @property
    def outputs(self) -> int:
        """The output vocabulary size."""
        return self.groups * self.group_size

    @property
    def layers(self) -> dict[str, tuple[int, ...]]:
        """The shape of each layer's parameters."""
        return {
            "embeddings": (self.inputs, self.embedding),
            "hidden": (2 * self.reach * self.embedding, self.hidden),
            "hidden_bias": (self.hidden,),
            "group": (self.hidden, self.groups),
            "group_bias": (self.groups,),
            "member": (self.groups, self.hidden, self.group_size),
            "member_bias": (self.groups, self.group_size),
        }

    def views(self, flat_params: np.ndarray) -> dict[str, np.ndarray]:
        """Return per-layer views into a flat parameter vector."""
        offsets = lengths_to_offsets(
            [math.prod(shape) for shape in self.layers.values()]
        )
        return {
            name: flat_params[start:end].reshape(shape)
            for (name, shape), (start, end) in zip(
                self.layers.items(), pairwise(offsets)
            )
        }


def _exponentiate_logits(logits: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Clip and exponentiate logits in place; return the result and its row sums."""
    np.exp(logits.clip(-_LOGIT_LIMIT, _LOGIT_LIMIT, out=logits), out=logits)
    return logits, logits @ np.ones(logits.shape[1], logits.dtype)


class WindowNetwork:
    """The network and its `weights`. A batch is a matrix of windows plus targets, and must be sorted by target."""

    def __init__(self, config: NetworkConfig, weights: np.ndarray):
        self.architecture, self.weights = config, weights
        self._layers = config.views(weights)

    @classmethod
    def untrained(
        cls, config: NetworkConfig, symbol_counts: np.ndarray
    ) -> "WindowNetwork":
        """Initialize a network that predicts the smoothed unigram distribution, regardless of context."""
        num_params = sum(math.prod(shape) for shape in config.layers.values())
        network = cls(config, np.zeros(num_params, np.float32))
        rng = np.random.default_rng(0)
        layers = network._layers
        counts = symbol_counts.reshape(config.groups, -1) + 0.5
        layers["embeddings"][:] = rng.normal(0, 0.1, layers["embeddings"].shape)
        layers["hidden"][:] = rng.normal(
            0, math.sqrt(2 / len(layers["hidden"])), layers["hidden"].shape
        )
        layers["group_bias"][:] = np.log(counts.sum(axis=1) / counts.sum())
        layers["member_bias"][:] = np.log(counts / counts.sum(axis=1, keepdims=True))
        return network

    def _group_rows(self, groups: np.ndarray) -> Iterator[tuple[int, slice]]:
        offsets = np.searchsorted(
            groups, np.arange(self.architecture.groups + 1)
        ).tolist()
        return (
            (group, slice(start, end))
            for group, (start, end) in enumerate(pairwise(offsets))
            if start < end
        )

    def _forward(
        self, windows: np.ndarray, groups: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Return the window embeddings, hidden activations, group logits, and member logits for the given groups."""
        layers = self._layers
        embedded = layers["embeddings"].take(windows, axis=0).reshape(len(windows), -1)
        hidden = np.maximum(embedded @ layers["hidden"] + layers["hidden_bias"], 0)
        member_logits = layers["member_bias"].take(groups, axis=0)
        for group, rows in self._group_rows(groups):
            member_logits[rows] += hidden[rows] @ layers["member"][group]
        return (
            embedded,
            hidden,
            hidden @ layers["group"] + layers["group_bias"],
            member_logits,
        )

    def log_probabilities(self, windows: np.ndarray, targets: np.ndarray) -> np.ndarray:
        """Return the natural log probability of each target given its window."""
        groups, members = np.divmod(targets, self.architecture.group_size)
        *_, group_logits, member_logits = self._forward(windows, groups)
        (group_exp, group_sums), (member_exp, member_sums) = _exponentiate_logits(
            group_logits
        ), _exponentiate_logits(member_logits)
        rows = np.arange(len(targets))
        return np.log(group_exp[rows, groups] / group_sums) + np.log(
            member_exp[rows, members] / member_sums
        )

    def gradient(self, windows: np.ndarray, targets: np.ndarray) -> np.ndarray:
        """Return the gradient of the batch's mean cross-entropy loss, in the same layout as the weights."""

        def compute_logit_grad(logits: np.ndarray, labels: np.ndarray) -> np.ndarray:
            grad, sums = _exponentiate_logits(logits)
            grad /= sums[:, None]
            grad[np.arange(len(labels)), labels] -= 1
            return grad

        groups, members = np.divmod(targets, self.architecture.group_size)
        embedded, hidden, group_logits, member_logits = self._forward(windows, groups)
        group_grad = compute_logit_grad(group_logits, groups)
        member_grad = compute_logit_grad(member_logits, members)
        flat_grad = np.zeros_like(self.weights)
        ones = np.ones(len(targets), self.weights.dtype)
        layers = self._layers
        layer_grads = self.architecture.views(flat_grad)

        hidden_grad = group_grad @ layers["group"].T
        layer_grads["group"][:], layer_grads["group_bias"][:] = (
            hidden.T @ group_grad,
            ones @ group_grad,
        )
        for group, rows in self._group_rows(groups):
            hidden_grad[rows] += member_grad[rows] @ layers["member"][group].T
            layer_grads["member"][group] = hidden[rows].T @ member_grad[rows]
            layer_grads["member_bias"][group] = ones[rows] @ member_grad[rows]
        hidden_grad *= hidden > 0
        layer_grads["hidden"][:], layer_grads["hidden_bias"][:] = (
            embedded.T @ hidden_grad,
            ones @ hidden_grad,
        )
        flat_indices = windows.reshape(-1, 1) * self.architecture.embedding + np.arange(
            self.architecture.embedding
        )
        np.add.at(
            layer_grads["embeddings"].ravel(),
            flat_indices.ravel(),
            (hidden_grad @ layers["hidden"].T).ravel(),
        )
        return flat_grad / len(targets)


class Adam:
    """The Adam optimizer (Kingma and Ba, ICLR 2015). Updates `weights` in place."""

    def __init__(self, weights: np.ndarray, learning_rate: float):
        self._weights = weights
        self._rate = learning_rate
        self._steps = 0
        self._mean = np.zeros_like(weights)
        self._square = np.zeros_like(weights)

    def step(self, gradient: np.ndarray) -> None:
        """Update the weights using one batch's gradient."""
        self._steps += 1
        self._mean += 0.1 * (gradient - self._mean)
        self._square += 0.01 * (gradient * gradient - self._square)
        step_size = (
            self._rate * math.sqrt(1 - 0.99**self._steps) / (1 - 0.9**self._steps)
        )
        self._weights -= step_size * self._mean / (np.sqrt(self._square) + 1e-7)
