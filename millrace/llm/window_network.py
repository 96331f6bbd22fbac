"""A small neural network that predicts a masked token from its left and right context.

The context embeddings are concatenated and fed to a single tanh layer. The output is a hierarchical softmax over a
tree whose leaves are the tokens: at each level a softmax selects a branch, gated by the current node.
Probabilities are exact and sum to one, and need only a few small softmaxes instead of one over the whole vocabulary.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache
from typing import NamedTuple

import numpy as np

_MAX_LOGIT = 30
# Small enough for a batch's activations to fit in a CPU core's cache.
_WINDOWS_PER_BATCH = 1024
# For tables with up to this many rows, a one-hot matrix product is faster than an indexed scatter-add.
_SMALL_TABLE_THRESHOLD = 64


@dataclass(frozen=True)
class Architecture:
    """Network dimensions: `reach` context tokens per side, and an output tree of depth `levels` and fan-out `branches`."""

    reach: int = 2
    branches: int = 16
    levels: int = 3
    embedding: int = 16
    hidden: int = 32

    @property
    def tokens(self) -> int:
        """The vocabulary size, which is also the id of the padding token."""
        return self.branches**self.levels

    def shapes(self) -> dict[str, tuple[int, ...]]:
        levels = range(self.levels)
        return {
            "embeddings": (self.tokens + 1, self.embedding),
            "hidden_weights": (2 * self.reach * self.embedding, self.hidden),
            "hidden_bias": (1, self.hidden),
            **{
                f"gates{level}": (self.branches**level, self.hidden)
                for level in levels[1:]
            },
            **{f"weights{level}": (self.hidden, self.branches) for level in levels},
            **{
                f"bias{level}": (self.branches**level, self.branches)
                for level in levels
            },
        }

    def windows(self, ids: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Build one row per position in a text: the target token, then its context tokens from left to right."""
        padding = np.full(self.reach, self.tokens, ids.dtype)
        offsets = [
            self.reach,
            *range(self.reach),
            *range(self.reach + 1, 2 * self.reach + 1),
        ]
        padded = np.concatenate([padding, ids, padding])
        return np.stack([padded[offset:].take(positions) for offset in offsets], axis=1)


class _TreeLevelOutput(NamedTuple):
    """One tree level's activations for a batch. `taken` is the index of each target branch in the flattened `odds`."""

    nodes: np.ndarray
    gates: np.ndarray | None
    gated: np.ndarray
    odds: np.ndarray
    taken: np.ndarray


class WindowNetwork:
    """Masked-token model. All weights are views into the flat `parameters` array that is trained, serialized and averaged."""

    def __init__(self, architecture: Architecture, parameters: np.ndarray):
        self.architecture = architecture
        self.parameters = parameters
        shapes = architecture.shapes()
        views = np.split(
            parameters, np.cumsum([math.prod(shape) for shape in shapes.values()])[:-1]
        )
        self._weights = {
            name: view.reshape(shape)
            for (name, shape), view in zip(shapes.items(), views)
        }

    def __reduce__(self):
        return WindowNetwork, (self.architecture, self.parameters)

    @classmethod
    def untrained(
        cls, architecture: Architecture, counts: np.ndarray, seed: int
    ) -> "WindowNetwork":
        """Initialize a network that ignores the context and predicts the unigram distribution given by `counts`."""
        network = cls(
            architecture,
            np.zeros(sum(map(math.prod, architecture.shapes().values())), np.float32),
        )
        weights = network._weights
        rng = np.random.default_rng(seed)
        weights["embeddings"][:] = rng.normal(0, 0.1, weights["embeddings"].shape)
        fan_in = len(weights["hidden_weights"])
        weights["hidden_weights"][:] = rng.normal(
            0, fan_in**-0.5, weights["hidden_weights"].shape
        )
        for level in range(architecture.levels):
            subtree_counts = (
                (counts + 0.01).reshape(*weights[f"bias{level}"].shape, -1).sum(axis=2)
            )
            weights[f"bias{level}"][:] = np.log(
                subtree_counts / subtree_counts.sum(axis=1, keepdims=True)
            )
            if level:
                weights[f"gates{level}"][:] = 1
        return network

    def log_probabilities(self, windows: np.ndarray) -> np.ndarray:
        """Return the natural log-probability of each window's target token given its context."""
        probabilities = np.ones(len(windows))
        ones = np.ones(self.architecture.branches, self.parameters.dtype)
        for start in range(0, len(windows), _WINDOWS_PER_BATCH):
            batch_slice = slice(start, start + _WINDOWS_PER_BATCH)
            for output in self._choices(
                windows[batch_slice, 0], self._encode(windows[batch_slice, 1:])[1]
            ):
                probabilities[batch_slice] *= output.odds.take(output.taken) / (
                    output.odds @ ones
                )
        return np.log(probabilities)

    def gradient(self, windows: np.ndarray) -> np.ndarray:
        """Return the gradient of the mean negative log-likelihood, in the same layout as `parameters`."""
        accumulator = WindowNetwork(self.architecture, np.zeros_like(self.parameters))
        for start in range(0, len(windows), _WINDOWS_PER_BATCH):
            self._add_gradient(
                windows[start : start + _WINDOWS_PER_BATCH], accumulator._weights
            )
        return np.multiply(
            accumulator.parameters, 1 / len(windows), out=accumulator.parameters
        )

    def trained(
        self, windows: np.ndarray, num_steps: int, learning_rate: float
    ) -> "WindowNetwork":
        """Return a copy trained with Adam for one epoch of `num_steps` batches, with linear learning rate decay to zero.

        The moments are stored as decaying sums, 10 and 100 times their moving averages. These factors cancel in the update.
        """
        network = WindowNetwork(self.architecture, self.parameters.copy())
        first_moment = np.zeros_like(self.parameters)
        second_moment = np.zeros_like(self.parameters)
        for step, batch in enumerate(np.array_split(windows, num_steps), 1):
            update = network.gradient(batch)
            first_moment *= 0.9
            first_moment += update
            second_moment *= 0.99
            second_moment += np.square(update, out=update)
            np.add(np.sqrt(second_moment, out=update), 1e-3, out=update)
            np.divide(first_moment, update, out=update)
            update *= (
                learning_rate
                * (1 - (step - 1) / num_steps)
                * math.sqrt(1 - 0.99**step)
                / (1 - 0.9**step)
            )
            network.parameters -= update
        return network

    def _encode(self, context_ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        inputs = (
            self._weights["embeddings"]
            .take(context_ids, axis=0)
            .reshape(len(context_ids), -1)
        )
        hidden = inputs @ self._weights["hidden_weights"]
        hidden += self._weights["hidden_bias"]
        return inputs, np.tanh(hidden, out=hidden)

    def _choices(
        self, tokens: np.ndarray, hidden: np.ndarray
    ) -> Iterator[_TreeLevelOutput]:
        weights = self._weights
        branches = self.architecture.branches
        levels = self.architecture.levels
        tokens, row_starts = tokens.astype(np.intp), np.arange(
            0, len(tokens) * branches, branches
        )
        nodes = np.zeros_like(tokens)
        for level in range(levels):
            gates = weights[f"gates{level}"].take(nodes, axis=0) if level else None
            gated = hidden * gates if level else hidden
            scores = gated @ weights[f"weights{level}"]
            scores += weights[f"bias{level}"].take(nodes, axis=0)
            np.exp(scores.clip(-_MAX_LOGIT, _MAX_LOGIT, out=scores), out=scores)
            children = tokens // branches ** (levels - 1 - level)
            yield _TreeLevelOutput(
                nodes, gates, gated, scores, row_starts + children - nodes * branches
            )
            nodes = children

    def _add_gradient(self, windows: np.ndarray, grads: dict[str, np.ndarray]) -> None:
        """Backpropagate a batch and accumulate into `grads`. Activations are overwritten once they are no longer needed."""
        weights = self._weights
        ones = np.ones((self.architecture.branches,) * 2, self.parameters.dtype)
        inputs, hidden = self._encode(windows[:, 1:])
        for level, (nodes, gates, gated, logit_grad, target_indices) in enumerate(
            self._choices(windows[:, 0], hidden)
        ):
            logit_grad /= logit_grad @ ones
            logit_grad.ravel()[target_indices] -= 1
            grads[f"weights{level}"] += gated.T @ logit_grad
            _scatter_add_rows(grads[f"bias{level}"], nodes, logit_grad)
            gated_grad = logit_grad @ weights[f"weights{level}"].T.copy()
            if gates is None:
                hidden_grad, root_nodes = gated_grad, nodes
            else:
                hidden_grad += np.multiply(gated_grad, gates, out=gates)
                _scatter_add_rows(
                    grads[f"gates{level}"],
                    nodes,
                    np.multiply(gated_grad, hidden, out=gated_grad),
                )
        hidden_grad *= np.subtract(1, np.square(hidden, out=hidden), out=hidden)
        grads["hidden_weights"] += inputs.T @ hidden_grad
        _scatter_add_rows(grads["hidden_bias"], root_nodes, hidden_grad)
        input_grad = np.matmul(
            hidden_grad, weights["hidden_weights"].T.copy(), out=inputs
        )
        _scatter_add_rows(
            grads["embeddings"],
            windows[:, 1:].ravel(),
            input_grad.reshape(-1, self.architecture.embedding),
        )


def _scatter_add_rows(table: np.ndarray, indices: np.ndarray, rows: np.ndarray) -> None:
    """Add `rows` to `table` in place at the given row `indices`. Duplicate indices accumulate."""
    if len(table) <= _SMALL_TABLE_THRESHOLD:
        table += _one_hot(len(table)).take(indices, axis=0).T @ rows
        return
    if table.dtype == np.float32 and table.shape[1] % 2 == 0:
        # View as complex64 to add two float32 values per operation.
        table = table.view(np.complex64)
        rows = rows.view(np.complex64)
    np.add.at(
        table.ravel(),
        _flat_indices(*table.shape).take(indices, axis=0).ravel(),
        rows.ravel(),
    )


@cache
def _one_hot(size: int) -> np.ndarray:
    return np.eye(size, dtype=np.float32)


@cache
def _flat_indices(height: int, width: int) -> np.ndarray:
    return np.arange(height * width).reshape(height, width)
