"""A NumPy bidirectional LSTM for batched sequence labelling."""

from collections.abc import Iterable
from typing import NamedTuple

import numpy as np

Weights = dict[str, np.ndarray]


class TokenBags(NamedTuple):
    """One non-empty bag of hashed tokens per element, concatenated into a flat array."""

    buckets: np.ndarray
    sizes: np.ndarray

    def sums(self, embeddings: np.ndarray) -> np.ndarray:
        return np.add.reduceat(
            embeddings.take(self.buckets, axis=0), np.cumsum(self.sizes) - self.sizes
        )

    def table_gradient(self, embeddings: np.ndarray, d_sums: np.ndarray) -> np.ndarray:
        d_tokens = np.repeat(d_sums.T, self.sizes, axis=1)
        columns = [
            np.bincount(self.buckets, column, len(embeddings)) for column in d_tokens
        ]
        return np.array(columns, embeddings.dtype).T


class SequenceBatch(NamedTuple):
    """A batch of concatenated sequences with the given ``lengths``.

    Each element's input vector concatenates the sum of its ``paths`` embeddings, the mean of its
    ``words`` embeddings, and its numeric features in ``measures``.
    """

    lengths: np.ndarray
    paths: TokenBags
    words: TokenBags
    measures: np.ndarray


def initialize_weights(
    path_buckets: int,
    word_buckets: int,
    n_features: int,
    seed: int,
    width: int = 8,
    hidden: int = 12,
) -> Weights:
    """Initialize the weights. Embeddings start at zero so tokens unseen in training add nothing."""
    normal = np.random.default_rng(seed).normal
    weights = {
        "paths": np.zeros((path_buckets, width)),
        "words": np.zeros((word_buckets, width)),
        "input": normal(0, 0.3, (2, 2 * width + n_features, 4 * hidden)),
        "recurrent": normal(0, 0.1, (2, hidden, 4 * hidden)),
        "bias": np.zeros((2, 1, 4 * hidden)),
        "output": normal(0, 0.5, (2, hidden, 1)),
    }
    return {name: values.astype(np.float32) for name, values in weights.items()}


class ForwardPass:
    """A forward pass over a batch that exposes ``logits`` and computes gradients on demand.

    Both directions are computed together. Each time step processes one position of all active
    sequences, longest first, so no padding is needed and memory is linear in the element count.
    """

    def __init__(self, weights: Weights, sequences: SequenceBatch):
        self._weights = weights
        self._sequences = sequences
        self._order, self._steps = _build_step_schedule(sequences.lengths)
        paths, words = sequences.paths, sequences.words
        features = [
            paths.sums(weights["paths"]),
            words.sums(weights["words"]) / words.sizes[:, None],
            sequences.measures,
        ]
        self._inputs = np.hstack(features, dtype=weights["input"].dtype)[self._order]

        self._gates = self._inputs @ weights["input"] + weights["bias"]
        hidden = weights["recurrent"].shape[1]
        self._cells = np.empty_like(self._gates[..., :hidden])
        self._states = np.empty_like(self._cells)
        for step, prev_step in self._steps:
            gates = self._gates[:, step]
            if prev_step:
                gates += self._states[:, prev_step] @ weights["recurrent"]
            gates[:] = _sigmoid(gates)
            input_gate, forget_gate, output_gate, candidate = _split_gates(gates)
            cells = input_gate * (2 * candidate - 1) + (
                forget_gate * self._cells[:, prev_step] if prev_step else 0
            )
            self._cells[:, step], self._states[:, step] = cells, output_gate * np.tanh(
                cells
            )
        self.logits = np.bincount(
            self._order.ravel(), (self._states @ weights["output"]).ravel()
        )

    def gradients(self, labels: np.ndarray) -> Weights:
        """Compute gradients of the mean cross-entropy loss by backpropagation through time."""
        weights = self._weights
        d_logits = ((_sigmoid(self.logits) - labels) / len(labels)).astype(
            self._gates.dtype
        )
        d_logits = d_logits[self._order][..., None]
        d_states = d_logits * weights["output"].mT
        d_cells = np.zeros_like(self._cells)
        d_gates = np.empty_like(self._gates)
        d_recurrent = np.zeros_like(weights["recurrent"])
        for step, prev_step in reversed(self._steps):
            gates = self._gates[:, step]
            input_gate, forget_gate, output_gate, candidate = _split_gates(gates)
            cell_tanh = np.tanh(self._cells[:, step])
            d_cell = d_cells[:, step] + d_states[:, step] * output_gate * (
                1 - cell_tanh**2
            )
            d_activations = [
                d_cell * (2 * candidate - 1),
                d_cell * (self._cells[:, prev_step] if prev_step else 0),
                d_states[:, step] * cell_tanh,
                d_cell * 2 * input_gate,
            ]
            d_gates[:, step] = (
                np.concatenate(d_activations, axis=2) * gates * (1 - gates)
            )
            if prev_step:
                d_cells[:, prev_step] = d_cell * forget_gate
                d_states[:, prev_step] += d_gates[:, step] @ weights["recurrent"].mT
                d_recurrent += self._states[:, prev_step].mT @ d_gates[:, step]

        d_features = np.zeros_like(self._inputs[0])
        for order, d_inputs in zip(self._order, d_gates @ weights["input"].mT):
            d_features[order] += d_inputs
        width = weights["paths"].shape[1]
        paths = self._sequences.paths
        words = self._sequences.words
        d_words = d_features[:, width : 2 * width] / words.sizes[:, None]
        return {
            "paths": paths.table_gradient(weights["paths"], d_features[:, :width]),
            "words": words.table_gradient(weights["words"], d_words),
            "input": self._inputs.mT @ d_gates,
            "recurrent": d_recurrent,
            "bias": d_gates.sum(axis=1, keepdims=True),
            "output": self._states.mT @ d_logits,
        }


def fit(
    weights: Weights, steps: Iterable[tuple[SequenceBatch, np.ndarray, float]]
) -> Weights:
    """Update weights in place with Adam, given each step's sequences, labels and learning rate."""
    first_moments = {name: np.zeros_like(values) for name, values in weights.items()}
    second_moments = {name: np.zeros_like(values) for name, values in weights.items()}
    for step, (sequences, labels, learning_rate) in enumerate(steps, 1):
        bias_corrected_lr = learning_rate * (1 - 0.99**step) ** 0.5 / (1 - 0.9**step)
        for name, gradient in ForwardPass(weights, sequences).gradients(labels).items():
            first_moments[name] += 0.1 * (gradient - first_moments[name])
            second_moments[name] += 0.01 * (gradient**2 - second_moments[name])
            # Each path token (a tag or name) appears in few batches, so use a higher learning rate.
            lr_multiplier = 4 if name == "paths" else 1
            weights[name] -= (
                lr_multiplier
                * bias_corrected_lr
                * first_moments[name]
                / (np.sqrt(second_moments[name]) + 1e-5)
            )
    return weights


def _build_step_schedule(
    lengths: np.ndarray,
) -> tuple[np.ndarray, list[tuple[slice, slice | None]]]:
    """Return the packed element order for each direction and, for each time step, its slice of that
    order paired with the slice for the same sequences at the previous step.
    """
    sequence_ids = np.repeat(np.arange(len(lengths)), lengths)
    positions = (
        np.arange(len(sequence_ids)) - (np.cumsum(lengths) - lengths)[sequence_ids]
    )
    forward_order = np.lexsort((-lengths[sequence_ids], positions))
    backward_order = (
        forward_order + (lengths[sequence_ids] - 1 - 2 * positions)[forward_order]
    )
    steps, start, prev_start = [], 0, None
    for n_active in np.bincount(positions).tolist():
        prev_step = (
            None if prev_start is None else slice(prev_start, prev_start + n_active)
        )
        steps.append((slice(start, start + n_active), prev_step))
        start, prev_start = start + n_active, start
    return np.stack([forward_order, backward_order]), steps


def _split_gates(gates: np.ndarray) -> list[np.ndarray]:
    """Split into input, forget and output gates and the candidate (a tanh via 2 * sigmoid - 1)."""
    hidden = gates.shape[2] // 4
    return [
        gates[..., start : start + hidden] for start in range(0, 4 * hidden, hidden)
    ]


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(values / 2)) / 2
