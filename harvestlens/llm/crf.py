"""A linear-chain conditional random field (Lafferty et al. 2001) over hashed features."""

import math
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

FEATURE_BITS = 18

_LEARNING_RATE = 0.1
# Lower bound on log potentials, so that float32 products do not underflow to zero for any label.
_MIN_SCORE = -30
_MESSAGE_TOLERANCE = 1e-5


class SparseFeatures(NamedTuple):
    """Sparse features in coordinate format: item ``owners[k]`` has feature ``ids[k]``."""

    owners: np.ndarray
    ids: np.ndarray
    n_items: int


class Example(NamedTuple):
    """Concatenated labelled sequences. ``is_first`` marks the first item of each sequence."""

    features: SparseFeatures
    labels: np.ndarray
    is_first: np.ndarray


class ChainCrf:
    """A linear-chain CRF with emission and transition weights. Arrays have one row per label."""

    def __init__(self, n_labels: int):
        self.weights = np.zeros((n_labels, 1 << FEATURE_BITS), np.float32)
        self.transitions = np.zeros((n_labels, n_labels), np.float32)

    def scores(self, features: SparseFeatures) -> np.ndarray:
        """Compute emission scores by summing each item's feature weights."""
        item_indices, feature_ids, n_items = features
        sums = [
            np.bincount(item_indices, weights[feature_ids], n_items)
            for weights in self.weights
        ]
        return np.array(sums, np.float32)

    def marginals(self, scores: np.ndarray, is_first: np.ndarray) -> np.ndarray:
        """Return each item's marginal label probabilities, given its whole sequence."""
        forward, emissions, backward = self._forward_backward(scores, is_first)
        joint = forward * emissions * backward
        return joint / joint.sum(axis=0)

    def gradients(self, example: Example) -> tuple[np.ndarray, np.ndarray]:
        """Return the log-likelihood gradients for the weights and the transitions.

        Each gradient is the observed counts minus the expected counts.
        """
        features, labels, is_first = example
        forward, emissions, backward = self._forward_backward(
            self.scores(features), is_first
        )
        observed = np.eye(len(emissions), dtype=np.float32)[:, labels]
        joint = forward * emissions * backward
        weight_grads = [
            np.bincount(features.ids, errors[features.owners], self.weights.shape[1])
            for errors in observed - joint / joint.sum(axis=0)
        ]

        next_idx = np.flatnonzero(~is_first)
        transition = np.exp(self.transitions)
        left = (forward * emissions)[:, next_idx - 1]
        right = (emissions * backward)[:, next_idx]
        expected = transition * (
            left / (left * (transition @ right)).sum(axis=0) @ right.T
        )
        return (
            np.array(weight_grads, np.float32),
            observed[:, next_idx - 1] @ observed[:, next_idx].T - expected,
        )

    def fit(self, batches: Sequence[Example], epochs: int) -> None:
        """Maximise the conditional likelihood with AdaGrad, regularised by early stopping."""
        parameters = (self.weights, self.transitions)
        accumulators = [np.ones_like(param) for param in parameters]
        for _ in range(epochs):
            for batch in batches:
                for param, acc, gradient in zip(
                    parameters, accumulators, self.gradients(batch)
                ):
                    acc += gradient * gradient
                    param += _LEARNING_RATE * gradient / np.sqrt(acc)

    def _forward_backward(
        self, scores: np.ndarray, is_first: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Return the forward messages, emission potentials and backward messages."""
        emissions = np.exp(np.maximum(scores - scores.max(axis=0), _MIN_SCORE))
        transition = np.exp(self.transitions)
        is_last = np.roll(is_first, -1)
        backward = _propagate_messages(emissions[:, ::-1], transition, is_last[::-1])[
            :, ::-1
        ]
        return (
            _propagate_messages(emissions, transition.T, is_first),
            emissions,
            backward,
        )


def _propagate_messages(
    potentials: np.ndarray, transition: np.ndarray, is_first: np.ndarray
) -> np.ndarray:
    """Compute each item's incoming message from all preceding items in its sequence.

    Items are split into equal chunks and vectorised across them, so one long text is as fast as
    many short ones. Each chunk starts from the previous chunk's final message, and the pass repeats
    until these boundary messages converge. Chains mix quickly, so two passes are usually enough.
    """
    n_labels, n_items = potentials.shape
    chunk_size = math.isqrt(n_items) // 8 + 1
    padded = np.pad(potentials, ((0, 0), (0, -n_items % chunk_size)), constant_values=1)
    chunks = padded.reshape(n_labels, -1, chunk_size).transpose(2, 0, 1).copy()
    reset_mask = (
        np.pad(is_first, (0, -n_items % chunk_size)).reshape(-1, chunk_size).T.copy()
    )

    messages = np.empty_like(chunks)
    boundary = np.ones_like(chunks[0])
    for _ in range(chunks.shape[2]):
        message = boundary.copy()
        for pos in range(chunk_size):
            message[:, reset_mask[pos]] = 1
            messages[pos] = message
            message *= chunks[pos]
            message = transition @ (message / message.sum(axis=0))
        prev_boundary = boundary
        boundary = np.roll(message, 1, axis=1)
        if np.allclose(prev_boundary, boundary, rtol=_MESSAGE_TOLERANCE, atol=0):
            break
    return messages.transpose(1, 2, 0).reshape(n_labels, -1)[:, :n_items]
