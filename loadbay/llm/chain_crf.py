"""A linear-chain conditional random field (CRF) with the labels 0 and 1.

Sequences are concatenated in one feature matrix, and `offsets` marks their boundaries. Training is vectorized across
sequences, so the number of array operations scales with the longest sequence rather than the total number of items.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import pairwise

import numpy as np

_NUM_LABELS = 2
_L2_PENALTY = 1.0


@dataclass(frozen=True)
class ChainCrf:
    """CRF that scores a label sequence by summing emissions (`features @ weights + bias`) and `transitions[from, to]`."""

    weights: np.ndarray
    bias: np.ndarray
    transitions: np.ndarray

    def decode(self, features: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the highest-scoring labels for each sequence using Viterbi decoding. Ties resolve to label 0."""
        emissions = features @ self.weights + self.bias
        (trans_00, trans_01), (trans_10, trans_11) = self.transitions.tolist()
        # With two labels, only the score difference between the best paths ending in label 1 and label 0 is needed.
        margins = (emissions[:, 1] - emissions[:, 0]).tolist()
        labels = [0] * len(emissions)
        for start, end in pairwise(offsets.tolist()):
            for i in range(start + 1, end):
                margins[i] += max(trans_01, margins[i - 1] + trans_11) - max(
                    trans_00, margins[i - 1] + trans_10
                )
            threshold = 0.0
            for i in reversed(range(start, end)):
                labels[i] = margins[i] > threshold
                threshold = trans_01 - trans_11 if labels[i] else trans_00 - trans_10
        return np.array(labels, np.int8)

    def expectations(
        self, features: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Compute per-item label marginals and expected transition counts with the forward-backward algorithm."""
        timesteps = _indices_by_timestep(offsets)
        emissions = features @ self.weights + self.bias
        forward = emissions.copy()
        backward = np.zeros_like(emissions)
        expected_counts = np.zeros_like(self.transitions)
        for indices in timesteps:
            forward[indices] += np.logaddexp.reduce(
                forward[indices - 1, :, None] + self.transitions, axis=1
            )
        for indices in reversed(timesteps):
            suffix_scores = (
                self.transitions + (emissions[indices] + backward[indices])[:, None, :]
            )
            backward[indices - 1] = np.logaddexp.reduce(suffix_scores, axis=2)
            pair_scores = (forward[indices - 1, :, None] + suffix_scores).reshape(
                len(indices), -1
            )
            expected_counts += (
                _softmax(pair_scores).sum(axis=0).reshape(expected_counts.shape)
            )
        return _softmax(forward + backward), expected_counts


def fit_crf(
    features: np.ndarray,
    labels: np.ndarray,
    offsets: np.ndarray,
    n_iterations: int = 60,
) -> ChainCrf:
    """Maximize the L2-regularized conditional likelihood with Rprop. With no training items, all weights are 0."""
    mean, scale = (
        (features.mean(axis=0), features.std(axis=0) + 0.05)
        if len(labels)
        else np.ones((2, 1))
    )
    scaled = (features - mean) / scale
    one_hot = np.eye(_NUM_LABELS)[labels]
    non_start_indices = np.setdiff1d(np.arange(len(labels)), offsets)
    observed_counts = one_hot[non_start_indices - 1].T @ one_hot[non_start_indices]

    def unpack_params(params: np.ndarray) -> ChainCrf:
        return ChainCrf(
            params[_NUM_LABELS + 1 :], params[_NUM_LABELS], params[:_NUM_LABELS]
        )

    params = np.zeros((_NUM_LABELS + 1 + features.shape[1], _NUM_LABELS))
    step_size = np.full_like(params, 0.1)
    direction = np.zeros_like(params)
    for _ in range(n_iterations):
        marginals, expected_counts = unpack_params(params).expectations(scaled, offsets)
        residual = one_hot - marginals
        gradient = (
            np.vstack(
                [
                    observed_counts - expected_counts,
                    residual.sum(axis=0),
                    scaled.T @ residual,
                ]
            )
            - _L2_PENALTY * params
        )
        sign_changed = gradient * direction < 0
        step_size *= np.where(sign_changed, 0.5, np.where(direction == 0, 1.0, 1.2))
        direction = np.where(sign_changed, 0.0, np.sign(gradient))
        params += step_size * direction

    model = unpack_params(params)
    weights = model.weights / scale[:, None]
    return ChainCrf(
        weights, model.bias - (mean[:, None] * weights).sum(axis=0), model.transitions
    )


def _indices_by_timestep(offsets: np.ndarray) -> list[np.ndarray]:
    """Return item indices grouped by timestep, starting from the second item of each sequence."""
    lengths = np.diff(offsets)
    sorted_starts = offsets[:-1][np.argsort(-lengths, kind="stable")]
    batch_sizes = len(lengths) - np.cumsum(np.bincount(lengths))
    return [
        sorted_starts[:size] + timestep
        for timestep, size in enumerate(batch_sizes[1:-1], start=1)
    ]


def _softmax(scores: np.ndarray) -> np.ndarray:
    return np.exp(scores - np.logaddexp.reduce(scores, axis=1, keepdims=True))
