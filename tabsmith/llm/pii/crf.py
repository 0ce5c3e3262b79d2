"""Batched Viterbi and forward-backward algorithms for a linear-chain conditional random field (CRF).

Emissions have shape (steps, labels, sequences). ``transitions[a, b]`` scores the transition from label a to b.
"""

from __future__ import annotations

import numpy as np


def viterbi(emissions: np.ndarray, transitions: np.ndarray) -> np.ndarray:
    """Return the highest-scoring label paths with shape (steps, sequences); ties go to the lower label."""
    scores = emissions.copy()
    for step in range(1, len(scores)):
        scores[step] += (scores[step - 1][:, None, :] + transitions[:, :, None]).max(
            axis=0
        )

    # Recomputing backpointers along the best path is cheaper than storing all of them.
    labels = np.empty(scores[:, 0].shape, np.intp)
    labels[-1] = scores[-1].argmax(axis=0)
    for step in range(len(scores) - 2, -1, -1):
        labels[step] = (
            scores[step] + transitions.take(labels[step + 1], axis=1)
        ).argmax(axis=0)
    return labels


def forward_backward(
    emissions: np.ndarray, transitions: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Compute per-step label marginals and expected transition counts summed over the batch.

    Runs the forward-backward algorithm, rescaling at every step for numerical stability.
    """
    exp_emissions = np.exp(emissions - emissions.max(axis=1, keepdims=True))
    exp_transitions = np.exp(transitions)
    forward = np.empty_like(exp_emissions)
    for step in range(len(exp_emissions)):
        incoming = exp_transitions.T @ forward[step - 1] if step else 1.0
        exp_emissions[step] /= (incoming * exp_emissions[step]).sum(axis=0)
        forward[step] = incoming * exp_emissions[step]

    backward = np.ones_like(exp_emissions)
    pair_sums = np.zeros_like(exp_transitions)
    for step in range(len(exp_emissions) - 1, 0, -1):
        weighted_backward = exp_emissions[step] * backward[step]
        backward[step - 1] = exp_transitions @ weighted_backward
        pair_sums += forward[step - 1] @ weighted_backward.T
    return forward * backward, pair_sums * exp_transitions
