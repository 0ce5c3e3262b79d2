"""Vectorized Smith-Waterman local alignment for batches of word sequence pairs."""

from __future__ import annotations

import numpy as np

MATCH, MISMATCH, GAP = 2, -1, -1

# Padding token. It never matches any token, including itself.
PAD_WORD = 0


def align(items: np.ndarray, passages: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Align ``items`` with ``passages`` row by row; return each best score and its earliest end offset.

    The scoring matrix is filled one item word at a time for all pairs. The gap penalty is linear, so a
    cell's dependency on earlier cells in its row reduces to a running maximum.
    """
    passages = np.ascontiguousarray(passages.T)
    gap_penalties = (np.arange(len(passages), dtype=np.int16) * np.int16(GAP))[:, None]
    prev_row = np.zeros((len(passages) + 1, len(items)), np.int16)
    best_scores = np.zeros_like(prev_row[1:])
    for words in items.T:
        is_match = (passages == words) & (words != PAD_WORD)
        diagonal_scores = (
            prev_row[:-1] + is_match * np.int16(MATCH - MISMATCH) + MISMATCH
        )
        current_row = np.maximum(np.maximum(diagonal_scores, prev_row[1:] + GAP), 0)
        prev_row[1:] = (
            np.maximum.accumulate(current_row - gap_penalties, axis=0) + gap_penalties
        )
        np.maximum(best_scores, prev_row[1:], out=best_scores)
    return best_scores.max(axis=0), best_scores.argmax(axis=0) + 1


def find_alignment_starts(
    items: np.ndarray, passages: np.ndarray, end_offsets: np.ndarray
) -> np.ndarray:
    """Find the start offsets of the best alignments by aligning backwards from their end offsets."""
    width = passages.shape[1]
    masked_passages = np.where(
        np.arange(width) < end_offsets[:, None], passages, PAD_WORD
    )
    return width - align(items[:, ::-1], masked_passages[:, ::-1])[1]
