"""A linear-chain CRF that labels each word with a PII kind or as non-PII.

A label's score depends on the features of the word and its two neighbours, and on the previous label.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row

from tabsmith.cluster import collect_at_most
from tabsmith.llm.corpus import text_or_empty
from tabsmith.llm.pii.crf import forward_backward, viterbi
from tabsmith.llm.pii.patterns import Span
from tabsmith.llm.pii.shapes import (
    BOUNDARY_FORM,
    OUTER_PUNCTUATION,
    normalize_cues,
    form_features,
    encode_word_forms,
)
from tabsmith.llm.sequences import SequenceBlocks, EncodedWords, owners
from tabsmith.stats.arrays import chunks

_OUTSIDE_LABEL = 0
_WINDOW_SIZE = 3
_WORD = re.compile(r"[^ \t-\r]+")

# Texts are decoded in blocks of words, each with a margin of context words on both sides.
_BLOCK_WORDS = 128
_TRAINING_BLOCK_WORDS = 24
_MARGIN_WORDS = 8
_BLOCKS_PER_BATCH = 1_024

_TRAINING_STEPS = 300
_BLOCKS_PER_STEP = 64
_LEARNING_RATE = 0.3
_REG_PARAM = 1e-3
_MIN_CUE_COUNT = 5


@dataclass(frozen=True)
class Tagger:
    """CRF tagger for PII. Label 0 is outside any span; ``weights`` has shape (features, window, labels)."""

    kinds: list[str]
    cues: list[str]
    features: list[str]
    weights: np.ndarray
    transitions: np.ndarray

    def spans(self, texts: pa.Array) -> Iterator[tuple[int, list[Span]]]:
        """Yield (row index, spans) for each text with PII. A span is a run of words with the same label."""
        words = EncodedWords.of(texts)
        labels = self._decode(words)
        for row in np.unique(owners(words.offsets)[labels != _OUTSIDE_LABEL]).tolist():
            row_labels = labels[words.offsets[row] : words.offsets[row + 1]]
            if spans := list(self._runs(texts[row].as_py(), row_labels)):
                yield row, spans

    def _decode(self, words: EncodedWords) -> np.ndarray:
        forms, form_ids = encode_word_forms(words, self.cues)
        scores = self._form_scores(*self._feature_pairs(forms), len(forms)).astype(
            np.float32
        )
        transitions = self.transitions.astype(np.float32)
        labels = [np.empty(0, np.intp)]
        for blocks in chunks(
            SequenceBlocks.of(words.offsets, _BLOCK_WORDS), _BLOCKS_PER_BATCH
        ):
            form_matrix = blocks.matrix(form_ids, BOUNDARY_FORM, _MARGIN_WORDS + 1)
            decoded = viterbi(_compute_emissions(scores, form_matrix), transitions)
            is_word = (
                form_matrix[:, _MARGIN_WORDS + 1 : -_MARGIN_WORDS - 1] != BOUNDARY_FORM
            )
            labels.append(decoded[_MARGIN_WORDS:-_MARGIN_WORDS].T[is_word])
        return np.concatenate(labels)

    def _runs(self, text: str, labels: np.ndarray) -> Iterator[Span]:
        word_bounds = [match.span() for match in _WORD.finditer(text)]
        for run_start, run_end in pairwise(
            np.flatnonzero(np.diff(labels, prepend=-1, append=-1))
        ):
            if labels[run_start] != _OUTSIDE_LABEL:
                run_text = text[word_bounds[run_start][0] : word_bounds[run_end - 1][1]]
                start = word_bounds[run_end - 1][1] - len(
                    run_text.lstrip(OUTER_PUNCTUATION)
                )
                if length := len(run_text.strip(OUTER_PUNCTUATION)):
                    yield Span(
                        self.kinds[labels[run_start] - 1],
                        start,
                        start + length,
                        "model",
                    )

    def _feature_pairs(self, forms: Sequence[str]) -> np.ndarray:
        """Return (form ID, feature ID) pairs as a two-row array, skipping unknown features."""
        pairs = [
            (form_id, self._numbers[name])
            for form_id, form in enumerate(forms)
            for name in form_features(form)
            if name in self._numbers
        ]
        return np.array(pairs, np.intp).reshape(-1, 2).T

    def _form_scores(
        self, form_ids: np.ndarray, feature_ids: np.ndarray, n_forms: int
    ) -> np.ndarray:
        """Sum the feature weights for each form, returning shape (forms, window, labels)."""
        return _sum_by_group(form_ids, self.weights[feature_ids], n_forms)

    @cached_property
    def _numbers(self) -> dict[str, int]:
        return {name: feature_id for feature_id, name in enumerate(self.features)}

    def _train(
        self, forms: Sequence[str], form_matrix: np.ndarray, gold_labels: np.ndarray
    ) -> None:
        """Maximize the L2-regularized log-likelihood of the gold labels with in-place AdaGrad updates."""
        form_ids, feature_ids = self._feature_pairs(forms)
        params = (self.weights, self.transitions)
        squared_grad_sums = [np.full_like(param, 1e-4) for param in params]
        rng = np.random.default_rng(0)
        one_hot = np.eye(len(self.transitions))
        for _ in range(_TRAINING_STEPS):
            batch = rng.integers(len(form_matrix), size=_BLOCKS_PER_STEP)
            emissions = _compute_emissions(
                self._form_scores(form_ids, feature_ids, len(forms)), form_matrix[batch]
            )
            marginals, expected_transitions = forward_backward(
                emissions, self.transitions
            )
            targets = one_hot[gold_labels[batch].T]
            errors = (targets - marginals.transpose(0, 2, 1)).reshape(-1, len(one_hot))
            form_grads = [
                _sum_by_group(ids.ravel(), errors, len(forms))
                for ids in _context_windows(form_matrix[batch])
            ]
            gradients = (
                _sum_by_group(
                    feature_ids,
                    np.stack(form_grads, axis=1)[form_ids],
                    len(self.features),
                ),
                np.tensordot(targets[:-1], targets[1:], axes=([0, 1], [0, 1]))
                - expected_transitions,
            )
            for param, squared_grad_sum, gradient in zip(
                params, squared_grad_sums, gradients
            ):
                gradient = gradient / _BLOCKS_PER_STEP - _REG_PARAM * param
                squared_grad_sum += gradient**2
                param += _LEARNING_RATE * gradient / np.sqrt(squared_grad_sum)


def fit_tagger(train_df: DataFrame, max_rows: int = 20_000) -> Tagger:
    """Train a tagger on a small table of short ``text`` and its ``spans`` (structs of kind, start and end).

    Tables with more than ``max_rows`` rows are rejected. Null texts and span lists are treated as empty, and
    spans with a null field are ignored. A tagger trained without any spans detects nothing.
    """
    selected = train_df.select(text_or_empty("text").alias("text"), "spans")
    rows = sorted(collect_at_most(selected, max_rows, "the labelled table"), key=repr)
    spans = [
        [span for span in row.spans or () if _is_complete_span(span)] for row in rows
    ]
    kinds = sorted({span.kind for row_spans in spans for span in row_spans})

    words = EncodedWords.of(pa.array([row.text for row in rows], pa.string()))
    labels_by_row = (
        _gold_labels(row.text, row_spans, kinds) for row, row_spans in zip(rows, spans)
    )
    labels = np.array(
        [label for row_labels in labels_by_row for label in row_labels], np.intp
    )
    cues = _select_cue_words(words, labels)
    forms, form_ids = encode_word_forms(words, cues)
    features = sorted({name for form in forms for name in form_features(form)})

    n_labels = len(kinds) + 1
    weights = np.zeros((len(features), _WINDOW_SIZE, n_labels))
    transitions = np.zeros((n_labels, n_labels))
    tagger = Tagger(kinds, cues, features, weights, transitions)
    if labels.any():
        blocks = SequenceBlocks.of(words.offsets, _TRAINING_BLOCK_WORDS)
        tagger._train(
            forms,
            blocks.matrix(form_ids, BOUNDARY_FORM, 2),
            blocks.matrix(labels, _OUTSIDE_LABEL, 1),
        )
    return tagger


def _is_complete_span(span: Row | None) -> bool:
    return span is not None and None not in (span.kind, span.start, span.end)


def _gold_labels(
    text: str, spans: Sequence[Row], kinds: Sequence[str]
) -> Iterator[int]:
    for word in _WORD.finditer(text):
        overlapping = (
            span
            for span in spans
            if span.start < word.end() and word.start() < span.end
        )
        yield next((kinds.index(span.kind) + 1 for span in overlapping), _OUTSIDE_LABEL)


def _select_cue_words(words: EncodedWords, labels: np.ndarray) -> list[str]:
    """Select alphabetic words that occur in or just before a span frequently and at least half the time."""
    normalized = normalize_cues(words.vocabulary).take(words.codes)
    in_span = labels != _OUTSIDE_LABEL
    total_counts = Counter(normalized.to_pylist())
    span_counts = Counter(normalized.filter(in_span | np.roll(in_span, -1)).to_pylist())
    candidates = (
        word
        for word, count in span_counts.items()
        if count >= max(_MIN_CUE_COUNT, total_counts[word] / 2)
    )
    return sorted(filter(str.isalpha, candidates))


def _context_windows(form_matrix: np.ndarray) -> list[np.ndarray]:
    """Return the previous, current and next form IDs as (steps, blocks); the outer columns are context only."""
    n_steps = form_matrix.shape[1] - _WINDOW_SIZE + 1
    return [form_matrix.T[shift : shift + n_steps] for shift in range(_WINDOW_SIZE)]


def _compute_emissions(form_scores: np.ndarray, form_matrix: np.ndarray) -> np.ndarray:
    scores = (
        form_scores[:, shift].take(ids, axis=0)
        for shift, ids in enumerate(_context_windows(form_matrix))
    )
    return np.ascontiguousarray(sum(scores).transpose(0, 2, 1))


def _sum_by_group(
    group_ids: np.ndarray, values: np.ndarray, n_groups: int
) -> np.ndarray:
    """Sum the rows of ``values`` by group."""
    columns = values.reshape(len(values), -1).T
    sums = np.column_stack(
        [np.bincount(group_ids, column, n_groups) for column in columns]
    )
    return sums.reshape(n_groups, *values.shape[1:])
