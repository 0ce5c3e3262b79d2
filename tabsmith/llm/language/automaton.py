"""Suffix automaton for greedily parsing texts into substrings of a reference text."""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

import numpy as np

# Pads a block past the end of its text. This byte must not occur in any text.
PAD_SYMBOL = 0

_FILLER_COLUMN, _UNSEEN_COLUMN, _FIRST_COLUMN = range(3)


@dataclass(frozen=True)
class SuffixAutomaton:
    """Edge list of the minimal automaton whose paths from state 0 are the substrings of a text."""

    sources: np.ndarray
    symbols: np.ndarray
    targets: np.ndarray

    @classmethod
    def of(cls, text: bytes) -> SuffixAutomaton:
        """Build the automaton in linear time, one byte at a time (Blumer et al., 1985)."""
        transitions: list[dict[int, int]] = [{}]
        suffix_links, depths, last = [-1], [0], 0

        def add_state(depth: int, suffix_link: int, outgoing: dict[int, int]) -> int:
            transitions.append(outgoing)
            suffix_links.append(suffix_link)
            depths.append(depth)
            return len(transitions) - 1

        for symbol in text:
            state, last = last, add_state(depths[last] + 1, 0, {})
            while state >= 0 and symbol not in transitions[state]:
                transitions[state][symbol] = last
                state = suffix_links[state]
            if state < 0:
                continue
            suffix_links[last] = target = transitions[state][symbol]
            if depths[target] > depths[state] + 1:
                clone = add_state(
                    depths[state] + 1, suffix_links[target], dict(transitions[target])
                )
                suffix_links[last] = suffix_links[target] = clone
                while state >= 0 and transitions[state][symbol] == target:
                    transitions[state][symbol] = clone
                    state = suffix_links[state]

        edges = [
            (state, *edge)
            for state, outgoing in enumerate(transitions)
            for edge in outgoing.items()
        ]
        return cls(*np.array(edges, np.int32).reshape(-1, 3).T)

    def count_phrases(self, byte_matrix: np.ndarray) -> np.ndarray:
        """Count the phrases in a greedy longest-match parse of each column of ``byte_matrix``.

        A byte that does not occur in the reference text counts as its own phrase.
        """
        columns, table, first_restart, dead_state = self._parser
        states = np.full(byte_matrix.shape[1], dead_state, np.int32)
        phrase_counts = np.zeros(byte_matrix.shape[1], np.int32)
        for symbols in byte_matrix:
            states = table.take(states + columns.take(symbols))
            phrase_counts += states >= first_restart
        return phrase_counts

    @cached_property
    def _parser(self) -> tuple[np.ndarray, np.ndarray, int, int]:
        """A dense, flattened transition table, with states encoded as row offsets.

        A missing transition leads to a restart state: a copy of the state that its byte reaches from
        state 0. Entering a restart state marks the start of a phrase. The restart state for unseen bytes
        has no edges and is the parser's initial state.
        """
        alphabet = np.unique(self.symbols)
        width = _FIRST_COLUMN + len(alphabet)
        num_states = int(self.targets.max(initial=0)) + 1
        columns = np.full(256, _UNSEEN_COLUMN, np.int64)
        columns[alphabet], columns[PAD_SYMBOL] = (
            np.arange(_FIRST_COLUMN, width),
            _FILLER_COLUMN,
        )

        table = np.tile(
            np.arange(num_states, num_states + width, dtype=np.int32),
            (num_states + width, 1),
        )
        table[self.sources, columns[self.symbols]] = self.targets
        table[num_states + _FIRST_COLUMN :] = table[table[0, _FIRST_COLUMN:]]
        table[:, _FILLER_COLUMN] = 0
        table *= width
        return (
            columns,
            table.ravel(),
            num_states * width,
            (num_states + _UNSEEN_COLUMN) * width,
        )
