"""Language identification by cross-parsing entropy (Ziv and Merhav, 1993).

A text is greedily parsed into the longest phrases that occur in a language's training text. The closer the
language, the longer the matches and the fewer the phrases. A longer training text gives longer matches by
chance, so each phrase is weighted by the bits needed to encode a position in that text.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, explode, lit, regexp_extract_all

from tabsmith.functions.sql import column
from tabsmith.llm.batches import Columns, map_texts, share
from tabsmith.llm.corpus import sample_per_group, select_id_and_text, text_or_empty
from tabsmith.llm.language.automaton import PAD_SYMBOL, SuffixAutomaton
from tabsmith.llm.sequences import (
    SequenceBlocks,
    as_numpy,
    offsets_after_filter,
    translate_bytes,
    to_utf8_buffers,
)
from tabsmith.stats.arrays import chunks

UNDETERMINED = "und"
BLOCK_BYTES = 512
PASSAGE_CHARS = 256

_BLOCKS_PER_BATCH = 8_192
_SPACE = ord(" ")
_LETTER_BYTE_TABLE = bytes(
    byte if byte > 127 or chr(byte).isalpha() else _SPACE for byte in range(256)
)
_EDGE_FIELDS = ("sources", "symbols", "targets")


@dataclass(frozen=True)
class Language:
    """A language's name, the suffix automaton of its training text, and that text's length in bytes."""

    name: str
    automaton: SuffixAutomaton
    length: int

    @property
    def phrase_bits(self) -> float:
        """Bits needed to encode one phrase: either a position in the training text or a literal byte."""
        return math.log2(self.length + 256)


@dataclass(frozen=True)
class LanguageModel:
    """A fitted language identifier, with its languages sorted by name."""

    languages: list[Language]

    def identify(
        self, docs: DataFrame, *, id_column: str = "doc_id", text_column: str = "text"
    ) -> DataFrame:
        """Return ``doc_id``, ``language``, ``score`` and ``bits_per_byte`` per row, without a shuffle.

        The whole text is parsed in blocks of ``BLOCK_BYTES``; phrases do not cross block boundaries.
        ``score`` is the softmax probability of the predicted language, where each extra phrase makes a
        language e times less likely. Ties are broken by name. Texts that are null or contain no letters
        get ``und``, a score of 0 and null entropy, as do all texts if the model has no languages.
        """
        shared_model = share(docs.sparkSession, self)
        return map_texts(
            select_id_and_text(docs, id_column, text_column),
            lambda texts: shared_model.value._choose(texts),
            "language string, score double, bits_per_byte double",
        )

    def _choose(self, texts: pa.Array) -> Columns:
        if not self.languages:
            return [
                [UNDETERMINED] * len(texts),
                np.zeros(len(texts)),
                [None] * len(texts),
            ]
        data, offsets = _normalize_letters(texts)
        phrase_bits = np.array([language.phrase_bits for language in self.languages])
        bits = self._count_phrases(data, offsets) * phrase_bits
        min_bits = bits.min(axis=1)
        score = 1 / np.exp((min_bits[:, None] - bits) / phrase_bits.mean()).sum(axis=1)

        predictions = pa.array([language.name for language in self.languages]).take(
            bits.argmin(axis=1)
        )
        has_letters = as_numpy(pc.match_substring_regex(texts, r"\pL"))
        entropy = pa.array(
            min_bits / np.maximum(np.diff(offsets), 1), mask=~has_letters
        )
        return [
            pc.if_else(has_letters, predictions, UNDETERMINED),
            score * has_letters,
            entropy,
        ]

    def _count_phrases(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return phrase counts with one row per text and one column per language."""
        phrase_counts = np.zeros((len(offsets) - 1, len(self.languages)))
        for blocks in chunks(
            SequenceBlocks.of(offsets, BLOCK_BYTES), _BLOCKS_PER_BATCH
        ):
            byte_matrix = np.ascontiguousarray(blocks.matrix(data, PAD_SYMBOL).T)
            batch_counts = [
                language.automaton.count_phrases(byte_matrix)
                for language in self.languages
            ]
            np.add.at(phrase_counts, blocks.owners, np.column_stack(batch_counts))
        return phrase_counts


def fit_languages(
    labelled: DataFrame,
    *,
    passages: int = 256,
    text_column: str = "text",
    language_column: str = "lang",
) -> LanguageModel:
    """Fit each language on at most ``passages`` distinct passages of ``PASSAGE_CHARS`` characters.

    Passages are sampled uniformly from all of a language's texts. Rows with a null language or no letters
    are ignored. At the default size each language uses about 20 MB per worker, or more if its script has
    a large alphabet.
    """
    pattern = lit(f"(?s).{{1,{PASSAGE_CHARS}}}")
    all_passages = labelled.select(
        column(language_column).cast("string").alias("name"),
        explode(regexp_extract_all(text_or_empty(text_column), pattern, 0)).alias(
            "passage"
        ),
    )
    valid_passages = all_passages.filter(
        col("name").isNotNull() & col("passage").rlike(r"\p{L}")
    )
    schema = "name string, length int, " + ", ".join(
        f"{field} array<int>" for field in _EDGE_FIELDS
    )
    sample = sample_per_group(valid_passages, "name", "passage", passages)
    automata = (
        sample.groupBy("name")
        .applyInArrow(_build_automaton, schema)
        .toArrow()
        .sort_by("name")
    )

    def load_language(row: int) -> Language:
        automaton = SuffixAutomaton(
            *(as_numpy(automata[field][row].values) for field in _EDGE_FIELDS)
        )
        return Language(
            automata["name"][row].as_py(), automaton, automata["length"][row].as_py()
        )

    return LanguageModel([load_language(row) for row in range(len(automata))])


def _build_automaton(sample: pa.Table) -> pa.Table:
    data, _ = _normalize_letters(
        pa.array([" ".join(sorted(sample["passage"].to_pylist()))])
    )
    automaton = SuffixAutomaton.of(data.tobytes())
    edges = {
        field: [np.ascontiguousarray(getattr(automaton, field))]
        for field in _EDGE_FIELDS
    }
    length = pa.array([len(data)], pa.int32())
    return pa.table({"name": sample["name"][:1], "length": length, **edges})


def _normalize_letters(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return lowercased UTF-8 bytes and offsets, collapsing each run of ASCII non-letters to one space."""
    lowercased = pc.utf8_lower(texts.cast(pa.string()))
    padded = pc.binary_join_element_wise("", lowercased, "", " ")
    data, offsets = to_utf8_buffers(translate_bytes(padded, _LETTER_BYTE_TABLE))
    keep_mask = (data != _SPACE) | (np.roll(data, 1) != _SPACE)
    keep_mask[offsets[:-1]] = True
    return data[keep_mask], offsets_after_filter(keep_mask, offsets)
