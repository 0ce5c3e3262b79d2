"""Learn lexicons of words and stems that are much more frequent in toxic examples than in clean ones.

There is no built-in word list, so any language can be learned. Terms are graded 1, 2 or 3 by their
toxic-to-clean frequency ratio. Terms outside the lexicon have grade 0.

A lexicon overfits its training texts. To avoid target leakage, each fold uses a lexicon learned from the
other folds. These out-of-fold features mirror those that unseen texts get from the all-folds lexicon.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    col,
    expr,
    lit,
    regexp_count,
    transform,
    when,
)

from tabsmith.llm.batches import Columns, map_partitions, slices
from tabsmith.llm.sequences import (
    EncodedWords,
    as_numpy,
    from_utf8_buffers,
    offsets_after_filter,
    owners,
    translate_bytes,
    to_utf8_buffers,
)

NUM_FOLDS = 5
ALL_FOLDS = NUM_FOLDS
GRADE_RATIOS = (16, 48, 144)

_STEM_LENGTHS = range(3, 9)
_WORD_END = " "
_MIN_TOXIC_TEXTS = 2
_MAX_TERM_COUNT_PER_TEXT = 5
# Each word expands to several terms, so term counting uses smaller batches than usual.
_COUNTED_BYTES = 2**20
_OUTER_PUNCTUATION = "!\"#$%&'()*+,-./:;<=>?[\\]^_`{|}~¡¿«»‘’“”„…–—"
_LEETSPEAK_TABLE = bytes.maketrans(b"013457@$!", b"oieastasi")
_LETTER_SEPARATORS = list(b".-_")


def normalize_words(words: pa.Array) -> pa.Array:
    """Lowercase words, strip surrounding punctuation and undo common obfuscations.

    For example, ``W0RD!``, ``w.o.r.d`` and ``wooord`` all normalize to ``word``.
    """
    data, offsets = to_utf8_buffers(
        translate_bytes(
            pc.utf8_trim(pc.utf8_lower(words), _OUTER_PUNCTUATION), _LEETSPEAK_TABLE
        )
    )
    keep_mask = ~np.isin(data, _LETTER_SEPARATORS)
    data = data[keep_mask]
    offsets = offsets_after_filter(keep_mask, offsets)
    keep_mask = ~_repeated_letter_mask(data, offsets)
    return from_utf8_buffers(data[keep_mask], offsets_after_filter(keep_mask, offsets))


def _repeated_letter_mask(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Flag all but the first letter in each run of three or more identical letters (a-z) within a word."""
    is_repeat = (data == np.roll(data, 1)) & (data >= ord("a")) & (data <= ord("z"))
    is_repeat[offsets[offsets < len(data)]] = False
    return is_repeat & (np.roll(is_repeat, 1) | np.roll(is_repeat, -1))


def _iter_terms(normalized_words: pa.Array) -> Iterator[pa.Array]:
    """Yield whole-word terms, then prefixes of each stem length (null unless the word is longer)."""
    yield pc.binary_join_element_wise(normalized_words, _WORD_END, "")
    word_lengths = pc.utf8_length(normalized_words)
    for stem_length in _STEM_LENGTHS:
        stems = pc.utf8_slice_codeunits(normalized_words, 0, stem_length)
        yield pc.if_else(pc.greater(word_lengths, stem_length), stems, None)


@dataclass(frozen=True)
class Lexicon:
    """Graded terms. Each term has one grade per held-out fold, followed by its all-folds grade."""

    terms: list[str]
    grades: list[list[int]]

    def grade(self, normalized_words: pa.Array) -> np.ndarray:
        """Return one row of grades per word, taking the element-wise maximum over its terms."""
        terms, grades = self._tables
        term_indices = (
            as_numpy(pc.index_in(candidates, terms).fill_null(-1))
            for candidates in _iter_terms(normalized_words)
        )
        return np.maximum.reduce([grades[indices] for indices in term_indices])

    def including(self, words: Sequence[str]) -> Lexicon:
        """Return a copy with ``words`` added as whole-word terms at the highest grade in every fold."""
        normalized_words = filter(
            None, normalize_words(pa.array(words, pa.string())).to_pylist()
        )
        overrides = {
            word + _WORD_END: [len(GRADE_RATIOS)] * (NUM_FOLDS + 1)
            for word in normalized_words
        }
        grades_by_term = dict(zip(self.terms, self.grades)) | overrides
        return Lexicon(list(grades_by_term), list(grades_by_term.values()))

    @cached_property
    def _tables(self) -> tuple[pa.Array, np.ndarray]:
        default_grades = [0] * (NUM_FOLDS + 1)
        return pa.array(self.terms, pa.string()), np.array(
            [*self.grades, default_grades], np.uint8
        )


def learn_lexicon(examples: DataFrame, max_terms: int) -> Lexicon:
    """Learn a lexicon of the top ``max_terms`` terms by toxic-to-clean frequency ratio.

    ``examples`` must have ``text``, ``label`` (0 or 1) and ``fold`` columns.
    """
    n_words = regexp_count("text", lit(r"\S+"))
    word_counts = examples.groupBy("label", "fold").agg(F.sum(n_words)).collect()

    def sum_out_of_fold(metric: str, label: int, held_out_fold: int) -> Column:
        return expr(
            f"sum(IF(label = {label} AND fold != {held_out_fold}, {metric}, 0))"
        )

    def compute_frequency_ratio(held_out_fold: int) -> Column:
        n_clean_words, n_toxic_words = (
            1
            + sum(
                count
                for label, fold, count in word_counts
                if label == target_label and fold != held_out_fold
            )
            for target_label in (0, 1)
        )
        toxic_rate = sum_out_of_fold("uses", 1, held_out_fold) / n_toxic_words
        clean_rate = (sum_out_of_fold("uses", 0, held_out_fold) + 1) / n_clean_words
        has_min_support = sum_out_of_fold("texts", 1, held_out_fold) >= _MIN_TOXIC_TEXTS
        return when(has_min_support, toxic_rate / clean_rate).otherwise(0.0)

    def ratio_to_grade(ratio: Column) -> Column:
        return sum((ratio >= threshold).cast("int") for threshold in GRADE_RATIOS)

    def count_partition_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        return map(_count_terms, slices(batches, "text", _COUNTED_BYTES))

    schema = "term string, label int, fold int, uses bigint, texts bigint"
    ratios = array(*map(compute_frequency_ratio, range(NUM_FOLDS + 1))).alias("ratios")
    top_terms = (
        map_partitions(examples, count_partition_terms, schema)
        .groupBy("term")
        .agg(ratios)
        .filter(array_max("ratios") >= GRADE_RATIOS[0])
        .orderBy(col("ratios")[ALL_FOLDS].desc(), "term")
        .select("term", transform("ratios", ratio_to_grade))
        .take(max_terms)
    )
    return Lexicon([term for term, _ in top_terms], [grades for _, grades in top_terms])


def _count_terms(examples: pa.RecordBatch) -> Columns:
    """Compute term frequency (capped per text) and document frequency by label and fold."""
    words = EncodedWords.of(examples["text"])
    encoded_terms = pa.concat_arrays(
        list(_iter_terms(normalize_words(words.vocabulary)))
    ).dictionary_encode()
    term_matrix = as_numpy(encoded_terms.indices.fill_null(-1)).astype(np.int64)
    term_matrix = term_matrix.reshape(len(_STEM_LENGTHS) + 1, len(words.vocabulary))[
        :, words.codes
    ]
    term_text_keys = (term_matrix * len(examples) + owners(words.offsets))[
        term_matrix >= 0
    ]
    term_text_keys, term_counts = np.unique(term_text_keys, return_counts=True)
    term_ids, text_indices = np.divmod(term_text_keys, len(examples))

    group_keys = {
        "term": term_ids,
        **{name: examples[name].take(text_indices) for name in ("label", "fold")},
    }
    per_text_counts = pa.table(
        {**group_keys, "uses": np.minimum(term_counts, _MAX_TERM_COUNT_PER_TEXT)}
    )
    groups = per_text_counts.group_by(list(group_keys), use_threads=False)
    aggregated = groups.aggregate([("uses", "sum"), ("uses", "count")])
    term_ids, *other_columns = (
        aggregated[name].combine_chunks()
        for name in (*group_keys, "uses_sum", "uses_count")
    )
    return [encoded_terms.dictionary.take(term_ids), *other_columns]
