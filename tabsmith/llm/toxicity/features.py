"""Dense text features: lexicon match densities, second-person proximity and stylistic signals."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tabsmith.llm.sequences import EncodedWords, as_numpy, owners
from tabsmith.llm.toxicity.lexicon import GRADE_RATIOS, Lexicon, normalize_words

# Second-person pronouns and possessives.
SECOND_PERSON = {
    "English": "you your yours yourself yourselves you're u ur",
    "German": "du dich dir dein deine ihr euch euer",
    "French": "tu te toi ton ta tes vous votre vos",
    "Spanish": "tú ti tus usted ustedes vosotros vuestro",
}
NEAR_WORDS = 4

_GRADES = range(1, len(GRADE_RATIOS) + 1)
FEATURES = [
    *(
        f"grade_{grade}_{metric}"
        for grade in _GRADES
        for metric in ("density", "count")
    ),
    "second_person",
    "near_second_person",
    "capitals",
    "exclamations",
    "symbols",
    "obfuscation",
]

_PRONOUNS = " ".join(SECOND_PERSON.values()).split()
_WORD_PATTERNS = {
    "exclamations": r"[!?]",
    "symbols": r"[#$%&*@^~]",
    "obfuscation": r"\pL[0-9@$*#!_]+\pL|\pL[.-]\pL[.-]\pL",
}


def extract_text_features(
    texts: pa.Array, folds: np.ndarray, lexicon: Lexicon
) -> np.ndarray:
    """Return one row of ``FEATURES`` per text, using its fold's lexicon. Texts with no words get all zeros.

    All features except the counts are normalized by word count. Each grade includes higher-grade matches.
    """
    words = EncodedWords.of(texts)
    text_indices = owners(words.offsets)
    normalized_words = normalize_words(words.vocabulary)
    n_words = np.maximum(np.diff(words.offsets), 1)

    def count_per_text(selector: np.ndarray) -> np.ndarray:
        return np.bincount(text_indices[selector], minlength=len(texts))

    def to_word_mask(vocab_mask: pa.Array) -> np.ndarray:
        return as_numpy(vocab_mask)[words.codes]

    grades = lexicon.grade(normalized_words)[words.codes, folds[text_indices]]
    is_second_person = to_word_mask(pc.is_in(normalized_words, pa.array(_PRONOUNS)))
    is_all_caps = pc.and_(
        pc.utf8_is_upper(words.vocabulary),
        pc.greater(pc.utf8_length(normalized_words), 1),
    )
    word_selectors = {
        "second_person": is_second_person,
        "near_second_person": _filter_near_marked(
            np.flatnonzero(grades), is_second_person, text_indices
        ),
        "capitals": to_word_mask(is_all_caps),
    }
    for name, pattern in _WORD_PATTERNS.items():
        word_selectors[name] = to_word_mask(
            pc.match_substring_regex(words.vocabulary, pattern)
        )

    features = {
        name: count_per_text(selector) / n_words
        for name, selector in word_selectors.items()
    }
    for grade in _GRADES:
        match_counts = count_per_text(grades >= grade)
        features |= {
            f"grade_{grade}_count": match_counts,
            f"grade_{grade}_density": match_counts / n_words,
        }
    return np.column_stack([features[name] for name in FEATURES])


def _filter_near_marked(
    positions: np.ndarray, mask: np.ndarray, text_indices: np.ndarray
) -> np.ndarray:
    """Return the positions within ``NEAR_WORDS`` of a word flagged by ``mask`` in the same text."""
    windows = np.clip(
        positions[:, None] + np.arange(-NEAR_WORDS, NEAR_WORDS + 1), 0, len(mask) - 1
    )
    return positions[
        (mask[windows] & (text_indices[windows] == text_indices[positions, None])).any(
            axis=1
        )
    ]
