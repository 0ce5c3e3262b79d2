"""Word-shape features based on character classes. Only a few cue words get lexical features."""

from __future__ import annotations

import re
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tabsmith.llm.sequences import EncodedWords, as_numpy, translate_bytes

# Form ID used as padding before a text's first word and after its last.
BOUNDARY_FORM = 0

# Leading and trailing punctuation that is not part of a name, number or address.
OUTER_PUNCTUATION = "!\"#$%&'*,.:;<>?[]{}|"

_LONG_RUN = re.compile(r"([Xx])\1+|(9{5})9+")
_ANY_RUN = re.compile(r"(.)\1+", re.DOTALL)


def _byte_shape(byte: int) -> str:
    if byte > 127 or chr(byte).islower():
        return "x"
    return "X" if chr(byte).isupper() else "9" if chr(byte).isdigit() else chr(byte)


_SHAPE_TABLE = "".join(map(_byte_shape, range(256))).encode()


def normalize_cues(words: pa.Array) -> pa.Array:
    return pc.utf8_lower(pc.ascii_trim(words, OUTER_PUNCTUATION + "()"))


def encode_word_forms(
    words: EncodedWords, cues: Sequence[str]
) -> tuple[list[str], np.ndarray]:
    """Return the distinct forms, with ``BOUNDARY_FORM`` first, and the form ID of each word.

    A form is a word's shape followed by a space and its matching cue word, if any. Prose has only a few
    hundred distinct forms, so extracting their features is cheap.
    """
    normalized = normalize_cues(words.vocabulary)
    matched_cues = pc.if_else(
        pc.is_in(normalized, pa.array(cues, pa.string())), normalized, ""
    )
    forms = pc.binary_join_element_wise(
        translate_bytes(words.vocabulary, _SHAPE_TABLE), matched_cues, " "
    )
    encoded = forms.dictionary_encode()
    return ["", *encoded.dictionary.to_pylist()], (as_numpy(encoded.indices) + 1)[
        words.codes
    ]


def form_features(form: str) -> list[str]:
    """Return the feature names for a word form."""
    if not form:
        return ["edge"]
    shape, _, cue = form.partition(" ")
    stripped = shape.strip(OUTER_PUNCTUATION) or shape
    short_shape = _ANY_RUN.sub(r"\1", stripped)
    return [
        "word",
        f"cue={cue}",
        "shape=" + _LONG_RUN.sub(r"\1\2", stripped),
        f"opens={short_shape[:2]}",
        f"closes={short_shape[-3:]}",
        f"last={shape[-1]}",
        f"length={len(stripped).bit_length()}",
        f"digits={min(stripped.count('9'), 20)}",
        f"changes={len(short_shape).bit_length()}",
        "classes=" + "".join(sorted(set(stripped))),
        *(f"has={character}" for character in sorted(set(stripped))),
    ]
