"""Word and n-gram hashing, and a size-bounded Bloom filter over the resulting hashes."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, explode, expr, shiftright

from tabsmith.llm.decontamination.alignment import PAD_WORD
from tabsmith.llm.sequences import EncodedWords, translate_bytes

_WORD_BYTE_TABLE = bytes(
    byte if byte > 127 or chr(byte).isalnum() else ord(" ") for byte in range(256)
)
_NON_ASCII_SEPARATORS = r"[^\x00-\x7F\pL\pM\pN]"
_UNSPACED_SCRIPTS = r"[\p{Han}\p{Hiragana}\p{Katakana}]"
_ODD_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)

_BITS_PER_VALUE = 4_096
_MAX_FILTER_BITS = 2**28
_PROBE_SHIFTS = (0, 32)


def hash_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Tokenize the texts and return a 32-bit hash per word, plus the offsets delimiting each text.

    A word is a case-insensitive run of letters and digits, or a single character of a script that is
    written without spaces.
    """
    normalized = pc.replace_substring_regex(
        pc.utf8_lower(texts), _NON_ASCII_SEPARATORS, " "
    )
    normalized = pc.replace_substring_regex(normalized, _UNSPACED_SCRIPTS, r" \0 ")
    words = EncodedWords.of(translate_bytes(normalized, _WORD_BYTE_TABLE))
    vocabulary = words.vocabulary.cast(pa.binary()).to_numpy(zero_copy_only=False)
    hashes = np.fromiter(map(xxhash.xxh32_intdigest, vocabulary), np.uint32).view(
        np.int32
    )
    return np.where(hashes == PAD_WORD, ~PAD_WORD, hashes)[words.codes], words.offsets


def hash_ngrams(words: np.ndarray, n: int) -> np.ndarray:
    """Return a 64-bit hash for every window of ``n`` consecutive words."""
    num_ngrams = max(len(words) - n + 1, 0)
    hashes = np.zeros(num_ngrams, np.uint64)
    for offset in range(n):
        hashes = (
            hashes + words[offset : offset + num_ngrams].view(np.uint32)
        ) * _ODD_MULTIPLIER
        hashes ^= hashes >> 29
    return hashes.view(np.int64)


@dataclass(frozen=True)
class BloomFilter:
    """A Bloom filter capped at 32 MiB, with no false negatives and few false positives.

    Adding more values only raises the false positive rate; the downstream join removes those matches.
    """

    words: np.ndarray

    @classmethod
    def of(cls, df: DataFrame, hash_column: str) -> BloomFilter:
        """Build a filter from a column of well-mixed hashes, setting the bits on the executors."""
        num_bits = min(
            1 << (_BITS_PER_VALUE * max(df.count(), 1)).bit_length(), _MAX_FILTER_BITS
        )
        hash_value = col(hash_column).cast("bigint")
        probes = [
            shiftright(hash_value, shift).bitwiseAND(num_bits - 1)
            for shift in _PROBE_SHIFTS
        ]
        nonzero_words = (
            df.select(explode(array(*probes)).alias("bit"))
            .groupBy(shiftright("bit", 6).alias("place"))
            .agg(expr("bit_or(shiftleft(1L, int(bit % 64))) AS word"))
            .toArrow()
        )
        bitset = np.zeros(num_bits // 64, np.int64)
        bitset[nonzero_words["place"].to_numpy()] = nonzero_words["word"].to_numpy()
        return cls(bitset)

    def passing(self, values: np.ndarray) -> np.ndarray:
        """Return the indices of the values that the filter might contain."""
        indices = np.arange(len(values))
        for shift in _PROBE_SHIFTS:
            bits = (values[indices].astype(np.int64) >> shift) & (
                64 * len(self.words) - 1
            )
            indices = indices[(self.words[bits >> 6] >> (bits & 63)) & 1 == 1]
        return indices
