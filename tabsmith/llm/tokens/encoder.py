"""Batch text encoding with the tokenizers library."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from tabsmith.errors import InvalidRequestError
from tabsmith.llm.sequences import EncodedWords, as_numpy
from tabsmith.stats.arrays import chunks, to_ragged_lists

_ID_LIST_TYPE = pa.list_(pa.uint32())
_WORDS_PER_CALL = 512
_WHITESPACE_PROBE_TEXT = " Two  words,\n\nit's\t42 . "


class TextEncoder:
    """Encodes text as token ids without special tokens, truncation or padding.

    ``by_word`` requires a tokenizer that discards whitespace, so that a text's ids are the concatenation
    of its words' ids. Each worker then encodes a word once and caches the result, using up to
    ``cache_bytes``. This produces identical ids several times faster.
    """

    def __init__(
        self, tokenizer_path: str, by_word: bool = False, cache_bytes: int = 64 * 2**20
    ):
        self._tokenizer = Tokenizer.from_file(tokenizer_path)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._by_word = by_word
        self._cache_bytes = cache_bytes
        self._words = pa.array([], pa.string())
        self._word_ids = pa.array([], _ID_LIST_TYPE)
        if by_word and not self._drops_white_space():
            raise InvalidRequestError(
                f"{tokenizer_path} encodes white space, so it needs whole texts"
            )

    @property
    def largest_id(self) -> int:
        return max(self._tokenizer.get_vocab().values())

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Return the token ids for each text."""
        if not self._by_word:
            return pa.array(map(self._encode_text, texts.to_pylist()), _ID_LIST_TYPE)
        words = EncodedWords.of(texts)
        return words.expand(self._recall(words.vocabulary))

    def _recall(self, words: pa.Array) -> pa.ListArray:
        """Return the token ids for distinct words, encoding only cache misses."""
        if self._words.nbytes + self._word_ids.nbytes > self._cache_bytes:
            # Evict the newer half of the cache, since frequent words tend to be cached first.
            half = len(self._words) // 2
            self._words, self._word_ids = self._words[:half], self._word_ids[:half]
        # This argument order builds the hash table from the batch's words rather than the whole cache.
        batch_indices = pc.index_in(self._words, words)
        cache_indices = np.full(len(words), -1)
        cache_indices[as_numpy(batch_indices.drop_null())] = np.flatnonzero(
            as_numpy(batch_indices.is_valid())
        )
        cache_misses = words.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._words) + np.arange(
            len(cache_misses)
        )
        encoded = map(
            self._encode_words, chunks(cache_misses.to_pylist(), _WORDS_PER_CALL)
        )
        self._word_ids = pa.concat_arrays([self._word_ids, *encoded])
        self._words = pa.concat_arrays([self._words, cache_misses])
        return self._word_ids.take(cache_indices)

    def _encode_text(self, text: str) -> list[int]:
        return self._tokenizer.encode(text, add_special_tokens=False).ids

    def _encode_words(self, words: list[str]) -> pa.ListArray:
        encoding = self._tokenizer.encode(
            words, is_pretokenized=True, add_special_tokens=False
        )
        lengths = np.bincount(
            np.array(encoding.word_ids, np.int64), minlength=len(words)
        )
        return to_ragged_lists(np.array(encoding.ids, np.uint32), lengths)

    def _drops_white_space(self) -> bool:
        per_word_ids = self._encode_words(
            _WHITESPACE_PROBE_TEXT.split()
        ).values.to_pylist()
        return per_word_ids == self._encode_text(_WHITESPACE_PROBE_TEXT)
