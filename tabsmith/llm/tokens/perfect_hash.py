"""A minimal perfect hash function using about 3.3 bits per key (Limasset et al., 2017).

Keys are hashed into a bit array. Collision-free keys set their bit, and colliding keys are rehashed into
a smaller array at the next level. A key's slot is the rank of its bit (the number of set bits before it),
so n keys map to exactly the slots 0 to n - 1. A lookup probes fewer than two levels on average.
"""

from __future__ import annotations

import struct
from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property
from typing import BinaryIO

import numpy as np
import xxhash

from tabsmith.errors import InvalidRequestError

_BITS_PER_KEY = 2
_MAX_LEVELS = 64
_WORD_DTYPE = np.dtype("<u8")


def hash_keys(keys: Sequence[str]) -> np.ndarray:
    """Return one row of two 64-bit hashes per key."""
    digests = b"".join(xxhash.xxh3_128_digest(key.encode()) for key in keys)
    return np.frombuffer(digests, _WORD_DTYPE).reshape(-1, 2)


@dataclass(frozen=True)
class PerfectHash:
    """A minimal perfect hash, stored as each level's size in 64-bit words and the concatenated bit arrays."""

    level_words: list[int]
    words: np.ndarray

    @classmethod
    def build(cls, hashes: np.ndarray) -> PerfectHash:
        """Build the hash function from the output of :func:`hash_keys`. Keys must be distinct."""
        levels = []
        while len(hashes):
            if len(levels) == _MAX_LEVELS:
                raise InvalidRequestError("the keys of a perfect hash must be distinct")
            n_bits = 64 * -(-len(hashes) * _BITS_PER_KEY // 64)
            positions = _places(hashes, len(levels), n_bits)
            is_unique = np.bincount(positions, minlength=n_bits) == 1
            levels.append(np.packbits(is_unique, bitorder="little").view(_WORD_DTYPE))
            hashes = hashes[~is_unique[positions]]
        return cls(
            list(map(len, levels)), np.concatenate([np.empty(0, _WORD_DTYPE), *levels])
        )

    @classmethod
    def read(cls, file: BinaryIO) -> PerfectHash:
        """Deserialize the output of :meth:`to_bytes`, leaving the file positioned just after it."""
        (n_levels,) = struct.unpack("<Q", file.read(8))
        level_words = list(struct.unpack(f"<{n_levels}Q", file.read(8 * n_levels)))
        return cls(
            level_words, np.frombuffer(file.read(8 * sum(level_words)), _WORD_DTYPE)
        )

    def to_bytes(self) -> bytes:
        header = np.array([len(self.level_words), *self.level_words], _WORD_DTYPE)
        return header.tobytes() + self.words.tobytes()

    def slots(self, hashes: np.ndarray) -> np.ndarray:
        """Return each key's slot index. Unknown keys map to an arbitrary slot or -1."""
        slots = np.full(len(hashes), -1)
        pending, word_offset = np.arange(len(hashes)), 0
        for level, n_words in enumerate(self.level_words):
            positions = _places(hashes[pending], level, 64 * n_words)
            word_index = word_offset + positions // 64
            bit_mask = np.uint64(1) << (positions % 64).astype(_WORD_DTYPE)
            word = self.words[word_index]
            found = word & bit_mask != 0
            ranks = self._set_before[word_index] + np.bitwise_count(
                word & (bit_mask - np.uint64(1))
            )
            slots[pending[found]] = ranks[found]
            pending = pending[~found]
            word_offset = word_offset + n_words
            if not len(pending):
                break
        return slots

    @cached_property
    def _set_before(self) -> np.ndarray:
        counts = np.bitwise_count(self.words).astype(np.int64)
        return np.cumsum(counts) - counts


def _places(hashes: np.ndarray, level: int, n_bits: int) -> np.ndarray:
    """Compute bit positions by double hashing, using the SplitMix64 finalizer to keep levels independent."""
    mixed = hashes[:, 0] + np.uint64(level) * hashes[:, 1]
    mixed = (mixed ^ (mixed >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    mixed = (mixed ^ (mixed >> 27)) * np.uint64(0x94D049BB133111EB)
    return ((mixed ^ (mixed >> 31)) % np.uint64(n_bits)).astype(np.int64)
