"""64-bit SimHash fingerprints over word shingles (Charikar, 2002)."""

from __future__ import annotations

from itertools import islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame

from tabsmith.llm.batches import Columns, map_texts

SHINGLE_SEED = 42

# Maximum number of hashes unpacked into bits at once, so that the per-bit counts fit in uint16.
_HASHES_PER_BATCH = 2**16 - 1


def fingerprint(text: bytes, shingle_words: int) -> int:
    """Compute the SimHash: the bits set in the XXH64 of more than half of the shingles, counting duplicates.

    Words are split on ASCII whitespace, and only A-Z are lowercased. A text with fewer than
    ``shingle_words`` words is treated as a single shingle; a text with no words has fingerprint 0.
    """
    words = text.lower().split()
    shifted = (
        islice(words, shift, None) for shift in range(min(shingle_words, len(words)))
    )
    hashes = map(
        xxhash.xxh64_digest, map(b" ".join, zip(*shifted)), repeat(SHINGLE_SEED)
    )
    bit_counts, n_shingles = np.zeros(64, np.int64), 0
    while batch := b"".join(islice(hashes, _HASHES_PER_BATCH)):
        bits = np.unpackbits(np.frombuffer(batch, np.uint8)).reshape(-1, 64)
        bit_counts += bits.sum(axis=0, dtype=np.uint16)
        n_shingles += len(bits)
    return int.from_bytes(np.packbits(2 * bit_counts > n_shingles))


def fingerprints(docs: DataFrame, shingle_words: int) -> DataFrame:
    """Return ``doc_id`` and a signed 64-bit ``fingerprint`` for each row of ``doc_id`` and ``text``."""

    def fingerprint_batch(texts: pa.Array) -> Columns:
        simhashes = [
            fingerprint(text, shingle_words)
            for text in texts.cast(pa.binary()).to_pylist()
        ]
        return [np.array(simhashes, np.uint64).view(np.int64)]

    return map_texts(docs, fingerprint_batch, "fingerprint bigint")
