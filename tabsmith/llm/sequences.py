"""Represent a batch of texts as flat arrays of bytes or words for vectorized processing."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view


def to_utf8_buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated UTF-8 bytes of all texts and the offsets that delimit each text."""
    texts = texts.cast(pa.large_string())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, texts.offset * 8)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def from_utf8_buffers(data: bytes | np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a string array from UTF-8 bytes and offsets; the inverse of :func:`to_utf8_buffers`."""
    offsets_buffer = pa.py_buffer(offsets.astype(np.int32))
    return pa.StringArray.from_buffers(
        len(offsets) - 1, offsets_buffer, pa.py_buffer(data)
    )


def translate_bytes(texts: pa.Array, table: bytes) -> pa.Array:
    """Apply ``bytes.translate`` to every text."""
    data, offsets = to_utf8_buffers(texts)
    return from_utf8_buffers(data.tobytes().translate(table), offsets)


def offsets_after_filter(keep_mask: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Recompute the sequence offsets after filtering the items by ``keep_mask``."""
    return offsets - np.searchsorted(np.flatnonzero(~keep_mask), offsets)


def owners(offsets: np.ndarray) -> np.ndarray:
    """Return the index of each item's parent sequence."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def as_numpy(values: pa.Array) -> np.ndarray:
    return values.to_numpy(zero_copy_only=False)


@dataclass(frozen=True)
class EncodedWords:
    """Dictionary-encoded words from texts split on ASCII whitespace.

    Context-independent word properties can be computed once per ``vocabulary`` entry.
    """

    vocabulary: pa.Array
    codes: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> EncodedWords:
        word_lists = pc.ascii_split_whitespace(texts.cast(pa.string()))
        is_nonempty = as_numpy(pc.binary_length(word_lists.values)) > 0
        encoded = word_lists.values.filter(is_nonempty).dictionary_encode()
        offsets = offsets_after_filter(is_nonempty, as_numpy(word_lists.offsets))
        return cls(encoded.dictionary, as_numpy(encoded.indices), offsets)

    def expand(self, vocab_lists: pa.ListArray) -> pa.ListArray:
        """Concatenate the per-word lists for each text, given one list per vocabulary entry."""
        per_word = vocab_lists.take(self.codes)
        return pa.ListArray.from_arrays(
            per_word.offsets.take(self.offsets), per_word.values
        )


@dataclass(frozen=True)
class SequenceBlocks:
    """Sequences split into fixed-width blocks, so a sequential algorithm can be vectorized across blocks.

    A very long sequence then adds blocks rather than steps. Each block stores its sequence index
    (``owners``), its start offset (``starts``) and its sequence's bounds (``floors``, ``ceilings``).
    """

    width: int
    owners: np.ndarray
    starts: np.ndarray
    floors: np.ndarray
    ceilings: np.ndarray

    @classmethod
    def of(cls, offsets: np.ndarray, width: int) -> SequenceBlocks:
        block_offsets = np.concatenate([[0], np.cumsum(-(-np.diff(offsets) // width))])
        sequence_ids = owners(block_offsets)
        starts = (
            offsets[sequence_ids]
            + (np.arange(len(sequence_ids)) - block_offsets[sequence_ids]) * width
        )
        return cls(
            width,
            sequence_ids,
            starts,
            offsets[sequence_ids],
            offsets[sequence_ids + 1],
        )

    def __len__(self) -> int:
        return len(self.owners)

    def __getitem__(self, index: slice | np.ndarray) -> SequenceBlocks:
        fields = (self.owners, self.starts, self.floors, self.ceilings)
        return SequenceBlocks(self.width, *(field[index] for field in fields))

    def matrix(self, items: np.ndarray, pad_value: int, margin: int = 0) -> np.ndarray:
        """Return one row per block with ``margin`` context items per side, padded outside its sequence."""
        positions = np.arange(-margin, self.width + margin)
        if not len(self):
            return np.empty((0, len(positions)), items.dtype)
        base_offset = max(self.starts[0] - margin, 0)
        padded = np.pad(
            items[base_offset : self.starts[-1] + len(positions)],
            (margin, len(positions)),
        )
        rows = sliding_window_view(padded, len(positions))[self.starts - base_offset]
        lower_bounds = self.floors - self.starts
        upper_bounds = self.ceilings - self.starts
        rows[
            (positions < lower_bounds[:, None]) | (positions >= upper_bounds[:, None])
        ] = pad_value
        return rows
