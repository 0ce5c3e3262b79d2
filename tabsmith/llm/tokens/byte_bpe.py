"""Byte-level BPE encoding and decoding with tiktoken and a local rank file."""

from __future__ import annotations

import base64
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import DataFrame

from tabsmith.functions.sql import column
from tabsmith.llm.batches import Columns, get_column_ddl, map_slices, map_texts, share
from tabsmith.llm.corpus import select_id_and_text
from tabsmith.llm.tokens import ID_TYPE

# The GPT-2 pre-tokenization pattern. Each match is encoded independently.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Positions that always end a SPLIT_PATTERN match: between non-whitespace and whitespace, and between
# a letter or digit and a period or comma.
_SAFE_SPLIT_POINT = regex.compile(r"(?<=\S)(?=\s)|(?<=[0-9A-Za-z一-龥])(?=[.,。，])")

# Long whitespace runs overflow the stack in tiktoken's regex engine, so they are matched here instead.
# The match covers the whole run, excluding its last character if more text follows.
_LONG_WHITESPACE = regex.compile(r"(\s{1000,}(?!\S))")
_LONG_CHUNK_CHARS = 65_536

_ID_BYTES = np.dtype(ID_TYPE).itemsize


@dataclass(frozen=True)
class BytePairCodec:
    """BPE codec that encodes text of any length in chunks of about ``chunk_chars``, matching tiktoken exactly.

    Special token strings are treated as ordinary text.
    """

    ranks: dict[bytes, int]
    chunk_chars: int = 32_768

    @classmethod
    def from_file(cls, rank_file: str, chunk_chars: int = 32_768) -> BytePairCodec:
        """Load a file with one Base64 token and its rank per line. Only the driver needs the file."""
        lines = filter(
            None, map(bytes.split, Path(rank_file).read_bytes().splitlines())
        )
        return cls(
            {base64.b64decode(token): int(rank) for token, rank in lines}, chunk_chars
        )

    def encode(self, text: str) -> bytes:
        """Encode text as packed token ids."""
        encoded = (
            encoding.encode_to_numpy(segment, disallowed_special=())
            for encoding, segment in self._pieces(text)
            if segment
        )
        return b"".join(ids.astype(ID_TYPE, copy=False).tobytes() for ids in encoded)

    def decode(self, ids: bytes | None) -> bytes | None:
        """Decode packed token ids to raw bytes. Return None for null, truncated or out-of-vocabulary ids."""
        if ids is None or len(ids) % _ID_BYTES:
            return None
        try:
            return self._splitting.decode_bytes(np.frombuffer(ids, ID_TYPE).tolist())
        except KeyError:
            return None

    def _pieces(self, text: str) -> Iterator[tuple[tiktoken.Encoding, str]]:
        start = 0
        while start < len(text):
            boundary = _SAFE_SPLIT_POINT.search(text, start + self.chunk_chars)
            chunk = text[start : boundary.start() if boundary else len(text)]
            segments = (
                _LONG_WHITESPACE.split(chunk)
                if len(chunk) > _LONG_CHUNK_CHARS
                else [chunk]
            )
            for i, segment in enumerate(segments):
                yield self._unsplit if i % 2 else self._splitting, segment
            start += len(chunk)

    @cached_property
    def _splitting(self) -> tiktoken.Encoding:
        return self._encoding(SPLIT_PATTERN)

    @cached_property
    def _unsplit(self) -> tiktoken.Encoding:
        return self._encoding("(?s).+")

    def _encoding(self, pattern: str) -> tiktoken.Encoding:
        return tiktoken.Encoding(
            "local", pat_str=pattern, mergeable_ranks=self.ranks, special_tokens={}
        )


def encode_texts(
    docs: DataFrame,
    codec: BytePairCodec,
    *,
    round_trip: bool = False,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return ``doc_id``, ``n_tokens`` and ``ids`` for every row, including duplicates, without a shuffle.

    Null or empty text produces no tokens. With ``round_trip``, the ids are also decoded in the same pass
    into an additional ``decoded`` column.
    """
    broadcast_codec = share(docs.sparkSession, codec)

    def encode_batch(texts: pa.Array) -> Columns:
        ids = [broadcast_codec.value.encode(text) for text in texts.to_pylist()]
        columns = [[len(packed) // _ID_BYTES for packed in ids], ids]
        return (
            [*columns, list(map(broadcast_codec.value.decode, ids))]
            if round_trip
            else columns
        )

    schema = "n_tokens bigint, ids binary" + (", decoded binary" if round_trip else "")
    return map_texts(
        select_id_and_text(docs, id_column, text_column), encode_batch, schema
    )


def decode_ids(
    encoded_df: DataFrame,
    codec: BytePairCodec,
    *,
    id_column: str = "doc_id",
    ids_column: str = "ids",
) -> DataFrame:
    """Return ``doc_id`` and the ``decoded`` bytes for every row.

    The output is binary because a token sequence may end partway through a multi-byte character. It is
    null if the ids are null, truncated or out of vocabulary.
    """
    broadcast_codec = share(encoded_df.sparkSession, codec)
    ids_df = encoded_df.select(
        column(id_column).alias("doc_id"),
        column(ids_column).cast("binary").alias("ids"),
    )

    def decode_batch(batch: pa.RecordBatch) -> Columns:
        return [
            batch["doc_id"],
            list(map(broadcast_codec.value.decode, batch["ids"].to_pylist())),
        ]

    return map_slices(
        ids_df,
        decode_batch,
        f"{get_column_ddl(ids_df, 'doc_id')}, decoded binary",
        by="ids",
    )
