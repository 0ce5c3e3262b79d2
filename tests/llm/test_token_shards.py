"""Tests for token shards: parity with the tokenizers library, and the perfect-hash index."""

import io
import zlib
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tabsmith.errors import InvalidRequestError
from tabsmith.llm import queries
from tabsmith.llm.tokens.encoder import TextEncoder
from tabsmith.llm.tokens.perfect_hash import PerfectHash, hash_keys
from tabsmith.llm.tokens.shards import TokenShards, write_token_shards
from tests.llm.corpora import EDGE_CASE_TEXTS, bag, generate_text


@pytest.fixture(scope="module")
def encoder():
    return TextEncoder(
        queries.get_tokenizer_path(queries.WORD_TOKENIZER),
        by_word=True,
        cache_bytes=500,
    )


@pytest.fixture(scope="module")
def plain_ids():
    tokenizer = Tokenizer.from_file(queries.get_tokenizer_path(queries.WORD_TOKENIZER))
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.mark.parametrize("size", [0, 1, 63, 20_000])
def test_hash_is_perfect_and_minimal(size):
    hashes = hash_keys([str(key) for key in range(size)])
    serialized = PerfectHash.build(hashes).to_bytes()
    assert sorted(PerfectHash.read(io.BytesIO(serialized)).slots(hashes)) == list(
        range(size)
    )
    assert 8 * len(serialized) < 3.6 * size + 1_000


def test_perfect_hash_rejects_duplicate_keys():
    with pytest.raises(InvalidRequestError):
        PerfectHash.build(hash_keys(["a", "a"]))


@settings(deadline=None)
@given(
    st.lists(
        st.lists(st.sampled_from([*"aJΣ1's.̌ \n\x0b\x1c\xa0", "<|endoftext|>"])),
        min_size=1,
    )
)
def test_cached_word_encoding_matches_full_text_encoding(encoder, plain_ids, fragments):
    texts = list(map("".join, fragments))
    assert encoder.encode(pa.array(texts)).to_pylist() == list(map(plain_ids, texts))


def test_whitespace_preserving_tokenizer_requires_full_text_encoding():
    tokenizer_path = queries.get_tokenizer_path("byte_bpe_50k.json")
    with pytest.raises(InvalidRequestError):
        TextEncoder(tokenizer_path, by_word=True)
    expected = Tokenizer.from_file(tokenizer_path).encode("a  b\n").ids
    assert TextEncoder(tokenizer_path).encode(pa.array(["a  b\n"])).to_pylist() == [
        expected
    ]


def test_edge_case_rows_are_deduplicated_and_stored_in_key_order(
    spark, odd_docs, encoder, plain_ids, tmp_path
):
    root = tmp_path / "with space"
    write_token_shards(odd_docs, encoder, str(root), end_id=2, shards=3)
    # Simulate a partial file left behind by a lost executor.
    (root / "ids" / "000001-lost.bin").write_bytes(b"half")
    shards = TokenShards.open(spark, str(root))

    texts = dict(reversed([row for row in EDGE_CASE_TEXTS if row[0] is not None]))
    expected = {doc_id: [*plain_ids(texts[doc_id]), 2] for doc_id in sorted(texts)}
    payload = b"".join(
        Path(root, "ids", name).read_bytes() for name in shards.names if name
    )
    token_stream = np.frombuffer(payload, "<u2").tolist()
    assert token_stream == [token for ids in expected.values() for token in ids]

    fetched = shards.fetch(odd_docs).collect()
    assert sorted(row.doc_id for row in fetched) == list(expected)
    for doc_id, offset, n_tokens, ids in fetched:
        assert (
            np.frombuffer(ids, "<u4").tolist()
            == token_stream[offset : offset + n_tokens]
            == expected[doc_id]
        )
        assert shards.get(doc_id).tolist() == expected[doc_id]


def test_fingerprints_reject_unknown_string_keys(frame, encoder, plain_ids, tmp_path):
    docs = frame(
        "name string, text string",
        [(f"é{key}", generate_text(key, 3)) for key in range(600)],
    )
    indexed_df = docs.filter("length(name) < 4")
    shards = write_token_shards(
        indexed_df,
        encoder,
        str(tmp_path),
        end_id=70_000,
        keys_per_part=8,
        id_column="name",
    )
    assert len(shards.index.parts) == 13
    assert bag(shards.fetch(docs, "name").select("doc_id")) == bag(
        indexed_df.select("name")
    )
    assert shards.get("é7").tolist() == [*plain_ids(generate_text(7, 3)), 70_000]
    assert shards.get("é700") is None


def test_lookups_in_empty_corpus_return_no_results(
    no_docs, odd_docs, encoder, tmp_path
):
    shards = write_token_shards(no_docs, encoder, str(tmp_path), end_id=2)
    assert shards.get(1) is None
    assert shards.fetch(odd_docs).count() == 0


def test_job_matches_reference_tokenizer(spark, tiny_dir, plain_ids):
    expected, offset = [], 0
    for doc in (
        pq.read_table(f"{tiny_dir}/documents.parquet").sort_by("doc_id").to_pylist()
    ):
        ids = np.array([*plain_ids(doc["text"]), 2], "<u4")
        expected.append((doc["doc_id"], offset, len(ids), zlib.crc32(ids.tobytes())))
        offset += len(ids)
    assert bag(queries.token_shards(spark, tiny_dir)) == bag(expected)
