"""Tests for byte-level BPE: parity with tiktoken on unchunked text, and encode/decode round trips."""

from dataclasses import replace
from hashlib import sha256

import numpy as np
import pyarrow.parquet as pq
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from tabsmith.llm import queries
from tabsmith.llm.tokens.byte_bpe import (
    SPLIT_PATTERN,
    BytePairCodec,
    decode_ids,
    encode_texts,
)
from tests.llm.corpora import EDGE_CASE_TEXTS, bag


@pytest.fixture(scope="module")
def codec():
    return BytePairCodec.from_file(queries.get_tokenizer_path(queries.BYTE_RANKS))


@pytest.fixture(scope="module")
def cutting_everywhere(codec):
    return replace(codec, chunk_chars=1)


@pytest.fixture(scope="module")
def plain_ids(codec):
    reference = tiktoken.Encoding(
        "whole", pat_str=SPLIT_PATTERN, mergeable_ranks=codec.ranks, special_tokens={}
    )
    return lambda text: np.array(reference.encode_ordinary(text or ""), "<u4").tobytes()


@settings(deadline=None, max_examples=1_000)
@given(st.text("als'1.,é汉。🙂 \n\t\r\x1c\x85\xa0᠎ ​"))
def test_chunking_at_every_safe_boundary_preserves_token_ids(
    cutting_everywhere, plain_ids, text
):
    assert cutting_everywhere.encode(text) == plain_ids(text)


@pytest.mark.parametrize("unit", ["a", " ", "\n ", "汉。", "!"])
@pytest.mark.parametrize("ending", ["", "end"])
def test_long_repeated_sequences_match_tiktoken(codec, plain_ids, unit, ending):
    text = "start" + unit * 70_000 + ending
    assert codec.encode(text) == plain_ids(text)


def test_whitespace_run_exceeding_regex_limit_round_trips(codec):
    text = "a" + " " * 1_100_000 + "b"
    assert codec.decode(codec.encode(text)) == text.encode()


def test_edge_case_rows_round_trip(odd_docs, no_docs, codec, plain_ids):
    encoded_df = encode_texts(odd_docs, codec)
    expected = [
        (doc_id, len(ids := plain_ids(text)) // 4, ids)
        for doc_id, text in EDGE_CASE_TEXTS
    ]
    assert bag(encoded_df) == bag(expected)
    assert bag(decode_ids(encoded_df, codec)) == bag(
        (doc_id, (text or "").encode()) for doc_id, text in EDGE_CASE_TEXTS
    )
    assert decode_ids(encode_texts(no_docs, codec), codec).count() == 0


def test_decode_returns_raw_bytes_or_null_for_invalid_ids(frame, codec):
    partial_char_ids = np.array([codec.ranks[b"\xc3"]], "<u4").tobytes()
    rows = [(1, partial_char_ids), (2, None), (3, b"\xff\xff\xff\x00"), (4, b"\x01")]
    decoded_df = decode_ids(frame("doc_id int, ids binary", rows), codec)
    assert dict(decoded_df.collect()) == {1: b"\xc3", 2: None, 3: None, 4: None}


def test_job_reports_token_id_and_text_digests(spark, tiny_dir, plain_ids):
    def build_expected_row(doc):
        ids = plain_ids(doc["text"])
        digests = (
            sha256(content).hexdigest() for content in (ids, doc["text"].encode())
        )
        return doc["doc_id"], len(ids) // 4, *digests

    docs = pq.read_table(f"{tiny_dir}/documents.parquet").to_pylist()
    assert bag(queries.byte_bpe_round_trip(spark, tiny_dir)) == bag(
        map(build_expected_row, docs)
    )
