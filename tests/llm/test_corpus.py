"""Tests for the helpers shared by the corpus operators."""

import numpy as np
import pyarrow as pa
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import coalesce, lit

from tabsmith.llm.batches import slices
from tabsmith.llm.blobs import create_file, read_ranges
from tabsmith.llm.corpus import (
    sample_per_group,
    select_id_and_text,
    deduplicate_by_id,
    exclude_ids,
)
from tabsmith.llm.sequences import SequenceBlocks, EncodedWords, translate_bytes
from tests.llm.corpora import EDGE_CASE_ROWS, bag


@given(st.lists(st.text("ab é\t\n\x0b\x1c")), st.integers(0, 2))
def test_words_are_split_on_ascii_whitespace(texts, offset):
    words = EncodedWords.of(pa.array(texts, pa.string())[offset:])
    actual = words.expand(
        pa.array([[word] for word in words.vocabulary], pa.list_(pa.string()))
    )
    expected = [
        [word.decode() for word in text.encode().split()] for text in texts[offset:]
    ]
    assert actual.to_pylist() == expected


def test_translate_bytes_handles_sliced_arrays():
    texts = pa.array(["skipped", "", "banana", "é"])[1:]
    assert translate_bytes(texts, bytes.maketrans(b"a", b"o")).to_pylist() == [
        "",
        "bonono",
        "é",
    ]


def test_blocks_do_not_cross_sequence_boundaries():
    blocks = SequenceBlocks.of(np.array([0, 3, 3, 4]), width=2)
    assert blocks.owners.tolist() == [0, 0, 2]
    expected = [[0, 1, 2, 3], [2, 3, 0, 0], [0, 4, 0, 0]]
    assert blocks.matrix(np.array([1, 2, 3, 4]), 0, margin=1).tolist() == expected
    assert (
        blocks[1:].matrix(np.array([1, 2, 3, 4]), 0, margin=1).tolist() == expected[1:]
    )


def test_slices_are_bounded_and_preserve_all_rows():
    batch = pa.record_batch({"text": ["aa", None, "aaaaaaaa", "a", "a", "aaa"]})
    assert [len(part) for part in slices([batch], "text", limit=4)] == [3, 2, 1]


def test_read_ranges_accepts_unsorted_offsets(tmp_path):
    with create_file(f"{tmp_path}/new/data") as file:
        file.write(bytes(range(200)) * 500)
    actual = read_ranges(
        f"{tmp_path}/new", ["data"] * 4, [5, 7, 90_001, 0], [2, 1, 2, 0]
    )
    assert actual == [b"\5\6", b"\7", b"\1\2", b""]


def test_sample_is_bounded_and_independent_of_duplicates_and_partitioning(spark):
    df = spark.range(9_000).selectExpr("id < 5 AS small", "least(id, 3000) AS value")
    sample = bag(sample_per_group(df, "small", "value", 40))
    assert (
        sorted(is_small for is_small, _ in sample.elements())
        == [False] * 40 + [True] * 5
    )
    assert bag(sample_per_group(df.distinct(), "small", "value", 40)) == sample


def test_excluding_and_deduplicating_ids_preserves_other_columns(odd_docs, frame):
    filtered_df = exclude_ids(
        odd_docs, "doc_id", frame("doc_id bigint", [(4,), (4,), (None,)])
    )
    assert filtered_df.columns == odd_docs.columns
    assert bag(filtered_df) == bag(row for row in EDGE_CASE_ROWS if row[0] != 4)
    deduped_df = deduplicate_by_id(odd_docs, "doc_id", coalesce("text", lit("")))
    assert bag(deduped_df) == bag(
        {row for row in EDGE_CASE_ROWS if "another" not in str(row[1])}
    )


def test_invalid_utf8_bytes_are_replaced(spark):
    # Synthetic input: text truncated in the middle of a multibyte character.
    docs = spark.sql("SELECT 1 AS id, CAST(X'61C3' AS string) AS body")
    assert bag(select_id_and_text(docs, "id", "body")) == bag([(1, "a�")])
