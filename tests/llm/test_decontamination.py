"""Tests for alignment against a reference Smith-Waterman, and for leak detection on a synthetic benchmark."""

from itertools import product

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tabsmith.llm import queries
from tabsmith.llm.decontamination.alignment import (
    GAP,
    MATCH,
    MISMATCH,
    align,
    find_alignment_starts,
)
from tabsmith.llm.decontamination.hashes import hash_words
from tabsmith.llm.decontamination.leaks import drop_leaks, find_leaks
from tests.expected import run_sql
from tests.llm.corpora import LONG_TEXT, EDGE_CASE_ROWS, bag, generate_text

ITEMS_SCHEMA = "item_id bigint, text string"
WORDS = st.lists(st.integers(1, 4), min_size=1, max_size=14)


def reference_alignment_score(item, passage) -> int:
    scores = np.zeros((len(item) + 1, len(passage) + 1), int)
    for row, column in product(range(len(item)), range(len(passage))):
        diagonal_score = scores[row, column] + (
            MATCH if item[row] == passage[column] else MISMATCH
        )
        gap_score = max(scores[row, column + 1], scores[row + 1, column]) + GAP
        scores[row + 1, column + 1] = max(0, diagonal_score, gap_score)
    return scores.max()


@settings(deadline=None, max_examples=300)
@given(WORDS, WORDS)
def test_alignment_matches_reference_smith_waterman(item, passage):
    items = np.array([[*item, 0, 0]])
    passages = np.array([[0, *passage, 0, 0]])
    [score], ends = align(items, passages)
    assert score == reference_alignment_score(item, passage)
    [start] = find_alignment_starts(items, passages, ends)
    assert reference_alignment_score(item, passages[0, start : ends[0]]) == score


def test_word_hashes_ignore_case_and_punctuation():
    hashes, offsets = hash_words(pa.array(["“Élan”, it’s—汉字!", "élan it s 汉 字"]))
    assert offsets.tolist() == [0, 5, 10]
    assert hashes[:5].tolist() == hashes[5:].tolist()


def make_contaminated_corpus():
    """Return benchmark items, document texts and the expected ``(doc_id, item_id)`` leak pairs."""
    template = "read the question below and then choose the one best answer from those given here"
    items = [generate_text(1, 40), generate_text(2, 400), generate_text(3, 30)]
    items += [f"{template} {generate_text(seed, 20)}" for seed in range(10, 30)]
    words = items[0].split()
    copies = [
        words,
        [word.upper() + "!" for word in words],
        ["other" if i % 4 == 3 else word for i, word in enumerate(words)],
        [word for i, word in enumerate(words) if i % 6],
        [word + " well then" * (i % 5 == 0) for i, word in enumerate(words)],
        words[20:] + words[:20],
    ]
    texts = [
        f"{generate_text(40, 100)} {' '.join(copy)} {generate_text(41, 50)}"
        for copy in copies
    ]
    texts.append(generate_text(42, 3_000) + " " + " ".join(items[1].split()[250:280]))
    texts += [items[2]] * 300
    expected_pairs = set(enumerate([0] * len(copies) + [1] + [2] * 300))
    texts += [
        generate_text(43, 5_000),
        " ".join(words[:6]),
        " ".join(sorted(words)),
        f"{template} {generate_text(44, 20)}",
    ]
    return items, texts, expected_pairs


def test_detects_edited_and_frequent_copies_but_ignores_templates(frame, corpus):
    items, texts, expected_pairs = make_contaminated_corpus()
    leaks = sorted(
        find_leaks(corpus(texts), frame(ITEMS_SCHEMA, enumerate(items))).collect()
    )
    assert {row[:2] for row in leaks} == expected_pairs
    assert leaks[0] == (0, 0, 80, 1.0, 100, 140)
    assert leaks[2].score == 30 * MATCH + 9 * MISMATCH


@pytest.mark.parametrize("variants", [3, 40])
def test_detects_unseen_variant_regardless_of_variant_count(frame, corpus, variants):
    def make_variant(number: int) -> str:
        return f"{generate_text(1, 20)} {number} {generate_text(2, 20)}"

    docs = corpus(
        [f"{generate_text(3, 50)} {make_variant(999)}", generate_text(4, 5_000)]
    )
    leaks_df = find_leaks(
        docs,
        frame(
            ITEMS_SCHEMA,
            [(item_id, make_variant(item_id)) for item_id in range(variants)],
        ),
    )
    assert bag(leaks_df.select("doc_id", "item_id")) == bag(
        (0, item_id) for item_id in range(variants)
    )


def test_drop_leaks_handles_edge_case_rows_without_broadcast(
    frame, odd_docs, without_broadcasts
):
    items = [(1, None), (2, ""), (3, "A row"), (None, "a row that is delivered twice")]
    items += [(4, LONG_TEXT[-200:])] * 2 + [(5, "A row that has no id at all.")]
    clean_df = drop_leaks(odd_docs, frame(ITEMS_SCHEMA, items))
    assert clean_df.columns == odd_docs.columns
    assert bag(clean_df) == bag(row for row in EDGE_CASE_ROWS if row[0] not in (4, -7))


def test_empty_corpus_or_benchmark_has_no_leaks(frame, corpus, no_docs):
    assert (
        find_leaks(no_docs, frame(ITEMS_SCHEMA, [(1, generate_text(1, 20))])).count()
        == 0
    )
    assert (
        find_leaks(
            corpus([generate_text(1, 20), None]), frame(ITEMS_SCHEMA, [])
        ).count()
        == 0
    )


def test_job_detects_verbatim_benchmark_items(spark, small_dir):
    exact_match_sql = "SELECT doc_id, item_id FROM documents d JOIN benchmark b ON contains(d.text, b.text)"
    exact_matches = {
        tuple(row.values()) for row in run_sql(exact_match_sql, small_dir).to_pylist()
    }
    leaks = {row[:2] for row in queries.benchmark_leaks(spark, small_dir).collect()}
    assert exact_matches
    assert leaks >= exact_matches
    assert len(leaks) == pytest.approx(len(exact_matches), rel=0.2)
