"""Tests for PII patterns against reference regexes, the CRF against brute-force enumeration, and tagging.

All names, addresses, numbers and keys in this file are synthetic test data.
"""

import re
from hashlib import sha256
from itertools import pairwise, product
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tabsmith.errors import TooLarge
from tabsmith.llm import queries
from tabsmith.llm.pii.crf import forward_backward, viterbi
from tabsmith.llm.pii.detect import find_personal_data, mask_personal_data
from tabsmith.llm.pii.patterns import iter_pattern_spans
from tabsmith.llm.pii.tagger import Tagger, fit_tagger
from tabsmith.sources.state import load_state, save_state
from tests.llm.corpora import EDGE_CASE_ROWS, EDGE_CASE_TEXTS, bag, generate_text

LABELLED_SCHEMA = "text string, spans array<struct<kind: string, start: int, end: int>>"
REFERENCE_EMAIL_PATTERN = r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+"
REFERENCE_IP_PATTERN = r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)"
MATCH_ALL_TAGGER = Tagger(
    ["any"], [], ["word"], np.array([[[0, 0], [0, 1], [0, 0]]]), np.zeros((2, 2))
)


def example(seed: int, words_before: int = 5):
    """Generate ``(text, spans)`` with one embedded value. ``spans`` is empty if the value is not PII."""
    rng = Random(seed)
    name = generate_text(seed, 2).title()
    kind, cue, value = rng.choice(
        [
            (
                "phone",
                "",
                f"({rng.randrange(200, 999)}) 555-{rng.randrange(1_000, 9_999)}",
            ),
            ("person", "Dr. ", name),
            ("secret", "", rng.randbytes(16).hex()),
            (None, "", name),
            (None, "", str(rng.randrange(3_000))),
            (None, "", f"word{rng.randrange(5_000)}"),
        ]
    )
    prefix = f"{generate_text(seed + 1, words_before)} {cue}"
    spans = [(kind, len(prefix), len(prefix) + len(value))] if kind else []
    return f"{prefix}{value}, {generate_text(seed + 2, 4)}", spans


@pytest.fixture(scope="module")
def labelled(frame):
    edge_cases = [(None, None), ("", []), ("a b", [None, (None, 0, 1)])]
    return frame(LABELLED_SCHEMA, [*map(example, range(600)), *edge_cases])


@pytest.fixture(scope="module")
def tagger(labelled):
    return fit_tagger(labelled)


@settings(max_examples=1_000, deadline=None)
@given(
    st.lists(
        st.sampled_from(["a", "_", "@", "@b.c", ".", " ", "1.", "0255.", "256", "7"])
    )
)
def test_linear_time_patterns_match_reference_regexes(fragments):
    text = "".join(fragments)
    expected = [
        ("email", *match.span()) for match in re.finditer(REFERENCE_EMAIL_PATTERN, text)
    ]
    ip_matches = (
        match
        for match in re.finditer(REFERENCE_IP_PATTERN, text)
        if max(map(int, match[0].split("."))) < 256
    )
    expected += [("ip", *match.span()) for match in ip_matches]
    assert [
        span[:3] for span in iter_pattern_spans(text) if span.kind != "card"
    ] == expected


@pytest.mark.parametrize(
    ("text", "expected"),
    [
        ("🙂 4111-1111 1111 1111.", [("card", 2, 21)]),
        ("4111 1111 1111 1112", []),
        ("4111 1111 1111 1111 0000", []),
        ("+1 (555) 555-0100.", [("phone", 0, 17)]),
        ("+1 555 0100", []),
        ("+4222222222222", [("card", 1, 14), ("phone", 0, 14)]),
    ],
)
def test_card_and_phone_numbers_are_validated_without_backtracking(text, expected):
    assert [span[:3] for span in iter_pattern_spans(text)] == expected


def test_long_character_runs_are_scanned_in_linear_time():
    assert not list(iter_pattern_spans("a" * 10**6 + " @ +" + "9" * 10**6 + ".1.1.1"))


def test_viterbi_and_forward_backward_match_brute_force():
    rng = np.random.default_rng(0)
    emissions = rng.normal(size=(5, 3, 4))
    transitions = rng.normal(size=(3, 3))
    marginals, transition_counts = forward_backward(emissions, transitions)
    paths = np.array(list(product(range(3), repeat=5)))
    expected_counts = np.zeros((3, 3))
    for seq_index in range(4):
        scores = emissions[range(5), paths, seq_index].sum(1) + transitions[
            paths[:, :-1], paths[:, 1:]
        ].sum(1)
        path_probs = np.exp(scores) / np.exp(scores).sum()
        assert (
            viterbi(emissions, transitions)[:, seq_index].tolist()
            == paths[scores.argmax()].tolist()
        )
        assert marginals[:, :, seq_index] == pytest.approx(
            np.tensordot(path_probs, np.eye(3)[paths], 1)
        )
        for path, prob in zip(paths, path_probs):
            for transition in pairwise(path):
                expected_counts[transition] += prob
    assert transition_counts == pytest.approx(expected_counts)


def test_reloaded_tagger_detects_unseen_values_across_block_boundaries(
    spark, tagger, corpus, tmp_path
):
    save_state(spark, tagger, str(tmp_path))
    texts, spans = zip(
        *(example(seed, 120 + seed % 12) for seed in range(1_000, 1_300))
    )
    predictions = sorted(
        find_personal_data(corpus(texts), load_state(spark, str(tmp_path))).collect()
    )
    is_correct = [
        [span[:3] for span in row.spans] == expected
        for row, expected in zip(predictions, spans)
    ]
    assert np.mean(is_correct) > 0.97


def test_tagger_spans_supplement_pattern_spans(labelled, tagger, corpus):
    docs = corpus(
        ["é (212) 555-0100, ka +1 (212) 555-0100, lo@mi.example ka Dr. Kalo Miren, lo"]
    )
    pattern_spans = "email:40:53,phone:21:38"
    all_spans = "email:40:53,phone:2:16,phone:21:38,person:61:71"
    report_df = queries.personal_data_report(docs, labelled)
    assert report_df.collect() == [
        (0, 1, 0, 0, 1, sha256(pattern_spans.encode()).hexdigest(), all_spans)
    ]
    assert (
        mask_personal_data(docs, tagger).first().text
        == "é [PHONE], ka [PHONE], [EMAIL] ka Dr. [PERSON], lo"
    )


def test_punctuation_alone_produces_no_span():
    assert list(MATCH_ALL_TAGGER.spans(pa.array(["!?", "", '"é x",']))) == [
        (2, [("any", 1, 4, "model")])
    ]


def test_tagged_span_is_fully_masked_when_pattern_partially_overlaps(corpus):
    assert (
        mask_personal_data(corpus(["kalo:mi!ren@db.example."]), MATCH_ALL_TAGGER)
        .first()
        .text
        == "[ANY]."
    )


def test_no_pii_is_detected_in_edge_case_rows(tagger, odd_docs, no_docs):
    span_counts_df = find_personal_data(odd_docs, tagger).selectExpr(
        "doc_id", "size(spans)"
    )
    assert bag(span_counts_df) == bag((doc_id, 0) for doc_id, _ in EDGE_CASE_TEXTS)
    assert bag(mask_personal_data(odd_docs, tagger)) == bag(EDGE_CASE_ROWS)
    assert find_personal_data(no_docs, tagger).count() == 0


def test_pattern_matches_are_masked_with_untrained_tagger(frame, corpus, labelled):
    masked_df = mask_personal_data(
        corpus(["+4222222222222 Dr. Kalo", " "]), fit_tagger(frame(LABELLED_SCHEMA, []))
    )
    assert sorted(masked_df.collect()) == [(0, "[PHONE] Dr. Kalo"), (1, " ")]
    with pytest.raises(TooLarge):
        fit_tagger(labelled, max_rows=10)
