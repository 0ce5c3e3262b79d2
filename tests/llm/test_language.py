"""Tests for cross-parsing against brute-force substring search, and for language identification accuracy."""

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tabsmith.llm import queries
from tabsmith.llm.language.automaton import SuffixAutomaton
from tabsmith.llm.language.identify import PASSAGE_CHARS, fit_languages
from tabsmith.sources.state import load_state, save_state
from tests.llm.corpora import EDGE_CASE_TEXTS, bag, generate_text

SYLLABLES = {
    "north": "ka lo mi ren tus",
    "south": "ak ol im ner sut",
    "east": "жа ло ми рен тус",
}


def count_phrases_brute_force(reference: str, text: str) -> int:
    n_phrases = 0
    while text:
        match_length = max(
            size for size in range(len(text) + 1) if text[:size] in reference
        )
        text, n_phrases = text[max(match_length, 1) :], n_phrases + 1
    return n_phrases


@pytest.fixture(scope="module")
def model(frame):
    rows = [
        (lang, generate_text(seed, 60, syllables))
        for lang, syllables in SYLLABLES.items()
        for seed in range(20)
    ]
    edge_cases = [
        (None, "unlabelled"),
        ("mute", None),
        ("mute", "123"),
        ("tiny", "a"),
        *rows[:1] * 300,
    ]
    return fit_languages(
        frame("lang string, text string", rows + edge_cases), passages=16
    )


@settings(deadline=None, max_examples=300)
@given(st.text("abc", max_size=40), st.text("abcd", max_size=40))
def test_automaton_finds_longest_matches(reference, text):
    symbols = np.frombuffer(text.encode() + b"\0\0", np.uint8)[:, None]
    assert SuffixAutomaton.of(reference.encode()).count_phrases(symbols) == [
        count_phrases_brute_force(reference, text)
    ]


def test_training_text_is_bounded_per_language(model):
    assert [language.name for language in model.languages] == [
        "east",
        "north",
        "south",
        "tiny",
    ]
    assert model.languages[1].length <= 16 * (PASSAGE_CHARS + 1) + 1


def test_prediction_uses_full_text_and_ignores_case(spark, corpus, model, tmp_path):
    save_state(spark, model, str(tmp_path))
    texts = [
        generate_text(99, 12, syllables).upper() for syllables in SYLLABLES.values()
    ]
    texts.append(
        generate_text(98, 2_000, SYLLABLES["north"])
        + " "
        + generate_text(97, 5_000, SYLLABLES["south"])
    )
    predictions = sorted(
        load_state(spark, str(tmp_path)).identify(corpus(texts)).collect()
    )
    assert [row.language for row in predictions] == [*SYLLABLES, "south"]
    assert min(row.score for row in predictions) > 0.9


def test_ties_are_broken_alphabetically(frame, corpus):
    tied_model = fit_languages(
        frame("lang string, text string", [("b", "same text"), ("a", "same text")])
    )
    assert tied_model.identify(corpus(["same"])).first()[1:3] == ("a", 0.5)


def test_edge_case_rows_get_one_prediction_each(model, odd_docs, no_docs, corpus):
    predictions = model.identify(odd_docs).collect()
    assert bag(row[:1] for row in predictions) == bag(
        row[:1] for row in EDGE_CASE_TEXTS
    )
    assert {row.doc_id for row in predictions if row[1:] == ("und", 0, None)} == {
        1,
        2,
        3,
    }
    assert all(0 <= row.score <= 1 for row in predictions)
    assert model.identify(corpus(["12 + 3 🙂"])).first().language == "und"
    assert model.identify(no_docs).count() == 0


def test_model_without_labels_predicts_undetermined(odd_docs, no_docs):
    predictions_df = fit_languages(no_docs, language_column="key").identify(odd_docs)
    assert {row.language for row in predictions_df.collect()} == {"und"}


def test_job_is_accurate_on_held_out_documents(spark, small_dir):
    predictions_df = queries.identify_languages(spark, small_dir).filter("held_out")
    labelled_df = predictions_df.join(queries.documents(spark, small_dir), "doc_id")
    count, accuracy = labelled_df.selectExpr(
        "count(*)", "avg(int(lang = lang_pred))"
    ).first()
    assert 280 < count < 390
    assert accuracy > 0.98
