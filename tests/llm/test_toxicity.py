"""Test toxicity features against hand-computed values and model accuracy on held-out documents.

The insults in these texts are made up for the tests.
"""

import numpy as np
import pyarrow as pa
import pytest

from tabsmith.llm import queries
from tabsmith.llm.toxicity.classifier import fit_toxicity
from tabsmith.llm.toxicity.features import FEATURES, extract_text_features
from tabsmith.llm.toxicity.lexicon import ALL_FOLDS, Lexicon, normalize_words
from tabsmith.queries.inputs import table
from tabsmith.sources.state import load_state, save_state
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    EDGE_CASE_SCHEMA,
    EDGE_CASE_TEXTS,
    bag,
    generate_text,
)

LABELS_SCHEMA = "doc_id bigint, toxic int"


def make_toxic_text(seed: int) -> str:
    return f"{generate_text(seed, 30)} you zorg{generate_text(seed, 1)} {generate_text(-seed, 30)} blarf, blarf!"


@pytest.fixture(scope="module")
def model(frame, corpus):
    texts = [
        make_toxic_text(seed) if seed % 5 == 0 else generate_text(seed, 60)
        for seed in range(300)
    ]
    labels = [(seed, int(seed % 5 == 0)) for seed in range(300)]
    edge_case_labels = [(0, 0), (1, None), (None, 1), (300, 0), (999, 1)]
    docs_df = corpus([*texts, None])
    labels_df = frame(LABELS_SCHEMA, labels + edge_case_labels)
    return fit_toxicity(
        docs_df,
        labels_df,
        known_words=["Gribble", "?!"],
        max_examples_per_label=200,
        trees=4,
    )


def test_features_match_word_counts_and_densities():
    lexicon = Lexicon(["blarf ", "zorg"], [[0, 3, 3, 3, 3, 3], [1] * 6])
    texts = pa.array(
        ["YOU are a bl4rf! one two three four Zorgish #five", "", "blarf", "you"]
    )
    features = extract_text_features(
        texts, np.array([ALL_FOLDS, ALL_FOLDS, 0, 0]), lexicon
    )
    assert dict(zip(FEATURES, features[0])) == {
        **dict.fromkeys(FEATURES, 0.1),
        "grade_1_density": 0.2,
        "grade_1_count": 2,
        "grade_2_count": 1,
        "grade_3_count": 1,
    }
    assert not features[1:3].any()
    assert not extract_text_features(
        pa.array(["", " "]), np.array([0, 0]), Lexicon([], [])
    ).any()


def test_reloaded_model_handles_uppercase_and_leetspeak(spark, model, corpus, tmp_path):
    save_state(spark, model, str(tmp_path))
    obfuscated_text = (
        make_toxic_text(1_001).replace("blarf", "BL4RF").replace("zorg", "z0rg")
    )
    texts = [make_toxic_text(1_000), obfuscated_text, generate_text(1_002, 60)]
    scores = sorted(load_state(spark, str(tmp_path)).score(corpus(texts)).collect())
    assert [round(row.score, 1) for row in scores] == [1, 1, 0]
    assert model.prior == 60 / 301


def test_normalize_words_deobfuscates_each_word():
    words = [
        "W0RD!",
        "w.o.r.d",
        "w-o-o-o-r_d",
        "woooord",
        "too",
        "ooze",
        "...",
        "\U0001f7df",
        "",
    ]
    assert normalize_words(pa.array(words)).to_pylist() == [
        *["word"] * 4,
        "too",
        "ooze",
        "",
        "\U0001f7df",
        "",
    ]


def test_obfuscated_and_known_words_score_as_toxic(model, corpus):
    texts = [
        make_toxic_text(1_000).replace("blarf", word)
        for word in ("blarf", "b.l.a.r.f", "blaaaarf", "gribble")
    ]
    features = extract_text_features(
        pa.array(texts), np.full(len(texts), ALL_FOLDS), model.lexicon
    )
    # Four matches: "you", the word with the stem "zorg", and two occurrences of the insult.
    assert features[:, FEATURES.index("grade_2_count")].tolist() == [4] * len(texts)
    assert all(row.score > 0.5 for row in model.score(corpus(texts)).collect())
    assert " " not in model.lexicon.terms


def test_edge_case_rows_are_scored_and_retained(model, frame, odd_docs, no_docs):
    scores = model.score(odd_docs).collect()
    assert bag(row[:1] for row in scores) == bag(row[:1] for row in EDGE_CASE_TEXTS)
    assert all(0 <= row.score < 0.5 for row in scores)
    filtered_df = model.drop_toxic(
        frame(
            EDGE_CASE_SCHEMA,
            [*EDGE_CASE_ROWS, (4, make_toxic_text(7), *EDGE_CASE_ROWS[0][2:])],
        )
    )
    assert filtered_df.columns == odd_docs.columns
    assert bag(filtered_df) == bag(EDGE_CASE_ROWS)
    assert model.drop_toxic(no_docs).count() == 0


@pytest.mark.parametrize(
    ("labels", "score"), [([], 0), ([(1, 0)], 0), ([(1, 1), (4, 1)], 1)]
)
def test_scores_fall_back_to_prior_without_both_classes(frame, odd_docs, labels, score):
    scores_df = fit_toxicity(odd_docs, frame(LABELS_SCHEMA, labels)).score(odd_docs)
    assert {row.score for row in scores_df.collect()} == {score}


def test_fits_on_small_edge_case_dataset(frame, odd_docs):
    fitted_model = fit_toxicity(
        odd_docs, frame(LABELS_SCHEMA, [(1, 0), (4, 1), (5, 0), (-7, 1)]), trees=2
    )
    assert all(0 <= row.score <= 1 for row in fitted_model.score(odd_docs).collect())


def test_duplicate_doc_ids_count_as_one_example(frame):
    texts = [
        (seed, make_toxic_text(seed) if seed < 20 else generate_text(seed, 60))
        for seed in range(60)
    ]
    texts += [(0, f"{make_toxic_text(seed)} weather") for seed in range(100, 300)]
    labels_df = frame(LABELS_SCHEMA, [(seed, int(seed < 20)) for seed in range(60)])
    terms = fit_toxicity(
        frame("doc_id bigint, text string", texts), labels_df, trees=1
    ).lexicon.terms
    assert "blarf " in terms
    assert "weather " not in terms


def test_job_is_accurate_and_calibrated_on_held_out_documents(spark, large_dir):
    scores_df = queries.toxicity_scores(spark, large_dir).filter("held_out")
    labeled_df = scores_df.join(table(spark, large_dir, "labels"), "doc_id")
    metric_exprs = (
        "2 * sum(toxic * predicted) / sum(toxic + predicted)",
        "avg(pow(score - toxic, 2))",
    )
    f1, brier = labeled_df.selectExpr(*metric_exprs).first()
    assert f1 > 0.93
    assert brier < 0.015
