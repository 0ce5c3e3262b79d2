"""Jobs that process the free-text columns of help tickets."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tabsmith.cluster import materialize, get_output_dir, run_concurrently
from tabsmith.functions.sql import number
from tabsmith.functions.vectors import array_argmax
from tabsmith.models.examples import FEATURES, Examples
from tabsmith.models.learners import LOG_REG
from tabsmith.operators.target import fit_class_target
from tabsmith.operators.text import NormalizeText, fit_text_lengths
from tabsmith.operators.text_vectors import TextVectors
from tabsmith.operators.vocabulary import fit_vocabulary, build_relaxation_schedule
from tabsmith.queries.inputs import (
    ID,
    TICKET_TEXT_COLUMNS,
    help_tickets,
    stop_words,
    get_test_split,
    get_train_split,
)
from tabsmith.sources.state import save_state
from tabsmith.stats.cells import unpivot_features


def normalize_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize ticket bodies to lowercase ASCII, removing contractions and stop words."""
    step = NormalizeText(["normalized"], stop_words(spark, data_dir))
    return step.apply(
        help_tickets(spark, data_dir).selectExpr(ID, "body AS normalized")
    )


def text_length_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute character count and word length features, skipping those constant in training."""
    tickets = materialize(help_tickets(spark, data_dir))
    step = fit_text_lengths(get_train_split(tickets), TICKET_TEXT_COLUMNS)
    return unpivot_features(step.apply(tickets), ID, list(step.parents()))


def text_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each text column's terms with a training document frequency of 5% to 99%.

    The bounds are relaxed until the vocabulary is non-empty.
    """
    train_df = get_train_split(help_tickets(spark, data_dir))
    return fit_vocabulary(
        train_df, TICKET_TEXT_COLUMNS, build_relaxation_schedule(0.05, 0.99)
    ).listing()


def tfidf_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute TF-IDF weights for body terms with a training document frequency of 1% to 99%."""
    tickets = help_tickets(spark, data_dir)
    vocabulary = fit_vocabulary(get_train_split(tickets), ["body"], [(0.01, 0.99)])
    save_state(spark, vocabulary, get_output_dir(spark, "vocabulary"))
    return vocabulary.weights(tickets, ID, "body")


def text_svd_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reduce body TF-IDF vectors to the SVD components that explain 90% of the training variance."""
    tickets = materialize(help_tickets(spark, data_dir).select(ID, "is_test", "body"))
    train_df = get_train_split(tickets)
    vocabulary = fit_vocabulary(train_df, ["body"], [(0.05, 0.99)])
    step = TextVectors.of(vocabulary, "body").reduced(train_df)
    save_state(spark, step, get_output_dir(spark, "text-components"))
    return step.with_array(tickets, "features").selectExpr(
        ID,
        f"{len(step.parents())} AS components",
        f"{number(step.explained)} AS explained",
        "sqrt(aggregate(features, 0.0D, (sum, value) -> sum + value * value)) AS vector_length",
        "features",
    )


def text_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each test ticket's desk with class-balanced logistic regression on sparse TF-IDF vectors."""
    bodies = help_tickets(spark, data_dir).select(ID, "is_test", "desk", "body")
    tickets = materialize(
        NormalizeText(["body"], stop_words(spark, data_dir)).apply(bodies)
    )
    train_df = get_train_split(tickets)
    vectorizer, target = run_concurrently(
        lambda: TextVectors.of(
            fit_vocabulary(train_df, ["body"], [(0.01, 0.99)]), "body"
        ),
        lambda: fit_class_target(train_df, "desk"),
    )
    labelled = vectorizer.with_vector(target.with_label(train_df), FEATURES)
    model = LOG_REG.fit(
        Examples.of_vectors(labelled, ID, len(vectorizer.terms), target.class_count)
    )
    scored = model.score(
        vectorizer.with_vector(get_test_split(tickets), FEATURES), "chances"
    )
    decoded = target.with_decoded(scored, array_argmax("chances"), "predicted_desk")
    return decoded.selectExpr(ID, "predicted_desk", "array_max(chances) AS confidence")
