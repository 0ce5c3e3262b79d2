"""Toxicity model training and inference using lexicons, gradient-boosted trees and isotonic calibration."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, least, lit, pmod, xxhash64

from tabsmith.cluster import materialize, get_task_slots
from tabsmith.functions.sql import column
from tabsmith.llm.batches import share, slices
from tabsmith.llm.corpus import (
    sample_per_group,
    wrap_rows_in_struct,
    select_id_and_text,
    text_or_empty,
)
from tabsmith.llm.sequences import as_numpy
from tabsmith.llm.toxicity.features import extract_text_features
from tabsmith.llm.toxicity.lexicon import ALL_FOLDS, NUM_FOLDS, Lexicon, learn_lexicon
from tabsmith.sources.tables import stage_to_parquet
from tabsmith.stats.arrays import to_lists
from tabsmith.stats.lookup import Lookup

THRESHOLD = 0.5

_CALIBRATION_FOLDS = (0, 1)
_MIN_CLASS_ROWS = 5
_EXAMPLES_PER_TASK = 20_000

# Isotonic calibration has flat regions. Blending in the raw score at this weight preserves the ranking there.
_TIE_BREAK = 1e-3


@dataclass(frozen=True)
class ToxicityModel:
    """A fitted toxicity model. If either class had no training examples, it always predicts ``prior``."""

    prior: float
    lexicon: Lexicon | None = None
    trees: GBTClassificationModel | None = None
    calibration: IsotonicRegressionModel | None = None

    def score(
        self, docs: DataFrame, *, id_column: str = "doc_id", text_column: str = "text"
    ) -> DataFrame:
        """Return ``doc_id`` and the probability ``score`` for every row, including duplicates, without a shuffle.

        Text is not truncated, and null text is treated as empty.
        """
        return self._scored(select_id_and_text(docs, id_column, text_column)).select(
            "doc_id", "score"
        )

    def drop_toxic(
        self,
        docs: DataFrame,
        threshold: float = THRESHOLD,
        *,
        text_column: str = "text",
    ) -> DataFrame:
        """Return the rows that score below ``threshold``, without a shuffle."""
        scored_df = self._scored(
            wrap_rows_in_struct(docs, text=text_or_empty(text_column))
        )
        return scored_df.filter(col("score") < threshold).select("row.*")

    def _scored(self, texts_df: DataFrame) -> DataFrame:
        if self.trees is None:
            return texts_df.withColumn("score", lit(self.prior))
        features = _features(texts_df.sparkSession, self.lexicon, lit(ALL_FOLDS))
        raw_scores_df = _with_raw_score(
            texts_df.withColumn("features", features), self.trees
        )
        score = (1 - _TIE_BREAK) * col("calibrated") + _TIE_BREAK * col("raw")
        return self.calibration.transform(raw_scores_df).withColumn(
            "score", least(score, lit(1.0))
        )


def fit_toxicity(
    docs: DataFrame,
    labels_df: DataFrame,
    *,
    known_words: Sequence[str] = (),
    max_examples_per_label: int = 4_000,
    max_terms: int = 100_000,
    trees: int = 20,
    max_depth: int = 3,
    id_column: str = "doc_id",
    text_column: str = "text",
    label_column: str = "toxic",
) -> ToxicityModel:
    """Train on up to ``max_examples_per_label`` documents per class, reweighted to the full class counts.

    Null labels and labels with no matching document are ignored. Duplicates are merged and treated as
    toxic if any of their labels is toxic. An id with multiple texts uses the lexicographically smallest.
    Two folds are held out for calibration, unless either split would have too few examples of a class,
    in which case both training and calibration use all rows.

    Single words in ``known_words`` get the highest lexicon grade, even if no example contains them.
    """
    examples, class_counts = _sample_examples(
        select_id_and_text(docs, id_column, text_column),
        labels_df.select(
            column(id_column).alias("doc_id"), column(label_column).alias("label")
        ),
        max_examples_per_label,
    )
    split_counts = examples.groupBy("label", "calibrates").count().collect()
    sample_counts = [
        sum(row["count"] for row in split_counts if row.label == label)
        for label in (0, 1)
    ]
    prior = class_counts[1] / max(sum(class_counts), 1)
    if not all(sample_counts):
        return ToxicityModel(prior)

    lexicon = learn_lexicon(examples, max_terms).including(known_words)
    weight = lit(
        [total / sampled for total, sampled in zip(class_counts, sample_counts)]
    )[col("label")]
    features = _features(docs.sparkSession, lexicon, col("fold"))
    features_df = examples.withColumns({"weight": weight, "features": features}).drop(
        "text"
    )
    # Fix the partitioning and row order so that GBT's random sampling is reproducible across clusters.
    n_partitions = 1 + sum(sample_counts) // _EXAMPLES_PER_TASK
    features_df = materialize(
        features_df.repartition(n_partitions).sortWithinPartitions("text_hash")
    )

    use_holdout = (
        len(split_counts) == 4
        and min(row["count"] for row in split_counts) >= _MIN_CLASS_ROWS
    )
    gbt = GBTClassifier(
        maxIter=trees,
        maxDepth=max_depth,
        maxBins=256,
        minInstancesPerNode=2,
        stepSize=0.3,
        featureSubsetStrategy="0.6",
        weightCol="weight",
        seed=42,
    )
    gbt_model = gbt.fit(
        features_df.filter("NOT calibrates") if use_holdout else features_df
    )
    isotonic = IsotonicRegression(
        featuresCol="raw", weightCol="weight", predictionCol="calibrated"
    )
    calibration_df = _with_raw_score(
        features_df.filter("calibrates") if use_holdout else features_df, gbt_model
    )
    return ToxicityModel(prior, lexicon, gbt_model, isotonic.fit(calibration_df))


def _sample_examples(
    texts_df: DataFrame, labels_df: DataFrame, max_per_label: int
) -> tuple[DataFrame, list[int]]:
    """Return a stratified sample of texts with labels and folds, and the class counts before sampling."""
    max_label = F.max(col("label").cast("boolean").cast("int")).alias("label")
    doc_labels_df = labels_df.dropna().groupBy("doc_id").agg(max_label)
    doc_labels_df = materialize(
        doc_labels_df.join(texts_df.select("doc_id").distinct(), "doc_id", "left_semi")
    )
    class_counts = dict(doc_labels_df.groupBy("label").count().collect())

    sample_lookup = Lookup.of(
        sample_per_group(doc_labels_df, "label", "doc_id", max_per_label), ["doc_id"]
    )
    sampled_df = (
        sample_lookup.join(texts_df, "inner")
        .groupBy("doc_id", "label")
        .agg(F.min("text").alias("text"))
    )
    deduplicated_df = sampled_df.groupBy("text").agg(max_label)
    fold = pmod("text_hash", lit(NUM_FOLDS)).cast("int")
    examples = deduplicated_df.withColumn("text_hash", xxhash64("text")).withColumns(
        {"fold": fold, "calibrates": fold.isin(*_CALIBRATION_FOLDS)}
    )
    partitioned_df = examples.repartition(get_task_slots(texts_df.sparkSession))
    return stage_to_parquet(partitioned_df, "toxicity-examples"), [
        class_counts.get(label, 0) for label in (0, 1)
    ]


def _features(spark: SparkSession, lexicon: Lexicon, fold: Column) -> Column:
    """Build an expression that computes the feature vector from the ``text`` column."""
    broadcast_lexicon = share(spark, lexicon)

    @arrow_udf("array<double>")
    def extract_features(texts: pa.Array, folds: pa.Array) -> pa.Array:
        batch = pa.record_batch({"text": texts, "fold": folds})
        feature_matrices = [
            extract_text_features(
                chunk["text"], as_numpy(chunk["fold"]), broadcast_lexicon.value
            )
            for chunk in slices([batch], "text")
        ]
        return to_lists(np.vstack(feature_matrices))

    return array_to_vector(extract_features("text", fold))


def _with_raw_score(df: DataFrame, gbt_model: GBTClassificationModel) -> DataFrame:
    raw_score = vector_to_array(col(gbt_model.getProbabilityCol()))[1]
    return gbt_model.transform(df).select(*df.columns, raw_score.alias("raw"))
