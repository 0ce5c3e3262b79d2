"""Corpus pipeline: toxicity filtering, line and near-duplicate removal, decontamination and tokenization.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the directory of the corpus tables. Its output
is written as Parquet to shared storage and read back as the next stage's input. All stages but the last
preserve their input columns. Null text is treated as empty, and empty input produces empty output.
"""

from __future__ import annotations

import argparse
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, sha2

from tabsmith.cluster import get_output_dir
from tabsmith.errors import TabsmithError
from tabsmith.llm.decontamination.leaks import drop_leaks
from tabsmith.llm.queries import (
    BYTE_RANKS,
    dedup_corpus_lines,
    documents,
    get_tokenizer_path,
)
from tabsmith.llm.simhash.groups import drop_near_duplicates
from tabsmith.llm.stages import list_finished_stages, run_stages
from tabsmith.llm.tokens.byte_bpe import BytePairCodec, encode_texts
from tabsmith.llm.toxicity.classifier import fit_toxicity
from tabsmith.queries.inputs import table
from tabsmith.session import get_session


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a classifier on the labelled documents and drop rows with toxicity probability >= 0.5.

    Training requires both labels to occur among the documents; otherwise all rows are kept.
    """
    model = fit_toxicity(docs, table(spark, sf_dir, "labels"))
    return docs if model.trees is None else model.drop_toxic(docs)


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep each line only in the first document that contains it, and recompute ``n_chars``.

    No rows are dropped, even if their text becomes empty. Rows with a null id keep all their lines.
    """
    deduped_df = dedup_corpus_lines(docs).documents()
    if "n_chars" not in docs.columns:
        return deduped_df
    length = F.length(col("text").cast("string"))
    return deduped_df.withColumn("n_chars", coalesce(length, "n_chars"))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row with the smallest id per SimHash group, plus all rows with a null id.

    All blank texts fall into the same group.
    """
    return drop_near_duplicates(docs, shingle_words=3, max_distance=3)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop all rows for ids whose text contains an exact or edited benchmark item; null ids are kept."""
    return drop_leaks(docs, table(spark, sf_dir, "benchmark"))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each row into ``doc_id``, ``n_tokens``, packed ``ids`` and the SHA-256 of the decoded text."""
    codec = BytePairCodec.from_file(get_tokenizer_path(BYTE_RANKS))
    encoded_df = encode_texts(docs, codec, round_trip=True)
    return encoded_df.withColumn("decoded_sha256", sha2("decoded", 256)).drop("decoded")


STAGES = [
    ("toxicity", remove_toxic),
    ("line_dedup", remove_repeated_lines),
    ("simhash_near_dedup", remove_near_duplicates),
    ("benchmark_decontamination", remove_benchmark_leaks),
    ("byte_bpe", encode),
]


def run(
    spark: SparkSession, sf_dir: str, root: str | None = None, resume: bool = False
) -> DataFrame:
    """Run all stages on the ``documents`` table and write the final output under ``root``.

    With ``resume``, an interrupted run under ``root`` continues after its last finished stage.
    """
    root = root or get_output_dir(spark, "corpus-pipeline")
    return run_stages(documents(spark, sf_dir), STAGES, sf_dir, root, resume=resume)


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(
        description="Clean a corpus and encode it as token ids."
    )
    parser.add_argument(
        "data_dir",
        help="the folder of documents.parquet, labels.parquet and benchmark.parquet",
    )
    parser.add_argument(
        "root", help="shared folder for the result and the run's progress"
    )
    parser.add_argument(
        "--resume", action="store_true", help="skip the stages that are finished there"
    )
    args = parser.parse_args(argv)
    spark = get_session()
    try:
        run(spark, args.data_dir, args.root, args.resume)
    except TabsmithError as exc:
        parser.error(str(exc))
    finished_stages = list_finished_stages(spark, args.root)
    for stage in finished_stages:
        print(f"{stage.name}: {stage.rows} rows")
    print(f"written to {finished_stages[-1].folder}")


if __name__ == "__main__":
    main()
