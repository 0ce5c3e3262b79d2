"""Predefined jobs over the corpus tables, each a function of ``(spark, data_dir)``.

Jobs return digests instead of texts and token IDs, which makes runs cheap to compare. Tokenizer files are
loaded from ``tokenizer_dir``, falling back to the ``TOKENIZER_DIR`` environment variable.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    format_string,
    sha2,
    size,
    transform,
)

from tabsmith.cluster import get_output_dir, new_work_dir
from tabsmith.errors import InvalidRequestError
from tabsmith.llm.decontamination.leaks import find_leaks
from tabsmith.llm.language.identify import fit_languages
from tabsmith.llm.lines.dedup import DedupedLines, dedup_lines
from tabsmith.llm.lines.runs import LineRunStore
from tabsmith.llm.neighbours.search import nearest_neighbours
from tabsmith.llm.pii.detect import find_personal_data
from tabsmith.llm.pii.patterns import PATTERN_KINDS
from tabsmith.llm.pii.tagger import fit_tagger
from tabsmith.llm.simhash.groups import near_duplicate_groups
from tabsmith.llm.tokens.byte_bpe import BytePairCodec, encode_texts
from tabsmith.llm.tokens.encoder import TextEncoder
from tabsmith.llm.tokens.shards import TokenShards, write_token_shards
from tabsmith.llm.toxicity.classifier import THRESHOLD, fit_toxicity
from tabsmith.llm.warc.writer import write_archives
from tabsmith.queries.inputs import table

WORD_TOKENIZER = "word_bpe_49k.json"
BYTE_RANKS = "byte_bpe_multi_50k.tiktoken"
END_ID = 2
LINE_BATCHES = 4


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return table(spark, data_dir, "documents", ["doc_id"])


def get_tokenizer_path(name: str, tokenizer_dir: str | None = None) -> str:
    if not (directory := tokenizer_dir or os.environ.get("TOKENIZER_DIR")):
        raise InvalidRequestError(
            "name the folder of the tokenizer files, or set TOKENIZER_DIR"
        )
    return os.path.join(directory, name)


def token_shards(
    spark: SparkSession,
    data_dir: str,
    root: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write all documents as token shards under ``root``, then read each one back by key."""
    root = root or get_output_dir(spark, "token-shards")
    docs = table(spark, data_dir, "documents")
    encoder = TextEncoder(
        get_tokenizer_path(WORD_TOKENIZER, tokenizer_dir), by_word=True
    )
    write_token_shards(docs, encoder, root, end_id=END_ID)
    fetched = TokenShards.open(spark, root).fetch(docs)
    return fetched.select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


def identify_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a language identifier on two thirds of the documents and predict the language of all of them."""
    docs = documents(spark, data_dir)
    held_out = _is_held_out(1, of=3)
    return (
        fit_languages(docs.filter(~held_out))
        .identify(docs)
        .select(
            "doc_id",
            held_out,
            col("language").alias("lang_pred"),
            "score",
            "bits_per_byte",
        )
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every document with each benchmark item that it contains as an exact or fuzzy match."""
    return find_leaks(documents(spark, data_dir), table(spark, data_dir, "benchmark"))


def dedup_corpus_lines(docs: DataFrame, root: str | None = None) -> DedupedLines:
    """Deduplicate the lines of a full corpus into a new run store that incremental loads can extend."""
    store = LineRunStore(
        docs.sparkSession, root or new_work_dir(docs.sparkSession, "line-runs")
    )
    if store.runs():
        raise InvalidRequestError(f"{root} already holds the lines of a corpus")
    return dedup_lines(docs, store, "corpus", batches=LINE_BATCHES)


def repeated_lines(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Deduplicate lines of ten or more characters, keeping each only in the first document containing it."""
    report = dedup_corpus_lines(documents(spark, data_dir), root).report()
    digest = sha2("kept_text", 256).alias("kept_sha256")
    return report.select("doc_id", "n_lines", "n_dropped", digest)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a toxicity classifier on four fifths of the labels and score every document."""
    docs = documents(spark, data_dir)
    held_out = _is_held_out(0, of=5)
    model = fit_toxicity(docs, table(spark, data_dir, "labels").filter(~held_out))
    predicted = (col("score") >= THRESHOLD).cast("int").alias("predicted")
    return model.score(docs).select("doc_id", held_out, "score", predicted)


def byte_bpe_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode every document with byte-level BPE, then decode the resulting token IDs."""
    codec = BytePairCodec.from_file(get_tokenizer_path(BYTE_RANKS, tokenizer_dir))
    encoded = encode_texts(documents(spark, data_dir), codec, round_trip=True)
    digests = (sha2(name, 256).alias(f"{name}_sha256") for name in ("ids", "decoded"))
    return encoded.select("doc_id", "n_tokens", *digests)


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every twentieth embedding, find its 20 nearest neighbours by inner product, excluding itself."""
    embeddings = table(spark, data_dir, "embeddings")
    return nearest_neighbours(embeddings.filter("vec_id % 20 = 0"), embeddings, k=20)


def personal_data_report(docs: DataFrame, train_df: DataFrame) -> DataFrame:
    """Train a tagger on ``train_df`` and report the PII in every document.

    The counts and ``base_sha256`` cover pattern spans only; ``spans`` also includes tagger spans.
    """

    def format_spans(spans_column: str) -> Column:
        formatted = transform(
            spans_column, lambda span: concat_ws(":", span.kind, span.start, span.end)
        )
        return array_join(formatted, ",")

    def count_spans(kind: str) -> Column:
        matching_spans = F.filter("base", lambda span: span.kind == kind)
        return size(matching_spans).cast("bigint").alias(f"n_{kind}")

    pattern_spans = F.filter("spans", lambda span: span.source == "pattern")
    return (
        find_personal_data(docs, fit_tagger(train_df))
        .withColumn("base", pattern_spans)
        .select(
            "doc_id",
            *map(count_spans, PATTERN_KINDS),
            sha2(format_spans("base"), 256).alias("base_sha256"),
            format_spans("spans").alias("spans"),
        )
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents by SimHash, using three-word shingles and a Hamming distance up to 3."""
    groups = near_duplicate_groups(
        documents(spark, data_dir), shingle_words=3, max_distance=3
    )
    return groups.withColumn("fingerprint", format_string("%016x", "fingerprint"))


def warc_round_trip(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Archive all pages under ``root``, then read every record back through the merged index."""
    pages = table(spark, data_dir, "pages", ["page_id"])
    records = write_archives(pages, root or get_output_dir(spark, "archives")).records()
    return records.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def _is_held_out(fold: int, of: int) -> Column:
    """Flag documents in the holdout fold, hashing ``doc_id`` so the split is deterministic."""
    return (crc32(col("doc_id").cast("string")) % of).eqNullSafe(fold).alias("held_out")
