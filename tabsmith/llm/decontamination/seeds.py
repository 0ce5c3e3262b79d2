"""Chunking of benchmark items and selection of rare n-grams as alignment seeds."""

from __future__ import annotations

import math
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    get,
    lit,
    log,
    percent_rank,
    posexplode,
    when,
    xxhash64,
)

from tabsmith.cluster import materialize
from tabsmith.llm.batches import Columns, get_column_ddl, map_slices, share
from tabsmith.llm.decontamination.hashes import BloomFilter, hash_ngrams, hash_words
from tabsmith.stats.lookup import Lookup

CHUNK_WORDS = 64


def chunk_items(items: DataFrame, seed_words: int) -> DataFrame:
    """Split items into chunks with ``item_id``, ``words``, ``grams`` and the content hash ``piece``.

    Items longer than ``CHUNK_WORDS`` are split with 50% overlap, which bounds the size of an alignment.
    Items shorter than a seed produce no chunks.
    """

    def chunk_batch(batch: pa.RecordBatch) -> Columns:
        words, offsets = hash_words(batch["text"])
        row_indices, chunks = [], []
        for row_index, (start, stop) in enumerate(pairwise(offsets)):
            if stop - start >= seed_words:
                last_start = max(start, stop - CHUNK_WORDS)
                for chunk_start in [
                    *range(start, last_start, CHUNK_WORDS // 2),
                    last_start,
                ]:
                    row_indices.append(row_index)
                    chunks.append(
                        words[chunk_start : min(chunk_start + CHUNK_WORDS, stop)]
                    )
        ngrams = [hash_ngrams(chunk, seed_words) for chunk in chunks]
        return [batch["item_id"].take(np.array(row_indices, np.int64)), chunks, ngrams]

    schema = (
        f"{get_column_ddl(items, 'item_id')}, words array<int>, grams array<bigint>"
    )
    return map_slices(items, chunk_batch, schema).withColumn("piece", xxhash64("words"))


def select_rare_seeds(
    chunks: DataFrame,
    texts: DataFrame,
    seed_words: int,
    max_probability: float,
    max_chunks: int,
) -> DataFrame:
    """Select the seed n-grams of deduplicated chunks and return them as (``gram``, ``piece``) rows.

    An n-gram's probability is the product of its words' relative frequencies in the corpus. The n-gram's
    own count is unsuitable: an item that leaked a million times would lose all its seeds. Seeds are the
    n-grams with probability at most ``max_probability``, plus the rarer half of each chunk's n-grams.
    Every chunk gets at least one seed.

    An n-gram shared by more than ``max_chunks`` chunks is treated as template text. It seeds only chunks
    that are mostly template, such as variants of one question, and only if its probability is at most
    ``max_probability``.
    """
    words = chunks.select("piece", posexplode("words").alias("place", "word"), "grams")
    words = words.withColumn("gram", get("grams", col("place"))).drop("grams")
    chunk_window = Window.partitionBy("piece")
    surprisal = F.sum("surprise").over(
        chunk_window.orderBy("place").rowsBetween(0, seed_words - 1)
    )
    scored = (
        _compute_surprisals(words, texts)
        .join(words)
        .select("piece", "gram", surprisal.alias("surprise"))
    )
    ngrams = materialize(scored.dropna(subset="gram").dropDuplicates(["piece", "gram"]))

    templates = ngrams.groupBy("gram").count().filter(col("count") > max_chunks)
    not_template = col("count").isNull()
    rank = percent_rank().over(
        chunk_window.orderBy(not_template.desc(), desc("surprise"), "gram")
    )
    ranked = Lookup.of(templates, ["gram"]).join(ngrams).withColumn("rank", rank)
    is_rare = col("surprise") >= -math.log(max_probability)
    in_top_half = col("rank") <= 0.5
    is_seed = when(not_template, is_rare | in_top_half).otherwise(is_rare & in_top_half)
    return materialize(
        ranked.filter(is_seed | (col("rank") == 0)).select("gram", "piece")
    )


def _compute_surprisals(words: DataFrame, texts: DataFrame) -> Lookup:
    """Compute each benchmark word's negative log probability in the corpus, with add-one smoothing."""
    vocabulary = materialize(words.select("word").distinct())
    shared_filter = share(texts.sparkSession, BloomFilter.of(vocabulary, "word"))

    def count_words(batch: pa.RecordBatch) -> Columns:
        """Count the benchmark words in a batch, and emit the total word count under a null key."""
        unique_words, counts = np.unique(
            hash_words(batch["text"])[0], return_counts=True
        )
        hits = shared_filter.value.passing(unique_words)
        return [
            [None, *unique_words[hits].tolist()],
            np.append(counts.sum(), counts[hits]),
        ]

    partial_counts = map_slices(
        texts.select("text"), count_words, "word int, seen bigint"
    )
    smoothed = partial_counts.unionByName(vocabulary.withColumn("seen", lit(1)))
    word_counts = materialize(smoothed.groupBy("word").agg(F.sum("seen").alias("seen")))
    [(total,)] = word_counts.agg(F.max("seen")).collect()
    surprisal = log(lit(total or 1) / col("seen")).alias("surprise")
    return Lookup.of_stored(word_counts.dropna().select("word", surprisal), ["word"])
