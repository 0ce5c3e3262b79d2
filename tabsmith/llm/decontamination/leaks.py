"""Seed-and-extend leak detection: join passages to benchmark items on rare n-grams, then align locally.

The corpus is scanned twice, once to count words and once to find seeds. Tasks emit only the passages that
contain a seed, and there is no limit on the size of the benchmark.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_repeat,
    col,
    concat,
    explode,
    greatest,
    least,
    lit,
    min_by,
    size,
    struct,
)

from tabsmith.cluster import materialize
from tabsmith.errors import InvalidRequestError
from tabsmith.llm.batches import (
    Columns,
    get_column_ddl,
    map_partitions,
    map_slices,
    share,
)
from tabsmith.llm.corpus import select_id_and_text, exclude_ids
from tabsmith.llm.decontamination.alignment import (
    MATCH,
    PAD_WORD,
    align,
    find_alignment_starts,
)
from tabsmith.llm.decontamination.hashes import BloomFilter, hash_ngrams, hash_words
from tabsmith.llm.decontamination.seeds import (
    CHUNK_WORDS,
    chunk_items,
    select_rare_seeds,
)
from tabsmith.llm.sequences import SequenceBlocks, as_numpy
from tabsmith.sources.tables import stage_to_parquet
from tabsmith.stats.arrays import chunks, to_ragged_lists, to_lists, to_matrix
from tabsmith.stats.lookup import Lookup

# A passage is a block of words containing a seed, plus margins wide enough for a chunk and insertions.
_BLOCK_WORDS = 64
_MARGIN_WORDS = CHUNK_WORDS * 5 // 4
_PAIRS_PER_BATCH = 512


@dataclass(frozen=True)
class LeakRule:
    """Seed selection settings and the score thresholds at which an alignment counts as a leak.

    An alignment scores +2 per matching word and -1 per substitution, insertion or deletion. It must reach
    ``min_similarity`` times the score of an exact match. The score of ``enough_words`` matching words is
    always sufficient, and below the score of ``least_words`` only an exact match counts. For seed
    selection, see :func:`~tabsmith.llm.decontamination.seeds.select_rare_seeds`.
    """

    seed_words: int = 3
    max_seed_chance: float = 1e-8
    max_seed_pieces: int = 16
    min_similarity: float = 0.5
    least_words: int = 8
    enough_words: int = 13

    def __post_init__(self):
        if not 1 <= self.seed_words <= CHUNK_WORDS // 2:
            raise InvalidRequestError(f"a seed has 1 to {CHUNK_WORDS // 2} words")

    def required_score(self, num_words: Column) -> Column:
        required_words = least(num_words * self.min_similarity, lit(self.enough_words))
        return MATCH * least(num_words, greatest(required_words, lit(self.least_words)))


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    rule: LeakRule = LeakRule(),
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return one row per document and ``benchmark`` item (``item_id``, ``text``) leaked into it.

    The columns are ``doc_id``, ``item_id`` and, for the pair's best alignment, ``score``, ``similarity``
    (1 for an exact match of a whole chunk) and the document's word span ``start_word`` to ``end_word``
    (zero-based, end exclusive). Ties go to the earliest alignment. Matching ignores case and punctuation.
    Null and empty texts match nothing, rows that share an id (including null) are treated as one document
    or item, and the result is empty if either input is empty.
    """
    texts = select_id_and_text(docs, id_column, text_column)
    items = select_id_and_text(benchmark, "item_id", "text").withColumnRenamed(
        "doc_id", "item_id"
    )
    item_chunks = materialize(chunk_items(items, rule.seed_words))
    unique_chunks = materialize(item_chunks.drop("item_id").distinct())
    seeds = select_rare_seeds(
        unique_chunks,
        texts,
        rule.seed_words,
        rule.max_seed_chance,
        rule.max_seed_pieces,
    )

    passages = _find_candidate_passages(
        texts, BloomFilter.of(seeds, "gram"), rule.seed_words
    )
    hits = (
        stage_to_parquet(passages, "seeded-passages")
        .withColumn("gram", explode("grams"))
        .drop("grams")
    )
    candidates = (
        Lookup.of_stored(seeds, ["gram"]).join(hits, "inner").drop("gram").distinct()
    )
    matches = _copies(
        _build_alignment_targets(unique_chunks, rule).join(candidates, "inner")
    )

    item_matches = Lookup.of(
        item_chunks.select("piece", "item_id").distinct(), ["piece"]
    ).join(matches, "inner")
    alignment = struct("score", "similarity", "start_word", "end_word")
    sort_key = struct(-col("score"), -col("similarity"), "start_word", "end_word")
    best_matches = item_matches.groupBy("doc_id", "item_id").agg(
        min_by(alignment, sort_key).alias("best")
    )
    return best_matches.select("doc_id", "item_id", "best.*")


def drop_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    rule: LeakRule = LeakRule(),
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Drop the documents reported by :func:`find_leaks`. Rows with a null id are always kept."""
    leaks = find_leaks(
        docs, benchmark, rule, id_column=id_column, text_column=text_column
    )
    return exclude_ids(docs, id_column, leaks)


def _find_candidate_passages(
    texts: DataFrame, seed_filter: BloomFilter, seed_words: int
) -> DataFrame:
    """Return the start offset, words and matching n-grams of each passage that may contain a seed."""
    shared_filter = share(texts.sparkSession, seed_filter)

    def extract_passages(batch: pa.RecordBatch) -> Columns:
        words, offsets = hash_words(batch["text"])
        ngrams = hash_ngrams(words, seed_words)
        blocks = SequenceBlocks.of(offsets, _BLOCK_WORDS)
        hits = shared_filter.value.passing(ngrams)
        hit_block_ids = np.searchsorted(blocks.starts, hits, side="right") - 1
        in_bounds = hits + seed_words <= blocks.ceilings[hit_block_ids]
        block_ids, hit_counts = np.unique(hit_block_ids[in_bounds], return_counts=True)
        candidate_blocks = blocks[block_ids]
        return [
            batch["doc_id"].take(candidate_blocks.owners),
            candidate_blocks.starts - candidate_blocks.floors - _MARGIN_WORDS,
            to_lists(candidate_blocks.matrix(words, PAD_WORD, _MARGIN_WORDS)),
            to_ragged_lists(ngrams[hits[in_bounds]], hit_counts),
        ]

    schema = "first_word bigint, passage array<int>, grams array<bigint>"
    return map_slices(
        texts, extract_passages, f"{get_column_ddl(texts, 'doc_id')}, {schema}"
    )


def _build_alignment_targets(item_chunks: DataFrame, rule: LeakRule) -> Lookup:
    """Build a lookup of each chunk's padded words, exact-match score and minimum required score."""
    num_words = size("words")
    targets = item_chunks.select(
        "piece",
        concat("words", array_repeat(lit(PAD_WORD), CHUNK_WORDS - num_words)).alias(
            "words"
        ),
        (MATCH * num_words).alias("perfect"),
        rule.required_score(num_words).alias("required"),
    )
    return Lookup.of_stored(targets, ["piece"])


def _copies(candidates: DataFrame) -> DataFrame:
    """Align the candidate (passage, chunk) pairs and keep those that reach the required score."""

    def align_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for pairs in (
            sub_batch
            for batch in batches
            for sub_batch in chunks(batch, _PAIRS_PER_BATCH)
        ):
            targets = to_matrix(pairs["words"])
            passages = to_matrix(pairs["passage"])
            scores, ends = align(targets, passages)
            is_match = scores >= as_numpy(pairs["required"])
            pairs = pairs.filter(is_match)
            scores = scores[is_match]
            ends = ends[is_match]
            starts = find_alignment_starts(targets[is_match], passages[is_match], ends)
            offsets = as_numpy(pairs["first_word"])
            similarity = scores / as_numpy(pairs["perfect"])
            yield [
                pairs["doc_id"],
                pairs["piece"],
                scores,
                similarity,
                offsets + starts,
                offsets + ends,
            ]

    schema = (
        "piece bigint, score int, similarity double, start_word bigint, end_word bigint"
    )
    return map_partitions(
        candidates, align_batches, f"{get_column_ddl(candidates, 'doc_id')}, {schema}"
    )
