"""Line deduplication: keep each line only in the first document that contains it.

Texts are split on line feeds. A line's dedup key is the line with ASCII whitespace trimmed and A-Z
lowercased; keys are compared by a 128-bit hash. Lines whose key is shorter than ``min_chars`` code points
are always kept, and the document that owns a key keeps every occurrence of it.

Each input row produces one output row. A null or empty text counts as one empty line and is left unchanged.
A text becomes empty if all its lines are removed. Rows that share an id are treated as one document and are
not deduplicated against each other. Rows with a null id pass through unchanged and never own a key.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_join,
    array_size,
    btrim,
    coalesce,
    col,
    collect_set,
    length,
    lit,
    posexplode,
    sequence,
    size,
    split,
    transform,
    translate,
    when,
    xxhash64,
)
from pyspark.sql.types import NumericType

from tabsmith.functions.sql import column
from tabsmith.llm.corpus import wrap_rows_in_struct, text_or_empty
from tabsmith.llm.lines.runs import HASH_COLUMNS, LineRunStore
from tabsmith.sources.tables import stage_to_parquet

_WHITE_SPACE = " \t\n\x0b\x0c\r"
_ASCII_UPPERCASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"

# Includes the text hash to distinguish rows that share an id.
_ROW_KEY = ["doc_id", "text_hash"]


@dataclass(frozen=True)
class DedupedLines:
    """Dedup result: each input ``row`` with its ``doc_id``, ``n_lines``, ``n_dropped`` and ``kept_text``."""

    rows: DataFrame
    text_column: str

    def report(self) -> DataFrame:
        """Return ``doc_id``, ``n_lines`` (before dedup), ``n_dropped`` and ``kept_text`` (never null)."""
        return self.rows.drop("row")

    def documents(self) -> DataFrame:
        """Return the input columns, with duplicate lines removed from the text column."""

        def get_output_column(name: str) -> Column:
            original = col("row").getField(name)
            if name != self.text_column:
                return original
            return when(col("n_dropped") > 0, col("kept_text")).otherwise(original)

        column_names = self.rows.schema["row"].dataType.names
        return self.rows.select(
            *(get_output_column(name).alias(name) for name in column_names)
        )


def dedup_lines(
    docs: DataFrame,
    store: LineRunStore,
    name: str,
    *,
    batches: int = 1,
    min_chars: int = 10,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DedupedLines:
    """Remove lines already in ``store`` or in a document with a smaller id, and add the rest to ``store``.

    ``name`` is the idempotency key of this load, so rerunning it gives the same result. Numeric ids can be
    processed in several ``batches`` of ascending ranges, which bounds the size of each merge without
    changing the result.
    """
    text = text_or_empty(text_column)
    rows = wrap_rows_in_struct(
        docs, doc_id=column(id_column), text_hash=xxhash64(text), text=text
    )
    lines = stage_to_parquet(_hash_lines(rows, min_chars), "line-hashes")

    new_hashes_per_batch = (
        store.add(f"{name}/{batch_index}", lines.filter(in_range))
        for batch_index, in_range in enumerate(_id_range_filters(lines, batches))
    )
    hash_owners = reduce(DataFrame.union, new_hashes_per_batch).withColumnRenamed(
        "owner", "doc_id"
    )
    # Including doc_id in the join key avoids skew from lines that occur in much of the corpus.
    duplicates = lines.join(hash_owners, [*HASH_COLUMNS, "doc_id"], "left_anti")
    dropped_positions = duplicates.groupBy(*_ROW_KEY).agg(
        collect_set("place").alias("dropped")
    )

    marked = rows.drop("text").join(
        stage_to_parquet(dropped_positions, "dropped-lines"), _ROW_KEY, "left"
    )
    return DedupedLines(_remove_marked_lines(marked, text_column), text_column)


def _hash_lines(rows: DataFrame, min_chars: int) -> DataFrame:
    """Return the row key, position and key hash of each line of at least ``min_chars`` after trimming."""
    lines = rows.dropna(subset="doc_id").select(
        *_ROW_KEY, posexplode(split("text", "\n")).alias("place", "line")
    )
    stripped = btrim("line", lit(_WHITE_SPACE))
    key = translate(stripped, _ASCII_UPPERCASE, _ASCII_UPPERCASE.lower())
    keyed_lines = lines.filter(length(stripped) >= min_chars).withColumn("key", key)
    hash_columns = (xxhash64(lit(name), "key").alias(name) for name in HASH_COLUMNS)
    return keyed_lines.select(*_ROW_KEY, "place", *hash_columns)


def _id_range_filters(lines: DataFrame, batches: int) -> Iterator[Column]:
    """Yield predicates that split the ids into ascending, equal-width ranges."""
    doc_id = col("doc_id")
    above_lower_bound = lit(True)
    if batches > 1 and isinstance(lines.schema["doc_id"].dataType, NumericType):
        [(min_id, max_id)] = lines.agg(F.min(doc_id), F.max(doc_id)).collect()
        for batch_index in range(1, batches if min_id != max_id else 1):
            upper_bound = min_id + (max_id - min_id) * batch_index // batches
            yield above_lower_bound & (doc_id <= upper_bound)
            above_lower_bound = doc_id > upper_bound
    yield above_lower_bound


def _remove_marked_lines(marked: DataFrame, text_column: str) -> DataFrame:
    text = coalesce(col("row").getField(text_column).cast("string"), lit(""))
    with_lines = marked.select(
        "row", "doc_id", "dropped", split(text, "\n").alias("lines")
    )
    kept_positions = array_except(sequence(lit(0), size("lines") - 1), "dropped")
    kept_text = array_join(
        transform(kept_positions, lambda position: col("lines")[position]), "\n"
    )
    return with_lines.select(
        "row",
        "doc_id",
        size("lines").cast("bigint").alias("n_lines"),
        coalesce(array_size("dropped"), lit(0)).cast("bigint").alias("n_dropped"),
        when(col("dropped").isNull(), text).otherwise(kept_text).alias("kept_text"),
    )
