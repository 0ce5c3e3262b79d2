"""Detect and mask personally identifiable information (PII) in a corpus."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, when

from tabsmith.functions.sql import column
from tabsmith.llm.batches import map_texts, share, slices
from tabsmith.llm.corpus import select_id_and_text, text_or_empty
from tabsmith.llm.pii.patterns import (
    PREFILTER_PATTERN,
    PATTERN_KINDS,
    Span,
    iter_pattern_spans,
)
from tabsmith.llm.pii.tagger import Tagger
from tabsmith.llm.sequences import as_numpy


def find_personal_data(
    docs: DataFrame,
    tagger: Tagger,
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return ``doc_id`` and the PII ``spans`` for every row, including duplicates, without a shuffle.

    A span is a struct of ``kind``, ``start``, ``end`` (code points, end exclusive) and ``source``. All
    pattern spans are kept, even where kinds overlap; tagger spans that overlap them are dropped.
    Spans are sorted by kind (email, ip, card, phone, then other tagger kinds by name) and start. Null
    or empty texts have no spans.
    """
    shared_tagger = share(docs.sparkSession, tagger)
    return map_texts(
        select_id_and_text(docs, id_column, text_column),
        lambda texts: [_find_all_spans(texts, shared_tagger.value)],
        "spans array<struct<kind: string, start: int, end: int, source: string>>",
    )


def mask_personal_data(
    docs: DataFrame, tagger: Tagger, *, text_column: str = "text"
) -> DataFrame:
    """Replace each PII span with a placeholder for its kind, e.g. ``[EMAIL]``. Null texts stay null.

    Overlapping spans are merged into one placeholder named after the first. This includes tagger spans that
    overlap a pattern span, so a secret is fully masked even if part of it looks like an address.
    """
    shared_tagger = share(docs.sparkSession, tagger)

    @arrow_udf("string")
    def mask(texts: pa.Array) -> pa.Array:
        masked = []
        for batch in slices([pa.record_batch({"text": texts})], "text"):
            spans = _find_pattern_spans(batch["text"])
            for row, model_spans in shared_tagger.value.spans(batch["text"]):
                spans[row] += model_spans
            masked += map(_mask_spans, batch["text"].to_pylist(), spans)
        return pa.array(masked, pa.string())

    is_not_null = column(text_column).isNotNull()
    return docs.withColumn(
        text_column, when(is_not_null, mask(text_or_empty(text_column)))
    )


def _find_pattern_spans(texts: pa.Array) -> list[list[Span]]:
    spans: list[list[Span]] = [[] for _ in range(len(texts))]
    for row in np.flatnonzero(
        as_numpy(pc.match_substring_regex(texts, PREFILTER_PATTERN))
    ):
        spans[row] += iter_pattern_spans(texts[row].as_py())
    return spans


def _find_all_spans(texts: pa.Array, tagger: Tagger) -> list[list[Span]]:
    spans = _find_pattern_spans(texts)
    kinds = [*PATTERN_KINDS, *tagger.kinds]
    for row, model_spans in tagger.spans(texts):
        is_covered = np.zeros(model_spans[-1].end, bool)
        for span in spans[row]:
            is_covered[span.start : span.end] = True
        spans[row] += [
            span for span in model_spans if not is_covered[span.start : span.end].any()
        ]
        spans[row].sort(key=lambda span: (kinds.index(span.kind), span.start))
    return spans


def _mask_spans(text: str, spans: Sequence[Span]) -> str:
    parts, cursor = [], 0
    for span in sorted(spans, key=lambda span: span.start):
        if span.start >= cursor:
            parts += [text[cursor : span.start], f"[{span.kind.upper()}]"]
        cursor = max(cursor, span.end)
    return "".join([*parts, text[cursor:]])
