"""Group documents into connected components of fingerprints linked by small Hamming distances.

Fingerprints are deduplicated before the search. Linked fingerprints match under at least one route mask (see
``routes``), so they hash to the same bucket (cell). Each cell is searched with a Gray-order tree and emits a
spanning forest instead of all matching pairs. Oversized cells are split into slices, and each pair of slices
(a tile) is searched independently.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import ceil, count, explode, lit

from tabsmith.cluster import get_shuffle_partitions
from tabsmith.errors import InvalidRequestError
from tabsmith.llm.corpus import (
    select_id_and_text,
    deduplicate_by_id,
    text_or_empty,
    exclude_ids,
)
from tabsmith.llm.simhash.components import connected_components, with_min_per_key
from tabsmith.llm.simhash.fingerprints import fingerprints
from tabsmith.llm.simhash.gray_tree import GrayTree
from tabsmith.llm.simhash.routes import (
    BITS,
    choose_equal_bands,
    mask_first_permutation,
    permute_bits,
    route_masks,
)
from tabsmith.sources.tables import stage_to_parquet
from tabsmith.stats.lookup import Lookup

_CELL_KEY = ["mask", "cell"]
_TILE_KEY = [*_CELL_KEY, "first_slice", "second_slice"]


def near_duplicate_groups(
    docs: DataFrame,
    *,
    shingle_words: int = 3,
    max_distance: int = 3,
    cell_rows: int = 2**18,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` (signed) and ``component_id``, the smallest ID in the group.

    Null and blank texts get fingerprint 0, which is matched like any other. Rows are deduplicated on ID and
    fingerprint. Null IDs are kept but ignored when choosing ``component_id``. Empty input returns no rows.
    """
    if shingle_words < 1:
        raise InvalidRequestError("a shingle has at least one word")
    fingerprints_df = fingerprints(
        select_id_and_text(docs, id_column, text_column), shingle_words
    )
    return group_fingerprints(fingerprints_df, max_distance, cell_rows)


def drop_near_duplicates(
    docs: DataFrame,
    *,
    shingle_words: int = 3,
    max_distance: int = 3,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Keep the document with the smallest ID in each near-duplicate group, plus rows with a null ID.

    Rows that share an ID are deduplicated first, keeping the one whose text sorts lowest.
    """
    deduped_docs = deduplicate_by_id(docs, id_column, text_or_empty(text_column))
    groups = near_duplicate_groups(
        deduped_docs,
        shingle_words=shingle_words,
        max_distance=max_distance,
        id_column=id_column,
        text_column=text_column,
    )
    return exclude_ids(deduped_docs, id_column, groups.filter("doc_id != component_id"))


def group_fingerprints(
    fingerprints_df: DataFrame,
    max_distance: int,
    cell_rows: int,
    equal_bands: int | None = None,
) -> DataFrame:
    """Add ``component_id`` to the distinct rows of ``doc_id`` and ``fingerprint``.

    A task holds at most about ``2 * cell_rows`` fingerprints. By default, ``equal_bands`` is chosen from the
    distinct fingerprint count. Neither parameter affects the result.
    """
    if not 0 <= max_distance < BITS:
        raise InvalidRequestError(f"the distance must be 0 to {BITS - 1} bits")
    fingerprints_df = stage_to_parquet(fingerprints_df.distinct(), "fingerprints")
    distinct_df = stage_to_parquet(
        fingerprints_df.select("fingerprint").distinct(), "distinct-fingerprints"
    )
    n_fingerprints = distinct_df.count()
    masks = route_masks(
        max_distance, equal_bands or choose_equal_bands(n_fingerprints, max_distance)
    )
    roots = connected_components(
        _build_spanning_forests(
            distinct_df, n_fingerprints, masks, max_distance, cell_rows
        )
    )

    doc_rows = fingerprints_df.selectExpr(
        "*", "fingerprint AS known_root", "true AS is_document"
    )
    root_mapping = roots.selectExpr("node AS fingerprint", "root AS known_root")
    combined = doc_rows.unionByName(root_mapping, allowMissingColumns=True)
    with_roots = with_min_per_key(combined, "fingerprint", "known_root", "root").filter(
        "is_document"
    )
    with_roots = stage_to_parquet(
        with_roots.select("doc_id", "fingerprint", "root"), "rooted-fingerprints"
    )
    with_components = with_min_per_key(with_roots, "root", "doc_id", "component_id")
    return with_components.select("doc_id", "fingerprint", "component_id")


def _build_spanning_forests(
    distinct_df: DataFrame,
    n_fingerprints: int,
    masks: np.ndarray,
    max_distance: int,
    cell_rows: int,
) -> DataFrame:
    """Return spanning forest edges with the same connected components as the full near-duplicate graph."""

    def search_tile(tile: pa.Table) -> pa.Table:
        # Move the route's bits to the front so the tree's upper levels separate groups that share a cell.
        mask, codes = (
            tile[name].to_numpy().view(np.uint64) for name in ("mask", "fingerprint")
        )
        permutation = mask_first_permutation(int(mask[0]))
        tree = GrayTree.of(permute_bits(codes, permutation))
        roots = tree.leaders(
            max_distance, equal_bits=permute_bits(mask[:1], permutation).item()
        )
        codes = permute_bits(tree.codes, np.argsort(permutation)).view(np.int64)
        is_non_root = roots != np.arange(len(roots))
        return pa.table(
            {"member": codes[is_non_root], "leader": codes[roots[is_non_root]]}
        )

    n_partitions = get_shuffle_partitions(distinct_df.sparkSession)
    n_cells = max(math.ceil(2 * n_fingerprints / cell_rows), n_partitions)
    routed = distinct_df.withColumn(
        "mask", explode(lit(masks.view(np.int64).tolist()).cast("array<bigint>"))
    )
    entries = routed.selectExpr(
        "*", f"pmod(xxhash64(fingerprint & mask), {n_cells}) AS cell"
    )
    tiles = _replicate_to_tiles(entries, cell_rows).repartition(
        n_partitions, *_TILE_KEY
    )
    return tiles.groupBy(*_TILE_KEY).applyInArrow(
        search_tile, "member bigint, leader bigint"
    )


def _replicate_to_tiles(entries: DataFrame, cell_rows: int) -> DataFrame:
    """Assign each entry to a slice of its cell and replicate it to every slice pair containing that slice."""
    n_slices = ceil(count("*") / cell_rows).alias("slices")
    oversized_cells = Lookup.of(
        entries.groupBy(*_CELL_KEY).agg(n_slices).filter("slices > 1"), _CELL_KEY
    )
    replicated = oversized_cells.join(entries).selectExpr(
        "*",
        "pmod(xxhash64(fingerprint), coalesce(slices, 1)) AS own",
        "explode(sequence(0, coalesce(slices, 1) - 1)) AS other",
    )
    slice_pair_exprs = (
        "least(own, other) AS first_slice",
        "greatest(own, other) AS second_slice",
    )
    return replicated.selectExpr("fingerprint", *_CELL_KEY, *slice_pair_exprs)
